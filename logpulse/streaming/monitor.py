"""The monitoring job as Structured Streaming queries.

Items are windowed by event time (a watermark bounds lateness and state) or by
processing time (each row stamped with the micro-batch time).  One windowed
aggregate feeds both outputs: in ``foreachBatch`` the closed windows of the
micro-batch are written as metrics records first, then the alerts derived from
the same rows.  Each batch writes its own ``batch_id=N`` folder in overwrite
mode, so a retried batch replaces its output instead of repeating it; the
query checkpoint makes a restart resume after the last committed batch.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from logpulse.functions.columns import is_error, per_second_rate
from logpulse.functions.times import MICROS_PER_SECOND, epoch_micros, parse_wire_time
from logpulse.operators.metrics import alerts_from_metrics
from logpulse.operators.windows import check_window, pane_start
from logpulse.plans.archive_items import UNTRUSTED_AHEAD_S
from logpulse.plans.backfill import alert_records, metric_records
from logpulse.plans.topics import checked_records, flatten_items
from logpulse.sources.files import kafka_writer_options

EVENT_TIME = "event"
PROCESSING_TIME = "processing"


def event_time_items(items: DataFrame, time_text: str = "timesatmp", arrival: str = "received") -> DataFrame:
    """Items with parsed event time ``t``; rows without it, or over 300 s ahead of arrival, are dropped."""
    timed = items.withColumn("t", parse_wire_time(time_text))
    ahead = epoch_micros("t") - epoch_micros(arrival)
    return timed.where(F.col("t").isNotNull() & (ahead <= F.lit(UNTRUSTED_AHEAD_S * 1_000_000)))


RECORD_ITEM_ID = ("topic", "partition", "offset", "position")


def record_items(records: DataFrame, event_time: bool = True) -> DataFrame:
    """Input records -> items of good envelopes with ``t`` (event time), ``received`` (arrival) and their id.

    ``topic, partition, offset, position`` identify an item, so copies of a
    record delivered twice can be dropped (see ``dedupe_keys``).  With
    ``event_time`` the items without a usable event time, or more than 300 s
    ahead of arrival, are left out; for processing-time windows every item counts.
    """
    items = flatten_items(checked_records(records), keep=("topic", "partition", "offset", "timestamp"))
    items = items.withColumnRenamed("timestamp", "received").withColumnRenamed("ts", "t")
    if not event_time:
        return items
    ahead = epoch_micros("t") - epoch_micros("received")
    return items.where(F.col("t").isNotNull() & (ahead <= F.lit(UNTRUSTED_AHEAD_S * 1_000_000)))


def record_slides(records: DataFrame, slide_s: int) -> DataFrame:
    """The items of :func:`record_items` by event time, with those of one record and slide together in one row.

    Items between two multiples of the slide lie in the same windows, so a monitor need remember only one id for them.
    ``logs`` holds their ``host, level``, ``t`` is the latest of their event times, ``position`` that of the first item.
    """
    item = lambda x, i: F.struct(parse_wire_time(x["timesatmp"]).alias("t"), i.alias("position"), x["host"].alias("host"), x["level"].alias("level"))
    slide = lambda x: pane_start(x["t"], slide_s)
    latest = epoch_micros("timestamp") + F.lit(UNTRUSTED_AHEAD_S * MICROS_PER_SECOND)
    keep = ("topic", "partition", "offset")
    rows = checked_records(records).select(*keep, latest.alias("_latest"), F.transform("_env.items", item).alias("_items"))
    rows = rows.select(*keep, F.filter("_items", lambda x: epoch_micros(x["t"]) <= F.col("_latest")).alias("_items"))
    slides = F.array_distinct(F.transform("_items", slide))
    rows = rows.select(*keep, F.explode(F.transform(slides, lambda s: F.filter("_items", lambda x: slide(x) == s))).alias("_items"))
    return rows.select(
        *keep, F.col("_items")[0]["position"].alias("position"), F.array_max("_items.t").alias("t"),
        F.transform("_items", lambda x: F.struct(x["host"].alias("host"), x["level"].alias("level"))).alias("logs"),
    )


def processing_time_items(items: DataFrame, heartbeat: DataFrame | None) -> DataFrame:
    """Items stamped with the micro-batch time; a heartbeat stream of weight 0 keeps windows closing when idle."""
    ids = [c for c in RECORD_ITEM_ID if c in items.columns]
    stamped = items.select(*ids, F.current_timestamp().alias("t"), "host", "level", F.lit(1).alias("_w"))
    if heartbeat is None:
        return stamped
    # Heartbeats carry the rate source's running counter as their id, so none looks like a copy of another.
    beat_ids = [F.lit(None).cast(items.schema[c].dataType).alias(c) for c in ids[:-1]]
    if ids:
        beat_ids.append(F.col("value").cast(items.schema[ids[-1]].dataType).alias(ids[-1]))
    beats = heartbeat.select(
        *beat_ids, F.current_timestamp().alias("t"), F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("string").alias("level"), F.lit(0).alias("_w"),
    )
    return stamped.unionByName(beats)


def windowed_items(items: DataFrame, window_s: int, slide_s: int, lateness_s: int, dedupe_keys=None) -> DataFrame:
    """Items once for each window ``w`` that holds them, under the one watermark of a monitoring query.

    Copies of an item (same ``dedupe_keys``, for example topic, partition, offset and position of a record
    delivered twice) count once in each window.  They are dropped after windowing, so a late item is still
    counted in those of its windows that are open, and their ids are forgotten when the window closes.
    Rows of :func:`record_slides` are parted into their items after that.
    """
    check_window(window_s, slide_s)
    window = F.window("t", f"{window_s} seconds", f"{slide_s} seconds").alias("w")
    kept = [c for c in items.columns if c != "t"]
    marked = items.withWatermark("t", f"{int(lateness_s)} seconds").select(window, *kept)
    once = marked.dropDuplicates(["w", *dedupe_keys]) if dedupe_keys else marked
    return once.select("*", F.inline("logs")).drop("logs") if "logs" in kept else once


def windowed_stream_metrics(
    items: DataFrame, window_s: int, slide_s: int, lateness_s: int, dedupe_keys=None
) -> DataFrame:
    """Append-mode windowed metrics: one row per closed window, host and level.

    No level filter runs below the watermark: every row advances it.
    """
    weight = F.col("_w") if "_w" in items.columns else F.lit(1)
    windowed = windowed_items(items.withColumn("_w", weight), window_s, slide_s, lateness_s, dedupe_keys)
    agg = windowed.groupBy("w", "host", "level").agg(F.sum("_w").alias("count"))
    out = agg.where(F.col("count") > 0).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "host", "level", "count"
    )
    return out.withColumn("rate", per_second_rate("count", window_s))


def windowed_stream_alerts(
    items: DataFrame, window_s: int, slide_s: int, lateness_s: int, threshold: float, dedupe_keys=None
) -> DataFrame:
    """Append-mode error-rate alerts per closed window and host (``count_if`` keeps the watermark moving)."""
    windowed = windowed_items(items, window_s, slide_s, lateness_s, dedupe_keys)
    agg = windowed.groupBy("w", "host").agg(F.count_if(is_error()).alias("n"))
    rated = agg.where(F.col("n") >= 1).withColumn("error_rate", per_second_rate("n", window_s))
    return rated.where(F.col("error_rate") > F.lit(float(threshold))).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "host", "error_rate"
    )


class FileSinks:
    """Per-batch folders under ``path/<sink>/batch_id=N``, overwritten when a batch is retried."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, sink: str, records: DataFrame, batch_id: int) -> None:
        records.write.mode("overwrite").parquet(f"{self.path}/{sink}/batch_id={batch_id}")


class KafkaSinks:
    """Metrics and alerts topics on one Kafka cluster, acknowledged by all replicas (at least once)."""

    def __init__(self, servers: str, metrics_topic: str, alerts_topic: str):
        self.servers = servers
        self.topics = {"metrics": metrics_topic, "alerts": alerts_topic}

    def write(self, sink: str, records: DataFrame, batch_id: int) -> None:
        opts = kafka_writer_options(self.servers, self.topics[sink])
        records.select("key", "value").write.format("kafka").options(**opts).save()


def start_monitor(
    items: DataFrame,
    sinks,
    checkpoint: str,
    window_s: int = 60,
    slide_s: int = 10,
    threshold: float = 1.0,
    lateness_s: int | None = None,
    clock: str = EVENT_TIME,
    heartbeat: DataFrame | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
    dedupe_keys=None,
    ends_after: dt.datetime | None = None,
    ends_by: dt.datetime | None = None,
) -> StreamingQuery:
    """Start the monitoring job: one windowed stream, metrics then alerts per micro-batch, one checkpoint.

    ``items`` holds ``host, level`` and, for event time, ``t`` (for processing
    time, use ``record_items(records, event_time=False)`` so timeless items
    count).  ``lateness_s`` defaults to the slide.  ``dedupe_keys`` names item-id columns whose copies
    count once (for example :data:`RECORD_ITEM_ID`).  ``trigger`` is passed to ``DataStreamWriter.trigger``
    (for example ``{"processingTime": "10 seconds"}`` or ``{"availableNow": True}``).  Only windows that
    end after ``ends_after`` and at or before ``ends_by`` are published.
    """
    check_window(window_s, slide_s)
    lateness = slide_s if lateness_s is None else lateness_s
    if clock == PROCESSING_TIME:
        items = processing_time_items(items, heartbeat)
    elif clock != EVENT_TIME:
        raise ValueError(f"clock must be {EVENT_TIME!r} or {PROCESSING_TIME!r}")
    metrics = windowed_stream_metrics(items, window_s, slide_s, lateness, dedupe_keys)
    if ends_after:
        metrics = metrics.where(F.col("window_end") > F.lit(ends_after))
    if ends_by:
        metrics = metrics.where(F.col("window_end") <= F.lit(ends_by))

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        sinks.write("metrics", metric_records(rows), batch_id)
        sinks.write("alerts", alert_records(alerts_from_metrics(rows, threshold)), batch_id)
        rows.unpersist()

    writer = metrics.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(publish)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def arrival_items(records: DataFrame) -> DataFrame:
    """Items of input records with the time ``t`` at which their record reached the topic."""
    return record_items(records, event_time=False).drop("t").withColumnRenamed("received", "t")


def start_switch(
    items: DataFrame,
    sinks: tuple,
    checkpoints: tuple[str, str],
    at: dt.datetime,
    old: tuple[int, int] = (60, 10),
    new: tuple[int, int] = (300, 60),
    **options,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Give a monitor the window and slide seconds ``new`` from ``at`` on, without a gap, a repeat or low first windows.

    The stopped monitor goes on from the first of ``checkpoints`` with its ``old`` setting, for windows that end by
    ``at``.  A second one publishes the later windows; it must also read the records of a whole new window before
    ``at``.  Each has its own sinks, and both can be restarted at any time by the same call.  Stop the first one when its
    watermark has passed ``at``.  ``options`` are those of :func:`start_monitor`.
    """
    check_window(*new)
    first = start_monitor(items, sinks[0], checkpoints[0], *old, ends_by=at, **options)
    return first, start_monitor(items, sinks[1], checkpoints[1], *new, ends_after=at, **options)


class LateRows(StreamingQueryListener):
    """Counts the rows that each query's stateful operators drop as late, from every progress report.

    Register it with ``spark.streams.addListener`` before starting the queries.  ``dropped`` holds the
    counts by query id, ``ended`` the ids of queries whose counts are final.
    """

    def __init__(self) -> None:
        self.dropped: Counter[str] = Counter()
        self.ended: set[str] = set()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.dropped[str(event.progress.id)] += sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.add(str(event.id))


def quarantined_rows(records: DataFrame) -> DataFrame:
    """Input records or items the monitor cannot use, with a reason.

    Bad envelopes keep their envelope reason; items of good envelopes without a
    usable event time get ``no_event_time``, and those more than 300 s ahead of
    their arrival get ``untrusted_clock``.
    """
    checked = checked_records(records)
    bad = checked.select(
        "topic", "partition", "offset", F.lit(None).cast("int").alias("position"),
        F.explode(F.array_compact(F.array(F.col("_env.reason")))).alias("reason"),
    )
    items = flatten_items(checked, keep=("topic", "partition", "offset", "timestamp"))
    ahead = epoch_micros("ts") - epoch_micros("timestamp")
    reason = F.when(F.col("ts").isNull(), F.lit("no_event_time")).when(
        ahead > F.lit(UNTRUSTED_AHEAD_S * 1_000_000), F.lit("untrusted_clock")
    )
    timeless = items.select("topic", "partition", "offset", "position", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return bad.unionByName(timeless)


def start_quarantine(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the monitor's rejects (bad envelopes, items without usable time) to ``path/batch_id=N``."""
    base = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        quarantined_rows(batch).write.mode("overwrite").parquet(f"{base}/batch_id={batch_id}")

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_topic_monitor(
    records: DataFrame,
    sinks,
    rejects_path: str,
    checkpoint_dir: str,
    window_s: int = 60,
    slide_s: int = 10,
    threshold: float = 1.0,
    lateness_s: int = 10,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """The monitoring job on input records: quarantine what cannot be used, monitor the rest.

    Refuses a window that is not a multiple of the slide before starting
    anything.  Returns the monitor query (metrics then alerts per micro-batch,
    copies of a record counted once) and the quarantine query, each with its own
    checkpoint under ``checkpoint_dir``.
    """
    check_window(window_s, slide_s)
    base = checkpoint_dir.rstrip("/")
    monitor = start_monitor(
        record_items(records), sinks, f"{base}/monitor", window_s, slide_s, threshold, lateness_s,
        trigger=trigger, dedupe_keys=RECORD_ITEM_ID,
    )
    quarantine = start_quarantine(records, rejects_path, f"{base}/quarantine", trigger)
    return monitor, quarantine
