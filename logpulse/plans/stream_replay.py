"""What the event-time monitoring stream emits when the archive is replayed, computed in one batch job.

The archive is replayed one micro-batch per ingest ``batch_id`` (or, for a
topic capture, per arrival minute) with a 10 s lateness watermark.  Rows
without a usable event time, or more than 300 s ahead of their arrival, are
dropped before the watermark.  See :mod:`logpulse.operators.replay` for the
rules; :mod:`logpulse.streaming` holds the streaming jobs themselves, whose
output these jobs reproduce without one trigger per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.codecs import double_to_bytes, metric_key, metric_value, utf8
from logpulse.functions.columns import is_error, per_second_rate
from logpulse.functions.times import MICROS_PER_SECOND, epoch_micros
from logpulse.operators.replay import Replay
from logpulse.plans.archive_items import timed_items, trusted
from logpulse.plans.backfill import alert_runs
from logpulse.plans.topics import checked_records, flatten_items
from logpulse.sources.tables import read_records

LATENESS_S = 10


def archive_replay(spark: SparkSession, folder: str, lateness_s: int = LATENESS_S) -> Replay:
    """The archive replayed one micro-batch per ingest batch, in ascending order."""
    return Replay(timed_items(spark, folder), "batch_id", "t", lateness_s, keep=trusted("t", "received"))


def replay_metrics(replay: Replay, window_s: int = 60, slide_s: int = 10) -> DataFrame:
    counted = replay.window_sums(["host", "level"], window_s, slide_s, {"count": F.lit(1)})
    return counted.withColumn("rate", per_second_rate("count", window_s))


def stream_log_metrics(spark: SparkSession, folder: str, window_s: int = 60, slide_s: int = 10) -> DataFrame:
    """Closed-window metrics the append-mode event-time stream emits over the archive."""
    return replay_metrics(archive_replay(spark, folder), window_s, slide_s)


def replay_alerts(replay: Replay, window_s: int = 60, slide_s: int = 10, threshold: float = 1.0) -> DataFrame:
    counted = replay.window_sums(["host"], window_s, slide_s, {"n": is_error().cast("int")})
    rate = per_second_rate("n", window_s)
    alerts = counted.where(F.col("n") >= 1).withColumn("error_rate", rate)
    return alerts.where(F.col("error_rate") > F.lit(float(threshold))).select(
        "window_start", "window_end", "host", "error_rate"
    )


def stream_error_alerts(
    spark: SparkSession, folder: str, window_s: int = 60, slide_s: int = 10, threshold: float = 1.0
) -> DataFrame:
    """Closed-window alerts of the event-time stream; every row, error or not, advances the watermark."""
    return replay_alerts(archive_replay(spark, folder), window_s, slide_s, threshold)


def incident_notices(
    spark: SparkSession, folder: str, window_s: int = 60, slide_s: int = 10, threshold: float = 1.0, lateness_s: int = LATENESS_S
) -> DataFrame:
    """One notice when a host's incident opens and one when it closes, as ``streaming.notices`` sends them.

    An incident is a run of alerting windows with starts one slide apart.  It opens at the end of its first window and
    closes at the end of the window after its last one, once the watermark has passed that.
    """
    replay = archive_replay(spark, folder, lateness_s)
    runs = alert_runs(replay_alerts(replay, window_s, slide_s, threshold), slide_s)
    opened = F.col("episode_start") + F.make_dt_interval(secs=F.lit(window_s))
    closed = F.col("episode_end") + F.make_dt_interval(secs=F.lit(slide_s))
    over = epoch_micros(closed) <= F.lit(replay.final_watermark_us)
    notices = F.array(F.struct(F.lit("opened").alias("notice"), opened.alias("at")), F.when(over, F.struct(F.lit("closed").alias("notice"), closed.alias("at"))))
    return runs.select("host", F.col("episode_start").alias("incident_start"), F.inline(F.array_compact(notices)))


def late_items_report(spark: SparkSession, folder: str, window_s: int = 60, slide_s: int = 10) -> DataFrame:
    """Per window, host and level, the archived items the event-time stream drops as late."""
    replay = archive_replay(spark, folder)
    return replay.late_sums(["host", "level"], window_s, slide_s, {"dropped": F.lit(1)})


def sink_records(metrics: DataFrame, threshold: float) -> DataFrame:
    """Metric rows -> both sinks' records: ``sink, window_start, window_end, key, value``.

    Alerts are derived from the same metric rows (an ERROR row over the
    threshold).  Each metric row emits its metrics record and, when it alerts,
    its alert record, in one pass: the windowed metrics are computed once.
    """
    if metrics.isStreaming:
        raise ValueError("sink_records needs a bounded frame; on a stream call it inside foreachBatch")
    metric_rec = F.struct(F.lit("metrics").alias("sink"), metric_key().alias("key"), metric_value().alias("value"))
    alerting = is_error("level") & (F.col("count") >= 1) & (F.col("rate") > F.lit(float(threshold)))
    alert_rec = F.struct(F.lit("alerts").alias("sink"), utf8("host").alias("key"), double_to_bytes("rate").alias("value"))
    records = F.array_compact(F.array(metric_rec, F.when(alerting, alert_rec)))
    out = metrics.select("window_start", "window_end", F.explode(records).alias("_r"))
    return out.select("_r.sink", "window_start", "window_end", "_r.key", "_r.value")


def stream_monitor_archive(
    spark: SparkSession, folder: str, window_s: int = 60, slide_s: int = 10, threshold: float = 1.0
) -> DataFrame:
    """Records both sinks of the monitoring stream receive when the archive is replayed."""
    return sink_records(stream_log_metrics(spark, folder, window_s, slide_s), threshold)


def topic_items(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Items of one input topic with their event time ``ts`` and arrival minute as ``batch``."""
    records = read_records(spark, folder, "log_records").where(F.col("topic") == topic)
    items = flatten_items(checked_records(records), keep=("topic", "partition", "offset", "timestamp"))
    us = epoch_micros("timestamp")
    step = F.lit(60 * MICROS_PER_SECOND)
    minute = ((us - F.pmod(us, step)) / step).cast("bigint")
    return items.withColumn("batch", minute)


def monitor_input_topic(
    spark: SparkSession,
    folder: str,
    topic: str = "applogs.main",
    window_s: int = 60,
    slide_s: int = 10,
    threshold: float = 1.0,
    lateness_s: int = LATENESS_S,
) -> DataFrame:
    """The monitoring job over one input topic, one micro-batch per arrival minute: both sinks' records."""
    replay = Replay(topic_items(spark, folder, topic), "batch", "ts", lateness_s, keep=trusted("ts", "timestamp"))
    return sink_records(replay_metrics(replay, window_s, slide_s), threshold)


def stream_host_status_upsert(spark: SparkSession, folder: str, window_s: int = 60, slide_s: int = 10) -> DataFrame:
    """Current status per host and level: its latest closed window's metrics from the event-time stream."""
    metrics = stream_log_metrics(spark, folder, window_s, slide_s)
    latest = F.max_by(F.struct("window_start", "window_end", "count", "rate"), "window_start")
    out = metrics.groupBy("host", "level").agg(latest.alias("_l"))
    return out.select("host", "level", "_l.window_start", "_l.window_end", "_l.count", "_l.rate")
