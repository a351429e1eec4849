"""Streaming jobs run to completion over stored topic captures, returning what their sinks received.

Each run takes a fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) for its sinks and checkpoints; the caller's session
must name one.  The capture is read through Spark's file source exactly as a
Kafka topic would be read through the Kafka source.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.operators.sizing import shared_folder
from logpulse.sources.tables import read_monitors
from logpulse.streaming.fleet import start_fleet
from logpulse.streaming.ingest import start_ingest
from logpulse.streaming.monitor import PROCESSING_TIME, RECORD_ITEM_ID, FileSinks, record_items, start_monitor
from logpulse.streaming.sources import RECORDS_SCHEMA, heartbeat, is_directory, replay_table

SINK_COLUMNS = "sink string, window_start timestamp, window_end timestamp, key binary, value binary"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run, under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/logpulse-runs/{name}-{uuid.uuid4().hex}"


def capture_stream(spark: SparkSession, folder: str, table: str = "log_records") -> DataFrame:
    """A stored topic capture as a stream in the Kafka source layout."""
    return replay_table(spark, folder, table, RECORDS_SCHEMA)


def read_sinks(spark: SparkSession, path: str) -> DataFrame:
    """Both sinks' records of a monitor run: ``sink, window_start, window_end, key, value``."""
    parts = []
    for sink in ("metrics", "alerts"):
        if not is_directory(spark, f"{path}/{sink}"):  # it received no batch
            continue
        parts.append(spark.read.parquet(f"{path}/{sink}").select(F.lit(sink).alias("sink"), "window_start", "window_end", "key", "value"))
    if not parts:
        return spark.createDataFrame([], SINK_COLUMNS)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_ingest_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Run the continuous ingest over the captured input topics; return the log table it wrote."""
    run = run_folder(spark, "ingest")
    query = start_ingest(capture_stream(spark, folder), run, f"{run}/_checkpoint", {"availableNow": True})
    query.awaitTermination()
    items = spark.read.parquet(f"{run}/items")
    return items.select("topic", "partition", "offset", "position", "ts", "timesatmp", "host", "level", "text")


def stream_fleet_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid monitor as its own event-time stream over its input topic, each with its own sinks and checkpoint.

    Returns ``monitor, sink, window_start, window_end, key, value`` as written by the sinks.
    Lateness is each monitor's slide.
    """
    run = run_folder(spark, "fleet")
    monitors = read_monitors(spark, folder)
    queries = start_fleet(
        monitors,
        lambda topic: capture_stream(spark, folder).where(F.col("topic") == topic),
        lambda m: FileSinks(f"{run}/{m['monitor']}"),
        f"{run}/_checkpoints",
        trigger={"availableNow": True},
    )
    for q in queries.values():
        q.awaitTermination()
    out = None
    for name in queries:
        part = read_sinks(spark, f"{run}/{name}").select(F.lit(name).alias("monitor"), "*")
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "monitor string, " + SINK_COLUMNS)
    return out


def processing_time_stream_monitor(
    spark: SparkSession, folder: str, window_s: int = 60, slide_s: int = 10, threshold: float = 1.0, topic: str = "applogs.main",
    patience_s: int = 1800,
) -> DataFrame:
    """The live processing-time mode over one input topic: windows by arrival at the job, results every slide.

    A ``rate`` source of weight 0 keeps the processing-time watermark moving
    after the input stops, so the last windows drain.  The first trigger reads the
    whole capture; the run stops once the watermark has passed the end of its last
    window, and fails if that takes over ``patience_s``.  Output depends on the wall clock.
    """
    run = run_folder(spark, "live")
    records = capture_stream(spark, folder).where(F.col("topic") == topic)
    items = record_items(records, event_time=False)
    query = start_monitor(
        items, FileSinks(run), f"{run}/_checkpoint", window_s, slide_s, threshold,
        lateness_s=0, clock=PROCESSING_TIME, heartbeat=heartbeat(spark), trigger={"processingTime": f"{slide_s} seconds"},
        dedupe_keys=RECORD_ITEM_ID,
    )
    try:
        deadline, closes = time.time() + patience_s, None
        while True:
            if not query.isActive:
                raise RuntimeError(f"live monitor stopped: {query.exception()}")
            for p in query.recentProgress:
                if closes is None and any(src["numInputRows"] and "FileStreamSource" in src["description"] for src in p["sources"]):
                    closes = _instant(p["timestamp"]) + dt.timedelta(seconds=window_s + slide_s)
                if closes and "watermark" in p["eventTime"] and _instant(p["eventTime"]["watermark"]) >= closes:
                    return read_sinks(spark, run)
            if time.time() > deadline:
                raise TimeoutError(f"the monitor's last window had not closed after {patience_s} s")
            time.sleep(1)
    finally:
        query.stop()


def _instant(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
