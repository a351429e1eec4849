"""Metrics and alerts that a monitor failed to publish, or published too low, because it was down.

A monitor that restarts at the latest offset has neither the input of the outage nor a memory of what came before.
So windows that end during the outage are never published, and those that end later miss what came before the restart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.columns import per_second_rate
from logpulse.operators.metrics import METRIC_KEYS
from logpulse.operators.windows import window_sums
from logpulse.plans.stream_replay import sink_records
from logpulse.plans.topics import checked_records, flatten_items
from logpulse.sources.tables import read_records

UTC = dt.timezone.utc


def missed_metrics(items: DataFrame, down: dt.datetime, up: dt.datetime, window_s: int = 60, slide_s: int = 10, time_col: str = "t") -> DataFrame:
    """The windowed metrics that differ from what a monitor published that was down from ``down`` to ``up``.

    ``count`` and ``rate`` are right, ``published_count`` is what was published, 0 for a window without any.  True and
    published items are counted in the same aggregate.
    """
    reach = dt.timedelta(seconds=window_s)
    held = items.where((F.col(time_col) >= F.lit(down - reach)) & (F.col(time_col) < F.lit(up + reach)))
    seen = (F.col(time_col) >= F.lit(up)).cast("int")
    counted = window_sums(held, time_col, METRIC_KEYS, window_s, slide_s, {"count": F.lit(1), "published_count": seen})
    # Windows that end by the restart only hold earlier items, so nothing is seen in them.
    missed = counted.where((F.col("window_end") > F.lit(down)) & (F.col("count") != F.col("published_count")))
    return missed.withColumn("rate", per_second_rate("count", window_s))


def recover_monitor_outage(
    spark: SparkSession,
    folder: str,
    topic: str = "applogs.main",
    down: dt.datetime = dt.datetime(2026, 3, 3, 8, tzinfo=UTC),
    up: dt.datetime = dt.datetime(2026, 3, 3, 12, tzinfo=UTC),
    window_s: int = 60,
    slide_s: int = 10,
) -> DataFrame:
    """Metrics of one input topic, windowed by arrival, that are missing or too low because of an outage."""
    reach = dt.timedelta(seconds=window_s)
    records = read_records(spark, folder, "log_records")
    records = records.where((F.col("topic") == topic) & F.col("timestamp").between(F.lit(down - reach), F.lit(up + reach)))
    items = flatten_items(checked_records(records), keep=("timestamp",)).select(F.col("timestamp").alias("t"), *METRIC_KEYS)
    return missed_metrics(items, down, up, window_s, slide_s)


def publish_missed(missed: DataFrame, sinks, threshold: float = 1.0, batch_id: int = 0) -> None:
    """Publish rows of ``missed_metrics`` as metrics records, then the alerts that they call for.

    ``sinks`` are those of a monitor (``streaming.monitor.FileSinks`` or ``KafkaSinks``); a rerun with the same
    ``batch_id`` replaces the files of the first run.
    """
    records = sink_records(missed, threshold).persist()
    for sink in ("metrics", "alerts"):
        sinks.write(sink, records.where(F.col("sink") == sink).drop("sink"), batch_id)
    records.unpersist()
