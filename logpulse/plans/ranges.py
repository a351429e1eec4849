"""Log metrics for any time range, answered from a stored roll-up.

The roll-up counts items in pieces of time of several lengths, each eight times the one before.  A range is put
together from the longest pieces that fit, so a long range takes few rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.times import MICROS_PER_SECOND, epoch_micros, utc_date
from logpulse.plans.archive_items import timed_items
from logpulse.streaming.runs import run_folder

UTC = dt.timezone.utc
LENGTHS = tuple(8**n for n in range(8))
RANGES = (
    (dt.datetime(2026, 3, 2, 7, 13, 21, tzinfo=UTC), dt.datetime(2026, 3, 4, 19, 42, 5, tzinfo=UTC)),
    (dt.datetime(2026, 3, 3, tzinfo=UTC), dt.datetime(2026, 3, 4, tzinfo=UTC)),
    (dt.datetime(2026, 3, 4, 11, 59, 59, tzinfo=UTC), dt.datetime(2026, 3, 4, 12, 10, 30, tzinfo=UTC)),
)


def pieces(start: int, end: int) -> Iterator[tuple[int, int]]:
    """The (length, start) pieces that make up the seconds from ``start`` to before ``end``."""
    while start < end:
        length = max(n for n in LENGTHS if start % n == 0 and start + n <= end)
        yield length, start
        start += length


def add_batches(items: DataFrame, path: str, batch: Column) -> None:
    """Add items with event time ``t`` to the roll-up at ``path``.

    Each value of ``batch`` has its own rows there.  Adding a batch again replaces them and changes nothing else.
    """
    second = F.floor(epoch_micros("t") / MICROS_PER_SECOND)
    counted = items.groupBy(batch.alias("batch"), second.alias("second"), "host", "level").agg(F.count("*").alias("count"))
    rows = counted.where(F.col("second").isNotNull()).select("*", F.explode(F.array(*map(F.lit, LENGTHS))).alias("length"))
    start = (F.col("second") - F.pmod("second", "length")).alias("start")
    rows = rows.groupBy("batch", "length", start, "host", "level").agg(F.sum("count").alias("count"))
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("length", "batch").parquet(path)


def range_metrics(rollup: DataFrame, ranges: Iterable[tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """Count and per-second rate for each (start, end) range of whole seconds, host and level."""
    seconds = [(int(a.timestamp()), int(b.timestamp())) for a, b in ranges]
    rows = [(a, b, *piece) for a, b in set(seconds) for piece in pieces(a, b)]
    parts = rollup.sparkSession.createDataFrame(rows, "range_start long, range_end long, length int, start long")
    found = rollup.join(F.broadcast(parts), ["length", "start"]).groupBy("range_start", "range_end", "host", "level").agg(F.sum("count").alias("count"))
    rate = F.col("count") * F.lit(1000.0) / ((F.col("range_end") - F.col("range_start")) * 1000)
    return found.select(F.timestamp_seconds("range_start").alias("range_start"), F.timestamp_seconds("range_end").alias("range_end"), "host", "level", "count", rate.alias("rate"))


def metrics_for_ranges(spark: SparkSession, folder: str, ranges: Iterable[tuple[dt.datetime, dt.datetime]] = RANGES) -> DataFrame:
    """Rolls the archive up, one batch for each date of arrival, and answers ``ranges`` from what was stored."""
    path = run_folder(spark, "rollup")
    add_batches(timed_items(spark, folder), path, utc_date("received"))
    return range_metrics(spark.read.parquet(path), ranges)
