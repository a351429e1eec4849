"""How late items arrive: lag percentiles per arrival hour, exact and approximate.

The lag is arrival minus event time; its percentiles per hour choose the
stream's lateness allowance.  The exact job narrows value ranges bucket by
bucket (no hour is sorted in one task); the approximate one keeps a
Greenwald-Khanna summary per hour (``percentile_approx``) with a rank error of
at most 1/accuracy of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.times import epoch_micros, floor_time
from logpulse.operators.quantiles import kth_smallest
from logpulse.plans.archive_items import timed_items

HOUR_S = 3600
PERCENTILES = {"p50_lag_s": 50, "p90_lag_s": 90, "p99_lag_s": 99}


def _seconds(micros_col: str):
    return (F.col(micros_col) / F.lit(1_000_000.0)).alias(micros_col)


def lags(spark: SparkSession, folder: str) -> DataFrame:
    """``hour, lag_us`` per archived item; ``lag_us`` is null when the event time is unusable."""
    items = timed_items(spark, folder)
    return items.select(
        floor_time("received", HOUR_S).alias("hour"), (epoch_micros("received") - epoch_micros("t")).alias("lag_us")
    )


def event_lag_percentiles(spark: SparkSession, folder: str, late_s: int = 10) -> DataFrame:
    """Per arrival hour: rows, nearest-rank p50/p90/p99 lag, max lag, rows late by over ``late_s``, rows ahead."""
    lag = lags(spark, folder)
    # Nearest rank: the smallest lag with at least q% of the hour's lags at or below it, ceil(q * rows / 100).
    ranks = {name: F.expr(f"(rows * {q} + 99) div 100") for name, q in PERCENTILES.items()}
    picked = kth_smallest(lag, ["hour"], "lag_us", ranks)
    extra = lag.groupBy("hour").agg(
        F.max("lag_us").alias("_max"),
        F.count_if(F.col("lag_us") > F.lit(late_s * 1_000_000)).alias("late_rows"),
        F.count_if(F.col("lag_us") < 0).alias("ahead_rows"),
    )
    out = picked.join(extra, "hour")
    return out.select(
        "hour", "rows", *[_seconds(n) for n in PERCENTILES], _seconds("_max").alias("max_lag_s"),
        "late_rows", "ahead_rows",
    )


def approx_event_lag_percentiles(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """Per arrival hour: exact row count and p50/p90/p99 lag within a rank error of rows / ``accuracy``."""
    lag = lags(spark, folder)
    qs = [q / 100 for q in PERCENTILES.values()]
    out = lag.groupBy("hour").agg(
        F.count("lag_us").alias("rows"), F.percentile_approx("lag_us", qs, accuracy).alias("_p")
    ).where(F.col("rows") > 0)
    return out.select(
        "hour", "rows", *[(F.col("_p")[i] / F.lit(1_000_000.0)).alias(n) for i, n in enumerate(PERCENTILES)]
    )
