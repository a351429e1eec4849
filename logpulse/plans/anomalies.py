"""Error anomalies against each host's own history.

* ``error_anomalies_vs_baseline``: minutes in which a host's ERROR count is
  more than three standard deviations above its mean over the archive's whole
  minute span (minutes without errors count as zeros).  Zeros are never
  materialised: mean and variance follow from the non-zero minutes and the
  span length.
* ``adaptive_alert_thresholds``: alerts when a window's errors depart from a
  per-host forecast learnt from the host's earlier hours, instead of one fixed
  threshold for every host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.functions.columns import is_error, per_second_rate
from logpulse.functions.times import MICROS_PER_SECOND, epoch_micros, floor_time
from logpulse.operators.joins import join_null_safe
from logpulse.operators.metrics import errors_first
from logpulse.operators.windows import window_sums
from logpulse.plans.archive_items import timed_items

MINUTE_S = 60
HOUR_S = 3600


def error_anomalies_vs_baseline(spark: SparkSession, folder: str, sigmas: float = 3.0, min_errors: int = 5) -> DataFrame:
    """Host minutes with errors > mean + ``sigmas`` * stddev (sample) and at least ``min_errors``."""
    items = timed_items(spark, folder)
    bounds = items.agg(F.min(epoch_micros("t")).alias("lo"), F.max(epoch_micros("t")).alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "host string, minute timestamp, errors bigint, mean double, stddev double")
    minute_us = MINUTE_S * MICROS_PER_SECOND
    lo_us = bounds["lo"] - bounds["lo"] % minute_us
    hi_us = bounds["hi"] - bounds["hi"] % minute_us
    minutes = (hi_us - lo_us) // minute_us + 1
    per_minute = items.where(is_error()).groupBy("host", floor_time("t", MINUTE_S).alias("minute")).agg(
        F.count_if(F.col("t").isNotNull()).alias("errors")
    ).where(F.col("errors") >= 1)
    m = F.lit(float(minutes))
    by_host = Window.partitionBy("host")
    with_mean = per_minute.withColumn("mean", F.sum("errors").over(by_host) / m)
    dev = (F.col("errors") - F.col("mean")) * (F.col("errors") - F.col("mean"))
    with_dev = with_mean.withColumn("_ss", F.sum(dev).over(by_host)).withColumn("_nz", F.count(F.lit(1)).over(by_host))
    # Minutes without errors add (0 - mean)^2 each.
    var = (F.col("_ss") + (m - F.col("_nz")) * F.col("mean") * F.col("mean")) / (m - F.lit(1.0))
    flagged = with_dev.withColumn("stddev", F.when(m > 1, F.sqrt(var)))
    cond = (F.col("errors") > F.col("mean") + F.lit(float(sigmas)) * F.col("stddev")) & (F.col("errors") >= min_errors)
    return flagged.where(cond).select("host", "minute", "errors", "mean", "stddev")


def adaptive_alert_thresholds(
    spark: SparkSession,
    folder: str,
    window_s: int = 60,
    slide_s: int = 10,
    sigmas: float = 3.0,
    min_errors: int = 5,
) -> DataFrame:
    """Windows whose ERROR count exceeds the host's forecast by ``sigmas`` Poisson deviations.

    The forecast for a window is the host's mean errors per ``window_s`` over all
    of its earlier hours (hours before the window's hour, hours with no errors
    counting as zero from the host's first error hour).  A host without history
    uses a forecast of zero, so only ``min_errors`` applies.  Output:
    ``window_start, window_end, host, errors, expected, threshold, error_rate``.
    """
    items = errors_first(timed_items(spark, folder))
    errors = window_sums(items, "t", ["host"], window_s, slide_s, {"errors": is_error().cast("int")})
    errors = errors.where(F.col("errors") >= 1)
    hourly = items.where(is_error()).groupBy("host", floor_time("t", HOUR_S).alias("hour")).agg(
        F.count_if(F.col("t").isNotNull()).alias("_n")
    ).where(F.col("_n") >= 1)
    # Every hour in which a window starts gets a forecast, also hours without errors of their own.
    keyed = errors.withColumn("hour", floor_time("window_start", HOUR_S))
    asked = keyed.select("host", "hour", F.lit(0).cast("bigint").alias("_n"))
    hourly = hourly.union(asked).groupBy("host", "hour").agg(F.sum("_n").alias("_n"))
    host = Window.partitionBy("host")
    prior = F.sum("_n").over(host.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    first_hour = F.min(F.when(F.col("_n") > 0, F.col("hour"))).over(host)
    hours = (epoch_micros("hour") - epoch_micros(first_hour)) / F.lit(HOUR_S * MICROS_PER_SECOND)
    baseline = hourly.withColumn("_prior", prior).withColumn("_hours", hours)
    expected = F.when(F.col("_hours") > 0, F.col("_prior") / F.col("_hours") * F.lit(window_s / HOUR_S)).otherwise(F.lit(0.0))
    joined = join_null_safe(keyed, baseline.select("host", "hour", expected.alias("expected")), ["host", "hour"])
    threshold = F.col("expected") + F.lit(float(sigmas)) * F.sqrt(F.col("expected"))
    out = joined.withColumn("threshold", threshold)
    out = out.where((F.col("errors") > F.col("threshold")) & (F.col("errors") >= min_errors))
    return out.select(
        "window_start", "window_end", "host", "errors", "expected", "threshold",
        per_second_rate("errors", window_s).alias("error_rate"),
    )
