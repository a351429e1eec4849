"""Log metrics and error-rate alerts: the two queries of the monitoring job.

* Metrics: item count and per-second rate per host and level.
* Alerts: per host, ERROR items per second over the window, kept when strictly
  above a threshold.  The error count is a ``count_if`` in the same aggregate
  as the other counts, so on a stream every row (not only errors) advances the
  watermark.

The unwindowed forms count each group of a bounded frame alone (for example
one ingest micro-batch), with the window length only as the rate divisor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions.columns import ERROR_LEVEL, is_error, per_second_rate
from logpulse.operators.windows import window_sums

METRIC_KEYS = ("host", "level")


def errors_first(items: DataFrame) -> DataFrame:
    """Only the ERROR items of a bounded frame, by a filter that reaches the scan; a stream needs all its rows."""
    return items if items.isStreaming else items.where(F.col("level") == ERROR_LEVEL)


def log_metrics(items: DataFrame, window_s: int, groups: Sequence[str] = (), keys: Sequence[str] = METRIC_KEYS) -> DataFrame:
    """``*groups, *keys, count, rate`` per group and key of a bounded frame (no window)."""
    cols = [*groups, *keys]
    counted = items.groupBy(*cols).agg(F.count(F.lit(1)).alias("count"))
    return counted.withColumn("rate", per_second_rate("count", window_s))


def error_alerts(items: DataFrame, window_s: int, threshold: float, groups: Sequence[str] = ()) -> DataFrame:
    """``*groups, host, error_rate`` for hosts whose errors per second exceed ``threshold``."""
    counted = errors_first(items).groupBy(*groups, "host").agg(F.count_if(is_error("level")).alias("n"))
    return _alert_rows(counted, window_s, threshold).select(*groups, "host", "error_rate")


def _alert_rows(counted: DataFrame, window_s, threshold) -> DataFrame:
    rate = per_second_rate("n", window_s)
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return counted.where(F.col("n") >= 1).withColumn("error_rate", rate).where(F.col("error_rate") > thr)


def windowed_log_metrics(
    items: DataFrame,
    time_col: str,
    window_s: int = 60,
    slide_s: int = 10,
    keys: Sequence[str] = METRIC_KEYS,
    plan: str = "auto",
) -> DataFrame:
    """``window_start, window_end, *keys, count, rate`` over sliding windows; the flagship query."""
    counted = window_sums(items, time_col, keys, window_s, slide_s, {"count": F.lit(1)}, plan)
    return counted.withColumn("rate", per_second_rate("count", window_s))


def windowed_error_alerts(
    items: DataFrame,
    time_col: str,
    window_s: int = 60,
    slide_s: int = 10,
    threshold: float = 1.0,
    plan: str = "auto",
) -> DataFrame:
    """``window_start, window_end, host, error_rate`` for windows where a host's error rate exceeds ``threshold``."""
    counted = window_sums(errors_first(items), time_col, ["host"], window_s, slide_s, {"n": is_error("level").cast("int")}, plan)
    return _alert_rows(counted, window_s, threshold).select("window_start", "window_end", "host", "error_rate")


def alerts_from_metrics(metrics: DataFrame, threshold: float) -> DataFrame:
    """Alerts derived from metric rows: ERROR rows whose rate exceeds ``threshold``.

    Only for bounded frames (a batch, or one micro-batch inside ``foreachBatch``):
    on a watermarked stream a level filter below the aggregate would let only
    errors advance the watermark.
    """
    if metrics.isStreaming:
        raise ValueError("alerts_from_metrics needs a bounded frame; use windowed_error_alerts on streams")
    rows = metrics.where(is_error("level") & (F.col("count") >= 1) & (F.col("rate") > F.lit(float(threshold))))
    lead = [c for c in ("window_start", "window_end") if c in metrics.columns]
    return rows.select(*lead, "host", F.col("rate").alias("error_rate"))
