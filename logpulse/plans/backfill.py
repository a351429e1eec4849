"""Backfill jobs: the monitoring job's metrics and alerts recomputed over the whole archive.

Event-time jobs count every item with a usable event time, late or early, in
every window it lies in (no watermark).  Processing-time jobs use the arrival
time ``received`` instead, which is how a live job without event time windows
items.  Per-batch jobs count each ingest micro-batch alone, with the batch
length as the rate divisor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.functions.codecs import double_to_bytes, metric_key, metric_value, utf8
from logpulse.functions.columns import is_error, per_second_rate
from logpulse.functions.times import floor_time
from logpulse.operators.metrics import error_alerts, log_metrics, windowed_error_alerts, windowed_log_metrics
from logpulse.operators.sizing import broadcast_if_small
from logpulse.operators.state_tables import upsert_state
from logpulse.operators.windows import window_sums
from logpulse.plans.archive_items import timed_items
from logpulse.sources.tables import read_hosts, read_log_items

HOUR_S = 3600
DAY_S = 86400


def backfill_log_metrics(spark: SparkSession, folder: str, window_s: int = 60, slide_s: int = 10) -> DataFrame:
    """Count and per-second rate per sliding window, host and level, on event time."""
    return windowed_log_metrics(timed_items(spark, folder), "t", window_s, slide_s)


def backfill_error_alerts(
    spark: SparkSession, folder: str, window_s: int = 60, slide_s: int = 10, threshold: float = 1.0
) -> DataFrame:
    """Hosts whose ERROR items per second in a sliding window exceed ``threshold``, on event time."""
    return windowed_error_alerts(timed_items(spark, folder), "t", window_s, slide_s, threshold)


def metric_records(metrics: DataFrame) -> DataFrame:
    """Metric rows -> metrics-topic records: JSON key ``{host, level}``, JSON value ``{count, rate}``."""
    return metrics.select("window_start", "window_end", metric_key().alias("key"), metric_value().alias("value"))


def alert_records(alerts: DataFrame) -> DataFrame:
    """Alert rows -> alerts-topic records: UTF-8 host key, 8-byte big-endian double value."""
    return alerts.select(
        "window_start", "window_end", utf8("host").alias("key"), double_to_bytes("error_rate").alias("value")
    )


def backfill_metric_records(spark: SparkSession, folder: str, window_s: int = 60, slide_s: int = 10) -> DataFrame:
    """Backfilled metrics encoded as metrics-topic records, for republishing a period."""
    return metric_records(backfill_log_metrics(spark, folder, window_s, slide_s))


def backfill_alert_records(
    spark: SparkSession, folder: str, window_s: int = 60, slide_s: int = 10, threshold: float = 1.0
) -> DataFrame:
    """Backfilled alerts encoded as alerts-topic records."""
    return alert_records(backfill_error_alerts(spark, folder, window_s, slide_s, threshold))


def processing_time_log_metrics(spark: SparkSession, folder: str, window_s: int = 60, slide_s: int = 10) -> DataFrame:
    """Metrics on arrival time: every row counts, whatever its event time."""
    return windowed_log_metrics(read_log_items(spark, folder), "received", window_s, slide_s)


def processing_time_error_alerts(
    spark: SparkSession, folder: str, window_s: int = 60, slide_s: int = 10, threshold: float = 1.0
) -> DataFrame:
    """Error-rate alerts on arrival time."""
    return windowed_error_alerts(read_log_items(spark, folder), "received", window_s, slide_s, threshold)


def per_batch_log_metrics(spark: SparkSession, folder: str, batch_s: int = 60) -> DataFrame:
    """Each ingest batch counted alone per host and level; rate over the batch length."""
    return log_metrics(read_log_items(spark, folder), batch_s, groups=["batch_id"])


def per_batch_error_alerts(spark: SparkSession, folder: str, batch_s: int = 60, threshold: float = 1.0) -> DataFrame:
    """Hosts whose errors in one ingest batch exceed ``threshold`` per second."""
    return error_alerts(read_log_items(spark, folder), batch_s, threshold, groups=["batch_id"])


def daily_log_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Tumbling UTC-day windows: count and per-second rate per day, host and level."""
    return windowed_log_metrics(timed_items(spark, folder), "t", DAY_S, DAY_S)


def datacenter_log_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly metrics per datacenter and level, each item placed through the host registry.

    Items are first counted per hour, host and level, so the registry join sees
    one row per group rather than one per item; unknown and null hosts fall in
    the null datacenter.
    """
    per_host = window_sums(timed_items(spark, folder), "t", ["host", "level"], HOUR_S, HOUR_S, {"count": F.lit(1)})
    registry = broadcast_if_small(read_hosts(spark, folder).select("host", "datacenter").dropDuplicates(["host"]))
    placed = per_host.join(registry, "host", "left")
    out = placed.groupBy("window_start", "window_end", "datacenter", "level").agg(F.sum("count").alias("count"))
    return out.withColumn("rate", per_second_rate("count", HOUR_S))


def window_error_counts(spark: SparkSession, folder: str, window_s: int = 60, slide_s: int = 10) -> DataFrame:
    """ERROR items per sliding window and host, for hosts with at least one."""
    counted = window_sums(timed_items(spark, folder), "t", ["host"], window_s, slide_s, {"errors": is_error().cast("int")})
    return counted.where(F.col("errors") >= 1)


def top_error_hosts_per_window(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    """The ``top`` hosts with the most ERROR items in each 60 s window sliding every 10 s.

    Ties go to the smaller host name in UTF-8 byte order, the null host last.
    The rank filter lets Spark keep only a partial top-k per window before the
    shuffle.
    """
    counted = window_error_counts(spark, folder)
    order = Window.partitionBy("window_start").orderBy(F.desc("errors"), F.asc_nulls_last("host"))
    ranked = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("window_start", "window_end", "rank", "host", "errors")


def alerting_windows(spark: SparkSession, folder: str, window_s: int = 60, slide_s: int = 10, threshold: float = 1.0) -> DataFrame:
    return backfill_error_alerts(spark, folder, window_s, slide_s, threshold)


def alert_runs(alerts: DataFrame, slide_s: int = 10) -> DataFrame:
    """Runs of a host's alerting windows with starts one slide apart, one row per run.

    Gaps and islands: within a run, slide number minus the run position is constant.
    Only alerting windows (already one row per host and slide at most) are ordered.
    """
    slide_no = (F.unix_micros("window_start") / F.lit(slide_s * 1_000_000)).cast("bigint")
    order = Window.partitionBy("host").orderBy("window_start")
    islands = alerts.withColumn("_run", slide_no - F.row_number().over(order))
    out = islands.groupBy("host", "_run").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("error_rate").alias("peak_error_rate"),
    )
    return out.select("host", "episode_start", "episode_end", "windows", "peak_error_rate")


def error_episodes(spark: SparkSession, folder: str, window_s: int = 60, slide_s: int = 10, threshold: float = 1.0) -> DataFrame:
    """Runs of a host's alerting windows with starts one slide apart, one row per incident."""
    return alert_runs(alerting_windows(spark, folder, window_s, slide_s, threshold), slide_s)


def host_alert_state(spark: SparkSession, folder: str, window_s: int = 60, slide_s: int = 10, threshold: float = 1.0) -> DataFrame:
    """One alert-state row per alerting host: first/last alerting window, count, peak and latest rate."""
    alerts = alerting_windows(spark, folder, window_s, slide_s, threshold)
    return alerts.groupBy("host").agg(
        F.min("window_end").alias("first_window_end"),
        F.max("window_end").alias("last_window_end"),
        F.count(F.lit(1)).alias("alert_windows"),
        F.max("error_rate").alias("peak_error_rate"),
        F.max_by("error_rate", "window_end").alias("last_error_rate"),
    )


def store_alert_state(state: DataFrame, path: str) -> None:
    """Merge rows of ``host_alert_state`` into the stored table at ``path``, keyed by host.

    A host's row is replaced only by a row whose last alerting window is at
    least as late, so rerunning over the same rows leaves the table unchanged.
    """
    upsert_state(state, path, ["host"], ["last_window_end", "alert_windows"])


def host_flapping_report(spark: SparkSession, folder: str, min_episodes: int = 3) -> DataFrame:
    """Hosts whose error episodes start and stop repeatedly: ``min_episodes`` or more starting in one UTC hour.

    A flapping host raises and clears alerts in quick succession, which one fixed
    threshold handles badly; this lists them per hour with their alerting windows
    and peak rate.
    """
    episodes = error_episodes(spark, folder)
    hourly = episodes.groupBy("host", floor_time("episode_start", HOUR_S).alias("hour")).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum("windows").alias("alert_windows"),
        F.max("peak_error_rate").alias("peak_error_rate"),
    )
    return hourly.where(F.col("episodes") >= min_episodes)
