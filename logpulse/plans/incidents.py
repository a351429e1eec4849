"""Error incidents over the archive and the items kept from hours in which hosts kept failing.

A host alerts in a sliding window whose ERROR items per second exceed a threshold.  All jobs here start from those
windows, so raw items are counted once and only alerting windows are ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.functions.times import epoch_micros, parse_wire_time
from logpulse.operators.metrics import windowed_error_alerts
from logpulse.operators.sizing import broadcast_if_small
from logpulse.plans.backfill import alert_runs
from logpulse.sources.tables import read_hosts, read_log_items, read_table

THRESHOLDS = (0.25, 0.5, 1.0, 2.0, 5.0)
# Length of the time pieces in which items and incidents of a host are brought together.
PIECE_US = 600_000_000


def all_items(spark: SparkSession, folder: str) -> DataFrame:
    """The archive and the kept incidents together, with event time ``t``."""
    items = read_log_items(spark, folder).unionByName(read_table(spark, folder, "incident_items"))
    return items.withColumn("t", parse_wire_time("timesatmp"))


def compare_thresholds(alerts: DataFrame, thresholds: Sequence[float], window_s: int = 60, slide_s: int = 10) -> DataFrame:
    """Per threshold and host: alerts, runs of alerts, and seconds in alert.

    ``alerts`` has the windows above the lowest threshold, with their ``error_rate``; they are read once for all.
    """
    rows = alerts.select("host", epoch_micros("window_start").alias("start"), "error_rate", F.explode(F.array(*map(F.lit, thresholds))).alias("threshold"))
    rows = rows.where("error_rate > threshold")
    since = F.col("start") - F.lag("start").over(Window.partitionBy("threshold", "host").orderBy("start"))
    rows = rows.withColumn("since", F.coalesce((since / 1_000_000).cast("bigint"), F.lit(window_s).cast("bigint")))
    first = F.lag("start").over(Window.partitionBy("threshold", "host").orderBy("start")).isNull()
    rows = rows.withColumn("opens", first | (F.col("since") > slide_s))
    # A window adds the time since the last one began, or all of its own where they don't overlap.
    return rows.groupBy("threshold", "host").agg(
        F.count("*").alias("alerts"), F.count_if("opens").alias("episodes"), F.sum(F.least("since", F.lit(window_s))).cast("bigint").alias("alerting_s")
    )


def alert_threshold_tuning(
    spark: SparkSession, folder: str, thresholds: Sequence[float] = THRESHOLDS, window_s: int = 60, slide_s: int = 10
) -> DataFrame:
    """Each host's alerts, incidents and time in alert at several thresholds, to choose one."""
    thresholds = sorted({float(x) for x in thresholds})
    alerts = windowed_error_alerts(all_items(spark, folder), "t", window_s, slide_s, thresholds[0])
    return compare_thresholds(alerts, thresholds, window_s, slide_s)


def datacenter_incidents(spark: SparkSession, folder: str, window_s: int = 60, slide_s: int = 10, threshold: float = 1.0) -> DataFrame:
    """Stretches of time in which hosts of a datacenter alert without a gap: which failed together, and which first."""
    alerts = windowed_error_alerts(all_items(spark, folder), "t", window_s, slide_s, threshold)
    registry = broadcast_if_small(read_hosts(spark, folder).select("host", "datacenter"))
    alerts = alerts.join(registry, "host").select("datacenter", "host", "window_start", "window_end")
    # Only the distinct window starts of a datacenter are ordered.
    order = Window.partitionBy("datacenter").orderBy("window_start")
    starts = alerts.select("datacenter", "window_start").distinct()
    apart = epoch_micros("window_start") - epoch_micros(F.lag("window_start").over(order)) > window_s * 1_000_000
    starts = starts.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int"))
    starts = starts.withColumn("incident", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("opens")
    first = F.min(F.struct("window_start", "host"))
    return (
        alerts.join(starts, ["datacenter", "window_start"])
        .groupBy("datacenter", "incident")
        .agg(first["window_start"].alias("incident_start"), F.max("window_end").alias("incident_end"), F.count_distinct("host").alias("hosts"), first["host"].alias("first_host"))
        .drop("incident")
    )


def incident_context(
    spark: SparkSession, folder: str, before_s: int = 900, window_s: int = 60, slide_s: int = 10, threshold: float = 1.0
) -> DataFrame:
    """What each host logged from ``before_s`` seconds before its error incidents until their end."""
    items = all_items(spark, folder)
    runs = alert_runs(windowed_error_alerts(items, "t", window_s, slide_s, threshold), slide_s)
    begin, end = epoch_micros("episode_start") - before_s * 1_000_000, epoch_micros("episode_end")
    runs = runs.select(F.col("host").alias("failing"), F.col("episode_start").alias("incident_start"), begin.alias("begin"), end.alias("end"))
    # An item meets an incident in the one piece of time that holds the item, so a busy host is spread over its pieces.
    pieces = F.sequence(F.floor(F.col("begin") / PIECE_US), F.floor((F.col("end") - 1) / PIECE_US))
    runs = broadcast_if_small(runs.select("*", F.explode(pieces).alias("near")))
    rows = items.select("host", F.col("t").alias("event_time"), "level", "text", "received", epoch_micros("t").alias("us"))
    rows = rows.withColumn("piece", F.floor(F.col("us") / PIECE_US))
    met = F.col("host").eqNullSafe(F.col("failing")) & (F.col("piece") == F.col("near")) & (F.col("us") >= F.col("begin")) & (F.col("us") < F.col("end"))
    return rows.join(runs, met).select("host", "incident_start", "event_time", "level", "text", "received")
