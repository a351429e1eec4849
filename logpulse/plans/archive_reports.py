"""Reports over the log archive: hosts, levels, clocks, repeats and envelopes.

These jobs look after the archive the monitors are replayed from: who sends,
with which level spellings and clocks, which rows are ingest repeats, and
whether envelopes arrived whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.columns import LOG_LEVELS, is_error
from logpulse.functions.times import HOUR_MICROS, epoch_micros, format_wire_time, seconds_between, utc_date
from logpulse.operators.sizing import broadcast_if_small
from logpulse.plans.archive_items import timed_items
from logpulse.sources.files import write_run_folder
from logpulse.sources.tables import LOG_ITEM_COLUMNS, read_hosts, read_log_items

# Leading or trailing white space by Unicode rules.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode_space(col) -> F.Column:
    return F.regexp_replace(col, _EDGE_SPACE, "")


def host_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per host value over the whole archive: volume, errors, time ranges, distinct levels."""
    items = timed_items(spark, folder)
    return items.groupBy("host").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_error()).alias("errors"),
        F.min("t").alias("first_event"),
        F.max("t").alias("last_event"),
        F.min("received").alias("first_received"),
        F.max("received").alias("last_received"),
        F.count_distinct("level").alias("levels"),
    )


def level_vocabulary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every level spelling with its volume and the proper level it maps to after trimming and upper-casing."""
    items = read_log_items(spark, folder)
    counted = items.groupBy("level").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("host").alias("hosts"))
    proper = F.array(*[F.lit(v) for v in LOG_LEVELS])
    normal = F.upper(strip_unicode_space(F.col("level")))
    return counted.select(
        "level",
        "rows",
        "hosts",
        F.coalesce(F.array_contains(proper, F.col("level")), F.lit(False)).alias("standard"),
        F.when(F.array_contains(proper, normal), normal).alias("normalized"),
    )


def unknown_hosts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Host values absent from the registry, with volume, arrival range and a likely registry match."""
    items = read_log_items(spark, folder)
    per_host = items.groupBy("host").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("received").alias("first_received"),
        F.max("received").alias("last_received"),
    )
    registry = read_hosts(spark, folder).select("host").where(F.col("host").isNotNull())
    unknown = per_host.join(broadcast_if_small(registry.distinct()), "host", "left_anti")
    folded = registry.groupBy(F.lower(F.col("host")).alias("_folded")).agg(F.min("host").alias("registry_match"))
    keyed = unknown.withColumn("_folded", F.lower(strip_unicode_space(F.col("host"))))
    out = keyed.join(broadcast_if_small(folded), "_folded", "left")
    return out.select("host", "rows", "first_received", "last_received", "registry_match")


def time_quality_by_host(spark: SparkSession, folder: str, tolerance_s: int = 60) -> DataFrame:
    """Per host: items without usable time, items late or ahead by more than ``tolerance_s``, worst lead."""
    items = timed_items(spark, folder)
    ahead_us = epoch_micros("t") - epoch_micros("received")
    tol = F.lit(tolerance_s * 1_000_000)
    return items.groupBy("host").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("t").isNull()).alias("no_time"),
        F.count_if(ahead_us < -tol).alias("late"),
        F.count_if(ahead_us > tol).alias("ahead"),
        F.max(seconds_between("t", "received")).alias("max_ahead_s"),
    )


def dedupe_archived_items(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct archive rows (all eight columns, nulls equal) with the number of copies of each."""
    items = read_log_items(spark, folder)
    return items.groupBy(*LOG_ITEM_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def write_archive_version(deduped: DataFrame, path: str) -> None:
    """Write the distinct rows (without ``copies``) as a new archive version folder."""
    write_run_folder(deduped.select(*LOG_ITEM_COLUMNS), path)


def envelope_integrity(spark: SparkSession, folder: str, max_items: int = 9) -> DataFrame:
    """Per envelope key: distinct items, positions held, batches, and whether the envelope is whole."""
    items = read_log_items(spark, folder).where(F.col("envelope_key").isNotNull()).distinct()
    per_env = items.groupBy("envelope_key").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("position").alias("positions"),
        F.max("position").alias("max_position"),
        F.min("position").alias("_min_position"),
        F.count_distinct("batch_id").alias("batches"),
    )
    complete = (
        (F.col("positions") == F.col("max_position") + 1)
        & (F.col("_min_position") == 0)
        & (F.col("items") == F.col("positions"))
        & (F.col("items") <= max_items)
    )
    return per_env.select(
        "envelope_key", "items", "positions", "max_position", "batches", F.coalesce(complete, F.lit(False)).alias("complete")
    )


def compact_archive_by_event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct archive rows with ``event_date``, the UTC date of their event time (null when unusable)."""
    items = timed_items(spark, folder)
    return items.select(*LOG_ITEM_COLUMNS, utc_date("t").alias("event_date")).distinct()


def write_compacted_archive(compacted: DataFrame, path: str) -> None:
    """One folder per event date plus one for rows without a date; replaces the output whole."""
    write_run_folder(compacted, path, partition_by="event_date")


def retired_hosts_logging(spark: SparkSession, folder: str) -> DataFrame:
    """Registered hosts still sending after their recorded retirement."""
    retired = read_hosts(spark, folder).where(F.col("retired").isNotNull()).select("host", "retired")
    items = read_log_items(spark, folder).select("host", "received")
    after = items.join(broadcast_if_small(retired), "host").where(F.col("received") > F.col("retired"))
    return after.groupBy("host", "retired").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("received").alias("first_received"),
        F.max("received").alias("last_received"),
    )


def silent_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """In-service registered hosts that sent nothing in an hour of the archive's arrival span.

    Each host's in-service hours are generated from its own row (no host x hour
    cross product beyond the answer's domain) and the hours with traffic are
    removed by an anti join.
    """
    items = read_log_items(spark, folder).select("host", "received")
    span = items.agg(F.min("received").alias("lo"), F.max("received").alias("hi")).first()
    if span["lo"] is None:
        return spark.createDataFrame([], "hour timestamp, host string")
    hour = F.lit(HOUR_MICROS)
    lo_us = epoch_micros(F.lit(span["lo"]))
    hi_us = epoch_micros(F.lit(span["hi"]))
    first_span = lo_us - F.pmod(lo_us, hour)
    last_span = hi_us - F.pmod(hi_us, hour)
    added = epoch_micros("added")
    first_in = added + F.pmod(-added, hour)  # first hour starting at or after ``added``
    retired_less = epoch_micros("retired") - hour
    last_in = retired_less - F.pmod(retired_less, hour)  # last hour ending at or before ``retired``
    hosts = read_hosts(spark, folder).select(
        "host",
        F.greatest(first_span, first_in).alias("_a"),
        F.least(last_span, F.coalesce(last_in, last_span)).alias("_b"),
    ).where(F.col("_a") <= F.col("_b"))
    host_hours = hosts.select("host", F.explode(F.sequence("_a", "_b", hour)).alias("_h"))
    active = items.select("host", (epoch_micros("received") - F.pmod(epoch_micros("received"), hour)).alias("_h")).distinct()
    silent = host_hours.join(active, ["host", "_h"], "left_anti")
    return silent.select(F.timestamp_micros("_h").alias("hour"), "host")


def stamp_wire_times(spark: SparkSession, folder: str) -> DataFrame:
    """Usable event times parsed and written back in wire form (cut to milliseconds)."""
    items = timed_items(spark, folder).where(F.col("t").isNotNull())
    return items.select("timesatmp", F.col("t").alias("ts"), format_wire_time("t").alias("wire"))
