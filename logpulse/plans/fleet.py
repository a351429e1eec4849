"""Monitor settings and the fleet of monitors run as one job.

Each ``monitors`` row is the raw environment text of one monitoring job: its
input, metrics and alerts topics, window, slide and alert threshold.  Settings
are validated with column expressions; every valid monitor then runs over its
input topic in a single plan: items are parsed once, joined to the (small)
monitor table by topic, and windowed with each row's own window and slide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.codecs import parse_decimal_setting, parse_integer_setting
from logpulse.functions.columns import is_error, per_second_rate
from logpulse.functions.times import MICROS_PER_SECOND, epoch_micros, floor_time
from logpulse.operators.sizing import broadcast_if_small
from logpulse.plans.topics import checked_records, flatten_items
from logpulse.sources.files import write_run_folder
from logpulse.sources.tables import read_monitors, read_records

DEFAULT_WINDOW_S = 60
DEFAULT_SLIDE_S = 10
DEFAULT_THRESHOLD = 1.0

# Reasons a monitor cannot run, in the order they are checked.
SETTING_FAILURES = (
    "window_unparsable",
    "slide_unparsable",
    "threshold_unparsable",
    "window_not_positive",
    "slide_not_positive",
    "slide_exceeds_window",
    "window_not_multiple",
)


def resolved_settings(monitors: DataFrame, digits_only: bool = False) -> DataFrame:
    """Monitors with ``window_s, slide_s, threshold`` resolved (defaults for nulls) and ``valid, reason``."""
    w = parse_integer_setting("window_duration_sec", DEFAULT_WINDOW_S, digits_only)
    s = parse_integer_setting("slide_duration_sec", DEFAULT_SLIDE_S, digits_only)
    thr = parse_decimal_setting("alert_error_rate_thershold", DEFAULT_THRESHOLD)
    out = monitors.withColumn("window_s", w).withColumn("slide_s", s).withColumn("threshold", thr)
    wc, sc = F.col("window_s"), F.col("slide_s")
    reason = (
        F.when(wc.isNull(), F.lit("window_unparsable"))
        .when(sc.isNull(), F.lit("slide_unparsable"))
        .when(F.col("threshold").isNull(), F.lit("threshold_unparsable"))
        .when(wc <= 0, F.lit("window_not_positive"))
        .when(sc <= 0, F.lit("slide_not_positive"))
        .when(sc > wc, F.lit("slide_exceeds_window"))
        .when(F.pmod(wc, sc) != 0, F.lit("window_not_multiple"))
    )
    return out.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def monitor_settings_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each monitor's settings resolved and validated, with the first reason it cannot run."""
    settings = resolved_settings(read_monitors(spark, folder))
    return settings.select("monitor", "window_s", "slide_s", "threshold", "valid", "reason")


def runnable_monitors(spark: SparkSession, folder: str, need_threshold: bool) -> DataFrame:
    """Monitors that can run: window and slide digits only, slide positive and dividing the window."""
    settings = resolved_settings(read_monitors(spark, folder), digits_only=True)
    ok = F.col("window_s").isNotNull() & F.col("slide_s").isNotNull() & (F.col("window_s") > 0) & (F.col("slide_s") > 0)
    ok = ok & (F.col("slide_s") <= F.col("window_s")) & (F.pmod(F.col("window_s"), F.col("slide_s")) == 0)
    if need_threshold:
        ok = ok & F.col("threshold").isNotNull()
    return settings.where(ok & F.col("input_kafka_topic").isNotNull()).select(
        "monitor", F.col("input_kafka_topic").alias("topic"), "window_s", "slide_s", "threshold"
    )


def monitored_items(spark: SparkSession, folder: str, need_threshold: bool) -> DataFrame:
    """Item counts ``n`` per topic, second, host and level, one copy per monitor reading that topic.

    Windows and slides are whole seconds, so counting before copying loses nothing.
    """
    items = flatten_items(checked_records(read_records(spark, folder, "log_records")), keep=("topic",))
    items = items.where(F.col("ts").isNotNull()).groupBy("topic", floor_time("ts", 1).alias("ts"), "host", "level").agg(F.count("*").alias("n"))
    monitors = broadcast_if_small(runnable_monitors(spark, folder, need_threshold))
    return items.join(monitors, "topic")


def fleet_window_sums(items: DataFrame, keys, weights) -> DataFrame:
    """Per monitor, window and key, sums of ``weights`` with each monitor's own window and slide.

    Pane plan with column-valued slides: rows are summed per slide-long pane,
    then each pane sum is spread over the ``window_s / slide_s`` windows holding it.
    """
    slide_us = F.col("slide_s") * F.lit(MICROS_PER_SECOND)
    us = epoch_micros("ts")
    group = ["monitor", "window_s", "slide_s", "threshold"]
    panes = items.groupBy(*group, (us - F.pmod(us, slide_us)).alias("pane_us"), *keys).agg(
        *[F.sum(w).alias(n) for n, w in weights.items()]
    )
    spread = panes.select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr("window_s div slide_s") - 1)).alias("_k")
    )
    spread = spread.withColumn("_start", F.col("pane_us") - F.col("_k") * slide_us)
    out = spread.groupBy(*group, "_start", *keys).agg(*[F.sum(n).alias(n) for n in weights])
    return out.withColumn("window_start", F.timestamp_micros("_start")).withColumn(
        "window_end", F.timestamp_micros(F.col("_start") + F.col("window_s") * F.lit(MICROS_PER_SECOND))
    )


def fleet_windowed_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid monitor's windowed metrics over its input topic."""
    items = monitored_items(spark, folder, need_threshold=False)
    out = fleet_window_sums(items, ["host", "level"], {"count": F.col("n")})
    return out.select(
        "monitor", "window_start", "window_end", "host", "level", "count",
        per_second_rate("count", F.col("window_s")).alias("rate"),
    )


def fleet_error_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid monitor's error-rate alerts over its input topic, each with its own threshold."""
    items = monitored_items(spark, folder, need_threshold=True)
    out = fleet_window_sums(items, ["host"], {"n": F.when(is_error(), F.col("n")).otherwise(0)})
    out = out.withColumn("error_rate", per_second_rate("n", F.col("window_s")))
    out = out.where((F.col("n") >= 1) & (F.col("error_rate") > F.col("threshold")))
    return out.select("monitor", "window_start", "window_end", "host", "error_rate")


def write_per_monitor(results: DataFrame, path: str) -> None:
    """Write each monitor's results to its own folder (``monitor=<name>``), replacing the run whole."""
    write_run_folder(results, path, partition_by="monitor")
