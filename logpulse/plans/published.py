"""Jobs over what the monitors published: its history by window, how late it came, and what never came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.codecs import bytes_to_double, parse_decimal_setting, parse_integer_setting
from logpulse.functions.columns import is_error
from logpulse.functions.times import MICROS_PER_SECOND, epoch_micros, seconds_between
from logpulse.operators.sizing import broadcast_if_small
from logpulse.plans.fleet import DEFAULT_SLIDE_S, DEFAULT_THRESHOLD, DEFAULT_WINDOW_S
from logpulse.plans.topics import decoded_metrics
from logpulse.sources.files import write_by_date
from logpulse.sources.tables import read_monitors, read_records, read_table


def topic_monitors(monitors: DataFrame) -> DataFrame:
    """The monitor behind each metrics topic, with its window and slide in seconds (null where they can't be used).

    Of several monitors that write to one topic, the one with the least name counts.
    """
    window = parse_integer_setting("window_duration_sec", DEFAULT_WINDOW_S, digits_only=True)
    slide = parse_integer_setting("slide_duration_sec", DEFAULT_SLIDE_S, digits_only=True)
    first = F.min(F.struct("monitor", window.alias("window_s"), slide.alias("slide_s"))).alias("first")
    topics = monitors.where(F.col("out_kafka_topic").isNotNull()).groupBy(F.col("out_kafka_topic").alias("topic")).agg(first)
    return topics.select("topic", "first.*")


def published_metrics_history(spark: SparkSession, folder: str) -> DataFrame:
    """Published metrics with the monitor and window that their records don't name.

    A record belongs to the last window that ended by its timestamp.  Records repeated for a window leave the latest.
    """
    monitors = topic_monitors(read_monitors(spark, folder)).where("window_s > 0 AND slide_s > 0 AND window_s % slide_s = 0")
    usable = decoded_metrics(read_records(spark, folder, "metric_records")).where("status = 'ok'")
    rows = usable.join(broadcast_if_small(monitors), "topic")
    us = epoch_micros("timestamp")
    rows = rows.withColumn("end", us - F.pmod(us, F.col("slide_s") * MICROS_PER_SECOND))
    latest = F.max_by(F.struct("count", "rate"), F.struct("timestamp", "partition", "offset")).alias("latest")
    rows = rows.groupBy("monitor", "window_s", "end", "host", "level").agg(latest)
    start = F.timestamp_micros(F.col("end") - F.col("window_s") * MICROS_PER_SECOND)
    return rows.select("monitor", start.alias("window_start"), F.timestamp_micros("end").alias("window_end"), "host", "level", "latest.*")


def store_history(history: DataFrame, path: str) -> None:
    """Write the history by the date of the window's end; a rerun replaces the dates that it holds."""
    write_by_date(history, path, time_col="window_end")


def monitor_lag_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Windows of which a monitor published records more than one slide after their end."""
    monitors = topic_monitors(read_monitors(spark, folder)).where("slide_s > 0").select("topic", "monitor", F.col("slide_s").alias("bound_s"))
    records = read_records(spark, folder, "windowed_metric_records").where(F.col("window_end").isNotNull())
    rows = records.select("topic", "window_end", seconds_between("timestamp", "window_end").alias("lag_s")).join(broadcast_if_small(monitors), "topic")
    windows = rows.groupBy("monitor", "window_end", "bound_s").agg(
        F.count("*").alias("records"), F.count_if(F.col("lag_s") > F.col("bound_s")).alias("late_records"), F.max("lag_s").alias("max_lag_s")
    )
    return windows.where("late_records > 0").select("monitor", "window_end", "bound_s", "records", "late_records", "max_lag_s")


def lost_records(metrics: DataFrame, alerts: DataFrame, monitors: DataFrame, lateness_s: int = 60) -> DataFrame:
    """Windows of which a monitor published an alert without its metrics record, or a high rate without its alert.

    ``metrics`` and ``alerts`` are records of all monitors' topics, both bounded or both streams.  A record belongs to
    the last window that ended by its timestamp.  ``missing`` is ``metric`` or ``alert``, ``error_rate`` the highest
    rate that was published.  On streams a window is judged once, when both are ``lateness_s`` past the time in which its
    records come, so a topic that falls silent holds the reports back.  Copies of a record change nothing.
    """
    slide = parse_integer_setting("slide_duration_sec", DEFAULT_SLIDE_S, digits_only=True)
    threshold = parse_decimal_setting("alert_error_rate_thershold", DEFAULT_THRESHOLD)
    owners = monitors.select("monitor", "out_kafka_topic", "alert_kafka_topic", slide.alias("slide_s"), threshold.alias("threshold"))
    owners = owners.where("slide_s > 0 AND threshold IS NOT NULL")
    longest = owners.agg(F.max("slide_s")).first()[0] or 0

    def by_window(rates: DataFrame, topic: str) -> DataFrame:
        rows = rates.join(broadcast_if_small(owners.withColumn("topic", F.col(topic))), "topic")
        step = F.col("slide_s") * MICROS_PER_SECOND
        end = epoch_micros("timestamp") - F.pmod(epoch_micros("timestamp"), step)
        rows = rows.select(
            "monitor", "threshold", "host", "measured", "alerted", F.timestamp_micros(end).alias("window_end"), F.timestamp_micros(end + step).alias("over")
        )
        return rows.withWatermark("over", f"{longest + lateness_s} seconds")

    none = F.lit(None).cast("double")
    usable = (F.col("status") != "bad_key") & is_error()
    measured = decoded_metrics(metrics).select("topic", "timestamp", "host", F.when(usable, F.col("rate")).alias("measured"), none.alias("alerted"))
    alerted = alerts.select("topic", "timestamp", F.col("key").cast("string").alias("host"), none.alias("measured"), bytes_to_double("value").alias("rate"))
    alerted = alerted.select("topic", "timestamp", "host", "measured", F.when(~F.isnan("rate"), F.col("rate")).alias("alerted"))
    # Rows without a usable rate stay until they are grouped, since they move a stream's watermark too.
    rows = by_window(measured, "out_kafka_topic").union(by_window(alerted, "alert_kafka_topic"))
    windows = rows.groupBy("monitor", "threshold", "over", "window_end", "host").agg(F.max("measured").alias("measured"), F.max("alerted").alias("alerted"))
    missing = F.when(F.col("measured").isNull() & F.col("alerted").isNotNull(), "metric").when(
        F.col("alerted").isNull() & (F.col("measured") > F.col("threshold")), "alert"
    )
    found = windows.select("monitor", "window_end", "host", missing.alias("missing"), F.coalesce("alerted", "measured").alias("error_rate"))
    return found.where(F.col("missing").isNotNull())


def lost_monitor_records(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics records and alerts that monitors, which send without retries, lost; see ``lost_records``."""
    return lost_records(read_table(spark, folder, "metric_records"), read_table(spark, folder, "alert_records"), read_monitors(spark, folder))
