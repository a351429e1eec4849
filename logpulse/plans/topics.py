"""Jobs over captured Kafka topics: input envelopes, published metrics and published alerts.

Captures use Spark's Kafka source layout (``key, value, topic, partition,
offset, timestamp, timestampType``).  A row repeated with the same topic,
partition and offset is one record delivered twice and is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.functions.codecs import bytes_to_double, parse_decimal_setting, parse_integer_setting, utf8
from logpulse.functions.envelopes import envelope_json, with_envelope, with_json
from logpulse.functions.times import floor_time, parse_wire_time, utc_date
from logpulse.operators.sizing import broadcast_if_small
from logpulse.operators.state_tables import upsert_state
from logpulse.sources.files import write_run_folder
from logpulse.sources.tables import read_log_items, read_monitors, read_records, read_table

# ---------------------------------------------------------------- input envelopes


def checked_records(records: DataFrame, on_bad: str = "flag") -> DataFrame:
    """Records plus ``_env``: the envelope check (``reason`` null when good, ``items`` when good).

    ``on_bad="flag"`` keeps bad records, marked by their reason, for a rejects
    table; ``on_bad="fail"`` makes the job (or micro-batch) fail on the first
    bad record instead.
    """
    checked = with_envelope(records, "value", "_env")
    if on_bad == "fail":
        reason = F.col("_env.reason")
        failure = F.raise_error(F.concat(F.lit("bad input envelope: "), reason))
        return checked.withColumn("_env", F.when(reason.isNull(), F.col("_env")).otherwise(failure.cast(checked.schema["_env"].dataType)))
    if on_bad != "flag":
        raise ValueError("on_bad must be 'flag' or 'fail'")
    return checked


def flatten_items(checked: DataFrame, keep=("topic", "partition", "offset")) -> DataFrame:
    """One row per item of each good envelope, with ``position`` and the parsed event time ``ts``.

    Bad envelopes carry null items.  The outer explode and a filter on its
    output keep the optimizer from inferring a filter on the items below the
    JSON parse, which would parse each record again.
    """
    exploded = checked.select(*keep, F.posexplode_outer("_env.items").alias("position", "item"))
    exploded = exploded.where(F.col("position").isNotNull())
    return exploded.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        parse_wire_time("item.timesatmp").alias("ts"),
        *[F.col(f"item.{f}").alias(f) for f in ("timesatmp", "host", "level", "text")],
    )


def bad_records(checked: DataFrame, keep=("topic", "partition", "offset")) -> DataFrame:
    """Records whose envelope cannot be used, with the first failing reason.

    The reason is exploded from a zero- or one-element array instead of
    filtered, so the JSON parse is not repeated in a pushed-down filter.
    """
    reason = F.array_compact(F.array(F.col("_env.reason")))
    return checked.select(*keep, F.explode(reason).alias("reason"))


def ingest_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decode captured input records into the log table: one row per item of each good envelope."""
    return flatten_items(checked_records(read_records(spark, folder, "log_records")))


def quarantine_bad_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Captured input records whose envelope cannot be used, with the reason, for a rejects table."""
    return bad_records(checked_records(read_records(spark, folder, "log_records")))


def write_ingest(checked: DataFrame, items_path: str, rejects_path: str) -> None:
    """Write good items to the log table and bad records, with their reason, to a rejects table.

    Both folders are replaced whole, so rerunning the ingest of a capture never
    duplicates rows (the streaming ingest writes one folder per micro-batch instead).
    """
    checked = checked.persist()
    write_run_folder(flatten_items(checked), items_path)
    write_run_folder(bad_records(checked), rejects_path)
    checked.unpersist()


def input_topic_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and arrival minute: records, value bytes, items of good envelopes, bad records."""
    checked = checked_records(read_records(spark, folder, "log_records"))
    good = F.col("_env.reason").isNull()
    return checked.groupBy("topic", floor_time("timestamp", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("value_bytes"),
        F.sum(F.when(good, F.size("_env.items")).otherwise(0)).cast("bigint").alias("items"),
        F.count_if(~good).alias("bad_records"),
    )


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition of all captures: offset range held and offsets missing from it."""
    ids = None
    for name in ("log_records", "metric_records", "alert_records"):
        part = read_table(spark, folder, name).select("topic", "partition", "offset")
        ids = part if ids is None else ids.unionByName(part)
    held = ids.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("records"),
    )
    return held.withColumn("missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))


def pack_envelopes(items: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Items -> keyed envelope records ``key, value, n_items``: the inverse of decode and flatten.

    Items sharing a non-null ``key`` form one envelope, sorted by ``order``
    (nulls first); each row with a null key is an envelope alone.  Envelopes hold
    a handful of items, so collecting one envelope's items is bounded.
    """
    item = F.struct(F.struct(*order).alias("o"), F.struct("timesatmp", "host", "level", "text").alias("i"))
    keyed = items.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
    packed = keyed.agg(F.array_sort(F.collect_list(item)).alias("_items"))
    packed = packed.union(items.where(F.col(key).isNull()).select(F.col(key), F.array(item)))
    return packed.select(
        utf8("_key").alias("key"),
        utf8(envelope_json(F.transform("_items", lambda x: x["i"]))).alias("value"),
        F.size("_items").cast("int").alias("n_items"),
    )


def publish_archive_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct archived items packed back into keyed JSON envelopes, ready to publish to an input topic.

    Items of one envelope key are ordered by position, then text, host, level and wire time.
    """
    items = read_log_items(spark, folder).distinct()
    return pack_envelopes(items, "envelope_key", ["position", "text", "host", "level", "timesatmp"])


# ---------------------------------------------------------------- published alerts


def decoded_alerts(spark: SparkSession, folder: str) -> DataFrame:
    records = read_records(spark, folder, "alert_records")
    ok = F.coalesce(F.octet_length("value") == 8, F.lit(False))
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("host"),
        bytes_to_double("value").alias("error_rate"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("bad_value")).alias("status"),
    )


def decode_alert_records(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts topics decoded: host from the key, rate from the 8-byte double; other values flagged."""
    return decoded_alerts(spark, folder)


def usable_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return decoded_alerts(spark, folder).where(F.col("status") == "ok")


def write_decoded_alerts(decoded: DataFrame, table_path: str, rejects_path: str) -> None:
    """Write ok alerts to the alerts table and the other records to a rejects table (each replaced whole)."""
    decoded = decoded.persist()
    decoded.where(F.col("status") == "ok").drop("status").write.mode("overwrite").parquet(table_path)
    decoded.where(F.col("status") != "ok").write.mode("overwrite").parquet(rejects_path)
    decoded.unpersist()


def daily_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Published alerts per alerts topic, host and UTC day, with the peak rate."""
    alerts = usable_alerts(spark, folder)
    return alerts.groupBy("topic", "host", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"), F.max("error_rate").alias("peak_error_rate")
    )


def topic_slides(spark: SparkSession, folder: str, default_slide: int = 10) -> DataFrame:
    """Slide seconds per alerts topic from the monitor settings (digits only; unusable text -> default)."""
    monitors = read_monitors(spark, folder).where(F.col("alert_kafka_topic").isNotNull())
    slide = parse_integer_setting("slide_duration_sec", default_slide, digits_only=True)
    per_topic = monitors.groupBy(F.col("alert_kafka_topic").alias("topic")).agg(
        F.min_by(slide, F.col("monitor")).alias("slide_s")
    )
    return per_topic.select("topic", F.coalesce("slide_s", F.lit(default_slide)).alias("slide_s"))


def alert_episodes(spark: SparkSession, folder: str, default_slide: int = 10) -> DataFrame:
    """Published alerts grouped into episodes per topic and host: a gap over 1.5 slides starts a new one.

    Alerts less than 1.5 slides apart always share an episode, so they are first summed in
    time steps of that length.  Gaps and islands then order the steps of one topic and host, whose
    number is bounded by the time span, not by the number of alerts.  An alert without a timestamp
    is an episode alone.
    """
    alerts = usable_alerts(spark, folder)
    slides = broadcast_if_small(topic_slides(spark, folder, default_slide))
    alerts = alerts.join(slides, "topic", "left")
    longest_us = F.coalesce("slide_s", F.lit(default_slide)) * F.lit(1_500_000)
    step = F.floor(F.unix_micros("timestamp") / F.greatest(longest_us, F.lit(1)))
    alone = F.when(F.col("timestamp").isNull(), F.struct("partition", "offset"))
    steps = alerts.groupBy("topic", "host", longest_us.alias("_longest_us"), step.alias("_step"), alone.alias("_alone")).agg(
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.count(F.lit(1)).alias("_records"),
        F.max("error_rate").alias("_peak"),
    )
    order = Window.partitionBy("topic", "host").orderBy("_step", "_alone")
    gap_us = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(order))
    starts = steps.withColumn("_new", F.coalesce(gap_us > F.col("_longest_us"), F.lit(True)).cast("int"))
    numbered = starts.withColumn("_episode", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("topic", "host", "_episode").agg(
        F.min("_first").alias("episode_start"),
        F.max("_last").alias("episode_end"),
        F.sum("_records").alias("records"),
        F.max("_peak").alias("peak_error_rate"),
    ).drop("_episode")


# ---------------------------------------------------------------- published metrics


def _variant_kind(v, path):
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _string_or_null(v, path):
    kind = _variant_kind(v, path)
    return kind.isNull() | kind.isin("STRING", "VOID")


def decoded_metrics(records: DataFrame) -> DataFrame:
    """Metric records with ``host, level, count, rate, status`` read from their JSON key and value."""
    key_text = F.col("key").cast("string")
    value_text = F.col("value").cast("string")
    records = with_json(with_json(records, key_text, "_k"), value_text, "_vj")
    k = F.col("_k")
    v = F.col("_vj")
    key_ok = (
        F.is_valid_utf8(key_text)
        & key_text.rlike(r"^\s*\{")
        & k.isNotNull()
        & _string_or_null(k, "$.host")
        & _string_or_null(k, "$.level")
    )
    count_ok = _variant_kind(v, "$.count") == F.lit("BIGINT")
    rate_kind = _variant_kind(v, "$.rate")
    rate_ok = (rate_kind == F.lit("BIGINT")) | (rate_kind == F.lit("DOUBLE")) | rate_kind.startswith("DECIMAL")
    value_ok = F.is_valid_utf8(value_text) & value_text.rlike(r"^\s*\{") & v.isNotNull() & count_ok & rate_ok
    status = (
        F.when(F.coalesce(key_ok, F.lit(False)) & F.coalesce(value_ok, F.lit(False)), F.lit("ok"))
        .when(~F.coalesce(key_ok, F.lit(False)), F.lit("bad_key"))
        .otherwise(F.lit("bad_value"))
    )
    fields = F.struct(
        F.when(_variant_kind(k, "$.host") == "STRING", F.try_variant_get(k, "$.host", "string")).alias("host"),
        F.when(_variant_kind(k, "$.level") == "STRING", F.try_variant_get(k, "$.level", "string")).alias("level"),
        F.when(count_ok, F.try_variant_get(v, "$.count", "bigint")).alias("count"),
        F.when(rate_ok, F.try_variant_get(v, "$.rate", "double")).alias("rate"),
        status.alias("status"),
    )
    # Filters on these fields stay above the expansion of a one-element array, so they don't parse the JSON again.
    return records.select("topic", "partition", "offset", "timestamp", F.inline(F.array(fields)))


def topic_windows(spark: SparkSession, folder: str, default_window: int = 60) -> DataFrame:
    """Window seconds per metrics topic from the monitor settings (digits only)."""
    monitors = read_monitors(spark, folder).where(F.col("out_kafka_topic").isNotNull())
    window = parse_integer_setting("window_duration_sec", default_window, digits_only=True)
    return monitors.groupBy(F.col("out_kafka_topic").alias("topic")).agg(
        F.min_by(window, F.col("monitor")).alias("window_s")
    )


def decode_metric_records(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics topics decoded into typed rows, flagging malformed records and rates off the topic's window."""
    decoded = decoded_metrics(read_records(spark, folder, "metric_records"))
    windows = broadcast_if_small(topic_windows(spark, folder))
    joined = decoded.join(windows, "topic", "left")
    expected = F.col("count") * F.lit(1000.0) / (F.col("window_s") * F.lit(1000))
    usable_window = F.col("window_s") > 0
    matches = F.when((F.col("status") == "ok") & usable_window, F.col("rate") == expected)
    return joined.select(
        "topic", "partition", "offset", "timestamp", "host", "level", "count", "rate", "status",
        matches.alias("rate_matches"),
    )


def topic_thresholds(spark: SparkSession, folder: str, default_threshold: float = 1.0) -> DataFrame:
    """Alert threshold per metrics topic: the setting of the least-named monitor writing it."""
    monitors = read_monitors(spark, folder).where(F.col("out_kafka_topic").isNotNull())
    first = monitors.groupBy(F.col("out_kafka_topic").alias("topic")).agg(
        F.min_by(F.col("alert_error_rate_thershold"), F.col("monitor")).alias("_raw"),
        F.min_by(F.col("alert_error_rate_thershold").isNull(), F.col("monitor")).alias("_unset"),
    )
    thr = F.when(F.col("_unset"), F.lit(float(default_threshold))).otherwise(parse_decimal_setting("_raw", default_threshold))
    return first.select("topic", thr.alias("threshold"))


def alerts_from_metric_records(spark: SparkSession, folder: str) -> DataFrame:
    """ERROR metric records whose rate exceeds their monitor's threshold, one alert per record."""
    decoded = decoded_metrics(read_records(spark, folder, "metric_records"))
    key_usable = F.col("status") != "bad_key"
    errors = decoded.where(key_usable & (F.col("level") == "ERROR") & F.col("rate").isNotNull())
    thresholds = broadcast_if_small(topic_thresholds(spark, folder).where(F.col("threshold").isNotNull()))
    alerts = errors.join(thresholds, "topic").where(F.col("rate") > F.col("threshold"))
    return alerts.select("topic", "partition", "offset", "timestamp", "host", F.col("rate").alias("error_rate"))


def current_metrics_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Latest published metric per metrics topic, host and level (latest timestamp, then partition, offset)."""
    decoded = decoded_metrics(read_records(spark, folder, "metric_records")).where(F.col("status") == "ok")
    latest = F.max_by(
        F.struct("timestamp", "count", "rate"), F.struct("timestamp", "partition", "offset")
    )
    out = decoded.groupBy("topic", "host", "level").agg(latest.alias("_l"))
    return out.select("topic", "host", "level", "_l.timestamp", "_l.count", "_l.rate")


def store_current_metrics(latest: DataFrame, path: str) -> None:
    """Merge rows of ``current_metrics_from_topic`` into the stored table at ``path``; newer rows there stay."""
    upsert_state(latest, path, ["topic", "host", "level"], ["timestamp"])


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Copies delivered more than once, per capture, topic and arrival hour.

    Rows equal in topic, partition and offset are one record delivered again by
    an at-least-once capture.  ``rows`` counts what was captured, ``records``
    the distinct records, ``redelivered`` the extra copies.
    """
    parts = None
    for name in ("log_records", "metric_records", "alert_records"):
        part = read_table(spark, folder, name).select(
            F.lit(name).alias("capture"), "topic", "partition", "offset", "timestamp"
        )
        parts = part if parts is None else parts.unionByName(part)
    per_record = parts.groupBy("capture", "topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("timestamp").alias("_first")
    )
    out = per_record.groupBy("capture", "topic", floor_time("_first", 3600).alias("hour")).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("records")
    )
    return out.withColumn("redelivered", F.col("rows") - F.col("records"))
