"""Inputs that are nearly right: text after a JSON object, settings with a line end, repeated clock hours."""

import datetime as dt

from pyspark.sql import functions as F

from logpulse.functions.codecs import parse_integer_setting
from logpulse.functions.envelopes import with_envelope
from logpulse.functions.times import format_wire_time
from logpulse.plans.anomalies import adaptive_alert_thresholds
from logpulse.plans.topics import pack_envelopes
from logpulse.sources.synthetic import generate_records, numbered_hosts


def test_only_one_json_object_is_an_envelope(spark):
    good = ['{"items":[]}', ' {"items":[{"host":"h"}]}\n']
    bad = ['{"items":[]} xyz', '{"items":[]}{"items":[]}', '{"items":[]}}', '{"items":[]},1', '{"items":[]}]', '{"items":[]', "[]"]
    rows = spark.createDataFrame([(i, bytearray(v.encode())) for i, v in enumerate(good + bad)], "i int, value binary")
    reasons = [r.reason for r in with_envelope(rows).orderBy("i").select("_env.reason").collect()]
    assert reasons == [None] * len(good) + ["not_json"] * len(bad)


def test_settings_end_with_their_digits(spark):
    rows = spark.createDataFrame([("60",), ("60\n",), (None,)], "s string").select(parse_integer_setting("s", 7).alias("v")).collect()
    assert [r.v for r in rows] == [60, None, 7]


def test_wire_times_in_a_repeated_clock_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = [dt.datetime(2026, 11, 1, h, 30, tzinfo=dt.timezone.utc) for h in (5, 6)] + [dt.datetime(1969, 12, 31, 23, 59, 59, 120000, dt.timezone.utc)]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = spark.createDataFrame([(int(t.timestamp() * 1000),) for t in times], "ms long").select(format_wire_time(F.timestamp_millis("ms")).alias("w"))
        assert [r.w for r in rows.collect()] == ["2026-11-01 05:30:00.0", "2026-11-01 06:30:00.0", "1969-12-31 23:59:59.12"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_items_without_envelope_key_stay_apart(spark):
    rows = [(None, 0, "t", "h", "INFO", "x")] * 2 + [("k", 1, "t", "h", "INFO", "y"), ("k", 0, "t", "h", "INFO", "x")]
    items = spark.createDataFrame(rows, "envelope_key string, position int, timesatmp string, host string, level string, text string")
    assert sorted(r.n_items for r in pack_envelopes(items, "envelope_key", ["position"]).collect()) == [1, 1, 2]


def test_large_registries_are_numbered_without_gaps(spark):
    hosts = spark.range(150_000).select(F.concat(F.lit("h"), "id").alias("host"))
    span = numbered_hosts(hosts).agg(F.min("number"), F.max("number"), F.count_distinct("number")).first()
    assert tuple(span) == (0, 149_999, 150_000)
    assert generate_records(spark, hosts, 30).count() == 30


def test_forecast_covers_hours_without_errors(spark, scratch):
    start = dt.datetime(2024, 1, 1)
    times = [start + dt.timedelta(seconds=10 * i) for i in range(360)] + [start + dt.timedelta(hours=5, seconds=i) for i in range(5)]
    rows = [(t.strftime("%Y-%m-%d %H:%M:%S.0"), "h", "ERROR") for t in times]
    spark.createDataFrame(rows, "timesatmp string, host string, level string").write.parquet(f"{scratch}/log_items.parquet")
    found = adaptive_alert_thresholds(spark, scratch, min_errors=5, sigmas=0.0).where(F.col("window_start") >= F.lit(start + dt.timedelta(hours=4))).collect()
    expected = {r.window_start: round(r.expected, 6) for r in found}
    assert expected[start + dt.timedelta(hours=4, minutes=59, seconds=30)] == 1.5
    assert expected[start + dt.timedelta(hours=5)] == 1.2
