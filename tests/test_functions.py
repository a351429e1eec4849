"""Column functions: wire times, envelopes, record codecs and settings parsing, on rows built here."""

import struct

import pytest
from pyspark.sql import functions as F

from logpulse.functions.codecs import (
    bytes_to_double,
    double_to_bytes,
    metric_key,
    metric_value,
    parse_decimal_setting,
    parse_integer_setting,
)
from logpulse.functions.envelopes import envelope_check
from logpulse.functions.times import format_wire_time, parse_wire_time


def test_wire_time_round_trip(spark):
    texts = ["2026-03-02 12:00:05.0", "2026-03-02 12:00:05.1", "2026-03-02 12:00:05.05", "2026-03-02 12:00:05.12",
             "2026-03-02 12:00:05.005", "2026-03-02 12:00:05.123"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", format_wire_time(parse_wire_time("s")).alias("w")).collect()
    assert all(r["s"] == r["w"] for r in rows)


def test_wire_time_rejects_other_forms(spark):
    bad = ["2026-03-02T12:00:05.1Z", "2026-03-02 12:00:05.1 ", " 2026-03-02 12:00:05.1", "2026", "1772409605000",
           "2026-03-02 12:00:05", "2026-03-02 12:00:05.1234567", "2026-02-30 12:00:05.1", "", None]
    df = spark.createDataFrame([(t,) for t in bad], "s string")
    assert df.select(parse_wire_time("s").alias("t")).where(F.col("t").isNotNull()).count() == 0


def test_wire_time_cuts_micros_to_millis(spark):
    df = spark.createDataFrame([("2026-03-02 12:00:05.123456",), ("2026-03-02 12:00:05.000900",)], "s string")
    got = [r["w"] for r in df.select(format_wire_time(parse_wire_time("s")).alias("w")).collect()]
    assert got == ["2026-03-02 12:00:05.123", "2026-03-02 12:00:05.0"]


ENVELOPES = [
    (b'{"items":[{"timesatmp":"2024-01-01 00:00:00.0","host":"h","level":"INFO","text":"a"}]}', None, 1),
    (b'{"items":[]}', None, 0),
    (b'{"items":[{"host":7,"level":"error","x":1}]}', None, 1),
    (b'{"items":null}', "items_missing", None),
    (b"{}", "items_missing", None),
    (b'{"items":[null]}', "null_item", None),
    (b'{"items":[1]}', "null_item", None),
    (None, "null_value", None),
    (b"", "null_value", None),
    (b"not json", "not_json", None),
    (b'{"items":"x"}', "items_not_array", None),
    (b'[{"items":[]}]', "not_json", None),
    (b'{"items":[{"host":"a"', "not_json", None),
    (b"\xff\xfe{}", "not_json", None),
]


def test_envelope_check_reasons(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in ENVELOPES], "value binary")
    rows = df.select(envelope_check("value").alias("e")).collect()
    for (value, reason, n), row in zip(ENVELOPES, rows):
        assert row["e"]["reason"] == reason, value
        if n is not None:
            assert len(row["e"]["items"]) == n, value


def test_numeric_host_becomes_text(spark):
    df = spark.createDataFrame([(b'{"items":[{"host":7,"level":"error","x":1}]}',)], "value binary")
    item = df.select(envelope_check("value").alias("e")).first()["e"]["items"][0]
    assert item["host"] == "7" and item["timesatmp"] is None and item["level"] == "error"


def test_metric_record_json(spark):
    df = spark.createDataFrame([("host1", "ERROR", 60, 1.0), (None, "INFO", 1, 1 / 60)], "host string, level string, count bigint, rate double")
    rows = df.select(metric_key().alias("k"), metric_value().alias("v")).collect()
    assert bytes(rows[0]["k"]) == b'{"host":"host1","level":"ERROR"}'
    assert bytes(rows[0]["v"]) == b'{"count":60,"rate":1.0}'
    assert bytes(rows[1]["k"]) == b'{"host":null,"level":"INFO"}'
    assert bytes(rows[1]["v"]) == b'{"count":1,"rate":0.016666666666666666}'


@pytest.mark.parametrize(
    "value,hexed",
    [(2 / 3, "3FE5555555555555"), (1 / 3, "3FD5555555555555"), (61 * 1000.0 / 60000, "3FF0444444444444")],
)
def test_alert_value_bytes(spark, value, hexed):
    df = spark.createDataFrame([(value,)], "r double")
    assert bytes(df.select(double_to_bytes("r").alias("b")).first()["b"]).hex().upper() == hexed


def test_double_bytes_round_trip(spark):
    values = [0.0, -0.0, 1.0, -2.5, 1e-310, 5e-324, 1.7976931348623157e308, float("inf"), float("-inf"), 2.777777777777778e-4]
    df = spark.createDataFrame([(v,) for v in values], "r double")
    rows = df.select("r", bytes_to_double(double_to_bytes("r")).alias("back"), double_to_bytes("r").alias("b")).collect()
    for r in rows:
        assert struct.pack(">d", r["back"]) == struct.pack(">d", r["r"])
        assert bytes(r["b"]) == struct.pack(">d", r["r"])
    nan = spark.createDataFrame([(struct.pack(">d", float("nan")),), (b"\x00\x01\x02\x03",), (None,), (b"",)], "b binary")
    got = [r["d"] for r in nan.select(bytes_to_double("b").alias("d")).collect()]
    assert got[0] != got[0] and got[1:] == [None, None, None]


def test_settings_parsing(spark):
    df = spark.createDataFrame([(None,), ("60",), ("+60",), ("-5",), (" 120",), ("sixty",), ("",), ("1.0",)], "s string")
    got = [r["v"] for r in df.select(parse_integer_setting("s", 60).alias("v")).collect()]
    assert got == [60, 60, 60, -5, None, None, None, None]
    digits = [r["v"] for r in df.select(parse_integer_setting("s", 60, digits_only=True).alias("v")).collect()]
    assert digits == [60, 60, None, None, None, None, None, None]
    t = spark.createDataFrame([(None,), ("1.0",), (" 0.75 ",), ("-1",), ("2e-2",), (".5",), ("abc",), ("1.0.0",), ("",)], "s string")
    got = [r["v"] for r in t.select(parse_decimal_setting("s", 1.0).alias("v")).collect()]
    assert got == [1.0, 1.0, 0.75, -1.0, 0.02, 0.5, None, None, None]


def test_on_bad_fail_raises_and_flag_marks(spark):
    from logpulse.plans.topics import checked_records, flatten_items

    # Made-up records for the test: one good envelope, one truncated.
    good = spark.createDataFrame([(b'{"items":[{"host":"h","level":"INFO"}]}', "t", 0, 1)], "value binary, topic string, partition int, offset bigint")
    bad = spark.createDataFrame([(b'{"items":[{"host"', "t", 0, 2)], "value binary, topic string, partition int, offset bigint")
    assert flatten_items(checked_records(good, on_bad="fail")).count() == 1
    with pytest.raises(Exception, match="bad input envelope"):
        flatten_items(checked_records(bad, on_bad="fail")).collect()
    assert checked_records(bad).first()["_env"]["reason"] == "not_json"


def test_require_event_time(spark):
    import datetime as dt

    from logpulse.plans.archive_items import require_event_time

    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),), (None,)], "t timestamp")
    assert require_event_time(df).count() == 1
    with pytest.raises(Exception, match="without a usable event time"):
        require_event_time(df, on_bad="fail").collect()
