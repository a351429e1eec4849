"""Kafka edges: source and sink options, and the record layouts written to topics."""

import pytest

from logpulse.plans import backfill, stream_replay
from logpulse.sources.files import kafka_writer_options
from logpulse.streaming.sources import RECORDS_SCHEMA, kafka_reader_options, read_topic


def test_reader_options_start_latest_and_cap_batches():
    opts = kafka_reader_options("b:9092", "applogs.main", max_offsets_per_trigger=50000)
    assert opts == {
        "kafka.bootstrap.servers": "b:9092",
        "subscribe": "applogs.main",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "50000",
    }


def test_writer_options_require_all_replicas():
    assert kafka_writer_options("b:9092", "alerts.main") == {
        "kafka.bootstrap.servers": "b:9092", "topic": "alerts.main", "kafka.acks": "all",
    }


def test_records_written_to_topics_are_binary_key_value(spark, sf001):
    for df in (backfill.backfill_metric_records(spark, sf001), backfill.backfill_alert_records(spark, sf001),
               stream_replay.monitor_input_topic(spark, sf001)):
        types = dict(df.dtypes)
        assert types["key"] == "binary" and types["value"] == "binary"


def test_capture_layout_matches_kafka_source():
    assert [f.name for f in RECORDS_SCHEMA] == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def test_missing_connector_is_reported(spark):
    try:
        read_topic(spark, "localhost:9", "applogs.main")
    except Exception as exc:  # the connector package is not on this classpath
        assert "kafka" in str(exc).lower()
    else:
        pytest.skip("a Kafka connector is installed")


def test_fleet_sinks_use_each_monitors_topics_and_broker(spark, sf001):
    from logpulse.sources.tables import read_monitors
    from logpulse.streaming.fleet import kafka_sinks_for, monitor_plan

    plan = {m["monitor"]: m for m in monitor_plan(read_monitors(spark, sf001))}
    assert "bad-ratio" not in plan and "bad-text" not in plan and "core-60s" in plan
    sinks = kafka_sinks_for("fallback:9092")(plan["core-60s"])
    assert sinks.topics == {"metrics": "metrics.main.60s", "alerts": "alerts.main.60s"}
    assert sinks.servers == "broker-a.example:9092"
    default = kafka_sinks_for("fallback:9092")(plan["edge-default"])
    assert default.servers == "fallback:9092"
