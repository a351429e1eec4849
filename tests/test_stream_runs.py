"""Streaming runs over the stored captures: ingest equals the batch decode, monitors write both sinks."""

import datetime as dt
import json
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logpulse.operators.metrics import windowed_log_metrics
from logpulse.plans import fleet, topics
from logpulse.sources.tables import read_records
from logpulse.streaming import runs
from logpulse.streaming.fleet import start_fleet
from logpulse.streaming.monitor import FileSinks, record_items, windowed_stream_metrics
from logpulse.streaming.sources import RECORDS_SCHEMA, replay_files


@pytest.fixture(scope="module")
def in_four_files(spark, sf001):
    """The captured input in four files of mixed times, with the monitors beside it."""
    folder = tempfile.mkdtemp(prefix="logpulse-test-", dir="/tmp")
    records = spark.read.parquet(f"{sf001}/log_records.parquet")
    records.repartition(4, F.xxhash64("offset", "partition")).write.parquet(f"{folder}/log_records.parquet")
    spark.read.parquet(f"{sf001}/monitors.parquet").write.parquet(f"{folder}/monitors.parquet")
    return folder


def test_stream_ingest_equals_batch_ingest(spark, sf001, in_four_files):
    batch = topics.ingest_log_records(spark, sf001)
    for folder in (sf001, in_four_files):
        streamed = runs.stream_ingest_log_records(spark, folder)
        assert streamed.count() == batch.count() > 0
        assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_fleet_monitor_streams(spark, in_four_files):
    out = runs.stream_fleet_monitor(spark, in_four_files)
    valid = {r["monitor"] for r in fleet.runnable_monitors(spark, in_four_files, need_threshold=True).collect()}
    assert {r["monitor"] for r in out.select("monitor").distinct().collect()} == valid
    records = read_records(spark, in_four_files, "log_records").where(F.col("topic") == "applogs.main")
    items = record_items(records)
    closed = items.agg(F.max("t")).first()[0] - dt.timedelta(seconds=10)  # a stream returns no open windows
    batch = windowed_log_metrics(items, "t", 60, 10).where(F.col("window_end") <= F.lit(closed))
    counts = {(r["window_start"], r["host"], r["level"]): (r["count"], r["rate"]) for r in batch.collect()}
    streamed = {}
    for r in out.where((F.col("monitor") == "core-60s") & (F.col("sink") == "metrics")).collect():
        key, value = json.loads(bytes(r["key"])), json.loads(bytes(r["value"]))
        streamed[(r["window_start"], key["host"], key["level"])] = (value["count"], value["rate"])
    assert streamed == counts


def test_fleet_monitor_remembers_one_id_for_a_records_items_in_a_slide(spark, scratch):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def record(offset, *items):  # made-up input records for the test
        logs = [{"timesatmp": f"2024-01-01 00:{s // 60:02}:{s % 60:02}.5", "host": h, "level": "INFO"} for s, h in items]
        return (b"k", json.dumps({"items": logs}).encode(), "in", 0, offset, t0 + dt.timedelta(minutes=9), 0)

    first = record(1, (61, "a"), (85, "a"), (62, "b"), (69, "a"))
    spark.createDataFrame([first, first, record(2, (500, "c"))], RECORDS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in")
    names = "monitor kafka_broker_server input_kafka_topic out_kafka_topic alert_kafka_topic window_duration_sec slide_duration_sec alert_error_rate_thershold"
    monitors = spark.createDataFrame([("m", None, "in", "out", "alerts", "60", "10", "1")], ", ".join(f"{n} string" for n in names.split()))
    query = start_fleet(
        monitors, lambda topic: replay_files(spark, f"{scratch}/in", RECORDS_SCHEMA), lambda m: FileSinks(f"{scratch}/out"),
        f"{scratch}/ckpt", {"availableNow": True},
    )["m"]
    query.awaitTermination()
    ids = [op.numRowsUpdated for p in query.recentProgress for op in p.stateOperators if op.operatorName == "dedupe"]
    assert sum(ids) == 3 * 6  # two slides of the first record and one of the second, in six windows each
    found = {}
    for r in spark.read.parquet(f"{scratch}/out/metrics").collect():
        start = int((r["window_start"].astimezone(dt.timezone.utc) - t0).total_seconds())
        found[(start, json.loads(bytes(r["key"]))["host"])] = json.loads(bytes(r["value"]))["count"]
    seconds = {"a": (61, 85, 69), "b": (62,)}
    counts = {(w, h): sum(w <= s < w + 60 for s in times) for w in range(0, 100, 10) for h, times in seconds.items()}
    assert found == {k: n for k, n in counts.items() if n}


def test_late_item_counts_in_its_open_windows_with_and_without_dedupe(spark, scratch):
    at = lambda s: dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    batches = [[("a", at(100))], [("b", at(55)), ("b", at(55)), ("c", at(101))], [("d", at(900))]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "id string, t timestamp").coalesce(1).write.parquet(f"{scratch}/in/{i}")
        time.sleep(1.1)
    found = []
    for dedupe in (None, ["id"]):
        items = replay_files(spark, f"{scratch}/in/*", T.StructType().add("id", "string").add("t", "timestamp"), files_per_trigger=1)
        items = items.withColumn("host", F.col("id")).withColumn("level", F.lit("INFO"))
        name = f"late_{dedupe is not None}"
        stream = windowed_stream_metrics(items, 60, 10, 10, dedupe).writeStream.format("memory").queryName(name)
        stream.option("checkpointLocation", f"{scratch}/{name}").trigger(availableNow=True).start().awaitTermination()
        found.append({(r["window_start"], r["count"]) for r in spark.table(name).where("host = 'b'").collect()})
    assert len(found[0]) >= 2 and {c for _, c in found[0]} == {2}
    assert found[1] == {(w, 1) for w, _ in found[0]}


def test_topic_monitor_quarantines_and_publishes(spark, sf001, scratch):
    import os

    from logpulse.streaming.monitor import FileSinks, start_topic_monitor
    from logpulse.streaming.sources import replay_capture

    records = replay_capture(spark, sf001, glob="log_records.parquet").where(F.col("topic") == "applogs.main")
    run = os.path.join(scratch, "run")
    monitor, quarantine = start_topic_monitor(
        records, FileSinks(run), os.path.join(run, "rejects"), os.path.join(run, "ckpt"), trigger={"availableNow": True}
    )
    monitor.awaitTermination()
    quarantine.awaitTermination()
    assert spark.read.parquet(os.path.join(run, "metrics")).count() > 0
    reasons = {r["reason"] for r in spark.read.parquet(os.path.join(run, "rejects")).select("reason").distinct().collect()}
    assert "no_event_time" in reasons


def test_topic_monitor_refuses_window_not_multiple_of_slide(spark, sf001, scratch):
    import pytest as _pytest

    from logpulse.streaming.monitor import FileSinks, start_topic_monitor
    from logpulse.streaming.sources import replay_capture

    with _pytest.raises(ValueError):
        start_topic_monitor(replay_capture(spark, sf001, glob="log_records.parquet"), FileSinks(scratch), scratch, scratch, 25, 10)


def test_ingest_restart_writes_each_record_once(spark, scratch):
    import datetime as dt
    import os

    from logpulse.streaming.ingest import start_ingest
    from logpulse.streaming.sources import RECORDS_SCHEMA, replay_capture

    # Made-up input records for the test; record 1 is delivered again after the restart.
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    env = b'{"items":[{"timesatmp":"2024-01-01 00:00:01.5","host":"h","level":"INFO","text":"x"},{"host":"h2"}]}'

    def rec(offset, value=env):
        return (b"k", value, "applogs.main", 0, offset, t0 + dt.timedelta(seconds=offset), 0)

    src = os.path.join(scratch, "src")
    spark.createDataFrame([rec(1), rec(2, b"not json")], RECORDS_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "a"))
    run, ckpt = os.path.join(scratch, "run"), os.path.join(scratch, "ckpt")
    start_ingest(replay_capture(spark, src + "/*"), run, ckpt, trigger={"availableNow": True}).awaitTermination()
    behind = rec(3)[:5] + (t0 - dt.timedelta(hours=2), 0)
    spark.createDataFrame([rec(1), behind], RECORDS_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "b"))
    start_ingest(replay_capture(spark, src + "/*"), run, ckpt, trigger={"availableNow": True}).awaitTermination()
    items = spark.read.parquet(os.path.join(run, "items")).collect()
    assert sorted((r["offset"], r["position"]) for r in items) == [(1, 0), (1, 1), (3, 0), (3, 1)]
    rejects = spark.read.parquet(os.path.join(run, "rejects")).collect()
    assert [(r["offset"], r["reason"]) for r in rejects] == [(2, "not_json")]


def test_processing_time_monitor_drains_on_heartbeat(spark, scratch):
    import datetime as dt
    import os

    from logpulse.streaming.sources import RECORDS_SCHEMA

    # Made-up input records for the test: two good envelopes (one delivered twice) and a bad one.
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    one = b'{"items":[{"timesatmp":"2024-01-01 00:00:01.5","host":"h1","level":"ERROR","text":"a"}]}'
    two = b'{"items":[{"host":"h2","level":"INFO"},{"host":"h1","level":"ERROR"}]}'
    rows = [(b"k1", one, "applogs.main", 0, 1, t0, 0), (b"k1", one, "applogs.main", 0, 1, t0, 0),
            (b"k2", two, "applogs.main", 0, 2, t0, 0), (b"k3", b"oops", "applogs.main", 0, 3, t0, 0)]
    spark.createDataFrame(rows, RECORDS_SCHEMA).coalesce(1).write.parquet(os.path.join(scratch, "log_records.parquet"))
    out = runs.processing_time_stream_monitor(spark, scratch, window_s=4, slide_s=2, threshold=0.1)
    metrics = [r for r in out.collect() if r["sink"] == "metrics"]
    counts = {}
    for r in metrics:
        key = json.loads(bytes(r["key"]))
        counts[(key["host"], key["level"])] = counts.get((key["host"], key["level"]), 0) + json.loads(bytes(r["value"]))["count"]
    # Every item lands in window / slide = 2 processing-time windows, all of them emitted after input stopped.
    assert counts == {("h1", "ERROR"): 4, ("h2", "INFO"): 2}
    alerts = [r for r in out.collect() if r["sink"] == "alerts"]
    assert {bytes(r["key"]).decode() for r in alerts} == {"h1"}
