"""Structured Streaming jobs agree with the replayed-archive batch jobs, across restarts."""

import json
import os
import shutil
import struct

import pytest
from pyspark.sql import functions as F

from logpulse.operators.replay import Replay, prefix_max_before
from logpulse.operators.state_tables import read_state
from logpulse.plans import stream_replay
from logpulse.streaming.monitor import FileSinks, event_time_items, start_monitor
from logpulse.streaming.sources import replay_archive
from logpulse.streaming.status import start_status_upsert
from tests.fixtures import write_archive

THRESHOLD = 0.02


class LiveReplay(Replay):
    """Late rows judged as a running stream does: by the watermark of the batch before."""

    def latest_before(self, per_batch):
        earlier = super().latest_before(per_batch).withColumnRenamed("_before_us", "_current_us")
        return prefix_max_before(earlier, self.batch_col, "_current_us", "_before_us")


@pytest.fixture()
def live_rule(monkeypatch):
    monkeypatch.setattr(stream_replay, "Replay", LiveReplay)


def _decode(rows, sink):
    out = set()
    for r in rows:
        if sink == "metrics":
            k, v = json.loads(bytes(r["key"])), json.loads(bytes(r["value"]))
            out.add((r["window_start"], k["host"], k["level"], v["count"], v["rate"]))
        else:
            host = None if r["key"] is None else bytes(r["key"]).decode()
            out.add((r["window_start"], host, struct.unpack(">d", bytes(r["value"]))[0]))
    return out


def _stream_monitor(spark, folder, run, ckpt):
    items = event_time_items(replay_archive(spark, os.path.join(folder, "batches"), files_per_trigger=1))
    q = start_monitor(items, FileSinks(run), ckpt, 60, 10, THRESHOLD, lateness_s=10, trigger={"availableNow": True})
    q.awaitTermination()


def _read_sink(spark, run, sink):
    path = os.path.join(run, sink)
    if not os.path.exists(path):
        return []
    return spark.read.parquet(path).collect()


def test_monitor_stream_equals_replay(spark, scratch, live_rule):
    write_archive(spark, scratch)
    run, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _stream_monitor(spark, scratch, run, ckpt)
    expected = stream_replay.stream_monitor_archive(spark, scratch, threshold=THRESHOLD).collect()
    for sink in ("metrics", "alerts"):
        want = _decode([r for r in expected if r["sink"] == sink], sink)
        got = _decode(_read_sink(spark, run, sink), sink)
        assert got == want, sink
        assert want, sink


def test_monitor_restart_neither_loses_nor_repeats(spark, scratch, live_rule):
    write_archive(spark, scratch)
    batches_dir = os.path.join(scratch, "batches")
    held = os.path.join(scratch, "held")
    os.makedirs(held)
    late_files = sorted(os.listdir(batches_dir))[3:]
    for f in late_files:
        shutil.move(os.path.join(batches_dir, f), os.path.join(held, f))
    run, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _stream_monitor(spark, scratch, run, ckpt)
    first = _read_sink(spark, run, "metrics")
    for f in late_files:
        shutil.move(os.path.join(held, f), os.path.join(batches_dir, f))
    _stream_monitor(spark, scratch, run, ckpt)
    rows = spark.read.parquet(os.path.join(run, "metrics")).collect()
    assert len(first) < len(rows)
    keys = [(r["window_start"], bytes(r["key"])) for r in rows]
    assert len(keys) == len(set(keys))
    expected = stream_replay.stream_monitor_archive(spark, scratch, threshold=THRESHOLD).where(F.col("sink") == "metrics")
    assert _decode(rows, "metrics") == _decode(expected.collect(), "metrics")


def test_status_upsert_stream_equals_replay(spark, scratch, live_rule):
    write_archive(spark, scratch)
    items = event_time_items(replay_archive(spark, os.path.join(scratch, "batches"), files_per_trigger=1))
    table, ckpt = os.path.join(scratch, "status"), os.path.join(scratch, "ckpt")
    q = start_status_upsert(items, table, ckpt, trigger={"availableNow": True})
    q.awaitTermination()
    got = {tuple(r) for r in read_state(spark, table).collect()}
    want = {tuple(r) for r in stream_replay.stream_host_status_upsert(spark, scratch).collect()}
    assert got == want and want


def test_running_stream_counts_rows_the_replay_drops(spark, scratch, monkeypatch):
    write_archive(spark, scratch)
    current = {tuple(r) for r in stream_replay.stream_log_metrics(spark, scratch).collect()}
    monkeypatch.setattr(stream_replay, "Replay", LiveReplay)
    previous = {tuple(r) for r in stream_replay.stream_log_metrics(spark, scratch).collect()}
    assert current != previous
    # host3's item at 00:00:05 is late under the current batch's watermark only.
    assert not any(r[2] == "host3" for r in current)
    assert any(r[2] == "host3" for r in previous)


def test_replay_drops_late_rows_per_window(spark, scratch):
    write_archive(spark, scratch)
    late = {}
    for r in stream_replay.late_items_report(spark, scratch).collect():
        late[(r["host"], r["level"])] = late.get((r["host"], r["level"]), 0) + r["dropped"]
    # host3's item at 00:00:05 arrives after the watermark passed all six of its windows.
    assert late[("host3", "DEBUG")] == 6
    # host1's item at 00:01:05 loses only the window ending 00:01:10.
    assert late[("host1", "ERROR")] == 1


def test_alert_stream_counts_every_row_toward_the_watermark(spark, scratch, live_rule):
    from logpulse.streaming.monitor import windowed_stream_alerts

    write_archive(spark, scratch)
    items = event_time_items(replay_archive(spark, os.path.join(scratch, "batches"), files_per_trigger=1))
    alerts = windowed_stream_alerts(items, 60, 10, 10, THRESHOLD)
    q = (alerts.writeStream.outputMode("append").format("parquet").option("path", os.path.join(scratch, "alerts"))
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = {(r["window_start"], r["host"], r["error_rate"]) for r in spark.read.parquet(os.path.join(scratch, "alerts")).collect()}
    want = stream_replay.stream_error_alerts(spark, scratch, threshold=THRESHOLD).collect()
    assert got == {(r["window_start"], r["host"], r["error_rate"]) for r in want}
    # Alerts for host4's burst close only because later non-error rows moved the watermark.
    assert any(h == "host4" for _, h, _ in got)
