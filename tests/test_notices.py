"""Incident notices: the live stream, also across a restart, against the batch replay and the rule by hand."""

import datetime as dt
import os

import pytest

from logpulse.plans import stream_replay
from logpulse.streaming.monitor import event_time_items
from logpulse.streaming.notices import ROCKSDB, incident_notice_stream, start_notices
from logpulse.streaming.sources import LOG_ITEMS_SCHEMA, replay_archive
from tests.fixtures import at, wire
from tests.test_streaming import LiveReplay

# Seconds of ERROR items by batch: two incidents of "a", one of the null host, which then falls silent, none of others.
ERRORS = [
    {"a": [5, 6], None: [3, 4]},
    {"a": [31, 32], "b": [40]},
    {"b": [200]},
    {"a": [221, 222]},
    {"b": [301]},
    {"c": [391, 392], "b": [400]},
]


@pytest.fixture()
def rocksdb(spark):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, ROCKSDB)
    yield
    spark.conf.set(name, before)


@pytest.fixture()
def archive(spark, scratch):
    rows = [[(n, None, i, wire(s), host, "ERROR", "x", at(s + 5)) for host, seconds in batch.items() for i, s in enumerate(seconds)] for n, batch in enumerate(ERRORS)]
    spark.createDataFrame([r for batch in rows for r in batch], LOG_ITEMS_SCHEMA).write.parquet(f"{scratch}/log_items.parquet")
    return scratch, rows


def test_each_notice_is_sent_once(spark, rocksdb, archive, monkeypatch):
    folder, batches = archive
    monkeypatch.setattr(stream_replay, "Replay", LiveReplay)
    threshold = 1.5 / 60  # two items in a window
    for n, rows in enumerate(batches):  # every batch is a run of its own, from the checkpoint of the last one
        spark.createDataFrame(rows, LOG_ITEMS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        items = event_time_items(replay_archive(spark, f"{folder}/in"))
        start_notices(incident_notice_stream(items, threshold=threshold), f"{folder}/out", f"{folder}/ckpt", {"availableNow": True}).awaitTermination()
    sent = [tuple(r) for r in spark.read.parquet(f"{folder}/out").collect()]
    want = [tuple(r) for r in stream_replay.incident_notices(spark, folder, threshold=threshold).collect()]
    assert sorted(map(repr, sent)) == sorted(map(repr, want))
    start = at(0).replace(tzinfo=None)
    seconds = {(host, (first - start).total_seconds(), notice): (when - start).total_seconds() for host, first, notice, when in sent}
    assert seconds == {
        ("a", -50, "opened"): 10,
        ("a", -50, "closed"): 100,
        ("a", 170, "opened"): 230,
        ("a", 170, "closed"): 290,
        (None, -50, "opened"): 10,
        (None, -50, "closed"): 70,
    }


@pytest.mark.parametrize("copy", ["sf0.001", "sf0.01", "odd"])
def test_notices_follow_the_closed_alerts(spark, data_root, copy):
    folder = os.path.join(data_root, copy)
    alerts = {(r.host, r.window_start) for r in stream_replay.stream_error_alerts(spark, folder).collect()}
    final, slide, window = stream_replay.archive_replay(spark, folder).final_watermark_us, dt.timedelta(seconds=10), dt.timedelta(seconds=60)
    final = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=final)
    want = set()
    for host, start in alerts:
        if (host, start - slide) not in alerts:
            want.add((host, start, "opened", start + window))
            last = start
            while (host, last + slide) in alerts:
                last += slide
            if last + slide + window <= final:
                want.add((host, start, "closed", last + slide + window))
    assert {tuple(r) for r in stream_replay.incident_notices(spark, folder).collect()} == want
