"""A change of a monitor's window: against plain Python, and live with restarts in the middle of the change."""

import datetime as dt
import json
import os
import struct
from collections import Counter

import pytest

from logpulse.plans import switches
from logpulse.streaming.monitor import RECORD_ITEM_ID, FileSinks, arrival_items, start_switch
from logpulse.streaming.sources import RECORDS_SCHEMA, replay_capture
from tests import brute
from tests.fixtures import at
from tests.test_outages import as_text, floor

SECOND = dt.timedelta(seconds=1)


def by_hand(items, change, old, new):
    """``items``: (time, host, level)."""
    counts = Counter()
    for t, host, level in items:
        for (window, slide), late in ((old, False), (new, True)):
            for k in range(window // slide):
                start = floor(t, slide) - k * slide * SECOND
                if (start + window * SECOND > change) == late:
                    counts[start, start + window * SECOND, host, level] += 1
    return {(*k, n, n * 1000.0 / ((k[1] - k[0]) / SECOND * 1000)) for k, n in counts.items()}


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_windows_across_the_change(spark, data_root, copy):
    folder, items = os.path.join(data_root, copy), []
    for r in brute.distinct_records(folder, "log_records"):
        envelope = brute._obj(r["value"])
        found = envelope.get("items") if envelope else None
        if r["topic"] == "applogs.main" and isinstance(found, list) and all(isinstance(i, dict) for i in found):
            items += [(r["timestamp"], as_text(i.get("host")), as_text(i.get("level"))) for i in found]
    rows = [tuple(r) for r in switches.switch_monitor_window(spark, folder).collect()]
    want = by_hand(items, dt.datetime(2026, 3, 3, 12), (60, 10), (300, 60))
    assert set(rows) == want and len(rows) == len(want) and want


def test_a_running_monitor_changes_its_window(spark, scratch):
    old, new, change = (20, 10), (60, 30), at(90)
    seconds = [[1, 2, 15], [38, 61, 75], [88, 89], [91, 92, 119], [121, 160], [400], [401]]
    items, offset = [], 0
    for batch in seconds:  # every batch is a run of its own, from the checkpoints of the last one
        rows = []
        for s in batch:
            envelope = {"items": [{"host": "a", "level": "ERROR"}, {"host": None, "level": "INFO"}]}
            rows.append((None, json.dumps(envelope).encode(), "t", 0, offset, at(s), 0))
            items += [(at(s).replace(tzinfo=None), "a", "ERROR"), (at(s).replace(tzinfo=None), None, "INFO")]
            offset += 1
        spark.createDataFrame([*rows, rows[0]], RECORDS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        queries = start_switch(
            arrival_items(replay_capture(spark, f"{scratch}/in")), (FileSinks(f"{scratch}/old"), FileSinks(f"{scratch}/new")),
            (f"{scratch}/ckpt-old", f"{scratch}/ckpt-new"), change, old, new, threshold=0.06, dedupe_keys=RECORD_ITEM_ID, trigger={"availableNow": True},
        )
        for query in queries:
            query.awaitTermination()
    closed = {r for r in by_hand(items, change.replace(tzinfo=None), old, new) if r[1] < at(380).replace(tzinfo=None)}
    metrics, alerts = (
        [r for part in ("old", "new") for r in spark.read.parquet(f"{scratch}/{part}/{sink}").collect()] for sink in ("metrics", "alerts")
    )
    sent = [(r.window_start, r.window_end, *json.loads(bytes(r.key)).values(), *json.loads(bytes(r.value)).values()) for r in metrics]
    assert set(sent) == closed and len(sent) == len(closed)
    assert {(r.window_start, r.window_end, struct.unpack(">d", r.value)[0]) for r in alerts} == {(*r[:2], r[5]) for r in closed if r[3] == "ERROR" and r[5] > 0.06}
    assert len(alerts) > 1
