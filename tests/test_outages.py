"""Outage recovery and the published history against plain-Python versions."""

import datetime as dt
import json
import os
import struct
from collections import Counter

import pytest

from logpulse.plans import outages, published, topics
from logpulse.streaming.monitor import FileSinks
from tests import brute

DOWN, UP = dt.datetime(2026, 3, 3, 8), dt.datetime(2026, 3, 3, 12)
SECOND = dt.timedelta(seconds=1)
EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def floor(t, seconds):
    return t - (t - EPOCH) % (seconds * SECOND)


def as_text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def test_missed_metrics_equal_two_histories(spark, folder, scratch):
    true, seen = Counter(), Counter()
    for r in brute.distinct_records(folder, "log_records"):
        envelope = brute._obj(r["value"])
        items = envelope.get("items") if envelope else None
        if r["topic"] != "applogs.main" or not isinstance(items, list) or not all(isinstance(i, dict) for i in items):
            continue
        for item in items:
            for k in range(6):
                key = floor(r["timestamp"], 10) - 10 * k * SECOND, as_text(item.get("host")), as_text(item.get("level"))
                true[key] += 1
                end = key[0] + 60 * SECOND
                seen[key] += end <= DOWN or (end > UP and r["timestamp"] >= UP)
    want = {(*k, n, seen[k], n * 1000.0 / 60000) for k, n in true.items() if n != seen[k]}
    missed = outages.recover_monitor_outage(spark, folder)
    got = {(r.window_start, r.host, r.level, r["count"], r.published_count, r.rate) for r in missed.collect()}
    assert got == want and want
    for _ in range(2):  # publishing again replaces the first files
        outages.publish_missed(missed, FileSinks(scratch), threshold=0.02)
    metrics, alerts = (spark.read.parquet(f"{scratch}/{sink}").collect() for sink in ("metrics", "alerts"))
    assert len(metrics) == len(want)
    published_rates = {(r.window_start, r.key and bytes(r.key).decode(), struct.unpack(">d", r.value)[0]) for r in alerts}
    assert published_rates == {(t, host, rate) for t, host, level, _, _, rate in want if level == "ERROR" and rate > 0.02}


def test_history_gives_records_their_window_back(spark, folder, scratch):
    settings = {}
    for m in sorted(brute.table(folder, "monitors"), key=lambda m: m["monitor"].encode()):
        settings.setdefault(m["out_kafka_topic"], m)
    latest = {}
    for r in brute.distinct_records(folder, "metric_records"):
        host, level, count, rate, status = brute.decode_metric(r)
        m = settings.get(r["topic"]) if r["topic"] is not None else None
        if status != "ok" or m is None:
            continue
        window, slide = (default if m[c] is None else int(m[c]) if m[c].isascii() and m[c].isdigit() else 0 for c, default in (("window_duration_sec", 60), ("slide_duration_sec", 10)))
        if window and slide and window % slide == 0:
            end = floor(r["timestamp"], slide)
            key = m["monitor"], end - window * SECOND, end, host, level
            latest[key] = max(latest.get(key, ()), ((r["timestamp"], r["partition"], r["offset"]), count, rate))
    history = published.published_metrics_history(spark, folder)
    want = {(*k, *v[1:]) for k, v in latest.items()}
    assert {tuple(r) for r in history.collect()} == want and want
    for _ in range(2):
        published.store_history(history, scratch)
    assert spark.read.parquet(scratch).count() == len(want)


@pytest.mark.parametrize("job", [topics.alerts_from_metric_records, topics.current_metrics_from_topic, published.published_metrics_history])
def test_keys_and_values_are_parsed_once(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") == 2
