"""The main-topic monitor against a plain-Python simulation of the stream, batch by batch (sf0.01)."""

import datetime as dt
import json
import re
import struct
from collections import defaultdict

from logpulse.plans import stream_replay
from tests import brute

WIRE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}$")
US = 1_000_000
EPOCH = dt.datetime(1970, 1, 1)


def micros(t):
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def parse_wire(text):
    if not isinstance(text, str) or not WIRE.match(text):
        return None
    date, clock = text.split(" ")
    whole, frac = clock.split(".")
    try:
        t = dt.datetime.strptime(f"{date} {whole}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return micros(t) + int(frac.ljust(6, "0"))


def good_items(value):
    env = brute._obj(value)
    if env is None or not isinstance(env.get("items"), list):
        return None
    if any(not isinstance(i, dict) for i in env["items"]):
        return None
    return env["items"]


def text_of(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def simulate(folder, topic="applogs.main", window=60, slide=10, lateness=10, threshold=1.0):
    rows = []
    for rec in brute.distinct_records(folder, "log_records"):
        if rec["topic"] != topic:
            continue
        items = good_items(rec["value"])
        if items is None:
            continue
        arrival = micros(rec["timestamp"])
        for it in items:
            t = parse_wire(it.get("timesatmp"))
            if t is None or t - arrival > 300 * US:
                continue
            rows.append((arrival // (60 * US), t, text_of(it.get("host")), text_of(it.get("level"))))
    batch_max = defaultdict(lambda: None)
    for b, t, _, _ in rows:
        batch_max[b] = t if batch_max[b] is None else max(batch_max[b], t)
    watermark, seen = {}, None
    for b in sorted(batch_max):
        watermark[b] = None if seen is None else seen - lateness * US
        seen = batch_max[b] if seen is None else max(seen, batch_max[b])
    final = seen - lateness * US
    counts = defaultdict(int)
    for b, t, host, level in rows:
        pane = t - t % (slide * US)
        for k in range(window // slide):
            start = pane - k * slide * US
            end = start + window * US
            if (watermark[b] is None or end > watermark[b]) and end <= final:
                counts[(start, host, level)] += 1
    metrics = {(s, h, lvl, n, n * 1000.0 / (window * 1000)) for (s, h, lvl), n in counts.items()}
    errors = defaultdict(int)
    for (s, h, lvl), n in counts.items():
        if lvl == "ERROR":
            errors[(s, h)] += n
    alerts = {(s, h, n * 1000.0 / (window * 1000)) for (s, h), n in errors.items() if n * 1000.0 / (window * 1000) > threshold}
    return metrics, alerts


def test_monitor_input_topic_matches_simulation(spark, sf001):
    want_metrics, want_alerts = simulate(sf001)
    got_metrics, got_alerts = set(), set()
    for r in stream_replay.monitor_input_topic(spark, sf001).collect():
        start = micros(r["window_start"])
        if r["sink"] == "metrics":
            k, v = json.loads(bytes(r["key"])), json.loads(bytes(r["value"]))
            got_metrics.add((start, k["host"], k["level"], v["count"], v["rate"]))
        else:
            host = None if r["key"] is None else bytes(r["key"]).decode()
            got_alerts.add((start, host, struct.unpack(">d", bytes(r["value"]))[0]))
    assert got_metrics == want_metrics and want_metrics
    assert got_alerts == want_alerts
