"""Topic jobs with binary values or JSON records, checked against plain-Python decoding (sf0.01)."""

import json
import os
import struct
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from logpulse.plans import fleet, topics
from logpulse.plans.topics import checked_records, flatten_items
from logpulse.operators.metrics import windowed_error_alerts, windowed_log_metrics
from tests import brute


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_decode_alert_records(spark, folder):
    want = brute.decode_alerts(folder)
    got = {(r["topic"], r["partition"], r["offset"]): (r["host"], r["error_rate"], r["status"])
           for r in topics.decode_alert_records(spark, folder).collect()}
    assert got == want
    assert any(s == "bad_value" for _, _, s in want.values())


def test_daily_alert_counts(spark, folder):
    want = defaultdict(lambda: [0, None])
    for rec in brute.distinct_records(folder, "alert_records"):
        v = rec["value"]
        if v is None or len(v) != 8:
            continue
        rate = struct.unpack(">d", v)[0]
        host = None if rec["key"] is None else rec["key"].decode()
        key = (rec["topic"], host, rec["timestamp"].date())
        want[key][0] += 1
        want[key][1] = rate if want[key][1] is None else max(want[key][1], rate)
    got = {(r["topic"], r["host"], r["day"]): [r["alerts"], r["peak_error_rate"]] for r in topics.daily_alert_counts(spark, folder).collect()}
    assert got == {k: v for k, v in want.items()}


def test_alert_episodes_partition_every_record(spark, folder):
    ep = topics.alert_episodes(spark, folder).collect()
    usable = sum(1 for r in brute.decode_alerts(folder).values() if r[2] == "ok")
    assert sum(r["records"] for r in ep) == usable
    assert all(r["episode_start"] <= r["episode_end"] for r in ep)


def test_decode_metric_records(spark, folder):
    want = {(r["topic"], r["partition"], r["offset"]): brute.decode_metric(r) for r in brute.distinct_records(folder, "metric_records")}
    got = {(r["topic"], r["partition"], r["offset"]): (r["host"], r["level"], r["count"], r["rate"], r["status"])
           for r in topics.decode_metric_records(spark, folder).collect()}
    assert got == want
    assert {s for *_, s in want.values()} == {"ok", "bad_key", "bad_value"}


def test_rate_matches_only_for_ok_records(spark, folder):
    rows = topics.decode_metric_records(spark, folder).collect()
    assert all(r["rate_matches"] is None for r in rows if r["status"] != "ok")
    assert any(r["rate_matches"] is False for r in rows) and any(r["rate_matches"] for r in rows)


def test_current_metrics_keep_latest(spark, folder):
    best = {}
    for r in brute.distinct_records(folder, "metric_records"):
        host, level, count, rate, status = brute.decode_metric(r)
        if status != "ok":
            continue
        key = (r["topic"], host, level)
        order = (r["timestamp"], r["partition"], r["offset"])
        if key not in best or order > best[key][0]:
            best[key] = (order, (r["timestamp"], count, rate))
    got = {(r["topic"], r["host"], r["level"]): (r["timestamp"], r["count"], r["rate"]) for r in topics.current_metrics_from_topic(spark, folder).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def test_alerts_from_metric_records(spark, folder):
    monitors = sorted(brute.table(folder, "monitors"), key=lambda m: m["monitor"])
    thresholds = {}
    for m in monitors:
        topic = m["out_kafka_topic"]
        if topic is None or topic in thresholds:
            continue
        raw = m["alert_error_rate_thershold"]
        thresholds[topic] = 1.0 if raw is None else (float(raw.strip()) if brute.NUM.match(raw.strip()) else None)
    want = set()
    for r in brute.distinct_records(folder, "metric_records"):
        host, level, _, rate, status = brute.decode_metric(r)
        thr = thresholds.get(r["topic"])
        if status != "bad_key" and level == "ERROR" and rate is not None and thr is not None and rate > thr:
            want.add((r["topic"], r["partition"], r["offset"], host, rate))
    got = {(r["topic"], r["partition"], r["offset"], r["host"], r["error_rate"]) for r in topics.alerts_from_metric_records(spark, folder).collect()}
    assert got == want and want


def test_publish_then_ingest_gives_back_distinct_items(spark, sf001):
    packed = topics.publish_archive_to_topic(spark, sf001)
    records = packed.select("key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                            F.monotonically_increasing_id().alias("offset"))
    back = flatten_items(checked_records(records)).select("timesatmp", "host", "level", "text")
    from logpulse.sources.tables import read_log_items

    distinct = read_log_items(spark, sf001).distinct().select("timesatmp", "host", "level", "text")
    assert back.exceptAll(distinct).count() == 0 and distinct.exceptAll(back).count() == 0
    assert packed.agg(F.sum("n_items")).first()[0] == distinct.count()
    first = json.loads(bytes(packed.where(F.col("n_items") > 1).first()["value"]))
    assert list(first) == ["items"] and set(first["items"][0]) == {"timesatmp", "host", "level", "text"}


def test_fleet_matches_single_monitor_jobs(spark, sf001):
    fleet_metrics = fleet.fleet_windowed_metrics(spark, sf001)
    fleet_alerts = fleet.fleet_error_alerts(spark, sf001)
    items = topics.ingest_log_records(spark, sf001)
    monitors = fleet.runnable_monitors(spark, sf001, need_threshold=False).collect()
    assert {m["monitor"] for m in monitors} >= {"core-60s", "core-hourly", "edge-default", "edge-5m"}
    for m in monitors:
        mine = items.where(F.col("topic") == m["topic"])
        w, s = int(m["window_s"]), int(m["slide_s"])
        single = windowed_log_metrics(mine, "ts", w, s, plan="direct")
        part = fleet_metrics.where(F.col("monitor") == m["monitor"]).drop("monitor")
        assert single.exceptAll(part).count() == 0 and part.exceptAll(single).count() == 0, m["monitor"]
        if m["threshold"] is not None:
            a = windowed_error_alerts(mine, "ts", w, s, m["threshold"], plan="direct")
            b = fleet_alerts.where(F.col("monitor") == m["monitor"]).drop("monitor")
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, m["monitor"]


def _slides(folder):
    slides = {}
    for m in sorted(brute.table(folder, "monitors"), key=lambda m: m["monitor"]):
        topic = m["alert_kafka_topic"]
        if topic is None or topic in slides:
            continue
        raw = m["slide_duration_sec"]
        slides[topic] = 10 if raw is None else (int(raw) if raw.isdigit() else 10)
    return slides


def test_alert_episodes_brute(spark, folder):
    slides = _slides(folder)
    per = defaultdict(list)
    for rec in brute.distinct_records(folder, "alert_records"):
        v = rec["value"]
        if v is None or len(v) != 8:
            continue
        host = None if rec["key"] is None else rec["key"].decode()
        per[(rec["topic"], host)].append((rec["timestamp"], rec["partition"], rec["offset"], struct.unpack(">d", v)[0]))
    want = set()
    for (topic, host), recs in per.items():
        recs.sort(key=lambda r: (r[0], r[1], r[2]))
        gap = 1.5 * slides.get(topic, 10)
        start = prev = recs[0][0]
        count, peak = 0, None
        for ts, _, _, rate in recs:
            if (ts - prev).total_seconds() > gap:
                want.add((topic, host, start, prev, count, peak))
                start, count, peak = ts, 0, None
            count += 1
            peak = rate if peak is None else max(peak, rate)
            prev = ts
        want.add((topic, host, start, prev, count, peak))
    got = {tuple(r) for r in topics.alert_episodes(spark, folder).collect()}
    assert got == want


def test_rate_matches_brute(spark, folder):
    windows = {}
    for m in sorted(brute.table(folder, "monitors"), key=lambda m: m["monitor"]):
        topic = m["out_kafka_topic"]
        if topic is None or topic in windows:
            continue
        raw = m["window_duration_sec"]
        windows[topic] = 60 if raw is None else (int(raw) if raw.isdigit() else None)
    want = {}
    for r in brute.distinct_records(folder, "metric_records"):
        _, _, count, rate, status = brute.decode_metric(r)
        w = windows.get(r["topic"])
        ok = status == "ok" and w is not None and w > 0
        want[(r["topic"], r["partition"], r["offset"])] = (rate == count * 1000.0 / (w * 1000)) if ok else None
    got = {(r["topic"], r["partition"], r["offset"]): r["rate_matches"] for r in topics.decode_metric_records(spark, folder).collect()}
    assert got == want


def test_pack_envelopes_orders_ties_with_nulls_first(spark):
    schema = "envelope_key string, position int, timesatmp string, host string, level string, text string"
    items = spark.createDataFrame(
        [("e", 1, "b", "h", "INFO", "a"), ("e", 1, "a", "h", "INFO", None), ("e", 0, "c", None, None, "z"), (None, 5, "d", "h", "X", "t")],
        schema,
    )
    packed = {None if r["key"] is None else bytes(r["key"]).decode(): json.loads(bytes(r["value"]))
              for r in topics.pack_envelopes(items, "envelope_key", ["position", "text", "host", "level", "timesatmp"]).collect()}
    assert [i["timesatmp"] for i in packed["e"]["items"]] == ["c", "a", "b"]
    assert packed["e"]["items"][0] == {"timesatmp": "c", "host": None, "level": None, "text": "z"}
    assert [i["timesatmp"] for i in packed[None]["items"]] == ["d"]
