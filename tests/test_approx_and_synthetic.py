"""Approximate jobs within their stated error, and the seeded generator's promises."""

import json
import re

from pyspark.sql import functions as F

from logpulse.plans import lateness, sketches
from logpulse.plans.archive_items import timed_items
from logpulse.functions.envelopes import envelope_check
from logpulse.functions.times import floor_time
from logpulse.operators.windows import expand_panes, pane_start, with_window_bounds
from logpulse.sources.synthetic import generate_records
from logpulse.sources.tables import read_hosts

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
WIRE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,3}$")


def test_approx_percentiles_within_rank_bound(spark, sf001):
    approx = {r["hour"]: r for r in lateness.approx_event_lag_percentiles(spark, sf001).collect()}
    lags = lateness.lags(spark, sf001).where(F.col("lag_us").isNotNull()).groupBy("hour").agg(F.sort_array(F.collect_list("lag_us")).alias("v")).collect()
    assert approx and len(approx) == len(lags)
    for row in lags:
        values, got = row["v"], approx[row["hour"]]
        n = len(values)
        assert got["rows"] == n
        for name, q in (("p50_lag_s", 0.5), ("p90_lag_s", 0.9), ("p99_lag_s", 0.99)):
            us = round(got[name] * 1_000_000)
            assert us in values
            lo = values.index(us) + 1
            hi = n - values[::-1].index(us)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (row["hour"], name)


def test_distinct_hosts_estimate_within_five_percent(spark, sf001):
    est = sketches.approx_distinct_hosts_per_window(spark, sf001)
    items = timed_items(spark, sf001).where(F.col("t").isNotNull() & F.col("host").isNotNull())
    panes = items.select(pane_start("t", 10).alias("pane_us"), "host").distinct()
    exact = with_window_bounds(expand_panes(panes, "pane_us", 60, 10), 60).groupBy("window_start").agg(
        F.count_distinct("host").alias("exact")
    )
    joined = exact.join(est, "window_start", "full")
    assert joined.where(F.col("exact").isNull() | F.col("hosts_estimate").isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col("hosts_estimate") - F.col("exact")) / F.col("exact"))).first()[0]
    assert worst <= 0.05


def test_heavy_hitters_cover_five_percent_shares(spark, sf001):
    got = {(r["hour"], r["host"]): r["errors_estimate"] for r in sketches.heavy_hitter_hosts(spark, sf001).collect()}
    items = timed_items(spark, sf001).where(F.col("t").isNotNull() & (F.col("level") == "ERROR"))
    per = items.groupBy(floor_time("t", 3600).alias("hour"), "host").count().collect()
    totals = {}
    for r in per:
        totals[r["hour"]] = totals.get(r["hour"], 0) + r["count"]
    for r in per:
        share = r["count"] / totals[r["hour"]]
        key = (r["hour"], r["host"])
        if share >= 0.05:
            assert key in got and r["count"] <= got[key] <= r["count"] + 0.01 * totals[r["hour"]]
        elif share < 0.04:
            assert key not in got


def test_generator_promises(spark, sf001):
    hosts = read_hosts(spark, sf001)
    registry = {r["host"] for r in hosts.collect()}
    one = generate_records(spark, hosts, 500, seed=7, partitions=1)
    many = generate_records(spark, hosts, 500, seed=7, partitions=7)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    rows = one.orderBy("envelope_id").collect()
    assert [r["envelope_id"] for r in rows] == list(range(500))
    keys = [bytes(r["key"]).decode() for r in rows]
    assert len(set(keys)) == 500 and all(UUID4.match(k) for k in keys)
    counts = {}
    for r in rows:
        env = json.loads(bytes(r["value"]))
        assert list(env) == ["items"] and len(env["items"]) == r["n_items"]
        counts[r["n_items"]] = counts.get(r["n_items"], 0) + 1
        for it in env["items"]:
            assert list(it) == ["timesatmp", "host", "level", "text"]
            assert it["host"] in registry and it["level"] in {"TRACE", "DEBUG", "INFO", "WARN", "ERROR"}
            assert WIRE.match(it["timesatmp"]) and it["timesatmp"] >= "2026-03-02 00:00:00.0"
            assert UUID4.match(it["text"])
    assert set(counts) == set(range(1, 10))
    good = one.select(envelope_check("value").alias("e")).where(F.col("e.reason").isNotNull()).count()
    assert good == 0


def test_generator_fixed_level_is_not_validated(spark, sf001):
    rows = generate_records(spark, read_hosts(spark, sf001), 20, seed=1, level="Warning ").collect()
    levels = {it["level"] for r in rows for it in json.loads(bytes(r["value"]))["items"]}
    assert levels == {"Warning "}
