"""Message templates, range metrics and error rate shifts against reference SQL, direct counts and every possible cut."""

import datetime as dt
import os
import random
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F

from logpulse.plans import messages, ranges, reference_sql, shifts
from logpulse.plans.archive_items import timed_items
from tests.compare import assert_same


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_templates_match_reference_sql(spark, folder):
    assert assert_same(messages.message_templates(spark, folder), folder, reference_sql("message_templates")) > 0


def test_ranges_equal_direct_counts(spark, folder):
    items = timed_items(spark, folder)
    want = []
    for start, end in ranges.RANGES:
        held = items.where((F.col("t") >= F.lit(start)) & (F.col("t") < F.lit(end))).groupBy("host", "level").count()
        times = [t.replace(tzinfo=None) for t in (start, end)]
        want += [(*times, r.host, r.level, r["count"], r["count"] * 1000.0 / ((end - start).total_seconds() * 1000)) for r in held.collect()]
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in ranges.metrics_for_ranges(spark, folder).collect())


def test_batches_add_up_and_replace_themselves(spark, scratch):
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    items = spark.createDataFrame([(start + dt.timedelta(seconds=7 * n), "h", "INFO", n % 3) for n in range(1000)], "t timestamp, host string, level string, part int")
    for part in (0, 1, 2, 1):
        ranges.add_batches(items.where(F.col("part") == part), scratch, F.col("part"))
    asked = [(start, start + dt.timedelta(seconds=s)) for s in (1, 700, 7000)]
    rollup = spark.read.parquet(scratch)
    assert sorted(r["count"] for r in ranges.range_metrics(rollup, asked).collect()) == [1, 100, 1000]
    assert sum(1 for _ in ranges.pieces(1, 10**8)) < 150


def by_trying_all(counts, shortest, cut_cost):
    steps = [abs(b - a) for a, b in zip(counts, counts[1:])]
    found = []
    for n in range(len(counts) // shortest):
        for cuts in combinations(range(1, len(counts)), n):
            ends = [0, *cuts, len(counts)]
            runs = [counts[a:b] for a, b in zip(ends, ends[1:])]
            if min(map(len, runs)) >= shortest:
                cost = sum(abs(x - median(run)) for run in runs for x in run) * len(steps) + n * cut_cost * (len(steps) + sum(steps))
                found.append((cost, n, cuts))
    return list(min(found)[2])


def test_cuts_equal_every_possible_one():
    rng = random.Random(8)
    for _ in range(300):
        base = [rng.choice([0, 3, 9])] * rng.randrange(1, 8) + [rng.choice([0, 20])] * rng.randrange(1, 8)
        counts = [max(0, x + rng.choice([0, 0, 0, 1, -1, 15])) for x in base]
        if len(counts) >= 2:
            assert shifts.best_cuts(counts, 2, 1) == by_trying_all(counts, 2, 1), counts


def test_lasting_shift_is_found_and_a_single_hour_is_not(spark, scratch):
    start = dt.datetime(2026, 3, 1)
    hourly = {"release": [1] * 60 + [9] * 84, "burst": [1] * 60 + [500] + [1] * 83, None: [2] * 100 + [0] * 44}
    rows = [(host, "ERROR", f"{start + dt.timedelta(hours=h, seconds=s)}.0") for host, counts in hourly.items() for h, n in enumerate(counts) for s in range(n)]
    spark.createDataFrame(rows, "host string, level string, timesatmp string").write.parquet(f"{scratch}/log_items.parquet")
    found = {(r.host, r.shift_at, r.rate_before, r.rate_after) for r in shifts.error_rate_shifts(spark, scratch).collect()}
    hour = dt.timedelta(hours=1)
    assert found == {("release", start + 60 * hour, 1 / 3600, 9 / 3600), (None, start + 100 * hour, 2 / 3600, 0.0)}
