"""Exact order statistics by bucket narrowing, against sorting in Python, with few buckets to force many passes."""

import random

import pytest
from pyspark.sql import functions as F

from logpulse.operators.quantiles import kth_smallest


@pytest.mark.parametrize("buckets", [2, 4, 1 << 16])
def test_kth_smallest_matches_sorting(spark, buckets):
    rng = random.Random(buckets)
    rows = []
    for g in range(5):
        n = rng.randint(1, 60)
        for _ in range(n):
            # Repeated values, negatives and a wide range.
            rows.append((g, rng.choice([rng.randint(-5, 5), rng.randint(-10**12, 10**12), 7])))
    df = spark.createDataFrame(rows, "g int, v bigint")
    ranks = {"first": F.lit(1), "median": F.expr("(rows * 50 + 99) div 100"), "last": F.col("rows")}
    got = {r["g"]: r for r in kth_smallest(df, ["g"], "v", ranks, buckets=buckets).collect()}
    for g in range(5):
        values = sorted(v for gg, v in rows if gg == g)
        n = len(values)
        assert got[g]["rows"] == n
        assert got[g]["first"] == values[0]
        assert got[g]["median"] == values[(n * 50 + 99) // 100 - 1]
        assert got[g]["last"] == values[-1]


def test_nulls_are_ignored(spark):
    df = spark.createDataFrame([(1, None), (1, 5), (1, 3), (2, None)], "g int, v bigint")
    got = {r["g"]: (r["rows"], r["lo"]) for r in kth_smallest(df, ["g"], "v", {"lo": F.lit(1)}).collect()}
    assert got == {1: (2, 3)}
