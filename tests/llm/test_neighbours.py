"""Nearest neighbours against all inner products."""

import numpy as np
import pytest

from logpulse.llm import neighbours


def exact(rows, query, nearest):
    found = [(-float(np.dot(np.array(v), np.array(query[1]))), k) for k, v in rows if k != query[0] and len(v) == len(query[1])]
    return [(k, -s) for s, k in sorted(found)[:nearest]]


@pytest.mark.parametrize("shard_rows", [150, neighbours.SHARD_ROWS])
def test_recall_scores_and_ties(spark, shard_rows):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * rng.choice([0.1, 1.0])).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[5][1]) for i in range(40)]  # one vector many times
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [1.0, None] * 4), (2003, [float("nan")] * 8), (2004, []), (2005, [float("inf")] * 8)]
    short = [(3000, [1.0, 2.0]), (3001, [2.0, 1.0])]
    table = spark.createDataFrame([(k, v, 0, "x") for k, v in rows + odd + short], "vec_id long, embedding array<double>, rank int, shard string")
    asked = table.where("vec_id % 20 = 0")
    index = neighbours.build_index(table, shard_rows=shard_rows)
    found = {}
    for r in neighbours.search(index, asked).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = total = 0
    for query in [r for r in rows + short if r[0] % 20 == 0]:
        best = exact(rows + short, query, 20)
        got = sorted(found[query[0]])
        assert [r for r, _, _ in got] == list(range(1, len(best) + 1))
        vectors = dict(rows + short)
        assert all(abs(s - np.dot(vectors[v], query[1])) < 1e-9 and v != query[0] for _, v, s in got)
        assert got == sorted(got, key=lambda g: (-g[2], g[1]))
        hits, total = hits + len({v for _, v, _ in got} & {k for k, _ in best}), total + len(best)
    assert set(found) == {r[0] for r in rows + short if r[0] % 20 == 0}
    assert hits / total >= 0.95


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    some = spark.createDataFrame([(0, [1.0, 0.0])], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(none, none).collect() == []
    assert neighbours.nearest_neighbours(some, some).collect() == []
    assert neighbours.nearest_neighbours(some, none).collect() == []


def test_ties_go_by_id(spark):
    rows = [(i, [1.0, (60 - i) / 7]) for i in range(1, 60)] + [(0, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, 1.0) for i in range(1, 21)]
