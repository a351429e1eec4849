"""Approximate nearest neighbours by inner product: one navigable small-world graph for each shard.

Every graph is hierarchical: a node's level is drawn once, a layer links the nodes of at least its level,
and a search descends from the sparse top layer to the full bottom one.  A layer is one flat array of
neighbour numbers.  Many searches advance together, so each step is a few array operations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.storage import stored

NEAREST = 20
SHARD_ROWS = 8_192
QUERY_BLOCK = 1_024
# Links a node chooses on each layer; the bottom layer keeps twice as many.
LINKS = 16
# Candidates a search keeps while the graph is built, and while it is queried.
BUILD_WIDTH = 64
SEARCH_WIDTH = 128
# Nodes inserted together; they also see each other.
INSERT_BATCH = 256
# Candidates whose neighbours are visited in one step.
STEP = 4


def _best(ids: np.ndarray, scores: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    if ids.shape[1] > width:
        top = np.argpartition(-scores, width - 1, axis=1)[:, :width]
        ids, scores = np.take_along_axis(ids, top, 1), np.take_along_axis(scores, top, 1)
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def _beam(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best nodes a search from ``entry`` finds in one layer, best first; -1 where there are fewer."""
    count = len(queries)
    seen = np.zeros((count, len(links) + 1), bool)  # the last column stands for "no neighbour"
    seen[:, -1] = True
    ids = np.full((count, width), -1, np.int64)
    scores = np.full((count, width), -np.inf, np.float32)
    ids[:, 0], scores[:, 0] = entry, np.einsum("qd,qd->q", queries, vectors[entry])
    seen[np.arange(count), entry] = True
    visited = np.zeros((count, width), bool)
    rows = np.arange(count)
    while len(rows):
        waiting = np.where(visited[rows] | (ids[rows] < 0), -np.inf, scores[rows])
        pick = np.argsort(-waiting, axis=1, kind="stable")[:, :STEP]
        open_ = np.take_along_axis(waiting, pick, 1) > -np.inf
        rows, pick, open_ = rows[open_[:, 0]], pick[open_[:, 0]], open_[open_[:, 0]]
        if not len(rows):
            break
        marks = visited[rows]
        np.put_along_axis(marks, pick, True, 1)
        around = np.where(open_[:, :, None], links[np.take_along_axis(ids[rows], pick, 1)], -1).reshape(len(rows), -1)
        around.sort(axis=1)
        around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
        around[seen[rows[:, None], around]] = -1
        seen[rows[:, None], around] = True
        score = np.matmul(vectors[around], queries[rows][:, :, None])[:, :, 0]
        score[around < 0] = -np.inf
        every = np.concatenate([scores[rows], score], axis=1)
        top = np.argpartition(-every, width - 1, axis=1)[:, :width]
        ids[rows] = np.take_along_axis(np.concatenate([ids[rows], around], axis=1), top, 1)
        scores[rows] = np.take_along_axis(every, top, 1)
        visited[rows] = np.take_along_axis(np.concatenate([marks, np.zeros(around.shape, bool)], axis=1), top, 1)
    return _best(ids, scores, width)


def _diverse(vectors: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of each row's candidates (best first): those nearer to the node than to one already taken."""
    around = vectors[ids]
    between = np.matmul(around, around.transpose(0, 2, 1))
    taken = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        blocked = (taken & (between[:, k] > scores[:, k, None])).any(axis=1)
        taken[:, k] = (ids[:, k] >= 0) & ~blocked & (taken.sum(axis=1) < most)
    # Places left are filled with the best of the others, so that sparse regions stay connected.
    rest = np.where(ids >= 0, np.where(taken, 0, 1), 2)
    order = np.argsort(rest, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(ids, order, 1)


class Graph:
    """A hierarchical graph over distinct vectors of one length."""

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray] | None = None) -> None:
        square = np.einsum("nd,nd->n", vectors, vectors)
        # One more coordinate makes all lengths equal: the largest inner product is then also the nearest.
        extra = np.sqrt(np.maximum(0, square.max(initial=0) - square))
        self.vectors = np.column_stack([vectors, extra]).astype(np.float32)
        self.layers = links if links is not None else self._build()

    def _build(self) -> list[np.ndarray]:
        n = len(self.vectors)
        sizes, size = [], n
        while size > LINKS:
            sizes.append(size)
            size = math.ceil(size / LINKS)
        self.layers = []
        for size in reversed(sizes or [n]):  # nodes are in random order: a layer holds the first ones
            self.layers.insert(0, self._layer(size, 2 * LINKS))
        return self.layers

    def _layer(self, size: int, most: int) -> np.ndarray:
        links = np.full((size, most), -1, np.int64)
        begin = 0
        while begin < size:
            end = min(size, begin + min(INSERT_BATCH, max(LINKS, begin)))
            new = self.vectors[begin:end]
            among = new @ new.T
            np.fill_diagonal(among, -np.inf)
            ids, scores = np.broadcast_to(np.arange(begin, end), among.shape), among
            if begin:
                entry = np.minimum(self._descend(new), begin - 1) if self.layers else np.zeros(end - begin, np.int64)
                far_ids, far = _beam(self.vectors, links[:begin], new, entry, BUILD_WIDTH)
                ids, scores = np.concatenate([far_ids, ids], axis=1), np.concatenate([far, scores], axis=1)
            ids, scores = _best(ids, scores, min(BUILD_WIDTH, ids.shape[1]))
            ids = np.where(np.isfinite(scores), ids, -1)
            chosen = _diverse(self.vectors, ids, scores, LINKS)
            links[begin:end, : chosen.shape[1]] = chosen
            self._link_back(links, np.arange(begin, end), chosen)
            begin = end
        return links

    def _link_back(self, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
        source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        score = np.einsum("nd,nd->n", self.vectors[source], self.vectors[target])
        order = np.lexsort((-score, target))
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        nth = np.arange(len(target)) - np.repeat(first, count)
        kept = nth < links.shape[1]
        more = np.full((len(nodes), min(links.shape[1], count.max(initial=0))), -1, np.int64)
        more[np.repeat(np.arange(len(nodes)), count)[kept], nth[kept]] = source[kept]
        old = links[nodes]
        more[(more[:, :, None] == old[:, None, :]).any(axis=2)] = -1
        ids = np.concatenate([old, more], axis=1)
        scores = np.matmul(self.vectors[ids], self.vectors[nodes][:, :, None])[:, :, 0]
        scores[ids < 0] = -np.inf
        ids, scores = _best(ids, scores, ids.shape[1])
        links[nodes] = _diverse(self.vectors, np.where(np.isfinite(scores), ids, -1), scores, links.shape[1])

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        at = np.zeros(len(queries), np.int64)
        for links in reversed(self.layers):
            at = _beam(self.vectors, links, queries, at, STEP)[0][:, 0]
        return at

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Nodes near each query, best first; -1 where there are fewer."""
        queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        at = np.zeros(len(queries), np.int64)
        for links in reversed(self.layers[1:]):
            at = _beam(self.vectors, links, queries, at, STEP)[0][:, 0]
        return _beam(self.vectors, self.layers[0], queries, at, width)[0]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(column), -1)


def build_index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each shard of about ``shard_rows`` rows: its distinct vectors, their keys and the graph's layers.

    Equal vectors are one node with several keys.  Vectors that are null, empty, all zero or hold a null
    or non-finite component are left out.  Vectors of different lengths go to different shards.
    """
    rows = usable(vectors, key, vector)
    sizes = rows.groupBy("length").agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    dealt = rows.join(F.broadcast(sizes), "length").withColumn("shard", F.pmod(F.xxhash64("key", F.lit(7)), "shards").cast("int"))

    def build(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("key")
        distinct, node = np.unique(_matrix(table["vector"].chunk(0)), axis=0, return_inverse=True)
        shuffled = np.random.default_rng(len(distinct)).permutation(len(distinct))
        place = np.argsort(shuffled)[node.ravel()]
        order = np.argsort(place, kind="stable")
        graph = Graph(distinct[shuffled])
        row = {
            "length": table["length"][0].as_py(),
            "shard": table["shard"][0].as_py(),
            "keys": table["key"].take(pa.array(order)).to_pylist(),
            "counts": np.bincount(place).tolist(),
            "vectors": distinct[shuffled].tobytes(),
            "layers": [layer.astype("<i4").tobytes() for layer in graph.layers],
        }
        return pa.Table.from_pylist([row], schema=arrow)

    arrow = pa.schema(
        [
            ("length", pa.int32()),
            ("shard", pa.int32()),
            ("keys", pa.list_(pa.int64())),
            ("counts", pa.list_(pa.int32())),
            ("vectors", pa.binary()),
            ("layers", pa.list_(pa.binary())),
        ]
    )
    schema = "length int, shard int, keys array<long>, counts array<int>, vectors binary, layers array<binary>"
    return dealt.groupBy("length", "shard").applyInArrow(build, schema)


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``key``, ``length`` and ``vector`` (as doubles) of the rows that can be compared."""
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("key").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).withColumn("length", F.size("vector"))


def search(index: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", nearest: int = NEAREST, width: int = SEARCH_WIDTH) -> DataFrame:
    """Each query's ``nearest`` rows of the index: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``score`` is the inner product in double precision; ties go to the smaller key.  A query never finds its
    own key.  Blocks of queries are sent to every shard of their length, and the shards' results are merged.
    """
    rows = usable(queries, key, vector).distinct()
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(max(1, math.ceil(rows.count() / QUERY_BLOCK))).cast("long")))
    blocks = blocks.groupBy("length", "block").agg(F.collect_list(F.struct("key", "vector")).alias("queries"))
    shards = index.groupBy("length").agg(F.max("shard").alias("last"))
    blocks = blocks.join(shards, "length").withColumn("shard", F.explode(F.sequence(F.lit(0), "last"))).drop("last")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in ("length", "keys", "counts", "vectors", "layers", "queries")}
                vectors = np.frombuffer(row["vectors"].as_py(), np.float64).reshape(-1, row["length"].as_py())
                layers = [np.frombuffer(x, "<i4").reshape(-1, 2 * LINKS).astype(np.int64) for x in row["layers"].as_py()]
                keys, counts = row["keys"].values.to_numpy(), row["counts"].values.to_numpy()
                ends = np.cumsum(counts)
                asked, wanted = row["queries"].values.flatten()
                names, wanted = asked.to_numpy(), _matrix(wanted)
                found = Graph(vectors, layers).search(wanted, max(width, 2 * nearest))
                scores = np.einsum("qd,qnd->qn", wanted, vectors[found])
                scores[found < 0] = -np.inf
                order = np.argsort(-scores, axis=1, kind="stable")
                # All nodes tied with the last one stay, since ties go by id.
                least = np.take_along_axis(scores, order[:, min(nearest, order.shape[1] - 1)][:, None], axis=1)
                kept = (scores >= least).sum(axis=1)
                out = [[], [], []]
                for q in range(len(names)):
                    for node, score in zip(found[q, order[q, : kept[q]]].tolist(), scores[q, order[q, : kept[q]]].tolist()):
                        if node >= 0:
                            same = keys[ends[node] - counts[node] : ends[node]][: nearest + 1]
                            same = same[same != names[q]]
                            out[0].append(np.full(len(same), names[q])), out[1].append(same), out[2].append(np.full(len(same), score))
                if out[0]:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], ["query_id", "vec_id", "score"])

    pairs = blocks.join(index, ["length", "shard"]).mapInArrow(find, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", nearest: int = NEAREST) -> DataFrame:
    """Indexes ``vectors`` and searches them for ``queries``; see ``build_index`` and ``search``."""
    return search(stored(build_index(vectors, key, vector)), queries, key, vector, nearest)
