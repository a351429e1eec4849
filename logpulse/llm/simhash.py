"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

Two fingerprints within ``radius`` bits agree on at least one of ``radius + 1`` blocks of bits.  So
fingerprints that share a block go to one shard, each shard holds a BK-tree of its fingerprints, and a
search follows only the edges whose distance lies within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.components import components
from logpulse.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
# Fingerprints of one shared block that one tree may hold; larger groups are split by further blocks.
TREE_SIZE = 16_384
# Groups are gathered in one tree until it holds so many fingerprints.
TREE_FILL = 2_048
# Shingle hashes whose bits are counted at a time.
HASHES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; zero without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]).tolist()
    starts, digest = [0, *ends], xxhash.xxh64_intdigest
    last = max(1, len(words) - shingle_words + 1)
    over = min(shingle_words, len(words)) - 1
    ones = np.zeros(64, np.int64)
    for first in range(0, last, HASHES_AT_ONCE):
        to = min(last, first + HASHES_AT_ONCE)
        hashes = [digest(joined[s : e - 1], 42) for s, e in zip(starts[first:to], ends[first + over : to + over])]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``fingerprint`` (as a signed long) of each row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, pa.int64())], ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(hashed, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


class BKTree:
    """Distinct 64-bit codes in flat arrays; a node has at most one child at each Hamming distance."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.children = np.full((len(codes), 65), -1, np.int32)
        waiting, at = np.arange(1, len(codes)), np.zeros(max(0, len(codes) - 1), np.int64)
        while len(waiting):
            apart = np.bitwise_count(codes[waiting] ^ codes[at])
            _, first, edge = np.unique(at * 65 + apart, return_index=True, return_inverse=True)
            child = waiting[first]
            self.children[at[first], apart[first]] = child
            stays = np.ones(len(waiting), bool)
            stays[first] = False
            waiting, at = waiting[stays], child[edge][stays]

    def within(self, codes: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (position in ``codes``, node) that differ in at most ``radius`` bits, in batches."""
        for begin in range(0, len(codes), 256):
            query = np.arange(begin, min(len(codes), begin + 256))
            node = np.zeros(len(query), np.int64)
            while len(query):
                apart = np.bitwise_count(codes[query] ^ self.codes[node]).astype(np.int64)
                near = apart <= radius
                yield query[near], node[near]
                edges = apart[:, None] + np.arange(-radius, radius + 1)
                below = np.where((edges >= 0) & (edges <= 64), self.children[node[:, None], np.clip(edges, 0, 64)], -1)
                row, column = np.nonzero(below >= 0)
                query, node = query[row], below[row, column].astype(np.int64)


def _stars(codes: np.ndarray, radius: int) -> np.ndarray:
    """For each code the position of one code of its component within ``radius`` bits, the same for all of it."""
    label = np.arange(len(codes))
    for a, b in BKTree(codes).within(codes, radius):
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                break
            np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while (label[label] != label).any():
                label = label[label]
    return label


def _blocks(shared: int, parts: int) -> list[int]:
    """The bits outside ``shared``, dealt to ``parts`` masks that each include ``shared``."""
    free = [b for b in range(64) if not shared >> b & 1]
    cut = [round(i * len(free) / parts) for i in range(parts + 1)]
    return [shared | sum(1 << b for b in free[i:j]) for i, j in zip(cut, cut[1:])]


def _long(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def links(codes: DataFrame, radius: int = MAX_BITS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly the distinct codes of ``codes`` within ``radius`` bits of each other.

    A group of codes that agree on some bits and outgrow one tree is split by the next blocks of bits.
    Codes are distinct, so a group shrinks below any tree size once enough bits are shared.
    """
    (code,) = codes.columns

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tree(parts: list[np.ndarray]) -> pa.RecordBatch:
            here = np.unique(np.concatenate(parts))
            star = _stars(here.view(np.uint64), radius)
            moved = star != np.arange(len(here))
            return pa.RecordBatch.from_arrays([pa.array(here[moved]), pa.array(here[star[moved]])], ["a", "b"])

        held, size, last = [], 0, None
        for batch in batches:
            shares, found = batch.column("share").to_numpy(), batch.column("code").to_numpy()
            begin = 0
            for end in [*(np.flatnonzero(np.diff(shares)) + 1).tolist(), len(shares)]:
                if size >= TREE_FILL and shares[begin] != last:  # whole groups only
                    yield tree(held)
                    held, size = [], 0
                held.append(found[begin:end])
                size, last, begin = size + end - begin, shares[begin], end
        if held:
            yield tree(held)

    masks, rest, out = [0], codes.select(F.col(code).alias("code"), F.lit(0).cast("long").alias("mask")), None
    while True:
        split = {m: _blocks(m, radius + 1) for m in masks}
        masks = sorted({x for xs in split.values() for x in xs})
        choices = F.create_map(*[part for m, xs in split.items() for part in (_long(m), F.array(*map(_long, xs)))])
        keyed = rest.select("code", F.explode(choices[F.col("mask")]).alias("mask"))
        keyed = keyed.withColumn("share", F.xxhash64("mask", F.col("code").bitwiseAND(F.col("mask"))))
        heavy = stored(keyed.groupBy("share").count().where(F.col("count") > tree_size).select("share"))
        none = heavy.isEmpty()
        light = keyed if none else keyed.join(heavy, "share", "left_anti")
        shards = light.select("share", "code").repartition("share").sortWithinPartitions("share")
        found = shards.mapInArrow(linked, "a long, b long")
        out = found if out is None else out.union(found)
        if none:
            return out
        rest = stored(keyed.join(heavy, "share", "left_semi").select("code", "mask").distinct())


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS
) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of each row of ``docs``.

    Rows belong together when a chain of fingerprints joins them, each within ``radius`` bits of the
    next; ``component_id`` is the smallest key of the chain.  Null, empty and blank texts have fingerprint
    zero and are linked like any other.  Repeated rows each get their row; null keys are never the
    smallest, so a component of null keys only has a null ``component_id``.
    """
    rows = stored(fingerprints(docs, key, text, shingle_words))
    codes = stored(rows.groupBy("fingerprint").agg(F.min(key).alias("first")))
    joined = components(links(codes.select("fingerprint"), radius))
    named = codes.join(joined, F.col("node") == F.col("fingerprint"), "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    smallest = named.groupBy("group").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "group").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(key, "fingerprint", "component_id")
