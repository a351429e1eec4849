"""Benchmark decontamination through a positional inverted index.

The corpus is indexed in shards.  A shard's row holds its documents, its terms and, term by term, the
sorted positions of each term (its postings).  A phrase is found by taking the postings of its rarest
term in the shard, shifting them to where the phrase would begin, and intersecting them with the shifted
postings of the other terms, rarest first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logpulse.llm.storage import stored

WINDOW_WORDS = 13
# A word may be so far from its place for a proximity match.
SLOP_WORDS = 2
# Words after which an index shard is closed: about 5 MB of text.
SHARD_WORDS = 1_000_000
# Text of benchmark items sent to every task at once; larger sets are searched in several passes.
ITEM_BYTES = 8_000_000
# Occurrences of rarest terms that are checked at a time.
PLACES_AT_ONCE = 1_000_000

# Lower-case ASCII; everything but digits, letters and bytes of non-ASCII characters becomes a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text", shard_words: int = SHARD_WORDS) -> DataFrame:
    """The positional index of ``docs``, one row for each shard; it can be stored and searched again.

    ``keys`` and ``sizes`` hold the documents and their word counts, ``terms`` the distinct words,
    ``counts`` how often each occurs, and ``postings`` the positions of the first term, then of the next.
    Positions count words from the start of the shard, with a gap after each document, so that no phrase
    runs on into the next one.  Null texts have no words.
    """
    schema = T.StructType(
        [
            T.StructField("shard", T.LongType()),
            T.StructField("keys", T.ArrayType(docs.schema[key].dataType)),
            T.StructField("sizes", T.ArrayType(T.IntegerType())),
            T.StructField("terms", T.ArrayType(T.BinaryType())),
            T.StructField("counts", T.ArrayType(T.IntegerType())),
            T.StructField("postings", T.BinaryType()),
        ]
    )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)

        def shard(number: int, keys: list, codes: list[np.ndarray], terms: dict[bytes, int]) -> pa.RecordBatch:
            sizes = np.array([len(c) for c in codes])
            code = np.concatenate(codes)
            place = np.arange(len(code)) + np.repeat(np.arange(len(sizes)) * _gap(), sizes)
            row = {
                "shard": number,
                "keys": keys,
                "sizes": sizes.tolist(),
                "terms": list(terms),
                "counts": np.bincount(code, minlength=len(terms)).tolist(),
                "postings": place[np.argsort(code, kind="stable")].astype("<u4").tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        number, keys, codes, size = TaskContext.get().partitionId() << 32, [], [], 0
        terms: dict[bytes, int] = defaultdict(lambda: len(terms))
        for batch in batches:
            for k, t in zip(batch.column("key"), batch.column("text")):
                words = words_of(t.as_py())
                keys.append(k.as_py())
                codes.append(np.fromiter(map(terms.__getitem__, words), np.int32, len(words)))
                size += len(words) + 1
                if size >= shard_words:
                    yield shard(number, keys, codes, terms)
                    number, keys, codes, size = number + 1, [], [], 0
                    terms.clear()
        if keys:
            yield shard(number, keys, codes, terms)

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(index, schema)


def _gap() -> int:
    return WINDOW_WORDS + 2 * SLOP_WORDS + 1


class _Windows:
    """Distinct windows of benchmark items, as numbers of their terms."""

    def __init__(self, items: list[tuple], window: int) -> None:
        terms: dict[bytes, int] = defaultdict(lambda: len(terms))
        owners: dict[tuple[int, ...], set] = defaultdict(set)
        for item, text in items:
            words = [terms[w] for w in words_of(text)]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners[tuple(words[at : at + window])].add(item)
        self.terms = dict(terms)
        self.sizes = np.array([len(w) for w in owners], np.int64)
        self.words = np.full((len(owners), window), -1, np.int64)
        for row, found in enumerate(owners):
            self.words[row, : len(found)] = found
        self.owners = list(owners.values())


def _search(windows: _Windows, terms: list[bytes], counts: np.ndarray, postings: np.ndarray, slop: int) -> Iterator[tuple]:
    """(window numbers, start positions, whether exact), from the rarest term of each window."""
    number = {t: i for i, t in enumerate(terms) if t in windows.terms}
    code = np.full(len(windows.terms) + 1, -1, np.int64)
    for term, i in number.items():
        code[windows.terms[term]] = i
    ends = np.cumsum(counts)
    local = code[windows.words]
    inside = windows.words >= 0
    alive = np.flatnonzero(((local >= 0) | ~inside).all(axis=1))
    if not len(alive):
        return
    # One sorted array of (term, position) holds all postings, so a look-up is a binary search.
    keyed = np.repeat(np.arange(len(counts)), counts) << 32 | postings
    often = np.where(inside[alive], counts[local[alive]], np.iinfo(np.int64).max)
    order = np.argsort(often, axis=1, kind="stable")
    rarest = local[alive, order[:, 0]]
    # The rarest word may be out of place itself, so every start within the slop is tried.
    moves = np.arange(-slop, slop + 1)
    upto = np.cumsum(counts[rarest] * len(moves))
    begin = 0
    while begin < len(alive):
        done = upto[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(upto, done + PLACES_AT_ONCE, side="right")))
        each = counts[rarest[begin:end]]
        row = np.repeat(np.arange(begin, end), each)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
        start = postings[ends[rarest[row]] - counts[rarest[row]] + nth].astype(np.int64) - order[row, 0]
        row, start, exact = np.repeat(row, len(moves)), (start[:, None] + moves).ravel(), np.tile(moves == 0, len(row))
        for k in range(1, order.shape[1]):
            place = order[row, k]
            term = local[alive[row], place]
            ask = windows.words[alive[row], place] >= 0
            wanted = (term << 32) + start + place
            at = np.searchsorted(keyed, wanted - slop)
            near = (at < len(keyed)) & (keyed[np.minimum(at, len(keyed) - 1)] <= wanted + slop)
            if slop:
                hit = np.searchsorted(keyed, wanted)
                exact &= ~ask | ((hit < len(keyed)) & (keyed[np.minimum(hit, len(keyed) - 1)] == wanted))
            keep = near | ~ask
            row, start, exact = row[keep], start[keep], exact[keep]
        yield alive[row], start, exact
        begin = end


def find_phrases(
    index: DataFrame, items: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW_WORDS, slop: int = SLOP_WORDS, key: str = "doc_id", item_bytes: int = ITEM_BYTES
) -> DataFrame:
    """Occurrences of the items' windows of ``window`` words: one row for each document of the index.

    An item of fewer words is one window; an item without words has none.  ``n_words`` counts the
    document's words, ``n_hit`` those inside any exact occurrence.  ``spans`` lists the hit passages as
    (start, end) in words, end exclusive; ``items`` the items with exact occurrences and ``near`` those that
    only occur with words up to ``slop`` places from theirs.
    """
    if window + 2 * slop + 1 > _gap():
        raise ValueError(f"a window and its slop span at most {_gap() - 1} words")
    spark = index.sparkSession
    kind = items.schema[item].dataType
    rows = items.select(F.col(item).alias("item"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + total // item_bytes
    schema = T.StructType().add("shard", "long").add("nth", "integer").add("key", index.schema["keys"].dataType.elementType).add("n_words", "long")
    schema = schema.add("spans", T.ArrayType(T.StructType().add("start", "integer").add("end", "integer"))).add("items", T.ArrayType(kind)).add("near", T.ArrayType(kind))

    def searched(index: DataFrame, known) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark.sql.pandas.types import to_arrow_schema

            arrow, windows = to_arrow_schema(schema), _Windows(known.value, window)
            for batch in batches:
                for shard in batch.to_pylist():
                    sizes = np.array(shard["sizes"], np.int64)
                    starts = np.cumsum(sizes) - sizes + np.arange(len(sizes)) * _gap()
                    spans, exact, near = defaultdict(list), defaultdict(set), defaultdict(set)
                    postings = np.frombuffer(shard["postings"], "<u4")
                    for found, at, same in _search(windows, shard["terms"], np.array(shard["counts"], np.int64), postings, slop):
                        doc = np.searchsorted(starts, at + slop, side="right") - 1
                        for w, d, s, e in zip(found.tolist(), doc.tolist(), (at - starts[doc]).tolist(), same.tolist()):
                            (exact if e else near)[d].update(windows.owners[w])
                            if e:
                                spans[d].append((s, s + int(windows.sizes[w])))
                    out = [
                        {
                            "shard": shard["shard"],
                            "nth": d,
                            "key": key,
                            "n_words": size,
                            "spans": _merged(spans.get(d, ())),
                            "items": list(dict.fromkeys(exact.get(d, ()))),
                            "near": [i for i in dict.fromkeys(near.get(d, ())) if i not in exact.get(d, ())],
                        }
                        for d, (key, size) in enumerate(zip(shard["keys"], shard["sizes"]))
                    ]
                    yield pa.RecordBatch.from_pylist(out, schema=arrow)

        return index.mapInArrow(search, schema)

    source = stored(index) if passes > 1 else index
    parts = []
    for i in range(passes):
        part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i) if passes > 1 else rows
        parts.append(searched(source, spark.sparkContext.broadcast([tuple(r) for r in part.distinct().sort("item", "text").collect()])))
    found = parts[0] if passes == 1 else _union(parts)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(F.col("key").alias(key), "n_words", n_hit.alias("n_hit"), "spans", "items", "near")


def _union(parts: list[DataFrame]) -> DataFrame:
    """One row for each document, from the rows of several searches of the same index."""
    rows = reduce(DataFrame.union, parts).groupBy("shard", "nth").agg(
        F.first("key").alias("key"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"),
    )
    joined = F.expr("""aggregate(spans, cast(array() AS array<struct<start: int, end: int>>), (done, s) -> CASE
        WHEN size(done) > 0 AND s.start <= done[size(done) - 1].end THEN concat(slice(done, 1, size(done) - 1), array(
            named_struct('start', done[size(done) - 1].start, 'end', greatest(s.end, done[size(done) - 1].end))))
        ELSE concat(done, array(s)) END)""")
    return rows.withColumn("spans", joined).withColumn("near", F.array_except("near", "items"))


def _merged(spans) -> list[dict]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [{"start": s, "end": e} for s, e in out]


def contaminated() -> Column:
    """Whether at least a twentieth of a searched document's words are benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
