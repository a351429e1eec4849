"""How the wording of each source differs from that of its language and of the language's other sources.

The corpus is indexed in one pass.  Each task gathers postings (term, source, count) in memory until a block is
full, and writes the block as one term-sorted run for each hash shard.  A shard's runs are merged through a heap
into term frequencies.  Two sources are then compared as if they shared no term, which takes only the number of
terms with each count, and the terms that they do share add corrections.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.storage import stored
from logpulse.operators.sizing import broadcast_if_small

# Documents of a language that a term must stand in.
LEAST_DOCS = 3
# Terms listed for each source, from the one it overuses most.
TOP_TERMS = 200
# Shares are whole billionths.
WHOLE = 1_000_000_000
# A block is closed at about this many bytes, counting 150 for a term and 12 for a posting.
BLOCK_BYTES = 120_000_000
SHARDS = 4096
# Runs of a shard that are merged at a time; merged runs wait for others of their size.
FAN_IN = 64
# Bytes of a text that are split into terms at a time.
SLICE = 1 << 20
# Pairs of postings that are compared at a time.
PAIRS_AT_ONCE = 1_000_000
# ASCII letters in lower case and all bytes of other characters; the rest separates terms.
LETTERS = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def terms(text: bytes) -> Iterator[bytes]:
    """The runs of letters in a UTF-8 text, with A-Z in lower case; every non-ASCII character counts as a letter."""
    at = 0
    while at < len(text):
        end = at + SLICE
        while end < len(text) and LETTERS[text[end]] != 32:
            end += 1
        yield from text[at:end].translate(LETTERS).split()
        at = end


class Run(NamedTuple):
    """Sorted terms, the number of postings of each, and the postings: group, occurrences and documents."""

    terms: list[bytes]
    sizes: np.ndarray
    groups: np.ndarray
    counts: np.ndarray
    docs: np.ndarray


def _sums(place: np.ndarray, group: np.ndarray, counts: np.ndarray, docs: np.ndarray, n_terms: int) -> tuple[np.ndarray, ...]:
    """Postings sorted by place of the term and group, equal ones added up; and the number of each term's postings."""
    order = np.lexsort((group, place))
    place, group = place[order], group[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 0) | (np.diff(group) != 0)])) if len(place) else np.empty(0, np.int64)
    add = (lambda x: np.add.reduceat(x[order], first)) if len(first) else (lambda x: x)
    return np.bincount(place[first], minlength=n_terms), group[first], add(counts), add(docs)


class Block:
    """The postings of documents, gathered in memory."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict(lambda: len(self.numbers))
        self.parts: list[tuple[int, np.ndarray, np.ndarray]] = []
        self.postings = 0

    def add(self, group: int, text: bytes) -> None:
        found, counts = np.unique(np.fromiter(map(self.numbers.__getitem__, terms(text)), np.int32), return_counts=True)
        self.parts.append((group, found, counts.astype(np.int32)))
        self.postings += len(found)

    def full(self) -> bool:
        return 150 * len(self.numbers) + 12 * self.postings > BLOCK_BYTES

    def runs(self) -> pa.RecordBatch:
        """One row for each shard that the block has terms of."""
        words = list(self.numbers)
        shard = np.fromiter((zlib.crc32(w) % SHARDS for w in words), np.int32, len(words))
        order = np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)
        order = order[np.argsort(shard[order], kind="stable")]
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        group = np.repeat([g for g, _, _ in self.parts], [len(f) for _, f, _ in self.parts]).astype(np.int32)
        counts = np.concatenate([c for _, _, c in self.parts])
        sizes, *postings = _sums(place[np.concatenate([f for _, f, _ in self.parts])], group, counts, np.ones(len(group), np.int32), len(words))
        held, begins = np.unique(shard[order], return_index=True)
        begins = np.append(begins, len(words))
        by_term = pa.array(begins, pa.int32())
        by_posting = pa.array(np.concatenate([[0], np.cumsum(sizes)])[begins], pa.int32())
        lists = [pa.ListArray.from_arrays(by_term, pa.array([words[i] for i in order], pa.binary()))]
        lists.append(pa.ListArray.from_arrays(by_term, pa.array(sizes, pa.int32())))
        lists += [pa.ListArray.from_arrays(by_posting, pa.array(x, pa.int32())) for x in postings]
        return pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), *lists], ["shard", *Run._fields])


def merge(runs: list[Run]) -> Run:
    """One run with the postings of all."""
    if len(runs) == 1:
        return runs[0]
    begins = np.cumsum([0, *(len(r.terms) for r in runs)]).tolist()
    words, entries, numbers = [], [], []
    for word, entry in heapq.merge(*(zip(r.terms, range(b, b + len(r.terms))) for r, b in zip(runs, begins))):
        if not words or words[-1] != word:
            words.append(word)
        entries.append(entry)
        numbers.append(len(words) - 1)
    place = np.empty(begins[-1], np.int64)
    place[entries] = numbers
    sizes, groups, counts, docs = (np.concatenate(x) for x in list(zip(*runs))[1:])
    return Run(words, *_sums(np.repeat(place, sizes), groups, counts, docs, len(words)))


def _merged_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Run]:
    """The merged run of each shard; ``batches`` holds a shard's runs one after the other."""

    def tidy(tiers: list[list[Run]], least: int) -> Run | None:
        """Merges full tiers into the next one; with ``least`` 1, everything."""
        carried = None
        for tier, runs in enumerate(tiers):
            if carried:
                runs.append(carried)
                carried = None
            if len(runs) >= least:
                carried = merge(runs)
                tiers[tier] = []
        if carried and least > 1:
            tiers.append([carried])
        return carried

    at, tiers = None, []
    for batch in batches:
        lists = [batch.column(name) for name in Run._fields]
        for i, shard in enumerate(batch.column("shard").to_pylist()):
            if shard != at:
                if tiers:
                    yield tidy(tiers, 1)
                at, tiers = shard, [[]]
            numbers = [x[i].values.to_numpy().astype(np.int64) for x in lists[1:]]
            tiers[0].append(Run(lists[0][i].as_py(), *numbers))
            if len(tiers[0]) >= FAN_IN:
                tidy(tiers, FAN_IN)
    if tiers:
        yield tidy(tiers, 1)


def frequencies(docs: DataFrame, groups: list[tuple[str, str]], least_docs: int = LEAST_DOCS) -> DataFrame:
    """Terms in at least ``least_docs`` documents of a language: ``language``, ``term``, and ``groups`` with ``counts``.

    ``docs`` has the columns ``lang``, ``source`` and ``text`` without nulls.  ``groups`` are its languages and
    sources in order; a group's number is its place there, a language's number that of its first group.
    """
    number = docs.sparkSession.sparkContext.broadcast({group: n for n, group in enumerate(groups)})
    first: dict[str, int] = {}
    language_of = np.array([first.setdefault(lang, n) for n, (lang, _) in enumerate(groups)], np.int64)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block()
        for batch in batches:
            keys = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
            for key, text in zip(keys, batch.column("text").cast(pa.binary())):
                block.add(number.value[key], text.as_py())
                if block.full():
                    yield block.runs()
                    block = Block()
        if block.postings:
            yield block.runs()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _merged_shards(batches):
            word, language = np.repeat(np.arange(len(run.terms)), run.sizes), language_of[run.groups]
            begins = np.flatnonzero(np.concatenate([[True], (np.diff(word) != 0) | (np.diff(language) != 0)]))
            kept = np.add.reduceat(run.docs, begins) >= least_docs
            sizes = np.diff(np.append(begins, len(word)))
            posting, ends = np.repeat(kept, sizes), pa.array(np.concatenate([[0], np.cumsum(sizes[kept])]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(language[begins][kept], pa.int32()),
                    pa.array([run.terms[i] for i in word[begins][kept]], pa.binary()).cast(pa.string()),
                    pa.ListArray.from_arrays(ends, pa.array(run.groups[posting], pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(run.counts[posting], pa.int64())),
                ],
                ["language", "term", "groups", "counts"],
            )

    runs = docs.select("lang", "source", "text").mapInArrow(
        index, "shard int, terms array<binary>, sizes array<int>, groups array<int>, counts array<int>, docs array<int>"
    )
    runs = runs.repartition("shard").sortWithinPartitions("shard")
    return runs.mapInArrow(count, "language int, term string, groups array<int>, counts array<long>")


def share(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One billionth more than (count + 1) / size, cut to whole billionths; three digits at a time, so nothing overflows."""
    out, rest = np.divmod(counts + 1, sizes)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, sizes)
        out = out * 1000 + digits
    return out + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _pair_sums(a: np.ndarray, b: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
    pairs = pa.table({"a": pa.array(a, pa.int32()), "b": pa.array(b, pa.int32()), "value": value}).filter(pa.array(a != b))
    out = pairs.group_by(["a", "b"]).aggregate([("value", "sum")]).rename_columns(["a", "b", "value"])
    return out.combine_chunks().to_batches()[0] if len(out) else pa.RecordBatch.from_pylist([], out.schema)


def _spans(sizes: np.ndarray) -> Iterator[slice]:
    """Slices of ``sizes`` that each add up to about ``PAIRS_AT_ONCE`` at most."""
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + PAIRS_AT_ONCE, side="right")))
        yield slice(at, to)
        at = to


def pair_values(found: DataFrame, sizes: np.ndarray, present: np.ndarray, n_terms: np.ndarray, language_of: np.ndarray) -> DataFrame:
    """``a``, ``b`` and ``value`` for each two groups of a language: the gaps of all its terms, from ``a`` to ``b``.

    By group: ``sizes`` is what its shares are taken of, ``present`` its number of terms, ``n_terms`` its language's.
    """
    spark = found.sparkSession
    none = share(np.zeros(len(sizes), np.int64), sizes)
    first, last = np.searchsorted(language_of, language_of), np.searchsorted(language_of, language_of, side="right")
    known = spark.sparkContext.broadcast((sizes, none, first, last))

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each group's terms against the others of its language, as if no other group had them."""
        sizes, none, first, last = known.value
        for batch in batches:
            group, count, n = (batch.column(c).to_numpy() for c in ("group", "count", "n"))
            for span in _spans(last[group] - first[group]):
                a, c, times = group[span], count[span], n[span]
                others = last[a] - first[a]
                b = np.arange(others.sum()) - np.repeat(np.cumsum(others) - others - first[a], others)
                p, a, times = (np.repeat(x, others) for x in (share(c, sizes[a]), a, times))
                yield _pair_sums(np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([times * gap(p, none[b]), times * (gap(none[b], p) - gap(none[b], none[a]))]))

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What changes because two groups share a term."""
        sizes, none, _, _ = known.value
        for batch in batches:
            lists = batch.column("groups")
            group, count = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
            held = lists.value_lengths().to_numpy()
            begin, others = np.repeat(np.cumsum(held) - held, held), np.repeat(held, held)
            p = share(count, sizes[group])
            for span in _spans(others):
                many = others[span]
                x = np.repeat(np.arange(span.start, span.stop), many)
                y = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - begin[span], many)
                a, b = group[x], group[y]
                yield _pair_sums(a, b, gap(p[x], p[y]) - gap(p[x], none[b]) - gap(none[a], p[y]) + gap(none[a], none[b]))

    postings = found.select(F.inline(F.arrays_zip("groups", "counts"))).toDF("group", "count")
    alike = postings.groupBy("group", "count").agg(F.count("*").alias("n"))
    absent = spark.createDataFrame([(g, 0, int(n_terms[g] - present[g])) for g in range(len(sizes))], "group int, count long, n long")
    schema = "a int, b int, value long"
    parts = alike.union(absent).mapInArrow(alone, schema).union(found.select("groups", "counts").mapInArrow(together, schema))
    return parts.groupBy("a", "b").agg(F.sum("value").alias("value"))


def _share(count: Column, size: Column) -> Column:
    """``share`` for columns."""
    return F.call_function("div", (count + 1).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)"), size.cast("decimal(20,0)")) + 1


def source_divergence(
    docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Each source's distance from the other sources of its language, and the terms it overuses.

    ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.  In part ``pair`` the item is another source of the
    language, in part ``term`` a term that takes a larger share of the source than of the language (the first
    ``top_terms``).  A term's value is (p - q)² / q, cut to a whole number, where p is its share of the source and q that
    of the other source or the language; a pair's value adds up all terms of the language.  Ranks start at 1 with the
    largest value; ties go by item.

    A language's terms stand in at least ``least_docs`` of its documents; rows that repeat count again.  Null columns
    are empty texts.  A language without terms has pairs of value 0.  An empty table gives no rows.  The languages and
    sources pass through the driver: the result has a row for each pair of sources, so they are few beside it.
    """
    spark = docs.sparkSession
    named = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(to) for c, to in ((lang, "lang"), (source, "source"), (text, "text"))])
    groups = sorted((r.lang, r.source) for r in named.select("lang", "source").distinct().collect())
    found = stored(frequencies(named, groups, least_docs))
    postings = found.select("language", "term", F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x).alias("all"), F.inline(F.arrays_zip("groups", "counts")))
    postings = postings.withColumnsRenamed({"groups": "group", "counts": "count"})
    first: dict[str, int] = {}
    language_of = np.array([first.setdefault(x, n) for n, (x, _) in enumerate(groups)], np.int64)
    occurring, present, n_terms, whole = (np.zeros(len(groups), np.int64) for _ in range(4))
    for r in postings.groupBy("group").agg(F.sum("count").alias("count"), F.count("*").alias("terms")).collect():
        occurring[r.group], present[r.group] = r["count"], r.terms
    for r in found.groupBy("language").count().collect():
        n_terms[language_of == r.language] = r["count"]
    np.add.at(whole, language_of, occurring)
    sizes = np.maximum(occurring + n_terms, 1)
    names = [(n, *group, int(sizes[n]), int(max(whole[language_of[n]] + n_terms[n], 1))) for n, group in enumerate(groups)]
    names = broadcast_if_small(spark.createDataFrame(names, "group int, lang string, source string, size long, whole long"), rows=len(names))

    pairs = pair_values(found, sizes, present, n_terms, language_of)
    items = names.select(F.col("group").alias("b"), F.col("source").alias("item"))
    pairs = pairs.join(names.withColumnRenamed("group", "a"), "a").join(items, "b").select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    shares = postings.join(names, "group").select("lang", "source", "term", _share(F.col("count"), F.col("size")).alias("p"), _share(F.col("all"), F.col("whole")).alias("q"))
    over = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(over.select("*", rank).where(F.col("rank") <= top_terms))
