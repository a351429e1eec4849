"""Byte-level BPE over a whole corpus, encoding each distinct word once.

Documents are cut into pre-tokens in blocks.  A block keeps its documents as positions in its own
word list; only the word lists are shuffled, by word, so equal words of all blocks meet and are
encoded once.  The ids go back to their block and each document is reassembled by position.
"""

from __future__ import annotations

import base64
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logpulse.llm.storage import stored

# Where the vocabulary files' publisher splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pre-tokens after which a block is closed: about 35 MB of text, 150 MB of memory while it is built.
BLOCK_WORDS = 6_000_000
# Words of a block that are counted or numbered at a time.
STEP_WORDS = 500_000
# Tokens handed to Spark in one Arrow batch.
BATCH_TOKENS = 500_000
# No UTF-8 text contains this byte.
WORD_END = b"\xff"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a ``.tiktoken`` file (a base64 token and its rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class _Block:
    """Documents as positions in a list of distinct words."""

    def __init__(self) -> None:
        self.keys: list = []
        self.codes: list[np.ndarray] = []
        self.numbers: dict[str, int] = defaultdict(lambda: len(self.numbers))
        self.size = 0

    def add(self, key, words: list[str]) -> None:
        self.keys.append(key)
        self.codes.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.size += len(words) + 1

    def pack(self, number: int, buckets: int, schema: pa.Schema) -> pa.RecordBatch:
        sizes, codes = [len(c) for c in self.codes], np.concatenate(self.codes)
        self.codes.clear()
        # Step by step, since numpy widens each array it counts or looks up.
        steps = range(0, max(1, len(codes)), STEP_WORDS)
        counts = sum(np.bincount(codes[i : i + STEP_WORDS], minlength=len(self.numbers)) for i in steps)
        order = np.argsort(-counts, kind="stable")  # frequent words get small numbers, which compress well
        rank = np.empty(len(order), "<u4")
        rank[order] = np.arange(len(order))
        words = np.array([w.encode() for w in self.numbers], dtype=object)[order]
        bucket = np.fromiter((zlib.crc32(w) % buckets for w in words), np.int32, len(words))
        by_bucket = np.argsort(bucket, kind="stable")
        parts = np.split(words[by_bucket], np.searchsorted(bucket[by_bucket], np.arange(1, buckets)))
        compress = zstandard.ZstdCompressor(level=3).compress
        planes = np.empty((4, len(codes)), np.uint8)
        for i in steps:
            planes[:, i : i + STEP_WORDS] = rank[codes[i : i + STEP_WORDS]].view(np.uint8).reshape(-1, 4).T
        row = {
            "block": number,
            "keys": self.keys,
            "sizes": sizes,
            "places": zstandard.compress(planes.ravel(), 9),
            "buckets": compress(bucket.astype("<u4").tobytes()),
            "words": [{"bucket": i, "words": compress(WORD_END.join(p))} for i, p in enumerate(parts) if len(p)],
        }
        return pa.RecordBatch.from_pylist([row], schema=schema)


def _unpack(blob: bytes, planes: int = 0) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8)
    return (raw.reshape(planes, -1).T.copy() if planes else raw).view("<u4").ravel()


def _blocks(docs: DataFrame, buckets: int, block_words: int) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("block", T.LongType()),
            T.StructField("keys", T.ArrayType(docs.schema["key"].dataType)),
            T.StructField("sizes", T.ArrayType(T.IntegerType())),
            T.StructField("places", T.BinaryType()),
            T.StructField("buckets", T.BinaryType()),
            T.StructField("words", T.ArrayType(T.StructType().add("bucket", "integer").add("words", "binary"))),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, split = to_arrow_schema(schema), regex.compile(SPLIT_PATTERN).findall
        number, block = TaskContext.get().partitionId() << 32, _Block()
        for batch in batches:
            for key, text in zip(batch.column("key"), batch.column("text")):
                block.add(key.as_py(), split(text.as_py() or ""))
                if block.size >= block_words:
                    yield block.pack(number, buckets, arrow)
                    number, block = number + 1, _Block()
        if block.keys:
            yield block.pack(number, buckets, arrow)

    return docs.mapInArrow(cut, schema)


def _encode_words(words: DataFrame, ranks) -> DataFrame:
    """``words`` (block, bucket, words), a bucket's rows together: each distinct word is encoded once."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words are whole pre-tokens, so this encoder doesn't split them again.
        coder = tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks.value, special_tokens={})
        compress, expand = zstandard.ZstdCompressor(level=3).compress, zstandard.ZstdDecompressor().decompress
        at, known = None, {}
        for batch in batches:
            counts, tokens = [], []
            for bucket, blob in zip(batch.column("bucket").to_pylist(), batch.column("words")):
                if bucket != at:
                    at, known = bucket, {}
                found = []
                for word in expand(blob.as_py()).split(WORD_END):
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = coder.encode_ordinary(word.decode())
                    found.append(ids)
                counts.append(compress(np.fromiter(map(len, found), "<u4", len(found)).tobytes()))
                tokens.append(compress(np.array([i for ids in found for i in ids], "<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("bucket"), pa.array(counts, pa.binary()), pa.array(tokens, pa.binary())],
                ["block", "bucket", "counts", "tokens"],
            )

    return words.mapInArrow(encode, "block long, bucket int, counts binary, tokens binary")


def _reassemble(blocks: DataFrame, key_type: T.DataType) -> DataFrame:
    schema = T.StructType([T.StructField("key", key_type), T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("sizes", "places", "buckets", "encoded")}
                keys = batch.column("keys")[i].values
                if row["encoded"]:
                    parts = sorted(row["encoded"], key=lambda p: p["bucket"])
                    by_bucket = np.argsort(_unpack(row["buckets"]), kind="stable")
                    in_parts = np.concatenate([_unpack(p["counts"]) for p in parts]).astype(np.int64)
                    tokens = np.concatenate([_unpack(p["tokens"]) for p in parts]).astype(np.int32)
                    counts, starts = np.empty_like(in_parts), np.empty_like(in_parts)
                    counts[by_bucket], starts[by_bucket] = in_parts, np.cumsum(in_parts) - in_parts
                    places = _unpack(row["places"], planes=4)
                ends = np.cumsum(row["sizes"])
                first = 0
                while first < len(ends):
                    begin = ends[first] - row["sizes"][first]
                    last = max(first + 1, int(np.searchsorted(ends, begin + BATCH_TOKENS // 2, side="right")))
                    if ends[last - 1] > begin:
                        here = places[begin : ends[last - 1]]
                        each = counts[here]
                        upto = np.cumsum(each)
                        ids = tokens[np.repeat(starts[here] - upto + each, each) + np.arange(upto[-1])]
                        offsets = np.concatenate([[0], upto])[np.concatenate([[0], ends[first:last] - begin])]
                    else:
                        ids, offsets = np.empty(0, np.int32), np.zeros(last - first + 1, np.int64)
                    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                    yield pa.RecordBatch.from_arrays([keys[first:last].cast(arrow.field("key").type), lists.cast(arrow.field("ids").type)], schema=arrow)
                    first = last

    return blocks.mapInArrow(join, schema)


def encode(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Token ids of each whole text: one row (``key``, ``ids``) for each row of ``docs``.

    Null and empty texts have no ids.  Repeated rows are encoded and returned one by one, a null key
    stays null, and columns other than the two named are not read.  No special tokens are added, and
    their spelling in a text is ordinary text.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(_blocks(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), buckets, block_words))
    words = blocks.select("block", F.inline("words")).repartition("bucket").sortWithinPartitions("bucket")
    encoded = _encode_words(words, spark.sparkContext.broadcast(ranks))
    encoded = encoded.groupBy("block").agg(F.collect_list(F.struct("bucket", "counts", "tokens")).alias("encoded"))
    joined = blocks.drop("words").join(encoded, "block", "left")
    return _reassemble(joined, docs.schema[key].dataType).withColumnRenamed("key", key)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Adds the bytes that each row's ``ids`` stand for; null ids give null, an unknown id fails the job.

    The token table is as large as the vocabulary, so every task holds it and joins by look-up.
    """
    table = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    @F.pandas_udf(T.BinaryType())
    def to_bytes(rows):
        look_up = table.value.__getitem__
        return rows.map(lambda r: None if r is None else b"".join(map(look_up, r.tolist())))

    return encoded.withColumn(to, to_bytes(F.col(ids)))
