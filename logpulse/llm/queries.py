"""Registered jobs over the corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logpulse.llm import bpe, divergence, lines, neighbours, packing, phrases, pseudonyms, quality, secrets, simhash, token_counts
from logpulse.sources.tables import read_table


def ranks_path() -> str:
    """The multilingual vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@F.pandas_udf(T.StringType())
def _ids_sha256(ids):
    from hashlib import sha256

    return ids.map(lambda row: sha256(row.astype("<u4").tobytes()).hexdigest())


@F.pandas_udf(T.LongType())
def _ids_crc32(ids):
    from zlib import crc32

    return ids.map(lambda row: crc32(row.astype("<u4").tobytes()))


def sha256(text: Column | str) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text decoded from them."""
    ranks = bpe.read_ranks(ranks_path())
    encoded = bpe.decode(bpe.encode(read_table(spark, sf_dir, "documents"), ranks), ranks)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, _ids_sha256("ids").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's words that also stand in benchmark items, and whether they contaminate it."""
    index = phrases.build_index(read_table(spark, sf_dir, "documents"))
    found = phrases.find_phrases(index, read_table(spark, sf_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        sha256(F.array_join(names, ",")).alias("items_sha256"),
        phrases.contaminated().alias("contaminated"),
        F.size("near").cast("long").alias("n_near_items"),
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def line_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token count and how its lines share it."""
    docs = read_table(spark, sf_dir, "documents")
    return token_counts.count_tokens(docs, F.split("text", "\n"), bpe.read_ranks(ranks_path()))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score, learnt from the labelled documents outside the held-out fifth."""
    docs = read_table(spark, sf_dir, "documents")
    scored = quality.score(docs, quality.train(docs, read_table(spark, sf_dir, "labels")))
    return scored.select(
        "doc_id",
        (~quality.learnable()).alias("held_out"),
        "score",
        (F.col("score") >= quality.LEAST_SCORE).cast("int").alias("predicted"),
    )


def repeated_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of lines, and which of them repeat an earlier line of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"))
    found = counted.join(lines.repeated_lines(docs), "doc_id", "left")
    repeats = F.coalesce("repeats", F.array().cast("array<int>"))
    return found.select("doc_id", "n_lines", F.size(repeats).cast("long").alias("n_repeats"), repeats.alias("repeats"))


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced, under the key in ``PSEUDONYM_KEY``.

    Without one, a new key is drawn, so the pseudonyms can't be undone, nor linked to those of other runs.
    """
    key = os.environ.get("PSEUDONYM_KEY") or token_hex(32)
    return pseudonyms.pseudonymised(read_table(spark, sf_dir, "documents"), key).select("doc_id", "text", "replaced")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's secrets, and how many of them look live."""
    found = secrets.find_secrets(read_table(spark, sf_dir, "documents"))
    number = {kind: (F.size("spans") - F.size(F.array_remove("spans.kind", kind))).cast("long") for kind in secrets.BASE_KINDS}
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select(
        "doc_id",
        *[n.alias(f"n_{kind}") for kind, n in number.items()],
        sha256(secrets.listed(base)).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
        F.filter("spans", lambda s: s["live"]).alias("live"),
    )


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the wording of each source is from the other sources of its language, and the terms it overuses."""
    return divergence.source_divergence(read_table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2,048 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        packed = packing.pack_documents(read_table(spark, sf_dir, "documents"), file.read())
    length = F.size("ids").cast("long").alias("length")
    return packed.select("doc_id", "start", length, _ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
