"""Corpus cleaning, from raw documents to token ids.

Each stage takes (spark, docs, sf_dir) and returns documents for the next one, which reads them back from
Parquet.  ``sf_dir`` is the folder of the other tables.

Ids may be null or repeated: the stages tell rows apart by a number of their own, ``ROW``, which the first
stage adds in the order of the ids (nulls last) and the last one leaves out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import bpe, lines, phrases, quality, simhash
from logpulse.llm.queries import ranks_path
from logpulse.llm.storage import shared_folder, stored
from logpulse.sources.tables import read_table

# Shorter lines (headings, list marks, brackets) repeat in good texts and stay.
LEAST_LINE_CHARS = 16
ROW = "corpus_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``ROW``, which must be stored before it is used twice; equal ids are ordered by text."""
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return ordered.withColumn(ROW, F.monotonically_increasing_id())


def with_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as the first stage left them, or numbered and stored now."""
    return docs if ROW in docs.columns else stored(numbered(docs))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that the quality model doesn't reject."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    score = f"score_{uuid.uuid4().hex}"
    rows = numbered(docs)
    return quality.score(rows, model, to=score).where(F.col(score) >= quality.LEAST_SCORE).select(*rows.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines of ``LEAST_LINE_CHARS`` or more that repeat an earlier line; a document left without any text goes."""
    docs = with_rows(docs)
    rewritten = lines.without_lines(docs, lines.repeated_lines(docs, key=ROW, least_chars=LEAST_LINE_CHARS), key=ROW)
    return rewritten.where(F.coalesce(F.regexp_like("text", F.lit(r"\S")), F.lit(False)))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates: the one with the smallest id."""
    docs = with_rows(docs)
    kept = simhash.near_duplicates(docs, key=ROW).where(F.col(ROW) == F.col("component_id")).select(F.col(ROW).alias("kept"))
    return docs.join(kept, docs[ROW] == kept["kept"], "left_semi")


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that benchmark passages make up a twentieth of, or more."""
    docs = with_rows(docs)
    found = phrases.find_phrases(phrases.build_index(docs, key=ROW), read_table(spark, sf_dir, "benchmark"), key=ROW)
    dirty = found.where(phrases.contaminated()).select(F.col(ROW).alias("dirty"))
    return docs.join(dirty, docs[ROW] == dirty["dirty"], "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_tokens`` of each document."""
    encoded = bpe.encode(docs, bpe.read_ranks(ranks_path()))
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", distinct_lines),
    ("near-duplicate documents", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; the stages' results stay in the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
