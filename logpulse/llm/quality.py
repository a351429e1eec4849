"""Document quality: surface features of whole texts, scored by an additive model."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.gam import AdditiveModel, fit

# Labelled documents the model is fitted on at most: those whose ids hash lowest.
SAMPLE_ROWS = 40_000
# Documents scoring less are rejected.
LEAST_SCORE = 0.3

FEATURES = (
    "log_words",
    "word_bytes",
    "upper_share",
    "digit_share",
    "symbol_share",
    "bar_share",
    "other_share",
    "stop_share",
    "distinct_word_share",
    "commonest_word_share",
    "symbol_end_share",
    "words_per_line",
    "distinct_line_share",
)
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".,;:?'"]] = True
_SYMBOL = ~(_DIGIT | _LETTER | _SPACE | _STOP)


def features_of(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for one text; all zero without words."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    ink = max(1, int(seen[~_SPACE].sum()))
    counts = Counter(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    ends = np.bincount(np.frombuffer(b"".join([w[-1:] for w in words]), np.uint8), minlength=256)
    return [
        float(np.log(len(words))),
        ink / len(words),
        seen[_UPPER].sum() / ink,
        seen[_DIGIT].sum() / ink,
        seen[_SYMBOL].sum() / ink,
        seen[ord("|")] / ink,
        seen[128:].sum() / ink,
        seen[_STOP].sum() / ink,
        # Long texts repeat words anyway, so the share is taken against the square root of their number.
        len(counts) / len(words) ** 0.5,
        max(counts.values()) / len(words),
        ends[_SYMBOL].sum() / len(words),
        float(np.log(len(words) / len(lines))),
        len(set(lines)) / len(lines),
    ]


def _matrix(texts: pa.Array) -> np.ndarray:
    return np.array([features_of(t.as_py()) for t in texts], np.float64).reshape(len(texts), len(FEATURES))


def learnable(key: str = "doc_id") -> Column:
    """Four fifths of all ids; the labels of the others are kept for measuring."""
    return F.crc32(F.col(key).cast("string")) % 5 != 0


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fits the model on at most ``sample_rows`` labelled documents outside the held-out fifth.

    The sample depends on ids only.  Null labels are ignored; a document with several labels has the highest.
    """
    known = labels.where(F.col(label).isin(0, 1) & learnable(key)).groupBy(F.col(key).alias("key")).agg(F.max(label).cast("double").alias("label"))
    sample = known.orderBy(F.xxhash64("key"), "key").limit(sample_rows)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(sample), "key")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column("text"))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), lists, batch.column("label")], ["key", "features", "label"])

    kind = docs.schema[key].dataType.simpleString()
    measured = rows.mapInArrow(measure, f"key {kind}, features array<double>, label double").toArrow().sort_by([("key", "ascending")])
    values = np.array(measured["features"].combine_chunks().flatten().to_numpy()).reshape(-1, len(FEATURES))
    return fit(values, measured["label"].to_numpy())


def score(docs: DataFrame, model: AdditiveModel, text: str = "text", to: str = "score") -> DataFrame:
    """Adds the probability that a document is good; null and empty texts are scored like any other."""
    from pyspark.sql import types as T

    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(known.value.score(_matrix(texts)))

    return docs.withColumn(to, scored(F.col(text)))
