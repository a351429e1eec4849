"""Token counts of a document's sections, from one encoding of the whole document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.bpe import SPLIT_PATTERN


def first_characters(text: str, token_bytes: np.ndarray) -> np.ndarray:
    """The character that holds each token's first byte, for tokens of the given byte lengths."""
    begins = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    return np.cumsum(begins)[np.cumsum(token_bytes) - token_bytes] - 1


def count_tokens(docs: DataFrame, sections: Column, ranks: dict[bytes, int], separator: str = "\n", key: str = "doc_id") -> DataFrame:
    """Tokens of each document and of its sections: ``key``, ``n_tokens``, ``section_tokens``.

    ``sections`` is an array of strings; a document is its sections joined by ``separator``.  The document
    is encoded once, as a model sees it.  A token belongs to the section that holds its first character,
    also when it runs on into the next one, and a separator belongs to the section before it.  So each token
    counts once and the sections add up to ``n_tokens``.  Null sections are empty; a null array has
    no sections and no tokens.
    """
    known = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=known.value, special_tokens={})
        lengths = np.zeros(max(known.value.values(), default=0) + 1, np.int64)
        for token, rank in known.value.items():
            lengths[rank] = len(token)
        for batch in batches:
            totals, parts = [], []
            for row in batch.column("sections"):
                texts = [t or "" for t in row.as_py() or ()]
                whole = separator.join(texts)
                ids = coder.encode_ordinary(whole)
                begins = np.cumsum([0, *(len(t) + len(separator) for t in texts[:-1])])
                held = np.searchsorted(begins, first_characters(whole, lengths[ids]), side="right") - 1 if ids else np.empty(0, np.int64)
                # An empty separator can leave several sections beginning at one place; the last of them holds it.
                parts.append(np.bincount(held, minlength=len(texts)).tolist() if texts else [])
                totals.append(len(ids))
            counts = [batch.column("key"), pa.array(totals, pa.int64()), pa.array(parts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(counts, ["key", "n_tokens", "section_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), sections.alias("sections"))
    return rows.mapInArrow(count, f"key {kind}, n_tokens long, section_tokens array<long>").withColumnRenamed("key", key)
