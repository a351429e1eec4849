"""Token ids equal the tokenizer library's on whole texts, and decode to the same bytes."""

import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from logpulse.llm import bpe
from logpulse.llm.queries import ranks_path

SCHEMA = "doc_id long, text string, ids string, block string, words int"
# Invented texts: white space of all kinds, contractions, scripts without spaces, special-token spellings.
TEXTS = [
    None,
    "",
    " ",
    "\n\n  \t x  \r\n",
    "it's we'll I'M  they've 12 345,6",
    "été Ünï 日本語のテキスト 한국어 🙂🙂 ‍",
    "a\x1cb\x1f c\x85d e f　g\x0bh\x00i",
    "<|endoftext|> ### </turn>",
    "ab" * 5000,
    "word " * 3000,
    "word " * 3000,
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(ranks_path())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("block_words", [20, bpe.BLOCK_WORDS])
def test_ids_and_round_trip(spark, ranks, library, block_words):
    rows = [(i, t, "clash", "clash", 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = bpe.decode(bpe.encode(docs, ranks, block_words=block_words), ranks).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    for row in found:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_empty_table_and_null_keys(spark, ranks):
    assert bpe.encode(spark.createDataFrame([], SCHEMA), ranks).collect() == []
    (row,) = bpe.encode(spark.createDataFrame([(None, "a b")], "doc_id string, text string"), ranks).collect()
    assert row.doc_id is None and len(row.ids) == 2


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_split_loses_nothing_and_matches_the_library(text):
    import regex

    ranks = test_split_loses_nothing_and_matches_the_library.__dict__.setdefault("ranks", bpe.read_ranks(ranks_path()))
    words = regex.findall(bpe.SPLIT_PATTERN, text)
    assert "".join(words) == text
    coder = tiktoken.Encoding("w", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
    whole = tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert [i for w in words for i in coder.encode_ordinary(w)] == whole.encode_ordinary(text)


def test_ranks_file_is_found():
    assert os.path.exists(ranks_path())
