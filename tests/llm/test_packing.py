"""Packed documents read back from their sequences, and words encoded one by one against whole texts."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from logpulse.llm import packing

ODD_TEXTS = [
    None,
    "",
    " \n ",
    "It's 'quoted' — don't. Ends with 3.5%...",
    "ΟΔΥΣΣΕΥΣ, İstanbul! Straße; Été é. ﬁn ǅ",
    "漢字かな 🙂🙂 a b\x1cc\x85d <|endoftext|> x<|startoftext|>.",
    "́ alone . , ;: !? _under_score",
    "word " * 5000,
    "x" * 9000,
]


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def whole(tokenizer):
    coder = Tokenizer.from_str(tokenizer)
    coder.encode_special_tokens = True
    return lambda text: [*coder.encode(text or "", add_special_tokens=False).ids, packing.END_ID]


def test_words_are_encoded_as_in_their_text(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 50)
    words, expected, rng = packing.WordIds(tokenizer), whole(tokenizer), random.Random(5)
    letters = "abEÉéßΣς'’.,;:!?-_ \n\t 12½٣é̇İı漢🙂‍"
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(2000)]
    for text in texts:
        assert [*words.encode(text or "").tolist(), packing.END_ID] == expected(text), text


@pytest.mark.parametrize("block", [packing.BLOCK_TOKENS, 300])
def test_every_token_lies_in_one_place(tokenizer, block):
    rng = random.Random(block)
    pieces = [(d, 0, rng.choice([1, 2, 30, 64, 65, 200, int(rng.paretovariate(0.8))])) for d in range(300)]
    placed, rest = packing._pack(pieces, 64, last=block != 300)
    assert sum(p[2] for p in rest) < 64 and (block == 300 or not rest)
    sizes, covered = defaultdict(int), defaultdict(list)
    for number, document, start, length in placed:
        sizes[number] += length
        covered[document].append((start, length))
    for document, start, length in rest:
        covered[document].append((start, length))
    assert all(n == 64 or (block != 300 and n & (n - 1) == 0) for n in sizes.values())
    for document, _, length in pieces:
        at = 0
        for start, n in sorted(covered[document]):
            assert start == at
            at += n
        assert at == length


def test_cheapest_sequence_with_room_comes_first():
    placed = packing.assign([(0, 0, 50), (1, 0, 40), (2, 0, 30), (3, 0, 30), (4, 0, 28), (5, 0, 14)], [64, 64, 64])
    assert placed == [(0, 0, 0, 50), (1, 1, 0, 40), (2, 2, 0, 30), (2, 3, 0, 30), (1, 4, 0, 24), (0, 5, 0, 14), (2, 4, 24, 4)]


def test_documents_read_back_from_sequences(spark, tokenizer, monkeypatch):
    docs = [(n, text) for n, text in enumerate(ODD_TEXTS * 3)] + [(None, "no id"), (3, ODD_TEXTS[3])]
    table = spark.createDataFrame([(*d, 7, "x") for d in docs], "doc_id long, text string, start int, ids string").repartition(3)
    rows = packing.pack_documents(table, tokenizer, sequence_tokens=256).collect()
    sequences, pieces, expected = defaultdict(list), defaultdict(list), whole(tokenizer)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, len(r.ids)))
        pieces[r.doc_id].append((r.start, r.ids))
        assert r.doc_tokens == len(expected(dict(docs)[r.doc_id]))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at == 256 or at & (at - 1) == 0
    del pieces[3]  # two rows have this id
    for key, held in pieces.items():
        assert np.concatenate([ids for _, ids in sorted(held)]).tolist() == expected(dict(docs)[key])
    assert packing.pack_documents(table.where("false"), tokenizer).collect() == []
