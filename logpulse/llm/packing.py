"""Documents packed into training sequences of equal length and similar cost.

A document's cost in a sequence has a part that grows with its tokens and one that grows with their square, since its
tokens attend to each other only.  Each task packs its own documents in blocks: the longest document goes first, to
the cheapest sequence that has room for it.  Documents are cut only when no sequence can hold them.
"""

from __future__ import annotations

import heapq
import string
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

SEQUENCE_TOKENS = 2048
# Follows every document.
END_ID = 1
# Cost of a token, and of a token attending to another one, as in a model about 4,096 wide.
TOKEN_COST = 1.0
ATTENTION_COST = 1 / 24_576
# Tokens after which a block is packed.
BLOCK_TOKENS = 1 << 21
# Words that a Python worker remembers from task to task, and their greatest length.
KNOWN_WORDS = 600_000
KNOWN_CHARS = 40
# Marks that form a token sequence of their own after a letter; an apostrophe may begin one with letters.
MARKS = string.punctuation.replace("'", "")


class _ByteLetters(dict):
    """For ``str.translate``: lower-case characters as the vocabulary spells their bytes."""

    spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = self.spell(chr(code).lower())[0][0]
        return self[code]


class WordIds(dict):
    """Ids of white-space separated words, as the bytes of 32-bit numbers, encoded when first met."""

    def __init__(self, tokenizer: str) -> None:
        self.coder = Tokenizer.from_str(tokenizer)
        self.coder.encode_special_tokens = True  # their spelling in a text is ordinary text
        self.model = self.coder.model
        self.letters = _ByteLetters()

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(MARKS)
        if core != word and core[-1:].lower()[-1:].isalpha():
            ids = self[core] + self[word[len(core) :]]
        elif word.isalpha() and word.lower().isalpha() and unicodedata.is_normalized("NFC", word):
            # Letters only: nothing to split, so the model is asked directly.
            ids = array("I", [t.id for t in self.model.tokenize(word.translate(self.letters))]).tobytes()
        else:
            ids = array("I", self.coder.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= KNOWN_CHARS:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        # Python also splits at these four, which are not white space in Unicode.
        words = [text] if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint32)


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    return WordIds(tokenizer)


def cost(tokens: int) -> float:
    return TOKEN_COST * tokens + ATTENTION_COST * tokens * tokens


def assign(documents: list[tuple[int, int, int]], rooms: list[int]) -> list[tuple[int, int, int, int]]:
    """Places (document, start, length) pieces in sequences with so much room: (sequence, document, start, length).

    Pieces and rooms add up to the same, so every sequence is filled.
    """
    waiting = [(-length, document, start) for document, start, length in documents]
    heapq.heapify(waiting)
    open_, narrow = [], [(-room, 0.0, n) for n, room in enumerate(rooms)]  # by cost: room for the next piece; by room: the others
    heapq.heapify(narrow)
    out = []
    while waiting:
        length, document, start = heapq.heappop(waiting)
        length = -length
        while narrow and -narrow[0][0] >= length:
            room, spent, n = heapq.heappop(narrow)
            heapq.heappush(open_, (spent, n, -room))
        if open_:
            spent, n, room = heapq.heappop(open_)
        else:
            room, spent, n = heapq.heappop(narrow)
            room = -room
            heapq.heappush(waiting, (room - length, document, start + room))
            length = room
        out.append((n, document, start, length))
        if room > length:
            heapq.heappush(narrow, (length - room, spent + cost(length), n))
    return out


def _pack(pieces: list[tuple[int, int, int]], sequence_tokens: int, last: bool) -> tuple[list[tuple[int, int, int, int]], list[tuple[int, int, int]]]:
    """Fills whole sequences with (document, start, length) pieces; returns the placed pieces and the rest.

    The rest is under one sequence.  With ``last`` it fills sequences whose lengths are powers of two.
    """
    full, short = [], []
    for document, start, length in pieces:
        end = start + length - length % sequence_tokens
        full += [(document, at, sequence_tokens) for at in range(start, end, sequence_tokens)]
        if length % sequence_tokens:
            short.append((document, end, length % sequence_tokens))
    short.sort(key=lambda p: p[2])
    over, rest = sum(p[2] for p in short) % sequence_tokens, []
    number = sum(p[2] for p in short) // sequence_tokens
    left = over
    while left:  # the shortest pieces wait, the last of them in part
        document, start, length = short.pop(0)
        rest.append((document, start + max(0, length - left), min(length, left)))
        if length > left:
            short.append((document, start, length - left))
        left -= rest[-1][2]
    placed = [(n, *piece) for n, piece in enumerate(full)]
    placed += [(len(full) + n, *piece) for n, *piece in assign(short, [sequence_tokens] * number)]
    if last and rest:
        powers = [1 << bit for bit in range(over.bit_length()) if over >> bit & 1]
        placed += [(len(full) + number + n, *piece) for n, *piece in assign(rest, powers)]
        rest = []
    return placed, rest


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all documents, each with its place in a training sequence.

    ``key``, ``start`` (tokens of the document before the piece), ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``
    (of the piece in its sequence).  ``tokenizer`` is the text of a tokenizer file.  Every document ends with ``END_ID``,
    so null and empty texts have that one token.  Sequences hold ``sequence_tokens`` tokens; what is left over in each
    task, less than one sequence, fills sequences whose lengths are powers of two.  So nothing is padded.

    Rows that repeat are packed one by one, a null key stays null, and other columns are not read.  Sequence numbers
    are unique, not consecutive, and depend on how the table is split into tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sequence = word_ids(shared.value), TaskContext.get().partitionId() << 32
        keys, tokens, begins, totals, pieces, held = [], [], [], [], [], 0

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            """Writes whole sequences and keeps the documents of the rest."""
            nonlocal sequence, keys, tokens, begins, totals, pieces, held
            placed, rest = _pack(pieces, sequence_tokens, last)
            placed.sort(key=lambda p: p[0])
            if placed:
                number, document, start, length = (np.array(x) for x in zip(*placed))
                ends = np.cumsum(length)
                first = np.searchsorted(number, number)
                ids = [tokens[d][s - begins[d] : s - begins[d] + n] for _, d, s, n in placed]
                columns = [
                    pa.array([keys[d] for d in document], key_type),
                    pa.array(start, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.concatenate(ids).astype(np.int32))),
                    pa.array([totals[d] for d in document], pa.int64()),
                    pa.array(sequence + number, pa.int64()),
                    pa.array(ends - length - (ends - length)[first], pa.int64()),
                ]
                rows = pa.RecordBatch.from_arrays(columns, ["key", "start", "ids", "doc_tokens", "sequence_id", "offset"])
                yield from (rows.slice(i, 1000) for i in range(0, len(rows), 1000))
                sequence += int(number[-1]) + 1
            kept = [(keys[d], tokens[d][s - begins[d] : s - begins[d] + n].copy(), s, totals[d]) for d, s, n in rest]
            keys, tokens, begins, totals = (list(x) for x in zip(*kept)) if kept else ([], [], [], [])
            pieces, held = [(i, s, len(t)) for i, (t, s) in enumerate(zip(tokens, begins))], sum(map(len, tokens))

        key_type = None
        for batch in batches:
            key_type = batch.schema.field("key").type
            for name, value in zip(batch.column("key").to_pylist(), batch.column("text")):
                ids = np.append(words.encode(value.as_py() or ""), np.uint32(END_ID))
                pieces.append((len(keys), 0, len(ids)))
                keys.append(name)
                tokens.append(ids)
                begins.append(0)
                totals.append(len(ids))
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield from packed(last=False)
        if pieces:
            yield from packed(last=True)

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    out = rows.mapInArrow(pack, f"key {kind}, start long, ids array<int>, doc_tokens long, sequence_id long, offset long")
    return out.withColumnRenamed("key", key)
