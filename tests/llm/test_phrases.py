"""Phrase and proximity matches against a scan of every document with every window."""

import random
import re

import pytest

from logpulse.llm import phrases

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def scan(doc, items, window=13, slop=2):
    doc, hit, exact, near = words(doc), set(), set(), set()
    places = {}
    for i, w in enumerate(doc):
        places.setdefault(w, []).append(i)
    for item, text in items:
        text = words(text)
        for at in range(max(1, len(text) - window + 1) if text else 0):
            part = text[at : at + window]
            for s in range(-slop, len(doc)):
                if s >= 0 and doc[s : s + len(part)] == part:
                    hit |= set(range(s, s + len(part)))
                    exact.add(item)
                elif all(any(abs(p - s - j) <= slop for p in places.get(w, ())) for j, w in enumerate(part)):
                    near.add(item)
    return len(doc), len(hit), exact, near


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(2)
    vocabulary = [f"{a}{b}" for a in "abcdé" for b in "xyz9"]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(n))) for i, n in enumerate([1, 4, 13, 14, 30, 30])]
    items += [(6, None), (7, " ,. "), (3, items[4][1]), (8, "ax")]
    docs = [None, "", "?!", items[4][1].upper().replace(" ", ", "), "ax " * 3000]
    for _ in range(40):
        text = [rng.choice(vocabulary) for _ in range(rng.choice([3, 60, 400]))]
        part = rng.choice(items[:6])[1].split()
        if rng.random() < 0.5:
            part.insert(rng.randrange(len(part)), "extra")
        at = rng.randrange(len(text))
        docs.append(" ".join([*text[:at], *part, *text[at:]]))
    return [(i, d, 0, "x") for i, d in enumerate(docs)], items


@pytest.mark.parametrize("item_bytes,shard_words", [(phrases.ITEM_BYTES, 500), (100, 500), (phrases.ITEM_BYTES, 5), (phrases.ITEM_BYTES, 1_000_000)])
def test_matches_equal_a_scan(spark, tables, item_bytes, shard_words):
    docs, items = tables
    table = spark.createDataFrame(docs, "doc_id long, text string, n_words int, items string").repartition(2)
    index = phrases.build_index(table, shard_words=shard_words)
    found = phrases.find_phrases(index, spark.createDataFrame(items, "item_id long, text string"), item_bytes=item_bytes).collect()
    assert sorted(r.doc_id for r in found) == [d[0] for d in docs]
    for row in found:
        n_words, n_hit, exact, near = scan(docs[row.doc_id][1], items)
        assert (row.n_words, row.n_hit, sorted(row.items)) == (n_words, n_hit, sorted(exact))
        assert sum(s.end - s.start for s in row.spans) == n_hit
        assert set(row.near) == near - exact


def test_empty_tables(spark, tables):
    docs, items = tables
    none = spark.createDataFrame([], "doc_id long, text string")
    no_items = spark.createDataFrame([], "item_id long, text string")
    assert phrases.find_phrases(phrases.build_index(none), spark.createDataFrame(items, "item_id long, text string")).collect() == []
    few = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    (row,) = phrases.find_phrases(phrases.build_index(few), no_items).collect()
    assert (row.doc_id, row.n_words, row.n_hit, row.items) == (1, 2, 0, [])
