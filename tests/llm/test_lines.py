"""Repeated lines against a comparison of every line with every earlier one."""

import random

import pytest
from pyspark.sql import functions as F

from logpulse.llm import lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def edited(rng, text, times):
    text = list(text)
    for _ in range(times):
        at = rng.randrange(len(text) + 1)
        kind = rng.choice("idr")
        if kind == "i":
            text.insert(at, rng.choice("abé"))
        elif at < len(text):
            text[at : at + 1] = [] if kind == "d" else [rng.choice("abé")]
    return "".join(text)


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_band_equals_the_full_table(spark, edits):
    rng = random.Random(edits)
    pairs = [("", ""), ("", "ab"), ("a", ""), ("🙂é", "é🙂")]
    for _ in range(200):
        a = "".join(rng.choice("abé") for _ in range(rng.randrange(0, 14)))
        pairs.append((a, edited(rng, a, rng.randrange(0, 6))))
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", lines.within_edits("a", "b", edits).alias("near")).collect()
    assert [r.near for r in rows] == [distance(r.a, r.b) <= edits for r in rows]


def by_comparison(docs, edits, least):
    seen, out = [], {}
    for key, text in sorted((d for d in docs if d[0] is not None and d[1] is not None), key=lambda d: d[0]):
        for nth, line in enumerate(text.split("\n")):
            line = line.strip(" \t\r")
            if len(line) >= least:
                if any(abs(len(line) - len(s)) <= edits and distance(line, s) <= edits for s in seen):
                    out.setdefault(key, []).append(nth)
                seen.append(line)
    return out


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_repeats_and_rewritten_texts(spark, edits):
    rng = random.Random(9)
    base = ["".join(rng.choice("abcdef gh") for _ in range(rng.randint(8, 40))).strip() for _ in range(25)]
    docs = [(0, None), (1, ""), (2, "\n\n"), (None, base[0]), (3, "short\nshort")]
    for key in range(10, 60):
        picked = [edited(rng, rng.choice(base), rng.choice([0, 0, 1, 2, 4])) for _ in range(rng.randint(1, 5))]
        docs.append((key, "\n".join(x + rng.choice(["", "  ", "\r"]) for x in picked)))
    table = spark.createDataFrame([(*d, "kept", 5) for d in docs], "doc_id long, text string, repeats string, nth int").repartition(3)
    found = lines.repeated_lines(table, edits=edits, least_chars=6)
    expected = by_comparison(docs, edits, 6)
    assert {r.doc_id: r.repeats for r in found.collect()} == expected
    texts = lines.without_lines(table, found)
    assert texts.columns == table.columns
    rows = texts.collect()
    assert len(rows) == len(docs)
    for row in rows:
        text = dict(docs)[row.doc_id]
        gone = expected.get(row.doc_id, [])
        assert row.text == (None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone))
        assert (row.repeats, row.nth) == ("kept", 5)


def test_longer_lines_may_differ_more(spark):
    rng = random.Random(4)
    docs, seen, expected = [], [], set()
    for size in [*range(14, 50, 2), 63, 64, 66, 255, 257]:
        base = "".join(rng.choice("abcdefgh é") for _ in range(size - 2))
        docs += [f"<{edited(rng, base, times)}>" for times in (0, 1, 2, 3, 4, 5, 4, 3)]
    for nth, line in enumerate(docs):
        for other in seen:
            shorter = min(len(line), len(other))
            allowed = min(4, shorter // 8 - 1) if shorter >= 16 else 0
            if abs(len(line) - len(other)) <= allowed and distance(line, other) <= allowed:
                expected.add(nth)
        seen.append(line)
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    assert {r.doc_id for r in lines.repeated_lines(table).collect()} == {n for n in expected if len(docs[n]) >= lines.LEAST_CHARS}


def test_short_lines_repeat_too(spark):
    docs = [(1, "Of.\n\n}\nOn."), (2, "Of.\n\n \t\n}\nOf"), (3, "Of")]
    found = lines.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.repeats for r in found.collect()} == {2: [0, 3], 3: [0]}


def test_white_space_around_lines(spark):
    docs = [(1, "return the first value"), (2, "\t\t\treturn the first value"), (3, "\t return the last value \t\r"), (4, "return the lost value")]
    found = lines.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.repeats for r in found.collect()} == {2: [0], 4: [0]}


def test_long_lines_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "ab " * 20_000), (2, "ab " * 20_000 + "x"), (2, "ab " * 20_000 + "x")], "doc_id long, text string")
    assert {r.doc_id: r.repeats for r in lines.repeated_lines(docs, edits=2).collect()} == {2: [0]}
    none = docs.where(F.lit(False))
    assert lines.repeated_lines(none).collect() == []
    assert lines.without_lines(docs, lines.repeated_lines(none)).count() == 3
