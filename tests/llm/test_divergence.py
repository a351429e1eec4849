"""Source divergence against exact fractions over every term and every pair of sources."""

import random
import re
from collections import Counter, defaultdict

import pytest

from logpulse.llm import divergence


def by_definition(docs, least_docs=3, top=200):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for row in docs:
        lang, source, text = (x or "" for x in row)
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(found)
        held[lang].update(set(found))
    out = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least_docs]
        groups = {s: {t: c[t] for t in kept} for (x, s), c in counts.items() if x == lang}

        def shares(count):
            return {t: 1 + 10**9 * (n + 1) // (sum(count.values()) + len(kept)) for t, n in count.items()}

        p = {s: shares(c) for s, c in groups.items()}
        q = shares({t: sum(c[t] for c in groups.values()) for t in kept})
        for s in groups:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in groups if o != s]
            terms = [(t, (p[s][t] - q[t]) ** 2 // q[t]) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, items, last in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:last]
                out += [(lang, s, part, item, value, n) for n, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def random_docs(n):
    rng = random.Random(3)
    words = ["a", "B", "b", "été", "Été", "İx", "x-y", "3d", "z" * 300, "漢字", *(f"w{chr(97 + i)}" for i in range(20))]
    docs = [("en", "s1", None), (None, None, "b b"), ("en", "only blank", " 12 "), ("xx", "s1", "rare"), ("xx", "s2", ""), ("one", "s", "b b b. b")]
    for _ in range(n):
        size = int(rng.paretovariate(0.7)) % 300
        docs.append((rng.choice(["en", "en", "de", None]), rng.choice(["s1", "s1", "s2", "s3", "é", ""]), " ".join(rng.choices(words, range(1, len(words) + 1), k=size))))
    return docs + docs[-5:]


@pytest.mark.parametrize("small", [False, True])
def test_values_equal_the_definition(spark, monkeypatch, small):
    if small:  # many blocks, tiers of runs and slices
        for name, value in {"BLOCK_BYTES": 3000, "SHARDS": 3, "FAN_IN": 3, "SLICE": 7, "PAIRS_AT_ONCE": 5}.items():
            monkeypatch.setattr(divergence, name, value)
    docs = random_docs(200)
    if small:
        groups = sorted({(a or "", b or "") for a, b, _ in docs})
        block, runs = divergence.Block(), []
        for lang, source, text in docs:
            block.add(groups.index((lang or "", source or "")), (text or "").encode())
            if block.full():
                runs.append(block.runs())
                block = divergence.Block()
        assert len(runs) > 9
        runs.append(block.runs())
        rows = sorted((r for b in runs for r in b.to_pylist()), key=lambda r: r["shard"])
        got = Counter()
        for run in divergence._merged_shards([divergence.pa.RecordBatch.from_pylist(rows, runs[0].schema)]):
            assert run.terms == sorted(set(run.terms))
            for term, count in zip(divergence.np.repeat(divergence.np.array(run.terms, object), run.sizes), run.counts):
                got[term] += int(count)
        assert got == Counter(t for _, _, text in docs for t in divergence.terms((text or "").encode()))
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, source string, text string, value int, term string").repartition(3)
    found = divergence.source_divergence(table, top_terms=4)
    assert sorted(map(tuple, found.collect())) == by_definition(docs, top=4)


def test_empty_table(spark):
    none = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.source_divergence(none).collect() == []


def test_shares_of_large_counts():
    counts, size = divergence.np.array([0, 5, 10**14]), divergence.np.array([3 * 10**14, 7, 10**14 + 1])
    assert divergence.share(counts, size).tolist() == [1 + 10**9 * (c + 1) // s for c, s in zip(counts.tolist(), size.tolist())]
