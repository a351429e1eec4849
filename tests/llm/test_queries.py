"""The registered corpus jobs over small stored tables: digests, formats and filters, recomputed in plain Python."""

import os
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from logpulse.llm import bpe, packing, queries, simhash

# All texts are made up, the credential and the phone number too.
PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen"
TEXTS = {
    1: f"Say {PASSAGE} again",
    2: None,
    3: "First line here\nFirst line here\nanother",
    4: "token = q9Xk2LmP0aZt7 and call +1 555 123 4567",
    5: "Ein kurzer Text, été 🙂.",
    **{n: f"word{n} " * (n % 7 + 3) + "ends." for n in range(6, 60)},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, t, "en", f"s{k % 2}", len(t or "")) for k, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([("b2", PASSAGE), ("b10", PASSAGE + " fourteen"), ("c", "missing words")], "item_id string, text string").write.parquet(f"{out}/benchmark.parquet")
    spark.createDataFrame([(k, k % 2, 0) for k in TEXTS], "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    rng = np.random.default_rng(1)
    spark.createDataFrame([(i, rng.normal(size=4).tolist()) for i in range(50)], "vec_id long, embedding array<double>").write.parquet(f"{out}/embeddings.parquet")
    return out


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def ids_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_encoded_documents(spark, folder):
    coder = tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(queries.ranks_path()), special_tokens={})
    found = by_id(queries.encode_documents(spark, folder))
    counts = by_id(queries.line_token_counts(spark, folder))
    assert set(found) == set(TEXTS)
    for key, text in TEXTS.items():
        ids = coder.encode_ordinary(text or "")
        want = (len(ids), sha256(ids_bytes(ids)).hexdigest(), sha256((text or "").encode()).hexdigest())
        assert (found[key].n_tokens, found[key].ids_sha256, found[key].decoded_sha256) == want
        assert counts[key].n_tokens == len(ids) == sum(counts[key].section_tokens or [])


def test_fingerprints_are_hexadecimal(spark, folder):
    for key, row in by_id(queries.simhash_components(spark, folder)).items():
        assert row.fingerprint == f"{simhash.fingerprint(TEXTS[key]) & (2**64 - 1):016x}"
        assert row.component_id <= key


def test_benchmark_overlap(spark, folder):
    found = by_id(queries.benchmark_overlap(spark, folder))
    assert tuple(found[1])[1:6] == (15, 13, 2, sha256(b"b10,b2").hexdigest(), True)
    assert tuple(found[2])[1:6] == (0, 0, 0, sha256(b"").hexdigest(), False)


def test_every_twentieth_vector_is_asked(spark, folder):
    rows = queries.embedding_neighbours(spark, folder).collect()
    assert {r.query_id for r in rows} == {0, 20, 40} and len(rows) == 60


def test_quality_columns(spark, folder):
    for key, row in by_id(queries.document_quality(spark, folder)).items():
        assert row.held_out == (crc32(str(key).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1


def test_lines_secrets_and_pseudonyms(spark, folder, monkeypatch):
    lines = by_id(queries.repeated_document_lines(spark, folder))
    assert (lines[3].n_lines, lines[3].n_repeats, lines[3].repeats) == (3, 1, [1]) and lines[2].n_lines == 0
    held = by_id(queries.document_secrets(spark, folder))
    assert (held[4].n_assign, held[4].n_access, held[4].n_hex, held[4].n_live) == (1, 0, 0, 1)
    assert held[4].base_sha256 == sha256(b"assign:0:21").hexdigest() and held[5].base_sha256 == sha256(b"").hexdigest()
    monkeypatch.setenv("PSEUDONYM_KEY", "a")
    same = [by_id(queries.pseudonymised_documents(spark, folder))[4].text for _ in range(2)]
    monkeypatch.delenv("PSEUDONYM_KEY")
    other = by_id(queries.pseudonymised_documents(spark, folder))
    assert same[0] == same[1] != other[4].text and other[5].text == TEXTS[5]


def test_packed_pieces(spark, folder):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = queries.packed_documents(spark, folder).collect()
    for r in rows:
        ids = [*coder.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, packing.END_ID]
        assert (r.doc_tokens, r.ids_crc32) == (len(ids), crc32(ids_bytes(ids[r.start : r.start + r.length])))
    assert sum(r.length for r in rows) == sum(r.doc_tokens for r in rows if r.start == 0)


def test_divergence_lists_each_source(spark, folder):
    rows = queries.source_divergence(spark, folder).where("part = 'pair'").collect()
    assert {(r.lang, r.source, r["item"], r["rank"]) for r in rows} == {("en", "s0", "s1", 1), ("en", "s1", "s0", 1)}
