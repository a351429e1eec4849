"""The corpus pipeline's stages on rows with null and repeated ids.  All texts are made up."""

import corpus_pipeline
from logpulse.sources.tables import read_table

SCHEMA = "doc_id long, text string"
RIVER = "The river rises in the hills and runs past nine old mills before it meets the sea."
BREAD = "Bread needs flour, water, salt and time, and most of all a baker who gets up early."


def texts(df):
    return sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in df.collect())


def test_good_documents_keeps_every_row_of_a_good_text(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text")
    nulls = docs.selectExpr("CAST(NULL AS LONG) AS doc_id", "text")
    rows = corpus_pipeline.good_documents(spark, docs.union(nulls), sf001).collect()
    known, unknown = (sorted(r.text or "" for r in rows if (r.doc_id is None) == none) for none in (False, True))
    assert known and known == unknown and len({r[corpus_pipeline.ROW] for r in rows}) == len(rows)


def test_line_and_document_copies_leave_one_row(spark, sf001):
    docs = spark.createDataFrame([(None, RIVER), (None, RIVER), (7, BREAD), (7, BREAD), (9, BREAD)], SCHEMA)
    for stage in (corpus_pipeline.distinct_lines, corpus_pipeline.distinct_documents):
        assert texts(stage(spark, docs, sf001)) == [(False, 7, BREAD), (True, 0, RIVER)]


def test_only_contaminated_rows_go(spark, sf001):
    passage = max((r.text for r in read_table(spark, sf001, "benchmark").collect() if r.text), key=len)
    docs = spark.createDataFrame([(None, passage), (None, RIVER), (7, passage), (7, BREAD)], SCHEMA)
    assert texts(corpus_pipeline.uncontaminated_documents(spark, docs, sf001)) == [(False, 7, BREAD), (True, 0, RIVER)]


def test_every_row_is_encoded(spark, sf001):
    docs = spark.createDataFrame([(None, RIVER), (7, BREAD), (7, BREAD)], SCHEMA)
    rows = corpus_pipeline.token_ids(spark, docs, sf001).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["7", "7", "None"] and all(r.n_tokens == len(r.ids) > 0 for r in rows)
