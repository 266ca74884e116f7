"""The whole pipeline over small documents made for the test, odd ones among them."""

import os

import corpus_pipeline
from ledgerlake.llm.common import keep_documents, repeat_documents, row_mark

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_choosing_documents(spark):
    docs = spark.createDataFrame([(1, "a", None, "x", 1), (1, "a", None, "x", 1), (2, None, None, "x", 0), (None, "b", None, "x", 1)], SCHEMA)
    marks = docs.select("doc_id", row_mark().alias("row_mark"))
    assert sorted(r.doc_id or 0 for r in keep_documents(docs, marks).collect()) == [0, 1, 2]
    copies = marks.selectExpr("doc_id", "row_mark", "case when doc_id = 1 then 2 when doc_id = 2 then 0 else 1 end copies")
    repeated = repeat_documents(docs, copies)
    assert repeated.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in repeated.collect()) == [0, 1, 1, 1, 1]


def test_stages(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns, sizes = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir).checkpoint()
        sizes.append((name, docs.count()))
        assert docs.columns == columns or name == "packing"
    assert sizes[0][1] > 900 and sizes[1][1] < sizes[0][1] and sizes[2][1] < sizes[1][1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
