"""The stages one after the other on a small table set."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_each_stage_works_on_what_the_one_before_kept(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(os.path.join(root, "documents.parquet"))
    docs, counts = documents, [documents.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == documents.columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and 0 < counts[-1] < counts[0]
    whole = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in whole.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert whole.where(F.octet_length("token_ids") == 0).count() == docs.where("coalesce(text, '') = ''").count()


def test_odd_documents_pass_all_stages(spark, data_root):
    root = os.path.join(data_root, "odd")
    odd = spark.read.parquet(os.path.join(root, "documents.parquet"))
    twice = "The committee published its yearly report on the harbour, and most of the members agreed with what it said."
    added = spark.createDataFrame([(None, twice), (None, twice), (-5, twice.replace("harbour", "railway") * 3), (-5, "Another text altogether, of some length, which shares its number.")], "doc_id bigint, text string")
    docs = odd.unionByName(added, allowMissingColumns=True).withColumns({name: F.lit(1) for name in ("row", "digest", "parts", "overlap", "print")})
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns[:len(columns)] == columns, name
        if name == "quality classifier":
            before = {(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()}
        if name == "SimHash near-dedup":
            after = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
            assert len(after) == len(set(after)) and set(after) <= before
            assert {d for d in before if d[0] == -5} == {d for d in after if d[0] == -5}


def test_stages_take_empty_tables(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
    assert docs.count() == 0
