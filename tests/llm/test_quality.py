"""Held-out accuracy of the quality scores, and odd inputs."""

import os

import numpy as np
from pyspark.sql import functions as F

from tallyho.llm.quality import CUT, FEATURES, PairwiseModel, document_quality, features, fit, good_documents, held_out, scores


def test_held_out_documents_are_judged_as_labelled(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    rows = document_quality(spark, root).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= CUT) for r in rows)


def test_pairs_order_documents_by_a_feature_that_matters():
    draw = np.random.default_rng(0)
    x = draw.normal(size=(400, 5))
    good = x[:, 2] > -0.8
    model = PairwiseModel(x, good, pairs=5_000)
    assert np.corrcoef(model.score(x), x[:, 2])[0, 1] > 0.7
    assert ((model.score(x) >= CUT) == good).mean() > 0.97


def test_without_both_kinds_of_label_nothing_is_rejected(spark):
    docs = spark.createDataFrame([(1, "some text", "en"), (2, None, None), (2, None, None), (None, "", "x")], "doc_id bigint, text string, lang string")
    for rows in ([], [(1, 1), (7, None)], [(2, 0)]):
        kept = good_documents(docs, spark.createDataFrame(rows, "doc_id bigint, quality int"))
        assert kept.columns == docs.columns and kept.count() == 4


def test_learning_ignores_held_out_labels(spark):
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "calm words in a row.").otherwise("### $$$ !!!").alias("text"))
    truth = docs.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("quality"))
    lies = truth.withColumn("quality", F.when(held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    got = [docs.select(scores(F.col("text"), fit(docs, labels)).alias("s")).collect() for labels in (truth, lies)]
    assert got[0] == got[1]
    assert docs.select(scores(F.col("text"), fit(docs, truth)).alias("s"), "doc_id").where((F.col("s") >= CUT) != (F.col("doc_id") % 2 == 0)).count() == 0


def test_the_cut_follows_all_labels_though_few_are_learned_from(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.concat(F.lit("plain words here "), F.expr("repeat('# ', cast(id * 7919 % 2000 as int))")).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") * 7919 % 2000 < 700).cast("int").alias("quality"))
    rows = docs.join(labels, "doc_id").where(~held_out(F.col("doc_id"))).select("quality", scores(F.col("text"), fit(docs, labels, max_labelled=50)).alias("s")).collect()
    assert abs(sum(r.s >= CUT for r in rows) - sum(r.quality for r in rows)) <= 5


def test_features_of_odd_texts_are_finite():
    for text in (None, "", " \n", "\n\nx", "é" * 50_000, "a\n" * 1000):
        assert features(text).shape == (FEATURES,) and np.isfinite(features(text)).all()
