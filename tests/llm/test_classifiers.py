"""Held-out accuracy of the toxicity, quality and language models, and their results on odd rows."""

import os

import numpy as np

from gradeflow.llm.language import document_languages, predict_language
from gradeflow.llm.quality import document_quality, fit_quality, score_quality
from gradeflow.llm.toxicity import fit_severity, score_severity
from gradeflow.llm.tables import read

ODD = [(1, None, None), (2, "", 0), (3, "123 !!", None), (None, "word " * 30_000, 5)]


def test_toxicity_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = read(spark, root, "labels").selectExpr("doc_id", "toxic AS label")
    docs = read(spark, root, "documents")
    model = fit_severity(docs, labels.where("doc_id % 4 <> 0"))
    rows = score_severity(docs.join(labels.where("doc_id % 4 = 0"), "doc_id"), model).select("label", "toxic").collect()
    assert sum(r.toxic == bool(r.label) for r in rows) >= 0.97 * len(rows)
    assert (np.diff(model.thresholds) > 0).all()
    odd = spark.createDataFrame(ODD, "doc_id bigint, text string, severity int")
    assert [r.toxic for r in score_severity(odd, model).collect()] == [False] * 4


def test_quality_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    labels = {r.doc_id: r.quality for r in read(spark, root, "labels").collect()}
    rows = [r for r in document_quality(spark, root).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.9 * len(rows)


def test_quality_without_labels_or_texts(spark):
    odd = spark.createDataFrame(ODD, "doc_id bigint, text string, n_chars bigint")
    model = fit_quality(odd, spark.createDataFrame([], "doc_id bigint, label int"))
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())
    assert score_quality(odd.limit(0), model).count() == 0


def test_language_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    lang = {r.doc_id: r.lang for r in read(spark, root, "documents").collect()}
    rows = [r for r in document_languages(spark, root).collect() if r.held_out]
    assert sum(r.lang_pred == lang[r.doc_id] for r in rows) >= 0.95 * len(rows)
    odd = spark.createDataFrame(ODD, "doc_id bigint, text string, score bigint")
    names, prototypes = ["xx"], np.ones((1, 1024), np.float32) / 32
    assert [r.lang_pred for r in predict_language(odd, names, prototypes).collect()] == ["und"] * 3 + ["xx"]
    assert {r.lang_pred for r in predict_language(odd, [], prototypes[:0]).collect()} == {"und"}
