import os

import numpy as np
from pyspark.sql import functions as F

from ordermill.llm import toxicity
from ordermill.llm.toxicity import document_toxicity, fit, score_documents, training_sample
from tests.conftest import data_dir


def test_held_out_documents_are_judged_well(spark):
    tables = os.path.join(data_dir(), "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = document_toxicity(spark, tables).filter("held_out").join(labels, "doc_id").collect()
    toxic = {r.doc_id for r in found if r.toxic}
    flagged = {r.doc_id for r in found if r.predicted}
    assert len(toxic & flagged) >= 0.8 * len(toxic)
    assert len(toxic & flagged) >= 0.95 * len(flagged)


def test_pairs_count_more_than_their_words():
    # Made up: a text is toxic if it holds both word 1 and word 2, and either alone is harmless.
    rng = np.random.default_rng(1)
    sets = [np.flatnonzero(rng.random(12) < 0.4).astype(np.int32) for _ in range(4000)]
    labels = np.array([float({1, 2} <= set(s)) for s in sets])
    machine = fit(sets, labels)
    assert ((machine.scores(sets) > 0.5) == (labels > 0)).mean() > 0.99


def test_words_that_are_neutral_alone_count_in_pairs():
    # Made up: word 1 is toxic beside word 3 and word 2 without it, so that word 3 alone says nothing.
    rng = np.random.default_rng(1)
    sets = [np.flatnonzero(rng.random(12) < 0.4).astype(np.int32) for _ in range(4000)]
    labels = np.array([float((1 if 3 in s else 2) in s) for s in sets])
    machine = fit(sets[:3000], labels[:3000])
    assert ((machine.scores(sets[3000:]) > 0.5) == (labels[3000:] > 0)).mean() > 0.98


def test_rare_toxic_documents_are_in_the_sample(spark):
    documents = spark.range(20_000).selectExpr("id AS doc_id", "'' AS text", "if(id % 500 = 0, 'fr', 'en') AS lang")
    labels = documents.selectExpr("doc_id", "int(doc_id % 1000 = 0) AS toxic")
    sample = training_sample(documents, labels, 400)
    assert sample.filter("toxic = 1").count() == labels.filter(
        (F.col("toxic") == 1) & ~toxicity.held_out(F.col("doc_id"))).count()
    rows, stands_for = sample.agg(F.count("*"), F.sum("weight")).first()
    assert 300 < rows < 500
    assert 0.8 < stands_for / labels.filter(~toxicity.held_out(F.col("doc_id"))).count() < 1.2


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "LEAST_DEVIATION", 1.0)
    # Made up for the test: every text with the word "jerk" is labelled toxic.
    rows = [(i, f"word{i} jerk" if i % 3 == 0 else f"word{i} fine", "x") for i in range(300)]
    rows += [(300, None, None), (301, "", ""), (None, "jerk", ""), (302, "plain " * 10000 + "jerk", ""), (3, rows[3][1], "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(None, 1), (5, None), (7, 9)],
                                   "doc_id long, toxic int")
    found = score_documents(documents, labels).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.predicted} == {i for i, t, _ in rows if "jerk" in (t or "")}
    unlabelled = score_documents(documents, labels.filter(F.lit(False))).collect()
    assert len(unlabelled) == len(rows)
    assert score_documents(documents.limit(0), labels).collect() == []
