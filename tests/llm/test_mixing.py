import itertools

import pytest
from pyspark.sql import functions as F

from ordermill.llm.mixing import MARGINS, mix, rake


def test_margins_reach_their_targets(spark):
    names = {"source": "ab", "lang": "xyz", "topic": "pq"}
    rows = [(*key, 1000 + 700 * i) for i, key in enumerate(itertools.product(*names.values()))]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    wanted = {"source": [9000, 6000], "lang": [5000, 5000, 5000], "topic": [8000, 7000]}
    targets = {m: spark.createDataFrame([*zip(names[m], map(float, wanted[m]))], f"{m} string, target double")
               for m in MARGINS}
    taken = rake(cells, targets)
    for m in MARGINS:
        sums = dict(taken.groupBy(m).agg(F.sum("taken")).collect())
        assert sums == pytest.approx(dict(zip(names[m], wanted[m])), rel=0.01)
    assert taken.filter("taken > tokens").isEmpty()


def test_sample_follows_the_probabilities(spark):
    documents = spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('word ', 1 + id % 50) AS text", "if(id % 3 = 0, 'small', 'large') AS source",
        "if(id % 7 = 0, null, 'en') AS lang", "'old' AS topic")
    found = mix(documents)
    assert found.columns == ["doc_id", "text", "source", "lang", "topic", "n_tokens", "probability", "selected"]
    total, chosen, expected = found.agg(F.sum("n_tokens"), F.sum(F.when(F.col("selected"), F.col("n_tokens"))),
                                        F.sum(F.col("n_tokens") * F.col("probability"))).first()
    assert found.count() == 20_000
    assert expected == pytest.approx(0.7 * total, rel=0.02)
    assert chosen == pytest.approx(expected, rel=0.03)
    assert mix(documents.repartition(3)).filter("selected").count() == found.filter("selected").count()


def test_given_weights_and_conflicting_targets(spark, caplog):
    documents = spark.range(4000).selectExpr(
        "id AS doc_id", "repeat('word ', 20) AS text", "if(id % 4 = 0, 'a', 'b') AS source", "'en' AS lang",
        "id AS rows", "id AS cell")
    found = mix(documents, 0.4, weights={"source": {"a": 1, "b": 3}})
    shares = {r.source: r.p for r in found.groupBy("source").agg(F.avg("probability").alias("p")).collect()}
    assert shares == pytest.approx({"a": 0.4, "b": 0.4}, rel=0.01) and not caplog.records
    assert found.filter("rows != doc_id OR cell != doc_id").isEmpty()
    # Source a holds a quarter of the tokens and cannot give four fifths of the budget.
    mix(documents, 0.5, weights={"source": {"a": 4, "b": 1}})
    assert any("source 'a' gives" in record.getMessage() for record in caplog.records)


def test_odd_rows(spark):
    rows = [(None, None, None, None), (1, "", "", ""), (1, "", "", ""), (2, "x " * 50_000, "s", "en")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    assert all(0 <= r.probability <= 1 for r in mix(documents).collect()) and mix(documents).count() == 4
    assert mix(documents.limit(0)).collect() == []
