"""Toxicity of documents from a factorization machine over hashed terms.

A document is the set of its words, each hashed to a term.  Besides a weight
per term, the machine learns a short vector per term; the product of two
vectors is the weight of their pair, so that an insult next to the mention of a
group can count more than both alone.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.shared import materialize, read_table
from ordermill.llm.words import words_of

TERM_BITS = 20
# The machine is fitted to about so many labelled documents, picked by a hash of their ids.
TRAINING_ROWS = 16_000
# All terms that at least so many training documents hold take part.
LEAST_DOCUMENTS = 2
# Noise is held down by short steps.  The weight of a term takes full ones if toxic documents hold it
# more or less often than all do by so many standard deviations, its vector also if far more
# documents hold it than this number: so a word that is neutral alone can still count in pairs.
LEAST_DEVIATION = 5.0
PAIR_DOCUMENTS = 200
FACTORS = 4
EPOCHS = 20
BATCH_ROWS = 128
RATE = 0.1


def term_set(text: str | None) -> np.ndarray:
    """The hashed terms of a text, each once."""
    return np.unique(np.array([zlib.crc32(word) >> (32 - TERM_BITS) for word in set(words_of(text))], np.int32))


def term_sets(texts: pa.Array) -> pa.Array:
    return pa.array([term_set(text.as_py()) for text in texts], pa.list_(pa.int32()))


@dataclass
class FactorizationMachine:
    """``places`` maps a hashed term to its row in ``table``: its weight, then its vector. Row 0 is zero."""

    places: np.ndarray
    table: np.ndarray
    bias: float

    def sums(self, documents: list[np.ndarray]):
        """Known terms, the document of each, and per document the log-odds and the sum of its rows."""
        rows = self.places[np.concatenate([*documents, np.zeros(0, np.int32)])]
        owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
        rows, owner = rows[rows > 0], owner[rows > 0]
        values = self.table.take(rows, axis=0)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        total, squares = np.zeros((2, len(documents), self.table.shape[1]))
        if len(starts):
            total[owner[starts]] = np.add.reduceat(values, starts)
            squares[owner[starts]] = np.add.reduceat(values * values, starts)
        return rows, owner, self.bias + total[:, 0] + (total[:, 1:] ** 2 - squares[:, 1:]).sum(1) / 2, total

    def scores(self, documents: list[np.ndarray]) -> np.ndarray:
        return chance(np.concatenate([self.sums(documents[start:start + BATCH_ROWS])[2]
                                      for start in range(0, len(documents), BATCH_ROWS)] or [np.zeros(0)]))


def chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def step_lengths(documents: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, share: float):
    """Per hashed term how many documents hold it, and the lengths of the steps of its weight and its vector."""
    terms, sizes = np.concatenate([*documents, np.zeros(0, np.int32)]), [len(d) for d in documents]
    held = np.bincount(terms, minlength=1 << TERM_BITS)
    gap = np.bincount(terms, np.repeat(weights * (labels - share), sizes), 1 << TERM_BITS)
    spread = np.sqrt(np.bincount(terms, np.repeat(weights ** 2, sizes), 1 << TERM_BITS) * share * (1 - share))
    alone = np.minimum(1, np.abs(gap) / (LEAST_DEVIATION * np.maximum(spread, 1e-9))) ** 4
    return held, alone, np.maximum(alone, held / (held + PAIR_DOCUMENTS))


def fit(documents: list[np.ndarray], labels: np.ndarray, weights: np.ndarray | None = None,
        seed: int = 7) -> FactorizationMachine:
    """Fit to term sets and their 0/1 labels with AdaGrad steps on the logistic loss.

    ``weights`` says how many documents each one stands for.
    """
    weights = np.ones(len(labels)) if weights is None else weights * len(weights) / max(weights.sum(), 1)
    share = ((labels * weights).sum() + 0.5) / (len(labels) + 2)
    held, alone, paired = step_lengths(documents, labels, weights, share)
    known = held >= LEAST_DOCUMENTS
    places = (np.cumsum(known) * known).astype(np.int32)
    lengths = RATE * np.vstack([np.zeros(1 + FACTORS), np.stack([alone[known], *[paired[known]] * FACTORS], 1)])
    rng = np.random.default_rng(seed)
    # Vectors start from the telling terms; the others learn theirs from documents that hold a telling one.
    table = np.hstack([np.zeros((len(lengths), 1)), rng.normal(0, 0.05, (len(lengths), FACTORS))])
    table[lengths[:, 0] < RATE] = 0
    machine = FactorizationMachine(places, table, float(np.log(share / (1 - share))))
    steps, spots = np.full(table.shape, 1e-6), np.zeros(len(table), np.int64)
    for _ in range(EPOCHS):
        order = rng.permutation(len(documents))
        for start in range(0, len(order), BATCH_ROWS):
            batch = order[start:start + BATCH_ROWS]
            rows, owner, log_odds, total = machine.sums([documents[i] for i in batch])
            error = (chance(log_odds) - labels[batch]) * weights[batch] / len(batch)
            touched = np.flatnonzero(np.bincount(rows, minlength=len(table)))
            spots[touched] = np.arange(len(touched))
            spot = spots[rows]
            pull = np.hstack([error[:, None], total[:, 1:] * error[:, None]])
            gradient = np.stack([np.bincount(spot, column[owner], len(touched)) for column in pull.T], 1)
            gradient[:, 1:] -= table[touched, 1:] * gradient[:, :1]
            steps[touched] += gradient ** 2
            table[touched] -= lengths[touched] * gradient / np.sqrt(steps[touched])
            machine.bias -= RATE / 2 * error.sum()
    return machine


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def group_limit(sizes: list[int], rows: int) -> float:
    """How many rows a group may give so that all groups together give ``rows``, small ones all they have."""
    for left, size in zip(range(len(sizes), 0, -1), sorted(sizes)):
        if size * left > rows:
            return rows / left
        rows -= size
    return float(max(sizes, default=1))


def training_sample(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``doc_id, toxic, weight`` of about ``rows`` labelled documents, dealt evenly to labels and languages.

    So the rare toxic documents of a small language are among them.  ``weight``
    is the number of documents that each one stands for.
    """
    language = F.coalesce("lang", F.lit("")) if "lang" in documents.columns else F.lit("")
    known = (labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id")
             .agg(F.max("toxic").alias("toxic")))
    known = materialize(documents.select("doc_id", language.alias("language")).join(known, "doc_id")
                        .groupBy("doc_id").agg(F.min("language").alias("language"), F.max("toxic").alias("toxic")))
    sizes = known.groupBy("language", "toxic").agg(F.count("*").alias("size"))
    limit = group_limit([r[0] for r in sizes.select("size").collect()], rows)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) * F.lit(2.0 ** -53)
    return (known.join(F.broadcast(sizes), ["language", "toxic"]).filter(draw * F.col("size") < limit)
            .select("doc_id", "toxic", F.greatest(F.lit(1.0), F.col("size") / limit).alias("weight")))


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit to ``toxic`` of ``labels (doc_id, toxic)``, with equal documents counted once."""
    chosen = training_sample(documents, labels, rows)
    known = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select(F.arrow_udf(term_sets, "array<int>")("text").alias("terms"), "toxic", "weight", "doc_id")
             .orderBy("doc_id").toArrow())
    distinct = {terms.values.to_numpy().tobytes(): i for i, terms in enumerate(known["terms"])}
    sets, places = [known["terms"][i].values.to_numpy() for i in distinct.values()], [*distinct.values()]
    return fit(sets, known["toxic"].to_numpy()[places].astype(float), known["weight"].to_numpy()[places])


def score(text: Column, machine: FactorizationMachine) -> Column:
    """Chance that a text is toxic."""
    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(machine.scores([term_set(text.as_py()) for text in texts]), pa.float64())

    return scores(text)


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    The score depends on the whole text alone; a null text is empty.  Without
    any label every document scores 0.25.  Labels other than 0 and 1 are ignored.
    """
    machine = train(documents, labels)
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                            score(F.col("text"), machine).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return score_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
