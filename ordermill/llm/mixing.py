"""Mixing documents to target shares of source, language and topic by raking.

Documents fall into cells by source, language and topic.  Iterative
proportional fitting scales the tokens to take from the cells until each
source, language and topic has its target; no cell gives more than it holds.
A document is then drawn with its cell's probability.
"""

from __future__ import annotations

import logging
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.shared import join_groups, materialize, read_table, shared_files

MARGINS = ("source", "lang", "topic")
# Share of all tokens to take, and how far shares are levelled: 1 keeps them as they are, 0 makes them equal.
BUDGET = 0.7
LEVELLING = {"source": 0.7, "lang": 0.9, "topic": 0.9}
# Marks of a topic; the first topic with one of its marks in the text wins.
TOPICS = {"legal": ["License", "license", "Copyright", "copyright"], "data": [" | ", "\t"], "web": ["http", "www."],
          "contact": ["@"]}
OTHER_TOPIC = "prose"
BYTES_PER_TOKEN = 4
# Fitting ends when no cell moves by more than this share, or after so many sweeps if targets conflict.
TOLERANCE = 1e-3
SWEEPS = 50
# Targets that miss by more than this share are reported.
REPORTED_MISS = 0.01

log = logging.getLogger(__name__)


def topic(text: Column) -> Column:
    found = F.lit(OTHER_TOPIC)
    for name, marks in reversed(TOPICS.items()):
        marked = F.lit(False)
        for mark in marks:
            marked |= F.contains(text, F.lit(mark))
        found = F.when(marked, name).otherwise(found)
    return found


def target_tokens(cells: DataFrame, margin: str, budget: float, levelling: float,
                  weights: dict[str, float] | None = None) -> DataFrame:
    """``margin, target``: the budget dealt out by given weights, or else by levelled shares.

    What the weights don't name has a target of 0.
    """
    if weights is not None:
        total = sum(weights.values())
        given = cells.sparkSession.createDataFrame([(name, weight / total * budget) for name, weight in weights.items()],
                                                   f"{margin} string, target double")
        return cells.select(margin).distinct().join(given, margin, "left").fillna(0.0, ["target"])
    held = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(levelling)).alias("share"))
    total = held.agg(F.sum("share")).first()[0] or 1.0
    return held.select(margin, (F.col("share") / total * budget).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with ``taken``: the tokens to take from each.

    A target that its cells cannot reach takes all they hold.
    """
    columns = [*cells.columns, "taken"]
    for margin, target in targets.items():
        cells = cells.join(target.withColumnRenamed("target", f"{margin}_target"), margin)
    with ExitStack() as files:
        cells = files.enter_context(shared_files(cells.withColumn("taken", F.col("tokens").cast("double"))))
        for _ in range(SWEEPS):
            fitted = cells.withColumn("before", F.col("taken"))
            for margin in targets:
                scale = F.try_divide(f"{margin}_target", F.sum("taken").over(Window.partitionBy(margin)))
                fitted = fitted.withColumn(
                    "taken", F.least("tokens", F.col("taken") * F.coalesce(scale, F.lit(0.0))))
            fitted = files.enter_context(shared_files(fitted))
            cells = fitted.drop("before")
            if fitted.filter(F.abs(F.col("taken") - F.col("before")) > TOLERANCE * F.col("tokens")).isEmpty():
                break
        return materialize(cells.select(columns))


def missed_targets(taken: DataFrame, targets: dict[str, DataFrame], share: float = REPORTED_MISS) -> DataFrame:
    """``margin, name, target, taken`` of the targets that raking did not meet.

    Those are targets that hold too few tokens, or that conflict with others.
    """
    missed = []
    for margin, target in targets.items():
        got = taken.groupBy(margin).agg(F.sum("taken").alias("taken"))
        missed.append(target.join(got, margin).select(
            F.lit(margin).alias("margin"), F.col(margin).alias("name"), "target", "taken"))
    return reduce(DataFrame.unionByName, missed).filter(F.abs(F.col("taken") - F.col("target")) > share * F.col("target"))


def mix(documents: DataFrame, budget: float = BUDGET, seed: int = 0,
        weights: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """``documents`` with ``topic, n_tokens, probability, selected``; columns of these names are replaced.

    ``weights`` gives target weights by name for some of the margins ``source``,
    ``lang`` and ``topic``; the others keep their shares, levelled a little.
    ``budget`` is the part of all tokens to take.  Targets that cannot be met are
    logged.

    ``n_tokens`` estimates a text's tokens from its bytes, with one at least.
    Whether a document is selected depends on its id and the seed alone, so
    repeated rows share their fate.  Null sources and languages count as empty ones.
    """
    # Names longer than any other column's clash with none.
    longer = "_" * max(map(len, documents.columns))
    cell, size = f"cell{longer}", f"rows{longer}"
    documents = (documents.drop("topic", "n_tokens", "probability", "selected")
                 .withColumn("topic", topic(F.coalesce("text", F.lit(""))))
                 .withColumn("n_tokens", F.ceil((F.octet_length(F.coalesce("text", F.lit(""))) + 1) / BYTES_PER_TOKEN))
                 .withColumn(cell, F.struct(*(F.coalesce(m, F.lit("")).alias(m) for m in MARGINS))))
    cells = materialize(documents.groupBy(cell).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows"))
                        .select(f"{cell}.*", "tokens", "rows"))
    tokens, rows = cells.agg(F.sum("tokens"), F.sum("rows")).first()
    targets = {m: materialize(target_tokens(cells, m, budget * (tokens or 0), LEVELLING[m], (weights or {}).get(m)))
               for m in MARGINS}
    taken = rake(cells, targets)
    missed = missed_targets(taken, targets)
    for row in missed.orderBy(F.abs(F.col("taken") - F.col("target")).desc()).limit(10).collect():
        log.warning("%s %r gives %.0f of %.0f tokens", *row)
    chances = taken.select(F.struct(*MARGINS).alias(cell), F.col("rows").alias(size),
                           F.least(F.lit(1.0), F.col("taken") / F.col("tokens")).alias("probability"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) * F.lit(2.0 ** -53)
    return (join_groups(documents, chances, [cell], size, rows or 0).drop(cell, size)
            .withColumn("selected", draw < F.col("probability")))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its chance to be in the mix, and whether it is."""
    return mix(read_table(spark, tables, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "selected")
