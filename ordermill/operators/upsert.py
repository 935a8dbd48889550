"""Upsert (merge) of staging rows into the order fact.

Parquet has no MERGE, so the merge is a declarative rewrite: target rows
whose key pair is absent from the source, plus every source row.  Keys match
by plain equality, so a NULL key never matches.  Both inputs are shuffled
once on the key pair; the left anti join keeps map-side work small because
only the source's key columns cross the network for the anti join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.schemas import FACT_KEYS, FACT_VALUE_COLUMNS


class DuplicateKeyError(ValueError):
    """The merge source holds a key more than once."""


def check_unique(source: DataFrame, keys: Sequence[str] = FACT_KEYS) -> None:
    """Fail when a key appears twice in ``source`` (reads at most one group)."""
    dup = source.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge source holds key {dup[0].asDict()} more than once")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str] = FACT_KEYS) -> DataFrame:
    """Rows of ``target`` without a matching key in ``source``, plus all of ``source``.

    A matched target row is replaced in full (last merge wins, whatever the
    dates); nothing is deleted.
    """
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def upsert_actions(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = FACT_KEYS,
    compared: Sequence[str] = FACT_VALUE_COLUMNS,
) -> DataFrame:
    """For each source row: 'update' or 'insert', and whether values changed.

    ``changed`` is NULL for an insert; two NULLs count as equal and the load
    stamp is never compared.
    """
    t = target.select(*keys, *[F.col(c).alias(f"__t_{c}") for c in compared],
                      F.lit(True).alias("__matched"))
    joined = source.select(*keys, *compared).join(t, list(keys), "left")
    same = F.lit(True)
    for c in compared:
        same = same & _same(F.col(c), F.col(f"__t_{c}"))
    matched = F.coalesce(F.col("__matched"), F.lit(False))
    return joined.select(
        *keys,
        F.when(matched, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        F.when(matched, ~same).alias("changed"),
    )


def action_counts(actions: DataFrame) -> DataFrame:
    """Counts of updated and inserted rows of one merge."""
    return actions.agg(
        F.count_if(F.col("action") == "update").alias("updated"),
        F.count_if(F.col("action") == "insert").alias("inserted"),
        F.count_if(F.col("changed")).alias("changed"),
    )


def latest_per_key(rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Collapse repeated merges: the row of the latest merge wins for each key.

    Applying ``upsert`` once per batch in ``order_by`` order gives exactly
    these rows, but this form needs one shuffle for any number of batches.
    """
    tag = "__merge_rank"
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumn(tag, F.row_number().over(w)).filter(F.col(tag) == 1).drop(tag)
