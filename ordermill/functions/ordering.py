"""Deterministic "first row per key" and ranks with NULLs-last tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nulls_last(columns: Sequence[str]) -> list[Column]:
    """Ascending sort keys with NULLs last; strings compare by code point."""
    return [F.col(c).asc_nulls_last() for c in columns]


def rank_within_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str = "rank"
) -> DataFrame:
    """Number the rows of each key 1, 2, ... in ``order_by`` order (NULLs last)."""
    w = Window.partitionBy(*keys).orderBy(*nulls_last(order_by))
    return df.withColumn(name, F.row_number().over(w))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one row per key: the first in ``order_by`` order, NULLs last.

    Planned as a window with ``row_number() = 1``, which Spark turns into a
    group limit applied before and after the shuffle, so a key repeated many
    times is cut to one row per input partition before it is exchanged.
    """
    tag = "__first_rank"
    w = Window.partitionBy(*keys).orderBy(*nulls_last(order_by))
    return df.withColumn(tag, F.row_number().over(w)).filter(F.col(tag) == 1).drop(tag)
