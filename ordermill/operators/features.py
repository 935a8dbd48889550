"""Segmentation features per customer and their standardization."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.schemas import FEATURES


def customer_features(c360: DataFrame, as_of: dt.date) -> DataFrame:
    """The seven features from the customer 360 mart, NULLs kept.

    customer_lifetime_days = days from first to last order; recency_days =
    days from the last order to ``as_of``; both NULL without orders.
    """
    return c360.select(
        "customer_id", "age", "total_orders", "total_units", "total_spend", "average_order_value",
        F.datediff("last_order_date", "first_order_date").alias("customer_lifetime_days"),
        F.datediff(F.lit(as_of), "last_order_date").alias("recency_days"),
    )


def training_set(features: DataFrame, names: Sequence[str] = FEATURES) -> DataFrame:
    """Features as doubles with every NULL replaced by 0.

    Customers who never ordered thus look like recent customers with zero
    lifetime; that is how the model was defined.
    """
    return features.select(
        "customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names]
    )


def feature_stats(train: DataFrame, names: Sequence[str] = FEATURES) -> tuple[list[float], list[float]]:
    """Mean and population standard deviation of each feature, in one pass.

    Only 2 × len(names) numbers reach the driver.
    """
    aggs = []
    for c in names:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    means = [float(row[f"m_{c}"]) if row[f"m_{c}"] is not None else 0.0 for c in names]
    scales = [float(row[f"s_{c}"]) if row[f"s_{c}"] is not None else 0.0 for c in names]
    return means, scales


def standardize_expr(col: Column, mean: float, scale: float) -> Column:
    """z = (x − mean) / scale, or 0 when the scale is 0."""
    if scale == 0.0:
        return F.lit(0.0)
    return (col - F.lit(mean)) / F.lit(scale)


def standardize(
    train: DataFrame, means: Sequence[float], scales: Sequence[float], names: Sequence[str] = FEATURES
) -> DataFrame:
    """Apply a fitted scaler; each column keeps its feature name."""
    return train.select(
        "customer_id",
        *[standardize_expr(F.col(c), m, s).alias(c) for c, m, s in zip(names, means, scales)],
    )
