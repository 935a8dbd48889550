"""Scoring, profiling and refitting of k-means customer segments.

A model is small: k centres of d values plus a scaler (d means, d scales).
It is read once to the driver and turned into literal column expressions, so
scoring every customer is a narrow, codegen-compiled projection with no join
and no Python in the executors.  Each Lloyd iteration is one aggregate over
the points that returns k × (d + 1) numbers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.schemas import DEFAULT_SEGMENT_LABELS, FEATURES, UNKNOWN_SEGMENT


@dataclass
class SegmentModel:
    """Scaler, centres (standardized space) and cluster labels of one version."""

    version: int
    cluster_ids: list[int]
    centres: list[list[float]]
    means: list[float]
    scales: list[float]
    names: list[str] = field(default_factory=lambda: list(FEATURES))
    labels: dict[int, str] = field(default_factory=dict)
    trained_at: dt.datetime | None = None

    def label_of(self, cluster_id: int) -> str:
        return self.labels.get(cluster_id, UNKNOWN_SEGMENT)


def read_model(models: DataFrame, version: int | None = None) -> SegmentModel:
    """Load one version from a segment-model table (the greatest when ``version`` is None).

    Raises ``ValueError`` for an unknown version.
    """
    if version is None:
        row = models.agg(F.max("model_version").alias("v")).first()
        version = row["v"] if row else None
        if version is None:
            raise ValueError("the model table holds no model")
    rows = (
        models.filter(F.col("model_version") == F.lit(int(version)))
        .dropDuplicates(["model_version", "cluster_id"])
        .orderBy("cluster_id")
        .collect()
    )
    if not rows:
        raise ValueError(f"unknown model version {version}")
    first = rows[0]
    return SegmentModel(
        version=int(version),
        cluster_ids=[int(r["cluster_id"]) for r in rows],
        centres=[[float(x) for x in r["centre"]] for r in rows],
        means=[float(x) for x in first["feature_mean"]],
        scales=[float(x) for x in first["feature_scale"]],
        names=list(first["feature_names"]),
        labels={int(r["cluster_id"]): r["segment_label"] for r in rows},
        trained_at=first["trained_at"],
    )


def model_rows(model: SegmentModel) -> list[tuple]:
    """The model as rows of the segment-model table."""
    return [
        (model.version, cid, model.label_of(cid), list(c), list(model.means), list(model.scales),
         list(model.names), model.trained_at)
        for cid, c in zip(model.cluster_ids, model.centres)
    ]


MODEL_SCHEMA = (
    "model_version bigint, cluster_id int, segment_label string, centre array<double>, "
    "feature_mean array<double>, feature_scale array<double>, feature_names array<string>, "
    "trained_at timestamp"
)


def z_columns(model: SegmentModel, fill_nulls: bool = True) -> list[Column]:
    """Standardized feature expressions, with NULL features taken as 0 when filling."""
    out = []
    for name, m, s in zip(model.names, model.means, model.scales):
        x = F.col(name).cast("double")
        if fill_nulls:
            x = F.coalesce(x, F.lit(0.0))
        out.append(F.lit(0.0) if s == 0.0 else (x - F.lit(m)) / F.lit(s))
    return out


def squared_distance(z: Sequence[Column], centre: Sequence[float]) -> Column:
    total = None
    for zi, ci in zip(z, centre):
        term = (zi - F.lit(ci)) * (zi - F.lit(ci))
        total = term if total is None else total + term
    return total


def nearest(z: Sequence[Column], cluster_ids: Sequence[int], centres: Sequence[Sequence[float]]
            ) -> tuple[Column, Column]:
    """(cluster id, squared distance) of the nearest centre; ties go to the lowest id."""
    order = sorted(range(len(cluster_ids)), key=lambda i: cluster_ids[i])
    dists = [squared_distance(z, centres[i]) for i in order]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    pred = None
    for i, d in zip(order, dists):
        pred = (F.when(d == best, F.lit(cluster_ids[i])) if pred is None
                else pred.when(d == best, F.lit(cluster_ids[i])))
    return pred.cast("int"), best


def score(features: DataFrame, model: SegmentModel, keep: Sequence[str] = ()) -> DataFrame:
    """customer_id and prediction (plus ``keep`` columns), one row per input row."""
    z = z_columns(model)
    pred, _ = nearest(z, model.cluster_ids, model.centres)
    return features.select("customer_id", pred.alias("prediction"), *keep)


def score_with_distance(features: DataFrame, model: SegmentModel) -> DataFrame:
    z = z_columns(model)
    pred, dist = nearest(z, model.cluster_ids, model.centres)
    return features.select("customer_id", pred.alias("prediction"), dist.alias("squared_distance"))


def scoring_counts(predictions: DataFrame, version: int) -> DataFrame:
    """Rows scored and rows without a prediction; reported, never fatal."""
    return predictions.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.count_if(F.col("prediction").isNull()).alias("failed_rows"),
    ).select(F.lit(int(version)).cast("bigint").alias("model_version"), "scored_rows", "failed_rows")


def label_column(col: Column, labels: Mapping[int, str]) -> Column:
    out = None
    for cid, label in sorted(labels.items()):
        out = F.when(col == F.lit(cid), F.lit(label)) if out is None else out.when(col == F.lit(cid), F.lit(label))
    if out is None:
        return F.lit(UNKNOWN_SEGMENT)
    return out.otherwise(F.lit(UNKNOWN_SEGMENT))


def customer_segments(predictions: DataFrame, features: DataFrame, labels: Mapping[int, str] | None = None
                      ) -> DataFrame:
    """Scored customers with cluster, label and five unfilled features.

    Predictions and features join on customer_id as 64-bit integers; only
    customers in both appear.  A NULL or unlabelled prediction is 'Unknown'.
    """
    labels = DEFAULT_SEGMENT_LABELS if labels is None else labels
    p = predictions.select(F.col("customer_id").cast("bigint").alias("customer_id"), "prediction")
    joined = p.join(features, "customer_id", "inner")
    return segments_from_scored(joined, labels)


def segments_from_scored(scored: DataFrame, labels: Mapping[int, str]) -> DataFrame:
    """Segment rows from a frame that already holds features and ``prediction``."""
    return scored.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("prediction").cast("int").alias("cluster_id"),
        label_column(F.col("prediction"), labels).alias("customer_segment"),
        "total_orders", "total_spend", "average_order_value",
        "customer_lifetime_days", "recency_days",
    )


def cluster_sizes(predictions: DataFrame) -> DataFrame:
    return (
        predictions.filter(F.col("prediction").isNotNull())
        .groupBy(F.col("prediction").alias("cluster_id"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("cluster_id")
    )


def cluster_profile(scored: DataFrame, names: Sequence[str] = FEATURES) -> DataFrame:
    """Mean raw, unfilled feature per cluster, rounded half to even to 2 places."""
    return (
        scored.filter(F.col("prediction").isNotNull())
        .groupBy(F.col("prediction").alias("cluster_id"))
        .agg(*[F.bround(F.avg(F.col(c).cast("double")), 2).alias(c) for c in names])
        .orderBy("cluster_id")
    )


def inertia(features: DataFrame, model: SegmentModel) -> DataFrame:
    """Sum of squared distances to the assigned centre, in standardized space."""
    return score_with_distance(features, model).agg(
        F.sum("squared_distance").alias("inertia")
    ).select(F.lit(model.version).cast("bigint").alias("model_version"), "inertia")
