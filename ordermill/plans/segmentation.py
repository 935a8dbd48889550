"""Customer segmentation: features, scoring with a saved model, training, refits."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import features as feats
from ordermill.operators import segments
from ordermill.operators.kmeans import fit_kmeans, lloyd, spend_order
from ordermill.operators.segments import SegmentModel, read_model
from ordermill.plans.common import reuse, run_date, tables_of
from ordermill.plans.day import Tables, dim_customer
from ordermill.plans.marts import MART_CTES_SQL, customer_360
from ordermill.schemas import DEFAULT_SEGMENT_LABELS, FEATURES
from ordermill.sinks.tables import claim, list_dir
from ordermill.sources.feeds import as_date

log = logging.getLogger(__name__)


def customer_features(spark: SparkSession, tables: Tables, e=None, as_of=None) -> DataFrame:
    """The seven features per customer of the 360 mart, NULLs kept.

    ``as_of`` (for recency) defaults to the day after ``e``.
    """
    t = tables_of(spark, tables)
    day = run_date(t, e)
    ref = as_date(as_of) if as_of is not None else day + dt.timedelta(days=1)
    return feats.customer_features(customer_360(spark, t, day), ref)


def training_set(spark: SparkSession, tables: Tables, e=None, as_of=None) -> DataFrame:
    """Features as doubles with NULLs replaced by 0; fails when there is no customer.

    There is one training row per customer of the dimension, so emptiness is
    checked on the dimension (a snapshot read) rather than on the history.
    """
    t = tables_of(spark, tables)
    day = run_date(t, e)
    if dim_customer(spark, t, day).isEmpty():
        raise RuntimeError(f"no customers to build training rows from for {day}")
    return feats.training_set(customer_features(spark, t, day, as_of))


def standardized_features(spark: SparkSession, tables: Tables, e=None, as_of=None) -> DataFrame:
    """Training features scaled to mean 0 and unit population variance.

    The training set feeds two passes (the statistics, then the scaling), so
    it is materialized once when the session has a checkpoint folder.
    """
    train = reuse(training_set(spark, tables, e, as_of))
    means, scales = feats.feature_stats(train)
    return feats.standardize(train, means, scales)


def _model(spark: SparkSession, tables: Tables, v=None) -> SegmentModel:
    return read_model(tables_of(spark, tables).segment_models, v)


def segment_scoring(spark: SparkSession, tables: Tables, e=None, v=None) -> DataFrame:
    """Nearest cluster of model ``v`` (default: newest) for every customer."""
    model = _model(spark, tables, v)
    return segments.score(customer_features(spark, tables, e), model)


def scoring_counts(spark: SparkSession, tables: Tables, e=None, v=None) -> DataFrame:
    """Rows scored and rows without a prediction."""
    model = _model(spark, tables, v)
    return segments.scoring_counts(segments.score(customer_features(spark, tables, e), model), model.version)


def customer_segments(spark: SparkSession, tables: Tables, e=None, v=None) -> DataFrame:
    """Scored customers with cluster, the model's label for it and five features.

    Scoring keeps the feature columns, so the segments come from the same
    pass instead of joining predictions back to the features.
    """
    model = _model(spark, tables, v)
    f = customer_features(spark, tables, e)
    scored = segments.score(f, model, keep=[c for c in f.columns if c != "customer_id"])
    return segments.segments_from_scored(scored, model.labels)


def cluster_sizes(spark: SparkSession, tables: Tables, e=None, v=None) -> DataFrame:
    """Customers per cluster id of a scoring run."""
    return segments.cluster_sizes(segment_scoring(spark, tables, e, v))


def cluster_profile(spark: SparkSession, tables: Tables, e=None, v=None) -> DataFrame:
    """Mean raw, unfilled feature values per cluster."""
    model = _model(spark, tables, v)
    f = customer_features(spark, tables, e)
    scored = segments.score(f, model, keep=FEATURES)
    return segments.cluster_profile(scored)


def clustering_inertia(spark: SparkSession, tables: Tables, e=None, v=None) -> DataFrame:
    """Sum of squared distances to the assigned centres in standardized space."""
    model = _model(spark, tables, v)
    return segments.inertia(customer_features(spark, tables, e), model)


def segment_assignment_changes(spark: SparkSession, tables: Tables, e=None, old=None, new=None) -> DataFrame:
    """Each customer's cluster and segment under two model versions, and whether the segment changed.

    ``new`` defaults to the newest version and ``old`` to the one before it.
    Both models are applied in the same projection, so customers are read once.
    """
    t = tables_of(spark, tables)
    versions = sorted((r["model_version"] for r in t.segment_models.select("model_version").distinct().collect()),
                      reverse=True)
    new_v = int(new) if new is not None else versions[0]
    old_v = int(old) if old is not None else next((v for v in versions if v < new_v), new_v)
    old_m, new_m = read_model(t.segment_models, old_v), read_model(t.segment_models, new_v)
    f = customer_features(spark, t, e)
    z_old, z_new = segments.z_columns(old_m), segments.z_columns(new_m)
    p_old, _ = segments.nearest(z_old, old_m.cluster_ids, old_m.centres)
    p_new, _ = segments.nearest(z_new, new_m.cluster_ids, new_m.centres)
    scored = f.select("customer_id", p_old.alias("old_cluster"), p_new.alias("new_cluster"))
    old_label = segments.label_column(F.col("old_cluster"), old_m.labels)
    new_label = segments.label_column(F.col("new_cluster"), new_m.labels)
    return scored.select(
        "customer_id",
        F.lit(old_v).cast("bigint").alias("old_version"), "old_cluster", old_label.alias("old_segment"),
        F.lit(new_v).cast("bigint").alias("new_version"), "new_cluster", new_label.alias("new_segment"),
        (old_label != new_label).alias("segment_changed"),
    )


def _points(features: DataFrame, model: SegmentModel) -> DataFrame:
    z = segments.z_columns(model)
    return features.select("customer_id", *[c.alias(f"z{i}") for i, c in enumerate(z)],
                           F.col("total_spend").cast("double").alias("__spend"))


def refit(features: DataFrame, model: SegmentModel, max_iter: int = 300) -> tuple[SegmentModel, list[int]]:
    """Lloyd refit of ``model`` on ``features`` starting from its own centres.

    Keeps the scaler and the labels, so cluster ids stay meaningful.
    """
    points = _points(features, model).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result = lloyd(points, [f"z{i}" for i in range(len(model.names))], model.cluster_ids,
                       model.centres, max_iter=max_iter)
    finally:
        points.unpersist()
    new = SegmentModel(
        version=model.version, cluster_ids=result.cluster_ids, centres=result.centres,
        means=model.means, scales=model.scales, names=model.names, labels=dict(model.labels),
        trained_at=dt.datetime.now(dt.timezone.utc).replace(microsecond=0),
    )
    return new, result.sizes


def segment_model_refresh(spark: SparkSession, tables: Tables, model_path: str, e=None, v=None) -> DataFrame:
    """Refitted centres of model ``v`` on current customers, with labels and sizes.

    They are saved to ``model_path`` with ``v``'s scaler and labels as a new
    model version.
    """
    t = tables_of(spark, tables)
    model = _model(spark, t, v)
    new, sizes = refit(customer_features(spark, t, e), model)
    release_model(spark, new, model_path, t.segment_models)
    rows = [(cid, new.label_of(cid), c, n) for cid, c, n in zip(new.cluster_ids, new.centres, sizes)]
    return spark.createDataFrame(rows, "cluster_id int, segment_label string, centre array<double>, customers bigint")


def train_model(train: DataFrame, k: int = 3, seed: int = 42, n_init: int = 10, max_iter: int = 300,
                labels: dict[int, str] | None = None, version: int | None = None) -> SegmentModel:
    """Fit a segmentation model on a training set (features as doubles, NULLs as 0).

    Standardizes with the population deviation, fits k-means from ``n_init``
    seeded starts, keeps the lowest inertia, and numbers clusters by mean
    raw total_spend (highest 1, middle 0, lowest 2).  Raises when there are
    no rows or fewer than ``k`` distinct points.
    """
    if train.isEmpty():
        raise RuntimeError("no feature rows to train on")
    means, scales = feats.feature_stats(train)
    base = SegmentModel(version=0, cluster_ids=[], centres=[], means=means, scales=scales)
    points = _points(train, base).persist(StorageLevel.MEMORY_AND_DISK)
    cols = [f"z{i}" for i in range(len(FEATURES))]
    try:
        result = fit_kmeans(points, cols, k=k, seed=seed, n_init=n_init, max_iter=max_iter)
        assign, _ = segments.nearest([F.col(c) for c in cols], result.cluster_ids, result.centres)
        spend = {r["cid"]: float(r["m"]) for r in
                 points.groupBy(assign.alias("cid")).agg(F.avg("__spend").alias("m")).collect()}
    finally:
        points.unpersist()
    if len(spend) < k:
        raise RuntimeError(f"training produced {len(spend)} non-empty clusters, expected {k}")
    renumber = spend_order(spend)
    order = sorted(result.cluster_ids, key=lambda c: renumber[c])
    centre_of = dict(zip(result.cluster_ids, result.centres))
    today = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return SegmentModel(
        version=version if version is not None else int(today.strftime("%Y%m%d")),
        cluster_ids=[renumber[c] for c in order],
        centres=[centre_of[c] for c in order],
        means=means, scales=scales,
        labels=dict(DEFAULT_SEGMENT_LABELS if labels is None else labels),
        trained_at=today,
    )


def save_model(spark: SparkSession, model: SegmentModel, path: str | None) -> str:
    """Save scaler, centres and numbering together under ``path/model_version=<v>``; fails when the version exists."""
    if not path:
        raise ValueError("no model destination given")
    target = f"{path.rstrip('/')}/model_version={model.version}"
    rows = segments.model_rows(model)
    df = spark.createDataFrame(rows, segments.MODEL_SCHEMA).drop("model_version")
    df.coalesce(1).write.mode("errorifexists").parquet(target)
    return target


def release_model(spark: SparkSession, model: SegmentModel, path: str | None, models: DataFrame) -> SegmentModel:
    """Save a model as the newest version, greater than all in ``models`` and all saved under ``path``.

    Versions are dates written as numbers.  Where the day's number is taken the
    next free one is claimed, so that two runs never share a version.
    """
    if not path:
        raise ValueError("no model destination given")
    saved = [int(name.partition("=")[2]) for name in list_dir(spark, path) if name.startswith("model_version=")]
    known = max([*saved, models.agg(F.max("model_version")).first()[0] or 0])
    version = max(known + 1, int(dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d")))
    while not claim(spark, f"{path.rstrip('/')}/_claimed/{version}"):
        version += 1
    model.version = version
    save_model(spark, model, path)
    return model


def available_models(spark: SparkSession, delivered: DataFrame, path: str) -> DataFrame:
    """The delivered models and those saved under ``path``."""
    if not any(name.startswith("model_version=") for name in list_dir(spark, path)):
        return delivered
    return delivered.unionByName(spark.read.schema(segments.MODEL_SCHEMA).parquet(path))


def load_model(spark: SparkSession, path: str, version: int | None = None) -> SegmentModel:
    """Load a model saved with :func:`save_model` (the newest version by default)."""
    return read_model(spark.read.parquet(path), version)


def training_report(train: DataFrame, model: SegmentModel) -> dict:
    """Cluster sizes, cluster profile (raw means) and inertia of a trained model."""
    scored = segments.score(train, model, keep=FEATURES)
    return {
        "sizes": {r["cluster_id"]: r["customers"] for r in segments.cluster_sizes(scored).collect()},
        "profile": [r.asDict() for r in segments.cluster_profile(scored).collect()],
        "inertia": segments.inertia(train, model).first()["inertia"],
    }


def train_and_release(spark: SparkSession, tables: Tables, model_path: str | None, e=None, as_of=None
                      ) -> tuple[SegmentModel, DataFrame]:
    """Train the three-segment model, save it as the newest version and report on it; also its training set.

    The training set feeds several passes, so it is materialized once when the
    session has a checkpoint folder.
    """
    if not model_path:
        raise ValueError("no model destination given")
    t = tables_of(spark, tables)
    train = reuse(training_set(spark, t, e, as_of))
    model = release_model(spark, train_model(train), model_path, t.segment_models)
    log.info("segment model %s: %s", model.version, training_report(train, model))
    return model, train


def segment_training(spark: SparkSession, tables: Tables, model_path: str | None, e=None, as_of=None) -> DataFrame:
    """Train the three-segment model, save it to ``model_path``, and return each customer's cluster and segment."""
    model, train = train_and_release(spark, tables, model_path, e, as_of)
    scored = segments.score(train, model)
    return scored.select(
        "customer_id",
        F.col("prediction").alias("cluster_id"),
        segments.label_column(F.col("prediction"), model.labels).alias("customer_segment"),
    )


def model_roundtrip(spark: SparkSession, tables: Tables, model_path: str, e=None, v=None) -> DataFrame:
    """Save model ``v`` to ``model_path``, load it back and score every customer with it."""
    model = _model(spark, tables, v)
    save_model(spark, model, model_path)
    loaded = load_model(spark, model_path, model.version)
    return segments.score(customer_features(spark, tables, e), loaded)


# Reference SQL (DuckDB) for features and scoring with the newest model.
FEATURE_CTES_SQL = MART_CTES_SQL + r"""
, features AS (
    SELECT customer_id, age, total_orders, total_units, total_spend, average_order_value,
           CAST(datediff('day', first_order_date, last_order_date) AS INTEGER) AS customer_lifetime_days,
           CAST(datediff('day', last_order_date, (SELECT d FROM run) + 1) AS INTEGER) AS recency_days
    FROM c360
),
train AS (
    SELECT customer_id,
           coalesce(CAST(age AS DOUBLE), 0.0) AS age,
           coalesce(CAST(total_orders AS DOUBLE), 0.0) AS total_orders,
           coalesce(CAST(total_units AS DOUBLE), 0.0) AS total_units,
           coalesce(CAST(total_spend AS DOUBLE), 0.0) AS total_spend,
           coalesce(CAST(average_order_value AS DOUBLE), 0.0) AS average_order_value,
           coalesce(CAST(customer_lifetime_days AS DOUBLE), 0.0) AS customer_lifetime_days,
           coalesce(CAST(recency_days AS DOUBLE), 0.0) AS recency_days
    FROM features
),
model AS (
    SELECT * FROM segment_models WHERE model_version = (SELECT max(model_version) FROM segment_models)
),
scaler AS (SELECT feature_mean AS m, feature_scale AS s FROM model LIMIT 1),
z AS (
    SELECT t.customer_id,
           [CASE WHEN s[1] = 0 THEN 0.0 ELSE (t.age - m[1]) / s[1] END,
            CASE WHEN s[2] = 0 THEN 0.0 ELSE (t.total_orders - m[2]) / s[2] END,
            CASE WHEN s[3] = 0 THEN 0.0 ELSE (t.total_units - m[3]) / s[3] END,
            CASE WHEN s[4] = 0 THEN 0.0 ELSE (t.total_spend - m[4]) / s[4] END,
            CASE WHEN s[5] = 0 THEN 0.0 ELSE (t.average_order_value - m[5]) / s[5] END,
            CASE WHEN s[6] = 0 THEN 0.0 ELSE (t.customer_lifetime_days - m[6]) / s[6] END,
            CASE WHEN s[7] = 0 THEN 0.0 ELSE (t.recency_days - m[7]) / s[7] END] AS zv
    FROM train t, scaler
),
dist AS (
    SELECT z.customer_id, model.cluster_id, model.segment_label,
           list_sum(list_transform(range(1, 8), lambda i: (zv[i] - centre[i]) * (zv[i] - centre[i]))) AS d2
    FROM z, model
),
scored AS (
    SELECT customer_id, cluster_id AS prediction, segment_label, d2 FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY d2, cluster_id) AS rn FROM dist)
    WHERE rn = 1
)
"""
CUSTOMER_FEATURES_SQL = FEATURE_CTES_SQL + "SELECT * FROM features"
TRAINING_SET_SQL = FEATURE_CTES_SQL + "SELECT * FROM train"
STANDARDIZED_FEATURES_SQL = FEATURE_CTES_SQL + r"""
, stats AS (
    SELECT avg(age) AS m1, stddev_pop(age) AS s1, avg(total_orders) AS m2, stddev_pop(total_orders) AS s2,
           avg(total_units) AS m3, stddev_pop(total_units) AS s3, avg(total_spend) AS m4,
           stddev_pop(total_spend) AS s4, avg(average_order_value) AS m5,
           stddev_pop(average_order_value) AS s5, avg(customer_lifetime_days) AS m6,
           stddev_pop(customer_lifetime_days) AS s6, avg(recency_days) AS m7, stddev_pop(recency_days) AS s7
    FROM train
)
SELECT customer_id,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (age - m1) / s1 END AS age,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (total_orders - m2) / s2 END AS total_orders,
       CASE WHEN s3 = 0 THEN 0.0 ELSE (total_units - m3) / s3 END AS total_units,
       CASE WHEN s4 = 0 THEN 0.0 ELSE (total_spend - m4) / s4 END AS total_spend,
       CASE WHEN s5 = 0 THEN 0.0 ELSE (average_order_value - m5) / s5 END AS average_order_value,
       CASE WHEN s6 = 0 THEN 0.0 ELSE (customer_lifetime_days - m6) / s6 END AS customer_lifetime_days,
       CASE WHEN s7 = 0 THEN 0.0 ELSE (recency_days - m7) / s7 END AS recency_days
FROM train, stats
"""
SEGMENT_SCORING_SQL = FEATURE_CTES_SQL + "SELECT customer_id, prediction FROM scored"
SCORING_COUNTS_SQL = FEATURE_CTES_SQL + r"""
SELECT (SELECT max(model_version) FROM model) AS model_version, count(*) AS scored_rows,
       count(*) FILTER (WHERE prediction IS NULL) AS failed_rows
FROM scored
"""
CUSTOMER_SEGMENTS_SQL = FEATURE_CTES_SQL + r"""
SELECT f.customer_id, s.prediction AS cluster_id, coalesce(s.segment_label, 'Unknown') AS customer_segment,
       f.total_orders, f.total_spend, f.average_order_value, f.customer_lifetime_days, f.recency_days
FROM scored s JOIN features f ON CAST(s.customer_id AS BIGINT) = f.customer_id
"""
CLUSTER_SIZES_SQL = FEATURE_CTES_SQL + r"""
SELECT prediction AS cluster_id, count(*) AS customers FROM scored GROUP BY prediction ORDER BY cluster_id
"""
CLUSTER_PROFILE_SQL = FEATURE_CTES_SQL + r"""
SELECT s.prediction AS cluster_id,
       round_even(avg(CAST(f.age AS DOUBLE)), 2) AS age,
       round_even(avg(CAST(f.total_orders AS DOUBLE)), 2) AS total_orders,
       round_even(avg(CAST(f.total_units AS DOUBLE)), 2) AS total_units,
       round_even(avg(f.total_spend), 2) AS total_spend,
       round_even(avg(f.average_order_value), 2) AS average_order_value,
       round_even(avg(CAST(f.customer_lifetime_days AS DOUBLE)), 2) AS customer_lifetime_days,
       round_even(avg(CAST(f.recency_days AS DOUBLE)), 2) AS recency_days
FROM scored s JOIN features f USING (customer_id)
GROUP BY s.prediction ORDER BY cluster_id
"""
CLUSTERING_INERTIA_SQL = FEATURE_CTES_SQL + r"""
SELECT (SELECT max(model_version) FROM model) AS model_version, sum(d2) AS inertia FROM scored
"""

# Cluster and label of each customer under the previous and the newest model version.
SEGMENT_ASSIGNMENT_CHANGES_SQL = FEATURE_CTES_SQL + r"""
, old_model AS (
    SELECT * FROM segment_models
    WHERE model_version = (SELECT max(model_version) FROM segment_models
                           WHERE model_version < (SELECT max(model_version) FROM segment_models))
),
old_scaler AS (SELECT feature_mean AS m, feature_scale AS s FROM old_model LIMIT 1),
old_z AS (
    SELECT t.customer_id,
           [CASE WHEN s[1] = 0 THEN 0.0 ELSE (t.age - m[1]) / s[1] END,
            CASE WHEN s[2] = 0 THEN 0.0 ELSE (t.total_orders - m[2]) / s[2] END,
            CASE WHEN s[3] = 0 THEN 0.0 ELSE (t.total_units - m[3]) / s[3] END,
            CASE WHEN s[4] = 0 THEN 0.0 ELSE (t.total_spend - m[4]) / s[4] END,
            CASE WHEN s[5] = 0 THEN 0.0 ELSE (t.average_order_value - m[5]) / s[5] END,
            CASE WHEN s[6] = 0 THEN 0.0 ELSE (t.customer_lifetime_days - m[6]) / s[6] END,
            CASE WHEN s[7] = 0 THEN 0.0 ELSE (t.recency_days - m[7]) / s[7] END] AS zv
    FROM train t, old_scaler
),
old_scored AS (
    SELECT customer_id, cluster_id, segment_label FROM (
        SELECT z.customer_id, o.cluster_id, o.segment_label,
               row_number() OVER (PARTITION BY z.customer_id ORDER BY
                   list_sum(list_transform(range(1, 8), lambda i: (zv[i] - centre[i]) * (zv[i] - centre[i]))),
                   o.cluster_id) AS rn
        FROM old_z z, old_model o)
    WHERE rn = 1
)
SELECT n.customer_id,
       (SELECT max(model_version) FROM old_model) AS old_version, o.cluster_id AS old_cluster,
       o.segment_label AS old_segment,
       (SELECT max(model_version) FROM model) AS new_version, n.prediction AS new_cluster,
       n.segment_label AS new_segment, o.segment_label <> n.segment_label AS segment_changed
FROM scored n JOIN old_scored o USING (customer_id)
"""
