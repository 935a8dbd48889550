


import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.operators import segments
from ordermill.operators.features import feature_stats, standardize
from ordermill.operators.kmeans import fit_kmeans, lloyd, lloyd_from_each, spend_order
from ordermill.operators.segments import SegmentModel
from ordermill.plans.segmentation import load_model, save_model, train_model
from ordermill.schemas import FEATURES


def blobs(spark, n_per=40, seed=7):
    """Three made-up, well separated customer groups."""
    rng = np.random.default_rng(seed)
    rows = []
    cid = 0
    for spend, orders, age, life, rec in [(5000.0, 40.0, 45.0, 200.0, 5.0), (800.0, 10.0, 38.0, 100.0, 20.0),
                                          (50.0, 1.0, 30.0, 10.0, 60.0)]:
        for _ in range(n_per):
            cid += 1
            rows.append((cid, age + rng.normal(0, 1), orders + rng.normal(0, 0.5), orders * 2 + rng.normal(0, 1),
                         spend + rng.normal(0, spend * 0.05), spend / orders, life + rng.normal(0, 3),
                         rec + rng.normal(0, 2)))
    return spark.createDataFrame(rows, "customer_id bigint, " + ", ".join(f"{c} double" for c in FEATURES))


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0)], "customer_id bigint, a double, b double")
    means, scales = feature_stats(df, ["a", "b"])
    z = {r["customer_id"]: (r["a"], r["b"]) for r in standardize(df, means, scales, ["a", "b"]).collect()}
    assert z[1][0] == pytest.approx(-1.224745, abs=1e-6) and z[2][0] == 0.0 and z[3][1] == 0.0


def test_scoring_ties_go_to_the_lowest_cluster(spark):
    model = SegmentModel(1, [2, 0, 1], [[1.0], [-1.0], [5.0]], [0.0], [1.0], names=["x"])
    df = spark.createDataFrame([(1, 0.0), (2, None), (3, 4.0)], "customer_id bigint, x double")
    got = {r["customer_id"]: r["prediction"] for r in segments.score(df, model).collect()}
    assert got == {1: 0, 2: 0, 3: 1}


def test_lloyd_reaches_a_fixed_point(spark):
    df = blobs(spark)
    means, scales = feature_stats(df)
    z = standardize(df, means, scales)
    cols = FEATURES
    start = [[float(v) for v in r] for r in z.select(*cols).limit(3).collect()]
    result = lloyd(z, cols, [0, 1, 2], start)
    assert result.converged
    pts = np.array([[r[c] for c in cols] for r in z.collect()])
    centres = np.array(result.centres)
    nearest = np.argmin(((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1), axis=1)
    for k in range(3):
        members = pts[nearest == k]
        if len(members):
            assert np.allclose(members.mean(0), centres[k], atol=1e-9)


def test_starts_are_compared_by_their_converged_costs(spark):
    points = np.random.default_rng(5).normal(size=(300, 2))
    df = spark.createDataFrame(points.tolist(), "x double, y double")
    starts = [points[i:i + 4].tolist() for i in (0, 40, 80)]

    def by_hand(centres):
        own = None
        while True:
            distances = ((points[:, None] - np.array(centres)[None]) ** 2).sum(-1)
            if own is not None and (distances.argmin(1) == own).all():
                return distances.min(1).sum()
            own = distances.argmin(1)
            centres = [points[own == c].mean(0) for c in range(4)]

    fits = lloyd_from_each(df, ["x", "y"], range(4), starts)
    assert [fit.cost for fit in fits] == pytest.approx([by_hand(s) for s in starts]) and all(f.converged for f in fits)
    best = fit_kmeans(df, ["x", "y"], k=4, n_init=4)
    assert best.converged and best.cost <= fit_kmeans(df, ["x", "y"], k=4, n_init=1).cost + 1e-9
    assert best.cost == pytest.approx(by_hand(best.centres))


def test_training_numbers_clusters_by_spend_and_round_trips(spark, scratch):
    df = blobs(spark)
    model = train_model(df, n_init=3)
    scored = segments.score(df, model, keep=["total_spend"])
    spend = {r["prediction"]: r["s"] for r in scored.groupBy("prediction").agg(F.avg("total_spend").alias("s")).collect()}
    assert spend[1] > spend[0] > spend[2]
    assert {r["prediction"]: r["n"] for r in scored.groupBy("prediction").agg(F.count("*").alias("n")).collect()} == {
        0: 40, 1: 40, 2: 40}
    # inertia matches a NumPy computation over the same points
    pts = np.array([[(r[c] - m) / s for c, m, s in zip(FEATURES, model.means, model.scales)] for r in df.collect()])
    d = ((pts[:, None, :] - np.array(model.centres)[None]) ** 2).sum(-1).min(1).sum()
    assert segments.inertia(df, model).first()["inertia"] == pytest.approx(d, rel=1e-9)
    with pytest.raises(ValueError):
        save_model(spark, model, None)
    save_model(spark, model, scratch)
    loaded = load_model(spark, scratch)
    a = sorted(map(tuple, segments.score(df, model).collect()))
    b = sorted(map(tuple, segments.score(df, loaded).collect()))
    assert a == b and loaded.labels == model.labels


def test_training_fails_without_enough_points(spark):
    df = spark.createDataFrame([(1, *([1.0] * 7)), (2, *([1.0] * 7))],
                               "customer_id bigint, " + ", ".join(f"{c} double" for c in FEATURES))
    with pytest.raises(ValueError):
        train_model(df)
    with pytest.raises(RuntimeError):
        train_model(df.filter(F.lit(False)))


def test_spend_order():
    assert spend_order({7: 10.0, 8: 30.0, 9: 20.0}) == {8: 1, 9: 0, 7: 2}



def test_training_set_fails_without_customers(spark):
    from ordermill.plans.segmentation import training_set
    from tests.shop import shop

    with pytest.raises(RuntimeError):
        training_set(spark, shop(spark), "2025-12-31")
    assert training_set(spark, shop(spark), "2026-01-04").count() == 3


def test_releases_never_share_a_version_and_refreshes_use_the_newest(spark, scratch):
    from ordermill.plans import segmentation
    from ordermill.plans.jobs import run_backfill, run_daily_load, run_daily_refresh, run_model_release
    from tests.shop import shop

    # Made-up model of an earlier day, as the shop delivers them.
    old = segments.SegmentModel(20260101, [0, 1], [[0.0] * 7, [9.0] * 7], [0.0] * 7, [1.0] * 7, labels={0: "Old", 1: "Old"})
    t = shop(spark).with_table("segment_models", spark.createDataFrame(segments.model_rows(old), segments.MODEL_SCHEMA))
    lake = f"{scratch}/lake"
    run_backfill(spark, t, lake, "2026-01-03")
    run_daily_load(spark, t, lake, "2026-01-04", wait_s=0)
    assert {r.customer_segment for r in run_daily_refresh(spark, t, lake, "2026-01-04").collect()} == {"Old"}
    first = run_model_release(spark, t, lake).collect()
    second = run_model_release(spark, t, lake).collect()
    assert 20260101 < first[0].model_version < second[0].model_version
    assert sorted(r.cluster_id for r in second) == [0, 1, 2] and sum(r.customers for r in second) == 3
    assert {r.customer_segment for r in run_daily_refresh(spark, t, lake, "2026-01-04").collect()} == set(
        segmentation.DEFAULT_SEGMENT_LABELS.values())
    with pytest.raises(ValueError):
        segmentation.segment_training(spark, t, None)


def test_features_are_computed_once_for_all_published_tables(spark, scratch):
    from ordermill.plans.jobs import publish_segments

    computed = spark.sparkContext.accumulator(0)
    count = F.udf(lambda age: computed.add(1) or age, "double").asNondeterministic()
    features = blobs(spark, n_per=5).withColumn("age", count("age"))
    model = SegmentModel(1, [0, 1], [[0.0] * 7, [9.0] * 7], [0.0] * 7, [1.0] * 7, labels={0: "Low", 1: "High"})
    assert publish_segments(spark, scratch, features, model).count() == 15
    assert computed.value == 15
