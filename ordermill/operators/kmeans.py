"""k-means on Spark: MLlib starts, exact Lloyd iterations, stable numbering.

Points live in a DataFrame with one column per standardized feature.  Each
Lloyd iteration is a single pass in which every task sums its points by their
nearest centre; k × (d + 3) numbers for each set of centres reach the driver,
and the points themselves never leave the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class LloydResult:
    cluster_ids: list[int]
    centres: list[list[float]]
    sizes: list[int]
    iterations: int = 0
    converged: bool = False
    cost: float = 0.0


def sums_by_centre(now: dict[int, list[list[float]]], before: dict[int, list[list[float]]]
                   ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's points summed by set of centres and nearest centre.

    Each row holds the points, their cost, those that had another centre
    ``before`` and the sum of each column.
    """
    def nearest(points, centres):
        # Ties go to the first centre.
        distances = np.stack([sum((x - c) ** 2 for x, c in zip(points, centre)) for centre in centres])
        places = np.where(np.isnan(distances), np.inf, distances).argmin(axis=0)
        return places, distances[places, np.arange(len(places))]

    def run(batches):
        totals = {start: 0.0 for start in now}
        for batch in batches:
            points = [column.to_numpy(zero_copy_only=False).astype(float) for column in batch.columns]
            for start, centres in now.items():
                places, distances = nearest(points, centres)
                moved = places != nearest(points, before[start])[0] if before else np.ones(len(places))
                totals[start] = totals[start] + np.stack([
                    np.bincount(places, weights, len(centres)) for weights in (None, distances, moved, *points)])
        for start, total in totals.items():
            if np.ndim(total):
                places = range(total.shape[1])
                names = ["start", "place", "n", "cost", "moved", *(f"s{i}" for i in range(len(total) - 3))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([start] * len(places), pa.int32()), pa.array(places, pa.int32()), *map(pa.array, total)], names)

    return run


def lloyd(
    points: DataFrame,
    columns: Sequence[str],
    cluster_ids: Sequence[int],
    centres: Sequence[Sequence[float]],
    max_iter: int = 300,
) -> LloydResult:
    """Lloyd iterations from the given centres until no point changes cluster."""
    return lloyd_from_each(points, columns, cluster_ids, [centres], max_iter)[0]


def lloyd_from_each(
    points: DataFrame,
    columns: Sequence[str],
    cluster_ids: Sequence[int],
    starts: Sequence[Sequence[Sequence[float]]],
    max_iter: int = 300,
) -> list[LloydResult]:
    """Lloyd iterations from several sets of centres, each until no point changes cluster.

    Each iteration assigns every point to its nearest centre (ties to the
    lowest cluster id) and moves each centre to the mean of its points; a
    centre without points stays put.  One aggregate serves all sets that still
    move.  Stops after ``max_iter`` iterations.  ``cost`` is the sum of squared
    distances at the last assignment.
    ``points`` should be persisted by the caller when it is expensive.
    """
    ids = list(cluster_ids)
    by_id = sorted(range(len(ids)), key=ids.__getitem__)
    sums = ["n", "cost", "moved", *(f"s{i}" for i in range(len(columns)))]
    schema = "start int, place int, " + ", ".join(f"{name} double" for name in sums)
    results = [LloydResult(ids, [list(map(float, c)) for c in centres], [0] * len(ids)) for centres in starts]
    before: dict[int, list[list[float]]] = {}
    for iteration in range(1, max_iter + 1):
        now = {s: [result.centres[c] for c in by_id] for s, result in enumerate(results) if not result.converged}
        if not now:
            break
        rows = (points.select(*columns).mapInArrow(sums_by_centre(now, before), schema)
                .groupBy("start", "place").agg(*(F.sum(name).alias(name) for name in sums)).collect())
        for s in now:
            held = {by_id[row["place"]]: row for row in rows if row["start"] == s and row["n"]}
            centres = [[held[c][name] / held[c]["n"] for name in sums[3:]] if c in held else centre
                       for c, centre in enumerate(results[s].centres)]
            results[s] = LloydResult(ids, centres, [int(held[c]["n"]) if c in held else 0 for c in range(len(ids))],
                                     iteration, not any(row["moved"] for row in held.values()),
                                     sum(row["cost"] for row in held.values()))
        before = now
    return results


def fit_kmeans(
    points: DataFrame,
    columns: Sequence[str],
    k: int = 3,
    seed: int = 42,
    n_init: int = 10,
    max_iter: int = 300,
) -> LloydResult:
    """Best of ``n_init`` k-means fits (seeds ``seed``, ``seed + 1``, ...).

    MLlib picks the first centres of each fit.  :func:`lloyd_from_each` moves
    those of all fits in the same passes until no point changes cluster, so
    every point ends at its nearest centre and every centre is the mean of its
    points; the fit with the least sum of squared distances wins.  Raises ``ValueError``
    when there are fewer than ``k`` distinct points, and ``RuntimeError`` when
    points still move after ``max_iter`` iterations.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    distinct = points.select(*columns).distinct().limit(k).count()
    if distinct < k:
        raise ValueError(f"k-means needs at least {k} distinct points, found {distinct}")
    vectors = VectorAssembler(inputCols=list(columns), outputCol="__features").transform(
        points.select(*columns)).select("__features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        starts = [KMeans(k=k, seed=s, maxIter=0, featuresCol="__features").fit(vectors).clusterCenters()
                  for s in range(seed, seed + n_init)]
    finally:
        vectors.unpersist()
    # MLlib may return fewer centres than asked for.
    fits = lloyd_from_each(points, columns, list(range(k)), [s for s in starts if len(s) == k], max_iter=max_iter)
    if not fits or not all(fit.converged for fit in fits):
        raise RuntimeError(f"k-means found no {k} centres, or still moved points after {max_iter} iterations")
    return min(fits, key=lambda fit: fit.cost)


def spend_order(mean_spend: dict[int, float]) -> dict[int, int]:
    """New cluster numbers by mean spend: highest 1, middle 0, lowest 2, then 3, 4, ..."""
    ranked = sorted(mean_spend, key=lambda cid: (-mean_spend[cid], cid))
    numbering = [1, 0, 2] + list(range(3, len(ranked)))
    return {cid: numbering[i] for i, cid in enumerate(ranked)}
