"""Exact top-k search by inner product, through histograms of the scores.

Every query is scored against every vector.  Tasks count the scores in the bins
of a histogram; the bin that holds a query's k-th highest score becomes the
range of its next, finer histogram.  Once few scores are left in that range,
its lower end is a threshold that all results reach, and only what reaches it
is collected, ranked and cut at k.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.shared import read_table

SCALE = 1024
# Components of the queries that are scored in one pass over the vectors.
BLOCK_COMPONENTS = 1 << 18
ROWS_AT_ONCE = 1024
BINS = 512
# A range with no more surplus scores than this is not refined further.
SURPLUS = 32
LONG = np.iinfo(np.int64)


def vectors_of(batch: pa.RecordBatch, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scaled vectors, a float matrix of whole numbers."""
    flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return batch.column("vec_id").to_numpy(zero_copy_only=False), np.floor(SCALE * flat.reshape(-1, dimension))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of the rows of two matrices of whole numbers, kept within 64 bits."""
    if not a.size or not b.size or np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, LONG.min, LONG.max).astype(np.int64)


def scored(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray):
    """Ids, scores (a row per query) and whether each pair counts, for some rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            others, vectors = vectors_of(batch.slice(start, ROWS_AT_ONCE), queries.shape[1])
            yield others, inner_products(queries, vectors), ids[:, None] != others[None, :]


def count_bins(low: np.ndarray, width: np.ndarray, k: int, ids: np.ndarray, queries: np.ndarray):
    """Histograms of a task's scores from ``low`` on; the last bin holds all that is higher.

    Bins below a task's own k-th score cannot hold the k-th of all and are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = np.zeros((len(ids), BINS + 1), np.int64)
        for _, scores, counts in scored(batches, ids, queries):
            # Unsigned differences stay right over the whole range of 64 bits.
            place = (scores.view(np.uint64) - low.view(np.uint64)[:, None]) // width[:, None]
            place = np.minimum(place, BINS).astype(np.int64) + (BINS + 1) * np.arange(len(ids))[:, None]
            bins += np.bincount(place[counts & (scores >= low[:, None])], minlength=bins.size).reshape(bins.shape)
        higher = bins[:, ::-1].cumsum(1)[:, ::-1] - bins
        query, place = np.nonzero((bins > 0) & (higher < k))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(place), pa.array(bins[query, place])],
                                         ["query", "bin", "scores"])
    return count


def best_of_task(low: np.ndarray, k: int, ids: np.ndarray, queries: np.ndarray):
    """The scores that reach the thresholds; of each query no more than the k best of a task."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for others, scores, counts in scored(batches, ids, queries):
            query, row = np.nonzero(counts & (scores >= low[:, None]))
            held = np.hstack([held, [query, others[row], scores[query, row]]])
            held = held[:, np.lexsort((held[1], -1 - held[2], held[0]))]
            first = np.searchsorted(held[0], held[0])
            held = held[:, np.arange(held.shape[1]) - first < k]
        yield pa.RecordBatch.from_arrays([pa.array(ids[held[0]]), pa.array(held[1]), pa.array(held[2])],
                                         ["query_id", "vec_id", "score"])
    return best


def thresholds(vectors: DataFrame, k: int, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """For each query a score that its k best reach, and few others."""
    largest = vectors.agg(F.max(F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double")))))).first()[0]
    bound = float(SCALE * (largest or 0) + 1) * max(1.0, np.abs(queries).sum(1).max(initial=0))
    low = np.full(len(ids), int(max(-bound, LONG.min)), np.int64)
    width = np.full(len(ids), min(2 * int(min(bound, 2 ** 63)), 2 ** 64 - BINS) // BINS + 1, np.uint64)
    from_top = Window.partitionBy("query").orderBy(F.desc("bin"))
    while True:
        found = (vectors.mapInArrow(count_bins(low, width, k, ids, queries), "query long, bin long, scores long")
                 .groupBy("query", "bin").agg(F.sum("scores").alias("scores"))
                 .withColumn("reached", F.sum("scores").over(from_top)).filter(F.col("reached") >= k)
                 .groupBy("query").agg(F.max_by(F.struct("bin", "reached"), "bin").alias("at"))
                 .select("query", "at.*").collect())
        # A query with fewer than k scores keeps its range, and all its scores are results.
        for query, place, _ in found:
            low[query] += np.uint64(place * int(width[query])).astype(np.int64)
        open_ranges = [query for query, place, reached in found
                       if place < BINS and reached > k + SURPLUS and width[query] > 1]
        if not open_ranges:
            return low
        width = width // np.uint64(BINS) + np.uint64(1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best of ``vectors`` for each of ``queries``: ``query_id, rank, vec_id, score``.

    Both hold ``vec_id, embedding``.  Components count as ``floor(1024 * x)``.
    Ties go to the smaller id.  Rows with a query's own id are no candidates
    for it; other repeated rows are candidates of their own.  Rows without an id, and
    vectors that are null or hold null or infinite components or NaN, take no
    part, and vectors of different lengths are not compared.  Scores beyond 64
    bits count as the nearest 64-bit number.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors, queries = (df.select(F.col("vec_id").cast("long"), "embedding").filter("vec_id IS NOT NULL")
                        .filter(finite & (F.size("embedding") > 0)) for df in (vectors, queries))
    queries = queries.dropDuplicates(["vec_id"])
    results = [vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")]
    for dimension, count in queries.groupBy(F.size("embedding")).count().collect():
        blocks = -(-count * dimension // BLOCK_COMPONENTS)
        same = F.size("embedding") == dimension
        for block in range(blocks):
            rows = queries.filter(same & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toArrow()
            if rows.num_rows:
                ids, matrix = vectors_of(rows.combine_chunks().to_batches()[0], dimension)
                low = thresholds(vectors.filter(same), k, ids, matrix)
                results.append(vectors.filter(same).mapInArrow(
                    best_of_task(low, k, ids, matrix), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (reduce(DataFrame.unionByName, results).withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding among all others."""
    vectors = read_table(spark, tables, "embeddings")
    return top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
