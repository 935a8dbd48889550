"""Ingest orders files as they arrive: clean, validate, quarantine and merge.

The stream reads ``orders_*.csv`` files from a landing folder.  Each
micro-batch may hold several files; they are applied one at a time in
ascending arrival time (ties by file date), each exactly as the daily load
of its date followed by the merge into the fact (see :func:`apply_files`).  Progress is the stream's
checkpoint; the lake's ``applied_files`` log records every applied file, so a
batch replayed after a crash skips files it had already merged.  The fact
table itself is the state, so no watermark is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators import quality, star
from ordermill.operators.star import dim_customer, dim_product
from ordermill.operators.upsert import latest_per_key
from ordermill.plans.common import at_once, load_time
from ordermill.plans.history import first_loadable_day
from ordermill.plans.jobs import merge_into_fact
from ordermill.schemas import FACT_COLUMNS, FACT_KEYS, ORDER_FEED_COLUMNS
from ordermill.sinks.tables import QUARANTINE_OPTIONS, by_day, path_exists, publish
from ordermill.sources.csv_feeds import stream_order_files
from ordermill.sources.feeds import ShopTables
from ordermill.sources.order_files import is_readable, typed_orders
from ordermill.sources.snapshots import snapshot_as_of
from ordermill.streaming.deliveries import each_delivery, start


APPLIED_SCHEMA = "source_file string, arrived_at timestamp, batch_id bigint, outcome string"


def _applied(spark: SparkSession, lake: str) -> set[str]:
    path = f"{lake.rstrip('/')}/applied_files"
    if not path_exists(spark, path):
        return set()
    # One short row per delivered file.
    return {r["source_file"] for r in spark.read.schema(APPLIED_SCHEMA).parquet(path).select("source_file").collect()}


def _log_applied(spark: SparkSession, lake: str, rows: list[tuple]):
    """Append (source_file, arrived_at, batch_id, outcome) rows in one write."""
    df = spark.createDataFrame(rows, APPLIED_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(f"{lake.rstrip('/')}/applied_files")


def apply_order_batch(batch: DataFrame, batch_id: int, base: ShopTables, lake: str) -> list[tuple[str, str]]:
    """Apply the files of one micro-batch in arrival order; returns (file, outcome) pairs.

    Files are validated together, each file being its own day (dedup and
    counts are scoped by file).  Because merging S1 then S2 equals merging
    S1 and S2 collapsed to the later row per key, the batch's files are
    merged into the fact with one rewrite, in arrival order.
    """
    spark = batch.sparkSession
    rows = batch.filter(is_readable())
    # A snapshot may have come since the last batch.
    done, found, first = at_once(
        spark,
        lambda: _applied(spark, lake),
        lambda: rows.select("source_file", "file_date", "arrived_at").distinct().collect(),
        lambda: first_loadable_day(ShopTables(spark, base.folder, base.overrides)))
    files = sorted((row for row in found if row["source_file"] not in done),
                   key=lambda r: (r["arrived_at"], r["file_date"], r["source_file"]))
    if not files:
        return []
    new = rows.filter(F.col("source_file").isin(sorted({f["source_file"] for f in files})))
    outcomes = apply_files(spark, new, files, base, lake, first)
    _log_applied(spark, lake, [(f["source_file"], f["arrived_at"], batch_id, outcomes[f["source_file"]])
                               for f in files])
    return [(f["source_file"], outcomes[f["source_file"]]) for f in files]


def apply_files(spark: SparkSession, rows: DataFrame, files: list, base: ShopTables, lake: str,
                first: dt.date | None) -> dict[str, str]:
    """Load and merge the given files (already in application order); those before the day ``first`` can't load."""
    stamp, root = load_time(), lake.rstrip("/")
    rank = F.create_map(*[x for i, f in enumerate(files) for x in (F.lit(f["source_file"]), F.lit(i))])
    typed = typed_orders(rows.select(*ORDER_FEED_COLUMNS, "source_file", "file_date"))
    clean = star.clean_orders(typed, by=["source_file"])
    tagged = quality.tag_violations(star.order_fact_rows(clean, stamp)).withColumns({
        "process_date": F.col("file_date"),
        "__rank": rank[F.col("source_file")],
    })
    loadable = F.lit(first is not None) & (F.col("file_date") >= F.lit(first))
    tagged = tagged.filter(loadable).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r["source_file"]: r["valid_count"] for r in
                  quality.quality_counts(tagged, by=["source_file"]).collect()}
        outcomes = {}
        for f in files:
            name = f["source_file"]
            if first is None or f["file_date"] < first:
                outcomes[name] = "NO_SNAPSHOT"
            elif counts.get(name, 0) == 0:
                outcomes[name] = "NO_VALID_ORDERS"
            else:
                outcomes[name] = "OK"
        valid = quality.valid_rows(tagged)
        steps = [
            lambda: by_day(quality.rejected_rows(tagged).select(*quality.FACT_WITH_REASON, "process_date")).options(
                **QUARANTINE_OPTIONS).csv(f"{root}/quarantine"),
            lambda: by_day(valid.select(*FACT_COLUMNS, "process_date")).parquet(f"{root}/staging"),
        ]
        loaded = [f for f in files if outcomes[f["source_file"]] == "OK"]
        if loaded:
            last_day = loaded[-1]["file_date"]
            source = latest_per_key(valid, FACT_KEYS, [F.col("__rank").desc()]).select(*FACT_COLUMNS)
            steps += [
                lambda: publish(dim_customer(snapshot_as_of(base.customer_snapshots, last_day)), f"{root}/dim_customer"),
                lambda: publish(dim_product(snapshot_as_of(base.product_snapshots, last_day)), f"{root}/dim_product"),
                lambda: merge_into_fact(spark, lake, source, last_day, sum(counts.values())),
            ]
        # A batch that stops on the way is not logged as applied, and so is applied again.
        at_once(spark, *steps)
        return outcomes
    finally:
        tagged.unpersist()


def order_batches(base: ShopTables, lake: str, after_batch: Callable[[], None] | None
                  ) -> Callable[[DataFrame, int], None]:
    """Apply a batch, then call ``after_batch``: also when a replayed batch had been applied before."""
    def apply(rows: DataFrame, batch_id: int) -> None:
        apply_order_batch(rows, batch_id, base, lake)
        if after_batch is not None:
            after_batch()

    return apply


def ingest_orders(spark: SparkSession, landing: str, base: ShopTables, lake: str, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None,
                  after_batch: Callable[[], None] | None = None, processing_time: str = "1 minute") -> StreamingQuery:
    """Start the ingest stream; ``base`` provides the customer and product snapshots.

    With ``available_now`` the stream applies the files present and stops;
    otherwise it keeps polling the landing folder every ``processing_time``.
    """
    return start(stream_order_files(spark, landing, max_files_per_trigger), order_batches(base, lake, after_batch),
                 checkpoint, available_now, processing_time)


def ingest_delivered_orders(deliveries: DataFrame, base: ShopTables, lake: str, checkpoint: str,
                            available_now: bool = True, after_batch: Callable[[], None] | None = None
                            ) -> StreamingQuery:
    """The same for files that a stream of ``deliveries`` names and whose rows are in ``base.order_files``."""
    return start(deliveries, each_delivery(base.order_files, order_batches(base, lake, after_batch)), checkpoint,
                 available_now)
