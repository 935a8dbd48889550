"""One day's load, query by query: snapshots, dimensions, cleaning, validation.

These are the building blocks of :func:`ordermill.plans.jobs.run_daily_load`,
exposed one by one so each intermediate can be inspected.  Everything for a
day is filtered by literal dates, so the predicates reach the parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import quality, star
from ordermill.plans.common import FEED_CTES_SQL, load_time, run_date, tables_of
from ordermill.schemas import CUSTOMER_COLUMNS, FACT_COLUMNS, PRODUCT_COLUMNS
from ordermill.sources.feeds import ShopTables
from ordermill.sources.order_files import order_file_listing as _listing
from ordermill.sources.order_files import order_file_of_day as _file_of_day
from ordermill.sources.order_files import typed_order_files, typed_orders
from ordermill.sources.snapshots import latest_snapshot_date, snapshot_as_of

Tables = str | ShopTables


def order_file_listing(spark: SparkSession, tables: Tables) -> DataFrame:
    """Delivered orders files with dates, arrival, row count and readability."""
    return _listing(tables_of(spark, tables).order_files)


def customer_snapshot_as_of(spark: SparkSession, tables: Tables, d=None) -> DataFrame:
    """All rows of the newest customer snapshot dated on or before ``d``."""
    t = tables_of(spark, tables)
    return snapshot_as_of(t.customer_snapshots, run_date(t, d), CUSTOMER_COLUMNS)


def product_snapshot_as_of(spark: SparkSession, tables: Tables, d=None) -> DataFrame:
    """All rows of the newest product snapshot dated on or before ``d``."""
    t = tables_of(spark, tables)
    return snapshot_as_of(t.product_snapshots, run_date(t, d), PRODUCT_COLUMNS)


def order_file_of_day(spark: SparkSession, tables: Tables, d=None) -> DataFrame:
    """Exactly the rows of ``orders_<d>.csv`` as delivered."""
    t = tables_of(spark, tables)
    return _file_of_day(t.order_files, run_date(t, d))


def order_files_typed(spark: SparkSession, tables: Tables) -> DataFrame:
    """Typed view of every readable orders file."""
    return typed_order_files(tables_of(spark, tables).order_files)


def dim_customer(spark: SparkSession, tables: Tables, d=None) -> DataFrame:
    """Customer dimension for ``d``: as-of snapshot, NULL ids dropped, one row per id."""
    return star.dim_customer(customer_snapshot_as_of(spark, tables, d))


def dim_product(spark: SparkSession, tables: Tables, d=None) -> DataFrame:
    """Product dimension for ``d``: as-of snapshot, NULL ids dropped, one row per id."""
    return star.dim_product(product_snapshot_as_of(spark, tables, d))


def typed_day(t: ShopTables, day: dt.date) -> DataFrame:
    return typed_orders(_file_of_day(t.order_files, day))


def clean_orders(spark: SparkSession, tables: Tables, d=None) -> DataFrame:
    """One day's typed orders with NULL order ids dropped and one row per order_id."""
    t = tables_of(spark, tables)
    return star.clean_orders(typed_day(t, run_date(t, d)))


def duplicate_rank(spark: SparkSession, tables: Tables, d=None) -> DataFrame:
    """Rank of each delivery of an order_id within the day's file (1 = survivor)."""
    t = tables_of(spark, tables)
    typed = typed_day(t, run_date(t, d)).filter(F.col("order_id").isNotNull())
    return star.duplicate_rank(typed)


def order_fact_of_day(spark: SparkSession, tables: Tables, d=None, loaded_at=None) -> DataFrame:
    """Cleaned orders with gross and net amounts and one load stamp, in fact order."""
    t = tables_of(spark, tables)
    return star.order_fact_rows(clean_orders(spark, t, d), loaded_at or load_time())


def order_violations(spark: SparkSession, tables: Tables, d=None, loaded_at=None) -> DataFrame:
    """The day's fact rows, each tagged with every rule it breaks."""
    return quality.tag_violations(order_fact_of_day(spark, tables, d, loaded_at))


def rejected_orders(spark: SparkSession, tables: Tables, d=None, loaded_at=None) -> DataFrame:
    """The day's quarantine: fact rows breaking at least one rule, with reasons."""
    return quality.rejected_rows(order_violations(spark, tables, d, loaded_at))


def quality_counts(spark: SparkSession, tables: Tables, d=None) -> DataFrame:
    """Orders considered after dedup, valid and rejected, for one day (0s without a file)."""
    t = tables_of(spark, tables)
    day = run_date(t, d)
    counts = quality.quality_counts(order_violations(spark, t, day, load_time()))
    return counts.select(F.lit(day).alias("process_date"), "*")


def reject_sample(spark: SparkSession, tables: Tables, d=None, n: int = 20) -> DataFrame:
    """The first ``n`` rejects of the day by order_id, as printed in the run log."""
    return quality.reject_sample(rejected_orders(spark, tables, d), n)


def gate_outcome(t: ShopTables, day: dt.date) -> str | None:
    """Why a load for ``day`` cannot start (snapshot or file missing), else None."""
    if latest_snapshot_date(t.customer_snapshots, day) is None or \
            latest_snapshot_date(t.product_snapshots, day) is None:
        return "NO_SNAPSHOT"
    if _file_of_day(t.order_files, day).isEmpty():
        return "NO_ORDERS_FILE"
    return None


def staging_rows(spark: SparkSession, tables: Tables, d=None, loaded_at=None) -> DataFrame:
    """The day's valid orders in fact layout: what the daily load stages.

    Empty when the load cannot run for ``d`` (no snapshot on or before it or
    no file), so a merge of these rows is then a no-op.
    """
    t = tables_of(spark, tables)
    day = run_date(t, d)
    rows = quality.valid_rows(order_violations(spark, t, day, loaded_at))
    if gate_outcome(t, day) is not None:
        return rows.filter(F.lit(False))
    return rows.select(*FACT_COLUMNS)


def unknown_ids(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Ids in ``rows`` that the dimension lacks, each once.

    Rows meet this short list instead of the dimension, which only sees distinct ids.
    """
    return rows.select(key).filter(F.col(key).isNotNull()).distinct().join(dimension.select(key), key, "left_anti")


def strict_order_validation(spark: SparkSession, tables: Tables, d=None) -> DataFrame:
    """Stricter checks of the day's file: nothing dropped first, all rules can fire.

    Every delivered row is kept (repeats included) with its duplicate rank;
    NULL measures fail, and ids unknown to the day's dimensions fail too.
    Rows are joined to the ids that the dimensions lack, a list that AQE
    broadcasts when it is small, whatever the size of the dimensions.
    """
    t = tables_of(spark, tables)
    day = run_date(t, d)
    if latest_snapshot_date(t.customer_snapshots, day) is None or \
            latest_snapshot_date(t.product_snapshots, day) is None:
        raise RuntimeError(f"no customer or product snapshot on or before {day}")
    typed = typed_day(t, day)
    ranked = star.with_amounts(star.duplicate_rank(typed))
    no_customer = unknown_ids(typed, dim_customer(spark, t, day), "customer_id").withColumn("known_customer", F.lit(False))
    no_product = unknown_ids(typed, dim_product(spark, t, day), "product_id").withColumn("known_product", F.lit(False))
    joined = ranked.join(no_customer, "customer_id", "left").join(no_product, "product_id", "left").withColumns({
        "known_customer": F.coalesce("known_customer", F.lit(True)),
        "known_product": F.coalesce("known_product", F.lit(True)),
    })
    tagged = quality.tag_violations(joined, quality.strict_rules())
    return tagged.select(
        "order_id", "customer_id", "product_id", "order_date", "quantity", "price", "discount",
        "gross_amount", "net_amount", "payment_method", "duplicate_rank", "rejection_reason",
    )


def orphan_orders(spark: SparkSession, tables: Tables, d=None) -> DataFrame:
    """Staged orders of the day whose customer or product is not in the day's dimensions."""
    t = tables_of(spark, tables)
    day = run_date(t, d)
    staged = staging_rows(spark, t, day).select("order_id", "customer_id", "product_id", "order_date")
    typed = typed_day(t, day)
    no_customer = unknown_ids(typed, dim_customer(spark, t, day), "customer_id").withColumn("__uc", F.lit(True))
    no_product = unknown_ids(typed, dim_product(spark, t, day), "product_id").withColumn("__up", F.lit(True))
    joined = staged.join(no_customer, "customer_id", "left").join(no_product, "product_id", "left")
    return joined.select(
        "order_id", "customer_id", "product_id", "order_date",
        F.col("__uc").isNotNull().alias("unknown_customer"),
        F.col("__up").isNotNull().alias("unknown_product"),
    ).filter(F.col("unknown_customer") | F.col("unknown_product"))


# Reference SQL (DuckDB) for the queries above, at the default run date.
ORDER_FILE_LISTING_SQL = r"""
SELECT source_file, min(file_date) AS file_date, min(arrived_at) AS arrived_at,
       count(*) AS row_count,
       coalesce(source_file = 'orders_' || strftime(min(file_date), '%Y-%m-%d') || '.csv', false) AS readable
FROM order_files GROUP BY source_file
"""
CUSTOMER_SNAPSHOT_AS_OF_SQL = FEED_CTES_SQL + "SELECT * FROM cust_snap"
PRODUCT_SNAPSHOT_AS_OF_SQL = FEED_CTES_SQL + "SELECT * FROM prod_snap"
ORDER_FILE_OF_DAY_SQL = FEED_CTES_SQL + r"""
SELECT order_id, customer_id, product_id, order_date, quantity, price, discount, payment_method
FROM order_files
WHERE source_file = 'orders_' || strftime((SELECT d FROM run), '%Y-%m-%d') || '.csv'
"""
ORDER_FILES_TYPED_SQL = FEED_CTES_SQL + "SELECT * FROM typed"
DIM_CUSTOMER_SQL = FEED_CTES_SQL + "SELECT * FROM dim_c"
DIM_PRODUCT_SQL = FEED_CTES_SQL + "SELECT * FROM dim_p"
CLEAN_ORDERS_SQL = FEED_CTES_SQL + "SELECT * EXCLUDE (file_date) FROM clean WHERE file_date = (SELECT d FROM run)"
ORDER_FACT_OF_DAY_SQL = FEED_CTES_SQL + (
    "SELECT * EXCLUDE (file_date) FROM fact_rows WHERE file_date = (SELECT d FROM run)")
DUPLICATE_RANK_SQL = FEED_CTES_SQL + (
    "SELECT * EXCLUDE (file_date) FROM ranked WHERE file_date = (SELECT d FROM run)")
ORDER_VIOLATIONS_SQL = FEED_CTES_SQL + "SELECT * EXCLUDE (file_date) FROM day_tagged"
REJECTED_ORDERS_SQL = FEED_CTES_SQL + (
    "SELECT * EXCLUDE (file_date) FROM day_tagged WHERE rejection_reason <> ''")
QUALITY_COUNTS_SQL = FEED_CTES_SQL + r"""
SELECT (SELECT d FROM run) AS process_date, count(*) AS total_count,
       count(*) FILTER (WHERE rejection_reason = '') AS valid_count,
       count(*) FILTER (WHERE rejection_reason <> '') AS rejected_count
FROM day_tagged
"""
DAILY_LOAD_SQL = FEED_CTES_SQL + r"""
SELECT * EXCLUDE (file_date, rejection_reason) FROM day_tagged
WHERE rejection_reason = '' AND (SELECT d FROM run) >= (SELECT d FROM first_day)
"""
STRICT_ORDER_VALIDATION_SQL = FEED_CTES_SQL + r"""
, strict_rows AS (
    SELECT * FROM ranked WHERE file_date = (SELECT d FROM run)
    UNION ALL
    SELECT *, CAST(NULL AS INTEGER) AS duplicate_rank FROM typed
    WHERE file_date = (SELECT d FROM run) AND order_id IS NULL
)
SELECT order_id, customer_id, product_id, order_date, quantity, price, discount,
       quantity * price AS gross_amount, quantity * price - discount AS net_amount,
       payment_method, duplicate_rank,
       concat_ws(', ',
           CASE WHEN order_id IS NULL THEN 'NULL_ORDER_ID' END,
           CASE WHEN customer_id IS NULL THEN 'NULL_CUSTOMER_ID' END,
           CASE WHEN product_id IS NULL THEN 'NULL_PRODUCT_ID' END,
           CASE WHEN order_date IS NULL THEN 'NULL_ORDER_DATE' END,
           CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'INVALID_QUANTITY' END,
           CASE WHEN price IS NULL OR price <= 0 THEN 'INVALID_PRICE' END,
           CASE WHEN duplicate_rank > 1 THEN 'DUPLICATE_ORDER_ID' END,
           CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_c)
                THEN 'UNKNOWN_CUSTOMER_ID' END,
           CASE WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_p)
                THEN 'UNKNOWN_PRODUCT_ID' END) AS rejection_reason
FROM strict_rows
"""
ORPHAN_ORDERS_SQL = FEED_CTES_SQL + r"""
, staging AS (
    SELECT * FROM day_tagged
    WHERE rejection_reason = '' AND (SELECT d FROM run) >= (SELECT d FROM first_day)
)
SELECT order_id, customer_id, product_id, order_date,
       customer_id NOT IN (SELECT customer_id FROM dim_c) AS unknown_customer,
       product_id NOT IN (SELECT product_id FROM dim_p) AS unknown_product
FROM staging
WHERE customer_id NOT IN (SELECT customer_id FROM dim_c) OR product_id NOT IN (SELECT product_id FROM dim_p)
"""
