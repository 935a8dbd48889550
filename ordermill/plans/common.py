"""Parameter defaults shared by the jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from ordermill.sources.feeds import ShopTables, as_date
from ordermill.sources.order_files import latest_file_date


class LoadFailed(RuntimeError):
    """A daily load cannot run (missing snapshot or file) or found no valid order."""

    def __init__(self, process_date: dt.date, outcome: str):
        super().__init__(f"load for {process_date} failed: {outcome}")
        self.process_date = process_date
        self.outcome = outcome


def tables_of(spark: SparkSession, tables: str | ShopTables) -> ShopTables:
    return tables if isinstance(tables, ShopTables) else ShopTables(spark, tables)


def run_date(t: ShopTables, d: str | dt.date | None) -> dt.date:
    """``d`` as a date; by default the date of the latest delivered orders file."""
    if d is not None:
        return as_date(d)
    latest = t.scalar("latest_file_date", lambda: latest_file_date(t.order_files))
    if latest is None:
        raise LoadFailed(dt.date.min, "NO_ORDERS_FILE")
    return latest


def reuse(df):
    """Materialize ``df`` once when it feeds several passes.

    With a checkpoint folder set on the session (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``) the rows are checkpointed there: reliable
    storage that survives executor loss and cuts the lineage.  Without one the
    DataFrame is returned as is and each pass recomputes it.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() or df.sparkSession.conf.get("spark.checkpoint.dir", None):
        return df.checkpoint(eager=True)
    return df


def at_once(spark: SparkSession, *steps: Callable) -> list:
    """Run jobs that don't need each other side by side; returns their results, or fails when one of them failed."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [job.result() for job in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def load_time() -> dt.datetime:
    """One load stamp per run, fixed when the run starts."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


# Reference SQL (DuckDB dialect) for tests: common table expressions stating,
# independently of the DataFrame code, what the loads compute.  The run date
# is the latest readable file date; the load stamp is a fixed literal.
FEED_CTES_SQL = r"""
WITH readable AS (
    SELECT * FROM order_files
    WHERE source_file = 'orders_' || strftime(file_date, '%Y-%m-%d') || '.csv'
),
run AS (SELECT max(file_date) AS d FROM readable),
stripped AS (
    SELECT order_id, customer_id, product_id,
           regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS od,
           regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS q,
           regexp_replace(price, '^\s+|\s+$', '', 'g') AS p,
           regexp_replace(discount, '^\s+|\s+$', '', 'g') AS dc,
           payment_method, file_date
    FROM readable
),
typed AS (
    SELECT order_id, customer_id, product_id,
           CASE WHEN regexp_full_match(od, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(od AS DATE) END
               AS order_date,
           CASE WHEN regexp_full_match(q, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(regexp_extract(q, '^[+-]?[0-9]+') AS INTEGER) END AS quantity,
           CASE WHEN regexp_full_match(p, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p AS DOUBLE) END AS price,
           COALESCE(CASE WHEN regexp_full_match(dc, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(dc AS DOUBLE) END,
                    0.0) AS discount,
           payment_method, file_date
    FROM stripped
),
ranked AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY file_date, order_id
        ORDER BY customer_id NULLS LAST, product_id NULLS LAST, order_date NULLS LAST,
                 quantity NULLS LAST, price NULLS LAST, discount NULLS LAST, payment_method NULLS LAST
    ) AS INTEGER) AS duplicate_rank
    FROM typed WHERE order_id IS NOT NULL
),
clean AS (SELECT * EXCLUDE (duplicate_rank) FROM ranked WHERE duplicate_rank = 1),
fact_rows AS (
    SELECT order_id, customer_id, product_id, order_date, quantity, price, discount,
           quantity * price AS gross_amount, quantity * price - discount AS net_amount,
           payment_method, TIMESTAMP '2026-01-01 00:00:00' AS etl_loaded_at, file_date
    FROM clean
),
tagged AS (
    SELECT *, concat_ws(', ',
        CASE WHEN order_id IS NULL THEN 'NULL_ORDER_ID' END,
        CASE WHEN customer_id IS NULL THEN 'NULL_CUSTOMER_ID' END,
        CASE WHEN product_id IS NULL THEN 'NULL_PRODUCT_ID' END,
        CASE WHEN order_date IS NULL THEN 'NULL_ORDER_DATE' END,
        CASE WHEN quantity <= 0 THEN 'INVALID_QUANTITY' END,
        CASE WHEN price <= 0 THEN 'INVALID_PRICE' END) AS rejection_reason
    FROM fact_rows
),
first_day AS (
    SELECT greatest((SELECT min(snapshot_date) FROM customer_snapshots),
                    (SELECT min(snapshot_date) FROM product_snapshots)) AS d
),
staged AS (
    SELECT * FROM tagged
    WHERE rejection_reason = ''
      AND file_date >= (SELECT d FROM first_day) AND file_date <= (SELECT d FROM run)
),
history AS (
    SELECT * EXCLUDE (rn, file_date, rejection_reason) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, customer_id ORDER BY file_date DESC) AS rn
        FROM staged)
    WHERE rn = 1
),
cust_snap AS (
    SELECT customer_id, name, age, city, signup_date FROM customer_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM customer_snapshots
                           WHERE snapshot_date <= (SELECT d FROM run))
),
prod_snap AS (
    SELECT product_id, product_name, category, subcategory, price, cost FROM product_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_snapshots
                           WHERE snapshot_date <= (SELECT d FROM run))
),
dim_c AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY name NULLS LAST, age NULLS LAST,
                                     city NULLS LAST, signup_date NULLS LAST) AS rn
        FROM cust_snap WHERE customer_id IS NOT NULL)
    WHERE rn = 1
),
dim_p AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST,
                                     category NULLS LAST, subcategory NULLS LAST, price NULLS LAST,
                                     cost NULLS LAST) AS rn
        FROM prod_snap WHERE product_id IS NOT NULL)
    WHERE rn = 1
),
day_tagged AS (SELECT * FROM tagged WHERE file_date = (SELECT d FROM run))
"""
