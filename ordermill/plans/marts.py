"""The marts over the order history through a date ``e``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.ordering import first_per_key
from ordermill.operators import marts
from ordermill.plans.common import FEED_CTES_SQL, load_time, reuse, run_date, tables_of
from ordermill.plans.day import Tables, dim_customer, dim_product
from ordermill.plans.history import as_of_dates, history_staging, order_history
from ordermill.schemas import PRODUCT_COLUMNS


def daily_sales(spark: SparkSession, tables: Tables, e=None) -> DataFrame:
    """Per order date: distinct orders, units, gross, discounts and net sales."""
    t = tables_of(spark, tables)
    return marts.daily_sales(order_history(t, run_date(t, e), load_time()))


def daily_sales_approx(spark: SparkSession, tables: Tables, e=None, rsd: float = 0.01) -> DataFrame:
    """daily_sales with an approximate distinct order count, for very large facts."""
    t = tables_of(spark, tables)
    return marts.daily_sales_approx(order_history(t, run_date(t, e), load_time()), rsd)


def product_performance(spark: SparkSession, tables: Tables, e=None) -> DataFrame:
    """Per catalogue product with sales: orders, units, money and profit at today's cost."""
    t = tables_of(spark, tables)
    day = run_date(t, e)
    return marts.product_performance(order_history(t, day, load_time()), dim_product(spark, t, day))


def customer_360(spark: SparkSession, tables: Tables, e=None) -> DataFrame:
    """Every customer of the dimension with order count, units, spend and order dates."""
    t = tables_of(spark, tables)
    day = run_date(t, e)
    # The history holds one row per order and customer.
    return marts.customer_360(dim_customer(spark, t, day), order_history(t, day, load_time()), unique_orders=True)


def mart_reconciliation(spark: SparkSession, tables: Tables, e=None) -> DataFrame:
    """Net totals of the fact and of each mart, and the fact rows each mart leaves out."""
    t = tables_of(spark, tables)
    day = run_date(t, e)
    fact = order_history(t, day, load_time())
    return marts.mart_reconciliation(fact, dim_customer(spark, t, day), dim_product(spark, t, day), day)


def customer_cohorts(spark: SparkSession, tables: Tables, e=None) -> DataFrame:
    """Customer retention and spend by month of first order."""
    t = tables_of(spark, tables)
    return marts.customer_cohorts(order_history(t, run_date(t, e), load_time()))


def product_profit_by_month(spark: SparkSession, tables: Tables, e=None) -> DataFrame:
    """Monthly profit per product at the cost valid when each order was placed.

    Orders dated after ``e`` take the costs that are valid on ``e``.
    """
    t = tables_of(spark, tables)
    day = run_date(t, e)
    # The history feeds the dates and the sums.
    fact = reuse(order_history(t, day, load_time()).select("product_id", "order_date", "quantity", "net_amount"))
    dates = fact.select("order_date").distinct()
    known = dates.select(F.least("order_date", F.lit(day)).alias("process_date")).distinct()
    as_of = as_of_dates(known, t.product_snapshots, "snapshot_date")
    snapshots = dates.withColumn("process_date", F.least("order_date", F.lit(day))).join(
        F.broadcast(as_of), "process_date").select("order_date", "snapshot_date")
    costs = first_per_key(t.product_snapshots.select(*PRODUCT_COLUMNS, "snapshot_date").filter("product_id IS NOT NULL"),
                          ["snapshot_date", "product_id"], PRODUCT_COLUMNS[1:])
    return marts.product_profit_by_month(fact, costs.select("product_id", "snapshot_date", "cost"), snapshots)


def also_bought(spark: SparkSession, tables: Tables, e=None) -> DataFrame:
    """Recommendations: the ten products whose buyers overlap most with each product's own."""
    t = tables_of(spark, tables)
    day = run_date(t, e)
    bought = order_history(t, day, load_time()).select("customer_id", "product_id").distinct()
    return marts.also_bought(reuse(bought), dim_product(spark, t, day))


def daily_sales_changes(spark: SparkSession, tables: Tables, e=None) -> DataFrame:
    """How much each day's merge through ``e`` restated the sales of every order date."""
    t = tables_of(spark, tables)
    staged = history_staging(t, run_date(t, e), load_time())
    return marts.sales_changes(staged.withColumnRenamed("file_date", "process_date"))


# Reference SQL (DuckDB) for the marts through the default run date.  Money is
# summed as DECIMAL and rounded half away from zero; the mean is rounded with
# integer arithmetic on units of 1/10000.
MART_CTES_SQL = FEED_CTES_SQL + r"""
, sales AS (
    SELECT order_date, count(DISTINCT order_id) AS total_orders,
           CAST(sum(quantity) AS BIGINT) AS total_units,
           CAST(round(sum(CAST(gross_amount AS DECIMAL(22,4))), 2) AS DOUBLE) AS gross_sales,
           CAST(round(sum(CAST(discount AS DECIMAL(22,4))), 2) AS DOUBLE) AS total_discount,
           CAST(round(sum(CAST(net_amount AS DECIMAL(22,4))), 2) AS DOUBLE) AS net_sales
    FROM history GROUP BY order_date
),
perf AS (
    SELECT p.product_id, p.product_name, p.category, p.subcategory,
           count(DISTINCT h.order_id) AS total_orders,
           CAST(sum(h.quantity) AS BIGINT) AS units_sold,
           CAST(round(sum(CAST(h.gross_amount AS DECIMAL(22,4))), 2) AS DOUBLE) AS gross_sales,
           CAST(round(sum(CAST(h.discount AS DECIMAL(22,4))), 2) AS DOUBLE) AS discounts,
           CAST(round(sum(CAST(h.net_amount AS DECIMAL(22,4))), 2) AS DOUBLE) AS net_sales,
           CAST(round(sum(CAST(h.net_amount AS DECIMAL(22,4))
                          - h.quantity * CAST(p.cost AS DECIMAL(22,4))), 2) AS DOUBLE) AS profit
    FROM history h JOIN dim_p p ON h.product_id = p.product_id
    GROUP BY p.product_id, p.product_name, p.category, p.subcategory
),
per_customer AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders,
           CAST(sum(quantity) AS BIGINT) AS total_units,
           CAST(round(sum(CAST(net_amount AS DECIMAL(22,4))), 2) AS DOUBLE) AS total_spend,
           CAST(sum(CAST(net_amount AS DECIMAL(22,4))) * 10000 AS HUGEINT) AS spend_units,
           count(net_amount) AS spend_rows,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM history GROUP BY customer_id
),
c360 AS (
    SELECT c.customer_id, c.name, c.age, c.city, c.signup_date,
           coalesce(o.total_orders, 0) AS total_orders,
           coalesce(o.total_units, 0) AS total_units,
           coalesce(o.total_spend, 0.0) AS total_spend,
           coalesce(CASE WHEN o.spend_rows > 0 THEN
               CAST(sign(o.spend_units) * ((2 * abs(o.spend_units) + 100 * o.spend_rows)
                                           // (200 * o.spend_rows)) AS DOUBLE) / 100.0 END, 0.0)
               AS average_order_value,
           o.first_order_date, o.last_order_date
    FROM dim_c c LEFT JOIN per_customer o ON c.customer_id = o.customer_id
)
"""
DAILY_SALES_SQL = MART_CTES_SQL + "SELECT * FROM sales ORDER BY order_date"
PRODUCT_PERFORMANCE_SQL = MART_CTES_SQL + "SELECT * FROM perf"
CUSTOMER_360_SQL = MART_CTES_SQL + "SELECT * FROM c360"
MART_RECONCILIATION_SQL = MART_CTES_SQL + r"""
SELECT (SELECT d FROM run) AS process_date,
       (SELECT CAST(round(sum(CAST(net_amount AS DECIMAL(22,4))), 2) AS DOUBLE) FROM history) AS fact_net,
       (SELECT CAST(sum(CAST(net_sales AS DECIMAL(22,2))) AS DOUBLE) FROM sales) AS daily_net,
       (SELECT CAST(sum(CAST(net_sales AS DECIMAL(22,2))) AS DOUBLE) FROM perf) AS product_net,
       (SELECT CAST(sum(CAST(total_spend AS DECIMAL(22,2))) AS DOUBLE) FROM c360) AS customer_net,
       (SELECT count(*) FROM history WHERE product_id NOT IN (SELECT product_id FROM dim_p))
           AS rows_without_product,
       (SELECT count(*) FROM history WHERE customer_id NOT IN (SELECT customer_id FROM dim_c))
           AS rows_without_customer
"""

# Retention by month of first order.
CUSTOMER_COHORTS_SQL = FEED_CTES_SQL + r"""
, cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
    FROM history GROUP BY customer_id
),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, order_date) AS INTEGER) AS month_number,
       any_value(cohort_customers) AS cohort_customers, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT order_id) AS total_orders,
       CAST(round(sum(CAST(net_amount AS DECIMAL(22,4))), 2) AS DOUBLE) AS net_sales
FROM history JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""

# Each order's cost comes from the catalogue of its date, or of the run date for later ones.
PRODUCT_PROFIT_BY_MONTH_SQL = FEED_CTES_SQL + r"""
, costs AS (
    SELECT * FROM (
        SELECT snapshot_date, product_id, cost, row_number() OVER (
            PARTITION BY snapshot_date, product_id ORDER BY product_name NULLS LAST, category NULLS LAST,
            subcategory NULLS LAST, price NULLS LAST, cost NULLS LAST) AS rn
        FROM product_snapshots WHERE product_id IS NOT NULL)
    WHERE rn = 1
),
costed AS (
    SELECT h.*, c.cost FROM history h LEFT JOIN costs c ON c.product_id = h.product_id AND c.snapshot_date = (
        SELECT max(snapshot_date) FROM product_snapshots
        WHERE snapshot_date <= least(h.order_date, (SELECT d FROM run)))
)
SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(round(sum(CAST(net_amount AS DECIMAL(22,4))), 2) AS DOUBLE) AS net_sales,
       CAST(round(sum(CAST(net_amount AS DECIMAL(22,4)) - quantity * CAST(cost AS DECIMAL(22,4))), 2) AS DOUBLE) AS profit,
       count(*) - count(cost) AS uncosted_rows
FROM costed GROUP BY 1, 2
"""
ALSO_BOUGHT_SQL = FEED_CTES_SQL + r"""
, bought AS (SELECT DISTINCT customer_id, product_id FROM history WHERE product_id IN (SELECT product_id FROM dim_p)),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS related_product_id, count(*) AS shared_customers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY 1, 2
),
rated AS (
    SELECT p.*, shared_customers / CAST(x.n + y.n - shared_customers AS DOUBLE) AS similarity
    FROM pairs p JOIN buyers x USING (product_id) JOIN buyers y ON y.product_id = related_product_id
)
SELECT product_id, CAST(position AS INTEGER) AS position, related_product_id, shared_customers, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, related_product_id) AS position
    FROM rated)
WHERE position <= 10
"""
