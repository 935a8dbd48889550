"""The whole feed at once: per-day monitoring, load gates and the order history.

Running the daily load day after day and merging each day's staging rows is
equivalent to one declarative query: validate every day's file in one pass
(dedup scoped by ``file_date``), keep the valid rows of days whose load would
succeed, and keep for each (order_id, customer_id) the row of the latest
such day.  That is one shuffle on the key pair for any number of days,
instead of one rewrite of the fact per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.operators import quality, star
from ordermill.operators.upsert import latest_per_key, upsert, upsert_actions as _upsert_actions
from ordermill.plans.common import FEED_CTES_SQL, load_time, run_date, tables_of
from ordermill.plans.day import Tables, staging_rows
from ordermill.schemas import FACT_COLUMNS, FACT_KEYS, ORDER_FEED_COLUMNS, RULE_CODES
from ordermill.sources.feeds import ShopTables, as_date
from ordermill.sources.order_files import file_dates, readable_order_files, typed_orders


# A task's share of the orders, which it sorts and sums in memory.
ROWS_PER_TASK = 200_000


def by_order(t: ShopTables, rows: DataFrame) -> DataFrame:
    """The rows of the orders feed dealt to tasks by order_id: to more tasks, not to fuller ones, as the feed grows."""
    tasks = t.scalar("order_tasks", lambda: -(-t.order_files.count() // ROWS_PER_TASK))
    # Few rows are left to Spark, which gives each core a share.
    few = tasks <= t.spark.sparkContext.defaultParallelism
    return rows.repartition("order_id") if few else rows.repartition(tasks, "order_id")


def violations_by_day(t: ShopTables, loaded_at: dt.datetime) -> DataFrame:
    """order_violations of every readable file at once, with its ``file_date``.

    Raw rows are hash-partitioned once on order_id, before the text is
    parsed, so parsing runs at the shuffle's parallelism whatever the file
    layout.  That one shuffle serves the per-day dedup (keyed by file_date,
    order_id), the merge of all days (keyed by order_id, customer_id) and the
    first stage of distinct order counts, since each of those keys contains
    order_id.  NULL order ids are dropped before the shuffle, so they never
    pile up in one task.
    """
    raw = by_order(t, readable_order_files(t.order_files).select(*ORDER_FEED_COLUMNS, "file_date")
                   .filter(F.col("order_id").isNotNull()))
    clean = star.clean_orders(typed_orders(raw), by=["file_date"])
    return quality.tag_violations(star.order_fact_rows(clean, loaded_at))


def first_loadable_day(t: ShopTables) -> dt.date | None:
    """The first date with both a customer and a product snapshot on or before it."""
    def compute():
        firsts = (t.customer_snapshots.select(F.lit("c").alias("feed"), "snapshot_date")
                  .unionByName(t.product_snapshots.select(F.lit("p").alias("feed"), "snapshot_date"))
                  .groupBy("feed").agg(F.min("snapshot_date").alias("d")).collect())
        found = {r["feed"]: r["d"] for r in firsts}
        if found.get("c") is None or found.get("p") is None:
            return None
        return max(found["c"], found["p"])
    return t.scalar("first_loadable_day", compute)


def quality_counts_by_day(spark: SparkSession, tables: Tables) -> DataFrame:
    """quality_counts of every readable orders file, one row per file date."""
    t = tables_of(spark, tables)
    counts = quality.quality_counts(violations_by_day(t, load_time()), by=["file_date"])
    # A file whose order ids are all NULL has no order to count, but a row of zeros.
    days = readable_order_files(t.order_files).select("file_date").distinct()
    return days.join(counts, "file_date", "left").fillna(0).select(
        F.col("file_date").alias("process_date"), "total_count", "valid_count", "rejected_count")


def rule_counts_by_day(spark: SparkSession, tables: Tables) -> DataFrame:
    """How often each rule fired per day; rules that never fired that day have no row."""
    t = tables_of(spark, tables)
    counts = quality.rule_counts(violations_by_day(t, load_time()), RULE_CODES, by=["file_date"])
    return counts.select(F.col("file_date").alias("process_date"), "rule", "row_count")


def late_orders_by_day(spark: SparkSession, tables: Tables) -> DataFrame:
    """How late the valid orders of each file are: counts before, on and after the file's date.

    Late rows (ordered days before their file) and early ones (dated after it)
    are normal in the feed but shift daily sales after the fact; this
    tracks them per file date, from the same validated rows the loads use.
    """
    t = tables_of(spark, tables)
    first = first_loadable_day(t)  # files before it never load, and so shift nothing
    loaded = F.lit(False) if first is None else F.col("file_date") >= F.lit(first)
    valid = quality.valid_rows(violations_by_day(t, load_time()).filter(loaded))
    lag = F.datediff("file_date", "order_date")
    return valid.groupBy(F.col("file_date").alias("process_date")).agg(
        F.count(F.lit(1)).alias("valid_count"),
        F.count_if(lag > 0).alias("late_count"),
        F.count_if(lag == 0).alias("on_time_count"),
        F.count_if(lag < 0).alias("early_count"),
        F.max(lag).alias("max_days_late"),
    )


def as_of_dates(days: DataFrame, snapshots: DataFrame, name: str) -> DataFrame:
    """For each ``process_date``, the greatest snapshot date on or before it.

    Days and distinct snapshot dates are both bounded by the calendar, so a
    single ordered window over their union is an as-of join without any
    pairing of rows.
    """
    snaps = snapshots.select(F.col("snapshot_date").alias("process_date")).distinct().select(
        "process_date", F.col("process_date").alias("snap"), F.lit(0).alias("kind"))
    both = days.select("process_date", F.lit(None).cast("date").alias("snap"), F.lit(1).alias("kind")
                       ).unionByName(snaps)
    w = Window.orderBy("process_date", "kind").rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn(name, F.last("snap", ignorenulls=True).over(w)).filter(
        F.col("kind") == 1).select("process_date", name)


def load_gate_by_day(spark: SparkSession, tables: Tables, valid: DataFrame | None = None) -> DataFrame:
    """For every day of the feed period: chosen snapshots, file, valid count, outcome.

    ``valid`` may give the ``valid_count`` of each ``process_date``, where the files are validated already.
    """
    t = tables_of(spark, tables)
    dated = file_dates(t.order_files)
    bounds = dated.agg(F.min("file_date").alias("lo"), F.max("file_date").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame(
            [], "process_date date, customer_snapshot_date date, product_snapshot_date date, "
                "has_file boolean, valid_count bigint, outcome string")
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))).alias("process_date"))
    cust = as_of_dates(days, t.customer_snapshots, "customer_snapshot_date")
    prod = as_of_dates(days, t.product_snapshots, "product_snapshot_date")
    files = dated.select(F.col("file_date").alias("process_date"), F.lit(True).alias("has_file"))
    if valid is None:
        valid = quality_counts_by_day(spark, t).select("process_date", "valid_count")
    out = (days.join(cust, "process_date", "left").join(prod, "process_date", "left")
           .join(files, "process_date", "left").join(valid, "process_date", "left")
           .withColumns({
               "has_file": F.coalesce("has_file", F.lit(False)),
               "valid_count": F.coalesce("valid_count", F.lit(0).cast("bigint")),
           }))
    outcome = (F.when(F.col("customer_snapshot_date").isNull() | F.col("product_snapshot_date").isNull(),
                      F.lit("NO_SNAPSHOT"))
               .when(~F.col("has_file"), F.lit("NO_ORDERS_FILE"))
               .when(F.col("valid_count") == 0, F.lit("NO_VALID_ORDERS"))
               .otherwise(F.lit("OK")))
    return out.select("process_date", "customer_snapshot_date", "product_snapshot_date", "has_file",
                      "valid_count", outcome.alias("outcome")).orderBy("process_date")


def history_staging(t: ShopTables, through: dt.date, loaded_at: dt.datetime,
                    since: dt.date | None = None) -> DataFrame:
    """Valid rows of every day that loads, from the first loadable day through ``through``.

    A day loads when both snapshots exist and its file has a valid order;
    having a valid row already implies the latter.
    """
    first = first_loadable_day(t)
    tagged = violations_by_day(t, loaded_at)
    if first is None:
        return quality.valid_rows(tagged).filter(F.lit(False))
    lo = max(first, since) if since else first
    days = (F.col("file_date") >= F.lit(lo)) & (F.col("file_date") <= F.lit(through))
    return quality.valid_rows(tagged.filter(days))


def order_history(t: ShopTables, through: dt.date, loaded_at: dt.datetime) -> DataFrame:
    """The order fact after loading and merging every day through ``through``."""
    staged = history_staging(t, through, loaded_at)
    latest = latest_per_key(staged, FACT_KEYS, [F.col("file_date").desc()])
    return latest.select(*FACT_COLUMNS)


def order_history_backfill(spark: SparkSession, tables: Tables, e=None, loaded_at=None) -> DataFrame:
    """Catch-up load of every daily file through ``e`` into an initially empty fact."""
    t = tables_of(spark, tables)
    return order_history(t, run_date(t, e), loaded_at or load_time())


def quarantine_history(spark: SparkSession, tables: Tables, e=None, loaded_at=None) -> DataFrame:
    """Every reject of every day a load ran for (snapshots and file present), through ``e``."""
    t = tables_of(spark, tables)
    through = run_date(t, e)
    first = first_loadable_day(t)
    tagged = violations_by_day(t, loaded_at or load_time())
    if first is None:
        tagged = tagged.filter(F.lit(False))
    else:
        tagged = tagged.filter((F.col("file_date") >= F.lit(first)) & (F.col("file_date") <= F.lit(through)))
    return quality.rejected_rows(tagged).select(
        F.col("file_date").alias("process_date"), *quality.FACT_WITH_REASON)


def cross_customer_order_ids(spark: SparkSession, tables: Tables, e=None) -> DataFrame:
    """Order ids the fact holds under two or more customers, with those customers.

    The history is already hash-partitioned on order_id, so counting rows
    per order with a window and grouping the repeated ones adds no shuffle
    and reads the history once; only repeated ids collect their customers.
    """
    fact = order_history_backfill(spark, tables, e).select("order_id", "customer_id")
    counted = fact.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy("order_id")))
    return counted.filter(F.col("__n") > 1).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
    )


def _merge_days(t: ShopTables, a, b) -> tuple[dt.date, dt.date]:
    day_b = run_date(t, b)
    day_a = as_date(a) if a is not None else day_b - dt.timedelta(days=1)
    if not day_a < day_b:
        raise ValueError(f"merge needs a < b, got {day_a} and {day_b}")
    return day_a, day_b


def upsert_fact_orders(spark: SparkSession, tables: Tables, a=None, b=None, loaded_at=None) -> DataFrame:
    """The fact through ``a`` merged with the staging rows of day ``b``."""
    t = tables_of(spark, tables)
    day_a, day_b = _merge_days(t, a, b)
    stamp = loaded_at or load_time()
    target = order_history(t, day_a, stamp)
    source = staging_rows(spark, t, day_b, stamp)
    return upsert(target, source, FACT_KEYS)


def upsert_actions(spark: SparkSession, tables: Tables, a=None, b=None) -> DataFrame:
    """For each staging row of ``b``: update or insert into the fact through ``a``, and changed?"""
    t = tables_of(spark, tables)
    day_a, day_b = _merge_days(t, a, b)
    stamp = load_time()
    return _upsert_actions(order_history(t, day_a, stamp), staging_rows(spark, t, day_b, stamp))


# Reference SQL (DuckDB) for the queries above, through the default run date.
QUALITY_COUNTS_BY_DAY_SQL = FEED_CTES_SQL + r"""
SELECT file_date AS process_date, count(rejection_reason) AS total_count,
       count(*) FILTER (WHERE rejection_reason = '') AS valid_count,
       count(*) FILTER (WHERE rejection_reason <> '') AS rejected_count
FROM (SELECT DISTINCT file_date FROM readable) LEFT JOIN tagged USING (file_date) GROUP BY file_date
"""
RULE_COUNTS_BY_DAY_SQL = FEED_CTES_SQL + r"""
SELECT process_date, rule, count(*) AS row_count FROM (
    SELECT file_date AS process_date, unnest(string_split(rejection_reason, ', ')) AS rule
    FROM tagged WHERE rejection_reason <> '')
GROUP BY process_date, rule
"""
LOAD_GATE_BY_DAY_SQL = FEED_CTES_SQL + r"""
, days AS (
    SELECT CAST(g AS DATE) AS process_date
    FROM generate_series((SELECT CAST(min(file_date) AS TIMESTAMP) FROM readable),
                         (SELECT CAST(max(file_date) AS TIMESTAMP) FROM readable), INTERVAL 1 DAY) t(g)
),
day_counts AS (
    SELECT file_date, count(*) FILTER (WHERE rejection_reason = '') AS valid_count
    FROM tagged GROUP BY file_date
),
gate AS (
    SELECT process_date,
           (SELECT max(snapshot_date) FROM customer_snapshots WHERE snapshot_date <= process_date)
               AS customer_snapshot_date,
           (SELECT max(snapshot_date) FROM product_snapshots WHERE snapshot_date <= process_date)
               AS product_snapshot_date,
           process_date IN (SELECT file_date FROM readable) AS has_file,
           coalesce((SELECT valid_count FROM day_counts WHERE file_date = process_date), 0) AS valid_count
    FROM days
)
SELECT *, CASE WHEN customer_snapshot_date IS NULL OR product_snapshot_date IS NULL THEN 'NO_SNAPSHOT'
               WHEN NOT has_file THEN 'NO_ORDERS_FILE'
               WHEN valid_count = 0 THEN 'NO_VALID_ORDERS'
               ELSE 'OK' END AS outcome
FROM gate ORDER BY process_date
"""
ORDER_HISTORY_BACKFILL_SQL = FEED_CTES_SQL + "SELECT * FROM history"
QUARANTINE_HISTORY_SQL = FEED_CTES_SQL + r"""
SELECT file_date AS process_date, * EXCLUDE (file_date) FROM tagged
WHERE rejection_reason <> '' AND file_date >= (SELECT d FROM first_day) AND file_date <= (SELECT d FROM run)
"""
CROSS_CUSTOMER_ORDER_IDS_SQL = FEED_CTES_SQL + r"""
SELECT order_id, count(*) AS customer_count, list_sort(list(customer_id)) AS customer_ids
FROM history GROUP BY order_id HAVING count(*) > 1
"""
_MERGE_CTES_SQL = FEED_CTES_SQL + r"""
, target AS (
    SELECT * EXCLUDE (rn, file_date, rejection_reason) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, customer_id ORDER BY file_date DESC) AS rn
        FROM staged WHERE file_date <= (SELECT d FROM run) - 1)
    WHERE rn = 1
),
source AS (
    SELECT * EXCLUDE (file_date, rejection_reason) FROM day_tagged
    WHERE rejection_reason = '' AND (SELECT d FROM run) >= (SELECT d FROM first_day)
)
"""
UPSERT_FACT_ORDERS_SQL = _MERGE_CTES_SQL + r"""
SELECT * FROM target
WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.order_id = target.order_id
                                         AND s.customer_id = target.customer_id)
UNION ALL
SELECT * FROM source
"""
UPSERT_ACTIONS_SQL = _MERGE_CTES_SQL + r"""
SELECT s.order_id, s.customer_id,
       CASE WHEN t.order_id IS NULL THEN 'insert' ELSE 'update' END AS action,
       CASE WHEN t.order_id IS NULL THEN NULL
            ELSE (s.product_id IS DISTINCT FROM t.product_id OR s.order_date IS DISTINCT FROM t.order_date
                  OR s.quantity IS DISTINCT FROM t.quantity OR s.price IS DISTINCT FROM t.price
                  OR s.discount IS DISTINCT FROM t.discount
                  OR s.payment_method IS DISTINCT FROM t.payment_method) END AS changed
FROM source s LEFT JOIN target t ON s.order_id = t.order_id AND s.customer_id = t.customer_id
"""

# How late each file's valid orders are, per file date.
LATE_ORDERS_BY_DAY_SQL = FEED_CTES_SQL + r"""
SELECT file_date AS process_date, count(*) AS valid_count,
       count(*) FILTER (WHERE datediff('day', order_date, file_date) > 0) AS late_count,
       count(*) FILTER (WHERE datediff('day', order_date, file_date) = 0) AS on_time_count,
       count(*) FILTER (WHERE datediff('day', order_date, file_date) < 0) AS early_count,
       CAST(max(datediff('day', order_date, file_date)) AS INTEGER) AS max_days_late
FROM tagged WHERE rejection_reason = '' AND file_date >= (SELECT d FROM first_day) GROUP BY file_date
"""
