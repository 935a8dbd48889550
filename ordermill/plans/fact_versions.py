"""Keeping the stored order fact up to date, auditing its versions, and withdrawing a bad file from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.money import round_money, sum_huge, sum_money
from ordermill.plans.common import load_time, reuse, run_date, tables_of
from ordermill.plans.history import history_staging
from ordermill.plans.jobs import FACT_SCHEMA, order_fact, publish_marts
from ordermill.schemas import FACT_COLUMNS, FACT_KEYS
from ordermill.sinks.order_fact import OrderFact
from ordermill.sinks.tables import overwrite_partition
from ordermill.sources.feeds import ShopTables, as_date

CHANGED_COLUMNS = ["product_id", "order_date", "quantity", "price", "discount", "net_amount", "payment_method"]


def staged_days(t: ShopTables, through: dt.date, since: dt.date | None = None) -> DataFrame:
    """The valid orders of every day that loads, with their ``process_date``."""
    staged = history_staging(t, through, load_time(), since)
    return staged.select(*FACT_COLUMNS, F.col("file_date").alias("process_date"))


def catch_up(spark: SparkSession, tables, fact: OrderFact, e=None) -> OrderFact:
    """Merge every loadable day after the fact's current version through ``e``, in one rewrite of the touched months."""
    t = tables_of(spark, tables)
    current = fact.current()
    since = current.process_date + dt.timedelta(days=1) if current else None
    fact.merge(reuse(staged_days(t, run_date(t, e), since)))
    return fact


def order_fact_by_month(spark: SparkSession, tables, root: str, e=None) -> DataFrame:
    """The order fact through ``e``, stored by month under ``root``, with the day that last touched each month.

    Every call brings the stored fact up to date and leaves the files of
    untouched months as they are.
    """
    return catch_up(spark, tables, OrderFact(spark, root), e).read_with_months()


def order_fact_versions(spark: SparkSession, tables, root: str, e=None, n: int = 7) -> DataFrame:
    """Merge each day through ``e`` into the fact under ``root``, keep the latest ``n`` versions and describe them.

    Days whose versions would not be kept are merged together.
    """
    t = tables_of(spark, tables)
    fact, through = OrderFact(spark, root), run_date(t, e)
    current = fact.current()
    staged = reuse(staged_days(t, through, current.process_date + dt.timedelta(days=1) if current else None))
    days = sorted(row[0] for row in staged.select("process_date").distinct().collect())
    if days[:-n]:
        fact.merge(staged.filter(F.col("process_date") <= F.lit(days[:-n][-1])))
    for day in days[-n:]:
        fact.merge(staged.filter(F.col("process_date") == F.lit(day)))
    fact.keep(n)
    return describe_versions(fact)


def describe_versions(fact: OrderFact) -> DataFrame:
    """One row per kept version; a month that several versions share is read once."""
    versions = fact.versions()
    newest = {version.process_date: version for version in versions}
    rows = [(v.process_date, v.row_count, v.inserted_rows, v.replaced_rows, v is versions[-1],
             [month.folder for month in v.months]) for v in newest.values()]
    described = fact.spark.createDataFrame(
        rows, "process_date date, fact_rows bigint, inserted_rows bigint, replaced_rows bigint, is_current boolean, "
              "folders array<string>")
    folders = sorted({folder for row in rows for folder in row[5]})
    columns = ["process_date", "fact_rows", "inserted_rows", "replaced_rows"]
    if not folders:
        return described.select(*columns, F.lit(None).cast("double").alias("fact_net"), "is_current")
    amounts = fact.spark.read.schema(FACT_SCHEMA).parquet(*(f"{fact.root}/{folder}" for folder in folders))
    folder = F.regexp_extract(F.input_file_name(), "(data/[^/]+/order_month=[^/]+)/", 1)
    nets = amounts.groupBy(folder.alias("folder")).agg(
        sum_money("net_amount").alias("net"), sum_huge("net_amount").alias("huge"))
    return (described.withColumn("folder", F.explode_outer("folders")).join(nets, "folder", "left")
            .groupBy(*columns, "is_current").agg(round_money(F.sum("net"), F.sum("huge")).alias("fact_net"))
            .select(*columns, "fact_net", "is_current"))


def withdrawal(staging: DataFrame, day: dt.date) -> DataFrame:
    """What withdrawing one day's file does to the fact: orders to remove, and orders to restore to earlier rows.

    ``staging`` holds the rows of all loaded days.  Only keys of the withdrawn
    day take part; those that a later day replaced stay as they are.
    """
    keys = staging.filter(F.col("process_date") == F.lit(day)).select(*FACT_KEYS).distinct()
    latest_first = Window.partitionBy(*FACT_KEYS).orderBy(F.col("process_date").desc())
    ranked = (staging.join(keys, FACT_KEYS, "left_semi")
              .withColumns({"rank": F.row_number().over(latest_first),
                            "newest": F.max("process_date").over(Window.partitionBy(*FACT_KEYS))})
              .filter((F.col("newest") == F.lit(day)) & (F.col("rank") <= 2)))
    earlier = ranked.filter("rank = 2").select(
        *FACT_KEYS, F.col("process_date").alias("restored_from"), *FACT_COLUMNS[2:])
    return (ranked.filter("rank = 1").select(*FACT_KEYS).join(earlier, FACT_KEYS, "left")
            .withColumn("action", F.when(F.col("restored_from").isNull(), "remove").otherwise("restore")))


def withdraw_order_file(spark: SparkSession, lake: str, w) -> DataFrame:
    """Withdraw the orders file of day ``w`` from a lake that has loaded it.

    Publishes the corrected fact and the marts over it, empties the day's
    staging and notes the withdrawal, so that catch-up runs don't load the file
    again.  Returns one row per order that came from the file.  Running it again
    changes nothing.
    """
    day, root = as_date(w), lake.rstrip("/")
    staging = spark.read.schema(FACT_SCHEMA + ", process_date date").parquet(f"{root}/staging")
    changes = reuse(withdrawal(staging, day))
    # The note comes first: a run that stops after it is finished by running it again.
    overwrite_partition(spark.createDataFrame([(load_time(),)], "withdrawn_at timestamp").coalesce(1),
                        f"{root}/withdrawn_files/process_date={day}")
    if not changes.isEmpty():
        restored = changes.filter("action = 'restore'").select(*FACT_COLUMNS)
        order_fact(spark, lake).replace(day, changes, restored)
    publish_marts(spark, lake)
    overwrite_partition(spark.createDataFrame([], FACT_SCHEMA), f"{root}/staging/process_date={day}")
    return changes.select(*FACT_KEYS, "action", "restored_from", *CHANGED_COLUMNS)
