"""Daily sales kept current while orders files stream in.

The mart notes which version of the order fact it reflects.  After each batch
only the months that differ between that version and the current one are summed
anew: a replaced row leaves no trace, a day whose rows all moved away disappears,
and a run that stopped between merge and mart is caught up by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.marts import daily_sales
from ordermill.plans.jobs import order_fact
from ordermill.sinks.tables import publish, read_current
from ordermill.sources.feeds import ShopTables
from ordermill.streaming.order_ingest import ingest_delivered_orders, ingest_orders

SALES_SCHEMA = ("order_date date, total_orders bigint, total_units bigint, gross_sales double, "
                "total_discount double, net_sales double")


def _root(lake: str) -> str:
    return f"{lake.rstrip('/')}/daily_sales_live"


def update_daily_sales(spark: SparkSession, lake: str) -> None:
    """Bring the live mart up to the current order fact."""
    fact = order_fact(spark, lake)
    versions = {version.number: version for version in fact.versions()}
    if not versions:
        return
    current = versions[max(versions)]
    mart = read_current(spark, _root(lake), SALES_SCHEMA + ", fact_version bigint")
    row = mart.select("fact_version").first()  # the same in every row
    reflected = row["fact_version"] if row else None
    if reflected == current.number:
        return
    before = versions[reflected].months if reflected in versions else ()
    changed = {month.order_month for month in {*before} ^ {*current.months}}
    if reflected not in versions:
        mart = mart.limit(0)
    kept = mart.filter(~F.trunc("order_date", "month").isin(sorted(changed))) if changed else mart
    fresh = daily_sales(fact.read(current, changed))
    publish(kept.drop("fact_version").unionByName(fresh).withColumn("fact_version", F.lit(current.number).cast("bigint")),
            _root(lake))


def stream_daily_sales(spark: SparkSession, landing: str, base: ShopTables, lake: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Ingest orders files and publish ``<lake>/daily_sales_live`` after each batch, by default after each file."""
    return ingest_orders(spark, landing, base, lake, checkpoint, available_now, max_files_per_trigger,
                         after_batch=lambda: update_daily_sales(spark, lake))


def stream_delivered_sales(spark: SparkSession, deliveries: DataFrame, base: ShopTables, lake: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """The same for files that a stream of ``deliveries`` names and whose rows are in the order files table."""
    return ingest_delivered_orders(deliveries, base, lake, checkpoint, available_now,
                                   after_batch=lambda: update_daily_sales(spark, lake))


def read_daily_sales(spark: SparkSession, lake: str) -> DataFrame:
    return read_current(spark, _root(lake), SALES_SCHEMA).drop("fact_version").orderBy("order_date")
