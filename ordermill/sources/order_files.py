"""Daily orders files: listing, one day's file, and the typed view.

Rows carry ``source_file`` (the delivered file name), ``file_date`` (the date
in that name) and ``arrived_at`` (when the file landed).  Only files named
exactly ``orders_YYYY-MM-DD.csv`` with that date are read by the loads;
backup copies such as ``orders_2026-02-10.csv.bak`` are listed but ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.parse import parse_decimal, parse_iso_date, parse_truncated_int
from ordermill.schemas import ORDER_FEED_COLUMNS
from ordermill.sources.feeds import as_date


def order_file_name(d: str | dt.date) -> str:
    return f"orders_{as_date(d).isoformat()}.csv"


def is_readable() -> Column:
    """True when ``source_file`` is exactly ``orders_<file_date>.csv``."""
    expected = F.concat(F.lit("orders_"), F.date_format("file_date", "yyyy-MM-dd"), F.lit(".csv"))
    return F.coalesce(F.col("source_file") == expected, F.lit(False))


def readable_order_files(order_files: DataFrame) -> DataFrame:
    return order_files.filter(is_readable())


def order_file_listing(order_files: DataFrame) -> DataFrame:
    """One row per delivered file: dates, arrival time, row count, readability.

    A plain aggregate by ``source_file`` with map-side partial counts, so a
    file holding a third of all rows costs no more than any other.
    """
    return (
        order_files.groupBy("source_file")
        .agg(
            F.min("file_date").alias("file_date"),
            F.min("arrived_at").alias("arrived_at"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .withColumn("readable", is_readable())
        .select("source_file", "file_date", "arrived_at", "row_count", "readable")
    )


def order_file_of_day(order_files: DataFrame, d: str | dt.date) -> DataFrame:
    """Exactly one day's file as delivered, no fallback and no backup copies.

    Both predicates are literals, so they reach the parquet scan (and prune a
    lake partitioned by file date).
    """
    day = as_date(d)
    return order_files.filter(
        (F.col("file_date") == F.lit(day)) & (F.col("source_file") == F.lit(order_file_name(day)))
    ).select(*ORDER_FEED_COLUMNS)


def typed_orders(rows: DataFrame) -> DataFrame:
    """Parse the delivered text: bad text becomes NULL, a missing discount 0.0.

    Ids and payment method pass unchanged.  Extra columns (such as
    ``file_date``) are kept after the eight order columns.
    """
    extra = [c for c in rows.columns if c not in ORDER_FEED_COLUMNS]
    return rows.select(
        "order_id",
        "customer_id",
        "product_id",
        parse_iso_date("order_date").alias("order_date"),
        parse_truncated_int("quantity").alias("quantity"),
        parse_decimal("price").alias("price"),
        F.coalesce(parse_decimal("discount"), F.lit(0.0)).alias("discount"),
        "payment_method",
        *extra,
    )


def typed_order_files(order_files: DataFrame) -> DataFrame:
    """Typed view of every readable orders file, with its ``file_date``."""
    return typed_orders(readable_order_files(order_files).select(*ORDER_FEED_COLUMNS, "file_date"))


def latest_file_date(order_files: DataFrame) -> dt.date | None:
    """The latest ``file_date`` among readable files (the default run date)."""
    row = readable_order_files(order_files.select("source_file", "file_date")).agg(
        F.max("file_date").alias("d")
    ).first()
    return row["d"] if row else None


def file_dates(order_files: DataFrame) -> DataFrame:
    """Distinct dates that have a readable file (bounded by the calendar)."""
    return readable_order_files(order_files.select("source_file", "file_date")).select("file_date").distinct()
