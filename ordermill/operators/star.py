"""Star schema: dimensions from snapshots, cleaned orders and order fact rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.ordering import first_per_key, rank_within_key
from ordermill.schemas import CUSTOMER_COLUMNS, FACT_COLUMNS, ORDER_FEED_COLUMNS, ORDER_TIEBREAK, PRODUCT_COLUMNS


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def dim_customer(snapshot: DataFrame) -> DataFrame:
    """One row per customer_id of a snapshot; values are kept as delivered.

    The survivor among repeats is the first by name, age, city, signup_date
    (NULLs last), which makes the choice deterministic.
    """
    rows = drop_null_keys(snapshot.select(*CUSTOMER_COLUMNS), ["customer_id"])
    return first_per_key(rows, ["customer_id"], CUSTOMER_COLUMNS[1:])


def dim_product(snapshot: DataFrame) -> DataFrame:
    """One row per product_id of a snapshot; values are kept as delivered."""
    rows = drop_null_keys(snapshot.select(*PRODUCT_COLUMNS), ["product_id"])
    return first_per_key(rows, ["product_id"], PRODUCT_COLUMNS[1:])


def clean_orders(typed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop NULL order ids and keep one row per order_id (per ``by`` group).

    ``by`` scopes the dedup, e.g. ``["file_date"]`` cleans every day's file
    at once.  The survivor is the first by customer_id, product_id,
    order_date, quantity, price, discount, payment_method, NULLs last.
    """
    rows = drop_null_keys(typed, ["order_id"])
    return first_per_key(rows, [*by, "order_id"], ORDER_TIEBREAK)


def duplicate_rank(typed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Position of each delivery of an order_id among its copies (1 = survivor).

    NULL order ids are ranked NULL without passing through the window, so a
    flood of NULL ids never lands in a single task.
    """
    with_id = rank_within_key(typed.filter(F.col("order_id").isNotNull()), [*by, "order_id"],
                              ORDER_TIEBREAK, "duplicate_rank")
    without_id = typed.filter(F.col("order_id").isNull()).withColumn(
        "duplicate_rank", F.lit(None).cast("int"))
    return with_id.unionByName(without_id)


def with_amounts(orders: DataFrame) -> DataFrame:
    """gross = quantity × price, net = gross − discount; NULL when either is NULL.

    The order's own price is used; discount is an amount, so net may be negative.
    """
    gross = F.col("quantity") * F.col("price")
    return orders.withColumns({
        "gross_amount": gross,
        "net_amount": gross - F.col("discount"),
    })


def order_fact_rows(clean: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Cleaned orders in fact layout with one load stamp for the whole run."""
    extra = [c for c in clean.columns if c not in FACT_COLUMNS and c not in ORDER_FEED_COLUMNS]
    return with_amounts(clean).withColumn(
        "etl_loaded_at", F.lit(loaded_at).cast("timestamp")
    ).select(*FACT_COLUMNS, *extra)
