"""Clickstream dedup: one row per event_id, with a deterministic survivor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.ordering import first_per_key
from ordermill.schemas import EVENT_COLUMNS, EVENT_TIEBREAK


def dedup_events(events: DataFrame) -> DataFrame:
    """Keep the first copy of each event_id by file, then time and the other columns.

    NULL event ids count as one value.  Nothing else is cleaned.  The window's
    group limit runs before the shuffle as well, so events resent many times
    are cut down map-side.
    """
    return first_per_key(events.select(*EVENT_COLUMNS), ["event_id"], EVENT_TIEBREAK)


def sessions(events: DataFrame) -> DataFrame:
    """One row per browsing session of deduplicated events: its customer, times and way to a purchase.

    The customer is that of the earliest event with one.  Events without a
    session id belong to no session; event types count whatever their case.
    """
    kind = F.lower("event_type")
    identified = F.when(F.col("customer_id").isNotNull(), F.struct("event_ts", "event_id", "customer_id"))
    stage = F.lit("browse")
    for name in ("product_view", "add_to_cart", "checkout_start", "purchase"):
        stage = F.when(F.count_if(kind == name) > 0, name).otherwise(stage)
    return events.filter(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min(identified)["customer_id"].alias("customer_id"),
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("ended_at"),
        F.count("*").alias("event_count"),
        F.count_if(kind == "product_view").alias("product_views"),
        F.count_if(kind == "add_to_cart").alias("cart_adds"),
        F.count_if(kind == "purchase").alias("purchases"),
        F.count_distinct(F.when(kind == "product_view", F.col("product_id"))).alias("products_viewed"),
        stage.alias("furthest_stage"),
    )


def new_events(batch: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Events of ``batch`` (deduplicated) whose id is not among ``seen_ids``.

    Uses a null-safe match so that a NULL event id, once emitted, is not
    emitted again.
    """
    first = dedup_events(batch)
    seen = seen_ids.select(F.col("event_id").alias("__seen")).distinct()
    return first.join(seen, first["event_id"].eqNullSafe(seen["__seen"]), "left_anti")
