"""Event log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.events import dedup_events, sessions
from ordermill.plans.common import tables_of
from ordermill.plans.day import Tables


def event_log_load(spark: SparkSession, tables: Tables) -> DataFrame:
    """The whole event log with one row per event_id."""
    return dedup_events(tables_of(spark, tables).event_log)


def clickstream_sessions(spark: SparkSession, tables: Tables) -> DataFrame:
    """One row per browsing session, with its customer and how far it got towards a purchase."""
    return sessions(event_log_load(spark, tables))


# Reference SQL (DuckDB): the first copy of each event_id.
EVENT_LOG_LOAD_SQL = r"""
SELECT * EXCLUDE (rn) FROM (
    SELECT event_id, event_ts, customer_id, session_id, event_type, product_id, device, props, source_file,
           row_number() OVER (PARTITION BY event_id ORDER BY source_file NULLS LAST, event_ts NULLS LAST,
               customer_id NULLS LAST, session_id NULLS LAST, event_type NULLS LAST, product_id NULLS LAST,
               device NULLS LAST, props NULLS LAST) AS rn
    FROM event_log)
WHERE rn = 1
"""

# One row per session of the deduplicated events.
CLICKSTREAM_SESSIONS_SQL = "WITH events AS (" + EVENT_LOG_LOAD_SQL + r"""), typed AS (
    SELECT *, coalesce(lower(event_type), '') AS kind FROM events WHERE session_id IS NOT NULL)
SELECT session_id,
       first(customer_id ORDER BY event_ts, event_id) FILTER (WHERE customer_id IS NOT NULL) AS customer_id,
       min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS event_count,
       count(*) FILTER (WHERE kind = 'product_view') AS product_views,
       count(*) FILTER (WHERE kind = 'add_to_cart') AS cart_adds,
       count(*) FILTER (WHERE kind = 'purchase') AS purchases,
       count(DISTINCT product_id) FILTER (WHERE kind = 'product_view') AS products_viewed,
       CASE WHEN bool_or(kind = 'purchase') THEN 'purchase'
            WHEN bool_or(kind = 'checkout_start') THEN 'checkout_start'
            WHEN bool_or(kind = 'add_to_cart') THEN 'add_to_cart'
            WHEN bool_or(kind = 'product_view') THEN 'product_view' ELSE 'browse' END AS furthest_stage
FROM typed GROUP BY session_id
"""
