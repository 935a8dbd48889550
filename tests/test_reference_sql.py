"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from ordermill.plans import day, events, history, marts, segmentation
from tests.conftest import data_dir
from tests.frames import compare, duck

CASES = {
    "order_file_listing": (day.order_file_listing, day.ORDER_FILE_LISTING_SQL),
    "customer_snapshot_as_of": (day.customer_snapshot_as_of, day.CUSTOMER_SNAPSHOT_AS_OF_SQL),
    "product_snapshot_as_of": (day.product_snapshot_as_of, day.PRODUCT_SNAPSHOT_AS_OF_SQL),
    "order_file_of_day": (day.order_file_of_day, day.ORDER_FILE_OF_DAY_SQL),
    "order_files_typed": (day.order_files_typed, day.ORDER_FILES_TYPED_SQL),
    "dim_customer": (day.dim_customer, day.DIM_CUSTOMER_SQL),
    "dim_product": (day.dim_product, day.DIM_PRODUCT_SQL),
    "clean_orders": (day.clean_orders, day.CLEAN_ORDERS_SQL),
    "order_fact_of_day": (day.order_fact_of_day, day.ORDER_FACT_OF_DAY_SQL),
    "duplicate_rank": (day.duplicate_rank, day.DUPLICATE_RANK_SQL),
    "order_violations": (day.order_violations, day.ORDER_VIOLATIONS_SQL),
    "rejected_orders": (day.rejected_orders, day.REJECTED_ORDERS_SQL),
    "quality_counts": (day.quality_counts, day.QUALITY_COUNTS_SQL),
    "strict_order_validation": (day.strict_order_validation, day.STRICT_ORDER_VALIDATION_SQL),
    "orphan_orders": (day.orphan_orders, day.ORPHAN_ORDERS_SQL),
    "daily_load": (day.staging_rows, day.DAILY_LOAD_SQL),
    "quality_counts_by_day": (history.quality_counts_by_day, history.QUALITY_COUNTS_BY_DAY_SQL),
    "rule_counts_by_day": (history.rule_counts_by_day, history.RULE_COUNTS_BY_DAY_SQL),
    "load_gate_by_day": (history.load_gate_by_day, history.LOAD_GATE_BY_DAY_SQL),
    "order_history_backfill": (history.order_history_backfill, history.ORDER_HISTORY_BACKFILL_SQL),
    "quarantine_history": (history.quarantine_history, history.QUARANTINE_HISTORY_SQL),
    "cross_customer_order_ids": (history.cross_customer_order_ids, history.CROSS_CUSTOMER_ORDER_IDS_SQL),
    "upsert_fact_orders": (history.upsert_fact_orders, history.UPSERT_FACT_ORDERS_SQL),
    "upsert_actions": (history.upsert_actions, history.UPSERT_ACTIONS_SQL),
    "daily_sales": (marts.daily_sales, marts.DAILY_SALES_SQL),
    "product_performance": (marts.product_performance, marts.PRODUCT_PERFORMANCE_SQL),
    "customer_360": (marts.customer_360, marts.CUSTOMER_360_SQL),
    "mart_reconciliation": (marts.mart_reconciliation, marts.MART_RECONCILIATION_SQL),
    "product_profit_by_month": (marts.product_profit_by_month, marts.PRODUCT_PROFIT_BY_MONTH_SQL),
    "also_bought": (marts.also_bought, marts.ALSO_BOUGHT_SQL),
    "customer_features": (segmentation.customer_features, segmentation.CUSTOMER_FEATURES_SQL),
    "training_set": (segmentation.training_set, segmentation.TRAINING_SET_SQL),
    "standardized_features": (segmentation.standardized_features, segmentation.STANDARDIZED_FEATURES_SQL),
    "segment_scoring": (segmentation.segment_scoring, segmentation.SEGMENT_SCORING_SQL),
    "scoring_counts": (segmentation.scoring_counts, segmentation.SCORING_COUNTS_SQL),
    "customer_segments": (segmentation.customer_segments, segmentation.CUSTOMER_SEGMENTS_SQL),
    "cluster_sizes": (segmentation.cluster_sizes, segmentation.CLUSTER_SIZES_SQL),
    "cluster_profile": (segmentation.cluster_profile, segmentation.CLUSTER_PROFILE_SQL),
    "clustering_inertia": (segmentation.clustering_inertia, segmentation.CLUSTERING_INERTIA_SQL),
    "event_log_load": (events.event_log_load, events.EVENT_LOG_LOAD_SQL),
    "clickstream_sessions": (events.clickstream_sessions, events.CLICKSTREAM_SESSIONS_SQL),
    "customer_cohorts": (marts.customer_cohorts, marts.CUSTOMER_COHORTS_SQL),
    "late_orders_by_day": (history.late_orders_by_day, history.LATE_ORDERS_BY_DAY_SQL),
    "segment_assignment_changes": (segmentation.segment_assignment_changes,
                                   segmentation.SEGMENT_ASSIGNMENT_CHANGES_SQL),
}
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request):
    folder = os.path.join(data_dir(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    fn, sql = CASES[name]
    assert compare(fn(spark, folder), con, sql) is None
