import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermill.plans import day
from ordermill.schemas import FACT_COLUMNS
from tests.shop import shop

D = dt.date


def test_order_file_listing_marks_backup_copies(spark):
    rows = {r["source_file"]: (r["row_count"], r["readable"]) for r in day.order_file_listing(spark, shop(spark)).collect()}
    assert rows["orders_2026-01-02.csv"] == (10, True)
    assert rows["orders_2026-01-02.csv.bak"] == (1, False)


def test_snapshot_as_of_never_picks_a_later_snapshot(spark):
    t = shop(spark)
    assert day.customer_snapshot_as_of(spark, t, "2026-01-02").count() == 5
    assert day.customer_snapshot_as_of(spark, t, "2026-01-31").count() == 3
    assert day.product_snapshot_as_of(spark, t, "2026-01-01").count() == 0


def test_dimensions_keep_one_row_per_id(spark):
    t = shop(spark)
    cust = {r["customer_id"]: r.asDict() for r in day.dim_customer(spark, t, "2026-01-02").collect()}
    assert set(cust) == {1, 2}
    assert cust[2]["age"] == 41 and cust[2]["city"] == "Oslo"
    prod = {r["product_id"]: r["price"] for r in day.dim_product(spark, t, "2026-01-02").collect()}
    assert prod == {10: 5.0, 11: 1.5}


def test_clean_orders_and_violations(spark):
    t = shop(spark)
    tagged = {r["order_id"]: r.asDict() for r in day.order_violations(spark, t, "2026-01-02").collect()}
    assert set(tagged) == {200, 201, 202, 203, 204, 205, 206, 207}
    assert tagged[200]["discount"] == 0.0 and tagged[200]["quantity"] == 2
    assert tagged[201]["quantity"] == 3 and tagged[201]["order_date"] == D(2026, 1, 2)
    assert tagged[201]["net_amount"] == pytest.approx(3 * 1.5 - 0.25)
    assert tagged[202]["rejection_reason"] == "NULL_ORDER_DATE"
    assert tagged[203]["rejection_reason"] == "NULL_CUSTOMER_ID"
    assert tagged[204]["rejection_reason"] == "INVALID_QUANTITY"
    assert tagged[205]["rejection_reason"] == ""
    assert tagged[205]["gross_amount"] is None
    assert tagged[206]["rejection_reason"] == "INVALID_PRICE"
    assert tagged[207]["rejection_reason"] == "NULL_ORDER_DATE"
    counts = day.quality_counts(spark, t, "2026-01-02").first()
    assert (counts["total_count"], counts["valid_count"], counts["rejected_count"]) == (8, 3, 5)


def test_valid_and_rejected_partition_the_day(spark):
    t = shop(spark)
    valid = day.staging_rows(spark, t, "2026-01-02")
    rejected = day.rejected_orders(spark, t, "2026-01-02")
    assert valid.columns == FACT_COLUMNS
    ids_v = {r[0] for r in valid.select("order_id").collect()}
    ids_r = {r[0] for r in rejected.select("order_id").collect()}
    assert not ids_v & ids_r
    assert len(ids_v) + len(ids_r) == day.order_violations(spark, t, "2026-01-02").count()


def test_staging_is_empty_without_snapshot(spark):
    assert day.staging_rows(spark, shop(spark), "2026-01-01").count() == 0


def test_duplicate_rank_and_strict_validation(spark):
    t = shop(spark)
    ranks = sorted(r["duplicate_rank"] for r in day.duplicate_rank(spark, t, "2026-01-02")
                   .filter(F.col("order_id") == 200).collect())
    assert ranks == [1, 2]
    strict = day.strict_order_validation(spark, t, "2026-01-02").collect()
    assert len(strict) == 10
    by = {}
    for r in strict:
        by.setdefault(r["order_id"], []).append(r["rejection_reason"])
    assert sorted(by[200]) == ["", "DUPLICATE_ORDER_ID"]
    assert by[None] == ["NULL_ORDER_ID"]
    assert by[205] == ["INVALID_QUANTITY, INVALID_PRICE"]
    assert by[206] == ["INVALID_PRICE, UNKNOWN_PRODUCT_ID"]
    with pytest.raises(RuntimeError):
        day.strict_order_validation(spark, t, "2026-01-01").collect()


def test_orphan_orders(spark):
    t = shop(spark)
    rows = {r["order_id"]: (r["unknown_customer"], r["unknown_product"])
            for r in day.orphan_orders(spark, t, "2026-01-03").collect()}
    assert rows == {300: (False, True), 301: (True, False)}
