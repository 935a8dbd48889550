import datetime as dt
import os
import threading

import pytest
from pyspark.sql import functions as F

from ordermill.plans import history, marts
from ordermill.plans.common import LoadFailed, at_once
from ordermill.plans.jobs import read_fact, read_staging, run_backfill, run_daily_load
from ordermill.sinks.tables import committed_versions, read_current, read_rejects
from tests.shop import ORDER_FILES, shop

STAMP = dt.datetime(2026, 1, 9, tzinfo=dt.timezone.utc)


def test_daily_load_writes_quarantine_dimensions_and_staging(spark, scratch):
    t = shop(spark)
    lake = os.path.join(scratch, "lake")
    report = run_daily_load(spark, t, lake, "2026-01-02", wait_s=0, loaded_at=STAMP)
    assert (report.total_count, report.valid_count, report.rejected_count) == (8, 3, 5)
    assert len(report.reject_sample) == 5
    rejects = read_rejects(spark, os.path.join(lake, "quarantine"), "2026-01-02")
    assert rejects.count() == 5 and rejects.filter(F.col("rejection_reason") == "").count() == 0
    assert read_staging(spark, lake, "2026-01-02").count() == 3
    assert read_current(spark, os.path.join(lake, "dim_customer")).count() == 2
    # a rerun replaces the day's outputs instead of adding to them
    run_daily_load(spark, t, lake, "2026-01-02", wait_s=0)
    assert read_rejects(spark, os.path.join(lake, "quarantine"), "2026-01-02").count() == 5
    assert read_staging(spark, lake, "2026-01-02").count() == 3


def test_daily_load_failures(spark, scratch):
    t = shop(spark)
    lake = os.path.join(scratch, "lake")
    with pytest.raises(LoadFailed) as no_snapshot:
        run_daily_load(spark, t, lake, "2026-01-01", wait_s=0)
    assert no_snapshot.value.outcome == "NO_SNAPSHOT"
    with pytest.raises(LoadFailed) as no_file:
        run_daily_load(spark, t, lake, "2026-01-05", wait_s=0)
    assert no_file.value.outcome == "NO_ORDERS_FILE"
    assert not os.path.exists(lake)
    bad = [r for r in ORDER_FILES if r[9] != dt.date(2026, 1, 4)] + [
        (500, None, 10, "2026-01-04", "1", "6.00", "0", "card", "orders_2026-01-04.csv", dt.date(2026, 1, 4),
         dt.datetime(2026, 1, 5))]
    with pytest.raises(LoadFailed) as no_valid:
        run_daily_load(spark, shop(spark, bad), lake, "2026-01-04", wait_s=0)
    assert no_valid.value.outcome == "NO_VALID_ORDERS"
    # the quarantine is written before the gate fires; staging and dimensions are not
    assert read_rejects(spark, os.path.join(lake, "quarantine"), "2026-01-04").count() == 1
    assert not os.path.exists(os.path.join(lake, "staging", "process_date=2026-01-04"))
    assert committed_versions(spark, os.path.join(lake, "dim_customer")) == []


def test_backfill_job_matches_history_and_merge_is_versioned(spark, scratch):
    t = shop(spark)
    lake = os.path.join(scratch, "lake")
    fact = run_backfill(spark, t, lake, "2026-01-04", loaded_at=STAMP)
    expected = history.order_history(t, dt.date(2026, 1, 4), STAMP)
    cols = [c for c in fact.columns if c != "etl_loaded_at"]
    assert sorted(map(tuple, fact.select(cols).collect())) == sorted(map(tuple, expected.select(cols).collect()))
    quarantine = read_rejects(spark, os.path.join(lake, "quarantine"))
    assert {r[0] for r in quarantine.select("process_date").distinct().collect()} == {
        dt.date(2026, 1, 2), dt.date(2026, 1, 3)}
    # running it again gives the same rows in a new version
    run_backfill(spark, t, lake, "2026-01-04", loaded_at=STAMP)
    assert len(committed_versions(spark, os.path.join(lake, "fact_orders"))) == 2
    assert read_fact(spark, lake).count() == expected.count()


def test_event_log_load_tolerates_a_missing_log(spark, scratch):
    from ordermill.plans.jobs import run_event_log_load
    from ordermill.sources.feeds import ShopTables

    out = run_event_log_load(spark, ShopTables(spark, os.path.join(scratch, "nothing")), os.path.join(scratch, "lake"))
    assert out.count() == 0


def order(order_id, customer_id, price="6.00", method="card", day=2):
    date = dt.date(2026, 1, day)
    return (order_id, customer_id, 10, str(date), "1", price, "0", method, f"orders_{date}.csv", date,
            dt.datetime(2026, 1, day + 1))


def test_rejects_keep_their_spaces_and_go_when_a_rerun_has_none(spark, scratch):
    quarantine = os.path.join(scratch, "lake", "quarantine")
    methods = [" CARD ", "", None, "a\nb", 'say "x", \\"y\\', "\r\n", '"', "\\"]
    rejected = [order(10 + i, None, method=method) for i, method in enumerate(methods)]
    run_backfill(spark, shop(spark, [*rejected, order(2, 1)]), os.path.join(scratch, "lake"))
    assert [r.payment_method for r in read_rejects(spark, quarantine).orderBy("order_id").collect()] == methods
    run_backfill(spark, shop(spark, [order(1, 1), order(2, 1)]), os.path.join(scratch, "lake"))
    assert read_rejects(spark, quarantine).count() == 0


def test_marts_count_a_huge_amount(spark):
    t = shop(spark, [order(1, 1, price="10000000000000000000"), order(2, 1)])
    assert [r.net_sales for r in marts.daily_sales(spark, t).collect()] == [1e19]
    assert max(r.total_spend for r in marts.customer_360(spark, t).collect()) == 1e19
    assert max(r.net_sales for r in marts.product_performance(spark, t).collect()) == 1e19


def test_marts_count_amounts_beyond_decimals_and_below_cents(spark):
    tiny = [order(i, 2, price="0.00004") for i in range(10, 1010)]
    t = shop(spark, [order(1, 1, price="1" + "0" * 23), *tiny])
    assert [r.net_sales for r in marts.daily_sales(spark, t).collect()] == [1e23]
    spend = {r.customer_id: (r.total_spend, r.average_order_value) for r in marts.customer_360(spark, t).collect()}
    assert spend[1] == (1e23, 1e23) and spend[2] == (0.04, 0.0)
    assert [r.net_sales for r in marts.product_performance(spark, t).collect()] == [1e23]
    assert [r.fact_net for r in marts.mart_reconciliation(spark, t).collect()] == [1e23]
    assert [r.net_sales for r in marts.daily_sales(spark, shop(spark, tiny)).collect()] == [0.04]


def test_a_file_without_order_ids_has_a_row_of_zeros(spark):
    t = shop(spark, [order(None, 1), order(2, 1, day=3)])
    found = {r.process_date.day: tuple(r)[1:] for r in history.quality_counts_by_day(spark, t).collect()}
    assert found == {2: (0, 0, 0), 3: (1, 1, 0)}


def test_jobs_that_do_not_need_each_other_run_side_by_side(spark):
    both = threading.Barrier(2, timeout=20)
    assert at_once(spark, lambda: both.wait() >= 0 and spark.range(3).count(), lambda: both.wait() >= 0 and 4) == [3, 4]
    with pytest.raises(ZeroDivisionError):
        at_once(spark, lambda: 1 / 0, lambda: spark.range(3).count())
