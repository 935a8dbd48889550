import datetime as dt
import os

from pyspark.sql import functions as F

from ordermill.operators.upsert import upsert
from ordermill.plans import day, history, marts
from ordermill.plans.common import load_time
from ordermill.plans.fact_versions import order_fact_by_month, order_fact_versions, withdraw_order_file
from ordermill.plans.jobs import read_fact, run_backfill
from ordermill.schemas import FACT_KEYS
from ordermill.sinks.tables import read_current
from tests.shop import ORDER_FILES, shop

D = dt.date
VALUES = ["order_id", "customer_id", "order_date", "quantity", "net_amount"]


def rows_of(df, columns=VALUES):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_runs_of_any_length_leave_the_fact_of_the_backfill(spark, scratch):
    t, root = shop(spark), os.path.join(scratch, "fact")
    order_fact_by_month(spark, t, root, "2026-01-03")
    found = order_fact_by_month(spark, t, root, "2026-01-04")
    assert rows_of(found) == rows_of(history.order_history_backfill(spark, t, "2026-01-04"))
    assert {tuple(r) for r in found.select("order_month", "month_merged_on").collect()} == {(D(2026, 1, 1), D(2026, 1, 4))}


def test_versions_follow_the_daily_merges(spark, scratch):
    t = shop(spark)
    found = {r.process_date: r for r in order_fact_versions(spark, t, os.path.join(scratch, "fact"), n=2).collect()}
    fact = None
    for d in (D(2026, 1, 2), D(2026, 1, 3), D(2026, 1, 4)):
        staged = day.staging_rows(spark, t, d, load_time())
        replaced = 0 if fact is None else staged.join(fact, FACT_KEYS, "left_semi").count()
        fact = staged if fact is None else upsert(fact, staged)
        if d > D(2026, 1, 2):
            row = found.pop(d)
            assert (row.fact_rows, row.replaced_rows, row.inserted_rows) == (fact.count(), replaced,
                                                                            staged.count() - replaced)
            assert abs(row.fact_net - fact.agg(F.sum("net_amount")).first()[0]) < 1e-9
            assert row.is_current == (d == D(2026, 1, 4))
    assert not found


def test_a_withdrawn_file_leaves_the_fact_as_if_it_never_came(spark, scratch):
    t, lake = shop(spark), os.path.join(scratch, "lake")
    without = shop(spark, [r for r in ORDER_FILES if r[9] != D(2026, 1, 3)])
    run_backfill(spark, t, lake, "2026-01-04")
    changes = {(r.order_id, r.customer_id): r for r in withdraw_order_file(spark, lake, "2026-01-03").collect()}
    assert {key: r.action for key, r in changes.items()} == {
        (200, 1): "restore", (201, 3): "remove", (300, 3): "remove", (301, 7): "remove"}
    assert (changes[200, 1].restored_from, changes[200, 1].quantity) == (D(2026, 1, 2), 2)
    assert changes[300, 3].order_date is None
    expected = rows_of(history.order_history_backfill(spark, without, "2026-01-04"))
    assert rows_of(read_fact(spark, lake)) == expected
    sales = marts.daily_sales(spark, without, "2026-01-04")
    assert rows_of(read_current(spark, f"{lake}/daily_sales"), sales.columns) == rows_of(sales, sales.columns)
    # Neither a second withdrawal nor a new catch-up brings the orders back.
    assert withdraw_order_file(spark, lake, "2026-01-03").count() == 0
    assert rows_of(run_backfill(spark, t, lake, "2026-01-04")) == expected


def test_a_backfill_resumes_at_a_given_day(spark, scratch):
    t, lake = shop(spark), os.path.join(scratch, "lake")
    run_backfill(spark, t, lake, "2026-01-02")
    found = run_backfill(spark, t, lake, "2026-01-04", since="2026-01-03")
    assert rows_of(found) == rows_of(history.order_history_backfill(spark, t, "2026-01-04"))
