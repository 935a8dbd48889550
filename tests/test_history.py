"""The one-pass history against a brute-force day-by-day load and merge."""

import datetime as dt

import pytest

from ordermill.operators.upsert import DuplicateKeyError, check_unique, upsert, upsert_actions
from ordermill.plans import day, history
from ordermill.schemas import FACT_COLUMNS, FACT_KEYS
from tests.shop import ORDER_FILES, shop

STAMP = dt.datetime(2026, 1, 9, tzinfo=dt.timezone.utc)
VALUE_COLUMNS = [c for c in FACT_COLUMNS if c != "etl_loaded_at"]


def rows(df):
    return sorted(tuple(r[c] for c in VALUE_COLUMNS) for r in df.collect())


def brute_force_history(spark, t, through):
    """Run the daily load and merge for every file date in order, as the scheduler would."""
    dates = sorted({r[9] for r in ORDER_FILES})
    fact = spark.createDataFrame([], day.staging_rows(spark, t, dates[0], STAMP).schema)
    for d in dates:
        if d > through:
            break
        staged = day.staging_rows(spark, t, d, STAMP)
        if staged.isEmpty():
            continue
        fact = upsert(fact, staged, FACT_KEYS)
    return fact


@pytest.mark.parametrize("through", [dt.date(2026, 1, 2), dt.date(2026, 1, 3), dt.date(2026, 1, 4)])
def test_history_equals_daily_merges(spark, through):
    t = shop(spark)
    assert rows(history.order_history(t, through, STAMP)) == rows(brute_force_history(spark, t, through))


def test_history_semantics(spark):
    t = shop(spark)
    fact = {(r["order_id"], r["customer_id"]): r.asDict()
            for r in history.order_history(t, dt.date(2026, 1, 4), STAMP).collect()}
    assert (100, 1) not in fact                       # 2026-01-01 had no product snapshot
    assert fact[(200, 1)]["order_date"] == dt.date(2026, 1, 1) and fact[(200, 1)]["quantity"] == 3
    assert (204, 1) not in fact                       # both copies were rejected
    assert (201, 2) in fact and (201, 3) in fact      # resend under another customer adds a row
    assert fact[(201, 2)]["quantity"] == 2            # the 2026-01-04 file is the later date
    cross = {r["order_id"]: list(r["customer_ids"]) for r in
             history.cross_customer_order_ids(spark, t, "2026-01-04").collect()}
    assert cross == {201: [2, 3]}


def test_gate_by_day(spark):
    t = shop(spark)
    gate = {r["process_date"]: r["outcome"] for r in history.load_gate_by_day(spark, t).collect()}
    assert gate == {dt.date(2026, 1, 1): "NO_SNAPSHOT", dt.date(2026, 1, 2): "OK",
                    dt.date(2026, 1, 3): "OK", dt.date(2026, 1, 4): "OK"}
    no_file = [r for r in ORDER_FILES if r[9] != dt.date(2026, 1, 3)]
    gate = {r["process_date"]: r["outcome"] for r in history.load_gate_by_day(spark, shop(spark, no_file)).collect()}
    assert gate[dt.date(2026, 1, 3)] == "NO_ORDERS_FILE"


def test_rule_counts_match_reasons(spark):
    t = shop(spark)
    counts = {(r["process_date"], r["rule"]): r["row_count"] for r in history.rule_counts_by_day(spark, t).collect()}
    assert counts[(dt.date(2026, 1, 2), "NULL_ORDER_DATE")] == 2
    assert counts[(dt.date(2026, 1, 3), "INVALID_QUANTITY")] == 1
    by_day = {r["process_date"]: r["rejected_count"] for r in history.quality_counts_by_day(spark, t).collect()}
    assert by_day[dt.date(2026, 1, 2)] == 5


def test_upsert_is_idempotent_and_never_matches_null_keys(spark):
    schema = "order_id bigint, customer_id bigint, v int"
    target = spark.createDataFrame([(1, 1, 1), (2, 2, 2), (None, 3, 3)], schema)
    source = spark.createDataFrame([(1, 1, 10), (4, 4, 40), (None, 3, 30)], schema)
    once = upsert(target, source, FACT_KEYS)
    twice = upsert(once, source, FACT_KEYS)
    expected = [(1, 1, 10), (2, 2, 2), (4, 4, 40), (None, 3, 3), (None, 3, 30)]
    key = lambda r: (r[0] is None, r[0] or 0, r[2])
    assert sorted(map(tuple, once.collect()), key=key) == sorted(expected, key=key)
    assert sorted(map(tuple, twice.collect()), key=key) == sorted(
        [(1, 1, 10), (2, 2, 2), (4, 4, 40), (None, 3, 3), (None, 3, 30), (None, 3, 30)], key=key)


def test_upsert_rejects_duplicate_source_keys(spark):
    source = spark.createDataFrame([(1, 1), (1, 1)], "order_id bigint, customer_id bigint")
    with pytest.raises(DuplicateKeyError):
        check_unique(source)


def test_upsert_actions(spark):
    t = shop(spark)
    actions = {(r["order_id"], r["customer_id"]): (r["action"], r["changed"])
               for r in history.upsert_actions(spark, t, "2026-01-02", "2026-01-03").collect()}
    assert actions == {(200, 1): ("update", True), (201, 3): ("insert", None),
                       (300, 3): ("insert", None), (301, 7): ("insert", None)}
    replay = upsert_actions(history.order_history(t, dt.date(2026, 1, 3), STAMP),
                            day.staging_rows(spark, t, "2026-01-03", STAMP))
    assert {r["changed"] for r in replay.collect()} == {False}


def test_results_do_not_depend_on_partitioning(spark):
    t = shop(spark)
    again = t.with_table("order_files", t.order_files.repartition(7, "product_id"))
    a = rows(history.order_history(t, dt.date(2026, 1, 4), STAMP))
    b = rows(history.order_history(again, dt.date(2026, 1, 4), STAMP))
    assert a == b



def test_customer_360_has_one_row_per_customer(spark):
    from ordermill.plans import marts

    c360 = marts.customer_360(spark, shop(spark), "2026-01-04")
    assert c360.count() == c360.select("customer_id").distinct().count() == 3
    never = {r["customer_id"]: (r["total_orders"], r["total_spend"]) for r in c360.collect()}
    assert all(v[0] >= 0 for v in never.values())


def test_a_larger_feed_takes_more_tasks_not_fuller_ones(spark, monkeypatch):
    expected = sorted(map(tuple, history.quality_counts_by_day(spark, shop(spark)).collect()))
    monkeypatch.setattr(history, "ROWS_PER_TASK", 2)
    t = shop(spark)
    assert history.violations_by_day(t, STAMP).rdd.getNumPartitions() == -(-t.order_files.count() // 2)
    assert sorted(map(tuple, history.quality_counts_by_day(spark, t).collect())) == expected
