import datetime as dt
import os
import random

import pytest

from ordermill.operators.upsert import DuplicateKeyError
from ordermill.schemas import FACT_COLUMNS
from ordermill.sinks import order_fact
from ordermill.sinks.order_fact import FACT_SCHEMA, OrderFact

D = dt.date


def row(order_id, customer_id, date, quantity=1):
    return (order_id, customer_id, 10, date, quantity, 2.0, 0.0, 2.0 * quantity, 2.0 * quantity, "card", None)


def staged(spark, *days):
    rows = [(*r, day) for day, orders in days for r in orders]
    return spark.createDataFrame(rows, FACT_SCHEMA + ", process_date date")


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def folders(version):
    return {month.order_month: month.folder for month in version.months}


def test_a_first_merge_joins_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(order_fact, "upsert", None)  # neither the empty fact nor one that starts afresh has rows to keep
    fact = OrderFact(spark, os.path.join(scratch, "fact"))
    days = [(D(2026, 3, 1), [row(1, 1, D(2026, 1, 5))]), (D(2026, 3, 2), [row(1, 1, D(2026, 3, 2)), row(2, 1, D(2026, 3, 2))])]
    for version in (fact.merge(staged(spark, *days)), fact.merge(staged(spark, *days), fresh=True)):
        assert (version.inserted_rows, version.replaced_rows, version.row_count) == (2, 0, 2)
        assert [r[:3] for r in rows_of(fact.read(version))] == [(1, 1, 10), (2, 1, 10)]


def test_a_merge_rewrites_only_the_months_it_touches(spark, scratch):
    fact = OrderFact(spark, os.path.join(scratch, "fact"))
    assert fact.current() is None and fact.read().count() == 0
    first = fact.merge(staged(spark, (D(2026, 3, 1), [row(1, 1, D(2026, 1, 5)), row(2, 1, D(2026, 2, 5)),
                                                      row(3, 1, D(2026, 3, 1))])))
    files = {m: os.listdir(os.path.join(fact.root, f)) for m, f in folders(first).items()}
    # Order 2 moves to March: it leaves February, which is then empty; January stays as it is.
    second = fact.merge(staged(spark, (D(2026, 3, 2), [row(2, 1, D(2026, 3, 2)), row(4, 1, D(2026, 3, 2))])))
    assert set(folders(second)) == {D(2026, 1, 1), D(2026, 3, 1)}
    assert folders(second)[D(2026, 1, 1)] == folders(first)[D(2026, 1, 1)]
    assert os.listdir(os.path.join(fact.root, folders(second)[D(2026, 1, 1)])) == files[D(2026, 1, 1)]
    assert (second.inserted_rows, second.replaced_rows, second.row_count) == (1, 1, 4)
    assert rows_of(fact.read_with_months().select("order_id", "order_month", "month_merged_on")) == [
        (1, D(2026, 1, 1), D(2026, 3, 1)), (2, D(2026, 3, 1), D(2026, 3, 2)), (3, D(2026, 3, 1), D(2026, 3, 2)),
        (4, D(2026, 3, 1), D(2026, 3, 2))]
    # The first version is still whole.
    assert rows_of(fact.read(first).select("order_id", "order_date"))[1] == (2, D(2026, 2, 5))
    with pytest.raises(DuplicateKeyError):
        fact.merge(staged(spark, (D(2026, 3, 3), [row(5, 1, D(2026, 3, 3)), row(5, 1, D(2026, 1, 3))])))
    assert fact.current() == second


def test_days_merged_together_equal_days_merged_one_by_one(spark, scratch):
    draw = random.Random(1)
    days = []
    for day in range(1, 9):
        keys = {(draw.randint(1, 9), draw.randint(1, 2)) for _ in range(draw.randint(0, 5))}
        days.append((D(2026, 5, day), [row(*key, D(2026, draw.randint(1, 5), 3), day) for key in sorted(keys)]))
    single, together, model, merged_on = (OrderFact(spark, os.path.join(scratch, "single")),
                                          OrderFact(spark, os.path.join(scratch, "together")), {}, {})
    for day, orders in days:
        single.merge(staged(spark, (day, orders)))
        for order in orders:
            for date in {order[3], model.get(order[:2], order)[3]}:
                merged_on[date.replace(day=1)] = day
            model[order[:2]] = order
    together.merge(staged(spark, *days[:5]))
    together.merge(staged(spark, *days[5:]))
    expected = sorted((*order, order[3].replace(day=1), merged_on[order[3].replace(day=1)]) for order in model.values())
    for fact in (single, together):
        assert sorted(map(tuple, fact.read_with_months().collect()), key=str) == sorted(expected, key=str)
    assert single.read().columns == FACT_COLUMNS


def test_versions_are_kept_restored_and_removed(spark, scratch):
    fact = OrderFact(spark, os.path.join(scratch, "fact"))
    for day in range(1, 6):
        fact.merge(staged(spark, (D(2026, 2, day), [row(day, 1, D(2026, 1 + day % 2, day))])))
    assert fact.keep(3) == []
    kept = fact.versions()
    assert [version.process_date.day for version in kept] == [3, 4, 5]
    assert all(fact.read(version).count() == version.row_count for version in kept)
    needed = {month.folder.split("/")[1] for version in kept for month in version.months}
    on_disk = {name for name in os.listdir(os.path.join(fact.root, "data"))
               if any("order_month" in part for part in os.listdir(os.path.join(fact.root, "data", name)))}
    assert on_disk == needed
    fact.restore(kept[0].process_date)
    assert fact.current().months == kept[0].months and fact.read().count() == kept[0].row_count
    with pytest.raises(ValueError):
        fact.restore(D(2020, 1, 1))
    # Another run lists what it did not write itself, and removes nothing.
    left = OrderFact(spark, fact.root).keep(1)
    assert left and len(fact.versions()) == 4


def test_few_and_many_merged_orders_leave_the_same_fact(spark, scratch, monkeypatch):
    found = []
    for limit in (0, 100):
        monkeypatch.setattr(order_fact, "BROADCAST_ROWS", limit)
        fact = OrderFact(spark, os.path.join(scratch, str(limit)))
        fact.merge(staged(spark, (D(2026, 3, 1), [row(i, 1, D(2026, 1 + i % 3, 5)) for i in range(9)])))
        version = fact.merge(staged(spark, (D(2026, 3, 2), [row(i, i % 2, D(2026, 2, 6), 7) for i in range(5, 12)])))
        found.append((rows_of(fact.read()), version.inserted_rows, version.replaced_rows, version.row_count))
    assert found[0] == found[1] and found[0][1:] == (5, 2, 14)
