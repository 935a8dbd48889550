import csv
import datetime as dt
import os

from ordermill.plans import day, history
import pytest

from ordermill.sources.csv_feeds import (
    read_event_files,
    read_order_file,
    read_order_files,
    read_snapshot_as_of,
    read_snapshot_files,
    snapshot_file_as_of,
)
from ordermill.sources.feeds import ShopTables
from tests.shop import CUSTOMER_SNAPSHOTS, ORDER_FILES, PRODUCT_SNAPSHOTS, shop


def write_csv(path, header, rows, mtime=None):
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def test_raw_csv_drops_give_the_same_results_as_tables(spark, scratch):
    orders = os.path.join(scratch, "orders")
    os.makedirs(orders)
    by_file = {}
    for r in ORDER_FILES:
        by_file.setdefault(r[8], []).append(r)
    for name, rows in by_file.items():
        write_csv(os.path.join(orders, name), ["order_id", "customer_id", "product_id", "order_date", "quantity",
                                               "price", "discount", "payment_method"],
                  [r[:8] for r in rows], rows[0][10].replace(tzinfo=dt.timezone.utc).timestamp())
    snaps = os.path.join(scratch, "snapshots")
    os.makedirs(snaps)
    for d in {r[5] for r in CUSTOMER_SNAPSHOTS}:
        write_csv(os.path.join(snaps, f"customers_{d}.csv"), ["customer_id", "name", "age", "city", "signup_date"],
                  [r[:5] for r in CUSTOMER_SNAPSHOTS if r[5] == d])
    for d in {r[6] for r in PRODUCT_SNAPSHOTS}:
        write_csv(os.path.join(snaps, f"products_{d}.csv"),
                  ["product_id", "product_name", "category", "subcategory", "price", "cost"],
                  [r[:6] for r in PRODUCT_SNAPSHOTS if r[6] == d])
    raw = ShopTables(spark, None, {
        "order_files": read_order_files(spark, orders),
        "customer_snapshots": read_snapshot_files(
            spark, snaps, "customers", "customer_id bigint, name string, age int, city string, signup_date date"),
        "product_snapshots": read_snapshot_files(
            spark, snaps, "products",
            "product_id bigint, product_name string, category string, subcategory string, price double, cost double"),
    })
    assert raw.order_files.filter("source_file like '%.bak'").count() == 0
    stamp = dt.datetime(2026, 1, 9, tzinfo=dt.timezone.utc)
    cols = ["order_id", "customer_id", "order_date", "quantity", "price", "discount", "net_amount"]
    a = sorted(map(tuple, history.order_history(raw, dt.date(2026, 1, 4), stamp).select(cols).collect()))
    b = sorted(map(tuple, history.order_history(shop(spark), dt.date(2026, 1, 4), stamp).select(cols).collect()))
    assert a == b
    assert day.dim_customer(spark, raw, "2026-01-02").count() == 2
    one_day = read_order_file(spark, orders, "2026-01-02")
    assert one_day.count() == 10 and {r[0] for r in one_day.select("source_file").distinct().collect()} == {
        "orders_2026-01-02.csv"}
    assert read_order_file(spark, orders, "2026-01-05").count() == 0

    from ordermill.plans.common import LoadFailed
    from ordermill.plans.jobs import read_staging, run_daily_load

    lake = os.path.join(scratch, "lake")
    tables = shop(spark)  # snapshots from the tables, orders from the landing folder
    report = run_daily_load(spark, tables, lake, "2026-01-02", wait_s=0, orders_folder=orders)
    assert (report.valid_count, report.rejected_count) == (3, 5)
    assert read_staging(spark, lake, "2026-01-02").count() == 3
    with pytest.raises(LoadFailed):
        run_daily_load(spark, tables, lake, "2026-01-05", wait_s=0.2, poll_s=0.1, orders_folder=orders)


def test_event_files(spark, scratch):
    folder = os.path.join(scratch, "events")
    os.makedirs(folder)
    # made-up clickstream rows; the props text holds quotes and commas
    write_csv(os.path.join(folder, "events_2026-01-01.csv"),
              ["event_id", "event_ts", "customer_id", "session_id", "event_type", "product_id", "device", "props"],
              [(1, "2026-01-01T10:00:00.000001Z", 5, "s1", "page_view", None, "web", '{"q":"a, \\"b\\""}')])
    rows = read_event_files(spark, folder).collect()
    assert rows[0]["props"] == '{"q":"a, \\"b\\""}' and rows[0]["event_ts"].microsecond == 1


def test_snapshot_file_as_of_reads_only_the_chosen_file(spark, scratch):
    folder = os.path.join(scratch, "snaps")
    os.makedirs(folder)
    header = ["customer_id", "name", "age", "city", "signup_date"]
    write_csv(os.path.join(folder, "customers_2026-01-01.csv"), header, [(1, "Ana", 30, "Lisboa", "2025-01-01")])
    write_csv(os.path.join(folder, "customers_2026-02-01.csv"), header, [(1, "Ana", 31, "Porto", "2025-01-01"),
                                                                      (2, "Bo", "", "Oslo", "2025-02-01")])
    write_csv(os.path.join(folder, "customers_2026-01-15.csv.bak"), header, [(9, "X", 1, "Y", "2025-01-01")])
    schema = "customer_id bigint, name string, age int, city string, signup_date date"
    assert snapshot_file_as_of(spark, folder, "customers", "2026-01-31")[0] == dt.date(2026, 1, 1)
    rows = read_snapshot_as_of(spark, folder, "customers", "2026-03-01", schema).collect()
    assert sorted((r["customer_id"], r["age"], r["snapshot_date"]) for r in rows) == [
        (1, 31, dt.date(2026, 2, 1)), (2, None, dt.date(2026, 2, 1))]
    with pytest.raises(FileNotFoundError):
        snapshot_file_as_of(spark, folder, "customers", "2025-12-31")
    write_csv(os.path.join(folder, "customers_2026-02-30.csv"), header, [])
    with pytest.raises(ValueError):
        snapshot_file_as_of(spark, folder, "customers", "2026-03-01")
