import csv
import datetime as dt
import os

from ordermill.operators.events import dedup_events
from ordermill.operators.upsert import upsert
from ordermill.plans import day
from ordermill.plans.jobs import read_fact
from ordermill.schemas import FACT_COLUMNS, FACT_KEYS
from ordermill.streaming.event_dedup import read_events, start_event_dedup
from ordermill.streaming.order_ingest import ingest_orders
from ordermill.streaming.sales_stream import read_daily_sales, stream_daily_sales, update_daily_sales
from ordermill.operators.marts import daily_sales
from tests.shop import ORDER_FILES, shop

STAMP = dt.datetime(2026, 1, 9, tzinfo=dt.timezone.utc)
VALUES = [c for c in FACT_COLUMNS if c != "etl_loaded_at"]


def land(folder, files):
    """Write order rows grouped by source file as CSV files, mtime = arrival time."""
    os.makedirs(folder, exist_ok=True)
    groups = {}
    for r in files:
        groups.setdefault(r[8], []).append(r)
    for name, rows in groups.items():
        path = os.path.join(folder, name)
        with open(path, "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(["order_id", "customer_id", "product_id", "order_date", "quantity", "price", "discount",
                        "payment_method"])
            for r in rows:
                w.writerow(["" if v is None else v for v in r[:8]])
        ts = rows[0][10].replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (ts, ts))


def expected_by_arrival(spark, t, files):
    arrivals = sorted({(r[10], r[9], r[8]) for r in files if not r[8].endswith(".bak")})
    fact = None
    for _, d, _ in arrivals:
        staged = day.staging_rows(spark, t, d, STAMP)
        fact = staged if fact is None else upsert(fact, staged, FACT_KEYS)
    return sorted(tuple(r[c] for c in VALUES) for r in fact.collect())


def test_stream_applies_files_in_arrival_order_and_resumes(spark, scratch):
    t = shop(spark)
    landing, lake, ck = (os.path.join(scratch, p) for p in ("landing", "lake", "ck"))
    first = [r for r in ORDER_FILES if r[9] != dt.date(2026, 1, 3)]
    land(landing, first)
    ingest_orders(spark, landing, t, lake, ck, max_files_per_trigger=2).awaitTermination()
    got = sorted(tuple(r[c] for c in VALUES) for r in read_fact(spark, lake).collect())
    assert got == expected_by_arrival(spark, t, first)
    # restart with nothing new: nothing changes
    ingest_orders(spark, landing, t, lake, ck).awaitTermination()
    assert sorted(tuple(r[c] for c in VALUES) for r in read_fact(spark, lake).collect()) == got
    # the late file arrives; after a restart only it is applied
    land(landing, [r for r in ORDER_FILES if r[9] == dt.date(2026, 1, 3)])
    ingest_orders(spark, landing, t, lake, ck).awaitTermination()
    final = sorted(tuple(r[c] for c in VALUES) for r in read_fact(spark, lake).collect())
    assert final == expected_by_arrival(spark, t, ORDER_FILES)
    applied = spark.read.parquet(os.path.join(lake, "applied_files")).collect()
    assert sorted(r["source_file"] for r in applied) == sorted(
        {r[8] for r in ORDER_FILES if not r[8].endswith(".bak")})


def test_sales_stream_matches_mart_over_final_fact(spark, scratch):
    t = shop(spark)
    landing, lake, ck = (os.path.join(scratch, p) for p in ("landing", "lake", "ck"))
    land(landing, ORDER_FILES)
    stream_daily_sales(spark, landing, t, lake, ck, max_files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, read_daily_sales(spark, lake).collect()))
    assert got == sorted(map(tuple, daily_sales(read_fact(spark, lake)).collect()))


def test_sales_catch_up_after_a_stop_between_merge_and_mart(spark, scratch):
    t = shop(spark)
    landing, lake, ck = (os.path.join(scratch, p) for p in ("landing", "lake", "ck"))
    land(landing, [r for r in ORDER_FILES if r[9] < dt.date(2026, 1, 3)])
    stream_daily_sales(spark, landing, t, lake, ck).awaitTermination()
    # The file that moves order 200 to another day is merged, but the mart is not updated.
    land(landing, [r for r in ORDER_FILES if r[9] == dt.date(2026, 1, 3)])
    ingest_orders(spark, landing, t, lake, ck).awaitTermination()
    expected = sorted(map(tuple, daily_sales(read_fact(spark, lake)).collect()))
    assert sorted(map(tuple, read_daily_sales(spark, lake).collect())) != expected
    for _ in range(2):
        update_daily_sales(spark, lake)
        assert sorted(map(tuple, read_daily_sales(spark, lake).collect())) == expected


def test_event_stream_dedup_matches_batch(spark, scratch):
    landing = os.path.join(scratch, "events")
    os.makedirs(landing)
    ts = dt.datetime(2026, 1, 1, 10, 0, 0, 123456, tzinfo=dt.timezone.utc)
    files = {
        "events_2026-01-01.csv": [(1, ts, 5, "s1", "page_view", None, "web", '{"page":"/"}'),
                                  (2, ts, None, "s2", "SEARCH", None, None, None),
                                  (2, ts + dt.timedelta(seconds=5), None, "s2", "search", None, "web", '{"q":"a,b"}')],
        "events_2026-01-02.csv": [(1, ts, 5, "s1", "page_view", None, "web", '{"page":"/"}'),
                                  (2, ts, 9007199254740993, "s2", "search", None, "web", "resent"),
                                  (3, ts, 9007199254740993, "s3", "purchase", 10, "ios", '{"cart":[1,2')],
        "events_2026-01-03.csv": [(3, ts - dt.timedelta(days=1), None, "s3", "purchase", 10, "ios", "late copy")],
    }
    for i, (name, rows) in enumerate(sorted(files.items())):
        path = os.path.join(landing, name)
        with open(path, "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(["event_id", "event_ts", "customer_id", "session_id", "event_type", "product_id", "device",
                        "props"])
            for r in rows:
                w.writerow(["" if v is None else (v.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"
                                                  if isinstance(v, dt.datetime) else v) for v in r])
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    out = os.path.join(scratch, "out")
    start_event_dedup(spark, landing, out, os.path.join(scratch, "ck"), max_files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, read_events(spark, out).collect()), key=lambda r: r[0])
    schema = ("event_id bigint, event_ts timestamp, customer_id bigint, session_id string, event_type string, "
              "product_id bigint, device string, props string, source_file string")
    everything = spark.createDataFrame([(*r, n) for n, rows in files.items() for r in rows], schema)
    expected = sorted(map(tuple, dedup_events(everything).collect()), key=lambda r: r[0])
    assert [r[0] for r in got] == [1, 2, 3]
    assert got == expected
    assert got[1][4] == "SEARCH" and got[2][8] == "events_2026-01-02.csv"

    # a restart picks up a later file: the resent event 1 is not emitted again, event 4 is
    path = os.path.join(landing, "events_2026-01-04.csv")
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(["event_id", "event_ts", "customer_id", "session_id", "event_type", "product_id", "device",
                    "props"])
        w.writerow([1, "2026-01-01T09:00:00.000000Z", 5, "s1", "page_view", "", "web", "resent"])
        w.writerow([4, "2026-01-04T09:00:00.000000Z", 8, "s4", "search", "", "android", ""])
    os.utime(path, (1_700_000_000 + 600, 1_700_000_000 + 600))
    start_event_dedup(spark, landing, out, os.path.join(scratch, "ck"), max_files_per_trigger=1).awaitTermination()
    after = sorted(map(tuple, read_events(spark, out).collect()), key=lambda r: r[0])
    assert [r[0] for r in after] == [1, 2, 3, 4]
    assert after[:3] == got
