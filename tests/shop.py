"""A tiny made-up shop feed for tests, with the defects the real feeds have."""

from __future__ import annotations

import datetime as dt

from ordermill.sources.feeds import ShopTables

D = dt.date
T = dt.datetime

CUSTOMER_SNAPSHOTS = [
    # customer_id, name, age, city, signup_date, snapshot_date
    (1, "Ana", 30, "Lisboa", D(2025, 1, 1), D(2026, 1, 1)),
    (1, "Ana", 30, "Lisboa", D(2025, 1, 1), D(2026, 1, 1)),      # exact repeat
    (2, "Bo", None, "oslo ", D(2025, 2, 1), D(2026, 1, 1)),
    (2, "Bo", 41, "Oslo", D(2025, 2, 1), D(2026, 1, 1)),          # conflicting repeat
    (None, "Nobody", 50, "X", None, D(2026, 1, 1)),               # NULL id
    (1, "Ana", 31, "Porto", D(2025, 1, 1), D(2026, 1, 3)),
    (2, "Bo", 41, "Oslo", D(2025, 2, 1), D(2026, 1, 3)),
    (3, "Cé", 22, None, D(2026, 1, 2), D(2026, 1, 3)),
    (9, "Future", 60, "Z", D(2026, 1, 1), D(2026, 2, 1)),          # after the period
]
PRODUCT_SNAPSHOTS = [
    # product_id, product_name, category, subcategory, price, cost, snapshot_date
    (10, "Mug", "home", "kitchen", 5.0, 2.0, D(2026, 1, 2)),
    (10, "Mug", "home", "kitchen", 6.0, 2.0, D(2026, 1, 2)),      # conflicting repeat
    (11, "Pen", "office ", None, 1.5, None, D(2026, 1, 2)),
    (None, "?", "x", "y", 1.0, 1.0, D(2026, 1, 2)),
    (10, "Mug", "home", "kitchen", 6.0, 2.5, D(2026, 1, 3)),
    (11, "Pen", "office ", None, 1.5, None, D(2026, 1, 3)),
]


def _file(day: D, rows, arrived: T, name: str | None = None):
    source = name or f"orders_{day.isoformat()}.csv"
    return [(*r, source, day, arrived) for r in rows]


ORDER_FILES = (
    # order_id, customer_id, product_id, order_date, quantity, price, discount, payment_method
    _file(D(2026, 1, 1), [
        (100, 1, 10, "2026-01-01", "1", "5.00", "0", "card"),       # day without product snapshot
    ], T(2026, 1, 2, 3))
    + _file(D(2026, 1, 2), [
        (200, 1, 10, "2026-01-02", "2", "5.00", "", "card"),
        (200, 1, 10, "2026-01-02", "2", "5.00", "", "card"),        # exact repeat
        (201, 2, 11, " 2026-01-02 ", "3.7", "1.50", "0.25", "wallet"),
        (202, 2, 10, "not-a-date", "1", "5.00", "0", "cash"),
        (203, None, 10, "2026-01-02", "1", "5.00", "0", "card"),
        (204, 1, 10, "2026-01-02", "0", "5.00", "0", "card"),
        (205, 1, 10, "2026-01-02", "", "N/A", "n/a", "card"),      # NULL measures pass
        (206, 1, 99, "2026-01-02", "1", "-5.00", "1", "card"),
        (None, 1, 10, "2026-01-02", "1", "5.00", "0", "card"),      # NULL order id
        (207, 2, 11, "2026/01/02", "two", "1.50", "0", "Card"),
    ], T(2026, 1, 3, 2))
    + _file(D(2026, 1, 2), [
        (200, 1, 10, "2026-01-02", "9", "5.00", "", "card"),
    ], T(2026, 1, 3, 2), name="orders_2026-01-02.csv.bak")       # backup copy, never read
    + _file(D(2026, 1, 3), [
        (200, 1, 10, "2026-01-01", "3", "6.00", "1.00", "card"),    # resend moves the date
        (201, 3, 11, "2026-01-03", "1", "1.50", "0", "cash"),       # resend under another customer
        (204, 1, 10, "2026-01-02", "-1", "5.00", "0", "card"),      # rejected resend keeps old row
        (300, 3, 12, "2026-01-03", "1", "9.99", "20", "card"),      # unknown product, net < 0
        (301, 7, 10, "2026-01-03", "2", "6.00", "0", "transfer"),   # unknown customer
    ], T(2026, 1, 5, 1))                                            # lands late
    + _file(D(2026, 1, 4), [
        (400, 1, 10, "2026-01-04", "1", "6.00", "0", "card"),
        (201, 2, 11, "2026-01-04", "2", "1.50", "0", "wallet"),     # resend, arrives before day 3
    ], T(2026, 1, 4, 23))
)

ORDER_FILES_SCHEMA = (
    "order_id bigint, customer_id bigint, product_id bigint, order_date string, quantity string, "
    "price string, discount string, payment_method string, source_file string, file_date date, "
    "arrived_at timestamp"
)
CUSTOMER_SCHEMA = ("customer_id bigint, name string, age int, city string, signup_date date, "
                   "snapshot_date date")
PRODUCT_SCHEMA = ("product_id bigint, product_name string, category string, subcategory string, "
                  "price double, cost double, snapshot_date date")


def shop(spark, order_files=ORDER_FILES) -> ShopTables:
    return ShopTables(spark, None, {
        "order_files": spark.createDataFrame(order_files, ORDER_FILES_SCHEMA),
        "customer_snapshots": spark.createDataFrame(CUSTOMER_SNAPSHOTS, CUSTOMER_SCHEMA),
        "product_snapshots": spark.createDataFrame(PRODUCT_SNAPSHOTS, PRODUCT_SCHEMA),
    })
