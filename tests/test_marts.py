"""The newer marts against hand-computed results and brute force on a small shop."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from ordermill.operators import marts
from ordermill.plans import marts as plans
from tests.shop import ORDER_FILES, shop

D = dt.date


def test_profit_uses_the_cost_of_the_order_date(spark):
    found = {(r.product_id, r.order_month): tuple(r)[2:] for r in
             plans.product_profit_by_month(spark, shop(spark), "2026-01-04").collect()}
    # Order 200 moved to January 1st, before any catalogue; 205 has no quantity; 301 and 400 cost 2.50 a piece.
    assert found[10, D(2026, 1, 1)] == (6, 3 * 6 - 1 + 2 * 6.0 + 6.0, 2 * 3.5 + 3.5, 1)
    # The pen has no cost, product 12 is in no catalogue.
    assert found[11, D(2026, 1, 1)] == (3, 4.5, None, 2)
    assert found[12, D(2026, 1, 1)] == (1, round(9.99 - 20, 2), None, 1)


def test_recommendations_equal_brute_force(spark):
    draw = random.Random(3)
    bought = [(draw.randint(1, 25), draw.randint(1, 15)) for _ in range(120)] + [(99, p) for p in range(1, 16)]
    buyers = defaultdict(set)
    for customer, product in bought:
        if product != 15:
            buyers[product].add(customer)
    expected = []
    for p in buyers:
        rated = sorted((-len(buyers[p] & buyers[q]) / len(buyers[p] | buyers[q]), q) for q in buyers
                       if q != p and buyers[p] & buyers[q])
        expected += [(p, i, q, len(buyers[p] & buyers[q]), -s) for i, (s, q) in enumerate(rated[:10], 1)]
    fact = spark.createDataFrame(bought, "customer_id long, product_id long")
    catalogue = spark.range(1, 15).withColumnRenamed("id", "product_id")
    for share in (500, 4):
        found = marts.also_bought(fact, catalogue, share=share).collect()
        assert sorted(map(tuple, found)) == sorted(expected)


def test_recommendations_rate_each_pair_once(spark):
    fact = spark.createDataFrame([(1, 1), (1, 2)], "customer_id long, product_id long")
    plan = marts.also_bought(fact, spark.range(1, 3).withColumnRenamed("id", "product_id"))._jdf.queryExecution()
    assert "Union" not in plan.optimizedPlan().toString()


def test_changes_of_all_merges_add_up_to_the_daily_sales(spark):
    draw = random.Random(5)
    days = {D(2026, 1, 2) + dt.timedelta(i) for i in range(5)}
    orders = list(ORDER_FILES)
    for day in days:
        for order_id in draw.sample(range(900, 910), 5):  # resends that move orders between days and customers
            date = str(D(2026, 1, draw.randint(1, 6)))
            orders.append((order_id, draw.randint(1, 2), 10, date, str(draw.randint(1, 5)), "2.50", "0.25", "card",
                           f"orders_{day}.csv", day, dt.datetime(2026, 2, 1)))
    t = shop(spark, orders)
    changes = plans.daily_sales_changes(spark, t)
    for e in sorted(days):
        total = changes.filter(F.col("process_date") <= F.lit(e)).groupBy("order_date").agg(
            F.sum("orders_change"), F.sum("units_change"), F.round(F.sum("gross_change"), 2),
            F.round(F.sum("discount_change"), 2), F.round(F.sum("net_change"), 2)).collect()
        sales = plans.daily_sales(spark, t, e).fillna(0).collect()
        assert sorted(tuple(r) for r in total if r[1]) == sorted(map(tuple, sales))
    rows = {(r.process_date.day, r.order_date.day): r.restated for r in changes.collect()}
    assert not rows[2, 2] and rows[3, 2]
