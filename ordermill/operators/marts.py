"""The three marts over the order fact, plus an approximate and a reconciling view.

Every mart aggregates the fact first (map-side partial aggregation collapses
hot keys such as a wholesale customer or a best-selling product before the
shuffle) and only then joins the small aggregate to a dimension.  Money is
summed exactly as decimals and rounded half away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.money import mean_money, round_money, sum_huge, sum_money, to_money, total_money


def daily_sales(fact: DataFrame) -> DataFrame:
    """Per order date: distinct orders, units, gross, discounts and net sales."""
    return (
        fact.groupBy("order_date")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("quantity").cast("bigint").alias("total_units"),
            total_money("gross_amount").alias("gross_sales"),
            total_money("discount").alias("total_discount"),
            total_money("net_amount").alias("net_sales"),
        )
        .orderBy("order_date")
    )


def daily_sales_approx(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily sales with a HyperLogLog++ estimate of distinct orders.

    The estimate avoids the distinct shuffle on (order_date, order_id): each
    task keeps a fixed-size sketch per day, so the aggregate shuffles only
    sketches.  With ``rsd=0.01`` the estimate is well inside 5% of the exact count.
    """
    return (
        fact.groupBy("order_date")
        .agg(
            F.approx_count_distinct("order_id", rsd).cast("bigint").alias("approx_orders"),
            F.sum("quantity").cast("bigint").alias("total_units"),
            total_money("gross_amount").alias("gross_sales"),
            total_money("discount").alias("total_discount"),
            total_money("net_amount").alias("net_sales"),
        )
        .orderBy("order_date")
    )


def product_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue product with sales, at the catalogue's current cost.

    profit = Σ (net − quantity × cost) over rows where that term is defined.
    Since cost is one value per product, the fact is pre-aggregated to
    Σ net and Σ quantity over rows with a net amount, then joined to the
    dimension, which gives the same exact sum.
    """
    has_net = F.col("net_amount").isNotNull() & F.col("quantity").isNotNull()
    per_product = fact.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        total_money("gross_amount").alias("gross_sales"),
        total_money("discount").alias("discounts"),
        total_money("net_amount").alias("net_sales"),
        sum_money(F.when(has_net, F.col("net_amount"))).alias("__net"),
        sum_huge("net_amount").alias("__huge"),
        F.sum(F.when(has_net, F.col("quantity"))).cast("decimal(38,0)").alias("__units_with_net"),
        F.count_if(has_net).alias("__rows_with_net"),
    )
    joined = products.select("product_id", "product_name", "category", "subcategory", "cost").join(
        per_product, "product_id", "inner")
    profit = F.when(
        (F.col("__rows_with_net") > 0) & F.col("cost").isNotNull(),
        F.coalesce("__net", F.lit(0)) - F.col("__units_with_net") * to_money("cost"),
    )
    return joined.select(
        "product_id", "product_name", "category", "subcategory", "total_orders", "units_sold",
        "gross_sales", "discounts", "net_sales",
        F.when(F.col("cost").isNotNull(), round_money(profit, F.col("__huge"))).alias("profit"),
    )


def customer_360(customers: DataFrame, fact: DataFrame, unique_orders: bool = False) -> DataFrame:
    """Every customer of the dimension with order measures (0 / NULL without orders).

    Aggregating before the join is valid because dimension keys are unique,
    and it means the wholesale account reaches the join as a single row.
    With ``unique_orders`` the fact holds each order of a customer once, so
    orders are counted without grouping the rows by order first.
    """
    orders = F.count("order_id") if unique_orders else F.count_distinct("order_id")
    per_customer = fact.groupBy("customer_id").agg(
        orders.alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        total_money("net_amount").alias("total_spend"),
        mean_money("net_amount").alias("average_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    joined = customers.join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id", "name", "age", "city", "signup_date",
        F.coalesce("total_orders", F.lit(0).cast("bigint")).alias("total_orders"),
        F.coalesce("total_units", F.lit(0).cast("bigint")).alias("total_units"),
        F.coalesce("total_spend", F.lit(0.0)).alias("total_spend"),
        F.coalesce("average_order_value", F.lit(0.0)).alias("average_order_value"),
        "first_order_date",
        "last_order_date",
    )


def mart_reconciliation(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    process_date: dt.date,
) -> DataFrame:
    """One row: net totals of the fact and of each mart, and rows each mart leaves out.

    The marts' totals are sums of per-group rounded net amounts, so one
    aggregate sums the fact by order date, by product and by customer.  The
    dimensions' ids take part in it as rows without orders and mark their
    groups as known, so no row of a best seller or a large customer is joined.
    """
    def ids(dimension: DataFrame, mart: str, key: str) -> DataFrame:
        return dimension.select(F.lit(mart).alias("mart"), F.col(key).cast("bigint").alias("key"),
                                F.lit(None).cast("double").alias("net_amount"), F.lit(0).alias("rows"),
                                F.lit(True).alias("known"))

    keys = {"date": F.unix_date("order_date"), "product": F.col("product_id"), "customer": F.col("customer_id")}
    sold = fact.select(F.inline(F.array(*(
        F.struct(F.lit(mart).alias("mart"), key.cast("bigint").alias("key")) for mart, key in keys.items()))),
        "net_amount", F.lit(1).alias("rows"), F.lit(False).alias("known"))
    groups = (sold.unionByName(ids(products, "product", "product_id")).unionByName(ids(customers, "customer", "customer_id"))
              .groupBy("mart", "key")
              .agg(sum_money("net_amount").alias("net"), sum_huge("net_amount").alias("huge"),
                   F.sum("rows").alias("rows"), F.max("known").alias("known")))
    by_date, by_product, by_customer = (F.col("mart") == mart for mart in keys)
    rounded = F.round(F.col("net"), 2)

    def total(groups_of_mart, net):
        return round_money(F.sum(F.when(groups_of_mart, net)), F.sum(F.when(groups_of_mart, F.col("huge"))))

    return groups.agg(
        total(by_date, F.col("net")).alias("fact_net"),
        total(by_date, rounded).alias("daily_net"),
        total(by_product & F.col("known"), rounded).alias("product_net"),
        total(by_customer & F.col("known"), rounded).alias("customer_net"),
        F.coalesce(F.sum(F.when(by_product & ~F.col("known"), F.col("rows"))), F.lit(0)).cast("bigint").alias(
            "rows_without_product"),
        F.coalesce(F.sum(F.when(by_customer & ~F.col("known"), F.col("rows"))), F.lit(0)).cast("bigint").alias(
            "rows_without_customer"),
    ).select(F.lit(process_date).alias("process_date"), "*")


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Retention: customers by the month of their first order, and what they order in later months.

    Customers' first dates are joined back rather than read through a window,
    so that the rows of one very large customer can be split over tasks.
    """
    first = fact.groupBy("customer_id").agg(F.trunc(F.min("order_date"), "month").alias("cohort_month"))
    months = F.months_between(F.trunc("order_date", "month"), "cohort_month").cast("int")
    active = (fact.join(first, "customer_id").groupBy("cohort_month", months.alias("month_number")).agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count_distinct("order_id").alias("total_orders"),
        total_money("net_amount").alias("net_sales")))
    # All customers of a cohort are active in its first month.
    everyone = F.max(F.when(F.col("month_number") == 0, F.col("active_customers")))
    return active.select("cohort_month", "month_number",
                         everyone.over(Window.partitionBy("cohort_month")).alias("cohort_customers"),
                         "active_customers", "total_orders", "net_sales")


def product_profit_by_month(fact: DataFrame, costs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Monthly units, net sales and profit per product, at the cost valid when each order was placed.

    ``snapshots`` maps each order date to the date of its catalogue snapshot;
    ``costs`` holds one row per product and snapshot.  Sales are summed per
    product, month and snapshot before they meet the costs, so a best seller is
    a few rows by then.
    """
    has_net = F.col("net_amount").isNotNull() & F.col("quantity").isNotNull()
    # One row per day of the calendar.
    dated = fact.join(F.broadcast(snapshots), "order_date", "left")
    sold = dated.groupBy("product_id", F.trunc("order_date", "month").alias("order_month"), "snapshot_date").agg(
        F.sum("quantity").alias("units"), sum_money("net_amount").alias("net"), sum_huge("net_amount").alias("huge"),
        sum_money(F.when(has_net, F.col("net_amount"))).alias("costed_net"),
        F.sum(F.when(has_net, F.col("quantity"))).cast("decimal(38,0)").alias("costed_units"),
        F.count(F.lit(1)).alias("rows"))
    known = F.col("cost").isNotNull()
    profit = F.coalesce("costed_net", F.lit(0)) - F.col("costed_units") * to_money("cost")
    return (sold.join(costs, ["product_id", "snapshot_date"], "left")
            .groupBy("product_id", "order_month")
            .agg(F.sum("units").cast("bigint").alias("units_sold"),
                 round_money(F.sum("net"), F.sum("huge")).alias("net_sales"),
                 round_money(F.sum(profit), F.sum(F.when(known, F.col("huge")))).alias("profit"),
                 F.coalesce(F.sum(F.when(~known, F.col("rows"))), F.lit(0)).cast("bigint").alias("uncosted_rows")))


def also_bought(fact: DataFrame, products: DataFrame, count: int = 10, share: int = 500) -> DataFrame:
    """For each catalogue product, the ``count`` others whose buyers overlap most with its own.

    Similarity is the number of common buyers over the number of customers who
    bought either.  The pairs of a customer with many products are dealt to
    several tasks, one for each ``share`` of the products, and counted partly
    before they are shuffled.
    """
    bought = fact.join(products.select("product_id"), "product_id", "left_semi").select(
        "customer_id", "product_id").distinct()
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    parts = bought.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / share).cast("int").alias("parts"))
    held = bought.join(parts, "customer_id")
    left = held.select("customer_id", "product_id", F.pmod(F.hash("product_id"), "parts").alias("part"))
    right = held.select("customer_id", F.col("product_id").alias("other_id"),
                        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    shared = (left.join(right, ["customer_id", "part"]).filter("product_id < other_id")
              .groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("shared_customers")))
    either = F.col("buyers") + F.col("other_buyers") - F.col("shared_customers")
    others = buyers.select(F.col("product_id").alias("other_id"), F.col("buyers").alias("other_buyers"))
    rated = shared.join(buyers, "product_id").join(others, "other_id").withColumn(
        "similarity", F.col("shared_customers") / either)
    columns = ["shared_customers", "similarity"]
    # Both directions come from one pass over the counted pairs.
    both_ways = rated.select(*columns, F.inline(F.array(
        F.struct("product_id", F.col("other_id").alias("related_product_id")),
        F.struct(F.col("other_id").alias("product_id"), F.col("product_id").alias("related_product_id")))))
    best_first = Window.partitionBy("product_id").orderBy(F.col("similarity").desc(), "related_product_id")
    return both_ways.withColumn("position", F.row_number().over(best_first)).filter(
        F.col("position") <= count).select("product_id", "position", "related_product_id", *columns)


def sales_changes(staged: DataFrame) -> DataFrame:
    """What each day's merge changed in the daily sales: one row per ``process_date`` and order date.

    ``staged`` holds the rows of all merged days.  A merge brings a day's rows
    and takes those with the same key pair that the latest day before it
    brought.  An order counts once per order date, however many customers hold it.
    """
    keys = Window.partitionBy("order_id", "customer_id").orderBy("process_date")
    values = ["order_date", "quantity", "gross_amount", "discount", "net_amount"]
    brought = staged.select("order_id", "process_date", F.struct(*values).alias("new"),
                            F.lag(F.struct(*values)).over(keys).alias("old"))
    moves = brought.select("order_id", "process_date", F.inline(F.array(
        F.struct(F.lit(1).alias("sign"), "new.*"), F.struct(F.lit(-1).alias("sign"), "old.*")))).filter(
            "order_date IS NOT NULL")

    def change(column, total=sum_money):
        return total(F.col("sign") * F.col(column))

    by_order = moves.groupBy("order_date", "process_date", "order_id").agg(
        F.sum("sign").alias("rows"), F.sum(F.col("sign") * F.col("quantity")).alias("units"),
        *(change(c).alias(c) for c in values[2:]), *(change(c, sum_huge).alias(f"huge_{c}") for c in values[2:]))
    in_order = Window.partitionBy("order_date", "order_id").orderBy("process_date")
    after = F.sum("rows").over(in_order)
    counted = by_order.withColumn("orders", (after > 0).cast("int") - (after - F.col("rows") > 0).cast("int"))
    days = counted.groupBy("process_date", "order_date").agg(
        F.sum("orders").alias("orders_change"), F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units_change"),
        F.sum("rows").alias("rows"),
        *(F.coalesce(round_money(F.sum(c), F.sum(f"huge_{c}")), F.lit(0.0)).alias(name) for c, name in zip(
            values[2:], ("gross_change", "discount_change", "net_change"))))
    # One row per merge that touched the date.
    before = Window.partitionBy("order_date").orderBy("process_date").rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumn("restated", F.coalesce(F.sum("rows").over(before), F.lit(0)) > 0).drop("rows")
