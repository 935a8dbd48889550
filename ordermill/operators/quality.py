"""Quality rules: tag each row with every rule it breaks, then split.

A rule is a ``(code, predicate)`` pair of plain Column expressions, so tagging
stays inside whole-stage codegen.  The codes of the broken rules are joined
by ", " in rule order; a row breaking none gets the empty string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.schemas import FACT_COLUMNS, REASON_SEPARATOR

Rule = tuple[str, Column]


def default_rules(has_rank: bool = False) -> list[Rule]:
    """The load's seven rules.  A NULL quantity or price breaks none of them."""
    return [
        ("NULL_ORDER_ID", F.col("order_id").isNull()),
        ("NULL_CUSTOMER_ID", F.col("customer_id").isNull()),
        ("NULL_PRODUCT_ID", F.col("product_id").isNull()),
        ("NULL_ORDER_DATE", F.col("order_date").isNull()),
        ("INVALID_QUANTITY", F.col("quantity") <= 0),
        ("INVALID_PRICE", F.col("price") <= 0),
        ("DUPLICATE_ORDER_ID", F.col("duplicate_rank") > 1 if has_rank else F.lit(False)),
    ]


def strict_rules() -> list[Rule]:
    """Stricter rules: NULL measures fail, and so do ids unknown to the dimensions.

    Expects ``duplicate_rank``, ``known_customer`` and ``known_product`` columns.
    """
    return [
        ("NULL_ORDER_ID", F.col("order_id").isNull()),
        ("NULL_CUSTOMER_ID", F.col("customer_id").isNull()),
        ("NULL_PRODUCT_ID", F.col("product_id").isNull()),
        ("NULL_ORDER_DATE", F.col("order_date").isNull()),
        ("INVALID_QUANTITY", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
        ("INVALID_PRICE", F.col("price").isNull() | (F.col("price") <= 0)),
        ("DUPLICATE_ORDER_ID", F.coalesce(F.col("duplicate_rank") > 1, F.lit(False))),
        ("UNKNOWN_CUSTOMER_ID", F.col("customer_id").isNotNull() & ~F.col("known_customer")),
        ("UNKNOWN_PRODUCT_ID", F.col("product_id").isNotNull() & ~F.col("known_product")),
    ]


def rejection_reason(rules: Sequence[Rule]) -> Column:
    """Codes of the broken rules joined in rule order; "" when none apply."""
    return F.concat_ws(REASON_SEPARATOR, *[F.when(pred, F.lit(code)) for code, pred in rules])


def tag_violations(rows: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    if rules is None:
        rules = default_rules("duplicate_rank" in rows.columns)
    return rows.withColumn("rejection_reason", rejection_reason(rules))


def valid_rows(tagged: DataFrame) -> DataFrame:
    """Rows breaking no rule, without the reason column."""
    return tagged.filter(F.col("rejection_reason") == "").drop("rejection_reason")


def rejected_rows(tagged: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, with the reason."""
    return tagged.filter(F.col("rejection_reason") != "")


def row_counts() -> list[Column]:
    """Aggregates that count all, valid and rejected rows."""
    return [
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col("rejection_reason") == "").alias("valid_count"),
        F.count_if(F.col("rejection_reason") != "").alias("rejected_count"),
    ]


def quality_counts(tagged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """total, valid and rejected counts in one pass (per ``by`` group)."""
    return tagged.groupBy(*by).agg(*row_counts()) if by else tagged.agg(*row_counts())


def rule_counts(tagged: DataFrame, codes: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """How many rows broke each rule, one row per group and rule that fired.

    Each row is split into its codes with ``explode(split(...))`` and counted
    with a partial aggregate, so no group is gathered in one place.
    """
    exploded = tagged.filter(F.col("rejection_reason") != "").select(
        *by, F.explode(F.split("rejection_reason", REASON_SEPARATOR)).alias("rule")
    )
    known = exploded.filter(F.col("rule").isin(list(codes)))
    return known.groupBy(*by, "rule").agg(F.count(F.lit(1)).alias("row_count"))


def reject_sample(rejected: DataFrame, n: int = 20) -> DataFrame:
    """A preview of the rejects: the first ``n`` by order_id, as printed in the run log."""
    return (
        rejected.select("order_id", "quantity", "price", "customer_id", "product_id",
                        "order_date", "rejection_reason")
        .orderBy(F.col("order_id").asc_nulls_last())
        .limit(n)
    )


def require_rows(df: DataFrame, message: str) -> None:
    """Raise ``RuntimeError`` when ``df`` has no row (reads at most one row)."""
    if df.isEmpty():
        raise RuntimeError(message)


FACT_WITH_REASON = [*FACT_COLUMNS, "rejection_reason"]
