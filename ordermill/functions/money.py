"""Exact money aggregation.

Amounts are stored as doubles, but summing doubles in whatever order the
shuffle delivers them makes the last bits (and so a rounding tie) depend on
partitioning.  Aggregates therefore convert each amount to a fixed-point
decimal, sum exactly, and round half away from zero to cents.  Amounts too
large for that are summed as doubles beside the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six places for amounts below 10 ** 16, and room for the sum of a trillion of them.
EXACT_LIMIT = 1e16
MONEY_TYPE = "decimal(22,6)"


def _column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_money(col: Column | str) -> Column:
    """An amount as a fixed-point decimal with six places; NULL when it is too large for one."""
    c = _column(col)
    return F.when(F.abs(c) < EXACT_LIMIT, c).cast(MONEY_TYPE)


def sum_money(col: Column | str) -> Column:
    """Exact sum of the amounts that fit a decimal; NULL when there is none."""
    return F.sum(to_money(col))


def sum_huge(col: Column | str) -> Column:
    """Sum of the amounts that don't fit a decimal; NULL when there is none."""
    c = _column(col)
    return F.sum(F.when(F.abs(c) >= EXACT_LIMIT, c))


def round_money(exact: Column, huge: Column | None = None) -> Column:
    """Round a decimal to cents, halves away from zero, and return a double; ``huge`` amounts are added to it."""
    rounded = F.round(exact, 2).cast("double")
    return rounded if huge is None else F.when(huge.isNull(), rounded).otherwise(
        huge + F.coalesce(rounded, F.lit(0.0)))


def total_money(col: Column | str) -> Column:
    """The sum of all amounts, rounded to cents; NULL when every value is NULL."""
    return round_money(sum_money(col), sum_huge(col))


def mean_money(col: Column | str) -> Column:
    """Mean of the non-NULL amounts, rounded to cents with halves away from zero.

    Computed from the exact sum and count with integer arithmetic in units of
    a millionth, so that a mean landing exactly on half a cent rounds the same
    way however many rows there are.  NULL when there is no value.
    """
    units = (sum_money(col) * F.lit(1_000_000)).cast("decimal(38,0)")
    n = F.count(_column(col)).cast("decimal(38,0)")
    a = F.abs(units) * 2 + n * 10_000
    b = n * 20_000
    # (a - a mod b) / b is an exact integer division, so no rounding creeps in.
    cents = F.signum(units) * ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    exact = F.when(n > 0, (cents / F.lit(100.0)).cast("double"))
    return F.when(sum_huge(col).isNull(), exact).otherwise(total_money(col) / F.count(_column(col)))
