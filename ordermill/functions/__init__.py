"""Column expressions built from Spark's built-in functions (no Python UDFs)."""

from ordermill.functions.money import mean_money, round_money, sum_money, to_money
from ordermill.functions.ordering import first_per_key, nulls_last, rank_within_key
from ordermill.functions.parse import parse_decimal, parse_iso_date, parse_truncated_int, strip_space

__all__ = [
    "first_per_key", "mean_money", "nulls_last", "parse_decimal", "parse_iso_date",
    "parse_truncated_int", "rank_within_key", "round_money", "strip_space", "sum_money", "to_money",
]
