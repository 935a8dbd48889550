import datetime as dt

from pyspark.sql import functions as F

from ordermill.functions.money import mean_money, round_money, sum_money
from ordermill.functions.ordering import first_per_key
from ordermill.functions.parse import parse_decimal, parse_iso_date, parse_truncated_int


def test_parsing_bad_text_becomes_null(spark):
    rows = [(" 2026-01-02 ", "2.7", " 5.50 "), ("2026/01/02", "-2.7", "N/A"), ("2026-02-30", "two", ""),
            ("not-a-date", "99999999999", "1e5"), (None, "+3", "-1.25"), ("2026-1-2", " 007 ", ".5"),
            ("\t2026-03-04\n", "3.", "7")]
    df = spark.createDataFrame(rows, "d string, q string, p string").select(
        parse_iso_date("d").alias("d"), parse_truncated_int("q").alias("q"), parse_decimal("p").alias("p"))
    got = [tuple(r) for r in df.collect()]
    assert got == [
        (dt.date(2026, 1, 2), 2, 5.5),
        (None, -2, None),
        (None, None, None),
        (None, None, None),
        (None, 3, -1.25),
        (None, 7, None),
        (dt.date(2026, 3, 4), None, 7.0),
    ]


def test_only_ascii_white_space_around_a_value_goes(spark):
    rows = [("\v\f\r\n\t 0000-01-01 \t",), ("\u00a02026-01-02",), ("2026-01-02\u0085",), ("9999-12-31\r\n",), ("2026 -01-02",)]
    got = [r.d for r in spark.createDataFrame(rows, "d string").select(parse_iso_date("d").cast("string").alias("d")).collect()]
    assert got == ["0000-01-01", None, None, "9999-12-31", None]


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("a", 1.005), ("b", -1.005), ("c", 0.125), ("c", None)], "k string, x double")
    got = {r["k"]: r["s"] for r in df.groupBy("k").agg(round_money(sum_money("x")).alias("s")).collect()}
    assert got == {"a": 1.01, "b": -1.01, "c": 0.13}


def test_mean_money_is_exact_on_half_cents(spark):
    # 10.00 and 10.01 average to 10.005, which must round up however it is summed.
    rows = [("a", 10.00), ("a", 10.01), ("b", -10.00), ("b", -10.01), ("c", None), ("d", 1.0), ("d", None)]
    df = spark.createDataFrame(rows, "k string, x double").repartition(3)
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(mean_money("x").alias("m")).collect()}
    assert got == {"a": 10.01, "b": -10.01, "c": None, "d": 1.0}


def test_mean_money_many_rows_near_a_tie(spark):
    # 20,001 rows of 0.01 and one of 0.0 average 0.0099995..., which rounds to 0.01.
    df = spark.range(20001).select(F.lit(0.01).alias("x")).union(spark.createDataFrame([(0.0,)], "x double"))
    assert df.agg(mean_money("x").alias("m")).first()["m"] == 0.01


def test_first_per_key_nulls_last_and_code_point_order(spark):
    rows = [(1, None, 1), (1, "b", 2), (1, "B", 3), (2, None, 4), (2, None, 5), (3, "é", 6), (3, "z", 7)]
    df = spark.createDataFrame(rows, "k int, s string, v int")
    got = {r["k"]: (r["s"], r["v"]) for r in first_per_key(df, ["k"], ["s", "v"]).collect()}
    assert got == {1: ("B", 3), 2: (None, 4), 3: ("z", 7)}
