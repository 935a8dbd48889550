"""Property checks against plain-Python statements of the same rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermill.functions.parse import parse_decimal, parse_iso_date, parse_truncated_int
from ordermill.operators.upsert import latest_per_key, upsert

WS = " \t\n\r\f\x0b"
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def py_int(s):
    if s is None:
        return None
    t = s.strip(WS)
    if not NUMBER.fullmatch(t):
        return None
    v = int(re.match(r"[+-]?[0-9]+", t).group(0))
    return v if -2**31 <= v < 2**31 else None


def py_decimal(s):
    if s is None:
        return None
    t = s.strip(WS)
    return float(t) if NUMBER.fullmatch(t) else None


def py_date(s):
    if s is None:
        return None
    t = s.strip(WS)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.-+ /\tax", max_size=12),
    st.from_regex(r"\s?[+-]?[0-9]{1,12}(\.[0-9]{1,3})?\s?", fullmatch=True),
    st.dates(min_value=dt.date(1000, 1, 1)).map(lambda d: f" {d.isoformat()} "),
    st.from_regex(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fullmatch=True),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=60))
def test_parsers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string").select(
        "s", parse_truncated_int("s").alias("i"), parse_decimal("s").alias("d"), parse_iso_date("s").alias("t"))
    for r in df.collect():
        assert r["i"] == py_int(r["s"]), r["s"]
        assert r["d"] == py_decimal(r["s"]), r["s"]
        assert r["t"] == py_date(r["s"]), r["s"]


rows = st.lists(st.tuples(st.integers(1, 6), st.integers(1, 3), st.integers(0, 9)), max_size=12)


def unique(rs):
    seen = {}
    for o, c, v in rs:
        seen[(o, c)] = v
    return [(o, c, v) for (o, c), v in seen.items()]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows, rows, rows)
def test_sequential_merges_collapse_to_one(spark, t, s1, s2):
    schema = "order_id bigint, customer_id bigint, v int"
    keys = ["order_id", "customer_id"]
    target = spark.createDataFrame(unique(t), schema)
    first = spark.createDataFrame(unique(s1), schema)
    second = spark.createDataFrame(unique(s2), schema)
    step_by_step = upsert(upsert(target, first, keys), second, keys)
    both = first.withColumn("batch", F.lit(1)).unionByName(second.withColumn("batch", F.lit(2)))
    collapsed = upsert(target, latest_per_key(both, keys, [F.col("batch").desc()]).drop("batch"), keys)
    assert sorted(map(tuple, step_by_step.collect())) == sorted(map(tuple, collapsed.collect()))
