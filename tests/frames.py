"""Helpers to compare a Spark result with a DuckDB result."""

from __future__ import annotations

import glob
import math
import os

import duckdb

# Columns whose value is a run's wall-clock time and so cannot be predicted.
OPEN_COLUMNS = {"etl_loaded_at"}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "as_tuple"):
        v = float(v)
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def compare(spark_df, con, sql: str, ignore=OPEN_COLUMNS, float_tol: float = 1e-6) -> str | None:
    """None when equal as multisets of rows (floats within ``float_tol``), else a message."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = [dict(zip(names, r)) for r in cur.fetchall()]
    got_cols = [c for c in spark_df.columns if c not in ignore]
    exp_cols = [c for c in names if c not in ignore]
    if got_cols != exp_cols:
        return f"columns differ: {got_cols} vs {exp_cols}"
    got = rows_of([r.asDict() for r in spark_df.select(*got_cols).collect()], got_cols)
    exp = rows_of(expected, exp_cols)
    if len(got) != len(exp):
        return f"row counts differ: {len(got)} vs {len(exp)}"
    for g, e in zip(got, exp):
        for col, a, b in zip(got_cols, g, e):
            if isinstance(a, float) and isinstance(b, (float, int)):
                if abs(a - b) > float_tol * max(1.0, abs(b)):
                    return f"{col}: {a} vs {b} in {g} / {e}"
            elif a != b:
                return f"{col}: {a!r} vs {b!r} in {g} / {e}"
    return None
