"""As-of choice of a full snapshot: the newest one dated on or before a run date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.sources.feeds import as_date


def latest_snapshot_date(snapshots: DataFrame, d: str | dt.date) -> dt.date | None:
    """The greatest ``snapshot_date`` on or before ``d``, or ``None``.

    Reads only the ``snapshot_date`` column with the bound pushed into the scan
    (on a lake partitioned by snapshot date this is a listing, not a scan).
    """
    row = (
        snapshots.select("snapshot_date")
        .filter(F.col("snapshot_date") <= F.lit(as_date(d)))
        .agg(F.max("snapshot_date").alias("s"))
        .first()
    )
    return row["s"] if row else None


def snapshot_as_of(
    snapshots: DataFrame, d: str | dt.date, columns: Sequence[str] | None = None
) -> DataFrame:
    """Every row of the snapshot a run for ``d`` reads, as delivered.

    A snapshot dated after ``d`` is never chosen.  With no snapshot on or
    before ``d`` the result is empty; callers that need one should check
    :func:`latest_snapshot_date` and fail.
    """
    chosen = latest_snapshot_date(snapshots, d)
    cols = list(columns) if columns is not None else [c for c in snapshots.columns if c != "snapshot_date"]
    if chosen is None:
        return snapshots.filter(F.lit(False)).select(*cols)
    return snapshots.filter(F.col("snapshot_date") == F.lit(chosen)).select(*cols)


def snapshot_dates(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshot dates (a handful per year, whatever the row count)."""
    return snapshots.select("snapshot_date").distinct()
