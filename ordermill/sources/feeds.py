"""Access to the shop's input tables.

Two layouts are supported:

* a folder of parquet tables (``order_files.parquet``, ``customer_snapshots.parquet``,
  ``product_snapshots.parquet``, ``event_log.parquet``, ``segment_models.parquet``),
  the layout of a lake that already collected the feeds; and
* raw CSV drops (``customers_YYYY-MM-DD.csv``, ``products_YYYY-MM-DD.csv``,
  ``orders_YYYY-MM-DD.csv``, ``events_*.csv``), which :mod:`ordermill.sources.csv_feeds`
  turns into the same tables, taking each row's file name and arrival time from
  the file itself.

All jobs take a :class:`ShopTables`, so they run unchanged on either layout.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def as_date(value: str | dt.date | None) -> dt.date | None:
    """Accept a date or ISO text; ``None`` stays ``None``."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass
class ShopTables:
    """Lazily loaded input tables, by name."""

    spark: SparkSession
    folder: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    scalars: dict = field(default_factory=dict)

    def scalar(self, key, compute):
        """A small value derived from the tables (a date bound, say), computed once."""
        if key not in self.scalars:
            self.scalars[key] = compute()
        return self.scalars[key]

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.folder is None:
            raise ValueError(f"no folder and no table given for {name!r}")
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def with_table(self, name: str, df: DataFrame) -> ShopTables:
        return ShopTables(self.spark, self.folder, {**self.overrides, name: df})

    @property
    def order_files(self) -> DataFrame:
        return self.table("order_files")

    @property
    def customer_snapshots(self) -> DataFrame:
        return self.table("customer_snapshots")

    @property
    def product_snapshots(self) -> DataFrame:
        return self.table("product_snapshots")

    @property
    def event_log(self) -> DataFrame:
        return self.table("event_log")

    @property
    def segment_models(self) -> DataFrame:
        return self.table("segment_models")
