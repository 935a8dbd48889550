"""The order fact, stored by order month so that a merge rewrites only the months it touches.

Layout under the table's root::

    data/<merge>/order_month=<m>/   the rows of one month, as one merge left them
    version=<n>/                    a manifest: which folder holds each month

A merge writes new folders for the months it touches, then a manifest that
names them beside the untouched months' old folders.  The manifest's commit
switches readers from the old fact to the new one as a whole; a merge that
stops before it leaves the fact as it was.  Older versions stay readable as
long as their manifest and folders are kept.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.operators.upsert import DuplicateKeyError, latest_per_key, upsert
from ordermill.schemas import FACT_COLUMNS, FACT_KEYS
from ordermill.sinks.tables import committed_versions, delete_path

FACT_SCHEMA = (
    "order_id bigint, customer_id bigint, product_id bigint, order_date date, quantity int, "
    "price double, discount double, gross_amount double, net_amount double, payment_method string, "
    "etl_loaded_at timestamp"
)
# The keys of so many staged rows fit every task's memory, so that the fact need not be shuffled to meet them.
BROADCAST_ROWS = 2_000_000
MANIFEST_SCHEMA = (
    "process_date date, inserted_rows bigint, replaced_rows bigint, "
    "months array<struct<order_month:date,folder:string,row_count:bigint,merged_on:date>>"
)


@dataclass(frozen=True)
class Month:
    order_month: dt.date
    folder: str
    row_count: int
    merged_on: dt.date


@dataclass(frozen=True)
class Version:
    """One state of the fact: what the merge of ``process_date`` left, and how many rows it added and replaced."""

    number: int
    process_date: dt.date
    inserted_rows: int
    replaced_rows: int
    months: tuple[Month, ...]

    @property
    def row_count(self) -> int:
        return sum(month.row_count for month in self.months)


def order_month(column: str = "order_date"):
    return F.trunc(column, "month")


def by_month(rows: DataFrame) -> DataFrame:
    """The rows dealt to tasks by ``order_month``: each month gets few files, and a large one is split."""
    return rows.withColumn("order_month", order_month()).hint("rebalance", "order_month")


class OrderFact:
    """The order fact at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._made: set[str] = set()

    def versions(self) -> list[Version]:
        """All readable versions, the current one last."""
        return self._manifests(committed_versions(self.spark, self.root))

    def _manifests(self, numbers: list[int]) -> list[Version]:
        if not numbers:
            return []
        paths = [f"{self.root}/version={n}" for n in numbers]
        rows = self.spark.read.schema(MANIFEST_SCHEMA + ", version bigint").option("basePath", self.root).json(
            paths).collect()
        return sorted((Version(r["version"], r["process_date"], r["inserted_rows"], r["replaced_rows"],
                               tuple(Month(*month) for month in r["months"])) for r in rows),
                      key=lambda version: version.number)

    def current(self) -> Version | None:
        return (self._manifests(committed_versions(self.spark, self.root)[-1:]) or [None])[0]

    def read(self, version: Version | None = None, months: set[dt.date] | None = None) -> DataFrame:
        """The rows of a version (default: the current one), of some months only if asked; empty without any."""
        version = version or self.current()
        folders = [f"{self.root}/{m.folder}" for m in (version.months if version else ())
                   if months is None or m.order_month in months]
        if not folders:
            return self.spark.createDataFrame([], FACT_SCHEMA)
        return self.spark.read.schema(FACT_SCHEMA).parquet(*folders)

    def read_with_months(self, version: Version | None = None) -> DataFrame:
        """The fact with each row's ``order_month`` and the day whose merge last touched that month."""
        version = version or self.current()
        merged = self.spark.createDataFrame([(m.order_month, m.merged_on) for m in (version.months if version else ())],
                                            "order_month date, month_merged_on date")
        # One row per month of the calendar.
        return (self.read(version).withColumn("order_month", order_month())
                .join(F.broadcast(merged), "order_month").select(*FACT_COLUMNS, "order_month", "month_merged_on"))

    def merge(self, staged: DataFrame, fresh: bool = False, rows: int | None = None) -> Version:
        """Upsert the valid orders of one or more days, told apart by ``process_date``, in date order.

        A row replaces the fact row with the same key pair, wherever that is
        dated; several days at once leave what one merge after the other would.
        With ``fresh`` the merge starts from an empty fact.  ``rows`` is the number
        of staged rows, or more, if it is known.  Fails when one day holds a key
        pair twice.
        """
        before = None if fresh else self.current()
        kept = self.read(before) if before else None
        few = before is not None and (staged.count() if rows is None else rows) <= BROADCAST_ROWS
        keys = staged.select(*FACT_KEYS)
        touched = {row["month"]: row for row in self._touched(kept, staged, F.broadcast(keys) if few else keys).collect()}
        if any(row["repeated"] for row in touched.values()):
            raise DuplicateKeyError("a day's staging rows hold a key pair more than once")
        if before:
            kept = self.read(before, set(touched))
        latest = latest_per_key(staged, FACT_KEYS, [F.col("process_date").desc()]).select(*FACT_COLUMNS)
        days = [row["merged_on"] for row in touched.values()] or [before.process_date if before else dt.date.min]
        if few:
            # Kept rows go from their month's files straight to new ones.
            merged = kept.join(F.broadcast(keys), FACT_KEYS, "left_anti").unionByName(by_month(latest).drop("order_month"))
        else:
            merged = by_month(upsert(kept, latest, FACT_KEYS) if before else latest)
        return self._publish(before, merged, max(days),
                             {month: row["merged_on"] for month, row in touched.items()},
                             sum(row["inserted"] for row in touched.values()),
                             sum(row["replaced"] for row in touched.values()))

    @staticmethod
    def _touched(fact: DataFrame | None, staged: DataFrame, keys: DataFrame) -> DataFrame:
        """The months that a merge changes: those of its rows, and those that a replaced row was in until then.

        Of the fact only keys and dates are read, and only rows whose ``keys`` are staged go on.
        """
        steps = staged.select(*FACT_KEYS, order_month().alias("month"), "process_date")
        if fact is not None:
            held = fact.select(*FACT_KEYS, "order_date").join(keys, FACT_KEYS, "left_semi")
            steps = steps.unionByName(held.select(*FACT_KEYS, order_month().alias("month"),
                                                  F.lit(None).cast("date").alias("process_date")))
        in_order = Window.partitionBy(*FACT_KEYS).orderBy(F.col("process_date").asc_nulls_first())
        known = F.max(F.col("process_date").isNull()).over(Window.partitionBy(*FACT_KEYS))
        last = F.lead("process_date").over(in_order).isNull()
        moves = steps.select(
            "process_date", "month", F.lag("month").over(in_order).alias("left_month"),
            (last & known).alias("replaced"), (last & ~known).alias("inserted"),
            F.coalesce(F.lag("process_date").over(in_order) == F.col("process_date"), F.lit(False)).alias("repeated"),
        ).filter("process_date IS NOT NULL")
        none = F.lit(False)
        return (moves.select("process_date", F.inline(F.array(
                    F.struct("month", "inserted", "replaced", "repeated"),
                    F.struct(F.col("left_month").alias("month"), none.alias("inserted"), none.alias("replaced"),
                             none.alias("repeated")))))
                .filter("month IS NOT NULL").groupBy("month")
                .agg(F.max("process_date").alias("merged_on"), F.count_if("inserted").alias("inserted"),
                     F.count_if("replaced").alias("replaced"), F.max("repeated").alias("repeated")))

    def replace(self, process_date: dt.date, removed: DataFrame, rows: DataFrame) -> Version:
        """Take out the rows with the keys of ``removed`` and put in ``rows``, as a correction made on a date."""
        before = self.current()
        gone = self.read(before).join(removed.select(*FACT_KEYS), FACT_KEYS, "left_semi")
        months = {row[0] for row in gone.select(order_month()).unionByName(
            rows.select(order_month())).distinct().collect()}
        left = self.read(before, months).join(removed.select(*FACT_KEYS), FACT_KEYS, "left_anti")
        return self._publish(before, by_month(left.unionByName(rows.select(*FACT_COLUMNS))), process_date,
                             dict.fromkeys(months, process_date), 0, 0)

    def _publish(self, before: Version | None, rows: DataFrame, process_date: dt.date, touched: dict,
                 inserted: int, replaced: int) -> Version:
        """Write the touched months' rows, then the manifest that makes them current."""
        folder = f"data/{uuid.uuid4()}"
        months = [m for m in (before.months if before else ()) if m.order_month not in touched]
        if touched:
            (rows.withColumn("order_month", order_month())
             .write.partitionBy("order_month").parquet(f"{self.root}/{folder}"))
            self._made.add(folder)
            written = self.spark.read.schema("order_id bigint, order_month date").parquet(f"{self.root}/{folder}")
            months += [Month(r["order_month"], f"{folder}/order_month={r['order_month']}", r["count"],
                             touched[r["order_month"]])
                       for r in written.groupBy("order_month").count().collect()]
        return self._commit(process_date, inserted, replaced, sorted(months, key=lambda m: m.order_month))

    def _commit(self, process_date: dt.date, inserted: int, replaced: int, months) -> Version:
        number = max(committed_versions(self.spark, self.root), default=0) + 1
        manifest = [(process_date, inserted, replaced, [(m.order_month, m.folder, m.row_count, m.merged_on)
                                                        for m in months])]
        # Fails if another merge took the number in the meantime.
        (self.spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("errorifexists").json(f"{self.root}/version={number}"))
        self._made.add(f"version={number}")
        return Version(number, process_date, inserted, replaced, tuple(months))

    def restore(self, process_date: dt.date) -> Version:
        """Make the version of an earlier day current again; later merges build on it."""
        found = [version for version in self.versions() if version.process_date == process_date]
        if not found:
            raise ValueError(f"no version of {process_date} is kept")
        old = found[-1]
        return self._commit(old.process_date, old.inserted_rows, old.replaced_rows, old.months)

    def keep(self, count: int) -> list[str]:
        """Keep the current version and the latest ``count`` days' ones; returns folders that nothing needs any more.

        Folders that this object wrote are removed, manifests first.  Those of
        earlier runs are only returned, for the storage's own clean-up.
        """
        if count < 1:
            raise ValueError("keep one version or more")
        versions = self.versions()
        newest = {version.process_date: version for version in versions}
        kept = [newest[day] for day in sorted(newest)[-count:]]
        if versions and versions[-1] not in kept:
            kept.append(versions[-1])
        dropped = [version for version in versions if version not in kept]
        needed = {month.folder for version in kept for month in version.months}
        unneeded = [f"version={version.number}" for version in dropped] + sorted(
            {month.folder for version in dropped for month in version.months} - needed)
        left = []
        for folder in unneeded:
            if folder in self._made or folder.rpartition("/")[0] in self._made:
                delete_path(self.spark, f"{self.root}/{folder}")
            else:
                left.append(folder)
        return left
