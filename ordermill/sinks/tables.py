"""Publishing tables so that readers switch atomically to a complete new copy.

A table lives under ``<root>/``; each publish writes a complete new version to
``<root>/version=<n>/`` and Spark's job commit marks it with ``_SUCCESS``.
Readers take the greatest committed version, so they see the old copy until
the new one is complete, and a crash mid-write leaves the old copy in force.
Nothing is ever overwritten while it is read, which is what makes an upsert
that reads the fact and writes the fact safe.  Old versions are left in place
for time travel; removing them is a retention decision for the operator.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a directory (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file that no other run has created; False when it is there already."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p.getParent())
    return bool(fs.createNewFile(p))


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder; callers pass only folders that they wrote themselves."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_dir(spark, root):
        if name.startswith("version="):
            v = name[len("version="):]
            if v.isdigit() and path_exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS"):
                out.append(int(v))
    return sorted(out)


def current_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return f"{root.rstrip('/')}/version={versions[-1]}"


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The current version of a published table, or None when there is none.

    With ``schema`` a missing table reads as an empty DataFrame instead.
    """
    path = current_path(spark, root)
    if path is None:
        return spark.createDataFrame([], schema) if schema else None
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and make it current."""
    spark = df.sparkSession
    previous = committed_versions(spark, root)
    version = max([time.time_ns() // 1000, *(v + 1 for v in previous)])
    target = f"{root.rstrip('/')}/version={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def overwrite_partition(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Replace the content of one partition directory (e.g. ``.../process_date=2026-06-30``)."""
    df.write.mode("overwrite").format(fmt).options(**options).save(path)


def by_day(rows: DataFrame) -> DataFrameWriter:
    """A writer that replaces the partitions of the days in ``rows``; each day gets few files, and a large one is split."""
    return (rows.hint("rebalance", "process_date").write.mode("overwrite").partitionBy("process_date")
            .option("partitionOverwriteMode", "dynamic"))


# Rejects are kept as they came: with the spaces and line breaks of a value, and with NULL apart from an empty text.
QUARANTINE_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                      "nullValue": "\\N", "escape": '"'}


def write_rejects(rejected: DataFrame, quarantine_root: str, process_date) -> str:
    """Quarantine: header CSV under ``process_date=<d>``, replaced on every run, even when empty."""
    path = f"{quarantine_root.rstrip('/')}/process_date={process_date}"
    overwrite_partition(rejected, path, fmt="csv", **QUARANTINE_OPTIONS)
    return path


QUARANTINE_SCHEMA = (
    "order_id bigint, customer_id bigint, product_id bigint, order_date date, quantity int, "
    "price double, discount double, gross_amount double, net_amount double, payment_method string, "
    "etl_loaded_at timestamp, rejection_reason string"
)


def read_rejects(spark: SparkSession, quarantine_root: str, process_date=None) -> DataFrame:
    """Read quarantined rows back with their declared types (one day, or all days)."""
    path = quarantine_root.rstrip("/")
    reader = spark.read.options(**QUARANTINE_OPTIONS, multiLine="true")
    if process_date is not None:
        return reader.csv(f"{path}/process_date={process_date}", schema=QUARANTINE_SCHEMA)
    return reader.csv(path, schema=QUARANTINE_SCHEMA + ", process_date date")
