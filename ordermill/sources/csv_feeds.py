"""Raw CSV drops read as the shop tables.

Files carry their identity in their names (``orders_YYYY-MM-DD.csv``,
``customers_YYYY-MM-DD.csv``, ...).  Every column is read as text with a
declared schema (no inference pass), and each row gets the file's name, the
date in it and the file's modification time as its arrival time, taken from
Spark's ``_metadata`` column.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.parse import parse_decimal, parse_iso_date, strip_space
from ordermill.schemas import ORDER_FEED_COLUMNS
from ordermill.sinks.tables import list_dir, path_exists
from ordermill.sources.feeds import as_date

ORDER_TEXT_SCHEMA = ", ".join(f"{c} string" for c in ORDER_FEED_COLUMNS)
EVENT_TEXT_SCHEMA = (
    "event_id string, event_ts string, customer_id string, session_id string, event_type string, "
    "product_id string, device string, props string"
)
# Files follow RFC 4180: quotes inside a quoted field are doubled.  Timestamps in
# event files keep microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {"header": "true", "multiLine": "true", "enforceSchema": "false", "escape": "\"",
               "timestampFormat": TIMESTAMP_FORMAT}
# Names and event properties can hold line breaks, which ties a file to one task.
# No field of an orders file can, so many tasks share a large one.
ORDER_CSV_OPTIONS = CSV_OPTIONS | {"multiLine": "false"}


def dated_name(prefix: str) -> str:
    """Pattern of the names of dated files; its group is the date."""
    return rf"{prefix}_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\.csv"


def _file_columns(prefix: str) -> list:
    name = F.col("_metadata.file_name")
    return [
        name.alias("source_file"),
        parse_iso_date(F.regexp_extract(name, rf"^{dated_name(prefix)}\z", 1)).alias("file_date"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    ]


def _id(col: str):
    return strip_space(col).try_cast("bigint").alias(col)


def shape_orders(raw: DataFrame) -> DataFrame:
    """Text rows of orders files in the ``order_files`` layout."""
    return raw.select(
        _id("order_id"), _id("customer_id"), _id("product_id"),
        "order_date", "quantity", "price", "discount", "payment_method",
        *_file_columns("orders"),
    )


def shape_events(raw: DataFrame) -> DataFrame:
    """Text rows of events files in the ``event_log`` layout."""
    return raw.select(
        _id("event_id"),
        F.try_to_timestamp(strip_space("event_ts"), F.lit(TIMESTAMP_FORMAT)).alias("event_ts"),
        _id("customer_id"), "session_id", "event_type", _id("product_id"), "device", "props",
        F.col("_metadata.file_name").alias("source_file"),
    )


def read_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``orders_*.csv`` file of a folder (backup copies such as ``.csv.bak`` are skipped)."""
    raw = (spark.read.schema(ORDER_TEXT_SCHEMA).options(**ORDER_CSV_OPTIONS)
           .option("pathGlobFilter", "orders_*.csv").csv(folder))
    return shape_orders(raw)


def read_order_file(spark: SparkSession, folder: str, d) -> DataFrame:
    """Exactly ``orders_<d>.csv`` of a folder, with no fallback to another day.

    Empty (same columns) when the file has not arrived, so a daily load can
    poll for it.
    """
    path = f"{folder.rstrip('/')}/orders_{as_date(d).isoformat()}.csv"
    if not path_exists(spark, path):
        return spark.createDataFrame([], _ORDER_FILES_SCHEMA)
    return shape_orders(spark.read.schema(ORDER_TEXT_SCHEMA).options(**ORDER_CSV_OPTIONS).csv(path))


_ORDER_FILES_SCHEMA = (
    "order_id bigint, customer_id bigint, product_id bigint, order_date string, quantity string, "
    "price string, discount string, payment_method string, source_file string, file_date date, "
    "arrived_at timestamp"
)


def read_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``events_*.csv`` file of a folder, in the ``event_log`` layout."""
    raw = (spark.read.schema(EVENT_TEXT_SCHEMA).options(**CSV_OPTIONS)
           .option("pathGlobFilter", "events_*.csv").csv(folder))
    return shape_events(raw)


def stream_order_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders files as a stream, in the ``order_files`` layout."""
    reader = (spark.readStream.schema(ORDER_TEXT_SCHEMA).options(**ORDER_CSV_OPTIONS)
              .option("pathGlobFilter", "orders_*.csv"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return shape_orders(reader.csv(folder))


def stream_event_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Events files as a stream, in the ``event_log`` layout."""
    reader = (spark.readStream.schema(EVENT_TEXT_SCHEMA).options(**CSV_OPTIONS)
              .option("pathGlobFilter", "events_*.csv"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return shape_events(reader.csv(folder))


def read_snapshot_files(spark: SparkSession, folder: str, prefix: str, schema: str) -> DataFrame:
    """Dated snapshot files ``<prefix>_YYYY-MM-DD.csv`` with their ``snapshot_date``.

    ``schema`` lists the typed columns; values that do not parse become NULL.
    """
    cols = [c.strip().split(" ") for c in schema.split(",")]
    text_schema = ", ".join(f"{name} string" for name, _ in cols)
    raw = (spark.read.schema(text_schema).options(**CSV_OPTIONS)
           .option("pathGlobFilter", f"{prefix}_*.csv").csv(folder))
    typed = []
    for name, kind in cols:
        if kind == "date":
            typed.append(parse_iso_date(name).alias(name))
        elif kind == "double":
            typed.append(parse_decimal(name).alias(name))
        else:
            typed.append(strip_space(name).try_cast(kind).alias(name) if kind != "string" else F.col(name))
    name = F.col("_metadata.file_name")
    date = parse_iso_date(F.regexp_extract(name, rf"^{dated_name(prefix)}\z", 1))
    return raw.select(*typed, date.alias("snapshot_date")).filter(F.col("snapshot_date").isNotNull())


def snapshot_file_as_of(spark: SparkSession, folder: str, prefix: str, d) -> tuple[dt.date, str]:
    """Date and path of the snapshot that a run for ``d`` reads: the latest one not after ``d``.

    The folder is listed, no file is opened.  Only whole names count, so backup
    copies never do.  Fails with ``FileNotFoundError`` when every snapshot is
    later than ``d``, and with ``ValueError`` when a name holds an impossible date.
    """
    names = {name[len(prefix) + 1:-len(".csv")]: name for name in list_dir(spark, folder)
             if re.fullmatch(dated_name(prefix), name)}
    date = max((found for found in map(dt.date.fromisoformat, names) if found <= as_date(d)), default=None)
    if date is None:
        raise FileNotFoundError(f"{folder} has no {prefix} file for {as_date(d)}")
    return date, f"{folder.rstrip('/')}/{names[date.isoformat()]}"


def read_snapshot_as_of(spark: SparkSession, folder: str, prefix: str, d, schema: str) -> DataFrame:
    """Read only the snapshot file a run for ``d`` uses, in the snapshot-table layout."""
    _, path = snapshot_file_as_of(spark, folder, prefix, d)
    return read_snapshot_files(spark, path, prefix, schema)
