"""Dedup of the event log as its files arrive, keeping the first copy of each event.

Each micro-batch is deduplicated like the whole log, and events whose id an
earlier batch emitted are left out, however late their copies come.  A batch
writes its own folder of the output, replacing what a stopped attempt left, so
a restart neither loses nor repeats an event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.events import new_events
from ordermill.schemas import EVENT_COLUMNS
from ordermill.sinks.tables import list_dir
from ordermill.sources.csv_feeds import stream_event_files
from ordermill.streaming.deliveries import each_delivery, start

EVENT_SCHEMA = (
    "event_id bigint, event_ts timestamp, customer_id bigint, session_id string, event_type string, "
    "product_id bigint, device string, props string, source_file string"
)


def read_events(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """The events emitted so far, or by batches before a certain one."""
    if not any(name.startswith("batch_id=") for name in list_dir(spark, output)):
        return spark.createDataFrame([], EVENT_SCHEMA)
    events = spark.read.schema(EVENT_SCHEMA + ", batch_id bigint").parquet(output)
    if before is not None:
        events = events.filter(F.col("batch_id") < before)
    return events.select(*EVENT_COLUMNS)


def emit_new_events(batch: DataFrame, batch_id: int, output: str) -> None:
    """Write the batch's events that no earlier batch emitted."""
    emitted = read_events(batch.sparkSession, output, batch_id).select("event_id")
    new_events(batch, emitted).write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")


def start_event_dedup(spark: SparkSession, landing: str, output: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Stream ``events_*.csv`` files from ``landing`` and add their new events to ``output``."""
    stream = stream_event_files(spark, landing, max_files_per_trigger)
    return start(stream, lambda batch, batch_id: emit_new_events(batch, batch_id, output), checkpoint, available_now)


def start_delivered_event_dedup(deliveries: DataFrame, event_log: DataFrame, output: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """The same for files that a stream of ``deliveries`` names and whose rows are in ``event_log``."""
    return start(deliveries, each_delivery(event_log, lambda rows, batch_id: emit_new_events(rows, batch_id, output)),
                 checkpoint, available_now)
