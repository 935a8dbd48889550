"""Streams of delivery notes: names of files whose rows a collected table already holds.

Where the feeds land in one large table, the jobs need not watch folders of
files.  A note per delivered file is streamed instead, and each micro-batch reads
the rows of its files from the table, in parallel and with the names pushed down.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def stream_deliveries(spark: SparkSession, notes: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of ``source_file`` names from the Parquet files that land in ``notes``."""
    return (spark.readStream.schema("source_file string")
            .option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(notes))


def each_delivery(table: DataFrame, apply: Callable[[DataFrame, int], object]) -> Callable[[DataFrame, int], None]:
    """A batch function that hands the named files' rows to ``apply``."""
    def batch_rows(notes: DataFrame, batch_id: int) -> None:
        # One short name per delivered file.
        names = sorted({row["source_file"] for row in notes.collect()})
        apply(table.filter(F.col("source_file").isin(names)), batch_id)

    return batch_rows


def start(stream: DataFrame, apply: Callable[[DataFrame, int], object], checkpoint: str, available_now: bool,
          processing_time: str = "1 minute") -> StreamingQuery:
    """Run ``apply`` on each micro-batch: on what is there now, or again every ``processing_time``."""
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: apply(batch, batch_id) and None).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
