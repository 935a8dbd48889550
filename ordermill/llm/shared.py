"""Reading tables and materializing intermediate results."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate results that driver and executors share.

    It is the one that ``spark.checkpoint.dir`` (or the Spark context) names.
    Where neither does, it lies below the session's warehouse, which is shared as well.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None)
                                 or spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints")
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def shared_files(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written as Parquet to a new shared folder, which goes when the block ends."""
    spark = df.sparkSession
    folder = f"{shared_folder(spark)}/{uuid.uuid4()}"
    df.write.parquet(folder)
    try:
        yield spark.read.parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, total: int, frequent: int = 1000,
                how: str = "inner") -> DataFrame:
    """Join rows to their groups, of which some may hold a large part of the ``total`` rows.

    At most a thousand groups have a thousandth of all rows or more, as ``size``
    says: those are broadcast, and their rows need no shuffle.  ``frequent`` sets
    another number than a thousand.  With ``how="left"`` rows without a group stay.
    """
    rest = groups.filter(F.col(size) * frequent <= total)
    frequent = F.broadcast(groups.filter(F.col(size) * frequent > total))
    return rows.join(frequent, keys).unionByName(rows.join(frequent, keys, "left_anti").join(rest, keys, how))
