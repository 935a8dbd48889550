"""Session settings the jobs are designed for."""

from __future__ import annotations

# Adaptive execution re-plans joins and partition counts from runtime sizes:
# broadcasts happen only when a side's materialised size is under the
# threshold, skewed sort-merge partitions are split, and small shuffle
# partitions are coalesced.  Timestamps are handled in UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder):
    """Apply :data:`RECOMMENDED_CONF` to a ``SparkSession.Builder``."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder
