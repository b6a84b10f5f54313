"""Session settings the jobs are designed for.

``recommended_settings`` returns the settings for large runs: adaptive
execution with skew-join splitting and partition coalescing, an advisory
shuffle partition size that keeps sort and aggregation buffers within
executor memory, and the RocksDB state store for streaming de-duplication.
``apply_recommended`` sets them, leaving alone any keys the caller names.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_settings(advisory_partition_mb: int = 256, max_partition_mb: int = 256) -> dict[str, str]:
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{advisory_partition_mb}m",
        "spark.sql.files.maxPartitionBytes": f"{max_partition_mb}m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply_recommended(spark: SparkSession, keep: tuple[str, ...] = (), **kwargs) -> dict[str, str]:
    """Set the recommended settings on the session, except the keys in ``keep``; return what was set."""
    applied = {}
    for key, value in recommended_settings(**kwargs).items():
        if key not in keep:
            spark.conf.set(key, value)
            applied[key] = value
    return applied
