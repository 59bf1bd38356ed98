"""Session settings sized for an input and a cluster, for callers who want a starting point.

The library leaves a session's settings as they are; only while a stream with state starts
are its shuffle partitions lowered (``streaming.state``).  ``recommended_settings`` returns a dictionary to pass to ``SparkSession.builder.config(map=...)`` (or to
``spark-submit --conf``) when a job is launched.
"""

from __future__ import annotations

MB = 1024 * 1024

# Target bytes of one shuffle partition and of one input split: large enough to
# keep task overhead small, small enough to be sorted and aggregated in memory.
TARGET_PARTITION_BYTES = 256 * MB


def recommended_settings(input_bytes: int, total_cores: int, streaming: bool = False) -> dict[str, str]:
    """Settings for reading ``input_bytes`` on a cluster with ``total_cores`` task slots.

    * shuffle partitions: enough for about 256 MB each and at least two waves of
      tasks; adaptive execution then coalesces small ones and splits skewed ones;
    * input splits of 256 MB;
    * broadcast joins only below 64 MB (the KPI side of a join grows with the
      consumer base and must fall back to a sort-merge join beyond that);
    * for streams, the RocksDB state store, which keeps de-duplication state off
      the JVM heap.
    """
    if input_bytes < 0 or total_cores < 1:
        raise ValueError("input_bytes must be >= 0 and total_cores >= 1")
    partitions = max(2 * total_cores, -(-input_bytes // TARGET_PARTITION_BYTES))
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
    }
    if streaming:
        settings["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
    return settings
