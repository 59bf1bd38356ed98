"""Versioned result tables written from ``foreachBatch``.

Micro-batch ``N`` writes its output into ``<path>/batch_id=N`` with overwrite,
so when a batch is re-run after a failure or a restart (Structured Streaming
re-runs the last uncommitted batch with exactly the same input) it replaces
its own folder and nothing is counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from campaignlens.tables import spark_context, local_path


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write (or rewrite) the output of one micro-batch."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batches whose output was completely written, ascending."""
    context = spark_context(spark)
    if context is None:
        root = local_path(path)
        if not os.path.isdir(root):
            return []
        names = [n for n in os.listdir(root) if os.path.exists(os.path.join(root, n, "_SUCCESS"))]
    else:
        jvm = context._jvm
        fs_root = jvm.org.apache.hadoop.fs.Path(path)
        fs = fs_root.getFileSystem(context._jsc.hadoopConfiguration())
        if not fs.exists(fs_root):
            return []
        names = [
            st.getPath().getName()
            for st in fs.listStatus(fs_root)
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
        ]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest complete batch output (below ``before`` when given), or None."""
    ids = [i for i in committed_batches(spark, path) if before is None or i < before]
    if not ids:
        return None
    return spark.read.parquet(batch_path(path, ids[-1]))


def all_versions(spark: SparkSession, path: str) -> DataFrame | None:
    """Every complete batch output together, for results appended batch by batch."""
    ids = committed_batches(spark, path)
    if not ids:
        return None
    return spark.read.parquet(*[batch_path(path, i) for i in ids])
