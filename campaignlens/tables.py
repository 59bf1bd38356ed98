"""Loading the typed tables and finding a shared folder for written outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one Parquet table of a folder with its stored schema."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Tables:
    """The project's tables in one folder, read lazily so scans prune and push down."""

    spark: SparkSession
    folder: str

    @property
    def kpis(self) -> DataFrame:
        return read_table(self.spark, self.folder, "consumer_kpis")

    @property
    def events(self) -> DataFrame:
        return read_table(self.spark, self.folder, "campaign_events")

    @property
    def kpi_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "kpi_lines")

    @property
    def event_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "event_lines")

    @property
    def event_codes(self) -> DataFrame:
        return read_table(self.spark, self.folder, "event_codes")


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, shared by every executor.

    Checkpoints and the tables that jobs write (quarantine, staging, reports)
    go below it.  On a cluster the setting must name shared storage; in local
    mode, when it is unset, a fresh folder on this machine is created and set,
    which is then shared by construction.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    context = spark_context(spark)
    if not value and context is not None:
        value = context.getCheckpointDir()
    if value:
        return value.rstrip("/")
    if context is None or not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    value = tempfile.mkdtemp(prefix="campaignlens-")
    context.setCheckpointDir(value)
    return value


def spark_context(spark: SparkSession):
    """The session's SparkContext, or None for sessions without one (such as Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A path below the shared folder that no run has used, for one output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table once below the shared folder and read it back, so later steps never recompute it."""
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """The file-system path of a ``file:`` URI, unchanged for plain paths."""
    return path[len("file:") :] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop so any shared file system works."""
    context = spark_context(spark)
    if context is None:
        return os.path.exists(local_path(path))
    jvm = context._jvm
    conf = context._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def cache_table(df: DataFrame, name: str) -> DataFrame:
    """Register a table under a name and keep it in Spark's columnar cache for later queries."""
    df.createOrReplaceTempView(name)
    df.sparkSession.catalog.cacheTable(name)
    return df.sparkSession.table(name)


def run_sql(
    spark: SparkSession,
    query: str,
    tables: dict[str, DataFrame],
    params: dict[str, object] | None = None,
) -> DataFrame:
    """Name tables and run a SQL query over them with bound parameters (``:name`` markers).

    Values are passed as typed parameters, never pasted into the query text.
    """
    for name, df in tables.items():
        if not name.isidentifier():
            raise ValueError(f"not a table name: {name!r}")
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=params or {})


def require(**arguments: object) -> None:
    """Raise when a job argument is missing."""
    missing = [k for k, v in arguments.items() if v is None or v == ""]
    if missing:
        raise ValueError(f"missing argument(s): {', '.join(missing)}")


__all__ = [
    "Tables",
    "cache_table",
    "run_sql",
    "exists",
    "local_path",
    "new_output_dir",
    "read_table",
    "require",
    "shared_dir",
    "stored",
    "table_path",
]
