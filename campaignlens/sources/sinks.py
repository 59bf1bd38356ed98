"""Writing reports and staged tables, and reading them back.

Reports are headerless CSV.  Null text is written as an empty unquoted field
and empty text as ``""``, so both survive a round trip; fields holding commas,
quotes or edge white space are quoted.  Every writer refuses an existing path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_report_single(df: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """Write a small result as one headerless CSV file in a new folder.

    The finished rows meet in one task and are sorted there by ``order``, so use it
    for reports whose size is fixed by their grouping (one row per campaign or per
    slab), never for row-level data.
    """
    one = df.repartition(1)
    one = one.sortWithinPartitions(*order) if order else one
    one.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def write_report_parts(df: DataFrame, path: str) -> None:
    """Write a result of any size as headerless CSV, one data file per partition."""
    df.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a headerless CSV report back under its declared schema, failing on bad rows."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        # An empty unquoted field is null; with this marker a quoted "" stays empty text.
        .option("nullValue", "\u0000")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str) -> None:
    """Stage a table as Parquet; an existing path is an error."""
    df.write.mode("errorifexists").parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a staged Parquet table with its stored schema."""
    return spark.read.parquet(path)
