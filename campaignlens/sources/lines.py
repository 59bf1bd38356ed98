"""Text files as lines: scanning, numbering and writing back.

Lines are split at line feeds only, so a carriage return before the feed stays
in the line.  Hadoop's line reader drops a UTF-8 byte-order mark at the start
of a file; the numbered reader puts it back, finding the files that had one by
comparing each file's size with the bytes of its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.tables import shared_dir, stored

BOM = "\ufeff"

# A table of input splits is broadcast back onto the lines when it has at most
# this many rows; one row per split keeps it far below this for any input that
# fits a cluster, and a larger one is joined with a shuffle instead.
SPLIT_BROADCAST_ROWS = 2_000_000


def read_lines(spark: SparkSession, path: str, max_partitions: int | None = None) -> DataFrame:
    """Scan a text file or folder as one row per line, column ``value``.

    ``max_partitions`` caps the partition count by merging splits (no shuffle);
    it never changes the rows.
    """
    df = read_numbered_lines(spark, path).select(F.col("line").alias("value"))
    if max_partitions is not None and df.rdd.getNumPartitions() > max_partitions:
        df = df.coalesce(max_partitions)
    return df


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw line scan with the file metadata the numbering needs."""
    reader = spark.read.option("lineSep", "\n")
    raw = reader.text(path)
    if "file_name" in raw.columns:
        # Without a stated type, a name such as 007 would be read as a number.
        raw = reader.schema("value string, file_name string").text(path)
    return with_file_columns(raw)


def with_file_columns(raw: DataFrame) -> DataFrame:
    """Add ``file_name`` and split metadata to a text scan.

    ``file_name`` is the ``file_name=`` folder a file sits in when the folder is
    laid out that way, otherwise the file's own name.
    """
    name = F.col("_metadata.file_name")
    if "file_name" in raw.columns:
        name = F.coalesce(F.col("file_name").cast("string"), name)
    return raw.select(
        name.alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("value").alias("line"),
    )


def with_row_ids(scanned: DataFrame) -> DataFrame:
    """Add ``_row``: consecutive within each input split, in line order.

    The ids hold for one reading of the files; store the result before using it twice.
    """
    return scanned.withColumn("_row", F.monotonically_increasing_id())


def split_offsets(lines: DataFrame) -> DataFrame:
    """One row per input split: its first row id, the lines of earlier splits of its file, BOM flag.

    ``lines`` carries ``_path, _block, _size, _row, line``.  The table is small
    (one row per split); checkpointing it into the shared folder computes it
    once and cuts its lineage.
    """
    splits = lines.groupBy("_path", "_block").agg(
        F.min("_row").alias("_first"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.octet_length("line") + 1).alias("_bytes"),
        F.max("_size").alias("_size"),
    )
    by_file = Window.partitionBy("_path")
    splits = (
        splits.withColumn("_offset", F.sum("_n").over(by_file.orderBy("_block")) - F.col("_n"))
        .withColumn("_file_bytes", F.sum("_bytes").over(by_file))
        # A file whose bytes exceed its lines' by 3 (2 without a final feed) began with a BOM.
        .withColumn("_bom", (F.col("_size") - F.col("_file_bytes")).isin(2, 3))
        .select("_path", "_block", "_first", "_offset", "_bom")
    )
    shared_dir(lines.sparkSession)
    return splits.checkpoint(eager=True)


def attach_line_numbers(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Add ``line_no`` (1-based within the file) and ``_bom_line`` to rows carrying ``_row``.

    ``_bom_line`` marks the first line of a file that began with a byte-order
    mark, which the line reader dropped.  The split table is broadcast when its
    exact row count is small enough, and joined with a shuffle otherwise.
    """
    if splits.count() <= SPLIT_BROADCAST_ROWS:
        splits = F.broadcast(splits)
    joined = lines.join(splits, ["_path", "_block"], "inner")
    line_no = F.col("_offset") + (F.col("_row") - F.col("_first")) + 1
    return joined.withColumn("line_no", line_no).withColumn("_bom_line", (F.col("line_no") == 1) & F.col("_bom"))


def restore_bom(c: str) -> Column:
    """The column with the byte-order mark put back on the first line of a file that had one."""
    return F.when(F.col("_bom_line"), F.concat(F.lit(BOM), F.col(c))).otherwise(F.col(c))


def number_lines(scanned: DataFrame) -> DataFrame:
    """Give every line of a text scan its 1-based number within its file.

    Rows of one split are read in order and carry consecutive row ids, so a
    line's number is the lines of earlier splits of its file plus its place in
    its own split.  Only one row per split is aggregated; the lines themselves
    are never shuffled or gathered by file.  The scan is stored first: Spark may
    cut a file into other splits when it reads it again, and row ids and split
    offsets must come from the same cut.
    """
    lines = stored(with_row_ids(scanned), "numbered-lines")
    numbered = attach_line_numbers(lines, split_offsets(lines))
    return numbered.select("file_name", "line_no", restore_bom("line").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan text files into ``(file_name, line_no, line)`` rows, the raw-line table form."""
    return number_lines(scan_text(spark, path))


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``(file_name, line_no, line)`` rows as text files, one per file name.

    Files land in ``file_name=<name>`` folders, each line ended by a line feed,
    in ``line_no`` order.  Each file is written by one task, as one file must
    be.  Writing to an existing path is an error unless ``mode="append"``.
    """
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.mode(mode)
        .option("lineSep", "\n")
        .partitionBy("file_name")
        .text(path)
    )
