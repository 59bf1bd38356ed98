"""Ingesting raw event files as a stream into a typed event table and a quarantine table.

The source watches a folder for new text files.  Each micro-batch numbers the
lines of its files (without shuffling them), parses them by the plain rule and
writes valid rows to the event table and invalid lines, with their reasons, to
the quarantine table.  Both outputs are written per batch id with overwrite, and
the file source records which files each batch took in its checkpoint, so a stop
and restart - between files or in the middle of a batch - neither loses a line
nor writes one twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from campaignlens.sources.events import event_line_rejects, read_events_plain
from campaignlens.sources.lines import number_lines
from campaignlens.streaming.results import all_versions, write_batch
from campaignlens.tables import shared_dir


def read_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files in ``folder`` as a stream of lines with their file metadata.

    ``file_name`` is the ``file_name=`` folder a file sits in when the folder is
    laid out that way, otherwise the file's own name.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.text(folder)
    dir_name = "CAST(file_name AS STRING)" if "file_name" in raw.columns else "CAST(NULL AS STRING)"
    return raw.selectExpr(
        "value",
        f"{dir_name} AS _dir_name",
        "_metadata.file_name AS _base_name",
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS file_block_start",
        "_metadata.file_size AS file_size",
    )


def _as_scan(batch: DataFrame) -> DataFrame:
    """The batch in the column layout ``number_lines`` expects."""
    return batch.selectExpr(
        "coalesce(_dir_name, _base_name) AS file_name",
        "file_path AS _path",
        "file_block_start AS _block",
        "file_size AS _size",
        "value AS line",
    )


def start_event_ingest(
    lines: DataFrame,
    events_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest of a line stream from ``read_line_stream``."""
    shared_dir(lines.sparkSession)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        scanned = _as_scan(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            numbered = number_lines(scanned)
            write_batch(read_events_plain(numbered), events_path, batch_id)
            write_batch(event_line_rejects(numbered), quarantine_path, batch_id)
        finally:
            scanned.unpersist()

    writer = lines.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything written so far to an ingest output table."""
    out = all_versions(spark, path)
    return spark.createDataFrame([], schema) if out is None else out
