"""Whole report jobs: raw text files in, quarantine tables and one report file out.

Each job checks its arguments and its output path before reading anything,
reads its inputs as headerless text, writes the lines it cannot parse (with a
reason) to a Parquet quarantine table, and writes its report as one headerless
CSV file.  It returns the report read back from that file.

Run from the command line with ``spark-submit --py-files campaignlens.zip
campaignlens/plans/jobs.py <job> ...`` or ``python -m campaignlens.plans.jobs <job> --help``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.operators.aggregates import stats_to_rows
from campaignlens.plans.funnels import (
    DISTINCT_HI,
    DISTINCT_LO,
    campaign_funnel,
    funnel_by_day,
    funnel_distinct,
)
from campaignlens.plans.kpi_reports import kpi_range_stats, kpi_slab_report
from campaignlens.plans.lines import quarantine, stage_events_parquet, stage_kpis_parquet
from campaignlens.schemas import FUNNEL_COLUMNS, FUNNEL_SCHEMA, SLAB_REPORT_SCHEMA, STATS_ROWS_SCHEMA, PARSED_EVENT_SCHEMA
from campaignlens.sources.events import classify_event_lines, read_events_plain
from campaignlens.sources.kpis import classify_kpi_field, classify_kpi_lines
from campaignlens.sources.lines import (
    attach_line_numbers,
    read_numbered_lines,
    restore_bom,
    scan_text,
    split_offsets,
    with_row_ids,
)
from campaignlens.sources.sinks import read_parquet, read_report, write_parquet, write_report_parts, write_report_single
from campaignlens.tables import Tables, exists, new_output_dir, require, stored

Instant = str | dt.datetime | dt.date


def _parsed_once(spark: SparkSession, path: str, classify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Scan and parse text files once, and keep the parsed lines in the shared folder for the job's writes.

    Line numbers come from per-split statistics of the stored rows; the byte-order
    mark the line reader drops is put back on the line and on the consumer id of a
    file's first line.
    """
    kept = stored(classify(with_row_ids(scan_text(spark, path))), "parsed-lines")
    numbered = attach_line_numbers(kept, split_offsets(kept))
    return numbered.withColumns({"line": restore_bom("line"), "consumer_id": restore_bom("consumer_id")})


def _rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def _accepted(classified: DataFrame) -> DataFrame:
    keep = [c for c in classified.columns if not c.startswith("_") and c not in ("line", "reason", "ts_text")]
    return classified.where(F.col("reason").isNull()).select(*keep)


def _refuse_existing(spark: SparkSession, *paths: str) -> None:
    for p in paths:
        if exists(spark, p):
            raise FileExistsError(f"output path exists: {p}")


def kpi_stats_job(
    spark: SparkSession,
    *,
    kpi_input: str,
    output: str,
    quarantine_path: str,
    lo: float,
    hi: float,
) -> DataFrame:
    """Six statistics of the first KPI over in-range lines, written in position order.

    Only the first KPI is read, so a bad second KPI does not cost a line.
    """
    require(kpi_input=kpi_input, output=output, quarantine_path=quarantine_path, lo=lo, hi=hi)
    _refuse_existing(spark, output, quarantine_path)
    kpis = _parsed_once(spark, kpi_input, lambda lines: classify_kpi_field(lines, 1))
    quarantine(_rejects(kpis), quarantine_path)
    rows = stats_to_rows(kpi_range_stats(_accepted(kpis), lo, hi))
    write_report_single(rows, output, order=["position"])
    return read_report(spark, output, STATS_ROWS_SCHEMA)


def kpi_slab_job(
    spark: SparkSession,
    *,
    kpi_input: str,
    output: str,
    quarantine_path: str,
    lo: float,
    hi: float,
) -> DataFrame:
    """The labelled slab report over the parsed KPI lines (both KPIs must be numbers)."""
    require(kpi_input=kpi_input, output=output, quarantine_path=quarantine_path, lo=lo, hi=hi)
    _refuse_existing(spark, output, quarantine_path)
    kpis = _parsed_once(spark, kpi_input, classify_kpi_lines)
    quarantine(_rejects(kpis), quarantine_path)
    write_report_single(kpi_slab_report(_accepted(kpis), lo, hi), output)
    return read_report(spark, output, SLAB_REPORT_SCHEMA)


def funnel_kpi2_job(
    spark: SparkSession,
    *,
    kpi_input: str,
    event_input: str,
    output: str,
    quarantine_path: str,
    lo: float,
    hi: float,
    start: Instant,
    end: Instant,
) -> DataFrame:
    """Funnel for consumers whose second KPI is in range; the first KPI is never read."""
    require(kpi_input=kpi_input, event_input=event_input, output=output, quarantine_path=quarantine_path,
            lo=lo, hi=hi, start=start, end=end)
    _refuse_existing(spark, output, quarantine_path)
    kpis = _parsed_once(spark, kpi_input, lambda lines: classify_kpi_field(lines, 2))
    events = _parsed_once(spark, event_input, classify_event_lines)
    quarantine(_rejects(kpis), f"{quarantine_path}/kpi_lines")
    quarantine(_rejects(events), f"{quarantine_path}/event_lines")
    funnel = campaign_funnel(_accepted(events), _accepted(kpis), lo, hi, start, end, kpi_col="kpi2")
    write_report_single(funnel, output)
    return read_report(spark, output, FUNNEL_SCHEMA)


def funnel_day_job(
    spark: SparkSession,
    *,
    kpi_input: str,
    event_input: str,
    output: str,
    quarantine_path: str,
    lo: float,
    hi: float,
    start: Instant,
    end: Instant,
    include_start_day: bool = True,
) -> DataFrame:
    """Funnel over whole calendar days for consumers whose first KPI is in range."""
    require(kpi_input=kpi_input, event_input=event_input, output=output, quarantine_path=quarantine_path,
            lo=lo, hi=hi, start=start, end=end)
    _refuse_existing(spark, output, quarantine_path)
    kpis = _parsed_once(spark, kpi_input, classify_kpi_lines)
    events = _parsed_once(spark, event_input, classify_event_lines)
    quarantine(_rejects(kpis), f"{quarantine_path}/kpi_lines")
    quarantine(_rejects(events), f"{quarantine_path}/event_lines")
    funnel = funnel_by_day(
        _accepted(events), _accepted(kpis),
        include_start_day=include_start_day, lo=lo, hi=hi, start=start, end=end,
    )
    write_report_single(funnel, output)
    return read_report(spark, output, FUNNEL_SCHEMA)


def staged_slab_job(
    spark: SparkSession,
    *,
    kpi_input: str,
    staging_dir: str,
    output: str,
    lo: float = 10.0,
    hi: float = 50.0,
) -> DataFrame:
    """Stage KPI lines as Parquet once, then run the slab report on the staged copy."""
    require(kpi_input=kpi_input, staging_dir=staging_dir, output=output)
    _refuse_existing(spark, output, staging_dir)
    staged = stage_kpis_parquet(read_numbered_lines(spark, kpi_input), f"{staging_dir}/kpis")
    write_report_single(kpi_slab_report(staged, lo, hi), output)
    return read_report(spark, output, SLAB_REPORT_SCHEMA)


def staged_funnel_job(
    spark: SparkSession,
    *,
    kpi_input: str,
    event_input: str,
    staging_dir: str,
    output: str,
    start: Instant,
    end: Instant,
    lo: float = DISTINCT_LO,
    hi: float = DISTINCT_HI,
) -> DataFrame:
    """Stage KPI and event lines as Parquet once, then the distinct-consumer funnel on the copies.

    The window applies to the staged epoch-millisecond event times.
    """
    require(kpi_input=kpi_input, event_input=event_input, staging_dir=staging_dir, output=output,
            start=start, end=end)
    _refuse_existing(spark, output, staging_dir)
    kpis = stage_kpis_parquet(read_numbered_lines(spark, kpi_input), f"{staging_dir}/kpis")
    events = stage_events_parquet(read_numbered_lines(spark, event_input), f"{staging_dir}/events")
    funnel = funnel_distinct(events, kpis, lo=lo, hi=hi, window="millis", start=start, end=end)
    write_report_single(funnel, output)
    return read_report(spark, output, FUNNEL_SCHEMA)


def _measures(report: DataFrame, name: str, label: str, columns: Sequence[str]) -> DataFrame:
    """A report in long form: one row for each label and measure."""
    pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in columns])
    return report.select(F.lit(name).alias("report"), F.col(label).alias("label"), F.inline(pairs))


def staged_reports_job(
    spark: SparkSession,
    *,
    kpi_input: str,
    event_input: str,
    staging_dir: str,
    slab_output: str,
    funnel_output: str,
    start: Instant,
    end: Instant,
    positions: Sequence[int] = (1, 2),
    slab_range: tuple[float, float] = (10.0, 50.0),
    funnel_range: tuple[float, float] = (DISTINCT_LO, DISTINCT_HI),
) -> DataFrame:
    """Stage KPI and event lines once as Parquet, then write the slab report and the funnel from the copies.

    ``positions`` names the KPI fields to load, in order.  Returns both reports as
    written, one row per report, label and measure.
    """
    require(kpi_input=kpi_input, event_input=event_input, staging_dir=staging_dir, slab_output=slab_output,
            funnel_output=funnel_output, start=start, end=end)
    _refuse_existing(spark, slab_output, funnel_output, staging_dir)
    kpis = stage_kpis_parquet(read_numbered_lines(spark, kpi_input), f"{staging_dir}/kpis", positions)
    events = stage_events_parquet(read_numbered_lines(spark, event_input), f"{staging_dir}/events")
    write_report_single(kpi_slab_report(kpis, *slab_range), slab_output)
    lo, hi = funnel_range
    write_report_single(funnel_distinct(events, kpis, lo=lo, hi=hi, window="millis", start=start, end=end), funnel_output)
    slab = read_report(spark, slab_output, SLAB_REPORT_SCHEMA)
    funnel = read_report(spark, funnel_output, FUNNEL_SCHEMA)
    return _measures(slab, "slab", "slab", ["n", "total", "minimum", "maximum", "mean"]).union(
        _measures(funnel, "funnel", "campaign_name", FUNNEL_COLUMNS)
    )


def kpi_merge_job(
    spark: SparkSession, *, kpi_input: str, output: str, quarantine_path: str, previous: str | None = None
) -> DataFrame:
    """Merge KPI report files into one row per consumer; the last line of the last file wins.

    ``output`` receives ``consumers``, the merged table, and ``files``, each file's last line
    and number of lines per consumer.  ``previous`` names the output of an earlier run to
    merge into: a file that is read again replaces what it gave before, so repeating a run
    changes nothing.  Files rank by name.
    """
    require(kpi_input=kpi_input, output=output, quarantine_path=quarantine_path)
    _refuse_existing(spark, output, quarantine_path)
    parsed = _parsed_once(spark, kpi_input, classify_kpi_lines)
    consumer = F.upper(F.btrim(F.regexp_replace("consumer_id", "^\\x{FEFF}", ""), F.lit(" \t\r")))
    reason = F.coalesce("reason", F.when(consumer == "", "empty_consumer_id"))
    lines = parsed.withColumns({"consumer_id": consumer, "reason": reason})
    quarantine(_rejects(lines), quarantine_path)
    last = F.max(F.struct("line_no", "kpi1", "kpi2")).alias("last")
    files = _accepted(lines).groupBy("consumer_id", "file_name").agg(last, F.count("*").alias("lines"))
    if previous:
        before = read_parquet(spark, f"{previous}/files")
        files = before.join(parsed.select("file_name").distinct(), "file_name", "left_anti").unionByName(files)
    write_parquet(files, f"{output}/files")
    newest = F.max(F.struct("file_name", "last")).alias("newest")
    merged = read_parquet(spark, f"{output}/files").groupBy("consumer_id").agg(newest, F.sum("lines").alias("lines"))
    columns = ["newest.last.kpi1", "newest.last.kpi2", "newest.file_name", "newest.last.line_no"]
    write_parquet(merged.select("consumer_id", *columns, "lines"), f"{output}/consumers")
    return read_parquet(spark, f"{output}/consumers")


# ---------------------------------------------------------------------------
# Report round trips over the tables of one folder.


def funnel_round_trip(spark: SparkSession, funnel: DataFrame, path: str) -> DataFrame:
    """Write a funnel as one headerless CSV file and read it back under its schema."""
    write_report_single(funnel, path)
    return read_report(spark, path, FUNNEL_SCHEMA)


def events_round_trip(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Write parsed events as headerless CSV, one file per partition, and read them back."""
    write_report_parts(events, path)
    return read_report(spark, path, PARSED_EVENT_SCHEMA)


def run_write_report_single(spark: SparkSession, folder: str) -> DataFrame:
    """The funnel written as one headerless CSV file and read back."""
    t = Tables(spark, folder)
    return funnel_round_trip(spark, campaign_funnel(t.events, t.kpis), new_output_dir(spark, "funnel-report"))


def run_write_report_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed events written as headerless CSV, one file per partition, and read back."""
    events = read_events_plain(Tables(spark, folder).event_lines)
    return events_round_trip(spark, events, new_output_dir(spark, "event-report"))


# ---------------------------------------------------------------------------
# Command line.


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="campaignlens.plans.jobs", description="KPI and campaign funnel report jobs")
    sub = p.add_subparsers(dest="job", required=True)

    def add(name: str, events: bool, window: bool, staged: bool = False) -> argparse.ArgumentParser:
        s = sub.add_parser(name)
        s.add_argument("--inputLevel3", dest="kpi_input", required=True, help="KPI text file or folder")
        if events:
            s.add_argument("--inputLevel5", dest="event_input", required=True, help="event text file or folder")
        s.add_argument("--output", required=True, help="report folder; must not exist")
        if staged:
            s.add_argument("--staging", dest="staging_dir", required=True, help="Parquet staging folder")
        else:
            s.add_argument("--quarantine", dest="quarantine_path", required=True, help="quarantine folder")
            s.add_argument("--min", dest="lo", type=float, required=True)
            s.add_argument("--max", dest="hi", type=float, required=True)
        if window:
            s.add_argument("--startDate", dest="start", required=True)
            s.add_argument("--endDate", dest="end", required=True)
        return s

    add("kpi-stats", events=False, window=False)
    add("kpi-slab", events=False, window=False)
    add("funnel-kpi2", events=True, window=True)
    day = add("funnel-day", events=True, window=True)
    day.add_argument("--exclude-start-day", dest="include_start_day", action="store_false")
    add("staged-slab", events=False, window=False, staged=True)
    add("staged-funnel", events=True, window=True, staged=True)
    ingest = sub.add_parser("ingest-events", help="ingest new event files into a typed table, restartably")
    ingest.add_argument("--input", dest="incoming", required=True, help="folder that receives event text files")
    ingest.add_argument("--events", dest="events_path", required=True, help="typed event table")
    ingest.add_argument("--quarantine", dest="quarantine_path", required=True, help="rejected lines and reasons")
    ingest.add_argument("--checkpoint", dest="checkpoint_path", required=True, help="stream checkpoint folder")
    ingest.add_argument("--continuous", action="store_true", help="keep watching instead of stopping when done")
    return p


JOBS = {
    "kpi-stats": kpi_stats_job,
    "kpi-slab": kpi_slab_job,
    "funnel-kpi2": funnel_kpi2_job,
    "funnel-day": funnel_day_job,
    "staged-slab": staged_slab_job,
    "staged-funnel": staged_funnel_job,
}


def ingest_events_job(
    spark: SparkSession,
    *,
    incoming: str,
    events_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    continuous: bool = False,
) -> None:
    """Ingest event text files arriving in ``incoming``; a restart resumes from the checkpoint."""
    from campaignlens.streaming.ingest import read_line_stream, start_event_ingest

    require(incoming=incoming, events_path=events_path, quarantine_path=quarantine_path,
            checkpoint_path=checkpoint_path)
    query = start_event_ingest(
        read_line_stream(spark, incoming), events_path, quarantine_path, checkpoint_path,
        available_now=not continuous,
    )
    query.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    args = vars(_parser().parse_args(argv))
    name = args.pop("job")
    spark = SparkSession.builder.appName(f"campaignlens {name}").getOrCreate()
    if name == "ingest-events":
        ingest_events_job(spark, **args)
        return 0
    JOBS[name](spark, **args).agg(F.count(F.lit(1))).collect()
    return 0


if __name__ == "__main__":
    sys.exit(main())
