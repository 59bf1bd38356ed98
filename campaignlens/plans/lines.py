"""Queries over raw report lines: cutting, parsing, validation and Parquet staging.

The raw-line tables hold one row per text line with its file name and line
number.  Parsing is a projection over them - one pass, no shuffle - and every
line is either parsed or quarantined with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.functions.text import first_token, split_fields, strip_quotes
from campaignlens.functions.timestamps import epoch_millis
from campaignlens.operators.filters import select_where
from campaignlens.sources.events import (
    classify_event_lines,
    event_csv_rejects,
    event_line_rejects,
    read_events_csv,
    read_events_plain,
)
from campaignlens.sources.kpis import (
    cast_kpi_fields,
    kpi_csv_rejects,
    kpi_line_rejects,
    read_kpis_csv,
    read_kpis_plain,
    read_kpis_wide,
)
from campaignlens.sources.sinks import read_parquet, write_parquet
from campaignlens.tables import Tables, new_output_dir

# Field positions of the wide KPI load: list order names the columns.
WIDE_POSITIONS = [3, 1]
# Field positions staged by the Parquet conversion of KPI lines.
STAGED_POSITIONS = [1, 2]


def strip_quote_lines(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_no", strip_quotes("line").alias("value"))


def split_field_lines(lines: DataFrame) -> DataFrame:
    fields = split_fields("line")
    return lines.select("file_name", "line_no", fields.alias("fields"), F.size(fields).alias("n_fields"))


def first_token_lines(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_no", first_token("line").alias("value"))


def event_dates(lines: DataFrame) -> DataFrame:
    """Valid event lines with their timestamp text and calendar date."""
    c = classify_event_lines(lines).withColumn("event_date", F.col("event_ts").cast("date"))
    return select_where(c, ["file_name", "line_no", "ts_text", "event_date"], F.col("reason").isNull())


def event_millis(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Valid event lines with their timestamp text as epoch milliseconds in ``zone``."""
    c = classify_event_lines(lines).withColumn("event_ms", epoch_millis("event_ts", zone))
    return select_where(c, ["file_name", "line_no", "ts_text", "event_ms"], F.col("reason").isNull())


def quarantine(rejects: DataFrame, path: str) -> DataFrame:
    """Write rejected lines and reasons as a Parquet quarantine table and return it."""
    write_parquet(rejects, path)
    return read_parquet(rejects.sparkSession, path)


def staged_events(lines: DataFrame) -> DataFrame:
    """Parsed events in the staged layout: event time as epoch milliseconds (UTC)."""
    return read_events_plain(lines).select(
        "consumer_id", "campaign_name", epoch_millis("event_ts").alias("event_ms"), "event_type_id"
    )


def stage_events_parquet(lines: DataFrame, path: str) -> DataFrame:
    """Write the parsed events as Parquet once and read the copy back."""
    write_parquet(staged_events(lines), path)
    return read_parquet(lines.sparkSession, path)


def staged_kpis(lines: DataFrame, positions: Sequence[int] = STAGED_POSITIONS) -> DataFrame:
    return read_kpis_wide(lines, positions).drop("file_name", "line_no")


def stage_kpis_parquet(lines: DataFrame, path: str, positions: Sequence[int] = STAGED_POSITIONS) -> DataFrame:
    """Write the parsed KPIs of the chosen positions as Parquet once and read the copy back."""
    write_parquet(staged_kpis(lines, positions), path)
    return read_parquet(lines.sparkSession, path)


# ---------------------------------------------------------------------------
# The queries over the tables of one folder.


def run_strip_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """KPI report lines with every double quote removed."""
    return strip_quote_lines(Tables(spark, folder).kpi_lines)


def run_split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """KPI report lines split at every comma, with the field count."""
    return split_field_lines(Tables(spark, folder).kpi_lines)


def run_first_token(spark: SparkSession, folder: str) -> DataFrame:
    """The text of each KPI report line before its first space."""
    return first_token_lines(Tables(spark, folder).kpi_lines)


def run_cast_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Valid KPI lines with typed KPIs and kpi1 held as a 32-bit float."""
    return cast_kpi_fields(Tables(spark, folder).kpi_lines)


def run_parse_event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Valid event lines with their timestamp text and calendar date."""
    return event_dates(Tables(spark, folder).event_lines)


def run_parse_epoch_millis(spark: SparkSession, folder: str) -> DataFrame:
    """Valid event lines with their timestamp as UTC epoch milliseconds."""
    return event_millis(Tables(spark, folder).event_lines)


def run_read_kpis_plain(spark: SparkSession, folder: str) -> DataFrame:
    """KPI lines parsed by the plain rule; rejected lines are written to a quarantine table."""
    lines = Tables(spark, folder).kpi_lines
    quarantine(kpi_line_rejects(lines), new_output_dir(spark, "kpi-plain-rejects"))
    return read_kpis_plain(lines)


def run_read_kpis_csv(spark: SparkSession, folder: str) -> DataFrame:
    """KPI lines parsed as three-field CSV; rejected lines are written to a quarantine table."""
    lines = Tables(spark, folder).kpi_lines
    quarantine(kpi_csv_rejects(lines), new_output_dir(spark, "kpi-csv-rejects"))
    return read_kpis_csv(lines)


def run_read_kpis_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Wide KPI lines loaded with fields 3 and 1 as kpi1 and kpi2."""
    return read_kpis_wide(Tables(spark, folder).kpi_lines, WIDE_POSITIONS)


def run_read_events_plain(spark: SparkSession, folder: str) -> DataFrame:
    """Event lines parsed by the plain rule; rejected lines are written to a quarantine table."""
    lines = Tables(spark, folder).event_lines
    quarantine(event_line_rejects(lines), new_output_dir(spark, "event-plain-rejects"))
    return read_events_plain(lines)


def run_read_events_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Event lines parsed as four-field CSV; rejected lines are written to a quarantine table."""
    lines = Tables(spark, folder).event_lines
    quarantine(event_csv_rejects(lines), new_output_dir(spark, "event-csv-rejects"))
    return read_events_csv(lines)


def run_kpi_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """KPI lines the plain rule rejects, with reasons, written as a quarantine table."""
    rejects = kpi_line_rejects(Tables(spark, folder).kpi_lines)
    return quarantine(rejects, new_output_dir(spark, "kpi-quarantine"))


def run_event_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Event lines the plain rule rejects, with reasons, written as a quarantine table."""
    rejects = event_line_rejects(Tables(spark, folder).event_lines)
    return quarantine(rejects, new_output_dir(spark, "event-quarantine"))


def run_stage_events_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed events staged as Parquet with epoch-millisecond times, read back."""
    return stage_events_parquet(Tables(spark, folder).event_lines, new_output_dir(spark, "staged-events"))


def run_stage_kpis_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed KPI lines (fields 1 and 2) staged as Parquet, read back."""
    return stage_kpis_parquet(Tables(spark, folder).kpi_lines, new_output_dir(spark, "staged-kpis"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables).

STRIP_QUOTES_SQL = """
SELECT file_name, line_no, replace(line, '"', '') AS value FROM kpi_lines
"""

SPLIT_FIELDS_SQL = """
SELECT file_name, line_no, string_split(line, ',') AS fields,
       CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields
FROM kpi_lines
"""

FIRST_TOKEN_SQL = """
SELECT file_name, line_no, split_part(line, ' ', 1) AS value FROM kpi_lines
"""

# The plain rule in DuckDB: the number pattern of the parser, applied to trimmed fields.
_NUM = r"'^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$|^(?i)[+-]?(nan|inf|infinity)$'"
_TRIM = r"regexp_replace({f}, '^\s+|\s+$', '', 'g')"


def number_ok_sql(f: str) -> str:
    """DuckDB test that the text of field expression ``f`` is a number by the parser's rule."""
    return f"regexp_matches({_TRIM.format(f=f)}, {_NUM})"


def number_value_sql(f: str) -> str:
    """DuckDB value of the number in field expression ``f``."""
    return f"CAST({_TRIM.format(f=f)} AS DOUBLE)"


_KPI_FIELDS = """
SELECT file_name, line_no, line, string_split(replace(line, '"', ''), ',') AS f FROM kpi_lines
"""

READ_KPIS_PLAIN_SQL = f"""
WITH x AS ({_KPI_FIELDS})
SELECT file_name, line_no, f[1] AS consumer_id, {number_value_sql('f[2]')} AS kpi1, {number_value_sql('f[3]')} AS kpi2
FROM x WHERE len(f) >= 3 AND {number_ok_sql('f[2]')} AND {number_ok_sql('f[3]')}
"""

CAST_FIELDS_SQL = f"""
WITH x AS ({_KPI_FIELDS})
SELECT file_name, line_no, f[1] AS consumer_id, {number_value_sql('f[2]')} AS kpi1, {number_value_sql('f[3]')} AS kpi2,
       CAST(CAST({_TRIM.format(f='f[2]')} AS FLOAT) AS DOUBLE) AS kpi1_float
FROM x WHERE len(f) >= 3 AND {number_ok_sql('f[2]')} AND {number_ok_sql('f[3]')}
"""

KPI_LINE_VALIDATION_SQL = f"""
WITH x AS ({_KPI_FIELDS})
SELECT file_name, line_no, line,
       CASE WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN NOT {number_ok_sql('f[2]')} THEN 'bad_kpi1'
            ELSE 'bad_kpi2' END AS reason
FROM x WHERE len(f) < 3 OR NOT {number_ok_sql('f[2]')} OR NOT {number_ok_sql('f[3]')}
"""

READ_KPIS_WIDE_SQL = f"""
WITH x AS ({_KPI_FIELDS})
SELECT file_name, line_no, f[1] AS consumer_id, {number_value_sql('f[4]')} AS kpi1, {number_value_sql('f[2]')} AS kpi2
FROM x WHERE len(f) > 3 AND {number_ok_sql('f[4]')} AND {number_ok_sql('f[2]')}
"""

STAGE_KPIS_PARQUET_SQL = f"""
WITH x AS ({_KPI_FIELDS})
SELECT f[1] AS consumer_id, {number_value_sql('f[2]')} AS kpi1, {number_value_sql('f[3]')} AS kpi2
FROM x WHERE len(f) > 2 AND {number_ok_sql('f[2]')} AND {number_ok_sql('f[3]')}
"""

_TS = r"'^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$'"
_EVENT_FIELDS = f"""
SELECT file_name, line_no, line, f,
       CASE WHEN regexp_matches(f[3], {_TS}) THEN TRY_STRPTIME(f[3], '%Y-%m-%d %H:%M:%S') END AS ts,
       CASE WHEN regexp_matches({_TRIM.format(f='f[4]')}, '^[+-]?\\d+$')
            THEN TRY_CAST({_TRIM.format(f='f[4]')} AS INTEGER) END AS code
FROM (SELECT file_name, line_no, line, string_split(replace(line, '"', ''), ',') AS f FROM event_lines)
"""

READ_EVENTS_PLAIN_SQL = f"""
WITH x AS ({_EVENT_FIELDS})
SELECT file_name, line_no, f[1] AS consumer_id, f[2] AS campaign_name, ts AS event_ts, code AS event_type_id
FROM x WHERE len(f) >= 4 AND ts IS NOT NULL AND code IS NOT NULL
"""

EVENT_LINE_VALIDATION_SQL = f"""
WITH x AS ({_EVENT_FIELDS})
SELECT file_name, line_no, line,
       CASE WHEN len(f) < 4 THEN 'too_few_fields' WHEN ts IS NULL THEN 'bad_timestamp' ELSE 'bad_code' END AS reason
FROM x WHERE len(f) < 4 OR ts IS NULL OR code IS NULL
"""

PARSE_EVENT_DATE_SQL = f"""
WITH x AS ({_EVENT_FIELDS})
SELECT file_name, line_no, f[3] AS ts_text, CAST(ts AS DATE) AS event_date
FROM x WHERE len(f) >= 4 AND ts IS NOT NULL AND code IS NOT NULL
"""

PARSE_EPOCH_MILLIS_SQL = f"""
WITH x AS ({_EVENT_FIELDS})
SELECT file_name, line_no, f[3] AS ts_text, epoch_ms(ts) AS event_ms
FROM x WHERE len(f) >= 4 AND ts IS NOT NULL AND code IS NOT NULL
"""

STAGE_EVENTS_PARQUET_SQL = f"""
WITH x AS ({_EVENT_FIELDS})
SELECT f[1] AS consumer_id, f[2] AS campaign_name, epoch_ms(ts) AS event_ms, code AS event_type_id
FROM x WHERE len(f) >= 4 AND ts IS NOT NULL AND code IS NOT NULL
"""
