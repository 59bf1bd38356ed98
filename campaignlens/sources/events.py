"""Parsing raw campaign event lines into typed event rows.

The plain dialect follows the original funnel jobs (delete quotes, split at
commas, fields by position, extra fields ignored).  The csv dialect reads the
lines as headerless CSV under a four-column schema with Spark's CSV parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.numbers import INTEGER_PATTERN, to_int
from campaignlens.functions.text import field, plain_fields
from campaignlens.functions.timestamps import parse_timestamp
from campaignlens.operators.filters import select_where
from campaignlens.sources.csv_fields import blank_to_null, csv_fields, restore_bom

PARSED_EVENT_COLUMNS = ["file_name", "line_no", "consumer_id", "campaign_name", "event_ts", "event_type_id"]


def classify_event_lines(lines: DataFrame) -> DataFrame:
    """Cut lines by the plain rule; add the typed event columns and ``reason``.

    ``reason`` is null for a valid line, otherwise the first that applies:
    ``too_few_fields`` (fewer than four fields after quote removal),
    ``bad_timestamp`` (field 2 is not a zero-padded ``yyyy-MM-dd HH:mm:ss``
    naming a real time) or ``bad_code`` (field 3 is not an integer).
    """
    fields = plain_fields("line")
    ts = parse_timestamp(field(fields, 2))
    code = to_int(field(fields, 3))
    reason = (
        F.when(F.size(fields) < 4, F.lit("too_few_fields"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
        .when(code.isNull(), F.lit("bad_code"))
    )
    return lines.select(
        "*",
        field(fields, 0).alias("consumer_id"),
        field(fields, 1).alias("campaign_name"),
        ts.alias("event_ts"),
        code.alias("event_type_id"),
        field(fields, 2).alias("ts_text"),
        reason.alias("reason"),
    )


def read_events_plain(lines: DataFrame) -> DataFrame:
    """Valid event lines by the plain rule, typed."""
    c = classify_event_lines(lines)
    return select_where(c, PARSED_EVENT_COLUMNS, F.col("reason").isNull())


def event_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines the plain rule cannot parse, unchanged, with the reason: the quarantine rows."""
    c = classify_event_lines(lines)
    return select_where(c, ["file_name", "line_no", "line", "reason"], F.col("reason").isNotNull())


def classify_event_csv(lines: DataFrame) -> DataFrame:
    """Parse lines as headerless four-field CSV; add typed columns and ``valid``.

    Field 2 must be empty or a strict timestamp; field 3 empty or an optional
    sign and digits with nothing around them.
    """
    r = csv_fields(F.col("line"), 4)
    ts_text, code_text = blank_to_null(r["f2"]), blank_to_null(r["f3"])
    ts = parse_timestamp(ts_text)
    code = F.when(code_text.rlike(INTEGER_PATTERN), code_text.try_cast("int"))
    valid = (
        (F.col("line") != "")
        & r["_corrupt"].isNull()
        & (ts_text.isNull() | ts.isNotNull())
        & (code_text.isNull() | code.isNotNull())
    )
    return lines.select(
        "*",
        restore_bom(blank_to_null(r["f0"])).alias("consumer_id"),
        blank_to_null(r["f1"]).alias("campaign_name"),
        ts.alias("event_ts"),
        code.alias("event_type_id"),
        valid.alias("valid"),
    )


def read_events_csv(lines: DataFrame) -> DataFrame:
    """Valid CSV event lines, typed; empty fields give null."""
    c = classify_event_csv(lines)
    return select_where(c, PARSED_EVENT_COLUMNS, F.col("valid"))


def event_csv_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not valid four-field CSV events, set aside unchanged."""
    c = classify_event_csv(lines)
    return select_where(c, ["file_name", "line_no", "line"], ~F.col("valid"))
