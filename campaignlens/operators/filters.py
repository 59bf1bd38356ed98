"""Row filters on KPI and event tables.

Every predicate compares a bare column with a literal, so Catalyst pushes it
into the Parquet scan (row-group skipping on min/max statistics) and prunes the
columns the rest of the plan does not read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.labels import in_range
from campaignlens.functions.timestamps import day_window, millis_of, ntz_literal

Instant = str | dt.datetime | dt.date


def filter_kpi_range(kpis: DataFrame, lo: float, hi: float, kpi_col: str = "kpi1") -> DataFrame:
    """Rows with ``lo <= kpi_col <= hi``; null never qualifies, reversed bounds select nothing."""
    return kpis.where(in_range(kpi_col, lo, hi))


def filter_window(events: DataFrame, start: Instant, end: Instant, ts_col: str = "event_ts") -> DataFrame:
    """Events with ``start <= ts <= end`` on wall-clock time; null times are dropped."""
    ts = F.col(ts_col)
    return events.where((ts >= ntz_literal(start)) & (ts <= ntz_literal(end)))


def filter_window_days(
    events: DataFrame,
    start: Instant,
    end: Instant,
    include_start_day: bool = True,
    ts_col: str = "event_ts",
) -> DataFrame:
    """Events whose calendar day runs from the day of ``start`` through the day of ``end``.

    Written as ``lower <= ts < upper`` with midnight bounds computed on the driver,
    so the predicate stays on the bare column.  ``include_start_day=False`` drops
    the start day when ``start`` is written with a time of day (not a bare date).
    """
    lower, upper = day_window(start, end, include_start_day)
    ts = F.col(ts_col)
    return events.where((ts >= ntz_literal(lower)) & (ts < ntz_literal(upper)))


def filter_window_millis(
    events: DataFrame, start: Instant, end: Instant, millis_col: str = "event_ms", zone: str = "UTC"
) -> DataFrame:
    """Events whose epoch-millisecond column lies between the two bounds read in ``zone``."""
    ms = F.col(millis_col)
    return events.where((ms >= F.lit(millis_of(start, zone))) & (ms <= F.lit(millis_of(end, zone))))


def drop_unlabelled(df: DataFrame, col: str = "slab") -> DataFrame:
    """Rows whose derived label is set."""
    return df.where(F.col(col).isNotNull())


def select_where(df: DataFrame, columns: list[str], condition: Column) -> DataFrame:
    """``df.where(condition).select(*columns)``, evaluating every expression once.

    Spark pushes a filter on derived columns below the projection that derives
    them, so a parser's work (splitting, pattern tests, casts) would run twice
    per row: once for the filter and once for the output.  Passing each row
    through an array of zero or one element keeps the filter above the
    projection; it halves the cost of the line parsers.
    """
    packed = F.array(F.struct(*[F.col(c) for c in columns], condition.alias("_keep")))
    return df.select(F.inline(F.filter(packed, lambda row: row["_keep"]))).drop("_keep")
