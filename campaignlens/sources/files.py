"""Loading KPI and event report files straight from a path.

Each loader numbers the lines of the files (so every row keeps its file name and
line number) and parses them in the chosen dialect: ``"csv"`` honours quoting
and needs exactly the declared number of fields; ``"plain"`` deletes quotes and
splits at commas, ignoring extra fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from campaignlens.sources.events import read_events_csv, read_events_plain
from campaignlens.sources.kpis import read_kpis_csv, read_kpis_plain, read_kpis_wide
from campaignlens.sources.lines import read_numbered_lines

DIALECTS = ("csv", "plain")


def _check(dialect: str) -> None:
    if dialect not in DIALECTS:
        raise ValueError(f"dialect must be one of {DIALECTS}, not {dialect!r}")


def read_kpis(spark: SparkSession, path: str, dialect: str = "csv") -> DataFrame:
    """KPI rows ``file_name, line_no, consumer_id, kpi1, kpi2`` from headerless KPI files."""
    _check(dialect)
    lines = read_numbered_lines(spark, path)
    return read_kpis_csv(lines) if dialect == "csv" else read_kpis_plain(lines)


def read_events(spark: SparkSession, path: str, dialect: str = "csv") -> DataFrame:
    """Event rows ``file_name, line_no, consumer_id, campaign_name, event_ts, event_type_id``."""
    _check(dialect)
    lines = read_numbered_lines(spark, path)
    return read_events_csv(lines) if dialect == "csv" else read_events_plain(lines)


def read_kpis_wide_file(spark: SparkSession, path: str, positions: Sequence[int]) -> DataFrame:
    """The id and the KPI fields at ``positions`` of wide KPI files, named ``kpi1..kpiN`` in list order."""
    return read_kpis_wide(read_numbered_lines(spark, path), positions)
