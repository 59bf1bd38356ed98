"""Readers and writers: raw text lines, KPI and event feeds, reports, staged Parquet."""

from campaignlens.sources.events import (
    classify_event_lines,
    event_csv_rejects,
    event_line_rejects,
    read_events_csv,
    read_events_plain,
)
from campaignlens.sources.files import read_events, read_kpis, read_kpis_wide_file
from campaignlens.sources.lines import read_lines, read_numbered_lines, write_lines
from campaignlens.sources.sinks import (
    read_parquet,
    read_report,
    write_parquet,
    write_report_parts,
    write_report_single,
)

__all__ = [
    "classify_event_lines",
    "event_csv_rejects",
    "event_line_rejects",
    "read_events",
    "read_events_csv",
    "read_events_plain",
    "read_kpis",
    "read_kpis_wide_file",
    "read_lines",
    "read_numbered_lines",
    "read_parquet",
    "read_report",
    "write_lines",
    "write_parquet",
    "write_report_parts",
    "write_report_single",
]
