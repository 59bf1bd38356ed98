"""Filters, flags, joins and aggregations over whole tables."""

from campaignlens.operators.aggregates import (
    cast_fields,
    distinct_events,
    group_stats,
    pivot_event_counts,
    project,
    sort_report,
    stats_to_rows,
    sum_by_key,
    summary_stats,
)
from campaignlens.operators.filters import (
    drop_unlabelled,
    filter_kpi_range,
    filter_window,
    filter_window_days,
    filter_window_millis,
)
from campaignlens.operators.flags import code_counts, code_presence, event_flags
from campaignlens.operators.joins import (
    join_consumers,
    kpi_multiplicity,
    qualifying_consumers,
    skew_join,
)

__all__ = [
    "cast_fields",
    "code_counts",
    "code_presence",
    "distinct_events",
    "drop_unlabelled",
    "event_flags",
    "filter_kpi_range",
    "filter_window",
    "filter_window_days",
    "filter_window_millis",
    "group_stats",
    "join_consumers",
    "kpi_multiplicity",
    "pivot_event_counts",
    "project",
    "qualifying_consumers",
    "skew_join",
    "sort_report",
    "stats_to_rows",
    "sum_by_key",
    "summary_stats",
]
