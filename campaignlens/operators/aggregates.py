"""Aggregations: summary statistics, grouped statistics, pivots and distinct reductions.

All of them are declarative ``groupBy``/``agg`` calls, which Spark runs as a
partial aggregate before the shuffle and a final one after it, so a hot key
(one consumer with a large share of events) is combined map-side and never
lands in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.numbers import strict_cast
from campaignlens.operators.flags import code_counts
from campaignlens.schemas import FUNNEL_CODES

STAT_NAMES = ["count", "sum", "min", "max", "mean", "stdev"]


def stat_columns(col: str, with_stdev: bool = True) -> list[Column]:
    """``n, total, minimum, maximum, mean`` (and population ``stdev``) of a column."""
    c = F.col(col)
    out = [
        F.count(c).alias("n"),
        F.sum(c).alias("total"),
        F.min(c).alias("minimum"),
        F.max(c).alias("maximum"),
        F.avg(c).alias("mean"),
    ]
    if with_stdev:
        out.append(F.stddev_pop(c).alias("stdev"))
    return out


def summary_stats(df: DataFrame, col: str) -> DataFrame:
    """One row of count, sum, min, max, mean and population stdev; ``n = 0`` and nulls when empty."""
    return df.agg(*stat_columns(col))


def group_stats(df: DataFrame, keys: Sequence[str], col: str, with_stdev: bool = False) -> DataFrame:
    """Count of rows and statistics of ``col`` per key; groups without rows do not appear."""
    stats = stat_columns(col, with_stdev)
    stats[0] = F.count(F.lit(1)).alias("n")
    return df.groupBy(*keys).agg(*stats)


def stats_to_rows(stats: DataFrame) -> DataFrame:
    """Turn a one-row statistics record into six ``(position, stat, value)`` rows."""
    names = ["n", "total", "minimum", "maximum", "mean", "stdev"]
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(label).alias("stat"),
                F.col(name).cast("double").alias("value"),
            )
            for i, (label, name) in enumerate(zip(STAT_NAMES, names))
        ]
    )
    return stats.select(F.inline(rows))


def pivot_event_counts(
    events: DataFrame, key: str | Sequence[str], codes: Mapping[str, int] = FUNNEL_CODES
) -> DataFrame:
    """One row per key with a count column per code; empty cells are 0."""
    keys = [key] if isinstance(key, str) else list(key)
    return events.groupBy(*keys).agg(*code_counts(codes))


def sum_by_key(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Element-wise sums of counter columns per key."""
    return df.groupBy(key).agg(*[F.sum(c).alias(c) for c in cols])


def sort_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending sort of a report (a range-partitioned sort, no single-task gather)."""
    return df.orderBy(*keys)


def project(df: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Select, rename and retype columns: ``{new_name: (source column, Spark type)}``."""
    return df.select(*[F.col(src).cast(typ).alias(name) for name, (src, typ) in columns.items()])


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per distinct ``(consumer_id, campaign_name, event_type_id)``; nulls equal each other."""
    return events.select("consumer_id", "campaign_name", "event_type_id").distinct()


def cast_fields(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert text columns to the given types, failing on text that is not a valid value."""
    return df.withColumns({name: strict_cast(name, to) for name, to in types.items()})
