"""One-hot funnel flags and conditional counts of event codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.schemas import FUNNEL_CODES


def code_flag(code: int, type_col: str = "event_type_id") -> Column:
    """1 when the event type equals ``code``, else 0 (a null type gives 0)."""
    return F.when(F.col(type_col) == F.lit(code), F.lit(1)).otherwise(F.lit(0))


def event_flags(
    events: DataFrame, codes: Mapping[str, int] = FUNNEL_CODES, type_col: str = "event_type_id"
) -> DataFrame:
    """Add one 0/1 column per funnel code; any other or null code gives all zeros."""
    return events.withColumns({name: code_flag(code, type_col) for name, code in codes.items()})


def code_counts(codes: Mapping[str, int] = FUNNEL_CODES, type_col: str = "event_type_id") -> list[Column]:
    """Aggregates counting rows of each code; an empty cell is 0, never null."""
    return [F.count_if(F.col(type_col) == F.lit(code)).alias(name) for name, code in codes.items()]


def code_presence(codes: Mapping[str, int] = FUNNEL_CODES, type_col: str = "event_type_id") -> list[Column]:
    """Aggregates giving 1 when a group holds the code at least once, else 0."""
    return [
        F.max(code_flag(code, type_col)).cast("long").alias(name) for name, code in codes.items()
    ]
