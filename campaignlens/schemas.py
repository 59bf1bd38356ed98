"""Schemas, event codes and formats shared by the whole package."""

from __future__ import annotations

from pyspark.sql import types as T

# Funnel columns and the event type code each one counts.
FUNNEL_CODES: dict[str, int] = {
    "targeted": 5,
    "converted": 15,
    "cg": 30,
    "cg_converted": 32,
}

FUNNEL_COLUMNS: list[str] = list(FUNNEL_CODES)

# Event times in the raw feeds: zero-padded wall-clock time, no zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

KPI_SCHEMA = T.StructType(
    [
        T.StructField("consumer_id", T.StringType(), False),
        T.StructField("kpi1", T.DoubleType(), True),
        T.StructField("kpi2", T.DoubleType(), True),
        T.StructField("kpi3", T.DoubleType(), True),
        T.StructField("kpi4", T.DoubleType(), True),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("consumer_id", T.StringType(), False),
        T.StructField("campaign_name", T.StringType(), True),
        T.StructField("event_ts", T.TimestampNTZType(), True),
        T.StructField("event_type_id", T.IntegerType(), True),
        T.StructField("received_at", T.TimestampNTZType(), False),
    ]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

PARSED_KPI_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("consumer_id", T.StringType(), True),
        T.StructField("kpi1", T.DoubleType(), True),
        T.StructField("kpi2", T.DoubleType(), True),
    ]
)

PARSED_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("consumer_id", T.StringType(), True),
        T.StructField("campaign_name", T.StringType(), True),
        T.StructField("event_ts", T.TimestampNTZType(), True),
        T.StructField("event_type_id", T.IntegerType(), True),
    ]
)

FUNNEL_SCHEMA = T.StructType(
    [T.StructField("campaign_name", T.StringType(), True)]
    + [T.StructField(c, T.LongType(), True) for c in FUNNEL_COLUMNS]
)

SLAB_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("segment_id", T.IntegerType(), True),
        T.StructField("slab", T.StringType(), True),
        T.StructField("n", T.LongType(), True),
        T.StructField("total", T.DoubleType(), True),
        T.StructField("minimum", T.DoubleType(), True),
        T.StructField("maximum", T.DoubleType(), True),
        T.StructField("mean", T.DoubleType(), True),
    ]
)

STATS_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), True),
        T.StructField("stat", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
    ]
)
