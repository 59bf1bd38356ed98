"""Event-level queries: windows, flags, pivots, de-duplication, joins and unmatched ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.functions.numbers import trim_space
from campaignlens.functions.timestamps import epoch_millis
from campaignlens.operators.aggregates import distinct_events, pivot_event_counts, sum_by_key
from campaignlens.operators.filters import filter_window, filter_window_days, filter_window_millis
from campaignlens.operators.flags import event_flags
from campaignlens.operators.joins import join_consumers
from campaignlens.plans.funnels import DEFAULT_END, DEFAULT_START, dedup_events
from campaignlens.schemas import FUNNEL_COLUMNS
from campaignlens.sources.sinks import read_parquet, write_parquet
from campaignlens.tables import Tables, new_output_dir


def with_event_millis(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add ``event_ms``: the wall-clock event time read in ``zone`` as epoch milliseconds."""
    return events.withColumn("event_ms", epoch_millis("event_ts", zone))


def flag_sums_by_campaign(events: DataFrame) -> DataFrame:
    """Element-wise sums of the one-hot flags per campaign, over all events."""
    flags = event_flags(events.select("campaign_name", "event_type_id"))
    return sum_by_key(flags, "campaign_name", FUNNEL_COLUMNS).select(
        "campaign_name", *[F.col(c).cast("long").alias(c) for c in FUNNEL_COLUMNS]
    )


def write_deduplicated(events: DataFrame, path: str) -> DataFrame:
    """Write one row per event id as a Parquet table and return the written table."""
    write_parquet(dedup_events(events), path)
    return read_parquet(events.sparkSession, path)


def unmatched_event_consumers(events: DataFrame, kpis: DataFrame) -> DataFrame:
    """Per campaign, events whose consumer id has no KPI row, and how many a clean-up would fix.

    ``fixable`` counts unmatched events whose id, trimmed and upper-cased, is a
    KPI consumer id.  Events are reduced per (campaign, consumer) before either
    join, so a hot consumer never reaches one task as raw rows.
    """
    known = kpis.select("consumer_id").distinct()
    pairs = events.groupBy("campaign_name", "consumer_id").agg(F.count(F.lit(1)).alias("events"))
    unmatched = pairs.join(known, "consumer_id", "left_anti")
    cleaned = unmatched.withColumn("_clean", F.upper(trim_space("consumer_id")))
    fixed = cleaned.join(
        known.select(F.col("consumer_id").alias("_clean"), F.lit(True).alias("_fixable")), "_clean", "left"
    )
    return fixed.groupBy("campaign_name").agg(
        F.sum("events").cast("long").alias("events"),
        F.count(F.lit(1)).alias("consumers"),
        F.sum(F.when(F.col("_fixable"), F.col("events")).otherwise(0)).cast("long").alias("fixable"),
    )


# ---------------------------------------------------------------------------
# The queries over the tables of one folder.


def run_filter_window(spark: SparkSession, folder: str) -> DataFrame:
    """Events between the two window instants, both included."""
    return filter_window(Tables(spark, folder).events, DEFAULT_START, DEFAULT_END)


def run_filter_window_days(spark: SparkSession, folder: str) -> DataFrame:
    """Events on the calendar days from the start day through the end day."""
    return filter_window_days(Tables(spark, folder).events, DEFAULT_START, DEFAULT_END)


def run_filter_window_millis(spark: SparkSession, folder: str) -> DataFrame:
    """Events in the window by UTC epoch milliseconds, with event_ms."""
    # The same window on the stored column reaches the scan; the computed column never does.
    events = with_event_millis(filter_window(Tables(spark, folder).events, DEFAULT_START, DEFAULT_END))
    return filter_window_millis(events, DEFAULT_START, DEFAULT_END)


def run_event_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with four 0/1 funnel flags."""
    events = Tables(spark, folder).events.select("event_id", "campaign_name", "event_type_id")
    return event_flags(events)


def run_pivot_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel code counts per consumer over all events."""
    return pivot_event_counts(Tables(spark, folder).events, "consumer_id")


def run_flag_sums_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Summed funnel flags per campaign over all events."""
    return flag_sums_by_campaign(Tables(spark, folder).events)


def run_distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (consumer, campaign, code) among windowed events."""
    return distinct_events(filter_window(Tables(spark, folder).events, DEFAULT_START, DEFAULT_END))


def run_join_consumers(spark: SparkSession, folder: str) -> DataFrame:
    """Every event joined to every KPI row of its consumer, with kpi1 and kpi2."""
    t = Tables(spark, folder)
    return join_consumers(t.events, t.kpis)


def run_event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event id, written as a table and read back."""
    return write_deduplicated(Tables(spark, folder).events, new_output_dir(spark, "events-dedup"))


def run_unmatched_event_consumers(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign, events without a KPI row and how many a trimmed, upper-cased id would match."""
    t = Tables(spark, folder)
    return unmatched_event_consumers(t.events, t.kpis)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables).

_WINDOW = "event_ts BETWEEN TIMESTAMP '2014-12-01 05:36:55' AND TIMESTAMP '2014-12-15 05:36:55'"

FILTER_WINDOW_SQL = f"SELECT * FROM campaign_events WHERE {_WINDOW}"

FILTER_WINDOW_DAYS_SQL = """
SELECT * FROM campaign_events
WHERE event_ts >= TIMESTAMP '2014-12-01 00:00:00' AND event_ts < TIMESTAMP '2014-12-16 00:00:00'
"""

FILTER_WINDOW_MILLIS_SQL = f"SELECT *, epoch_ms(event_ts) AS event_ms FROM campaign_events WHERE {_WINDOW}"

EVENT_FLAGS_SQL = """
SELECT event_id, campaign_name, event_type_id,
       CASE WHEN event_type_id = 5 THEN 1 ELSE 0 END AS targeted,
       CASE WHEN event_type_id = 15 THEN 1 ELSE 0 END AS converted,
       CASE WHEN event_type_id = 30 THEN 1 ELSE 0 END AS cg,
       CASE WHEN event_type_id = 32 THEN 1 ELSE 0 END AS cg_converted
FROM campaign_events
"""

_COUNTS = """
       CAST(COUNT(CASE WHEN event_type_id = 5  THEN 1 END) AS BIGINT) AS targeted,
       CAST(COUNT(CASE WHEN event_type_id = 15 THEN 1 END) AS BIGINT) AS converted,
       CAST(COUNT(CASE WHEN event_type_id = 30 THEN 1 END) AS BIGINT) AS cg,
       CAST(COUNT(CASE WHEN event_type_id = 32 THEN 1 END) AS BIGINT) AS cg_converted"""

PIVOT_EVENT_COUNTS_SQL = f"SELECT consumer_id,{_COUNTS} FROM campaign_events GROUP BY consumer_id"

FLAG_SUMS_BY_CAMPAIGN_SQL = f"SELECT campaign_name,{_COUNTS} FROM campaign_events GROUP BY campaign_name"

DISTINCT_EVENTS_SQL = f"""
SELECT DISTINCT consumer_id, campaign_name, event_type_id FROM campaign_events WHERE {_WINDOW}
"""

JOIN_CONSUMERS_SQL = """
SELECT e.*, k.kpi1, k.kpi2 FROM campaign_events e JOIN consumer_kpis k ON e.consumer_id = k.consumer_id
"""

EVENT_DEDUP_SQL = "SELECT DISTINCT * FROM campaign_events"

UNMATCHED_EVENT_CONSUMERS_SQL = """
WITH known AS (SELECT DISTINCT consumer_id FROM consumer_kpis),
u AS (SELECT e.* FROM campaign_events e WHERE e.consumer_id NOT IN (SELECT consumer_id FROM known))
SELECT campaign_name, CAST(COUNT(*) AS BIGINT) AS events, CAST(COUNT(DISTINCT consumer_id) AS BIGINT) AS consumers,
       CAST(SUM(CASE WHEN upper(regexp_replace(consumer_id, '^\\s+|\\s+$', '', 'g')) IN (SELECT consumer_id FROM known)
                THEN 1 ELSE 0 END) AS BIGINT) AS fixable
FROM u GROUP BY campaign_name
"""
