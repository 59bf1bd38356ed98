"""Per-campaign funnels: targeted, converted, control-group and control-converted counts.

Every funnel has the same three steps:

1. keep the events in the time window (a pushed-down predicate on ``event_ts``);
2. reduce them per ``(consumer_id, campaign_name)`` to one row of code counts -
   a partial aggregate before the shuffle, so a consumer with a large share of
   all events is combined map-side;
3. join those pairs to ``kpi_multiplicity`` (the number of qualifying KPI rows
   of each consumer) and sum ``count * m`` per campaign.

Step 3 gives exactly the counts of the event-by-KPI-row join - an event joins
each qualifying KPI row of its consumer - without ever materialising it.  The
variants change the window (instant, calendar day, epoch milliseconds), the KPI
column, whether a consumer's repeated events count once, or the grouping.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.functions.labels import in_range, slab_text
from campaignlens.operators.filters import (
    filter_window,
    filter_window_days,
    filter_window_millis,
)
from campaignlens.operators.flags import code_counts, code_presence
from campaignlens.operators.joins import kpi_multiplicity, qualifying_consumers
from campaignlens.schemas import FUNNEL_CODES
from campaignlens.tables import Tables

Instant = str | dt.datetime | dt.date

# Parameters of the standard campaign report runs.
DEFAULT_LO, DEFAULT_HI = 10.0, 50.0
DEFAULT_START, DEFAULT_END = "2014-12-01 05:36:55", "2014-12-15 05:36:55"
# The distinct-consumer funnel runs with its own fixed KPI range.
DISTINCT_LO, DISTINCT_HI = 2.0, 52.0
# KPI slabs of the multi-range funnel.
FUNNEL_SLABS: list[tuple[float, float]] = [(0.0, 10.0), (10.0, 50.0), (50.0, 100.0)]

PAIR_KEYS = ["consumer_id", "campaign_name"]


def windowed_events(
    events: DataFrame,
    start: Instant,
    end: Instant,
    window: str = "instant",
    include_start_day: bool = True,
) -> DataFrame:
    """Events inside the window: ``instant`` (to the second), ``day`` (whole days) or ``millis``."""
    if window == "instant":
        return filter_window(events, start, end)
    if window == "day":
        return filter_window_days(events, start, end, include_start_day)
    if window == "millis":
        return filter_window_millis(events, start, end)
    raise ValueError(f"unknown window kind: {window!r}")


def pair_counts(
    events: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
    codes: Mapping[str, int] = FUNNEL_CODES,
    distinct: bool = False,
) -> DataFrame:
    """One row per key with each code's count (or 0/1 presence when ``distinct``)."""
    aggs = code_presence(codes) if distinct else code_counts(codes)
    return events.groupBy(*keys).agg(*aggs)


def weighted_sums(
    pairs: DataFrame,
    weights: DataFrame,
    group: Sequence[str],
    columns: Sequence[str],
    weight_col: str = "m",
) -> DataFrame:
    """Join pairs to per-consumer weights and sum ``column * weight`` per group."""
    joined = pairs.join(weights, "consumer_id", "inner")
    return joined.groupBy(*group).agg(
        *[F.sum(F.col(c) * F.col(weight_col)).cast("long").alias(c) for c in columns]
    )


def campaign_funnel(
    events: DataFrame,
    kpis: DataFrame,
    lo: float = DEFAULT_LO,
    hi: float = DEFAULT_HI,
    start: Instant = DEFAULT_START,
    end: Instant = DEFAULT_END,
    kpi_col: str = "kpi1",
    window: str = "instant",
    include_start_day: bool = True,
    distinct: bool = False,
    codes: Mapping[str, int] = FUNNEL_CODES,
) -> DataFrame:
    """Per campaign, counts of each funnel code among events joined to in-range KPI rows.

    A campaign appears when it has at least one joined event of any code.  With
    ``distinct=True`` a consumer's repeated events of one code in one campaign
    count once (still times its number of qualifying KPI rows).
    """
    ev = windowed_events(events, start, end, window, include_start_day)
    pairs = pair_counts(ev, PAIR_KEYS, codes, distinct)
    weights = kpi_multiplicity(kpis, lo, hi, kpi_col)
    return weighted_sums(pairs, weights, ["campaign_name"], list(codes))


def funnel_by_kpi2(events: DataFrame, kpis: DataFrame, **kw) -> DataFrame:
    """The funnel with consumers chosen by their second KPI."""
    return campaign_funnel(events, kpis, kpi_col="kpi2", **kw)


def funnel_by_day(events: DataFrame, kpis: DataFrame, include_start_day: bool = True, **kw) -> DataFrame:
    """The funnel over whole calendar days from the day of ``start`` to the day of ``end``."""
    return campaign_funnel(events, kpis, window="day", include_start_day=include_start_day, **kw)


def funnel_distinct(
    events: DataFrame,
    kpis: DataFrame,
    lo: float = DISTINCT_LO,
    hi: float = DISTINCT_HI,
    window: str = "instant",
    **kw,
) -> DataFrame:
    """Distinct consumers per campaign and code rather than events, over the fixed 2-52 range."""
    return campaign_funnel(events, kpis, lo=lo, hi=hi, window=window, distinct=True, **kw)


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``; rows sharing an id are whole-row copies of one delivery."""
    return events.distinct()


def funnel_dedup(events: DataFrame, kpis: DataFrame, **kw) -> DataFrame:
    """The default funnel after dropping repeated deliveries of an event."""
    start = kw.pop("start", DEFAULT_START)
    end = kw.pop("end", DEFAULT_END)
    needed = filter_window(events, start, end).select("event_id", *PAIR_KEYS, "event_ts", "event_type_id")
    ev = dedup_events(needed)
    return campaign_funnel(ev, kpis, start=start, end=end, **kw)


def consumer_funnel(
    events: DataFrame,
    kpis: DataFrame,
    lo: float = DEFAULT_LO,
    hi: float = DEFAULT_HI,
    start: Instant = DEFAULT_START,
    end: Instant = DEFAULT_END,
    codes: Mapping[str, int] = FUNNEL_CODES,
) -> DataFrame:
    """Funnel counts per consumer and campaign; summing over consumers gives ``campaign_funnel``."""
    pairs = pair_counts(filter_window(events, start, end), PAIR_KEYS, codes)
    joined = pairs.join(kpi_multiplicity(kpis, lo, hi), "consumer_id", "inner")
    return joined.select(
        "consumer_id", "campaign_name", *[(F.col(c) * F.col("m")).cast("long").alias(c) for c in codes]
    )


def funnel_by_day_series(
    events: DataFrame,
    kpis: DataFrame,
    lo: float = DEFAULT_LO,
    hi: float = DEFAULT_HI,
    start: Instant = DEFAULT_START,
    end: Instant = DEFAULT_END,
    codes: Mapping[str, int] = FUNNEL_CODES,
) -> DataFrame:
    """Daily funnel: per campaign and event day, counts inside the window."""
    ev = filter_window(events, start, end).withColumn("event_day", F.col("event_ts").cast("date"))
    pairs = pair_counts(ev, [*PAIR_KEYS, "event_day"], codes)
    return weighted_sums(pairs, kpi_multiplicity(kpis, lo, hi), ["campaign_name", "event_day"], list(codes))


def slab_memberships(
    kpis: DataFrame, ranges: Sequence[tuple[float, float]], kpi_col: str = "kpi1"
) -> DataFrame:
    """``consumer_id, segment_id, slab, kpi``: one row per KPI row and range holding it.

    A value on a shared bound belongs to both ranges; values outside every range
    and nulls give no row.  One scan covers all ranges.
    """
    hits = F.array(
        *[
            F.when(
                in_range(kpi_col, lo, hi),
                F.struct(F.lit(i).alias("segment_id"), F.lit(slab_text(lo, hi)).alias("slab")),
            )
            for i, (lo, hi) in enumerate(ranges, start=1)
        ]
    )
    any_hit: Column = F.lit(False)
    for lo, hi in ranges:
        any_hit = any_hit | in_range(kpi_col, lo, hi)
    return (
        kpis.where(any_hit)
        .select(
            "consumer_id",
            F.col(kpi_col).alias("kpi"),
            F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("h"),
        )
        .select("consumer_id", "h.segment_id", "h.slab", "kpi")
    )


def funnel_multi_range(
    events: DataFrame,
    kpis: DataFrame,
    ranges: Sequence[tuple[float, float]] = FUNNEL_SLABS,
    start: Instant = DEFAULT_START,
    end: Instant = DEFAULT_END,
    codes: Mapping[str, int] = FUNNEL_CODES,
) -> DataFrame:
    """Funnel per KPI slab and campaign, all slabs from one scan of each table."""
    weights = slab_memberships(kpis, ranges).groupBy("consumer_id", "slab").agg(F.count(F.lit(1)).alias("m"))
    pairs = pair_counts(filter_window(events, start, end), PAIR_KEYS, codes)
    return weighted_sums(pairs, weights, ["slab", "campaign_name"], list(codes))


def funnel_uplift(funnel: DataFrame) -> DataFrame:
    """Target and control conversion rates and their difference; null when a denominator is 0."""
    target = F.when(F.col("targeted") != 0, F.col("converted") / F.col("targeted"))
    control = F.when(F.col("cg") != 0, F.col("cg_converted") / F.col("cg"))
    return funnel.select(
        "campaign_name",
        "targeted",
        "converted",
        "cg",
        "cg_converted",
        target.alias("target_rate"),
        control.alias("control_rate"),
        (target - control).alias("uplift"),
    )


def campaign_reach(
    events: DataFrame,
    kpis: DataFrame,
    lo: float = DEFAULT_LO,
    hi: float = DEFAULT_HI,
    start: Instant = DEFAULT_START,
    end: Instant = DEFAULT_END,
) -> DataFrame:
    """Per campaign, distinct in-range consumers reached and their windowed events.

    Duplicate KPI rows do not multiply events here: consumers are matched by
    existence, not joined row by row.
    """
    pairs = filter_window(events, start, end).groupBy(*PAIR_KEYS).agg(F.count(F.lit(1)).alias("events"))
    reached = pairs.join(qualifying_consumers(kpis, lo, hi), "consumer_id", "left_semi")
    return reached.groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("consumers"), F.sum("events").cast("long").alias("events")
    )


def event_counts_long(
    events: DataFrame,
    kpis: DataFrame,
    event_codes: DataFrame,
    lo: float = DEFAULT_LO,
    hi: float = DEFAULT_HI,
    start: Instant = DEFAULT_START,
    end: Instant = DEFAULT_END,
) -> DataFrame:
    """Joined event counts per campaign and listed code, zeros included, in long form."""
    ev = filter_window(events, start, end)
    pairs = ev.groupBy(*PAIR_KEYS, "event_type_id").agg(F.count(F.lit(1)).alias("n"))
    joined = pairs.join(kpi_multiplicity(kpis, lo, hi), "consumer_id")
    counts = joined.groupBy("campaign_name", "event_type_id").agg(F.sum(F.col("n") * F.col("m")).cast("long").alias("n"))
    # One small map of counts by code for each campaign; the answer has a row for each campaign and listed code.
    entry = F.when(F.col("event_type_id").isNotNull(), F.struct("event_type_id", "n"))
    by_code = counts.groupBy("campaign_name").agg(F.map_from_entries(F.collect_list(entry)).alias("_counts"))
    listed = event_codes.select(F.col("event_type_id").cast("int").alias("event_type_id"), "code_name")
    n = F.coalesce(F.col("_counts")[F.col("event_type_id")], F.lit(0)).alias("n")
    return by_code.crossJoin(listed).select("campaign_name", "event_type_id", "code_name", n)


def approx_funnel_distinct(
    events: DataFrame,
    kpis: DataFrame,
    lo: float = DEFAULT_LO,
    hi: float = DEFAULT_HI,
    start: Instant = DEFAULT_START,
    end: Instant = DEFAULT_END,
    rsd: float = 0.01,
    codes: Mapping[str, int] = FUNNEL_CODES,
) -> DataFrame:
    """Approximate distinct in-range consumers per campaign and code (HyperLogLog++).

    Each consumer counts once however many KPI rows it has.  The sketches merge
    across tasks, so the count per campaign never gathers consumer ids in one place.
    """
    ev = filter_window(events, start, end)
    seen = pair_counts(ev, PAIR_KEYS, codes, distinct=True)
    reached = seen.join(qualifying_consumers(kpis, lo, hi), "consumer_id", "left_semi")
    return reached.groupBy("campaign_name").agg(
        *[
            F.approx_count_distinct(F.when(F.col(c) == 1, F.col("consumer_id")), rsd).cast("double").alias(c)
            for c in codes
        ]
    )


# ---------------------------------------------------------------------------
# The reports over the tables of one folder, with the standard parameters.


def run_campaign_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign: targeted, converted, control and control-converted events in the window.

    For consumers with kpi1 in 10-50; the window is 2014-12-01 05:36:55 to 2014-12-15 05:36:55.
    """
    t = Tables(spark, folder)
    return campaign_funnel(t.events, t.kpis)


def run_funnel_by_kpi2(spark: SparkSession, folder: str) -> DataFrame:
    """The funnel for consumers whose second KPI is in 10-50."""
    t = Tables(spark, folder)
    return funnel_by_kpi2(t.events, t.kpis)


def run_funnel_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The funnel over whole calendar days, from the start day through the end day."""
    t = Tables(spark, folder)
    return funnel_by_day(t.events, t.kpis)


def run_funnel_by_day_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar-day funnel with the start day left out when the start has a time of day."""
    t = Tables(spark, folder)
    return funnel_by_day(t.events, t.kpis, include_start_day=False)


def run_funnel_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct consumers per campaign and funnel code, kpi1 in 2-52."""
    t = Tables(spark, folder)
    return funnel_distinct(t.events, t.kpis)


def run_funnel_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The funnel with each delivered event counted once per event id."""
    t = Tables(spark, folder)
    return funnel_dedup(t.events, t.kpis)


def run_consumer_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel counts per consumer and campaign."""
    t = Tables(spark, folder)
    return consumer_funnel(t.events, t.kpis)


def run_funnel_by_day_series(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel counts per campaign and event day inside the window."""
    t = Tables(spark, folder)
    return funnel_by_day_series(t.events, t.kpis)


def run_funnel_multi_range(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel counts per kpi1 slab (0-10, 10-50, 50-100) and campaign."""
    t = Tables(spark, folder)
    return funnel_multi_range(t.events, t.kpis)


def run_funnel_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """The funnel with target and control conversion rates and their difference."""
    t = Tables(spark, folder)
    return funnel_uplift(campaign_funnel(t.events, t.kpis))


def run_campaign_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct in-range consumers reached per campaign and their windowed events."""
    t = Tables(spark, folder)
    return campaign_reach(t.events, t.kpis)


def run_event_counts_long(spark: SparkSession, folder: str) -> DataFrame:
    """Joined event counts per campaign and every code of the code list, zeros included."""
    t = Tables(spark, folder)
    return event_counts_long(t.events, t.kpis, t.event_codes)


def run_approx_funnel_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct in-range consumers per campaign and funnel code."""
    t = Tables(spark, folder)
    return approx_funnel_distinct(t.events, t.kpis)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables) stating what the
# reports above return with the standard parameters; the tests compare them.

_COUNTS_SQL = """
       CAST(COUNT(CASE WHEN e.event_type_id = 5  THEN 1 END) AS BIGINT) AS targeted,
       CAST(COUNT(CASE WHEN e.event_type_id = 15 THEN 1 END) AS BIGINT) AS converted,
       CAST(COUNT(CASE WHEN e.event_type_id = 30 THEN 1 END) AS BIGINT) AS cg,
       CAST(COUNT(CASE WHEN e.event_type_id = 32 THEN 1 END) AS BIGINT) AS cg_converted"""

_WINDOW_SQL = "e.event_ts BETWEEN TIMESTAMP '2014-12-01 05:36:55' AND TIMESTAMP '2014-12-15 05:36:55'"

CAMPAIGN_FUNNEL_SQL = f"""
SELECT e.campaign_name,{_COUNTS_SQL}
FROM campaign_events e JOIN consumer_kpis k ON e.consumer_id = k.consumer_id
WHERE k.kpi1 BETWEEN 10.0 AND 50.0 AND {_WINDOW_SQL}
GROUP BY e.campaign_name
"""

FUNNEL_BY_KPI2_SQL = f"""
SELECT e.campaign_name,{_COUNTS_SQL}
FROM campaign_events e JOIN consumer_kpis k ON e.consumer_id = k.consumer_id
WHERE k.kpi2 BETWEEN 10.0 AND 50.0 AND {_WINDOW_SQL}
GROUP BY e.campaign_name
"""

FUNNEL_BY_DAY_SQL = f"""
SELECT e.campaign_name,{_COUNTS_SQL}
FROM campaign_events e JOIN consumer_kpis k ON e.consumer_id = k.consumer_id
WHERE k.kpi1 BETWEEN 10.0 AND 50.0
  AND e.event_ts >= TIMESTAMP '2014-12-01 00:00:00' AND e.event_ts < TIMESTAMP '2014-12-16 00:00:00'
GROUP BY e.campaign_name
"""

FUNNEL_BY_DAY_LEGACY_SQL = f"""
SELECT e.campaign_name,{_COUNTS_SQL}
FROM campaign_events e JOIN consumer_kpis k ON e.consumer_id = k.consumer_id
WHERE k.kpi1 BETWEEN 10.0 AND 50.0
  AND e.event_ts >= TIMESTAMP '2014-12-02 00:00:00' AND e.event_ts < TIMESTAMP '2014-12-16 00:00:00'
GROUP BY e.campaign_name
"""

FUNNEL_DISTINCT_SQL = f"""
SELECT e.campaign_name,{_COUNTS_SQL}
FROM (SELECT DISTINCT consumer_id, campaign_name, event_type_id
      FROM campaign_events e WHERE {_WINDOW_SQL}) e
JOIN consumer_kpis k ON e.consumer_id = k.consumer_id
WHERE k.kpi1 BETWEEN 2.0 AND 52.0
GROUP BY e.campaign_name
"""

FUNNEL_DEDUP_SQL = f"""
SELECT e.campaign_name,{_COUNTS_SQL}
FROM (SELECT DISTINCT * FROM campaign_events) e
JOIN consumer_kpis k ON e.consumer_id = k.consumer_id
WHERE k.kpi1 BETWEEN 10.0 AND 50.0 AND {_WINDOW_SQL}
GROUP BY e.campaign_name
"""

CONSUMER_FUNNEL_SQL = f"""
SELECT e.consumer_id, e.campaign_name,{_COUNTS_SQL}
FROM campaign_events e JOIN consumer_kpis k ON e.consumer_id = k.consumer_id
WHERE k.kpi1 BETWEEN 10.0 AND 50.0 AND {_WINDOW_SQL}
GROUP BY e.consumer_id, e.campaign_name
"""

FUNNEL_BY_DAY_SERIES_SQL = f"""
SELECT e.campaign_name, CAST(e.event_ts AS DATE) AS event_day,{_COUNTS_SQL}
FROM campaign_events e JOIN consumer_kpis k ON e.consumer_id = k.consumer_id
WHERE k.kpi1 BETWEEN 10.0 AND 50.0 AND {_WINDOW_SQL}
GROUP BY e.campaign_name, CAST(e.event_ts AS DATE)
"""

FUNNEL_MULTI_RANGE_SQL = f"""
WITH slabs(lo, hi, slab) AS (VALUES (0.0, 10.0, '0.0 - 10.0'), (10.0, 50.0, '10.0 - 50.0'),
                                    (50.0, 100.0, '50.0 - 100.0'))
SELECT s.slab, e.campaign_name,{_COUNTS_SQL}
FROM campaign_events e
JOIN consumer_kpis k ON e.consumer_id = k.consumer_id
JOIN slabs s ON k.kpi1 BETWEEN s.lo AND s.hi
WHERE {_WINDOW_SQL}
GROUP BY s.slab, e.campaign_name
"""

FUNNEL_UPLIFT_SQL = f"""
WITH f AS ({CAMPAIGN_FUNNEL_SQL})
SELECT campaign_name, targeted, converted, cg, cg_converted,
       CASE WHEN targeted <> 0 THEN converted / targeted END AS target_rate,
       CASE WHEN cg <> 0 THEN cg_converted / cg END AS control_rate,
       (CASE WHEN targeted <> 0 THEN converted / targeted END)
         - (CASE WHEN cg <> 0 THEN cg_converted / cg END) AS uplift
FROM f
"""

CAMPAIGN_REACH_SQL = f"""
SELECT e.campaign_name, CAST(COUNT(DISTINCT e.consumer_id) AS BIGINT) AS consumers,
       CAST(COUNT(*) AS BIGINT) AS events
FROM campaign_events e
WHERE {_WINDOW_SQL}
  AND e.consumer_id IN (SELECT consumer_id FROM consumer_kpis WHERE kpi1 BETWEEN 10.0 AND 50.0)
GROUP BY e.campaign_name
"""

EVENT_COUNTS_LONG_SQL = f"""
WITH joined AS (
  SELECT e.campaign_name, e.event_type_id
  FROM campaign_events e JOIN consumer_kpis k ON e.consumer_id = k.consumer_id
  WHERE k.kpi1 BETWEEN 10.0 AND 50.0 AND {_WINDOW_SQL}),
campaigns AS (SELECT DISTINCT campaign_name FROM joined)
SELECT c.campaign_name, x.event_type_id, x.code_name,
       CAST((SELECT COUNT(*) FROM joined j
             WHERE j.campaign_name IS NOT DISTINCT FROM c.campaign_name
               AND j.event_type_id = x.event_type_id) AS BIGINT) AS n
FROM campaigns c, event_codes x
"""
