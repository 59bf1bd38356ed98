"""Campaign reach over time and the delay from targeting to conversion.

Daily reach keeps one HyperLogLog sketch per campaign and day.  Sketches merge,
so reach to date (distinct consumers from the first day through each day) is a
union of the day sketches - never a second pass over the events and never a set
of consumer ids gathered in one place.

The conversion delay is measured per consumer and campaign (first targeted
event to the first conversion at or after it) and summarised per campaign with
Spark's percentile sketch, whose memory is bounded however large a campaign is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.functions.timestamps import epoch_millis
from campaignlens.operators.filters import filter_window
from campaignlens.operators.joins import qualifying_consumers
from campaignlens.plans.funnels import DEFAULT_END, DEFAULT_HI, DEFAULT_LO, DEFAULT_START, PAIR_KEYS
from campaignlens.schemas import FUNNEL_CODES
from campaignlens.tables import Tables

Instant = str | dt.datetime | dt.date

# Sketch size: 2^12 registers, about 1.6% relative standard error.
HLL_LG_K = 12
LAG_ACCURACY = 10_000


def campaign_daily_reach(
    events: DataFrame,
    kpis: DataFrame,
    lo: float = DEFAULT_LO,
    hi: float = DEFAULT_HI,
    start: Instant = DEFAULT_START,
    end: Instant = DEFAULT_END,
    lg_k: int = HLL_LG_K,
) -> DataFrame:
    """Per campaign and event day: distinct in-range consumers reached that day and to date.

    Columns: ``campaign_name, event_day, reached, reached_to_date`` (estimates).
    """
    ev = filter_window(events, start, end).withColumn("event_day", F.col("event_ts").cast("date"))
    seen = ev.groupBy(*PAIR_KEYS, "event_day").agg(F.count(F.lit(1)).alias("_events"))
    reached = seen.join(qualifying_consumers(kpis, lo, hi), "consumer_id", "left_semi")
    daily = reached.groupBy("campaign_name", "event_day").agg(
        F.hll_sketch_agg("consumer_id", lg_k).alias("_sketch")
    )
    to_date = Window.partitionBy("campaign_name").orderBy("event_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "campaign_name",
        "event_day",
        F.hll_sketch_estimate("_sketch").alias("reached"),
        F.hll_sketch_estimate(F.hll_union_agg("_sketch").over(to_date)).alias("reached_to_date"),
    )


def first_conversions(events: DataFrame) -> DataFrame:
    """Per targeted consumer and campaign: ``first_targeted`` and the first conversion from then on, or null.

    Both sides are combined per consumer, campaign and second before they are
    shuffled, so a consumer with a large share of all events stays small.
    """
    def at(code: str, name: str) -> DataFrame:
        return events.where(F.col("event_type_id") == FUNNEL_CODES[code]).select(*PAIR_KEYS, F.col("event_ts").alias(name))

    targeted = at("targeted", "first_targeted").groupBy(*PAIR_KEYS).agg(F.min("first_targeted").alias("first_targeted"))
    targeted = targeted.where(F.col("first_targeted").isNotNull())
    converted = at("converted", "_ts").distinct().toDF("_consumer", "_campaign", "_ts")
    later = (
        (F.col("consumer_id") == F.col("_consumer"))
        & F.col("campaign_name").eqNullSafe(F.col("_campaign"))
        & (F.col("_ts") >= F.col("first_targeted"))
    )
    joined = targeted.join(converted, later, "left")
    return joined.groupBy(*PAIR_KEYS, "first_targeted").agg(F.min("_ts").alias("first_converted"))


def conversion_lag(
    events: DataFrame,
    start: Instant = DEFAULT_START,
    end: Instant = DEFAULT_END,
    accuracy: int = LAG_ACCURACY,
) -> DataFrame:
    """Per campaign: targeted consumers, converted ones and the delay to conversion in hours.

    Inside the window, a consumer is targeted by a campaign when it has a
    targeted event there, and counts as converted when a conversion comes at or
    after the first of them; the delay is the time to the first such conversion.
    Columns: ``campaign_name, targeted, converted, median_hours, p90_hours``
    (the percentiles are sketch estimates; null when nobody converted).
    """
    pairs = first_conversions(filter_window(events, start, end))
    lag_hours = (epoch_millis("first_converted") - epoch_millis("first_targeted")) / 3_600_000.0
    summary = pairs.groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("targeted"),
        F.count(lag_hours).alias("converted"),
        F.percentile_approx(lag_hours, F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("_q"),
    )
    return summary.select(
        "campaign_name",
        "targeted",
        "converted",
        F.col("_q")[0].alias("median_hours"),
        F.col("_q")[1].alias("p90_hours"),
    )


def control_balance(
    events: DataFrame,
    kpis: DataFrame,
    start: Instant = DEFAULT_START,
    end: Instant = DEFAULT_END,
    kpi_col: str = "kpi1",
) -> DataFrame:
    """Per campaign: are the targeted and control-group consumers alike on a KPI?

    Consumers targeted (code 5) and held in the control group (code 30) inside
    the window are counted once each per campaign; a consumer's KPI is the mean
    of its non-null values over its KPI rows, and consumers without one are left
    out.  Columns: ``campaign_name, targeted_consumers, control_consumers,
    targeted_mean, control_mean, mean_difference`` (targeted minus control; null
    when either group is empty).  Events are reduced per consumer and campaign
    before the join, so a hot consumer is combined map-side.
    """
    code = F.col("event_type_id")
    ev = filter_window(events, start, end).where(
        code.isin(FUNNEL_CODES["targeted"], FUNNEL_CODES["cg"])
    )
    groups = ev.groupBy(*PAIR_KEYS).agg(
        F.max((code == FUNNEL_CODES["targeted"]).cast("int")).alias("_t"),
        F.max((code == FUNNEL_CODES["cg"]).cast("int")).alias("_c"),
    )
    consumer_kpi = kpis.groupBy("consumer_id").agg(F.avg(kpi_col).alias("_kpi")).where(F.col("_kpi").isNotNull())
    joined = groups.join(consumer_kpi, "consumer_id", "inner")
    summary = joined.groupBy("campaign_name").agg(
        F.sum("_t").cast("long").alias("targeted_consumers"),
        F.sum("_c").cast("long").alias("control_consumers"),
        F.avg(F.when(F.col("_t") == 1, F.col("_kpi"))).alias("targeted_mean"),
        F.avg(F.when(F.col("_c") == 1, F.col("_kpi"))).alias("control_mean"),
    )
    return summary.withColumn("mean_difference", F.col("targeted_mean") - F.col("control_mean"))


def run_campaign_daily_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct in-range consumers reached per campaign and day, and to date."""
    t = Tables(spark, folder)
    return campaign_daily_reach(t.events, t.kpis)


def run_conversion_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Targeted and converted consumers per campaign and the hours to conversion."""
    return conversion_lag(Tables(spark, folder).events)


def run_control_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Targeted and control consumers per campaign and their mean kpi1."""
    t = Tables(spark, folder)
    return control_balance(t.events, t.kpis)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables).

CONTROL_BALANCE_SQL = """
WITH k AS (SELECT consumer_id, AVG(kpi1) AS kpi FROM consumer_kpis GROUP BY consumer_id HAVING COUNT(kpi1) > 0),
p AS (SELECT campaign_name, consumer_id,
             MAX(CASE WHEN event_type_id = 5 THEN 1 ELSE 0 END) AS t,
             MAX(CASE WHEN event_type_id = 30 THEN 1 ELSE 0 END) AS c
      FROM campaign_events
      WHERE event_ts BETWEEN TIMESTAMP '2014-12-01 05:36:55' AND TIMESTAMP '2014-12-15 05:36:55'
        AND event_type_id IN (5, 30)
      GROUP BY campaign_name, consumer_id)
SELECT p.campaign_name, CAST(SUM(t) AS BIGINT) AS targeted_consumers, CAST(SUM(c) AS BIGINT) AS control_consumers,
       AVG(CASE WHEN t = 1 THEN kpi END) AS targeted_mean, AVG(CASE WHEN c = 1 THEN kpi END) AS control_mean,
       AVG(CASE WHEN t = 1 THEN kpi END) - AVG(CASE WHEN c = 1 THEN kpi END) AS mean_difference
FROM p JOIN k ON p.consumer_id = k.consumer_id
GROUP BY p.campaign_name
"""
