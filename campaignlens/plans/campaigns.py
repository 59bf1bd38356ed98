"""Reports across campaigns: each in its own window, the audiences they share, and how often they contact a consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.functions.labels import format_bound, slab_text
from campaignlens.operators.filters import filter_window
from campaignlens.operators.joins import kpi_multiplicity
from campaignlens.plans.funnels import (
    DEFAULT_END,
    DEFAULT_HI,
    DEFAULT_LO,
    DEFAULT_START,
    PAIR_KEYS,
    Instant,
    pair_counts,
    weighted_sums,
)
from campaignlens.schemas import FUNNEL_CODES, FUNNEL_COLUMNS
from campaignlens.tables import Tables, read_table, stored

FUNNEL_BY_CAMPAIGN_WINDOW_SQL = """
SELECT e.campaign_name, c.start_ts, c.end_ts,
       COUNT(*) FILTER (WHERE event_type_id = 5) AS targeted, COUNT(*) FILTER (WHERE event_type_id = 15) AS converted,
       COUNT(*) FILTER (WHERE event_type_id = 30) AS cg, COUNT(*) FILTER (WHERE event_type_id = 32) AS cg_converted
FROM campaign_events e
JOIN campaign_calendar c ON e.campaign_name = c.campaign_name AND e.event_ts BETWEEN c.start_ts AND c.end_ts
JOIN consumer_kpis k ON e.consumer_id = k.consumer_id AND k.kpi1 BETWEEN 10.0 AND 50.0
GROUP BY ALL
"""

CAMPAIGN_OVERLAP_SQL = """
WITH p AS (SELECT DISTINCT campaign_name AS c, consumer_id FROM campaign_events
           WHERE event_type_id = 5 AND campaign_name IS NOT NULL),
n AS (SELECT c, COUNT(*) AS n FROM p GROUP BY c)
SELECT a.c AS campaign_a, b.c AS campaign_b, na.n AS audience_a, nb.n AS audience_b, COUNT(*) AS shared,
       COUNT(*) / LEAST(na.n, nb.n)::DOUBLE AS overlap
FROM p a JOIN p b ON a.consumer_id = b.consumer_id AND a.c < b.c JOIN n na ON na.c = a.c JOIN n nb ON nb.c = b.c
GROUP BY a.c, b.c, na.n, nb.n
"""

CONTACT_PRESSURE_SQL = """
WITH o AS (SELECT DISTINCT event_id, consumer_id, event_ts FROM campaign_events
           WHERE event_type_id = 5 AND event_ts IS NOT NULL),
w AS (SELECT a.consumer_id, a.event_id, a.event_ts, COUNT(*) AS held
      FROM o a JOIN o b ON a.consumer_id = b.consumer_id AND b.event_ts >= a.event_ts
                       AND b.event_ts < a.event_ts + INTERVAL 7 DAY
      GROUP BY ALL)
SELECT consumer_id, COUNT(*) AS offers, MAX(held) AS peak_offers,
       MIN(event_ts) FILTER (WHERE held = top) AS peak_start
FROM (SELECT *, MAX(held) OVER (PARTITION BY consumer_id) AS top FROM w) GROUP BY consumer_id
"""

FUNNEL_ROLLUP_SQL = """
SELECT e.campaign_name, event_ts::DATE AS event_day,
       CASE WHEN isnan(kpi1) THEN NULL WHEN kpi1 < 10.0 THEN 'below 10.0' WHEN kpi1 <= 50.0 THEN '10.0 - 50.0'
            WHEN kpi1 > 50.0 THEN 'above 50.0' END AS slab,
       grouping(e.campaign_name) = 1 AS all_campaigns, grouping(event_day) = 1 AS all_days, grouping(slab) = 1 AS all_slabs,
       COUNT(*) FILTER (WHERE event_type_id = 5) AS targeted, COUNT(*) FILTER (WHERE event_type_id = 15) AS converted,
       COUNT(*) FILTER (WHERE event_type_id = 30) AS cg, COUNT(*) FILTER (WHERE event_type_id = 32) AS cg_converted
FROM campaign_events e JOIN consumer_kpis k ON e.consumer_id = k.consumer_id
WHERE event_ts BETWEEN TIMESTAMP '2014-12-01 05:36:55' AND TIMESTAMP '2014-12-15 05:36:55'
GROUP BY CUBE (e.campaign_name, event_day, slab)
"""


def funnel_by_campaign_window(
    events: DataFrame, kpis: DataFrame, calendar: DataFrame, lo: float = DEFAULT_LO, hi: float = DEFAULT_HI
) -> DataFrame:
    """The funnel of each campaign in the calendar, inside that campaign's own window."""
    in_window = events.join(calendar, "campaign_name").where(F.col("event_ts").between(F.col("start_ts"), F.col("end_ts")))
    pairs = pair_counts(in_window, [*PAIR_KEYS, "start_ts", "end_ts"])
    return weighted_sums(pairs, kpi_multiplicity(kpis, lo, hi), ["campaign_name", "start_ts", "end_ts"], FUNNEL_COLUMNS)


def funnel_rollup(
    events: DataFrame,
    kpis: DataFrame,
    lo: float = DEFAULT_LO,
    hi: float = DEFAULT_HI,
    start: Instant = DEFAULT_START,
    end: Instant = DEFAULT_END,
) -> DataFrame:
    """Funnel counts by campaign, day and KPI slab with every subtotal, told apart from nulls by the ``all_`` columns.

    Events are read and joined once, for the finest groups; all subtotals are sums of those.
    """
    kpi = F.when(~F.isnan("kpi1"), F.col("kpi1"))
    slab = (
        F.when(kpi < lo, F.lit(f"below {format_bound(lo)}"))
        .when(kpi <= hi, F.lit(slab_text(lo, hi)))
        .when(kpi > hi, F.lit(f"above {format_bound(hi)}"))
    )
    weights = kpis.groupBy("consumer_id", slab.alias("slab")).agg(F.count("*").alias("m"))
    windowed = filter_window(events, start, end).withColumn("event_day", F.to_date("event_ts"))
    keys = {"campaign_name": "all_campaigns", "event_day": "all_days", "slab": "all_slabs"}
    pairs = pair_counts(windowed, [*PAIR_KEYS, "event_day"])
    cells = weighted_sums(pairs, weights, list(keys), FUNNEL_COLUMNS)
    flags = [(F.grouping(key) == 1).alias(flag) for key, flag in keys.items()]
    rolled = cells.cube(*keys).agg(*flags, *[F.sum(c).alias(c) for c in FUNNEL_COLUMNS])
    return rolled.select(*keys, *keys.values(), *FUNNEL_COLUMNS)


def campaign_overlap(events: DataFrame) -> DataFrame:
    """For each pair of campaigns with common targeted consumers: both audiences and what they share.

    Every consumer becomes one sorted list of its campaigns, and pairs are counted from the
    distinct lists, so many consumers with the same campaigns cost one list.
    """
    targeted = events.where((F.col("event_type_id") == FUNNEL_CODES["targeted"]) & F.col("campaign_name").isNotNull())
    lists = targeted.groupBy("consumer_id").agg(F.sort_array(F.collect_set("campaign_name")).alias("campaigns"))
    lists = stored(lists.groupBy("campaigns").agg(F.count("*").alias("consumers")), "campaign-lists")
    first = lists.select("*", F.explode("campaigns").alias("campaign_a"))
    pairs = first.select("*", F.explode(F.filter("campaigns", lambda c: c > F.col("campaign_a"))).alias("campaign_b"))
    shared = pairs.groupBy("campaign_a", "campaign_b").agg(F.sum("consumers").alias("shared"))
    sizes = first.groupBy("campaign_a").agg(F.sum("consumers").alias("audience_a"))
    other = sizes.toDF("campaign_b", "audience_b")
    overlap = F.col("shared") / F.least("audience_a", "audience_b")
    joined = shared.join(sizes, "campaign_a").join(other, "campaign_b")
    return joined.select("campaign_a", "campaign_b", "audience_a", "audience_b", "shared", overlap.alias("overlap"))


def contact_pressure(events: DataFrame) -> DataFrame:
    """Per consumer: offers received, the most within any seven days, and when the first such span starts.

    A span that starts in one calendar week ends in the next at the latest, so each week of a
    consumer is searched on its own, together with the week after it.  One running count over
    the instants at which spans start and end gives what every span holds, so the work grows
    with the number of offers even for a consumer with very many of them.
    """
    offers = events.where((F.col("event_type_id") == FUNNEL_CODES["targeted"]) & F.col("event_ts").isNotNull())
    week = F.floor(F.datediff(F.to_date("event_ts"), F.lit("1970-01-01").cast("date")) / 7)
    weeks = F.explode(F.array(F.struct(week.alias("week"), F.lit(True).alias("own")), F.struct((week - 1).alias("week"), F.lit(False).alias("own"))))
    searched = offers.select("event_id", "consumer_id", "event_ts", weeks.alias("w")).select("event_id", "consumer_id", "event_ts", "w.*")
    # All steps up to the peak of a week work on the rows that this one exchange brings together.
    once = searched.repartition("consumer_id", "week").distinct()
    counts = once.groupBy("consumer_id", "week", "event_ts", "own").agg(F.count("*").alias("n"))
    end = F.col("event_ts") + F.expr("INTERVAL 7 DAY")
    start_mark = F.struct(F.col("event_ts").alias("at"), F.col("n"), F.lit(-1).alias("sign"))
    end_mark = F.struct(end.alias("at"), F.lit(0).cast("long").alias("n"), F.lit(1).alias("sign"))
    marks = F.explode(F.when(F.col("own"), F.array(start_mark, end_mark)).otherwise(F.array(start_mark)))
    marked = counts.select("consumer_id", "week", "own", "event_ts", marks.alias("m")).select("consumer_id", "week", "own", "event_ts", "m.*")
    # At one instant an end comes before a start, so the count before a mark leaves out the offers made at it.
    order = Window.partitionBy("consumer_id", "week").orderBy("at", F.desc("sign"))
    before = F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    spans = marked.withColumn("before", before).where("own").groupBy("consumer_id", "week", "event_ts")
    held = spans.agg(F.sum("n").alias("n"), F.sum(F.col("sign") * F.col("before")).alias("held"))
    peak = F.min(F.struct(-F.col("held"), "event_ts"))
    found = held.groupBy("consumer_id").agg(F.sum("n").alias("offers"), F.max("held").alias("peak_offers"), peak.alias("peak"))
    return found.select("consumer_id", "offers", "peak_offers", F.col("peak.event_ts").alias("peak_start"))


def run_funnel_by_campaign_window(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel counts of each campaign in its own reporting window."""
    t = Tables(spark, folder)
    return funnel_by_campaign_window(t.events, t.kpis, read_table(spark, folder, "campaign_calendar"))


def run_funnel_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The default funnel by campaign, day and slab with all subtotals."""
    t = Tables(spark, folder)
    return funnel_rollup(t.events, t.kpis)


def run_campaign_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Audience overlap of every pair of campaigns."""
    return campaign_overlap(Tables(spark, folder).events)


def run_contact_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest seven days of offers of every consumer."""
    return contact_pressure(Tables(spark, folder).events)
