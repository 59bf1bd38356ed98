"""A stored table of daily campaign funnels, kept up to date as events arrive.

Every arrival wave leaves its own small counts per day and campaign in the ``waves`` folder
beside the table.  Only the days that the wave touches are then summed up anew, from those
counts, and replaced in the table; all other days keep their files.  Taking in a wave again
replaces its own counts and so changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.functions.timestamps import ntz_literal
from campaignlens.operators.joins import kpi_multiplicity
from campaignlens.plans.funnels import DEFAULT_HI, DEFAULT_LO, PAIR_KEYS, pair_counts, weighted_sums
from campaignlens.schemas import FUNNEL_COLUMNS
from campaignlens.tables import Tables, new_output_dir, stored

_COUNTS = ", ".join(f"{c} bigint" for c in FUNNEL_COLUMNS)
WAVE_SCHEMA = f"campaign_name string, event_day date, {_COUNTS}, joined boolean, received_on date"
TABLE_SCHEMA = f"campaign_name string, {_COUNTS}, refreshed_on date, event_day date"

DAILY_FUNNEL_REFRESH_SQL = """
WITH r AS (SELECT event_ts::DATE AS event_day, MAX(received_at::DATE) AS refreshed_on FROM campaign_events GROUP BY 1)
SELECT event_day, campaign_name,
       COUNT(*) FILTER (WHERE event_type_id = 5) AS targeted, COUNT(*) FILTER (WHERE event_type_id = 15) AS converted,
       COUNT(*) FILTER (WHERE event_type_id = 30) AS cg, COUNT(*) FILTER (WHERE event_type_id = 32) AS cg_converted, refreshed_on
FROM campaign_events e JOIN consumer_kpis k ON e.consumer_id = k.consumer_id AND k.kpi1 BETWEEN 10.0 AND 50.0
JOIN r ON r.event_day = e.event_ts::DATE
GROUP BY event_day, campaign_name, refreshed_on
"""


def take_in_wave(wave: DataFrame, weights: DataFrame, received_on: dt.date, path: str) -> list[dt.date]:
    """Bring the table below ``path`` up to date with the events received on one date; return the days rewritten.

    ``weights`` holds ``consumer_id`` and ``m``, the number of qualifying KPI rows.
    """
    spark = wave.sparkSession
    dated = wave.where(F.col("event_ts").isNotNull()).withColumn("event_day", F.to_date("event_ts"))
    pairs = pair_counts(dated, [*PAIR_KEYS, "event_day"])
    counts = weighted_sums(pairs, weights, ["campaign_name", "event_day"], FUNNEL_COLUMNS).withColumn("joined", F.lit(True))
    touched = dated.select(F.lit(None).cast("string"), "event_day", *[F.lit(0).cast("long")] * len(FUNNEL_COLUMNS), F.lit(False)).distinct()
    waves = f"{path}/waves"
    counts.union(touched).coalesce(1).write.mode("overwrite").parquet(f"{waves}/received_on={received_on}")
    taken = spark.read.schema(WAVE_SCHEMA).option("basePath", waves).parquet(waves)
    days = [r.event_day for r in taken.where((F.col("received_on") == F.lit(received_on)) & ~F.col("joined")).select("event_day").collect()]
    if days:
        sums = [F.sum(F.when(F.col("joined"), F.col(c))).alias(c) for c in FUNNEL_COLUMNS]
        again = taken.where(F.col("event_day").isin(days))
        latest = again.groupBy("event_day").agg(F.max("received_on").alias("refreshed_on"))
        funnel = again.where("joined").groupBy("event_day", "campaign_name").agg(*sums).join(F.broadcast(latest), "event_day")
        writer = funnel.select("campaign_name", *FUNNEL_COLUMNS, "refreshed_on", "event_day").repartition("event_day").write
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_day").parquet(f"{path}/funnel")
    return days


def daily_funnels(spark: SparkSession, path: str) -> DataFrame:
    """The table as it stands: ``event_day, campaign_name``, the four counts and ``refreshed_on``."""
    table = spark.read.schema(TABLE_SCHEMA).parquet(f"{path}/funnel")
    return table.select("event_day", "campaign_name", *FUNNEL_COLUMNS, "refreshed_on")


def refresh_daily_funnels(events: DataFrame, kpis: DataFrame, path: str, lo: float = DEFAULT_LO, hi: float = DEFAULT_HI) -> DataFrame:
    """Take in all events, one wave for each date on which they were received, in order."""
    weights = stored(kpi_multiplicity(kpis, lo, hi), "kpi-weights")
    received = events.select(F.to_date("received_at").alias("day")).distinct().orderBy("day")
    for row in received.collect():
        from_midnight, to_midnight = (ntz_literal(row.day + dt.timedelta(days=n)) for n in (0, 1))
        wave = events.where((F.col("received_at") >= from_midnight) & (F.col("received_at") < to_midnight))
        take_in_wave(wave, weights, row.day, path)
    return daily_funnels(events.sparkSession, path)


def run_daily_funnel_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The daily funnels of a folder's events after their last arrival wave."""
    t = Tables(spark, folder)
    return refresh_daily_funnels(t.events, t.kpis, new_output_dir(spark, "daily-funnels"))
