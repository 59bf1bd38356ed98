"""A clean event table from delivered events: one row per event, with repaired ids and campaign names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.operators.joins import DEFAULT_HOT_ROWS, skew_join
from campaignlens.plans.lines import quarantine
from campaignlens.sources.sinks import read_parquet, write_parquet
from campaignlens.tables import Tables, new_output_dir, require, stored

_SPACE = " \t\r\n\x0b\x0c"

CLEAN_EVENTS_SQL = r"""
WITH e AS (
  SELECT DISTINCT event_id, upper(trim(consumer_id, E' \t\r\n\x0b\x0c')) AS consumer_id,
         nfc_normalize(trim(campaign_name, E' \t\r\n\x0b\x0c')) AS form, event_ts, event_type_id, received_at
  FROM campaign_events
  WHERE consumer_id IS NOT NULL AND campaign_name IS NOT NULL AND event_type_id IS NOT NULL
    AND event_ts BETWEEN received_at - INTERVAL 30 DAY AND received_at + INTERVAL 30 DAY),
n AS (SELECT form, count(*) AS n FROM e GROUP BY form),
best AS (SELECT lower(form) AS name, form AS campaign_name FROM n
         QUALIFY row_number() OVER (PARTITION BY lower(form) ORDER BY n DESC, form) = 1)
SELECT event_id, consumer_id, campaign_name, event_ts, event_type_id, received_at
FROM e JOIN best ON lower(e.form) = best.name
"""


def composed(names: pd.Series) -> pd.Series:
    """Text in Unicode's composed form (NFC)."""
    return names.map(lambda name: unicodedata.normalize("NFC", name))


def campaign_spellings(events: DataFrame) -> DataFrame:
    """``campaign_name, spelling``: for every name as delivered, the form that most events of its campaign have.

    Names that differ only in case, outer white space or Unicode composition are one
    campaign; on a tie the first form in code-point order is taken.  Events are counted
    per delivered name first, so the work after that grows with the names alone.
    """
    names = events.groupBy("campaign_name").agg(F.count("*").alias("n"))
    names = stored(names.withColumn("form", F.pandas_udf(composed, "string")(F.btrim("campaign_name", F.lit(_SPACE)))), "campaign-names")
    forms = names.groupBy("form").agg(F.sum("n").alias("n"))
    best = forms.groupBy(F.lower("form").alias("key")).agg(F.min(F.struct(-F.col("n"), "form"))["form"].alias("spelling"))
    return names.join(best, F.lower("form") == F.col("key")).select("campaign_name", "spelling")


def clean_events_job(
    spark: SparkSession,
    events: DataFrame,
    *,
    output: str,
    quarantine_path: str,
    max_days_apart: int = 30,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Write the clean events to ``output`` and those that cannot be used, with a reason, to ``quarantine_path``.

    An event is set aside when a column is null (``missing_value``) or when its time lies
    more than ``max_days_apart`` days from its arrival (``time_far_from_arrival``).
    """
    require(output=output, quarantine_path=quarantine_path)
    missing = F.greatest(*[F.col(c).isNull() for c in events.columns])
    apart = F.make_dt_interval(F.lit(max_days_apart))
    near = F.col("event_ts").between(F.col("received_at") - apart, F.col("received_at") + apart)
    reason = F.when(missing, "missing_value").when(~near, "time_far_from_arrival")
    judged = stored(events.distinct().withColumn("reason", reason), "judged-events")
    quarantine(judged.where("reason is not null"), quarantine_path)
    usable = judged.where("reason is null").drop("reason")
    named = skew_join(usable, campaign_spellings(usable), "campaign_name", hot_rows)
    repaired = {"consumer_id": F.upper(F.btrim("consumer_id", F.lit(_SPACE))), "campaign_name": F.col("spelling")}
    write_parquet(named.withColumns(repaired).select(events.columns), output)
    return read_parquet(spark, output)


def run_clean_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered events of a folder, cleaned and written as a table."""
    output, aside = new_output_dir(spark, "clean-events"), new_output_dir(spark, "clean-events-quarantine")
    return clean_events_job(spark, Tables(spark, folder).events, output=output, quarantine_path=aside)
