"""Reports kept up to date over arriving events, against their reference SQL over all of them."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from campaignlens.operators.joins import kpi_multiplicity
from campaignlens.plans.refresh import DAILY_FUNNEL_REFRESH_SQL, daily_funnels, refresh_daily_funnels, take_in_wave
from campaignlens.streaming.alerts import CONTACT_ALERTS_SQL, raised_alerts, start_contact_alerts
from campaignlens.streaming.funnel import read_event_stream
from campaignlens.streaming.offers import OFFER_MATCH_SQL, answered_offers, start_offer_match
from campaignlens.tables import Tables
from oracle import compare


def files_of(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_daily_funnels_after_the_last_wave(spark, sf0001, tmp_out):
    t = Tables(spark, sf0001)
    path = f"{tmp_out}/table"
    assert compare(refresh_daily_funnels(t.events, t.kpis, path), DAILY_FUNNEL_REFRESH_SQL, sf0001) == []
    day = dt.date(2014, 12, 3)
    wave = t.events.where(F.to_date("received_at") == F.lit(day))
    touched = {f"event_day={r[0]}" for r in wave.select(F.to_date("event_ts")).distinct().collect()}
    before = files_of(f"{path}/funnel")
    assert {f"event_day={d}" for d in take_in_wave(wave, kpi_multiplicity(t.kpis, 10.0, 50.0), day, path)} == touched - {"event_day=None"}
    after = files_of(f"{path}/funnel")
    kept = {f: at for f, at in before.items() if os.path.basename(os.path.dirname(f)) not in touched}
    assert kept and kept.items() <= after.items()
    assert compare(daily_funnels(spark, path), DAILY_FUNNEL_REFRESH_SQL, sf0001) == []


@pytest.mark.parametrize(
    "start,result_of,sql",
    [(start_offer_match, answered_offers, OFFER_MATCH_SQL), (start_contact_alerts, raised_alerts, CONTACT_ALERTS_SQL)],
    ids=["offer match", "contact alerts"],
)
def test_stream_equals_batch_across_a_restart(spark, sf001, tmp_out, start, result_of, sql):
    events = Tables(spark, sf001).events
    source, result, checkpoint = (f"{tmp_out}/{name}" for name in ("in", "out", "checkpoint"))
    days = ["2000-01-01", "2014-11-28", "2014-12-10", "2014-12-24", "2100-01-01"]
    bounds = [F.lit(day).cast("timestamp_ntz") for day in days]
    parts = [events.where((F.col("received_at") >= a) & (F.col("received_at") < b)) for a, b in zip(bounds, bounds[1:])]
    for wave in (parts[:2], parts[2:]):
        for part in wave:  # one file after the other, as the stream reads them by their age
            part.coalesce(1).write.mode("append").parquet(source)
        start(read_event_stream(spark, source, max_files_per_trigger=1), result, checkpoint).awaitTermination()
    assert result_of(spark, result).count() > 10
    assert compare(result_of(spark, result), sql, sf001) == []


def taken_in(spark, events, tmp_out, start, result_of):
    events.select("event_id", "consumer_id", "campaign_name", "event_ts", "event_type_id", F.col("event_ts").alias("received_at")).write.parquet(f"{tmp_out}/in")
    begun = time.monotonic()
    start(read_event_stream(spark, f"{tmp_out}/in"), f"{tmp_out}/out", f"{tmp_out}/checkpoint").awaitTermination()
    assert time.monotonic() - begun < 60
    return result_of(spark, f"{tmp_out}/out")


def test_offers_of_one_consumer_do_not_meet_all_its_conversions(spark, tmp_out):
    # One consumer made up for the test, with 60,000 offers and as many conversions, each a second after its offer.
    at = F.expr("TIMESTAMP_NTZ '2014-12-01 00:00:00' + make_dt_interval(0, 0, 0, id)")
    kind = F.when(F.col("id") % 2 == 0, 5).otherwise(15)
    events = spark.range(120_000).select(
        F.col("id").alias("event_id"), F.lit("c").alias("consumer_id"), F.lit("x").alias("campaign_name"), at.alias("event_ts"), kind.alias("event_type_id")
    )
    found = taken_in(spark, events, tmp_out, start_offer_match, answered_offers)
    assert found.count() == 60_000
    assert found.where("converted_at <> offered_at + INTERVAL 1 SECOND").isEmpty()


def test_many_consumers_with_few_offers(spark, tmp_out):
    # 300,000 consumers made up for the test; each gets one offer, and every thousandth gets six within a day.
    offers = F.when(F.col("id") % 1000 == 0, 6).otherwise(1)
    rows = spark.range(300_000).select("id", F.explode(F.sequence(F.lit(1), offers)).alias("nth"))
    at = F.expr("TIMESTAMP_NTZ '2014-12-01 00:00:00' + make_dt_interval(0, nth)")
    events = rows.select(
        (F.col("id") * 10 + F.col("nth")).alias("event_id"), F.col("id").cast("string").alias("consumer_id"), F.lit("x").alias("campaign_name"),
        at.alias("event_ts"), F.lit(5).alias("event_type_id"),
    )
    found = taken_in(spark, events, tmp_out, start_contact_alerts, raised_alerts)
    assert found.count() == 300
    assert found.where("alerted_at <> TIMESTAMP_NTZ '2014-12-01 06:00:00'").isEmpty()
