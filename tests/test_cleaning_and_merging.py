"""Cleaning events, merging KPI files one after another, and offers at the edge of seven days, on rows made up for the test."""

import datetime as dt
import time

from pyspark.sql import functions as F

from campaignlens.plans.campaigns import contact_pressure
from campaignlens.plans.event_cleaning import clean_events_job
from campaignlens.plans.jobs import kpi_merge_job
from campaignlens.sources.lines import write_lines

EVENTS = "event_id long, consumer_id string, campaign_name string, event_ts timestamp_ntz, event_type_id int, received_at timestamp_ntz"
DAY = dt.datetime(2014, 12, 1)


def test_events_are_repaired_or_set_aside(spark, tmp_out):
    far = DAY + dt.timedelta(days=30, seconds=1)
    rows = [
        (1, " c1\t", "Café", DAY, 5, DAY),
        (1, " c1\t", "Café", DAY, 5, DAY),
        (2, "C1", "café ", DAY, 5, DAY + dt.timedelta(days=30)),
        (3, "c2", "CAFÉ", DAY, 5, DAY),
        (4, "c2", "CAFÉ", DAY, 15, DAY),
        (5, "c2", "x", DAY, 5, far),
        (6, "c2", None, DAY, 5, DAY),
    ]
    events = spark.createDataFrame(rows, EVENTS)
    clean = clean_events_job(spark, events, output=f"{tmp_out}/clean", quarantine_path=f"{tmp_out}/aside", hot_rows=2)
    assert sorted((r.event_id, r.consumer_id, r.campaign_name) for r in clean.collect()) == [
        (1, "C1", "CAFÉ"), (2, "C1", "CAFÉ"), (3, "C2", "CAFÉ"), (4, "C2", "CAFÉ")
    ]
    aside = {r.event_id: r.reason for r in spark.read.parquet(f"{tmp_out}/aside").collect()}
    assert aside == {5: "time_far_from_arrival", 6: "missing_value"}


def test_files_merge_one_by_one_as_at_once(spark, tmp_out):
    files = {"a.csv": ["c1,1,2", "C1 ,3,4", "c2,5,6", "bad"], "b.csv": ["\ufeffc1,7,8", " ,1,1", "c3,9,9"]}
    for name, lines in files.items():
        rows = [(name, i, line) for i, line in enumerate(lines, 1)]
        frame = spark.createDataFrame(rows, "file_name string, line_no long, line string")
        write_lines(frame, f"{tmp_out}/{name}")
        write_lines(frame, f"{tmp_out}/both", mode="append")

    def merged(source, run, previous=None):
        before = previous and f"{tmp_out}/{previous}"
        out = kpi_merge_job(
            spark, kpi_input=f"{tmp_out}/{source}", output=f"{tmp_out}/{run}", quarantine_path=f"{tmp_out}/{run}-bad", previous=before
        )
        return sorted(map(tuple, out.collect()))

    at_once = merged("both", "r0")
    assert at_once == [("C1", 7.0, 8.0, "b.csv", 1, 3), ("C2", 5.0, 6.0, "a.csv", 3, 1), ("C3", 9.0, 9.0, "b.csv", 3, 1)]
    merged("a.csv", "r1")
    assert merged("b.csv", "r2", "r1") == at_once
    assert merged("a.csv", "r3", "r2") == at_once
    reasons = {r.reason for r in spark.read.parquet(f"{tmp_out}/r0-bad").collect()}
    assert reasons == {"too_few_fields", "empty_consumer_id"}


def test_offers_seven_days_apart_are_never_in_one_span(spark):
    at = [0, 3, 7, 7, 9.99999]
    rows = [(i, "c", None, DAY + dt.timedelta(days=d), 5, DAY) for i, d in enumerate(at)]
    events = spark.createDataFrame([*rows, rows[0], (9, "c", "x", None, 5, DAY), (10, "d", "x", DAY, 15, DAY)], EVENTS)
    assert [tuple(r) for r in contact_pressure(events).collect()] == [("c", 5, 4, DAY + dt.timedelta(days=3))]
    assert contact_pressure(events.where("false")).count() == 0


def test_contact_pressure_of_a_consumer_with_very_many_offers(spark):
    # One consumer made up for the test: 400,000 offers, three seconds apart.
    step, n = 3, 400_000
    at = F.expr(f"TIMESTAMP_NTZ '2014-12-01 00:00:00' + make_dt_interval(0, 0, 0, id * {step})")
    events = spark.range(n).select(
        F.col("id").alias("event_id"), F.lit("c").alias("consumer_id"), at.alias("event_ts"), F.lit(5).alias("event_type_id")
    )
    begun = time.monotonic()
    found = [tuple(r) for r in contact_pressure(events).collect()]
    assert found == [("c", n, 7 * 86_400 // step, dt.datetime(2014, 12, 1))]
    assert time.monotonic() - begun < 60
