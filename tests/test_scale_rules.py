"""Nothing is lost, refused or switched off: line numbers, code lists, hot keys, conversions, plans."""

import datetime as dt

from pyspark.sql import functions as F

from campaignlens.operators.joins import skew_join
from campaignlens.plans.events import run_event_dedup, run_filter_window_millis
from campaignlens.plans.funnels import event_counts_long, run_funnel_dedup
from campaignlens.plans.reach import first_conversions
from campaignlens.sources.events import read_events_csv, read_events_plain
from campaignlens.sources.lines import read_numbered_lines
from campaignlens.streaming.daily import start_clock_errors

EVENTS = "event_id long, consumer_id string, campaign_name string, event_ts timestamp_ntz, event_type_id int, received_at timestamp_ntz"


def test_line_numbers_survive_other_splits(spark, tmp_out):
    with open(f"{tmp_out}/a.txt", "w") as file:
        file.writelines(f"line {i}\n" for i in range(1, 300_001))
    old = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.minPartitionNum", "2")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        lines = read_numbered_lines(spark, f"{tmp_out}/a.txt")
        spark.conf.set("spark.sql.files.minPartitionNum", "8")
        assert lines.count() == 300_000
        assert lines.where("line <> concat('line ', line_no)").isEmpty()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.set("spark.sql.files.openCostInBytes", old)


def _events(spark, rows):
    noon = dt.datetime(2014, 12, 5, 12)
    made = [(i, who, name, noon + dt.timedelta(hours=h), code, noon) for i, (who, name, h, code) in enumerate(rows)]
    return spark.createDataFrame(made, EVENTS)


def test_code_lists_of_any_length(spark):
    events = _events(spark, [("a", "x", 0, 5), ("a", "x", 1, 700), ("b", None, 0, None)])
    kpis = spark.createDataFrame([("a", 20.0), ("a", 30.0), ("b", 20.0)], "consumer_id string, kpi1 double")
    codes = spark.range(1001).select(F.col("id").cast("int").alias("event_type_id"), F.lit("n").alias("code_name"))
    out = event_counts_long(events, kpis, codes).collect()
    assert len(out) == 2002
    assert {(r.campaign_name, r.event_type_id, r.n) for r in out if r.n} == {("x", 5, 2), ("x", 700, 2)}
    assert event_counts_long(events, kpis, codes.where("false")).count() == 0


def test_hot_keys_stay_few(spark):
    big = spark.range(4000).select((F.col("id") % 40).alias("k"), "id")
    small = spark.range(40).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    assert skew_join(big, small, "k", hot_rows=10, most_hot_keys=5).count() == 4000


def test_carriage_returns_are_not_digits(spark):
    # Lines made up for the test.
    texts = ["c,A,2014-12-01 05:36:55,5\r", 'c,A,2014-12-01 05:36:55,"5"\r', "c,A,2014-12-01 05:36:55\r,5", "c,A,2014-12-01 05:36:55,5"]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")
    assert {r.line_no for r in read_events_csv(lines).collect()} == {1, 3}
    assert 2 not in {r.line_no for r in read_events_plain(lines).collect()}


def test_conversions_count_from_targeting_to_cutoff(spark):
    rows = [("a", "x", 1, 5), ("a", "x", 0, 15), ("a", "x", 3, 15), ("b", None, 1, 5), ("b", None, 1, 15), ("c", "x", 0, 15), ("c", "x", 1, 5)]
    events = _events(spark, rows)
    found = {r.consumer_id: r.first_converted and r.first_converted.hour for r in first_conversions(events).collect()}
    assert found == {"a": 15, "b": 13, "c": None}


def test_clock_errors_are_kept(spark, tmp_out):
    events = _events(spark, [("a", "x", 0, 5), ("b", "x", 500, 5)])
    events.write.parquet(f"{tmp_out}/in")
    stream = spark.readStream.schema(EVENTS).parquet(f"{tmp_out}/in")
    start_clock_errors(stream, f"{tmp_out}/aside", f"{tmp_out}/ck").awaitTermination()
    assert [r.consumer_id for r in spark.read.parquet(f"{tmp_out}/aside").collect()] == ["b"]


def _plan(df):
    return df._jdf.queryExecution().toString()


def test_plans(spark, sf0001):
    assert "SortAggregate" not in _plan(run_funnel_dedup(spark, sf0001))
    assert "SortAggregate" not in _plan(run_event_dedup(spark, sf0001))
    pushed = _plan(run_filter_window_millis(spark, sf0001)).split("PushedFilters")[1]
    assert "GreaterThanOrEqual(event_ts" in pushed
