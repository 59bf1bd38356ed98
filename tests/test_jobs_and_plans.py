"""Job arguments and outputs, and the shape of the physical plans."""

import os

import pytest

from campaignlens.plans import funnels, jobs
from campaignlens.sources import write_lines


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_job_requires_arguments(spark, tmp_out):
    with pytest.raises(ValueError):
        jobs.kpi_stats_job(spark, kpi_input=None, output=os.path.join(tmp_out, "o"), quarantine_path="q", lo=1.0, hi=2.0)


def test_job_refuses_existing_output(spark, tmp_out):
    with pytest.raises(FileExistsError):
        jobs.kpi_slab_job(spark, kpi_input=tmp_out, output=tmp_out, quarantine_path=os.path.join(tmp_out, "q"), lo=1.0, hi=2.0)


def test_command_line_requires_every_option():
    with pytest.raises(SystemExit):
        jobs.main(["funnel-day", "--inputLevel3", "x", "--output", "y"])


def test_stats_job_writes_six_rows_and_quarantine(spark, tmp_out):
    # Made-up KPI report lines, one of them malformed.
    rows = [("r.csv", 1, "c1,10.0,x"), ("r.csv", 2, "c2,20.0,1"), ("r.csv", 3, "bad"), ("r.csv", 4, "c3,99,1")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    src = os.path.join(tmp_out, "in")
    write_lines(df, src)
    out, q = os.path.join(tmp_out, "out"), os.path.join(tmp_out, "q")
    got = jobs.kpi_stats_job(spark, kpi_input=src, output=out, quarantine_path=q, lo=10.0, hi=50.0).collect()
    assert [r.stat for r in got] == ["count", "sum", "min", "max", "mean", "stdev"]
    assert [r.value for r in got][:4] == [2.0, 30.0, 10.0, 20.0]
    assert [tuple(r) for r in spark.read.parquet(q).collect()] == [("r.csv", 3, "bad", "too_few_fields")]
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1


def test_funnel_plan_pushes_filters_and_stays_in_the_jvm(spark, sf001):
    plan = physical(funnels.run_campaign_funnel(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [IsNotNull(event_ts), GreaterThanOrEqual(event_ts" in plan
    assert "GreaterThanOrEqual(kpi1,10.0), LessThanOrEqual(kpi1,50.0)" in plan


def test_funnel_aggregates_before_the_join(spark, sf001):
    df = funnels.run_campaign_funnel(spark, sf001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.find("Join Inner")
    assert join_at >= 0
    # The per consumer-and-campaign aggregate sits below the join in the plan tree.
    assert optimized.find("Aggregate [consumer_id", join_at) > join_at


def test_staged_funnel_pushes_the_millisecond_window(spark, tmp_out):
    from campaignlens.plans.funnels import funnel_distinct

    staged = os.path.join(tmp_out, "events")
    spark.createDataFrame([("c", "a", 1417412215000, 5)], "consumer_id string, campaign_name string, "
                          "event_ms long, event_type_id int").write.parquet(staged)
    kpis = spark.createDataFrame([("c", 10.0, 1.0)], "consumer_id string, kpi1 double, kpi2 double")
    plan = physical(funnel_distinct(spark.read.parquet(staged), kpis, window="millis"))
    assert "PushedFilters: [IsNotNull(event_ms), GreaterThanOrEqual(event_ms,1417412215000), LessThanOrEqual(event_ms," in plan


def test_salted_join_has_no_cartesian_product(spark):
    from campaignlens.operators.joins import join_consumers

    ev = spark.range(300).selectExpr("id AS event_id", "IF(id % 2 = 0, 'HOT', CAST(id AS STRING)) AS consumer_id")
    kp = spark.createDataFrame([("HOT", 1.0, 2.0)], "consumer_id string, kpi1 double, kpi2 double")
    plan = physical(join_consumers(ev, kp, hot_rows=10))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_recommended_settings_scale_with_input():
    from campaignlens.config import recommended_settings

    small = recommended_settings(10 * 1024**2, 8)
    big = recommended_settings(100 * 1024**4, 8000, streaming=True)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert "RocksDB" in big["spark.sql.streaming.stateStore.providerClass"]


def test_funnel_job_keeps_byte_order_marks(spark, tmp_out):
    # Made-up report files; each first line starts with a byte-order mark.
    kpi_rows = [("k.csv", 1, "\ufeffC9,20.0,1"), ("k.csv", 2, "C1,20.0,1"),
                ("h.csv", 1, "\ufeffconsumer_id,kpi1,kpi2"), ("h.csv", 2, "C2,30.0,1")]
    event_rows = [("e.csv", 1, "\ufeffC2,A,2014-12-05 10:00:00,5"), ("e.csv", 2, "C9,A,2014-12-05 10:00:00,5"),
                  ("e.csv", 3, "C1,A,2014-12-05 10:00:00,15"), ("e.csv", 4, "C2,A,2014-12-05 11:00:00,30")]
    schema = "file_name string, line_no long, line string"
    kin, ein = os.path.join(tmp_out, "k"), os.path.join(tmp_out, "e")
    write_lines(spark.createDataFrame(kpi_rows, schema), kin)
    write_lines(spark.createDataFrame(event_rows, schema), ein)
    q = os.path.join(tmp_out, "q")
    got = jobs.funnel_day_job(spark, kpi_input=kin, event_input=ein, output=os.path.join(tmp_out, "out"),
                              quarantine_path=q, lo=10.0, hi=50.0,
                              start="2014-12-01 05:36:55", end="2014-12-15 05:36:55").collect()
    # C9's KPI id carries the mark, so the event of plain C9 does not join; the marked C2 event does not either.
    assert [tuple(r) for r in got] == [("A", 0, 1, 1, 0)]
    rejected = spark.read.parquet(os.path.join(q, "kpi_lines")).collect()
    assert [tuple(r) for r in rejected] == [("h.csv", 1, "\ufeffconsumer_id,kpi1,kpi2", "bad_kpi1")]
