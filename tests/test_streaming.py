"""Streaming versions against their batch counterparts, across a stop and restart."""

import datetime as dt
import os

import pytest

from campaignlens.plans.funnels import PAIR_KEYS, campaign_funnel, funnel_by_day_series, funnel_dedup, pair_counts, weighted_sums
from campaignlens.plans.kpi_reports import kpi_range_stats
from campaignlens.sources import read_events_plain, write_lines
from campaignlens.streaming.daily import closed_days, start_daily_funnel
from campaignlens.streaming.funnel import funnel_totals, read_event_stream, start_streaming_funnel, stream_weights
from campaignlens.streaming.ingest import ingested, read_line_stream, start_event_ingest
from campaignlens.streaming.kpi_stats import current_stats, read_kpi_stream, start_streaming_kpi_stats

EVENT_DDL = ("event_id long, consumer_id string, campaign_name string, event_ts timestamp_ntz, "
             "event_type_id int, received_at timestamp_ntz")
KPI_DDL = "consumer_id string, kpi1 double, kpi2 double, kpi3 double, kpi4 double"


def made_up_events(n=600, start_id=0):
    # Made-up deliveries: a hot consumer, repeated deliveries, nulls and a clock error.
    rows = []
    base = dt.datetime(2014, 11, 28)
    for i in range(start_id, start_id + n):
        consumer = "HOT" if i % 3 == 0 else f"C{i % 40}"
        ts = base + dt.timedelta(hours=7 * i % 600, seconds=i)
        code = [5, 15, 30, 32, 7, None][i % 6]
        camp = None if i % 97 == 0 else f"camp{i % 5}"
        received = ts + dt.timedelta(minutes=5)
        rows.append((i, consumer, camp, ts, code, received))
        if i % 11 == 0:
            rows.append((i, consumer, camp, ts, code, received))
    rows.append((10**6, "HOT", "camp1", dt.datetime(2037, 1, 1), 5, base))
    return rows


def made_up_kpis():
    return [("HOT", 20.0, 1.0, None, None)] + [(f"C{i}", float(i * 2), None, None, None) for i in range(40)] + [
        ("C3", 30.0, None, None, None)
    ]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def streams(spark, tmp_out):
    events = made_up_events()
    kpis = spark.createDataFrame(made_up_kpis(), KPI_DDL)
    half = len(events) // 2
    waves = [spark.createDataFrame(events[:half], EVENT_DDL), spark.createDataFrame(events[half:], EVENT_DDL)]
    return events, kpis, waves


@pytest.mark.parametrize("dedup", [False, True])
def test_streaming_funnel_equals_batch_after_restart(spark, tmp_out, streams, dedup):
    events, kpis, waves = streams
    src, res, ck = (os.path.join(tmp_out, n) for n in ("src", "res", "ck"))
    for wave in waves:
        wave.repartition(3).write.mode("append").parquet(src)
        start_streaming_funnel(read_event_stream(spark, src, 1), kpis, res, ck, dedup=dedup).awaitTermination()
    batch = spark.createDataFrame(events, EVENT_DDL)
    expected = funnel_dedup(batch, kpis) if dedup else campaign_funnel(batch, kpis)
    assert rows_of(funnel_totals(spark, res)) == rows_of(expected)


def test_streaming_kpi_stats_equal_batch(spark, tmp_out):
    kpis = spark.createDataFrame(made_up_kpis() * 3, KPI_DDL)
    src, res, ck = (os.path.join(tmp_out, n) for n in ("src", "res", "ck"))
    kpis.repartition(4).write.parquet(src)
    start_streaming_kpi_stats(read_kpi_stream(spark, src, 1), res, ck).awaitTermination()
    got = current_stats(spark, res).collect()[0]
    want = kpi_range_stats(kpis).collect()[0]
    assert got.n == want.n
    for f in ("total", "minimum", "maximum", "mean", "stdev"):
        assert got[f] == pytest.approx(want[f], rel=1e-9)


def test_daily_funnel_emits_closed_days_once(spark, tmp_out):
    # Made-up events in time order, one row ten days late and one clock error.
    base = dt.datetime(2014, 12, 1)
    rows = []
    for i in range(400):
        ts = base + dt.timedelta(hours=i, seconds=i)
        rows.append((i, "HOT" if i % 3 == 0 else f"C{i % 40}", f"camp{i % 4}", ts, [5, 15, 30, 32][i % 4], ts))
    late = (9000, "C2", "camp1", base + dt.timedelta(days=2), 5, base + dt.timedelta(days=12, hours=1))
    clock_error = (9001, "C2", "camp1", dt.datetime(2037, 1, 1), 5, base + dt.timedelta(days=5))
    kpis = spark.createDataFrame(made_up_kpis(), KPI_DDL)
    src, res, ck = (os.path.join(tmp_out, n) for n in ("src", "res", "ck"))
    waves = [rows[:200] + [clock_error], rows[200:] + [late]]
    for wave in waves:
        spark.createDataFrame(wave, EVENT_DDL).repartition(3).write.mode("append").parquet(src)
        start_daily_funnel(read_event_stream(spark, src), kpis, res, ck).awaitTermination()
    days = closed_days(spark, res)
    assert days.groupBy("campaign_name", "event_day").count().where("count > 1").count() == 0
    batch = funnel_by_day_series(spark.createDataFrame(rows, EVENT_DDL), kpis, start="2014-12-01 00:00:00",
                                 end="2014-12-31 00:00:00")
    emitted = rows_of(days)
    last_closed = max(r[1] for r in emitted)
    assert last_closed == dt.date(2014, 12, 13)
    assert emitted == [r for r in rows_of(batch) if r[1] <= last_closed]


def test_state_partitions_do_not_follow_the_shuffle_partitions(spark, tmp_out):
    # What a batch sends to the driver grows with the square of the state's partitions.
    events = spark.createDataFrame(made_up_events(40), EVENT_DDL)
    kpis = spark.createDataFrame(made_up_kpis(), KPI_DDL)
    src, res, ck = (os.path.join(tmp_out, n) for n in ("src", "res", "ck"))
    events.coalesce(1).write.parquet(src)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "90")
    try:
        start_daily_funnel(read_event_stream(spark, src), kpis, res, ck).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "90"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(name.isdigit() for name in os.listdir(os.path.join(ck, "state", "0"))) == 64


def test_ingest_after_restart_equals_batch_parse(spark, tmp_out):
    # Made-up event lines, some malformed, spread over four files.
    texts = {
        f"ev_{k}.csv": [f"C{i},camp{i % 3},2014-12-0{1 + i % 9} 0{i % 10}:00:00,{[5, 15, '05', '5.0'][i % 4]}" for i in range(30)]
        + ["", "bad line", "C1,camp,2014-12-1 1:00:00,5"]
        for k in range(4)
    }
    rows = [(name, n + 1, line) for name, lines in texts.items() for n, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    inc, ev, q, ck = (os.path.join(tmp_out, n) for n in ("in", "ev", "q", "ck"))
    for names in (["ev_0.csv", "ev_1.csv"], ["ev_2.csv", "ev_3.csv"]):
        write_lines(lines.where(lines.file_name.isin(names)), inc, mode="append")
        start_event_ingest(read_line_stream(spark, inc, 1), ev, q, ck).awaitTermination()
    got = ingested(spark, ev, "file_name string, line_no long, consumer_id string, campaign_name string, "
                              "event_ts timestamp_ntz, event_type_id int")
    assert rows_of(got) == rows_of(read_events_plain(lines))
    bad = ingested(spark, q, "file_name string, line_no long, line string, reason string")
    assert bad.count() + got.count() == len(rows)


def test_ingest_survives_a_failure_in_the_middle_of_a_batch(spark, tmp_out):
    # Made-up event lines, one malformed, in two files.
    rows = [(f"ev_{k}.csv", i + 1, f"C{i},camp,2014-12-0{1 + i % 9} 10:00:00,5") for k in range(2) for i in range(20)]
    rows.append(("ev_0.csv", 21, "broken"))
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    inc, ev, q, ck = (os.path.join(tmp_out, n) for n in ("in", "ev", "q", "ck"))
    write_lines(lines, inc)
    # A plain file where the quarantine folder belongs makes the batch fail after its events are written.
    blocker = q
    with open(blocker, "w") as f:
        f.write("not a folder")
    with pytest.raises(Exception):
        start_event_ingest(read_line_stream(spark, inc), ev, q, ck).awaitTermination()
    os.remove(blocker)
    start_event_ingest(read_line_stream(spark, inc), ev, q, ck).awaitTermination()
    got = ingested(spark, ev, "file_name string, line_no long, consumer_id string, campaign_name string, "
                              "event_ts timestamp_ntz, event_type_id int")
    assert rows_of(got) == rows_of(read_events_plain(lines))
    bad = ingested(spark, q, "file_name string, line_no long, line string, reason string")
    assert [tuple(r) for r in bad.collect()] == [("ev_0.csv", 21, "broken", "too_few_fields")]


def test_bounded_dedup_equals_batch_dedup(spark, tmp_out):
    # Made-up deliveries in arrival order; copies follow at once or long after the horizon.
    base = dt.datetime(2014, 12, 1, 6, 0, 0)
    originals = [
        (i, "HOT" if i % 3 == 0 else f"C{i % 40}", f"camp{i % 4}", base + dt.timedelta(minutes=7 * i),
         [5, 15, 30, 32][i % 4], base + dt.timedelta(minutes=10 * i))
        for i in range(300)
    ]
    soon = [r for r in originals[:150] if r[0] % 5 == 0]
    late = [r for r in originals if r[0] % 7 == 0]
    waves = [originals[:150] + soon, originals[150:] + late]
    kpis = spark.createDataFrame(made_up_kpis(), KPI_DDL)
    src, res, ck = (os.path.join(tmp_out, n) for n in ("src", "res", "ck"))
    for wave in waves:
        spark.createDataFrame(wave, EVENT_DDL).write.mode("append").parquet(src)
        start_streaming_funnel(read_event_stream(spark, src), kpis, res, ck, dedup=True,
                               dedup_horizon="1 hour").awaitTermination()
    everything = spark.createDataFrame(originals + soon + late, EVENT_DDL)
    assert rows_of(funnel_totals(spark, res)) == rows_of(funnel_dedup(everything, kpis))


def test_batches_join_the_weights_without_collecting_a_side(spark):
    weights = stream_weights(spark.createDataFrame(made_up_kpis(), KPI_DDL), 10.0, 50.0)
    pairs = pair_counts(spark.createDataFrame(made_up_events(), EVENT_DDL), PAIR_KEYS)
    counts = weighted_sums(pairs, weights, ["campaign_name"], ["targeted"])
    assert counts.count() > 0
    counts.collect()
    assert "Broadcast" not in counts._jdf.queryExecution().executedPlan().toString()
