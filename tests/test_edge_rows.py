"""Funnel variants and KPI reports on a small hand-made table where every variant differs.

The consumers, campaigns and events below are made up for the test: ids sit on
and just beside the KPI bounds, one consumer has two KPI rows, one has no
events, and events fall on and one second outside each window bound.
"""

import datetime as dt

import pytest

from campaignlens.plans import funnels, kpi_reports

KPI_ROWS = [
    ("c1", 10.0, 60.0),
    ("c2", 50.0, 20.0),
    ("c3", 30.0, 30.0),
    ("c3", 20.0, 5.0),
    ("c4", 9.99, 10.0),
    ("c5", 50.01, 70.0),
    ("c6", 40.0, 40.0),
]

EVENT_ROWS = [
    ("c1", "A", "2014-12-01 05:36:54", 5),
    ("c1", "A", "2014-12-01 05:36:55", 5),
    ("c1", "A", "2014-12-02 00:00:00", 15),
    ("c2", "A", "2014-12-10 12:00:00", 5),
    ("c2", "A", "2014-12-11 12:00:00", 5),
    ("c2", "B", "2014-12-15 05:36:55", 30),
    ("c2", "B", "2014-12-15 05:36:56", 32),
    ("c3", "B", "2014-12-05 09:00:00", 30),
    ("c4", "B", "2014-12-05 09:00:00", 32),
    ("c5", "A", "2014-12-05 09:00:00", 15),
    ("c3", "C", "2014-12-06 09:00:00", 99),
    ("c9", "D", "2014-12-06 09:00:00", 5),
    ("c2", "A", "2014-12-16 00:00:00", 15),
]


@pytest.fixture(scope="module")
def kpis(spark):
    return spark.createDataFrame(
        [(c, k1, k2, None, None) for c, k1, k2 in KPI_ROWS],
        "consumer_id string, kpi1 double, kpi2 double, kpi3 double, kpi4 double",
    )


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        (i, c, camp, dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S"), code, dt.datetime(2014, 12, 20))
        for i, (c, camp, ts, code) in enumerate(EVENT_ROWS)
    ]
    return spark.createDataFrame(
        rows,
        "event_id long, consumer_id string, campaign_name string, event_ts timestamp_ntz, "
        "event_type_id int, received_at timestamp_ntz",
    )


def as_dict(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


ZERO = (0, 0, 0, 0)


def test_default_funnel(events, kpis):
    assert as_dict(funnels.campaign_funnel(events, kpis)) == {"A": (3, 1, 0, 0), "B": (0, 0, 3, 0), "C": ZERO}


def test_funnel_by_kpi2(events, kpis):
    assert as_dict(funnels.funnel_by_kpi2(events, kpis)) == {"A": (2, 0, 0, 0), "B": (0, 0, 2, 1), "C": ZERO}


def test_funnel_by_day(events, kpis):
    assert as_dict(funnels.funnel_by_day(events, kpis)) == {"A": (4, 1, 0, 0), "B": (0, 0, 3, 1), "C": ZERO}


def test_funnel_by_day_without_start_day(events, kpis):
    got = as_dict(funnels.funnel_by_day(events, kpis, include_start_day=False))
    assert got == {"A": (2, 1, 0, 0), "B": (0, 0, 3, 1), "C": ZERO}


def test_funnel_distinct(events, kpis):
    assert as_dict(funnels.funnel_distinct(events, kpis)) == {"A": (2, 2, 0, 0), "B": (0, 0, 3, 1), "C": ZERO}


def test_day_window_keeps_a_midnight_start_day(events, kpis):
    got = as_dict(funnels.funnel_by_day(events, kpis, include_start_day=False, start="2014-12-01"))
    assert got == as_dict(funnels.funnel_by_day(events, kpis, start="2014-12-01"))


def test_distinct_never_exceeds_event_counts(events, kpis):
    full = as_dict(funnels.campaign_funnel(events, kpis, lo=2.0, hi=52.0))
    dist = as_dict(funnels.funnel_distinct(events, kpis))
    for campaign, counts in dist.items():
        assert all(d <= f for d, f in zip(counts, full[campaign]))


def test_consumer_funnel_sums_to_campaign_funnel(events, kpis):
    per_consumer = funnels.consumer_funnel(events, kpis).groupBy("campaign_name").sum()
    got = {r[0]: tuple(r[1:]) for r in per_consumer.select("campaign_name", *[f"sum({c})" for c in
           ("targeted", "converted", "cg", "cg_converted")]).collect()}
    assert got == as_dict(funnels.campaign_funnel(events, kpis))


def test_range_stats(kpis):
    r = kpi_reports.kpi_range_stats(kpis).collect()[0]
    assert (r.n, r.total, r.minimum, r.maximum, r.mean) == (5, 150.0, 10.0, 50.0, 30.0)
    assert r.stdev == pytest.approx(14.142136, abs=1e-6)


def test_slab_report(kpis):
    rows = [tuple(r) for r in kpi_reports.kpi_slab_report(kpis).collect()]
    assert rows == [(1, "10.0 - 50.0", 5, 150.0, 10.0, 50.0, 30.0)]


def test_empty_range(kpis):
    r = kpi_reports.kpi_range_stats(kpis, 100.0, 200.0).collect()[0]
    assert r.n == 0 and r.total is None and r.minimum is None and r.stdev is None
    assert kpi_reports.kpi_slab_report(kpis, 100.0, 200.0).count() == 0
    rows = kpi_reports.kpi_stats_rows(kpis, 100.0, 200.0).orderBy("position").collect()
    assert rows[0].value == 0.0 and all(r.value is None for r in rows[1:])


def test_reversed_bounds_select_nothing(kpis):
    assert kpi_reports.kpi_range_stats(kpis, 50.0, 10.0).collect()[0].n == 0


def test_slab_report_is_sorted(kpis):
    rows = kpi_reports.kpi_multi_slab_report(kpis).collect()
    assert [r.segment_id for r in rows] == sorted(r.segment_id for r in rows)
    assert [r.slab for r in rows] == ["0.0 - 10.0", "10.0 - 50.0", "50.0 - 100.0"]


def test_uplift_nulls_on_zero_denominators(events, kpis):
    got = {r.campaign_name: r for r in funnels.funnel_uplift(funnels.campaign_funnel(events, kpis)).collect()}
    assert got["A"].target_rate == pytest.approx(1 / 3) and got["A"].control_rate is None
    assert got["A"].uplift is None
    assert got["C"].target_rate is None


def test_result_does_not_depend_on_session_zone(spark, events, kpis):
    before = as_dict(funnels.funnel_by_day(events, kpis))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        after = as_dict(funnels.funnel_by_day(events, kpis))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


@pytest.mark.parametrize("lo,hi", [(10.0, 50.0), (0.0, 30.0), (20.0, 20.0), (50.0, 10.0), (9.99, 50.01)])
def test_slab_sql_equals_slab_report(spark, kpis, lo, hi):
    got = kpi_reports.kpi_slab_sql(spark, kpis, lo, hi, table="edge_kpis")
    assert spark.catalog.isCached("edge_kpis")
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in kpi_reports.kpi_slab_report(kpis, lo, hi).collect()]
