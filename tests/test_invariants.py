"""Relations between reports that must hold on any data."""

import pytest

from campaignlens.plans import events, funnels, kpi_reports, lines
from campaignlens.tables import Tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_range_stats_and_slab_report_agree(spark, sf001):
    stats = kpi_reports.run_kpi_range_stats(spark, sf001).collect()[0]
    slab = kpi_reports.run_kpi_slab_report(spark, sf001).collect()[0]
    assert (slab.n, slab.minimum, slab.maximum) == (stats.n, stats.minimum, stats.maximum)
    assert slab.total == pytest.approx(stats.total) and slab.mean == pytest.approx(stats.mean)


def test_pivot_by_campaign_equals_summed_flags(spark, sf001):
    from campaignlens.operators import pivot_event_counts

    ev = Tables(spark, sf001).events
    assert rows(pivot_event_counts(ev, "campaign_name")) == rows(events.flag_sums_by_campaign(ev))


def test_instant_and_millisecond_windows_select_the_same_rows(spark, sf001):
    instant = events.run_filter_window(spark, sf001)
    millis = events.run_filter_window_millis(spark, sf001).drop("event_ms")
    assert rows(instant) == rows(millis)


def test_distinct_counts_never_exceed_event_counts(spark, sf001):
    t = Tables(spark, sf001)
    full = {r[0]: r[1:] for r in funnels.campaign_funnel(t.events, t.kpis, lo=2.0, hi=52.0).collect()}
    for r in funnels.funnel_distinct(t.events, t.kpis).collect():
        assert all(d <= f for d, f in zip(r[1:], full[r[0]]))


def test_dedup_counts_never_exceed_event_counts(spark, sf001):
    full = {r[0]: r[1:] for r in funnels.run_campaign_funnel(spark, sf001).collect()}
    for r in funnels.run_funnel_dedup(spark, sf001).collect():
        assert all(d <= f for d, f in zip(r[1:], full[r[0]]))


def test_every_line_is_parsed_or_quarantined_once(spark, sf001):
    t = Tables(spark, sf001)
    for parsed, rejected, table in (
        (lines.run_read_kpis_plain, lines.run_kpi_line_validation, t.kpi_lines),
        (lines.run_read_events_plain, lines.run_event_line_validation, t.event_lines),
    ):
        keys = parsed(spark, sf001).select("file_name", "line_no").union(
            rejected(spark, sf001).select("file_name", "line_no"))
        assert rows(keys) == rows(table.select("file_name", "line_no"))


@pytest.mark.parametrize("setting,value", [("spark.sql.shuffle.partitions", "1"),
                                           ("spark.sql.shuffle.partitions", "13"),
                                           ("spark.sql.session.timeZone", "Asia/Kathmandu")])
def test_results_do_not_depend_on_partitions_or_zone(spark, sf001, setting, value):
    run = [funnels.run_funnel_by_day, funnels.run_funnel_distinct, events.run_filter_window_millis]
    before = [rows(f(spark, sf001)) for f in run]
    old = spark.conf.get(setting)
    try:
        spark.conf.set(setting, value)
        after = [rows(f(spark, sf001)) for f in run]
    finally:
        spark.conf.set(setting, old)
    assert before == after
