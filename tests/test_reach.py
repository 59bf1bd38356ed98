"""Reach and conversion-delay estimates against exact DuckDB versions on the sf0.01 tables."""

import numpy as np

from campaignlens.plans import reach
from oracle import duck

WINDOW = "event_ts BETWEEN TIMESTAMP '2014-12-01 05:36:55' AND TIMESTAMP '2014-12-15 05:36:55'"

EXACT_REACH_SQL = f"""
WITH q AS (SELECT DISTINCT consumer_id FROM consumer_kpis WHERE kpi1 BETWEEN 10.0 AND 50.0),
e AS (SELECT consumer_id, campaign_name, CAST(event_ts AS DATE) AS d FROM campaign_events
      WHERE {WINDOW} AND consumer_id IN (SELECT consumer_id FROM q)),
days AS (SELECT DISTINCT campaign_name, d FROM e)
SELECT days.campaign_name, days.d,
       (SELECT COUNT(DISTINCT consumer_id) FROM e WHERE e.campaign_name IS NOT DISTINCT FROM days.campaign_name AND e.d = days.d),
       (SELECT COUNT(DISTINCT consumer_id) FROM e WHERE e.campaign_name IS NOT DISTINCT FROM days.campaign_name AND e.d <= days.d)
FROM days
"""

EXACT_LAG_SQL = f"""
WITH e AS (SELECT * FROM campaign_events WHERE {WINDOW}),
p AS (SELECT campaign_name, consumer_id, MIN(event_ts) AS t FROM e WHERE event_type_id = 5 GROUP BY ALL),
q AS (SELECT p.campaign_name, p.consumer_id, p.t, MIN(e.event_ts) AS c FROM p
      LEFT JOIN e ON e.event_type_id = 15 AND e.consumer_id = p.consumer_id AND e.event_ts >= p.t
                 AND e.campaign_name IS NOT DISTINCT FROM p.campaign_name
      GROUP BY ALL)
SELECT campaign_name, COUNT(*), COUNT(c), list(epoch_ms(c) - epoch_ms(t)) FILTER (WHERE c IS NOT NULL)
FROM q GROUP BY campaign_name
"""


def test_daily_reach_close_to_exact(spark, sf001):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(sf001).sql(EXACT_REACH_SQL).fetchall()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in reach.run_campaign_daily_reach(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, (day, to_date) in got.items():
        assert abs(day - exact[key][0]) <= 0.05 * exact[key][0]
        assert abs(to_date - exact[key][1]) <= 0.05 * exact[key][1]


def test_conversion_lag_counts_and_percentiles(spark, sf001):
    exact = {r[0]: r[1:] for r in duck(sf001).sql(EXACT_LAG_SQL).fetchall()}
    got = {r.campaign_name: r for r in reach.run_conversion_lag(spark, sf001).collect()}
    assert set(got) == set(exact)
    for campaign, r in got.items():
        targeted, converted, lags = exact[campaign]
        assert (r.targeted, r.converted) == (targeted, converted)
        if not converted:
            assert r.median_hours is None
            continue
        hours = np.array(lags) / 3_600_000.0
        n = len(hours)
        for p, v in ((0.5, r.median_hours), (0.9, r.p90_hours)):
            assert (hours < v).sum() <= p * n + 1 and (hours <= v).sum() >= p * n - 1
