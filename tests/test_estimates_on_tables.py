"""Approximate and iterative reports on the sf0.01 tables, against exact or brute-force versions."""

import numpy as np
import pytest

from campaignlens.plans import funnels, segments
from oracle import duck

EXACT_DISTINCT_SQL = """
WITH q AS (SELECT DISTINCT consumer_id FROM consumer_kpis WHERE kpi1 BETWEEN 10.0 AND 50.0),
e AS (SELECT * FROM campaign_events
      WHERE event_ts BETWEEN TIMESTAMP '2014-12-01 05:36:55' AND TIMESTAMP '2014-12-15 05:36:55'
        AND consumer_id IN (SELECT consumer_id FROM q))
SELECT campaign_name,
       COUNT(DISTINCT CASE WHEN event_type_id = 5 THEN consumer_id END),
       COUNT(DISTINCT CASE WHEN event_type_id = 15 THEN consumer_id END),
       COUNT(DISTINCT CASE WHEN event_type_id = 30 THEN consumer_id END),
       COUNT(DISTINCT CASE WHEN event_type_id = 32 THEN consumer_id END)
FROM e GROUP BY campaign_name
"""


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r[0]: r[1:] for r in duck(sf001).sql(EXACT_DISTINCT_SQL).fetchall()}
    got = {r[0]: tuple(r[1:]) for r in funnels.run_approx_funnel_distinct(spark, sf001).collect()}
    assert set(got) == set(exact)
    for campaign, counts in got.items():
        for est, true in zip(counts, exact[campaign]):
            if true == 0:
                assert est == 0
            else:
                assert abs(est - true) <= 0.05 * true


def test_deciles_within_rank_error(spark, sf001):
    values = np.array([r[0] for r in duck(sf001).sql("SELECT kpi1 FROM consumer_kpis WHERE kpi1 IS NOT NULL").fetchall()])
    n = len(values)
    rows = segments.run_approx_kpi_quantiles(spark, sf001).orderBy("p").collect()
    assert len(rows) == 9
    prev = -np.inf
    for r in rows:
        assert r.value in set(values)
        assert (values < r.value).sum() <= (r.p + 0.01) * n
        assert (values <= r.value).sum() >= (r.p - 0.01) * n
        assert r.value >= prev
        prev = r.value


def test_decile_slabs_cover_every_row(spark, sf001):
    n = duck(sf001).sql("SELECT COUNT(kpi1) FROM consumer_kpis").fetchall()[0][0]
    slabs = segments.run_kpi_quantile_slabs(spark, sf001).orderBy("slab").collect()
    assert sum(s.n for s in slabs) == n
    assert all(a.maximum < b.minimum for a, b in zip(slabs, slabs[1:]))


def test_kmeans_on_tables_matches_brute_force(spark, sf001):
    pts = np.array(duck(sf001).sql(
        "SELECT kpi1, kpi2 FROM consumer_kpis WHERE kpi1 BETWEEN 0 AND 1000 AND kpi2 BETWEEN 0 AND 1000").fetchall())
    centres = np.array(segments.KMEANS_START)
    prev = None
    for _ in range(segments.KMEANS_MAX_ROUNDS):
        d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        moved = np.array([pts[assign == k].mean(axis=0) if (assign == k).any() else centres[k] for k in range(4)])
        if prev is not None and (assign == prev).all():
            centres = moved
            break
        prev, centres = assign, moved
    got = {r.cluster: r for r in segments.run_kpi_kmeans_segments(spark, sf001).collect()}
    for k in range(4):
        assert got[k + 1].center_kpi1 == pytest.approx(centres[k][0], rel=1e-9)
        assert got[k + 1].center_kpi2 == pytest.approx(centres[k][1], rel=1e-9)
        assert got[k + 1].n == int((assign == k).sum())
