"""Salted join against a plain join, and segments against brute-force versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from campaignlens.operators.joins import join_consumers, skew_join
from campaignlens.plans.segments import approx_quantiles, kmeans, kpi_quantile_slabs


def test_skew_join_matches_plain_join(spark):
    # One made-up consumer holds most events, as a hot key would at scale.
    events = spark.range(5000).select(
        F.col("id").alias("event_id"),
        F.when(F.col("id") % 5 != 0, F.lit("HOT")).otherwise(F.concat(F.lit("C"), (F.col("id") % 50).cast("string"))).alias("consumer_id"),
        (F.col("id") % 7).alias("campaign"),
    )
    kpis = spark.createDataFrame(
        [("HOT", 1.0, 2.0), ("HOT", 3.0, 4.0)] + [(f"C{i}", float(i), 0.0) for i in range(0, 50, 5)] + [("NONE", 0.0, 0.0)],
        "consumer_id string, kpi1 double, kpi2 double",
    )
    plain = sorted(map(tuple, events.join(kpis, "consumer_id").select(*events.columns, "kpi1", "kpi2").collect()))
    salted = join_consumers(events, kpis, hot_rows=100)
    assert sorted(map(tuple, salted.collect())) == plain
    assert skew_join(events, kpis, "consumer_id", hot_rows=10**9).count() == len(plain)


def test_kmeans_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    pts = np.vstack([rng.normal(c, 5.0, size=(200, 2)) for c in [(10, 10), (40, 40), (70, 15), (20, 90)]])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "kpi1 double, kpi2 double")
    start = [(10.0, 10.0), (30.0, 30.0), (60.0, 20.0), (20.0, 80.0)]
    got = {r.cluster: (r.center_kpi1, r.center_kpi2, r.n) for r in kmeans(df, "kpi1", "kpi2", start).collect()}

    centres = np.array(start)
    prev = None
    for _ in range(50):
        d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        moved = np.array([pts[assign == k].mean(axis=0) if (assign == k).any() else centres[k] for k in range(4)])
        if prev is not None and (assign == prev).all():
            centres = moved
            break
        prev, centres = assign, moved
    for k in range(4):
        assert got[k + 1][0] == pytest.approx(centres[k][0], rel=1e-9)
        assert got[k + 1][1] == pytest.approx(centres[k][1], rel=1e-9)
        assert got[k + 1][2] == int((assign == k).sum())


def test_quantiles_within_rank_error(spark):
    values = [float(v) for v in np.random.default_rng(3).exponential(20.0, 20000)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "kpi1 double")
    data = np.array([v for v in values if v is not None])
    n = len(data)
    rows = approx_quantiles(df, "kpi1").orderBy("p").collect()
    assert [r.p for r in rows] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    for r in rows:
        assert (data < r.value).sum() <= (r.p + 0.01) * n
        assert (data <= r.value).sum() >= (r.p - 0.01) * n
    slabs = kpi_quantile_slabs(df).orderBy("slab").collect()
    assert sum(s.n for s in slabs) == n
    assert all(0.08 * n <= s.n <= 0.12 * n for s in slabs)
    assert all(a.maximum < b.minimum for a, b in zip(slabs, slabs[1:]))


def test_nearest_centre_ties_go_to_the_lower_number(spark):
    from campaignlens.plans.segments import _nearest

    df = spark.createDataFrame([(1.0, 0.0), (3.0, 0.0), (-1.0, 0.0)], "x double, y double")
    got = [r[0] for r in df.select(_nearest([(0.0, 0.0), (2.0, 0.0), (2.0, 0.0)], F.col("x"), F.col("y"))).collect()]
    assert got == [1, 2, 1]


def test_salted_join_spreads_a_hot_key_over_tasks(spark):
    from campaignlens.operators.joins import join_consumers

    # Made-up events where one consumer holds most rows.
    events = spark.range(4000).selectExpr(
        "id AS event_id", "IF(id % 10 = 0, CONCAT('C', CAST(id % 7 AS STRING)), 'HOT') AS consumer_id"
    )
    kpis = spark.createDataFrame([("HOT", 1.0, 2.0)] + [(f"C{i}", 1.0, 2.0) for i in range(7)],
                                 "consumer_id string, kpi1 double, kpi2 double")
    old = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        salted = join_consumers(events, kpis, hot_rows=100).where("consumer_id = 'HOT'")
        plain = events.join(kpis, "consumer_id").where("consumer_id = 'HOT'")
        salted_tasks = salted.select(F.spark_partition_id()).distinct().count()
        plain_tasks = plain.select(F.spark_partition_id()).distinct().count()
        assert salted.count() == 3600
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plain_tasks == 1 and salted_tasks > 1
