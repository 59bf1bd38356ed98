"""The propensity models: what they may know, and how well they rank later offers."""

import datetime as dt

from pyspark.sql import functions as F

from campaignlens.plans.propensity import (
    OFFER_HISTORY_SQL,
    conversion_propensity,
    offer_history,
    offer_propensity,
    outcomes,
    ranking_auc,
    run_conversion_propensity,
    run_offer_propensity,
)
from campaignlens.tables import read_table
from oracle import compare

OFFERS = "offer_id long, consumer_id string, campaign_name string, offered_at timestamp_ntz, converted_at timestamp_ntz"
CUTOFF = "2014-12-15 05:36:55"


def test_history_holds_only_what_was_known(spark, sf001):
    offers = read_table(spark, sf001, "campaign_offers")
    found = offer_history(offers).select("offer_id", "consumer_id", "prior_offers", "prior_conversions")
    assert compare(found, OFFER_HISTORY_SQL, sf001) == []


def test_history_at_equal_instants_and_before_offers(spark):
    def at(hour):
        return dt.datetime(2014, 12, 1) + dt.timedelta(hours=hour)

    # Made-up offers: two at one instant, one answered later, one whose conversion is dated before it was made.
    rows = [(1, "a", "x", at(0), at(30)), (2, "a", "x", at(0), None), (3, "a", "y", at(30), at(2)), (4, "a", "x", at(31), None), (5, "b", "x", at(50), at(50))]
    found = {r.offer_id: (r.prior_offers, r.prior_conversions) for r in offer_history(spark.createDataFrame(rows, OFFERS)).collect()}
    assert found == {1: (0, 0), 2: (0, 0), 3: (2, 0), 4: (3, 2), 5: (0, 0)}


def test_ranks_later_offers_of_the_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = outcomes(read_table(spark, folder, "campaign_offers")).where(F.col("offered_at") >= F.lit(CUTOFF).cast("timestamp_ntz"))
    share = labels.agg(F.avg("label")).first()[0]
    by_offer = labels.select("offer_id", "label").join(run_offer_propensity(spark, folder), "offer_id")
    by_consumer = labels.select("consumer_id", "label").join(run_conversion_propensity(spark, folder), "consumer_id")
    for scored in (by_offer, by_consumer):
        assert scored.count() == labels.count()
        assert ranking_auc(scored) >= 0.8
        assert abs(scored.agg(F.avg("propensity")).first()[0] - share) < 0.05


def test_later_outcomes_change_nothing(spark, sf001):
    offers, kpis = read_table(spark, sf001, "campaign_offers"), read_table(spark, sf001, "consumer_kpis")
    late = F.col("offered_at") >= F.lit(CUTOFF).cast("timestamp_ntz") - F.expr("INTERVAL 2 DAYS")
    hidden = offers.withColumn("converted_at", F.when(~late, F.col("converted_at")))
    first = {r.consumer_id: r.propensity for r in conversion_propensity(offers, kpis).collect()}
    again = {r.consumer_id: r.propensity for r in conversion_propensity(hidden, kpis).collect()}
    assert first.keys() == again.keys()
    assert all(abs(first[c] - again[c]) < 1e-9 for c in first)
    untouched = {r.offer_id: r.propensity for r in offer_propensity(hidden, kpis).where("prior_offers = 0").collect()}
    before = {r.offer_id: r.propensity for r in offer_propensity(offers, kpis).where("prior_offers = 0").collect()}
    assert before.keys() == untouched.keys()
    assert all(abs(before[o] - untouched[o]) < 1e-9 for o in before)


def test_equal_kpis_give_equal_scores(spark):
    # Made-up offers that convert where the first KPI is high; KPI rows are repeated, missing, null or NaN.
    rows, kpis = [], []
    for i in range(400):
        made = dt.datetime(2014, 12, 1 + 17 * (i % 2), 12)
        rows.append((i, f"c{i}", "x", made, made if i % 20 > 9 else None))
        kpis += [(f"c{i}", float(i % 20), None, float("nan"), 1.0)] * (1 + i % 3 // 2)
    rows += [(900, "none", "x", dt.datetime(2014, 12, 20), None)]
    table = spark.createDataFrame(kpis, "consumer_id string, kpi1 double, kpi2 double, kpi3 double, kpi4 double")
    found = {r.consumer_id: r for r in conversion_propensity(spark.createDataFrame(rows, OFFERS), table).collect()}
    assert len(found) == 201 and all(0 <= r.propensity <= 1 for r in found.values())
    by_kpi = {}
    for i in range(1, 400, 2):
        by_kpi.setdefault(i % 20, set()).add(found[f"c{i}"].propensity)
    assert all(len(v) == 1 for v in by_kpi.values())
    assert max(by_kpi[1]) < min(by_kpi[19])
