"""Propensity models: the chance that an offer is taken up, learned from earlier offers and their outcomes.

Two models share one way of learning, a logistic regression that Spark ML fits with
distributed gradients:

* ``conversion_propensity`` scores consumers from their KPIs alone;
* ``offer_propensity`` scores single offers from the KPIs and from how the consumer had
  answered earlier offers at the time the offer was made.

Both learn only from offers whose outcome was settled before the cutoff.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.functions.timestamps import ntz_literal
from campaignlens.plans.funnels import DEFAULT_END
from campaignlens.tables import Tables, read_table, stored

Instant = str | dt.datetime | dt.date
KPIS = ["kpi1", "kpi2", "kpi3", "kpi4"]
#: An offer counts as taken up within this time; younger offers have no settled outcome.
ANSWER_TIME = "INTERVAL 2 DAYS"
log = logging.getLogger(__name__)

OFFER_HISTORY_SQL = """
SELECT o.offer_id, o.consumer_id, COUNT(p.offer_id) AS prior_offers,
       COUNT(*) FILTER (WHERE p.converted_at < o.offered_at) AS prior_conversions
FROM campaign_offers o LEFT JOIN campaign_offers p ON p.consumer_id = o.consumer_id AND p.offered_at < o.offered_at
GROUP BY o.offer_id, o.consumer_id
"""


def _squared(features: dict[str, Column]) -> dict[str, Column]:
    return features | {f"{name}_squared": value * value for name, value in features.items()}


def kpi_features(kpis: DataFrame, columns: list[str] = KPIS) -> DataFrame:
    """``consumer_id`` and numbers that describe its KPIs, one row per consumer.

    Several rows of a consumer count by their median, whatever their order; extreme values
    are drawn in by a logarithm and a limit; a KPI that is null or NaN is marked as missing.
    """
    known = [F.when(~F.isnan(c), F.col(c)).alias(c) for c in columns]
    medians = kpis.select("consumer_id", *known).groupBy("consumer_id").agg(*[F.median(c).alias(c) for c in columns])
    sizes = {f"{c}_size": F.coalesce(F.least(F.signum(c) * F.log1p(F.abs(c)), F.lit(8.0)), F.lit(0.0)) for c in columns}
    missing = {f"{c}_missing": F.col(c).isNull().cast("double") for c in columns}
    return medians.select("consumer_id", *[value.alias(name) for name, value in (_squared(sizes) | missing).items()])


def with_features(rows: DataFrame, features: DataFrame) -> DataFrame:
    """Rows with the KPI features of their consumer; one without KPI rows counts as missing all of them."""
    names = [c for c in features.columns if c != "consumer_id"]
    joined = rows.join(features, "consumer_id", "left")
    return joined.fillna(1.0, [c for c in names if c.endswith("_missing")]).fillna(0.0, names)


def offer_history(offers: DataFrame) -> DataFrame:
    """The offers with ``prior_offers`` and ``prior_conversions``: what was known of the consumer when each was made.

    An earlier offer counts as converted once its conversion, too, lies before the offer.
    Changes are first added up per consumer and second, then per day; running totals within a
    day and over the days are joined, so a consumer with very many offers is no single task.
    """
    made = offers.select("consumer_id", F.col("offered_at").alias("at"), F.lit(1).alias("offers"), F.lit(0).alias("conversions"))
    taken = offers.where(F.col("converted_at").isNotNull())
    taken = taken.select("consumer_id", F.greatest("offered_at", "converted_at"), F.lit(0), F.lit(1))
    sums = [F.sum(c).alias(c) for c in ("offers", "conversions")]
    instants = made.union(taken).groupBy("consumer_id", "at").agg(*sums).withColumn("day", F.to_date("at"))
    days = instants.groupBy("consumer_id", "day").agg(*sums)
    before = Window.partitionBy("consumer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    today = Window.partitionBy("consumer_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("consumer_id", "day", *[F.sum(c).over(before).alias(f"{c}_before") for c in ("offers", "conversions")])

    def known(c: str) -> Column:
        return F.coalesce(F.sum(c).over(today), F.lit(0)) + F.coalesce(F.col(f"{c}_before"), F.lit(0))

    history = instants.join(days, ["consumer_id", "day"]).select(
        "consumer_id", F.col("at").alias("offered_at"), known("offers").alias("prior_offers"), known("conversions").alias("prior_conversions")
    )
    return offers.join(history, ["consumer_id", "offered_at"])


def history_features(rows: DataFrame) -> DataFrame:
    """Add numbers that describe a consumer's answers: how many, and the log odds of a yes, drawn towards even few answers."""
    odds = F.log((F.col("prior_conversions") + 0.4) / (F.col("prior_offers") - F.least("prior_conversions", "prior_offers") + 1.0))
    features = {"answers": F.log1p("prior_offers"), "odds": odds}
    return rows.withColumns({f"history_{k}": v.cast("double") for k, v in (_squared(features) | {"both": features["answers"] * odds}).items()})


def outcomes(offers: DataFrame) -> DataFrame:
    """The offers with ``label`` 1.0 where the consumer took them up in time, else 0.0."""
    late = F.col("offered_at") + F.expr(ANSWER_TIME)
    in_time = F.col("converted_at").between(F.col("offered_at"), late)
    return offers.withColumn("label", F.coalesce(in_time.cast("double"), F.lit(0.0)))


def scored(training: DataFrame, rows: DataFrame, weight: str | None = None) -> DataFrame:
    """``rows`` with ``propensity`` from a model fitted to ``training``.

    It learns from the columns that ``kpi_features`` and ``history_features`` made, known by their names.
    """
    names = [c for c in training.columns if c.endswith(("_size", "_squared", "_missing")) or c.startswith("history_")]
    vectors = VectorAssembler(inputCols=names, outputCol="features")
    learner = LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4, maxIter=100)
    if weight:
        learner = learner.setWeightCol(weight)
    model = learner.fit(vectors.transform(training))
    return model.transform(vectors.transform(rows)).withColumn("propensity", vector_to_array("probability")[1])


def ranking_auc(rows: DataFrame, weight: str | None = None) -> float:
    """Area under the ROC curve of ``propensity`` against ``label``; ties count half."""
    judge = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="propensity", numBins=0)
    return float((judge.setWeightCol(weight) if weight else judge).evaluate(rows))


def settled(offers: DataFrame, cutoff: Instant) -> DataFrame:
    """The offers that had their full time to be answered before the cutoff."""
    return offers.where(F.col("offered_at") < ntz_literal(cutoff) - F.expr(ANSWER_TIME))


def conversion_propensity(offers: DataFrame, kpis: DataFrame, cutoff: Instant = DEFAULT_END) -> DataFrame:
    """``consumer_id, offers, conversions, propensity`` of each consumer with an offer at or after the cutoff.

    Offers are counted by consumer and outcome before they meet the KPIs, so a consumer with
    very many of them is one or two weighted rows.
    """
    features = stored(kpi_features(kpis), "kpi-features")
    known = settled(outcomes(offers), cutoff).groupBy("consumer_id", "label").agg(F.count("*").cast("double").alias("weight"))
    later = outcomes(offers).where(F.col("offered_at") >= ntz_literal(cutoff)).groupBy("consumer_id")
    later = later.agg(F.count("*").alias("offers"), F.sum("label").cast("long").alias("conversions"))
    found = scored(with_features(known, features), with_features(later, features), "weight")
    found = stored(found.select("consumer_id", "offers", "conversions", "propensity"), "conversion-propensity")
    taken = found.select("propensity", F.lit(1.0).alias("label"), F.col("conversions").cast("double").alias("weight"))
    left = found.select("propensity", F.lit(0.0), (F.col("offers") - F.col("conversions")).cast("double"))
    log.info("AUC on the later offers: %.3f", ranking_auc(taken.union(left).where("weight > 0"), "weight"))
    return found


def offer_propensity(offers: DataFrame, kpis: DataFrame, cutoff: Instant = DEFAULT_END) -> DataFrame:
    """``offer_id, consumer_id, prior_offers, prior_conversions, propensity`` of each offer made at or after the cutoff."""
    rows = with_features(history_features(offer_history(outcomes(offers))), kpi_features(kpis))
    rows = stored(rows, "offer-features")
    found = scored(settled(rows, cutoff), rows.where(F.col("offered_at") >= ntz_literal(cutoff)))
    found = stored(found.select("offer_id", "consumer_id", "prior_offers", "prior_conversions", "propensity", "label"), "offer-propensity")
    log.info("AUC on the later offers: %.3f", ranking_auc(found))
    return found.drop("label")


def run_conversion_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Each consumer with a recent offer and their learned chance of taking one up."""
    return conversion_propensity(read_table(spark, folder, "campaign_offers"), Tables(spark, folder).kpis)


def run_offer_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Each recent offer and its learned chance of being taken up."""
    return offer_propensity(read_table(spark, folder, "campaign_offers"), Tables(spark, folder).kpis)
