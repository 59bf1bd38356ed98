"""Offers matched with the conversions that answer them while both arrive.

A conversion answers an offer of the same consumer and campaign for two days.  The state holds
the offers and conversions that later arrivals can still match, and forgets all others.  An
offer looks up its earliest answer only, so a consumer with very many offers and conversions
costs no more than their number; such a consumer is also split by time, each offer going to
its own period of two days and each conversion to its own period and the one before.

A conversion may arrive late and be earlier than one already reported.  The offer is then
written again, and ``answered_offers`` takes the earliest answer of all batches; repeated
deliveries change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from campaignlens.functions.timestamps import epoch_micros, from_epoch_micros
from campaignlens.schemas import FUNNEL_CODES
from campaignlens.streaming.parts import packed, part_of, unpacked
from campaignlens.streaming.results import all_versions, write_batch
from campaignlens.streaming.state import state_partitions

ANSWER_TIME = "2 days"
LATENESS = "3 days"

OFFER_MATCH_SQL = """
WITH e AS (SELECT * FROM campaign_events WHERE received_at BETWEEN event_ts AND event_ts + INTERVAL 3 DAY)
SELECT o.event_id, o.consumer_id, o.campaign_name, o.event_ts AS offered_at, MIN(c.event_ts) AS converted_at
FROM e o JOIN e c ON c.consumer_id = o.consumer_id AND c.campaign_name = o.campaign_name
                 AND c.event_ts > o.event_ts AND c.event_ts <= o.event_ts + INTERVAL 2 DAY
WHERE o.event_type_id = 5 AND c.event_type_id = 15
GROUP BY ALL
"""


def in_time(lateness: str = LATENESS) -> Column:
    """Whether an event arrived no earlier than it happened, and at most ``lateness`` after."""
    return F.col("received_at").between(F.col("event_ts"), F.col("event_ts") + F.expr(f"INTERVAL {lateness}"))


def earliest_answers(offers: pd.DataFrame, answers: pd.DataFrame, within: int) -> pd.DataFrame:
    """The offers with ``converted``: the first answer after each offer and at most ``within`` later, if any."""
    keys = ["consumer_id", "campaign_name"]
    times = answers[["at", *keys]].assign(converted=answers["at"].astype("float64")).sort_values("at")
    return pd.merge_asof(
        offers.sort_values("at"), times, on="at", by=keys, direction="forward", allow_exact_matches=False, tolerance=within
    )


def matched_offers(events: DataFrame, answer_time: str = ANSWER_TIME, lateness: str = LATENESS) -> DataFrame:
    """Each offer with its earliest answer so far, whenever one arrives that is earlier than those before.

    Events arrive in order of ``received_at``, so none in time is more than ``lateness`` older
    than the newest seen.
    """
    within, late = (int(pd.Timedelta(t) / pd.Timedelta("1us")) for t in (answer_time, lateness))
    is_offer = F.col("event_type_id") == FUNNEL_CODES["targeted"]
    matchable = (is_offer | (F.col("event_type_id") == FUNNEL_CODES["converted"])) & F.col("campaign_name").isNotNull()
    timed = events.where(in_time(lateness) & matchable).select(
        "event_id", "consumer_id", "campaign_name", is_offer.alias("is_offer"), epoch_micros("event_ts").alias("at"), epoch_micros("received_at").alias("received")
    )
    period = F.floor(F.col("at") / within)
    periods = F.when(F.col("is_offer"), F.array(period)).otherwise(F.array(period - 1, period))
    dealt = timed.select("*", F.explode(periods).alias("period"))

    def follow(key: tuple[int], chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        arriving = pd.concat(chunks)
        oldest = arriving["received"].max() - late
        known = arriving[["event_id", "consumer_id", "campaign_name", "is_offer", "at"]].assign(told=np.inf)
        if state.exists:
            known = pd.concat([unpacked(state.get[0]), known])
        answers = known[~known["is_offer"]].drop_duplicates(["event_id"])
        offers = earliest_answers(known[known["is_offer"]].drop_duplicates(["event_id"]), answers, within)
        yield offers.loc[offers["converted"] < offers["told"], ["event_id", "consumer_id", "campaign_name", "at", "converted"]].astype({"converted": "int64"})
        offers["told"] = np.fmin(offers["told"], offers["converted"])
        offers = offers[offers["at"] + within >= oldest].drop(columns="converted")
        state.update((packed(pd.concat([offers, answers[answers["at"] > oldest]])),))

    found = dealt.withColumn("part", part_of("consumer_id", "campaign_name", "period")).groupBy("part").applyInPandasWithState(
        follow,
        "event_id long, consumer_id string, campaign_name string, at long, converted long",
        "held binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    times = from_epoch_micros("at").alias("offered_at"), from_epoch_micros("converted").alias("converted_at")
    return found.select("event_id", "consumer_id", "campaign_name", *times)


def _earliest(matches: DataFrame) -> DataFrame:
    return matches.groupBy("event_id", "consumer_id", "campaign_name", "offered_at").agg(F.min("converted_at").alias("converted_at"))


def start_offer_match(events: DataFrame, result_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start matching a stream of events; a re-run batch replaces its own output."""

    def on_batch(matches: DataFrame, batch_id: int) -> None:
        write_batch(_earliest(matches), result_path, batch_id)

    writer = matched_offers(events).writeStream.outputMode("append").foreachBatch(on_batch)
    writer = writer.option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_partitions(events.sparkSession):
        return writer.start()


def answered_offers(spark: SparkSession, result_path: str) -> DataFrame:
    """Each offer answered so far, with its earliest conversion."""
    found = all_versions(spark, result_path)
    if found is None:
        schema = "event_id long, consumer_id string, campaign_name string, offered_at timestamp_ntz, converted_at timestamp_ntz"
        return spark.createDataFrame([], schema)
    return _earliest(found)
