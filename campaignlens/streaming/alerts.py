"""Alerts for consumers who receive too many offers within seven days, raised while events arrive.

The state holds recent offers of the consumers below the limit, and the names of those whose
alert was raised.  An offer arrives at most ``LATE_DAYS`` after it was made, so one that is
older than that and a full span can never matter again and is forgotten.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from campaignlens.functions.timestamps import epoch_micros, from_epoch_micros
from campaignlens.schemas import FUNNEL_CODES
from campaignlens.streaming.offers import in_time
from campaignlens.streaming.parts import packed, part_of, unpacked
from campaignlens.streaming.results import all_versions, write_batch
from campaignlens.streaming.state import state_partitions

DAY = 86_400_000_000
SPAN_DAYS = 7
LATE_DAYS = 3
MOST_OFFERS = 5

CONTACT_ALERTS_SQL = """
WITH o AS (SELECT DISTINCT event_id, consumer_id, event_ts, received_at FROM campaign_events
           WHERE event_type_id = 5 AND received_at BETWEEN event_ts AND event_ts + INTERVAL 3 DAY),
s AS (SELECT a.consumer_id, a.event_id, list_sort(list(b.received_at))[6] AS over_at
      FROM o a JOIN o b ON b.consumer_id = a.consumer_id AND b.event_ts >= a.event_ts AND b.event_ts < a.event_ts + INTERVAL 7 DAY
      GROUP BY ALL)
SELECT consumer_id, MIN(over_at) AS alerted_at FROM s WHERE over_at IS NOT NULL GROUP BY consumer_id
"""


def first_over(offers: Iterable[tuple[int, int]], most: int) -> int | None:
    """The arrival of the offer that first makes more than ``most`` in one span; offers (made, received) come in order of arrival."""
    seen: list[int] = []
    for made, received in offers:
        at = bisect(seen, made)
        seen.insert(at, made)
        if any(seen[i + most] - seen[i] < SPAN_DAYS * DAY for i in range(max(0, at - most), min(at + 1, len(seen) - most))):
            return int(received)
    return None


def contact_alerts(events: DataFrame, most: int = MOST_OFFERS) -> DataFrame:
    """``consumer_id, alerted``: one row, in epoch microseconds, when a consumer first passes the limit.

    Events arrive in order of ``received_at``.
    """
    offers = events.where((F.col("event_type_id") == FUNNEL_CODES["targeted"]) & in_time(f"{LATE_DAYS} days")).select(
        "consumer_id", "event_id", epoch_micros("event_ts").alias("made"), epoch_micros("received_at").alias("received"), part_of("consumer_id")
    )

    def follow(key: tuple[int], chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = pd.concat(chunks)[["consumer_id", "event_id", "made", "received"]]
        oldest = known["received"].max() - (SPAN_DAYS + LATE_DAYS) * DAY
        alerted = known[["consumer_id"]].head(0)
        if state.exists:
            held, alerted = map(unpacked, state.get)
            known = pd.concat([held, known[~known["consumer_id"].isin(alerted["consumer_id"])]])
        known = known.drop_duplicates("event_id")
        many = known[known.groupby("consumer_id")["event_id"].transform("size") > most].sort_values(["received", "event_id"])
        over = {who: first_over(zip(rows["made"], rows["received"]), most) for who, rows in many.groupby("consumer_id")}
        raised = pd.DataFrame([(who, at) for who, at in over.items() if at is not None], columns=["consumer_id", "alerted"])
        yield raised.astype({"consumer_id": "object", "alerted": "int64"})
        held = known[(known["made"] > oldest) & ~known["consumer_id"].isin(raised["consumer_id"])]
        state.update((packed(held), packed(pd.concat([alerted, raised[["consumer_id"]]]))))

    return offers.groupBy("part").applyInPandasWithState(
        follow, "consumer_id string, alerted long", "held binary, alerted binary", "append", GroupStateTimeout.NoTimeout
    )


def start_contact_alerts(
    events: DataFrame, result_path: str, checkpoint_path: str, most: int = MOST_OFFERS, available_now: bool = True
) -> StreamingQuery:
    """Start watching a stream of events; each batch writes the alerts that its offers raise."""
    alerts = contact_alerts(events, most)

    def on_batch(raised: DataFrame, batch_id: int) -> None:
        write_batch(raised.select("consumer_id", from_epoch_micros("alerted").alias("alerted_at")), result_path, batch_id)

    writer = alerts.writeStream.outputMode("append").foreachBatch(on_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_partitions(events.sparkSession):
        return writer.start()


def raised_alerts(spark: SparkSession, result_path: str) -> DataFrame:
    """Every alert raised so far."""
    found = all_versions(spark, result_path)
    if found is None:
        return spark.createDataFrame([], "consumer_id string, alerted_at timestamp_ntz")
    return found.select("consumer_id", "alerted_at")
