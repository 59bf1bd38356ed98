"""How many partitions hold the state of a stream.

Spark splits a stream's state by the session's shuffle partitions when the stream first
starts, and every task then reports a figure for each of these partitions.  What a batch
sends to the driver thus grows with the square of their number, which is why a stream gets
no more than it needs however many the session uses for its tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_PARTITIONS = 64
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession, most: int = STATE_PARTITIONS) -> Iterator[None]:
    """Streams started inside use at most ``most`` partitions; the session's own number is then restored.

    A stream that restarts from a checkpoint keeps the number it began with.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(before), most)))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)
