"""Positions and running totals within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running(
    df: DataFrame, group: str, tie_break: list[str], amount: Column, name: str, stretch: str | None = None
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same group that come before this one.

    Rows of a group are put in a shuffled but fixed order, by a hash of the ``tie_break``
    columns.  The hash also deals each group out over many slices that are summed side by
    side; only one total per slice is then summed along the group.  A group holding most
    of the table is thus spread over all tasks.  ``df`` is read twice, so pass a stored table.

    With ``stretch`` the rows keep the order of that column and then of ``tie_break``; each
    of its values is a slice, so it should name stretches of the order that fit in a task.
    """
    slices = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mark, part, before = f"{name}__hash", f"{name}__slice", f"{name}__before"
    if stretch:
        df = df.withColumn(mark, F.lit(0)).withColumn(part, F.col(stretch))
    else:
        df = df.withColumn(mark, F.xxhash64(*tie_break)).withColumn(part, F.pmod(mark, F.lit(slices)))
    totals = df.groupBy(group, part).agg(F.sum(amount).alias(before))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        F.col(group).alias(f"{name}__group"),
        F.col(part).alias(f"{name}__part"),
        F.coalesce(F.sum(before).over(earlier), F.lit(0)).alias(before),
    )
    within = Window.partitionBy(group, part).orderBy(mark, *tie_break).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn(name, F.coalesce(F.sum(amount).over(within), F.lit(0)))
    joined = df.join(totals, F.col(group).eqNullSafe(F.col(f"{name}__group")) & (F.col(part) == F.col(f"{name}__part")))
    return joined.withColumn(name, F.col(name) + F.col(before)).drop(mark, part, before, f"{name}__group", f"{name}__part")
