"""Rows beside their neighbours within ordered groups, safe for groups of any size.

A window over a whole group sends it to one task, so a resource re-fetched in a
third of all rows would be sorted by a single task.  Here a window covers one
day of a group only.  What reaches over the edges of days (the last row of the day
before, the number of rows until then) comes from one row per group and day, a
table bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratedig.functions.times import utc_date


def with_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                   ahead: bool = False) -> DataFrame:
    """Each row with ``neighbour`` and ``place``.

    ``neighbour`` holds the ``order`` and ``values`` columns of the previous row of the
    group, or of the next one if ``ahead``; NULL at the end.  ``place`` counts the
    group's rows from 1.  The first column of ``order`` is a timestamp.  NULL keys form a group.
    """
    whole = F.struct(*order, *values)
    day = utc_date(F.col(order[0]))
    step, edge = (F.lead, F.min) if ahead else (F.lag, F.max)
    rows = df.withColumn("seq_key", F.struct(*keys)).withColumn("seq_day", day)
    by_day = Window.partitionBy("seq_key").orderBy("seq_day")
    days = (rows.groupBy("seq_key", "seq_day").agg(F.count(F.lit(1)).alias("n"), edge(whole).alias("edge"))
            .select("seq_key", "seq_day", step("edge").over(by_day).alias("seq_across"),
                    F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("seq_before")))
    within = Window.partitionBy("seq_key", "seq_day").orderBy(*order)
    return (rows.withColumn("neighbour", step(whole).over(within))
            .withColumn("place", F.row_number().over(within))
            .join(days, ["seq_key", "seq_day"])
            .withColumn("neighbour", F.coalesce("neighbour", "seq_across"))
            .withColumn("place", F.col("place") + F.col("seq_before"))
            .drop("seq_key", "seq_day", "seq_across", "seq_before"))


def consecutive_pairs(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Each row with the previous row of its key, by ``order``.

    Returns ``key``, the current row's ``order`` and ``values`` columns, and
    ``prev_<c>`` for each ``order`` and ``values`` column of its predecessor.
    The first row of each key has no predecessor and gives no row.
    """
    carried = [*order, *values]
    rows = with_neighbour(df.filter(F.col(key).isNotNull()), [key], order, values)
    return rows.filter(F.col("neighbour").isNotNull()).select(
        key, *carried, *[F.col("neighbour")[c].alias("prev_" + c) for c in carried])
