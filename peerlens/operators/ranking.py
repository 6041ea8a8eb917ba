"""Ranks over whole tables, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_order(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df`` sorted across tasks, each row with its ``place``. Store the result before ranking it."""
    return df.orderBy(*order).withColumn("place", F.monotonically_increasing_id())


def ranked(placed: DataFrame) -> DataFrame:
    """A stored result of ``in_order`` with ``rank`` 1, 2, ... instead of ``place``.

    The rank adds up the rows of the tasks before, of which there are few.
    """
    # The upper bits of a place number the task, the lower 33 the row within it.
    placed = placed.withColumn("task", F.shiftright("place", 33))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("task").count()
    offsets = sizes.select("task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    rank = F.col("offset") + F.col("place") - F.shiftleft("task", 33) + 1
    return placed.join(offsets, "task").withColumn("rank", rank.cast("long")).drop("task", "place", "offset")
