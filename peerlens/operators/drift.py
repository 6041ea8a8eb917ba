"""How far the columns of the profile have moved between two builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlens.sources.store import written

# Columns whose different values are the groups that are compared.
BY_VALUE = ("since_last_login", "company_size", "is_premium", "is_unlimited", "subscription_status")

# Columns compared by ranges between the tenths of the earlier rows.
BY_RANGE = (
    "sub_user", "wallet_amount", "subscription_sum", "subscription_count", "live_interview_count",
    "invites_count", "interview_done", "pre_recorded_kit_counts", "jobs_posted",
)

# A group's share counts as at least this, so that its logarithm stays finite.
LEAST_SHARE = 0.0001


def profile_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """``(column_name, group_count, drift)``: the population stability index of each profile column.

    ``drift`` adds up ``(l - e) * ln(l / e)`` over the groups of values, ``e``
    and ``l`` being a group's shares of the earlier and later rows: 0 for
    equal builds, and from about 0.2 a reason to fit again. Nulls are a group
    of their own. An empty build is an error.

    Both builds are reduced to counts of different values at once; only those
    are sorted to find the ranges.
    """
    counts = written(_value_counts(earlier, "earlier").unionByName(_value_counts(later, "later"), allowMissingColumns=True)
                     .groupBy("column_name", "text", "number")
                     .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("earlier", "later")]))
    rows = counts.where(F.col("column_name") == BY_VALUE[0]).agg(F.sum("earlier"), F.sum("later")).first()
    if not rows[0] or not rows[1]:
        raise ValueError("cannot measure drift from or to an empty profile")
    # At most nine edges for each of nine columns.
    edges = F.broadcast(_range_edges(counts.where("number is not null and earlier > 0")))
    place = F.when(F.col("number").isNotNull(), F.size(F.filter("edges", lambda edge: edge < F.col("number"))))
    groups = counts.join(edges, "column_name", "left").groupBy("column_name", "text", place.alias("place")).agg(
        *[F.greatest(F.sum(c) / F.lit(n), F.lit(LEAST_SHARE)).alias(c) for c, n in zip(("earlier", "later"), rows)]
    )
    moved = (F.col("later") - F.col("earlier")) * F.log(F.col("later") / F.col("earlier"))
    return groups.groupBy("column_name").agg(F.count("*").cast("int").alias("group_count"), F.sum(moved).alias("drift"))


def _value_counts(profile: DataFrame, name: str) -> DataFrame:
    """Rows for each different value of each column, as column ``name``; a value is a ``text`` or a ``number``."""
    values = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("text"), F.lit(None).cast("double").alias("number"))
              for c in BY_VALUE]
    values += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("text"), F.col(c).cast("double").alias("number"))
               for c in BY_RANGE]
    return profile.select(F.inline(F.array(*values))).groupBy("column_name", "text", "number").agg(F.count("*").alias(name))


def _range_edges(counts: DataFrame) -> DataFrame:
    """``(column_name, edges)``: for each tenth, the smallest number that it and smaller ones cover."""
    # Stored, so that a part keeps its numbers; each is added up by itself.
    parts = written(counts.repartitionByRange("column_name", "number").withColumn("part", F.spark_partition_id()))
    sizes = parts.groupBy("column_name", "part").agg(F.sum("earlier").alias("size"))
    column = Window.partitionBy("column_name")
    earlier_parts = column.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("column_name", "part", F.sum("size").over(column).alias("total"),
                           F.coalesce(F.sum("size").over(earlier_parts), F.lit(0)).alias("offset"))
    within = Window.partitionBy("column_name", "part").orderBy("number")
    covered = parts.withColumn("up_to", F.sum("earlier").over(within)).join(F.broadcast(offsets), ["column_name", "part"])
    tenths = "least(9, 10 * (offset + up_to) div total) > least(9, 10 * (offset + up_to - earlier) div total)"
    return covered.where(tenths).groupBy("column_name").agg(F.collect_list("number").alias("edges"))
