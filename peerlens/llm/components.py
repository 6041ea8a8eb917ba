"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)`` but the roots: the smallest node of its component.

    Alternates two steps until the links no longer change: every node hands
    its larger neighbours to the smallest node it knows, then its smaller
    ones. Both keep the components and flatten them to stars in a logarithmic
    number of rounds. Each is an aggregation that combines before shuffling,
    stored, and a join that adaptive execution can then split, so a node with very many
    links is no single task's load. Each round is checkpointed. Loops, nulls
    and repeated links are ignored; no links give no rows.
    """
    stars = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now[0] == 0 or now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        stars = saved(_smaller_to_least(_larger_to_least(stars)).distinct())


def _larger_to_least(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = saved(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _smaller_to_least(links: DataFrame) -> DataFrame:
    least = saved(links.groupBy("a").agg(F.min("b").alias("m")))
    handed = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return handed.union(least)
