"""Mixing sources to target weights along a time-varying curriculum.

Every source gets a share of the training words in proportion to its weight,
but at most ``MAX_REPEATS`` times what it has. Within its share a source is
read in a fixed random order, from the start again when it runs out, until
its target is reached. Its weight may change during training: the schedule is
integrated to a cumulative demand of words, and inverting that demand at a
document's place in its source gives the document's training position.

A source's order is cut into hashed pieces. Only the pieces' totals are
summed along the source, and the running sums within pieces are taken in
parallel, so a source that holds much of the corpus is no single task's load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.llm.common import saved, without, word_count

MAX_REPEATS = 3
PIECES = 4096


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources (source, source_size, weight, ...)`` with ``target``: how many words the mix takes from each.

    The targets add up to all sizes. A source stops at ``max_repeats`` times
    its size, and the others share the excess by weight until none is above.
    Negative and null weights count as 0; if no weight is positive, targets are 0.
    """
    sources = saved(sources.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double")))
    limit = F.col("source_size") * max_repeats
    per_weight = 0.0
    while True:
        full = (F.col("weight") > 0) & (limit <= F.col("weight") * per_weight)
        total, used, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        share = ((total or 0) - (used or 0)) / weight if weight else per_weight
        if share <= per_weight:
            return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * per_weight))
        per_weight = share


def _position(demand: Column) -> Column:
    """Training progress (0 to 1) at which a source has given the fraction ``demand`` of its target.

    The source's weight runs linearly from ``early`` to ``late``, so its
    integral is quadratic in the progress and has a closed inverse.
    """
    early, late = F.col("early"), F.col("late")
    root = F.sqrt(early * early + (late - early) * (late + early) * demand)
    return F.when(early == late, demand).otherwise(F.abs((root - early) / (late - early)))


def mix(docs: DataFrame, sources: DataFrame, seed: int = 11, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    ``sources (source, weight, early, late)`` has one row for each source, null
    included; ``early`` and ``late`` are the relative weights at the start and
    the end of training, both above 0. ``taken`` is the size times the number
    of copies in ``positions``, each the progress at which the copy is due. A
    copy is taken if at least half of it lies within the target, so a source
    misses its target by half a document at most. Every row counts for itself,
    repeated ones too; null texts have size 0; documents of sources that
    ``sources`` lacks are not taken. Columns with these names are replaced.
    """
    made = ["size", "source_size", "target", "taken", "positions", "__at", "__piece", "__from"]
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    sized = without(docs, *made).withColumns(
        {"size": word_count("text"), "__at": order, "__piece": F.pmod(order, F.lit(PIECES))}
    )
    pieces = saved(sized.groupBy("source", "__piece").agg(F.sum("size").alias("piece_size")))
    sizes = pieces.groupBy("source").agg(F.sum("piece_size").alias("source_size"))
    known = sources.select(F.col("source").alias("__source"), "weight", "early", "late")
    weighed = sizes.join(known, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source")
    targets = source_targets(weighed.fillna(1, ["early", "late"]), max_repeats)

    before = Window.partitionBy("source").orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.withColumn("__from", F.coalesce(F.sum("piece_size").over(before), F.lit(0)))
    starts = _beside(starts.drop("piece_size"), targets, "source")
    within = Window.partitionBy("source", "__piece").orderBy("__at", "doc_id", "size")
    placed = _beside(
        sized.withColumn("__own", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")),
        starts,
        "source",
        "__piece",
    )
    at = F.col("__from") + F.col("__own")
    copies = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: k * F.col("source_size") + at),
        lambda place: place + F.col("size") / 2 < F.col("target"),
    )
    positions = F.transform(copies, lambda place: _position(place / F.col("target")))
    return (
        placed.withColumn("positions", positions)
        .withColumn("taken", F.size("positions") * F.col("size"))
        .drop("__at", "__piece", "__from", "__own", "weight", "early", "late")
    )


def _beside(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Inner join on ``keys`` where null equals null; keeps the columns of ``rows`` first."""
    renamed = other.withColumnsRenamed({k: f"__other_{k}" for k in keys})
    match = [F.col(k).eqNullSafe(F.col(f"__other_{k}")) for k in keys]
    return rows.join(renamed, match).drop(*[f"__other_{k}" for k in keys])


def training_order(docs: DataFrame, sources: DataFrame, seed: int = 11) -> DataFrame:
    """The mixed corpus: a row of ``docs`` for each copy that the mix takes, range-sorted by training position."""
    mixed = mix(docs, sources, seed).withColumn("__due", F.explode("positions"))
    return mixed.repartitionByRange("__due", "doc_id").sortWithinPartitions("__due", "doc_id").select(*docs.columns)
