"""Small helpers that several corpus operators share."""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The six ASCII characters that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(column: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def word_count(column: str | Column) -> Column:
    """Number of words, where only ASCII white space separates them (0 for null)."""
    return F.regexp_count(whole_text(column), F.lit(WORD)).cast("long")


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without its columns of these names, in any case of letters."""
    taken = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in taken])


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the cluster's checkpoint folder.

    Cuts the lineage with a reliable checkpoint, so a lost executor costs no
    recomputation and values that depend on the partitioning stay fixed. The
    rows are spilled to disk first because a checkpoint alone computes its
    input twice. Without ``spark.checkpoint.dir``, a local session gets a
    temporary folder; on a cluster that is an error.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        shared = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not shared and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(shared or tempfile.mkdtemp(prefix="checkpoints-"))
    once = df.persist(StorageLevel.DISK_ONLY)
    try:
        return once.checkpoint()
    finally:
        once.unpersist()


def cells_of_pairs(rows: DataFrame, keys: list[str], row_id: str, most: int) -> DataFrame:
    """``rows`` with a ``cell``, so that any two rows with equal ``keys`` share one and no cell is large.

    A group above ``most`` rows is dealt into stripes by the hash of
    ``row_id``, and each pair of stripes is a cell; its rows are copied once
    for each stripe. Other groups are one cell. Cells of different groups may
    coincide by chance, so their rows must be compared by key where it matters.
    """
    large = rows.groupBy(*keys).count().where(F.col("count") > most)
    stripes = large.select(*keys, F.ceil(F.col("count") / most).cast("int").alias("__stripes"))
    dealt = rows.join(stripes, keys, "left").fillna(1, ["__stripes"])
    dealt = dealt.withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__stripes") - 1)))
    own = F.pmod(F.hash(row_id), F.col("__stripes"))
    cell = F.xxhash64(*keys, F.least(own, "__other"), F.greatest(own, "__other"))
    return dealt.withColumn("cell", cell).drop("__stripes", "__other")
