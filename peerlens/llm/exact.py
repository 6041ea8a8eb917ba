"""Exact deduplication by deterministic block naming.

Two texts are equal when they are identical without white space. Instead of
comparing hashes, the normalised texts are named: each is cut into blocks of
a fixed number of characters, the distinct blocks are sorted, and a block's
place in that order is its integer name. Then the names of adjacent blocks
are paired, distinct pairs are named the same way, and so on until one name is
left. Equal texts, and only they, end with the same name at the same level,
so the identity has no collisions.

Only the first level moves text. A block that very many documents share is
combined before it is shuffled, and adaptive execution can split it in the
join that hands the names back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.llm.common import saved, whole_text

BLOCK_CHARS = 8192


def normalised(column: str) -> Column:
    """The text without white space; null becomes empty."""
    # Replacing the frequent character by itself takes half the time of one pattern or of a translation.
    return F.regexp_replace(F.replace(whole_text(column), F.lit(" "), F.lit("")), r"[\x09-\x0D]+", "")


def _name(rows: DataFrame, *parts: str) -> DataFrame:
    """``rows`` with the columns ``parts`` replaced by the integer ``name`` of their values, equal for equal values."""
    order = rows.select(*parts).distinct().sortWithinPartitions(*parts)
    named = order.withColumn("name", F.monotonically_increasing_id())
    if len(parts) == 1:
        # As a new value the block is shuffled once more. Only a join of two plain shuffles can be split where a block is frequent.
        named = named.withColumn(parts[0], F.concat(parts[0], F.lit("")))
    return rows.join(named, [*parts]).drop(*parts)


def identities(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(doc_id, text_sha256, n_chars, copies, level, name)``: rows with equal texts have equal level and name.

    Rows that repeat both id and text are counted in ``copies``.
    """
    blocks = F.regexp_extract_all("content", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    cut = (
        docs.select("doc_id", F.length(whole_text("text")).alias("n_chars"), normalised("text").alias("content"))
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("blocks", F.when(F.col("content") == "", F.array(F.lit(""))).otherwise(blocks))
        .select("doc_id", "text_sha256", "n_chars", F.size("blocks").alias("left"), F.posexplode("blocks").alias("at", "block"))
    )
    document = ["doc_id", "text_sha256", "n_chars", "left"]
    named = saved(_name(cut, "block").groupBy(*document, "at", "name").agg(F.count("*").alias("copies")))
    finished, level = [], 0
    while True:
        finished.append(named.where("left = 1").withColumn("level", F.lit(level)))
        open_rows = named.where("left > 1")
        if open_rows.isEmpty():
            break
        side = [F.max(F.when(F.col("at") % 2 == k, F.col("name"))) for k in (0, 1)]
        pairs = open_rows.groupBy(*document, F.floor(F.col("at") / 2).alias("pair"), "copies").agg(
            side[0].alias("first"), F.coalesce(side[1], F.lit(-1)).alias("second")
        )
        named = saved(
            _name(pairs, "first", "second")
            .withColumnRenamed("pair", "at")
            .withColumn("left", F.ceil(F.col("left") / 2).cast("int"))
            .select(named.columns)
        )
        level += 1
    rows = finished[0]
    for more in finished[1:]:
        rows = rows.union(more)
    return rows.select("doc_id", "text_sha256", "n_chars", "copies", "level", "name")


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the most characters before normalisation
    stays, then the one with the smallest ``doc_id`` (``keep_id``). Null texts
    are empty and equal each other. A repeated row is a copy like any other:
    only one of them has ``kept``. A null id stays only if no row has an id.
    """
    rows = identities(docs, block_chars)
    # Stored, so that adaptive execution can split the join where a text is frequent. Most texts have no copy and need none.
    best = saved(
        rows.groupBy("level", "name")
        .agg(
            F.max(F.struct("n_chars", (-F.col("doc_id")).alias("minus_id"))).alias("best"),
            F.sum("copies").alias("group_size"),
            F.count("*").alias("n_rows"),
        )
        .where("n_rows > 1")
        .drop("n_rows")
    )
    alone = F.col("best").isNull()
    is_best = (F.col("n_chars") == F.col("best.n_chars")) & F.col("doc_id").eqNullSafe(-F.col("best.minus_id"))
    return rows.join(best, ["level", "name"], "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(-F.col("best.minus_id")).alias("keep_id"),
        F.coalesce("group_size", "copies").alias("group_size"),
        (alone | is_best).alias("is_best"),
        "text_sha256",
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).select("doc_id", "keep_id", "group_size", (F.col("is_best") & (F.col("copy") == 1)).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with one row of each group of equal texts; all columns stay as they are."""
    key = F.concat_ws(":", F.col("doc_id").cast("string"), "text_sha256")
    kept = exact_duplicates(docs, block_chars).where("kept").select(key.alias("__row"))
    keyed = docs.withColumn("__row", F.concat_ws(":", F.col("doc_id").cast("string"), F.sha2(normalised("text"), 256)))
    return keyed.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)
