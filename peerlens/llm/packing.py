"""Packing documents into training sequences of several permitted lengths.

Best fit with variable capacity: the longest pieces go first, each into the
open sequence that it fills best. If none has room, a new one is opened with
the permitted length that costs least per word it can still be filled with;
attention makes long sequences dearer per word. At the end each sequence is
cut down to the smallest permitted length that holds its contents.

Documents longer than the largest length are cut into full sequences and a
rest, so no word is lost. Consecutive pieces form shards of bounded size,
which are packed in parallel; each shard leaves a few sequences unfilled.
Sequences are numbered by shard, and within it by the mean place of their
words, so training on them in order keeps to the order of the documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.llm.common import saved, word_count

CAPACITIES = (256, 512, 1024, 2048, 4096, 8192)
SHARD_PIECES = 20_000
PLACED = "doc_id long, piece_start long, piece_size long, sequence_id long, sequence_at long, capacity long"


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on one sequence: linear layers, attention and a fixed part."""
    return 32 + capacity + capacity**2 / 16384


def best_fit(
    sizes: list[int], capacities: tuple[int, ...], copies: list[bool] | None = None
) -> tuple[list[int], list[int], list[int]]:
    """Pack ``sizes`` (positive, descending, none above the largest capacity).

    ``copies`` marks pieces that are the same as the one before; no sequence
    gets two of those. Returns each piece's sequence and place in it, and each
    sequence's capacity.
    """
    rooms: dict[int, list[int]] = {}
    free = 0  # bit r is set while a sequence with room for r more words is open
    sequence, place, limit, used = [], [], [], []
    left = sum(sizes)
    held: list[int] = []  # sequences that have the current piece, closed to its copies
    for size, copy in zip(sizes, copies or [False] * len(sizes)):
        if not copy:
            for k in held:
                room = limit[k] - used[k]
                rooms.setdefault(room, []).append(k)
                free |= 1 << room
            held.clear()
        fits = free >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            k = rooms[room].pop()
            if not rooms[room]:
                free &= ~(1 << room)
        else:
            room = min((c for c in capacities if c >= size), key=lambda c: sequence_cost(c) / min(c, left))
            k = len(limit)
            limit.append(room)
            used.append(0)
        sequence.append(k)
        place.append(used[k])
        used[k] += size
        left -= size
        if room > size:
            held.append(k)
    return sequence, place, [min(c for c in capacities if c >= u) for u in used]


def in_order(docs: DataFrame) -> list[Column]:
    """Columns that sort ``docs`` as its rows were written, or as they come if it is not read from Parquet files.

    Spark reads files in any order, but numbers them by the partition that each was written from.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return [F.monotonically_increasing_id()]
    name = F.col("_metadata.file_name")
    number = lambda pattern: F.regexp_extract(name, pattern, 1).try_cast("long")
    return [number(r"^part-(\d+)"), number(r"-c(\d+)\."), name, F.col("_metadata.row_index")]


def pack(
    docs: DataFrame,
    size: Column | None = None,
    capacities: tuple[int, ...] = CAPACITIES,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """One row per piece of a document: ``doc_id, piece_start, piece_size, sequence_id, sequence_at, capacity``.

    ``size`` is a document's length, in words unless another column is given.
    Each row of ``docs`` is packed, repeated ones too, but no sequence gets the
    same piece twice. ``sequence_id`` follows the order of the rows. An empty or
    null text gives one row of size 0 without a sequence.
    """
    capacities = tuple(sorted(capacities))
    top = capacities[-1]
    order = {f"__order{k}": column for k, column in enumerate(in_order(docs))}
    length = F.coalesce(word_count("text") if size is None else size, F.lit(0))
    sized = saved(docs.select("doc_id", length.alias("size"), *[column.alias(name) for name, column in order.items()]))
    last = F.greatest(F.floor((F.col("size") - 1) / top), F.lit(0))
    # The upper bits of a row's number are its partition, the lower ones its place in there.
    pieces = saved(
        sized.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .select("doc_id", (F.col("piece") * top).alias("piece_start"), "size")
        .withColumn("piece_size", F.least(F.lit(top), F.col("size") - F.col("piece_start")).cast("long"))
        .drop("size")
        .withColumn("row", F.monotonically_increasing_id())
    )
    part = F.shiftright("row", 33)
    parts = pieces.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    place = F.col("row").bitwiseAND((1 << 33) - 1) + F.col("before")
    placed = (
        pieces.withColumn("part", part)
        .join(F.broadcast(parts.select("part", before.alias("before"))), "part")
        .select("doc_id", "piece_start", "piece_size", place.alias("place"))
    )

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(
            ["piece_size", "doc_id", "piece_start", "place"], ascending=[False, True, True, True], ignore_index=True
        )
        same = rows[["doc_id", "piece_start", "piece_size"]]
        sequence, at, limits = best_fit(rows["piece_size"].tolist(), capacities, (same == same.shift()).all(axis=1).tolist())
        words = np.bincount(sequence, rows["piece_size"])
        middle = np.bincount(sequence, rows["piece_size"] * (rows["place"] - rows["place"].min())) / words
        number = np.argsort(np.argsort(middle, kind="stable"))
        first = int(rows["shard"].iloc[0]) << 32
        return rows.assign(
            sequence_id=first + number[sequence], sequence_at=at, capacity=np.array(limits)[sequence]
        ).drop(columns=["shard", "place"])

    shard = F.floor(F.col("place") / shard_pieces)
    packed = placed.where("piece_size > 0").withColumn("shard", shard).groupBy("shard").applyInPandas(fill, PLACED)
    nowhere = F.lit(None).cast("long")
    empty = pieces.where("piece_size = 0").drop("row").select("*", nowhere, nowhere, nowhere)
    return packed.union(empty)
