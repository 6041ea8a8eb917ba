"""Segments of similar accounts: spherical k-means over all embeddings.

A bounded sample only chooses where the centres start. Every round then
assigns all accounts and adds them up in whole numbers, so the result does not
depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.operators.similarity import BLOCK_ROWS, _vectors as vectors_of

DEFAULT_SEGMENTS = 8

# Different embeddings that the starting centres are chosen from.
START_ROWS = 16384
START_ROUNDS = 200

# Values are added up as multiples of 2^-30: exact in any order for up to 2^33 rows.
UNIT = float(1 << 30)

# Rounds end when at most one account in this many would still change its segment.
SETTLED = 1000
MAX_ROUNDS = 1000


def _unit(rows: np.ndarray) -> np.ndarray:
    norm = np.sqrt((rows * rows).sum(axis=1))
    return rows / np.where(norm > 0, norm, 1.0)[:, None]


def _cosines(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Cosine of each row with each centre of length 1, added up in a fixed order; 0 for an all-zero row."""
    rows = _unit(rows)
    total = np.zeros((len(rows), len(centres)))
    for j in range(rows.shape[1]):
        total += rows[:, j, None] * centres[:, j]
    return total


def _start(sample: np.ndarray, copies: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` centres spread over the sample: each is drawn by its distance from those before, then all are settled."""
    rng = np.random.default_rng(seed)
    chosen = [int(rng.integers(len(sample)))]
    while len(chosen) < k:
        far = np.maximum(1.0 - _cosines(sample, _unit(sample[chosen])).max(axis=1), 0.0) + 1e-12
        far[chosen] = 0.0
        chosen.append(int(rng.choice(len(sample), p=far / far.sum())))
    centres, before = _unit(sample[chosen]), None
    for _ in range(START_ROUNDS):
        own = _cosines(sample, centres).argmax(axis=1)
        if before is not None and (own == before).all():
            break
        before = own
        sums = np.stack([copies[own == s] @ sample[own == s] if (own == s).any() else centres[s] for s in range(k)])
        centres = _unit(sums)
    return centres


def _round(rows: DataFrame, before: np.ndarray, centres: np.ndarray) -> list:
    """Per segment of ``centres``: its accounts, how many were elsewhere ``before``, their sum and the row that fits worst."""
    shared = rows.sparkSession.sparkContext.broadcast((before, centres))
    width = centres.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        old, new = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                v = vectors_of(batch.slice(at, BLOCK_ROWS).column(1))
                scores = _cosines(v, new)
                own = scores.argmax(axis=1)
                moved = own != _cosines(v, old).argmax(axis=1)
                whole = np.rint(v * UNIT).astype(np.int64)
                out = []
                for s in np.unique(own):
                    mine = np.flatnonzero(own == s)
                    fit = scores[mine, s]
                    worst = min(v[i].tolist() for i in mine[fit == fit.min()])
                    out.append((int(s), len(mine), int(moved[mine].sum()), whole[mine].sum(axis=0).tolist(), float(fit.min()), worst))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.float64(), pa.list_(pa.float64())))],
                    names=["segment", "n", "moved", "sums", "fit", "worst"])

    parts = rows.mapInArrow(add_up, "segment int, n long, moved long, sums array<long>, fit double, worst array<double>")
    return parts.groupBy("segment").agg(
        F.sum("n").alias("n"), F.sum("moved").alias("moved"), F.min(F.struct("fit", "worst")).alias("worst"),
        F.array(*[F.sum(F.col("sums")[j]) for j in range(width)]).alias("sums"),
    ).orderBy("segment").collect()


def _next_centres(found: list, k: int, width: int) -> np.ndarray:
    """The mean direction of each segment; an empty one starts again at a row that fits its own segment worst."""
    centres = np.full((k, width), np.nan)
    for r in found:
        centres[r["segment"]] = np.array(r["sums"], dtype=float) / UNIT / r["n"]
    misfits = sorted((r["worst"]["fit"], r["worst"]["worst"]) for r in found)
    for s, (_, row) in zip(np.flatnonzero(np.isnan(centres[:, 0])), misfits):
        centres[s] = row
    if np.isnan(centres).any():
        raise RuntimeError("too few different embeddings to fill all segments")
    return _unit(centres)


def _assign(rows: DataFrame, chosen_by: np.ndarray, centres: np.ndarray) -> DataFrame:
    """Each account's segment under ``chosen_by`` and its cosine with that segment's centre in ``centres``."""
    shared = rows.sparkSession.sparkContext.broadcast((chosen_by, centres))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen, final = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                v = vectors_of(block.column(1))
                own = _cosines(v, chosen).argmax(axis=1)
                cosine = _cosines(v, final)[np.arange(len(v)), own]
                yield pa.RecordBatch.from_arrays([block.column(0), pa.array(own, pa.int32()), pa.array(cosine)],
                                                 names=["account_id", "group", "similarity_score"])

    return rows.mapInArrow(score, "account_id long, group int, similarity_score double")


def segment_accounts(embeddings: DataFrame, k: int = DEFAULT_SEGMENTS, seed: int = 42) -> DataFrame:
    """``(account_id, group, similarity_score)``: each account's segment, by its first row's embedding.

    The centre of a segment is the mean of its embeddings, scaled to length 1,
    and all but one account in a thousand are in the segment whose centre is
    nearest. Equal embeddings share a segment. With fewer than ``k`` different
    embeddings each of them is one; otherwise no segment is empty.
    """
    rows = embeddings.where("row_no = 1").select("account_id", F.col("embedding").cast("array<double>").alias("v"))
    different = rows.groupBy("v").count().orderBy(F.xxhash64("v"), "v").limit(START_ROWS).collect()
    if len(different) < k:
        spark = rows.sparkSession
        listed = spark.createDataFrame([(i, r["v"]) for i, r in enumerate(different)], "group int, v array<double>")
        itself = F.when(F.exists("v", lambda x: x != 0), 1.0).otherwise(0.0)
        return rows.join(F.broadcast(listed), "v").select("account_id", "group", itself.alias("similarity_score"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        before = centres = _start(np.array([r["v"] for r in different]), np.array([r["count"] for r in different], dtype=float), k, seed)
        filled = False
        for _ in range(MAX_ROUNDS):
            found = _round(rows, before, centres)
            if filled and sum(r["moved"] for r in found) * SETTLED <= sum(r["n"] for r in found):
                return _assign(embeddings.where("row_no = 1").select("account_id", F.col("embedding").cast("array<double>").alias("v")), before, centres)
            filled = len(found) == k
            before, centres = centres, _next_centres(found, k, centres.shape[1])
    finally:
        rows.unpersist()
    raise RuntimeError(f"segments did not settle in {MAX_ROUNDS} rounds")


def numbered_by_size(groups: DataFrame) -> DataFrame:
    """``(account_id, segment, similarity_score)``: groups numbered 1, 2, ... by falling size, then smallest account."""
    sizes = groups.groupBy("group").agg(F.count("*").alias("n"), F.min("account_id").alias("first"))
    order = {r["group"]: i for i, r in enumerate(sorted(sizes.collect(), key=lambda r: (-r["n"], r["first"])), 1)}
    if not order:
        return groups.select("account_id", F.col("group").alias("segment"), "similarity_score")
    number = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])[F.col("group")]
    return groups.select("account_id", number.cast("int").alias("segment"), "similarity_score")
