"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A document's fingerprint has 64 bits; bit ``k`` is set when more than half of
the hashes of its word shingles have it set, so texts that share most
shingles differ in few bits. Documents are near copies when a chain of
fingerprints, each at most ``max_distance`` bits from the next, joins them.

The search for linked fingerprints runs over distinct fingerprints only:

1. The 64 bits are cut into ``max_distance + 2`` blocks. Two linked
   fingerprints agree on at least two whole blocks, so each fingerprint joins
   one top node per pair of blocks: all fingerprints with the same bits there.
2. Within a node the fingerprints are sorted by Gray rank, which puts codes
   with common bits side by side. Runs of neighbours form lower nodes, each
   holding the bits that all its members share. The search descends pairs of
   nodes and adds up the differences on shared bits; when the sum exceeds the
   distance, the whole groups are pruned.
3. Each node yields a spanning forest instead of all its pairs, and the
   forests are merged as connected components.

A top node above ``NODE_ROWS`` members is dealt into stripes, and each pair of
stripes is searched as a node of its own, so no task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.llm.common import cells_of_pairs, saved
from peerlens.llm.components import connected_components

SEED = 42
NODE_ROWS = 1024
FAN_OUT = 16
#: Shifts and mask that add up 64 bit counts in 16-bit lanes of 64-bit words.
_SHIFTS = np.arange(16, dtype=np.uint64)[:, None]
_LANES = np.uint64(0x0001_0001_0001_0001)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit integer; 0 without words.

    A-Z are lower-cased and ASCII white space separates words. Repeated
    shingles count each time; a shorter text is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    size = min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist())], dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65535):
        lanes = ((hashes[at : at + 65535] >> _SHIFTS) & _LANES).sum(axis=1, dtype=np.uint64)
        for lane in range(4):
            counts[16 * lane : 16 * lane + 16] += ((lanes >> np.uint64(16 * lane)) & np.uint64(0xFFFF)).astype(np.int64)
    bits = np.flatnonzero(2 * counts > len(hashes)).tolist()
    value = sum(1 << k for k in bits)
    return value - (1 << 64) if value >> 63 else value


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked_pairs(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``codes`` (distinct, in Gray order) that differ in at most ``distance`` bits."""
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > FAN_OUT:
        values, shared = levels[-1]
        first = np.arange(0, len(values), FAN_OUT)
        differ = np.bitwise_or.reduceat(values ^ np.repeat(values[first], FAN_OUT)[: len(values)], first)
        levels.append((values[first], np.bitwise_and.reduceat(shared, first) & ~differ))
    a, b = np.triu_indices(len(levels[-1][0]))
    apart, counted = np.zeros(len(a), dtype=np.int64), np.zeros(len(a), dtype=np.uint64)
    for depth in range(len(levels) - 1, -1, -1):
        values, shared = levels[depth]
        fresh = shared[a] & shared[b] & ~counted
        apart = apart + np.bitwise_count((values[a] ^ values[b]) & fresh)
        near = apart <= distance
        a, b, apart, counted = a[near], b[near], apart[near], (counted | fresh)[near]
        if depth:
            below = len(levels[depth - 1][0])
            step = np.arange(FAN_OUT)
            a, b = np.broadcast_arrays(
                (a[:, None] * FAN_OUT + step)[:, :, None], (b[:, None] * FAN_OUT + step)[:, None, :]
            )
            keep = (a <= b) & (b < below)
            apart = np.broadcast_to(apart[:, None, None], keep.shape)[keep]
            counted = np.broadcast_to(counted[:, None, None], keep.shape)[keep]
            a, b = a[keep], b[keep]
    return a[a != b], b[a != b]


def spanning_links(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(code, other)`` that connect the same ``codes`` as all pairs within ``distance`` do."""
    codes = codes[np.argsort(gray_rank(codes))]
    a, b = linked_pairs(codes, distance)
    root = np.arange(len(codes))
    while len(a):
        np.minimum.at(root, root[b], root[a])
        np.minimum.at(root, root[a], root[b])
        root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    while (root != root[root]).any():
        root = root[root]
    member = np.flatnonzero(root != np.arange(len(codes)))
    return codes[member], codes[root[member]]


def _block_masks(distance: int) -> list[int]:
    edges = [round(64 * k / (distance + 2)) for k in range(distance + 3)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(codes: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct ``codes (fp)`` within ``max_distance`` bits."""
    masks = F.array(*[F.lit(m).cast("long") for m in _block_masks(max_distance)])
    member = codes.select("fp", F.posexplode(masks).alias("view", "mask")).select(
        "fp", "view", F.col("fp").bitwiseAND(F.col("mask")).alias("shared")
    )
    cells = cells_of_pairs(member, ["view", "shared"], "fp", NODE_ROWS).select("fp", "cell")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            if len(rows):
                last = rows["cell"] == rows["cell"].iloc[-1]
                yield _search_cells(rows[~last], max_distance)
                rest = rows[last]
        if rest is not None:
            yield _search_cells(rest, max_distance)

    return (
        cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(search, "a long, b long").distinct()
    )


def _search_cells(rows: pd.DataFrame, distance: int) -> pd.DataFrame:
    cell, codes = rows["cell"].to_numpy(), rows["fp"].to_numpy().view(np.uint64)
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(cell) else np.zeros(0, dtype=int)
    sizes = np.diff(np.r_[starts, len(cell)])
    found = [(np.zeros(0, dtype=np.uint64),) * 2]
    pair = starts[sizes == 2]
    near = pair[np.bitwise_count(codes[pair] ^ codes[pair + 1]) <= distance] if len(pair) else pair
    found.append((codes[near], codes[near + 1] if len(near) else codes[near]))
    for at, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        found.append(spanning_links(np.unique(codes[at : at + size]), distance))
    return pd.DataFrame({k: np.concatenate(v).view(np.int64) for k, v in zip("ab", zip(*found))})


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, its ``fingerprint`` in hex, and its group's ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that the document reaches
    over links, itself included. Null and empty texts have fingerprint zero
    and link like any other. Rows that repeat a ``doc_id`` each give a row;
    null ids count only if a group has no other, and then give null.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    coded = saved(docs.select("doc_id", simhash("text").alias("fp")))
    codes = coded.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(codes.select("fp"), max_distance))
    grouped = codes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp")
    )
    # Stored, so that adaptive execution can split the join where a group is large.
    smallest = saved(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = grouped.join(smallest, "root").select("fp", "component_id")
    return coded.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest ``doc_id`` stays.

    All columns stay as they are. Documents without an id are kept.
    """
    copies = near_duplicates(docs, shingle_words, max_distance).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
