"""Removal of passages that documents share, by content-defined chunks.

Every word gets a gear hash of its bytes, and every place between two words a
key from the hashes of both. A new chunk starts where the key is the smallest
of ``WINDOW`` places in a row. So no chunk is longer than that, and the cuts
depend on nearby text only: an insertion shifts nothing beyond its
surroundings, and a passage that two documents share is cut alike in both,
but for less than ``WINDOW`` + 1 words at each end. What is compared are stretches:
as many chunks in a row as make ``MIN_WORDS`` words, by the digest of all of them. So
chunks that each occurred somewhere, and stock phrases, are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Average number of words in a chunk, and the fewest words in a stretch that counts as repeated.
CHUNK_WORDS = 6
MIN_WORDS = 16
#: Places in a row of which one at least is a cut; also the most words in a chunk.
WINDOW = 2 * CHUNK_WORDS - 1
_GEAR = np.random.default_rng(2016).integers(0, 1 << 32, 256, dtype=np.uint32)
_STRETCH = "doc_id long, place int, start int, end int, digest binary"


def gear_hash(data: np.ndarray) -> np.ndarray:
    """Rolling hash at every byte: each of the last 32 bytes adds its gear value, shifted once for each later byte."""
    rolled = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint32(step))
    return rolled


def smallest_of_each_window(keys: np.ndarray) -> np.ndarray:
    """Whether each of the 32-bit ``keys`` is the first smallest of any ``WINDOW`` keys in a row."""
    chosen = np.zeros(len(keys), dtype=bool)
    if len(keys) >= WINDOW:
        least = (keys.astype(np.uint64) << np.uint64(32)) | np.arange(len(keys), dtype=np.uint64)
        width = 1
        while width < WINDOW:
            step = min(width, WINDOW - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        chosen[least & np.uint64(0xFFFFFFFF)] = True
    return chosen


def cut(text: str) -> list[tuple[int, int, int, bytes]]:
    """``(start, end, words, digest)`` of each chunk; places count characters, white space at the ends is left out.

    A chunk that comes several times in a row is listed twice: once by itself,
    and once for all that follow. This finds the same passages as a list of all.
    """
    raw = text.encode()
    data = np.frombuffer(raw, dtype=np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    if not len(starts):
        return []
    ends = np.flatnonzero(~space & np.r_[space[1:], True]) + 1
    rolled = np.r_[np.uint32(0), gear_hash(data)]
    length = ends - starts
    before = np.where(length < 32, rolled[starts] << np.minimum(length, 31).astype(np.uint32), np.uint32(0))
    own = rolled[ends] - before
    fresh = np.r_[True, smallest_of_each_window(own[:-1] * np.uint32(0x9E3779B1) ^ own[1:])]
    first = np.flatnonzero(fresh)
    last = np.r_[first[1:], len(starts)] - 1
    characters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    places = zip(starts[first].tolist(), ends[last].tolist())
    digests = [xxhash.xxh3_128_digest(b" ".join(raw[a:b].split())) for a, b in places]
    chunks: list[tuple[int, int, int, bytes]] = []
    sizes = (last - first + 1).tolist()
    for start, end, words, digest in zip(characters[starts[first]].tolist(), characters[ends[last]].tolist(), sizes, digests):
        if len(chunks) > 1 and digest == chunks[-1][3] == chunks[-2][3]:
            chunks[-1] = (chunks[-1][0], end, chunks[-1][2] + words, digest)
        else:
            chunks.append((start, end, words, digest))
    return chunks


def stretches(text: str, min_words: int = MIN_WORDS) -> list[tuple[int, int, bytes]]:
    """``(start, end, digest)`` from each chunk on: the fewest chunks in a row that have ``min_words`` words."""
    chunks = cut(text)
    words = np.cumsum([0] + [chunk[2] for chunk in chunks])
    last = np.searchsorted(words, words[:-1] + min_words).tolist()
    digests = [chunk[3] for chunk in chunks]
    return [
        (chunks[k][0], chunks[end - 1][1], xxhash.xxh3_128_digest(b"".join(digests[k:end])))
        for k, end in enumerate(last) if end <= len(chunks)
    ]


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, start, end)`` of every passage that occurred before, in the order of ``doc_id`` and place.

    Each word of a passage lies in a stretch of at least ``min_words`` words that
    stands earlier in the same or another document. The first occurrence stays.
    Rows with the same ``doc_id`` are one document; rows without an id, and null
    and empty texts, have no passages.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                texts = zip(part["doc_id"], part["text"])
                rows = [(doc, k, *stretch) for doc, text in texts for k, stretch in enumerate(stretches(text, min_words))]
                yield pd.DataFrame(rows, columns=["doc_id", "place", "start", "end", "digest"])

    found = docs.select("doc_id", "text").where("doc_id is not null and text is not null").mapInPandas(find, _STRETCH)
    firsts = (
        found.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    again = found.join(firsts, "digest").where(F.struct("doc_id", "place") != F.col("first")).drop("digest", "first")
    in_doc = Window.partitionBy("doc_id").orderBy("place")
    # Stretches that overlap make one passage.
    so_far = F.max("end").over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    apart = again.distinct().withColumn("apart", (F.col("start") > F.coalesce(so_far, F.lit(-1))).cast("int"))
    return (
        apart.withColumn("passage", F.sum("apart").over(in_doc))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("passage")
    )


def passages_by_document(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, passages)``: the repeated passages of each document that has any, as sorted ``array<struct<start, end>>``."""
    return repeated_passages(docs, min_words).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("passages")
    )


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``; all rows and columns stay."""
    found = passages_by_document(docs, min_words).withColumnRenamed("passages", "__passages")
    zero = F.array(F.lit(0))
    froms = F.concat(zero, F.transform("__passages", lambda p: p["end"]))
    upto = F.concat(F.transform("__passages", lambda p: p["start"]), F.array(F.length("text")))
    parts = F.zip_with(froms, upto, lambda a, b: F.substring(F.col("text"), a + 1, b - a))
    kept = F.when(F.col("__passages").isNull(), F.col("text")).otherwise(F.array_join(parts, ""))
    return docs.join(found, "doc_id", "left").withColumn("text", kept).select(*docs.columns)
