"""Removal of lines that nearly repeat an earlier one, by an exact set-similarity join.

A line is its set of words; two lines match when the Jaccard similarity of
their sets is at least the threshold. Comparing all pairs is avoided by the
prefix filter: with the words of each set ordered by rarity, matching sets
share one of their first few words, so only sets that share such a word meet.
Of those, the positional filter (the words after the shared one must suffice
for a match) and a bit map of the words (sets cannot match if too many bits
differ) leave almost only true matches, which are then verified on all their
words.

A line goes if any earlier line matches, so it is mostly enough to verify the
earliest few candidates of each shared word. Only where none of these holds and
there are more are all others looked up too. That keeps a family of thousands of similar
lines from producing all of its pairs without missing a match.

Splitting the texts is cheap next to storing their words, so each step reads the
texts again and keeps only what it needs; which lines those are is told by bit
maps, where a line that is hit by chance costs time but changes no result.

Words are compared as 40-bit hashes and whole sets as 64-bit ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.llm.common import SPACES, cells_of_pairs, saved, whole_text

THRESHOLD = 0.8
BUCKETS = 1 << 21
GROUP_ROWS = 4096
#: Texts split together, in bytes; a longer text is split alone.
CHUNK = 1 << 20
WORD_BYTES = 5
#: Candidates of a line that are verified at once for each shared word.
FIRST_CANDIDATES = 8
#: Postings that a task compares together.
SEARCH_ROWS = 200_000
#: Groups of words whose postings travel together; the rest of a word's hash must fit into 31 bits.
PARTS = 1024
#: Lines that a chunk numbers together with their words.
_LINES = 1 << (64 - 8 * WORD_BYTES)
_PLACE = ["doc_id", "line_no"]
_POSTING = {"token": "i4", "doc_id": "i8", "line_no": "i4", "size": "i4", "room": "i4", "bits": "i4", "sought": "?"}
#: Columns of a bit map of 256 bits.
_MAPS = ["map0", "map1", "map2", "map3"]
_BLANK = np.isin(np.arange(256), list(SPACES.encode()))
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_ODD, _ODD2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * _ODD2
    return values ^ (values >> np.uint64(32))


def _hashed(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each word in ``data``, which goes on for 8 bytes after the last one."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    found = _mixed((eight[starts] & _MASKS[np.minimum(sizes, 8)]) * _ODD + sizes.astype(np.uint64))
    at, done = np.flatnonzero(sizes > 8), 8
    while len(at):
        found[at] = _mixed(found[at] * _ODD + (eight[starts[at] + done] & _MASKS[np.minimum(sizes[at] - done, 8)]))
        done += 8
        at = at[sizes[at] > done]
    return _mixed(found * _ODD)


def _split(docs: np.ndarray, data: bytes, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The lines of texts that each end with a line feed, at ``ends``; ``data`` has a space before them and 8 after."""
    raw = np.frombuffer(data, dtype=np.uint8)
    blank = _BLANK[raw]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    breaks = np.flatnonzero(raw == ord("\n"))
    line = np.searchsorted(breaks, starts)
    words = _hashed(data, starts, sizes) >> np.uint64(64 - 8 * WORD_BYTES)
    for low in range(0, len(breaks), _LINES):
        a, b = np.searchsorted(line, (low, low + _LINES))
        if a == b:
            continue
        both = np.sort((line[a:b] - low).astype(np.uint64) << np.uint64(8 * WORD_BYTES) | words[a:b])
        both = both[np.r_[True, both[1:] != both[:-1]]]
        place = (both >> np.uint64(8 * WORD_BYTES)).astype(np.int64)
        new = np.r_[True, place[1:] != place[:-1]]
        used = place[new] + low
        doc = np.searchsorted(ends, breaks[used])
        before = np.r_[0, np.searchsorted(breaks, ends, side="right")]
        yield docs[doc], (used - before[doc]).astype(np.int32), np.cumsum(new) - 1, both & np.uint64((1 << 8 * WORD_BYTES) - 1)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Doc id and number of each line with a word, and the distinct hashed words of all lines with the line's place in the chunk."""
    for batch in batches:
        if not batch.num_rows:
            continue
        docs, texts = batch.column("doc_id").to_numpy(), batch.column("text").cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        first = 0
        while first < len(docs):
            last = min(len(docs), max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK))))
            start, end = int(offsets[first]), int(offsets[last])
            yield from _split(docs[first:last], b" %b        " % data[start:end].to_pybytes(), offsets[first + 1 : last + 1] - start)
            first = last


def _holding(batches: Iterator[pa.RecordBatch], docs: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Only the texts of the marked documents (none: all), so that the others need no splitting."""
    for batch in batches:
        if docs is None:
            yield batch
            continue
        ids = batch.column("doc_id").to_numpy()
        kept = pa.array(_marked(docs, ids, np.zeros(len(ids), dtype=np.int32)))
        # Filtering copies texts, so it is done for a few at a time.
        for first in range(0, len(ids), 256):
            yield batch.slice(first, 256).filter(kept.slice(first, 256))


def _doc_map(places: DataFrame) -> np.ndarray:
    """A bit map of the documents that hold these lines."""
    return _bit_map(places.select("doc_id", F.lit(0).alias("line_no")).distinct())


def _batch(**columns: np.ndarray | list) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def _lines(texts: DataFrame) -> DataFrame:
    """``(set_id, doc_id, line_no)`` of every line with a word."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, line_no, line, words in _chunks(batches):
            ids = np.add.reduceat(_mixed((words + np.uint64(1)) * _ODD), _starts(line))
            yield _batch(set_id=ids.view(np.int64), doc_id=doc_id, line_no=line_no)

    return texts.mapInArrow(number, "set_id long, doc_id long, line_no int")


def _starts(group: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, group[1:] != group[:-1]])


def _word_counts(texts: DataFrame) -> np.ndarray:
    """In how many lines each bucket of hashed words occurs; its size does not depend on the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for *_, words in _chunks(batches):
            np.add.at(total, (words % np.uint64(BUCKETS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield _batch(bucket=used.astype(np.int32), n=total[used])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    found = texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32)


def _spots(doc_id: np.ndarray, line_no: np.ndarray, bits: int) -> np.ndarray:
    """The bit of each line in a map of so many bits."""
    mixed = _mixed(_mixed(doc_id.astype(np.int64).view(np.uint64) * _ODD) + line_no.astype(np.uint64) * _ODD)
    return (mixed % np.uint64(bits)).astype(np.int64)


def _bit_map(places: DataFrame) -> np.ndarray:
    """A bit map that has the bits of these lines set, with 16 to 32 bits for each line up to 64 MB in all."""
    bits = 1 << min(29, max(16, places.count().bit_length() + 4))

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Spark counts the bits of a map from 1.
            yield pd.DataFrame({"spot": _spots(batch["doc_id"].to_numpy(), batch["line_no"].to_numpy(), bits) + 1})

    spots = places.select(*_PLACE).mapInPandas(locate, "spot long")
    # Dealt first: bits travel cheaper as numbers than in a thin map from each task.
    spots = spots.withColumn("piece", F.bitmap_bucket_number("spot")).repartition("piece")
    pieces = spots.groupBy("piece").agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("map"))
    found = np.zeros((bits // 32768, 4096), dtype=np.uint8)
    for piece, part in zip(*(c.to_pylist() for c in pieces.toArrow().columns)):
        found[piece - 1] = np.frombuffer(part, dtype=np.uint8)
    return found.ravel()


def _marked(bit_map: np.ndarray, doc_id: np.ndarray, line_no: np.ndarray) -> np.ndarray:
    spots = _spots(doc_id, line_no, 8 * len(bit_map))
    return (bit_map[spots >> 3] >> (spots & 7).astype(np.uint8) & 1).astype(bool)


def _postings(texts: DataFrame, shared: Broadcast, threshold: float, rare: bool) -> DataFrame:
    """A posting for each word of the lines' prefixes, for words in at most ``GROUP_ROWS`` lines or for the others.

    ``shared`` holds the word counts, a map of the documents to read (none: all), one of
    the lines to post, one of those to find earlier lines for (none: all), and the buckets
    of words that matter (none: all).
    Words that stand in a single line match nothing and are left out. ``room``
    is the largest overlap possible if the word is the first one shared.

    Rare words are many, so their postings are packed: a row for each ``part`` of the
    words and chunk of texts, with the values of a column side by side. The few others
    have rows of their own.
    """
    most = GROUP_ROWS

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs, posted, sought, used = shared.value
        for doc_id, line_no, line, words in _chunks(_holding(batches, docs)):
            kept = _marked(posted, doc_id, line_no)
            doc_id, line_no, words, line = doc_id[kept], line_no[kept], words[kept[line]], line[kept[line]]
            if not len(words):
                continue
            starts = _starts(line)
            sizes = np.diff(np.r_[starts, len(line)])
            bits = np.bitwise_xor.reduceat(np.uint32(1) << (words >> np.uint64(8 * WORD_BYTES - 5)).astype(np.uint32), starts)
            bucket = (words % np.uint64(BUCKETS)).astype(np.int64)
            # Words of a line come in order and stay so where they are equally rare.
            order = np.argsort(line << 32 | counts[bucket], kind="stable")
            row = np.repeat(np.arange(len(starts)), sizes)
            at = np.arange(len(line)) - starts[row]
            taken = at <= (sizes - np.ceil(threshold * sizes - 1e-9).astype(np.int64))[row]
            row, at, order = row[taken], at[taken], order[taken]
            seen = counts[bucket[order]]
            taken = (seen > 1) & (seen <= most) if rare else seen > most
            if used is not None:
                taken &= used[bucket[order]]
            row, at, word = row[taken], at[taken], words[order[taken]]
            wanted = np.ones(len(starts), dtype=bool) if sought is None else _marked(sought, doc_id, line_no)
            part = (word % np.uint64(PARTS)).astype(np.int32)
            columns = {"token": word // np.uint64(PARTS), "doc_id": doc_id[row], "line_no": line_no[row], "size": sizes[row],
                       "room": sizes[row] - at, "bits": bits[row].view(np.int32), "sought": wanted[row]}
            columns = {name: values.astype(_POSTING[name]) for name, values in columns.items()}
            if rare and len(part):
                order = np.argsort(part, kind="stable")
                starts = _starts(part[order])
                cuts = np.r_[starts, len(part)]
                packed = {name: _packed(values[order], cuts) for name, values in columns.items()}
                yield _batch(part=part[order][starts], **packed)
            elif not rare:
                yield _batch(part=part, **columns)

    types = {"i4": "int", "i8": "long", "?": "boolean"}
    return texts.mapInArrow(post, "part int, " + ", ".join(f"{name} {'binary' if rare else types[t]}" for name, t in _POSTING.items()))


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The values between two cuts as one binary value each."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _unpacked(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of packed ones, and how many each row has."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2][int(ends[0]) : int(ends[-1])].to_pybytes() if ends[-1] > ends[0] else b""
    return np.frombuffer(values, dtype=dtype), np.diff(ends) // np.dtype(dtype).itemsize


def _used_buckets(texts: DataFrame, shared: Broadcast, threshold: float) -> np.ndarray:
    """Which buckets of words the prefixes of the posted lines use."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, dtype=bool)
        for batch in batches:
            token, n = _unpacked(batch.column("token"), _POSTING["token"])
            found[(token.astype(np.int64) * PARTS + np.repeat(batch.column("part").to_numpy(), n)) % BUCKETS] = True
        yield _batch(bucket=np.flatnonzero(found).astype(np.int32))

    common = F.expr(f"cast((token * {PARTS}L + part) % {BUCKETS} as int)").alias("bucket")
    rare = _postings(texts, shared, threshold, True).select("part", "token").mapInArrow(find, "bucket int")
    used = np.zeros(BUCKETS, dtype=bool)
    used[rare.union(_postings(texts, shared, threshold, False).select(common)).distinct().toArrow()["bucket"].to_numpy()] = True
    return used


def _candidates(texts: DataFrame, shared: Broadcast, threshold: float, most: int) -> DataFrame:
    """``(doc_id, line_no, earlier_doc, earlier_line, more, n)``: for each sought line and shared word the ``most`` earliest candidates.

    ``n`` is for how many words the pair was found. If a word has further ones, the next is added and marked with ``more``.
    """
    apart, needed = (1 - threshold) / (1 + threshold), threshold / (1 + threshold)

    def compare(rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Compare each row with all before it that have its cell and word, the farthest first."""
        order = np.lexsort([rows[c] for c in ("line_no", "doc_id", "token", "cell")])
        cell, token, doc, line, size, room, bits, sought = (rows[c][order] for c in ("cell", "token", "doc_id", "line_no", "size", "room", "bits", "sought"))
        bits = bits.view(np.uint32)
        starts = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]) | (token[1:] != token[:-1])])
        place = np.arange(len(cell)) - np.repeat(starts, np.diff(np.r_[starts, len(cell)]))
        open_rows = np.flatnonzero(sought & (place > 0))
        # Row ``start + k`` is everybody's k-th candidate, so a row is done once k reaches its own place.
        start, own = open_rows - place[open_rows], place[open_rows]
        found, later, earlier, more, held = np.zeros(len(cell), dtype=np.int64), [], [], [], 0
        k = 0
        while len(open_rows):
            other = start + k
            near = np.flatnonzero(np.bitwise_count(bits[open_rows] ^ bits[other]) <= apart * (size[open_rows] + size[other]) + 1e-9)
            mine, other = open_rows[near], other[near]
            fits = np.minimum(room[mine], room[other]) >= needed * (size[mine] + size[other]) - 1e-9
            # Rows that repeat a document put the same line here twice.
            fits &= (doc[mine] != doc[other]) | (line[mine] != line[other])
            mine, other = mine[fits], other[fits]
            if len(mine):
                found[mine] += 1
                later.append(mine)
                earlier.append(other)
                more.append(found[mine] > most)
                held += len(mine)
            k += 1
            left = (own > k) & (found[open_rows] <= most)
            if not left.all():
                open_rows, start, own = open_rows[left], start[left], own[left]
            if held and (held > SEARCH_ROWS or not len(open_rows)):
                a, b = np.concatenate(later), np.concatenate(earlier)
                yield _batch(doc_id=doc[a], line_no=line[a], earlier_doc=doc[b], earlier_line=line[b], more=np.concatenate(more))
                later, earlier, more, held = [], [], [], 0

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            cell = batch.column("cell").to_numpy()
            if pa.types.is_binary(batch.column("token").type):
                columns = {name: _unpacked(batch.column(name), dtype) for name, dtype in _POSTING.items()}
                rows = {"cell": np.repeat(cell, columns["token"][1]), **{name: values for name, (values, _) in columns.items()}}
            else:
                rows = {"cell": cell, **{name: batch.column(name).to_numpy(zero_copy_only=False) for name in _POSTING}}
            waiting.append(rows)
            n += len(rows["cell"])
            if n >= SEARCH_ROWS:
                rows = {name: np.concatenate([w[name] for w in waiting]) for name in rows}
                done = int(np.searchsorted(rows["cell"], rows["cell"][-1]))
                if done:
                    yield from compare({name: values[:done] for name, values in rows.items()})
                waiting, n = [{name: values[done:] for name, values in rows.items()}], n - done
        if n:
            yield from compare({name: np.concatenate([w[name] for w in waiting]) for name in waiting[0]})

    # Only common words can have large groups, and few of them stand in a prefix.
    common = saved(_postings(texts, shared, threshold, False).withColumn("place", F.xxhash64(*_PLACE)))
    cells = cells_of_pairs(common, ["part", "token"], "place", GROUP_ROWS)
    rare = _postings(texts, shared, threshold, True).withColumnRenamed("part", "cell")
    pairs = [
        postings.repartition("cell").sortWithinPartitions("cell").mapInArrow(
            search, "doc_id long, line_no int, earlier_doc long, earlier_line int, more boolean"
        )
        for postings in (rare, cells)
    ]
    return pairs[0].union(pairs[1]).groupBy(*_PLACE, "earlier_doc", "earlier_line").agg(F.max("more").alias("more"), F.count("*").alias("n"))


def _matching(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """``(doc_id, line_no)`` of the later lines of pairs that match."""
    earlier = pairs.select(F.col("earlier_doc").alias("doc_id"), F.col("earlier_line").alias("line_no"))
    wanted = saved(pairs.select(*_PLACE).union(earlier).distinct())
    shared = texts.sparkSession.sparkContext.broadcast((_doc_map(wanted), _bit_map(wanted)))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, lines = shared.value
        for doc_id, line_no, line, words in _chunks(_holding(batches, docs)):
            kept = _marked(lines, doc_id, line_no)
            if kept.any():
                words, line = words[kept[line]], line[kept[line]]
                narrow = words.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES]
                starts, bit = _starts(line), np.uint64(1) << (words & np.uint64(63))
                maps = {name: np.bitwise_xor.reduceat(np.where(words >> np.uint64(6) & np.uint64(3) == k, bit, np.uint64(0)), starts).view(np.int64)
                        for k, name in enumerate(_MAPS)}
                cuts = np.r_[starts, len(line)]
                yield _batch(doc_id=doc_id[kept], line_no=line_no[kept], size=np.diff(cuts).astype(np.int32), **maps,
                             words=_packed(narrow.ravel(), cuts * WORD_BYTES))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            (a, n), (b, m) = (_unpacked(batch.column(c), f"V{WORD_BYTES}") for c in ("words", "earlier"))
            row = np.r_[np.repeat(np.arange(len(n)), n), np.repeat(np.arange(len(m)), m)]
            words = np.zeros((len(row), 8), dtype=np.uint8)
            words[:, :WORD_BYTES] = np.r_[a, b].view(np.uint8).reshape(-1, WORD_BYTES)
            words = words.view("<i8").ravel()
            order = np.lexsort((words, row))
            row, words = row[order], words[order]
            twice = row[1:][(row[1:] == row[:-1]) & (words[1:] == words[:-1])]
            common = np.bincount(twice, minlength=len(n))
            match = common >= threshold * (n + m - common) - 1e-9
            yield _batch(**{c: batch.column(c) for c in _PLACE}).filter(pa.array(match))

    # Rows that repeat a document may hold different texts. Stored as dealt, so that joins by place need not deal again.
    schema = "doc_id long, line_no int, size int, " + "".join(f"{name} long, " for name in _MAPS) + "words binary"
    stored = texts.mapInArrow(keep, schema).repartition(*_PLACE).distinct().persist(StorageLevel.DISK_ONLY)
    words = stored.select(*_PLACE, "words")
    other = words.toDF("earlier_doc", "earlier_line", "earlier")

    def near() -> DataFrame:
        """The pairs left by larger bit maps, which are still much shorter than the words."""
        mine = stored.drop("words")
        theirs = mine.toDF("earlier_doc", "earlier_line", "earlier_size", *[f"earlier_{name}" for name in _MAPS])
        differing = sum(F.bit_count(F.col(name).bitwiseXOR(F.col(f"earlier_{name}"))) for name in _MAPS)
        most = (1 - threshold) / (1 + threshold) * (F.col("size") + F.col("earlier_size")) + 1e-9
        both = pairs.join(theirs, ["earlier_doc", "earlier_line"]).join(mine, _PLACE)
        return both.where(differing <= most).select(*_PLACE, "earlier_doc", "earlier_line", "n")

    def matches(some: DataFrame) -> DataFrame:
        joined = some.join(other, ["earlier_doc", "earlier_line"]).join(words, _PLACE)
        return joined.select(*_PLACE, "words", "earlier").mapInArrow(check, "doc_id long, line_no int").distinct()

    try:
        left = saved(near())
        # The pair that shares most words settles most lines; only the others need all of their pairs.
        best = left.groupBy(*_PLACE).agg(F.max_by(F.struct("earlier_doc", "earlier_line"), "n").alias("best")).select(*_PLACE, "best.*")
        settled = saved(matches(best))
        return settled.union(saved(matches(left.join(settled, _PLACE, "left_anti"))))
    finally:
        stored.unpersist()


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, line_no)`` of every line that equals or nearly equals an earlier one; lines count from 0.

    Earlier means a smaller ``doc_id``, then a smaller line number. Rows that
    repeat a ``doc_id`` are one document. Rows without an id are left out, and
    lines without words never match.
    """
    # A line feed at the end keeps the last word of a text apart from the next text.
    text = F.concat(whole_text("text"), F.lit("\n")).alias("text")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), text)
    share = texts.sparkSession.sparkContext.broadcast
    lines = _lines(texts).persist(StorageLevel.DISK_ONLY)
    try:
        firsts = lines.groupBy("set_id").agg(F.min(F.struct(*_PLACE)).alias("first"))
        placed = saved(lines.join(firsts, "set_id").select(*_PLACE, (F.struct(*_PLACE) != F.col("first")).alias("again")))
    finally:
        lines.unpersist()
    counts, posted = _word_counts(texts), _bit_map(placed.where("not again"))
    pairs = saved(_candidates(texts, share((counts, None, posted, None, None)), threshold, FIRST_CANDIDATES))
    late = _matching(pairs, texts, threshold)
    unsure = saved(pairs.where("more").select(*_PLACE).distinct().join(late, _PLACE, "left_anti"))
    if not unsure.isEmpty():
        sought = _bit_map(unsure)
        used = _used_buckets(texts, share((counts, _doc_map(unsure), sought, None, None)), threshold)
        others = saved(_candidates(texts, share((counts, None, posted, sought, used)), threshold, np.iinfo(np.int64).max))
        late = late.union(_matching(others, texts, threshold))
    return placed.where("again").select(*_PLACE).union(late).distinct()


def remove_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the repeated lines in ``text``; all rows and columns stay."""
    gone = repeated_lines(docs, threshold).groupBy("doc_id").agg(F.collect_set("line_no").alias("__gone"))
    kept = F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("__gone", k))
    text = F.when(F.col("__gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(gone, "doc_id", "left").withColumn("text", text).select(*docs.columns)
