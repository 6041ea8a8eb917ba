"""Token ids of a corpus in binary files that give access to any document by its key.

Each file holds the ids of consecutive documents as plain little-endian
integers, so a training job can map it into memory as one array. An index
follows them: a minimal perfect hash of the file's document ids leads every key
to a slot of its own, which holds the key's fingerprint and the place of its
ids. A lookup costs a few bit tests, however many documents there are, and the
fingerprint tells a key that the file does not have.

The hash is a cascade of bit maps. A key that is alone at its place in the
first map is settled there; the others try again in the next, smaller map. The
number of settled keys up to a place is the slot. Fingerprints mix all 64 bits of
a key without loss, so different keys never share one and keys can be read back.

Spark's text writer stores the rows byte by byte and puts the end-of-document
id after each as the line separator. So a lost task is simply written again, on
any file system that Spark can write to.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from peerlens.llm.common import whole_text

#: Bytes of text that go to one file, on average.
FILE_BYTES = 1 << 24
#: Distinct words whose ids a worker remembers, and how many are encoded as one string.
REMEMBERED = 1 << 17
TOGETHER = 100
#: Characters of text that a task encodes at once, but for longer documents.
BLOCK_CHARS = 1 << 21
MAGIC = 0x1D5F11E5
_SLOT = np.dtype([("fingerprint", "<u8"), ("start", "<i8"), ("size", "<i8")])
_TAIL = np.dtype([("slots", "<i8"), ("ids", "<i8"), ("levels", "<i4"), ("width", "<i4"), ("magic", "<i8")])
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_UNMIX = tuple(np.uint64(pow(int(m), -1, 1 << 64)) for m in _MIX)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """A 64-bit value for each integer key, different for different keys."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * _MIX[0]
    x = (x ^ (x >> np.uint64(32))) * _MIX[1]
    return x ^ (x >> np.uint64(32))


def keys_of(marks: np.ndarray) -> np.ndarray:
    """The keys that have these fingerprints."""
    x = (marks ^ (marks >> np.uint64(32))) * _UNMIX[1]
    x = (x ^ (x >> np.uint64(32))) * _UNMIX[0]
    return ((x ^ (x >> np.uint64(32))) - np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def _places(marks: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each fingerprint falls in the map of a level."""
    mixed = (marks ^ np.uint64(level * 0xD6E8FEB86659FD93 & (1 << 64) - 1)) * _MIX[level % 2]
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def perfect_hash(marks: np.ndarray) -> list[np.ndarray]:
    """Bit maps that give each of the distinct fingerprints a slot of its own; see ``slots``."""
    maps = []
    while len(marks):
        size = -(-2 * len(marks) // 64) * 64
        place = _places(marks, len(maps), size)
        alone = np.bincount(place, minlength=size) == 1
        maps.append(alone)
        marks = marks[~alone[place]]
    return maps


def slots(maps: list[np.ndarray], marks: np.ndarray) -> np.ndarray:
    """The slot of each fingerprint; -1, or the slot of another one, if it was not among those hashed."""
    found = np.full(len(marks), -1, dtype=np.int64)
    before, left = 0, np.arange(len(marks))
    for level, settled in enumerate(maps):
        place = _places(marks[left], level, len(settled))
        hit = settled[place]
        rank = np.cumsum(settled)
        found[left[hit]] = before + rank[place[hit]] - 1
        before += int(rank[-1])
        left = left[~hit]
    return found


def index_bytes(keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> bytes:
    """The index that closes a file: bit maps with their sizes, slots, and the tail that tells how to read them."""
    marks = fingerprints(keys)
    maps = perfect_hash(marks)
    table = np.zeros(len(keys), dtype=_SLOT)
    at = slots(maps, marks)
    table["fingerprint"][at], table["start"][at], table["size"][at] = marks, starts, sizes
    tail = np.array([(len(keys), int(sizes.sum()), len(maps), width, MAGIC)], dtype=_TAIL)
    bits = [np.packbits(m).tobytes() for m in maps]
    return b"".join([*bits, np.array([len(m) for m in maps], "<i8").tobytes(), table.tobytes(), tail.tobytes()])


class TokenFile:
    """One file of token ids, opened from its bytes or from a memory map of them."""

    def __init__(self, content: bytes | memoryview | pa.Buffer):
        # The last row is followed by the separator too, which is as wide as an id.
        for width in (2, 4):
            end = len(content) - width
            tail = np.frombuffer(content, _TAIL, 1, end - _TAIL.itemsize)[0] if end >= _TAIL.itemsize else None
            if tail is not None and tail["magic"] == MAGIC and tail["width"] == width:
                break
        else:
            raise ValueError("not a complete file of token ids")
        at = end - _TAIL.itemsize - int(tail["slots"]) * _SLOT.itemsize
        self.slots = np.frombuffer(content, _SLOT, int(tail["slots"]), at)
        at -= 8 * int(tail["levels"])
        sizes = np.frombuffer(content, "<i8", int(tail["levels"]), at)
        at -= int(sizes.sum()) // 8
        self.maps = []
        for size in sizes.tolist():
            self.maps.append(np.unpackbits(np.frombuffer(content, np.uint8, size // 8, at)).astype(bool))
            at += size // 8
        #: All ids of the file, each document closed by the end id.
        self.ids = np.frombuffer(content, f"<u{width}", int(tail["ids"]))

    def keys(self) -> np.ndarray:
        """The document ids in the order in which they are stored."""
        return keys_of(self.slots["fingerprint"][np.argsort(self.slots["start"])])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each key's ids in ``ids``; both are -1 for a key that is not here."""
        marks = fingerprints(keys)
        if not len(self.slots):
            return np.full(len(keys), -1), np.full(len(keys), -1)
        slot = self.slots[slots(self.maps, marks)]
        here = slot["fingerprint"] == marks
        return np.where(here, slot["start"], -1), np.where(here, slot["size"], -1)


class Encoder:
    """Turns texts into the bytes of their ids.

    A byte-level tokenizer never joins what stands before and after a space in
    front of a visible character. So texts are cut there, and each distinct
    piece is encoded once and remembered. Other tokenizers encode whole texts.
    """

    _CUT = re.compile(r" (?=\S)")
    #: A space before another white space character, where a text must not be cut.
    _SPACES = r" [\s\v\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        splits = byte_level.items() <= (parts.get("pre_tokenizer") or {}).items()
        self.in_pieces = splits and not parts.get("normalizer") and not parts.get("truncation")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.width = id_width(max(vocabulary.values()))
        self.known: dict[str, bytes] = {}
        #: Bytes of text behind each id: a byte-level token has one character for each.
        self.spelled = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, number in vocabulary.items():
            self.spelled[number] = len(token)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, f"<u{self.width}") for e in encoded]

    def _in_groups(self, pieces: list[str]) -> Iterator[bytes]:
        """The ids of each piece with a space in front: many pieces are encoded as one string, and cut by the bytes that the ids stand for."""
        groups = [pieces[at : at + TOGETHER] for at in range(0, len(pieces), TOGETHER)]
        for group, ids in zip(groups, self._whole([" " + " ".join(group) for group in groups])):
            ends = np.cumsum([len(piece.encode()) + 1 for piece in group])
            cuts = ((np.searchsorted(np.cumsum(self.spelled[ids]), ends) + 1) * self.width).tolist()
            raw = ids.tobytes()
            yield from (raw[a:b] for a, b in zip([0, *cuts], cuts))

    def _in_pieces(self, cut: pa.ListArray) -> list[bytes]:
        """The ids of texts that are cut into pieces, each with a space in front but the first."""
        ends, coded = cut.offsets.to_numpy(), cut.flatten().dictionary_encode()
        pieces, index = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().astype(np.int64)
        parts = [*map(self.known.get, pieces)]
        new = [k for k, ids in enumerate(parts) if ids is None]
        for k, ids in zip(new, self._in_groups([pieces[k] for k in new])):
            parts[k] = ids
        # No space stands before the first piece of a text.
        heads = self._whole([pieces[k] for k in index[ends[:-1]].tolist()])
        index[ends[:-1]] = len(pieces) + np.arange(len(heads))
        # What comes first is mostly what comes often, so a full memory stays as it is.
        self.known.update((pieces[k], parts[k]) for k in new[: max(0, REMEMBERED - len(self.known))])
        parts += [head.tobytes() for head in heads]
        size = np.fromiter(map(len, parts), np.int64, len(parts)) // self.width
        start, n = (np.cumsum(size) - size)[index], size[index]
        last = np.cumsum(n)
        ids = np.frombuffer(b"".join(parts), f"<u{self.width}")[np.arange(last[-1]) + np.repeat(start - last + n, n)]
        cuts = np.r_[0, last[ends[1:] - 1]].tolist()
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """The ids of each text, as little-endian integers of ``width`` bytes."""
        if not self.in_pieces:
            return [ids.tobytes() for ids in self._whole(texts.to_pylist())]
        plain = pc.invert(pc.match_substring_regex(texts, self._SPACES))
        spaced = [self._CUT.split(text) for text in texts.filter(pc.invert(plain)).to_pylist()]
        simple = iter(self._in_pieces(pc.split_pattern(texts.filter(plain), " ")) if len(spaced) < len(texts) else ())
        others = iter(self._in_pieces(pa.array(spaced, pa.list_(pa.string()))) if spaced else ())
        return [next(simple if is_plain else others) for is_plain in plain.to_pylist()]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def id_width(largest: int) -> int:
    """Bytes that every id of a vocabulary takes."""
    return 2 if largest < 1 << 16 else 4


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, file_bytes: int = FILE_BYTES) -> None:
    """Write the token ids of ``docs (doc_id, text)`` to ``folder``, in the order of ``doc_id``.

    ``end_id`` follows each document. A null or empty text has only that.
    Documents that share an id are stored side by side and read back as one;
    rows without an id have no key and are left out. Without rows there are no
    files. ``folder/ids`` gets the files and ``folder/files`` their list.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    width = id_width(max(end_id, *Tokenizer.from_str(definition).get_vocab(with_added_tokens=True).values()))
    shared = spark.sparkContext.broadcast(definition)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), whole_text("text").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        keys, sizes = [], []
        for batch in batches:
            key, text = batch.column("doc_id").to_numpy(), batch.column("text").cast(pa.string())
            block = np.cumsum(pc.utf8_length(text).to_numpy()) // BLOCK_CHARS
            cuts = np.flatnonzero(np.r_[True, block[1:] != block[:-1], True]).tolist() if len(key) else []
            for a, b in zip(cuts, cuts[1:]):
                rows = encoder.encode(text[a:b])
                if encoder.width != width:
                    rows = [np.frombuffer(row, f"<u{encoder.width}").astype(f"<u{width}").tobytes() for row in rows]
                keys.append(key[a:b])
                sizes.append(np.array([len(row) // width + 1 for row in rows], dtype=np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["value"])
            pa.default_memory_pool().release_unused()
        if keys:
            key, size = np.concatenate(keys), np.concatenate(sizes)
            first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            starts = (np.cumsum(size) - size)[first]
            index = index_bytes(key[first], starts, np.add.reduceat(size, first), width)
            yield pa.RecordBatch.from_arrays([pa.array([index], pa.binary())], ["value"])

    ordered = texts.repartitionByRange(max(1, -(-total // file_bytes)), "doc_id").sortWithinPartitions("doc_id", "text")
    rows = ordered.mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
    end = end_id.to_bytes(width, "little").decode("latin-1")
    rows.write.options(encoding="ISO-8859-1", lineSep=end, maxRecordsPerFile=0).text(f"{folder}/ids")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, opened in _opened(batches):
            yield pa.RecordBatch.from_pydict({"file": [name], "first_id": opened.keys()[:1], "n_ids": [len(opened.ids)]})

    listed = _contents(spark, folder).mapInArrow(describe, "file string, first_id long, n_ids long")
    start = F.sum("n_ids").over(Window.orderBy("first_id")) - F.col("n_ids")
    listed.withColumn("start", start).write.parquet(f"{folder}/files")


def _contents(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{folder}/ids").where("length > 0")
    return files.select(F.substring_index("path", "/", -1).alias("file"), "content")


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, TokenFile]]:
    for batch in batches:
        for name, content in zip(batch.column("file"), batch.column("content")):
            yield name.as_py(), TokenFile(content.as_buffer())


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every stored document.

    ``start`` counts the ids of all documents before it. The checksum covers the
    ids as 32-bit integers, so it does not depend on how wide they are stored.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, opened in _opened(batches):
            keys = opened.keys()
            start, size = opened.find(keys)
            sums = [zlib.crc32(opened.ids[a : a + n].astype("<u4")) for a, n in zip(start.tolist(), size.tolist())]
            columns = {"file": [name] * len(keys), "doc_id": keys, "at": start, "n_tokens": size, "ids_crc32": sums}
            yield pa.RecordBatch.from_pydict(columns)

    rows = _contents(spark, folder).mapInArrow(describe, "file string, doc_id long, at long, n_tokens long, ids_crc32 long")
    files = spark.read.parquet(f"{folder}/files").select("file", "start")
    return rows.join(files, "file").select("doc_id", (F.col("start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def find_documents(keys: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, ids)`` of those of ``keys (doc_id)`` that are stored, each once.

    Every key goes to the one file that can hold it, found by the first key of
    each file (8 bytes for ``FILE_BYTES`` of text), and is looked up there.
    """
    spark = keys.sparkSession
    files = spark.read.parquet(f"{folder}/files").orderBy("first_id").select("first_id", "file").toPandas()
    shared = spark.sparkContext.broadcast((files["first_id"].to_numpy(), files["file"].to_numpy()))

    @F.pandas_udf("string")
    def file_of(ids: pd.Series) -> pd.Series:
        firsts, names = shared.value
        place = np.searchsorted(firsts, ids.to_numpy(), side="right") - 1
        return pd.Series(np.where(place >= 0, names[place], None) if len(names) else None, index=ids.index, dtype=object)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content, wanted in zip(batch["content"], batch["wanted"]):
                opened, wanted = TokenFile(content), np.asarray(wanted, dtype=np.int64)
                start, size = opened.find(wanted)
                for key, a, n in zip(wanted[start >= 0].tolist(), start[start >= 0], size[start >= 0]):
                    yield pd.DataFrame({"doc_id": [key], "ids": [opened.ids[a : a + n].astype(np.int32)]})

    asked = keys.where("doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
    by_file = asked.groupBy(file_of("doc_id").alias("file")).agg(F.collect_list("doc_id").alias("wanted"))
    return _contents(spark, folder).join(by_file, "file").select("content", "wanted").mapInPandas(
        fetch, "doc_id long, ids array<int>"
    )
