"""Token files: an exact round trip, and access by key."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from peerlens.llm import token_files as TF

TEXTS = [
    "Plain words, and more words.", None, "", " ", "  two  spaces \n\n  then lines\t\tand tabs  ", "don't we'll it's 'tis",
    "naïve Straße 北京 🙂🙂 a b   c \x1c d \x85e", "<|endoftext|> stands <|endoftext|>here", "x" * 5000, "a b " * 9000, "### 12,345.67 ###",
]


def file_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name, end_id", [("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 49407), ("byte_bpe_50k.json", 70_000)])
def test_files_hold_what_the_tokenizer_gives(spark, scratch, name, end_id):
    rows = [(7 * k - 20, text, "clash") for k, text in enumerate(TEXTS)]
    rows += [(1000, "one", "a"), (1000, "two", "b"), (None, "no key", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    TF.write_token_files(docs, scratch + "/x", file_of(name), end_id, file_bytes=6000)
    tokenizer = Tokenizer.from_file(file_of(name))
    ids = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
    expected = {doc: ids(text) for doc, text, _ in rows if doc is not None and doc != 1000}
    expected[1000] = ids("one") + ids("two")
    start = 0
    found = {r.doc_id: r for r in TF.read_documents(spark, scratch + "/x").collect()}
    assert sorted(found) == sorted(expected)
    for doc in sorted(expected):
        crc = zlib.crc32(np.array(expected[doc], "<u4").tobytes())
        assert (found[doc].start, found[doc].n_tokens, found[doc].ids_crc32) == (start, len(expected[doc]), crc)
        start += len(expected[doc])
    assert spark.read.parquet(scratch + "/x/files").count() > 1
    asked = spark.createDataFrame([(d,) for d in [-20, 1000, 1000, 1, 5, -99, 10**15, None]], "doc_id long")
    assert {r.doc_id: r.ids for r in TF.find_documents(asked, scratch + "/x").collect()} == {
        d: expected[d] for d in (-20, 1000, 1)
    }


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([(None, "x")], "doc_id long, text string")
    TF.write_token_files(docs, scratch + "/x", file_of("byte_bpe_50k.json"), 2)
    assert TF.read_documents(spark, scratch + "/x").count() == 0
    assert TF.find_documents(spark.range(3).withColumnRenamed("id", "doc_id"), scratch + "/x").count() == 0


def test_every_key_has_a_slot_of_its_own():
    keys = np.r_[np.arange(-50_000, 50_000), np.array([2**63 - 1, -(2**63), 10**17])]
    marks = TF.fingerprints(keys)
    assert (TF.keys_of(marks) == keys).all()
    maps = TF.perfect_hash(marks)
    assert sorted(TF.slots(maps, marks)) == list(range(len(keys)))
    assert sum(map(len, maps)) < 5 * len(keys)
