"""Exact duplicates by block naming against a comparison of the texts."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from peerlens.llm import exact


@pytest.mark.parametrize("block_chars", [3, 8192])
def test_groups_match_plain_comparison(spark, block_chars):
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab𝄞") for _ in range(rng.choice([1, 3, 4, 9, 30]))) for _ in range(40)] + ["a" * 12, "a" * 13]
    rows = [(i, rng.choice(["", " ", "\n\x0b"]).join(rng.choice(texts)), "x") for i in range(150)]
    rows += [(500, None, "x"), (501, "", None), (502, " \t", None), (7, rows[7][1], "x"), (None, rows[3][1], "x"), (None, "own", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, level string")
    groups = {}
    for doc, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc is None, doc or 0, doc))
    found = exact.exact_duplicates(docs, block_chars).collect()
    assert len(found) == len(rows)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): sorted(g) for t, g in groups.items()}
    for row in found:
        group = by_hash[row.text_sha256]
        assert (row.keep_id, row.group_size) == (group[0][3], len(group))
        assert not row.kept or row.doc_id == row.keep_id
    assert sum(r.kept for r in found) == len(groups)
    kept = exact.drop_exact_duplicates(docs, block_chars)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact.exact_duplicates(docs.limit(0)).count() == 0


def test_a_frequent_block_is_split_in_the_join(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        block = F.when(F.col("id") % 2 == 0, F.lit("copy")).otherwise(F.sha2(F.col("id").cast("string"), 256))
        named = exact._name(spark.range(0, 40_000, 1, 8).withColumn("block", block), "block")
        assert len(named.collect()) == 40_000
        assert "skew=true" in named._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
