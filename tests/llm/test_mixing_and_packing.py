"""Source mixing and sequence packing: targets, limits and whole contents."""

import random

import pytest

from peerlens.llm import mixing, packing
from peerlens.llm.queries import rotating_weights


def documents(spark, seed=6):
    rng = random.Random(seed)
    shares = ["big"] * 300 + ["mid"] * 120 + ["tiny"] * 4 + [None] * 30 + ["void"]
    rows = [(i, "w " * (0 if s == "void" else rng.randrange(1, 60)), s, "clash") for i, s in enumerate(shares)]
    rows += [(1, rows[1][1], "big", None), (None, "a b c", "mid", None), (999, None, "mid", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_sources_reach_their_targets(spark):
    docs = documents(spark)
    mixed = mixing.mix(docs, rotating_weights(docs)).collect()
    assert len(mixed) == docs.count()
    own, taken, target = {}, {}, {}
    for r in mixed:
        own[r.source] = own.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r.taken == r.size * len(r.positions) <= 3 * r.size
        assert r.positions == sorted(r.positions) and all(0 <= p <= 1 for p in r.positions)
    assert {r.source: r.source_size for r in mixed} == own
    total, weights = sum(own.values()), {"big": 1, "mid": 2, "tiny": 3, "void": 1, None: 2}
    low, high = 0.0, 3.0 * total
    for _ in range(200):
        share = (low + high) / 2
        low, high = (share, high) if sum(min(3 * own[s], w * share) for s, w in weights.items()) < total else (low, share)
    for source, weight in weights.items():
        assert target[source] == pytest.approx(min(3 * own[source], weight * share))
        assert abs(taken[source] - target[source]) <= 30
    again = mixing.mix(docs.repartition(7), rotating_weights(docs)).collect()
    key = lambda r: (r.doc_id is None, r.doc_id, r.size, r.taken, str(r.positions))
    assert sorted(map(key, again)) == sorted(map(key, mixed))
    ordered = mixing.training_order(docs, rotating_weights(docs))
    assert ordered.columns == docs.columns and ordered.count() == sum(len(r.positions) for r in mixed)
    assert mixing.mix(docs.limit(0), rotating_weights(docs.limit(0))).count() == 0


def test_packing_keeps_every_word_once(spark):
    rng = random.Random(8)
    sizes = [0, 1, 8, 9, 64, 65, 640, 1000] + [rng.randrange(1, 90) for _ in range(500)]
    rows = [(i, "w " * n, None) for i, n in enumerate(sizes)] + [(3, "w " * 9, None), (None, "w w", None), (7000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, capacity string")
    packed = packing.pack(docs, capacities=(64, 8, 16, 32), shard_pieces=100).collect()
    words, bins = {}, {}
    for r in packed:
        words[r.doc_id] = words.get(r.doc_id, 0) + r.piece_size
        if r.piece_size:
            bins.setdefault((r.sequence_id, r.capacity), []).append((r.sequence_at, r.piece_size))
        else:
            assert r.sequence_id is None
    assert words == {**dict(enumerate(sizes)), 3: 18, None: 2, 7000: 0}
    assert len({b for b, _ in bins}) == len(bins)
    for (_, capacity), pieces in bins.items():
        end = 0
        for at, size in sorted(pieces):
            assert at == end
            end += size
        assert capacity == min(c for c in (8, 16, 32, 64) if c >= end)
    assert sum(words.values()) > 0.9 * sum(c for _, c in bins)
    assert packing.pack(docs.limit(0)).count() == 0


def test_sequences_keep_the_order_of_stored_rows(spark, scratch):
    rng = random.Random(4)
    # Copies of each document stand far apart, and later files are larger, so they are read first.
    ids = [k % 400 for k in range(1200)]
    rows = [(place, i, "w " * (1 + i % 60), "x" * place) for place, i in enumerate(ids)]
    docs = spark.createDataFrame(rng.sample(rows, len(rows)), "place long, doc_id long, text string, filler string")
    docs.repartitionByRange(6, "place").sortWithinPartitions("place").write.parquet(f"{scratch}/docs")
    packed = packing.pack(spark.read.parquet(f"{scratch}/docs"), capacities=(64, 128), shard_pieces=100).collect()
    shards, sequences = {}, {}
    for r in packed:
        shards.setdefault(r.sequence_id >> 32, []).append(r.doc_id)
        sequences.setdefault(r.sequence_id, []).append(r.doc_id)
    assert [sorted(shards[k]) for k in range(12)] == [sorted(ids[k * 100 : k * 100 + 100]) for k in range(12)]
    assert all(len(set(s)) == len(s) for s in sequences.values())


def test_copies_in_one_shard_get_sequences_of_their_own(spark):
    docs = spark.createDataFrame([(k % 50, "w " * (1 + k % 50)) for k in range(150)], "doc_id long, text string")
    sequences = {}
    for r in packing.pack(docs, capacities=(64, 256)).collect():
        sequences.setdefault(r.sequence_id, []).append(r.doc_id)
    assert all(len(set(s)) == len(s) for s in sequences.values())


def test_rows_without_an_id_are_dealt_to_bounded_shards(spark):
    docs = spark.createDataFrame([(None, "w w w")] * 250, "doc_id long, text string")
    shards = [r.sequence_id >> 32 for r in packing.pack(docs, shard_pieces=100).collect()]
    assert sorted(shards.count(k) for k in set(shards)) == [50, 100, 100]
