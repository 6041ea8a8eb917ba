"""Fingerprints, the Gray-order search and near-duplicate groups against brute force."""

import random

import numpy as np
import pytest
import xxhash

from peerlens.llm import simhash
from peerlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, fp string"


def plain_fingerprint(text, size=4):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").replace(
        "\x0c", " ").replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(codes, ids, distance=4):
    root = list(range(len(codes)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(codes)):
        for j in range(i):
            if bin(codes[i] ^ codes[j]).count("1") <= distance:
                root[find(i)] = find(j)
    least = {}
    for i, doc in enumerate(ids):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return {doc: least[find(i)] for i, doc in enumerate(ids)}


def test_search_finds_every_pair_within_the_distance():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    codes = np.unique(np.concatenate([base ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(20)]))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    a, b = simhash.linked_pairs(codes, 4)
    apart = np.bitwise_count(codes[:, None] ^ codes[None, :])
    assert {*zip(a.tolist(), b.tolist())} == {(i, j) for i, j in zip(*np.nonzero(apart <= 4)) if i < j}
    assert len(a) == len({*zip(a.tolist(), b.tolist())})


@pytest.mark.parametrize("node_rows", [1024, 3])
def test_groups_match_brute_force(spark, monkeypatch, node_rows):
    monkeypatch.setattr(simhash, "NODE_ROWS", node_rows)
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ünï", "ÀB"]
    rows = []
    for group in range(12):
        words = rng.choices(vocabulary, k=rng.choice([3, 60, 900]))
        for _ in range(rng.choice([1, 2, 9])):
            if rng.random() < 0.7:
                words = [*words]
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((1000 - len(rows), rng.choice([" ", "\t", "\x0b\n"]).join(words), "s", "clash"))
    rows += [(5, None, None, None), (6, "", "s", None), (7, " \n\t", "s", None), (8, "A b", "s", None), (9, "a  B", "s", None)]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    codes = [plain_fingerprint(r[1]) for r in rows]
    assert {d: r.fingerprint for d, r in found.items()} == {r[0]: f"{c:016x}" for r, c in zip(rows, codes)}
    assert {d: r.component_id for d, r in found.items()} == plain_components(codes, [r[0] for r in rows])
    assert found[7].component_id == found[6].component_id == 5
    assert len({r.component_id for r in found.values()}) < len(rows)


def test_one_of_each_group_stays_with_all_columns(spark):
    text = " ".join(f"word{i}" for i in range(500))
    rows = [(3, text, "a", "x"), (1, text + " end", "b", "y"), (2, "other words here", None, None), (None, "no id", "c", "z")]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "source", "fp"]
    assert {tuple(r) for r in kept.collect()} == {*map(tuple, rows[1:])}
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_rows_stay_rows(spark):
    rows = [(4, "same text", "a", None)] * 2
    assert [r.component_id for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()] == [4, 4]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(1000, k) for k in range(100, 160)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(1, 51)}, **{k: 100 for k in [*range(101, 160), 1000]}, 201: 200}
