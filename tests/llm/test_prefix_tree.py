"""The tree of conversation beginnings against a plain one built from all prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from peerlens.llm import prefix_tree as PT


def plain_nodes(conversations):
    """``{prefix: row}`` from every prefix of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
        ends[turns].append(conv)
    kids = defaultdict(int)
    for prefix in members:
        if prefix:
            kids[prefix[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for prefix, who in members.items():
        for d in range(len(prefix) + 1):
            leaves[prefix[:d]] += not kids[prefix]
            saved[prefix[:d]] += (len(who) - 1) * len(prefix[-1][1]) if prefix else 0
    listed = lambda who: hashlib.sha256(",".join(map(str, sorted(who))).encode()).hexdigest()
    return sorted(
        (min(who), len(p), min(members[p[:-1]]) if p else -(10**9), len(who), kids[p], leaves[p], saved[p], listed(ends[p]))
        for p, who in members.items()
    )


def rows_of(nodes):
    return sorted(
        (r.conv_id, r.depth, -(10**9) if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
        for r in nodes.collect()
    )


@pytest.mark.parametrize("tree_turns", [200_000, 40, 1])
def test_matches_all_prefixes(spark, monkeypatch, tree_turns):
    monkeypatch.setattr(PT, "LISTED_IDS", 7)
    rng = random.Random(3)
    # Invented chat turns; the role must not run into the text.
    said = [("user", "hi"), ("use", "rhi"), ("", ""), ("assistant", "ä🙂"), ("user", "x" * 300)]
    conversations = {c - 40: tuple(rng.choice(said[: rng.choice([1, 2, 5])]) for _ in range(rng.choice([0, 1, 2, 3, 4, 9]))) for c in range(150)}
    conversations |= {1000 + c: (said[0],) * 3 for c in range(60)} | {5000: (said[1],) * 120}
    rows = [(c, None if k == 0 else k, role or None, text or None, 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, path int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert rows_of(PT.prefix_tree(turns.repartition(5), ids, tree_turns)) == plain_nodes(conversations)


def test_no_conversations_and_repeated_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert PT.prefix_tree(none).count() == 0
    twice = spark.createDataFrame([(1, 0, "user", "a")] * 2, none.schema)
    assert rows_of(PT.prefix_tree(twice)) == plain_nodes({1: (("user", "a"),) * 2})
    empty = spark.createDataFrame([(4,)], "conv_id long")
    assert rows_of(PT.prefix_tree(none, empty)) == plain_nodes({4: ()})
