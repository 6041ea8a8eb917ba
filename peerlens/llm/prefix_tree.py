"""Tree of the turns with which conversations begin, and what sharing these beginnings saves.

Conversations that start with the same turns share the nodes of those turns; a
training job that processes a shared beginning once saves it for all others.

Every conversation becomes a path: one fixed-size code for each turn. Equal
paths are combined, then all are sorted and dealt by range, so that shared
beginnings lie side by side. A shard numbers the codes that occur in it and
inserts its paths into a ternary search tree, the middle one first, which
keeps the tree balanced. One pass over its nodes, children first, adds up the
conversations, leaves and savings below each.

Only the nodes on the first and last path of a shard can go on in another one.
They leave the shard with what the rest of it adds to them, and are merged by
a digest of their path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.llm.common import saved, whole_text

#: Bytes of a turn in a path: a digest of role and text, and the number of characters in the text.
DIGEST_BYTES, SIZE_BYTES = 16, 4
TURN_BYTES = DIGEST_BYTES + SIZE_BYTES
#: Turns that one tree holds; a longer path has a tree of its own.
TREE_TURNS = 200_000
#: Ids that are listed together before the members of a node are brought together.
LISTED_IDS = 4096
NO_MEMBERS = hashlib.sha256().hexdigest()
_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, chars long, node binary, parent binary, line array<binary>"
)


class TernaryTree:
    """Nodes in parallel lists. ``low`` and ``high`` lead to siblings, ``down`` to the children of a node."""

    def __init__(self) -> None:
        self.code, self.parent, self.down, self.low, self.high = [-1], [-1], [-1], [-1], [-1]

    def _add(self, code: int, parent: int) -> int:
        for column, value in zip((self.code, self.parent, self.down, self.low, self.high), (code, parent, -1, -1, -1)):
            column.append(value)
        return len(self.code) - 1

    def insert(self, path: list[int]) -> int:
        """Add a path below the root, node 0, and return its last node. Children get larger numbers than their parents."""
        at = 0
        for code in path:
            links, last = self.down, at
            while (k := links[last]) >= 0 and self.code[k] != code:
                links, last = (self.low if code < self.code[k] else self.high), k
            if k < 0:
                k = links[last] = self._add(code, at)
            at = k
        return at


def middle_first(n: int) -> Iterator[int]:
    """The numbers below ``n``, each range's middle before its halves."""
    ranges = [(0, n)]
    while ranges:
        first, end = ranges.pop()
        if first < end:
            middle = (first + end) // 2
            yield middle
            ranges += [(middle + 1, end), (first, middle)]


def _line(path: bytes) -> list[bytes]:
    """A digest for every beginning of a path, from the root to the whole."""
    so_far = hashlib.sha256()
    line = [so_far.digest()[:16]]
    for at in range(0, len(path), TURN_BYTES):
        so_far.update(path[at : at + TURN_BYTES])
        line.append(so_far.copy().digest()[:16])
    return line


def shard_nodes(paths: list[tuple[bytes, int, int, str]]) -> pd.DataFrame:
    """The nodes of sorted, distinct ``(path, members, smallest member, hash of the members)``.

    Nodes on the first and last path have a ``node`` digest and lack what their
    children on these paths, and other shards, add to them.
    """
    raw = np.frombuffer(b"".join(p[0] for p in paths), dtype=np.uint8).reshape(-1, TURN_BYTES)
    _, first, codes = np.unique(raw.view(f"S{TURN_BYTES}").ravel(), return_index=True, return_inverse=True)
    sizes = [*raw[first, DIGEST_BYTES:].copy().view(">u4").ravel().tolist(), 0]
    cuts = np.cumsum([0] + [len(p[0]) // TURN_BYTES for p in paths]).tolist()
    codes, tree, last = codes.tolist(), TernaryTree(), [0] * len(paths)
    for k in middle_first(len(paths)):
        last[k] = tree.insert(codes[cuts[k] : cuts[k + 1]])
    n = len(tree.code)
    convs, conv, kids, leaves, savings, depth, ends = [0] * n, [None] * n, [0] * n, [0] * n, [0] * n, [0] * n, [None] * n
    for k, (_, members, smallest, digest) in zip(last, paths):
        convs[k], conv[k], ends[k] = members, smallest, digest
    for k in range(1, n):
        depth[k] = depth[tree.parent[k]] + 1
    line: list[list[bytes] | None] = [None] * n
    for k, (path, *_) in ((last[0], paths[0]), (last[-1], paths[-1])):
        whole = _line(path)
        while k >= 0 and line[k] is None:
            line[k] = whole[: depth[k] + 1]
            k = tree.parent[k]
    for k in range(n - 1, 0, -1):
        up = tree.parent[k]
        convs[up] += convs[k]
        conv[up] = conv[k] if conv[up] is None else min(conv[up], conv[k])
        if line[k] is None:
            leaves[k] += not kids[k]
            savings[k] += (convs[k] - 1) * sizes[tree.code[k]]
            kids[up] += 1
            leaves[up] += leaves[k]
            savings[up] += savings[k]
    above = [-1 if k == 0 else tree.parent[k] for k in range(n)]
    return pd.DataFrame({
        "conv_id": conv, "depth": depth,
        "parent_conv_id": pd.array([None if k < 0 or line[k] else conv[k] for k in above], dtype="Int64"),
        "n_convs": convs, "n_children": kids, "n_leaves": leaves, "saved_tokens": savings, "ends_sha256": ends,
        "chars": [sizes[code] for code in tree.code], "node": [own and own[-1] for own in line],
        "parent": [line[k][-1] if k >= 0 and line[k] else None for k in above], "line": line,
    })


def _shards(batches: Iterator[pd.DataFrame], tree_turns: int) -> Iterator[pd.DataFrame]:
    """Bring the members of each path together and build trees of bounded size."""
    paths, turns, path = [], 0, None
    for batch in batches:
        for found, members, smallest, ids in zip(batch["path"], batch["members"], batch["smallest"], batch["ids"]):
            if found != path:
                if path is not None:
                    paths.append((path, n, least, digest.hexdigest()))
                    turns += len(path) // TURN_BYTES + 1
                if turns >= tree_turns:
                    yield shard_nodes(paths)
                    paths, turns = [], 0
                path, n, least, digest = found, 0, smallest, hashlib.sha256()
            elif n:
                digest.update(b",")
            digest.update(ids.encode())
            n += members
            least = min(least, smallest)
    if path is not None:
        yield shard_nodes([*paths, (path, n, least, digest.hexdigest())])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, tree_turns: int = TREE_TURNS) -> DataFrame:
    """One row per node of the tree of ``turns (conv_id, turn, role, text)``.

    ``conv_id`` is the smallest conversation that begins with the node's turns
    and ``depth`` their number; the root has none. ``parent_conv_id`` is the
    parent's ``conv_id``, null at the root. ``n_convs`` counts the conversations
    that begin so, ``n_children`` the turns that follow, ``n_leaves`` the ends
    of the tree below (itself, if nothing follows). ``saved_tokens`` adds up,
    over the node and all below, the characters of its last turn for each conversation but one.
    ``ends_sha256`` is the hash of the ids of conversations that end here, in ascending order, joined by commas.

    Turns follow each other by ``turn``, null first; equal numbers by role and text.
    Null roles and texts are empty. Repeated rows are turns of their own. Rows
    without a ``conv_id`` are left out. ``conversations (conv_id)`` adds those that may have no turns.
    Without conversations there are no nodes.
    """
    size = F.lpad(F.hex(F.length(whole_text("text"))), 2 * SIZE_BYTES, "0")
    role = whole_text("role")
    # The length of the role keeps its end apart from the start of the text.
    said = F.sha2(F.concat_ws(":", F.length(role), F.concat(role, whole_text("text"))), 256)
    code = F.concat(F.substring(said, 1, 2 * DIGEST_BYTES), size)
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("turn", code.alias("code")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    path = F.unhex(F.array_join(F.sort_array(F.collect_list("said"))["code"], ""))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    members = (
        rows.where("conv_id is not null").groupBy("conv_id").agg(path.alias("path"))
        .groupBy("path", F.floor(F.col("conv_id") / LISTED_IDS).alias("part"))
        .agg(F.count("*").alias("members"), F.min("conv_id").alias("smallest"), ids.alias("ids"))
    )
    ordered = members.repartitionByRange("path").sortWithinPartitions("path", "part")
    found = saved(ordered.mapInPandas(lambda batches: _shards(batches, tree_turns), _NODE))
    shared = _merged(found.where("node is not null"))
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = found.where("node is null")
    top = inner.where("parent is not null").unionByName(shared, allowMissingColumns=True).join(parents, "parent", "left")
    nodes = inner.where("parent is null").select(columns).union(
        top.withColumn("parent_conv_id", F.col("above")).select(columns)
    )
    return nodes.fillna(NO_MEMBERS, ["ends_sha256"])


def _merged(parts: DataFrame) -> DataFrame:
    """The nodes that several shards may have in common, each once and complete."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.first(c, ignorenulls=True).alias(c) for c in ("depth", "chars", "parent", "line", "ends_sha256")]
    nodes = saved(parts.groupBy("node").agg(F.min("conv_id").alias("conv_id"), *sums, *same))
    kids = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"))
    own = (
        nodes.join(kids, "node", "left")
        .withColumn("n_children", F.col("n_children") + F.coalesce("kids", F.lit(0)))
        .withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
        .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars"))
    )
    below = own.select(F.explode("line").alias("node"), "n_leaves", "saved_tokens").groupBy("node").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    return saved(own.drop("n_leaves", "saved_tokens", "kids", "line", "chars").join(below, "node"))
