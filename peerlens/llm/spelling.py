"""Spelling variants: frequent words, each with the far more frequent word that is one edit away.

Comparing a word with the whole vocabulary is avoided twice. If two words
differ by one edit, that lies in one half of them, so they share the other
half: words meet in groups of equal first halves, and reversed in groups of
equal last halves. Within a group the words are sorted and scanned with the
rows of the edit matrix, of which only the band of one edit is kept. A row
belongs to the prefix that adjacent words have in common, so it is computed
once for all of them, and where it exceeds one edit, all words with this
prefix are skipped. All words of many groups are scanned at once, character
by character.

Large groups are cut into parts, and each part is scanned for each other one.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.llm.common import saved

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
#: A form is at least so many times as frequent as its variant.
FORM_RATIO = 5
#: Rows of a part of a large group, and letters that are compared together.
PART_ROWS = 20_000
SCAN_LETTERS = 1_000_000
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 500_000


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)`` of all runs of letters with at least ``min_letters`` that occur ``min_count`` times; A-Z count as a-z."""
    long_runs = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(long_runs.findall(text))
                if len(seen) > COUNTED_WORDS:
                    yield pd.DataFrame({"word": [*seen], "n": [*seen.values()]})
                    seen.clear()
        if seen:
            yield pd.DataFrame({"word": [*seen], "n": [*seen.values()]})

    counted = docs.where("text is not null").select("text").mapInPandas(count, "word string, n long")
    word = F.translate("word", string.ascii_uppercase, string.ascii_lowercase).alias("word")
    return counted.groupBy(word).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_pairs(group: np.ndarray, rest: np.ndarray, asks: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of each word that ``asks`` and each ``listed`` one of its group that is exactly one edit away.

    ``rest`` holds a word's letters in a row, closed by zeros. Rows are sorted by group, then by word.
    """
    rows = np.flatnonzero(listed)
    letters, size = rest[rows], (rest != 0).sum(axis=1)
    differ = np.c_[letters[1:] != letters[:-1], np.ones(max(len(rows) - 1, 0), dtype=bool)]
    common = np.r_[-1, np.where(group[rows][1:] != group[rows][:-1], -1, differ.argmax(axis=1))][: len(rows)]
    # A node is a run of words that agree in their first ``depth`` letters; ``nodes`` has its first word.
    nodes = np.flatnonzero(common < 0)
    word = np.flatnonzero(asks)
    node = np.searchsorted(group[rows[nodes]], group[word])
    there = node < len(nodes)
    there[there] = group[rows[nodes[node[there]]]] == group[word[there]]
    word, node = word[there], node[there]
    # Edits between the node's letters and the first depth - 1, depth and depth + 1 letters of the word; 2 stands for more than one.
    band = np.repeat(np.array([[2], [0], [1]], dtype=np.int8), len(word), axis=1)
    rest = np.c_[rest, np.zeros((len(rest), 2), dtype=rest.dtype)]
    found_word, found_other = [], []
    depth = 0
    while len(word):
        first = nodes[node]
        column = size[word] - depth + 1
        ends = np.flatnonzero((size[rows[first]] == depth) & (column >= 0) & (column <= 2))
        hits = ends[band[column[ends], ends] == 1]
        found_word.append(word[hits])
        found_other.append(rows[first[hits]])
        if depth == letters.shape[1]:
            break
        below = np.flatnonzero(common <= depth)
        child = np.searchsorted(below, np.r_[nodes, len(rows)])
        n = child[node + 1] - child[node]
        state = np.repeat(np.arange(len(word)), n)
        node = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(child[node], n)
        letter = letters[below[node], depth]
        word, old = word[state], band[:, state]
        cost = [rest[word, depth + k] != letter for k in (-1, 0, 1)]
        band = np.empty_like(old)
        band[0] = np.minimum(old[0] + cost[0], old[1] + 1)
        band[1] = np.minimum(np.minimum(old[1] + cost[1], old[2] + 1), band[0] + 1)
        band[2] = np.minimum(old[2] + cost[2], band[1] + 1)
        near = (band.min(axis=0) <= 1) & (letter != 0)
        word, node, band = word[near], node[near], np.minimum(band[:, near], 2)
        nodes = below
        depth += 1
    return np.concatenate([word[:0], *found_word]), np.concatenate([word[:0], *found_other])


def _scan(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The near words of whole groups, each pair in both directions."""
    # Words of much different length are kept apart, since the longest one tells how wide the rows of letters are.
    for _, similar in rows.groupby(np.log2(rows["letters"]).astype(int), sort=False):
        found = _near_of_similar_length(similar)
        if len(found):
            yield found


def _near_of_similar_length(rows: pd.DataFrame) -> pd.DataFrame:
    cell, text = rows["cell"].to_numpy(), rows["text"].to_numpy()
    asks, listed, reverse, half = (rows[c].to_numpy() for c in ("asks", "listed", "reverse", "half"))
    group = np.cumsum(np.r_[True, cell[1:] != cell[:-1]])
    letters = text.astype(str).view(np.uint32).reshape(len(text), -1)
    columns = half[:, None] + np.arange(letters.shape[1] - half.min())
    inside = columns < letters.shape[1]
    rest = np.where(inside, np.take_along_axis(letters, np.where(inside, columns, 0), axis=1), 0)
    a, b = near_pairs(group, rest, asks, listed)
    # Words that also share their first halves have met there.
    place = np.arange(half.max())
    end = lambda k: np.take_along_axis(letters[k], np.maximum((letters[k] != 0).sum(axis=1)[:, None] - 1 - place, 0), axis=1)
    again = reverse[a] & ((end(a) == end(b)) | (place >= half[a][:, None])).all(axis=1)
    a, b = a[~again], b[~again]
    # Only the shorter words ask, so pairs of unequal length are found once.
    longer = rows["longer"].to_numpy()[b]
    a, b = np.r_[a, b[longer]], np.r_[b, a[longer]]
    words = np.where(reverse, [t[::-1] for t in text], text)
    return pd.DataFrame({"word": words[a], "near": words[b], "near_n": rows["n"].to_numpy()[b]})


def near_words(words: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """``(word, near, near_n)`` for every two of the distinct ``words (word, n)`` that are one edit apart, both ways."""
    size = F.length("word")
    # Each word is the shorter or equal one of a pair in one group, and the longer one in another.
    meets = F.explode(F.array(*[
        F.struct(F.lit(reverse).alias("reverse"), F.lit(longer).alias("longer")) for reverse in (False, True) for longer in (False, True)
    ]))
    half = F.floor((size - F.col("at.longer").cast("int")) / 2).cast("int")
    rows = (
        words.select("word", "n", meets.alias("at"))
        .select(F.when(F.col("at.reverse"), F.reverse("word")).otherwise(F.col("word")).alias("text"), "n", "at.*", half.alias("half"),
                (size - F.col("at.longer").cast("int")).alias("letters"))
        .withColumn("shared", F.expr("left(text, half)"))
    )
    keys = ["reverse", "letters", "shared"]
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("rows"), F.count_if(~F.col("longer")).alias("asking"))
    met = saved(sizes.where("rows > 1 and asking > 0").select(*keys, F.ceil(F.col("rows") / part_rows).cast("int").alias("parts")))
    own, parts = F.pmod(F.hash("text"), F.col("parts")), F.sequence(F.lit(0), F.col("parts") - 1)
    pair = lambda x, y, asks, listed: F.struct(x.alias("x"), y.alias("y"), F.lit(asks).alias("asks"), F.lit(listed).alias("listed"))
    copies = F.when(F.col("parts") == 1, F.array(pair(own, own, True, True))).otherwise(
        F.concat(F.transform(parts, lambda k: pair(own, k, True, False)), F.transform(parts, lambda k: pair(k, own, False, True)))
    )
    dealt = (
        rows.join(met, keys)
        .withColumn("copy", F.explode(copies))
        .select("text", "n", "reverse", "longer", "half", "letters", F.xxhash64(*keys, "copy.x", "copy.y").alias("cell"),
                (F.col("copy.asks") & ~F.col("longer")).alias("asks"), "copy.listed")
        .where("asks or listed")
    )

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += int(batch["letters"].sum())
            if held >= SCAN_LETTERS:
                rows = pd.concat(waiting)
                last = (rows["cell"] == rows["cell"].iloc[-1]).to_numpy()
                yield from _scan(rows[~last])
                waiting, held = [rows[last]], int(rows["letters"][last].sum())
        if waiting:
            yield from _scan(pd.concat(waiting))

    placed = dealt.repartition("cell").sortWithinPartitions("letters", "cell", F.expr("substring(text, half + 1)"))
    return placed.mapInPandas(scan, "word string, near string, near_n long")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms (word, form)``: where each word arrives by going from form to form.

    Each round doubles how far every word has come. Forms are ever more frequent, so there are no circles and few rounds.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if moved.where("next is not null").isEmpty():
            return roots
        roots = moved.drop("next")


def spelling_variants(
    docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, form_ratio: int = FORM_RATIO, part_rows: int = PART_ROWS
) -> DataFrame:
    """One row per frequent word of ``docs (text)``: ``word, form, root, n, n_near, form_n``.

    ``n`` counts the word, ``n_near`` the frequent words that are one edit
    away. Of these the most frequent one (the smallest, if several are) is the
    ``form`` if it is at least ``form_ratio`` times as frequent, and ``form_n``
    counts it. ``root`` follows the forms to the last one; a word without a form is its own.
    Null texts have no words. Each row counts, repeated ones too. Without frequent words there are no rows.
    """
    words = saved(word_counts(docs, min_letters, min_count))
    first = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = near_words(words, part_rows).groupBy("word").agg(F.count("*").alias("n_near"), first.alias("best"))
    is_form = -F.col("best.minus_n") >= form_ratio * F.col("n")
    judged = saved(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.minus_n")).alias("form_n"),
        )
    )
    roots = _last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
