"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from peerlens.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    k = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return long[k + 1 :] == (short[k + 1 :] if len(a) == len(b) else short[k:])


def plain_variants(texts, letters=6, count=5, ratio=5):
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    seen = Counter(w.translate(low) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    words = {w: n for w, n in seen.items() if len(w) >= letters and n >= count}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    best = {w: min(near[w], key=lambda o: (-words[o], o), default=None) for w in words}
    form = {w: o if o and words[o] >= ratio * words[w] else None for w, o in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return sorted((w, form[w] or "", root(w), n, len(near[w]), words.get(form[w], 0)) for w, n in words.items())


@pytest.mark.parametrize("part_rows", [20_000, 5])
def test_matches_all_pairs(spark, part_rows):
    rng = random.Random(8)
    words = ["".join(rng.choices(rng.choice(["ab", "abcdeß", "éèÉÿ×z"]), k=rng.choice([5, 6, 6, 7, 7, 8, 9, 14]))) for _ in range(250)]
    words += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "Aaaaaa", "x" * 3000, "x" * 2999 + "y", "x" * 3001]
    for word in [*words]:
        at = rng.randrange(len(word))
        words += [word[:at] + word[at + 1 :], word[:at] + rng.choice("abé") + word[at + rng.choice([0, 1]) :]]
    bag = [w for w in words for _ in range(rng.choice([1, 3, 5, 6, 30, 200, 1100]))]
    rng.shuffle(bag)
    texts = [rng.choice(" 1\n-").join(bag[at : at + 4000]) for at in range(0, len(bag), 4000)] + [None, "", "1 2"]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(4)
    found = spelling.spelling_variants(docs, part_rows=part_rows).collect()
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found) == plain_variants(texts)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("short and rare",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
