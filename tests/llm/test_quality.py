"""Quality measures against brute force, and verdicts on sources."""

import random
import re
from collections import Counter

from peerlens.llm import quality

WORD = r"[^\x20\x09-\x0D]+"


def plain_measures(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_measures_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a " * 7, "a " * 8, "a " * 9, "De " * 500, "x|y <b> 𝄞é #\n \n\r\n x\nx\nx\r\n𝄞"]
    for size in (30, 200, 2000):
        part = [rng.choice("abcdefghij") + rng.choice("klm") for _ in range(size)]
        texts += [" ".join(part), " ".join(part + part[: size // 2] + ["z"] + part[3:20]), "\n".join(part)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    for row in quality.measure(docs).collect():
        assert tuple(row[m] for m in quality.MEASURES) == plain_measures(texts[row.doc_id])


def test_a_bad_source_is_rejected_and_a_small_one_is_spared(spark):
    rows = [("good", 100, 0)] * 60 + [("good", 5, 0)] * 3 + [("bad", 5, 0)] * 50 + [("bad", 100, 0)] * 5
    rows += [("tiny", 5, 0), ("tiny", 100, 0), (None, 100, 40), (None, 100, 30)] + [(f"s{i}", 100, 0) for i in range(9)]
    measured = spark.createDataFrame(rows, "source string, n_words long, n_repeat_words long")
    judged = quality.judge(measured).collect()
    assert len(judged) == len(rows)
    kept = Counter((r.source, r.n_words, r.n_repeat_words, r.base_failed) for r in judged if r.kept)
    assert kept == {("good", 100, 0, False): 60, ("tiny", 100, 0, False): 1, (None, 100, 30, False): 1,
                    **{(f"s{i}", 100, 0, False): 1 for i in range(9)}}
    assert quality.judge(measured.limit(0)).count() == 0
