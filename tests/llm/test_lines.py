"""Repeated lines against a comparison of all pairs."""

import random

import pytest

from peerlens.llm import lines


def plain_repeated(docs):
    before, gone = [], set()
    for doc, text in sorted((d, t) for d, t in docs if d is not None and t):
        for k, line in enumerate(text.split("\n")):
            words = set(line.split())
            if words and any(len(words & o) >= 0.8 * len(words | o) - 1e-9 for o in before):
                gone.add((doc, k))
            if words:
                before.append(words)
    return gone


@pytest.mark.parametrize("group_rows, first_candidates", [(4096, 8), (5, 1)])
def test_matches_all_pairs(spark, monkeypatch, group_rows, first_candidates):
    monkeypatch.setattr(lines, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(lines, "FIRST_CANDIDATES", first_candidates)
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(150)] + ["é", "ß𝄞"]
    pool = [rng.choices(vocabulary[: rng.choice([12, 150])], k=rng.choice([1, 3, 5, 12, 30])) for _ in range(60)]
    docs = []
    for doc in range(70):
        text = []
        for _ in range(rng.randrange(6)):
            words = [*rng.choice(pool)]
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            text.append(" ".join(words))
        docs.append((doc, "\n".join(text)))
    docs += [(None, docs[5][1]), (900, None), (901, " \n\n"), (902, "")]
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, line_no string")
    expected = plain_repeated(docs)
    assert {tuple(r) for r in lines.repeated_lines(frame).collect()} == expected
    cleaned = {r.doc_id: r.text for r in lines.remove_repeated_lines(frame).collect()}
    assert cleaned == {d: t and "\n".join(x for k, x in enumerate(t.split("\n")) if (d, k) not in expected) for d, t in docs}


def test_no_documents(spark):
    assert lines.repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_similar_lines_are_candidates(spark):
    """Lines that resemble no other are told apart before their words are stored or compared."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    docs = [(d, "\n".join(" ".join(rng.choices(vocabulary, k=40)) for _ in range(5))) for d in range(40)]
    docs.append((40, docs[3][1].split("\n")[2] + " more"))
    texts = spark.createDataFrame(docs, "doc_id long, text string").withColumn("text", lines.F.concat("text", lines.F.lit("\n")))
    counts, posted = lines._word_counts(texts), lines._bit_map(lines._lines(texts))
    shared = spark.sparkContext.broadcast((counts, None, posted, None, None))
    pairs = lines._candidates(texts, shared, 0.8, 64).select("doc_id", "line_no", "earlier_doc", "earlier_line")
    assert [tuple(r) for r in pairs.collect()] == [(40, 0, 3, 2)]


def test_words_of_any_length_and_white_space(spark):
    long = "x" * 8 + "y" * 8
    docs = [
        (1, f"{long}a {long}b\tc\x0bd\x0ce"),
        (2, f"e d c {long}b {long}a"),
        (3, f"{long}a {long}c c d e"),
        (4, f"{long[:-1]}\n\r\n{long}\x00\u00a0{long}"),
        (5, f"{long}\x00\u00a0{long}\r\n{long}"),
    ]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert {tuple(r) for r in lines.repeated_lines(frame).collect()} == {(2, 0), (5, 0)}


def test_rows_with_one_id_are_one_document(spark):
    """A line does not repeat the line with the same number in another row of its document."""
    docs = [(1, "a b c d e f"), (1, "a b c d e"), (1, "a b c d e"), (2, "f e d c b a")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert {tuple(r) for r in lines.repeated_lines(frame).collect()} == {(2, 0)}
