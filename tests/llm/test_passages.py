"""Repeated passages: found across documents and insertions, and cut out of the later ones."""

import random

from peerlens.llm import passages


def words(rng, n):
    return [rng.choice("bcdfgh") + rng.choice("aeiouäé") + str(rng.randrange(10_000)) for _ in range(n)]


def test_shared_passages_go_and_the_rest_stays(spark):
    rng = random.Random(5)
    shared, phrase = words(rng, 70), words(rng, 12)
    own = {i: (words(rng, 80), words(rng, 90)) for i in range(40)}
    texts = {i: " ".join(a + (shared if i % 2 else phrase) + b) for i, (a, b) in own.items()}
    rows = [(i, t, "x") for i, t in texts.items()] + [(900, None, "x"), (901, " \n", None), (None, texts[1], "x"), (902, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    cleaned = passages.remove_repeated_passages(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == len(rows)
    found = {r.doc_id: r.text for r in cleaned.collect()}
    assert found[None] == texts[1] and found[900] is None and found[901] == " \n"
    caught = 0
    for i, text in texts.items():
        if i % 2 == 0 or i == 1:
            assert found[i] == text
        else:
            left = found[i].split()
            assert left[:70] == own[i][0][:70] and left[-80:] == own[i][1][-80:]
            caught += len(left) < 170 + 40
    assert caught == 19


def test_chunks_cover_all_words_and_survive_insertions():
    rng = random.Random(9)
    text = "  ".join(words(rng, 3000))
    chunks = passages.cut(text)
    assert " ".join(text[a:b] for a, b, _, _ in chunks).split() == text.split()
    assert sum(n for _, _, n, _ in chunks) == 3000
    moved = {d for *_, d in passages.cut("Ein Einschub. " + text[:5000] + " noch einer " + text[5000:])}
    assert len({d for *_, d in chunks} - moved) <= 8
    assert passages.cut("") == passages.cut(" \t") == []


def test_repeated_rows_are_one_document(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert passages.repeated_passages(docs).count() == 0
    assert passages.repeated_passages(docs.limit(0)).count() == 0
    assert passages.repeated_passages(docs.union(spark.createDataFrame([(2, text)], docs.schema))).count() == 1


def test_every_shared_passage_of_over_50_words_is_found():
    rng = random.Random(3)
    for k in range(3000):
        shared = [w[: 1 + k % 7] for w in words(rng, 51)]
        one, other = (passages.cut(" ".join(words(rng, 40) + shared + words(rng, 40))) for _ in range(2))
        known = {digest for *_, digest in one}
        best = run = 0
        for _, _, n, digest in other:
            run = run + n if digest in known else 0
            best = max(best, run)
        assert best >= 51 - 2 * passages.WINDOW >= passages.MIN_WORDS
        assert max(n for _, _, n, _ in other) <= passages.WINDOW


def test_repeated_words_give_few_chunks():
    chunks = passages.cut("tick tock " * 5000)
    assert len(chunks) < 10 and sum(n for _, _, n, _ in chunks) == 10_000


def test_every_reported_passage_consists_of_stretches_that_occurred_before(spark):
    rng = random.Random(12)
    # Few different words, so that single chunks recur by chance.
    phrases = [[rng.choice("abcdefgh") for _ in range(7)] for _ in range(12)]
    long = words(rng, 60)
    texts = []
    for k in range(60):
        text = [w for _ in range(rng.randrange(12)) for w in rng.choice(phrases) + [f"x{rng.randrange(3)}"]]
        texts.append(text + long if k % 9 == 0 else text)
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = passages.repeated_passages(docs).collect()
    n, seen, first = passages.MIN_WORDS, {}, " ".join
    for doc, text in enumerate(texts):
        for at in range(len(text) - n + 1):
            seen.setdefault(first(text[at : at + n]), (doc, at))
    assert {r.doc_id for r in found} >= {k for k in range(9, 60, 9)}
    for row in found:
        text = first(texts[row.doc_id])
        begin, inside = len(text[: row.start].split()), text[row.start : row.end].split()
        known = [seen[first(inside[at : at + n])] < (row.doc_id, begin + at) for at in range(len(inside) - n + 1)]
        assert known[0] and known[-1]
        covered = {at + k for at, is_known in enumerate(known) if is_known for k in range(n)}
        assert covered == set(range(len(inside)))
