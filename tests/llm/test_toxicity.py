"""Toxicity on made-up texts in which a word is an insult only next to another."""

import random

from peerlens.llm import toxicity


def test_pairs_of_words_are_learned_and_odd_rows_scored(spark):
    rng = random.Random(1)
    plain = [f"word{chr(97 + i)}" for i in range(20)]
    rows, labels = [], []
    for i in range(1600):
        marks = [w for w in ("grelk", "dovish") if rng.random() < 0.5]
        rows.append((i, " ".join(rng.sample(plain, 4) + marks), "clash"))
        labels.append((i, int(len(marks) == 2)))
    rows += [(None, None, None), (5000, "", None), (5001, "grelk dovish " * 3000, None), (5001, "grelk", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    marks = spark.createDataFrame(labels + [(None, 1), (3, None), (4, 7), (99999, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, marks.where("doc_id % 3 != 1 or doc_id is null"), epochs=60)
    scored = toxicity.score(docs, model).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    truth = dict(labels)
    held_out = [r for r in scored if r.doc_id in truth and r.doc_id % 3 == 1]
    assert sum(r.predicted == truth[r.doc_id] for r in held_out) > 0.97 * len(held_out)
    long_text = next(r for r in scored if r.doc_id == 5001 and len(r.text) > 10)
    assert long_text.predicted == 1


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == 2
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0


def test_a_repeated_row_trains_once(spark):
    rows = [(i, f"common {'grelk' if i % 4 == 0 else 'plain'}") for i in range(80)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int")
    once, often = (
        toxicity.fit(spark.createDataFrame(rows + rows[:1] * more, "doc_id long, text string"), labels, epochs=2)
        for more in (0, 500)
    )
    assert often.bias == once.bias and often.weights.tolist() == once.weights.tolist()
