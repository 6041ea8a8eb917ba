"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up one weight per term, so it misses what only a pair of
terms says, such as an insult next to the mention of a group. The
factorization machine gives each term a short vector besides its weight and
adds the dot product of every pair of terms that occur together; the sum over
all pairs costs no more than one pass over the terms.

Terms are a text's distinct lower-cased words and their first four to six
letters, so inflected forms share weights. They are hashed into ``BUCKETS``
buckets; the ``terms`` buckets whose presence tells most about the label are
used. A text's score is the same wherever and with whatever others it is
scored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.llm.common import without

BUCKETS = 1 << 18
STEMS = (4, 5, 6)
REJECT_AT = 0.7
_LETTERS = re.compile(r"[^\W\d_]+")
_REMEMBERED = 400_000


class TermHasher:
    """Buckets of a text's terms, or places of those among the ``chosen`` buckets.

    Remembers the words that it met; as most have no chosen term, a text is
    mostly handled by one set difference.
    """

    def __init__(self, chosen: np.ndarray | None = None):
        self.index = None if chosen is None else {int(b): i for i, b in enumerate(chosen)}
        self.known: dict[str, set[int]] = {}
        self.idle: set[str] = set()

    def _of_word(self, word: str) -> set[int]:
        terms = set()
        for letters in _LETTERS.findall(word):
            terms |= {letters, *(f"{letters[:n]}*" for n in STEMS if len(letters) >= n)}
        buckets = {crc32(t.encode()) % BUCKETS for t in terms}
        if self.index is not None:
            buckets = {self.index[b] for b in buckets if b in self.index}
        if len(self.known) + len(self.idle) >= _REMEMBERED:
            self.known.clear()
            self.idle.clear()
        if buckets:
            self.known[word] = buckets
        else:
            self.idle.add(word)
        return buckets

    def __call__(self, text: str | None) -> list[int]:
        found: set[int] = set()
        for word in set((text or "").lower().split()) - self.idle:
            found |= self.known.get(word) or self._of_word(word)
        return sorted(found)


@dataclass
class ToxicityModel:
    """A fitted factorization machine: its size is fixed by the settings, not by the corpus."""

    buckets: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logit(self, terms: list[int]) -> float:
        if not terms:
            return self.bias
        own = self.factors[terms]
        pairs = (own.sum(axis=0) ** 2 - (own**2).sum(axis=0)).sum() / 2
        return float(self.bias + self.weights[terms].sum() + pairs)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    terms: int = 4096,
    factors: int = 8,
    epochs: int = 30,
    seed: int = 7,
) -> ToxicityModel:
    """Fit the model on labelled documents.

    ``labels (doc_id, toxic)`` marks documents with 0 or 1; other values and
    nulls are ignored, and the largest mark of a repeated id counts. Of the
    marked ids, the ``max_rows`` with the smallest hashes are used, each with one
    text (the last in order if its id is repeated), which bounds the training set
    on the driver. Without any usable label every score is 0.
    """
    chosen = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = marked.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, counts = TermHasher(), np.zeros((BUCKETS, 2), dtype=np.int64)
        rows = np.zeros(2, dtype=np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts[hasher(text), toxic] += 1
                rows[toxic] += 1
        used = np.flatnonzero(counts.sum(axis=1))
        yield pd.DataFrame({"bucket": [-1, *used], "clean": [rows[0], *counts[used, 0]], "toxic": [rows[1], *counts[used, 1]]})

    counts = sample.mapInPandas(count_terms, "bucket long, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    total = counts.where("bucket = -1").first()
    if total is None or total["clean"] + total["toxic"] == 0:
        return ToxicityModel(np.zeros(0, np.int64), -50.0, np.zeros(0), np.zeros((0, factors)))
    n, positive = total["clean"] + total["toxic"], total["toxic"]
    seen = F.col("clean") + F.col("toxic")
    lift = F.col("toxic") - seen * positive / n
    chi_square = lift * lift / (seen * (n - seen + 1))
    best = counts.where("bucket >= 0").where(seen >= 3).orderBy(chi_square.desc(), "bucket").limit(terms)
    buckets = np.array(sorted(r["bucket"] for r in best.select("bucket").collect()), dtype=np.int64)

    def find_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = TermHasher(buckets)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "terms": [hasher(t) for t in batch["text"]]})

    rows = sorted(sample.mapInPandas(find_terms, "doc_id long, toxic int, terms array<int>").collect())
    return _descend(buckets, [r["terms"] for r in rows], np.array([r["toxic"] for r in rows], float), factors, epochs, seed)


def _descend(
    buckets: np.ndarray, rows: list[list[int]], marks: np.ndarray, factors: int, epochs: int, seed: int
) -> ToxicityModel:
    """Minimise the logistic loss with a small ridge penalty by AdaGrad over mini-batches."""
    random = np.random.default_rng(seed)
    rate = np.clip(marks.mean(), 1e-4, 1 - 1e-4)
    bias, weights = float(np.log(rate / (1 - rate))), np.zeros(len(buckets))
    vectors = random.normal(0, 0.01, (len(buckets), factors))
    seen_w, seen_v = np.full(len(buckets), 1e-6), np.full(vectors.shape, 1e-6)
    lengths = np.array([len(r) for r in rows])
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(order), 256):
            picked = order[at : at + 256]
            picked = picked[lengths[picked] > 0]
            if not len(picked):
                continue
            terms = np.concatenate([rows[i] for i in picked]).astype(np.int64)
            first = np.r_[0, np.cumsum(lengths[picked])[:-1]]
            own = vectors[terms]
            sums = np.add.reduceat(own, first)
            pairs = (sums**2 - np.add.reduceat(own**2, first)).sum(axis=1) / 2
            logit = bias + np.add.reduceat(weights[terms], first) + pairs
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - marks[picked]) / len(picked)
            each = np.repeat(error, lengths[picked])
            step_w = np.bincount(terms, each, len(buckets)) + 1e-6 * weights
            step_v = 1e-5 * vectors
            np.add.at(step_v, terms, each[:, None] * (np.repeat(sums, lengths[picked], axis=0) - own))
            seen_w += step_w**2
            seen_v += step_v**2
            weights -= 0.3 * step_w / np.sqrt(seen_w)
            vectors -= 0.02 * step_v / np.sqrt(seen_v)
    return ToxicityModel(buckets, bias, weights, vectors)


def _probability(model: ToxicityModel) -> Callable[[str], Column]:
    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = TermHasher(model.buckets)
        for texts in batches:
            logits = np.array([model.logit(hasher(t)) for t in texts], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -50, 50))))

    return probability


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from ``REJECT_AT`` on).

    Row by row over whole texts; null and empty texts get the score of a text
    without known terms. Columns of these two names are replaced.
    """
    scored = without(docs, "score", "predicted").withColumn("score", _probability(model)("text"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_AT).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that a model fitted on all ``labels`` predicts to be toxic; columns stay as they are."""
    return docs.where(_probability(fit(docs, labels))("text") < REJECT_AT)
