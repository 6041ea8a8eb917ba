"""Quality rules per document and a verdict per source that lends strength to small ones.

Rules judge each document by itself: too few words, or too many words inside
repeated passages. A source whose documents fail often is judged as a whole.
Its failure rate is shrunk towards the corpus by a beta prior fitted to all
sources, so a source with three documents is not condemned for one failure,
and the verdict is joined back to its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.llm.common import SPACES, WORD, saved, whole_text, without

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_FAILURE_RATE = 0.5
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(windows: Column, size: int) -> Column:
    """How many words lie in a window whose hash occurs at least twice in ``windows``.

    The windows are sorted by hash, so equal ones are neighbours; the places of
    those are sorted again, and each adds the words up to the next place.
    """
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    first = F.transform(placed, lambda w: w["h"])
    twice = F.filter(
        F.arrays_zip(placed.alias("w"), F.concat(F.array(F.lit(None).cast("long")), first).alias("before"),
                     F.concat(F.slice(first, 2, F.size(first)), F.array(F.lit(None).cast("long"))).alias("after")),
        lambda x: (x["w"]["h"] == x["before"]) | (x["w"]["h"] == x["after"]),
    )
    places = F.array_sort(F.transform(twice, lambda x: x["w"]["i"]))
    steps = F.zip_with(places, F.slice(places, 2, F.size(places)), lambda a, b: F.least(F.coalesce(b - a, F.lit(size)), F.lit(size)))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``MEASURES``, all 0 for null and empty texts.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``: characters
    of ``SYMBOLS``; ``n_dup_lines``: lines with a word that equal an earlier
    one; ``n_repeat_words``: words inside passages of ``WINDOW`` words that the
    text has at least twice. Columns with these names are replaced.
    """
    text = whole_text("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    last = F.size("__words") - WINDOW
    hashes = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("__words", i + k) for k in range(WINDOW)])
    )
    windows = F.when(last >= 0, hashes).otherwise(F.array().cast("array<long>"))
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    return (
        without(docs, *MEASURES)
        .withColumn("__words", F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn("__windows", windows)
        .withColumns(
            {
                "n_words": F.size("__words").cast("long"),
                "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
                "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
                "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
                "n_repeat_words": F.when(repeats, _repeated_words(F.col("__windows"), WINDOW)).otherwise(0).cast("long"),
            }
        )
        .drop("__words", "__windows")
    )


def _beta_prior(counts: DataFrame) -> tuple[float, float]:
    """Mean and strength (in documents) of the prior, from sums over the sources' ``n`` and ``bad``.

    Failure rates differ by chance alone in proportion to ``1 / n``; the share
    of the spread beyond that tells how much the sources themselves differ.
    """
    row = counts.agg(
        F.count("*").alias("sources"), F.sum("n").alias("n"), F.sum("bad").alias("bad"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("squares"),
    ).first()
    if not row["bad"] or row["bad"] == row["n"]:
        return (1.0 if row["bad"] else 0.0), 1.0
    mean = row["bad"] / row["n"]
    spread = (row["squares"] - row["n"] * mean**2) / (mean * (1 - mean))
    own = (spread - row["sources"]) / max(1, row["n"] - row["sources"])
    return mean, 1 / min(max(own, 0.001), 0.5) - 1


def judge(measured: DataFrame, source: str = "source", max_failure_rate: float = MAX_FAILURE_RATE) -> DataFrame:
    """``measured`` with ``base_failed``, ``source_failure_rate`` and ``kept``.

    The beta prior is fitted to all sources by the method of moments. A
    document is kept if it passes the rules and its source's shrunk rate is at
    most ``max_failure_rate``. Documents without a source form one of their
    own. The rows are checkpointed, so leave out texts and other columns that
    the result does not need.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = saved(without(measured, "base_failed", "source_failure_rate", "kept").withColumn("base_failed", failed))
    counts = judged.groupBy(F.col(source).alias("__source")).agg(
        F.count("*").alias("n"), F.count_if("base_failed").alias("bad")
    )
    mean, strength = _beta_prior(counts)
    rates = counts.select(
        "__source", ((F.col("bad") + mean * strength) / (F.col("n") + strength)).alias("source_failure_rate")
    )
    return (
        judged.join(rates, F.col(source).eqNullSafe(F.col("__source")))
        .drop("__source")
        .withColumn("kept", ~F.col("base_failed") & (F.col("source_failure_rate") <= max_failure_rate))
    )
