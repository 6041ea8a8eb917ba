"""URL filters: a hand-made rule list, generalised by association rules.

A rule names a host and the start of a path, and blocks or allows all that
lies below. URLs that no rule covers are judged by what the covered ones have
in common: FP-growth mines combinations of URL tokens (host labels, path
segments, query keys) that go with one verdict. Rules with too little
support or confidence are pruned, and so are those that a shorter rule covers.
Tokens that occur in exactly the same labelled URLs, such as the segments of one
deep path, say the same and are mined as one. An inverted index holds each mined
rule under its rarest tokens, so a URL is only compared with rules that it can match.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.llm.common import saved, without

#: So many labelled URLs must agree with a mined rule, however many there are in all.
MIN_URLS = 5
MIN_CONFIDENCE = 0.9
#: Marks the items that stand for a label among the URL tokens.
_LABEL = "verdict="


def split_url(url: str | Column) -> dict[str, Column]:
    """``host`` (A-Z lower-cased) and ``path`` of a URL; both empty for null or without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, rest, k), F.lit("")) for k in (1, 2))
    return {"host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase), "path": path}


def listed_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest of ``rules (verdict, host, path)`` that fits ``host`` and ``path``: ``struct<rule, verdict>`` or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        below = (F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))
        fits = below & F.startswith("path", F.lit(path))
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: str) -> Column:
    """Distinct tokens of a URL: host labels, path segments and query keys; numbers count as one token."""
    parts = split_url(url)
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    number = lambda t: F.regexp_replace(t, "[0-9]+", "0")
    tokens = F.concat(
        F.transform(F.split(parts["host"], r"[.-]"), lambda t: F.concat(F.lit("host:"), number(t))),
        F.transform(F.split(parts["path"], "/"), lambda t: F.concat(F.lit("path:"), number(t))),
        F.transform(F.split(query, "&"), lambda t: F.concat(F.lit("query:"), F.substring_index(t, "=", 1))),
    )
    return F.array_distinct(F.filter(tokens, lambda t: ~t.rlike(":$")))


def token_classes(labelled: DataFrame) -> DataFrame:
    """``(token, item)`` for ``labelled (url, tokens)``: tokens that occur in exactly the same URLs have the same ``item``, the smallest of them."""
    url = F.sha2("url", 256)
    halves = [F.conv(F.substring(url, at, 15), 16, 10).cast("long") for at in (1, 16, 31)]
    places = labelled.select(F.explode("tokens").alias("token"), *[half.alias(f"h{k}") for k, half in enumerate(halves)])
    # The number of URLs and three sums of their digests stand for the set of URLs.
    marks = places.groupBy("token").agg(F.count("*").alias("n"), *[F.bit_xor(f"h{k}").alias(f"h{k}") for k in range(3)])
    same = ["n", "h0", "h1", "h2"]
    items = marks.groupBy(*same).agg(F.min("token").alias("item"))
    return saved(marks.join(items, same).select("token", "item"))


def mine_rules(labelled: DataFrame, min_urls: int = MIN_URLS, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``(key, needs, verdict, confidence)``: token combinations that go with one verdict.

    ``labelled (url, tokens, verdict)`` holds one row per URL. A rule fits a URL that has a
    token from each array in ``needs``. It is listed under each ``key``, the
    tokens in its rarest array. Without rows there are no rules.
    """
    total = max(labelled.count(), 1)
    # FP-growth rounds the share up to a count again; half a URL less keeps it from rounding too far.
    least = (min_urls - 0.5) / total
    classes = token_classes(labelled)
    found = labelled.select("url", "verdict", F.explode("tokens").alias("token")).join(classes, "token")
    baskets = found.groupBy("url", "verdict").agg(F.collect_set("item").alias("found")).select(
        F.concat("found", F.array(F.concat(F.lit(_LABEL), "verdict"))).alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=min(least, 1.0), minConfidence=min_confidence).fit(baskets)
    is_label = F.startswith(F.get("consequent", F.lit(0)), F.lit(_LABEL))
    mined = saved(
        model.associationRules.where(is_label & (F.col("support") > least)).select(
            F.array_sort("antecedent").alias("items"),
            F.substring_index(F.get("consequent", F.lit(0)), "=", -1).alias("verdict"),
            "confidence",
        )
    )
    one_less = mined.where(F.size("items") > 1).select(
        "items", "verdict", F.explode("items").alias("__left_out")
    ).withColumn("__shorter", F.array_remove("items", F.col("__left_out")))
    shorter = mined.select(F.col("items").alias("__shorter"), "verdict")
    covered = one_less.join(shorter, ["__shorter", "verdict"]).select("items", "verdict").distinct()
    kept = mined.join(covered, ["items", "verdict"], "left_anti")
    seen = model.freqItemsets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("item"), "freq")
    members = classes.groupBy("item").agg(F.collect_list("token").alias("tokens"))
    rules = (
        kept.withColumn("item", F.explode("items"))
        .join(seen, "item")
        .join(members, "item")
        .groupBy("items", "verdict", "confidence")
        .agg(F.min(F.struct("freq", "item", "tokens"))["tokens"].alias("keys"), F.collect_list("tokens").alias("needs"))
    )
    return saved(rules.select(F.explode("keys").alias("key"), "needs", "verdict", "confidence"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides; else the mined rule with the highest
    confidence, then with most tokens (block wins a tie); else ``default``.
    Null and malformed URLs have no tokens and get ``default``. Each row keeps
    its place, repeated ones too. Columns with these names are replaced.
    """
    made = ["host", "path", "rule", "verdict"]
    parts = split_url("url")
    listed = without(pages, *made).withColumns(parts).withColumn("__listed", listed_rule(rules))
    urls = saved(
        pages.select("url").where("url is not null").distinct()
        .withColumns(parts)
        .select("url", url_tokens("url").alias("tokens"), listed_rule(rules)["verdict"].alias("verdict"))
    )
    mined = mine_rules(urls.where("verdict is not null"))
    index = mined.select("key", "needs", F.col("verdict").alias("says"), "confidence")
    best = F.max(F.struct("confidence", F.size("needs").alias("n"), "says"))["says"]
    # Stored, so that adaptive execution can split the join where a URL is frequent or missing.
    judged = saved(
        urls.where("verdict is null")
        .withColumn("key", F.explode("tokens"))
        .join(index, "key")
        .where(F.forall("needs", lambda tokens: F.arrays_overlap(tokens, F.col("tokens"))))
        .groupBy("url")
        .agg(best.alias("__mined"))
    )
    return (
        listed.join(judged, "url", "left")
        .withColumn("rule", F.col("__listed.rule"))
        .withColumn("verdict", F.coalesce("__listed.verdict", "__mined", F.lit(default)))
        .drop("__listed", "__mined")
    )
