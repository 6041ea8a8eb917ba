"""Personal data in texts: format rules plus contextual extraction that bootstraps itself.

Four kinds have a format that can be checked: e-mail and IP addresses, payment
cards and phone numbers. Those matches are the seeds. People also write
identifiers that no format covers, in the same surroundings: "member 4711-XK"
where others write a card number. The words in front of the seeds become
lexical patterns, and patterns and the identifiers that follow them form a
graph. A pattern is as good as the share of its identifiers that are believed
to be of its kind; an identifier is believed as much as its patterns are. A
few rounds spread the belief. Identifiers that only stand after good patterns are
then trusted like seeds and bring up further patterns in the next generation.
The patterns that end with a high belief find further identifiers.

Everything runs as built-in column functions. The chosen patterns stay in a
table, which is joined to the words in front of possible identifiers, so there
may be any number of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.llm.common import saved, whole_text, without

#: Formats of the kinds, in their order in the output. Possessive quantifiers and the
#: look-behinds find the same matches as the plain patterns do, in linear time and without recursion.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A word without digits, then a token with one or with an at sign.
CONTEXT = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]++[\x20\x09]++[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
#: The same before a checked match, up to where that starts.
LEAD = r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D0-9@]++)[\x20\x09]++([^\x20\x09-\x0D0-9@]*+)$"
MIN_SEEDS = 5
MIN_BELIEF = 0.8
ROUNDS = 3
GENERATIONS = 2
#: Numbers that are added up together.
BLOCK = 128
#: An identifier without a checked format is believed this much as its patterns are, so belief fades away from the seeds.
FADING = 0.5


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    if kind == "ip":
        return value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.|$)){4}$")
    if kind == "phone":
        return size.between(9, 15)
    if kind == "card":
        doubled = lambda i: F.substring(digits, i, F.lit(1)).cast("int") * (1 + (size - i) % 2)
        luhn = F.aggregate(F.sequence(F.lit(1), size), F.lit(0), lambda total, i: total + doubled(i) - F.when(doubled(i) > 9, 9).otherwise(0))
        return F.when(size.between(12, 19), luhn % 10 == 0).otherwise(False)
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running_sums(numbers: Column) -> Column:
    """The sum of all numbers of a non-empty array up to each one. Sums of whole blocks keep long arrays from taking quadratic time."""
    add = lambda a, b: a + b
    total = lambda part: F.aggregate(part, F.lit(0), add)
    blocks = F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / BLOCK).cast("int"))
    of_blocks = F.transform(blocks, lambda k: total(F.slice(numbers, k * BLOCK + 1, F.lit(BLOCK))))
    before = _with(of_blocks, lambda sums: F.transform(sums, lambda _, k: total(F.slice(sums, F.lit(1), k))))
    start = lambda i: i - i % BLOCK
    return _with(before, lambda offsets: F.transform(
        numbers, lambda _, i: F.get(offsets, (start(i) / BLOCK).cast("int")) + total(F.slice(numbers, start(i) + 1, i % BLOCK + 1))
    ))


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as ``array<struct<before, value, start, end>>``, counted in characters.

    ``before`` is the text between a match and the previous one; these pieces tell where each match starts.
    """
    def placed(found: Column) -> Column:
        pieces = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("before"), found.alias("value"))
        return _with(pieces, lambda parts: _with(
            F.transform(parts, lambda p: F.length(p["before"]) + F.length(p["value"])),
            lambda sizes: F.zip_with(parts, _running_sums(sizes), lambda p, end: F.struct(
                p["before"].alias("before"), p["value"].alias("value"), (end - F.length(p["value"])).alias("start"), end.alias("end")
            )),
        ))

    none = F.array().cast("array<struct<before:string,value:string,start:int,end:int>>")
    return F.when(text.rlike(pattern), _with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)).otherwise(none)


def _valid(text: Column, kind: str) -> Column:
    """Matches of one kind that pass its check."""
    return F.filter(_matches(text, FORMATS[kind]), lambda m: _is_valid(kind, m["value"]))


def _spans(text: Column, kind: str) -> Column:
    """Valid matches of one kind as ``array<struct<start, kind_no, end>>``."""
    return F.transform(_valid(text, kind), lambda m: _span(m["start"], kind, m["end"]))


def _span(start: Column, kind: str, end: Column) -> Column:
    return F.struct(start.alias("start"), F.lit([*FORMATS].index(kind)).alias("kind_no"), end.alias("end"))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, FORMATS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind_no"]), s["start"], s["end"])), ","
    )


def _instances(text: Column) -> Column:
    """What stands after a word and may identify someone: ``array<struct<at, kind_no, word, token, start, end>>``.

    ``at`` is where it starts, with punctuation. Checked matches have their
    ``kind_no``, the others the number of kinds; their places leave out punctuation around.
    """
    part = lambda value, pattern, group=0: F.regexp_extract(value, pattern, group)

    def row(at: Column, kind_no: int, word: Column, token: Column, start: Column, end: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(kind_no).alias("kind_no"), F.lower(word).alias("word"), token.alias("token"),
                        start.alias("start"), end.alias("end"))

    def checked(kind_no: int, kind: str) -> Column:
        led = F.filter(_valid(text, kind), lambda m: m["before"].rlike(LEAD))
        return F.transform(led, lambda m: row(
            m["start"] - F.length(part(m["before"], LEAD, 2)), kind_no, part(m["before"], LEAD, 1), m["value"], m["start"], m["end"]
        ))

    others = F.transform(_matches(text, CONTEXT), lambda m: row(
        m["start"] + F.length(part(m["value"], r"^[^\x20\x09]+[\x20\x09]+")), len(FORMATS), part(m["value"], r"^[^\x20\x09]+"),
        part(m["value"], r"[\x20\x09]([^\x20\x09]+)$", 1),
        m["start"] + F.length(part(m["value"], r"^[^\x20\x09]+[\x20\x09]+[(\[\"'<]*")),
        m["end"] - F.length(part(m["value"], r"[.,;:!?)\]\"'>]*$")),
    ))
    # Of those that start at the same place the checked one comes first and counts.
    return _with(F.array_sort(F.concat(*[checked(k, kind) for k, kind in enumerate(FORMATS)], others)), lambda rows: F.filter(
        rows, lambda m, i: (i == 0) | (F.get(rows, i - 1)["at"] != m["at"])
    ))


def _seen(docs: DataFrame) -> DataFrame:
    """The instances of all texts, one per row, each with the digest of its text."""
    # The arrays are complete before they are unfolded, so a text is searched once and not for every instance.
    text = whole_text("text")
    whole = docs.select(F.sha2(text, 256).alias("__text"), _instances(text).alias("instances"))
    return saved(whole.select("__text", F.explode("instances").alias("met")).select("__text", "met.*"))


def _contexts(seen: DataFrame) -> DataFrame:
    kinds = F.array(*map(F.lit, FORMATS))
    graph = saved(seen.groupBy(F.col("word").alias("pattern"), "token", F.get(kinds, F.col("kind_no")).alias("known")).count())
    trusted = graph.where("known is not null").select("token", F.col("known").alias("kind"), F.lit(1.0).alias("trust")).distinct()
    for _ in range(GENERATIONS):
        support = graph.join(trusted, "token").groupBy("pattern", "kind").agg(F.sum("count").alias("support"))
        patterns = support.where(F.col("support") >= MIN_SEEDS).select("pattern", "kind")
        edges = graph.join(patterns, "pattern").join(trusted, ["token", "kind"], "left")
        sure = F.when(F.col("known").isNotNull(), (F.col("known") == F.col("kind")).cast("double")).otherwise(F.col("trust"))
        belief = saved(edges.select("pattern", "kind", "token", "known", sure.alias("sure"), F.coalesce(sure, F.lit(0.0)).alias("belief")))
        for _ in range(ROUNDS):
            good = belief.groupBy("pattern", "kind").agg(F.avg("belief").alias("good"))
            heard = belief.join(good, ["pattern", "kind"]).groupBy("token", "kind").agg(F.avg("good").alias("heard"))
            belief = belief.drop("heard").join(heard, ["token", "kind"]).select(
                "pattern", "kind", "token", "known", "sure", F.coalesce("sure", FADING * F.col("heard")).alias("belief"), "heard"
            )
        belief = saved(belief)
        found = belief.where(F.col("known").isNull() & (F.col("heard") >= MIN_BELIEF))
        trusted = trusted.where("trust = 1").union(found.groupBy("token", "kind").agg(F.max("heard").alias("trust")))
    good = belief.groupBy("pattern", "kind").agg(F.avg("belief").alias("good"))
    return saved(good.where(F.col("good") >= MIN_BELIEF).select("pattern", "kind"))


def context_table(docs: DataFrame) -> DataFrame:
    """``(pattern, kind)``: lower-case words after which an identifier of that kind is expected."""
    return _contexts(_seen(docs))


def learn_contexts(docs: DataFrame) -> dict[str, list[str]]:
    """The rows of ``context_table`` by kind, for looking at them."""
    learned: dict[str, list[str]] = {}
    for row in context_table(docs).orderBy("kind", "pattern").collect():
        learned.setdefault(row["kind"], []).append(row["pattern"])
    return learned


def find_personal_data(docs: DataFrame, contexts: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``: ``array<struct<start, kind_no, end>>`` by start, then kind.

    ``base_spans`` are the matches with a checked format, ``spans`` also has
    what the ``contexts`` (see ``context_table``) add outside of them. Ends are exclusive;
    ``kind_no`` is the place in ``FORMATS``. Null and empty texts have none.
    Each row counts for itself. Columns with these names are replaced.
    """
    seen = _seen(docs)
    contexts = _contexts(seen) if contexts is None else contexts
    text = whole_text("text")
    base = F.array_sort(F.concat(*[_spans(text, kind) for kind in FORMATS]))
    found = without(docs, "base_spans", "spans").withColumn("base_spans", base)
    if contexts.isEmpty():
        return found.withColumn("spans", F.col("base_spans"))
    # The finds depend on the text alone, so its digest leads them back to every row that has it.
    digest = F.sha2(text, 256).alias("__text")
    kind_no = (F.array_position(F.array(*map(F.lit, FORMATS)), F.col("kind")) - 1).cast("int")
    more = saved(
        seen.where(F.col("kind_no") == len(FORMATS)).drop("kind_no")
        .join(contexts, F.col("word") == F.col("pattern"))
        .groupBy("__text")
        .agg(F.collect_set(F.struct("start", kind_no.alias("kind_no"), "end")).alias("__more"))
    )
    outside = F.filter(
        "__more", lambda s: ~F.exists("base_spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    )
    spans = F.when(F.col("__more").isNull(), F.col("base_spans")).otherwise(F.array_sort(F.concat("base_spans", outside)))
    return found.withColumn("__text", digest).join(more, "__text", "left").withColumn("spans", spans).drop("__text", "__more")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of checked matches of each kind, their digest, and the list of all spans."""
    found = find_personal_data(docs)
    kinds = F.transform("base_spans", lambda s: s["kind_no"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
        for k, kind in enumerate(FORMATS)
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
