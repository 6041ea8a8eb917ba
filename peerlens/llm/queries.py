"""Ready-to-run corpus jobs: each takes the session and the folder that holds the tables as ``<name>.parquet``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlens.llm import exact, lines, mixing, packing, passages, pii, quality, simhash, token_files, toxicity, urls
from peerlens.session import ship_package
from peerlens.sources.store import artifact_root


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for toxicity; a third of the ids is held out of the labels for measuring."""
    docs, labels = _read(spark, base_dir, "documents"), _read(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it belongs to."""
    return simhash.near_duplicates(_read(spark, base_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the equal one that stays when copies are removed."""
    return exact.exact_duplicates(_read(spark, base_dir, "documents"))


def rotating_weights(docs: DataFrame) -> DataFrame:
    """``(source, weight, early, late)``: sources in code point order weigh 1, 2, 3, 1, ..., null last.

    Heavier sources become more frequent towards the end of training.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = docs.select("source").distinct().withColumn("weight", place % 3 + 1)
    return weighed.withColumns({"early": 4 - F.col("weight"), "late": F.col("weight")})


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the training mix takes of each document, sorted by when they are due."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix(docs, rotating_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "positions"
    )
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return packing.pack(_read(spark, base_dir, "documents"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places of all finds."""
    return pii.personal_data_report(spark.read.parquet(f"{base_dir}/documents.parquet"))


#: Hosts and sections that are blocked or allowed whatever their URLs look like otherwise.
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every page's URL, by the rule list or by what was mined from the pages it covers."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, together with the failure rate of its source."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "source")
    return quality.judge(quality.measure(docs).drop("text")).drop("source")


def repeated_passage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document how many passages repeat an earlier one, their characters, and where they are."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id").join(passages.passages_by_document(docs), "doc_id", "left")
    sizes = F.transform("passages", lambda p: p["end"] - p["start"])
    listed = F.transform("passages", lambda p: F.concat_ws(":", p["start"], p["end"]))
    return found.select(
        "doc_id",
        F.coalesce(F.size("passages"), F.lit(0)).cast("long").alias("n_passages"),
        F.coalesce(F.aggregate(sizes, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("removed_chars"),
        F.coalesce(F.array_join(listed, ","), F.lit("")).alias("passages"),
    )


def repeated_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document how many lines nearly repeat an earlier one, and which; lines count from 0."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    found = lines.repeated_lines(docs).groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("gone"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_repeated_lines"),
        F.coalesce(F.array_join(F.col("gone").cast("array<string>"), ","), F.lit("")).alias("repeated_lines"),
    )


def stored_token_ids(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token ids of all documents to files, and tell from the files where each document is and what it holds."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = f"{artifact_root(spark, 'tokens')}/{uuid.uuid4().hex}"
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    token_files.write_token_files(docs, folder, tokenizer_file, end_id)
    return token_files.read_documents(spark, folder)
