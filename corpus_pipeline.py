"""Prepares a document corpus for language-model training, from raw documents to packed sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of the source tables. ``run`` writes each stage's result to the
cluster's checkpoint folder and reads it back, so a stage never recomputes
the ones before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from peerlens.llm import exact, mixing, packing, queries, simhash, toxicity
from peerlens.session import ship_package
from peerlens.sources.store import artifact_root


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove documents that the toxicity model rejects."""
    ship_package(spark)
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one of each group of texts that are equal without white space."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one of each group of documents with linked fingerprints."""
    ship_package(spark)
    return simhash.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take each source's share of the training words, in curriculum order."""
    return mixing.training_order(docs, queries.rotating_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    ship_package(spark)
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    folder = f"{artifact_root(spark, 'corpus')}/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
