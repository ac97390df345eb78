"""Cleans a folder's documents for training and encodes them, stage by stage.

Every stage is written as a Parquet table before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus.llm import byte_bpe, queries, secret_scan, set_join, suffix_matches, toxicity
from cumulus.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out toxic documents; the classifier learns from the labelled ones."""
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, queries.table(spark, folder, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return set_join.one_of_each_group(docs)


def drop_benchmark_overlap(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    return suffix_matches.without_matches(docs, queries.table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts."""
    return secret_scan.redacted(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text."""
    return byte_bpe.encode(docs, byte_bpe.Codec(queries.rank_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_overlap", drop_benchmark_overlap),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = queries.table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
