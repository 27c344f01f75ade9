"""Cleaning a document collection for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
stage before it kept. ``sf_dir`` holds the tables that a stage needs besides the
documents (``labels``, ``benchmark``). ``run`` applies the stages to
``documents``; what each returns is written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampline.llm import byte_bpe, decontamination, line_chunks, quality, simhash
from ampline.session import materialize
from ampline.sources.archive import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality.only_good(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of several lines that occur in earlier documents; ``n_chars`` follows the text."""
    cleaned = line_chunks.without_repeated_chunks(docs, counter=None)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints differ in at most two bits."""
    return simhash.without_near_duplicates(docs, shingle=3, max_bits=2)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.without_benchmark_items(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of each text, from the vocabulary in the folder ``TOKENIZER_DIR``."""
    return byte_bpe.with_token_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_quality),
    ("repeated passages", remove_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that all stages keep, with their token ids."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
