"""Training-data jobs over a data folder that holds ``<table>.parquet`` inputs.

Tokenizer files are looked up in ``tokenizer_dir``, by default the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampline.llm import (
    byte_bpe,
    curve_search,
    decontamination,
    exact_copies,
    line_chunks,
    personal_data,
    quality,
    simhash,
    source_divergence,
    token_counts,
    url_filter,
    web_archive,
)
from ampline.sources.archive import table_path

#: Hosts and paths with a fixed verdict; the longest that fits decides.
URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, _tokenizer("byte_bpe_50k.json", tokenizer_dir)).drop("text")


def document_token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text decoded from them."""
    docs = _table(spark, data_dir, "documents")
    return byte_bpe.round_trip_digests(docs, _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizer_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and predicted label of each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.with_quality(docs, _table(spark, data_dir, "labels")).drop("text")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of several lines that occur earlier in the collection."""
    return line_chunks.without_repeated_chunks(_table(spark, data_dir, "documents"))


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, and how much of each item matches."""
    return decontamination.benchmark_matches(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.fingerprint_report(_table(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages as WARC records on shared storage, and what the records say when read back."""
    return web_archive.archive_round_trip(_table(spark, data_dir, "pages"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal identifiers in each document: counts by kind, and all spans."""
    return personal_data.span_report(_table(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, and by which rule."""
    return url_filter.judge(_table(spark, data_dir, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return curve_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), top=20)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, where the newer half of the ids comes as a new batch to the older half."""
    docs = _table(spark, data_dir, "documents")
    first, last = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = ((first or 0) + (last or 0)) // 2
    return exact_copies.copy_report(docs, is_new=F.col("doc_id") > middle)


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which terms set each source apart."""
    return source_divergence.divergence(_table(spark, data_dir, "documents"))
