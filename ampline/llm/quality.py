"""Text quality by voting of the nearest labelled documents in a latent space.

Character bigrams of a bounded sample of labelled documents are reduced to a
few latent dimensions (a truncated singular value decomposition). The labelled
vectors are broadcast. Every document is compared with all of them in blocks of
cosine products, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024  # of the hashed bigram counts
REPEATS_WEIGHT = 3.0  # of the share of repeated words, next to bigrams of length one
BLOCK_BYTES = 1 << 18  # of text, whose bigrams are counted together


def _symbols() -> np.ndarray:
    """64 kinds of bytes: letters without case, upper case, digits, white space, each punctuation mark, the rest."""
    kinds = np.full(256, 63, np.int64)
    kinds[ord("a") : ord("z") + 1] = np.arange(26)
    kinds[ord("A") : ord("Z") + 1] = 26
    kinds[ord("0") : ord("9") + 1] = 27
    kinds[[ord(c) for c in " \n"]] = 28, 29
    kinds[[b for b in range(33, 127) if not chr(b).isalnum()]] = np.arange(30, 62)
    kinds[128:] = 62
    return kinds


SYMBOLS = _symbols()


class Model(NamedTuple):
    """Latent axes (features x latent), unit vectors of the labelled documents, and their labels."""

    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def bigram_counts(texts: list[str]) -> np.ndarray:
    """Hashed counts of the character bigrams of each whole text."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    begin = 0
    data = [t.encode() for t in texts]
    while begin < len(data):
        end, size = begin, 0
        while end < len(data) and (end == begin or size + len(data[end]) <= BLOCK_BYTES) and end - begin < 256:
            size += len(data[end])
            end += 1
        part = data[begin:end]
        kinds = SYMBOLS[np.frombuffer(b"\n".join(part), np.uint8)]
        codes = (kinds[:-1] * 64 + kinds[1:]) * 0x9E3779B1 >> 20 & DIMENSIONS - 1
        sizes = np.array([len(d) for d in part])
        rows = np.repeat(np.arange(len(part)), sizes + 1)[: len(kinds)]
        # A pair of characters of two texts is no bigram.
        inside = rows[:-1] == rows[1:]
        inside[np.cumsum(sizes + 1)[:-1] - 2] &= sizes[:-1] == 0
        counts = np.bincount(rows[1:][inside] * DIMENSIONS + codes[inside], minlength=len(part) * DIMENSIONS)
        out[begin:end] = counts.reshape(len(part), DIMENSIONS)
        begin = end
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _repeats(text: str) -> float:
    """The share of words that repeat the word before them."""
    words = text.split()
    return sum(map(eq, words, words[1:])) / len(words) if words else 0.0


def features(texts: list[str]) -> np.ndarray:
    """A unit vector for each text: its bigrams, and how much it repeats words. Zero for a text without bigrams."""
    bigrams = _unit(np.log1p(bigram_counts(texts)))
    repeats = np.fromiter(map(_repeats, texts), np.float32, len(texts))
    return _unit(np.column_stack([bigrams, REPEATS_WEIGHT * repeats]).astype(np.float32))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 3000, latent: int = 48) -> Model:
    """Fits on at most ``sample`` labelled documents, chosen by a hash of ``doc_id``.

    ``labels`` holds ``doc_id`` and a label of 0 or 1; other rows are left out.
    The driver gets one vector for each document of the sample.
    """

    @F.arrow_udf("binary")
    def vector(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in features([t or "" for t in texts.to_pylist()])], pa.binary())

    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "label", vector(F.col("text")).alias("vector"))
        .orderBy("doc_id")
        .limit(sample)
        .toArrow()
    )
    labelled = np.array(rows["label"].to_pylist(), np.float32)
    vectors = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.float32).reshape(-1, DIMENSIONS + 1)
    _, axes = np.linalg.eigh(vectors.T @ vectors)
    axes = axes[:, ::-1][:, :latent].astype(np.float32)
    return Model(axes, _unit(vectors @ axes).astype(np.float32), labelled)


def votes(model: Model, texts: list[str], neighbours: int = 15) -> np.ndarray:
    """The share of label 1 among the nearest labelled documents, weighted by cosine similarity.

    A text without bigrams gets the share among all labelled documents, and 0.5
    without any.
    """
    share = float(model.labels.mean()) if len(model.labels) else 0.5
    out = np.full(len(texts), share)
    k = min(neighbours, len(model.labels))
    for begin in range(0, len(texts), 512) if k else ():
        rows = slice(begin, begin + 512)
        latent = _unit(features(texts[rows]) @ model.axes)
        cosine = latent @ model.vectors.T
        nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 0).astype(np.float64)
        total = weight.sum(1)
        known = total > 0
        out[rows][known] = (weight * model.labels[nearest]).sum(1)[known] / total[known]
    return np.clip(out, 0, 1)


def quality_score(docs: DataFrame, model: Model) -> Column:
    """The score of the whole ``text`` as a column (0 to 1; higher: label 1 is likelier)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(votes(shared.value, [t or "" for t in texts.to_pylist()]))

    return score(F.col("text"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def with_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on).

    Replaces columns of these names. Learns from labels of documents that are
    not held out. Null texts count as empty.
    """
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.withColumns({"held_out": held_out(F.col("doc_id")), "score": quality_score(docs, model)}).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def only_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the documents that score below ``threshold``; learns as :func:`with_quality` does."""
    return docs.where(quality_score(docs, fit(docs, labels.where(~held_out(F.col("doc_id"))))) >= threshold)
