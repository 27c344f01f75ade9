"""Nearest neighbours by inner product, found along space-filling curves.

Vectors are projected to a few dimensions in several random ways. For each
projection, a shifted Hilbert curve puts them in an order in which near vectors
tend to be near. Each order is cut into ranges of equal size; a query is compared
with all vectors of its own range and of the ranges next to it, and the results
of all curves are merged. Ranges are a share of the data, so recall does not fall
as the data grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampline.session import materialize

BITS = 7  # of each projected dimension
DIMENSIONS = 8
GROUP = 8192  # vectors, and queries, that one comparison holds at most (on average)
SLACK = 1e-9  # by which a fast product may differ from the exact one, for vectors of length one


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places of integer points (rows) on the Hilbert curve through their cube, by Skilling's transform."""
    axes = [column.astype(np.int64) for column in points.T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            upper = axis >> level & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swap)
            if axis is not axes[0]:
                axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    fold = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        fold ^= np.where(axes[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros_like(fold)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ fold) >> level & 1)
    return key


def curve_keys(vectors: np.ndarray, curves: int, seed: int = 7) -> np.ndarray:
    """The place of each vector on each of several curves (vectors x curves)."""
    size = vectors.shape[1]
    random = np.random.default_rng(seed)
    directions = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    keys = []
    for _ in range(curves):
        axes = np.linalg.qr(random.normal(size=(size, min(size, DIMENSIONS))))[0]
        shift = random.uniform(-0.5, 0.5, axes.shape[1])
        # On these scales a random direction has a spread of one; five are covered.
        scaled = (directions @ axes * np.sqrt(size) + shift + 5) / 10
        cells = np.clip(scaled * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
        keys.append(hilbert_keys(cells, BITS))
    return np.stack(keys, axis=1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _usable(batch: pa.RecordBatch) -> tuple[list[int], list[np.ndarray]]:
    ids, vectors = [], []
    for vec_id, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        if vec_id is None or not values or None in values:
            continue
        vector = np.array(values, np.float64)
        if np.isfinite(vector).all() and vector.any():
            ids.append(vec_id)
            vectors.append(vector)
    return ids, vectors


def best(query_ids, queries, ids, vectors, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(position of the query, position of the vector, product)`` of the ``top`` vectors of each query.

    A fast matrix product selects; products of the selected pairs are then summed
    in one fixed order, so that equal vectors get equal products and ties go to
    the smaller id.
    """
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids] = -np.inf
    k = min(top, len(ids))
    slack = SLACK * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    least = np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k] - slack
    q, v = np.nonzero((rough >= least[:, None]) & (rough > -np.inf))
    exact = np.empty(len(q))
    for i in range(0, len(q), 1 << 15):
        part = slice(i, i + (1 << 15))
        exact[part] = (queries[q[part]] * vectors[v[part]]).sum(axis=1)
    order = np.lexsort((ids[v], -exact, q))
    q, v, exact = q[order], v[order], exact[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < top], v[rank < top], exact[rank < top]


def nearest(
    vectors: DataFrame, queries: DataFrame, top: int = 20, curves: int = 10, ranges: int = 16, reach: int = 1
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``top`` nearest vectors found for each query.

    Both tables hold ``(vec_id, embedding)``; vectors of another length than the most
    frequent one are left out. ``score`` is the inner product; ties go to the smaller
    id, and a query never finds its own id. Each of the ``curves`` orders is cut into
    ``ranges`` ranges, or fewer where a range would hold less than twice the vectors
    that are wanted, and a query looks ``reach`` ranges to either side. Vectors that are null, zero, or
    hold null or non-finite components take no part. Ids should be unique.
    """
    lengths = vectors.select(F.size("embedding").alias("n")).where("n > 0").groupBy("n").count()
    usual = lengths.orderBy(F.desc("count"), "n").first()
    length = usual["n"] if usual else 1

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = _usable(batch)
            keys = curve_keys(np.stack(found), curves) if found else np.zeros((0, curves), np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array([v.tobytes() for v in found], pa.binary()),
                    pa.array(list(keys), pa.list_(pa.int64())),
                ],
                ["vec_id", "vector", "keys"],
            )

    def placed(df: DataFrame) -> DataFrame:
        right_length = df.where((F.size("embedding") == length) | F.col("embedding").isNull())
        return right_length.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(
            locate, "vec_id long, vector binary, keys array<long>"
        )

    base = materialize(placed(vectors), "curve-places")
    rows = base.count()
    ranges = max(1, min(ranges, rows // (2 * top + 2)))
    columns = [F.col("keys")[c].cast("double").alias(f"k{c}") for c in range(curves)]
    shares = [i / ranges for i in range(1, ranges)]
    names = [f"k{c}" for c in range(curves)]
    cuts = base.select(*columns).approxQuantile(names, shares, 0.2 / ranges) if shares else [[]] * curves
    bounds = F.array(*[F.array(*[F.lit(x) for x in sorted(set(own))]).cast("array<double>") for own in cuts])
    own_range = F.size(F.filter(bounds[F.col("curve")], lambda cut: cut < F.col("key").cast("double")))
    slices = max(1, -(-rows // (ranges * GROUP)))
    query_slices = max(1, -(-rows * (2 * reach + 1) // (ranges * GROUP * 20)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def spread(df: DataFrame) -> DataFrame:
        located = df.select("vec_id", "vector", F.posexplode("keys").alias("curve", "key"))
        return located.select("curve", own_range.alias("range"), "vec_id", "vector")

    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    there = spread(base).withColumn("slice", part(slices)).withColumn("query_slice", every(query_slices))
    asked = (
        spread(placed(queries))
        .withColumn("range", F.explode(F.sequence(F.col("range") - reach, F.col("range") + reach)))
        .withColumn("query_slice", part(query_slices))
        .withColumn("slice", every(slices))
    )

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return FOUND.empty_table()
        query_ids, ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        queries, vectors = _matrix(left["vector"]), _matrix(right["vector"])
        tables = []
        for i in range(0, len(query_ids), 512):
            part = slice(i, i + 512)
            q, v, score = best(query_ids[part], queries[part], ids, vectors, top)
            tables.append(pa.Table.from_arrays([pa.array(query_ids[part][q]), pa.array(ids[v]), pa.array(score)], schema=FOUND))
        return pa.concat_tables(tables)

    group = ["curve", "range", "slice", "query_slice"]
    found = asked.groupBy(*group).cogroup(there.groupBy(*group)).applyInArrow(compare, "query_id long, vec_id long, score double")
    pairs = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = pairs.groupBy("query_id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score"))), 1, top).alias("best")
    )
    return ranked.select("query_id", F.posexplode("best").alias("at", "b")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "b.vec_id", "b.score"
    )


FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
