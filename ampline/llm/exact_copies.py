"""Exact copies of texts, found without comparing a new batch with everything stored.

Documents that are already stored form an immutable snapshot. For its texts'
digests a static binary-fuse filter is built once: about nine bits a text, dealt
into many small filters by digest. A new batch is first grouped by itself, then
its digests are screened by the filters. Only those that pass, the copies and one
in 256 of the others, are looked up among the snapshot's digests. In the end, the
texts themselves decide: rows whose digests repeat are grouped by their bytes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ampline.session import materialize

#: Digests in one filter, on average.
KEYS_PER_FILTER = 4000
#: Repeated digests that are sent to all tasks at most, as 8 bytes each; more of them are joined by a shuffle.
MAX_SENT_DIGESTS = 2_000_000
#: A group of copies with more than this share of all rows is joined on its own; there can't be more than its inverse.
HOT_SHARE = 1 / 500

FILTER = "struct<seed:int,length:int,segments:int,bytes:array<tinyint>>"


def build_filter(first: np.ndarray, second: np.ndarray) -> dict:
    """A binary-fuse filter of distinct keys, each given as two 64-bit hashes.

    A key has one byte in each of three segments in a row, and the three add up
    (by exclusive or) to its fingerprint. Keys that are alone on some byte are put
    aside first, which frees others; bytes are then set in the opposite order.
    """
    n = len(first)
    length = 1 << max(2, min(14, int(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
    room = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2))) * n
    for seed in range(64):
        segments = max(1, math.ceil(room / length)) + seed // 8
        places = np.stack(filter_places(first, second, seed, length, segments))
        owners = np.zeros((segments + 2) * length, np.int64)
        count = np.bincount(places.ravel(), minlength=len(owners))
        for row in places:
            np.bitwise_xor.at(owners, row, np.arange(n))
        order, alone = [], np.flatnonzero(count == 1)
        while alone.size:
            keys, at = np.unique(owners[alone], return_index=True)
            order.append((keys, alone[at]))
            for row in places[:, keys]:
                np.subtract.at(count, row, 1)
                np.bitwise_xor.at(owners, row, keys)
            touched = np.unique(places[:, keys])
            alone = touched[count[touched] == 1]
        if sum(len(keys) for keys, _ in order) == n:
            table = np.zeros(len(owners), np.uint8)
            for keys, own in reversed(order):
                table[own] = (second[keys] & 255).astype(np.uint8) ^ np.bitwise_xor.reduce(table[places[:, keys]])
            return {"seed": seed, "length": length, "segments": segments, "bytes": table.view(np.int8)}
    raise ValueError("keys are not distinct")


def filter_places(first: np.ndarray, second: np.ndarray, seed: int, length: int, segments: int) -> list[np.ndarray]:
    """The bytes of each key; :func:`may_hold` finds the same ones."""
    mixed = (first ^ (second >> np.uint64(seed))).astype(np.uint64)
    segment = ((mixed >> np.uint64(44)) * np.uint64(segments) >> np.uint64(20)).astype(np.int64)
    return [(segment + i) * length + (mixed >> np.uint64(14 * i) & np.uint64(length - 1)).astype(np.int64) for i in range(3)]


def may_hold(found: str, first: str, second: str) -> Column:
    """Whether a filter column may hold a key: always true for its own keys, and for one in 256 of the others."""
    mixed = f"({first} ^ shiftrightunsigned({second}, {found}.seed))"
    segment = f"shiftrightunsigned(shiftrightunsigned({mixed}, 44) * {found}.segments, 20)"
    parts = [
        f"get({found}.bytes, cast(({segment} + {i}) * {found}.length + (shiftrightunsigned({mixed}, {14 * i}) & ({found}.length - 1)) as int))"
        for i in range(3)
    ]
    return F.expr(f"(({' ^ '.join(parts)}) & 255) = ({second} & 255)")


def _filters_of(keys: pa.Array) -> pa.Array:
    rows = []
    for shard in keys:
        pairs = shard.values
        first, second = (pairs.field(i).to_numpy().view(np.uint64) for i in range(2))
        rows.append(build_filter(first, second))
    kinds = [("seed", pa.int32()), ("length", pa.int32()), ("segments", pa.int32()), ("bytes", pa.list_(pa.int8()))]
    return pa.array(rows, pa.struct(kinds))


def _shard(shards: int) -> Column:
    """The filter of a digest; independent of the bits that the filter uses."""
    return F.pmod(F.xxhash64("digest", F.lit(3)), F.lit(shards)).alias("shard")


def _with_hashes(digests: DataFrame) -> DataFrame:
    return digests.withColumns({"first": F.xxhash64("digest", F.lit(1)), "second": F.xxhash64("digest", F.lit(2))})


def snapshot_filters(digests: DataFrame, shards: int) -> DataFrame:
    """``(shard, filter)`` of the distinct digests of a snapshot."""
    keys = _with_hashes(digests).groupBy(_shard(shards)).agg(F.collect_list(F.struct("first", "second")).alias("keys"))
    return keys.select("shard", F.arrow_udf(_filters_of, FILTER)("keys").alias("filter"))


def _grouped(rows: DataFrame) -> DataFrame:
    """Size of each digest's group, and its row with the greatest id."""
    kept = F.coalesce(F.max_by("_row", "_id"), F.max("_row")).alias("keep_row")
    return rows.groupBy("digest").agg(F.count("*").alias("size"), F.max("_id").alias("keep_id"), kept)


def _merged(groups: DataFrame) -> DataFrame:
    kept = F.coalesce(F.max_by("keep_row", "keep_id"), F.max("keep_row")).alias("keep_row")
    return groups.groupBy("digest").agg(F.sum("size").alias("size"), F.max("keep_id").alias("keep_id"), kept)


def repeated_digests(rows: DataFrame) -> DataFrame:
    """Groups of rows ``(_row, _id, digest, _new)`` that share a digest, across the snapshot and the new batch."""
    stored = materialize(_grouped(rows.where("not _new")), "snapshot-digests")
    batch = materialize(_grouped(rows.where("_new")), "batch-digests")
    shards = stored.count() // KEYS_PER_FILTER + 1
    filters = materialize(snapshot_filters(stored.select("digest"), shards), "snapshot-filters")
    screened = _with_hashes(batch).withColumn("shard", _shard(shards)).join(filters, "shard")
    passed = materialize(screened.where(may_hold("filter", "first", "second")).select(batch.columns), "passed-digests")
    across = _merged(stored.join(passed.select("digest"), "digest", "left_semi").unionByName(passed)).where("size > 1")
    inside = stored.where("size > 1").unionByName(batch.where("size > 1"))
    return materialize(across.unionByName(inside.join(across, "digest", "left_anti")), "repeated-digests")


def _different_texts(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """Repeated digests under which the texts ``(digest, text)`` are not all the same, byte for byte.

    Each task groups its own texts first, so a text that a third of all rows hold is shuffled once per task.
    """
    codes = repeated.select(F.xxhash64("digest").alias("code"))
    codes = F.broadcast(codes) if repeated.count() <= MAX_SENT_DIGESTS else codes
    suspects = texts.join(codes, F.xxhash64("digest") == F.col("code"), "left_semi")
    variants = suspects.groupBy("digest", "text").count().groupBy("digest").count()
    return materialize(variants.where("count > 1").select("digest"), "different-texts")


def copy_report(
    docs: DataFrame, is_new: Column, text: str = "text", id_column: str = "doc_id", digest: Column | None = None
) -> DataFrame:
    """``id_column, keep_id, group_size, kept, text_sha256`` of every row: which one of its exact copies stays.

    ``is_new`` tells the rows of a new batch (true or null) from those of the
    snapshot. The row with the greatest id stays, wherever it is. Texts are equal
    if all bytes are; null counts as empty. Of repeated rows with one id, one stays;
    null ids come last. ``digest`` (binary, by default SHA-256) only finds the
    texts to compare. Other columns are not read.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(whole, 256)) if digest is None else digest
    read = docs.select(F.col(id_column).alias("_id"), digest.alias("digest"), whole.alias("text"), is_new.alias("_new"))
    rows = read.select(F.monotonically_increasing_id().alias("_row"), "_id", "digest", F.coalesce("_new", F.lit(True)).alias("_new"))
    rows = materialize(rows, "digests")
    groups = repeated_digests(rows)
    mixed = _different_texts(read.select("digest", "text"), groups)

    limit = F.lit(rows.count() * HOT_SHARE)
    hot = F.broadcast(groups.where(F.col("size") > limit))
    others = rows.join(hot, "digest", "left_anti").join(groups.where(F.col("size") <= limit), "digest", "left")
    found = rows.join(hot, "digest").unionByName(others)
    report = {
        id_column: F.col("_id"),
        "keep_id": F.when(F.col("size").isNull(), F.col("_id")).otherwise(F.col("keep_id")),
        "group_size": F.coalesce("size", F.lit(1)).cast("long"),
        "kept": F.coalesce(F.col("_row") == F.col("keep_row"), F.lit(True)),
        "text_sha256": F.lower(F.hex("digest")),
    }
    if mixed.isEmpty():
        return found.select(*[c.alias(name) for name, c in report.items()])
    # Digests that different texts share: these few rows are grouped by their texts.
    same = Window.partitionBy("digest", "text")
    apart = read.join(mixed, "digest", "left_semi").select(
        "_id",
        "digest",
        F.count("*").over(same).alias("size"),
        F.max("_id").over(same).alias("keep_id"),
        F.row_number().over(same.orderBy(F.desc_nulls_last("_id"))).alias("_row"),
        F.lit(1).alias("keep_row"),
    )
    found = found.join(mixed, "digest", "left_anti").select(apart.columns).unionByName(apart)
    return found.select(*[c.alias(name) for name, c in report.items()])
