"""Id-mapping changelogs, the tables they describe, and lookup joins against them.

A mapping changelog is a topic whose key is a CSP2 id (4 bytes, big-endian)
and whose value is the canonical id as UTF-8 text, or null to delete the key.
Reducing it gives the current mapping table; replaying it in time order gives
the mapping in force at any instant.

Lookups are inner equi-joins: a fact whose id has no mapping is dropped. A
mapping side is broadcast only after its row count has been checked against a
bound; beyond the bound the join is left to a shuffle join, where adaptive
execution splits partitions of hot fact keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ampline.functions import wire
from ampline.operators import records
from ampline.sources.archive import distinct_records

# Bounds under which a mapping side is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_TEXT_BYTES = 256 << 20


def decode_mapping_log(log: DataFrame, mapping: str, distinct: bool = True) -> DataFrame:
    """Changelog records as ``mapping, topic, partition, offset, record_time, csp2_id, our_id, is_delete``.

    ``csp2_id`` is null for null keys and keys that are not 4 bytes long.
    One row per record, unless ``distinct`` is off: :func:`latest_by_key`
    and :func:`validity_intervals` give the same result with or without
    archive copies, so they skip that shuffle.
    """
    decoded = log.select(
        F.lit(mapping).alias("mapping"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("record_time"),
        wire.int32_from_be_bytes(F.col("key")).alias("csp2_id"),
        wire.utf8_text(F.col("value")).alias("our_id"),
        F.col("value").isNull().alias("is_delete"),
    )
    return distinct_records(decoded) if distinct else decoded


def latest_by_key(changes: DataFrame) -> DataFrame:
    """Reduce decoded changelog records to the live table ``mapping, csp2_id, our_id``.

    Per id the record with the highest offset wins (partition breaks ties,
    as a key stays in one partition); if it is a delete the id is absent.
    Records without a usable key are skipped. Partial aggregation keeps this
    one small shuffle however the ids are skewed.
    """
    latest = (
        changes.where(F.col("csp2_id").isNotNull())
        .groupBy("mapping", "csp2_id")
        .agg(F.max_by(F.struct("our_id", "is_delete"), F.struct("offset", "partition")).alias("last"))
    )
    return latest.where(~F.col("last.is_delete")).select("mapping", "csp2_id", F.col("last.our_id").alias("our_id"))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if its rows and the bytes of its texts are within bounds, else unchanged.

    Both are counted exactly, so the bounds are proven before anything is shipped to
    executors; a larger side falls back to a shuffle join.
    """
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if f.dataType.typeName() == "string"]
    text_bytes = F.coalesce(F.sum(sum(texts, F.lit(0)).cast("long")), F.lit(0))
    n, size = df.agg(F.count("*"), text_bytes).first()
    return F.broadcast(df) if n <= max_rows and size <= BROADCAST_MAX_TEXT_BYTES else df


def lookup(
    facts: DataFrame,
    mapping: DataFrame,
    fact_id: str,
    out_col: str,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Inner join that replaces ``facts[fact_id]`` by the mapped ``our_id`` in ``out_col``.

    ``mapping`` has ``csp2_id, our_id``. Facts with a null or unmapped id are
    dropped.
    """
    side = bounded_broadcast(
        mapping.select(F.col("csp2_id").alias("_map_id"), F.col("our_id").alias("_map_value")), max_broadcast_rows
    )
    joined = facts.join(side, facts[fact_id] == side["_map_id"], "inner")
    return joined.drop("_map_id").withColumnRenamed("_map_value", out_col)


# Length of the time blocks that split an id's changes for ordered windows.
DEFAULT_BLOCK_MS = 86_400_000


def validity_intervals(changes: DataFrame, block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Turn decoded changes into intervals ``csp2_id, valid_from, valid_to, our_id, is_delete``.

    Changes of an id are ordered by record time, then offset. Each holds from
    its own time until the next change's time (null: open-ended). Of several
    changes at the same instant only the last holds, as the earlier ones get
    empty intervals.

    The next change is found without gathering an id's whole history in one
    task: changes are cut into time blocks of ``block_ms``; inside a block a
    window gives the next change, and the last change of a block takes the
    first time of the id's next non-empty block, from a table with one row
    per id and block.
    """
    order = ("record_time", "offset", "partition")
    blocked = changes.where(F.col("csp2_id").isNotNull()).select(
        "csp2_id",
        "record_time",
        "offset",
        "partition",
        "our_id",
        "is_delete",
        F.floor(F.unix_millis(F.col("record_time")) / F.lit(block_ms)).alias("_block"),
    )
    starts = blocked.groupBy("csp2_id", "_block").agg(F.min("record_time").alias("_start"))
    following = starts.select(
        "csp2_id", "_block", F.lead("_start").over(Window.partitionBy("csp2_id").orderBy("_block")).alias("_next_start")
    )
    inside = Window.partitionBy("csp2_id", "_block").orderBy(*order)
    return (
        blocked.join(following, ["csp2_id", "_block"])
        .select(
            "csp2_id",
            F.col("record_time").alias("valid_from"),
            F.coalesce(F.lead("record_time").over(inside), F.col("_next_start")).alias("valid_to"),
            "our_id",
            "is_delete",
        )
        .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    )


def lookup_as_of(
    facts: DataFrame,
    intervals: DataFrame,
    fact_id: str,
    fact_time: str,
    out_col: str,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    keep_unmapped: bool = False,
) -> DataFrame:
    """Join each fact to the mapping in force at its time; drop it when none is, or a delete is.

    With ``keep_unmapped``, such a fact stays, with a null in ``out_col``.

    The change at or before the fact's time holds for it (a change at the
    same instant counts as earlier). Later changes never revise a fact. This
    is an equi-join on the id with a range condition on time: each fact
    matches at most one interval, so no pairs multiply.
    """
    side = bounded_broadcast(
        intervals.select(
            F.col("csp2_id").alias("_iv_id"),
            F.col("valid_from").alias("_iv_from"),
            F.col("valid_to").alias("_iv_to"),
            F.col("our_id").alias("_iv_value"),
            F.col("is_delete").alias("_iv_delete"),
        ),
        max_broadcast_rows,
    )
    t = facts[fact_time]
    cond = (
        (facts[fact_id] == side["_iv_id"])
        & (side["_iv_from"] <= t)
        & (side["_iv_to"].isNull() | (t < side["_iv_to"]))
    )
    if keep_unmapped:
        joined = facts.join(side, cond, "left")  # a delete has no value
    else:
        joined = facts.join(side, cond, "inner").where(~F.col("_iv_delete"))
    return joined.drop("_iv_id", "_iv_from", "_iv_to", "_iv_delete").withColumnRenamed("_iv_value", out_col)


def mapping_records(table: DataFrame, topic: str) -> DataFrame:
    """Mapping-table rows as changelog records ``topic, key, value, csp2_id``.

    The copier's steps: the row becomes the value, ``csp2_id`` becomes the
    key, the value is narrowed to ``our_id``; then the key is written as 4
    big-endian bytes and the value as UTF-8 text, a null ``our_id`` giving a
    delete (null value). Rows whose id does not fit 32 bits are left out;
    see :func:`out_of_range_ids`.
    """
    fits = F.col("csp2_id").between(F.lit(wire.INT32_MIN), F.lit(wire.INT32_MAX))
    rows = table.where(fits).select("csp2_id", "our_id")
    shaped = records.extract_value_field(
        records.extract_key_field(records.value_to_key(records.rows_as_records(rows, topic), ["csp2_id"]), "csp2_id"),
        "our_id",
    )
    return shaped.select(
        "topic",
        wire.int32_to_be_bytes(F.col("key")).alias("key"),
        wire.utf8_bytes(F.col("value")).alias("value"),
        F.col("key").alias("csp2_id"),
    )


def out_of_range_ids(table: DataFrame) -> DataFrame:
    """Mapping-table rows whose id cannot be written as a 4-byte key."""
    return table.where(~F.col("csp2_id").between(F.lit(wire.INT32_MIN), F.lit(wire.INT32_MAX)))


