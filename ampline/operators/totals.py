"""Usage totals: transaction counts and kWh sums per customer and per station.

The dashboard keeps four running aggregates over the canonical topic. Here
they are one grouping-sets aggregation, so the topic is scanned once and
shuffled once; map-side partial aggregation means a hot customer costs one
partial row per task, not one row per transaction.

Customers are grouped by the record key (what the writers keyed the record
by), stations by the payload station. A null entity is skipped in its own
dimension only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CUSTOMER = "customer"
STATION = "charging_station"

# Offsets per block when running aggregates are split for parallelism.
DEFAULT_BLOCK_OFFSETS = 1 << 20


def usage_totals(records: DataFrame, customer_col: str = "key", station_col: str = "charging_station_id") -> DataFrame:
    """``dimension, entity_id, transaction_count, kwh_total`` for both dimensions in one pass.

    ``records`` are one row per record with ``kwh_charged`` (float); kWh is
    summed as double, so each float widens exactly.
    """
    grouped = records.select(
        F.col(customer_col).alias("_customer"),
        F.col(station_col).alias("_station"),
        F.col("kwh_charged").cast("double").alias("_kwh"),
    ).groupingSets([["_customer"], ["_station"]], "_customer", "_station")
    agg = grouped.agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("_kwh").alias("kwh_total"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id is 1 when only the customer is grouped, 2 when only the station is.
    shaped = agg.select(
        F.when(F.col("_gid") == 1, F.lit(CUSTOMER)).otherwise(F.lit(STATION)).alias("dimension"),
        F.when(F.col("_gid") == 1, F.col("_customer")).otherwise(F.col("_station")).alias("entity_id"),
        "transaction_count",
        F.coalesce(F.col("kwh_total"), F.lit(0.0)).alias("kwh_total"),
    )
    return shaped.where(F.col("entity_id").isNotNull())


def totals_by(records: DataFrame, entity_col: str, out_col: str) -> DataFrame:
    """Count and kWh sum for one dimension, nulls left out."""
    return (
        records.where(F.col(entity_col).isNotNull())
        .groupBy(F.col(entity_col).alias(out_col))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum(F.col("kwh_charged").cast("double")).alias("kwh_total"),
        )
    )


def entity_rows(records: DataFrame, customer_col: str = "key", station_col: str = "charging_station_id") -> DataFrame:
    """One row per (record, dimension) with a non-null entity: ``dimension, entity_id`` plus the record's columns."""
    pairs = F.array(
        F.struct(F.lit(CUSTOMER).alias("dimension"), F.col(customer_col).alias("entity_id")),
        F.struct(F.lit(STATION).alias("dimension"), F.col(station_col).alias("entity_id")),
    )
    return records.select("*", F.inline(pairs)).where(F.col("entity_id").isNotNull())


def running_totals(
    rows: DataFrame,
    group_cols: list[str],
    order_cols: tuple[str, str] = ("partition", "offset"),
    block_offsets: int = DEFAULT_BLOCK_OFFSETS,
) -> DataFrame:
    """Add ``running_count`` and ``running_kwh``: totals of the group up to and including each row.

    Rows are ordered by ``(partition, offset)``. A single window per group
    would put every row of a hot customer in one task, so the order is cut
    into blocks of ``block_offsets`` offsets: each block's count and sum is
    aggregated, prefix sums run over the (few) blocks of a group, and the
    running total inside a block comes from a window bounded by the block.
    """
    part_col, off_col = order_cols
    block = F.floor(F.col(off_col) / F.lit(block_offsets)).alias("_block")
    with_block = rows.select("*", block, F.col("kwh_charged").cast("double").alias("_kwh"))
    block_keys = [*group_cols, part_col, "_block"]

    blocks = with_block.groupBy(*block_keys).agg(F.count(F.lit(1)).alias("_n"), F.sum("_kwh").alias("_s"))
    before = Window.partitionBy(*group_cols).orderBy(part_col, "_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select(
        *block_keys,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_prev_n"),
        F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_prev_s"),
    )

    inside = Window.partitionBy(*block_keys).orderBy(off_col).rowsBetween(Window.unboundedPreceding, 0)
    joined = with_block.join(prefix, block_keys, "inner")
    return joined.select(
        *rows.columns,
        (F.col("_prev_n") + F.count(F.lit(1)).over(inside)).alias("running_count"),
        (F.col("_prev_s") + F.sum("_kwh").over(inside)).alias("running_kwh"),
    )


def merge_totals(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Add batch totals into stored totals (both ``dimension, entity_id, transaction_count, kwh_total``).

    Keys in both are summed, new keys inserted and untouched keys kept.
    """
    s = stored.select(
        "dimension", "entity_id", F.col("transaction_count").alias("_sc"), F.col("kwh_total").alias("_sk")
    )
    b = batch.select(
        "dimension", "entity_id", F.col("transaction_count").alias("_bc"), F.col("kwh_total").alias("_bk")
    )
    merged = s.join(b, ["dimension", "entity_id"], "full_outer")
    return merged.select(
        "dimension",
        "entity_id",
        (F.coalesce(F.col("_sc"), F.lit(0)) + F.coalesce(F.col("_bc"), F.lit(0))).alias("transaction_count"),
        (F.coalesce(F.col("_sk"), F.lit(0.0)) + F.coalesce(F.col("_bk"), F.lit(0.0))).alias("kwh_total"),
    )
