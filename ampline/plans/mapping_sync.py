"""Bringing the mapping topics in line with their SQL tables, whatever has changed.

The incremental copy only sees ids above its mark. Here both sides are compared by
digests of id ranges, in two levels, like the branches and leaves of a tree. Only
ranges whose digests differ are read row by row, so updates, deletes and late rows
with low ids are found without comparing every row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ampline.functions import wire
from ampline.operators import lookups
from ampline.plans.mappings import MAPPINGS, TOPIC_PREFIX, mapping_changes
from ampline.session import materialize, scratch_path
from ampline.sources.archive import table_path
from ampline.sources.mapping_tables import read_mapping_table
from ampline.sources.sinks import TOPIC_PARTITIONS, write_topic

#: Ids in a range of each level.
RANGE_SIZES = (1 << 16, 1 << 8)
#: Differing ranges up to which they become a filter that reaches the scan.
MAX_FILTERED_RANGES = 16


def differing_ranges(left: DataFrame, right: DataFrame, size: int) -> DataFrame:
    """Numbers of the ranges of ``size`` ids in which two tables ``(csp2_id, our_id)`` are not the same."""
    sides = []
    for side in (left, right):
        row = F.xxhash64("csp2_id", "our_id")
        digest = F.count("*"), F.bit_xor(row), F.bit_xor(F.xxhash64(row, "our_id", "csp2_id"))
        part = F.floor(F.col("csp2_id") / size).alias("part")
        sides.append(side.groupBy(part).agg(F.struct(*digest).alias("digest")))
    both = sides[0].join(sides[1].withColumnRenamed("digest", "other"), "part", "full_outer")
    return both.where(~F.col("digest").eqNullSafe(F.col("other"))).select("part")


def within_ranges(rows: DataFrame, parts: DataFrame, size: int) -> DataFrame:
    """The rows whose id lies in one of the ranges."""
    some = [r.part for r in parts.limit(MAX_FILTERED_RANGES + 1).collect()]
    if len(some) > MAX_FILTERED_RANGES:
        return rows.join(parts, F.floor(F.col("csp2_id") / size) == F.col("part"), "left_semi")
    ranges: list[Column] = [F.col("csp2_id").between(p * size, (p + 1) * size - 1) for p in some]
    return rows.where(reduce(Column.__or__, ranges, F.lit(False)))


def changed_ids(table: DataFrame, log: DataFrame) -> DataFrame:
    """``csp2_id, our_id, change`` of each id where a table and its changelog's current state differ.

    ``our_id`` is the table's, null for a delete.
    """
    for size in RANGE_SIZES:
        parts = materialize(differing_ranges(table, log, size), "differing-ranges")
        table, log = within_ranges(table, parts, size), within_ranges(log, parts, size)
    both = table.join(log.select("csp2_id", F.col("our_id").alias("logged")), "csp2_id", "full_outer")
    change = F.when(F.col("our_id").isNull(), "delete").when(F.col("logged").isNull(), "insert").otherwise("update")
    return both.where(~F.col("our_id").eqNullSafe(F.col("logged"))).select("csp2_id", "our_id", change.alias("change"))


def sync_records(changes: DataFrame, log: DataFrame, topic: str) -> DataFrame:
    """The changes as records that continue the topic's partitions, in envelope form with ``change``.

    An id stays in its partition. Offsets are counted in blocks of ids, so no task
    numbers a whole partition.
    """
    homes = log.where("csp2_id is not null").groupBy("csp2_id").agg(F.max_by("partition", "offset").alias("home"))
    ends = log.groupBy("partition").agg(F.max("offset").alias("end"))
    partition = F.coalesce("home", F.pmod(F.xxhash64("csp2_id"), F.lit(TOPIC_PARTITIONS)).cast("int"))
    rows = changes.join(homes, "csp2_id", "left").withColumn("partition", partition)
    rows = materialize(rows.withColumn("block", F.floor(F.col("csp2_id") / RANGE_SIZES[0])), "changed-ids")
    before = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("partition", "block").count()
    blocks = blocks.select("partition", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    place = F.row_number().over(Window.partitionBy("partition", "block").orderBy("csp2_id"))
    numbered = rows.join(blocks, ["partition", "block"]).join(ends, "partition", "left")
    return numbered.select(
        wire.int32_to_be_bytes(F.col("csp2_id")).alias("key"),
        wire.utf8_bytes(F.col("our_id")).alias("value"),
        F.lit(topic).alias("topic"),
        "partition",
        (F.coalesce("end", F.lit(-1)) + F.col("earlier") + place).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        "change",
    )


def run_mapping_sync(spark: SparkSession, data_dir: str, topics_dir: str, out_dir: str) -> DataFrame:
    """Append what the changelogs in ``topics_dir`` lack to those in ``out_dir``; returns the records.

    Both are usually the same folder. A topic's records are added all at once or not
    at all, and a repeated run only finds what is still missing. Table rows whose id
    doesn't fit the topics' 32-bit keys go to ``out_dir/quarantine``.
    """
    written = []
    for mapping, log_name, table_name in MAPPINGS:
        table = read_mapping_table(spark, data_dir, table_name)
        lookups.out_of_range_ids(table).write.mode("overwrite").parquet(f"{out_dir}/quarantine/{table_name}")
        fits = F.col("csp2_id").between(wire.INT32_MIN, wire.INT32_MAX)
        log = mapping_changes(spark, topics_dir, mapping, distinct=False)
        current = materialize(lookups.latest_by_key(log), "current-mapping")  # each level reads it again
        changes = changed_ids(table.where(fits & F.col("our_id").isNotNull()), current)
        records = materialize(sync_records(changes, log, TOPIC_PREFIX + table_name), "mapping-sync")
        write_topic(records.drop("change"), table_path(out_dir, log_name))
        written.append(records)
    return written[0].unionByName(written[1])


def sync_mapping_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that bring both mapping topics in line with their SQL tables, written to a folder of their own."""
    records = run_mapping_sync(spark, data_dir, data_dir, scratch_path(spark, "mapping-sync"))
    return records.select("topic", "key", "value", "partition", "offset", "change")
