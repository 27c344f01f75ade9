"""Jobs over topic archives as stored: scans, positions and data-quality audits.

These read the envelope columns only; payloads are compared as bytes and
never decoded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ampline.functions.units import utc_day_of_timestamp
from ampline.session import materialize
from ampline.sources.archive import after_positions, distinct_records, next_positions, read_archive

# Every topic archive of the pipeline.
ARCHIVES = ["csp1_feed", "csp2_feed", "transactions_feed", "customer_map_log", "station_map_log"]
FEEDS = ["csp1_feed", "csp2_feed", "transactions_feed"]

# Offsets per block for running maxima over a partition's offset order.
DEFAULT_BLOCK_OFFSETS = 1 << 20


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def scan_records(spark: SparkSession, data_dir: str, name: str, positions: DataFrame | None = None) -> DataFrame:
    """One archive, one row per record: ``topic, partition, offset, key, value, record_time``.

    With ``positions`` (``topic, partition, next_offset``) the scan resumes at
    the next unread offset of each partition; the filter reaches the scan.
    """
    env = after_positions(read_archive(spark, data_dir, name, spread=False), positions)
    rows = env.select("topic", "partition", "offset", "key", "value", F.col("timestamp").alias("record_time"))
    return distinct_records(rows)


def scan_feed_records(
    spark: SparkSession, data_dir: str, names: list[str] | None = None, positions: DataFrame | None = None
) -> DataFrame:
    """Every record of the given archives (all five by default) with its metadata, copies collapsed.

    ``positions`` resumes each partition at its stored next offset.
    """
    return _union([scan_records(spark, data_dir, n, positions) for n in (names or ARCHIVES)])


def resume_positions(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Next offset to read per topic partition, treating the archives as processed."""
    envs = [read_archive(spark, data_dir, n, spread=False).select("topic", "partition", "offset") for n in (names or FEEDS)]
    return next_positions(_union(envs))


def archive_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids stored in more than one row, and whether those rows differ in any other column."""
    position = ["topic", "partition", "offset"]
    stored = _union([read_archive(spark, data_dir, n, spread=False) for n in ARCHIVES])
    # Only positions are shuffled to find the repeated ones. As a table of known size, those are
    # broadcast while they are few, and only their rows are compared by all their bytes.
    twice = stored.groupBy(*position).agg(F.count("*").alias("rows")).where("rows > 1").select(*position)
    repeated = materialize(twice, "repeated-positions")
    same = [stored[c].eqNullSafe(repeated[c]) for c in position]
    variants = stored.join(repeated, same, "left_semi").groupBy(*position, "key", "value", "timestamp", "timestampType").count()
    return variants.groupBy(*position).agg(F.sum("count").alias("rows"), (F.count("*") > 1).alias("conflicting"))


def duplicate_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload bytes delivered at more than one offset of a feed (producer retries).

    Hashes tell which payloads may be repeated; only those are compared by their bytes.
    """
    position = ["topic", "partition", "offset"]
    stored = _union([read_archive(spark, data_dir, n, spread=False).select(*position, "value") for n in FEEDS])
    stored = stored.where(F.col("value").isNotNull()).withColumn("_hash", F.xxhash64("value"))
    hashes = distinct_records(stored.select(*position, "_hash")).groupBy("topic", "_hash").agg(F.count("*").alias("n"))
    # As a table of known size, the repeated hashes are broadcast while they are few.
    repeated = materialize(hashes.where("n > 1").select("topic", "_hash"), "repeated-payload-hashes")
    records = distinct_records(stored.join(repeated, ["topic", "_hash"], "left_semi").select(*position, "value"))
    grouped = records.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("partition", "offset")).alias("_first")
    )
    return grouped.where(F.col("copies") > 1).select(
        "topic",
        "value",
        "copies",
        F.col("_first.partition").alias("first_offset_partition"),
        F.col("_first.offset").alias("first_offset"),
    )


def lateness(records: DataFrame, block_offsets: int = DEFAULT_BLOCK_OFFSETS) -> DataFrame:
    """Add ``lateness_ms``: the greatest record time at earlier offsets of the partition minus this one, at least 0.

    A topic partition can hold a large share of a topic, so the running
    maximum is not one window over the partition: offsets are cut into
    blocks, a prefix maximum runs over the block maxima, and a window bounded
    by the block gives the maximum inside it.
    """
    ms = F.unix_millis(F.col("record_time"))
    with_block = records.select("*", ms.alias("_ms"), F.floor(F.col("offset") / F.lit(block_offsets)).alias("_block"))
    keys = ["topic", "partition", "_block"]
    blocks = with_block.groupBy(*keys).agg(F.max("_ms").alias("_block_max"))
    earlier_blocks = Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select(*keys, F.max("_block_max").over(earlier_blocks).alias("_prev_blocks"))
    earlier_rows = Window.partitionBy(*keys).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    joined = with_block.join(prefix, keys)
    prev = F.greatest(F.col("_prev_blocks"), F.max("_ms").over(earlier_rows))
    late = F.greatest(F.coalesce(prev - F.col("_ms"), F.lit(0)), F.lit(0))
    return joined.select(*records.columns, late.cast("bigint").alias("lateness_ms"))


def late_record_audit(spark: SparkSession, data_dir: str, block_offsets: int = DEFAULT_BLOCK_OFFSETS) -> DataFrame:
    """Per topic and UTC day of record time: records, late records, records over an hour late, worst lateness."""
    records = _union(
        [
            distinct_records(
                read_archive(spark, data_dir, n, spread=False).select(
                    "topic", "partition", "offset", F.col("timestamp").alias("record_time")
                )
            )
            for n in FEEDS
        ]
    )
    # The records feed both the block maxima and the in-block windows;
    # writing them once to shared storage reads the archives once.
    late = lateness(materialize(records, "late-record-rows"), block_offsets)
    return late.groupBy("topic", utc_day_of_timestamp(F.col("record_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lateness_ms") > 0, F.lit(1))).alias("late_records"),
        F.count(F.when(F.col("lateness_ms") > 3_600_000, F.lit(1))).alias("late_over_1h"),
        F.max("lateness_ms").alias("max_lateness_ms"),
    )


def partition_skew_report(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = ("transactions_feed", "customer_map_log")
) -> DataFrame:
    """Per topic partition: records, distinct and null keys, share of the topic, share of the top key."""
    records = _union(
        [distinct_records(read_archive(spark, data_dir, n, spread=False).select("topic", "partition", "offset", "key")) for n in names]
    )
    per_key = records.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("n"))
    per_part = per_key.groupBy("topic", "partition").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count("key").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.max(F.when(F.col("key").isNotNull(), F.col("n"))).alias("_top"),
    )
    # One row per topic partition, so the per-topic window is small.
    topic_records = F.sum("records").over(Window.partitionBy("topic"))
    return per_part.select(
        "topic",
        "partition",
        "records",
        "distinct_keys",
        "null_keys",
        (F.col("records") / topic_records).alias("share"),
        (F.col("_top") / F.col("records")).alias("top_key_share"),
    )


# The same results stated in SQL (DuckDB, tables registered as views under their names) for
# the jobs above; the tests compare each job with it.

_ALL_ARCHIVES_SQL = " UNION ALL ".join(f"SELECT * FROM {n}" for n in ARCHIVES)
_FEEDS_SQL = " UNION ALL ".join(f"SELECT * FROM {n}" for n in FEEDS)

SCAN_FEED_RECORDS_SQL = f"""
SELECT DISTINCT topic, "partition", "offset", "key", "value", "timestamp" AS record_time
FROM ({_ALL_ARCHIVES_SQL})
"""

RESUME_POSITIONS_SQL = f"""
SELECT topic, "partition", MAX("offset") + 1 AS next_offset
FROM ({_FEEDS_SQL})
GROUP BY topic, "partition"
"""

ARCHIVE_DUPLICATE_RECORDS_SQL = f"""
SELECT topic, "partition", "offset", COUNT(*) AS "rows",
       COUNT(DISTINCT {{'k': "key", 'v': "value", 't': "timestamp", 'tt': "timestampType"}}) > 1 AS conflicting
FROM ({_ALL_ARCHIVES_SQL})
GROUP BY topic, "partition", "offset"
HAVING COUNT(*) > 1
"""

DUPLICATE_PAYLOAD_AUDIT_SQL = f"""
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "value" FROM ({_FEEDS_SQL}) WHERE "value" IS NOT NULL
)
SELECT topic, "value", COUNT(*) AS copies,
       MIN({{'p': "partition", 'o': "offset"}}).p AS first_offset_partition,
       MIN({{'p': "partition", 'o': "offset"}}).o AS first_offset
FROM records
GROUP BY topic, "value"
HAVING COUNT(*) > 1
"""

LATE_RECORD_AUDIT_SQL = f"""
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", epoch_us("timestamp") // 1000 AS ms,
         CAST(timezone('UTC', "timestamp") AS DATE) AS day
  FROM ({_FEEDS_SQL})
), late AS (
  SELECT topic, day,
         GREATEST(COALESCE(MAX(ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ms, 0), 0) AS lateness
  FROM records
)
SELECT topic, day, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE lateness > 0) AS late_records,
       COUNT(*) FILTER (WHERE lateness > 3600000) AS late_over_1h,
       MAX(lateness) AS max_lateness_ms
FROM late
GROUP BY topic, day
"""

PARTITION_SKEW_REPORT_SQL = """
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "key"
  FROM (SELECT * FROM transactions_feed UNION ALL SELECT * FROM customer_map_log)
), per_key AS (
  SELECT topic, "partition", "key", COUNT(*) AS n FROM records GROUP BY topic, "partition", "key"
), per_part AS (
  SELECT topic, "partition", SUM(n) AS records, COUNT("key") AS distinct_keys,
         COALESCE(SUM(n) FILTER (WHERE "key" IS NULL), 0) AS null_keys,
         MAX(n) FILTER (WHERE "key" IS NOT NULL) AS top
  FROM per_key GROUP BY topic, "partition"
)
SELECT topic, "partition", CAST(records AS BIGINT) AS records, distinct_keys, CAST(null_keys AS BIGINT) AS null_keys,
       records / SUM(records) OVER (PARTITION BY topic) AS share, top / records AS top_key_share
FROM per_part
"""
