"""Jobs over the CSP2 id mappings: changelogs, their current tables, and the SQL tables.

The customer and station mappings exist twice: as SQL tables that the
provider maintains, and as changelog topics that an incremental copier fills
from those tables. Lookups use the state rebuilt from the changelogs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ampline.functions import wire
from ampline.operators import lookups
from ampline.schemas import ENVELOPE
from ampline.session import materialize, scratch_path
from ampline.sources.archive import read_archive, table_path
from ampline.sources.mapping_tables import incremental_rows, load_marks, next_mark, read_mapping_table, store_marks
from ampline.sources.sinks import write_topic

# Mapping name, changelog archive, SQL table name.
MAPPINGS = [
    ("customer", "customer_map_log", "customer_id_mapping"),
    ("station", "station_map_log", "chargingstation_id_mapping"),
]
TOPIC_PREFIX = "csp2_"


def mapping_changes(spark: SparkSession, data_dir: str, mapping: str, distinct: bool = True) -> DataFrame:
    """Decoded changelog records of one mapping (``customer`` or ``station``)."""
    log_name = {m: log for m, log, _ in MAPPINGS}[mapping]
    return lookups.decode_mapping_log(read_archive(spark, data_dir, log_name, spread=False), mapping, distinct)


def all_mapping_changes(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    return mapping_changes(spark, data_dir, "customer", distinct).unionByName(
        mapping_changes(spark, data_dir, "station", distinct)
    )


def current_mapping(spark: SparkSession, data_dir: str, mapping: str) -> DataFrame:
    """Live ``csp2_id, our_id`` of one mapping, rebuilt from its changelog."""
    return lookups.latest_by_key(mapping_changes(spark, data_dir, mapping, distinct=False)).select("csp2_id", "our_id")


def decode_mapping_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every changelog record of both mappings with integer id, text value and delete flag."""
    return all_mapping_changes(spark, data_dir).select(
        "mapping", "partition", "offset", "record_time", "csp2_id", "our_id", "is_delete"
    )


def latest_mapping_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both mapping tables as their changelogs leave them: latest value per id, deletes applied."""
    return lookups.latest_by_key(all_mapping_changes(spark, data_dir, distinct=False))


def mapping_table_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live entries per mapping rebuilt from its changelog (both mappings always listed)."""
    live = latest_mapping_by_key(spark, data_dir).groupBy("mapping").agg(F.count(F.lit(1)).alias("entries"))
    names = spark.createDataFrame([(m,) for m, _, _ in MAPPINGS], "mapping string")
    return names.join(live, "mapping", "left").select("mapping", F.coalesce("entries", F.lit(0)).alias("entries"))


# Offsets per block when an id's records are compared in offset order.
DEFAULT_BLOCK_OFFSETS = 1 << 20


def mapping_change_history(spark: SparkSession, data_dir: str, block_offsets: int = DEFAULT_BLOCK_OFFSETS) -> DataFrame:
    """Per mapped id: records, deletes, distinct values, value changes, first and last record time.

    A value change is a record whose value differs from the previous
    record's in offset order (a delete counts as a value). Records are cut
    into offset blocks: changes inside a block come from a window bounded by
    the block, and changes across block boundaries from the first and last
    value of each block, so no id's whole history meets in one task.
    """
    ids = ["mapping", "csp2_id"]
    # Three aggregations read the decoded changes; they are written once.
    changes = materialize(all_mapping_changes(spark, data_dir).where(F.col("csp2_id").isNotNull()), "mapping-changes")
    blocked = changes.withColumn("_block", F.floor(F.col("offset") / F.lit(block_offsets)))
    position = F.struct("offset", "partition")

    inside = Window.partitionBy(*ids, "_block").orderBy("offset", "partition")
    prev = F.lag(F.struct("our_id")).over(inside)
    within = blocked.select(
        *ids,
        "_block",
        F.when(prev.isNotNull() & ~prev["our_id"].eqNullSafe(F.col("our_id")), F.lit(1)).otherwise(F.lit(0)).alias("_changed"),
    ).groupBy(*ids, "_block").agg(F.sum("_changed").alias("_within"))

    ends = blocked.groupBy(*ids, "_block").agg(
        F.min_by(F.struct("our_id"), position).alias("_first"), F.max_by(F.struct("our_id"), position).alias("_last")
    )
    before = F.lag("_last").over(Window.partitionBy(*ids).orderBy("_block"))
    across = ends.select(
        *ids,
        "_block",
        F.when(before.isNotNull() & ~before["our_id"].eqNullSafe(F.col("_first.our_id")), F.lit(1))
        .otherwise(F.lit(0))
        .alias("_across"),
    )
    value_changes = (
        within.join(across, [*ids, "_block"])
        .groupBy(*ids)
        .agg((F.sum("_within") + F.sum("_across")).cast("bigint").alias("value_changes"))
    )
    summary = changes.groupBy(*ids).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("is_delete"), F.lit(1))).alias("deletes"),
        F.count_distinct("our_id").alias("distinct_values"),
        F.min("record_time").alias("first_time"),
        F.max("record_time").alias("last_time"),
    )
    return summary.join(value_changes, ids).select(
        *ids, "records", "deletes", "distinct_values", "value_changes", "first_time", "last_time"
    )


def mapping_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both SQL mapping tables as ``mapping, table_name, csp2_id, our_id``."""
    parts = [
        read_mapping_table(spark, data_dir, table).select(
            F.lit(m).alias("mapping"), F.lit(table).alias("table_name"), "csp2_id", "our_id"
        )
        for m, _, table in MAPPINGS
    ]
    return parts[0].unionByName(parts[1])


def mapping_log_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids where a SQL mapping table and the state rebuilt from its changelog disagree."""
    table = mapping_tables(spark, data_dir).where(F.col("our_id").isNotNull()).select(
        "mapping", "csp2_id", F.col("our_id").alias("table_our_id")
    )
    log = latest_mapping_by_key(spark, data_dir).select(
        "mapping", F.col("csp2_id").cast("bigint").alias("csp2_id"), F.col("our_id").alias("log_our_id")
    )
    both = table.join(log, ["mapping", "csp2_id"], "full_outer")
    status = (
        F.when(F.col("log_our_id").isNull(), F.lit("missing_in_log"))
        .when(F.col("table_our_id").isNull(), F.lit("missing_in_table"))
        .when(F.col("table_our_id") != F.col("log_our_id"), F.lit("value_differs"))
    )
    return both.select("mapping", "csp2_id", status.alias("status"), "table_our_id", "log_our_id").where(
        F.col("status").isNotNull()
    )


def incremental_mapping_ingest(
    spark: SparkSession, data_dir: str, marks: dict[str, int | None] | None = None
) -> DataFrame:
    """Rows of both SQL tables with ``csp2_id`` above the table's mark, with the next mark per table.

    ``marks`` maps a table name to its last mark (absent or None: read all).
    """
    marks = marks or {}
    parts = [
        incremental_rows(read_mapping_table(spark, data_dir, table), table, marks.get(table))
        for _, _, table in MAPPINGS
    ]
    return parts[0].unionByName(parts[1])


def publish_mapping_tables(
    spark: SparkSession, data_dir: str, marks: dict[str, int | None] | None = None
) -> DataFrame:
    """Rows above each table's mark as changelog records ``topic, key, value`` for topic ``csp2_<table>``."""
    rows = incremental_mapping_ingest(spark, data_dir, marks)
    parts = []
    for _, _, table in MAPPINGS:
        one = rows.where(F.col("table_name") == table)
        parts.append(lookups.mapping_records(one, TOPIC_PREFIX + table).select("topic", "key", "value"))
    return parts[0].unionByName(parts[1])


def _topic_records(rows: DataFrame, table: str) -> DataFrame:
    """Mapping-table rows as records of their topic, in envelope form.

    A record's offset follows from its id, so a repeated run writes copies, which readers count once.
    """
    return lookups.mapping_records(rows, TOPIC_PREFIX + table).select(
        "key",
        "value",
        "topic",
        F.lit(0).alias("partition"),
        (F.col("csp2_id").cast("long") - F.lit(wire.INT32_MIN)).alias("offset"),
        F.timestamp_millis(F.lit(0)).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def write_mapping_topics(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write both SQL mapping tables to ``out_dir`` as changelog archives that lookups can read."""
    for _, log, table in MAPPINGS:
        write_topic(_topic_records(read_mapping_table(spark, data_dir, table), table), table_path(out_dir, log), "overwrite")


def run_mapping_publisher(spark: SparkSession, data_dir: str, out_dir: str, marks_path: str) -> dict[str, int]:
    """Publish rows above the stored marks to ``out_dir/<topic>``, then store the new marks.

    Marks are written only after both topics' records are written, so a failed run
    repeats from the old marks, and its records become copies. Rows whose id doesn't
    fit a 32-bit key go to ``out_dir/quarantine``. :func:`published_mapping` reads
    what all runs have published. Returns the marks now stored.
    """
    marks = load_marks(spark, marks_path)
    rows = incremental_mapping_ingest(spark, data_dir, marks).persist()
    new_marks = {}
    try:
        for _, _, table in MAPPINGS:
            one = rows.where(F.col("table_name") == table)
            write_topic(_topic_records(one, table), f"{out_dir}/{TOPIC_PREFIX}{table}")
            write_topic(lookups.out_of_range_ids(one), f"{out_dir}/quarantine/{table}")
            new_marks[table] = next_mark(one, marks.get(table))
    finally:
        rows.unpersist()
    store_marks(spark, marks_path, new_marks)
    return {k: v for k, v in new_marks.items() if v is not None}


def published_mapping(spark: SparkSession, topics_dir: str) -> DataFrame:
    """Both mapping tables as the topics that :func:`run_mapping_publisher` fills leave them."""
    logs = []
    for mapping, _, table in MAPPINGS:
        log = spark.read.schema(ENVELOPE).parquet(f"{topics_dir}/{TOPIC_PREFIX}{table}")
        logs.append(lookups.decode_mapping_log(log, mapping, distinct=False))
    return lookups.latest_by_key(logs[0].unionByName(logs[1]))


# The same results stated in SQL (DuckDB, tables registered as views under their names) for
# the jobs above; the tests compare each job with it.

_KEY_INT32_SQL = """CASE WHEN octet_length("key") = 4 THEN
  CAST(CASE WHEN ('0x' || hex("key"))::BIGINT >= 2147483648 THEN ('0x' || hex("key"))::BIGINT - 4294967296
            ELSE ('0x' || hex("key"))::BIGINT END AS INTEGER) END"""

_CHANGES_SQL = f"""
SELECT DISTINCT mapping, "partition", "offset", "timestamp" AS record_time, {_KEY_INT32_SQL} AS csp2_id,
       CASE WHEN "value" IS NULL THEN NULL ELSE decode("value") END AS our_id, "value" IS NULL AS is_delete
FROM (SELECT 'customer' AS mapping, * FROM customer_map_log UNION ALL SELECT 'station' AS mapping, * FROM station_map_log)
"""

DECODE_MAPPING_LOG_SQL = _CHANGES_SQL

LATEST_MAPPING_BY_KEY_SQL = f"""
WITH changes AS ({_CHANGES_SQL}), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY mapping, csp2_id ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM changes WHERE csp2_id IS NOT NULL
)
SELECT mapping, csp2_id, our_id FROM ranked WHERE rn = 1 AND NOT is_delete
"""

MAPPING_TABLE_SIZE_SQL = f"""
WITH live AS ({LATEST_MAPPING_BY_KEY_SQL})
SELECT m.mapping, CAST(COUNT(l.csp2_id) AS BIGINT) AS entries
FROM (VALUES ('customer'), ('station')) AS m(mapping) LEFT JOIN live l ON l.mapping = m.mapping
GROUP BY m.mapping
"""

MAPPING_CHANGE_HISTORY_SQL = f"""
WITH changes AS ({_CHANGES_SQL}), ordered AS (
  SELECT *, ROW_NUMBER() OVER w AS rn, LAG(our_id) OVER w AS prev
  FROM changes WHERE csp2_id IS NOT NULL
  WINDOW w AS (PARTITION BY mapping, csp2_id ORDER BY "offset", "partition")
)
SELECT mapping, csp2_id, COUNT(*) AS records, COUNT(*) FILTER (WHERE is_delete) AS deletes,
       COUNT(DISTINCT our_id) AS distinct_values,
       COUNT(*) FILTER (WHERE rn > 1 AND our_id IS DISTINCT FROM prev) AS value_changes,
       MIN(record_time) AS first_time, MAX(record_time) AS last_time
FROM ordered GROUP BY mapping, csp2_id
"""

MAPPING_LOG_DRIFT_SQL = f"""
WITH log AS ({LATEST_MAPPING_BY_KEY_SQL}), tbl AS (
  SELECT 'customer' AS mapping, csp2_id, our_id FROM customer_id_mapping WHERE our_id IS NOT NULL
  UNION ALL
  SELECT 'station' AS mapping, csp2_id, our_id FROM chargingstation_id_mapping WHERE our_id IS NOT NULL
), both_sides AS (
  SELECT COALESCE(t.mapping, l.mapping) AS mapping, COALESCE(t.csp2_id, l.csp2_id) AS csp2_id,
         t.our_id AS table_our_id, l.our_id AS log_our_id
  FROM tbl t FULL OUTER JOIN log l ON t.mapping = l.mapping AND t.csp2_id = l.csp2_id
)
SELECT mapping, CAST(csp2_id AS BIGINT) AS csp2_id,
       CASE WHEN log_our_id IS NULL THEN 'missing_in_log' WHEN table_our_id IS NULL THEN 'missing_in_table'
            ELSE 'value_differs' END AS status,
       table_our_id, log_our_id
FROM both_sides
WHERE table_our_id IS DISTINCT FROM log_our_id
"""

INCREMENTAL_MAPPING_INGEST_SQL = """
SELECT table_name, csp2_id, our_id, MAX(csp2_id) OVER (PARTITION BY table_name) AS next_mark
FROM (
  SELECT 'customer_id_mapping' AS table_name, csp2_id, our_id FROM customer_id_mapping
  UNION ALL
  SELECT 'chargingstation_id_mapping' AS table_name, csp2_id, our_id FROM chargingstation_id_mapping
)
"""


def compacted(log: DataFrame) -> DataFrame:
    """The last record of each key in each topic partition, deletes included; records without a key go."""
    rest = [c for c in log.columns if c not in ("topic", "partition", "key", "offset")]
    last = (
        log.where(F.col("key").isNotNull())
        .groupBy("topic", "partition", "key")
        .agg(F.max("offset").alias("offset"), F.max_by(F.struct(*rest), "offset").alias("last"))
    )
    return last.select("*", "last.*").select(log.columns)


def compact_mapping_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both mapping changelogs reduced to the last record per key, written as archives and read back.

    Lookups over the compacted archives give what they give over the full logs.
    """
    out_dir = scratch_path(spark, "compacted-mappings")
    for name in ("customer_map_log", "station_map_log"):
        compacted(read_archive(spark, data_dir, name)).write.parquet(table_path(out_dir, name))
    return read_archive(spark, out_dir, "customer_map_log").unionByName(read_archive(spark, out_dir, "station_map_log"))
