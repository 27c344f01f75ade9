"""CSP2 enrichment as a stream that corrects itself when mapping changes arrive late.

The provider feed and both mapping changelogs are read as one stream. A record
gets the mappings in force at its own time. When a change arrives after records
that it applies to, only those records are looked up again, and their rows in the
output are replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampline.operators import decode, lookups
from ampline.operators.normalize import canonical_from_enriched
from ampline.schemas import CANONICAL_COLUMNS, CANONICAL_ROWS
from ampline.session import scratch_path
from ampline.sources.archive import read_archive_stream
from ampline.streaming.folded import FoldedLog, SeenRecords, once_per_record

FACTS = "partition int, offset long, record_time timestamp, customer_id int, charging_station_id int, wh_charged float"
CHANGES = (
    "mapping string, topic string, partition int, offset long, record_time timestamp, csp2_id int, our_id string, is_delete boolean"
)
# Each mapping with the fact column that holds its ids.
LOOKUPS = {"customer": "customer_id", "station": "charging_station_id"}


def _as_of(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Canonical rows of facts under the given mapping changes; the key is null where an id has no mapping."""
    for mapping, fact_id in LOOKUPS.items():
        intervals = lookups.validity_intervals(changes.where(F.col("mapping") == mapping))
        facts = lookups.lookup_as_of(facts, intervals, fact_id, "record_time", f"_{mapping}", keep_unmapped=True)
    found = F.col("_customer").isNotNull() & F.col("_station").isNotNull()
    return canonical_from_enriched(facts.withColumn("_customer", F.when(found, F.col("_customer"))), F.unix_millis("record_time"))


def _affected(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Earlier facts that new changes apply to: those with a changed id, from the change's time on."""
    since = changes.where("csp2_id is not null").groupBy("mapping", "csp2_id").agg(F.min("record_time").alias("since"))
    first = since.agg(F.min("since")).first()[0]
    if first is None:
        return facts.limit(0)
    later = facts.where(F.col("record_time") >= F.lit(first))  # reaches the scan
    parts = []
    for mapping, fact_id in LOOKUPS.items():
        changed = lookups.bounded_broadcast(since.where(F.col("mapping") == mapping).drop("mapping"))
        parts.append(later.join(changed, (later[fact_id] == changed.csp2_id) & (later.record_time >= changed.since), "left_semi"))
    return reduce(DataFrame.union, parts).distinct()


def run_live_as_of(
    feed: DataFrame,
    customer_log: DataFrame,
    station_log: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Enrich the CSP2 feed stream with both changelog streams; returns the query. :func:`live_rows` reads the result.

    ``out_dir`` also keeps the facts and the mapping changes so far, because a change
    may arrive any time after the records that it applies to. Undecodable records go to
    ``out_dir/quarantine``, each once.
    """
    spark = feed.sparkSession
    changes_log = FoldedLog(spark, f"{out_dir}/changes", CHANGES, DataFrame.distinct)
    streams = {"feed": feed, "customer": customer_log, "station": station_log}
    tagged = [stream.withColumn("source", F.lit(name)) for name, stream in streams.items()]

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode.decode_payloads(batch.where("source = 'feed'"), decode.CSP2_PAYLOAD)
        decode.quarantine_rows(decoded).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        facts = f"{out_dir}/facts/batch={batch_id}"
        columns = [c.split()[0] for c in FACTS.split(", ")]
        decode.accepted(decoded).select(columns).write.mode("overwrite").parquet(facts)

        changes = [lookups.decode_mapping_log(batch.where(F.col("source") == m), m, distinct=False) for m in LOOKUPS]
        new = changes[0].unionByName(changes[1])
        known = changes_log.read(before=batch_id)
        changes_log.write(batch_id, new)
        new = spark.read.schema(CHANGES).parquet(changes_log.tables(batch_id + 1)[-1])

        earlier = spark.read.schema(f"{FACTS}, batch long").parquet(f"{out_dir}/facts").where(F.col("batch") < batch_id)
        again = _affected(earlier.drop("batch"), new)
        rows = _as_of(spark.read.schema(FACTS).parquet(facts).unionByName(again), known.unionByName(new))
        rows.write.mode("overwrite").parquet(f"{out_dir}/canonical/batch={batch_id}")

    once = once_per_record(SeenRecords(spark, f"{out_dir}/seen"), write)
    writer = reduce(DataFrame.unionByName, tagged).writeStream.foreachBatch(once).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def live_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Canonical rows as they stand, at most one per record: what its last look-up gave."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CANONICAL_ROWS.fields)
    written = spark.read.schema(f"{fields}, batch long").parquet(f"{out_dir}/canonical")
    position, values = CANONICAL_COLUMNS[:2], CANONICAL_COLUMNS[2:]
    last = written.groupBy(*position).agg(F.max_by(F.struct(*values), "batch").alias("last"))
    return last.where("last.key is not null").select(*position, "last.*")


def live_csp2_as_of(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the CSP2 feed and both changelogs from their archives; the rows equal those of the batch backfill."""
    out_dir = scratch_path(spark, "live-as-of")
    names = "csp2_feed", "customer_map_log", "station_map_log"
    streams = [read_archive_stream(spark, data_dir, name, max_files_per_trigger) for name in names]
    run_live_as_of(*streams, out_dir, scratch_path(spark, "live-as-of-checkpoint"))
    return live_rows(spark, out_dir)
