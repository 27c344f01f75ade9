"""Long-running pipelines: CSP2 enrichment, the CSP1 tail, and the live mapping tables.

* CSP2 enrichment reads the provider topic as a stream. Every micro-batch
  rebuilds both mappings from their changelog archives at that moment and
  joins against them, so a fact sees the mapping current when it is
  processed and later changes never revise it. (A stream-static join would
  keep the mapping as it was when the query started.) Canonical rows and
  rejects go to folders named after the batch id, which makes a replayed
  batch rewrite rather than add.
* The CSP1 tail writes one text line per accepted record, in a folder of text
  files per batch.
* The live mapping tables are a streaming aggregation over the changelogs
  (highest offset per id), published whole after every batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampline.functions.text import tail_line
from ampline.functions.wire import utf8_text
from ampline.operators import decode, lookups
from ampline.operators.normalize import enrich_csp2
from ampline.plans.mappings import current_mapping
from ampline.schemas import CANONICAL, RECORD_ID
from ampline.session import remove_own, scratch_path
from ampline.sources.archive import read_archive_stream
from ampline.sources.sinks import canonical_records
from ampline.streaming.folded import SeenRecords, once_per_record


VERSIONS = "batch_id bigint, folder string"
# Versions of a live table that stay for readers that have just looked up the last one.
KEPT_VERSIONS = 3


def _finish(writer, available_now: bool):
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


MappingSource = Callable[[SparkSession], tuple[DataFrame, DataFrame]]


def mappings_from_changelogs(data_dir: str) -> MappingSource:
    """Current mappings reduced from the changelog archives in ``data_dir`` (cost grows with the changelogs)."""

    def load(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        return current_mapping(spark, data_dir, "customer"), current_mapping(spark, data_dir, "station")

    return load


def mappings_from_live_tables(customer_dir: str, station_dir: str) -> MappingSource:
    """Current mappings read from the compacted tables that :func:`run_live_mapping` keeps."""

    def load(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        return (
            read_live_mapping(spark, customer_dir).select("csp2_id", "our_id"),
            read_live_mapping(spark, station_dir).select("csp2_id", "our_id"),
        )

    return load


def run_csp2_enrichment(
    stream: DataFrame,
    mappings: str | MappingSource,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Enrich a CSP2 topic stream against the mappings current at each micro-batch.

    ``mappings`` loads ``(customer, station)`` tables of ``csp2_id, our_id``
    once per batch; a folder name means the changelog archives in it. With
    :func:`mappings_from_live_tables` each batch reads the compacted tables
    instead, so its cost does not grow with the changelogs. Writes
    ``canonical/batch=<id>`` (topic records keyed by customer, with lineage
    columns) and ``quarantine/batch=<id>``.
    """
    load = mappings_from_changelogs(mappings) if isinstance(mappings, str) else mappings
    decoded = decode.decode_payloads(stream, decode.CSP2_PAYLOAD)

    def write(batch: DataFrame, batch_id: int) -> None:
        customers, stations = load(batch.sparkSession)
        rows = enrich_csp2(decode.accepted(batch), customers, stations)
        records = canonical_records(rows, source_topic="csp2_transactions")
        records.write.mode("overwrite").parquet(f"{out_dir}/canonical/batch={batch_id}")
        decode.quarantine_rows(batch).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")

    once = once_per_record(SeenRecords(stream.sparkSession, f"{out_dir}/seen"), write)
    writer = decoded.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint)
    return _finish(writer, available_now)


def run_csp1_tail(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Write ``<key>: Customer … charged … kWh at …`` lines for accepted CSP1 records as text files."""
    columns = "key", "customer_id", "kwh_charged", "charging_station_id"

    def write(records: DataFrame, batch_id: int) -> None:
        key, *fields = (F.col(c) for c in columns)
        records.select(tail_line(utf8_text(key), *fields)).write.mode("overwrite").text(f"{out_dir}/batch={batch_id}")

    accepted = decode.accepted(decode.decode_payloads(stream, decode.CSP1_PAYLOAD)).select(*RECORD_ID, *columns)
    once = once_per_record(SeenRecords(stream.sparkSession, f"{out_dir}/_seen"), write)
    return _finish(accepted.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint), available_now)


def run_live_mapping(stream: DataFrame, mapping: str, out_dir: str, checkpoint: str, available_now: bool = True):
    """Keep one mapping table current from its changelog stream.

    Every batch writes the whole table to a new folder below ``out_dir`` and
    records it only when it is complete, so readers always find a whole table.
    Of the versions written by this query, the last few stay.
    """
    spark, written = stream.sparkSession, []
    changes = lookups.decode_mapping_log(stream, mapping, distinct=False)
    latest = (
        changes.where(F.col("csp2_id").isNotNull())
        .groupBy("mapping", "csp2_id")
        .agg(F.max_by(F.struct("our_id", "is_delete"), F.struct("offset", "partition")).alias("last"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        live = batch.where(~F.col("last.is_delete")).select("mapping", "csp2_id", F.col("last.our_id").alias("our_id"))
        version = f"version-{batch_id}-{uuid.uuid4().hex[:12]}"
        live.write.parquet(f"{out_dir}/{version}")
        done = batch.sparkSession.createDataFrame([(batch_id, version)], VERSIONS)
        done.write.mode("append").parquet(f"{out_dir}/_versions")
        written.append(f"{out_dir}/{version}")
        while len(written) > KEPT_VERSIONS:
            remove_own(spark, written.pop(0))

    writer = latest.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _finish(writer, available_now)


def read_live_mapping(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last complete table that :func:`run_live_mapping` has written to ``out_dir``."""
    versions = spark.read.schema(VERSIONS).parquet(f"{out_dir}/_versions")
    return spark.read.parquet(f"{out_dir}/{versions.agg(F.max_by('folder', 'batch_id')).first()[0]}")


def csp2_enrichment_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the CSP2 archive through live enrichment and return the committed canonical rows.

    Columns as the batch enrichment: ``source_partition, source_offset, key,
    customer_id, charging_station_id, kwh_charged, timestamp``, decoded back
    from the written records.
    """
    out_dir = scratch_path(spark, "csp2-enrichment")
    checkpoint = scratch_path(spark, "csp2-enrichment-checkpoint")
    run_csp2_enrichment(read_archive_stream(spark, data_dir, "csp2_feed", max_files_per_trigger), data_dir, out_dir, checkpoint)
    written = spark.read.option("recursiveFileLookup", "true").parquet(f"{out_dir}/canonical")
    payload = F.from_json(F.col("value").cast("string"), CANONICAL)
    return written.select(
        "source_partition",
        "source_offset",
        F.col("key").cast("string").alias("key"),
        payload["customer_id"].alias("customer_id"),
        payload["charging_station_id"].alias("charging_station_id"),
        payload["kwh_charged"].alias("kwh_charged"),
        payload["timestamp"].alias("timestamp"),
    )


def live_mapping_tables(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both mapping tables kept current by streaming aggregations over their changelog archives."""
    frames = []
    for mapping, log_name in (("customer", "customer_map_log"), ("station", "station_map_log")):
        out_dir = scratch_path(spark, f"live-{mapping}-mapping")
        checkpoint = scratch_path(spark, f"live-{mapping}-mapping-checkpoint")
        run_live_mapping(read_archive_stream(spark, data_dir, log_name, max_files_per_trigger), mapping, out_dir, checkpoint)
        frames.append(read_live_mapping(spark, out_dir).select("mapping", "csp2_id", "our_id"))
    return frames[0].unionByName(frames[1])
