"""Exactly-once normalisation of the CSP1 feed, streaming and in repeated batch runs.

Streaming: each micro-batch writes its canonical rows and its rejects into
folders named after the batch id, overwriting them; Spark commits the batch
to the checkpoint only after that. A batch replayed after a failure covers
the same input positions and rewrites the same folders, so every input
record appears once in the output. Archive copies are dropped by the positions
seen so far, which take one bit each.

Batch: a run reads only records at or after the positions the previous run
stored, appends its output, and stores the new positions after the write.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampline.operators import decode
from ampline.operators.normalize import normalize_csp1
from ampline.schemas import CANONICAL_ROWS, QUARANTINE
from ampline.session import scratch_path
from ampline.sources.archive import after_positions, next_positions, read_archive, read_archive_stream
from ampline.sources.sinks import canonical_records
from ampline.streaming.folded import SeenRecords, kept, once_per_record

POSITIONS_SCHEMA = "topic string, partition int, next_offset bigint"
RUNS_SCHEMA = f"{POSITIONS_SCHEMA}, run_id string, step int"


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        normalize_csp1(decode.accepted(batch)).write.mode("overwrite").parquet(f"{out_dir}/canonical/batch={batch_id}")
        decode.quarantine_rows(batch).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")

    return write


def _write_topic_batch(out_dir: str):
    """Writes a batch as topic records, with the input positions that it reaches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        records = canonical_records(normalize_csp1(decode.accepted(batch)), source_topic="csp1_transactions")
        positions = next_positions(batch.select("topic", "partition", "offset"))
        for name, rows in (("topic", records), ("quarantine", decode.quarantine_rows(batch)), ("positions", positions)):
            rows.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")

    return write


def run_csp1_relay(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    deduplicate: bool = True,
    as_topic: bool = False,
):
    """Start the relay; returns the query (finished when ``available_now``).

    With ``as_topic``, it writes records of the canonical topic to ``topic`` and
    the input positions reached to ``positions``, instead of typed rows.

    ``deduplicate`` drops archive copies, keeping a bit for each position seen below
    ``out_dir``; a stream read from Kafka, which delivers each offset once, can
    turn it off.
    """
    write = _write_topic_batch(out_dir) if as_topic else _write_batch(out_dir)
    write = once_per_record(SeenRecords(stream.sparkSession, f"{out_dir}/seen"), write) if deduplicate else kept(write)
    # Only the quarantine needs payloads, so accepted records go on without theirs.
    payload = F.when(F.col("reject_reason").isNotNull(), F.col("value"))
    decoded = decode.decode_payloads(stream, decode.CSP1_PAYLOAD).withColumn("value", payload)
    writer = decoded.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def relay_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Canonical rows the relay has committed."""
    return spark.read.schema(CANONICAL_ROWS).option("recursiveFileLookup", "true").parquet(f"{out_dir}/canonical")


def relay_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).option("recursiveFileLookup", "true").parquet(f"{out_dir}/quarantine")


def exactly_once_csp1_relay(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the CSP1 archive through the relay and return the committed canonical rows."""
    out_dir = scratch_path(spark, "csp1-relay")
    checkpoint = scratch_path(spark, "csp1-relay-checkpoint")
    run_csp1_relay(read_archive_stream(spark, data_dir, "csp1_feed", max_files_per_trigger), out_dir, checkpoint)
    return relay_output(spark, out_dir)


def relay_csp1_to_topic(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the CSP1 archive into the canonical topic and return the records written."""
    out_dir = scratch_path(spark, "csp1-topic")
    stream = read_archive_stream(spark, data_dir, "csp1_feed", max_files_per_trigger)
    run_csp1_relay(stream, out_dir, scratch_path(spark, "csp1-topic-checkpoint"), as_topic=True)
    written = spark.read.option("recursiveFileLookup", "true").parquet(f"{out_dir}/topic")
    return written.drop("source_topic")


def stored_positions(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Next position per topic partition over all completed runs, or None before the first run."""
    try:
        runs = spark.read.schema(POSITIONS_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{out_dir}/positions")
    except AnalysisException:
        return None
    return runs.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))


def _completed_runs(spark: SparkSession, out_dir: str) -> int:
    try:
        runs = spark.read.schema(RUNS_SCHEMA).parquet(f"{out_dir}/positions")
    except AnalysisException:
        return 0
    return (runs.agg(F.max("step")).first()[0] or 0) + 1 if not runs.isEmpty() else 0


def run_incremental_csp1(spark: SparkSession, data_dir: str, out_dir: str, run_id: str) -> DataFrame:
    """One incremental batch run: normalise records after the stored positions, write, then store positions.

    Output and quarantine go to folders numbered by the completed runs before this
    one; the run's positions, with its ``run_id``, are written last. A run that
    fails before that leaves its number to the next one, which starts from the same
    positions and replaces its folders. So no record is output twice, whatever id
    the repeated run has. Returns the rows this run wrote.
    """
    previous, step = stored_positions(spark, out_dir), _completed_runs(spark, out_dir)
    env = after_positions(read_archive(spark, data_dir, "csp1_feed"), previous)
    decoded = decode.decode_csp1(env, with_raw=True).persist()
    try:
        normalize_csp1(decode.accepted(decoded)).write.mode("overwrite").parquet(f"{out_dir}/canonical/step={step}")
        decode.quarantine_rows(decoded).write.mode("overwrite").parquet(f"{out_dir}/quarantine/step={step}")
        positions = next_positions(decoded.select("topic", "partition", "offset")).withColumn("run_id", F.lit(run_id))
        positions.write.mode("overwrite").parquet(f"{out_dir}/positions/step={step}")
    finally:
        decoded.unpersist()
    return spark.read.schema(CANONICAL_ROWS).parquet(f"{out_dir}/canonical/step={step}")
