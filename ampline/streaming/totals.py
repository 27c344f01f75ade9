"""Streaming usage totals over the canonical topic.

The stream decodes records, drops archive copies by record id, and keeps the
totals of both dimensions in one stateful grouping-sets aggregation with no
window, watermark or expiry, so a record counts however late it arrives.
Each micro-batch writes the totals it changed, tagged with its batch id, to
a folder named after the batch: a replayed batch rewrites the same folder,
so it adds nothing. The current totals are the latest update per key.

State lives in the query's checkpoint, so a restarted query resumes with its
totals; the shuffle partition count is fixed by the checkpoint's first run.

For streams that run for years, :func:`run_stored_totals` keeps the same totals
outside the checkpoint: one bit per record seen instead of a state row, and a
snapshot of the totals with the few updates since.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampline.operators import decode, totals
from ampline.operators.metrics import metrics_text
from ampline.schemas import RECORD_ID
from ampline.session import scratch_path
from ampline.sources.archive import read_archive_stream
from ampline.sources.sinks import write_text
from ampline.streaming.folded import FOLD_EVERY, FoldedLog, SeenRecords, once_per_record

UPDATES_SCHEMA = "dimension string, entity_id string, transaction_count bigint, kwh_total double, batch_id bigint"


def accepted_records(stream: DataFrame) -> DataFrame:
    """Decodable canonical records with what the totals need of them."""
    decoded = decode.decode_payloads(stream, decode.CANONICAL_PAYLOAD)
    return (
        decoded.withColumn("key", F.make_valid_utf8(F.col("key").cast("string")))
        .where(F.col("reject_reason").isNull())
        .select(*RECORD_ID, "key", "charging_station_id", "kwh_charged")
    )


def usage_updates(stream: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Streaming totals of accepted canonical records.

    With ``deduplicate`` (for archives, which may store a record twice) the
    stream drops records whose id it has seen; that state grows with the
    number of records. A Kafka topic delivers each offset once, so a stream
    read from Kafka can turn it off.
    """
    records = accepted_records(stream)
    if deduplicate:
        records = records.dropDuplicates(RECORD_ID)
    return totals.usage_totals(records)


def _write_updates(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out_dir}/batch={batch_id}"
        )
        complete = batch.sparkSession.range(batch_id, batch_id + 1)
        complete.write.mode("overwrite").parquet(f"{out_dir}/_complete/batch={batch_id}")

    return write


def run_usage_totals(
    stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, deduplicate: bool = True
):
    """Start the totals stream; returns the started query (already finished when ``available_now``)."""
    writer = (
        usage_updates(stream, deduplicate)
        .writeStream.outputMode("update")
        .foreachBatch(_write_updates(out_dir))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every published update: ``dimension, entity_id, transaction_count, kwh_total, batch_id``."""
    return spark.read.schema(UPDATES_SCHEMA).option("recursiveFileLookup", "true").parquet(out_dir)


def latest_totals(updates: DataFrame) -> DataFrame:
    """Current totals: per key, the update of the highest batch id."""
    last = updates.groupBy("dimension", "entity_id").agg(
        F.max_by(F.struct("transaction_count", "kwh_total"), "batch_id").alias("t")
    )
    return last.select("dimension", "entity_id", "t.transaction_count", "t.kwh_total")


def complete_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals as of the last batch that is wholly written; empty before the first.

    Customers and stations then cover the same records, even while a batch is written.
    """
    try:
        complete = spark.read.schema("id long").option("recursiveFileLookup", "true").parquet(f"{out_dir}/_complete")
    except AnalysisException:
        return latest_totals(spark.createDataFrame([], UPDATES_SCHEMA))
    last = complete.select(F.max("id")).scalar()
    return latest_totals(read_updates(spark, out_dir).where(F.col("batch_id") <= last))


def write_live_metrics(spark: SparkSession, out_dir: str, path: str) -> None:
    """Write the metrics text of the stream's current totals to ``path``, in a folder of text files."""
    write_text(metrics_text(complete_totals(spark, out_dir)).orderBy("line_no"), path)


def _last_updates(updates: DataFrame) -> DataFrame:
    last = updates.groupBy("dimension", "entity_id").agg(F.max_by(F.struct(*updates.columns[2:]), "batch_id").alias("last"))
    return last.select("dimension", "entity_id", "last.*")


def totals_log(spark: SparkSession, out_dir: str, fold_every: int = FOLD_EVERY) -> FoldedLog:
    """The totals that :func:`run_stored_totals` keeps below ``out_dir``: each batch's updates, folded to the last one per key."""
    return FoldedLog(spark, f"{out_dir}/totals", UPDATES_SCHEMA, _last_updates, fold_every)


def run_stored_totals(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    lanes: int = 1,
    fold_every: int = FOLD_EVERY,
):
    """Keep the totals of a canonical topic below ``out_dir``, each record counted once; returns the query.

    Every micro-batch adds the new totals of the customers and stations that it
    touches. :func:`stored_totals` reads them. ``lanes``: see
    :class:`~ampline.streaming.folded.SeenRecords`.
    """
    spark = stream.sparkSession
    log = totals_log(spark, out_dir, fold_every)

    def write(records: DataFrame, batch_id: int) -> None:
        known = log.read(before=batch_id).select(
            "dimension", "entity_id", F.col("transaction_count").alias("_n"), F.col("kwh_total").alias("_kwh")
        )
        touched = totals.usage_totals(records).join(known, ["dimension", "entity_id"], "left")
        updates = touched.select(
            "dimension",
            "entity_id",
            (F.col("transaction_count") + F.coalesce("_n", F.lit(0))).alias("transaction_count"),
            (F.col("kwh_total") + F.coalesce("_kwh", F.lit(0.0))).alias("kwh_total"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        log.write(batch_id, updates)

    seen = SeenRecords(spark, f"{out_dir}/seen", lanes, fold_every)
    writer = accepted_records(stream).writeStream.foreachBatch(once_per_record(seen, write))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stored_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals of :func:`run_stored_totals`, from a snapshot and the updates since; empty before the first batch."""
    return totals_log(spark, out_dir).read().drop("batch_id")


def continuous_usage_totals(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """All-time totals kept current by the stream over the transactions archive, read from its published table."""
    out_dir = scratch_path(spark, "usage-totals")
    stream = read_archive_stream(spark, data_dir, "transactions_feed", max_files_per_trigger)
    run_stored_totals(stream, out_dir, scratch_path(spark, "usage-totals-checkpoint"))
    return stored_totals(spark, out_dir)


def streaming_running_totals(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The last update of each customer and station that the stream over the transactions archive has written."""
    return continuous_usage_totals(spark, data_dir, max_files_per_trigger)


def live_dashboard_metrics(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Metrics text, line by line, of the totals that the stream over the transactions archive keeps."""
    return metrics_text(continuous_usage_totals(spark, data_dir, max_files_per_trigger))


def totals_from_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Scan the totals held in a totals stream's checkpoint, without the published table.

    Reads the aggregation operator's state store with Spark's state data
    source: one row per grouping key with its count and kWh buffers.
    """
    meta = spark.read.format("state-metadata").load(checkpoint)
    op = meta.where(F.col("operatorName") == "stateStoreSave").select("operatorId").first()[0]
    state = spark.read.format("statestore").option("operatorId", op).load(checkpoint)
    is_customer = F.col("key.spark_grouping_id") == 1
    return state.select(
        F.when(is_customer, F.lit(totals.CUSTOMER)).otherwise(F.lit(totals.STATION)).alias("dimension"),
        F.when(is_customer, F.col("key._customer")).otherwise(F.col("key._station")).alias("entity_id"),
        F.col("value.count").alias("transaction_count"),
        F.coalesce(F.col("value.sum"), F.lit(0.0)).alias("kwh_total"),
    ).where(F.col("entity_id").isNotNull())
