"""Topic archives: reading records in envelope form, in batch or as a stream.

A topic is a DataFrame with the envelope schema. It may come from a Kafka
topic or from a folder of Parquet files holding the same columns; both give
the same rows, so every operator downstream is written once.

Archives can hold the same record more than once (the same topic, partition
and offset). Every job counts such a record once, through
:func:`distinct_records`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampline.schemas import ENVELOPE, RECORD_ID


# Scans of at least this many splits are large enough to decode where they are read.
MAX_SPREAD_SPLITS = 9

# Positions of up to this many topic partitions become a filter that reaches the scan.
MAX_FILTERED_PARTITIONS = 256


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_archive(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """A topic archive in envelope form, read with the fixed envelope schema.

    With ``spread``, see :func:`spread_scan`.
    """
    df = spark.read.schema(ENVELOPE).parquet(table_path(data_dir, name))
    return spread_scan(df) if spread else df


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the session has cores.

    Payload decoding is CPU-bound and runs in the scan's tasks. A small
    archive stored as one row group would otherwise decode in a single task.
    Only archives of a few splits are spread. Larger ones stay as they are,
    whatever the number of cores, so no shuffle is added at scale.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) keep the scan as it is.
        return df
    return df.repartition(2 * cores) if splits < min(cores, MAX_SPREAD_SPLITS) else df


def read_archive_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A topic archive folder as a streaming source of envelope rows.

    Reads ``<name>.parquet``, which may be a file or a folder of files, and
    ``<name>-<part>.parquet`` where the archive grows by whole files, in arrival
    order.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}{{.parquet,-*.parquet}}")


def read_archive_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming source over an archive stored as a folder of Parquet files, subfolders included."""
    reader = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder.rstrip("/"))


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """A Kafka topic from its earliest offset, in envelope form (batch read)."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in ENVELOPE.fields])


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """A Kafka topic as a stream that starts at the earliest offset.

    Progress is kept in the query's checkpoint, so a restarted query resumes
    from the next unread position of every partition.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in ENVELOPE.fields])


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: archive copies sharing topic, partition and offset collapse.

    Copies in an archive are exact, and so is everything derived from a copy
    by the same expressions, so collapsing equal rows collapses copies while
    equal payloads at other offsets stay apart (their offsets differ). The
    DataFrame must keep ``topic``, ``partition`` and ``offset``. Grouping on
    every column keeps the aggregation hash-based; project the columns a job
    needs first, so that the shuffle carries only those.
    """
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"record id columns missing: {missing}")
    return df.distinct()


def after_positions(df: DataFrame, positions: DataFrame | None) -> DataFrame:
    """Records at or after stored next positions ``(topic, partition, next_offset)``.

    Partitions without a stored position are read from their first offset.
    The positions table has one row per topic partition, so it is small by
    construction. It becomes a filter that reaches the scan, or joins by
    broadcast where there are very many partitions.
    """
    if positions is None:
        return df
    pos = positions.select("topic", "partition", "next_offset")
    known = pos.take(MAX_FILTERED_PARTITIONS + 1)
    if len(known) <= MAX_FILTERED_PARTITIONS:
        kept = F.lit(True)
        for topic, partition, next_offset in known:
            elsewhere = (F.col("topic") != topic) | (F.col("partition") != partition)
            kept = kept & (elsewhere | (F.col("offset") >= next_offset))
        return df.where(kept)
    joined = df.join(F.broadcast(pos), ["topic", "partition"], "left")
    return joined.where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).drop(
        "next_offset"
    )


def next_positions(df: DataFrame) -> DataFrame:
    """Next position to read per topic partition: the largest offset plus one."""
    return df.groupBy("topic", "partition").agg((F.max("offset") + F.lit(1)).alias("next_offset"))


def store_bucketed_archive(envelope: DataFrame, table: str, buckets: int, path: str | None = None) -> None:
    """Store a topic archive as a table bucketed and sorted by ``(partition, offset)``.

    Every later job that collapses archive copies groups on a superset of
    these columns, so on a bucketed archive that step needs no shuffle: one
    exchange at ingest replaces one exchange per job. ``path`` makes the
    table external (its files live there).
    """
    writer = envelope.write.mode("overwrite").bucketBy(buckets, "partition", "offset").sortBy("partition", "offset")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def read_bucketed_archive(spark: SparkSession, table: str) -> DataFrame:
    """A bucketed archive table in envelope form (not spread, which would undo the bucketing)."""
    return spark.table(table).select(*[f.name for f in ENVELOPE.fields])
