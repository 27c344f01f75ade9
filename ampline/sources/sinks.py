"""Writers: topics in envelope form, typed tables, quarantines and text files.

A topic written to files holds the topic partition and offset of each record, so
the next job reads it like any other archive. The Kafka writer hands the key to
Kafka, which partitions by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampline.functions.wire import json_bytes, utf8_bytes


CANONICAL_TOPIC = "transactions"
TOPIC_PARTITIONS = 12
# Source partitions and feeds that positions in the canonical topic leave room for.
MAX_SOURCE_PARTITIONS = 1 << 16
FEEDS = ("csp1_transactions", "csp2_transactions")
# Sequences of close offsets that the canonical topic's offsets consist of, one per source partition and feed.
TOPIC_LANES = MAX_SOURCE_PARTITIONS * len(FEEDS)


def canonical_records(rows: DataFrame, source_topic: str | None = None) -> DataFrame:
    """Canonical rows as records of the shared topic, in envelope form.

    The key is the customer id, the value canonical JSON. A record's position
    follows from its input record's: the offset combines the source offset, the
    source partition and the feed, and the partition is a hash of the key. So a
    repeated run writes copies, which readers count once, and never new records.
    ``source_topic`` names the feed of rows without a column of that name. Source
    partitions that positions have no room for stop the job.
    """
    if source_topic is not None:
        rows = rows.withColumn("source_topic", F.lit(source_topic))
    feed = F.when(F.col("source_topic") == FEEDS[0], 0).otherwise(1)
    known = F.col("source_partition").between(0, MAX_SOURCE_PARTITIONS - 1)
    refused = F.raise_error(F.concat(F.lit("no position for source partition "), F.col("source_partition"))).cast("int")
    partition = F.when(known, F.col("source_partition")).otherwise(refused)
    position = (F.col("source_offset") * MAX_SOURCE_PARTITIONS + partition) * len(FEEDS) + feed
    return rows.select(
        "source_topic",
        "source_partition",
        "source_offset",
        utf8_bytes(F.col("key")).alias("key"),
        json_bytes("customer_id", "charging_station_id", "kwh_charged", "timestamp").alias("value"),
        F.lit(CANONICAL_TOPIC).alias("topic"),
        F.pmod(F.xxhash64("key"), F.lit(TOPIC_PARTITIONS)).cast("int").alias("partition"),
        position.cast("long").alias("offset"),
        F.timestamp_millis(F.coalesce("timestamp", F.lit(0))).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def write_topic(records: DataFrame, path: str, mode: str = "append") -> None:
    """Write records in envelope form as a topic archive.

    The topic partition is a column, so the records of one partition, or of one
    busy customer, may lie in several files.
    """
    records.write.mode(mode).parquet(path)


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write ``key, value`` records to a Kafka topic (Kafka partitions by key)."""
    records.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option(
        "topic", topic
    ).save()


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_text(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row, keeping the DataFrame's global order.

    Sorted data is range-partitioned, so part files in name order hold the
    lines in order; reading them in that order gives the whole text. No
    single task has to hold all lines.
    """
    lines.select(column).write.mode("overwrite").text(path)


def write_decoded(decoded: DataFrame, out_dir: str, columns: list[str]) -> None:
    """Accepted rows (``columns``) to ``out_dir/accepted``, rejects with raw bytes and reason to ``out_dir/quarantine``.

    ``decoded`` must carry ``value`` (decode with ``with_raw``); it is
    persisted so the payloads are parsed once for both outputs.
    """
    decoded.persist()
    try:
        ok = decoded.where(F.col("reject_reason").isNull()).select(*[c for c in columns if c != "reject_reason"])
        ok.write.mode("overwrite").parquet(f"{out_dir}/accepted")
        bad = decoded.where(F.col("reject_reason").isNotNull()).select(
            "topic", "partition", "offset", "record_time", "value", "reject_reason"
        )
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    finally:
        decoded.unpersist()
