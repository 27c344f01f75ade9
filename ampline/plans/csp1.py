"""Jobs over the CSP1 provider feed: decode, normalise, republish, tail, audit.

CSP1 sends JSON with string ids and energy in kWh. Normalisation puts the
customer in the ``CSP1:`` namespace and stamps the record time; nothing is
looked up.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ampline.functions.text import tail_line
from ampline.functions.wire import json_bytes, utf8_text
from ampline.operators import decode
from ampline.operators.normalize import normalize_csp1
from ampline.sources.archive import after_positions, read_archive
from ampline.sources.sinks import write_decoded

CSP1_FEED = "csp1_feed"


def decoded_csp1(spark: SparkSession, data_dir: str, with_raw: bool = False) -> DataFrame:
    return decode.decode_csp1(read_archive(spark, data_dir, CSP1_FEED), with_raw=with_raw)


def decode_csp1_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CSP1 record decoded to typed fields, or rejected with a reason."""
    return decoded_csp1(spark, data_dir).select(*decode.CSP1_COLUMNS)


def normalize_csp1_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted CSP1 records as canonical transactions keyed by ``CSP1:``-prefixed customer."""
    return normalize_csp1(decode.accepted(decoded_csp1(spark, data_dir)))


def publish_csp1_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted CSP1 records re-encoded as unkeyed JSON payloads, as the provider writes them."""
    r = decode.accepted(decoded_csp1(spark, data_dir))
    return r.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.lit(None).cast("binary").alias("key"),
        json_bytes("customer_id", "charging_station_id", "kwh_charged").alias("value"),
    )


def tail_csp1_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable line per accepted CSP1 record: ``<key>: Customer … charged … kWh at …``."""
    env = read_archive(spark, data_dir, CSP1_FEED)
    r = decode.accepted(decode.decode_csp1(env, extra=("key",)))
    return r.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        tail_line(utf8_text(F.col("key")), F.col("customer_id"), F.col("kwh_charged"), F.col("charging_station_id")).alias(
            "line"
        ),
    )


@F.pandas_udf(StringType())
def fold_id(ids: pd.Series) -> pd.Series:
    """Trim white space, normalise to Unicode NFC and lower-case."""
    return ids.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).lower())


def customer_id_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded CSP1 customer ids that more than one distinct raw id maps to.

    Folding runs on distinct raw ids only (after a combining count per id),
    so the Python helper sees each id once however many records carry it.
    """
    r = decode.accepted(decoded_csp1(spark, data_dir)).where(F.col("customer_id").isNotNull())
    per_raw = r.groupBy("customer_id").agg(F.count(F.lit(1)).alias("records"))
    folded = per_raw.withColumn("folded", fold_id(F.col("customer_id")))
    groups = folded.groupBy("folded").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("records").cast("bigint").alias("records")
    )
    return groups.where(F.col("variants") > 1)


def incremental_csp1_batch(spark: SparkSession, data_dir: str, positions: DataFrame | None = None) -> DataFrame:
    """Canonical CSP1 rows for records at or after stored next positions per partition.

    ``positions`` has ``topic, partition, next_offset`` (as
    :func:`ampline.sources.archive.next_positions` gives for an earlier
    run); a partition without a stored position is read from its start.
    """
    env = after_positions(read_archive(spark, data_dir, CSP1_FEED), positions)
    return normalize_csp1(decode.accepted(decode.decode_csp1(env)))


def run_decode_csp1(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write decoded CSP1 records to a typed table and rejects to a quarantine."""
    write_decoded(decoded_csp1(spark, data_dir, with_raw=True), out_dir, decode.CSP1_COLUMNS)


def run_publish_csp1(spark: SparkSession, data_dir: str, out_dir: str, topic: str = "csp1_transactions") -> None:
    """Append accepted CSP1 records to ``out_dir`` in envelope form, unkeyed, as the provider publishes them.

    The folder mirrors the source positions: each record keeps its source
    partition, offset and record time, so a re-run that appends the same
    records produces archive copies that every reader collapses.
    """
    r = decode.accepted(decoded_csp1(spark, data_dir))
    envelope = r.select(
        F.lit(None).cast("binary").alias("key"),
        json_bytes("customer_id", "charging_station_id", "kwh_charged").alias("value"),
        F.lit(topic).alias("topic"),
        "partition",
        "offset",
        F.col("record_time").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    envelope.write.mode("append").parquet(out_dir)
