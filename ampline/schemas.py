"""Fixed schemas of every record type the pipelines read or write.

Schemas are declared, never inferred: a topic archive is read with the envelope
schema, and payloads are decoded against the field lists below.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The form in which a streaming source delivers a topic record; the archives
# of every topic are stored in it.
ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Columns that identify one record of a topic; archive copies share them.
RECORD_ID = ["topic", "partition", "offset"]

# SQL id-mapping table of the CSP2 provider.
MAPPING_TABLE = StructType(
    [StructField("csp2_id", LongType()), StructField("our_id", StringType())]
)

# Canonical transaction as written to the shared transactions topic.
CANONICAL = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("charging_station_id", StringType()),
        StructField("kwh_charged", FloatType()),
        StructField("timestamp", LongType()),
    ]
)

# Canonical rows with their source position, the output of both normalisers.
CANONICAL_ROWS = StructType(
    [
        StructField("source_partition", IntegerType()),
        StructField("source_offset", LongType()),
        StructField("key", StringType()),
        StructField("customer_id", StringType()),
        StructField("charging_station_id", StringType()),
        StructField("kwh_charged", FloatType()),
        StructField("timestamp", LongType()),
    ]
)

CANONICAL_COLUMNS = [f.name for f in CANONICAL_ROWS.fields]

# Totals per dimension: the four dashboard stores in one table.
USAGE_TOTALS = StructType(
    [
        StructField("dimension", StringType()),
        StructField("entity_id", StringType()),
        StructField("transaction_count", LongType()),
        StructField("kwh_total", DoubleType()),
    ]
)

MAPPING_STATE = StructType(
    [
        StructField("mapping", StringType()),
        StructField("csp2_id", IntegerType()),
        StructField("our_id", StringType()),
    ]
)

QUARANTINE = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("record_time", TimestampType()),
        StructField("value", BinaryType()),
        StructField("reject_reason", StringType()),
    ]
)

__all__ = [
    "ENVELOPE",
    "RECORD_ID",
    "MAPPING_TABLE",
    "CANONICAL",
    "CANONICAL_ROWS",
    "CANONICAL_COLUMNS",
    "USAGE_TOTALS",
    "MAPPING_STATE",
    "QUARANTINE",
]
