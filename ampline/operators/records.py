"""Record-shaping steps of a table-to-topic copier.

A table row becomes a record whose value is the whole row. The key is then
built from value fields, narrowed to a single field, and the value is
narrowed too, before converters turn both into bytes. Each step is a
projection over ``key`` and ``value`` columns, so the steps chain on any
DataFrame of records, in batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_as_records(table: DataFrame, topic: str) -> DataFrame:
    """Each row as a record ``topic, key (null), value (struct of the row)``."""
    return table.select(
        F.lit(topic).alias("topic"), F.lit(None).alias("key"), F.struct(*table.columns).alias("value")
    )


def value_to_key(records: DataFrame, fields: list[str]) -> DataFrame:
    """Replace the key by a struct of the named value fields."""
    return records.withColumn("key", F.struct(*[F.col("value")[f].alias(f) for f in fields]))


def extract_key_field(records: DataFrame, name: str) -> DataFrame:
    """Replace a struct key by one of its fields."""
    return records.withColumn("key", F.col("key")[name])


def extract_value_field(records: DataFrame, name: str) -> DataFrame:
    """Replace a struct value by one of its fields (a null field makes the record a delete)."""
    return records.withColumn("value", F.col("value")[name])
