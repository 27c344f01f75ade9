"""What the payloads of the feeds look like, to notice when a provider changes them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ampline.functions import wire
from ampline.operators import decode
from ampline.session import scratch_path
from ampline.sources.archive import distinct_records, read_archive

FEED_PAYLOADS = {
    "csp1_feed": decode.CSP1_PAYLOAD,
    "csp2_feed": decode.CSP2_PAYLOAD,
    "transactions_feed": decode.CANONICAL_PAYLOAD,
}
# Reasons for which a payload that is an object can be rejected.
FIELD_REASONS = ("non_finite_energy", "bad_id")


def _type_of_variant(value: Column) -> Column:
    name = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (name == "VOID"), "null")
        .when(name == "STRING", "text")
        .when(name == "BOOLEAN", "boolean")
        .when(name.startswith("OBJECT"), "object")
        .when(name.startswith("ARRAY"), "array")
        .otherwise("number")
    )


# Lets a repeated name inside an object keep its last value, as the decoders do.
REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"


def payload_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, partition, offset, record_time, value`` of every payload that reads as an object.

    A payload counts also if a field's value gets it rejected. Copies in the archive count once.
    """
    feeds = []
    for name, payload in FEED_PAYLOADS.items():
        decoded = decode.decode_payloads(read_archive(spark, data_dir, name), payload)
        objects = decoded.where(F.col("reject_reason").isNull() | F.col("reject_reason").isin(*FIELD_REASONS))
        feeds.append(distinct_records(objects.select("topic", "partition", "offset", "record_time", "value")))
    return reduce(DataFrame.unionByName, feeds)


def store_payloads(objects: DataFrame, path: str) -> None:
    """Parse each ``value`` once, with all its fields, and store it as the variant ``payload``.

    Later jobs read any field from it by its path, such as
    ``variant_get(payload, '$.kwh_charged', 'double')``, also fields that no schema knows.
    """
    options = {k: v for k, v in wire.JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    parsed = F.from_json(wire.utf8_text(F.col("value")), "variant", options)
    spark = objects.sparkSession
    before = spark.conf.get(REPEATED_NAMES)
    spark.conf.set(REPEATED_NAMES, "true")
    try:
        objects.withColumn("payload", parsed).drop("value").write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(REPEATED_NAMES, before)


def payload_fields(payloads: DataFrame) -> DataFrame:
    """One row per record and top-level field of stored payloads, with its value in the column of its type.

    Texts and booleans are in ``text_value``, numbers in ``number_value``, objects and arrays in ``json_value``.
    """
    fields = payloads.select(
        "topic", "partition", "offset", "record_time", F.explode(F.col("payload").cast("map<string,variant>")).alias("field", "value")
    )
    typed = fields.withColumn("value_type", _type_of_variant(F.col("value")))

    def value(kind: str, *types: str) -> Column:
        return F.when(F.col("value_type").isin(*types), F.try_variant_get("value", "$", kind))

    return typed.select(
        *fields.columns[:5],
        "value_type",
        value("string", "text", "boolean").alias("text_value"),
        value("double", "number").alias("number_value"),
        F.when(F.col("value_type").isin("object", "array"), F.to_json("value")).alias("json_value"),
    )


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "payloads")
    store_payloads(payload_objects(spark, data_dir), path)
    return spark.read.parquet(path)


def queryable_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of every payload in typed form, read from the stored payloads."""
    return payload_fields(_stored(spark, data_dir)).drop("record_time")


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, field name and value type: how many records carry it, and when first and last."""
    return (
        payload_fields(_stored(spark, data_dir))
        .groupBy("topic", "field", "value_type")
        .agg(F.count("*").alias("records"), F.min("record_time").alias("first_time"), F.max("record_time").alias("last_time"))
    )
