"""Jobs over the CSP2 provider feed: decode, enrich through the mappings, audit drops.

CSP2 sends integer ids and energy in Wh. A record becomes a canonical
transaction only when both its customer and its station id map to canonical
ids. Live enrichment uses the mappings' current state; the as-of variants
replay each record against the mapping in force at its record time, which
makes backfills reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ampline.functions.units import utc_day_of_timestamp, wh_to_kwh
from ampline.operators import decode, lookups
from ampline.operators.normalize import canonical_from_enriched, enrich_csp2
from ampline.plans.mappings import current_mapping, mapping_changes
from ampline.sources.archive import read_archive, table_path
from ampline.sources.sinks import canonical_records, write_decoded, write_topic

CSP2_FEED = "csp2_feed"


def decoded_csp2(spark: SparkSession, data_dir: str, with_raw: bool = False) -> DataFrame:
    return decode.decode_csp2(read_archive(spark, data_dir, CSP2_FEED), with_raw=with_raw)


def decode_csp2_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CSP2 record decoded to typed fields, or rejected with a reason."""
    return decoded_csp2(spark, data_dir).select(*decode.CSP2_COLUMNS)


def enrich_csp2_feed(spark: SparkSession, data_dir: str, clock: Column | None = None) -> DataFrame:
    """Accepted CSP2 records with both ids mapped, as canonical transactions (timestamp = processing time)."""
    accepted = decode.accepted(decoded_csp2(spark, data_dir))
    return enrich_csp2(
        accepted, current_mapping(spark, data_dir, "customer"), current_mapping(spark, data_dir, "station"), clock
    )


def flag_mapped(spark: SparkSession, data_dir: str, facts: DataFrame) -> DataFrame:
    """Add ``customer_mapped`` and ``station_mapped``: whether each id has a current mapping.

    Left joins against the id sets of both mappings; each set is broadcast
    only when its row count is within the bound.
    """
    flagged = facts
    for mapping, fact_col, flag in (
        ("customer", "customer_id", "customer_mapped"),
        ("station", "charging_station_id", "station_mapped"),
    ):
        ids = lookups.bounded_broadcast(current_mapping(spark, data_dir, mapping).select(F.col("csp2_id").alias(f"_{flag}")))
        flagged = (
            flagged.join(ids, flagged[fact_col] == ids[f"_{flag}"], "left")
            .withColumn(flag, F.col(f"_{flag}").isNotNull())
            .drop(f"_{flag}")
        )
    return flagged


def _mapped_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_mapped(spark, data_dir, decode.accepted(decoded_csp2(spark, data_dir)))


def unmatched_csp2_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted CSP2 records the enrichment drops, with the first reason that applies."""
    f = _mapped_flags(spark, data_dir)
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
        .when(~F.col("customer_mapped"), F.lit("unknown_customer"))
        .when(F.col("charging_station_id").isNull(), F.lit("null_station"))
        .when(~F.col("station_mapped"), F.lit("unknown_station"))
    )
    return f.select("partition", "offset", "customer_id", "charging_station_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def csp2_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of record time: accepted CSP2 records and how many each mapping can enrich."""
    f = _mapped_flags(spark, data_dir)
    agg = f.groupBy(utc_day_of_timestamp(F.col("record_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("customer_mapped"), F.lit(1))).alias("customer_mapped"),
        F.count(F.when(F.col("station_mapped"), F.lit(1))).alias("station_mapped"),
        F.count(F.when(F.col("customer_mapped") & F.col("station_mapped"), F.lit(1))).alias("both_mapped"),
    )
    return agg.withColumn("coverage", F.col("both_mapped") / F.col("records"))


def lookup_as_of_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSP2 facts with the customer mapping in force at their record time; facts without one are dropped."""
    facts = decode.accepted(decoded_csp2(spark, data_dir)).where(F.col("customer_id").isNotNull())
    intervals = lookups.validity_intervals(mapping_changes(spark, data_dir, "customer", distinct=False))
    resolved = lookups.lookup_as_of(facts, intervals, "customer_id", "record_time", "_customer")
    return resolved.select(
        "partition", "offset", F.col("_customer").alias("customer_id"), "charging_station_id", "wh_charged"
    )


def enrich_csp2_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible CSP2 backfill: both ids resolved as of the record time, timestamp = record time."""
    facts = decode.accepted(decoded_csp2(spark, data_dir))
    customers = lookups.validity_intervals(mapping_changes(spark, data_dir, "customer", distinct=False))
    stations = lookups.validity_intervals(mapping_changes(spark, data_dir, "station", distinct=False))
    step = lookups.lookup_as_of(facts, customers, "customer_id", "record_time", "_customer")
    step = lookups.lookup_as_of(step, stations, "charging_station_id", "record_time", "_station")
    return canonical_from_enriched(step, F.unix_millis(F.col("record_time")))


def recover_late_mapped_csp2(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSP2 transactions that had no mapping at their record time, but have one now.

    They complete :func:`enrich_csp2_as_of`: no record is in both, and together
    they hold every record that the current mappings can enrich. The two flags tell
    which id was missing.
    """
    facts = decode.accepted(decoded_csp2(spark, data_dir))
    ids = (("customer", "customer_id"), ("station", "charging_station_id"))
    for mapping, fact_id in ids:
        intervals = lookups.validity_intervals(mapping_changes(spark, data_dir, mapping, distinct=False))
        facts = lookups.lookup_as_of(facts, intervals, fact_id, "record_time", f"_{mapping}_then", keep_unmapped=True)
    facts = facts.where(F.col("_customer_then").isNull() | F.col("_station_then").isNull())
    for mapping, fact_id in ids:
        facts = lookups.lookup(facts, current_mapping(spark, data_dir, mapping), fact_id, f"_{mapping}")
    return facts.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("_customer").alias("key"),
        F.col("_customer").alias("customer_id"),
        F.col("_station").alias("charging_station_id"),
        wh_to_kwh(F.col("wh_charged")).alias("kwh_charged"),
        F.unix_millis("record_time").alias("timestamp"),
        F.col("_customer_then").isNull().alias("customer_was_missing"),
        F.col("_station_then").isNull().alias("station_was_missing"),
    )


def run_csp2_recovery(spark: SparkSession, data_dir: str, topic_dir: str) -> None:
    """Add the recovered transactions to the canonical topic in ``topic_dir``, each once.

    A record's offset follows from its source position, so records that an
    earlier run added are known by it, even if their mapping has changed since.
    """
    records = canonical_records(recover_late_mapped_csp2(spark, data_dir), source_topic="csp2_transactions")
    known = read_archive(spark, topic_dir, "transactions_feed", spread=False).select("offset")
    new = records.join(known, "offset", "left_anti").select(records.columns)
    write_topic(new, table_path(topic_dir, "transactions_feed"))


def run_decode_csp2(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write decoded CSP2 records to a typed table and rejects to a quarantine."""
    write_decoded(decoded_csp2(spark, data_dir, with_raw=True), out_dir, decode.CSP2_COLUMNS)


def run_csp2_backfill(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the as-of CSP2 backfill as records of the canonical topic, and its rejects to a quarantine."""
    records = canonical_records(enrich_csp2_as_of(spark, data_dir), source_topic="csp2_transactions")
    write_topic(records, f"{out_dir}/canonical", "overwrite")
    decode.quarantine_rows(decoded_csp2(spark, data_dir, with_raw=True)).write.mode("overwrite").parquet(
        f"{out_dir}/quarantine"
    )
