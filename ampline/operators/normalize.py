"""Normalisers: provider records to canonical transactions.

CSP1 records keep their station and energy; the customer gets the ``CSP1:``
namespace and the timestamp is the record time. CSP2 records are enriched
through the customer and station mappings (the station table's values carry
their own namespace), Wh become kWh in 32-bit float, and the timestamp is the
processing time. Both write rows keyed by the canonical customer id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampline.functions.units import prefix_id, wh_to_kwh
from ampline.operators import lookups
from ampline.schemas import CANONICAL_COLUMNS

CSP1_PREFIX = "CSP1:"


def normalize_csp1(accepted_csp1: DataFrame) -> DataFrame:
    """Accepted CSP1 rows to canonical rows (:data:`ampline.schemas.CANONICAL_COLUMNS`)."""
    customer = prefix_id(CSP1_PREFIX, F.col("customer_id"))
    return accepted_csp1.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        customer.alias("key"),
        customer.alias("customer_id"),
        "charging_station_id",
        "kwh_charged",
        F.unix_millis(F.col("record_time")).alias("timestamp"),
    )


def processing_time_ms() -> Column:
    """Wall-clock time of the query (fixed per query or micro-batch) in epoch milliseconds."""
    return F.unix_millis(F.current_timestamp())


def enrich_csp2(
    accepted_csp2: DataFrame,
    customer_map: DataFrame,
    station_map: DataFrame,
    clock: Column | None = None,
) -> DataFrame:
    """Accepted CSP2 rows through both mappings to canonical rows.

    ``customer_map`` and ``station_map`` have ``csp2_id, our_id``. Records
    with a null or unmapped id are dropped. ``clock`` gives the timestamp
    (epoch ms); by default the processing time, and replays pass the record
    time.
    """
    facts = accepted_csp2.select("partition", "offset", "record_time", "customer_id", "charging_station_id", "wh_charged")
    with_customer = lookups.lookup(facts, customer_map, "customer_id", "_customer")
    with_station = lookups.lookup(with_customer, station_map, "charging_station_id", "_station")
    return canonical_from_enriched(with_station, clock)


def canonical_from_enriched(enriched: DataFrame, clock: Column | None = None) -> DataFrame:
    """Canonical rows from facts carrying resolved ``_customer`` and ``_station``."""
    return enriched.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("_customer").alias("key"),
        F.col("_customer").alias("customer_id"),
        F.col("_station").alias("charging_station_id"),
        wh_to_kwh(F.col("wh_charged")).alias("kwh_charged"),
        (clock if clock is not None else processing_time_ms()).alias("timestamp"),
    ).select(*CANONICAL_COLUMNS)
