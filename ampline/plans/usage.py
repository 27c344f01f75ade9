"""Reports over the canonical transactions topic.

Every job here reads the ``transactions_feed`` archive, decodes it once with
:func:`ampline.operators.decode.canonical_usage` (accepted records, copies
collapsed) and aggregates. Customers are the record key as text and stations
the payload station; ids compare as exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ampline.functions.units import utc_day, utc_hour, utc_instant, utc_weekday
from ampline.functions.wire import json_bytes, utf8_bytes
from ampline.operators import decode, totals
from ampline.operators.metrics import metrics_text
from ampline.session import materialize, scratch_path
from ampline.sources.archive import read_archive
from ampline.sources.sinks import write_decoded, write_text
from ampline.streaming.store import TotalsStore

TRANSACTIONS = "transactions_feed"

# Decoded columns that the reports read, by what they group on.
CUSTOMER_KWH = ("key", "kwh_charged")
STATION_KWH = ("charging_station_id", "kwh_charged")
BOTH_KWH = ("key", "charging_station_id", "kwh_charged")


def usage_records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Accepted canonical records of the transactions archive, one row per record.

    ``columns`` names the decoded columns the report needs (all by default);
    copies are collapsed on those alone.
    """
    return decode.canonical_usage(read_archive(spark, data_dir, TRANSACTIONS), columns or None)


def count_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time transaction count per record key; null keys left out."""
    t = totals.totals_by(usage_records(spark, data_dir, *CUSTOMER_KWH), "key", "customer")
    return t.select("customer", "transaction_count")


def count_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time transaction count per payload station; records without one left out."""
    records = usage_records(spark, data_dir, *STATION_KWH)
    t = totals.totals_by(records, "charging_station_id", "charging_station")
    return t.select("charging_station", "transaction_count")


def kwh_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time kWh per record key, summed as double."""
    t = totals.totals_by(usage_records(spark, data_dir, *CUSTOMER_KWH), "key", "customer")
    return t.select("customer", "kwh_total")


def kwh_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time kWh per payload station, summed as double."""
    records = usage_records(spark, data_dir, *STATION_KWH)
    t = totals.totals_by(records, "charging_station_id", "charging_station")
    return t.select("charging_station", "kwh_total")


def usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's four stores in one table: count and kWh per customer and per station."""
    return totals.usage_totals(usage_records(spark, data_dir, *BOTH_KWH))


def customer_station_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and kWh per (customer, station) pair with both present."""
    r = usage_records(spark, data_dir, *BOTH_KWH).where(
        F.col("key").isNotNull() & F.col("charging_station_id").isNotNull()
    )
    return r.groupBy(F.col("key").alias("customer"), F.col("charging_station_id").alias("charging_station")).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum(F.col("kwh_charged").cast("double")).alias("kwh_total")
    )


def daily_usage_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and kWh per station and UTC day of the payload timestamp."""
    r = usage_records(spark, data_dir, "charging_station_id", "timestamp", "kwh_charged").where(
        F.col("timestamp").isNotNull() & F.col("charging_station_id").isNotNull()
    )
    return r.groupBy(F.col("charging_station_id").alias("charging_station"), utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum(F.col("kwh_charged").cast("double")).alias("kwh_total")
    )


def hourly_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load shape: count, kWh and mean kWh by UTC weekday (1 = Monday) and hour of the payload timestamp."""
    r = usage_records(spark, data_dir, "timestamp", "kwh_charged").where(F.col("timestamp").isNotNull())
    agg = r.groupBy(utc_weekday(F.col("timestamp")).alias("weekday"), utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum(F.col("kwh_charged").cast("double")).alias("kwh_total")
    )
    return agg.withColumn("avg_kwh", F.col("kwh_total") / F.col("transaction_count"))


# Period shown by default: the 84 days from 2026-01-05 to 2026-03-29 inclusive, UTC.
DEFAULT_PERIOD = ("2026-01-05T00:00:00Z", "2026-03-30T00:00:00Z")


def usage_in_period(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_PERIOD[0], end: str = DEFAULT_PERIOD[1]
) -> DataFrame:
    """Counter increase per customer and station for records with start <= record time < end."""
    r = usage_records(spark, data_dir, "key", "charging_station_id", "kwh_charged", "record_time")
    r = r.where((F.col("record_time") >= utc_instant(start)) & (F.col("record_time") < utc_instant(end)))
    return totals.usage_totals(r)


def customer_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: least and greatest payload timestamp (epoch ms) and record count."""
    r = usage_records(spark, data_dir, "key", "timestamp").where(F.col("key").isNotNull())
    return r.groupBy(F.col("key").alias("customer")).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"), F.count(F.lit(1)).alias("transaction_count")
    )


def provider_of_key(col: Column) -> Column:
    return F.when(col.startswith("CSP1:"), F.lit("csp1")).otherwise(F.lit("csp2"))


def new_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose first payload timestamp falls on each UTC day, per provider."""
    r = usage_records(spark, data_dir, "key", "timestamp").where(F.col("key").isNotNull() & F.col("timestamp").isNotNull())
    first = r.groupBy("key").agg(F.min("timestamp").alias("first_ts"))
    return first.groupBy(utc_day(F.col("first_ts")).alias("day"), provider_of_key(F.col("key")).alias("provider")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` (a top-k, merged from per-task top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def top_customers_by_kwh(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` customers with the most kWh; ties by customer in code-point order."""
    t = totals.totals_by(usage_records(spark, data_dir, *CUSTOMER_KWH), "key", "customer")
    ranked = _ranked(t, [F.col("kwh_total").desc(), F.col("customer").asc()], k)
    return ranked.select("rank", "customer", "kwh_total", "transaction_count")


def top_stations_by_count(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` busiest stations by transaction count; ties by station in code-point order."""
    records = usage_records(spark, data_dir, *STATION_KWH)
    t = totals.totals_by(records, "charging_station_id", "charging_station")
    ranked = _ranked(t, [F.col("transaction_count").desc(), F.col("charging_station").asc()], k)
    return ranked.select("rank", "charging_station", "transaction_count", "kwh_total")


def station_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: count, min, max, mean and sample standard deviation of kWh per transaction."""
    r = usage_records(spark, data_dir, *STATION_KWH).where(F.col("charging_station_id").isNotNull())
    kwh = F.col("kwh_charged").cast("double")
    return r.groupBy(F.col("charging_station_id").alias("charging_station")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.min(kwh).alias("min_kwh"),
        F.max(kwh).alias("max_kwh"),
        (F.sum(kwh) / F.count(F.lit(1))).alias("avg_kwh"),
        F.stddev_samp(kwh).alias("stddev_kwh"),
    )


def provider_share_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and provider: count, kWh and the provider's share of the station's kWh."""
    r = usage_records(spark, data_dir, "charging_station_id", "customer_id", "kwh_charged").where(
        F.col("charging_station_id").isNotNull()
    )
    provider = F.when(F.col("customer_id").startswith("CSP1:"), F.lit("csp1")).otherwise(F.lit("csp2"))
    agg = r.groupBy(F.col("charging_station_id").alias("charging_station"), provider.alias("provider")).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum(F.col("kwh_charged").cast("double")).alias("kwh_total")
    )
    # At most two rows per station, so the window group is bounded.
    station_total = F.sum("kwh_total").over(Window.partitionBy("charging_station"))
    return agg.withColumn("share", F.when(station_total != 0, F.col("kwh_total") / station_total))


def null_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records a totals dimension skips for a null group key, and their kWh; plus literal ``CSP1:null`` customers."""
    r = usage_records(spark, data_dir, "key", "charging_station_id", "customer_id", "kwh_charged")
    kwh = F.col("kwh_charged").cast("double")
    cases = [
        ("customer", F.col("key").isNull()),
        ("charging_station", F.col("charging_station_id").isNull()),
        ("customer_literal_null", F.col("customer_id") == F.lit("CSP1:null")),
    ]
    # One pass counts all three cases; the single result row is then unpivoted.
    sums = []
    for i, (_, cond) in enumerate(cases):
        sums.append(F.count(F.when(cond, F.lit(1))).alias(f"_n{i}"))
        sums.append(F.coalesce(F.sum(F.when(cond, kwh)), F.lit(0.0)).alias(f"_kwh{i}"))
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("dimension"), F.col(f"_n{i}").alias("skipped"), F.col(f"_kwh{i}").alias("skipped_kwh"))
            for i, (name, _) in enumerate(cases)
        ]
    )
    return r.agg(*sums).select(F.inline(rows))


def key_payload_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records whose record key differs from the payload customer (both null counts as equal)."""
    r = usage_records(spark, data_dir, "key", "customer_id")
    return r.where(~F.col("key").eqNullSafe(F.col("customer_id"))).select("partition", "offset", "key", "customer_id")


def running_totals_replay(
    spark: SparkSession, data_dir: str, block_offsets: int = totals.DEFAULT_BLOCK_OFFSETS
) -> DataFrame:
    """Each record's new running count and kWh for its customer and for its station, in (partition, offset) order."""
    rows = totals.entity_rows(usage_records(spark, data_dir, *BOTH_KWH)).select(
        "dimension", "entity_id", "partition", "offset", "kwh_charged"
    )
    # The rows feed both the block prefix table and the in-block windows;
    # writing them once to shared storage decodes the archive once.
    rows = materialize(rows, "running-totals-rows")
    running = totals.running_totals(rows, ["dimension", "entity_id"], block_offsets=block_offsets)
    return running.select("dimension", "entity_id", "partition", "offset", "running_count", "running_kwh")


def decode_transactions_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every canonical record decoded, with the key as text and a reject reason for undecodable ones."""
    return decode.decode_transactions(read_archive(spark, data_dir, TRANSACTIONS)).select(*decode.TRANSACTION_COLUMNS)


def encode_transactions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted canonical records re-encoded as keyed JSON payloads (null fields omitted)."""
    r = usage_records(spark, data_dir)
    return r.select(
        "partition",
        "offset",
        utf8_bytes(F.col("customer_id")).alias("key"),
        json_bytes("customer_id", "charging_station_id", "kwh_charged", "timestamp").alias("value"),
    )


def usage_dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage totals rendered as counter metrics text, one numbered line per row."""
    return metrics_text(totals.usage_totals(usage_records(spark, data_dir, *BOTH_KWH)))


# Cut between stored history and the new batch when merging totals: mid-period.
DEFAULT_UPSERT_CUT = "2026-02-16T00:00:00Z"


def totals_upsert(
    spark: SparkSession, data_dir: str, cut: str = DEFAULT_UPSERT_CUT, store_dir: str | None = None
) -> DataFrame:
    """Totals over records before ``cut``, stored, then merged with the batch at or after ``cut``.

    The batch is merged twice under the same id to show that a retry adds
    nothing; the result equals the totals over the whole archive.
    """
    # Both sides of the cut come from one decode of the archive.
    records = materialize(usage_records(spark, data_dir, *BOTH_KWH, "record_time"), "upsert-records")
    t = utc_instant(cut)
    store = TotalsStore(spark, store_dir or scratch_path(spark, "usage-totals-store"))
    store.apply("history", totals.usage_totals(records.where(F.col("record_time") < t)))
    batch = totals.usage_totals(records.where(F.col("record_time") >= t))
    store.apply(f"batch-from-{cut}", batch)
    store.apply(f"batch-from-{cut}", batch)
    return store.current()


def publish_dashboard(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the usage totals as a table and the metrics text as a file below ``out_dir``."""
    totals_table = totals.usage_totals(usage_records(spark, data_dir, *BOTH_KWH))
    totals_table.write.mode("overwrite").parquet(f"{out_dir}/usage_totals")
    stored = spark.read.parquet(f"{out_dir}/usage_totals")
    write_text(metrics_text(stored).orderBy("line_no"), f"{out_dir}/metrics")


def customer_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer (record key) and UTC day of the payload timestamp: transactions and kWh.

    The per-customer counterpart of :func:`daily_usage_by_station`, the basis
    of per-customer statements. Records with a null key or timestamp are left
    out.
    """
    r = usage_records(spark, data_dir, "key", "timestamp", "kwh_charged").where(
        F.col("key").isNotNull() & F.col("timestamp").isNotNull()
    )
    return r.groupBy(F.col("key").alias("customer"), utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum(F.col("kwh_charged").cast("double")).alias("kwh_total")
    )


def provider_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and UTC day of the payload timestamp: transactions, kWh and distinct active customers.

    The provider is ``csp1`` for record keys in the ``CSP1:`` namespace and
    ``csp2`` otherwise; records with a null key or timestamp are left out.
    Distinct customers are counted exactly: per provider and day they are
    combined map-side before the shuffle.
    """
    r = usage_records(spark, data_dir, "key", "timestamp", "kwh_charged").where(
        F.col("key").isNotNull() & F.col("timestamp").isNotNull()
    )
    per_customer = r.groupBy(
        provider_of_key(F.col("key")).alias("provider"), utc_day(F.col("timestamp")).alias("day"), "key"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("kwh_charged").cast("double")).alias("kwh"))
    return per_customer.groupBy("provider", "day").agg(
        F.sum("n").cast("bigint").alias("transaction_count"),
        F.sum("kwh").alias("kwh_total"),
        F.count(F.lit(1)).alias("active_customers"),
    )


def run_decode_transactions(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write decoded canonical records to a typed table and rejects to a quarantine."""
    decoded = decode.decode_transactions(read_archive(spark, data_dir, TRANSACTIONS), with_raw=True, extra=("record_time",))
    write_decoded(decoded, out_dir, decode.TRANSACTION_COLUMNS)


def store_usage_records(spark: SparkSession, data_dir: str, path: str) -> None:
    """Decode the transactions archive once and store the accepted records as a typed table.

    Every report here parses the raw archive; at scale, decode it once with
    this job and feed the reports' operators from :func:`read_usage_records`
    instead, so the JSON is parsed once per arrival of data rather than once
    per report. The table holds one row per record (copies collapsed).
    """
    usage_records(spark, data_dir).write.mode("overwrite").parquet(path)


def read_usage_records(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """Records stored by :func:`store_usage_records`, with only ``columns`` read (all by default)."""
    df = spark.read.parquet(path)
    return df.select("topic", "partition", "offset", *columns) if columns else df
