"""End-to-end jobs across both provider feeds.

Both normalisers write to one canonical topic; these jobs build that topic's
rows from the raw feeds, aggregate them, and reconcile what each provider
sent against what reached the canonical stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ampline.functions.units import utc_day_of_timestamp, wh_to_kwh
from ampline.operators import decode, totals
from ampline.operators.normalize import enrich_csp2, normalize_csp1
from ampline.plans.csp1 import CSP1_FEED, decoded_csp1
from ampline.plans.csp2 import CSP2_FEED, decoded_csp2, flag_mapped
from ampline.plans.mappings import current_mapping, write_mapping_topics
from ampline.plans.usage import TRANSACTIONS, publish_dashboard
from ampline.session import scratch_path
from ampline.sources.archive import read_archive, table_path
from ampline.sources.sinks import canonical_records, write_topic

CSP1_TOPIC = "csp1_transactions"
CSP2_TOPIC = "csp2_transactions"


def canonical_transactions(
    spark: SparkSession, data_dir: str, clock: Column | None = None, mappings_dir: str | None = None
) -> DataFrame:
    """UNION ALL of both normalisers' rows, tagged with the source topic; no payload deduplication.

    The mapping changelogs are those in ``mappings_dir``, by default ``data_dir``.
    """
    csp1 = normalize_csp1(decode.accepted(decoded_csp1(spark, data_dir)))
    csp2 = enrich_csp2(
        decode.accepted(decoded_csp2(spark, data_dir)),
        current_mapping(spark, mappings_dir or data_dir, "customer"),
        current_mapping(spark, mappings_dir or data_dir, "station"),
        clock,
    )
    return csp1.select(F.lit(CSP1_TOPIC).alias("source_topic"), "*").unionByName(
        csp2.select(F.lit(CSP2_TOPIC).alias("source_topic"), "*")
    )


def merged_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and kWh per customer and per station across both provider feeds, from the raw topics."""
    rows = canonical_transactions(spark, data_dir)
    return totals.usage_totals(rows, customer_col="customer_id", station_col="charging_station_id")


def energy_outlier_records(spark: SparkSession, data_dir: str, max_kwh: float = 1000.0) -> DataFrame:
    """Accepted provider records with negative kWh or kWh above ``max_kwh``."""
    csp1 = decode.decode_csp1(read_archive(spark, data_dir, CSP1_FEED), columns=["kwh_charged"])
    csp2 = decode.decode_csp2(read_archive(spark, data_dir, CSP2_FEED), columns=["wh_charged"])
    csp1 = decode.accepted(csp1).select("topic", "partition", "offset", F.col("kwh_charged").alias("kwh"))
    csp2 = decode.accepted(csp2).select("topic", "partition", "offset", wh_to_kwh(F.col("wh_charged")).alias("kwh"))
    both = csp1.unionByName(csp2)
    kind = F.when(F.col("kwh") < 0, F.lit("negative")).when(F.col("kwh") > F.lit(max_kwh), F.lit("too_large"))
    return both.select("topic", "partition", "offset", "kwh", kind.alias("kind")).where(F.col("kind").isNotNull())


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per feed and reason class, with the feed's record count."""
    only_reason = ["reject_reason"]
    feeds = [
        decode.decode_csp1(read_archive(spark, data_dir, CSP1_FEED), columns=only_reason),
        decode.decode_csp2(read_archive(spark, data_dir, CSP2_FEED), columns=only_reason),
        decode.decode_transactions(read_archive(spark, data_dir, TRANSACTIONS), columns=only_reason),
    ]
    reasons = feeds[0].select("topic", "reject_reason")
    for f in feeds[1:]:
        reasons = reasons.unionByName(f.select("topic", "reject_reason"))
    per_reason = reasons.groupBy("topic", "reject_reason").agg(F.count(F.lit(1)).alias("n"))
    # At most seven rows per topic, so the per-topic window is small, and the
    # feeds are decoded once (a join back to a total would decode them twice).
    total = F.sum("n").over(Window.partitionBy("topic")).cast("bigint")
    counted = per_reason.select("topic", "reject_reason", "n", total.alias("total"))
    return counted.where(F.col("reject_reason").isNotNull()).select(
        "topic", F.col("reject_reason").alias("reason_class"), F.col("n").alias("rejected"), "total"
    )


def provider_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and UTC day of record time: received, rejected, dropped by lookups, emitted, emitted kWh."""
    d1 = decoded_csp1(spark, data_dir).select(
        F.lit("csp1").alias("provider"),
        "record_time",
        F.col("reject_reason").isNotNull().alias("is_rejected"),
        F.lit(False).alias("is_dropped"),
        F.col("kwh_charged").cast("double").alias("kwh"),
    )
    d2 = flag_mapped(spark, data_dir, decoded_csp2(spark, data_dir))
    accepted2 = F.col("reject_reason").isNull()
    mapped2 = F.col("customer_mapped") & F.col("station_mapped")
    d2 = d2.select(
        F.lit("csp2").alias("provider"),
        "record_time",
        (~accepted2).alias("is_rejected"),
        (accepted2 & ~mapped2).alias("is_dropped"),
        wh_to_kwh(F.col("wh_charged")).cast("double").alias("kwh"),
    )
    rows = d1.unionByName(d2)
    emitted = ~F.col("is_rejected") & ~F.col("is_dropped")
    agg = rows.groupBy("provider", utc_day_of_timestamp(F.col("record_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("received"),
        F.count(F.when(F.col("is_rejected"), F.lit(1))).alias("rejected"),
        F.count(F.when(F.col("is_dropped"), F.lit(1))).alias("dropped"),
        F.count(F.when(emitted, F.lit(1))).alias("emitted"),
        F.coalesce(F.sum(F.when(emitted, F.col("kwh"))), F.lit(0.0)).alias("emitted_kwh"),
    )
    return agg


def write_canonical_topic(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write both providers' transactions as the archive ``transactions_feed.parquet``, and the rejects to ``quarantine``.

    Jobs over the canonical topic can take ``out_dir`` as their data folder.
    """
    write_topic(canonical_records(canonical_transactions(spark, data_dir)), table_path(out_dir, "transactions_feed"), "overwrite")
    _write_rejects(spark, data_dir, out_dir)


def _write_rejects(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    rejects = decode.quarantine_rows(decoded_csp1(spark, data_dir, with_raw=True)).unionByName(
        decode.quarantine_rows(decoded_csp2(spark, data_dir, with_raw=True))
    )
    rejects.write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def publish_canonical_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both providers' transactions as records of one topic, written to shared storage and read back."""
    out_dir = scratch_path(spark, "canonical-topic")
    write_canonical_topic(spark, data_dir, out_dir)
    return spark.read.parquet(table_path(out_dir, "transactions_feed"))


def run_sources_to_dashboard(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Run all steps from the sources to the dashboard, below ``out_dir``.

    The SQL mapping tables go to their changelog topics, both feeds to the
    canonical topic and ``quarantine``, and that topic's totals and metrics text to
    ``dashboard``. CSP2 transactions take their record time, so a repeated run adds
    only copies, which count once.
    """
    write_mapping_topics(spark, data_dir, out_dir)
    rows = canonical_transactions(spark, data_dir, F.unix_millis("record_time"), mappings_dir=out_dir)
    write_topic(canonical_records(rows), table_path(out_dir, TRANSACTIONS))
    _write_rejects(spark, data_dir, out_dir)
    publish_dashboard(spark, out_dir, f"{out_dir}/dashboard")


def sources_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per customer and station after a run of all steps from the sources to the dashboard."""
    out_dir = scratch_path(spark, "sources-to-dashboard")
    run_sources_to_dashboard(spark, data_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/dashboard/usage_totals")
