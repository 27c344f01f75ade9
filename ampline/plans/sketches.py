"""Approximate reports for dashboards at scale.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which merge
across tasks and stay small per group; at low cardinality they hold exact
coupon lists, so small groups come out exact. Quantiles use Spark's
approximate percentile with a rank error far below one percent. Heavy hitters
are counted exactly with map-side combining, which makes a hot customer
cheap, and cut at a fraction of all records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ampline.functions.units import utc_day
from ampline.plans.usage import usage_records
from ampline.session import materialize

# log2 of HLL buckets: 2^14 buckets give about 0.8% standard error.
HLL_LG_K = 14
# Rank accuracy of approximate percentiles: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct(col: str) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K)), F.lit(0))


def approx_distinct_customers_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers (record keys) per station; 0 for a station whose records have no key."""
    r = usage_records(spark, data_dir, "key", "charging_station_id").where(F.col("charging_station_id").isNotNull())
    return r.groupBy(F.col("charging_station_id").alias("charging_station")).agg(
        approx_distinct("key").alias("distinct_customers")
    )


def approx_active_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per UTC day of the payload timestamp; 0 for a day whose records have no key."""
    r = usage_records(spark, data_dir, "key", "timestamp").where(F.col("timestamp").isNotNull())
    return r.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(approx_distinct("key").alias("active_customers"))


def kwh_quantiles_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of kWh per transaction, per station."""
    r = usage_records(spark, data_dir, "charging_station_id", "kwh_charged").where(F.col("charging_station_id").isNotNull())
    q = F.percentile_approx(F.col("kwh_charged").cast("double"), [0.5, 0.95], PERCENTILE_ACCURACY)
    agg = r.groupBy(F.col("charging_station_id").alias("charging_station")).agg(q.alias("_q"))
    return agg.select("charging_station", F.col("_q")[0].alias("p50_kwh"), F.col("_q")[1].alias("p95_kwh"))


def heavy_hitter_customers(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """Customers holding at least ``fraction`` of all records with a key.

    Counts per key are exact and combined map-side. They are written once
    (one row per customer) so that the total, a scalar subquery, and the
    threshold read the same counts without decoding the archive twice; no
    row passes through the driver.
    """
    counts = (
        usage_records(spark, data_dir, "key")
        .where(F.col("key").isNotNull())
        .groupBy(F.col("key").alias("customer"))
        .agg(F.count(F.lit(1)).alias("est_count"))
    )
    counts = materialize(counts, "customer-counts")
    total = counts.select(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= F.lit(fraction) * total)
