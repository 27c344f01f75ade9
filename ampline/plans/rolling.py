"""Daily summaries that merge: usage, active customers, typical energy and heavy customers of any days.

Each day's summary holds sketches of fixed size beside exact counts. A period of
days merges its summaries and never goes back to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ampline.functions.units import utc_day_of_timestamp
from ampline.plans.usage import usage_records
from ampline.session import scratch_path

DAYS = 28
#: Accuracy of the quantile sketch (rank errors stay well under 1%) and of the distinct count (1.6%).
QUANTILE_K = 800
DISTINCT_LG_K = 12
#: Customers tracked by the frequency sketch: its error stays under 0.03% of all records.
TRACKED_CUSTOMERS = 10_000
#: Customers are heavy from this share on; the list is cut a little below it, by what the sketch may miss.
HEAVY_SHARE = 0.01
LISTED_SHARE = 0.0095


def _merged(rows: str | None = None) -> dict[str, Column]:
    """The aggregates that merge station summaries, over a window where one is named."""
    over = f" over {rows}" if rows else ""
    return {
        "transaction_count": F.expr(f"sum(transaction_count){over}"),
        "kwh_total": F.expr(f"sum(kwh_total){over}"),
        "customers": F.expr(f"hll_union_agg(customers){over}"),
        "energy": F.expr(f"kll_merge_agg_double(energy){over}"),
    }


def _profile(merged: DataFrame, *keys: str) -> DataFrame:
    quantiles = F.expr("kll_sketch_get_quantile_double(energy, array(0.5D, 0.95D))")
    return merged.select(
        *keys,
        "transaction_count",
        "kwh_total",
        F.hll_sketch_estimate("customers").alias("active_customers"),
        quantiles[0].alias("p50_kwh"),
        quantiles[1].alias("p95_kwh"),
    )


def station_summaries(records: DataFrame) -> DataFrame:
    """Per station and UTC day: count, kWh, and sketches of its customers and of the energy per transaction."""
    kwh = F.col("kwh_charged").cast("double")
    rows = records.where("charging_station_id is not null").select(
        F.col("charging_station_id").alias("charging_station"),
        utc_day_of_timestamp(F.col("record_time")).alias("day"),
        "key",
        kwh.alias("kwh"),
    )
    return rows.groupBy("charging_station", "day").agg(
        F.count("*").alias("transaction_count"),
        F.sum("kwh").alias("kwh_total"),
        F.hll_sketch_agg("key", DISTINCT_LG_K).alias("customers"),
        F.expr(f"kll_sketch_agg_double(kwh, {QUANTILE_K})").alias("energy"),
    )


def station_profile(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Usage, active customers and typical energy per station over the days from ``first`` to ``last``."""
    some = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    merged = some.groupBy("charging_station").agg(*[c.alias(name) for name, c in _merged().items()])
    return _profile(merged, "charging_station")


def rolling_profiles(summaries: DataFrame, days: int = DAYS) -> DataFrame:
    """:func:`station_profile` over the ``days`` days up to each day on which a station has records."""
    rows = f"(partition by charging_station order by unix_date(day) range between {days - 1} preceding and current row)"
    merged = summaries.select("charging_station", "day", *[c.alias(name) for name, c in _merged(rows).items()])
    return _profile(merged, "charging_station", "day")


def rolling_station_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day, usage, active customers and typical energy of the last 28 days, from stored summaries."""
    path = scratch_path(spark, "station-summaries")
    station_summaries(usage_records(spark, data_dir, "key", "charging_station_id", "kwh_charged", "record_time")).write.parquet(path)
    return rolling_profiles(spark.read.parquet(path))


def customer_summaries(records: DataFrame) -> DataFrame:
    """Per UTC day: the number of records with a customer, and a sketch of the most frequent customers."""
    rows = records.where("key is not null").select("key", utc_day_of_timestamp(F.col("record_time")).alias("day"))
    sketch = F.call_function("approx_top_k_accumulate", F.col("key"), F.lit(TRACKED_CUSTOMERS))
    return rows.groupBy("day").agg(F.count("*").alias("records"), sketch.alias("customers"))


def heavy_customers(summaries: DataFrame, *keys: str) -> DataFrame:
    """``customer, est_count, total_count`` of the heavy customers of each group of day summaries."""
    merged = summaries.groupBy(*keys).agg(
        F.sum("records").alias("total_count"),
        F.call_function("approx_top_k_combine", F.col("customers"), F.lit(TRACKED_CUSTOMERS)).alias("customers"),
    )
    # Fewer than 1 / LISTED_SHARE customers can be listed.
    top = F.call_function("approx_top_k_estimate", F.col("customers"), F.lit(int(2 / LISTED_SHARE)))
    found = merged.select(*keys, "total_count", F.inline(top).alias("customer", "est_count"))
    return found.where(F.col("est_count") >= LISTED_SHARE * F.col("total_count")).select(*keys, "customer", "est_count", "total_count")


def rolling_heavy(summaries: DataFrame, days: int = DAYS) -> DataFrame:
    """The heavy customers of the ``days`` days up to each day with records."""
    later = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("until")
    spread = summaries.select("records", "customers", later).join(summaries.select(F.col("day").alias("until")), "until", "left_semi")
    return heavy_customers(spread, "until").withColumnRenamed("until", "day")


def rolling_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, the customers with at least 1% of the last 28 days' transactions, from stored summaries."""
    path = scratch_path(spark, "customer-summaries")
    customer_summaries(usage_records(spark, data_dir, "key", "record_time")).write.parquet(path)
    return rolling_heavy(spark.read.parquet(path))
