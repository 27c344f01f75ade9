"""Counter readings per customer and station: the usage of any period is the difference of two.

A daily history holds each entity's totals up to the end of every day on which it
had records. A reading within a day adds that day's records up to the instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ampline.functions.units import utc_day_of_timestamp, utc_instant
from ampline.operators import totals
from ampline.plans.usage import BOTH_KWH, DEFAULT_PERIOD, usage_records
from ampline.session import scratch_path

ENTITY = ["dimension", "entity_id"]


def counter_history(records: DataFrame) -> DataFrame:
    """``dimension, entity_id, day, transaction_count, kwh_total``: totals up to the end of each day with records.

    An entity's window has one row per day, however many records it has.
    """
    rows = totals.entity_rows(records).select(
        *ENTITY, utc_day_of_timestamp(F.col("record_time")).alias("day"), F.col("kwh_charged").cast("double").alias("kwh")
    )
    daily = rows.groupBy(*ENTITY, "day").agg(F.count("*").alias("n"), F.sum("kwh").alias("kwh"))
    so_far = Window.partitionBy(*ENTITY).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        *ENTITY, "day", F.sum("n").over(so_far).alias("transaction_count"), F.sum("kwh").over(so_far).alias("kwh_total")
    )


def _reading(history: DataFrame, records: DataFrame, instant: str, sign: int) -> DataFrame:
    """What the counters show at an instant, times ``sign``."""
    at = utc_instant(instant)
    whole = history.where(F.col("day") < F.to_date(at)).groupBy(*ENTITY)
    values = F.struct("transaction_count", "kwh_total")
    days = whole.agg(F.max_by(values, "day").alias("last")).select(*ENTITY, "last.*")
    rest = records.where((F.col("record_time") >= F.date_trunc("day", at)) & (F.col("record_time") < at))
    both = days.unionByName(totals.usage_totals(rest))
    return both.withColumns({c: F.col(c) * sign for c in ("transaction_count", "kwh_total")})


def usage_between(history: DataFrame, records: DataFrame, start: str, end: str) -> DataFrame:
    """Count and kWh of each entity with records from ``start`` until before ``end``.

    Of ``records``, only those of the first and the last day up to the two instants are read.
    """
    both = _reading(history, records, end, 1).unionByName(_reading(history, records, start, -1))
    counted = F.sum("transaction_count").alias("transaction_count"), F.sum("kwh_total").alias("kwh_total")
    return both.groupBy(*ENTITY).agg(*counted).where("transaction_count > 0")


def store_counter_history(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the history of the transactions archive as a table."""
    counter_history(usage_records(spark, data_dir, *BOTH_KWH, "record_time")).write.mode("overwrite").parquet(path)


def usage_from_counters(
    spark: SparkSession, data_dir: str, path: str, start: str = DEFAULT_PERIOD[0], end: str = DEFAULT_PERIOD[1]
) -> DataFrame:
    """The usage of a period, from the history stored at ``path`` and the records of its partial days."""
    return usage_between(spark.read.parquet(path), usage_records(spark, data_dir, *BOTH_KWH, "record_time"), start, end)


def usage_counter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counter history of all customers and stations, stored and read back."""
    path = scratch_path(spark, "counter-history")
    store_counter_history(spark, data_dir, path)
    return spark.read.parquet(path)
