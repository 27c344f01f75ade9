"""Monthly usage statements per customer that stay as they were issued.

A record belongs to the month in which it arrived. So a transaction that comes late is
listed as late in the month of its arrival, and no earlier statement changes. Statements are stored by
month, and a new month is written beside the earlier ones.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ampline.functions.units import utc_day_of_timestamp
from ampline.operators import decode
from ampline.session import materialize, scratch_path
from ampline.sources.archive import read_archive

DAY_MS = 86_400_000
STATEMENTS = (
    "customer string, month date, transaction_count long, kwh_total double, "
    "late_count long, late_kwh double, opening_kwh double, closing_kwh double"
)


def monthly_usage(usage: DataFrame) -> DataFrame:
    """``customer, month``, and the count and kWh of all records and of late ones.

    ``usage`` has one row ``key, kwh_charged, timestamp, record_time`` per record. Records without
    a key are left out, and missing energy counts as 0. A record is late if its own
    timestamp lies before the month in which it arrived.
    """
    month = F.trunc(utc_day_of_timestamp(F.col("record_time")), "month")
    records = usage.where("key is not null").select(
        F.col("key").alias("customer"),
        month.alias("month"),
        F.coalesce(F.col("kwh_charged").cast("double"), F.lit(0.0)).alias("kwh"),
        F.coalesce(F.col("timestamp") < F.unix_date(month).cast("long") * DAY_MS, F.lit(False)).alias("late"),
    )
    return records.groupBy("customer", "month").agg(
        F.count("*").alias("transaction_count"),
        F.sum("kwh").alias("kwh_total"),
        F.count_if("late").alias("late_count"),
        F.sum(F.when(F.col("late"), F.col("kwh")).otherwise(0.0)).alias("late_kwh"),
    )


def _with_balance(monthly: DataFrame, opening: Column) -> DataFrame:
    return monthly.withColumn("opening_kwh", opening).withColumn("closing_kwh", F.col("opening_kwh") + F.col("kwh_total"))


def issue_first(monthly: DataFrame, path: str) -> None:
    """Write the statements of all months in ``monthly`` to a new folder."""
    # A window holds one row for each month of a customer, however many records there are.
    earlier = Window.partitionBy("customer").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    statements = _with_balance(monthly, F.coalesce(F.sum("kwh_total").over(earlier), F.lit(0.0)))
    statements.repartition("month", F.pmod(F.xxhash64("customer"), F.lit(64))).write.partitionBy("month").parquet(path)


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATEMENTS).parquet(path).select(*StructType.fromDDL(STATEMENTS).names)


def issue_month(monthly: DataFrame, path: str, month: date) -> None:
    """Add the statements of ``month`` (its first day) to those of earlier months, which are only read.

    A customer's balance opens with the last one that an earlier statement closed with. A
    month that has been issued stays as it is, so a repeated run changes nothing.
    """
    issued = read_statements(monthly.sparkSession, path)
    if not issued.where(F.col("month") == F.lit(month)).isEmpty():
        return
    earlier = issued.where(F.col("month") < F.lit(month))
    balances = earlier.groupBy("customer").agg(F.max_by("closing_kwh", "month").alias("balance"))
    new = monthly.where(F.col("month") == F.lit(month)).join(balances, "customer", "left")
    statements = _with_balance(new, F.coalesce("balance", F.lit(0.0))).drop("balance")
    statements.write.mode("append").partitionBy("month").parquet(path)


def customer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements of all months: the earlier ones issued at once, the latest added to them."""
    usage = decode.canonical_usage(
        read_archive(spark, data_dir, "transactions_feed"), ["key", "kwh_charged", "timestamp", "record_time"]
    )
    monthly = materialize(monthly_usage(usage), "monthly-usage")
    last = monthly.agg(F.max("month")).first()[0]
    path = scratch_path(spark, "statements")
    issue_first(monthly.where(F.col("month") < F.lit(last)), path)
    if last is not None:
        issue_month(monthly, path, last)
    return read_statements(spark, path)
