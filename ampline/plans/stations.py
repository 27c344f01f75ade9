"""Reports that help to keep charging stations running."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ampline.functions.units import MS_PER_DAY
from ampline.operators import decode
from ampline.session import materialize
from ampline.sources.archive import read_archive


def silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each station has been silent, against the longest pause between two of its records.

    A station is ``suspicious`` if it has been silent for longer than ever
    before; with a single record that can't be told. Times are record times, and
    the present is the latest of them. Pauses are found day by day and then
    between days, so a busy station's history is spread over many tasks.
    """
    columns = ["charging_station_id", "record_time"]
    records = decode.decode_transactions(read_archive(spark, data_dir, "transactions_feed"), columns=columns)
    # Rejected records and those without a station only tell the present time.
    station = F.when(F.col("reject_reason").isNull(), F.col("charging_station_id")).alias("charging_station")
    times = records.groupBy(station, F.unix_millis("record_time").alias("ms")).agg(F.count("*").alias("n"))
    day = F.floor(F.col("ms") / MS_PER_DAY).alias("day")
    in_day = Window.partitionBy("charging_station", "day").orderBy("ms")
    days = (
        times.select("*", day)
        .withColumn("pause", F.col("ms") - F.lag("ms").over(in_day))
        .groupBy("charging_station", "day")
        .agg(F.min("ms").alias("first"), F.max("ms").alias("last"), F.max("pause").alias("pause"), F.sum("n").alias("n"))
    )
    overnight = F.col("first") - F.lag("last").over(Window.partitionBy("charging_station").orderBy("day"))
    totals = (
        days.withColumn("overnight", overnight)
        .groupBy("charging_station")
        .agg(
            F.sum("n").alias("transaction_count"),
            F.max("last").alias("last_time_ms"),
            F.max(F.greatest("pause", "overnight")).alias("pause"),
        )
    )
    totals = materialize(totals, "station-times")
    now = totals.select(F.max("last_time_ms")).scalar()
    longest = F.when(F.col("transaction_count") > 1, F.coalesce("pause", F.lit(0)))
    return (
        totals.where("charging_station is not null")
        .select(
            "charging_station",
            "transaction_count",
            "last_time_ms",
            (now - F.col("last_time_ms")).alias("silent_ms"),
            longest.alias("longest_pause_ms"),
        )
        .withColumn("suspicious", F.col("silent_ms") > F.col("longest_pause_ms"))
    )


def station_peak_load(spark: SparkSession, data_dir: str, minutes: int = 60) -> DataFrame:
    """The most energy, and the most transactions, of each station within any ``minutes``.

    A window ends at a transaction (``peak_end_ms``) and reaches back to just after
    the same time ``minutes`` before. It consists of the last part of one clock-aligned
    span and the first part of the next. Each part is a running sum within one
    span of one station, so no task holds a busy station's history, and no sum is
    found by subtracting. Transactions without a station or time are left out.
    """
    columns = ["charging_station_id", "timestamp", "kwh_charged"]
    records = decode.canonical_usage(read_archive(spark, data_dir, "transactions_feed"), columns)
    span = F.lit(minutes * 60_000)
    times = (
        records.where("charging_station_id is not null and timestamp is not null")
        .groupBy(F.col("charging_station_id").alias("charging_station"), "timestamp")
        .agg(F.count("*").alias("n"), F.sum(F.col("kwh_charged").cast("double")).alias("kwh"))
        .withColumn("at", F.pmod("timestamp", span))
        .withColumn("span", F.call_function("div", "timestamp", span) - (F.col("timestamp") % span < 0).cast("int"))
    )
    # Each time also counts in the next span, for the windows that end there before the same point.
    both = times.select(
        "charging_station", "timestamp", "at", "n", "kwh", F.posexplode(F.array("span", F.col("span") + 1)).alias("carried", "span")
    )
    in_span = Window.partitionBy("charging_station", "span")
    first_part = in_span.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last_part = in_span.orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)

    def in_window(value: str) -> Column:
        own, before = F.when(F.col("carried") == 0, F.col(value)), F.when(F.col("carried") == 1, F.col(value))
        return F.sum(own).over(first_part) + F.coalesce(F.sum(before).over(last_part), F.lit(0))

    windows = both.select("charging_station", "timestamp", "carried", in_window("n").alias("n"), in_window("kwh").alias("kwh"))
    return (
        windows.where("carried = 0")
        .groupBy("charging_station")
        .agg(
            F.max("kwh").alias("peak_kwh"),
            F.max_by("timestamp", "kwh").alias("peak_end_ms"),
            F.max("n").alias("peak_transactions"),
        )
    )
