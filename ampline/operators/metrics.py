"""Counter metrics text for the usage totals.

Four families, in this order, each with a HELP and a TYPE header and one
sample per entity in ascending code-point order. The family names, labels
and help texts are those the dashboard publishes (the second help text reads
"per Charging Station" although the family counts per customer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ampline.functions.text import fixed6, metric_label
from ampline.operators.totals import CUSTOMER, STATION
from ampline.session import checkpoint_root

# (family name, dimension, label, measure, help text), in output order.
FAMILIES = [
    ("transaction_count_per_chargingstation", STATION, "charging_station", "count", "Transactions per Charging Station"),
    ("transaction_count_per_customer", CUSTOMER, "customer", "count", "Transactions per Charging Station"),
    ("transaction_charged_per_chargingstation", STATION, "charging_station", "kwh", "Transactions per Charging Station"),
    ("transaction_charged_per_customer", CUSTOMER, "customer", "kwh", "Transactions per Customer"),
]


def metric_samples(totals: DataFrame) -> DataFrame:
    """Sample lines ``family, kind, entity, line`` from usage totals (kind 2 = sample)."""
    per_dimension: dict[str, list] = {CUSTOMER: [], STATION: []}
    for i, (name, dim, label, measure, _help) in enumerate(FAMILIES):
        value = F.col("transaction_count").cast("string") if measure == "count" else fixed6(F.col("kwh_total"))
        line = F.concat(F.lit(f'{name}{{{label} = "'), metric_label(F.col("entity_id")), F.lit('"} '), value)
        per_dimension[dim].append(F.struct(F.lit(i).alias("family"), line.alias("line")))
    lines = F.when(F.col("dimension") == CUSTOMER, F.array(*per_dimension[CUSTOMER])).otherwise(
        F.array(*per_dimension[STATION])
    )
    return totals.select(F.col("entity_id").alias("entity"), F.inline(lines)).select(
        "family", F.lit(2).alias("kind"), "entity", "line"
    )


def metric_headers(spark: SparkSession) -> DataFrame:
    """The eight HELP and TYPE lines (kinds 0 and 1), present even when a family is empty."""
    rows = []
    for i, (name, _dim, _label, _measure, help_text) in enumerate(FAMILIES):
        rows.append((i, 0, "", f"# HELP {name} {help_text}"))
        rows.append((i, 1, "", f"# TYPE {name} counter"))
    return spark.createDataFrame(rows, "family int, kind int, entity string, line string")


def number_lines(lines: DataFrame, order_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``line_no`` (1-based) in the global order of ``order_cols``, without a single-task sort.

    Lines are range-partitioned and sorted within partitions, then
    checkpointed so that partition contents are fixed. A line's number is the
    count of lines in earlier partitions (a table with one row per partition)
    plus its position inside its own partition.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    ordered = lines.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)
    with_pos = ordered.select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    )
    per_part = with_pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = with_pos.join(F.broadcast(starts), "_pid")
    return numbered.select(
        (F.col("_start") + (F.col("_mid") - F.col("_first")) + F.lit(1)).cast("int").alias("line_no"),
        *[c for c in lines.columns],
    )


def metrics_text(totals: DataFrame) -> DataFrame:
    """``line_no, line`` of the full metrics text for usage totals."""
    spark = totals.sparkSession
    lines = metric_headers(spark).unionByName(metric_samples(totals))
    numbered = number_lines(lines, ["family", "kind", "entity"])
    return numbered.select("line_no", "line")
