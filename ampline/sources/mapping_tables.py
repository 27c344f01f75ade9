"""SQL id-mapping tables: reading them whole or incrementally above a mark.

The provider keeps two tables keyed by ``csp2_id``. They can be read from a
database over JDBC or from Parquet exports; incremental reads take only rows
whose id exceeds the last mark, so inserts below the mark, updates and
deletes are not seen (the behaviour of an incrementing-column copier).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampline.schemas import MAPPING_TABLE
from ampline.sources.archive import table_path


def read_mapping_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A mapping table exported as ``<data_dir>/<table>.parquet`` (``csp2_id bigint, our_id string``)."""
    return spark.read.schema(MAPPING_TABLE).parquet(table_path(data_dir, table))


def read_mapping_table_jdbc(
    spark: SparkSession, url: str, table: str, mark: int | None = None, properties: dict | None = None
) -> DataFrame:
    """A mapping table over JDBC; with a mark the ``csp2_id > mark`` predicate runs in the database."""
    predicates = [f"csp2_id > {int(mark)}"] if mark is not None else None
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def incremental_rows(table_df: DataFrame, table: str, mark: int | None) -> DataFrame:
    """Rows with ``csp2_id`` above ``mark`` as ``table_name, csp2_id, our_id, next_mark``.

    ``next_mark`` is the largest id read. It comes from a one-row aggregate
    joined back by table name, so no table is gathered in one task.
    """
    rows = table_df if mark is None else table_df.where(F.col("csp2_id") > F.lit(mark))
    rows = rows.select(F.lit(table).alias("table_name"), "csp2_id", "our_id")
    top = rows.groupBy("table_name").agg(F.max("csp2_id").alias("next_mark"))
    return rows.join(F.broadcast(top), "table_name")


def next_mark(rows: DataFrame, old_mark: int | None) -> int | None:
    """The mark to store after a successful write: the largest id read, else the old mark."""
    got = rows.agg(F.max("csp2_id")).first()[0]
    return old_mark if got is None else int(got)


MARKS_SCHEMA = "table_name string, mark bigint, run bigint"


def load_marks(spark: SparkSession, path: str) -> dict[str, int]:
    """Stored marks per table: the mark of each table's latest run (empty before the first)."""
    try:
        log = spark.read.schema(MARKS_SCHEMA).parquet(path)
    except AnalysisException:
        return {}
    latest = log.groupBy("table_name").agg(F.max_by("mark", "run").alias("mark"))
    return {r.table_name: int(r.mark) for r in latest.collect() if r.mark is not None}


def store_marks(spark: SparkSession, path: str, marks: dict[str, int | None]) -> None:
    """Append the new marks as the next run of the marks table on shared storage.

    An append commits whole or not at all, so a failed store leaves the
    previous marks in force; readers take each table's latest run.
    """
    try:
        run = spark.read.schema(MARKS_SCHEMA).parquet(path).agg(F.max("run")).first()[0]
    except AnalysisException:
        run = None
    next_run = 0 if run is None else int(run) + 1
    rows = [(t, int(m), next_run) for t, m in marks.items() if m is not None]
    spark.createDataFrame(rows, MARKS_SCHEMA).write.mode("append").parquet(path)
