"""A versioned totals table that batches are merged into at most once.

Each merge writes the new totals as a fresh version folder and then appends
one row ``(version, batch_id)`` to a small log table. A batch whose id is in
the log is skipped, so a retried batch is a no-op; a crash between the two
writes leaves an unlogged version folder that the retry overwrites. Readers
take the highest logged version. Only Spark reads and writes are used, so the
store lives on any file system the cluster shares.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampline.operators.totals import merge_totals
from ampline.schemas import USAGE_TOTALS


class TotalsStore:
    """Per-customer and per-station totals under ``root``, merged batch by batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_log"

    def _version_path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema("version bigint, batch_id string").parquet(self._log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], "version bigint, batch_id string")

    def _latest(self) -> int | None:
        v = self.log().agg(F.max("version")).first()[0]
        return None if v is None else int(v)

    def applied(self, batch_id: str) -> bool:
        return self.log().where(F.col("batch_id") == F.lit(batch_id)).limit(1).count() > 0

    def current(self) -> DataFrame:
        """The totals as of the last merged batch (empty before the first)."""
        v = self._latest()
        if v is None:
            return self.spark.createDataFrame([], USAGE_TOTALS)
        return self.spark.read.schema(USAGE_TOTALS).parquet(self._version_path(v))

    def apply(self, batch_id: str, batch_totals: DataFrame) -> bool:
        """Merge ``batch_totals`` unless ``batch_id`` was merged before; True when merged now."""
        if self.applied(batch_id):
            return False
        latest = self._latest()
        version = 0 if latest is None else latest + 1
        merged = merge_totals(self.current(), batch_totals)
        merged.write.mode("overwrite").parquet(self._version_path(version))
        self.spark.createDataFrame([(version, batch_id)], "version bigint, batch_id string").write.mode("append").parquet(
            self._log_path
        )
        return True
