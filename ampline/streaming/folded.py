"""What a stream keeps between micro-batches, as tables on shared storage that stay small.

A :class:`FoldedLog` gets one part per micro-batch. Every few batches the parts so
far are folded into a snapshot, so a reader opens one snapshot and a bounded number
of parts, however long the stream has run. Which files count follows from the batch
id alone: a batch that is repeated after a failure sees what it saw at first, and
replaces its own part.

:class:`SeenRecords` uses such a log to count each record once. It keeps one bit per
topic position, where Spark's own duplicate check keeps a state row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ampline.session import remove_own

#: Micro-batches between two snapshots.
FOLD_EVERY = 20


class FoldedLog:
    """Rows written batch by batch to ``root``; ``fold`` reduces them without changing what they say."""

    def __init__(self, spark: SparkSession, root: str, schema: str, fold: Callable[[DataFrame], DataFrame], every: int = FOLD_EVERY):
        self.spark, self.root, self.schema, self.fold, self.every = spark, root.rstrip("/"), schema, fold, every
        self._made: set[int] = set()

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        """The numbers of the complete tables or folders that are named ``prefix`` and a number."""
        path, files = self._path(folder)
        names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
        return sorted(int(name.removeprefix(prefix)) for name in names if name.startswith(prefix))

    def _complete(self, table: str) -> bool:
        path, files = self._path(f"{table}/_SUCCESS")
        return files.exists(path)

    def tables(self, before: int | None = None) -> list[str]:
        """The snapshot and the parts that hold all batches, or those before a certain one."""
        spans = self._numbers(self.root, "span-")
        span = (before - 1) // self.every if before else 0 if before == 0 else max(spans, default=0)
        if before is None and span and not self._complete(f"{self.root}/span-{span}/start"):
            span -= 1  # its snapshot is still being written
        folder = f"{self.root}/span-{span}"
        parts = [n for n in self._numbers(folder, "part-") if before is None or n < before]
        found = [f"{folder}/start"] if span else []
        return [*found, *(part for n in parts if self._complete(part := f"{folder}/part-{n}"))]

    def read(self, before: int | None = None) -> DataFrame:
        """All rows of the log, or those of the batches before a certain one, folded."""
        tables = self.tables(before)
        none = self.spark.createDataFrame([], self.schema)
        return self.fold(self.spark.read.schema(self.schema).parquet(*tables) if tables else none)

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Writes a batch's part, after a snapshot of all earlier ones where one is due."""
        span = batch_id // self.every
        start = f"{self.root}/span-{span}/start"
        if span and not self._complete(start):
            self.read(before=span * self.every).write.mode("overwrite").parquet(start)
            self._made.add(span)
        rows.write.mode("overwrite").parquet(f"{self.root}/span-{span}/part-{batch_id}")
        # Readers may still be at the span before; those before it go, if this object wrote them from the start.
        for old in [n for n in self._made if n < span - 1]:
            remove_own(self.spark, f"{self.root}/span-{old}")
            self._made.remove(old)


POSITION = ["topic", "partition", "lane", "bucket"]
#: Neighbouring positions that one task looks up together, a part of a bitmap's 32,768.
RUN = 4096


class SeenRecords:
    """Topic positions that a stream has processed, as bitmaps below ``root``.

    Topics whose offsets are far apart, because they combine several source
    positions, need ``lanes``: the offset's remainder then names a sequence of
    its own, in which the quotients are close together.
    """

    def __init__(self, spark: SparkSession, root: str, lanes: int = 1, fold_every: int = FOLD_EVERY):
        self.lanes = lanes
        schema = "topic string, partition int, lane long, bucket long, bits binary"
        self.log = FoldedLog(spark, root, schema, self._merged, fold_every)

    @staticmethod
    def _merged(bitmaps: DataFrame) -> DataFrame:
        return bitmaps.groupBy(*POSITION).agg(F.bitmap_or_agg("bits").alias("bits"))

    def _positioned(self, records: DataFrame) -> DataFrame:
        place = F.floor(F.col("offset") / self.lanes) + 1 if self.lanes > 1 else F.col("offset") + 1
        return records.withColumns(
            {
                "lane": F.pmod("offset", F.lit(self.lanes)).cast("long"),
                "bucket": F.bitmap_bucket_number(place),
                "bit": F.bitmap_bit_position(place),
            }
        )

    @staticmethod
    def _is_set(bits: Column, bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring(bits, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, (bit % 8).cast("int"))

    def unseen(self, records: DataFrame, batch_id: int) -> DataFrame:
        """The records that no earlier batch had, each once; copies within the batch must be exact.

        Neighbouring positions stay together, so :meth:`remember` finds whole parts of
        bitmaps in each task, not single bits of all bitmaps.
        """
        known = self.log.read(before=batch_id)
        run = F.floor(F.col("offset") / (self.lanes * RUN)) * self.lanes + F.pmod("offset", F.lit(self.lanes))
        once = records.withColumn("run", run).repartition("topic", "partition", "run").distinct()
        placed = self._positioned(once).join(known, POSITION, "left")
        new = F.col("bits").isNull() | (self._is_set(F.col("bits"), F.col("bit")) == 0)
        return placed.where(new).select(records.columns)

    def remember(self, records: DataFrame, batch_id: int) -> None:
        """Marks the records of a batch as seen, once everything else of it is written."""
        bits = self._positioned(records.select("topic", "partition", "offset")).groupBy(*POSITION)
        self.log.write(batch_id, bits.agg(F.bitmap_construct_agg("bit").alias("bits")))


def once_per_record(seen: SeenRecords, write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that gets only the records that no earlier batch had.

    A batch that fails is repeated with the same records: its positions are
    remembered last, and only for later batches. ``write`` may read its records
    several times, see :func:`kept`.
    """

    def write_new(records: DataFrame, batch_id: int) -> None:
        write(records, batch_id)
        seen.remember(records, batch_id)

    write_kept = kept(write_new)
    return lambda batch, batch_id: write_kept(seen.unseen(batch, batch_id), batch_id)


def kept(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer whose batch is computed once, however often ``write`` reads it."""

    def write_kept(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    return write_kept
