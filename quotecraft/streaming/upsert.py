"""Keyed tables maintained by upserts from micro-batches.

The table is a change log plus snapshots.  Micro-batch ``b`` writes its rows
to ``<path>/log/batch=<b>`` (overwriting, so a replay after a restart is
harmless).  Every ``compact_every`` batches the current table is written to
``<path>/snapshots/upto=<b>``.  A reader takes the newest snapshot and the
log batches after it, and keeps, per key, the row from the highest batch (or the
greatest by the columns ``order``, where given, and only then by batch); so reads stay proportional to the table plus recent changes, not to the whole
history of the stream.

With ``buckets``, every batch and snapshot is split by a hash of the key, and a reader that
names some buckets reads only their files.  A ``SumTable`` holds signed changes instead of rows:
its value for a key is the sum of all changes.  A ``RowTable`` keeps all rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from quotecraft.sources.sinks import read_if_written


class UpsertTable:
    def __init__(self, path: str, keys: tuple[str, ...], schema: StructType,
                 compact_every: int = 20, order: tuple[str, ...] = (), buckets: int = 0):
        self.path, self.keys, self.schema = path.rstrip("/"), keys, schema
        self.compact_every, self.order, self.buckets = compact_every, order, buckets

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _write(self, df: DataFrame, path: str) -> None:
        if self.buckets:
            df.withColumn("bucket", self.bucket()).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        else:
            df.write.mode("overwrite").parquet(path)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch's rows; compacts the table every ``compact_every`` batches."""
        self._write(df.select(self.columns), f"{self.path}/log/batch={batch_id}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(df.sparkSession, batch_id)

    def written(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one micro-batch wrote."""
        return spark.read.schema(self.schema).parquet(f"{self.path}/log/batch={batch_id}").select(self.columns)

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the table as of batch ``upto`` as a snapshot that later reads start from."""
        # Built on an older snapshot, never on the one that a replay is about to replace.
        current = self._latest(self._rows(spark, max_batch=upto, before_snapshot=upto))
        self._write(current.withColumn("batch", F.lit(upto).cast("long")), f"{self.path}/snapshots/upto={upto}")

    def _snapshot(self, spark: SparkSession, before: int | None) -> int | None:
        found = read_if_written(spark, f"{self.path}/snapshots")
        marks = {int(m) for f in found.inputFiles() for m in re.findall(r"/upto=(\d+)/", f)} if found is not None else set()
        return max((m for m in marks if before is None or m < before), default=None)

    def _rows(self, spark: SparkSession, max_batch: int | None = None, before_snapshot: int | None = None,
              buckets: list[int] | None = None) -> DataFrame:
        fields = [*self.schema.fields, StructField("batch", LongType())]
        with_batch = StructType([*fields, StructField("bucket", IntegerType())] if self.buckets else fields)
        base = self._snapshot(spark, before_snapshot)
        if not self.exists(spark):
            return spark.createDataFrame([], with_batch)
        log = spark.read.schema(with_batch).parquet(f"{self.path}/log")
        if base is not None:
            log = log.where(F.col("batch") > base)
        if max_batch is not None:
            log = log.where(F.col("batch") <= max_batch)
        if base is not None:
            log = spark.read.schema(with_batch).parquet(f"{self.path}/snapshots/upto={base}").unionByName(log)
        return log if buckets is None else log.where(F.col("bucket").isin(buckets))

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in self.columns if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.struct(*self.order, "batch")).alias("v"))
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(
            self.columns)

    def read(self, spark: SparkSession, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The newest row of every key (in ``buckets``), as it was before batch ``before`` if that is given.

        A batch that merges into the table reads it this way: after a stop, the batch runs again
        and must not take its own first attempt for earlier state, nor read what it replaces.
        """
        return self._latest(self._rows(spark, None if before is None else before - 1, before, buckets))

    def exists(self, spark: SparkSession) -> bool:
        return read_if_written(spark, f"{self.path}/log") is not None


class SumTable(UpsertTable):
    """A table of sums: micro-batches bring changes, which add up for each key."""

    def _latest(self, rows: DataFrame) -> DataFrame:
        types = {f.name: f.dataType for f in self.schema.fields}
        return rows.groupBy(*self.keys).agg(*[F.sum(c).cast(types[c]).alias(c) for c in self.columns if c not in self.keys])


class RowTable(UpsertTable):
    """A table without keys: micro-batches only add rows."""

    def _latest(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.columns)
