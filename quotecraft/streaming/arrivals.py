"""Rows of several streams, stored until their counterparts arrive.

Extracts come in any order and any row may still get a counterpart, so none can be forgotten.
The rows lie in files, where they cost neither executor memory nor an update of a state store for
every row.  A micro-batch stores its rows and joins them to what the other streams have brought.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quotecraft.streaming.upsert import RowTable


class Arrivals:
    """The streams ``streams`` by name; streams are joined by the columns that they share.

    A stream that shares no column with the one before it must come after one with which it does.
    The number of the micro-batch that brought a row is its ``<name>_arrived``.
    """

    def __init__(self, path: str, **streams: DataFrame):
        self.columns = {name: df.columns for name, df in streams.items()}
        tagged = [df.withColumn("source", F.lit(name)) for name, df in streams.items()]
        self.stream = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
        self.table = RowTable(path, (), self.stream.schema.add("arrived", LongType()))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write_batch(batch.withColumn("arrived", F.lit(batch_id).cast("long")), batch_id)

    def _of(self, name: str, rows: DataFrame) -> DataFrame:
        return rows.where(F.col("source") == name).select(*self.columns[name], F.col("arrived").alias(f"{name}_arrived"))

    def brought(self, spark: SparkSession, name: str, batch_id: int) -> DataFrame:
        """The rows of one stream that a stored micro-batch brought."""
        return self._of(name, self.table.written(spark, batch_id))

    def matches(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Every combination of joined rows, one of each stream, that a stored micro-batch completed.

        New rows of one stream at a time meet the others' rows: all of the streams before it, but only
        the earlier ones of those after it, so that no combination is found twice.  Each join starts from the new
        rows; where these are few, Spark broadcasts them and shuffles nothing of the stored table.
        """
        earlier, found = self.table.read(spark, before=batch_id), []
        everything = earlier.unionByName(self.table.written(spark, batch_id))
        names = list(self.columns)
        for i, name in enumerate(names):
            rows = self.brought(spark, name, batch_id)
            for j, other in enumerate(names):
                if j != i:
                    more = self._of(other, everything if j < i else earlier)
                    rows = rows.join(more, [c for c in rows.columns if c in more.columns])
            found.append(rows)
        return reduce(DataFrame.unionByName, found)
