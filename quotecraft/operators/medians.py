"""Exact medians per group, also of groups too large for one task.

Built-in exact percentiles keep every distinct value of a group in one place.  Here
values are counted and ranged over all tasks, so a large group lies in several
slices; the slices' sizes tell which of them holds the middle, and only that one is
ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecraft.session import checkpoint_root


def exact_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key``, ``median`` and ``total`` (rows) of each group; the mean of both middle values if even.

    Rows without a key or a value are left out.
    """
    checkpoint_root(df.sparkSession)
    counted = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, F.col(value).alias("value")).agg(F.count("*").alias("n"))
    # Frozen, because a row's slice is where it happened to lie.
    ranged = counted.repartitionByRange(key, "value").withColumn("slice", F.spark_partition_id()).checkpoint()
    by_slice = Window.partitionBy(key).orderBy("slice")
    slices = (ranged.groupBy(key, "slice").agg(F.sum("n").alias("held"))
              .withColumn("before", F.sum("held").over(by_slice) - F.col("held"))
              .withColumn("total", F.sum("held").over(Window.partitionBy(key))))
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    middle = slices.where((F.col("before") < high) & (F.col("before") + F.col("held") >= low)).drop("held")
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(key, "slice").orderBy("value"))
    ranked = ranged.join(middle, [key, "slice"]).withColumn("upto", upto)

    def at(rank):
        return F.max(F.when((F.col("upto") >= rank) & (F.col("upto") - F.col("n") < rank), F.col("value")))

    return ranked.groupBy(key).agg(((at(low) + at(high)) / 2).alias("median"), F.max("total").alias("total"))
