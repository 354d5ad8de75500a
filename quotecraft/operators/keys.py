"""Part key sets and restricting tables to them.

A key set is a one-column DataFrame of normalised part numbers; it is never
collected.  Restricting a table is a left-semi join: adaptive execution turns
it into a broadcast when the key set is measured small at run time, and into
a shuffled join (with skewed partitions split) when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.functions.codes import optional_code


def part_keys(rfq: DataFrame, column: str = "part_number") -> DataFrame:
    """Distinct non-empty part numbers of conformed RFQ lines."""
    return (rfq.select(F.col(column).alias("part_number"))
            .where(F.col("part_number").isNotNull()).distinct())


def quote_keys(rfq: DataFrame) -> DataFrame:
    """Distinct (quote_number, part_number) pairs: each quote's own key set."""
    return (rfq.select("quote_number", "part_number")
            .where(F.col("part_number").isNotNull()).distinct())


def item_part_keys(items: DataFrame) -> DataFrame:
    """Every distinct part number of the item master."""
    return items.select("part_number").where(F.col("part_number").isNotNull()).distinct()


def single_part_key(spark: SparkSession, part: str) -> DataFrame:
    """A key set holding one part number, normalised like every other code."""
    return spark.range(1).select(optional_code(F.lit(part)).alias("part_number"))


def restrict_to_parts(df: DataFrame, keys: DataFrame | None, column: str = "part_number") -> DataFrame:
    """Rows of ``df`` whose part is in ``keys``; all rows when ``keys`` is None."""
    if keys is None:
        return df
    if column != "part_number":
        keys = keys.withColumnRenamed("part_number", column)
    return df.join(keys.select(column), on=column, how="left_semi")
