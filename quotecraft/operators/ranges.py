"""Running values over rows in order, for groups too large for one task.

Rows are sorted by range, so a group with a large share of all rows lies in many tasks.
Each range is worked through on its own, and what the earlier ranges of the group hand on, one
small row for each, is added afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecraft.session import frozen


def _handed_on(rows: DataFrame, group: list[str], of_range: Column, over: Column, name: str) -> DataFrame:
    """For each group and range ``name``: ``over`` applied to ``of_range`` of the earlier ranges."""
    earlier = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy(*group, "range").agg(of_range.alias("handed")).select(*group, "range", over.over(earlier).alias(name))


def _with_earlier(rows: DataFrame, group: list[str], order: list[str], within: Column, of_range: Column, over: Column) -> DataFrame:
    placed = frozen(rows.repartitionByRange(*group, *order).withColumn("range", F.spark_partition_id()))
    so_far = Window.partitionBy("range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    handed = _handed_on(placed, group, of_range, over, "earlier").withColumnsRenamed({g: f"_{g}" for g in group} | {"range": "_range"})
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group]
    return placed.withColumn("within", within.over(so_far)).join(handed, [F.col("range") == F.col("_range"), *same]).drop(
        "range", "_range", *[f"_{g}" for g in group])


def latest_so_far(rows: DataFrame, group: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the last ``value`` that isn't null, from the group's first row to this one."""
    last = F.last(value, ignorenulls=True)
    newest = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    return _with_earlier(rows, group, order, last, newest, F.last("handed", ignorenulls=True)).withColumn(
        name, F.coalesce("within", "earlier")).drop("within", "earlier")


def running_sum(rows: DataFrame, group: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` from the group's first row to this one, where nulls count as 0."""
    return _with_earlier(rows, group, order, F.sum(value), F.sum(value), F.sum("handed")).withColumn(
        name, F.coalesce("within", F.lit(0)) + F.coalesce("earlier", F.lit(0))).drop("within", "earlier")


def running_sums(rows: DataFrame, group: list[str], order: list[str], values: list[str]) -> DataFrame:
    """``rows`` with each of ``values``, none of them null, replaced by its sum from the group's first row to this one.

    All sums share one sort.  No group and no row of it may be null.
    """
    placed = frozen(rows.repartitionByRange(*group, *order).withColumn("range", F.spark_partition_id()))
    so_far = Window.partitionBy("range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    handed = placed.groupBy(*group, "range").agg(*[F.sum(v).alias(v) for v in values]).select(
        *group, "range", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"earlier_{v}") for v in values])
    return placed.withColumns({v: F.sum(v).over(so_far) for v in values}).join(handed, [*group, "range"]).withColumns(
        {v: F.col(v) + F.col(f"earlier_{v}") for v in values}).drop("range", *[f"earlier_{v}" for v in values])
