"""Lasting steps in a part's selling price, found by splitting its sales in two again and again.

Running sums of prices and of their squares tell how far the prices on both sides of any split lie
from their means, so a row judges the split behind it alone.  A round finds the best split of every
open stretch by partial aggregation, and rows move on to the stretches it leaves.  A part with a large share
of all sales is spread over many tasks throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecraft.operators.ranges import running_sums
from quotecraft.session import frozen

# Prices are summed exactly, as whole numbers of this part of the currency unit.
UNITS = 100_000
# A stretch runs from behind line ``first`` to line ``last``; sums are those up to these lines.
_STRETCH = ("part_number", "first", "last", "sum_first", "sum_last", "squares_first", "squares_last")


def price_series(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """The dated sales lines with a price above 0, each with its place ``at`` and running sums in its part's series."""
    dated = headers.where(F.col("order_date").isNotNull()).select("so_number", "order_date")
    units = (F.col("price") * UNITS).cast("decimal(19,0)")
    priced = lines.where("price > 0").join(dated, "so_number").select(
        "part_number", "so_number", "line_number", "order_date", F.lit(1).cast("long").alias("at"),
        units.cast("decimal(38,0)").alias("total"), (units * units).cast("decimal(38,0)").alias("squares"))
    return running_sums(priced, ["part_number"], ["order_date", "so_number", "line_number"], ["at", "total", "squares"]).select(
        "part_number", "so_number", "line_number", "order_date", "at",
        *[F.col(c).cast("decimal(38,0)").alias(c) for c in ("total", "squares")])


def _split(least_gain: float, least_step: float) -> Column:
    """What the split behind a row gains, ordered so that the best and then the earliest is the greatest."""
    before, after = F.col("at") - F.col("first"), F.col("last") - F.col("at")
    left, right = F.col("total") - F.col("sum_first"), F.col("sum_last") - F.col("total")
    # The difference of both means times both lengths: exact, so that equal splits tie.
    apart = left * after.cast("decimal(18,0)") - right * before.cast("decimal(18,0)")
    n = (before + after).cast("double")
    gain = apart.cast("double") * apart.cast("double") / (before * after).cast("double") / n
    whole = (F.col("sum_last") - F.col("sum_first")).cast("double")
    spread = (F.col("squares_last") - F.col("squares_first")).cast("double") - whole * whole / n
    clear = gain * (n + least_gain) >= spread * least_gain
    step = F.abs(apart).cast("double") >= left.cast("double") * after.cast("double") * least_step
    return F.struct(gain.alias("gain"), (-F.col("at")).alias("earliest"), (clear & step).alias("holds"), "total", "squares",
                    *_STRETCH[1:])


def price_breaks(headers: DataFrame, lines: DataFrame, side: int = 5, least_gain: float = 16.0,
                 least_step: float = 0.05) -> DataFrame:
    """One row per break: the first sales line at the new price, and the mean prices before and after.

    A stretch of n lines breaks where both sides, of ``side`` lines or more, lie closest to their own means,
    if that takes at least ``least_gain`` / n of what is left off the squared differences and the means are
    ``least_step`` of the earlier one apart.  Both sides are then examined likewise.  The means reach to
    the neighbouring breaks.
    """
    series = frozen(price_series(headers, lines))
    none = F.lit(0).cast("decimal(38,0)")
    end = series.groupBy("part_number").agg(F.max(F.struct("at", "total", "squares")).alias("end"))
    whole = frozen(end.select("part_number", F.lit(0).cast("long").alias("first"), F.col("end.at").alias("last"), none.alias("sum_first"),
                              F.col("end.total").alias("sum_last"), none.alias("squares_first"), F.col("end.squares").alias("squares_last")))
    rows = series.select("part_number", "at", "total", "squares").join(whole.where(F.col("last") >= 2 * side), "part_number")
    stretches, broken = whole, []
    while True:
        best = rows.where((F.col("at") - F.col("first") >= side) & (F.col("last") - F.col("at") >= side)).groupBy(
            "part_number", "first").agg(F.max(_split(least_gain, least_step)).alias("best")).where("best.holds")
        best = frozen(best.select("part_number", "best.*").withColumn("cut", -F.col("earliest")).drop("gain", "earliest", "holds"))
        if best.isEmpty():
            break
        broken.append(best)
        sides = best.select("part_number", "first", F.col("cut").alias("last"), "sum_first", F.col("total").alias("sum_last"),
                            "squares_first", F.col("squares").alias("squares_last")).unionByName(
            best.select("part_number", F.col("cut").alias("first"), "last", F.col("total").alias("sum_first"), "sum_last",
                        F.col("squares").alias("squares_first"), "squares_last"))
        stretches = stretches.unionByName(sides)
        cut = best.select("part_number", "first", "cut")
        moved = rows.select("part_number", "at", "total", "squares", "first").join(cut, ["part_number", "first"]).withColumn(
            "first", F.when(F.col("at") > F.col("cut"), F.col("cut")).otherwise(F.col("first"))).drop("cut")
        rows = frozen(moved.join(sides.where(F.col("last") - F.col("first") >= 2 * side), ["part_number", "first"]))
    if not broken:
        broken = [best]
    cuts = broken[0]
    for more in broken[1:]:
        cuts = cuts.unionByName(more)
    left = stretches.join(cuts.select("part_number", "first", "last"), ["part_number", "first", "last"], "left_anti")
    mean = (F.col("sum_last") - F.col("sum_first")).cast("double") / UNITS / (F.col("last") - F.col("first"))
    before = left.select("part_number", F.col("last").alias("cut"), mean.alias("price_before"))
    after = left.select("part_number", F.col("first").alias("cut"), mean.alias("price_after"))
    opening = series.select("part_number", (F.col("at") - 1).alias("cut"), "so_number", "line_number", "order_date")
    return (cuts.select("part_number", "cut").join(before, ["part_number", "cut"]).join(after, ["part_number", "cut"])
            .join(opening, ["part_number", "cut"])
            .select("part_number", "so_number", "line_number", "order_date", "price_before", "price_after"))
