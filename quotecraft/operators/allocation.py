"""Giving free stock to demands in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecraft.operators.ranges import running_sum

ALLOCATION_COLUMNS = ("quote_number", "component_part", "component_revision", "facility", "allocated_qty")
# Smaller amounts are rounding errors: quantities have five decimals.
LEAST_AMOUNT = 0.00001


def free_stock(items: DataFrame) -> DataFrame:
    """component_part, component_revision, facility and free, where stock and orders exceed what is booked."""
    amount = lambda c: F.coalesce(F.col(c), F.lit(0))
    return items.groupBy(F.col("part_number").alias("component_part"), F.col("revision").alias("component_revision"), "facility").agg(
        F.max(amount("on_hand") + amount("on_order") - amount("booked")).cast("double").alias("free")).where("free > 0")


def allocate_stock(demand: DataFrame, stock: DataFrame) -> DataFrame:
    """What each facility gives to each quote, and with a null facility what none has (ALLOCATION_COLUMNS).

    ``demand`` has quote_number, component_part, component_revision and required_qty.  Demands in order of
    quotes and stocks in order of facilities are laid end to end; where a demand's stretch meets
    a stock's, that much is given.  So nothing is given twice.
    """
    component = ["component_part", "component_revision"]
    wanted = running_sum(demand, component, ["quote_number"], "required_qty", "until").withColumn("since", F.col("until") - F.col("required_qty"))
    # A component lies in few facilities.
    ahead = Window.partitionBy(*component).orderBy("facility").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = stock.withColumn("end", F.sum("free").over(ahead)).withColumn("start", F.col("end") - F.col("free"))
    meeting = F.least("until", "end") - F.greatest("since", "start")
    given = wanted.join(held, component).where("since < end and start < until").select(
        "quote_number", *component, "facility", meeting.alias("allocated_qty"))
    whole = stock.groupBy(*component).agg(F.sum("free").alias("all"))
    rest = F.col("until") - F.greatest("since", F.coalesce("all", F.lit(0.0)))
    short = wanted.join(whole, component, "left").select(
        "quote_number", *component, F.lit(None).cast("string").alias("facility"), rest.alias("allocated_qty"))
    return given.unionByName(short).where(F.col("allocated_qty") >= LEAST_AMOUNT)
