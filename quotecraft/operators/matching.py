"""Item lookup: the item-master rows of requested parts with each part's latest sales line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.operators.keys import restrict_to_parts

MATCH_COLUMNS = ("part_number", "revision", "facility", "base_price", "on_hand", "on_order",
                 "booked", "labor_cost", "material_cost", "overhead_cost", "description",
                 "so_number", "last_order_revision", "so_price", "last_order_qty")


def latest_order_lines(lines: DataFrame) -> DataFrame:
    """Per part, the sales line with the highest order number, then line number.

    Order dates play no part.  A per-part maximum over a struct is an
    aggregate with a map-side partial phase, so a part sold on millions of
    lines contributes one row per map task to the shuffle.
    """
    best = F.max(F.struct("so_number", "line_number", "revision", "price", "quantity"))
    return (lines.groupBy("part_number").agg(best.alias("m"))
            .select("part_number", F.col("m.so_number").alias("so_number"),
                    F.col("m.line_number").alias("line_number"),
                    F.col("m.revision").alias("revision"), F.col("m.price").alias("price"),
                    F.col("m.quantity").alias("quantity")))


def match_parts(keys: DataFrame | None, items: DataFrame, lines: DataFrame) -> DataFrame:
    """Each item-master row of a key part, with the part's latest sales line (NULLs if never sold).

    The per-part maximum comes before the key filter, so that a part sold on very many lines
    is reduced before any shuffle.  Spark moves the filter below it where it can broadcast the keys.
    """
    latest = restrict_to_parts(latest_order_lines(lines), keys).select(
        "part_number", "so_number", F.col("revision").alias("last_order_revision"),
        F.col("price").alias("so_price"), F.col("quantity").alias("last_order_qty"))
    matched = restrict_to_parts(items, keys).join(latest, on="part_number", how="left")
    return matched.select(*MATCH_COLUMNS)
