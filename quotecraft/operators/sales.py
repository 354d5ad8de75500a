"""Sales history: order lines valued by their releases."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.functions.money import sales_unit_price
from quotecraft.functions.times import ts_literal
from quotecraft.operators.keys import restrict_to_parts
from quotecraft.params import AS_OF, HISTORY_YEARS, years_before

SALES_COLUMNS = ("so_number", "line_number", "customer_number", "customer_name", "part_number",
                 "revision", "item_status", "ordered_qty", "unit_price", "total_value",
                 "order_date")

RELEASE_COLUMNS = ("so_number", "line_number", "release_number", "customer_number",
                   "customer_name", "part_number", "item_status", "ordered_qty", "unit_price",
                   "total_value", "order_date")

UNRELEASED_COLUMNS = ("so_number", "line_number", "part_number", "quantity", "price",
                      "order_date")


def last_releases(releases: DataFrame) -> DataFrame:
    """Per order line, the net price of its highest release number.

    Exactly repeated release rows carry the same value, so they count once.
    The maximum is a partial aggregate, combined on the map side.
    """
    last = F.max(F.struct("release_number", "net_price"))
    return (releases.groupBy("so_number", "line_number").agg(last.alias("r"))
            .select("so_number", "line_number", F.col("r.net_price").alias("total_value")))


def valued_lines(headers: DataFrame, lines: DataFrame, releases: DataFrame) -> DataFrame:
    """Lines that have a header and at least one release, valued by the last release."""
    joined = (lines.join(headers.select("so_number", "customer_number", "customer_name",
                                        "order_date"), on="so_number", how="inner")
              .join(last_releases(releases), on=["so_number", "line_number"], how="inner"))
    return joined.select(
        "so_number", "line_number", "customer_number", "customer_name", "part_number",
        "revision", "item_status", F.col("quantity").alias("ordered_qty"),
        sales_unit_price(F.col("total_value"), F.col("quantity")).alias("unit_price"),
        "total_value", "order_date")


def sales_history(keys: DataFrame | None, headers: DataFrame, lines: DataFrame,
                  releases: DataFrame, as_of: datetime = AS_OF,
                  years: int | None = HISTORY_YEARS) -> DataFrame:
    """Sales lines of the key parts ordered on or after ``as_of - years``, valued by last release.

    ``years=None`` drops the date window.  Lines without a header or without
    a release drop out.  Lines are cut to the key parts before any join.
    """
    if years is not None:
        headers = headers.where(F.col("order_date") >= ts_literal(years_before(as_of, years)))
    picked = restrict_to_parts(lines, keys)
    return valued_lines(headers, picked, releases).select(*SALES_COLUMNS)


def sales_release_history(keys: DataFrame | None, headers: DataFrame, lines: DataFrame,
                          releases: DataFrame) -> DataFrame:
    """Every distinct release of the key parts' order lines; net price read as a unit price."""
    picked = restrict_to_parts(lines, keys).select(
        "so_number", "line_number", "part_number", "item_status",
        F.col("quantity").alias("ordered_qty"))
    distinct_releases = releases.select("so_number", "line_number", "release_number",
                                        "net_price").distinct()
    joined = (picked.join(headers.select("so_number", "customer_number", "customer_name",
                                         "order_date"), on="so_number", how="inner")
              .join(distinct_releases, on=["so_number", "line_number"], how="inner"))
    return joined.select(
        "so_number", "line_number", "release_number", "customer_number", "customer_name",
        "part_number", "item_status", "ordered_qty", F.col("net_price").alias("unit_price"),
        (F.col("ordered_qty") * F.col("net_price")).alias("total_value"), "order_date")


def unreleased_order_lines(headers: DataFrame, lines: DataFrame, releases: DataFrame) -> DataFrame:
    """Order lines with no release at all, with their order date when the header has one."""
    released = releases.select("so_number", "line_number")
    orphans = lines.join(released, on=["so_number", "line_number"], how="left_anti")
    return (orphans.join(headers.select("so_number", "order_date"), on="so_number", how="left")
            .select(*UNRELEASED_COLUMNS))
