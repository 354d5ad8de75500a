"""Customer numbers that stand for the same company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.operators.suggestions import one_error_apart, shortened
from quotecraft.session import frozen

# Shorter names differ by one character too easily.
LEAST_LETTERS = 6


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``lowest``, the lowest node that it is linked to over any number of ``links`` (a, b).

    Each round a node takes the lowest name around it, and then the name that this one has
    taken, so that names travel ever farther.
    """
    both = frozen(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    names = frozen(both.select(F.col("a").alias("node")).distinct().withColumn("lowest", F.col("node")))
    while True:
        around = both.join(names.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("lowest").alias("near"))
        nearer = frozen(names.join(around, "node").select("node", "lowest", F.least("lowest", "near").alias("near")))
        taken = nearer.select(F.col("node").alias("near"), F.col("near").alias("further"))
        ahead = frozen(nearer.join(taken, "near").select("node", "lowest", "further"))
        names = ahead.select("node", F.col("further").alias("lowest"))
        if ahead.where("further < lowest").isEmpty():
            return names


def customer_groups(headers: DataFrame) -> DataFrame:
    """customer_number, group_number (the lowest in its group) and group_size for every customer.

    Customers belong together when they share a name, or have names of LEAST_LETTERS or more that are one
    typing error apart, directly or over others.  Only letters and digits of names count.
    """
    plain = F.regexp_replace(F.upper("customer_name"), r"[^\p{L}\p{Nd}]", "")
    named = frozen(headers.select("customer_number", plain.alias("name")).where("name <> ''").distinct())
    names = named.select("name").distinct().where(F.length("name") >= LEAST_LETTERS)
    cut = names.select("name", F.explode(shortened(F.col("name"))).alias("shortened"))
    alike = cut.withColumnRenamed("name", "a").join(cut.withColumnRenamed("name", "b"), "shortened").where("a < b").select(
        "a", "b").distinct().where(one_error_apart(F.col("a"), F.col("b")))
    # A customer ties all its names to the first of them.
    own = named.join(named.groupBy("customer_number").agg(F.min("name").alias("b")), "customer_number").select(F.col("name").alias("a"), "b")
    groups = named.join(connected(own.unionByName(alike)), named["name"] == F.col("node")).select("customer_number", "lowest").distinct()
    sizes = groups.groupBy("lowest").agg(F.min("customer_number").alias("group_number"), F.count("*").alias("group_size"))
    return headers.select("customer_number").distinct().join(groups.join(sizes, "lowest"), "customer_number", "left").select(
        "customer_number", F.coalesce("group_number", "customer_number").alias("group_number"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"))
