"""Integrity checks on the ERP extracts and the bill-of-material edges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.schemas import KEYS

INTEGRITY_COLUMNS = ("check", "table_name", "key_value", "row_count")

# Orphan rules: (child table, parent table, key columns shared by both).
ORPHAN_RULES = (("job_costs", "jobs", ("job_number",)),
                ("so_lines", "so_headers", ("so_number",)),
                ("so_releases", "so_lines", ("so_number", "line_number")))


def _key_text(columns: tuple[str, ...]) -> F.Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in columns])


def duplicate_keys(df: DataFrame, table: str, key: tuple[str, ...]) -> DataFrame:
    """Keys held by two or more rows that are not all identical.

    Rows are compared by 64-bit fingerprints, so the shuffle carries a key and a number for each row, not
    its columns.  Fingerprints skip nulls; which columns are null is therefore part of them.
    Nearly every key is new, so rows are dealt by key before they are counted: counting within
    each file first would hold all its keys in memory and save nothing.
    """
    row = F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])
    grouped = df.select(*key, row.alias("_row")).repartition(*key).groupBy(*key).agg(
        F.count(F.lit(1)).alias("row_count"), F.min("_row").alias("lo"), F.max("_row").alias("hi"))
    return grouped.where((F.col("row_count") > 1) & (F.col("lo") != F.col("hi"))).select(
        F.lit("duplicate_key").alias("check"), F.lit(table).alias("table_name"),
        _key_text(key).alias("key_value"), "row_count")


def orphan_keys(child: DataFrame, parent: DataFrame, table: str, key: tuple[str, ...],
                link: tuple[str, ...]) -> DataFrame:
    """Keys of ``child`` whose ``link`` columns match no row of ``parent``."""
    orphans = child.select(*key).repartition(*link).join(parent.select(*link), list(link), "left_anti").groupBy(*key).agg(
        F.count(F.lit(1)).alias("row_count"))
    return orphans.select(F.lit("orphan").alias("check"), F.lit(table).alias("table_name"),
                          _key_text(key).alias("key_value"), "row_count")


def erp_key_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate keys and orphan rows across the conformed ERP extracts."""
    parts = [duplicate_keys(tables[name], name, key) for name, key in KEYS.items()]
    parts += [orphan_keys(tables[child], tables[parent], child, KEYS[child], link)
              for child, parent, link in ORPHAN_RULES]
    return reduce(DataFrame.unionByName, parts)


def bom_edge_issues(bom: DataFrame, items: DataFrame) -> DataFrame:
    """One row per (edge, issue): self loops, missing items, zero quantities, repeats, conflicts."""
    edge = ("parent_part", "parent_revision", "component_part", "component_revision", "quantity")
    pair = edge[:4]
    edges = bom.groupBy(*edge).agg(F.count(F.lit(1)).alias("copies"))
    conflicts = (edges.groupBy(*pair)
                 .agg((F.count_distinct("quantity") + F.max(F.col("quantity").isNull().cast("int")))
                      .alias("quantities"))
                 .where(F.col("quantities") > 1).select(*pair, F.lit(True).alias("conflicting")))
    known = items.select("part_number", "revision").distinct()
    comp_known = known.select(F.col("part_number").alias("component_part"),
                              F.col("revision").alias("component_revision"),
                              F.lit(True).alias("component_known"))
    parent_known = known.select(F.col("part_number").alias("parent_part"),
                                F.col("revision").alias("parent_revision"),
                                F.lit(True).alias("parent_known"))
    flagged = (edges.join(comp_known, ["component_part", "component_revision"], "left")
               .join(parent_known, ["parent_part", "parent_revision"], "left")
               .join(conflicts.select([F.col(c).alias(f"c_{c}") for c in pair] + ["conflicting"]),
                     [F.col(c).eqNullSafe(F.col(f"c_{c}")) for c in pair], "left"))
    issues = F.array_compact(F.array(
        F.when(F.col("parent_part") == F.col("component_part"), F.lit("self_loop")),
        F.when(F.col("component_known").isNull(), F.lit("missing_component")),
        F.when(F.col("parent_known").isNull(), F.lit("missing_parent")),
        F.when(F.col("quantity").isNull() | (F.col("quantity") == 0), F.lit("zero_quantity")),
        F.when(F.col("copies") > 1, F.lit("repeated")),
        F.when(F.col("conflicting").isNotNull(), F.lit("conflicting_quantity"))))
    return flagged.select(*edge, F.explode(issues).alias("issue"), "copies")
