"""RFQ jobs: load validation, key set and per-quote profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.functions.money import NUMBER_PATTERN, parse_quantity
from quotecraft.operators.keys import item_part_keys, part_keys
from quotecraft.operators.suggestions import part_suggestions
from quotecraft.plans.common import inputs, output_folder
from quotecraft.sources.erp import conform
from quotecraft.sources.rfq import read_rfq


def validate_rfq(rfq_text: DataFrame) -> DataFrame:
    """Normalise RFQ lines, parse quantities and give each invalid row its reason.

    ``missing_part`` when the part number is empty; else ``bad_quantity`` when
    a non-empty quantity is not a plain number (``TBD``, ``1,500``).
    """
    rows = conform(rfq_text, "rfq_lines")
    qty = F.trim(F.col("quantity"))
    reason = (F.when(F.col("part_number").isNull(), F.lit("missing_part"))
              .when(qty.isNotNull() & (qty != "") & ~qty.rlike(NUMBER_PATTERN),
                    F.lit("bad_quantity")))
    return rows.select("rfq_row", "quote_number", "part_number", "revision",
                       parse_quantity(F.col("quantity")).alias("quantity_value"),
                       reason.isNull().alias("valid"), reason.alias("reason"))


def rfq_load_validation(spark: SparkSession, base: str, out: str | None = None,
                        rfq_path: str | None = None, rfq_format: str = "parquet",
                        column: str = "part_number", write: bool = True) -> DataFrame:
    """Split RFQ lines into a clean table and a quarantine table with reasons.

    The checked rows are written once to a staging folder and both outputs
    are derived from that copy, so the input is validated a single time.
    """
    erp = inputs(spark, base)
    checked = validate_rfq(read_rfq(spark, rfq_path or erp.path("rfq_lines"), rfq_format, column))
    if not write:
        return checked
    folder = output_folder(spark, out, "rfq_load_validation")
    checked.write.mode("overwrite").parquet(f"{folder}/checked")
    staged = spark.read.parquet(f"{folder}/checked")
    staged.where("valid").drop("valid", "reason").write.mode("overwrite").parquet(f"{folder}/clean")
    staged.where("NOT valid").write.mode("overwrite").parquet(f"{folder}/quarantine")
    return staged


def rfq_part_keys(spark: SparkSession, base: str) -> DataFrame:
    """Distinct normalised RFQ part numbers, with line and quote counts."""
    rfq = inputs(spark, base).rfq
    return (rfq.where(F.col("part_number").isNotNull()).groupBy("part_number")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_distinct("quote_number").alias("quote_count")))


def rfq_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per quote: input line count and distinct normalised part count."""
    rfq = inputs(spark, base).rfq
    return rfq.groupBy("quote_number").agg(
        F.count(F.lit(1)).alias("rfq_rows"),
        F.count_distinct("part_number").alias("unique_parts"))


def rfq_part_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Known parts one typing error away from quoted part numbers that the item master doesn't have."""
    erp = inputs(spark, base)
    known = item_part_keys(erp.items)
    return part_suggestions(part_keys(erp.rfq).join(known, "part_number", "left_anti"), known)
