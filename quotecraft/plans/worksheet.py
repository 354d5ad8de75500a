"""The quote worksheet: every line of an RFQ file with what its part cost and sold for before."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.params import AS_OF, HISTORY_YEARS
from quotecraft.plans.common import inputs, output_folder, rfq_keys
from quotecraft.plans.reports import history_report
from quotecraft.plans.rfq import validate_rfq
from quotecraft.plans.summaries import PartFacts
from quotecraft.sources.erp import ErpTables
from quotecraft.sources.rfq import read_rfq
from quotecraft.sources.sinks import materialize, write_ordered

FIGURES = ("total_builds", "avg_cost", "standard_cost", "recent_so_date", "recent_unit_price")


def quote_worksheet(spark: SparkSession, base: str | ErpTables, rfq_path: str, column: str = "part_number",
                    out: str | None = None, as_of: datetime = AS_OF, years: int = HISTORY_YEARS) -> DataFrame:
    """Price and cost every line of the RFQ files in ``rfq_path`` (CSV with a header).

    ``column`` names the part-number column; ``base`` is a folder of ERP extracts or ready
    tables, such as those of a SQL database.  Lines without a part stay, with empty figures.
    ``<out>/worksheet`` gets the lines as CSV, in order, and ``<out>/history`` the history
    report of the same parts.
    """
    folder = output_folder(spark, out, "quote_worksheet")
    typed = materialize(read_rfq(spark, rfq_path, "csv", column), f"{folder}/typed_lines")
    erp = inputs(spark, base)
    erp = replace(erp, overrides={**erp.overrides, "rfq_lines": typed})
    figures = PartFacts(erp, rfq_keys(erp), as_of, years).summary().select("part_number", *FIGURES)
    lines = validate_rfq(typed).select("rfq_row", "quote_number", "part_number", "revision",
                                       F.col("quantity_value").alias("quantity"))

    def extended(figure: str) -> Column:
        return F.when(F.col(figure) != 0, F.col("quantity").cast("double") * F.col(figure))

    sheet = materialize(lines.join(figures, "part_number", "left").select(
        *lines.columns, *FIGURES, extended("avg_cost").alias("line_cost"), extended("recent_unit_price").alias("line_value")),
        f"{folder}/table")
    write_ordered(sheet, [("rfq_row", False)], f"{folder}/worksheet", "csv", header=True, escape='"',
                  ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    history_report(spark, erp, f"{folder}/history", as_of, years)
    return sheet
