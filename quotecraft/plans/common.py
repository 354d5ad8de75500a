"""Shared wiring of the jobs: inputs, key sets and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotecraft.operators.keys import part_keys
from quotecraft.session import checkpoint_root, work_folder
from quotecraft.sources.erp import ErpTables


def inputs(spark: SparkSession, base: str | ErpTables) -> ErpTables:
    """The tables of a job: those in the folder ``base``, or ready ones given in its place.

    Ready tables let any job run on an RFQ typed as CSV or on tables of a database.
    """
    checkpoint_root(spark)
    return base if isinstance(base, ErpTables) else ErpTables(spark, base)


def rfq_keys(erp: ErpTables) -> DataFrame:
    """The key set every RFQ history job uses: distinct normalised RFQ part numbers."""
    return part_keys(erp.rfq)


def output_folder(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else work_folder(spark, name)
