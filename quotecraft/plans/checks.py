"""Load and integrity jobs: conformed tables for every other job, and checks on the extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quotecraft.operators.integrity import bom_edge_issues
from quotecraft.operators.integrity import erp_key_integrity as key_checks
from quotecraft.plans.common import inputs, output_folder
from quotecraft.schemas import ERP_SCHEMAS
from quotecraft.sources.erp import ErpTables

LOAD_SCHEMA = StructType([StructField("table_name", StringType()),
                          StructField("rows_read", LongType()),
                          StructField("rows_written", LongType())])


def conform_load(spark: SparkSession, erp: ErpTables, out: str) -> DataFrame:
    """Write each ERP extract as a conformed, de-duplicated Parquet table under ``out``.

    Row counts are read from the Parquet footers of the source and of the
    written table, so counting adds no pass over the data.
    """
    results = []
    for name in ERP_SCHEMAS:
        target = f"{out}/{name}"
        erp.table(name).distinct().write.mode("overwrite").parquet(target)
        rows_read = erp.raw(name).count()
        rows_written = spark.read.parquet(target).count()
        results.append((name, rows_read, rows_written))
    return spark.createDataFrame(results, LOAD_SCHEMA)


def erp_conform_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Conform all seven ERP extracts and report rows read and written per table."""
    return conform_load(spark, inputs(spark, base), output_folder(spark, out, "erp_conformed"))


def erp_key_integrity(spark: SparkSession, base: str) -> DataFrame:
    erp = inputs(spark, base)
    names = ("item_master", "jobs", "job_costs", "so_headers", "so_lines", "so_releases")
    return key_checks({name: erp.table(name) for name in names})


def bom_edge_integrity(spark: SparkSession, base: str) -> DataFrame:
    erp = inputs(spark, base)
    return bom_edge_issues(erp.bom, erp.items)
