"""Request-for-quote lines: text typed by people, read as text.

Every column is read as a string (an all-digit part number keeps its leading
zeros, and ``NA`` stays a part number); only a blank field is NULL.  A missing
or empty input, or one without the part-number column, is an error that names
the columns that are there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.schemas import RFQ_LINES
from quotecraft.sources.erp import conform


class RfqInputError(ValueError):
    """The RFQ input is missing, empty or lacks the part-number column."""


def read_rfq(spark: SparkSession, path: str, fmt: str = "parquet",
             column: str = "part_number", mode: str = "FAILFAST") -> DataFrame:
    """Read RFQ lines with every column as text and return the declared RFQ columns (raw).

    ``column`` names the part-number column of the source.  CSV sources need a
    header; short or malformed rows fail in ``FAILFAST`` mode.  A source
    without ``rfq_row`` gets a row id that ascends in file order, and one
    without ``quote_number`` uses its file name as the quote.
    """
    if fmt == "csv":
        df = (spark.read.option("header", True).option("escape", '"').option("mode", mode)
              .option("inferSchema", False).option("nullValue", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .csv(path))
    else:
        df = spark.read.format(fmt).load(path)
    if column not in df.columns:
        raise RfqInputError(
            f"RFQ input {path} has no column {column!r}; available columns: {df.columns}")
    if not df.columns or len(df.head(1)) == 0:
        raise RfqInputError(f"RFQ input {path} is empty")
    return rfq_lines_checked(df, column)


def rfq_lines_checked(df: DataFrame, column: str = "part_number") -> DataFrame:
    """Bring a text RFQ frame to the declared columns, as text except the row id."""
    if column != "part_number":
        df = df.withColumnRenamed(column, "part_number")
    if "rfq_row" not in df.columns:
        df = df.withColumn("rfq_row", F.monotonically_increasing_id())
    if "quote_number" not in df.columns:
        df = df.withColumn("quote_number", F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1))
    for name in ("revision", "quantity"):
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("string"))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RFQ_LINES.fields])


def load_rfq(spark: SparkSession, path: str, fmt: str = "parquet",
             column: str = "part_number") -> DataFrame:
    """Read and conform RFQ lines (part numbers and revisions normalised)."""
    return conform(read_rfq(spark, path, fmt, column), "rfq_lines")
