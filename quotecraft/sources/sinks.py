"""Writing results: CSV, report folders, JSON lines and plain text."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str) -> None:
    """A headered CSV folder, overwriting; spaces inside values are kept."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None if nothing is there; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_ordered(df: DataFrame, order, path: str, fmt: str = "parquet", **options) -> None:
    """Write rows so that the files, read in name order, are sorted.

    Rows are range-partitioned by the sort key, so no task receives more than its
    share; adaptive execution merges the partitions of small results.  ``order`` holds
    (column, descending) pairs, ``options`` go to the writer.
    """
    by = [F.col(c).desc() if desc else F.col(c).asc() for c, desc in order]
    df.orderBy(*by).write.mode("overwrite").format(fmt).options(**options).save(path)


def write_report(overview: DataFrame, details: dict[str, DataFrame], counts: dict[str, int],
                 path: str, fmt: str = "parquet", order: dict | None = None) -> list[str]:
    """Write the overview always and each detail dataset only when it has rows.

    ``counts`` holds each detail's row count (taken from the overview, which
    is computed anyway), so emptiness costs no extra pass; ``order`` gives
    each detail's sort columns.  Returns the names of the datasets written.
    """
    overview.coalesce(1).write.mode("overwrite").format(fmt).save(f"{path}/overview")
    written = ["overview"]
    for name, df in details.items():
        if counts.get(name, 0) > 0:
            target = f"{path}/{name}"
            if order and name in order:
                write_ordered(df, order[name], target, fmt)
            else:
                df.write.mode("overwrite").format(fmt).save(target)
            written.append(name)
    return written


def write_summary_json(df: DataFrame, path: str) -> None:
    """Summaries as JSON lines, with NULL fields written out explicitly."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_summary_text(df: DataFrame, path: str, column: str = "summary_text") -> None:
    """One text block per row, as plain text files."""
    df.select(column).write.mode("overwrite").text(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a result once as Parquet and return the written copy.

    Jobs that both save a result in other formats and return it compute it
    once this way; the copy also cuts the plan's lineage.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
