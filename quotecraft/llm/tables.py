"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotecraft.session import ship_package, work_folder

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``<base>/<name>.parquet`` (a file or a folder), by whatever store ``base`` names."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only the tasks it was running.  Nothing reads the shuffles behind them
    any more, so their files are removed at once.
    """
    path, conf = f"{work_folder(df.sparkSession, name)}/data", df.sparkSession.conf
    before = conf.get(_CLEANUP)
    conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def python_ready(df: DataFrame) -> DataFrame:
    """``df``, after making this package importable in the Python workers."""
    ship_package(df.sparkSession)
    return df
