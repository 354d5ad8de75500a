"""Streams of arriving extract files, read with the declared schemas and conformed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotecraft.schemas import ALL_SCHEMAS
from quotecraft.sources.erp import conform


def stream_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A conformed stream of the files arriving in ``path`` for one table."""
    reader = spark.readStream.schema(ALL_SCHEMAS[table]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.load(path), table)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything that has arrived (resuming from ``checkpoint``), then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
