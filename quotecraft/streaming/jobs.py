"""Streaming jobs: manufacturing and sales history, average cost, yearly revenue, RFQ matching.

Each ``*_stream`` function processes everything that has arrived in its
input folders (resuming from its checkpoint) and returns the current output
table.  Run it again after new files arrive, or after a stop, to catch up.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quotecraft.functions.money import COST_PARTS, sales_unit_price, total_of, unit_cost
from quotecraft.functions.times import ts_literal
from quotecraft.operators.costing import AVERAGE_COST_COLUMNS, rank_recent_jobs, trimmed_averages
from quotecraft.operators.keys import restrict_to_parts
from quotecraft.operators.manufacturing import (
    HISTORY_STATUSES,
    MANUFACTURING_COLUMNS,
    with_job_costing,
)
from quotecraft.operators.matching import MATCH_COLUMNS, match_parts
from quotecraft.operators.sales import SALES_COLUMNS
from quotecraft.params import AS_OF, HISTORY_YEARS, KEEP_RANKS, RECENT_JOBS, years_before
from quotecraft.sources.erp import conform
from quotecraft.schemas import JOB_COSTS, JOBS, RFQ_LINES, SO_HEADERS, SO_LINES, SO_RELEASES
from quotecraft.sources.sinks import read_if_written
from quotecraft.streaming.arrivals import Arrivals
from quotecraft.streaming.sources import run_until_caught_up, stream_table
from quotecraft.streaming.upsert import SumTable, UpsertTable


def _fields(schema: StructType, names: tuple[str, ...]) -> list[StructField]:
    by_name = {f.name: f for f in schema.fields}
    return [by_name[n] for n in names]


def _newest(rows: DataFrame, keys: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """One row per key: the greatest by ``order``, where nulls come first."""
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), F.struct(*order)).alias("row")).select("row.*")


def manufacturing_history_stream(spark: SparkSession, jobs_path: str, costs_path: str,
                                 keys: DataFrame, out: str, checkpoint: str,
                                 as_of: datetime = AS_OF, years: int = HISTORY_YEARS,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the key parts' manufacturing history current as jobs and cost rows arrive.

    A job is upserted by its number as soon as it arrives, and again with its costs once
    both are there, whichever came first.
    """
    cutoff = years_before(as_of, years)
    jobs = stream_table(spark, jobs_path, "jobs", max_files_per_trigger=max_files_per_trigger)
    jobs = restrict_to_parts(jobs.where((F.col("release_date") >= ts_literal(cutoff))
                                        & F.col("status").isin(*HISTORY_STATUSES)), keys)
    costs = stream_table(spark, costs_path, "job_costs", max_files_per_trigger=max_files_per_trigger)
    arrivals = Arrivals(f"{out}/arrivals", jobs=jobs, costs=costs)
    table = UpsertTable(out, ("job_number",), manufacturing_schema())

    def upsert(batch: DataFrame, batch_id: int) -> None:
        arrivals.store(batch, batch_id)
        changes = arrivals.brought(spark, "jobs", batch_id).unionByName(arrivals.matches(spark, batch_id), allowMissingColumns=True)
        rows = _newest(changes, ("job_number",), ("jobs_arrived", "costs_arrived"))
        table.write_batch(with_job_costing(rows).select(*MANUFACTURING_COLUMNS), batch_id)

    run_until_caught_up(arrivals.stream.writeStream.outputMode("append").foreachBatch(upsert), checkpoint)
    return table.read(spark)


def manufacturing_schema() -> StructType:
    return StructType([*_fields(JOBS, ("job_number", "part_number", "revision", "due_date",
                                       "quantity", "customer_number", "status", "release_date")),
                       *_fields(JOB_COSTS, COST_PARTS),
                       StructField("total_cost", DoubleType()), StructField("unit_cost", DoubleType())])


def _released_lines(spark: SparkSession, headers_path: str, lines_path: str, releases_path: str, out: str,
                    keys: DataFrame | None, cutoff: datetime, max_files: int | None) -> Arrivals:
    """Arriving order lines, each to be joined with its header and its releases."""
    headers, lines, releases = (
        stream_table(spark, path, name, max_files_per_trigger=max_files)
        for path, name in ((headers_path, "so_headers"), (lines_path, "so_lines"), (releases_path, "so_releases")))
    headers = headers.where(F.col("order_date") >= ts_literal(cutoff))
    return Arrivals(f"{out}/arrivals", lines=restrict_to_parts(lines, keys), headers=headers, releases=releases)


def _valued(batch: DataFrame) -> DataFrame:
    """Each line among newly matched rows, valued by the highest release in them."""
    newest = _newest(batch, ("so_number", "line_number"),
                     ("release_number", "lines_arrived", "headers_arrived", "net_price"))
    return newest.withColumnsRenamed({"quantity": "ordered_qty", "net_price": "total_value"})


def sales_schema() -> StructType:
    types = {**{f.name: f.dataType for f in SO_LINES.fields},
             **{f.name: f.dataType for f in SO_HEADERS.fields}}
    types.update({"ordered_qty": SO_LINES["quantity"].dataType, "unit_price": DoubleType(),
                  "total_value": SO_RELEASES["net_price"].dataType})
    return StructType([*(StructField(c, types[c]) for c in SALES_COLUMNS), SO_RELEASES["release_number"]])


def sales_history_stream(spark: SparkSession, headers_path: str, lines_path: str,
                         releases_path: str, keys: DataFrame, out: str, checkpoint: str,
                         as_of: datetime = AS_OF, years: int = HISTORY_YEARS,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the key parts' sales history current as headers, lines and releases arrive.

    The stored row of a line is that of its highest release, in whatever order they come.
    """
    released = _released_lines(spark, headers_path, lines_path, releases_path, out, keys, years_before(as_of, years),
                               max_files_per_trigger)
    table = UpsertTable(out, ("so_number", "line_number"), sales_schema(), order=("release_number",))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        price = sales_unit_price(F.col("total_value"), F.col("ordered_qty"))
        released.store(batch, batch_id)
        table.write_batch(_valued(released.matches(spark, batch_id)).withColumn("unit_price", price), batch_id)

    run_until_caught_up(released.stream.writeStream.outputMode("append").foreachBatch(upsert), checkpoint)
    return table.read(spark).select(*SALES_COLUMNS)


SOLD_LINE = StructType([*_fields(SO_LINES, ("so_number", "line_number", "part_number")),
                        StructField("year", IntegerType()),
                        StructField("total_value", SO_RELEASES["net_price"].dataType),
                        SO_RELEASES["release_number"]])
REVENUE_STATE = StructType([StructField("part_number", StringType()),
                            StructField("year", IntegerType()),
                            StructField("revenue", DecimalType(38, 5)),
                            StructField("lines", LongType())])


def annual_revenue_stream(spark: SparkSession, headers_path: str, lines_path: str,
                          releases_path: str, out: str, checkpoint: str, as_of: datetime = AS_OF,
                          years: int = HISTORY_YEARS, buckets: int = 32,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep revenue per part and calendar year current for all sold parts.

    A micro-batch stores its lines with their values, and as signed changes what these add to the
    sums: a line that was already counted is first taken back at its old value.  Old values
    are read as they were before the batch, and only from the buckets that its lines fall
    in, so a replay writes the same changes again and counts nothing twice.
    """
    released = _released_lines(spark, headers_path, lines_path, releases_path, out, None, years_before(as_of, years),
                               max_files_per_trigger)
    line = ("so_number", "line_number")
    sold = UpsertTable(f"{out}/lines", line, SOLD_LINE, order=("release_number",), buckets=buckets)
    totals = SumTable(f"{out}/totals", ("part_number", "year"), REVENUE_STATE)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        released.store(batch, batch_id)
        sold.write_batch(_valued(released.matches(spark, batch_id)).withColumn("year", F.year("order_date")), batch_id)
        brought = sold.written(spark, batch_id)
        # No more numbers than there are buckets.
        touched = [r["b"] for r in brought.select(sold.bucket().alias("b")).distinct().collect()]
        before = sold.read(spark, before=batch_id, buckets=touched).join(brought.select(*line), [*line], "left_semi")
        counted = before.withColumn("sign", F.lit(-1))
        newest = _newest(before.withColumn("sign", F.lit(0)).unionByName(brought.withColumn("sign", F.lit(1))), line, ("release_number", "sign"))
        # A line that stays as it was cancels itself out.
        now = newest.withColumn("sign", F.lit(1))
        totals.write_batch(counted.unionByName(now).groupBy("part_number", "year").agg(
            F.sum(F.col("sign") * F.coalesce("total_value", F.lit(0))).cast("decimal(38,5)").alias("revenue"),
            F.sum("sign").cast("long").alias("lines")), batch_id)

    run_until_caught_up(released.stream.writeStream.outputMode("append").foreachBatch(upsert), checkpoint)
    return yearly_revenue_view(totals.read(spark), as_of, years)


def yearly_revenue_view(totals: DataFrame, as_of: datetime = AS_OF,
                        years: int = HISTORY_YEARS) -> DataFrame:
    """Six zero-filled years per part that has any counted line."""
    first, last = as_of.year - years, as_of.year
    parts = (totals.groupBy("part_number").agg(F.sum("lines").alias("lines"))
             .where(F.col("lines") > 0).select("part_number"))
    grid = parts.select("part_number", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year"))
    return grid.join(totals.where(F.col("year").between(first, last)), ["part_number", "year"], "left") \
        .select("part_number", F.col("year").cast("int"),
                F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"))


COSTED_JOB = StructType([StructField("release_date", TimestampNTZType()),
                         StructField("job_number", StringType()),
                         StructField("revision", StringType()),
                         StructField("unit_cost", DoubleType())])
RECENT_SCHEMA = StructType([StructField("part_number", StringType()),
                            StructField("jobs", ArrayType(COSTED_JOB))])
AVERAGE_SCHEMA = StructType([StructField("part_number", StringType()),
                             StructField("revision", StringType()),
                             StructField("average_cost", DoubleType()),
                             StructField("job_count", LongType())])


def average_cost_stream(spark: SparkSession, jobs_path: str, costs_path: str, items: DataFrame,
                        out: str, checkpoint: str, as_of: datetime = AS_OF,
                        years: int = HISTORY_YEARS, recent: int = RECENT_JOBS,
                        keep: tuple[int, int] = KEEP_RANKS,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every item's trimmed average job cost current as jobs and cost rows arrive.

    Each part's ``recent`` latest costed jobs are stored as a small list.  A micro-batch
    merges newly costed jobs into the lists of the parts they touch (a rank-limited window,
    so a hot part sends few rows per task), trims those parts again and upserts their
    averages per revision, including NULLs for revisions that lost their last kept job.
    """
    cutoff = years_before(as_of, years)
    jobs = stream_table(spark, jobs_path, "jobs", max_files_per_trigger=max_files_per_trigger)
    jobs = jobs.where((F.col("status") == "CLOSED") & (F.col("quantity") != 0)
                      & (F.col("release_date") > ts_literal(cutoff)))
    costs = stream_table(spark, costs_path, "job_costs", max_files_per_trigger=max_files_per_trigger)
    arrivals = Arrivals(f"{out}/arrivals", costs=costs.select("job_number", total_of(COST_PARTS).alias("total")),
                        jobs=jobs.select("job_number", "part_number", "revision", "release_date", "quantity"))
    recent_table = UpsertTable(f"{out}/recent_jobs", ("part_number",), RECENT_SCHEMA)
    averages = UpsertTable(f"{out}/averages", ("part_number", "revision"), AVERAGE_SCHEMA)

    def listed(lists: DataFrame) -> DataFrame:
        return lists.select("part_number", F.explode("jobs").alias("j")).select("part_number", "j.*")

    def update(batch: DataFrame, batch_id: int) -> None:
        arrivals.store(batch, batch_id)
        costed = arrivals.matches(spark, batch_id).select(
            "part_number", "release_date", "job_number", "revision",
            unit_cost(F.col("total"), F.col("quantity")).alias("unit_cost")).persist()
        try:
            held = listed(restrict_to_parts(recent_table.read(spark, before=batch_id),
                                            costed.select("part_number").distinct()))
            pool = costed.unionByName(held)
            by_recency = Window.partitionBy("part_number").orderBy(F.desc("release_date"), F.desc("job_number"))
            # Repeated rows share a dense rank, so they are dropped from the few rows that are left.
            near = pool.withColumn("r", F.dense_rank().over(by_recency)).where(F.col("r") <= recent).drop("r").distinct()
            latest = near.withColumn("r", F.row_number().over(by_recency)).where(F.col("r") <= recent)
            recent_table.write_batch(latest.groupBy("part_number").agg(F.collect_list(
                F.struct("release_date", "job_number", "revision", "unit_cost")).alias("jobs")), batch_id)
            stats = trimmed_averages(rank_recent_jobs(listed(recent_table.written(spark, batch_id)), recent, keep))
            revisions = pool.select("part_number", "revision").where(F.col("revision").isNotNull()).distinct()
            averages.write_batch(revisions.join(stats, ["part_number", "revision"], "left"), batch_id)
        finally:
            costed.unpersist()

    run_until_caught_up(arrivals.stream.writeStream.outputMode("append").foreachBatch(update), checkpoint)
    return items.join(averages.read(spark), ["part_number", "revision"], "left").select(*AVERAGE_COST_COLUMNS)


def rfq_stream_match(spark: SparkSession, rfq_path: str, items: DataFrame, lines: DataFrame,
                     out: str, checkpoint: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Match arriving RFQ lines, quote by quote, to item rows with each part's latest sale.

    Arriving CSV files are read with every column as text (a headered file
    per arrival); Parquet arrivals carry the declared RFQ columns.

    The match table (item rows with the latest sales line, for every part)
    is computed once into the checkpoint folder and joined to each
    micro-batch.  Each (quote, part) pair is matched once however often it
    arrives; matches are appended to a Parquet sink with exactly-once commits.
    """
    match_path = f"{checkpoint}/match_table"
    if read_if_written(spark, match_path) is None:
        match_parts(None, items, lines).write.mode("overwrite").parquet(match_path)
    matches = spark.read.parquet(match_path)
    if fmt == "csv":
        text_schema = StructType([StructField(f.name, StringType()) for f in RFQ_LINES.fields])
        reader = (spark.readStream.schema(text_schema).format("csv").option("header", True)
                  .option("escape", '"'))
    else:
        reader = spark.readStream.schema(RFQ_LINES).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arriving = reader.load(rfq_path).withColumn("rfq_row", F.col("rfq_row").cast("bigint"))
    requested = (conform(arriving, "rfq_lines")
                 .where(F.col("part_number").isNotNull())
                 .select("quote_number", "part_number").dropDuplicates(["quote_number", "part_number"]))
    matched = requested.join(matches, "part_number", "inner").select("quote_number", *MATCH_COLUMNS)
    run_until_caught_up(matched.writeStream.outputMode("append").format("parquet")
                        .option("path", f"{out}/matches"), f"{checkpoint}/stream")
    return spark.read.parquet(f"{out}/matches")
