"""A stored table of part summaries for every item-master part, refreshed incrementally.

The table is kept in buckets by a hash of the part number.  Each run fingerprints every
part's inputs (its item rows, its jobs with their cost rows, its sales lines with their
headers and releases, and its RFQ lines) with order-independent hash sums, compares them
with the fingerprints stored beside the summaries, and recomputes summaries only for parts
that are new or changed.  Only the buckets that hold such parts, or parts that are gone, are
written again.

A run writes new buckets to ``data/<run>``, then a manifest that names the run holding each
bucket, and last a row in ``commits``.  Readers and later runs only trust the newest commit, so
a run stopped midway changes nothing, and the next one starts from the last committed
state: no duplicate or stale rows.  Buckets of older runs stay on disk.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotecraft.operators import summary
from quotecraft.operators.keys import item_part_keys
from quotecraft.params import AS_OF, HISTORY_YEARS
from quotecraft.plans.common import inputs, output_folder
from quotecraft.plans.summaries import PartFacts
from quotecraft.sources.erp import ErpTables
from quotecraft.sources.sinks import materialize, read_if_written


def _digest(df: DataFrame) -> Column:
    """A 64-bit hash of a whole row, as an exact decimal so sums cannot overflow.

    The hash passes over NULLs, so each column's NULL flag goes in as well: a value that
    moves to a neighbouring column changes the digest.
    """
    return F.xxhash64(*[x for c in df.columns for x in (F.col(c).isNull(), F.col(c))]).cast("decimal(38,0)")


def input_fingerprints(erp: ErpTables) -> DataFrame:
    """Per part: (source, hash sum, row count) for every input the summary depends on."""
    jobs = erp.jobs.join(erp.job_costs, "job_number", "left")
    lines = erp.lines.join(erp.headers, "so_number", "left")
    releases = erp.releases.join(erp.lines.select("so_number", "line_number", "part_number"),
                                 ["so_number", "line_number"], "inner")
    sources = {"items": erp.items, "jobs": jobs, "lines": lines, "releases": releases,
               "rfq": erp.rfq.where(F.col("part_number").isNotNull())}
    parts = [df.select("part_number", F.lit(name).alias("source"), _digest(df).alias("h"))
             for name, df in sources.items()]
    per_source = reduce(DataFrame.unionByName, parts).groupBy("part_number", "source").agg(
        F.sum("h").alias("h"), F.count(F.lit(1)).alias("n"))
    return per_source.groupBy("part_number").agg(
        F.sort_array(F.collect_list(F.struct("source", "h", "n"))).alias("fingerprint"))


COMMIT = "run string, as_of timestamp_ntz, years int, buckets int, changed_parts long"


def _new_run() -> str:
    """A name for this run; later ones sort after earlier ones."""
    return f"{time.time_ns():020d}{uuid.uuid4().hex[:6]}"


def _last_commit(spark: SparkSession, store: str) -> Row | None:
    commits = read_if_written(spark, f"{store}/commits")
    return None if commits is None else commits.orderBy(F.desc("run")).first()


def _stored_buckets(spark: SparkSession, store: str, run: str) -> dict[int, str]:
    """The run that holds each bucket's rows, as of ``run``; no more entries than there are buckets."""
    return dict(spark.read.schema("bucket int, run string").parquet(f"{store}/manifests/{run}").collect())


def _read_buckets(spark: SparkSession, store: str, held: dict[int, str], schema: StructType) -> DataFrame:
    if not held:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{store}/data/{run}/bucket={b}" for b, run in sorted(held.items())])


def refresh_part_summaries(spark: SparkSession, erp: ErpTables, store: str, as_of: datetime = AS_OF,
                           years: int = HISTORY_YEARS, buckets: int = 64) -> DataFrame:
    """Bring the stored summary table up to date with the current inputs and return it.

    ``buckets`` should make one bucket a few hundred megabytes at most.  Other parameters than
    those of the last run make every part count as changed.
    """
    run = _new_run()
    last = _last_commit(spark, store)
    held = {}
    if last is not None and (last["as_of"], last["years"], last["buckets"]) == (as_of, years, buckets):
        held = _stored_buckets(spark, store, last["run"])
    bucket = F.pmod(F.xxhash64("part_number"), F.lit(buckets)).cast("int")
    now = input_fingerprints(erp).join(item_part_keys(erp.items), "part_number", "left_semi")
    schema = StructType([*PartFacts(erp, item_part_keys(erp.items), as_of, years).summary().select(*summary.SUMMARY_COLUMNS).schema,
                         now.schema["fingerprint"]])

    before = _read_buckets(spark, store, held, schema).select("part_number", F.col("fingerprint").alias("stored"))
    differs = now.join(before, "part_number", "full").where(~F.col("fingerprint").eqNullSafe(F.col("stored")))
    changed = materialize(differs.select("part_number", "fingerprint", bucket.alias("bucket")), f"{store}/changed/{run}")
    touched = {r["bucket"] for r in changed.select("bucket").distinct().collect()}

    current = changed.where("fingerprint is not null")
    recomputed = PartFacts(erp, current.select("part_number"), as_of, years).summary().join(
        current.select("part_number", "fingerprint"), "part_number")
    kept = _read_buckets(spark, store, {b: r for b, r in held.items() if b in touched}, schema).join(
        changed.select("part_number"), "part_number", "left_anti")
    if touched:
        rows = kept.select(schema.names).unionByName(recomputed.select(schema.names)).withColumn("bucket", bucket)
        rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{store}/data/{run}")
        # A bucket whose parts are all gone isn't written.
        written = read_if_written(spark, f"{store}/data/{run}")
        filled = set() if written is None else {r["bucket"] for r in written.select("bucket").distinct().collect()}
        held = {b: r for b, r in held.items() if b not in touched} | dict.fromkeys(filled, run)
    spark.createDataFrame(sorted(held.items()), "bucket int, run string").coalesce(1).write.parquet(f"{store}/manifests/{run}")
    _commit(spark, store, (run, as_of, years, buckets, changed.count()))
    return _read_buckets(spark, store, held, schema).select(*summary.SUMMARY_COLUMNS)


def _commit(spark: SparkSession, store: str, row: tuple) -> None:
    spark.createDataFrame([row], COMMIT).coalesce(1).write.mode("append").parquet(f"{store}/commits")


def part_summary_refresh(spark: SparkSession, base: str, store: str | None = None,
                         as_of: datetime = AS_OF, years: int = HISTORY_YEARS) -> DataFrame:
    """Refresh the stored all-parts summary table in ``store`` (a new one when not given)."""
    erp = inputs(spark, base)
    return refresh_part_summaries(spark, erp, output_folder(spark, store, "part_summaries"),
                                  as_of, years)
