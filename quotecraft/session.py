"""Session settings and the shared folder used for checkpoints and written outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins from
# runtime sizes (broadcasting only sides measured under the threshold), splits
# skewed partitions of hot parts, and coalesces small shuffle partitions.
# Streaming state (the quote lines that were already matched) lives in RocksDB, so it
# can grow past executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "quotecraft", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh local folder is
    created and registered.  On a cluster an unset directory is an error,
    because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="quotecraft-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def frozen(df: DataFrame) -> DataFrame:
    """``df`` computed once into the checkpoint folder, which cuts its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run's written output."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for pandas state functions).

    When the package is not installed on the executors, it is zipped once per
    session and added with ``addPyFile``; Spark distributes the archive itself.
    """
    import zipfile
    from pathlib import Path

    import quotecraft

    flag = "spark.quotecraft.shipped"
    if spark.conf.get(flag, "false") == "true":
        return
    root = Path(quotecraft.__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="quotecraft-py-")) / "quotecraft.zip"
    with zipfile.ZipFile(archive, "w") as zf:
        for path in root.rglob("*.py"):
            zf.write(path, path.relative_to(root.parent))
    spark.sparkContext.addPyFile(str(archive))
    spark.conf.set(flag, "true")
