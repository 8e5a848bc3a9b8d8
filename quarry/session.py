"""Session construction and lineage helpers shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time (dates derived from epoch seconds),
# adaptive execution for runtime join selection, partition coalescing and skew splits.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (the repeat filter of the quarantine keeps every distinct invalid rating) lives in RocksDB
    # on local disk with checkpointed changelogs, not on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app: str = "quarry", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    found = spark.sparkContext.getCheckpointDir()
    return found or None


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for job state (streaming checkpoints, model files).

    It lives under the cluster's shared checkpoint folder.  Only a single-machine
    (``local``) session without one falls back to a new temporary folder.
    """
    base = checkpoint_dir(spark)
    if base:
        return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    if spark.sparkContext.master.startswith("local"):
        return os.path.join(tempfile.mkdtemp(prefix=f"quarry-{name}-"), "state")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")


def materialize(df: DataFrame) -> DataFrame:
    """Cut a long lineage: the rows are stored as Parquet in a fresh folder where a checkpoint
    folder is set (columns compress to a fraction of what a checkpoint of whole rows takes, and later
    steps read only those they need), otherwise persisted in memory and on disk (recomputed from lineage
    if an executor is lost).  Shuffle files of the write are dropped once it ends."""
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = work_dir(spark, "rows")
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
