"""Session settings the jobs rely on, and the shared folder for checkpoints and scratch tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# State store that supports the stateful processors used by the streaming jobs.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job assumes.

    * Epoch values are UTC, so the session time zone is pinned to UTC.
    * Adaptive execution re-plans joins and coalesces shuffle partitions at runtime, and splits
      skewed join partitions.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def configure_streaming(spark: SparkSession) -> SparkSession:
    """Settings for the streaming jobs: RocksDB state (needed by the stateful processors)."""
    configure(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.

    Streaming checkpoints, sinks of replay runs and materialised intermediate tables go below
    it, so that every executor sees them and they survive the loss of an executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return value.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not created here)."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Used where a plan fans out into several branches over the same cleaned or decoded input
    (running scans, their bucket totals and density statistics): without it every branch
    would repeat the scan, the JSON parsing or the de-duplication shuffle. The written table
    cuts the lineage, so a lost executor does not send the plan back to the raw input, and
    each branch reads only the columns it needs.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
