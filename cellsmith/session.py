"""Session setup and lineage helpers shared by every job.

Jobs compute calendar buckets and day boundaries in UTC, so they pin the
session time zone. Jobs that need a stable intermediate (global row positions,
streaming state) store it under the folder the cluster names in
``spark.checkpoint.dir``; the library never picks a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cellsmith", extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE with skew-join
    splitting, Arrow transfer for the few Python stages, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC; every day, hour and week bucket is a UTC one."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, or None when unset."""
    value = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    return value or None


def scratch_path(spark: SparkSession, purpose: str) -> str | None:
    """A fresh sub-folder of the shared checkpoint folder, or None when unset."""
    root = checkpoint_dir(spark)
    if root is None:
        return None
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stable(df: DataFrame, purpose: str, codec: str | None = None) -> DataFrame:
    """Materialise ``df`` once so that several later reads see identical rows.

    With a shared checkpoint folder the rows are written there as Parquet and
    read back, which also cuts the lineage (a lost executor re-reads files
    instead of recomputing shuffles). Without one, the frame is persisted to
    memory and disk; lost blocks are then recomputed from the same lineage.
    ``codec`` names the files' compression; without it they get the session's.
    """
    path = scratch_path(df.sparkSession, purpose)
    if path is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.parquet(path)


def output_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's output table: under the shared checkpoint
    folder when the cluster names one, else under the session's warehouse."""
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
