"""Session defaults and the shared scratch folder.

The library never creates its own cluster settings for production use; it
only fills in defaults that are unset, so a cluster's configuration wins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tessera", driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with the settings the library relies on."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All dates in the data model are UTC dates."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def least_tasks(spark: SparkSession) -> int:
    """Least number of tasks for steps that make many rows of few; Spark would size them by the few."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and streaming progress.

    That is the one the cluster names in spark.checkpoint.dir, so that what lies there survives
    the loss of an executor. Where none is named, a folder of the warehouse, which driver and
    executors share as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    return (root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints").rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
