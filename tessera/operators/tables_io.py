"""Writing keyed tables: idempotent partition overwrites and versioned upserts.

Two write patterns cover the batch jobs:

* ``overwrite_partitions``: the output of a job is a pure function of its
  whole input, so re-running it and replacing the touched partitions
  (dynamic partition overwrite) leaves exactly one row per key.
* ``upsert_versioned``: a keyed table kept as numbered snapshot folders.
  Applying a batch of updates reads the newest complete snapshot, unions
  the updates, keeps the winning row per key and writes the next snapshot.
  Applying the same updates again, in any order or split into batches,
  yields the same final content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.memory import at_release
from tessera.session import scratch_path

SNAPSHOT_PREFIX = "snapshot="


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str],
                         sort_within: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write with dynamic partition overwrite, optionally clustering rows within files."""
    # Rebalancing gathers a partition's rows but splits one that is too large for a task.
    out = df.hint("rebalance", *[F.col(c) for c in partition_by]) if partition_by else df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the shared scratch folder and read back: later steps don't repeat earlier ones, nor do their plans.

    Within `release_after` the folder lasts until the end of the block.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    fs, folder = _fs(df.sparkSession, path)
    at_release(lambda: fs.delete(folder, True))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def latest_snapshot(spark: SparkSession, path: str) -> str | None:
    """Newest snapshot folder that finished writing (has a _SUCCESS marker)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    best = None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                n = int(name[len(SNAPSHOT_PREFIX):])
                best = n if best is None or n > best else best
    return None if best is None else f"{path.rstrip('/')}/{SNAPSHOT_PREFIX}{best:08d}"


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    snap = latest_snapshot(spark, path)
    return None if snap is None else spark.read.parquet(snap)


def keep_latest(df: DataFrame, key: list[str], order: list) -> DataFrame:
    """One row per key: the first by ``order`` (descending columns win); exact
    duplicates collapse first so repeated deliveries never multiply rows."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.dropDuplicates().withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def upsert_versioned(updates: DataFrame, path: str, key: list[str], order: list) -> str:
    """Merge updates into the keyed table at ``path``; returns the new snapshot path."""
    spark = updates.sparkSession
    current = read_keyed(spark, path)
    merged = updates if current is None else current.unionByName(updates.select(*current.columns))
    result = keep_latest(merged, key, order)
    snap = latest_snapshot(spark, path)
    n = 1 if snap is None else int(snap.rsplit("=", 1)[1]) + 1
    target = f"{path.rstrip('/')}/{SNAPSHOT_PREFIX}{n:08d}"
    result.write.mode("overwrite").parquet(target)
    return target
