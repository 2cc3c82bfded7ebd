"""Helpers shared by the streaming jobs: sources, progress folders, batch sinks."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.operators.tables_io import _fs
from tessera.session import checkpoint_root
from tessera.sources.tables import table_path


def stream_root(spark: SparkSession, job: str, source_root: str) -> str:
    """Durable folder for a job's progress and sinks, below spark.checkpoint.dir.

    The folder name is derived from the job and its input folder, so a restart
    of the same job finds its checkpoint and resumes.
    """
    tag = hashlib.sha1(source_root.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/{job}-{tag}"


def read_table_stream(spark: SparkSession, root: str, name: str, schema: T.StructType,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name``: a folder of Parquet files or a single file."""
    path = table_path(root, name)
    fs, p = _fs(spark, path)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        stream = reader.parquet(path)
    else:
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    # only the declared columns: sub-folders such as part=1 would add partition columns
    return stream.select(*schema.fieldNames())


def batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch={batch_id:010d}"


def read_batches(spark: SparkSession, base: str, schema: T.StructType, before: int | None = None,
                 skip: int | None = None, last: bool = False) -> DataFrame:
    """All committed batch folders below ``base`` (optionally only those before a batch id, all but one, or the last)."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    dirs = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch="):
            bid = int(name.split("=", 1)[1])
            if (before is None or bid < before) and bid != skip and fs.exists(
                    spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                dirs.append((bid, st.getPath().toString()))
    dirs = [path for _, path in sorted(dirs)][-1 if last else 0:]
    if not dirs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*dirs)


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's output; a replayed batch overwrites its own folder."""
    df.write.mode("overwrite").parquet(batch_path(base, batch_id))
