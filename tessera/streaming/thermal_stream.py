"""Streaming thermal ingestion: pixels wait for their scene, however late.

Two file streams run side by side: catalogue rows and pixel rows.  Every
pixel micro-batch is joined with the catalogue received so far; rows whose
scene is known are validated (date, tile) and either accepted or
quarantined, copies of rows accepted earlier are dropped, and rows of
unknown scenes are carried forward as pending.  When the streams end,
``finish`` settles what is still pending: rows whose scene arrived are
ingested, the rest are reported as unknown images.  They stay pending, so
they are still accepted when their scene arrives after that.  Every output
folder is keyed by batch id, so a replayed batch rewrites its own output.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import raster as R
from tessera.plans import catalog as CAT
from tessera.sources.tables import SCHEMAS, Tables
from tessera.streaming.common import read_batches, read_table_stream, stream_root, write_batch

PIXELS = SCHEMAS["thermal_pixels"]
QUARANTINE = T.StructType(PIXELS.fields + [T.StructField("reason", T.StringType())])
KEYS = ["image_id", "px", "py"]


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    scenes = read_batches(spark, f"{base}/scenes", SCHEMAS["scenes"])
    return CAT.clean_catalog(scenes)[0].where(F.col("collection") == R.THERMAL).select(
        "image_id", F.col("acquired_on").alias("scene_on"))


def _settle(spark: SparkSession, base: str, rows: DataFrame, batch_id: int, tile_size: int, final: bool):
    cat = _catalog(spark, base)
    settled = read_batches(spark, f"{base}/table", PIXELS, skip=batch_id).select(*KEYS).unionByName(
        read_batches(spark, f"{base}/quarantine", QUARANTINE, skip=batch_id).select(*KEYS))
    rows = rows.dropDuplicates(KEYS).join(settled, KEYS, "left_anti")
    j = rows.join(cat, "image_id", "left")
    t = F.lit(tile_size)
    tile_ok = (F.col("tile_x") == F.floor(F.col("px") / t)) & (F.col("tile_y") == F.floor(F.col("py") / t))
    reason = (F.when(F.col("scene_on").isNull(), F.lit("unknown_image"))
              .when(F.col("acquired_on") != F.col("scene_on"), F.lit("date_mismatch"))
              .when(~tile_ok, F.lit("bad_tile")))
    j = j.withColumn("reason", reason)
    known = j.where(F.col("scene_on").isNotNull() | F.lit(final))
    write_batch(known.where(F.col("reason").isNull()).select(*PIXELS.fieldNames()), f"{base}/table", batch_id)
    unknown = F.col("reason") == "unknown_image"
    write_batch(known.where(F.col("reason").isNotNull() & ~unknown).select(*QUARANTINE.fieldNames()), f"{base}/quarantine", batch_id)
    if final:
        write_batch(known.where(unknown).select(*QUARANTINE.fieldNames()), f"{base}/unknown", batch_id)
    pending = j.where(F.col("scene_on").isNull() & ~F.lit(final)).select(*PIXELS.fieldNames())
    write_batch(pending, f"{base}/pending", batch_id)


def run_thermal_stream(spark: SparkSession, root: str, base: str | None = None,
                       files_per_trigger: int | None = None, source_root: str | None = None):
    """Start both streams (available data only); returns (queries, base).

    ``source_root`` is the folder whose scenes and thermal_pixels files are
    streamed (default: ``root``, which also holds the grids table).
    """
    src = source_root or root
    base = base or stream_root(spark, "thermal-ingest", src)
    tile = Tables(spark, root).grid(R.THERMAL).tile_size
    scenes = read_table_stream(spark, src, "scenes", SCHEMAS["scenes"], files_per_trigger)
    pixels = read_table_stream(spark, src, "thermal_pixels", PIXELS, files_per_trigger)

    def on_scenes(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{base}/scenes", batch_id)

    def on_pixels(batch: DataFrame, batch_id: int) -> None:
        pending = read_batches(spark, f"{base}/pending", PIXELS, before=batch_id)
        last = pending  # rows still waiting from every earlier batch are retried
        _settle(spark, base, batch.unionByName(last), batch_id, tile, final=False)

    q1 = (scenes.writeStream.foreachBatch(on_scenes).option("checkpointLocation", f"{base}/ck-scenes")
          .trigger(availableNow=True).start())
    q1.awaitTermination()
    q2 = (pixels.writeStream.foreachBatch(on_pixels).option("checkpointLocation", f"{base}/ck-pixels")
          .trigger(availableNow=True).start())
    return [q1, q2], base


def finish(spark: SparkSession, root: str, base: str) -> None:
    """Settle rows still pending once the streams have ended.

    Each call writes batch folders of its own, so it may be repeated, also after it broke off.
    """
    tile = Tables(spark, root).grid(R.THERMAL).tile_size
    pending = read_batches(spark, f"{base}/pending", PIXELS)
    _settle(spark, base, pending, time.time_ns() // 1000, tile, final=True)


def quarantined(spark: SparkSession, base: str) -> DataFrame:
    """Rejected rows with their reason, and those whose scene was unknown at the last `finish`."""
    unknown = read_batches(spark, f"{base}/unknown", QUARANTINE, last=True)
    return read_batches(spark, f"{base}/quarantine", QUARANTINE).unionByName(unknown)


def stream_thermal_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingestion streams to the end and return the accepted table."""
    queries, base = run_thermal_stream(spark, root)
    for q in queries:
        q.awaitTermination()
    finish(spark, root, base)
    return read_batches(spark, f"{base}/table", PIXELS)
