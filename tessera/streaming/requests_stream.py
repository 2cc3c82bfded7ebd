"""Streaming request service: answer metric requests as they arrive.

metric_requests is read as a file stream; the raster tables are static.
Each micro-batch drops requests already seen in earlier batches (a retry
arriving later than its original is ignored), answers the rest with the
batch service, and writes answers, rejections and the batch's request ids
to folders keyed by the batch id.  Spark's checkpoint records which batches
committed; a batch replayed after a stop rewrites its own folders, so no
answer is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.operators.memory import release_after
from tessera.plans import service
from tessera.sources.tables import SCHEMAS
from tessera.streaming.common import read_batches, read_table_stream, stream_root, write_batch

ANSWERS = T.StructType([T.StructField("request_id", T.StringType()), T.StructField("zone_id", T.StringType()),
                        T.StructField("zone_pos", T.LongType()), T.StructField("metric", T.StringType()),
                        T.StructField("value", T.DoubleType())])
REJECTIONS = T.StructType([T.StructField("request_id", T.StringType()), T.StructField("reason", T.StringType())])
SEEN = T.StructType([T.StructField("request_id", T.StringType())])


def run_request_stream(spark: SparkSession, root: str, base: str | None = None,
                       files_per_trigger: int | None = None, available_now: bool = True,
                       requests_root: str | None = None):
    """Start (or resume) the stream; returns (StreamingQuery, base folder).

    ``requests_root`` is the folder whose metric_requests files are streamed
    (default: ``root``, which also holds the raster tables).
    """
    base = base or stream_root(spark, "metric-requests", requests_root or root)
    stream = read_table_stream(spark, requests_root or root, "metric_requests", SCHEMAS["metric_requests"],
                               files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = read_batches(spark, f"{base}/seen", SEEN, before=batch_id)
        fresh = batch.join(seen, "request_id", "left_anti")
        with release_after():
            answers, rejections = service.answer_requests(spark, root, requests=fresh)
            write_batch(answers, f"{base}/answers", batch_id)
            write_batch(rejections, f"{base}/rejections", batch_id)
        write_batch(fresh.select("request_id").distinct(), f"{base}/seen", batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{base}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(), base


def stream_metric_requests(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over everything available and return the answer rows."""
    query, base = run_request_stream(spark, root)
    query.awaitTermination()
    return read_batches(spark, f"{base}/answers", ANSWERS).select(
        "request_id", "zone_id", "zone_pos", "metric", "value")


def stream_rejections(spark: SparkSession, base: str) -> DataFrame:
    return read_batches(spark, f"{base}/rejections", REJECTIONS)


def answers_of(spark: SparkSession, base: str) -> DataFrame:
    return read_batches(spark, f"{base}/answers", ANSWERS).select(*ANSWERS.fieldNames())

