"""The streaming request service survives a stop and ends where the batch job ends."""

import os

from pyspark.sql import functions as F

from tessera.plans import service
from tessera.sources.tables import SCHEMAS
from tessera.streaming import requests_stream as RS


def _key(rows):
    return sorted((r.request_id, r.zone_id, r.zone_pos, r.metric,
                   None if r.value is None else round(r.value, 9)) for r in rows)


def test_stop_and_resume_gives_the_batch_answers(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    req = spark.read.schema(SCHEMAS["metric_requests"]).parquet(os.path.join(root, "metric_requests.parquet"))
    src = str(tmp_path / "incoming")
    first, second = req.where(F.col("request_id") < "m"), req.where(F.col("request_id") >= "m")
    first.coalesce(1).write.parquet(src + "/metric_requests.parquet/part=1")
    base = str(tmp_path / "service")
    q, _ = RS.run_request_stream(spark, root, base=base, requests_root=src)
    q.awaitTermination()
    # the job stops here; more requests arrive, and the same job resumes from its checkpoint
    second.coalesce(1).write.parquet(src + "/metric_requests.parquet/part=2")
    q, _ = RS.run_request_stream(spark, root, base=base, requests_root=src)
    q.awaitTermination()
    q, _ = RS.run_request_stream(spark, root, base=base, requests_root=src)   # nothing new: no change
    q.awaitTermination()
    got = RS.answers_of(spark, base).collect()
    want = service.answer_requests(spark, root)[0].collect()
    assert _key(got) == _key(want)
    rej = RS.stream_rejections(spark, base).collect()
    want_rej = service.answer_requests(spark, root)[1].collect()
    assert sorted((r.request_id, r.reason) for r in rej) == sorted((r.request_id, r.reason) for r in want_rej)


def test_thermal_stream_waits_for_late_scenes_and_resumes(spark, data_dir, tmp_path):
    from tessera.plans import catalog
    from tessera.streaming import thermal_stream as TS
    root = os.path.join(data_dir, "sf0.001")
    scenes = spark.read.schema(SCHEMAS["scenes"]).parquet(os.path.join(root, "scenes.parquet"))
    pixels = spark.read.schema(SCHEMAS["thermal_pixels"]).parquet(os.path.join(root, "thermal_pixels.parquet"))
    src = str(tmp_path / "incoming")
    ids = sorted(r.image_id for r in scenes.select("image_id").distinct().collect())
    late = ids[: len(ids) // 2]
    # first delivery: half the catalogue, most pixels (some of them of scenes not yet catalogued)
    scenes.where(~F.col("image_id").isin(late)).coalesce(1).write.parquet(src + "/scenes.parquet/part=1")
    pixels.where(F.col("px") % 3 != 0).coalesce(1).write.parquet(src + "/thermal_pixels.parquet/part=1")
    base = str(tmp_path / "ingest")
    queries, _ = TS.run_thermal_stream(spark, root, base=base, source_root=src)
    for q in queries:
        q.awaitTermination()
    # the job stops; the late catalogue rows and the remaining pixels arrive; the job resumes
    scenes.where(F.col("image_id").isin(late)).coalesce(1).write.parquet(src + "/scenes.parquet/part=2")
    pixels.where(F.col("px") % 3 == 0).coalesce(1).write.parquet(src + "/thermal_pixels.parquet/part=2")
    queries, _ = TS.run_thermal_stream(spark, root, base=base, source_root=src)
    for q in queries:
        q.awaitTermination()
    TS.finish(spark, root, base)
    got = TS.read_batches(spark, base + "/table", TS.PIXELS)
    want = catalog.ingest_thermal_pixels(spark, root)
    cols = ["image_id", "px", "py", "acquired_on", "st_b10", "qa_pixel"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    q = TS.quarantined(spark, base)
    bq = catalog.split_thermal(pixels, scenes, 256)[1]
    assert sorted(q.select("image_id", "px", "py", "reason").collect()) == \
        sorted(bq.select("image_id", "px", "py", "reason").collect())


def test_scene_that_arrives_after_the_end_releases_its_pixels(spark, data_dir, tmp_path):
    from tessera.streaming import thermal_stream as TS
    root, src, base = os.path.join(data_dir, "sf0.001"), str(tmp_path / "incoming"), str(tmp_path / "ingest")
    scenes = spark.read.schema(SCHEMAS["scenes"]).parquet(os.path.join(root, "scenes.parquet"))
    pixels = spark.read.schema(SCHEMAS["thermal_pixels"]).parquet(os.path.join(root, "thermal_pixels.parquet"))
    first, late = [r.image_id for r in pixels.select("image_id").distinct().join(scenes, "image_id", "left_semi").orderBy("image_id").limit(2).collect()]
    pixels.where(F.col("image_id").isin(first, late)).coalesce(1).write.parquet(src + "/thermal_pixels.parquet/part=1")
    for part, image in ((1, first), (2, late)):
        scenes.where(F.col("image_id") == image).coalesce(1).write.parquet(f"{src}/scenes.parquet/part={part}")
        for query in TS.run_thermal_stream(spark, root, base=base, source_root=src)[0]:
            query.awaitTermination()
        TS.finish(spark, root, base)
        accepted = TS.read_batches(spark, base + "/table", TS.PIXELS)
        assert {r.image_id for r in accepted.select("image_id").distinct().collect()} == ({first} if part == 1 else {first, late})
        assert (TS.quarantined(spark, base).where("reason = 'unknown_image'").count() > 0) == (part == 1)
    assert accepted.count() == accepted.select(*TS.KEYS).distinct().count()


def test_kept_frames_are_released_after_a_batch(spark):
    from tessera.operators.memory import keep, release_after
    with release_after():
        frame = keep(spark.range(3))
        assert frame.storageLevel.useMemory
    assert not frame.storageLevel.useMemory
