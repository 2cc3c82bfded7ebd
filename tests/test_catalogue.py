"""Zone catalogue, canopy resampling and written results on small tables made for the test."""

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from tessera.functions import seasons as S
from tessera.operators import tables_io, zones as Z
from tessera.plans import catalog, jobs
from tessera.sources.tables import SCHEMAS


def ring(*points):
    return [{"x": float(x), "y": float(y)} for x, y in points]


def zone(zone_id, pos, rings, hour):
    return ("s", zone_id, pos, "EPSG:3857", "Polygon", None, [rings], dt.datetime(2024, 1, 1, hour))


def test_rings_are_closed_and_turned_keeping_the_first_vertex(spark):
    clockwise = [(0, 0), (0, 9), (9, 9), (9, 0)]
    rows = [zone("open", 0, [ring(*clockwise)], 1), zone("closed", 1, [ring(*clockwise, (0, 0))], 1),
            zone("hole", 2, [ring(*clockwise[::-1]), ring((2, 2), (3, 2), (3, 3))], 1)]
    got = {r.zone_id: r for r in Z.zone_catalog(spark.createDataFrame(rows, SCHEMAS["zones"])).collect()}
    turned = [(0, 0), (9, 0), (9, 9), (0, 9), (0, 0)]
    points = lambda r: [(v.x, v.y) for v in r]
    assert points(got["open"].geometry[0][0]) == turned and points(got["closed"].geometry[0][0]) == turned
    assert points(got["hole"].geometry[0][1]) == [(2, 2), (3, 3), (3, 2), (2, 2)]
    assert [got[z].n_vertices for z in ("open", "closed", "hole")] == [5, 5, 9]


def test_newest_delivery_of_a_zone_wins(spark, tmp_path):
    square = lambda size: [ring((0, 0), (size, 0), (size, size), (0, size))]
    for n, row in enumerate([zone("a", 0, square(1), 1), zone("a", 7, square(2), 5), zone("a", 3, square(3), 3)]):
        spark.createDataFrame([row], SCHEMAS["zones"]).write.parquet(f"{tmp_path}/{n}/zones.parquet")
        jobs.write_zone_catalog(spark, f"{tmp_path}/{n}", f"{tmp_path}/out")
    kept = tables_io.read_keyed(spark, f"{tmp_path}/out/zones").collect()
    assert [(r.zone_id, r.zone_pos, r.geometry[0][0][1].x) for r in kept] == [("a", 7, 2.0)]


def test_dates_do_not_follow_the_session_time_zone(spark):
    moment = spark.sql("select timestamp_micros(1709251199000000) as t")  # 2024-02-29 23:59:59 UTC
    zone_before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Tokyo", "America/Mexico_City"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert moment.select(S.utc_date(F.col("t")).cast("string")).first()[0] == "2024-02-29"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone_before)


def test_results_are_written_in_order_with_nulls(spark, tmp_path):
    rows = spark.createDataFrame([("b", 1, None), ("c", 2, 3.5), ("a", 0, 1.0)], "zone_id string, zone_pos long, temperature_c double")
    jobs.write_result(rows.repartition(3), f"{tmp_path}/r", "json")
    lines = [json.loads(x) for f in sorted((tmp_path / "r").glob("part-*")) for x in f.read_text().splitlines()]
    assert [(x["zone_id"], x["temperature_c"]) for x in lines] == [("a", 1.0), ("b", None), ("c", 3.5)]
    assert rows.select(jobs.in_unit("temperature_c")).schema[0].metadata == {"unit": "degC"}


def test_more_pixels_have_more_tasks_not_larger_ones(spark, tmp_path, monkeypatch, capsys):
    """Each of 1,000 cells comes twice; every second one is under cloud."""
    n = F.col("id") % 1000
    made = {"image_id": F.lit("a"), "px": n, "py": n, "st_b10": F.lit(1), "qa_pixel": F.when(n % 2 == 0, 8).otherwise(64)}
    pixels = spark.range(2000).select(*(made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["thermal_pixels"]))
    pixels.write.parquet(f"{tmp_path}/thermal_pixels.parquet")
    monkeypatch.setattr(catalog, "TASK_ROWS", 50, raising=False)
    shares = catalog.cloud_mask_share(spark, str(tmp_path))
    assert [tuple(r) for r in shares.collect()] == [("a", 1000, 0, 500, 500, 0.5)]
    capsys.readouterr()
    shares.explain()
    tasks = [int(k) for k in re.findall(r"hashpartitioning\(image_id#\d+, px#\d+L, py#\d+L, (\d+)\)", capsys.readouterr().out)]
    assert tasks and min(tasks) == 40
