"""Heat islands, wide canopy surveys and late scenes on small made-up tables, against plain loops over cells."""

import datetime as dt
import math

from pyspark.sql import functions as F

from helpers import cell_weight
from tessera.operators import zones as Z
from tessera.plans import catalog
from tessera.plans import metrics as M
from tessera.sources.tables import SCHEMAS, Grid

UTC = dt.timezone.utc
FINE = Grid("landsat_c2_l2", "EPSG:32614", 499_990.0, 2_500_020.0, 30.0, -30.0, 256)
COARSE = Grid("ghsl_built_s", "EPSG:32614", 499_930.0, 2_500_050.0, 100.0, -100.0, 256)


def zone_table(spark, rings, crs):
    at = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [("s", z, i, crs, "Polygon", None, [[[{"x": float(x), "y": float(y)} for x, y in ring]]], at) for i, (z, ring) in enumerate(rings.items())]
    return Z.current_zones(spark.createDataFrame(rows, SCHEMAS["zones"]))


def square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y - side), (x, y - side)]


def scene(image, acquired, arrived, mission=9):
    return (image, "landsat_c2_l2", mission, 1, 1, acquired, arrived, None, -100.0, 22.0, -98.0, 23.0, "L2SP")


def test_heat_island_is_a_loop_over_cells(spark):
    day = dt.datetime(2024, 1, 10, 17, tzinfo=UTC)
    scenes = spark.createDataFrame([scene("a", day, day)], SCHEMAS["scenes"])
    heat = {(x, y): 38_000 + 211 * x - 97 * y + (x * y) % 13 for x in range(20) for y in range(20) if (x + 3 * y) % 11}
    thermal = spark.createDataFrame([("a", day.date(), 0, 0, x, y, v, 1, 1, 1, 64, 0) for (x, y), v in heat.items()], SCHEMAS["thermal_pixels"])
    surface = {(x, y): [2000.0, 1999.0, None, math.nan, 9000.0][(x + 2 * y) % 5] for x in range(6) for y in range(7)}
    built = spark.createDataFrame([(2020, 0, 0, x, y, v) for (x, y), v in surface.items()] * 2 + [(2015, 0, 0, 0, 0, 1.0)], SCHEMAS["built_surface"])
    rings = {"town": square(500_001, 2_499_999, 471), "cell": square(500_051, 2_499_959, 9), "far": square(700_000, 2_499_000, 50)}
    got = {r.zone_id: r for r in M.heat_islands(zone_table(spark, rings, "EPSG:32614"), scenes, thermal, FINE, built, COARSE,
                                                year=2024, season="winter", built_year=2020).collect()}
    box = {k: getattr(FINE, k) for k in ("x0", "y0", "dx", "dy")}
    for zone, ring in rings.items():
        sums = {True: [0.0, 0.0], False: [0.0, 0.0]}
        for (x, y), v in heat.items():
            w = cell_weight([[ring]], x, y, box)
            under = (math.floor((FINE.x0 + (x + 0.5) * 30 - COARSE.x0) / 100), math.floor((COARSE.y0 - FINE.y0 + (y + 0.5) * 30) / 100))
            m2 = surface.get(under)
            if w and m2 is not None and not math.isnan(m2):
                sums[m2 >= 2000][0] += w * (v * 0.00341802 + 149 - 273.15)
                sums[m2 >= 2000][1] += w
        want = [s / w if w else None for s, w in (sums[True], sums[False])]
        want.append(None if None in want else want[0] - want[1])
        for value, expected in zip((got[zone].built_c, got[zone].open_c, got[zone].difference_c), want):
            assert value is expected is None or abs(value - expected) < 1e-9, zone
    assert got["town"].difference_c is not None and got["far"].built_c is got["far"].open_c is None


def test_far_canopy_is_dropped_while_it_is_read(spark, tmp_path):
    grid = Grid("canopy_height", "EPSG:3857", -20037508.342789244, 20037508.342789244, 1.194328566955879, -1.194328566955879, 256)
    px, py = 7_379_900, 14_581_300
    x, y = grid.x0 + px * grid.dx, grid.y0 + py * grid.dy
    zones = zone_table(spark, {"wood": square(x + 0.5, y - 0.5, 40), "bare": square(x + 900, y, 20)}, "EPSG:3857")
    near = [(image, 0, 0, px + i, py + j, h) for i in range(30) for j in range(30) for image, h in (("a", (i * j) % 9 * 1.0), ("b", 4.0 if i > 20 else None))]
    far = [("c", 0, 0, px + 50_000 + i, py + j, 20.0) for i in range(60) for j in range(60)] + [("c", 0, 0, px, py + 90_000, 20.0)]
    found = {}
    for name, rows in (("near", near), ("both", near + far)):
        spark.createDataFrame(rows, SCHEMAS["canopy_survey"]).write.parquet(f"{tmp_path}/{name}")
        survey = spark.read.parquet(f"{tmp_path}/{name}")
        assert M.near_zones(survey, zones, grid).count() == len(near)
        found[name] = {r.zone_id: r.tree_coverage_m2 for r in M.tree_coverage_of_survey(zones, survey, grid, min_tree_height=4).collect()}
    plan = M.near_zones(survey, zones, grid)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(px" in plan.split("PushedFilters")[1] and "Exchange hashpartitioning" not in plan
    assert found["near"] == found["both"] and found["both"]["bare"] == 0 < found["both"]["wood"] < 1600


def test_late_scenes_by_utc_whatever_the_time_zone(spark):
    acquired, close = dt.datetime(2023, 7, 4, tzinfo=UTC), dt.datetime(2023, 8, 31, tzinfo=UTC)
    offsets = {"before": -1, "at": 0, "day": 86_399, "next": 86_400, "month": 40 * 86_400 + 5}
    rows = [scene(name, acquired, close + dt.timedelta(seconds=s), 8) for name, s in offsets.items()]
    rows += [rows[1], scene("last day", close, close + dt.timedelta(days=9))]
    zone = spark.conf.get("spark.sql.session.timeZone")
    frame = spark.createDataFrame(rows, SCHEMAS["scenes"])
    try:
        for name in ("UTC", "Pacific/Auckland", "America/Lima"):
            spark.conf.set("spark.sql.session.timeZone", name)
            got = {r.image_id: r.days_late for r in catalog.late_of(frame).select("image_id", F.col("days_late")).collect()}
            assert got == {"at": 0, "day": 0, "next": 1, "month": 40}, name
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
