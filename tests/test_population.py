"""People per cell, trees and heat around blocks, tree cooling and overviews, against plain loops."""

import datetime as dt
import math
import random

from helpers import cell_weight, haversine
from test_surfaces import FINE, scene, square, zone_table
from tessera.operators import population
from tessera.operators import raster as R
from tessera.plans import analytics
from tessera.plans import metrics as M
from tessera.sources.tables import SCHEMAS, Grid

UTC = dt.timezone.utc
WORLD = Grid("canopy_height", "EPSG:3857", -20037508.342789244, 20037508.342789244, 1.194328566955879, -1.194328566955879, 256)


def census(spark, rows):
    return spark.createDataFrame([(b, float(lon), float(lat), n, *[1] * 7) for b, lon, lat, n in rows], SCHEMAS["census_blocks"])


def test_people_are_spread_and_none_is_lost(spark):
    grid = Grid("ghsl_built_s", "ESRI:54009", -18_041_000.0, 9_000_000.0, 100.0, -100.0, 256)
    cells = {(79_000 + x, 60_000 + y): [500.0, 10_000.0, 1.5, 0.0, math.nan, None, 10_001.0][(x * y + x) % 7] for x in range(12) for y in range(9)}
    frame = spark.createDataFrame([(2020, 0, 0, *c, v) for c, v in cells.items()] * 2 + [(2015, 0, 0, 5, 5, 9.0)], SCHEMAS["built_surface"])
    lon, lat = R.cell_centre_lonlat(grid, R.F.col("px"), R.F.col("py"))
    centre = {(r.px, r.py): (r.lon, r.lat) for r in frame.where("epoch = 2020").select("px", "py", lon.alias("lon"), lat.alias("lat")).collect()}
    blocks = [("a", *centre[79_002, 60_002], 10), ("b", *centre[79_009, 60_005], 700), ("empty", *centre[79_003, 60_003], 0),
              ("twin", *centre[79_009, 60_005], 31), ("desert", centre[79_002, 60_002][0] + 3, 5.0, 8)]
    blocks = [(b, x + 1e-7 * i, y, n) for i, (b, x, y, n) in enumerate(blocks)]
    got = {(r.px, r.py): (r.n_blocks, r.population) for r in population.population_grid(census(spark, blocks), frame, grid, 2020).collect()}
    built = {c: v for c, v in cells.items() if v is not None and 0 < v <= 10_000}
    owner = {c: min((haversine(*centre[c], x, y), b) for b, x, y, _ in blocks)[1] for c in built}
    want = {}
    for b, x, y, n in blocks:
        own = {c: v for c, v in built.items() if owner[c] == b} or {min(centre, key=lambda c: haversine(*centre[c], x, y)) if b != "desert" else "desert": 1.0}
        for c, v in own.items():
            k, people = want.get(c, (0, 0.0))
            want[c] = (k + 1, people + n * v / sum(own.values()))
    alone = want.pop("desert")
    assert got.keys() > want.keys() and len(got) == len(want) + 1
    assert all(got[c][0] == k and abs(got[c][1] - people) < 1e-9 for c, (k, people) in want.items())
    assert [got[c] for c in got.keys() - want.keys()] == [alone]
    assert abs(sum(p for _, p in got.values()) - sum(n for *_, n in blocks)) < 1e-9


def lonlat_of(px, py, grid=WORLD):
    radius = 6378137.0
    x, y = grid.x0 + (px + 0.5) * grid.dx, grid.y0 + (py + 0.5) * grid.dy
    return math.degrees(x / radius), math.degrees(math.atan(math.sinh(y / radius)))


def test_trees_and_heat_around_blocks(spark):
    rng = random.Random(6)
    width, py = 1 << 25, 14_581_300
    # One wood across longitude 180, where rows of cells end and begin.
    heights = {((x % width), py + y): rng.choice([1.0, 3.0, 8.0, None, math.nan]) for x in range(-70, 75) for y in range(60)}
    rows = [(image, 0, 0, *c, h if image == "a" else 2.0) for c, h in heights.items() for image in "aba"]
    canopy = spark.createDataFrame(rows, SCHEMAS["canopy_pixels"])
    at = lonlat_of(10, py + 25)
    blocks = [("in", *at, 5), ("west", *lonlat_of(width - 40, py + 3), 6), ("far", 10.0, 10.0, 7)]
    near = [(at[0] + 1e-4 * i, at[1], 20.0 + i) for i in range(6)]
    heat_grid = Grid("landsat_c2_l2", "EPSG:4326", at[0] - 5e-5, at[1] - 5e-5, 1e-4, 1e-4, 256)
    heat = spark.createDataFrame([(i, 0, t) for i, (*_, t) in enumerate(near)], "px long, py long, temperature_c double")
    area = {r.py: r.a for r in canopy.select("py").distinct().select("py", R.mercator_cell_area(WORLD, R.F.lit(0), R.F.col("py")).alias("a")).collect()}
    trees = population.trees_around(census(spark, blocks), canopy, WORLD, 33.0, 3)
    assert "Broadcast" not in trees._jdf.queryExecution().executedPlan().toString()
    for radius in (0.2, 33.0):
        got = {r.block_id: r for r in population.shade_and_heat(census(spark, blocks), canopy, WORLD, heat, heat_grid, radius_m=radius, min_tree_height=3).collect()}
        assert {b: r.pobtot for b, r in got.items()} == {"in": 5, "west": 6, "far": 7}
        for b, lon, lat, _ in blocks:
            trees = sum(area[c[1]] for c, h in heights.items() if h and h >= 3 and haversine(lon, lat, *lonlat_of(*c)) <= radius)
            warm = [t for x, y, t in near if haversine(lon, lat, x, y) <= radius]
            assert abs(got[b].tree_m2 - trees) < 1e-6 and got[b].n_cells == len(warm), (b, radius)
            assert got[b].temperature_c is None if not warm else abs(got[b].temperature_c - sum(warm) / len(warm)) < 1e-9
    assert got["in"].tree_m2 > 500 and got["west"].tree_m2 > 500 and got["far"].tree_m2 == 0


def test_tree_cooling_is_a_weighted_line(spark):
    day = dt.datetime(2024, 1, 10, 17, tzinfo=UTC)
    scenes = spark.createDataFrame([scene("a", day, day)], SCHEMAS["scenes"])
    heat = {(x, y): 38_000 + 211 * x - 97 * y + (x * y) % 13 for x in range(20) for y in range(20) if (x + 3 * y) % 11}
    thermal = spark.createDataFrame([("a", day.date(), 0, 0, x, y, v, 1, 1, 1, 64, 0) for (x, y), v in heat.items()], SCHEMAS["thermal_pixels"])
    fine = Grid("canopy_height", "EPSG:32614", FINE.x0 - 2, FINE.y0 + 3, 11.0, -11.0, 256)
    rng = random.Random(1)
    trees = {(x, y): rng.choice([None, math.nan, 1.0, 3.0, 9.0]) if y < 40 else 5.0 for x in range(50) for y in range(54)}
    canopy = spark.createDataFrame([(i, 0, 0, *c, h if i == "a" else None) for c, h in trees.items() for i in "aba"], SCHEMAS["canopy_pixels"])
    rings = {"town": square(500_001, 2_499_999, 411), "same": square(500_021, FINE.y0 - 16 * 30, 70), "far": square(700_000, 2_499_000, 50)}
    got = {r.zone_id: r for r in M.tree_cooling(zone_table(spark, rings, "EPSG:32614"), scenes, thermal, FINE, canopy, fine,
                                                year=2024, season="winter", min_tree_height=3).collect()}
    inside = {}
    for (x, y), h in trees.items():
        cell = (math.floor((fine.x0 + (x + 0.5) * 11 - FINE.x0) / 30), math.floor((FINE.y0 - fine.y0 + (y + 0.5) * 11) / 30))
        inside.setdefault(cell, []).append(bool(h and h >= 3))
    box = {k: getattr(FINE, k) for k in ("x0", "y0", "dx", "dy")}
    for zone, ring in rings.items():
        cells = [(cell_weight([[ring]], *c, box) * len(inside[c]), sum(inside[c]) / len(inside[c]), v * 0.00341802 + 149 - 273.15)
                 for c, v in heat.items() if c in inside and cell_weight([[ring]], *c, box) > 1e-9]
        assert got[zone].n_cells == len(cells), zone
        if len({share for _, share, _ in cells}) < 2:
            assert got[zone].slope_c is None
            continue
        total = sum(w for w, *_ in cells)
        x, y = (sum(c[0] * c[i] for c in cells) / total for i in (1, 2))
        slope = sum(w * (a - x) * (b - y) for w, a, b in cells) / sum(w * (a - x) ** 2 for w, a, _ in cells)
        assert abs(got[zone].slope_c - slope) < 1e-9
    assert got["town"].slope_c is not None and got["same"].n_cells > 2 and got["far"].n_cells == 0


def test_overviews_add_up_at_every_level(spark, tmp_path):
    rng = random.Random(9)
    cells = {(e, rng.randint(-700, 900), rng.randint(-5000, 300)): rng.choice([0.0, 12.5, 10_000.0, None, math.nan, -1.0, 10_000.5]) for e in (1975, 2020, 2030) for _ in range(150)}
    spark.createDataFrame([(e, 0, 0, x, y, v) for (e, x, y), v in cells.items()] * 2, SCHEMAS["built_surface"]).write.parquet(f"{tmp_path}/built_surface.parquet")
    want = {}
    for (e, x, y), v in cells.items():
        if e != 2030 and v is not None and 0 <= v <= 10_000:
            for level in range(13):
                n, s = want.get((e, level, x >> level, y >> level), (0, 0.0))
                want[e, level, x >> level, y >> level] = (n + 1, s + v)
    for _ in range(2):
        got = analytics.built_surface_overviews(spark, str(tmp_path), f"{tmp_path}/overviews")
        assert {tuple(r)[:4]: tuple(r)[4:] for r in got.collect()} == want and got.count() == len(want)
    one = got.where("epoch = 2020 and level = 9")
    assert len(one.inputFiles()) > 0 and "PartitionFilters: [isnotnull(epoch" in one._jdf.queryExecution().executedPlan().toString()
