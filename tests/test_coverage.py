"""Exact cell coverage against a polygon clipper, plus its invariants."""

import math
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import cell_weight, shoelace
from tessera.operators import coverage as COV
from tessera.sources.tables import GEOMETRY, Grid

SCHEMA = T.StructType([T.StructField("zone_set", T.StringType()), T.StructField("zone_id", T.StringType()),
                       T.StructField("zone_pos", T.LongType()), T.StructField("crs", T.StringType()),
                       T.StructField("geometry", GEOMETRY)])
KEY = ["zone_set", "zone_id"]


def _ring(pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def _polygons(seed=7, n=18):
    rnd = random.Random(seed)
    polys = {}
    for z in range(n):
        cx, cy = rnd.uniform(-15, 15), rnd.uniform(-15, 15)
        k = rnd.randint(3, 9)
        # evenly spaced, jittered angles keep every gap below pi, so the ring is simple
        angs = [(j + rnd.uniform(0.05, 0.95)) * 2 * math.pi / k for j in range(k)]
        shell = [(cx + r * math.cos(a), cy + r * math.sin(a))
                 for a, r in zip(angs, [rnd.uniform(2.0, 7.0) for _ in angs])]
        if z % 2:
            shell = shell[::-1]  # clockwise shells must give the same weights
        hole = [(cx - .3, cy - .3), (cx + .4, cy - .3), (cx + .4, cy + .35), (cx - .3, cy + .35)]
        inside = all(_inside(p, shell) for p in hole)
        polys[f"z{z}"] = [[shell, hole]] if (z % 3 == 0 and inside) else [[shell]]
    # a sub-cell zone, a zone on cell edges, and a two-part zone
    polys["tiny"] = [[[(0.25, 0.25), (0.75, 0.25), (0.75, 0.75), (0.25, 0.75)]]]
    polys["edges"] = [[[(1, 1), (9, 1), (9, 13), (1, 13)]]]
    polys["multi"] = [[[(20, 20), (24, 20), (24, 24), (20, 24)]], [[(26.5, 27), (26.5, 31), (30.25, 31), (30.25, 27)]]]
    return polys


def _inside(p, poly):
    x, y = p
    c = False
    for k in range(len(poly)):
        (x1, y1), (x2, y2) = poly[k], poly[(k + 1) % len(poly)]
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            c = not c
    return c


def _zones_df(spark, polys, closed=False):
    rows = []
    for i, (zid, parts) in enumerate(sorted(polys.items())):
        geom = [[_ring(r + ([r[0]] if closed else [])) for r in part] for part in parts]
        rows.append(("s", zid, i, "LOCAL", geom))
    return spark.createDataFrame(rows, SCHEMA)


def test_weights_match_polygon_clipping(spark):
    polys = _polygons()
    grid = Grid("t", "LOCAL", 0.0, 0.0, 1.0, -1.0, 8)
    got = {(r.zone_id, r.px, r.py): r.w
           for r in COV.zone_cell_weights(_zones_df(spark, polys), grid, KEY).collect()}
    g = {"x0": 0.0, "y0": 0.0, "dx": 1.0, "dy": -1.0}
    for zid, parts in polys.items():
        xs = [p[0] for part in parts for p in part[0]]
        ys = [p[1] for part in parts for p in part[0]]
        for px in range(math.floor(min(xs)) - 1, math.ceil(max(xs)) + 1):
            for py in range(math.floor(-max(ys)) - 1, math.ceil(-min(ys)) + 1):
                want = cell_weight(parts, px, py, g)
                assert abs(got.get((zid, px, py), 0.0) - want) < 1e-9, (zid, px, py)
    assert all(0 < w <= 1 for w in got.values())


def test_weights_sum_to_area_and_ignore_tiles_and_closure(spark):
    polys = _polygons(seed=11)
    g8 = Grid("t", "LOCAL", 0.0, 0.0, 1.0, -1.0, 8)
    g3 = Grid("t", "LOCAL", 0.0, 0.0, 1.0, -1.0, 3)
    a = COV.zone_cell_weights(_zones_df(spark, polys), g8, KEY)
    b = COV.zone_cell_weights(_zones_df(spark, polys, closed=True), g3, KEY)
    wa = {(r.zone_id, r.px, r.py): r.w for r in a.collect()}
    wb = {(r.zone_id, r.px, r.py): r.w for r in b.collect()}
    assert wa.keys() == wb.keys()
    assert all(abs(wa[k] - wb[k]) < 1e-12 for k in wa)
    sums = {r.zone_id: r.s for r in a.groupBy("zone_id").agg(F.sum("w").alias("s")).collect()}
    for zid, parts in polys.items():
        area = sum(abs(shoelace(p[0])) - sum(abs(shoelace(h)) for h in p[1:]) for p in parts)
        assert abs(sums[zid] - area) < 1e-9


def test_weighted_pixels_use_runs_and_cells(spark):
    """Every covered pixel is met once per zone, whether on a boundary cell or in a run."""
    polys = {"big": [[[(0.5, 0.5), (40.5, 0.5), (40.5, 30.5), (0.5, 30.5)]]]}
    grid = Grid("t", "LOCAL", 0.0, 0.0, 1.0, 1.0, 8)
    pixels = spark.range(0, 50 * 40).select((F.col("id") % 50).alias("px"), (F.col("id") / 50).cast("long").alias("py"),
                                            F.lit(1.0).alias("v"))
    wp = COV.weighted_pixels(_zones_df(spark, polys), grid, KEY, pixels, ["v"])
    total = wp.agg(F.sum(F.col("w") * F.col("v"))).first()[0]
    assert abs(total - 40 * 30) < 1e-9
    assert wp.groupBy("px", "py").count().where("count > 1").count() == 0


def test_outlines_are_cut_only_near_pixels(spark, monkeypatch):
    """A tall zone with pixels in one corner has few pieces of its outline, not some for each row of cells."""
    zones = _zones_df(spark, {"tall": [[[(0.5, 0.5), (3000.5, 0.5), (3000.5, 5000.5), (0.5, 5000.5)]]]})
    grid = Grid("t", "LOCAL", 0.0, 0.0, 1.0, 1.0, 8)
    pixels = spark.range(0, 9).select((F.col("id") % 3).alias("px"), (F.col("id") / 3).cast("long").alias("py"), F.lit(1.0).alias("v"))
    cut, made = COV._row_pieces, []

    def counted(*args, **options):
        made.append(cut(*args, **options))
        return made[-1]
    monkeypatch.setattr(COV, "_row_pieces", counted)
    assert [r.v for r in COV.zonal_sums(zones, grid, KEY, pixels, ["v"]).collect()] == [2.5 * 2.5]
    assert sum(pieces.count() for pieces in made) < 500


def _written_out(runs):
    cells = {}
    for r in runs:
        for px in range(r.px_from, r.px_to + 1):
            assert (r.zone_id, px, r.py) not in cells
            cells[r.zone_id, px, r.py] = r.w
    return cells


def test_whole_runs_are_the_cells_of_zones_and_as_long_as_possible(spark):
    grid = Grid("t", "LOCAL", 0.0, 0.0, 1.0, -1.0, 8)
    zones = _zones_df(spark, _polygons(seed=3) | {"notch": [[[(0, 0), (30, 0), (30, 9), (16, 9), (16, 4.5), (15, 4.5), (15, 9), (0, 9)]]]})
    runs = COV.whole_runs(zones, grid, KEY).collect()
    cells = {(r.zone_id, r.px, r.py): r.w for r in COV.zone_cell_weights(zones, grid, KEY).collect()}
    out = _written_out(runs)
    assert out.keys() == cells.keys() and all(abs(out[k] - cells[k]) < 1e-6 for k in cells)
    assert all(r.px_from == r.px_to for r in runs if r.w < 1)
    whole = {(r.zone_id, r.py, r.px_from) for r in runs if r.w == 1}
    assert not any((r.zone_id, r.py, r.px_to + 1) in whole for r in runs if r.w == 1)


def test_runs_grow_with_the_perimeter(spark):
    grid = Grid("t", "LOCAL", 0.0, 0.0, 1.0, -1.0, 256)
    sizes = {f"s{n}": [[[(0.5, 0.5), (n + 0.5, 0.5), (n + 0.5, n + 0.5), (0.5, n + 0.5)]]] for n in (500, 2000)}
    counts = {r.zone_id: r["count"] for r in COV.coverage_runs(_zones_df(spark, sizes), grid, KEY).groupBy("zone_id").count().collect()}
    assert counts["s2000"] < 4.1 * counts["s500"] < 20 * 500


def test_sums_through_blocks_equal_sums_over_cells(spark):
    """Zones larger than the largest blocks, with holes, over pixels with gaps and nulls, per zone set."""
    polys = {"big": [[[(-700.3, -650.2), (810.7, -600.1), (650.5, 900.4), (-500.2, 700.9)],
                      [(-100.5, -100.5), (300.25, -90.0), (280.0, 310.5), (-90.0, 290.0)]]],
             "small": [[[(3.2, 3.1), (9.7, 4.0), (5.0, 11.0)]]], "block": [[[(256, 256), (512, 256), (512, 512), (256, 512)]]],
             "empty": [[[(5000, 5000), (5100, 5000), (5000, 5100)]]]}
    grid = Grid("t", "LOCAL", 0.0, 0.0, 1.0, 1.0, 256)
    zones = _zones_df(spark, polys)
    pixels = spark.range(0, 1400 * 1400, numPartitions=8).select(
        (F.col("id") % 1400 - 600).alias("px"), (F.floor(F.col("id") / 1400) - 600).alias("py")).where("(px * 7 + py) % 3 <> 0").select(
        F.lit("s").alias("zone_set"), "px", "py", (F.col("px") * 0.5 + F.col("py")).alias("a"), F.when(F.col("px") < 0, 1.0).alias("b"))
    weights = COV.zone_cell_weights(zones, grid, KEY)
    want = {r.zone_id: r for r in weights.join(pixels, ["zone_set", "px", "py"]).groupBy("zone_id").agg(
        F.sum(F.col("w") * F.col("a")).alias("a"), F.sum(F.col("w") * F.col("b")).alias("b"), F.count("*").alias("n")).collect()}
    for shared in (None, ["zone_set"]):
        got = {r.zone_id: r for r in COV.zonal_sums(zones, grid, KEY, pixels if shared else pixels.drop("zone_set"), ["a", "b"], shared).collect()}
        assert got.keys() == want.keys() == {"big", "small", "block"}
        for z, w in want.items():
            assert abs(got[z].a - w.a) <= 1e-9 * max(1, w.n * 1000) and (got[z].b is w.b is None or abs(got[z].b - w.b) < 1e-6)
    pairs = COV.weighted_pixels(zones, grid, KEY, pixels, ["a"], ["zone_set"]).groupBy("zone_id").count().collect()
    assert {r.zone_id: r["count"] for r in pairs} == {z: w.n for z, w in want.items()}


def test_wide_zones_are_neither_broadcast_nor_planned_again(spark):
    side = COV.BOX_BLOCKS * COV.FINER * 2
    zones = _zones_df(spark, {"wide": [[[(0, 0), (side, 0), (side, side), (0, side)]]]})
    pixels = spark.range(50).select((F.col("id") * 37).alias("px"), (F.col("id") * 53).alias("py"), F.lit(2.0).alias("v"))
    sums = COV.zonal_sums(zones, Grid("local", "LOCAL", 0, 0, 1, 1), KEY, pixels, ["v"])
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "InMemoryRelation" not in plan
    assert sums.first().v == 100


def _above_edges(df):
    """The part of the plan that runs once for every edge."""
    return df._jdf.queryExecution().optimizedPlan().toString().split("Generate explode(zip_with")[0]


def test_edges_of_a_small_file_are_shared_by_all_tasks(spark):
    zones = _zones_df(spark, _polygons()).coalesce(1)
    assert COV.zone_edges(zones, Grid("t", "LOCAL", 0, 0, 1, 1), KEY).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_cells_at_outlines_are_not_sent_between_tasks(spark):
    runs = COV.whole_runs(_zones_df(spark, _polygons()), Grid("t", "LOCAL", 0, 0, 1, 1), KEY)
    assert runs._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_runs_of_a_zone_much_higher_than_a_strip(spark):
    high = 3 * COV.STRIP_ROWS + 5
    zones = _zones_df(spark, {"a": [[[(0.5, 0.5), (7, 0.5), (7, high), (0.5, high)]]]})
    got = sorted((r.py, r.px_from, r.px_to, round(r.w, 6)) for r in COV.whole_runs(zones, Grid("t", "LOCAL", 0, 0, 1, 1), KEY).collect())
    first = [(0, x, x, 0.25 if x == 0 else 0.5) for x in range(7)]
    assert got == first + [r for y in range(1, high) for r in ((y, 0, 0, 0.5), (y, 1, 6, 1.0))]
