"""Plan checks: filters reach the pixel scans and no Python runs per row."""

import os

from tessera.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_metric_plans_push_filters_and_stay_in_the_jvm(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in (jobs.urbanized_area_by_zone, jobs.temperature_by_zone, jobs.tree_coverage_by_zone):
        plan = _plan(job(spark, root))
        assert "PushedFilters" in plan and "GreaterThanOrEqual(px" in plan, job.__name__
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_top_k_keeps_a_partial_limit_before_the_shuffle(spark, data_dir):
    from tessera.plans import analytics
    df = analytics.hottest_zones(spark, os.path.join(data_dir, "sf0.001"))
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_answers_to_requests_do_not_carry_the_plans_behind_them(spark, data_dir):
    from tessera.plans import service
    plan = _plan(service.merge_zone_results(spark, os.path.join(data_dir, "sf0.001")))
    assert "InMemoryRelation" not in plan and len(plan) < 50_000


def test_pixels_are_copied_only_to_sets_with_zones_near_them(spark):
    from tessera.plans import metrics as M
    from tessera.sources.tables import GEOMETRY, Grid
    corners = {f"s{i}": [[[{"x": float(x + i * 1000), "y": float(y)} for x, y in ((0, 0), (9, 0), (9, 9))]]] for i in range(5)}
    zones = spark.createDataFrame([(s, "z", 0, "LOCAL", g) for s, g in corners.items()], "zone_set string, zone_id string, zone_pos long, crs string, geometry " + GEOMETRY.simpleString())
    pixels = spark.createDataFrame([("a", i * 1000 + 3, 3) for i in range(5)] + [("b", 3, 3)], "image_id string, px long, py long")
    chosen = zones.selectExpr("zone_set", "'a' as image_id")
    got = M.pixels_of_sets(pixels, zones, Grid("t", "LOCAL", 0, 0, 1, 1), chosen).collect()
    assert sorted((r.zone_set, r.image_id, r.px) for r in got) == [(f"s{i}", "a", i * 1000 + 3) for i in range(5)]


def test_sets_that_chose_the_same_images_share_their_pixels(spark):
    from tessera.plans import metrics as M
    from tessera.sources.tables import GEOMETRY, Grid
    square = [[[{"x": float(x), "y": float(y)} for x, y in ((0, 0), (9, 0), (9, 9), (0, 9))]]]
    zones = spark.createDataFrame([(f"s{i}", "z", 0, "LOCAL", square) for i in range(20)], "zone_set string, zone_id string, zone_pos long, crs string, geometry " + GEOMETRY.simpleString())
    chosen = spark.createDataFrame([(f"s{i}", image) for i in range(19) for image in ("ab" if i < 15 else "a")], "zone_set string, image_id string")
    pixels = spark.createDataFrame([("a", 3, 3), ("b", 3, 3)], "image_id string, px long, py long")
    cur, images = M.with_selection(zones, chosen)
    shared = {r.zone_set: r.selection for r in cur.collect()}
    assert shared.keys() == {f"s{i}" for i in range(19)} and len(set(shared.values())) == 2
    got = M.pixels_of_sets(pixels, cur, Grid("t", "LOCAL", 0, 0, 1, 1), images, "selection").collect()
    assert sorted((r.selection, r.image_id) for r in got) == sorted([(shared["s0"], "a"), (shared["s0"], "b"), (shared["s15"], "a")])
