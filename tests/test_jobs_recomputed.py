"""Scene, zone and request jobs recomputed in plain Python, or from other jobs, on the shipped tables."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.plans import analytics, catalog, jobs, service
from tessera.sources.tables import Tables

EPOCH = dt.date(1970, 1, 1)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def scenes(spark, root):
    """Catalogue rows by image id, with the UTC date of acquisition as `day`."""
    rows = Tables(spark, root).scenes.withColumn("seconds", F.unix_seconds("acquired_at")).drop("acquired_at", "ingested_at")
    return {r.image_id: r for r in rows.collect()}


@pytest.fixture(scope="module")
def boxes(spark, root):
    return {r.zone_set: r for r in jobs.zone_bounds(spark, root).collect()}


def meets(scene, box):
    return scene.west <= box.east and scene.east >= box.west and scene.south <= box.north and scene.north >= box.south


def season(scene):
    """(year, season) of a usable thermal scene, None for any other image."""
    if scene.collection != "landsat_c2_l2" or scene.mission != 9 or scene.seconds is None:
        return None
    day = EPOCH + dt.timedelta(days=scene.seconds // 86400)
    after = day + dt.timedelta(days=1)
    if after.day == 1 and after.month % 3 == 0:
        return None
    return day.year + (day.month == 12), ("winter", "spring", "summer", "autumn")[day.month % 12 // 3]


def values(df, column):
    return {r.zone_id: r[column] for r in df.collect()}


def near(a, b, abs_tol=1e-6):
    return a is b is None or None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=abs_tol)


def test_scenes_and_seasons_of_zone_sets(spark, root, scenes, boxes):
    got = {(r.zone_set, r.image_id) for r in catalog.scenes_for_zone_set(spark, root).collect()}
    assert got == {(z, i) for z, b in boxes.items() for i, s in scenes.items() if meets(s, b)} != set()
    want = Counter((z, season(s)) for z, b in boxes.items() for s in scenes.values() if season(s) and meets(s, b))
    rows = catalog.season_scene_counts(spark, root).collect()
    assert len(rows) == 16 * len(boxes)
    assert all(r.n_scenes == want[r.zone_set, (r.year, r.season)] for r in rows)


def test_image_ids_of_pixels_and_catalogue(spark, root):
    t = Tables(spark, root)
    entries = Counter(r.image_id for r in t.scenes.select("image_id").collect())
    collection = {r.image_id: r.collection for r in t.scenes.select("image_id", "collection").collect()}
    pixels = {c: Counter({r.image_id: r["count"] for r in df.groupBy("image_id").count().collect()})
              for c, df in (("landsat_c2_l2", t.thermal_pixels), ("canopy_height", t.canopy_pixels))}
    want = {(i, "repeated_entry", n) for i, n in entries.items() if n > 1}
    want |= {(i, "no_pixels", 0) for i in entries if not pixels.get(collection[i], {}).get(i)}
    want |= {(i, "unknown_image", n) for i, n in sum(pixels.values(), Counter()).items() if i not in entries}
    assert {tuple(r) for r in catalog.check_pixel_scene_ids(spark, root).select("image_id", "problem", "n_rows").collect()} == want


def test_growth_is_the_difference_of_two_epochs(spark, root):
    old, new = (values(jobs.urbanized_area_by_zone(spark, root, year=y), "urbanized_area_m2") for y in (2000, 2020))
    rows = analytics.urbanized_area_growth(spark, root).collect()
    assert {r.zone_id for r in rows} == old.keys()
    for r in rows:
        a, b = old[r.zone_id], new[r.zone_id]
        assert near(r.built_from, a) and near(r.built_to, b)
        assert near(r.growth_m2, None if None in (a, b) else b - a, abs_tol=1e-3)


def test_tree_cover_by_height_and_as_a_share(spark, root):
    cover = values(jobs.tree_coverage_by_zone(spark, root), "tree_coverage_m2")
    area = values(jobs.zone_area_m2(spark, root), "area_m2")
    share = values(analytics.tree_cover_share(spark, root), "share")
    assert share.keys() == cover.keys() and any(cover.values())
    assert all(near(share[z], cover[z] / area[z] if area[z] else None) for z in cover)
    steps = {(r.zone_id, r.min_tree_height): r.tree_coverage_m2 for r in analytics.tree_coverage_by_threshold(spark, root).collect()}
    assert len(steps) == 41 * len(cover)
    for z in cover:
        assert near(steps[z, jobs.DEFAULT_MIN_TREE_HEIGHT], cover[z])
        assert all(steps[z, h] >= steps[z, h + 1] - 1e-6 for h in range(40))


def test_temperatures_of_all_seasons_and_their_change(spark, root):
    every = {(r.zone_id, r.year, r.season): r for r in jobs.temperature_all_seasons(spark, root).collect()}
    winter = values(jobs.temperature_by_zone(spark, root, year=2024, season="winter"), "temperature_c")
    assert len(every) == 16 * len(winter)
    assert all(near(every[z, 2024, "winter"].temperature_c, t) for z, t in winter.items())
    counts = {(r.zone_set, r.year, r.season): r.n_scenes for r in catalog.season_scene_counts(spark, root).collect()}
    change = analytics.temperature_change(spark, root).collect()
    assert len(change) == len(winter)
    for r in change:
        a, b = (every[r.zone_id, y, "summer"].temperature_c for y in (2023, 2024))
        assert near(r.t_from, a) and near(r.t_to, b) and near(r.change_c, None if None in (a, b) else b - a)
        assert all(every[r.zone_id, y, s].n_scenes == n for (z, y, s), n in counts.items() if z == r.zone_set)


def test_clear_observations_and_composite(spark, root, scenes, boxes):
    usable = {i: s for i, s in scenes.items() if season(s) == (2024, "winter")}
    seen = defaultdict(dict)
    pixels = Tables(spark, root).thermal_pixels.where(F.col("image_id").isin(*usable))
    for p in pixels.select("image_id", "px", "py", "st_b10", "qa_pixel").collect():
        if p.st_b10 is not None and p.qa_pixel is not None and not p.qa_pixel & 0b11010:
            seen[p.px, p.py][p.image_id] = p.st_b10
    cells = {(r.px, r.py): r for r in catalog.thermal_clear_composite(spark, root).collect()}
    assert cells.keys() == seen.keys() != set()
    for c, found in seen.items():
        assert cells[c].n_obs == len(found)
        assert near(cells[c].temperature_c, sum(found.values()) / len(found) * 0.00341802 + 149.0 - 273.15)
    zones = defaultdict(dict)
    for r in jobs.zone_cell_weights(spark, root).collect():
        zones[r.zone_set, r.zone_id][r.px, r.py] = r.w
    for r in analytics.clear_observations_by_zone(spark, root).collect():
        weights = zones[r.zone_set, r.zone_id]
        clear = {c: [i for i in seen.get(c, ()) if meets(usable[i], boxes[r.zone_set])] for c in weights}
        assert r.n_clear_scenes == len({i for images in clear.values() for i in images})
        want = sum(w for c, w in weights.items() if clear[c]) / sum(weights.values()) if weights else None
        assert near(r.clear_fraction, want)


def test_daily_outcomes_of_requests(spark, root):
    rows = Tables(spark, root).metric_requests.select("request_id", "metric", F.unix_micros("submitted_at").alias("at")).collect()
    first, copies = {}, Counter(r.request_id for r in rows)
    for r in sorted(rows, key=lambda r: r.at):
        first.setdefault(r.request_id, r)
    bad = {r.request_id for r in service.validate_metric_requests(spark, root).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for i, r in first.items():
        tally = want[EPOCH + dt.timedelta(days=r.at // 86_400_000_000), r.metric]
        tally[0] += 1
        tally[1] += copies[i] - 1
        tally[2] += i in bad
    got = {(r.day, r.metric): [r.n_requests, r.n_retries, r.n_rejected] for r in service.request_outcomes_daily(spark, root).collect()}
    assert got == want
