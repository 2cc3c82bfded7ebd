"""Jobs built from the same metrics agree with each other on the shipped tables."""

import math
import os

from tessera.plans import analytics, jobs


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_all_metrics_equal_single_metrics(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    allm = {r.zone_id: r for r in jobs.all_metrics_by_zone(spark, root).collect()}
    singles = {
        "temperature_c": jobs.temperature_by_zone(spark, root),
        "tree_coverage_m2": jobs.tree_coverage_by_zone(spark, root),
        "urbanized_area_m2": jobs.urbanized_area_by_zone(spark, root),
        "urbanization_year": jobs.urbanization_year_by_zone(spark, root),
    }
    for col, df in singles.items():
        rows = df.collect()
        assert len(rows) == len(allm)
        for r in rows:
            assert _close(getattr(allm[r.zone_id], col), r[col]), (col, r.zone_id)


def test_timeline_and_distribution_agree_with_urbanization_year(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    years = {r.zone_id: r.urbanization_year for r in jobs.urbanization_year_by_zone(spark, root).collect()}
    first = {}
    for r in analytics.urbanization_timeline(spark, root).collect():
        if r.reached and (r.zone_id not in first or r.epoch < first[r.zone_id]):
            first[r.zone_id] = r.epoch
    assert {z: first.get(z) for z in years} == years
    dist = analytics.urbanization_year_distribution(spark, root).collect()
    assert sum(r.n_zones for r in dist) == len(years)
