"""Projections and ellipsoidal areas against published or closed-form values."""

import math

from pyspark.sql import functions as F

from tessera.functions import crs as C
from tessera.functions import geodesy as G


def _apply(spark, rows, src, dst):
    df = spark.createDataFrame(rows, "x double, y double")
    out = C.apply_to_columns(df, C.transform_stages(dst), {"x": F.col("x"), "y": F.col("y"), "crs": F.lit(src)},
                             {"x": "ox", "y": "oy"})
    return [(r.ox, r.oy) for r in out.collect()]


def mercator_rect_area(width, y0, y1, a=6378137.0, f=1 / 298.257223563):
    """Ellipsoidal area of a web Mercator rectangle, in closed form."""
    e = math.sqrt(f * (2 - f))

    def q(y):
        s = math.tanh(y / a)
        return (1 - e * e) * (s / (1 - (e * s) ** 2) + math.atanh(e * s) / e)
    return a * width / 2 * (q(y1) - q(y0))


def test_web_mercator_to_lonlat(spark):
    (lon, lat), = _apply(spark, [(1e6, 2e6)], "EPSG:3857", "EPSG:4326")
    assert abs(lon - math.degrees(1e6 / 6378137.0)) < 1e-11
    assert abs(lat - math.degrees(math.atan(math.sinh(2e6 / 6378137.0)))) < 1e-11


def test_utm_central_meridian_and_round_trip(spark):
    # On the central meridian the easting is 500 km and the northing is k0 times
    # the meridian arc, integrated here numerically.
    a, f = 6378137.0, 1 / 298.257223563
    e2 = f * (2 - f)
    lat = 22.5
    n = 200000
    arc = sum(a * (1 - e2) / (1 - e2 * math.sin(math.radians(lat) * (k + 0.5) / n) ** 2) ** 1.5
              for k in range(n)) * math.radians(lat) / n
    (x, y), = _apply(spark, [(-99.0, lat)], "EPSG:4326", "EPSG:32614")
    assert abs(x - 500000.0) < 1e-6
    assert abs(y - 0.9996 * arc) < 1e-3
    pts = [(-100.5, 19.25), (-97.2, 23.9), (-99.0, 21.0)]
    fwd = _apply(spark, pts, "EPSG:4326", "EPSG:32614")
    back = _apply(spark, fwd, "EPSG:32614", "EPSG:4326")
    for (lo, la), (lo2, la2) in zip(pts, back):
        assert abs(lo - lo2) < 1e-10 and abs(la - la2) < 1e-10


def test_mollweide_round_trip_and_equator(spark):
    (x, y), = _apply(spark, [(90.0, 0.0)], "EPSG:4326", "ESRI:54009")
    assert abs(x - 6378137.0 * 2 * math.sqrt(2) / math.pi * math.pi / 2) < 1e-6 and abs(y) < 1e-9
    pts = [(-100.8, 22.9), (10.0, -60.0), (170.0, 85.0)]
    back = _apply(spark, _apply(spark, pts, "EPSG:4326", "ESRI:54009"), "ESRI:54009", "EPSG:4326")
    for (lo, la), (lo2, la2) in zip(pts, back):
        assert abs(lo - lo2) < 1e-9 and abs(la - la2) < 1e-9


def test_same_crs_passes_through_unchanged(spark):
    pts = [(512345.678, 2534567.891)]
    assert _apply(spark, pts, "epsg:32614", "EPSG:32614") == pts


def test_whole_ellipsoid_area(spark):
    row = spark.range(1).select(G.lonlat_rect_area(F.lit(-math.pi), F.lit(-math.pi / 2), F.lit(math.pi),
                                                   F.lit(math.pi / 2)).alias("a")).first()
    assert abs(row.a / 1e6 - 510065621.72) < 0.01


def test_zone_areas_on_the_ellipsoid(spark):
    from tessera.operators.zones import zone_areas
    from tessera.sources.tables import GEOMETRY
    from pyspark.sql import types as T

    def rect(x0, y0, x1, y1):
        return [[[{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}]]]
    rows = [("s", "north", 0, "EPSG:3857", rect(5e5, 2e6, 5.008e5, 2.0005e6)),
            ("s", "equator", 1, "EPSG:3857", rect(-400.0, -70.0, 250.0, 90.0)),
            ("s", "cdmx", 2, "EPSG:4326", rect(-99.19, 19.42, -99.18, 19.43))]
    schema = T.StructType([T.StructField("zone_set", T.StringType()), T.StructField("zone_id", T.StringType()),
                           T.StructField("zone_pos", T.LongType()), T.StructField("crs", T.StringType()),
                           T.StructField("geometry", GEOMETRY)])
    got = {r.zone_id: r.area_m2 for r in zone_areas(spark.createDataFrame(rows, schema)).collect()}
    assert abs(got["north"] - mercator_rect_area(800.0, 2e6, 2.0005e6)) < 0.01
    assert abs(got["equator"] - mercator_rect_area(650.0, -70.0, 90.0)) < 0.01
    assert abs(got["cdmx"] - 1162562.01) < 1.0
