"""Metric requests: de-duplication, GeoJSON parsing and validation.

Request payloads are parsed with Spark's VARIANT type (``try_parse_json``),
which keeps JSON types: a feature id that is a JSON string can be told
apart from a number, integers from fractions, and objects from arrays.
Each request's feature list is bounded by the request itself, so the
per-feature checks run as array functions on the request row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import crs as C
from tessera.functions import geometry as GM
from tessera.functions import seasons as S
from tessera.operators import raster as R

METRICS = ("temperature", "tree_coverage", "urbanized_area", "urbanization_year")
REQUEST_COLUMNS = ["request_id", "submitted_at", "client_id", "metric", "parameters", "location"]
ZONE_GEOMETRY = "array<array<array<double>>>"
MULTI_GEOMETRY = "array<array<array<array<double>>>>"


def earliest_submissions(requests: DataFrame) -> DataFrame:
    """Per request_id the earliest submission (client retries collapse), with the row count."""
    cols = [c for c in REQUEST_COLUMNS if c != "request_id"]
    g = requests.groupBy("request_id").agg(
        F.min_by(F.struct(*cols), F.col("submitted_at")).alias("r"),
        F.count(F.lit(1)).alias("n_rows"))
    return g.select("request_id", *[F.col(f"r.{c}").alias(c) for c in cols], "n_rows")


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_integer(v: Column) -> Column:
    """JSON number without a fractional part (3.0 counts)."""
    t = _vtype(v)
    d = F.try_variant_get(v, "$", "double")
    numeric = t.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return F.coalesce(numeric & d.isNotNull() & (d % 1 == 0), F.lit(False))


def _as_int(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def _feature_parts(f: Column) -> Column:
    """Coordinates of a feature as parts/rings/vertices; other geometry types give []."""
    gtype = F.try_variant_get(f, "$.geometry.type", "string")
    poly = F.try_variant_get(f, "$.geometry.coordinates", ZONE_GEOMETRY)
    multi = F.try_variant_get(f, "$.geometry.coordinates", MULTI_GEOMETRY)
    parts = (F.when(gtype == "MultiPolygon", multi)
             .when(gtype == "Polygon", F.array(poly))
             .otherwise(F.array().cast(MULTI_GEOMETRY)))
    return F.transform(F.coalesce(parts, F.array().cast(MULTI_GEOMETRY)), lambda p: F.transform(
        p, lambda ring: F.transform(ring, lambda c: F.struct(F.get(c, F.lit(0)).alias("x"), F.get(c, F.lit(1)).alias("y")))))


def parse_request_zones(requests: DataFrame) -> DataFrame:
    """One row per feature of each request's location (earliest submission)."""
    req = earliest_submissions(requests)
    v = F.try_parse_json(F.col("location"))
    feats = F.try_variant_get(v, "$.features", "array<variant>")
    fc = req.select("request_id", F.try_variant_get(v, "$.type", "string").alias("type"),
                    F.try_variant_get(v, "$.crs.properties.name", "string").alias("crs"), feats.alias("features"))
    fc = fc.where((F.col("type") == "FeatureCollection") & F.col("features").isNotNull())
    rows = fc.select("request_id", "crs", F.posexplode("features").alias("zone_pos", "f"))
    fid = F.variant_get(F.col("f"), "$.id", "variant")
    props = F.variant_get(F.col("f"), "$.properties", "variant")
    return rows.select(
        "request_id", F.col("zone_pos").cast("long").alias("zone_pos"),
        F.when(_vtype(fid) == "STRING", F.try_variant_get(F.col("f"), "$.id", "string")).alias("zone_id"),
        F.try_variant_get(F.col("f"), "$.geometry.type", "string").alias("geom_type"),
        "crs",
        F.when(props.isNotNull() & (_vtype(props) != "VOID"), F.to_json(props)).alias("properties"),
        _feature_parts(F.col("f")).alias("geometry"))


def _keys(p: Column) -> Column:
    return F.array_sort(F.map_keys(F.try_variant_get(p, "$", "map<string,variant>")))


def _param_problems(metric: Column, p: Column) -> Column:
    """True when the parameters do not fit the metric (p is the parsed object or null)."""
    keys = _keys(p)
    year = F.variant_get(p, "$.year", "variant")
    season = F.variant_get(p, "$.season", "variant")
    height = F.variant_get(p, "$.min_tree_height", "variant")
    season_ok = (_vtype(season) == "STRING") & F.try_variant_get(p, "$.season", "string").isin(*S.SEASONS)
    temp_ok = (p.isNotNull() & (keys == F.array(F.lit("season"), F.lit("year"))) & _is_integer(year) &
               _as_int(year).isin(*[float(y) for y in S.TEMPERATURE_YEARS]) & season_ok)
    tree_ok = p.isNotNull() & (keys == F.array(F.lit("min_tree_height"))) & _is_integer(height)
    area_ok = (p.isNotNull() & (keys == F.array(F.lit("year"))) & _is_integer(year) &
               _as_int(year).isin(*[float(y) for y in R.EPOCHS]))
    year_ok = p.isNull() | (F.size(keys) == 0)
    ok = (F.when(metric == "temperature", temp_ok).when(metric == "tree_coverage", tree_ok)
          .when(metric == "urbanized_area", area_ok).when(metric == "urbanization_year", year_ok))
    return ~F.coalesce(ok, F.lit(False))


def _location_problems(v: Column) -> Column:
    feats = F.try_variant_get(v, "$.features", "array<variant>")
    is_fc = F.coalesce(F.try_variant_get(v, "$.type", "string") == "FeatureCollection", F.lit(False))
    crs = F.try_variant_get(v, "$.crs.properties.name", "string")
    ids = F.transform(feats, lambda f: F.try_variant_get(f, "$.id", "string"))
    id_not_string = F.exists(feats, lambda f: F.coalesce(
        _vtype(F.variant_get(f, "$.id", "variant")) != "STRING", F.lit(True)))
    dup = F.size(F.array_distinct(ids)) < F.size(ids)
    bad_geom = F.exists(feats, lambda f: ~F.coalesce(
        F.try_variant_get(f, "$.geometry.type", "string").isin("Polygon", "MultiPolygon"), F.lit(False)))
    short = F.exists(feats, lambda f: F.exists(GM.all_vertices(_feature_parts(f)), lambda v: v["x"].isNull() | v["y"].isNull()))
    crs_bad = crs.isNull() | ~F.coalesce(C.supported_crs(crs), F.lit(False))
    no_feats = feats.isNull() | (F.size(feats) == 0)
    return ~is_fc | no_feats | F.coalesce(id_not_string | dup | bad_geom | short, F.lit(True)) | crs_bad


def request_problems(requests: DataFrame) -> DataFrame:
    """One row per request and problem: unknown_metric, bad_json, bad_parameters, bad_location."""
    req = earliest_submissions(requests)
    p = F.try_parse_json(F.col("parameters"))
    v = F.try_parse_json(F.col("location"))
    params_bad_json = F.col("parameters").isNotNull() & (p.isNull() | ~_vtype(p).startswith("OBJECT"))
    loc_bad_json = v.isNull()
    known = F.col("metric").isin(*METRICS)
    flags = req.select(
        "request_id",
        (~known).alias("unknown_metric"),
        (params_bad_json | loc_bad_json).alias("bad_json"),
        (known & ~params_bad_json & _param_problems(F.col("metric"), F.when(~params_bad_json, p))).alias(
            "bad_parameters"),
        (~loc_bad_json & _location_problems(v)).alias("bad_location"))
    names = ["unknown_metric", "bad_json", "bad_parameters", "bad_location"]
    out = flags.select("request_id", F.explode(F.array(*[F.when(F.col(n), F.lit(n)) for n in names])).alias("problem"))
    return out.where(F.col("problem").isNotNull())


def param_key(parameters: Column) -> Column:
    """Parameters re-serialised with sorted keys and no spaces ('{}' for none)."""
    return F.coalesce(F.to_json(F.try_parse_json(parameters)), F.lit("{}"))
