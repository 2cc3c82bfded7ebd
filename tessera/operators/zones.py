"""Zone sets: current versions, validation, catalogue, reprojection, bounds, areas.

A zone is keyed by ``(zone_set, zone_id)`` with the id compared exactly.
Zones may be delivered several times; the rows with the latest
``received_at`` are the current version.  When those rows disagree the id
is a conflicting duplicate and the zone is not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import crs as C
from tessera.functions import geodesy as G
from tessera.functions import geometry as GM

ZONE_KEY = ["zone_set", "zone_id"]
ZONE_COLUMNS = ["zone_set", "zone_id", "zone_pos", "crs", "geom_type", "properties", "geometry"]
PROBLEMS = ("duplicate_id", "missing_crs", "unsupported_crs", "bad_type")


def latest_rows(zones: DataFrame) -> DataFrame:
    """Distinct rows carrying the latest ``received_at`` of their key."""
    w = Window.partitionBy(*ZONE_KEY)
    return (zones.withColumn("_latest", F.max("received_at").over(w))
            .where(F.col("received_at") == F.col("_latest")).drop("_latest")
            .dropDuplicates())


def zone_problems(zones: DataFrame) -> DataFrame:
    """One row per zone key and problem (validation report)."""
    latest = latest_rows(zones)
    blank = F.col("crs").isNull() | (F.trim(F.col("crs")) == "")
    flags = latest.select(
        *ZONE_KEY,
        F.lit(1).alias("_n"),
        blank.alias("missing_crs"),
        (~blank & ~C.supported_crs(F.col("crs"))).alias("unsupported_crs"),
        (~F.coalesce(F.col("geom_type").isin("Polygon", "MultiPolygon"), F.lit(False))).alias("bad_type"))
    per_key = flags.groupBy(*ZONE_KEY).agg(
        (F.sum("_n") > 1).alias("duplicate_id"),
        F.bool_or("missing_crs").alias("missing_crs"),
        F.bool_or("unsupported_crs").alias("unsupported_crs"),
        F.bool_or("bad_type").alias("bad_type"))
    stacked = per_key.select(*ZONE_KEY, F.explode(F.array(*[
        F.when(F.col(p), F.lit(p)) for p in PROBLEMS])).alias("problem"))
    return stacked.where(F.col("problem").isNotNull())


def current_zones(zones: DataFrame, zone_set: str | None = None) -> DataFrame:
    """The current, valid version of each zone (one row per key).

    ``zone_set`` restricts to one set; the filter is applied before the
    window so it reaches the scan.
    """
    if zone_set is not None:
        zones = zones.where(F.col("zone_set") == zone_set)
    latest = latest_rows(zones)
    bad = zone_problems(zones).select(*ZONE_KEY).distinct()
    return latest.join(bad, ZONE_KEY, "left_anti").select(*ZONE_COLUMNS)


def strict_zones(zones: DataFrame) -> DataFrame:
    """Raise when any zone has a problem; otherwise return the current zones."""
    problems = zone_problems(zones)
    first = problems.limit(1).collect()
    if first:
        raise ValueError(f"invalid zones, e.g. {first[0].asDict()}")
    return current_zones(zones)


def normalise_geometry(geometry: Column) -> Column:
    """Close every ring; make shells counter-clockwise and holes clockwise."""
    def fix_part(part: Column) -> Column:
        return F.transform(part, lambda ring, i: _orient(GM.close_ring(ring), i))
    return F.transform(geometry, fix_part)


def _orient(ring: Column, idx: Column) -> Column:
    area = GM.ring_signed_area(ring)
    flip = ((idx == 0) & (area < 0)) | ((idx > 0) & (area > 0))
    return F.when(flip & (F.size(ring) > 2), GM.reverse_keeping_first(ring)).otherwise(ring)


def zone_catalog(zones: DataFrame) -> DataFrame:
    """Current valid zones with normalised rings and an upper-cased CRS."""
    cur = current_zones(zones)
    geom = normalise_geometry(F.col("geometry"))
    return cur.select(
        "zone_set", "zone_id", "zone_pos", F.upper(F.trim("crs")).alias("crs"), "geom_type",
        "properties",
        F.aggregate(F.flatten(geom), F.lit(0), lambda acc, r: acc + F.size(r)).alias("n_vertices"),
        geom.alias("geometry"))


def quarantined_zones(zones: DataFrame) -> DataFrame:
    """Zones held back from the catalogue with their problems."""
    return zone_problems(zones).groupBy(*ZONE_KEY).agg(
        F.concat_ws(",", F.sort_array(F.collect_set("problem"))).alias("problem"))


# --------------------------------------------------------------------------
# Reprojection, bounds and areas
# --------------------------------------------------------------------------

def lonlat_geometry(geometry: Column | None = None, crs: Column | None = None) -> Column:
    """Vertices transformed to EPSG:4326 degrees; EPSG:4326 input passes unchanged.

    Without arguments it works on the ``geometry`` and ``crs`` columns and the
    expression is built once per session.
    """
    if geometry is None and crs is None:
        return C.memo_column(("lonlat",), lambda: lonlat_geometry(F.col("geometry"), F.col("crs")))
    return C.map_geometry(geometry, crs, C.transform_stages("EPSG:4326"))


def grid_geometry(geometry: Column | None, crs: Column | None, grid) -> Column:
    """Vertices in cell units of a grid: u = (X - x0)/dx, v = (Y - y0)/dy."""
    if geometry is None and crs is None:
        return C.memo_column(("grid", grid.crs, grid.x0, grid.y0, grid.dx, grid.dy),
                             lambda: grid_geometry(F.col("geometry"), F.col("crs"), grid))
    g = C.map_geometry(geometry, crs, C.transform_stages(grid.crs))

    def fn(x, y):
        return (x - F.lit(grid.x0)) / F.lit(grid.dx), (y - F.lit(grid.y0)) / F.lit(grid.dy)
    return GM.map_vertices(g, fn)


def reproject_zones(zones: DataFrame) -> DataFrame:
    cur = current_zones(zones)
    return cur.select("zone_set", "zone_id", "zone_pos",
                      lonlat_geometry().alias("geometry"))


def zone_lonlat_extent(cur: DataFrame) -> DataFrame:
    """Zones with the lon/lat extent (west, south, east, north) of their vertices.

    Vertices are exploded and projected as ordinary columns (generated code),
    then reduced per zone.
    """
    verts = cur.select(*ZONE_KEY, "crs", F.explode(GM.all_vertices(F.col("geometry"))).alias("v"))
    ll = C.apply_to_columns(verts, C.transform_stages("EPSG:4326"),
                            {"x": F.col("v.x"), "y": F.col("v.y"), "crs": F.col("crs")},
                            {"x": "lon", "y": "lat"}, prefix="_ext_", memo_key=("extent",))
    ext = ll.groupBy(*ZONE_KEY).agg(F.min("lon").alias("west"), F.min("lat").alias("south"),
                                    F.max("lon").alias("east"), F.max("lat").alias("north"))
    return cur.join(ext, ZONE_KEY)


def zone_set_bounds(cur: DataFrame) -> DataFrame:
    """Per zone set: number of zones and lon/lat box of all vertices."""
    ext = zone_lonlat_extent(cur)
    return ext.groupBy("zone_set").agg(
        F.count(F.lit(1)).alias("n_zones"),
        F.min("west").alias("west"), F.min("south").alias("south"),
        F.max("east").alias("east"), F.max("north").alias("north"))


def zone_bounds(zones: DataFrame) -> DataFrame:
    return zone_set_bounds(current_zones(zones)).select(
        "zone_set", "n_zones", "west", "south", "east", "north")


# Densification step for ellipsoidal areas: edges are straight in the declared
# CRS, so they are split into pieces of at most this length before mapping to
# the equal-area plane (metres for projected CRSs, degrees for EPSG:4326).
AREA_STEP_M = 50.0
AREA_STEP_DEG = 0.0005


def zone_areas(cur: DataFrame) -> DataFrame:
    """WGS84 ellipsoidal area of each zone (m^2), keyed by zone_set, zone_id.

    Every edge is split into short pieces; each piece's endpoints go to the
    equal-area cylindrical plane, where the shoelace terms are summed per
    ring relative to a fixed origin.  Rings add as shells and subtract as
    holes regardless of orientation.
    """
    parts = cur.select(*ZONE_KEY, "crs", F.posexplode("geometry").alias("part_idx", "part"))
    rings = parts.select(*ZONE_KEY, "crs", "part_idx", F.posexplode("part").alias("ring_idx", "ring"))
    # Taken beside `explode`, the first vertex would make every edge carry its whole ring.
    rings = rings.where(F.size("ring") > 0).withColumn("o", F.col("ring")[0])
    edges = rings.select(*ZONE_KEY, "crs", "part_idx", "ring_idx", "o",
                         F.explode(GM.ring_edges(F.col("ring"))).alias("e"))
    is_deg = C.normalise_crs(F.col("crs")) == "EPSG:4326"
    length = F.sqrt(F.pow(F.col("e.x2") - F.col("e.x1"), 2) + F.pow(F.col("e.y2") - F.col("e.y1"), 2))
    step = F.when(is_deg, F.lit(AREA_STEP_DEG)).otherwise(F.lit(AREA_STEP_M))
    nseg = F.greatest(F.lit(1), F.ceil(length / step).cast("int"))
    pieces = edges.select(*ZONE_KEY, "crs", "part_idx", "ring_idx", "e", "o",
                          nseg.alias("n"), F.explode(F.sequence(F.lit(0), nseg - 1)).alias("k"))
    t1 = F.col("k") / F.col("n")
    t2 = (F.col("k") + 1) / F.col("n")
    xa = F.col("e.x1") + (F.col("e.x2") - F.col("e.x1")) * t1
    ya = F.col("e.y1") + (F.col("e.y2") - F.col("e.y1")) * t1
    xb = F.col("e.x1") + (F.col("e.x2") - F.col("e.x1")) * t2
    yb = F.col("e.y1") + (F.col("e.y2") - F.col("e.y1")) * t2
    pts = pieces.select(*ZONE_KEY, "part_idx", "ring_idx", "crs", xa.alias("xa"), ya.alias("ya"),
                        xb.alias("xb"), yb.alias("yb"), F.col("o.x").alias("xo"), F.col("o.y").alias("yo"))
    for tag in ("a", "b", "o"):
        pts = C.apply_to_columns(
            pts, C.lonlat_stages(), {"x": F.col(f"x{tag}"), "y": F.col(f"y{tag}"), "crs": F.col("crs")},
            {"lam": f"l{tag}", "phi": f"p{tag}"}, prefix=f"_ll{tag}_", memo_key=("lonlat_rows", tag))
    # the shoelace sum of a closed ring does not depend on the origin; taking the
    # ring's first vertex as origin keeps the products small and exact enough
    ox, oy = G.equal_area_xy(F.col("lo"), F.col("po"))
    ax, ay = G.equal_area_xy(F.col("la"), F.col("pa"))
    bx, by = G.equal_area_xy(F.col("lb"), F.col("pb"))
    terms = pts.select(*ZONE_KEY, "part_idx", "ring_idx",
                       ((ax - ox) * (by - oy) - (bx - ox) * (ay - oy)).alias("t"))
    per_ring = terms.groupBy(*ZONE_KEY, "part_idx", "ring_idx").agg((F.sum("t") / 2).alias("a"))
    signed = F.when(F.col("ring_idx") == 0, F.abs("a")).otherwise(-F.abs("a"))
    per_zone = per_ring.groupBy(*ZONE_KEY).agg(F.sum(signed).alias("area_m2"))
    return cur.select(*ZONE_KEY, "zone_pos").join(per_zone, ZONE_KEY, "left").select(
        *ZONE_KEY, "zone_pos", F.coalesce(F.col("area_m2"), F.lit(0.0)).alias("area_m2"))


def zone_area_m2(zones: DataFrame) -> DataFrame:
    return zone_areas(current_zones(zones)).select("zone_set", "zone_id", "zone_pos", "area_m2")
