"""Runnable jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the tables
(``<root>/<table>.parquet``) and returns a DataFrame; keyword arguments carry
the job's parameters with the defaults used for scheduled runs.  Jobs that
work per zone set run over every zone set in the folder at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import seasons as S
from tessera.operators import coverage as COV
from tessera.operators import overlaps
from tessera.operators import raster as R
from tessera.operators import zones as Z
from tessera.operators.tables_io import stored
from tessera.plans import metrics as M
from tessera.sources.tables import Tables

DEFAULT_YEAR = 2024
DEFAULT_SEASON = "winter"
DEFAULT_MIN_TREE_HEIGHT = 3
DEFAULT_BUILT_YEAR = 2020


#: Units of the metric columns, carried in their metadata.
UNITS = {"temperature_c": "degC", "tree_coverage_m2": "m2", "urbanized_area_m2": "m2", "urbanization_year": "calendar_year"}


def in_unit(column: str) -> Column:
    return F.col(column).alias(column, metadata={"unit": UNITS[column]})


def _zones(t: Tables, zone_set: str | None) -> DataFrame:
    """Current valid zones, stored once: a job reads them several times
    (box, grid window, coverage), and they are small next to the pixel tables."""
    return stored(Z.current_zones(t.zones, zone_set), "zones")


# --------------------------------------------------------------------------
# Zones
# --------------------------------------------------------------------------

def validate_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zone-set violations: conflicting duplicates, missing/unsupported CRS, non-polygons."""
    return Z.zone_problems(Tables(spark, root).zones)


def load_zone_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Current valid zones with closed, consistently oriented rings."""
    return Z.zone_catalog(Tables(spark, root).zones)


def reproject_zones(spark: SparkSession, root: str) -> DataFrame:
    """Every current zone with its vertices in longitude/latitude."""
    return Z.reproject_zones(Tables(spark, root).zones)


def zone_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Lon/lat bounding box and zone count of each zone set."""
    return Z.zone_bounds(Tables(spark, root).zones)


def zone_area_m2(spark: SparkSession, root: str) -> DataFrame:
    """Ellipsoidal (WGS84) area of every current zone."""
    return Z.zone_area_m2(Tables(spark, root).zones)


def zone_set_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Zones of different sets that overlap, with the shared area, to carry results from one zoning to another."""
    return overlaps.zone_overlaps(_zones(Tables(spark, root), None))


def zone_cell_weights(spark: SparkSession, root: str, collection: str = R.THERMAL) -> DataFrame:
    """Covered fraction of every grid cell each zone touches, on one raster grid."""
    t = Tables(spark, root)
    cur = _zones(t, None)
    w = COV.zone_cell_weights(cur, t.grid(collection), M.KEY)
    return w.select("zone_set", "zone_id", F.col("px").cast("long"), F.col("py").cast("long"), "w")


def zone_cell_weights_canopy(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of every zone on the canopy grid, as runs of cells: its size follows the zones' perimeters."""
    t = Tables(spark, root)
    runs = COV.whole_runs(_zones(t, None), t.grid(R.CANOPY), M.KEY)
    return runs.select("zone_set", "zone_id", "py", "px_from", "px_to", (F.col("px_to") - F.col("px_from") + 1).alias("n_cells"), "w")


# --------------------------------------------------------------------------
# Metrics
# --------------------------------------------------------------------------

def temperature_by_zone(spark: SparkSession, root: str, zone_set: str | None = None,
                        year: int = DEFAULT_YEAR, season: str = DEFAULT_SEASON) -> DataFrame:
    """Seasonal mean land-surface temperature (degC) per zone."""
    M.check_temperature_params(year, season)
    t = Tables(spark, root)
    out = M.temperature_by_zone(_zones(t, zone_set), t.scenes, t.thermal_pixels, t.grid(R.THERMAL),
                                year=year, season=season)
    return out.select("zone_set", "zone_id", "zone_pos", in_unit("temperature_c"))


def heat_island_by_zone(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, season: str = DEFAULT_SEASON,
                        built_year: int = DEFAULT_BUILT_YEAR) -> DataFrame:
    """How much hotter each zone's built-up ground is than its open ground in a season."""
    M.check_temperature_params(year, season)
    M.check_built_year(built_year)
    t = Tables(spark, root)
    return M.heat_islands(_zones(t, None), t.scenes, t.thermal_pixels, t.grid(R.THERMAL), t.built_surface, t.grid(R.BUILT),
                          year=year, season=season, built_year=built_year)


def tree_coverage_by_zone(spark: SparkSession, root: str, zone_set: str | None = None,
                          min_tree_height: int = DEFAULT_MIN_TREE_HEIGHT) -> DataFrame:
    """Ground area (m^2) per zone whose merged canopy reaches a height."""
    M.check_min_tree_height(min_tree_height)
    t = Tables(spark, root)
    out = M.tree_coverage_by_zone(_zones(t, zone_set), t.scenes, t.canopy_pixels, t.grid(R.CANOPY),
                                  min_tree_height=min_tree_height)
    return out.select("zone_id", "zone_pos", in_unit("tree_coverage_m2"))


def tree_coverage_by_zone_sparse(spark: SparkSession, root: str, min_tree_height: int = DEFAULT_MIN_TREE_HEIGHT) -> DataFrame:
    """Tree coverage per zone from a wide survey; what lies far from all zones is dropped while it is read."""
    M.check_min_tree_height(min_tree_height)
    t = Tables(spark, root)
    out = M.tree_coverage_of_survey(_zones(t, None), t.canopy_survey, t.grid(R.CANOPY), min_tree_height=min_tree_height)
    return out.select("zone_set", "zone_id", "zone_pos", in_unit("tree_coverage_m2"))


def urbanized_area_by_zone(spark: SparkSession, root: str, zone_set: str | None = None,
                           year: int = DEFAULT_BUILT_YEAR) -> DataFrame:
    """Built-up surface (m^2) per zone in one epoch."""
    M.check_built_year(year)
    t = Tables(spark, root)
    out = M.urbanized_area_by_zone(_zones(t, zone_set), t.built_surface, t.grid(R.BUILT), year=year)
    return out.select("zone_id", "zone_pos", in_unit("urbanized_area_m2"))


def urbanization_year_by_zone(spark: SparkSession, root: str, zone_set: str | None = None) -> DataFrame:
    """First epoch in which each zone is at least 20% built up."""
    t = Tables(spark, root)
    out = M.urbanization_year_by_zone(_zones(t, zone_set), t.built_surface, t.grid(R.BUILT))
    return M.require_epochs(out, "urbanization_year").select("zone_id", "zone_pos", in_unit("urbanization_year"))


def all_metrics_by_zone(spark: SparkSession, root: str, zone_set: str | None = None,
                        year: int = DEFAULT_YEAR, season: str = DEFAULT_SEASON,
                        min_tree_height: int = DEFAULT_MIN_TREE_HEIGHT,
                        built_year: int = DEFAULT_BUILT_YEAR) -> DataFrame:
    """All four metrics side by side, one row per zone."""
    M.check_temperature_params(year, season)
    M.check_min_tree_height(min_tree_height)
    M.check_built_year(built_year)
    t = Tables(spark, root)
    cur = _zones(t, zone_set)
    temp = M.temperature_by_zone(cur, t.scenes, t.thermal_pixels, t.grid(R.THERMAL), year=year, season=season)
    tree = M.tree_coverage_by_zone(cur, t.scenes, t.canopy_pixels, t.grid(R.CANOPY),
                                   min_tree_height=min_tree_height)
    built = stored(M.built_sums_for_sets(cur, t.built_surface, t.grid(R.BUILT)), "built")
    year_ = M.urbanization_year_for_sets(cur, t.built_surface, t.grid(R.BUILT), sums=built)
    out = (M.zone_rows(cur)
           .join(temp.select(*M.KEY, "temperature_c"), M.KEY, "left")
           .join(tree.select(*M.KEY, "tree_coverage_m2"), M.KEY, "left")
           .join(built.select(*M.KEY, F.col(f"built_{built_year}").alias("urbanized_area_m2")), M.KEY, "left")
           .join(year_.select(*M.KEY, "urbanization_year"), M.KEY, "left"))
    return out.orderBy("zone_set", "zone_pos").select(
        "zone_id", "zone_pos", *map(in_unit, UNITS))


def temperature_all_seasons(spark: SparkSession, root: str, zone_set: str | None = None) -> DataFrame:
    """Temperature and scene count for every supported year and season, per zone."""
    t = Tables(spark, root)
    cur = _zones(t, zone_set)
    grid = t.grid(R.THERMAL)
    seasons = [(y, s) for y in S.TEMPERATURE_YEARS for s in S.SEASONS]
    wanted = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(y).alias("year"), F.lit(s).alias("season"))
                                 for i, (y, s) in enumerate(seasons)])).alias("c")
    # A composite for each set, year and season; their cells then stand side by side, so that zones are laid over them once.
    sets = Z.zone_set_bounds(cur).select("*", wanted).select(
        F.struct("zone_set", "c.i").alias("zone_set"), "c.year", "c.season", "west", "south", "east", "north")
    chosen = R.thermal_scenes_for_sets(sets, t.scenes)
    cells = M.thermal_composite(t.thermal_pixels, chosen, grid, M.grid_window(cur, grid))
    names = [f"t{i}" for i in range(len(seasons))]
    cells = cells.groupBy(F.col("zone_set.zone_set").alias("zone_set"), "px", "py").agg(
        *(F.max(F.when(F.col("zone_set.i") == i, F.col("temperature_c"))).alias(n) for i, n in enumerate(names)))
    means = M.zonal_means(cur, grid, cells, names, ["zone_set"])
    counts = chosen.groupBy("zone_set.zone_set", "zone_set.i").agg(F.count("*").alias("n_scenes"))
    rows = M.zone_rows(cur).join(means, M.KEY, "left").select(*M.KEY, "zone_pos", wanted, F.array(*names).alias("t"))
    return rows.select("*", "c.*").join(counts, ["zone_set", "i"], "left").select(
        "zone_id", "zone_pos", "year", "season", F.coalesce("n_scenes", F.lit(0).cast("long")).alias("n_scenes"),
        F.get("t", "i").alias("temperature_c"))


def check_result_shape(spark: SparkSession, root: str) -> DataFrame:
    """Shape check of the built-up area result of every current zone (empty when it is sound)."""
    from tessera.operators import checks
    t = Tables(spark, root)
    cur = _zones(t, None)
    out = M.urbanized_area_by_zone(cur, t.built_surface, t.grid(R.BUILT), year=DEFAULT_BUILT_YEAR)
    return checks.check_result_shape(out, cur, "urbanized_area_m2", ["zone_set"])


def write_zone_catalog(spark: SparkSession, root: str, path: str) -> str:
    """Upsert the current valid zones into the keyed zone table; quarantine the rest beside it."""
    from tessera.operators.tables_io import upsert_versioned
    zones = Tables(spark, root).zones
    Z.quarantined_zones(zones).write.mode("overwrite").parquet(f"{path.rstrip('/')}/quarantine")
    received = zones.groupBy(*Z.ZONE_KEY).agg(F.max("received_at").alias("received_at"))
    return upsert_versioned(Z.zone_catalog(zones).join(received, Z.ZONE_KEY), f"{path.rstrip('/')}/zones", Z.ZONE_KEY,
                            [F.col("received_at").desc(), F.col("zone_pos").asc()])


def write_result(result: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a metric result in the order of `zone_pos`, with its nulls, as Parquet or JSON."""
    result.orderBy("zone_pos").write.format(fmt).option("ignoreNullFields", "false").save(path)
