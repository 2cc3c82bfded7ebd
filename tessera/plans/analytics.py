"""Zone analytics built on the metrics: time series, rankings, shares, grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import crs as C
from tessera.functions import seasons as S
from tessera.operators import coverage as COV
from tessera.operators import population
from tessera.operators import raster as R
from tessera.operators import zones as Z
from tessera.operators.population import FULL_CELL_M2
from tessera.operators.regions import cell_of, label_regions
from tessera.operators.tables_io import overwrite_partitions
from tessera.plans import metrics as M
from tessera.plans.jobs import DEFAULT_BUILT_YEAR, DEFAULT_MIN_TREE_HEIGHT, DEFAULT_SEASON, DEFAULT_YEAR, _zones
from tessera.session import scratch_path
from tessera.sources.tables import Grid, Tables

KEY = M.KEY


def zonal_built_by_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Built-up surface per zone for all eleven epochs in one pass."""
    t = Tables(spark, root)
    return M.zonal_built_by_epoch(_zones(t, None), t.built_surface, t.grid(R.BUILT))


def urbanization_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Built-up share of each zone's area per epoch and whether 20% is reached."""
    t = Tables(spark, root)
    return M.urbanization_timeline(_zones(t, None), t.built_surface, t.grid(R.BUILT))


def urbanized_area_growth(spark: SparkSession, root: str, from_year: int = 2000, to_year: int = 2020) -> DataFrame:
    """Change in built-up surface per zone between two epochs."""
    M.check_built_year(from_year)
    M.check_built_year(to_year)
    if not from_year < to_year:
        raise ValueError("from_year must be earlier than to_year")
    t = Tables(spark, root)
    cur = _zones(t, None)
    sums = M.built_sums_for_sets(cur, t.built_surface, t.grid(R.BUILT), [from_year, to_year])
    return sums.select(*KEY, "zone_pos", F.col(f"built_{from_year}").alias("built_from"),
                       F.col(f"built_{to_year}").alias("built_to"),
                       (F.col(f"built_{to_year}") - F.col(f"built_{from_year}")).alias("growth_m2"))


def urban_footprints(spark: SparkSession, root: str, urban_m2: float = 2000.0) -> DataFrame:
    """Contiguous built-up areas of every epoch, and how many of the epoch before each of them grew from.

    A cell is urban from `urban_m2` of built surface on, by default a fifth of its 100 m square.
    """
    t = Tables(spark, root)
    urban = M.valid_built(t.built_surface).where(F.col("epoch").isin(*R.EPOCHS) & (F.col("built_surface") >= urban_m2))
    cells = urban.groupBy("epoch", "px", "py").agg(F.max("built_surface").alias("built_surface"))
    cells = label_regions(cells, ["epoch"], t.grid(R.BUILT).tile_size)
    past = Window.partitionBy("px", "py").orderBy("epoch")
    before = F.when(F.lag("epoch").over(past) == F.col("epoch") - 5, F.lag("region").over(past))
    found = cells.withColumn("before", before).groupBy("epoch", "region").agg(
        F.count("*").alias("n_cells"), F.sum("built_surface").alias("built_m2"), F.count_distinct("before").alias("n_before"))
    px, py = cell_of(F.col("region"))
    return found.select("epoch", px.alias("first_px"), py.alias("first_py"), "n_cells", "built_m2", "n_before")


def urbanization_year_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Zones per set and urbanisation epoch (never-urbanised zones as a null group)."""
    t = Tables(spark, root)
    years = M.urbanization_year_for_sets(_zones(t, None), t.built_surface, t.grid(R.BUILT))
    counts = years.groupBy("zone_set", "urbanization_year").agg(F.count(F.lit(1)).alias("n_zones"))
    w = Window.partitionBy("zone_set").orderBy(F.col("urbanization_year").asc_nulls_last()) \
              .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = F.sum(F.when(F.col("urbanization_year").isNotNull(), F.col("n_zones")).otherwise(0)).over(w)
    return counts.select("zone_set", "urbanization_year", "n_zones",
                         F.when(F.col("urbanization_year").isNotNull(), cum).cast("long").alias("cumulative_zones"))


def tree_coverage_by_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Canopy coverage per zone for every height threshold from 0 to 40 m."""
    t = Tables(spark, root)
    return M.tree_coverage_by_threshold(_zones(t, None), t.scenes, t.canopy_pixels, t.grid(R.CANOPY))


def tree_cover_share(spark: SparkSession, root: str, min_tree_height: int = DEFAULT_MIN_TREE_HEIGHT) -> DataFrame:
    """Share of each zone's ellipsoidal area covered by canopy at or above a height."""
    M.check_min_tree_height(min_tree_height)
    t = Tables(spark, root)
    cur = _zones(t, None)
    cov = M.tree_coverage_by_zone(cur, t.scenes, t.canopy_pixels, t.grid(R.CANOPY), min_tree_height=min_tree_height)
    areas = Z.zone_areas(cur).select(*KEY, "area_m2")
    share = F.when(F.col("area_m2") != 0, F.try_divide(F.col("tree_coverage_m2"), F.col("area_m2")))
    return cov.join(areas, KEY).select(*KEY, "zone_pos", "tree_coverage_m2", "area_m2", share.alias("share"))


def hottest_zones(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, season: str = DEFAULT_SEASON,
                  top: int = 10) -> DataFrame:
    """The ``top`` hottest zones of each set for a season.

    The rank filter is a window group limit: Spark keeps a partial top-k per
    task before the shuffle, so a large set never sorts in one task.
    """
    M.check_temperature_params(year, season)
    t = Tables(spark, root)
    temp = M.temperature_by_zone(_zones(t, None), t.scenes, t.thermal_pixels, t.grid(R.THERMAL),
                                 year=year, season=season)
    w = Window.partitionBy("zone_set").orderBy(F.col("temperature_c").desc(), F.col("zone_pos").asc())
    ranked = temp.where(F.col("temperature_c").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("zone_set", F.col("rank").cast("int"), "zone_id",
                                                      "zone_pos", "temperature_c")


def temperature_change(spark: SparkSession, root: str, season: str = "summer", from_year: int = 2023,
                       to_year: int = 2024) -> DataFrame:
    """Change in seasonal temperature per zone between two years (null if a year has no scene)."""
    M.check_temperature_params(from_year, season)
    M.check_temperature_params(to_year, season)
    t = Tables(spark, root)
    cur = _zones(t, None)
    grid = t.grid(R.THERMAL)

    def one(year):
        return M.temperature_for_sets(cur, t.scenes, t.thermal_pixels, grid,
                                      M.with_params(cur, year=year, season=season), fail_when_empty=False)
    a = one(from_year).select(*KEY, "zone_pos", F.col("temperature_c").alias("t_from"))
    b = one(to_year).select(*KEY, F.col("temperature_c").alias("t_to"))
    return a.join(b, KEY).select(*KEY, "zone_pos", "t_from", "t_to", (F.col("t_to") - F.col("t_from")).alias("change_c"))


def clear_observations_by_zone(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                               season: str = DEFAULT_SEASON) -> DataFrame:
    """Cloud-free scenes and the clear-covered share of each zone for a season."""
    M.check_temperature_params(year, season)
    t = Tables(spark, root)
    cur = _zones(t, None)
    grid = t.grid(R.THERMAL)
    chosen = M.thermal_selection(cur, t.scenes, M.with_params(cur, year=year, season=season))
    obs = R.clear_thermal(M.prune_to_window(t.thermal_pixels, grid, M.grid_window(cur, grid)))
    obs = M._semi_image_join(obs.select("image_id", "px", "py"), chosen)
    per_cell = obs.groupBy("zone_set", "px", "py").agg(F.collect_set("image_id").alias("images"))
    wp = COV.weighted_pixels(cur, grid, KEY, per_cell, ["images"], shared=["zone_set"])
    clear_w = wp.groupBy(*KEY).agg(F.sum("w").alias("clear_w"))
    scenes = wp.select(*KEY, F.explode("images").alias("image_id")).groupBy(*KEY).agg(
        F.countDistinct("image_id").alias("n_clear_scenes"))
    total = COV.coverage_runs(cur, grid, KEY).groupBy(*KEY).agg(
        F.sum(F.col("w") * (F.col("px_to") - F.col("px_from") + 1)).alias("total_w"))
    out = (cur.select(*KEY).join(total, KEY, "left").join(clear_w, KEY, "left").join(scenes, KEY, "left"))
    frac = F.when(F.col("total_w") > 0, F.coalesce(F.col("clear_w"), F.lit(0.0)) / F.col("total_w"))
    return out.select(*KEY, F.coalesce("n_clear_scenes", F.lit(0)).cast("long").alias("n_clear_scenes"),
                      frac.alias("clear_fraction"))


def tree_coverage_fraction_grid(spark: SparkSession, root: str, box: tuple | None = None,
                                clip: tuple | None = None, min_tree_height: int = DEFAULT_MIN_TREE_HEIGHT,
                                factor: int = 8) -> DataFrame:
    """Coarse raster of the share of canopy cells reaching a height, inside a box.

    ``box`` is (west, south, east, north) in degrees; by default the lon/lat
    extent of all current zones.  ``clip`` defaults to ``box``.
    """
    M.check_min_tree_height(min_tree_height)
    if not (isinstance(factor, int) and factor >= 1):
        raise ValueError("factor must be an integer >= 1")
    t = Tables(spark, root)
    if box is None:
        b = Z.zone_set_bounds(Z.current_zones(t.zones)).agg(
            F.min("west"), F.min("south"), F.max("east"), F.max("north")).first()
        box = tuple(b)
    clip = clip or box
    grid = t.grid(R.CANOPY)
    boxes = spark.createDataFrame([("box",) + tuple(float(v) for v in box)],
                                  "zone_set string, west double, south double, east double, north double")
    chosen = R.canopy_images_for_sets(boxes, t.scenes).select("image_id")
    px = t.canopy_pixels.join(F.broadcast(chosen), "image_id")
    cells = px.groupBy("px", "py").agg(F.max(F.when(R.valid_height(F.col("height_m")), F.col("height_m"))).alias("h"))
    lon, lat = R.cell_centre_lonlat(grid, F.col("px"), F.col("py"))
    w, s, e, n = (float(v) for v in clip)
    cells = cells.where(lon.between(w, e) & lat.between(s, n))
    k = F.lit(factor)
    presence = F.coalesce((F.col("h") >= F.lit(min_tree_height)).cast("double"), F.lit(0.0))
    return cells.groupBy(F.floor(F.col("px") / k).cast("long").alias("cx"),
                         F.floor(F.col("py") / k).cast("long").alias("cy")).agg(
        F.count(F.lit(1)).alias("n_cells"), F.avg(presence).alias("tree_coverage_fraction"))


def resample_canopy(spark: SparkSession, root: str, target: Grid | None = None,
                    box: tuple | None = None) -> DataFrame:
    """Merged canopy heights on another grid by nearest neighbour.

    ``target`` defaults to a 2 m grid on the thermal raster's UTM zone; ``box``
    (tx0, tx1, ty0, ty1, inclusive) may limit the target cells. A target cell
    takes the merged height of the source cell that holds its centre. Each
    source cell looks for its own target cells between its corners, so the work
    follows the canopy data and not the box around it.
    """
    t = Tables(spark, root)
    src = t.grid(R.CANOPY)
    if target is None:
        th = t.grid(R.THERMAL)
        target = Grid("target", th.crs, th.x0, th.y0, 2.0, -2.0, 256)
    cells = R.canopy_max(t.canopy_pixels, []).where(F.col("height_m").isNotNull()).select("px", "py", "height_m")
    corners = [(0, 0), (0, 1), (1, 0), (1, 1)]
    for i, (a, b) in enumerate(corners):
        cells = C.apply_to_columns(cells, C.transform_stages(target.crs), {
            "x": F.lit(src.x0) + (F.col("px") + a) * F.lit(src.dx), "y": F.lit(src.y0) + (F.col("py") + b) * F.lit(src.dy),
            "crs": F.lit(src.crs)}, {"x": f"x{i}", "y": f"y{i}"}, prefix=f"_corner{i}_")
    for side, origin, step in (("x", target.x0, target.dx), ("y", target.y0, target.dy)):
        place = [(F.col(f"{side}{i}") - F.lit(origin)) / F.lit(step) - 0.5 for i in range(len(corners))]
        cells = cells.withColumn(f"t{side}", F.explode(F.sequence(F.floor(F.least(*place)), F.ceil(F.greatest(*place)))))
    centre = {"x": F.lit(target.x0) + (F.col("tx") + F.lit(0.5)) * F.lit(target.dx),
              "y": F.lit(target.y0) + (F.col("ty") + F.lit(0.5)) * F.lit(target.dy), "crs": F.lit(target.crs)}
    cells = C.apply_to_columns(cells.select("px", "py", "height_m", "tx", "ty"), C.transform_stages(src.crs), centre, {"x": "mx", "y": "my"})
    own = ((F.floor((F.col("mx") - F.lit(src.x0)) / F.lit(src.dx)) == F.col("px"))
           & (F.floor((F.col("my") - F.lit(src.y0)) / F.lit(src.dy)) == F.col("py")))
    if box is not None:
        own = own & F.col("tx").between(box[0], box[1]) & F.col("ty").between(box[2], box[3])
    return cells.where(own).select("tx", "ty", "height_m")


def built_surface_overviews(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Built surface summed up at levels 0 to 12, each with cells twice as wide, for maps and quick totals.

    The table at `path` (by default a new folder of the shared scratch space) is partitioned by epoch
    and level, so that one of them is read alone. Writing it again replaces its partitions. Cells
    meet by tile in one shuffle, which serves all levels up to a whole tile; coarser ones start there.
    """
    schema = "epoch int, level int, cx long, cy long, n_cells long, built_m2 double"
    path = path or scratch_path(spark, "built-overviews")
    cells = Tables(spark, root).built_surface.where(F.col("epoch").isin(*R.EPOCHS) & F.col("built_surface").between(0, FULL_CELL_M2))
    tile = ["tile_x", "tile_y"]
    side = 1 << R.TILE_LEVEL
    cells = cells.select("epoch", F.col("px").alias("cx"), F.col("py").alias("cy"), "built_surface",
                         *(F.floor(F.col(c) / side).alias(t) for c, t in zip(("px", "py"), tile))).repartition("epoch", *tile)
    cells = cells.groupBy("epoch", *tile, "cx", "cy").agg(F.max("built_surface").alias("built_m2")).withColumn("n_cells", F.lit(1).cast("long"))
    overwrite_partitions(R.coarser(cells, range(R.TILE_LEVEL + 1), tile), path, ["epoch", "level"], sort_within=["cy", "cx"])
    table = spark.read.schema(schema).parquet(path)
    tiles = table.where(F.col("level") == R.TILE_LEVEL).drop("level")
    above = R.coarser(tiles, range(1, R.TOP_LEVEL - R.TILE_LEVEL + 1), []).withColumn("level", F.col("level") + R.TILE_LEVEL)
    overwrite_partitions(above, path, ["epoch", "level"], sort_within=["cy", "cx"])
    return spark.read.schema(schema).parquet(path).select("epoch", "level", "cx", "cy", "n_cells", "built_m2")


def tree_cooling_by_zone(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, season: str = DEFAULT_SEASON,
                         min_tree_height: int = DEFAULT_MIN_TREE_HEIGHT) -> DataFrame:
    """How much cooler each zone's ground is where trees stand."""
    M.check_temperature_params(year, season)
    M.check_min_tree_height(min_tree_height)
    t = Tables(spark, root)
    return M.tree_cooling(_zones(t, None), t.scenes, t.thermal_pixels, t.grid(R.THERMAL), t.canopy_pixels, t.grid(R.CANOPY),
                          year=year, season=season, min_tree_height=min_tree_height)


def population_grid(spark: SparkSession, root: str, year: int = DEFAULT_BUILT_YEAR) -> DataFrame:
    """People per cell of built-up ground, for maps and for zones that hold no block's centre."""
    M.check_built_year(year)
    t = Tables(spark, root)
    return population.population_grid(t.census_blocks, t.built_surface, t.grid(R.BUILT), year)


def shade_and_heat_by_block(spark: SparkSession, root: str, radius_m: float = 300.0, min_tree_height: int = DEFAULT_MIN_TREE_HEIGHT,
                            year: int = DEFAULT_YEAR, season: str = DEFAULT_SEASON) -> DataFrame:
    """Tree area and surface temperature around every census block, to find who lives hot and without shade."""
    M.check_temperature_params(year, season)
    M.check_min_tree_height(min_tree_height)
    if not 0 < radius_m <= 10_000:
        raise ValueError(f"radius_m must be above 0 and at most 10000, got {radius_m!r}")
    t = Tables(spark, root)
    heat = M.season_composite(t.scenes, t.thermal_pixels, year, season)
    return population.shade_and_heat(t.census_blocks, t.canopy_pixels, t.grid(R.CANOPY), heat, t.grid(R.THERMAL),
                                     radius_m=radius_m, min_tree_height=min_tree_height)
