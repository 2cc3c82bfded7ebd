"""The four zonal metrics, plus the raster products behind them.

Every metric takes current zones (any number of zone sets) and returns one
row per zone.  Parameters may differ per zone set: they are given as a
small ``set_params`` DataFrame, which lets a single job answer many requests
at once.  The convenience wrappers take plain Python parameters, validate
them before any Spark job runs, and apply them to every set.

Plan shape (temperature, the largest): catalogue filter -> pixels of the
chosen scenes (semi-join) -> per-cell composite (one shuffle by cell) ->
sums of blocks -> blocks inside the zones and cells at their outlines ->
partial sums -> shuffle by zone -> left join to the zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import seasons as S
from tessera.operators import raster as R
from tessera.operators.coverage import block_levels, cached_zone_boxes, weighted_pixels, zonal_sums
from tessera.operators.tables_io import stored
from tessera.operators.zones import zone_areas, zone_set_bounds

KEY = ["zone_set", "zone_id"]
URBAN_FRACTION = 0.2


# --------------------------------------------------------------------------
# Parameter checks (run on the driver before any job)
# --------------------------------------------------------------------------

def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def check_temperature_params(year, season) -> None:
    if not _is_int(year) or year not in S.TEMPERATURE_YEARS:
        raise ValueError(f"year must be one of {S.TEMPERATURE_YEARS}, got {year!r}")
    if season not in S.SEASONS:
        raise ValueError(f"season must be one of {S.SEASONS}, got {season!r}")


def check_min_tree_height(min_tree_height) -> None:
    if not _is_int(min_tree_height):
        raise ValueError(f"min_tree_height must be an integer, got {min_tree_height!r}")


def check_built_year(year) -> None:
    if not _is_int(year) or year not in R.EPOCHS:
        raise ValueError(f"year must be one of {R.EPOCHS}, got {year!r}")


# --------------------------------------------------------------------------
# Shared pieces
# --------------------------------------------------------------------------

def zone_rows(cur: DataFrame) -> DataFrame:
    return cur.select("zone_set", "zone_id", "zone_pos")


def with_params(cur: DataFrame, **params) -> DataFrame:
    """One row per zone set carrying the same parameters."""
    sets = cur.select("zone_set").distinct()
    for k, v in params.items():
        sets = sets.withColumn(k, F.lit(v))
    return sets


def grid_window(cur: DataFrame, grid, key: list[str] | None = None) -> tuple[int, int, int, int] | None:
    """Cell range covering every zone on a grid (a four-number action).

    Used to add literal range predicates on px/py and the tile columns so the
    Parquet scan skips row groups outside the zones.
    """
    row = cached_zone_boxes(cur, grid, key or KEY).agg(F.min("u_min"), F.max("u_max"), F.min("v_min"), F.max("v_max")).first()
    if row is None or row[0] is None:
        return None
    return R.grid_envelope(tuple(row))


def prune_to_window(pixels: DataFrame, grid, window) -> DataFrame:
    if window is None:
        return pixels.where(F.lit(False))
    px0, px1, py0, py1 = window
    # only px/py: tile columns of raw deliveries are not trusted (ingestion checks them)
    return pixels.where(F.col("px").between(px0, px1) & F.col("py").between(py0, py1))


#: Most blocks of cells, and most rectangles, that stand for the surroundings of all zones.
MOST_BLOCKS, MOST_RECTANGLES = 4096, 24


def near_zones(pixels: DataFrame, cur: DataFrame, grid, margin: int = 0) -> DataFrame:
    """`pixels` without those in blocks of cells that no zone's box touches, dropped while they are read.

    Boxes grow by `margin` cells on each side.

    Blocks are as large as it takes to describe the zones by at most MOST_BLOCKS of them, so they may be
    broadcast whatever the number of zones. A few rectangles around them reach the scan as plain ranges,
    which spare it whole row groups.
    """
    boxes = cached_zone_boxes(cur, grid, KEY).select(*((F.col(c) + (margin if c.endswith("max") else -margin)).alias(c) for c in ("u_min", "u_max", "v_min", "v_max")))
    side = max(grid.tile_size, block_levels(boxes)[0])

    def touched(low: str, high: str):
        return F.explode(F.sequence(F.floor(F.col(low) / side), F.floor(F.col(high) / side)))
    while True:
        blocks = boxes.withColumn("bx", touched("u_min", "u_max")).select("bx", touched("v_min", "v_max").alias("by")).distinct()
        found = [(r.bx, r.by) for r in blocks.limit(MOST_BLOCKS + 1).collect()]
        if len(found) <= MOST_BLOCKS:
            break
        side *= 4
    if not found:
        return pixels.where(F.lit(False))
    groups, wide = {b: [b] for b in found}, 1
    while len(groups) > MOST_RECTANGLES:
        groups, wide = {}, wide * 2
        for bx, by in found:
            groups.setdefault((bx // wide, by // wide), []).append((bx, by))
    inside = F.lit(False)
    for group in groups.values():
        (x0, x1), (y0, y1) = ((min(side_), max(side_)) for side_ in zip(*group))
        inside = inside | (F.col("px").between(x0 * side, (x1 + 1) * side - 1) & F.col("py").between(y0 * side, (y1 + 1) * side - 1))
    near = pixels.sparkSession.createDataFrame(found, "_bx long, _by long")
    here = (F.floor(F.col("px") / side) == F.col("_bx")) & (F.floor(F.col("py") / side) == F.col("_by"))
    px0, px1, py0, py1 = grid_window(cur, grid)
    window = (px0 - margin, px1 + margin, py0 - margin, py1 + margin)
    return prune_to_window(pixels, grid, window).where(inside).join(F.broadcast(near), here, "left_semi")


def _semi_image_join(pixels: DataFrame, chosen: DataFrame) -> DataFrame:
    """Attach zone_set to pixels of the chosen (zone_set, image_id) pairs of the catalogue."""
    return pixels.join(chosen, "image_id")


def pixels_of_sets(pixels: DataFrame, cur: DataFrame, grid, chosen: DataFrame, group: str = "zone_set") -> DataFrame:
    """`pixels` with zone_set, once for each set that chose their image and has a zone in their block of cells.

    Many sets may choose the same image, but few of them have zones at the same place. `group` names another
    column of `cur` and `chosen` that stands for the set.
    """
    boxes = cached_zone_boxes(cur, grid, KEY if group in KEY else [*KEY, group])
    side = max(grid.tile_size, block_levels(boxes)[0])

    def touched(low: str, high: str):
        return F.explode(F.sequence(F.floor(F.col(low) / side), F.floor(F.col(high) / side)))
    near = boxes.select(group, "v_min", "v_max", touched("u_min", "u_max").alias("_bx")).select(
        group, "_bx", touched("v_min", "v_max").alias("_by")).distinct()
    dealt = pixels.select("*", F.floor(F.col("px") / side).alias("_bx"), F.floor(F.col("py") / side).alias("_by"))
    return dealt.join(stored(near, "near"), ["_bx", "_by"]).join(chosen, [group, "image_id"]).drop("_bx", "_by")


def with_selection(cur: DataFrame, chosen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The zones of `cur` whose set chose images, with `selection`, and the images of each selection.

    Sets that chose the same images share a selection. What is worked out for each selection exists once,
    however many sets ask for it.
    """
    images = F.to_json(F.sort_array(F.collect_set("image_id")))
    picked = stored(chosen.join(chosen.groupBy("zone_set").agg(F.md5(images).alias("selection")), "zone_set"), "selections")
    zones = stored(cur.join(picked.select("zone_set", "selection").distinct(), "zone_set"), "zones")
    return zones, stored(picked.select("selection", "image_id").distinct(), "selections")


def require_every_set(sets: DataFrame, chosen: DataFrame, what: str) -> None:
    missing = sets.select("zone_set").distinct().join(chosen.select("zone_set").distinct(), "zone_set",
                                                      "left_anti").limit(5).collect()
    if missing:
        raise ValueError(f"no {what} matches zone set(s) {[r.zone_set for r in missing]}")


def set_params_with_bounds(cur: DataFrame, params: DataFrame) -> DataFrame:
    return params.join(zone_set_bounds(cur).drop("n_zones"), "zone_set")


def zonal_means(cur: DataFrame, grid, cells: DataFrame, columns: list[str], shared: list[str] | None = None,
                key: list[str] | None = None) -> DataFrame:
    """Per zone the coverage-weighted mean of each column over the cells where it isn't null.

    ``key`` is KEY with the columns of ``shared`` that it lacks.
    """
    parts = cells.select(*(shared or []), "px", "py", *columns,
                         *(F.when(F.col(c).isNotNull(), 1.0).alias(f"{c}_w") for c in columns))
    sums = zonal_sums(cur, grid, key or KEY, parts, [*columns, *(f"{c}_w" for c in columns)], shared)
    return sums.select(*KEY, *(F.try_divide(F.col(c), F.col(f"{c}_w")).alias(c) for c in columns))


# --------------------------------------------------------------------------
# Temperature
# --------------------------------------------------------------------------

def thermal_selection(cur: DataFrame, scenes: DataFrame, params: DataFrame) -> DataFrame:
    """zone_set, image_id of the scenes that each set uses, stored as metrics read them several times."""
    return stored(R.thermal_scenes_for_sets(set_params_with_bounds(cur, params), scenes), "scenes")


def thermal_composite(thermal: DataFrame, chosen: DataFrame, grid=None, window=None) -> DataFrame:
    """Per zone set and cell: mean clear st_b10 over its scenes, in degC, and n_obs."""
    pix = R.clear_thermal(thermal)
    if grid is not None:
        pix = prune_to_window(pix, grid, window)
    return _celsius_composite(_semi_image_join(pix.select("image_id", "px", "py", "st_b10"), chosen), "zone_set")


def _celsius_composite(pixels: DataFrame, group: str) -> DataFrame:
    comp = R.composite_mean(pixels, [group], "st_b10")
    return comp.select(group, "px", "py", "n_obs", R.to_celsius(F.col("st_b10")).alias("temperature_c"))


def temperature_for_sets(cur: DataFrame, scenes: DataFrame, thermal: DataFrame, grid, params: DataFrame,
                         fail_when_empty: bool = True, chosen: DataFrame | None = None) -> DataFrame:
    """temperature_c per zone for per-set (year, season) parameters.

    ``chosen`` may pass the `thermal_selection` already made for the same zones and parameters.
    """
    chosen = thermal_selection(cur, scenes, params) if chosen is None else chosen
    if fail_when_empty:
        require_every_set(params, chosen, "mission-9 thermal scene")
    zones, images = with_selection(cur, chosen)
    key = [*KEY, "selection"]
    pix = prune_to_window(R.clear_thermal(thermal), grid, grid_window(zones, grid, key)).select("image_id", "px", "py", "st_b10")
    comp = _celsius_composite(pixels_of_sets(pix, zones, grid, images, "selection"), "selection")
    return zone_rows(cur).join(zonal_means(zones, grid, comp, ["temperature_c"], ["selection"], key), KEY, "left")


def temperature_by_zone(cur: DataFrame, scenes: DataFrame, thermal: DataFrame, grid, *,
                        year: int, season: str) -> DataFrame:
    check_temperature_params(year, season)
    out = temperature_for_sets(cur, scenes, thermal, grid, with_params(cur, year=year, season=season))
    return out.orderBy("zone_set", "zone_pos")


def season_composite(scenes: DataFrame, thermal: DataFrame, year: int, season: str) -> DataFrame:
    """px, py, temperature_c: mean clear temperature of each cell over all mission-9 scenes of a season."""
    fitting = (F.col("season") == season) & (F.col("season_year") == year) & F.col("in_window")
    chosen = R.thermal_catalog(scenes).where(fitting).select("image_id", F.lit("all").alias("zone_set"))
    return thermal_composite(thermal, chosen).select("px", "py", "temperature_c")


def heat_islands(cur: DataFrame, scenes: DataFrame, thermal: DataFrame, grid, built: DataFrame, built_grid, *,
                 year: int, season: str, built_year: int, urban_m2: float = 2000.0) -> DataFrame:
    """Mean temperature of each zone's built-up and open ground, and the difference.

    A thermal cell is built-up where the built-surface cell under its centre holds at least `urban_m2`,
    and left out where that has no value.
    """
    check_temperature_params(year, season)
    check_built_year(built_year)
    cells = season_composite(scenes, prune_to_window(thermal, grid, grid_window(cur, grid)), year, season)
    surface = R.built_stack(valid_built(built), [built_year]).select(F.col("px").alias("bx"), F.col("py").alias("by"), F.col(f"built_{built_year}").alias("m2"))
    cells = R.with_cell_under(cells, grid, built_grid, "bx", "by").join(surface, ["bx", "by"])
    kinds = cells.select("px", "py", F.when(F.col("m2") >= urban_m2, F.col("temperature_c")).alias("built_c"),
                         F.when(F.col("m2") < urban_m2, F.col("temperature_c")).alias("open_c"))
    means = zonal_means(cur, grid, kinds, ["built_c", "open_c"])
    return zone_rows(cur).join(means, KEY, "left").select(
        *KEY, "zone_pos", "built_c", "open_c", (F.col("built_c") - F.col("open_c")).alias("difference_c"))


# --------------------------------------------------------------------------
# Tree coverage
# --------------------------------------------------------------------------

def canopy_cells_for_sets(cur: DataFrame, scenes: DataFrame, canopy: DataFrame, grid,
                          fail_when_empty: bool = True) -> DataFrame:
    """Per zone set and canopy cell: merged height and ground area of the cell."""
    bounds = zone_set_bounds(cur).drop("n_zones")
    chosen = R.canopy_images_for_sets(bounds, scenes)
    if fail_when_empty:
        require_every_set(bounds, chosen, "canopy image")
    pix = near_zones(canopy, cur, grid).select("image_id", "px", "py", "height_m")
    merged = R.canopy_max(pixels_of_sets(pix, cur, grid, chosen), ["zone_set"])
    return merged.withColumn("area_m2", R.mercator_cell_area(grid, F.col("px"), F.col("py")))


def tree_coverage_for_sets(cur: DataFrame, scenes: DataFrame, canopy: DataFrame, grid,
                           params: DataFrame, fail_when_empty: bool = True) -> DataFrame:
    """tree_coverage_m2 per zone for a per-set min_tree_height."""
    cells = canopy_cells_for_sets(cur, scenes, canopy, grid, fail_when_empty)
    cells = cells.join(params.select("zone_set", "min_tree_height"), "zone_set").where("height_m >= min_tree_height")
    sums = zonal_sums(cur, grid, KEY, cells, ["area_m2"], ["zone_set"])
    return zone_rows(cur).join(sums, KEY, "left").select(
        *KEY, "zone_pos", F.coalesce("area_m2", F.lit(0.0)).alias("tree_coverage_m2"))


def tree_coverage_by_zone(cur: DataFrame, scenes: DataFrame, canopy: DataFrame, grid, *,
                          min_tree_height: int) -> DataFrame:
    check_min_tree_height(min_tree_height)
    out = tree_coverage_for_sets(cur, scenes, canopy, grid, with_params(cur, min_tree_height=min_tree_height))
    return out.orderBy("zone_set", "zone_pos")


def tree_coverage_of_survey(cur: DataFrame, survey: DataFrame, grid, *, min_tree_height: int) -> DataFrame:
    """tree_coverage_m2 per zone from images that all take part, most of which may lie far from every zone."""
    check_min_tree_height(min_tree_height)
    cells = R.canopy_max(near_zones(survey, cur, grid), []).where(F.col("height_m") >= min_tree_height)
    sums = zonal_sums(cur, grid, KEY, cells.select("px", "py", R.mercator_cell_area(grid, F.col("px"), F.col("py")).alias("area_m2")), ["area_m2"])
    return zone_rows(cur).join(sums, KEY, "left").select(
        *KEY, "zone_pos", F.coalesce("area_m2", F.lit(0.0)).alias("tree_coverage_m2")).orderBy("zone_set", "zone_pos")


def tree_coverage_by_threshold(cur: DataFrame, scenes: DataFrame, canopy: DataFrame, grid,
                               thresholds=range(0, 41)) -> DataFrame:
    """Coverage for many thresholds with a single coverage join."""
    thresholds = list(thresholds)
    cells = canopy_cells_for_sets(cur, scenes, canopy, grid)
    reached = [F.when(F.col("height_m") >= t, F.col("area_m2")).otherwise(0.0).alias(f"v{i}") for i, t in enumerate(thresholds)]
    names = [f"v{i}" for i in range(len(thresholds))]
    sums = zonal_sums(cur, grid, KEY, cells.select("zone_set", "px", "py", *reached), names, ["zone_set"])
    agg = sums.select(*KEY, F.array(*names).alias("v"))
    base = zone_rows(cur).join(agg, KEY, "left")
    out = base.select(*KEY, F.posexplode(F.coalesce(F.col("v"), F.array(*[F.lit(0.0)] * len(thresholds))))
                      .alias("i", "tree_coverage_m2"))
    t0 = thresholds[0]
    step = thresholds[1] - thresholds[0] if len(thresholds) > 1 else 1
    return out.select(*KEY, (F.lit(t0) + F.col("i") * F.lit(step)).cast("int").alias("min_tree_height"),
                      "tree_coverage_m2")


#: Canopy cells around a zone that may lie in a thermal cell at its outline.
CANOPY_MARGIN = 512


def tree_cooling(cur: DataFrame, scenes: DataFrame, thermal: DataFrame, grid, canopy: DataFrame, canopy_grid, *,
                 year: int, season: str, min_tree_height: int) -> DataFrame:
    """Per zone the change of surface temperature from bare to fully covered ground, by weighted least squares.

    A thermal cell's tree share is that of the canopy cells whose centres it holds. It weighs as much as
    these cells and the zone's part of it. The slope is null where all shares are equal.
    """
    check_temperature_params(year, season)
    check_min_tree_height(min_tree_height)
    tall = R.valid_height(F.col("height_m")) & (F.col("height_m") >= min_tree_height)
    trees = near_zones(canopy, cur, canopy_grid, CANOPY_MARGIN).groupBy("px", "py").agg(F.max(F.when(tall, 1).otherwise(0)).alias("tall"))
    trees = R.with_cell_under(trees, canopy_grid, grid, "tx", "ty").groupBy(F.col("tx").alias("px"), F.col("ty").alias("py")).agg(
        F.count("*").alias("n"), F.avg("tall").alias("share"))
    heat = season_composite(scenes, prune_to_window(thermal, grid, grid_window(cur, grid)), year, season)
    cells = weighted_pixels(cur, grid, KEY, heat.join(trees, ["px", "py"]), ["temperature_c", "share", "n"])
    cells = stored(cells.select(*KEY, "temperature_c", "share", (F.col("w") * F.col("n")).alias("weight")), "weighted")

    def mean(column: str):
        return (F.sum(F.col("weight") * F.col(column)) / F.sum("weight")).alias(f"mean_{column}")
    means = cells.groupBy(*KEY).agg(F.count("*").alias("n_cells"), mean("share"), mean("temperature_c"),
                                    (F.min("share") < F.max("share")).alias("varied"))
    # Sums around the means keep their digits where shares hardly differ.
    share, heat_off = F.col("share") - F.col("mean_share"), F.col("temperature_c") - F.col("mean_temperature_c")
    slope = F.sum(F.col("weight") * share * heat_off) / F.sum(F.col("weight") * share * share)
    slopes = cells.join(means.where("varied"), KEY).groupBy(*KEY).agg(slope.alias("slope_c"))
    return zone_rows(cur).join(means, KEY, "left").join(slopes, KEY, "left").select(
        *KEY, "zone_pos", F.coalesce("n_cells", F.lit(0).cast("long")).alias("n_cells"), "slope_c")


# --------------------------------------------------------------------------
# Built-up surface
# --------------------------------------------------------------------------

def valid_built(built: DataFrame) -> DataFrame:
    return built.where(F.col("built_surface").isNotNull() & ~F.isnan("built_surface"))


def built_sums_for_sets(cur: DataFrame, built: DataFrame, grid, epochs=R.EPOCHS) -> DataFrame:
    """Per zone: ``built_YYYY`` = sum(w * built_surface) for each epoch (null if no value)."""
    stack = R.built_stack(prune_to_window(valid_built(built), grid, grid_window(cur, grid)), epochs)
    cols = [f"built_{e}" for e in epochs]
    return zone_rows(cur).join(zonal_sums(cur, grid, KEY, stack, cols), KEY, "left")


def urbanized_area_for_sets(cur: DataFrame, built: DataFrame, grid, params: DataFrame) -> DataFrame:
    """urbanized_area_m2 per zone for a per-set epoch (one stacked pass over the epochs used)."""
    years = sorted({r.year for r in params.select("year").distinct().collect()})
    sums = built_sums_for_sets(cur, built, grid, years)
    pick = F.coalesce(*[F.when(F.col("year") == y, F.col(f"built_{y}")) for y in years]) if years else F.lit(None)
    return sums.join(params.select("zone_set", "year"), "zone_set").select(
        *KEY, "zone_pos", pick.cast("double").alias("urbanized_area_m2"))


def urbanized_area_by_zone(cur: DataFrame, built: DataFrame, grid, *, year: int) -> DataFrame:
    check_built_year(year)
    e = [year]
    sums = built_sums_for_sets(cur, built, grid, e)
    return sums.select(*KEY, "zone_pos", F.col(f"built_{year}").alias("urbanized_area_m2")).orderBy(
        "zone_set", "zone_pos")


def zonal_built_by_epoch(cur: DataFrame, built: DataFrame, grid) -> DataFrame:
    sums = built_sums_for_sets(cur, built, grid)
    stacked = F.array(*[F.struct(F.lit(e).alias("epoch"), F.col(f"built_{e}").alias("built_m2"))
                        for e in R.EPOCHS])
    return sums.select(*KEY, F.explode(stacked).alias("s")).select(*KEY, "s.epoch", "s.built_m2")


def urbanization_timeline(cur: DataFrame, built: DataFrame, grid) -> DataFrame:
    by_epoch = zonal_built_by_epoch(cur, built, grid)
    areas = zone_areas(cur).select(*KEY, "area_m2")
    share = F.when(F.col("area_m2") > 0, F.try_divide(F.col("built_m2"), F.col("area_m2")))
    return by_epoch.join(areas, KEY).select(
        *KEY, "epoch", "built_m2", "area_m2", share.alias("built_share"),
        (share >= F.lit(URBAN_FRACTION)).alias("reached"))


def urbanization_year_for_sets(cur: DataFrame, built: DataFrame, grid, sums: DataFrame | None = None) -> DataFrame:
    """First epoch whose built-up sum reaches 20% of the zone's ellipsoidal area.

    ``sums`` may pass the per-epoch sums already computed for the same zones.
    """
    sums = built_sums_for_sets(cur, built, grid) if sums is None else sums
    areas = zone_areas(cur).select(*KEY, "area_m2")
    j = sums.join(areas, KEY, "left")
    thr = F.col("area_m2") * F.lit(URBAN_FRACTION)
    first = F.least(*[F.when(F.col(f"built_{e}") >= thr, F.lit(e)) for e in R.EPOCHS])
    year = F.when(F.col("area_m2") > 0, first).cast("int")
    return j.select(*KEY, "zone_pos", year.alias("urbanization_year"))


def require_epochs(df: DataFrame, column: str) -> DataFrame:
    """`df`, failing on a row whose value is neither null nor a supported epoch."""
    v = F.col(column)
    wrong = F.raise_error(F.concat(F.lit(f"{column} is no supported epoch: "), v.cast("string"))).cast("int")
    return df.withColumn(column, F.when(v.isNull() | v.isin(*R.EPOCHS), v).otherwise(wrong))


def urbanization_year_by_zone(cur: DataFrame, built: DataFrame, grid) -> DataFrame:
    out = urbanization_year_for_sets(cur, built, grid)
    return out.orderBy("zone_set", "zone_pos")
