"""Raster operators on pixel tables: catalogue, scene selection, masks, composites.

A raster is a pixel DataFrame (one row per cell and image, one column per
band) plus its grid.  A masked pixel is a NULL band value or a missing row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import crs as C
from tessera.functions import geodesy as G
from tessera.functions import seasons as S
from tessera.operators.tables_io import stored

# Landsat Collection 2 surface temperature: degC = DN * scale + offset (149 K offset, in Celsius).
ST_SCALE = 0.00341802
ST_OFFSET_C = 149.0 - 273.15
# QA_PIXEL bits that mask a pixel: dilated cloud (1), cloud (3), cloud shadow (4).
QA_MASK_BITS = (1, 3, 4)
QA_MASK = sum(1 << b for b in QA_MASK_BITS)
QA_FILL_BIT = 0
# Supported built-surface epochs: 1975 to 2025 every five years.
EPOCHS = tuple(range(1975, 2030, 5))
THERMAL = "landsat_c2_l2"
CANOPY = "canopy_height"
BUILT = "ghsl_built_s"
# Buckets (degrees) used to join lon/lat boxes with footprints without a nested loop.
BOX_BUCKET_DEG = 1.0


def scene_catalog(scenes: DataFrame) -> DataFrame:
    """One row per image_id (catalogue copies collapse), with the UTC acquisition date."""
    return scenes.dropDuplicates(["image_id"]).withColumn("acquired_on", S.utc_date(F.col("acquired_at")))


def thermal_catalog(scenes: DataFrame, mission: int | None = 9) -> DataFrame:
    cat = scene_catalog(scenes).where((F.col("collection") == THERMAL) & F.col("acquired_at").isNotNull())
    if mission is not None:
        cat = cat.where(F.col("mission") == mission)
    d = F.col("acquired_on")
    return cat.select("image_id", "mission", "acquired_on", "ingested_at", "west", "south", "east", "north",
                      S.season_of(d).alias("season"), S.season_year_of(d).alias("season_year"),
                      S.in_window(d).alias("in_window"))


def _bucket_range(lo: Column, hi: Column) -> Column:
    b = F.lit(BOX_BUCKET_DEG)
    return F.sequence(F.floor(lo / b).cast("long"), F.floor(hi / b).cast("long"))


def boxes_meeting(boxes: DataFrame, box_key: list[str], footprints: DataFrame,
                  fp_key: list[str]) -> DataFrame:
    """Pairs (box, footprint) whose lon/lat rectangles meet (touching counts).

    Both sides are exploded to 1-degree buckets and equi-joined on the bucket,
    then the exact interval test is applied and duplicate pairs removed, so no
    nested-loop join is needed however many boxes and footprints there are.
    """
    bx = boxes.select(*box_key, F.col("west").alias("bw"), F.col("south").alias("bs"),
                      F.col("east").alias("be"), F.col("north").alias("bn"))
    bx = bx.withColumn("gx", F.explode(_bucket_range(F.col("bw"), F.col("be")))) \
           .withColumn("gy", F.explode(_bucket_range(F.col("bs"), F.col("bn"))))
    fp = footprints.select(*fp_key, F.col("west").alias("fw"), F.col("south").alias("fs"),
                           F.col("east").alias("fe"), F.col("north").alias("fn"))
    fp = fp.withColumn("gx", F.explode(_bucket_range(F.col("fw"), F.col("fe")))) \
           .withColumn("gy", F.explode(_bucket_range(F.col("fs"), F.col("fn"))))
    pairs = bx.join(fp, ["gx", "gy"]).where(
        (F.col("fw") <= F.col("be")) & (F.col("fe") >= F.col("bw")) &
        (F.col("fs") <= F.col("bn")) & (F.col("fn") >= F.col("bs")))
    return pairs.select(*box_key, *fp_key).dropDuplicates()


def thermal_scenes_for_sets(set_params: DataFrame, scenes: DataFrame) -> DataFrame:
    """Mission-9 scenes in each set's season window whose footprint meets its box.

    ``set_params``: zone_set, year, season, west, south, east, north.
    Returns zone_set, image_id.
    """
    cat = thermal_catalog(scenes, 9).where(F.col("in_window")).withColumnRenamed("season", "img_season")
    by_season = set_params.select("zone_set", "year", "season", "west", "south", "east", "north")
    meet = boxes_meeting(by_season, ["zone_set", "year", "season"], cat,
                         ["image_id", "season_year", "img_season"])
    return meet.where((F.col("season_year") == F.col("year")) & (F.col("img_season") == F.col("season"))) \
               .select("zone_set", "image_id")


def canopy_images_for_sets(set_bounds: DataFrame, scenes: DataFrame) -> DataFrame:
    """Canopy images whose footprint meets each set's box: zone_set, image_id."""
    cat = scene_catalog(scenes).where(F.col("collection") == CANOPY)
    return boxes_meeting(set_bounds.select("zone_set", "west", "south", "east", "north"),
                         ["zone_set"], cat, ["image_id"])


def clear_thermal(pixels: DataFrame) -> DataFrame:
    """Observations usable for temperature: band present, QA present, no mask bit set."""
    return pixels.where(F.col("st_b10").isNotNull() & F.col("qa_pixel").isNotNull() &
                        ((F.col("qa_pixel").bitwiseAND(F.lit(QA_MASK))) == 0))


def to_celsius(st: Column) -> Column:
    return st * F.lit(ST_SCALE) + F.lit(ST_OFFSET_C)


def composite_mean(obs: DataFrame, group: list[str], value: str, image_col: str = "image_id") -> DataFrame:
    """Per-cell mean over images of one band; an image counts once per cell.

    One shuffle: rows are hash-partitioned by (group, px, py); the per-image
    de-duplication and the mean both run in that partitioning.
    """
    keys = [*group, "px", "py"]
    dedup = obs.repartition(*[F.col(k) for k in keys]).groupBy(*keys, image_col).agg(
        F.max(value).alias(value))
    return dedup.groupBy(*keys).agg(F.avg(value).alias(value), F.count(F.lit(1)).alias("n_obs"))


def valid_height(h: Column) -> Column:
    return h.isNotNull() & ~F.isnan(h)


def canopy_max(pixels: DataFrame, group: list[str]) -> DataFrame:
    """Per-cell maximum of valid canopy heights (overlaps merge; repeats are harmless)."""
    return pixels.where(valid_height(F.col("height_m"))).groupBy(*group, "px", "py").agg(
        F.max("height_m").alias("height_m"))


def mercator_cell_area(grid, px: Column, py: Column) -> Column:
    """WGS84 area (m^2) of the lon/lat rectangle a Mercator grid cell maps to."""
    x1 = F.lit(grid.x0) + px * F.lit(grid.dx)
    x2 = F.lit(grid.x0) + (px + 1) * F.lit(grid.dx)
    y1 = F.lit(grid.y0) + py * F.lit(grid.dy)
    y2 = F.lit(grid.y0) + (py + 1) * F.lit(grid.dy)
    l1, p1 = C.merc_inverse(x1, y1)
    l2, p2 = C.merc_inverse(x2, y2)
    return G.lonlat_rect_area(l1, p1, l2, p2)


def cell_centre_lonlat(grid, px: Column, py: Column):
    """Longitude/latitude (degrees) of a cell centre."""
    x = F.lit(grid.x0) + (px + F.lit(0.5)) * F.lit(grid.dx)
    y = F.lit(grid.y0) + (py + F.lit(0.5)) * F.lit(grid.dy)
    lam, phi = C.to_lonlat_rad_static(x, y, grid.crs)
    return F.degrees(lam), F.degrees(phi)


def with_cell_under(cells: DataFrame, grid, other, column: str, row: str) -> DataFrame:
    """`cells` (px, py on `grid`) plus the `column` and `row` of the cell of `other` that holds each one's centre.

    The result is stored, as the planner would repeat the projection for every condition on it.
    """
    centre = {"x": F.lit(grid.x0) + (F.col("px") + F.lit(0.5)) * F.lit(grid.dx),
              "y": F.lit(grid.y0) + (F.col("py") + F.lit(0.5)) * F.lit(grid.dy), "crs": F.lit(grid.crs)}
    moved = C.apply_to_columns(cells, C.transform_stages(other.crs), centre, {"x": "_x", "y": "_y"}, prefix="_under_")
    return stored(moved.select(*cells.columns, F.floor((F.col("_x") - F.lit(other.x0)) / F.lit(other.dx)).alias(column),
                               F.floor((F.col("_y") - F.lit(other.y0)) / F.lit(other.dy)).alias(row)), "under")


def built_stack(built: DataFrame, epochs=EPOCHS) -> DataFrame:
    """Wide table: one row per cell, ``built_YYYY`` per epoch (copies collapse)."""
    b = built.where(F.col("epoch").isin(*epochs))
    return b.groupBy("px", "py").agg(*[
        F.max(F.when(F.col("epoch") == e, F.col("built_surface"))).alias(f"built_{e}") for e in epochs])


def grid_envelope(grid_geom_bounds) -> tuple:
    """Integer cell ranges (px0, px1, py0, py1) covering a (umin, umax, vmin, vmax) box."""
    umin, umax, vmin, vmax = grid_geom_bounds
    return (int(math.floor(umin)) - 1, int(math.ceil(umax)) + 1,
            int(math.floor(vmin)) - 1, int(math.ceil(vmax)) + 1)


#: Levels whose coarse cells lie within one tile of 256 cells, and the coarsest level of all.
TILE_LEVEL, TOP_LEVEL = 8, 12


def coarser(cells: DataFrame, levels, within: list[str]) -> DataFrame:
    """epoch, level, cx, cy, n_cells, built_m2 of `cells` (epoch, cx, cy, n_cells, built_m2) summed up by 2^level in each direction.

    `within` names columns by which `cells` are already dealt to tasks so that no coarse cell is torn apart.
    """
    each = cells.withColumn("level", F.explode(F.array(*map(F.lit, levels))))
    place = [F.call_function("shiftright", F.col(c), F.col("level")).alias(c) for c in ("cx", "cy")]
    return each.groupBy("epoch", *within, "level", *place).agg(F.sum("n_cells").alias("n_cells"), F.sum("built_m2").alias("built_m2")).drop(*within)
