"""Residents and the ground around them: people per raster cell, trees and heat near census blocks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import crs as C
from tessera.functions.geodesy import MEAN_EARTH_RADIUS_M, WGS84_A
from tessera.operators import raster as R
from tessera.operators.neighbours import nearest_place, pairs_within
from tessera.operators.tables_io import stored

#: Built surface of a whole 100 m cell.
FULL_CELL_M2 = 10_000.0
#: Canopy cells of a row that share one number, a bit for each.
BITS = 64
#: Cells along a side of the squares through which blocks find the trees around them, a multiple of BITS.
TILE = 512


def population_grid(census: DataFrame, built: DataFrame, grid, year: int) -> DataFrame:
    """px, py, n_blocks, population: the people of census blocks spread over built-up cells.

    Every built-up cell belongs to the block nearest to its centre and gets a share of its people by
    built surface. A block without such cells puts all its people into the cell that holds its point.
    """
    surface = F.col("built_surface")
    cells = built.where((F.col("epoch") == year) & (surface > 0) & (surface <= FULL_CELL_M2)).groupBy("px", "py").agg(F.max(surface).alias("surface"))
    lon, lat = R.cell_centre_lonlat(grid, F.col("px"), F.col("py"))
    cells = nearest_place(cells.select("*", lon.alias("lon"), lat.alias("lat")), ["px", "py"], census.select(F.col("block_id").alias("place"), "lon", "lat"))
    held = cells.groupBy(F.col("place").alias("block_id")).agg(F.sum("surface").alias("held"))
    blocks = stored(census.select("block_id", "lon", "lat", "pobtot").join(held, "block_id", "left"), "blocks")
    spread = cells.select("px", "py", "surface", F.col("place").alias("block_id")).join(blocks.where("held is not null"), "block_id").select(
        "px", "py", (F.col("pobtot") * F.col("surface") / F.col("held")).alias("people"))
    point = {"x": F.col("lon"), "y": F.col("lat"), "crs": F.lit("EPSG:4326")}
    alone = C.apply_to_columns(blocks.where("held is null"), C.transform_stages(grid.crs), point, {"x": "_x", "y": "_y"}, prefix="_own_").select(
        F.floor((F.col("_x") - F.lit(grid.x0)) / F.lit(grid.dx)).alias("px"), F.floor((F.col("_y") - F.lit(grid.y0)) / F.lit(grid.dy)).alias("py"),
        F.col("pobtot").cast("double").alias("people"))
    return spread.unionByName(alone).groupBy("px", "py").agg(F.count("*").alias("n_blocks"), F.sum("people").alias("population"))


def _shift(function: str, value: Column, bits: Column) -> Column:
    return F.call_function(function, value, bits.cast("int"))


def trees_around(blocks: DataFrame, canopy: DataFrame, grid, radius_m: float, min_tree_height: int) -> DataFrame:
    """block_id, tree_m2: ground area of tall canopy cells whose centres lie within `radius_m` of each block's point.

    On a Mercator grid a row of cells has one latitude, so a circle is a run of cells in each row and
    all cells of a row are equally large. Tall cells are kept as bits, 64 of a row in one number, and
    a run counts the bits it covers: far fewer rows meet than there are cells around the blocks.
    """
    if grid.crs != "EPSG:3857":
        raise ValueError(f"canopy must lie on a Mercator grid, not {grid.crs}")
    seg = F.floor(F.col("px") / BITS)
    tall = canopy.where(R.valid_height(F.col("height_m")) & (F.col("height_m") >= min_tree_height))
    bits = tall.groupBy("py", seg.alias("seg")).agg(F.bit_or(_shift("shiftleft", F.lit(1).cast("long"), F.col("px") - seg * BITS)).alias("bits"))
    _, row_phi = C.merc_inverse(F.lit(0.0), F.lit(grid.y0) + (F.col("py") + 0.5) * F.lit(grid.dy))
    bits = bits.select("*", F.floor(F.col("seg") * BITS / TILE).alias("tx"), F.floor(F.col("py") / TILE).alias("ty"), row_phi.alias("row_phi"),
                       R.mercator_cell_area(grid, F.lit(0), F.col("py")).alias("cell_m2"))

    angle, flattest = radius_m / MEAN_EARTH_RADIUS_M, math.radians(89.9)

    def row_at(phi: Column) -> Column:
        phi = F.greatest(F.least(phi, F.lit(flattest)), F.lit(-flattest))
        return (F.asinh(F.tan(phi)) * WGS84_A - grid.y0) / grid.dy - 0.5

    def column_at(lam: Column) -> Column:
        return (lam * WGS84_A - grid.x0) / grid.dx - 0.5

    def tiles(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(F.floor(first / TILE), F.floor(last / TILE)))
    at = blocks.select("block_id", F.radians("lon").alias("lam"), F.radians("lat").alias("phi"))
    ends = [row_at(F.col("phi") + side) for side in (angle, -angle)]
    widest = F.when(F.abs("phi") + angle < math.pi / 2, F.asin(F.least(math.sin(angle) / F.cos("phi"), F.lit(1.0)))).otherwise(math.pi)
    boxes = at.select("*", F.ceil(F.least(*ends)).alias("top"), F.floor(F.greatest(*ends)).alias("bottom"),
                      (F.floor(column_at(F.col("lam") - widest)) - 1).alias("left"), (F.ceil(column_at(F.col("lam") + widest)) + 1).alias("right"))
    # What reaches past longitude 180 goes on at the other end of the row.
    around = round(2 * math.pi * WGS84_A / grid.dx)
    west = math.ceil((-math.pi * WGS84_A - grid.x0) / grid.dx - 0.5)

    def turns(first: str, last: str) -> Column:
        return F.array_compact(F.array(F.lit(0), F.when(F.col(first) < west, around), F.when(F.col(last) >= west + around, -around)))
    boxes = boxes.where("top <= bottom").withColumn("turn", F.explode(turns("left", "right")))
    boxes = boxes.withColumn("ty", tiles(F.col("top"), F.col("bottom"))).withColumn("tx", tiles(F.col("left") + F.col("turn"), F.col("right") + F.col("turn")))
    # Only tiles travel: the rows of a circle come from the trees that lie in its tiles.
    met = boxes.hint("merge").join(bits, ["tx", "ty"]).where("py between top and bottom")
    room = (math.sin(angle / 2) ** 2 - F.pow(F.sin((F.col("row_phi") - F.col("phi")) / 2), 2)) / (F.cos("row_phi") * F.cos("phi"))
    met = met.withColumn("room", room).where("room >= 0").withColumn("half", 2 * F.asin(F.sqrt(F.least("room", F.lit(1.0)))))
    met = met.withColumns({"first": F.ceil(column_at(F.col("lam") - F.col("half"))), "last": F.floor(column_at(F.col("lam") + F.col("half")))})
    met = met.where(F.array_contains(turns("first", "last"), F.col("turn")))
    low = F.greatest(F.col("first") + F.col("turn") - F.col("seg") * BITS, F.lit(0))
    high = F.least(F.col("last") + F.col("turn") - F.col("seg") * BITS, F.lit(BITS - 1))
    mask = _shift("shiftleft", _shift("shiftrightunsigned", F.lit(-1).cast("long"), BITS - 1 - (high - low)), low)
    return met.where(low <= high).groupBy("block_id").agg(F.sum(F.bit_count(F.col("bits").bitwiseAND(mask)) * F.col("cell_m2")).alias("tree_m2"))


def shade_and_heat(census: DataFrame, canopy: DataFrame, canopy_grid, heat: DataFrame, heat_grid, *,
                   radius_m: float, min_tree_height: int) -> DataFrame:
    """Per block: the tree area within `radius_m` and the mean of the cells of `heat` (px, py, temperature_c) there."""
    trees = trees_around(census, canopy, canopy_grid, radius_m, min_tree_height)
    lon, lat = R.cell_centre_lonlat(heat_grid, F.col("px"), F.col("py"))
    places = census.select("block_id", F.col("lon").alias("place_lon"), F.col("lat").alias("place_lat"), F.lit(float(radius_m)).alias("reach"))
    warm = pairs_within(heat.select("temperature_c", lon.alias("lon"), lat.alias("lat")), places, [radius_m]).groupBy("block_id").agg(
        F.count("*").alias("n_cells"), F.avg("temperature_c").alias("temperature_c"))
    return census.select("block_id", "pobtot").join(trees, "block_id", "left").join(warm, "block_id", "left").select(
        "block_id", "pobtot", F.coalesce("tree_m2", F.lit(0.0)).alias("tree_m2"),
        F.coalesce("n_cells", F.lit(0).cast("long")).alias("n_cells"), "temperature_c")
