"""Readers for the input tables, with declared schemas.

Every table is a Parquet dataset ``<root>/<name>.parquet``.  Reading with a
declared schema keeps plans stable, avoids schema inference passes over
large folders, and lets Catalyst push filters and column pruning into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))

SCHEMAS: dict[str, T.StructType] = {
    "grids": T.StructType([
        T.StructField("collection", T.StringType()), T.StructField("crs", T.StringType()),
        T.StructField("x0", T.DoubleType()), T.StructField("y0", T.DoubleType()),
        T.StructField("dx", T.DoubleType()), T.StructField("dy", T.DoubleType()),
        T.StructField("tile_size", T.IntegerType()), T.StructField("bands", T.StringType())]),
    "scenes": T.StructType([
        T.StructField("image_id", T.StringType()), T.StructField("collection", T.StringType()),
        T.StructField("mission", T.IntegerType()), T.StructField("wrs_path", T.IntegerType()),
        T.StructField("wrs_row", T.IntegerType()), T.StructField("acquired_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()), T.StructField("cloud_cover", T.DoubleType()),
        T.StructField("west", T.DoubleType()), T.StructField("south", T.DoubleType()),
        T.StructField("east", T.DoubleType()), T.StructField("north", T.DoubleType()),
        T.StructField("processing_level", T.StringType())]),
    "thermal_pixels": T.StructType([
        T.StructField("image_id", T.StringType()), T.StructField("acquired_on", T.DateType()),
        T.StructField("tile_x", T.IntegerType()), T.StructField("tile_y", T.IntegerType()),
        T.StructField("px", T.LongType()), T.StructField("py", T.LongType()),
        T.StructField("st_b10", T.IntegerType()), T.StructField("st_qa", T.IntegerType()),
        T.StructField("sr_b4", T.IntegerType()), T.StructField("sr_b5", T.IntegerType()),
        T.StructField("qa_pixel", T.IntegerType()), T.StructField("qa_radsat", T.IntegerType())]),
    "canopy_pixels": T.StructType([
        T.StructField("image_id", T.StringType()),
        T.StructField("tile_x", T.IntegerType()), T.StructField("tile_y", T.IntegerType()),
        T.StructField("px", T.LongType()), T.StructField("py", T.LongType()),
        T.StructField("height_m", T.DoubleType())]),
    "built_surface": T.StructType([
        T.StructField("epoch", T.IntegerType()),
        T.StructField("tile_x", T.IntegerType()), T.StructField("tile_y", T.IntegerType()),
        T.StructField("px", T.LongType()), T.StructField("py", T.LongType()),
        T.StructField("built_surface", T.DoubleType())]),
    "zones": T.StructType([
        T.StructField("zone_set", T.StringType()), T.StructField("zone_id", T.StringType()),
        T.StructField("zone_pos", T.LongType()), T.StructField("crs", T.StringType()),
        T.StructField("geom_type", T.StringType()), T.StructField("properties", T.StringType()),
        T.StructField("geometry", GEOMETRY), T.StructField("received_at", T.TimestampType())]),
    "metric_requests": T.StructType([
        T.StructField("request_id", T.StringType()), T.StructField("submitted_at", T.TimestampType()),
        T.StructField("client_id", T.StringType()), T.StructField("metric", T.StringType()),
        T.StructField("parameters", T.StringType()), T.StructField("location", T.StringType())]),
    "sites": T.StructType([
        T.StructField("site_id", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("activity_code", T.StringType()), T.StructField("per_ocu", T.StringType()),
        T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType())]),
    "parks": T.StructType([
        T.StructField("park_id", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("area_m2", T.DoubleType()), T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType())]),
    "census_blocks": T.StructType([
        T.StructField("block_id", T.StringType()), T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()), T.StructField("pobtot", T.IntegerType()),
        T.StructField("p_0a2", T.IntegerType()), T.StructField("p_3a5", T.IntegerType()),
        T.StructField("p_6a11", T.IntegerType()), T.StructField("p_12a14", T.IntegerType()),
        T.StructField("p_15a17", T.IntegerType()), T.StructField("p_18a24", T.IntegerType()),
        T.StructField("pob15_64", T.IntegerType())]),
}

SCHEMAS["canopy_survey"] = SCHEMAS["canopy_pixels"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def grid(self, collection: str) -> "Grid":
        return Grid.from_table(self.grids, collection)


class Grid:
    """A raster grid: CRS, origin, cell size and tile size.

    Cell ``(px, py)`` spans ``x0 + px*dx .. x0 + (px+1)*dx`` and likewise in y.
    Grid metadata is a handful of numbers, so it is read to the driver.
    """

    def __init__(self, collection: str, crs: str, x0: float, y0: float, dx: float, dy: float,
                 tile_size: int = 256):
        self.collection = collection
        self.crs = crs.strip().upper()
        self.x0, self.y0, self.dx, self.dy = float(x0), float(y0), float(dx), float(dy)
        self.tile_size = int(tile_size)

    @classmethod
    def from_table(cls, grids: DataFrame, collection: str) -> "Grid":
        rows = grids.where(grids.collection == collection).limit(2).collect()
        if len(rows) != 1:
            raise ValueError(f"grid {collection!r} is not defined exactly once")
        r = rows[0]
        return cls(r.collection, r.crs, r.x0, r.y0, r.dx, r.dy, r.tile_size or 256)

    @property
    def cell_area(self) -> float:
        return abs(self.dx * self.dy)

    def __repr__(self) -> str:
        return (f"Grid({self.collection!r}, {self.crs!r}, x0={self.x0}, y0={self.y0}, "
                f"dx={self.dx}, dy={self.dy}, tile_size={self.tile_size})")
