"""Scene catalogue, ingestion of pixel tables and data-quality checks.

The catalogue is small next to the pixel tables; where the two meet, Spark
chooses the join by the sizes it measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import seasons as S
from tessera.operators import raster as R
from tessera.operators import zones as Z
from tessera.plans import metrics as M
from tessera.session import least_tasks
from tessera.sources.tables import Tables

CATALOG_COLUMNS = ["image_id", "collection", "mission", "wrs_path", "wrs_row", "acquired_at", "acquired_on",
                   "ingested_at", "cloud_cover", "west", "south", "east", "north", "processing_level"]
THERMAL_COLUMNS = ["image_id", "acquired_on", "tile_x", "tile_y", "px", "py", "st_b10", "st_qa", "sr_b4",
                   "sr_b5", "qa_pixel", "qa_radsat"]
CANOPY_COLUMNS = ["image_id", "tile_x", "tile_y", "px", "py", "height_m"]
BUILT_COLUMNS = ["epoch", "tile_x", "tile_y", "px", "py", "built_surface"]
MAX_BUILT_M2 = 10000.0


# --------------------------------------------------------------------------
# Scene catalogue
# --------------------------------------------------------------------------

def catalog_reason(c=F.col) -> F.Column:
    return (F.when(c("west") > c("east"), F.lit("west_after_east"))
            .when(c("south") > c("north"), F.lit("south_after_north"))
            .when((c("collection") == R.THERMAL) & c("acquired_at").isNull(), F.lit("missing_acquired_at"))
            .when((c("collection") == R.THERMAL) & c("mission").isNull(), F.lit("missing_mission")))


def clean_catalog(scenes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) catalogue rows, one per image_id."""
    cat = R.scene_catalog(scenes).withColumn("reason", catalog_reason())
    accepted = cat.where(F.col("reason").isNull()).select(*CATALOG_COLUMNS)
    quarantined = cat.where(F.col("reason").isNotNull()).select(*CATALOG_COLUMNS, "reason")
    return accepted, quarantined


def ingest_scene_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Clean catalogue: one row per image, with the UTC acquisition date."""
    return clean_catalog(Tables(spark, root).scenes)[0]


def scene_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Season, season year and window membership of every thermal scene."""
    cat = R.thermal_catalog(Tables(spark, root).scenes, mission=None)
    return cat.select("image_id", "mission", "acquired_on", "season", "season_year", "in_window")


def late_scenes(spark: SparkSession, root: str) -> DataFrame:
    """Thermal scenes ingested after their season window closed."""
    return late_of(Tables(spark, root).scenes)


def late_of(scenes: DataFrame) -> DataFrame:
    """`late_scenes` of a scene catalogue; days count from the UTC midnight on which the window closes."""
    cat = R.thermal_catalog(scenes, mission=None).where(F.col("in_window"))
    end = F.timestamp_seconds(F.unix_date(S.window_end(F.col("season_year"), F.col("season"))) * 86_400)
    late = cat.withColumn("window_end", end).where(F.col("ingested_at") >= F.col("window_end"))
    days = F.floor((F.unix_micros("ingested_at") - F.unix_micros("window_end")) / F.lit(86_400_000_000))
    return late.select("image_id", "mission", "season", "season_year", "ingested_at",
                       days.cast("int").alias("days_late"))


def scenes_for_zone_set(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogued image whose footprint meets a zone set's lon/lat box."""
    t = Tables(spark, root)
    bounds = Z.zone_set_bounds(Z.current_zones(t.zones))
    cat = R.scene_catalog(t.scenes)
    return R.boxes_meeting(bounds, ["zone_set"], cat, ["image_id", "collection"])


def season_scene_counts(spark: SparkSession, root: str) -> DataFrame:
    """Usable mission-9 scenes per zone set, year and season (zeros listed)."""
    t = Tables(spark, root)
    bounds = Z.zone_set_bounds(Z.current_zones(t.zones)).drop("n_zones")
    combos = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(s).alias("season"))
                       for y in S.TEMPERATURE_YEARS for s in S.SEASONS])
    grid = bounds.select("zone_set", "west", "south", "east", "north", F.explode(combos).alias("c")) \
                 .select("zone_set", "c.year", "c.season", "west", "south", "east", "north")
    cat = R.thermal_catalog(t.scenes, 9).where(F.col("in_window")).withColumnRenamed("season", "img_season")
    meet = R.boxes_meeting(grid, ["zone_set", "year", "season"], cat, ["image_id", "season_year", "img_season"])
    hits = meet.where((F.col("season_year") == F.col("year")) & (F.col("img_season") == F.col("season")))
    counts = hits.groupBy("zone_set", "year", "season").agg(F.countDistinct("image_id").alias("n_scenes"))
    return grid.select("zone_set", "year", "season").join(counts, ["zone_set", "year", "season"], "left") \
               .select("zone_set", F.col("year").cast("int"), "season",
                       F.coalesce("n_scenes", F.lit(0)).cast("long").alias("n_scenes"))


# --------------------------------------------------------------------------
# Pixel ingestion
# --------------------------------------------------------------------------

def _tile_ok(tile_size: int):
    t = F.lit(tile_size)
    return (F.col("tile_x") == F.floor(F.col("px") / t)) & (F.col("tile_y") == F.floor(F.col("py") / t))


def split_thermal(thermal: DataFrame, scenes: DataFrame, tile_size: int = 256):
    """(accepted, quarantined) thermal pixel rows; identical copies count once."""
    accepted_cat, _ = clean_catalog(scenes)
    cat = accepted_cat.where(F.col("collection") == R.THERMAL).select(
        "image_id", F.col("acquired_on").alias("scene_on"))
    rows = thermal.dropDuplicates(["image_id", "px", "py"])
    j = rows.join(cat, "image_id", "left")
    reason = (F.when(F.col("scene_on").isNull(), F.lit("unknown_image"))
              .when(F.col("acquired_on") != F.col("scene_on"), F.lit("date_mismatch"))
              .when(~_tile_ok(tile_size), F.lit("bad_tile")))
    j = j.withColumn("reason", reason)
    return (j.where(F.col("reason").isNull()).select(*THERMAL_COLUMNS),
            j.where(F.col("reason").isNotNull()).select(*THERMAL_COLUMNS, "reason"))


def ingest_thermal_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Validated thermal pixels, one row per (image_id, px, py)."""
    t = Tables(spark, root)
    return split_thermal(t.thermal_pixels, t.scenes, t.grid(R.THERMAL).tile_size)[0]


def split_canopy(canopy: DataFrame, scenes: DataFrame, tile_size: int = 256):
    accepted_cat, _ = clean_catalog(scenes)
    cat = accepted_cat.where(F.col("collection") == R.CANOPY).select("image_id", F.lit(True).alias("known"))
    rows = canopy.dropDuplicates(["image_id", "px", "py"])
    j = rows.join(cat, "image_id", "left")
    reason = (F.when(F.col("known").isNull(), F.lit("unknown_image"))
              .when(~_tile_ok(tile_size), F.lit("bad_tile")))
    j = j.withColumn("reason", reason).withColumn(
        "height_m", F.when(F.isnan("height_m"), F.lit(None).cast("double")).otherwise(F.col("height_m")))
    return (j.where(F.col("reason").isNull()).select(*CANOPY_COLUMNS),
            j.where(F.col("reason").isNotNull()).select(*CANOPY_COLUMNS, "reason"))


def ingest_canopy_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Validated canopy heights, NaN turned into null, one row per (image_id, px, py)."""
    t = Tables(spark, root)
    return split_canopy(t.canopy_pixels, t.scenes, t.grid(R.CANOPY).tile_size)[0]


def split_built(built: DataFrame, tile_size: int = 256):
    rows = built.dropDuplicates(["epoch", "px", "py"])
    v = F.col("built_surface")
    bad_value = v.isNotNull() & (F.isnan(v) | (v < 0) | (v > MAX_BUILT_M2))
    reason = (F.when(~F.col("epoch").isin(*R.EPOCHS), F.lit("unsupported_epoch"))
              .when(~_tile_ok(tile_size), F.lit("bad_tile"))
              .when(bad_value, F.lit("bad_value")))
    j = rows.withColumn("reason", reason)
    return (j.where(F.col("reason").isNull()).select(*BUILT_COLUMNS),
            j.where(F.col("reason").isNotNull()).select(*BUILT_COLUMNS, "reason"))


def ingest_built_surface(spark: SparkSession, root: str) -> DataFrame:
    """Validated built-surface cells, one row per (epoch, px, py)."""
    t = Tables(spark, root)
    return split_built(t.built_surface, t.grid(R.BUILT).tile_size)[0]


# --------------------------------------------------------------------------
# Checks
# --------------------------------------------------------------------------

def check_pixel_scene_ids(spark: SparkSession, root: str) -> DataFrame:
    """Image ids that disagree between the pixel tables and the catalogue."""
    t = Tables(spark, root)
    per_image = (t.thermal_pixels.groupBy("image_id").agg(F.count(F.lit(1)).alias("n_rows"))
                 .withColumn("table", F.lit(R.THERMAL))
                 .unionByName(t.canopy_pixels.groupBy("image_id").agg(F.count(F.lit(1)).alias("n_rows"))
                              .withColumn("table", F.lit(R.CANOPY))))
    cat_rows = t.scenes.groupBy("image_id").agg(F.count(F.lit(1)).alias("n_cat"),
                                                F.first("collection").alias("collection"))
    unknown = per_image.join(cat_rows.select("image_id"), "image_id", "left_anti") \
                       .groupBy("image_id").agg(F.sum("n_rows").alias("n_rows")) \
                       .select("image_id", F.lit("unknown_image").alias("problem"), "n_rows")
    no_pixels = cat_rows.join(per_image.select("image_id", F.col("table").alias("collection")),
                              ["image_id", "collection"], "left_anti") \
                        .select("image_id", F.lit("no_pixels").alias("problem"), F.lit(0).cast("long").alias("n_rows"))
    repeated = cat_rows.where(F.col("n_cat") > 1).select(
        "image_id", F.lit("repeated_entry").alias("problem"), F.col("n_cat").alias("n_rows"))
    return unknown.unionByName(no_pixels).unionByName(repeated)


def check_built_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Built-surface rows of unsupported epochs or impossible values, counted per epoch."""
    b = Tables(spark, root).built_surface
    v = F.col("built_surface")
    bad_value = v.isNotNull() & (F.isnan(v) | (F.abs(v) == F.lit(float("inf"))) | (v < 0) | (v > MAX_BUILT_M2))
    flagged = b.select("epoch", F.explode(F.array(
        F.when(~F.col("epoch").isin(*R.EPOCHS), F.lit("unsupported_epoch")),
        F.when(bad_value, F.lit("bad_value")))).alias("problem")).where(F.col("problem").isNotNull())
    return flagged.groupBy("epoch", "problem").agg(F.count(F.lit(1)).alias("n_rows"))


#: Rows that one task takes while copies of pixels collapse.
TASK_ROWS = 500_000


def _dealt_by(rows: DataFrame, key: list[str]) -> DataFrame:
    """`rows` dealt to tasks by `key`: a larger table has more tasks, not larger ones."""
    return rows.repartition(max(least_tasks(rows.sparkSession), -(-rows.count() // TASK_ROWS)), *key)


def cloud_mask_share(spark: SparkSession, root: str) -> DataFrame:
    """Per scene: cells, fill, cloud-masked and usable pixels.

    Copies collapse per cell first (distributed by cell); the per-scene counts
    are then partial aggregates, so a scene holding a large share of the rows
    never lands in a single task.
    """
    key = ["image_id", "px", "py"]
    px = _dealt_by(Tables(spark, root).thermal_pixels.select(*key, "qa_pixel", "st_b10"), key)
    cells = px.groupBy(*key).agg(F.max("qa_pixel").alias("qa"), F.max("st_b10").alias("st"))
    qa = F.col("qa")
    fill = qa.isNotNull() & (qa.bitwiseAND(F.lit(1 << R.QA_FILL_BIT)) != 0)
    masked = qa.isNull() | (qa.bitwiseAND(F.lit(R.QA_MASK)) != 0)
    usable = F.col("st").isNotNull() & ~masked
    agg = cells.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sum(fill.cast("long")).alias("n_fill"),
        F.sum(masked.cast("long")).alias("n_masked"),
        F.sum(usable.cast("long")).alias("n_usable"))
    return agg.withColumn("usable_share", F.col("n_usable") / F.col("n_cells"))


def pixel_footprint_check(spark: SparkSession, root: str) -> DataFrame:
    """Scenes with pixel centres outside their catalogued lon/lat footprint."""
    t = Tables(spark, root)
    grid = t.grid(R.THERMAL)
    cat = R.scene_catalog(t.scenes).select("image_id", "west", "south", "east", "north")
    cells = t.thermal_pixels.select("image_id", "px", "py").dropDuplicates()
    j = cells.join(cat, "image_id")
    lon, lat = R.cell_centre_lonlat(grid, F.col("px"), F.col("py"))
    j = j.withColumn("lon", lon).withColumn("lat", lat)
    outside = ~(F.col("lon").between(F.col("west"), F.col("east")) &
                F.col("lat").between(F.col("south"), F.col("north")))
    agg = j.groupBy("image_id").agg(F.count(F.lit(1)).alias("n_cells"),
                                    F.sum(outside.cast("long")).alias("n_outside"))
    return agg.where(F.col("n_outside") > 0).select("image_id", "n_cells", "n_outside")


def canopy_overlap_conflicts(spark: SparkSession, root: str, min_gap: float = 2.0) -> DataFrame:
    """Cells where overlapping canopy images disagree by at least ``min_gap`` metres."""
    c = Tables(spark, root).canopy_pixels.where(R.valid_height(F.col("height_m")))
    per_image = c.groupBy("px", "py", "image_id").agg(F.max("height_m").alias("h"))
    agg = per_image.groupBy("px", "py").agg(F.count(F.lit(1)).alias("n_images"),
                                             F.min("h").alias("low"), F.max("h").alias("high"))
    return agg.where(F.col("n_images") >= 2).withColumn("gap", F.col("high") - F.col("low")) \
              .where(F.col("gap") >= F.lit(min_gap))


# --------------------------------------------------------------------------
# Raster products
# --------------------------------------------------------------------------

def thermal_clear_composite(spark: SparkSession, root: str, year: int = 2024, season: str = "winter") -> DataFrame:
    """Per-cell seasonal mean temperature of cloud-free mission-9 observations."""
    M.check_temperature_params(year, season)
    t = Tables(spark, root)
    grid = t.grid(R.THERMAL)
    cat = R.thermal_catalog(t.scenes, 9).where(
        F.col("in_window") & (F.col("season") == season) & (F.col("season_year") == year))
    chosen = cat.select("image_id", F.lit("all").alias("zone_set"))
    comp = M.thermal_composite(t.thermal_pixels, chosen)
    ts = F.lit(grid.tile_size)
    return comp.select("px", "py", F.floor(F.col("px") / ts).cast("int").alias("tile_x"),
                       F.floor(F.col("py") / ts).cast("int").alias("tile_y"), "n_obs", "temperature_c")


def canopy_max_composite(spark: SparkSession, root: str) -> DataFrame:
    """One merged canopy height per cell: the maximum over overlapping images."""
    c = Tables(spark, root).canopy_pixels
    valid = R.valid_height(F.col("height_m"))
    return c.groupBy("px", "py").agg(
        F.countDistinct("image_id").alias("n_images"),
        F.max(F.when(valid, F.col("height_m"))).alias("height_m"))


def canopy_cell_area(spark: SparkSession, root: str) -> DataFrame:
    """Ground area on the ellipsoid of every canopy cell present in the data."""
    t = Tables(spark, root)
    grid = t.grid(R.CANOPY)
    cells = t.canopy_pixels.select("px", "py").distinct()
    _, lat = R.cell_centre_lonlat(grid, F.col("px"), F.col("py"))
    return cells.select("px", "py", lat.alias("lat_centre"),
                        R.mercator_cell_area(grid, F.col("px"), F.col("py")).alias("area_m2"))


def built_epoch_stack(spark: SparkSession, root: str) -> DataFrame:
    """Built surface per cell with one column per supported epoch."""
    return R.built_stack(Tables(spark, root).built_surface)


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect, input tables as views under their names), used in tests
# --------------------------------------------------------------------------

_EPOCH_LIST = "1975, 1980, 1985, 1990, 1995, 2000, 2005, 2010, 2015, 2020, 2025"

CHECK_BUILT_EPOCHS_SQL = f"""
SELECT epoch, problem, count(*) AS n_rows FROM (
  SELECT epoch, 'unsupported_epoch' AS problem FROM built_surface WHERE epoch NOT IN ({_EPOCH_LIST})
  UNION ALL
  SELECT epoch, 'bad_value' FROM built_surface
  WHERE built_surface IS NOT NULL
    AND (isnan(built_surface) OR isinf(built_surface) OR built_surface < 0 OR built_surface > 10000))
GROUP BY epoch, problem
"""

BUILT_EPOCH_STACK_SQL = "SELECT px, py, " + ", ".join(
    f"max(CASE WHEN epoch = {e} THEN built_surface END) AS built_{e}" for e in R.EPOCHS) + f"""
FROM built_surface WHERE epoch IN ({_EPOCH_LIST}) GROUP BY px, py
"""

INGEST_BUILT_SURFACE_SQL = f"""
SELECT DISTINCT ON (epoch, px, py) epoch, tile_x, tile_y, px, py, built_surface FROM built_surface
WHERE epoch IN ({_EPOCH_LIST}) AND tile_x = floor(px / 256) AND tile_y = floor(py / 256)
  AND (built_surface IS NULL OR (NOT isnan(built_surface) AND built_surface BETWEEN 0 AND 10000))
"""

CANOPY_MAX_COMPOSITE_SQL = """
SELECT px, py, count(DISTINCT image_id) AS n_images,
       max(CASE WHEN height_m IS NOT NULL AND NOT isnan(height_m) THEN height_m END) AS height_m
FROM canopy_pixels GROUP BY px, py
"""

CANOPY_OVERLAP_CONFLICTS_SQL = """
WITH per_image AS (
  SELECT px, py, image_id, max(height_m) AS h FROM canopy_pixels
  WHERE height_m IS NOT NULL AND NOT isnan(height_m) GROUP BY px, py, image_id)
SELECT px, py, count(*) AS n_images, min(h) AS low, max(h) AS high, max(h) - min(h) AS gap
FROM per_image GROUP BY px, py HAVING count(*) >= 2 AND max(h) - min(h) >= 2.0
"""

CLOUD_MASK_SHARE_SQL = """
WITH cells AS (
  SELECT image_id, px, py, max(qa_pixel) AS qa, max(st_b10) AS st FROM thermal_pixels GROUP BY image_id, px, py)
SELECT image_id, count(*) AS n_cells,
       sum(CASE WHEN qa IS NOT NULL AND (qa & 1) <> 0 THEN 1 ELSE 0 END) AS n_fill,
       sum(CASE WHEN qa IS NULL OR (qa & 26) <> 0 THEN 1 ELSE 0 END) AS n_masked,
       sum(CASE WHEN st IS NOT NULL AND qa IS NOT NULL AND (qa & 26) = 0 THEN 1 ELSE 0 END) AS n_usable,
       sum(CASE WHEN st IS NOT NULL AND qa IS NOT NULL AND (qa & 26) = 0 THEN 1 ELSE 0 END) / count(*) AS usable_share
FROM cells GROUP BY image_id
"""

_SCENE_DATES = """
scenes_utc AS (
  SELECT DISTINCT ON (image_id) image_id, mission, ingested_at,
         CAST(timezone('UTC', acquired_at) AS DATE) AS d
  FROM scenes WHERE collection = 'landsat_c2_l2' AND acquired_at IS NOT NULL),
seasons AS (
  SELECT *, CASE WHEN month(d) IN (3, 4, 5) THEN 'spring' WHEN month(d) IN (6, 7, 8) THEN 'summer'
                 WHEN month(d) IN (9, 10, 11) THEN 'autumn' ELSE 'winter' END AS season,
            CASE WHEN month(d) = 12 THEN year(d) + 1 ELSE year(d) END AS season_year
  FROM scenes_utc),
windows AS (
  SELECT *, CASE season WHEN 'spring' THEN make_date(season_year, 5, 31)
                        WHEN 'summer' THEN make_date(season_year, 8, 31)
                        WHEN 'autumn' THEN make_date(season_year, 11, 30)
                        ELSE last_day(make_date(season_year, 2, 1)) END AS last_day
  FROM seasons)"""

SCENE_SEASONS_SQL = f"""
WITH {_SCENE_DATES}
SELECT image_id, mission, d AS acquired_on, season, CAST(season_year AS INTEGER) AS season_year,
       d <> last_day AS in_window
FROM windows
"""

LATE_SCENES_SQL = f"""
WITH {_SCENE_DATES}
SELECT image_id, mission, season, CAST(season_year AS INTEGER) AS season_year, ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us(CAST(last_day AS TIMESTAMP) AT TIME ZONE 'UTC')) / 86400000000)
            AS INTEGER) AS days_late
FROM windows
WHERE d <> last_day AND ingested_at >= CAST(last_day AS TIMESTAMP) AT TIME ZONE 'UTC'
"""

INGEST_SCENE_CATALOG_SQL = """
SELECT image_id, collection, mission, wrs_path, wrs_row, acquired_at,
       CAST(timezone('UTC', acquired_at) AS DATE) AS acquired_on, ingested_at, cloud_cover,
       west, south, east, north, processing_level
FROM (SELECT DISTINCT ON (image_id) * FROM scenes)
WHERE west <= east AND south <= north
  AND NOT (collection = 'landsat_c2_l2' AND (acquired_at IS NULL OR mission IS NULL))
"""


# --------------------------------------------------------------------------
# Writers: the stored tables behind the ingestion jobs
# --------------------------------------------------------------------------

def write_scene_catalog(spark: SparkSession, root: str, out: str) -> None:
    """Catalogue partitioned by collection and acquisition date, quarantine beside it.

    The output is a function of all catalogue rows, so re-running (also on the
    input plus new rows) leaves one row per image_id in every partition written.
    """
    from tessera.operators.tables_io import overwrite_partitions
    accepted, quarantined = clean_catalog(Tables(spark, root).scenes)
    overwrite_partitions(accepted, f"{out}/catalog", ["collection", "acquired_on"])
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")


def write_thermal_pixels(spark: SparkSession, root: str, out: str) -> None:
    """Accepted thermal pixels partitioned by date and clustered by tile; quarantine with reasons."""
    from tessera.operators.tables_io import overwrite_partitions
    t = Tables(spark, root)
    accepted, quarantined = split_thermal(t.thermal_pixels, t.scenes, t.grid(R.THERMAL).tile_size)
    overwrite_partitions(accepted, f"{out}/table", ["acquired_on"], sort_within=["tile_x", "tile_y", "py", "px"])
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")


def write_canopy_pixels(spark: SparkSession, root: str, out: str) -> None:
    """Accepted canopy heights clustered by tile; quarantine with reasons."""
    t = Tables(spark, root)
    accepted, quarantined = split_canopy(t.canopy_pixels, t.scenes, t.grid(R.CANOPY).tile_size)
    accepted.repartitionByRange("tile_x", "tile_y").sortWithinPartitions("tile_x", "tile_y", "py", "px") \
            .write.mode("overwrite").parquet(f"{out}/table")
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")


def write_built_surface(spark: SparkSession, root: str, out: str) -> None:
    """Accepted built-surface cells partitioned by epoch; quarantine with reasons."""
    from tessera.operators.tables_io import overwrite_partitions
    t = Tables(spark, root)
    accepted, quarantined = split_built(t.built_surface, t.grid(R.BUILT).tile_size)
    overwrite_partitions(accepted, f"{out}/table", ["epoch"], sort_within=["tile_x", "tile_y", "py", "px"])
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
