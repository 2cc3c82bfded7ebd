"""Exact zone-to-cell coverage: the spatial join behind every zonal statistic.

For a zone and a grid cell, ``w = area(cell ∩ zone) / area(cell)`` in the
grid's CRS.  Working in cell units (u = (X - x0)/dx, v = (Y - y0)/dy) every
cell is a unit square, and by Green's theorem the covered fraction of cell
``(px, py)`` is a sum over the polygon's edges of

    (vb - va) * mean of clamp(u - px, 0, 1) over the edge's piece in row py,

where ``va, vb`` are the edge's end points clamped to the row.  Each ring
is multiplied by the sign of its own signed area (negated for holes), so
ring orientation does not matter, holes subtract and parts add.

A piece of an edge touches the cells that it crosses and adds its full
``vb - va`` to every cell on its left.  A running sum from the right end of a
row therefore gives the coverage of all its cells from the few that edges
cross, and the cells between two of those are equally covered:

* `coverage_runs` returns them as runs, so its output grows with a zone's
  perimeter and not with its area;
* `zonal_sums` sums pixels over zones through a pyramid of sums of blocks.  A
  block that a zone covers wholly adds one row; only blocks that its outline
  cuts are looked at more closely, down to single cells.  Pixels and outlines
  meet in the running sum itself, so no table of covered cells exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import geometry as GM
from tessera.functions import crs as C
from tessera.operators.memory import keep
from tessera.operators.tables_io import stored
from tessera.session import least_tasks

MIN_WEIGHT = 1e-9
#: Cells covered up to this fraction of themselves count as whole in runs; it exceeds the error of the coordinates.
ROUNDING = 1e-7
#: Blocks of each level are this many times as wide and high as those of the next finer one.
FINER = 4
#: Most blocks of the coarsest level in a square as wide as the longest side of a zone's box.
BOX_BLOCKS = 4096
#: Rows of cells that stay together while runs are made, and cells at outlines that one task takes.
STRIP_ROWS, TASK_CELLS = 64, 500_000


def _h(t: Column) -> Column:
    """Antiderivative of clamp(t, 0, 1)."""
    return (F.when(t <= 0, F.lit(0.0))
            .when(t >= 1, t - F.lit(0.5))
            .otherwise(t * t / F.lit(2.0)))


def _clamp01(t: Column) -> Column:
    return F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))


def zone_edges(zones: DataFrame, grid, key: list[str]) -> DataFrame:
    """Edges of every ring in cell units with their ring sign.

    ``zones`` needs ``key`` columns plus ``crs`` and ``geometry``.  Edges are
    exploded in the zone's own CRS and both end points are projected as
    ordinary columns (generated code).  The supported projections keep the
    orientation of rings, so a ring's sign comes from its signed area in its
    own CRS, flipped once when the grid's axes are (dx * dy < 0).
    """
    flip = 1.0 if grid.dx * grid.dy > 0 else -1.0
    parts = zones.select(*key, "crs", F.explode("geometry").alias("part"))
    rings = parts.select(*key, "crs", F.posexplode("part").alias("ring_idx", "ring"))
    rings = rings.where(F.size("ring") >= 3)
    area = GM.ring_signed_area(F.col("ring"))
    sign = F.signum(area) * F.when(F.col("ring_idx") == 0, F.lit(flip)).otherwise(F.lit(-flip))
    # The sign needs a step of its own: beside `explode` it would be worked out again for every edge.
    edges = rings.withColumn("s", sign).select(*key, "crs", "s", F.explode(GM.ring_edges(F.col("ring"))).alias("e"))
    edges = edges.where(F.col("s") != 0).select(*key, "crs", "s", F.col("e.x1").alias("x1"), F.col("e.y1").alias("y1"),
                                                F.col("e.x2").alias("x2"), F.col("e.y2").alias("y2"))
    # A small table of zones lies in one or two files. What follows makes many rows of every edge, so all tasks share them.
    edges = edges.repartition(least_tasks(zones.sparkSession), *key, "x1", "y1")
    stages = C.transform_stages(grid.crs)
    for tag in ("1", "2"):
        edges = C.apply_to_columns(edges, stages, {"x": F.col(f"x{tag}"), "y": F.col(f"y{tag}"), "crs": F.col("crs")},
                                   {"x": f"gx{tag}", "y": f"gy{tag}"}, prefix=f"_e{tag}_",
                                   memo_key=("edge", grid.crs, tag))

    def u(c):
        return (F.col(c) - F.lit(grid.x0)) / F.lit(grid.dx)

    def v(c):
        return (F.col(c) - F.lit(grid.y0)) / F.lit(grid.dy)
    # No filter may follow the projection stages: Spark would push it below
    # them and inline their expressions.  Horizontal edges (v1 == v2) carry no
    # area and are dropped after the row split, where va == vb.
    return edges.select(*key, "s", u("gx1").alias("u1"), v("gy1").alias("v1"), u("gx2").alias("u2"),
                        v("gy2").alias("v2"))


_EDGE_CACHE: list = []


def cached_zone_edges(zones: DataFrame, grid, key: list[str]) -> DataFrame:
    """zone_edges stored once for the zones DataFrame of the current job.

    A metric job uses the same edges for its grid window, boundary cells and
    interior runs; they are proportional to the zones' perimeter, so storing
    them avoids projecting the vertices again.
    """
    gk = (grid.crs, grid.x0, grid.y0, grid.dx, grid.dy, tuple(key))
    for z, k, e in _EDGE_CACHE:
        if z is zones and k == gk:
            return e
    e = stored(zone_edges(zones, grid, key), "edges")
    _EDGE_CACHE.append((zones, gk, e))
    del _EDGE_CACHE[:-16]
    return e


_BOX_CACHE: list = []


def cached_zone_boxes(zones: DataFrame, grid, key: list[str]) -> DataFrame:
    """key, u_min, u_max, v_min, v_max of each zone in cell units, kept in memory for the current job."""
    edges = cached_zone_edges(zones, grid, key)
    for e, boxes in _BOX_CACHE:
        if e is edges:
            return boxes
    boxes = keep(edges.groupBy(*key).agg(F.min(F.least("u1", "u2")).alias("u_min"), F.max(F.greatest("u1", "u2")).alias("u_max"),
                                         F.min(F.least("v1", "v2")).alias("v_min"), F.max(F.greatest("v1", "v2")).alias("v_max")))
    _BOX_CACHE.append((edges, boxes))
    del _BOX_CACHE[:-16]
    return boxes


def block_levels(boxes: DataFrame) -> list[int]:
    """Sides of the blocks of cells whose sums are worth keeping for zones with these boxes, largest first."""
    longest = boxes.agg(F.max(F.greatest(F.col("u_max") - F.col("u_min"), F.col("v_max") - F.col("v_min")))).first()[0] or 0
    levels = [1]
    while (longest / levels[0]) ** 2 > BOX_BLOCKS:
        levels.insert(0, levels[0] * FINER)
    return levels


def _edge_rows(side: int = 1) -> tuple[Column, Column]:
    """First and last row of blocks, `side` cells high, that an edge touches."""
    low = F.floor(F.least("v1", "v2") / side)
    return low, F.greatest(low, F.ceil(F.greatest("v1", "v2") / side) - 1)


def _row_pieces(edges: DataFrame, key: list[str], side: int = 1, within: tuple[Column, Column] | None = None) -> DataFrame:
    """Cut edges at the borders of rows of blocks: key, py, full (what cells to the left gain), ua, ub.

    A block is `side` cells wide and high; py, ua and ub are in blocks. `within` names the first and last row to be returned.
    """
    if side > 1:
        edges = edges.select(*key, "s", *((F.col(c) / side).alias(c) for c in ("u1", "v1", "u2", "v2")))
    low, high = _edge_rows()
    if within is not None:
        low, high = F.greatest(low, within[0]), F.least(high, within[1])
    pieces = edges.select(*key, "s", "u1", "v1", "u2", "v2", F.explode(F.sequence(low, high)).alias("py"))
    pieces = pieces.select(*key, "s", "py", "u1", "v1", "u2", "v2", _clamp01(F.col("v1") - F.col("py")).alias("va"),
                           _clamp01(F.col("v2") - F.col("py")).alias("vb"))
    slope = (F.col("u2") - F.col("u1")) / (F.col("v2") - F.col("v1"))

    def u_at(v: Column) -> Column:
        return F.col("u1") + slope * (F.col("py") + v - F.col("v1"))
    return pieces.where("va <> vb").select(*key, "py", (F.col("s") * (F.col("vb") - F.col("va"))).alias("full"),
                                           u_at(F.col("va")).alias("ua"), u_at(F.col("vb")).alias("ub"))


def _crossed_cells(pieces: DataFrame, key: list[str]) -> DataFrame:
    """key, py, px, own, left: what each piece adds to a cell that it crosses, and to all cells left of it."""
    first = F.floor(F.least("ua", "ub"))
    last = F.greatest(first, F.ceil(F.greatest("ua", "ub")) - 1)
    x = pieces.select(*key, "py", "full", "ua", "ub", first.alias("first"), F.explode(F.sequence(first, last)).alias("px"))
    a, b = F.col("ua") - F.col("px"), F.col("ub") - F.col("px")
    mean = (F.when((a >= 1) & (b >= 1), F.lit(1.0)).when(F.abs(b - a) < 1e-12, _clamp01(a))
            .otherwise((_h(b) - _h(a)) / (b - a)))
    return x.select(*key, "py", "px", (F.col("full") * mean).alias("own"),
                    F.when(F.col("px") == F.col("first"), F.col("full")).otherwise(0.0).alias("left"))


def _runs_in_strips(zones: DataFrame, grid, key: list[str]) -> DataFrame:
    """`coverage_runs` with `strip`, by which and by `key` the rows are dealt to tasks.

    Outlines touch far more cells than they have edges, so edges are sent to the tasks and cells stay where they are made.
    """
    edges = cached_zone_edges(zones, grid, key)
    touched = edges.agg(F.sum(F.abs(F.col("u2") - F.col("u1")) + F.abs(F.col("v2") - F.col("v1")) + 1)).first()[0] or 0
    low, high = _edge_rows()
    strips = F.sequence(F.floor(low / STRIP_ROWS), F.floor(high / STRIP_ROWS))
    dealt = edges.select("*", F.explode(strips).alias("strip")).repartition(max(least_tasks(edges.sparkSession), int(touched / TASK_CELLS)), *key, "strip")
    first, place = F.col("strip") * STRIP_ROWS, [*key, "strip"]
    cells = _crossed_cells(_row_pieces(dealt, place, within=(first, first + (STRIP_ROWS - 1))), place)
    cells = cells.groupBy(*place, "py", "px").agg(F.sum("own").alias("own"), F.sum("left").alias("left"))
    row = Window.partitionBy(*place, "py").orderBy(F.desc("px"))
    cells = cells.withColumns({"beside": F.sum("left").over(row), "next": F.lead("px").over(row)})

    def run(start: Column, end: Column, w: Column) -> Column:
        return F.struct(start.alias("px_from"), end.alias("px_to"), F.when(w > 1 - ROUNDING, 1.0).otherwise(w).alias("w"))
    px = F.col("px")
    both = F.array(run(px, px, F.col("own") + F.col("beside") - F.col("left")),
                   run(F.col("next") + 1, px - 1, F.col("beside")))
    return cells.select(*place, "py", F.inline(both)).where((F.col("w") > MIN_WEIGHT) & (F.col("px_from") <= F.col("px_to")))


def coverage_runs(zones: DataFrame, grid, key: list[str]) -> DataFrame:
    """key, py, px_from, px_to, w: neighbouring cells of a row that a zone covers equally, w > 1e-9.

    No cell is in two runs of a zone. Runs end at every cell that an edge crosses, so equal neighbours
    may still be apart; `whole_runs` joins them.
    """
    return _runs_in_strips(zones, grid, key).drop("strip")


def whole_runs(zones: DataFrame, grid, key: list[str]) -> DataFrame:
    """`coverage_runs` with wholly covered neighbours in one run each and every other cell on its own."""
    place = [*key, "strip", "py"]
    row = Window.partitionBy(*place).orderBy("px_from")
    joined = (F.col("w") == 1) & (F.lag("w").over(row) == 1) & (F.col("px_from") == F.lag("px_to").over(row) + 1)
    runs = _runs_in_strips(zones, grid, key).withColumn("gap", F.when(joined, 0).otherwise(1)).withColumn("run", F.sum("gap").over(row))
    runs = runs.groupBy(*place, "run").agg(F.min("px_from").alias("start"), F.max("px_to").alias("end"), F.max("w").alias("w"))
    whole = F.col("w") == 1
    starts = F.when(whole, F.array("start")).otherwise(F.sequence("start", "end"))
    return runs.select(*key, "py", F.explode(starts).alias("px_from"), "end", "w").select(
        *key, "py", "px_from", F.when(whole, F.col("end")).otherwise(F.col("px_from")).alias("px_to"), "w")


def zone_cell_weights(zones: DataFrame, grid, key: list[str]) -> DataFrame:
    """One row per zone and cell with w > 1e-9."""
    return coverage_runs(zones, grid, key).select(*key, F.explode(F.sequence("px_from", "px_to")).alias("px"), "py", "w")


def weighted_pixels(zones: DataFrame, grid, key: list[str], pixels: DataFrame, value_cols: list[str],
                    shared: list[str] | None = None) -> DataFrame:
    """Pair pixels with the zones that cover them: key, px, py, w, values.

    Each pixel meets every zone that covers it (zones are independent, so
    overlapping zones share pixels).  ``shared`` names key columns that the
    pixels carry too (such as ``zone_set`` when each set has its own composite).
    Statistics that add up take `zonal_sums` instead, which makes fewer rows.
    """
    pairs = _descend(zones, grid, key, pixels.select(*(shared or []), "px", "py", *value_cols), [], list(shared or []), value_cols)
    return pairs.select(*key, "px", "py", "w", *value_cols)


def zonal_sums(zones: DataFrame, grid, key: list[str], pixels: DataFrame, value_cols: list[str],
               shared: list[str] | None = None) -> DataFrame:
    """key and for each of `value_cols` sum(w * value) over the pixels that a zone covers.

    ``pixels`` has one row per cell (and value of ``shared``, as in `weighted_pixels`). Nulls are left
    out; a sum without values is null, and a zone without pixels has no row.
    """
    shared = list(shared or [])
    found = _descend(zones, grid, key, pixels.select(*shared, "px", "py", *value_cols), value_cols, shared, value_cols)
    return found.groupBy(*key).agg(*(F.sum(F.col("w") * F.col(c)).alias(c) for c in value_cols))


def _descend(zones: DataFrame, grid, key: list[str], pixels: DataFrame, summed: list[str], shared: list[str],
             value_cols: list[str]) -> DataFrame:
    """key, px, py, w and values of what zones cover: cells, and with `summed` whole blocks with their sums."""
    edges, boxes = cached_zone_edges(zones, grid, key), cached_zone_boxes(zones, grid, key)
    levels = block_levels(boxes)
    tables = {1: pixels}
    for finer, side in zip(levels[::-1], levels[-2::-1]):
        place = [F.floor(F.col(c) / FINER).alias(c) for c in ("px", "py")]
        sums = tables[finer].groupBy(*shared, *place).agg(F.count("*").alias("_n"), *(F.sum(c).alias(c) for c in summed))
        tables[side] = stored(sums, "sums")
    # Zones start with the largest blocks that their boxes touch.
    top = levels[0]

    def blocks(low: str, high: str) -> Column:
        return F.sequence(F.floor(F.col(low) / top), F.floor(F.col(high) / top))
    box = ["u_min", "u_max", "v_min", "v_max"]
    cut = boxes.select(*key, *box, F.explode(blocks("v_min", "v_max")).alias("_by")).select(
        *key, *box, "_by", F.explode(blocks("u_min", "u_max")).alias("_bx"))
    found, above = None, top
    # Edges with the row of blocks that they touch. Each level goes on with the rows that the last one left.
    edges = edges.select("*", F.explode(F.sequence(*_edge_rows(top))).alias("_by"))
    for side in levels:
        values = value_cols if side == 1 else summed
        held = tables[side].select(*shared, "px", "py", *values, *(F.floor(F.col(c) / (above // side)).alias(b) for c, b in (("px", "_bx"), ("py", "_by"))))
        # Spark takes exploded rows for no more than those they come from and would broadcast any number of them.
        inside = cut.hint("merge").join(held, [*shared, "_bx", "_by"])
        # Small zones take few of the cells in the blocks that they touch.
        for place, low, high in (("px", "u_min", "u_max"), ("py", "v_min", "v_max")):
            inside = inside.where(F.col(place).between(F.floor(F.col(low) / side), F.floor(F.col(high) / side)))
        inside = inside.select(*key, *box, "py", "px", *values, F.lit(True).alias("_held"))
        rows = cut.select(*key, "_by").distinct()
        edges = edges.join(rows.hint("merge"), [*key, "_by"], "left_semi")
        edges = edges if side == 1 else stored(edges, "edges")
        parts = above // side
        within = F.col("_by") * parts, F.col("_by") * parts + (parts - 1)
        pieces = _row_pieces(edges, [*key, "_by"], side, within).drop("_by")
        both = inside.unionByName(_crossed_cells(pieces, key), allowMissingColumns=True)
        row = Window.partitionBy(*key, "py").orderBy(F.desc("px"))
        w = (F.coalesce(F.sum("left").over(row.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
             + F.coalesce(F.sum("own").over(row.rangeBetween(0, 0)), F.lit(0.0)))
        covered = both.withColumn("w", F.least(w, F.lit(1.0))).where("_held")
        if side == 1:
            part = covered.where(F.col("w") > MIN_WEIGHT).drop(*box)
            return part if found is None else found.unionByName(part)
        covered = stored(covered.where("w > 1e-12"), "blocks")
        whole = F.col("w") > 1 - 1e-12
        if summed:
            inner = covered.where(whole).drop(*box)
            found = inner if found is None else found.unionByName(inner)
            covered = covered.where(~whole)
        cut, above = covered.select(*key, *box, F.col("px").alias("_bx"), F.col("py").alias("_by")), side
        low, high = _edge_rows(side)
        edges = edges.withColumn("_by", F.explode(F.sequence(F.greatest(low, within[0]), F.least(high, within[1]))))
    raise AssertionError("the last level has single cells")
