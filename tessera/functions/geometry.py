"""Polygon helpers over the nested-array geometry column.

Geometry is ``array<array<array<struct<x, y>>>>``: parts, rings, vertices.
Ring 0 of a part is its shell, the others are holes.  Rings may be given
closed (last vertex repeats the first) or open; both are handled because
every edge list closes the ring implicitly, and a repeated closing vertex
only adds a zero-length edge.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

XY = Callable[[Column, Column], tuple]


def point(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def map_vertices(geometry: Column, fn: XY) -> Column:
    """Apply ``fn(x, y) -> (x', y')`` to every vertex, keeping the structure."""
    def vertex(v: Column) -> Column:
        nx, ny = fn(v["x"], v["y"])
        return point(nx, ny)
    return F.transform(geometry, lambda part: F.transform(
        part, lambda ring: F.transform(ring, vertex)))


def ring_edges(ring: Column) -> Column:
    """Array of edges ``struct(x1, y1, x2, y2)`` closing the ring implicitly."""
    nxt = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    return F.zip_with(ring, nxt, lambda a, b: F.struct(
        a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")))


def ring_signed_area(ring: Column) -> Column:
    """Shoelace signed area of a ring (positive when counter-clockwise in x/y).

    Coordinates are taken relative to the first vertex to avoid cancellation
    with large projected coordinates.
    """
    x0 = ring[0]["x"]
    y0 = ring[0]["y"]
    return F.aggregate(
        ring_edges(ring), F.lit(0.0),
        lambda acc, e: acc + ((e["x1"] - x0) * (e["y2"] - y0) - (e["x2"] - x0) * (e["y1"] - y0)),
        lambda acc: acc / F.lit(2.0))


def ring_is_closed(ring: Column) -> Column:
    last = F.element_at(ring, -1)
    return (ring[0]["x"] == last["x"]) & (ring[0]["y"] == last["y"])


def close_ring(ring: Column) -> Column:
    """Append the first vertex when the last differs."""
    return F.when(F.size(ring) == 0, ring).when(ring_is_closed(ring), ring).otherwise(
        F.concat(ring, F.slice(ring, 1, 1)))


def reverse_keeping_first(ring: Column) -> Column:
    """Reverse vertex order of a closed ring while keeping the first vertex first."""
    return F.concat(F.slice(ring, 1, 1), F.reverse(F.slice(ring, 2, F.size(ring) - 2)), F.slice(ring, 1, 1))


def all_vertices(geometry: Column) -> Column:
    """Flat array of all vertices."""
    return F.flatten(F.flatten(geometry))
