"""Brute-force recomputations used by the tests (plain Python, no Spark)."""

import math


def clip_area(poly, x0, y0, x1, y1):
    """Area of a simple polygon clipped to an axis-aligned box (Sutherland-Hodgman)."""
    def clip(pts, inside, inter):
        out = []
        for k in range(len(pts)):
            a, b = pts[k], pts[(k + 1) % len(pts)]
            if inside(a):
                out.append(a)
                if not inside(b):
                    out.append(inter(a, b))
            elif inside(b):
                out.append(inter(a, b))
        return out

    def ix(a, b, x):
        t = (x - a[0]) / (b[0] - a[0])
        return (x, a[1] + t * (b[1] - a[1]))

    def iy(a, b, y):
        t = (y - a[1]) / (b[1] - a[1])
        return (a[0] + t * (b[0] - a[0]), y)
    p = list(poly)
    for inside, inter in [(lambda q: q[0] >= x0, lambda a, b: ix(a, b, x0)),
                          (lambda q: q[0] <= x1, lambda a, b: ix(a, b, x1)),
                          (lambda q: q[1] >= y0, lambda a, b: iy(a, b, y0)),
                          (lambda q: q[1] <= y1, lambda a, b: iy(a, b, y1))]:
        if not p:
            return 0.0
        p = clip(p, inside, inter)
    return abs(shoelace(p))


def shoelace(p):
    if len(p) < 3:
        return 0.0
    return sum(p[k][0] * p[(k + 1) % len(p)][1] - p[(k + 1) % len(p)][0] * p[k][1] for k in range(len(p))) / 2


def cell_weight(parts, px, py, grid):
    """Covered fraction of cell (px, py): parts is [[shell, hole...], ...] in grid CRS units."""
    xa = grid["x0"] + px * grid["dx"]
    xb = grid["x0"] + (px + 1) * grid["dx"]
    ya = grid["y0"] + py * grid["dy"]
    yb = grid["y0"] + (py + 1) * grid["dy"]
    x0, x1, y0, y1 = min(xa, xb), max(xa, xb), min(ya, yb), max(ya, yb)

    def local(ring):
        # clip in cell-local coordinates: large projected coordinates lose precision
        return [(x - x0, y - y0) for x, y in ring]
    a = 0.0
    for rings in parts:
        a += clip_area(local(rings[0]), 0.0, 0.0, x1 - x0, y1 - y0)
        for h in rings[1:]:
            a -= clip_area(local(h), 0.0, 0.0, x1 - x0, y1 - y0)
    return a / ((x1 - x0) * (y1 - y0))


def haversine(lon1, lat1, lon2, lat2, r=6371008.8):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, max(0.0, h))))
