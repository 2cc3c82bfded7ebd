"""Coordinate reference systems as Spark column expressions.

Supported CRSs (names compared after trimming and upper-casing):

* ``EPSG:4326``  longitude/latitude in degrees on WGS84;
* ``EPSG:3857``  spherical (web) Mercator of radius 6378137 m;
* ``EPSG:326NN`` / ``EPSG:327NN``  UTM zone NN north / south on WGS84;
* ``ESRI:54009`` Mollweide, applied to geodetic latitude with radius 6378137 m;
* ``LOCAL``      planar metres, never transformed.

Every transform goes through geodetic longitude/latitude in radians.
Transverse Mercator uses the Krueger series to sixth order in the third
flattening, which is accurate to a few nanometres inside a UTM zone.
Functions take and return ``(x, y)`` pairs of Columns so they work both on
exploded vertex rows (codegen) and inside ``transform`` lambdas.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis in metres and inverse flattening.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
WGS84_F = 1.0 / WGS84_INV_F
WGS84_E2 = WGS84_F * (2.0 - WGS84_F)
WGS84_E = math.sqrt(WGS84_E2)
# Radius of the spherical Mercator and of the Mollweide sphere.
SPHERE_R = 6378137.0
# UTM scale factor on the central meridian, false easting and false northing (south).
UTM_K0 = 0.9996
UTM_FE = 500000.0
UTM_FN_SOUTH = 10000000.0

_N = WGS84_F / (2.0 - WGS84_F)


def _krueger_coefficients(n: float):
    """Series coefficients of the Krueger transverse Mercator (sixth order)."""
    n2, n3, n4, n5, n6 = n ** 2, n ** 3, n ** 4, n ** 5, n ** 6
    rect = WGS84_A / (1 + n) * (1 + n2 / 4 + n4 / 64 + n6 / 256)
    alpha = [
        n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180 - 127 * n5 / 288 + 7891 * n6 / 37800,
        13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440 + 281 * n5 / 630 - 1983433 * n6 / 1935360,
        61 * n3 / 240 - 103 * n4 / 140 + 15061 * n5 / 26880 + 167603 * n6 / 181440,
        49561 * n4 / 161280 - 179 * n5 / 168 + 6601661 * n6 / 7257600,
        34729 * n5 / 80640 - 3418889 * n6 / 1995840,
        212378941 * n6 / 319334400,
    ]
    beta = [
        n / 2 - 2 * n2 / 3 + 37 * n3 / 96 - n4 / 360 - 81 * n5 / 512 + 96199 * n6 / 604800,
        n2 / 48 + n3 / 15 - 437 * n4 / 1440 + 46 * n5 / 105 - 1118711 * n6 / 3870720,
        17 * n3 / 480 - 37 * n4 / 840 - 209 * n5 / 4480 + 5569 * n6 / 90720,
        4397 * n4 / 161280 - 11 * n5 / 504 - 830251 * n6 / 7257600,
        4583 * n5 / 161280 - 108847 * n6 / 3991680,
        20648693 * n6 / 638668800,
    ]
    # conformal latitude back to geodetic latitude
    delta = [
        2 * n - 2 * n2 / 3 - 2 * n3 + 116 * n4 / 45 + 26 * n5 / 45 - 2854 * n6 / 675,
        7 * n2 / 3 - 8 * n3 / 5 - 227 * n4 / 45 + 2704 * n5 / 315 + 2323 * n6 / 945,
        56 * n3 / 15 - 136 * n4 / 35 - 1262 * n5 / 105 + 73814 * n6 / 2835,
        4279 * n4 / 630 - 332 * n5 / 35 - 399572 * n6 / 14175,
        4174 * n5 / 315 - 144838 * n6 / 6237,
        601676 * n6 / 22275,
    ]
    return rect, alpha, beta, delta


_RECT, _ALPHA, _BETA, _DELTA = _krueger_coefficients(_N)
_CONF = 2 * math.sqrt(_N) / (1 + _N)

_UTM = re.compile(r"^EPSG:32([67])(\d\d)$")


def normalise_crs(crs: Column) -> Column:
    return F.upper(F.trim(crs))


def supported_crs(crs: Column) -> Column:
    """True when the (normalised) CRS name is one the library can transform."""
    c = normalise_crs(crs)
    return (c.isin("EPSG:4326", "EPSG:3857", "ESRI:54009")
            | c.rlike(r"^EPSG:32[67](0[1-9]|[1-5][0-9]|60)$"))


# --------------------------------------------------------------------------
# Individual projections (radians <-> projected metres)
# --------------------------------------------------------------------------

def merc_forward(lam: Column, phi: Column):
    return F.lit(SPHERE_R) * lam, F.lit(SPHERE_R) * F.asinh(F.tan(phi))


def merc_inverse(x: Column, y: Column):
    return x / F.lit(SPHERE_R), F.atan(F.sinh(y / F.lit(SPHERE_R)))


def tm_forward(lam: Column, phi: Column, lon0_deg: float | Column, fe: float | Column,
               fn: float | Column):
    """Transverse Mercator (UTM scale) forward, Krueger series."""
    lon0 = lon0_deg if isinstance(lon0_deg, Column) else F.lit(float(lon0_deg))
    dlam = lam - F.radians(lon0)
    sphi = F.sin(phi)
    t = F.sinh(F.atanh(sphi) - F.lit(_CONF) * F.atanh(F.lit(_CONF) * sphi))
    xi = F.atan2(t, F.cos(dlam))
    eta = F.atanh(F.sin(dlam) / F.sqrt(F.lit(1.0) + t * t))
    return _tm_series_forward(xi, eta, fe, fn)


def _tm_series_forward(xi: Column, eta: Column, fe, fn):
    xs = xi
    es = eta
    for j, a in enumerate(_ALPHA, start=1):
        xs = xs + F.lit(a) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        es = es + F.lit(a) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    fe_c = fe if isinstance(fe, Column) else F.lit(float(fe))
    fn_c = fn if isinstance(fn, Column) else F.lit(float(fn))
    k = F.lit(UTM_K0 * _RECT)
    return fe_c + k * es, fn_c + k * xs


def tm_inverse(x: Column, y: Column, lon0_deg: float | Column, fe: float | Column,
               fn: float | Column):
    """Transverse Mercator (UTM scale) inverse, Krueger series."""
    lon0 = lon0_deg if isinstance(lon0_deg, Column) else F.lit(float(lon0_deg))
    fe_c = fe if isinstance(fe, Column) else F.lit(float(fe))
    fn_c = fn if isinstance(fn, Column) else F.lit(float(fn))
    k = F.lit(UTM_K0 * _RECT)
    xi = (y - fn_c) / k
    eta = (x - fe_c) / k
    xp = xi
    ep = eta
    for j, b in enumerate(_BETA, start=1):
        xp = xp - F.lit(b) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        ep = ep - F.lit(b) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    chi = F.asin(F.sin(xp) / F.cosh(ep))
    phi = chi
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + F.lit(d) * F.sin(F.lit(2.0 * j) * chi)
    lam = F.radians(lon0) + F.atan2(F.sinh(ep), F.cos(xp))
    return lam, phi


def moll_forward(lam: Column, phi: Column, iterations: int = 40):
    """Mollweide forward; the auxiliary angle is found by Newton's method."""
    target = F.lit(math.pi) * F.sin(phi)
    # t = 2*theta solves t + sin t = pi * sin(phi)
    t = F.aggregate(
        F.sequence(F.lit(1), F.lit(iterations)), phi * F.lit(2.0),
        lambda acc, _: F.when(F.abs(F.lit(1.0) + F.cos(acc)) < F.lit(1e-15), acc).otherwise(
            acc - (acc + F.sin(acc) - target) / (F.lit(1.0) + F.cos(acc))))
    theta = t / F.lit(2.0)
    x = F.lit(SPHERE_R * 2.0 * math.sqrt(2.0) / math.pi) * lam * F.cos(theta)
    y = F.lit(SPHERE_R * math.sqrt(2.0)) * F.sin(theta)
    return x, y


def moll_inverse(x: Column, y: Column):
    theta = F.asin(F.least(F.greatest(y / F.lit(SPHERE_R * math.sqrt(2.0)), F.lit(-1.0)), F.lit(1.0)))
    phi = F.asin(F.least(F.greatest(
        (F.lit(2.0) * theta + F.sin(F.lit(2.0) * theta)) / F.lit(math.pi), F.lit(-1.0)), F.lit(1.0)))
    lam = F.lit(math.pi) * x / (F.lit(SPHERE_R * 2.0 * math.sqrt(2.0)) * F.cos(theta))
    return lam, phi


# --------------------------------------------------------------------------
# Staged transforms
#
# A transform is a list of stages.  Each stage maps a dict of named Columns
# (the previous stage's fields) to new fields.  Stages are applied either as
# successive projections on rows or as successive ``transform`` calls on the
# nested geometry arrays, so every intermediate value is computed once
# instead of being copied into every expression that uses it.
# --------------------------------------------------------------------------

def _utm_dynamic(c: Column):
    zone = F.substring(c, 9, 2).try_cast("double")
    lon0 = zone * F.lit(6.0) - F.lit(183.0)
    fn = F.when(F.substring(c, 8, 1) == "7", F.lit(UTM_FN_SOUTH)).otherwise(F.lit(0.0))
    return lon0, fn


def _is_utm(c: Column) -> Column:
    return c.rlike(r"^EPSG:32[67][0-9][0-9]$")


def _inverse_stages():
    """x, y, crs -> lam, phi (radians) for any supported source CRS."""
    def s1(f):
        c = normalise_crs(f["crs"])
        lon0, fn = _utm_dynamic(c)
        k = F.lit(UTM_K0 * _RECT)
        xi = (f["y"] - fn) / k
        eta = (f["x"] - F.lit(UTM_FE)) / k
        return {"c": c, "x": f["x"], "y": f["y"], "lon0": lon0, "xi": xi, "eta": eta}

    def s2(f):
        xp, ep = f["xi"], f["eta"]
        for j, b in enumerate(_BETA, start=1):
            xp = xp - F.lit(b) * F.sin(F.lit(2.0 * j) * f["xi"]) * F.cosh(F.lit(2.0 * j) * f["eta"])
            ep = ep - F.lit(b) * F.cos(F.lit(2.0 * j) * f["xi"]) * F.sinh(F.lit(2.0 * j) * f["eta"])
        return {"c": f["c"], "x": f["x"], "y": f["y"], "lon0": f["lon0"], "xp": xp, "ep": ep}

    def s3(f):
        chi = F.asin(F.sin(f["xp"]) / F.cosh(f["ep"]))
        lam_u = F.radians(f["lon0"]) + F.atan2(F.sinh(f["ep"]), F.cos(f["xp"]))
        theta = F.asin(F.least(F.greatest(f["y"] / F.lit(SPHERE_R * math.sqrt(2.0)), F.lit(-1.0)), F.lit(1.0)))
        return {"c": f["c"], "x": f["x"], "y": f["y"], "chi": chi, "lam_u": lam_u, "theta": theta}

    def s4(f):
        c = f["c"]
        phi_u = f["chi"]
        for j, d in enumerate(_DELTA, start=1):
            phi_u = phi_u + F.lit(d) * F.sin(F.lit(2.0 * j) * f["chi"])
        th = f["theta"]
        phi_m = F.asin(F.least(F.greatest(
            (F.lit(2.0) * th + F.sin(F.lit(2.0) * th)) / F.lit(math.pi), F.lit(-1.0)), F.lit(1.0)))
        lam_m = F.lit(math.pi) * f["x"] / (F.lit(SPHERE_R * 2.0 * math.sqrt(2.0)) * F.cos(th))
        ml, mp = merc_inverse(f["x"], f["y"])
        lam = (F.when(c == "EPSG:4326", F.radians(f["x"])).when(c == "EPSG:3857", ml)
               .when(c == "ESRI:54009", lam_m).when(_is_utm(c), f["lam_u"]))
        phi = (F.when(c == "EPSG:4326", F.radians(f["y"])).when(c == "EPSG:3857", mp)
               .when(c == "ESRI:54009", phi_m).when(_is_utm(c), phi_u))
        return {"c": c, "x": f["x"], "y": f["y"], "lam": lam, "phi": phi}
    return [s1, s2, s3, s4]


MOLLWEIDE_STEPS = 12


def _forward_stages(dst: str):
    """lam, phi (+ c, x, y) -> X, Y in a CRS fixed when the plan is built."""
    dst = dst.strip().upper()

    def keep(f, **extra):
        return {"c": f["c"], "x": f["x"], "y": f["y"], **extra}

    def finish(f, tx, ty):
        same = f["c"] == F.lit(dst)
        return {"x": F.when(same, f["x"]).otherwise(tx), "y": F.when(same, f["y"]).otherwise(ty)}

    if dst == "EPSG:4326":
        return [lambda f: finish(f, F.degrees(f["lam"]), F.degrees(f["phi"]))]
    if dst == "EPSG:3857":
        return [lambda f: finish(f, *merc_forward(f["lam"], f["phi"]))]
    if dst == "ESRI:54009":
        # Newton's method for t = 2*theta in t + sin t = pi sin(phi), one
        # projection per step; from t = 2*phi it reaches machine precision
        # within MOLLWEIDE_STEPS steps for latitudes up to 89 degrees.
        def m0(f):
            return keep(f, lam=f["lam"], target=F.lit(math.pi) * F.sin(f["phi"]), t=f["phi"] * F.lit(2.0))

        def newton(f):
            t = f["t"]
            d = F.lit(1.0) + F.cos(t)
            nt = F.when(F.abs(d) < F.lit(1e-15), t).otherwise(t - (t + F.sin(t) - f["target"]) / d)
            return keep(f, lam=f["lam"], target=f["target"], t=nt)

        def m2(f):
            theta = f["t"] / F.lit(2.0)
            tx = F.lit(SPHERE_R * 2.0 * math.sqrt(2.0) / math.pi) * f["lam"] * F.cos(theta)
            ty = F.lit(SPHERE_R * math.sqrt(2.0)) * F.sin(theta)
            return finish(f, tx, ty)
        return [m0] + [newton] * MOLLWEIDE_STEPS + [m2]
    utm = _utm_params_static(dst)
    if utm:
        lon0, fe, fn = utm

        def u1(f):
            sphi = F.sin(f["phi"])
            t = F.sinh(F.atanh(sphi) - F.lit(_CONF) * F.atanh(F.lit(_CONF) * sphi))
            return keep(f, dlam=f["lam"] - F.lit(math.radians(lon0)), t=t)

        def u2(f):
            xi = F.atan2(f["t"], F.cos(f["dlam"]))
            eta = F.atanh(F.sin(f["dlam"]) / F.sqrt(F.lit(1.0) + f["t"] * f["t"]))
            return keep(f, xi=xi, eta=eta)

        def u3(f):
            tx, ty = _tm_series_forward(f["xi"], f["eta"], fe, fn)
            return finish(f, tx, ty)
        return [u1, u2, u3]
    if dst == "LOCAL":
        return [lambda f: {"x": f["x"], "y": f["y"]}]
    raise ValueError(f"unsupported CRS {dst!r}")


def transform_stages(dst: str):
    """Stages taking fields x, y, crs to fields x, y in ``dst``.

    Coordinates already in ``dst`` pass through unchanged, bit for bit.
    """
    if dst.strip().upper() == "LOCAL":
        return [lambda f: {"x": f["x"], "y": f["y"]}]
    return _inverse_stages() + _forward_stages(dst)


def lonlat_stages():
    """Stages taking fields x, y, crs to lam, phi in radians."""
    return _inverse_stages()


def apply_to_columns(df, stages, inputs: dict, outputs: dict, prefix: str = "_crs_", memo_key=None):
    """Apply stages to rows: ``inputs`` maps field names to Columns,
    ``outputs`` maps final field names to result column names.

    Each stage becomes one projection, so every intermediate is computed once
    per row inside generated code.  With ``memo_key`` the stage expressions
    are built once per session (the inputs must then be the same each time).
    """
    names = {k: f"{prefix}{k}" for k in inputs}
    cur = df.select("*", *[v.alias(names[k]) for k, v in inputs.items()])
    for idx, stage in enumerate(stages):
        fields = {k: F.col(n) for k, n in names.items()}
        if memo_key is None:
            new = stage(fields)
        else:
            new = memo_column((memo_key, prefix, idx), lambda: stage(fields))
        new_names = {k: f"{prefix}{idx}_{k}" for k in new}
        keep = [c for c in cur.columns if c not in names.values()]
        cur = cur.select(*keep, *[col.alias(new_names[k]) for k, col in new.items()])
        names = new_names
    keep = [c for c in cur.columns if c not in names.values()]
    return cur.select(*keep, *[F.col(names[k]).alias(o) for k, o in outputs.items()])


_MEMO: dict = {}


def memo_column(key, build):
    """Build a Column once per Spark context and key.

    The projection expressions are large; building them costs thousands of
    calls into the JVM, so a plan that needs the same transform several
    times reuses one unresolved Column (it refers to input columns by name).
    """
    from pyspark import SparkContext
    sc = SparkContext._active_spark_context
    k = (sc.applicationId if sc is not None else None, key)
    col = _MEMO.get(k)
    if col is None:
        col = build()
        _MEMO[k] = col
    return col


def _map3(geometry: Column, fn) -> Column:
    return F.transform(geometry, lambda part: F.transform(part, lambda ring: F.transform(ring, fn)))


class _StructFields(dict):
    """Field access on a struct Column with the dict interface stages expect."""

    def __init__(self, e: Column):
        super().__init__()
        self._e = e

    def __getitem__(self, k):
        return self._e[k]


def _struct_step(stage):
    # a one-argument closure: transform() passes an index to two-argument lambdas
    def step(e):
        return F.struct(*[c.alias(k) for k, c in stage(_StructFields(e)).items()])
    return step


def map_geometry(geometry: Column, crs: Column, stages) -> Column:
    """Apply staged transforms to every vertex of a nested geometry column."""
    g = _map3(geometry, lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y"), crs.alias("crs")))
    for stage in stages:
        g = _map3(g, _struct_step(stage))
    return _map3(g, lambda e: F.struct(e["x"].alias("x"), e["y"].alias("y")))


def _utm_params_static(crs: str):
    m = _UTM.match(crs)
    if not m:
        return None
    zone = int(m.group(2))
    lon0 = zone * 6.0 - 183.0
    fn = 0.0 if m.group(1) == "6" else UTM_FN_SOUTH
    return lon0, UTM_FE, fn


def to_lonlat_rad_static(x: Column, y: Column, crs: str):
    """Projected coordinates in a CRS known when the plan is built -> radians."""
    crs = crs.strip().upper()
    if crs == "EPSG:4326":
        return F.radians(x), F.radians(y)
    if crs == "EPSG:3857":
        return merc_inverse(x, y)
    if crs == "ESRI:54009":
        return moll_inverse(x, y)
    utm = _utm_params_static(crs)
    if utm:
        return tm_inverse(x, y, *utm)
    raise ValueError(f"unsupported CRS {crs!r}")


def from_lonlat_rad_static(lam: Column, phi: Column, crs: str):
    """Radians -> projected coordinates in a CRS known when the plan is built."""
    crs = crs.strip().upper()
    if crs == "EPSG:4326":
        return F.degrees(lam), F.degrees(phi)
    if crs == "EPSG:3857":
        return merc_forward(lam, phi)
    if crs == "ESRI:54009":
        return moll_forward(lam, phi)
    utm = _utm_params_static(crs)
    if utm:
        return tm_forward(lam, phi, *utm)
    raise ValueError(f"unsupported CRS {crs!r}")
