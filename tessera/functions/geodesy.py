"""Areas and distances on the Earth as column expressions.

Ellipsoidal areas use the authalic latitude function q(phi) of WGS84:
a lon/lat rectangle has area (a^2/2) * dlambda * (q(phi2) - q(phi1)), and
the map (lambda, phi) -> (a * lambda, a * q(phi) / 2) is an equal-area
cylindrical projection, so the shoelace formula there gives ellipsoidal
polygon areas.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.crs import WGS84_A, WGS84_E, WGS84_E2

# Mean Earth radius (IUGG) used for great-circle walking distances, metres.
MEAN_EARTH_RADIUS_M = 6371008.8


def authalic_q(phi: Column) -> Column:
    """q(phi) = (1 - e^2) * (sin phi / (1 - e^2 sin^2 phi) + atanh(e sin phi) / e)."""
    s = F.sin(phi)
    return F.lit(1.0 - WGS84_E2) * (
        s / (F.lit(1.0) - F.lit(WGS84_E2) * s * s) + F.atanh(F.lit(WGS84_E) * s) / F.lit(WGS84_E))


def lonlat_rect_area(lam1: Column, phi1: Column, lam2: Column, phi2: Column) -> Column:
    """Area in m^2 of the lon/lat rectangle between two corners (radians)."""
    return F.abs(F.lit(WGS84_A * WGS84_A / 2.0) * (lam2 - lam1) * (authalic_q(phi2) - authalic_q(phi1)))


def equal_area_xy(lam: Column, phi: Column):
    """Equal-area cylindrical coordinates (metres) of a lon/lat point in radians."""
    return F.lit(WGS84_A) * lam, F.lit(WGS84_A / 2.0) * authalic_q(phi)


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres between lon/lat points in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    h = F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * MEAN_EARTH_RADIUS_M) * F.asin(F.sqrt(h))


def metres_per_degree_lat() -> float:
    return math.pi * MEAN_EARTH_RADIUS_M / 180.0
