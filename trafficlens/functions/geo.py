"""Geometry and exact decimal rounding of coordinates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens import config

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled_round_half_even(x: str | Column, decimals: int) -> Column:
    """The integer nearest to the exact binary value of ``x`` times 10**decimals.

    The product is formed with an error-free transformation (Dekker's two-product), so a
    value just below a half-way point rounds down even when the rounded product lands on
    the half; exact halves go to the even neighbour. This is how C and Python format a
    double to a fixed number of decimals.
    """
    a = _col(x)
    b = float(10 ** decimals)
    cb = b * _SPLITTER
    b_hi = cb - (cb - b)
    b_lo = b - b_hi
    p = a * F.lit(b)
    ca = a * F.lit(_SPLITTER)
    a_hi = ca - (ca - a)
    a_lo = a - a_hi
    err = ((a_hi * F.lit(b_hi) - p) + a_hi * F.lit(b_lo) + a_lo * F.lit(b_hi)) + a_lo * F.lit(b_lo)
    base = F.floor(p)
    frac = p - base
    up = (frac > 0.5) | ((frac == 0.5) & ((err > 0) | ((err == 0) & (F.pmod(base, F.lit(2)) == 1))))
    return F.when(up, base + 1).otherwise(base).cast("long")


def fixed_decimals(x: str | Column, decimals: int) -> Column:
    """``x`` written with exactly ``decimals`` decimals, rounded to nearest."""
    k = scaled_round_half_even(x, decimals)
    unit = 10 ** decimals
    mag = F.abs(k)
    body = F.concat((mag / F.lit(unit)).cast("long").cast("string"), F.lit("."),
                    F.lpad((mag % F.lit(unit)).cast("string"), decimals, "0"))
    return F.when(k < 0, F.concat(F.lit("-"), body)).otherwise(body)


def haversine_m(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column,
                radius_m: float = config.EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def segment_distance_m(c_lat: str | Column, c_lon: str | Column,
                       lat1: str | Column, lon1: str | Column,
                       lat2: str | Column, lon2: str | Column,
                       metres_per_degree: float = config.METRES_PER_DEGREE) -> Column:
    """Distance from a centre to a straight segment, in a flat frame at the centre.

    North is Δlat × metres_per_degree and east Δlon × metres_per_degree × cos(centre lat);
    the closest point is the projection of the centre clamped to the segment.
    """
    clat, clon = _col(c_lat), _col(c_lon)
    k_east = F.lit(metres_per_degree) * F.cos(F.radians(clat))
    ay = (_col(lat1) - clat) * F.lit(metres_per_degree)
    ax = (_col(lon1) - clon) * k_east
    by = (_col(lat2) - clat) * F.lit(metres_per_degree)
    bx = (_col(lon2) - clon) * k_east
    dy, dx = by - ay, bx - ax
    len2 = dy * dy + dx * dx
    t = F.when(len2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), -(ay * dy + ax * dx) / len2))) \
        .otherwise(F.lit(0.0))
    py, px = ay + t * dy, ax + t * dx
    return F.sqrt(py * py + px * px)


def lat_pad_degrees(radius_m: float, metres_per_degree: float = config.METRES_PER_DEGREE) -> float:
    """Latitude span that covers ``radius_m``, with a small safety margin."""
    return radius_m / metres_per_degree * 1.001


def lon_pad_degrees(abs_lat: Column, radius_m: float,
                    metres_per_degree: float = config.METRES_PER_DEGREE) -> Column:
    """Longitude span that covers ``radius_m`` at latitudes up to ``abs_lat``."""
    lat_pad = lat_pad_degrees(radius_m, metres_per_degree)
    worst = F.least(F.lit(89.0), abs_lat + F.lit(lat_pad))
    return F.lit(lat_pad) / F.cos(F.radians(worst))


def earth_lat_pad_degrees(radius_m: float, earth_radius_m: float = config.EARTH_RADIUS_M) -> float:
    """Latitude span of a great-circle radius, with a safety margin."""
    return math.degrees(radius_m / earth_radius_m) * 1.001


def z_order(lat: str | Column, lon: str | Column) -> Column:
    """A long that orders places along a curve on which near ones mostly stay near.

    The bits of both coordinates alternate, 16 of each.
    """
    def spread(x, degrees):
        inside = F.coalesce(F.nanvl(_col(x), F.lit(0.0)), F.lit(0.0)) / degrees + 0.5
        bits = F.least(F.greatest(F.floor(inside * 65536), F.lit(0)), F.lit(65535)).cast("long")
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    return F.shiftleft(spread(lat, 180.0), 1).bitwiseOR(spread(lon, 360.0))
