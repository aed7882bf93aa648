"""Map projection as Column math.

Incident coordinates and zone polygons come in New York Long Island state-plane feet
(EPSG:2263, a Lambert conformal conic projection on the GRS80 ellipsoid). Converting them to
longitude and latitude with built-in Column expressions keeps the work inside whole-stage code
generation instead of a per-row Python UDF. The inverse uses the ellipsoidal formulas and the
four-term latitude series from Snyder (1987), *Map Projections: A Working Manual*, USGS PP 1395.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

US_SURVEY_FOOT_M = 1200.0 / 3937.0


@dataclass(frozen=True)
class LambertConic:
    """A two-parallel Lambert conformal conic projection on an ellipsoid (angles in degrees)."""

    semi_major_m: float
    inverse_flattening: float
    parallel_1: float
    parallel_2: float
    origin_lat: float
    origin_lon: float
    false_easting: float
    false_northing: float
    unit_m: float

    def constants(self) -> dict[str, float]:
        a = self.semi_major_m
        f = 1.0 / self.inverse_flattening
        e2 = 2 * f - f * f
        e = math.sqrt(e2)

        def m(phi: float) -> float:
            return math.cos(phi) / math.sqrt(1 - e2 * math.sin(phi) ** 2)

        def t(phi: float) -> float:
            s = math.sin(phi)
            return math.tan(math.pi / 4 - phi / 2) / ((1 - e * s) / (1 + e * s)) ** (e / 2)

        p1, p2, p0 = (math.radians(v) for v in (self.parallel_1, self.parallel_2, self.origin_lat))
        n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
        big_f = m(p1) / (n * t(p1) ** n)
        rho0 = a * big_f * t(p0) ** n
        return {"a": a, "e2": e2, "n": n, "F": big_f, "rho0": rho0}


# EPSG:2263, NAD83 / New York Long Island (ftUS): standard parallels 41 deg 02 min and
# 40 deg 40 min N, origin 40 deg 10 min N 74 deg W, false easting 984,250 ft, false northing 0.
NY_LONG_ISLAND_FTUS = LambertConic(
    semi_major_m=6378137.0,
    inverse_flattening=298.257222101,
    parallel_1=41.0 + 2.0 / 60.0,
    parallel_2=40.0 + 40.0 / 60.0,
    origin_lat=40.0 + 10.0 / 60.0,
    origin_lon=-74.0,
    false_easting=984250.0,
    false_northing=0.0,
    unit_m=US_SURVEY_FOOT_M,
)


def inverse_lambert(x: Column, y: Column, proj: LambertConic = NY_LONG_ISLAND_FTUS) -> tuple[Column, Column]:
    """Longitude and latitude (degrees) of projected coordinates ``x``, ``y`` in the projection's unit.

    NULL in either input gives NULL out. The datum shift from NAD83 to WGS84 is taken as zero.
    """
    k = proj.constants()
    n, a, big_f, rho0, e2 = k["n"], k["a"], k["F"], k["rho0"], k["e2"]
    xm = (x - F.lit(proj.false_easting)) * F.lit(proj.unit_m)
    ym = (y - F.lit(proj.false_northing)) * F.lit(proj.unit_m)
    dy = F.lit(rho0) - ym
    sign = 1.0 if n > 0 else -1.0
    rho = F.lit(sign) * F.sqrt(xm * xm + dy * dy)
    theta = F.atan2(F.lit(sign) * xm, F.lit(sign) * dy)
    t = F.pow(rho / F.lit(a * big_f), F.lit(1.0 / n))
    chi = F.lit(math.pi / 2) - F.lit(2.0) * F.atan(t)
    e4, e6, e8 = e2 * e2, e2 * e2 * e2, e2 * e2 * e2 * e2
    c2 = e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360
    c4 = 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520
    c6 = 7 * e6 / 120 + 81 * e8 / 1120
    c8 = 4279 * e8 / 161280
    phi = (
        chi
        + F.lit(c2) * F.sin(F.lit(2.0) * chi)
        + F.lit(c4) * F.sin(F.lit(4.0) * chi)
        + F.lit(c6) * F.sin(F.lit(6.0) * chi)
        + F.lit(c8) * F.sin(F.lit(8.0) * chi)
    )
    lon = F.degrees(theta / F.lit(n)) + F.lit(proj.origin_lon)
    lat = F.degrees(phi)
    return lon, lat


def numeric_text(c: Column) -> Column:
    """Text read as a double; NULL when it is not a finite number."""
    v = c.try_cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
