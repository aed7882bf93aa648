"""Edge cases of the trip rules and the scalar helpers, under both curation profiles."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from curbside.config import AS_CODED, CORRECTED, TripRules
from curbside.functions import rules as R
from curbside.functions.geo import inverse_lambert, numeric_text
from curbside.functions.temporal import duration_seconds, hour_from_text, parse_date, shift_timezone, slice_date_text

TS = dt.datetime


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize(
    "extra,ts,corrected,as_coded",
    [
        (1.0, TS(2022, 7, 4, 23, 0), True, False),  # Monday 23:00, overnight band
        (0.5, TS(2022, 7, 4, 20, 30), False, True),  # Monday 20:30: rush ends at 20:00 unless as coded
        (0.5, TS(2022, 7, 9, 17, 0), False, False),  # Saturday
        (0.0, TS(2022, 7, 4, 12, 0), False, False),  # zero surcharge never passes
        (1.0, TS(2022, 7, 5, 5, 59), True, False),  # before 06:00
        (1.0, TS(2022, 7, 5, 6, 0), False, False),
        (0.5, TS(2022, 7, 5, 16, 0), True, True),
        (float("nan"), TS(2022, 7, 5, 16, 0), False, False),
        (None, TS(2022, 7, 5, 16, 0), False, False),
    ],
)
def test_time_surcharge(spark, extra, ts, corrected, as_coded):
    rows = [(extra, ts)]
    schema = "extra double, ts timestamp_ntz"
    rules = TripRules()
    assert one(spark, rows, schema, R.rule_time_surcharge(F.col("extra"), F.col("ts"), rules, CORRECTED)) == [corrected]
    assert one(spark, rows, schema, R.rule_time_surcharge(F.col("extra"), F.col("ts"), rules, AS_CODED)) == [as_coded]


def test_duration_and_ranges(spark):
    got = one(spark, [(0,), (-1,), (None,)], "s long", R.rule_duration(F.col("s")))
    assert got == [True, False, False]
    got = one(spark, [(0,), (1,), (263,), (264,), (None,)], "z long", R.rule_in_range(F.col("z"), 1, 263))
    assert got == [False, True, True, False, False]
    got = one(spark, [(float("nan"),), (0.0,), (-0.01,)], "d double", R.rule_lower_bound(F.col("d"), 0))
    assert got == [False, True, False]


def test_tip_and_hail_rules(spark):
    got = one(spark, [(2.0, 1), (0.0, 2), (2.0, 2), (None, 1)], "tip double, pay long", R.rule_tip_payment(F.col("tip"), F.col("pay")))
    assert got == [True, True, False, False]
    got = one(spark, [(0.3, 1.0), (0.0, 2.0), (0.0, 1.0), (0.3, 2.0), (1.0, 1.0)], "a double, t double", R.rule_hail_surcharge(F.col("a"), F.col("t")))
    assert got == [True, True, False, False, False]


def test_shift_timezone_summer_and_winter(spark):
    got = one(spark, [(TS(2022, 7, 1, 2, 0),), (TS(2022, 1, 1, 2, 0),)], "ts timestamp_ntz", shift_timezone(F.col("ts")))
    assert got == [TS(2022, 6, 30, 22, 0), TS(2021, 12, 31, 21, 0)]


def test_duration_ignores_session_zone(spark):
    # Across the spring-forward night the wall-clock difference is still two hours.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one(spark, [(TS(2022, 3, 13, 1, 30), TS(2022, 3, 13, 3, 30))], "a timestamp_ntz, b timestamp_ntz", duration_seconds("a", "b"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [7200]


def test_text_parsing(spark):
    assert one(spark, [("17:05:00",), ("9:05:00",), (None,)], "t string", hour_from_text(F.col("t"))) == [17, None, None]
    got = one(spark, [("13/45/2022",), ("1/5/2022",), ("01/05/2022",), (None,)], "d string", parse_date(F.col("d")))
    assert got == [None, None, dt.date(2022, 1, 5), None]
    y, m, d = slice_date_text(F.col("d"))
    rows = spark.createDataFrame([("3/7/2022",), ("03/07/2022",)], "d string").select(y, m, d).collect()
    assert [tuple(r) for r in rows] == [("22", "3/", "/2"), ("2022", "03", "07")]


def test_numeric_text(spark):
    got = one(spark, [("984250",), ("1.5e3",), ("abc",), ("NaN",), (None,), ("0",)], "s string", numeric_text(F.col("s")))
    assert got == [984250.0, 1500.0, None, None, None, 0.0]


def _forward_lcc(lon, lat):
    """Forward EPSG:2263 projection (Snyder 1987, eq. 15-1, 15-2, 14-15), to test the inverse."""
    from curbside.functions.geo import NY_LONG_ISLAND_FTUS as P

    k = P.constants()
    e = math.sqrt(k["e2"])
    phi = math.radians(lat)
    s = math.sin(phi)
    t = math.tan(math.pi / 4 - phi / 2) / ((1 - e * s) / (1 + e * s)) ** (e / 2)
    rho = k["a"] * k["F"] * t ** k["n"]
    theta = k["n"] * math.radians(lon - P.origin_lon)
    x = rho * math.sin(theta) / P.unit_m + P.false_easting
    y = (k["rho0"] - rho * math.cos(theta)) / P.unit_m + P.false_northing
    return x, y


def test_reprojection_origin_and_round_trip(spark):
    pts = [(-74.0, 40.0 + 10 / 60), (-73.95, 40.78), (-73.75, 40.6), (-74.2, 40.9)]
    rows = [(984250.0, 0.0)] + [_forward_lcc(lo, la) for lo, la in pts[1:]]
    lon, lat = inverse_lambert(F.col("x"), F.col("y"))
    got = spark.createDataFrame(rows, "x double, y double").select(lon, lat).collect()
    for (glon, glat), (wlon, wlat) in zip(got, pts):
        assert math.isclose(glon, wlon, abs_tol=1e-9) and math.isclose(glat, wlat, abs_tol=1e-9)
    nulls = spark.createDataFrame([(None, 1.0)], "x double, y double").select(lon, lat).collect()
    assert tuple(nulls[0]) == (None, None)


def test_trip_rules_need_zone_flags(spark):
    names = set(R.trip_rules(TripRules(), CORRECTED))
    assert {"year", "pickup_zone", "dropoff_zone", "present"} <= names
    assert "year" not in R.trip_rules(TripRules(), AS_CODED)
