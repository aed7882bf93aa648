"""Zone eligibility, polygon centroids and nearest-zone assignment on small made-up zones."""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import functions as F

from curbside.functions.geo import NY_LONG_ISLAND_FTUS, inverse_lambert
from curbside.operators.zones import containing_zone, eligible_zones, nearest_zone, polygon_centroids
from curbside.plans import jobs
from tests.test_rules_and_functions import _forward_lcc


def test_eligible_zones_rules(spark):
    # Made-up lookup rows for the test, one per rule case.
    zones = spark.createDataFrame(
        [
            (1, "EWR", "Newark Airport", "EWR"),
            (2, "Queens", "Jamaica", "Boro Zone"),
            (3, "Manhattan", "Midtown", "Yellow Zone"),
            (4, None, "JFK Airport", "Airports"),  # incomplete row: never barred
            (5, "Queens", "airport road", "Boro Zone"),  # lower-case is not an airport
            (6, "Queens", "Astoria", "Boro Zone"),
        ],
        "LocationID long, Borough string, Zone string, service_zone string",
    )
    got = {r.location_id: (r.barred, r.pickup_ok, r.dropoff_ok) for r in eligible_zones(zones, (1, 2, 3, 4, 5)).collect()}
    assert got == {
        1: (True, False, True),
        2: (False, True, True),
        3: (True, False, True),
        4: (False, True, True),
        5: (False, True, True),
        6: (False, False, False),
    }


def _square(zone, ring, x0, y0, side, clockwise=False, close=False):
    pts = [(x0, y0), (x0 + side, y0), (x0 + side, y0 + side), (x0, y0 + side)]
    if clockwise:
        pts = pts[::-1]
    if close:
        pts.append(pts[0])
    return [(zone, ring, i, float(x), float(y)) for i, (x, y) in enumerate(pts)]


def _ring_centroid(coords):
    """Area and centroid of a closed ring by the shoelace formula (brute force)."""
    a = cx = cy = 0.0
    for (x0, y0), (x1, y1) in zip(coords, coords[1:] + coords[:1]):
        c = x0 * y1 - x1 * y0
        a += c
        cx += (x0 + x1) * c
        cy += (y0 + y1) * c
    return a / 2, cx, cy


def test_polygon_centroids_with_hole_and_parts(spark):
    verts = (
        _square(1, 0, 1000000, 200000, 10000)
        + _square(2, 0, 1000000, 220000, 10000, close=True)
        + _square(2, 1, 1002000, 222000, 3000, clockwise=True)
        + _square(3, 0, 1020000, 200000, 5000)
        + _square(3, 1, 1040000, 200000, 5000)
    )
    df = spark.createDataFrame(verts, "location_id long, ring int, seq int, x double, y double")
    got = {r.location_id: (r.longitude, r.latitude) for r in polygon_centroids(df).collect()}

    lon, lat = inverse_lambert(F.col("x"), F.col("y"), NY_LONG_ISLAND_FTUS)
    deg = df.select("location_id", "ring", "seq", lon.alias("lo"), lat.alias("la")).orderBy("location_id", "ring", "seq").collect()
    for zone in (1, 2, 3):
        a = cx = cy = 0.0
        for ring in {r.ring for r in deg if r.location_id == zone}:
            coords = [(r.lo, r.la) for r in deg if r.location_id == zone and r.ring == ring]
            ra, rcx, rcy = _ring_centroid(coords)
            a, cx, cy = a + ra, cx + rcx, cy + rcy
        want = (cx / (6 * a), cy / (6 * a))
        assert math.isclose(got[zone][0], want[0], rel_tol=1e-9) and math.isclose(got[zone][1], want[1], rel_tol=1e-9)


def test_zero_area_zone_gives_null(spark):
    # A ring that runs out and back along the same edge encloses no area.
    verts = [(9, 0, 0, 1000000.0, 200000.0), (9, 0, 1, 1001000.0, 201000.0), (9, 0, 2, 1000000.0, 200000.0)]
    got = polygon_centroids(spark.createDataFrame(verts, "location_id long, ring int, seq int, x double, y double")).collect()
    assert got[0].longitude is None and got[0].latitude is None


def test_nearest_zone_ties_and_nulls(spark):
    cents = spark.createDataFrame([(7, 1.0, 0.0), (2, -1.0, 0.0), (5, 0.0, 3.0)], "location_id long, longitude double, latitude double")
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.9, 0.1), (3, None, 1.0), (4, 0.0, 100.0)], "pid int, longitude double, latitude double")
    got = {r.pid: r.taxi_location_id for r in nearest_zone(pts, cents).collect()}
    assert got == {1: 2, 2: 7, 3: None, 4: 5}


def test_nearest_zone_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    cents = [(int(i), float(x), float(y)) for i, x, y in zip(range(1, 60), rng.normal(size=59), rng.normal(size=59))]
    pts = [(int(i), float(x), float(y)) for i, x, y in zip(range(500), rng.normal(size=500) * 2, rng.normal(size=500) * 2)]
    c = spark.createDataFrame(cents, "location_id long, longitude double, latitude double")
    p = spark.createDataFrame(pts, "pid int, longitude double, latitude double")
    got = {r.pid: r.taxi_location_id for r in nearest_zone(p, c).collect()}
    for pid, x, y in pts:
        want = min(cents, key=lambda t: (math.sqrt((x - t[1]) ** 2 + (y - t[2]) ** 2), t[0]))[0]
        assert got[pid] == want


def test_forward_projection_helper_is_consistent():
    x, y = _forward_lcc(-74.0, 40.0 + 10 / 60)
    assert math.isclose(x, 984250.0, abs_tol=1e-6) and math.isclose(y, 0.0, abs_tol=1e-6)


def test_containing_zone_with_hole_and_second_part(spark):
    square = lambda x, y, side: [(x, y), (x + side, y), (x + side, y + side), (x, y + side)]
    rings = {(2, 0): square(0, 0, 10), (2, 1): square(4, 4, 2)[::-1], (2, 2): [*square(20, 0, 5), (20, 0)], (1, 0): square(8, 8, 4)}
    vertices = [(zone, ring, i, float(x), float(y)) for (zone, ring), points in rings.items() for i, (x, y) in enumerate(points)]
    points = {(1.0, 1.0): 2, (5.0, 5.0): None, (22.0, 3.0): 2, (9.0, 9.0): 1, (11.0, 11.0): 1, (15.0, 1.0): None, (None, 1.0): None}
    df = containing_zone(spark.createDataFrame(list(points), "px double, py double"), spark.createDataFrame(vertices, "location_id long, ring int, seq int, x double, y double"), "px", "py")
    assert {(r.px, r.py): r.containing_id for r in df.collect()} == points


def test_audit_covers_every_placed_incident(spark, sf001):
    audit = jobs.zone_assignment_audit(spark, sf001).groupBy("assigned_id").agg(F.sum("incidents").alias("n")).collect()
    placed = jobs.zone_counts(spark, sf001).where("role = 'incident'").collect()
    assert {(r.assigned_id, r.n) for r in audit} == {(r.location_id, r.n) for r in placed}
    inside = jobs.zone_assignment_audit(spark, sf001).where("assigned_id = containing_id").agg(F.sum("incidents")).first()[0]
    assert inside > 0.5 * sum(r.n for r in placed)


def test_incident_forecast_gain_agrees_with_the_forecasts(spark, sf001):
    gain = {r.model: r for r in jobs.incident_forecast_gain(spark, sf001).collect()}
    last = jobs.forecast_error(spark, sf001).first()
    assert set(gain) == {"forest", "arimax"} and gain["forest"].n == last.n and abs(gain["forest"].rmse_last - last.rmse) < 1e-9
    assert all(r.rmse_with >= 0 and r.rmse_without >= 0 for r in gain.values())
