"""Zone operators: which zones count in the study, zone centroids and nearest-zone assignment."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.geo import NY_LONG_ISLAND_FTUS, LambertConic, inverse_lambert

# Zone centroids are shipped to the tasks with the nearest-zone function only up to this many zones.
MAX_LITERAL_ZONES = 20_000
# So are the vertices of the zone polygons; the study's zones have about 30,000.
MAX_VERTICES = 1_000_000


def zone_flags(zones: DataFrame, hot: tuple[int, ...]) -> DataFrame:
    """One row per lookup zone: whether it is complete, barred, and allowed as pickup or dropoff.

    A zone is barred from pickups when its lookup row has no NULL field and its name contains
    ``Airport`` (case-sensitive) or its service zone is exactly ``Yellow Zone``.
    """
    complete = F.lit(True)
    for c in zones.columns:
        complete = complete & F.col(c).isNotNull()
    barred = complete & (
        F.coalesce(F.col("Zone").contains("Airport"), F.lit(False))
        | F.coalesce(F.col("service_zone") == "Yellow Zone", F.lit(False))
    )
    is_hot = F.col("LocationID").isin(list(hot))
    return zones.select(
        F.col("LocationID").cast("bigint").alias("location_id"),
        complete.alias("complete"),
        barred.alias("barred"),
        (is_hot & ~barred).alias("pickup_ok"),
        is_hot.alias("dropoff_ok"),
    )


def eligible_zones(zones: DataFrame, hot: tuple[int, ...]) -> DataFrame:
    return zone_flags(zones, hot).select("location_id", "barred", "pickup_ok", "dropoff_ok")


def barred_zones(zones: DataFrame) -> DataFrame:
    return zone_flags(zones, ()).where("barred").select("location_id")


def attach_zone_flags(trips: DataFrame, flags: DataFrame, as_coded: bool = False) -> DataFrame:
    """Add ``pickup_zone_ok`` and ``dropoff_zone_ok`` to trips; Spark broadcasts the small flag table.

    Allow list (default): an end passes only if its zone is eligible for that role. Deny list
    (``as_coded``): an end fails only if its zone is a complete lookup row that is not eligible;
    other ids inside the valid range pass.
    """
    pu = flags.select(
        F.col("location_id").alias("_pu_id"),
        (F.col("pickup_ok") if not as_coded else ~(F.col("complete") & ~F.col("pickup_ok"))).alias("_pu_ok"),
    )
    do = flags.select(
        F.col("location_id").alias("_do_id"),
        (F.col("dropoff_ok") if not as_coded else ~(F.col("complete") & ~F.col("dropoff_ok"))).alias("_do_ok"),
    )
    out = trips.join(pu, trips["pulocationid"] == pu["_pu_id"], "left").join(
        do, F.col("dolocationid") == do["_do_id"], "left"
    )
    if as_coded:
        pu_ok = F.coalesce(F.col("_pu_ok"), F.lit(True)) & F.coalesce(F.col("pulocationid").between(1, 263), F.lit(False))
        do_ok = F.coalesce(F.col("_do_ok"), F.lit(True)) & F.coalesce(F.col("dolocationid").between(1, 263), F.lit(False))
    else:
        pu_ok = F.coalesce(F.col("_pu_ok"), F.lit(False))
        do_ok = F.coalesce(F.col("_do_ok"), F.lit(False))
    return out.withColumns({"pickup_zone_ok": pu_ok, "dropoff_zone_ok": do_ok}).drop("_pu_id", "_pu_ok", "_do_id", "_do_ok")


def reproject_points(df: DataFrame, x: str, y: str, lon: str = "longitude", lat: str = "latitude", proj: LambertConic = NY_LONG_ISLAND_FTUS) -> DataFrame:
    """Add longitude and latitude of projected columns ``x``, ``y`` (already numeric)."""
    lo, la = inverse_lambert(F.col(x), F.col(y), proj)
    return df.withColumns({lon: lo, lat: la})


def polygon_centroids(vertices: DataFrame, proj: LambertConic = NY_LONG_ISLAND_FTUS) -> DataFrame:
    """Area centroid of each zone, in longitude and latitude.

    Vertices are reprojected first and the centroid is taken in the longitude-latitude plane.
    Each ring is closed by joining its last vertex to its first (a ring that already repeats
    its first vertex adds a zero-length edge). Signed shoelace sums make counter-clockwise rings
    add area and clockwise rings (holes) subtract it; separate parts simply add up. A per-zone
    origin is subtracted before the products to avoid cancellation. Zero total area gives NULL.

    The vertex table is hash-partitioned once by zone; the ring window and the zone aggregate
    both reuse that partitioning, so the job has a single shuffle.
    """
    lon, lat = inverse_lambert(F.col("x"), F.col("y"), proj)
    pts = vertices.select("location_id", "ring", "seq", lon.alias("px"), lat.alias("py")).repartition("location_id")
    zone = Window.partitionBy("location_id")
    ring = Window.partitionBy("location_id", "ring").orderBy("seq")
    pts = pts.withColumns({"ox": F.min("px").over(zone), "oy": F.min("py").over(zone)})
    pts = pts.withColumns({"u": F.col("px") - F.col("ox"), "v": F.col("py") - F.col("oy")})
    pts = pts.withColumns(
        {
            "u1": F.coalesce(F.lead("u").over(ring), F.first("u").over(ring)),
            "v1": F.coalesce(F.lead("v").over(ring), F.first("v").over(ring)),
        }
    )
    cross = F.col("u") * F.col("v1") - F.col("u1") * F.col("v")
    sums = pts.groupBy("location_id").agg(
        F.sum(cross).alias("a2"),
        F.sum((F.col("u") + F.col("u1")) * cross).alias("cx6"),
        F.sum((F.col("v") + F.col("v1")) * cross).alias("cy6"),
        F.first("ox").alias("ox"),
        F.first("oy").alias("oy"),
    )
    area_ok = F.col("a2") != 0
    return sums.select(
        F.col("location_id").cast("bigint").alias("location_id"),
        F.when(area_ok, F.col("ox") + F.col("cx6") / (F.lit(3.0) * F.col("a2"))).alias("longitude"),
        F.when(area_ok, F.col("oy") + F.col("cy6") / (F.lit(3.0) * F.col("a2"))).alias("latitude"),
    )


def centroid_table(centroids: DataFrame, max_zones: int = MAX_LITERAL_ZONES) -> list[tuple[int, float, float]]:
    """The zone centroids as (id, longitude, latitude) tuples, sorted by id.

    A dimension of one row per zone; more than ``max_zones`` of them raise an error.
    """
    rows = centroids.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).take(max_zones + 1)
    if len(rows) > max_zones:
        raise ValueError(f"more than {max_zones} zone centroids; the table is too large to ship to every task")
    return sorted((int(r.location_id), float(r.longitude), float(r.latitude)) for r in rows)


def nearest_zone(
    points: DataFrame,
    centroids: DataFrame,
    lon: str = "longitude",
    lat: str = "latitude",
    out: str = "taxi_location_id",
    max_zones: int = MAX_LITERAL_ZONES,
) -> DataFrame:
    """Add the id of the zone whose centroid is nearest in plain degree distance.

    The centroid table (one row per zone, size-checked) is shipped with the function to every
    task, which scores its Arrow batches of points against all centroids with vectorised NumPy
    (in blocks that bound memory) and takes the first minimum; centroids are sorted by id, so
    ties go to the lower id. Points are never shuffled and no point-zone pairs are emitted.
    Spark evaluates the function once per row in its own plan node, so later filters on the
    result cannot duplicate the work. There is no distance cutoff; NULL coordinates give NULL.
    More than ``max_zones`` centroids raise an error.
    """
    table = centroid_table(centroids, max_zones)
    ids = np.array([t[0] for t in table], dtype=np.int64)
    cx = np.array([t[1] for t in table], dtype=float)
    cy = np.array([t[2] for t in table], dtype=float)
    block = max(1, 4_000_000 // max(1, len(ids)))

    @F.pandas_udf("bigint")
    def nearest(x: pd.Series, y: pd.Series) -> pd.Series:
        xv, yv = x.to_numpy(dtype=float, na_value=np.nan), y.to_numpy(dtype=float, na_value=np.nan)
        result = pd.array([pd.NA] * len(xv), dtype="Int64")
        ok = np.flatnonzero(~(np.isnan(xv) | np.isnan(yv)))
        if len(ids) == 0 or len(ok) == 0:
            return pd.Series(result)
        found = np.empty(len(ok), dtype=np.int64)
        for start in range(0, len(ok), block):
            rows = ok[start : start + block]
            d = np.sqrt((xv[rows, None] - cx[None, :]) ** 2 + (yv[rows, None] - cy[None, :]) ** 2)
            found[start : start + len(rows)] = ids[np.argmin(d, axis=1)]
        result[ok] = found
        return pd.Series(result)

    return points.withColumn(out, nearest(F.col(lon), F.col(lat)))


def containing_zone(points: DataFrame, vertices: DataFrame, x: str, y: str, out: str = "containing_id", max_vertices: int = MAX_VERTICES) -> DataFrame:
    """Add the id of the zone whose area holds the point, in the plane of the vertices.

    Edges are straight and open rings are closed. A zone holds a point when its rings wind around
    it more often one way than the other, so clockwise rings are holes and separate parts count.
    No zone, or a NULL coordinate, gives NULL; of several the lowest id wins. The polygons are a
    dimension of fixed size, shipped with the function; more than ``max_vertices`` rows raise an
    error.
    """
    rows = vertices.select("location_id", "ring", "seq", "x", "y").distinct().take(max_vertices + 1)
    if len(rows) > max_vertices:
        raise ValueError(f"more than {max_vertices} polygon vertices; the table is too large to ship to every task")
    table = pd.DataFrame(rows, columns=["location_id", "ring", "seq", "x", "y"]).sort_values(["location_id", "ring", "seq"])
    edges = []
    for zone, part in table.groupby("location_id"):
        rings = [ring[["x", "y"]].to_numpy(float) for _, ring in part.groupby("ring")]
        edges.append((int(zone), np.concatenate([np.hstack((ring, np.roll(ring, -1, axis=0))) for ring in rings])))

    @F.pandas_udf("bigint")
    def containing(xs: pd.Series, ys: pd.Series) -> pd.Series:
        px, py = xs.to_numpy(dtype=float, na_value=np.nan), ys.to_numpy(dtype=float, na_value=np.nan)
        result = pd.array([pd.NA] * len(px), dtype="Int64")
        for zone, e in reversed(edges):
            near = np.flatnonzero((px >= e[:, 0].min()) & (px <= e[:, 0].max()) & (py >= e[:, 1].min()) & (py <= e[:, 1].max()))
            if not len(near):
                continue
            (x1, y1, x2, y2), qx, qy = e.T, px[near, None], py[near, None]
            side = (x2 - x1) * (qy - y1) - (qx - x1) * (y2 - y1)
            turns = ((y1 <= qy) & (y2 > qy) & (side > 0)).sum(axis=1) - ((y2 <= qy) & (y1 > qy) & (side < 0)).sum(axis=1)
            result[near[turns > 0]] = zone
        return pd.Series(result)

    return points.withColumn(out, containing(F.col(x), F.col(y)))
