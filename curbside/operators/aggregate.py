"""Grouped counts behind the maps and trend charts, hot-spot search and top-k lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def zone_counts(trips: DataFrame, incidents: DataFrame | None = None) -> DataFrame:
    """(role, location_id, n): trips per pickup and dropoff zone, and incidents per zone.

    Trip roles are unpivoted with a generator and counted in one grouped aggregate; partial
    aggregation per partition keeps a zone holding a large share of all rows from landing on
    one task as raw rows. NULL zones are not counted.
    """
    roles = trips.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pulocationid").cast("bigint").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("dolocationid").cast("bigint").alias("location_id")),
            )
        ).alias("kv")
    ).select("kv.role", "kv.location_id")
    if incidents is not None:
        roles = roles.unionByName(
            incidents.select(F.lit("incident").alias("role"), F.col("taxi_location_id").cast("bigint").alias("location_id"))
        )
    return roles.where(F.col("location_id").isNotNull()).groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("n"))


def hotspot_zones(incidents: DataFrame, min_count: int = 30, zone_col: str = "taxi_location_id") -> DataFrame:
    """Zones with at least ``min_count`` incident rows."""
    counts = incidents.where(F.col(zone_col).isNotNull()).groupBy(F.col(zone_col).cast("bigint").alias("location_id")).agg(
        F.count(F.lit(1)).alias("incidents")
    )
    return counts.where(F.col("incidents") >= min_count)


def top_zones(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zones with the largest count per role, ties to the lower id, ranked 1..k.

    The input has at most one row per (role, zone), so the per-role window is small.
    """
    w = Window.partitionBy("role").orderBy(F.col("n").desc(), F.col("location_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("role", F.col("rank").cast("int"), "location_id", "n")


def trips_by_zone_day(curated_trips: DataFrame) -> DataFrame:
    """Valid trips per (pickup zone, date)."""
    return curated_trips.groupBy(F.col("pulocationid").alias("location_id"), "date").agg(F.count(F.lit(1)).alias("taxi_count"))


def incidents_by_zone_day(curated_incidents: DataFrame) -> DataFrame:
    return curated_incidents.groupBy(
        F.col("taxi_location_id").alias("location_id"), F.col("occur_date").alias("date")
    ).agg(F.count(F.lit(1)).alias("shootings_count"))


def zone_daily_series(curated_trips: DataFrame, curated_incidents: DataFrame) -> DataFrame:
    """One row per (pickup zone, date) with valid pickups, and the incidents placed in that zone
    that day (0 if none). Both sides are aggregated before the join."""
    trips = trips_by_zone_day(curated_trips)
    inc = incidents_by_zone_day(curated_incidents)
    out = trips.join(inc, ["location_id", "date"], "left")
    return out.select(
        F.col("location_id").cast("bigint"),
        "date",
        F.col("taxi_count").cast("bigint"),
        F.coalesce(F.col("shootings_count"), F.lit(0)).cast("bigint").alias("shootings_count"),
    )


def zone_calendar_series(counts: DataFrame) -> DataFrame:
    """Every calendar day of every zone from its first pickup to the last day of all zones, with 0
    for days without pickups. ``counts`` is a written or checkpointed ``trips_by_zone_day`` table;
    it is read several times."""
    last_day = counts.agg(F.max("date").alias("last")).select("last").scalar()
    zones = counts.groupBy("location_id").agg(F.min("date").alias("first"))
    days = zones.select("location_id", F.explode(F.sequence("first", last_day)).alias("date"))
    return days.join(counts, ["location_id", "date"], "left").select(
        F.col("location_id").cast("bigint"), "date", F.coalesce("taxi_count", F.lit(0)).cast("bigint").alias("taxi_count")
    )


def join_either_endpoint(curated_trips: DataFrame, curated_incidents: DataFrame) -> DataFrame:
    """Trips of a day whose pickup or dropoff zone had incidents that day.

    Each trip contributes once to each distinct zone among its two ends (a trip with both ends
    in one zone counts once). Trips and incidents are reduced to (date, zone) counts before the
    equi-join, so the join input grows with days x zones, not with trips.
    """
    ends = curated_trips.select(
        "date", F.explode(F.array_distinct(F.array(F.col("pulocationid"), F.col("dolocationid")))).alias("location_id")
    )
    trips = ends.where(F.col("location_id").isNotNull()).groupBy("date", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    inc = incidents_by_zone_day(curated_incidents)
    return trips.join(inc, ["date", "location_id"], "inner").select(
        "date", F.col("location_id").cast("bigint"), F.col("trips").cast("bigint"), F.col("shootings_count").cast("bigint")
    )


def demand_around_incidents(curated_trips: DataFrame, curated_incidents: DataFrame, reach: int = 12) -> DataFrame:
    """Mean trips at a zone on each of the days before and after an incident there.

    An event is a zone and date with incidents. A trip belongs to the zones at its two ends, once
    if they are the same. Days outside the range of the trips are left out; days inside it
    without trips count as 0. Trips are counted per zone and day first, so the join with the
    events moves a table of zones x days rows, whatever the number of trips.
    """
    ends = F.explode(F.array_distinct(F.array("pulocationid", "dolocationid")).cast("array<bigint>")).alias("location_id")
    counts = curated_trips.select("date", ends).groupBy("location_id", "date").agg(F.count("*").alias("n"))
    bounds = curated_trips.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    events = curated_incidents.select(F.col("taxi_location_id").cast("bigint").alias("location_id"), "occur_date").distinct()
    days = (
        events.withColumn("day_offset", F.explode(F.sequence(F.lit(-reach), F.lit(reach))))
        .withColumn("date", F.date_add("occur_date", F.col("day_offset")))
        .where(F.col("date").between(bounds.select("first").scalar(), bounds.select("last").scalar()))
    )
    followed = days.join(counts, ["location_id", "date"], "left").groupBy("location_id", "day_offset")
    totals = followed.agg(F.count("*").alias("events"), F.coalesce(F.sum("n"), F.lit(0)).alias("trips"))
    return totals.withColumn("mean_trips", F.col("trips") / F.col("events"))
