"""Neighbouring zones and how alike they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def touching_zones(vertices: DataFrame) -> DataFrame:
    """location_id and neighbour for every two zones that share a vertex, both ways."""
    corners = vertices.select("x", "y", F.col("location_id").cast("bigint").alias("location_id")).distinct()
    others = corners.withColumnRenamed("location_id", "neighbour")
    return corners.join(others, ["x", "y"]).where(F.col("location_id") != F.col("neighbour")).select("location_id", "neighbour").distinct()


def neighbour_correlation(counts: DataFrame, touching: DataFrame, roles: tuple[str, ...]) -> DataFrame:
    """Local and overall Moran's I of the counts (role, location_id, n) over all zones with a neighbour.

    Zones without a count have 0. With z for a zone's distance from the mean in standard deviations,
    local_i is z times the mean z of its neighbours, and moran_i the mean of local_i over the role's
    zones; both are NULL where all counts are equal.
    """
    zones = touching.groupBy("location_id").agg(F.count("*").cast("int").alias("neighbours"))
    every = zones.withColumn("role", F.explode(F.array(*[F.lit(role) for role in roles])))
    known = every.join(counts.select("role", "location_id", "n"), ["role", "location_id"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    role = Window.partitionBy("role")
    spread = F.stddev_pop("n").over(role)
    scored = known.withColumn("z", F.when(F.min("n").over(role) < F.max("n").over(role), (F.col("n") - F.avg("n").over(role)) / spread))
    around = touching.join(scored.select("role", F.col("location_id").alias("neighbour"), F.col("n").alias("near_n"), F.col("z").alias("near_z")), "neighbour")
    means = around.groupBy("role", "location_id").agg(F.avg("near_n").alias("neighbour_mean"), F.avg("near_z").alias("near_z"))
    local = scored.join(means, ["role", "location_id"]).withColumn("local_i", F.col("z") * F.col("near_z"))
    return local.select("role", "location_id", "n", "neighbours", "neighbour_mean", "local_i", F.avg("local_i").over(role).alias("moran_i"))
