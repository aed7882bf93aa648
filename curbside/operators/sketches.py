"""Approximate summaries that aggregate in bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duration_quantiles(trips: DataFrame, group: str = "pulocationid", value: str = "trip_time_seconds", accuracy: int = 10_000) -> DataFrame:
    """Exact trip counts and approximate 0.5, 0.9 and 0.99 quantiles per group.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group and merges partial
    summaries across partitions, so a group holding a large share of rows never needs its values
    in one place. With ``accuracy`` a, the rank error is at most trips / a.
    """
    q = F.percentile_approx(F.col(value), [0.5, 0.9, 0.99], accuracy)
    agg = trips.where(F.col(value) >= 0).groupBy(F.col(group).cast("bigint").alias("location_id")).agg(
        F.count(F.lit(1)).alias("trips"), q.alias("q")
    )
    return agg.select(
        "location_id",
        "trips",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def heavy_hitters(df: DataFrame, key: str, share: float = 0.05) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    Counting is a grouped aggregate with map-side combining: each partition ships one partial
    count per distinct key, so even a key with a third of all rows costs one row per partition
    in the shuffle. The total is a scalar subquery over the aggregated counts (no second scan of
    the rows), computed once and shipped to the tasks.
    """
    counts = df.groupBy(F.col(key).cast("bigint").alias("location_id")).agg(F.count(F.lit(1)).alias("approx_trips"))
    total = counts.select(F.sum("approx_trips")).scalar()
    return counts.where(F.col("approx_trips") >= F.lit(share) * total)
