"""Counts around moments: what happens at a place just before and after an event there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wall_seconds(at: Column) -> Column:
    """Seconds since 1970 on the wall clock, the same in every session time zone."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), at.cast("timestamp_ntz"))


def counts_around(events: DataFrame, moments: DataFrame, minutes: int = 60, weeks: int = 4) -> DataFrame:
    """Add before, after and usual_after to ``events`` (distinct rows with location_id and occurred_at).

    ``moments`` has location_id and at, one row for each thing to count. ``before`` counts those in the
    ``minutes`` up to the event, without its own moment; ``after`` those from then on, without the last
    one; ``usual_after`` is the mean count of the same stretch in each of the ``weeks`` before.

    Every stretch touches two slices of time of its own length. Events meet what to count by place and
    slice, so no event is compared with other times or places. Moments are counted by second first.
    """
    length, week = minutes * 60, 7 * 86_400
    at = wall_seconds(F.col("occurred_at"))
    stretch = lambda kind, start: F.struct(F.lit(kind).alias("kind"), start.alias("start"))
    stretches = F.array(stretch("before", at - length), stretch("after", at), *[stretch("usual", at - n * week) for n in range(1, weeks + 1)])
    wanted = events.withColumn("stretch", F.explode(stretches)).withColumn("start", F.col("stretch.start"))
    wanted = wanted.withColumn("slice", F.explode(F.expr(f"array(floor(start / {length}), floor(start / {length}) + 1)")))
    second = wall_seconds(F.col("at")).alias("second")
    counted = moments.select(F.col("location_id").alias("place"), second).groupBy("place", "second").agg(F.count("*").alias("n"))
    counted = counted.withColumn("in_slice", F.floor(F.col("second") / length))
    inside = (F.col("second") >= F.col("start")) & (F.col("second") < F.col("start") + length)
    met = wanted.join(counted, (F.col("location_id") == F.col("place")) & (F.col("slice") == F.col("in_slice")) & inside, "left")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("stretch.kind") == kind, F.col("n"))), F.lit(0))
    return met.groupBy(*events.columns).agg(of("before").alias("before"), of("after").alias("after"), (of("usual") / F.lit(float(weeks))).alias("usual_after"))
