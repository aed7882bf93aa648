"""Forecasts of parts, groups and the whole that add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _known(base: str) -> Column:
    return F.col(base).isNotNull().cast("int")


def _gap(total: str, base: str) -> Column:
    """How far the parts' total is from the group's own forecast; 0 where it has none."""
    return F.coalesce(F.col(total) - F.col(base), F.lit(0.0))


def reconcile(parts: DataFrame, groups: DataFrame, whole: DataFrame) -> DataFrame:
    """Least-squares reconciliation of a whole, its groups and their parts, date by date.

    ``parts`` has name, group, date and base, ``groups`` has group, date and base, ``whole`` date
    and base. The result has level ('part', 'group' or 'whole'), name, date, base and reconciled:
    values that add up, with the smallest sum of squared differences from base over all rows of
    the date. A null group is a group like others. A group or whole without a base counts in no
    difference; every part needs one.

    In the solution all parts of a group move by the same amount. With n parts that add up to S, and
    own forecast B, the amount is -((S - B) + gap) / (1 + n), where gap is what the whole misses its own
    forecast by. That leaves one equation per date, for the gap, and a few sums over the groups.
    """
    sums = parts.groupBy("group", "date").agg(F.count("*").alias("n"), F.sum("base").alias("total"))
    own = groups.select(F.col("group").alias("own_group"), F.col("date").alias("own_date"), F.col("base").alias("group_base"))
    same = F.col("group").eqNullSafe(F.col("own_group")) & (F.col("date") == F.col("own_date"))
    joined = sums.join(own, same, "left").drop("own_group", "own_date").join(whole.withColumnRenamed("base", "whole_base"), "date", "left")
    day = Window.partitionBy("date")
    give = F.col("n") / (1 + _known("group_base") * F.col("n"))
    settled = F.sum(F.col("total") - give * _gap("total", "group_base")).over(day)
    gap = F.coalesce((settled - F.col("whole_base")) / (1 + F.sum(give).over(day)), F.lit(0.0))
    moved = joined.withColumn("gap", gap).withColumn("move", -(_gap("total", "group_base") + F.col("gap")) / (1 + _known("group_base") * F.col("n")))
    moved = moved.withColumn("reconciled", F.col("total") + F.col("n") * F.col("move"))

    moves = moved.select(F.col("group").alias("own_group"), F.col("date").alias("own_date"), "move")
    fitted = parts.join(moves, same).select(F.lit("part").alias("level"), "name", "date", "base", (F.col("base") + F.col("move")).alias("reconciled"))
    grouped = moved.select(F.lit("group").alias("level"), F.col("group").alias("name"), "date", F.col("group_base").alias("base"), "reconciled")
    total = moved.groupBy("date").agg(F.first("whole_base").alias("base"), F.sum("reconciled").alias("reconciled"))
    return fitted.unionByName(grouped).unionByName(total.select(F.lit("whole").alias("level"), F.lit("whole").alias("name"), "date", "base", "reconciled"))
