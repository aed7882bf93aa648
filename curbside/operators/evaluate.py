"""Forecast evaluation: errors, bootstrap spread, candidate choice and the results table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def forecast_error(df: DataFrame, actual: str = "actual", predicted: str = "predicted", keys: list[str] | None = None) -> DataFrame:
    """n, MSE and RMSE of a forecast per series; pairs with a NULL are skipped."""
    keys = keys or []
    ok = df.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    err = F.col(actual).cast("double") - F.col(predicted).cast("double")
    agg = ok.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"))
    return agg.select(*keys, F.col("n").cast("bigint"), "mse", F.sqrt("mse").alias("rmse"))


def draw_hash(seed: int, trial: Column, draw: Column) -> Column:
    """Integer value of the first 8 hex digits of md5('seed:trial:draw'); the same in any engine."""
    text = F.concat_ws(":", F.lit(str(seed)), trial.cast("string"), draw.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def bootstrap_error_variance(
    pairs: DataFrame,
    trials: int = 30,
    seed: int = 1,
    keys: list[str] | None = None,
    actual: str = "actual",
    predicted: str = "predicted",
    position: str = "position",
) -> DataFrame:
    """Sample variance of RMSE over ``trials`` same-size resamples of numbered (actual, predicted) pairs.

    ``pairs`` holds n rows per series numbered 1..n in ``position``. Draw j of trial t takes pair
    1 + (h mod n), with h from :func:`draw_hash`, so draws are reproducible and independent of
    partitioning. Draws are generated from the pairs themselves (one row per pair and trial) and
    joined back on (series, position): the work is trials x n per series, spread over tasks.
    """
    keys = keys or []
    base = pairs.select(
        *keys,
        F.col(position).cast("bigint").alias("_pos"),
        F.col(actual).cast("double").alias("_a"),
        F.col(predicted).cast("double").alias("_p"),
    )
    series = Window.partitionBy(*keys) if keys else Window.partitionBy()
    counted = base.select(*keys, "_pos", F.count(F.lit(1)).over(series).alias("_n"))
    draws = counted.select(
        *keys,
        "_n",
        F.col("_pos").alias("_j"),
        F.explode(F.sequence(F.lit(1), F.lit(trials))).alias("_t"),
    )
    draws = draws.withColumn("_pos", F.lit(1) + F.pmod(draw_hash(seed, F.col("_t"), F.col("_j")), F.col("_n")))
    picked = draws.join(base, [*keys, "_pos"], "inner")
    err = F.col("_a") - F.col("_p")
    per_trial = picked.groupBy(*keys, "_t").agg(F.sqrt(F.avg(err * err)).alias("_rmse"), F.first("_n").alias("_n"))
    return per_trial.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("trials"),
        F.coalesce(F.first("_n"), F.lit(0)).cast("bigint").alias("n"),
        F.var_samp("_rmse").alias("rmse_variance"),
    )


def best_candidate(scores: DataFrame, keys: list[str] | None = None, error: str = "val_rmse", pos: str = "grid_pos") -> DataFrame:
    """Candidate with the lowest error per key; NULL and NaN never win, ties go to the lowest position."""
    keys = keys or []
    ok = scores.where(F.col(error).isNotNull() & ~F.isnan(error))
    best = F.min_by(F.struct(F.col(pos).alias("p"), F.col(error).alias("e")), F.struct(F.col(error), F.col(pos)))
    return ok.groupBy(*keys).agg(best.alias("_b")).select(*keys, F.col("_b.p").cast("int").alias(pos), F.col("_b.e").alias("val_error"))
