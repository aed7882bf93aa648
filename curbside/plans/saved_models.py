"""Demand models that outlive the run that fitted them.

One run tunes and fits the city's model and one for every zone, and writes them as a table. Later
runs forecast from that table with the dates and features of the days to forecast, and fit nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import aggregate, arima, series
from curbside.plans.features import feature_columns
from curbside.plans.models import ArimaxModel
from curbside.plans.study import StudyRun

CITY = "city"
ZONE_ORDER = (1, 1, 1)
ZONE_MIN_ROWS = 10


def _series_rows(split: DataFrame, name, features: list[str]) -> DataFrame:
    values = F.array(*[F.col(f"`{c}`").cast("double") for c in features]).cast("array<double>")
    return split.select(name.cast("string").alias("series"), "date", "split", F.col("taxi_count").cast("double").alias("y"), values.alias("x"))


def _zone_rows(run: StudyRun) -> DataFrame:
    zones = aggregate.zone_daily_series(run.curated_trips, run.curated_incidents)
    return _series_rows(series.chrono_split(zones, keys=["location_id"]), F.col("location_id"), [])


def _with_order(rows: DataFrame, order: tuple[int, int, int]) -> DataFrame:
    return rows.withColumns({name: F.lit(value) for name, value in zip(("p", "d", "q"), order)})


def fit_demand_models(run: StudyRun, path: str) -> None:
    """Choose the order of the city's model, fit it and every zone's on their training rows, write them to ``path``."""
    city = ArimaxModel(run.daily)
    chosen = city.chosen
    order = (chosen.p, chosen.d, chosen.q) if chosen is not None else (1, city.settings.arima_d, 1)
    fitted = arima.fit_models(_with_order(_series_rows(city.rows, F.lit(CITY), city.names), order))
    if chosen is None:
        fitted = fitted.withColumn("is_fitted", F.lit(False))
    zones = arima.fit_models(_with_order(_zone_rows(run), ZONE_ORDER), ZONE_MIN_ROWS)
    # The names of the features go along, so that a later run hands them over in the same order.
    names = F.array(*[F.lit(name) for name in city.names]).cast("array<string>")
    fitted.withColumn("features", names).unionByName(zones.withColumn("features", F.array().cast("array<string>"))).write.parquet(path)


def forecast_saved_models(spark: SparkSession, run: StudyRun, path: str) -> DataFrame:
    """Forecast each series' test dates from the models at ``path``: series, date and predicted."""
    saved = spark.read.parquet(path)
    features = saved.where(F.col("series") == CITY).select("features").first()
    known = feature_columns(run.daily, False)
    days = series.chrono_split(run.daily)
    # A feature that the new data lacks did not occur in it.
    days = days.withColumns({name: F.lit(0.0) for name in (features[0] if features else []) if name not in known})
    future = _series_rows(days, F.lit(CITY), list(features[0]) if features else []).unionByName(_zone_rows(run)).drop("y").where(F.col("split") != "train")
    forecast = arima.forecast_models(saved.drop("features"), future)
    tested = future.where(F.col("split") == "test").select("series", "date")
    return forecast.join(tested, ["series", "date"], "left_semi")
