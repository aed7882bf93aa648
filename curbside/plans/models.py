"""Forecasting pipelines over the daily feature table: random forest and regression with ARIMA errors.

Both follow the same protocol: order rows by date (rows are the time steps), split 60/20/20 in
time order, score every tuning candidate on the validation rows after fitting on the training
rows, refit the winner on the training rows only, then forecast the validation and test rows
and score the test rows. The spread of the RMSE comes from bootstrap resamples of the
validation (actual, predicted) pairs.

The modelling tables hold one row per day, so they are materialised once with ``checkpoint()``
in the cluster's checkpoint folder, which cuts the long lineage back to the raw trips for the many
small fits that follow.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators import aggregate, arima, evaluate, forest, reconcile, series
from curbside.plans.features import feature_columns
from curbside.sources.tables import materialize

N_LAGS = 12


def _no_predictions(rows: DataFrame) -> DataFrame:
    """Validation and test rows without a forecast, for a series too short to score any candidate."""
    later = rows.where(F.col("split") != "train")
    return later.select("date", "split", F.col("taxi_count").cast("bigint").alias("actual"), F.lit(None).cast("double").alias("predicted"))


def _numbered_pairs(pred: DataFrame, split: str) -> DataFrame:
    rows = pred.where(F.col("split") == split)
    return rows.withColumn("position", F.row_number().over(Window.orderBy("date")))


@dataclass(frozen=True)
class ModelSettings:
    include_trip_columns: bool = False
    forest_step: float = 1
    arima_d: int = 1
    trials: int = 30
    seed: int = 1


class ForestModel:
    """Tuned random forest on the 12 previous rows' counts and the incident features."""

    def __init__(self, daily: DataFrame, settings: ModelSettings = ModelSettings(), grid: dict = forest.FOREST_GRID):
        self.daily = daily
        self.settings = settings
        self.grid = grid

    @cached_property
    def names(self) -> list[str]:
        return feature_columns(self.daily, self.settings.include_trip_columns) + [f"lag_{i}" for i in range(1, N_LAGS + 1)]

    @cached_property
    def rows(self) -> DataFrame:
        lagged = series.lag_features(self.daily, "taxi_count", N_LAGS)
        return materialize(series.chrono_split(lagged).select("date", "split", "position", "taxi_count", *[F.col(f"`{c}`") for c in self.names]))

    @cached_property
    def search(self) -> DataFrame:
        return materialize(forest.grid_search(self.rows, self.names, self.grid, self.settings.forest_step, self.settings.seed))

    @property
    def scores(self) -> DataFrame:
        return self.search.drop("kept")

    @cached_property
    def best(self):
        """Winning candidate (bounded: one row of the score table)."""
        return evaluate.best_candidate(self.scores).first()

    @cached_property
    def chosen(self):
        if self.best is None:
            return None
        return self.search.where(F.col("grid_pos") == self.best.grid_pos).first()

    @property
    def params(self) -> str:
        c = self.chosen
        if c is None:
            return "no candidate could be scored"
        return (
            f"num_trees={c.num_trees}, max_features={c.max_features}, max_depth={c.max_depth}, "
            f"max_leaves={c.max_leaves}, n_features={c.n_features}"
        )

    @cached_property
    def predictions(self) -> DataFrame:
        """(date, split, actual, predicted) for validation and test rows, from the winner refitted on training rows."""
        c = self.chosen
        if c is None:
            return _no_predictions(self.rows)
        cand = forest.Candidate(c.grid_pos, c.num_trees, c.max_features, c.max_depth, c.max_leaves, c.n_features)
        return materialize(forest.refit_predict(self.rows, self.names, cand, list(c.kept), self.settings.seed))

    def test_rows(self) -> DataFrame:
        return self.predictions.where(F.col("split") == "test").select("date", "actual", "predicted")

    def test_error(self) -> DataFrame:
        return evaluate.forecast_error(self.test_rows())

    def error_variance(self) -> DataFrame:
        return evaluate.bootstrap_error_variance(_numbered_pairs(self.predictions, "validation"), self.settings.trials, self.settings.seed)

    def feature_ranking(self, keep: int, est: forest.Estimator) -> DataFrame:
        return forest.feature_ranking(self.rows, self.names, est, keep, 1, self.settings.seed)


class ArimaxModel:
    """Tuned regression with ARIMA(p, d, q) errors on the incident features."""

    def __init__(self, daily: DataFrame, settings: ModelSettings = ModelSettings(), p_grid=arima.ARIMA_GRID_P, q_grid=arima.ARIMA_GRID_Q):
        self.daily = daily
        self.settings = settings
        self.p_grid = tuple(p_grid)
        self.q_grid = tuple(q_grid)

    @cached_property
    def names(self) -> list[str]:
        return feature_columns(self.daily, self.settings.include_trip_columns)

    @cached_property
    def rows(self) -> DataFrame:
        return materialize(series.chrono_split(self.daily))

    @cached_property
    def orders(self) -> list[tuple[int, int, int]]:
        return [(p, self.settings.arima_d, q) for p in self.p_grid for q in self.q_grid]

    @cached_property
    def all_predictions(self) -> DataFrame:
        """Validation and test forecasts of every candidate order."""
        return materialize(arima.arimax_predictions(self.rows, self.names, self.orders))

    @cached_property
    def scores(self) -> DataFrame:
        """(grid_pos, p, d, q, val_rmse, val_mse, status), p slowest in grid order."""
        val = self.all_predictions.where(F.col("split") == "validation")
        err = F.col("actual") - F.col("predicted")
        agg = val.groupBy("p", "d", "q").agg(
            F.avg(err * err).alias("_mse"), F.max(F.when(F.col("status") != "ok", 1).otherwise(0)).alias("_failed")
        )
        # Every order gets a row; an order with no validation forecast counts as failed.
        grid = self.daily.sparkSession.createDataFrame(
            [(i + 1, p, d, q) for i, (p, d, q) in enumerate(self.orders)], "grid_pos int, p int, d int, q int"
        )
        scored = grid.join(agg, ["p", "d", "q"], "left")
        ok = F.coalesce(F.col("_failed") == 0, F.lit(False)) & F.col("_mse").isNotNull()
        return scored.select(
            "grid_pos",
            "p",
            "d",
            "q",
            F.when(ok, F.sqrt("_mse")).alias("val_rmse"),
            F.when(ok, F.col("_mse")).alias("val_mse"),
            F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        )

    @cached_property
    def best(self):
        return evaluate.best_candidate(self.scores).first()

    @cached_property
    def chosen(self):
        if self.best is None:
            return None
        return self.scores.where(F.col("grid_pos") == self.best.grid_pos).first()

    @property
    def params(self) -> str:
        c = self.chosen
        return "no candidate could be scored" if c is None else f"p={c.p}, d={c.d}, q={c.q}"

    @cached_property
    def predictions(self) -> DataFrame:
        """The winner's forecasts; refitting on the training rows reproduces the candidate fit."""
        c = self.chosen
        if c is None:
            return _no_predictions(self.rows)
        pick = (F.col("p") == c.p) & (F.col("d") == c.d) & (F.col("q") == c.q)
        return self.all_predictions.where(pick).select("date", "split", "actual", "predicted")

    def test_rows(self) -> DataFrame:
        return self.predictions.where(F.col("split") == "test").select("date", "actual", "predicted")

    def test_error(self) -> DataFrame:
        return evaluate.forecast_error(self.test_rows())

    def error_variance(self) -> DataFrame:
        return evaluate.bootstrap_error_variance(_numbered_pairs(self.predictions, "validation"), self.settings.trials, self.settings.seed)

    def coefficients(self) -> DataFrame:
        c = self.chosen
        order = (c.p, c.d, c.q) if c is not None else (1, self.settings.arima_d, 1)
        return arima.arimax_coefficients(self.rows, self.names, order)


def results_table(models: dict[str, object]) -> DataFrame:
    """One row per (model, validation or test date): actual, predicted, chosen parameters and
    the model's test RMSE, MSE and bootstrap RMSE variance (repeated on each of its rows)."""
    parts = []
    for name, m in models.items():
        err = m.test_error()
        var = m.error_variance()
        parts.append(
            m.predictions.select(
                F.lit(name).alias("model"),
                "date",
                "split",
                F.col("actual").cast("bigint"),
                "predicted",
                F.lit(m.params).alias("params"),
                err.select("rmse").scalar().alias("test_rmse"),
                err.select("mse").scalar().alias("test_mse"),
                var.select("rmse_variance").scalar().alias("rmse_variance"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def zone_forecasts(zone_series: DataFrame, order: tuple[int, int, int] = (1, 1, 1), min_rows: int = 10) -> DataFrame:
    """Per-zone ARIMA forecasts on taxi_count alone, each zone split and fitted independently.

    Zones are the groups of one grouped pandas function, so they are fitted in parallel; each
    group holds one zone's daily rows.
    """
    split = series.chrono_split(zone_series, keys=["location_id"])
    preds = arima.arimax_predictions(split, [], [order], keys=["location_id"], min_rows=min_rows)
    return preds.select("location_id", "date", "split", "actual", "predicted")


def _tuned_days(daily: DataFrame, keys: list[str], days: int) -> DataFrame:
    """Each series' forecast for the ``days`` days after its end, with the order chosen for it."""
    orders = [(p, 1, q) for p in arima.ARIMA_GRID_P for q in arima.ARIMA_GRID_Q]
    tuned = arima.tuned_forecasts(daily, orders, days, keys)
    ahead = tuned.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
    return ahead.select(*keys, F.date_add("last_date", F.col("ahead")).alias("date"), F.get("forecast", F.col("ahead") - 1).alias("predicted"), "p", "d", "q", "holdout_rmse")


def next_days(curated_trips: DataFrame, days: int = 7) -> DataFrame:
    """Forecast every pickup zone's valid pickups for the ``days`` days after the last trip.

    Each zone's series covers every calendar day since its first pickup and has its own ARIMA
    order, which each row names together with its error on the last fifth of the series.
    ``predicted`` is NULL only where no order could be fitted.
    """
    counts = materialize(aggregate.trips_by_zone_day(curated_trips))
    return _tuned_days(aggregate.zone_calendar_series(counts), ["location_id"], days)


def backtest_next_days(curated_trips: DataFrame, weeks: int = 12) -> DataFrame:
    """Repeat the seven-day forecast as of the end of each of the last ``weeks`` weeks but the newest.

    A forecast knows only the trips up to its cut-off: orders are chosen and models fitted anew for
    each cut-off. Beside ``predicted`` stand the day's ``actual`` pickups and those of the same
    weekday the week before (``last_week``), which a useful forecast has to beat. Zones with fewer
    than ten days at a cut-off have no rows for it.

    The trips are counted once. Every (cut-off, zone, order) is a group of its own, so the work
    spreads over the cluster however few zones there are.
    """
    counts = materialize(aggregate.trips_by_zone_day(curated_trips))
    daily = materialize(aggregate.zone_calendar_series(counts))
    last_day = daily.agg(F.max("date").alias("last")).select("last").scalar()
    replayed = daily.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    known = replayed.withColumn("cutoff", F.date_sub(last_day, F.col("week") * 7)).where(F.col("date") <= F.col("cutoff")).drop("week")
    ahead = _tuned_days(known, ["cutoff", "location_id"], 7).select("cutoff", "location_id", "date", "predicted")
    actual = daily.select("location_id", "date", F.col("taxi_count").alias("actual"))
    before = daily.select("location_id", F.date_add("date", 7).alias("date"), F.col("taxi_count").alias("last_week"))
    compared = ahead.join(actual, ["location_id", "date"], "left").join(before, ["location_id", "date"], "left")
    return compared.select("cutoff", "location_id", "date", F.coalesce("actual", F.lit(0)).alias("actual"), "predicted", F.coalesce("last_week", F.lit(0)).alias("last_week"))


def backtest_error(backtest: DataFrame) -> DataFrame:
    """RMSE of the forecast and of repeating last week, per zone and number of days ahead.

    Both are taken over the rows that have a forecast, ``n`` of them.
    """

    def rmse(column: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("actual") - F.col(column), 2)))

    made = backtest.where(F.col("predicted").isNotNull()).withColumn("days_ahead", F.datediff("date", "cutoff"))
    return made.groupBy("location_id", "days_ahead").agg(F.count("*").alias("n"), rmse("predicted").alias("rmse"), rmse("last_week").alias("rmse_last_week"))


def reconciled_next_days(curated_trips: DataFrame, zones: DataFrame, days: int = 7) -> DataFrame:
    """Forecasts for zones, boroughs and the city that add up: level, name, date, base, reconciled.

    Boroughs and the city are forecast from the summed series of the zones that have a forecast.
    ``base`` is each series' own forecast. ``reconciled`` changes all of them as little as possible
    (least squares) so that zones add up to their borough and boroughs to the city.
    """
    counts = materialize(aggregate.trips_by_zone_day(curated_trips))
    daily = aggregate.zone_calendar_series(counts)
    boroughs = zones.select(F.col("LocationID").cast("bigint").alias("location_id"), F.col("Borough").alias("group"))
    ahead = _tuned_days(daily, ["location_id"], days).where(F.col("predicted").isNotNull())
    parts = materialize(ahead.join(boroughs, "location_id", "left").select("location_id", F.col("location_id").cast("string").alias("name"), "group", "date", F.col("predicted").alias("base")))
    summed = daily.join(parts.select("location_id", "group").distinct(), "location_id")
    levels = F.explode(F.array(F.struct(F.lit("group").alias("level"), "group"), F.struct(F.lit("whole").alias("level"), F.lit(None).cast("string").alias("group"))))
    totals = summed.select("date", "taxi_count", levels.alias("of")).groupBy("of.level", "of.group", "date").agg(F.sum("taxi_count").alias("taxi_count"))
    above = materialize(_tuned_days(totals, ["level", "group"], days).select("level", "group", "date", F.col("predicted").alias("base")))
    found = reconcile.reconcile(parts.drop("location_id"), above.where("level = 'group'").drop("level"), above.where("level = 'whole'").select("date", "base"))
    names = F.create_map(*[F.lit(text) for pair in (("part", "zone"), ("group", "borough"), ("whole", "city")) for text in pair])
    return found.select(names[F.col("level")].alias("level"), F.when(F.col("level") == "whole", "city").otherwise(F.col("name")).alias("name"), "date", "base", "reconciled")


def zone_test_error(zone_preds: DataFrame) -> DataFrame:
    """Test RMSE and MSE per zone."""
    return evaluate.forecast_error(zone_preds.where(F.col("split") == "test"), keys=["location_id"])
