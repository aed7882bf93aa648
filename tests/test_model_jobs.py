"""The model jobs over the study tables: rows, keys, and how their results fit together."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.operators import arima, forest
from curbside.plans import jobs


# Few forests are enough where a test compares jobs with each other.
SMALL_GRID = {"num_trees": (25,), "max_depth": (3,)}


@pytest.fixture
def small_grid(monkeypatch):
    for name, values in SMALL_GRID.items():
        monkeypatch.setitem(forest.FOREST_GRID, name, values)


@pytest.fixture(scope="module")
def results(spark, sf001):
    with pytest.MonkeyPatch.context() as patch:
        for name, values in SMALL_GRID.items():
            patch.setitem(forest.FOREST_GRID, name, values)
        return jobs.forecast_results(spark, sf001).toPandas().sort_values(["model", "date"])


def test_forest_search_scores_the_whole_grid_in_order(spark, sf001):
    rows = jobs.forest_grid_search(spark, sf001).orderBy("grid_pos").collect()
    grid = list(itertools.product(*forest.FOREST_GRID.values()))
    assert len(grid) == 432 and [tuple(r)[:6] for r in rows] == [(i, *c) for i, c in enumerate(grid, 1)]
    assert all(r.val_rmse >= 0 for r in rows)


def test_arima_search_scores_every_order(spark, sf001):
    rows = jobs.arimax_grid_search(spark, sf001).orderBy("grid_pos").collect()
    orders = itertools.product(arima.ARIMA_GRID_P, arima.ARIMA_GRID_Q)
    assert [(r.grid_pos, r.p, r.d, r.q) for r in rows] == [(i, p, 1, q) for i, (p, q) in enumerate(orders, 1)]
    for r in rows:
        assert (r.val_rmse is None and r.val_mse is None) if r.status == "failed" else np.isclose(r.val_rmse**2, r.val_mse)


def test_results_cover_validation_and_test_dates(spark, sf001, results):
    days = [(r.date, r.taxi_count) for r in jobs.daily_features(spark, sf001).select("date", "taxi_count").orderBy("date").collect()]
    for model, rows in (("forest", days[12:]), ("arimax", days)):
        train = round(0.6 * len(rows))
        test = round(train + 0.2 * len(rows))
        expected = [(d, n, "validation" if i < test else "test") for i, (d, n) in enumerate(rows) if i >= train]
        found = results[results.model == model]
        assert list(zip(found.date, found.actual, found.split)) == expected
        errors = found[found.split == "test"]
        assert np.allclose(found.test_mse, np.mean((errors.actual - errors.predicted) ** 2)) and np.allclose(found.test_rmse**2, found.test_mse)
        assert found.params.nunique() == 1 and (found.rmse_variance >= 0).all()


@pytest.mark.parametrize(("model", "job"), [("forest", jobs.forest_forecast), ("arimax", jobs.arimax_forecast)])
def test_forecasts_are_the_test_rows_of_the_results(spark, sf001, small_grid, results, model, job):
    found = job(spark, sf001).orderBy("date").toPandas()
    expected = results[(results.model == model) & (results.split == "test")]
    assert list(found.columns) == ["date", "actual", "predicted"]
    assert list(found.date) == list(expected.date) and np.allclose(found.predicted, expected.predicted)


def test_summary_repeats_the_errors_of_the_results(spark, sf001, small_grid, results):
    summary = {r.model: r for r in jobs.forecast_summary(spark, sf001).collect()}
    assert set(summary) == {"forest", "arimax"}
    for model, row in summary.items():
        one = results[results.model == model].iloc[0]
        assert row.params == one.params and np.allclose([row.test_rmse, row.test_mse, row.rmse_variance], [one.test_rmse, one.test_mse, one.rmse_variance])


def test_elimination_ranks_every_feature_once(spark, sf001):
    rows = jobs.eliminate_features(spark, sf001, keep=25).collect()
    names = jobs.assemble_features(spark, sf001).first().feature_names
    assert {r.feature_name for r in rows} == {*names, *(f"lag_{i}" for i in range(1, 13))} and len(rows) == len(names) + 12
    assert sorted(r.ranking for r in rows) == [1] * 25 + list(range(2, len(rows) - 23))
    assert all(r.kept == (r.ranking == 1) for r in rows)


def test_assembled_features_hold_the_incident_columns(spark, sf001):
    daily = jobs.daily_features(spark, sf001)
    names = [c for c in daily.columns if c in ("month", "day") or c.startswith("shootings_")]
    expected = {r.date: (float(r.taxi_count), [float(r[c]) for c in names], names) for r in daily.collect()}
    assert {r.date: (r.label, r.features, r.feature_names) for r in jobs.assemble_features(spark, sf001).collect()} == expected


def test_fitted_arima_has_a_coefficient_for_every_term(spark, sf001):
    terms = [r.term for r in jobs.arimax_fit(spark, sf001).collect()]
    best = jobs.arimax_grid_search(spark, sf001).where("status = 'ok'").orderBy("val_rmse", "grid_pos").first()
    lags = [f"ar.L{i + 1}" for i in range(best.p)] + [f"ma.L{i + 1}" for i in range(best.q)]
    assert terms == jobs.assemble_features(spark, sf001).first().feature_names + lags


def test_failing_trips_name_every_violation(spark, sf001):
    named = jobs.failing_trips(spark, sf001).select(F.explode("failed_rules").alias("rule")).groupBy("rule").count()
    counted = jobs.trip_rule_violations(spark, sf001).groupBy("rule").agg(F.sum("failed").alias("n")).where("n > 0")
    assert {tuple(r) for r in named.collect()} == {tuple(r) for r in counted.collect()}


def test_zone_errors_follow_from_the_zone_forecasts(spark, sf001):
    forecasts = jobs.zone_demand_forecast(spark, sf001).toPandas()
    errors = {r.location_id: r for r in jobs.zone_demand_test_error(spark, sf001).collect()}
    assert len(forecasts) and set(errors) == set(forecasts.location_id)
    for zone, rows in forecasts.groupby("location_id"):
        assert np.isclose(errors[zone].mse, np.mean((rows.actual - rows.predicted) ** 2)) and np.isclose(errors[zone].rmse ** 2, errors[zone].mse)
