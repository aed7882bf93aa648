"""Forecasting models on seeded synthetic series."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from curbside.operators import aggregate, arima, forest, series
from curbside.plans import models


def test_arima_recovers_ar_coefficient():
    rng = np.random.default_rng(7)
    e = rng.normal(size=600)
    w = np.zeros(600)
    for t in range(1, 600):
        w[t] = 0.6 * w[t - 1] + e[t] + 0.3 * e[t - 1]
    y = np.cumsum(w) + 100
    fit = arima.fit_arimax(y, None, 1, 1, 1)
    assert fit.ok
    assert abs(fit.phi[0] - 0.6) < 0.1 and abs(fit.theta[0] - 0.3) < 0.15


def test_arima_regression_and_forecast_integration():
    rng = np.random.default_rng(8)
    x = rng.integers(0, 5, size=(300, 2)).astype(float)
    noise = np.cumsum(rng.normal(scale=0.1, size=300))
    y = 3 * x[:, 0] - 2 * x[:, 1] + noise + 50
    fit = arima.fit_arimax(y[:250], x[:250], 1, 1, 1)
    assert np.allclose(fit.beta, [3, -2], atol=0.05)
    pred = arima.forecast_arimax(fit, y[:250], x[:250], x[250:], 50, 1)
    assert np.sqrt(np.mean((pred - y[250:]) ** 2)) < 2.0


def test_arima_short_series_fails_cleanly():
    fit = arima.fit_arimax(np.arange(8, dtype=float), None, 10, 1, 10)
    assert not fit.ok


def test_arimax_predictions_by_series(spark):
    rng = np.random.default_rng(9)
    rows = []
    for zone, level in ((1, 10), (2, 50)):
        vals = level + np.cumsum(rng.integers(-2, 3, 40))
        for i, v in enumerate(vals):
            rows.append((zone, dt.date(2022, 1, 1) + dt.timedelta(days=i), int(v)))
    rows.append((3, dt.date(2022, 1, 1), 5))  # a one-row series gives no forecasts
    df = spark.createDataFrame(rows, "location_id long, date date, taxi_count long")
    split = series.chrono_split(df, keys=["location_id"])
    preds = arima.arimax_predictions(split, [], [(1, 1, 1)], keys=["location_id"], min_rows=10)
    counts = {r.location_id: r["count"] for r in preds.groupBy("location_id").count().collect()}
    assert counts == {1: 16, 2: 16}
    assert preds.where(F.col("predicted").isNull()).count() == 0


def test_forest_beats_mean_and_keeps_planted_feature():
    rng = np.random.default_rng(10)
    x = rng.normal(size=(160, 8))
    y = 5 * x[:, 3] + rng.normal(scale=0.3, size=160)
    est = forest.Estimator(50, "all", 6, 9)
    trees, imp = forest.fit_forest(x[:120], y[:120], est)
    pred = forest.predict_forest(trees, x[120:])
    assert np.mean((pred - y[120:]) ** 2) < 0.5 * np.var(y[120:])
    assert int(np.argmax(imp)) == 3
    path = forest.elimination_path(x[:120], y[:120], est, [2, 5, 50])
    assert 3 in path[2][0] and len(path[2][0]) == 2 and len(path[5][0]) == 5 and len(path[50][0]) == 8


def _depth(nodes, i=0):
    return 0 if nodes[i][0] < 0 else 1 + max(_depth(nodes, nodes[i][2]), _depth(nodes, nodes[i][3]))


def test_tree_respects_leaf_and_depth_limits():
    rng = np.random.default_rng(11)
    x = rng.normal(size=(200, 4))
    y = x[:, 0] * 3 + x[:, 1]
    wide = forest.grow_tree(x, y, np.arange(200), forest.Estimator(1, "all", 9, 6), np.random.default_rng(0), np.zeros(4))
    assert sum(1 for n in wide if n[0] < 0) == 6
    shallow = forest.grow_tree(x, y, np.arange(200), forest.Estimator(1, "all", 2, 9), np.random.default_rng(0), np.zeros(4))
    assert _depth(shallow) <= 2


def test_grid_candidates_order():
    cands = forest.candidates()
    assert len(cands) == 432 and cands[0].grid_pos == 1
    assert (cands[0].num_trees, cands[0].max_features, cands[0].max_depth, cands[0].max_leaves, cands[0].n_features) == (25, "sqrt", 3, 3, 25)
    assert (cands[1].n_features, cands[4].max_leaves, cands[-1].num_trees) == (50, 6, 150)
    # Depth limits at or above leaves - 1 share one estimator.
    assert forest.estimator_of(cands[0]) == forest.estimator_of(forest.Candidate(0, 25, "sqrt", 9, 3, 25))


def test_grid_search_on_spark(spark):
    rng = np.random.default_rng(12)
    n = 60
    pdf = pd.DataFrame({"date": [dt.date(2022, 1, 1) + dt.timedelta(days=i) for i in range(n)], "f1": rng.normal(size=n), "f2": rng.normal(size=n)})
    pdf["taxi_count"] = (10 + 4 * pdf["f1"]).round().astype("int64")
    df = series.chrono_split(spark.createDataFrame(pdf))
    grid = {"num_trees": (5, 10), "max_features": ("all",), "max_depth": (3,), "max_leaves": (3, 6), "n_features": (1, 2)}
    scores = forest.grid_search(df, ["f1", "f2"], grid).orderBy("grid_pos").collect()
    assert [r.grid_pos for r in scores] == list(range(1, 9))
    assert all(r.val_rmse is not None and r.val_rmse >= 0 for r in scores)
    assert all(list(r.kept) == [0] for r in scores if r.n_features == 1)


def test_roots_are_pulled_inside_unit_circle():
    explosive = arima._contract_roots(np.array([1.5]), sign=1.0)
    assert abs(explosive[0]) < 1.0
    fine = np.array([0.5, 0.2])
    assert np.allclose(arima._contract_roots(fine, sign=1.0), fine)
    ma = arima._contract_roots(np.array([2.0]), sign=-1.0)
    assert abs(ma[0]) < 1.0


def test_grid_search_and_refit_per_series(spark):
    from curbside.operators import evaluate

    rng = np.random.default_rng(13)
    frames = []
    for zone, slope in ((1, 4.0), (2, -3.0)):
        n = 50
        f1 = rng.normal(size=n)
        frames.append(pd.DataFrame({
            "location_id": zone,
            "date": [dt.date(2022, 1, 1) + dt.timedelta(days=i) for i in range(n)],
            "f1": f1,
            "f2": rng.normal(size=n),
            "taxi_count": (20 + slope * f1).round().astype("int64"),
        }))
    df = series.chrono_split(spark.createDataFrame(pd.concat(frames)), keys=["location_id"])
    grid = {"num_trees": (5,), "max_features": ("all",), "max_depth": (3,), "max_leaves": (3, 6), "n_features": (1, 2)}
    scores = forest.grid_search(df, ["f1", "f2"], grid, keys=["location_id"])
    assert {(r.location_id, r.grid_pos) for r in scores.collect()} == {(z, g) for z in (1, 2) for g in range(1, 5)}
    best = evaluate.best_candidate(scores.drop("kept"), keys=["location_id"])
    chosen = scores.join(best.select("location_id", "grid_pos"), ["location_id", "grid_pos"], "inner")
    preds = forest.refit_predict_chosen(df, ["f1", "f2"], chosen, ["location_id"]).collect()
    counts = {z: sum(1 for r in preds if r.location_id == z) for z in (1, 2)}
    assert counts == {1: 20, 2: 20}
    assert all(r.predicted is not None for r in preds)


def test_zone_forecasts_do_not_depend_on_partitioning(spark):
    from curbside.plans import jobs, models
    from tests.conftest import data_dir

    series_df = jobs.zone_daily_series(spark, f"{data_dir()}/sf0.01")
    first = models.zone_forecasts(series_df).collect()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        shuffled = models.zone_forecasts(series_df.repartition(5, "date")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)

    def key(r):
        return (r.location_id, r.date)

    a, b = sorted(first, key=key), sorted(shuffled, key=key)
    assert len(a) == len(b) > 0
    for x, y in zip(a, b):
        assert (x.location_id, x.date, x.split, x.actual) == (y.location_id, y.date, y.split, y.actual)
        assert (x.predicted is None and y.predicted is None) or abs(x.predicted - y.predicted) < 1e-9


def test_next_days_continue_each_zones_calendar(spark):
    first = dt.date(2022, 1, 1)
    # Zone 1 has a rising count with a day off each week, zone 2 stops early, zone 3 is too short.
    trips = [(1, first + dt.timedelta(days=i)) for i in range(60) if i % 7 for _ in range(10 + i)]
    trips += [(2, first + dt.timedelta(days=i)) for i in range(20) for _ in range(5)]
    trips += [(3, first + dt.timedelta(days=i)) for i in range(52, 60)]
    curated = spark.createDataFrame(trips, "pulocationid long, date date")
    daily = {(r.location_id, r.date): r.taxi_count for r in aggregate.zone_calendar_series(aggregate.trips_by_zone_day(curated)).collect()}
    counted = Counter(trips)
    start = {1: 1, 2: 0, 3: 52}
    assert daily == {(z, d): counted[z, d] for z in start for i in range(start[z], 60) for d in [first + dt.timedelta(days=i)]}

    ahead = models.next_days(curated, days=7).collect()
    assert sorted((r.location_id, r.date) for r in ahead) == [(z, first + dt.timedelta(days=60 + i)) for z in (1, 2) for i in range(7)]
    assert all(r.predicted is not None and r.holdout_rmse is not None for r in ahead)
    # The order and its forecast are those of a plain search over the whole grid.
    for zone in (1, 2):
        y = np.array([float(n) for (z, _), n in sorted(daily.items()) if z == zone])
        held = round(len(y) / 5)
        found = []
        for p in arima.ARIMA_GRID_P:
            for q in arima.ARIMA_GRID_Q:
                tried, full = arima.fit_arimax(y[:-held], None, p, 1, q), arima.fit_arimax(y, None, p, 1, q)
                if tried.ok and full.ok:
                    pred = arima.forecast_arimax(tried, y[:-held], None, None, held, 1)
                    found.append((np.sqrt(np.mean((pred - y[-held:]) ** 2)), p, q, list(arima.forecast_arimax(full, y, None, None, 7, 1))))
        rmse, p, q, forecast = min(found)
        rows = sorted((r for r in ahead if r.location_id == zone), key=lambda r: r.date)
        assert (rows[0].p, rows[0].q) == (p, q) and np.isclose(rows[0].holdout_rmse, rmse)
        assert np.allclose([r.predicted for r in rows], forecast)


def test_next_days_of_no_trips_are_empty(spark):
    assert models.next_days(spark.createDataFrame([], "pulocationid long, date date")).count() == 0
