"""Series operators and forecast evaluation against brute-force NumPy on small made-up series."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import numpy as np
import pytest

from curbside.functions.temporal import time_of_day
from curbside.operators import evaluate, quality, series
from curbside.plans import jobs
from curbside.plans.models import zone_forecasts


def daily(spark, values, keys=None, gap_every=0):
    rows = []
    day = dt.date(2022, 1, 1)
    for i, v in enumerate(values):
        day += dt.timedelta(days=2 if gap_every and i % gap_every == 0 else 1)
        rows.append(((keys,) if keys is not None else ()) + (day, int(v)))
    schema = ("zone long, " if keys is not None else "") + "date date, taxi_count long"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("n,expected", [(133, (80, 27, 26)), (121, (73, 24, 24)), (7, (4, 1, 2)), (1, (1, 0, 0)), (5, (3, 1, 1))])
def test_chrono_split_sizes(spark, n, expected):
    out = series.chrono_split(daily(spark, range(n))).orderBy("date").collect()
    labels = [r.split for r in out]
    got = (labels.count("train"), labels.count("validation"), labels.count("test"))
    assert got == expected
    order = {"train": 0, "validation": 1, "test": 2}
    assert [order[s] for s in labels] == sorted(order[s] for s in labels)
    assert [r.position for r in out] == list(range(1, n + 1))


def test_chrono_split_per_series(spark):
    df = daily(spark, range(10), keys=1).unionByName(daily(spark, range(7), keys=2))
    out = series.chrono_split(df, keys=["zone"]).groupBy("zone", "split").count().collect()
    got = {(r.zone, r.split): r["count"] for r in out}
    assert got == {(1, "train"): 6, (1, "validation"): 2, (1, "test"): 2, (2, "train"): 4, (2, "validation"): 1, (2, "test"): 2}


def test_lags_count_rows_not_days(spark):
    vals = list(range(100, 133))
    out = series.lag_features(daily(spark, vals, gap_every=3), "taxi_count", 12).orderBy("date").collect()
    assert len(out) == len(vals) - 12
    for i, r in enumerate(out):
        for k in range(1, 13):
            assert r[f"lag_{k}"] == vals[i + 12 - k]
    assert series.lag_features(daily(spark, range(5)), "taxi_count", 12).count() == 0


def test_time_index_counts_days(spark):
    out = series.time_index(daily(spark, range(6), gap_every=2)).orderBy("date").collect()
    first = out[0].date
    assert [r.time_index for r in out] == [(r.date - first).days for r in out]
    assert out[0].time_index == 0


@pytest.mark.parametrize("d", [0, 1, 2])
def test_difference_orders(spark, d):
    vals = [3, 7, 2, 9, 9, 4, 11]
    out = [r.value_diff for r in series.difference(daily(spark, vals), "taxi_count", d).orderBy("date").collect()]
    want = np.diff(vals, n=d) if d else np.array(vals)
    assert out[:d] == [None] * d
    assert out[d:] == list(want)


def test_seasonal_decompose_law_and_trend(spark):
    rng = np.random.default_rng(0)
    vals = (50 + 10 * np.sin(np.arange(60) * 2 * np.pi / 12) + rng.integers(0, 5, 60)).astype(int)
    out = series.seasonal_decompose(daily(spark, vals), "taxi_count", 12).orderBy("date").collect()
    y = vals.astype(float)
    w = np.r_[0.5, np.ones(11), 0.5] / 12
    trend = [None] * 6 + [float(np.dot(w, y[i - 6 : i + 7])) for i in range(6, 54)] + [None] * 6
    for r, t in zip(out, trend):
        if t is None:
            assert r.trend is None and r.resid is None
        else:
            assert math.isclose(r.trend, t, rel_tol=1e-12)
            assert math.isclose(r.trend + r.seasonal + r.resid, r.observed, rel_tol=1e-12)
    seasonal = {((i) % 12): out[i].seasonal for i in range(12)}
    assert abs(sum(seasonal.values())) < 1e-9


def test_acf_pacf_brute_force(spark):
    rng = np.random.default_rng(1)
    e = rng.normal(size=80)
    y = np.zeros(80)
    for t in range(1, 80):
        y[t] = 0.6 * y[t - 1] + e[t]
    vals = np.round(100 + 10 * y).astype(int)
    out = series.acf_pacf(daily(spark, vals), "taxi_count", 10).orderBy("lag").collect()
    d = vals - vals.mean()
    den = (d * d).sum()
    acf = [float((d[k:] * d[: len(d) - k]).sum() / den) for k in range(11)]
    for r in out:
        assert math.isclose(r.acf, acf[r.lag], rel_tol=1e-9, abs_tol=1e-12)
    # PACF by solving each order's Yule-Walker system directly.
    for k in range(1, 11):
        mat = np.array([[acf[abs(i - j)] for j in range(k)] for i in range(k)])
        phi = np.linalg.solve(mat, np.array(acf[1 : k + 1]))
        assert math.isclose(out[k].pacf, phi[-1], rel_tol=1e-8, abs_tol=1e-10)
    assert out[0].acf == 1.0 and out[0].pacf == 1.0


def test_acf_caps_at_series_length(spark):
    out = series.acf_pacf(daily(spark, [1, 4, 2, 8]), "taxi_count", 20).collect()
    assert sorted(r.lag for r in out) == [0, 1, 2, 3]


def test_adf_brute_force(spark):
    rng = np.random.default_rng(2)
    vals = np.cumsum(rng.integers(-3, 4, 120)) + 500
    k = 3
    out = series.adf_test(daily(spark, vals), "taxi_count", k).collect()[0]
    y = vals.astype(float)
    dy = np.diff(y)
    rows = range(k + 1, len(y))
    x = np.array([[1.0, y[t - 1]] + [dy[t - 1 - j] for j in range(1, k + 1)] for t in rows])
    z = np.array([dy[t - 1] for t in rows])
    b, *_ = np.linalg.lstsq(x, z, rcond=None)
    resid = z - x @ b
    s2 = resid @ resid / (len(z) - x.shape[1])
    se = math.sqrt(s2 * np.linalg.inv(x.T @ x)[1, 1])
    assert out.nobs == len(z) and out.lags == k
    assert math.isclose(out.adf_stat, b[1] / se, rel_tol=1e-6)
    default = series.adf_test(daily(spark, vals), "taxi_count").collect()[0]
    assert default.lags == int(12 * (120 / 100) ** 0.25)


def test_forecast_error_values(spark):
    df = spark.createDataFrame([(5, 2.0), (7, 3.0), (None, 1.0), (4, None)], "actual long, predicted double")
    r = evaluate.forecast_error(df).collect()[0]
    assert r.n == 2 and math.isclose(r.mse, 12.5) and math.isclose(r.rmse, math.sqrt(12.5))


def test_bootstrap_brute_force(spark):
    pairs = [(i + 1, a, p) for i, (a, p) in enumerate([(5, 4.0), (3, 3.5), (8, 6.0), (2, 2.0), (6, 9.0), (4, 4.5)])]
    df = spark.createDataFrame(pairs, "position int, actual long, predicted double")
    r = evaluate.bootstrap_error_variance(df, trials=30, seed=1).collect()[0]
    n = len(pairs)
    rmses = []
    for t in range(1, 31):
        errs = []
        for j in range(1, n + 1):
            h = int(hashlib.md5(f"1:{t}:{j}".encode()).hexdigest()[:8], 16)
            _, a, p = pairs[h % n]
            errs.append((a - p) ** 2)
        rmses.append(math.sqrt(sum(errs) / n))
    assert r.trials == 30 and r.n == n
    assert math.isclose(r.rmse_variance, float(np.var(rmses, ddof=1)), rel_tol=1e-9)


def test_best_candidate_ignores_nan_and_breaks_ties(spark):
    rows = [("a", 1, float("nan")), ("a", 2, 1.5), ("a", 3, 1.5), ("a", 4, None), ("b", 1, None), ("c", 5, 2.0), ("c", 2, 3.0)]
    df = spark.createDataFrame(rows, "model string, grid_pos int, val_rmse double")
    got = {r.model: (r.grid_pos, r.val_error) for r in evaluate.best_candidate(df, keys=["model"]).collect()}
    assert got == {"a": (2, 1.5), "c": (5, 2.0)}


def test_acf_of_constant_and_single_row_series(spark):
    for values in ([5], [3] * 30):
        df = spark.createDataFrame([(dt.date(2022, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)], "date date, taxi_count long")
        got = {r.lag: (r.acf, r.pacf) for r in series.acf_pacf(df, max_lag=5).collect()}
        assert got == {lag: (1.0, 1.0) if lag == 0 else (None, None) for lag in range(min(len(values), 6))}


def test_adf_does_not_depend_on_the_level(spark):
    rng = np.random.default_rng(3)
    steps = rng.integers(-1000, 1000, 200)
    stats = []
    for level in (0, 10_000_000):
        rows = [(dt.date(2022, 1, 1) + dt.timedelta(days=i), int(v) + level) for i, v in enumerate(steps)]
        stats.append(series.adf_test(spark.createDataFrame(rows, "date date, taxi_count long"), lags=3).first().adf_stat)
    assert abs(stats[0] - stats[1]) < 1e-9


def test_missing_profile_of_an_empty_table(spark):
    got = quality.missing_profile(spark.createDataFrame([], "a int, b string")).collect()
    assert [tuple(r) for r in got] == [("a", 0, 0, None), ("b", 0, 0, None)]


def test_time_of_day_in_a_skipped_hour(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ '2022-03-13 02:30:00' AS t, CAST(NULL AS TIMESTAMP_NTZ) AS n")
        assert tuple(df.select(time_of_day("t"), time_of_day("n")).first()) == ("02:30:00", None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_zone_series_of_ten_rows_is_forecast(spark):
    rows = [(1, dt.date(2022, 1, 1) + dt.timedelta(days=i), 5 + i % 3) for i in range(10)]
    got = zone_forecasts(spark.createDataFrame(rows, "location_id long, date date, taxi_count long")).collect()
    assert got and all(r.predicted is not None for r in got)
    assert zone_forecasts(spark.createDataFrame(rows[:9], "location_id long, date date, taxi_count long")).count() == 0


def test_day_counts_scan_the_trips_once(spark, sf001):
    plan = jobs.period_counts_trips(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("green_trips.parquet") == 1
