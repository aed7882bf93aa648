"""Regression with ARIMA errors, fitted per series and per candidate order on executors.

Model: y_t = x_t' b + u_t, where the d-th difference of u is ARMA(p, q) and there is no
constant. Estimation follows Hannan and Rissanen (1982): difference y and x d times, regress
the differenced target on the differenced regressors (least squares, minimum norm, since
indicator columns can be collinear), fit a long autoregression to the regression residuals to
estimate the innovations, then regress the residuals on their own lags and the lagged
innovation estimates. An autoregressive part that is not stationary, or a moving-average
part that is not invertible, is pulled back inside the unit circle. This approximates the
exact maximum-likelihood fit of a state-space ARIMA; forecasts integrate the differenced
forecasts back to levels.

Spark spreads the work: every (series, order) pair is one group of a grouped pandas function,
so the candidate grid and the series run in parallel across tasks, while each group holds one
series of one row per day.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARIMA_GRID_P = (1, 3, 5, 7, 10)
ARIMA_GRID_Q = (1, 3, 5, 7, 10)


@dataclass
class ArimaFit:
    beta: np.ndarray
    phi: np.ndarray
    theta: np.ndarray
    w: np.ndarray  # in-sample differenced regression residuals
    eps: np.ndarray  # in-sample innovations
    ok: bool
    reason: str = ""


def _diff(a: np.ndarray, d: int) -> np.ndarray:
    for _ in range(d):
        a = a[1:] - a[:-1]
    return a


def _lagmat(v: np.ndarray, lags: int, start: int) -> np.ndarray:
    """Rows t = start..len(v)-1 of [v[t-1], ..., v[t-lags]]."""
    return np.column_stack([v[start - i : len(v) - i] for i in range(1, lags + 1)]) if lags else np.empty((len(v) - start, 0))


def _contract_roots(coef: np.ndarray, sign: float, limit: float = 0.98) -> np.ndarray:
    """Keep a lag polynomial stationary (AR, ``sign`` 1) or invertible (MA, ``sign`` -1).

    The roots of z^k - sign * (c_1 z^(k-1) + ... + c_k) are the inverse roots of the lag
    polynomial. Multiplying c_j by s^j multiplies every root by s, so when the largest root
    modulus reaches 1 the coefficients are rescaled to bring it to ``limit``.
    """
    k = len(coef)
    if k == 0 or not np.all(np.isfinite(coef)):
        return coef
    roots = np.roots(np.r_[1.0, -sign * coef])
    largest = float(np.max(np.abs(roots))) if len(roots) else 0.0
    if largest < 1.0:
        return coef
    scale = limit / largest
    return coef * scale ** np.arange(1, k + 1)


def fit_arimax(y: np.ndarray, x: np.ndarray | None, p: int, d: int, q: int) -> ArimaFit:
    """Fit regression with ARIMA(p, d, q) errors by the Hannan-Rissanen regressions."""
    y = np.asarray(y, dtype=float)
    dy = _diff(y, d)
    n = len(dy)
    k = 0 if x is None else x.shape[1]
    if x is not None and k:
        dx = _diff(np.asarray(x, dtype=float), d)
        beta, *_ = np.linalg.lstsq(dx, dy, rcond=None)
        w = dy - dx @ beta
    else:
        beta = np.zeros(0)
        w = dy.copy()
    # The first autoregression is shortened for short series, so that the final regression still
    # has more rows than coefficients.
    m = max(1, min(max(p, q) + 1, n - p - 2 * q - 1)) if q else 0
    need = m + p + 2 * q + 1 if q else p + 2
    if n < need:
        return ArimaFit(beta, np.zeros(p), np.zeros(q), w, np.zeros(n), False, f"{n} differenced rows, need {need}")
    if q > 0:
        a, *_ = np.linalg.lstsq(_lagmat(w, m, m), w[m:], rcond=None)
        eps1 = np.zeros(n)
        eps1[m:] = w[m:] - _lagmat(w, m, m) @ a
    else:
        eps1 = np.zeros(n)
    start = m + q if q > 0 else p
    start = max(start, p)
    design = np.hstack([_lagmat(w, p, start), _lagmat(eps1, q, start)])
    coef, *_ = np.linalg.lstsq(design, w[start:], rcond=None)
    phi = _contract_roots(coef[:p], sign=1.0)
    theta = _contract_roots(coef[p:], sign=-1.0)
    eps = np.zeros(n)
    for t in range(n):
        ar = sum(phi[i] * w[t - 1 - i] for i in range(p) if t - 1 - i >= 0)
        ma = sum(theta[j] * eps[t - 1 - j] for j in range(q) if t - 1 - j >= 0)
        eps[t] = w[t] - ar - ma
    ok = bool(np.all(np.isfinite(coef)) and np.all(np.isfinite(eps)))
    return ArimaFit(beta, phi, theta, w, eps, ok, "" if ok else "non-finite estimates")


def forecast_arimax(fit: ArimaFit, y_train: np.ndarray, x_train: np.ndarray | None, x_future: np.ndarray | None, steps: int, d: int) -> np.ndarray:
    """Forecast ``steps`` levels after the end of training, given the future regressors."""
    p, q = len(fit.phi), len(fit.theta)
    w = list(fit.w)
    eps = list(fit.eps)
    w_future = []
    for h in range(steps):
        ar = sum(fit.phi[i] * w[-1 - i] for i in range(p) if len(w) - 1 - i >= 0)
        ma = sum(fit.theta[j] * eps[-1 - j] for j in range(q) if len(eps) - 1 - j >= 0)
        nxt = ar + ma
        w.append(nxt)
        eps.append(0.0)
        w_future.append(nxt)
    w_future = np.asarray(w_future)
    if x_train is not None and len(fit.beta):
        full_x = np.vstack([np.asarray(x_train, dtype=float), np.asarray(x_future, dtype=float)])
        dx_future = _diff(full_x, d)[-steps:] if steps else np.empty((0, full_x.shape[1]))
        z = dx_future @ fit.beta + w_future
    else:
        z = w_future
    # Integrate the d-th difference back to levels.
    levels = [np.asarray(y_train, dtype=float)]
    for _ in range(d):
        levels.append(levels[-1][1:] - levels[-1][:-1])
    cur = z
    for order in range(d - 1, -1, -1):
        cur = levels[order][-1] + np.cumsum(cur)
    return cur


def _prediction_schema(key_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(
        key_fields
        + [
            T.StructField("p", T.IntegerType()),
            T.StructField("d", T.IntegerType()),
            T.StructField("q", T.IntegerType()),
            T.StructField("date", T.DateType()),
            T.StructField("split", T.StringType()),
            T.StructField("actual", T.LongType()),
            T.StructField("predicted", T.DoubleType()),
            T.StructField("status", T.StringType()),
        ]
    )


def arimax_predictions(
    split_df: DataFrame,
    feature_names: list[str],
    orders: list[tuple[int, int, int]],
    keys: list[str] | None = None,
    target: str = "taxi_count",
    min_rows: int = 0,
) -> DataFrame:
    """Validation and test forecasts of every (series, order), fitted on that series' training rows.

    ``split_df`` carries ``date``, the target, the feature columns and a ``split`` label. The
    orders are attached with a generator over a literal array (no join), so each series row is
    repeated once per candidate and grouped by (series, order). Each group fits once and
    forecasts from the end of training through all later rows. Series with fewer than
    ``min_rows`` rows give no rows. ``status`` is 'ok' or 'failed'.
    """
    keys = keys or []
    grid = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(d).alias("d"), F.lit(q).alias("q")) for p, d, q in orders])
    cols = [F.col(f"`{c}`").cast("double").alias(f"x{i}") for i, c in enumerate(feature_names)]
    base = split_df.select(*keys, "date", "split", F.col(target).cast("long").alias("y"), *cols)
    expanded = base.select("*", F.explode(grid).alias("o")).select("*", "o.p", "o.d", "o.q").drop("o")
    key_fields = [f for f in split_df.schema.fields if f.name in keys]
    schema = _prediction_schema(key_fields)
    xnames = [f"x{i}" for i in range(len(feature_names))]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date").reset_index(drop=True)
        if len(pdf) < min_rows:
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        p, d, q = int(pdf["p"].iloc[0]), int(pdf["d"].iloc[0]), int(pdf["q"].iloc[0])
        train = pdf[pdf["split"] == "train"]
        later = pdf[pdf["split"] != "train"]
        y_tr = train["y"].to_numpy(dtype=float)
        x_tr = train[xnames].to_numpy(dtype=float) if xnames else None
        x_fu = later[xnames].to_numpy(dtype=float) if xnames else None
        status = "failed"
        pred = np.full(len(later), np.nan)
        try:
            # Diverging candidates overflow; they are caught by the finiteness check below.
            with np.errstate(over="ignore", invalid="ignore"):
                fit = fit_arimax(y_tr, x_tr, p, d, q)
                if fit.ok:
                    pred = forecast_arimax(fit, y_tr, x_tr, x_fu, len(later), d)
                    if np.all(np.isfinite(pred)):
                        status = "ok"
        except (np.linalg.LinAlgError, ValueError):
            status = "failed"
        out = later[[*keys, "date", "split"]].copy()
        out["p"], out["d"], out["q"] = p, d, q
        out["actual"] = later["y"].astype("int64").to_numpy()
        out["predicted"] = pred if status == "ok" else np.nan
        out["status"] = status
        return out[[f.name for f in schema.fields]]

    # An explicit partition count keeps adaptive execution from packing every group into one task.
    spread = max(split_df.sparkSession.sparkContext.defaultParallelism, len(orders))
    expanded = expanded.repartition(spread, *keys, "p", "d", "q")
    res = expanded.groupBy(*keys, "p", "d", "q").applyInPandas(run, schema)
    return res.withColumn("predicted", F.when(F.col("status") == "ok", F.col("predicted")))


def _forecast(y: np.ndarray, order: tuple[int, int, int], steps: int) -> np.ndarray | None:
    """Forecast a series without regressors past its end, or None if the order cannot be fitted."""
    try:
        with np.errstate(over="ignore", invalid="ignore"):
            fit = fit_arimax(y, None, *order)
            pred = forecast_arimax(fit, y, None, None, steps, order[1]) if fit.ok else np.array([np.nan])
    except (np.linalg.LinAlgError, ValueError):
        return None
    return pred if np.all(np.isfinite(pred)) else None


def tuned_forecasts(daily: DataFrame, orders: list[tuple[int, int, int]], steps: int, keys: list[str], target: str = "taxi_count", min_rows: int = 10) -> DataFrame:
    """Forecast each series ``steps`` days past its end with the order that suits it best.

    An order's error is the RMSE on the last fifth of the series, forecast from the days before;
    then the order is fitted again on all days. Each (series, order) pair is one group, so both
    fits happen where the series already is. The lowest error wins, ties go to the smaller p,
    then q, and an order that fails either fit never wins. Returns one row per series: keys,
    ``last_date``, p, d, q, ``holdout_rmse`` and the array ``forecast``; the last five are NULL
    if every order failed. Series shorter than ``min_rows`` give no row.
    """
    grid = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(d).alias("d"), F.lit(q).alias("q")) for p, d, q in orders])
    expanded = daily.select(*keys, "date", F.col(target).cast("double").alias("y"), F.explode(grid).alias("o")).select(*keys, "date", "y", "o.*")
    schema = T.StructType(
        [daily.schema[key] for key in keys]
        + [T.StructField(c, T.IntegerType()) for c in ("p", "d", "q")]
        + [T.StructField("last_date", T.DateType()), T.StructField("holdout_rmse", T.DoubleType()), T.StructField("forecast", T.ArrayType(T.DoubleType()))]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        if len(pdf) < min_rows:
            return pd.DataFrame(columns=schema.names)
        y, order = pdf["y"].to_numpy(), tuple(int(pdf[c].iloc[0]) for c in ("p", "d", "q"))
        held = round(len(y) / 5)
        tried, ahead = _forecast(y[:-held], order, held), _forecast(y, order, steps)
        ok = tried is not None and ahead is not None
        rmse = float(np.sqrt(np.mean((tried - y[-held:]) ** 2))) if ok else None
        return pd.DataFrame([(*pdf[keys].iloc[0], *order, pdf["date"].iloc[-1], rmse, ahead if ok else None)], columns=schema.names)

    # An explicit partition count keeps adaptive execution from packing every group into one task.
    spread = max(daily.sparkSession.sparkContext.defaultParallelism, len(orders))
    tried = expanded.repartition(spread, *keys, "p", "d", "q").groupBy(*keys, "p", "d", "q").applyInPandas(run, schema)
    fitted = F.when(F.col("holdout_rmse").isNotNull(), F.struct("holdout_rmse", "p", "q", "d", "forecast"))
    best = tried.groupBy(*keys).agg(F.max("last_date").alias("last_date"), F.min(fitted).alias("best"))
    return best.select(*keys, "last_date", "best.p", "best.d", "best.q", "best.holdout_rmse", "best.forecast")


def arimax_coefficients(
    split_df: DataFrame,
    feature_names: list[str],
    order: tuple[int, int, int],
    keys: list[str] | None = None,
    target: str = "taxi_count",
) -> DataFrame:
    """Coefficients of the model fitted on each series' training rows, one row per term.

    term is a regressor name, ``ar.L<i>`` or ``ma.L<j>``.
    """
    keys = keys or []
    p, d, q = order
    cols = [F.col(f"`{c}`").cast("double").alias(f"x{i}") for i, c in enumerate(feature_names)]
    base = split_df.where(F.col("split") == "train").select(*keys, "date", F.col(target).cast("double").alias("y"), *cols)
    key_fields = [f for f in split_df.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [T.StructField("term", T.StringType()), T.StructField("coef", T.DoubleType()), T.StructField("status", T.StringType())])
    xnames = [f"x{i}" for i in range(len(feature_names))]
    group = keys or ["_series"]
    if not keys:
        base = base.withColumn("_series", F.lit(0))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        x = pdf[xnames].to_numpy(dtype=float) if xnames else None
        fit = fit_arimax(pdf["y"].to_numpy(dtype=float), x, p, d, q)
        terms = list(feature_names) + [f"ar.L{i}" for i in range(1, p + 1)] + [f"ma.L{j}" for j in range(1, q + 1)]
        values = list(fit.beta) + list(fit.phi) + list(fit.theta)
        out = pd.DataFrame({"term": terms, "coef": [float(v) for v in values] if len(values) == len(terms) else [np.nan] * len(terms)})
        out["status"] = "ok" if fit.ok else "failed"
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[[*keys, "term", "coef", "status"]]

    return base.groupBy(*group).applyInPandas(run, schema)


MODELS = (
    "series string, p int, d int, q int, beta array<double>, phi array<double>, theta array<double>, errors array<double>, "
    "shocks array<double>, last_levels array<double>, last_features array<array<double>>, is_fitted boolean"
)


def fit_models(rows: DataFrame, min_rows: int = 0) -> DataFrame:
    """Fit each series on its training rows: one row per series with all that a later forecast needs.

    ``rows`` has series, date, split, y (the count), x (an array of features) and the order p, d, q.
    Besides the coefficients a model keeps the last errors and shocks, which the ARMA part goes on from,
    and the last levels and features, from which differences are added up again. Series of fewer than
    ``min_rows`` rows give no model; one that can't be fitted has ``is_fitted`` false.
    """

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < min_rows:
            return pd.DataFrame()
        train = pdf[pdf["split"] == "train"].sort_values("date")
        p, d, q = (int(pdf[c].iloc[0]) for c in ("p", "d", "q"))
        y, x = train["y"].to_numpy(float), np.array(train["x"].tolist(), float).reshape(len(train), -1)
        try:
            with np.errstate(over="ignore", invalid="ignore"):
                found = fit_arimax(y, x if x.shape[1] else None, p, d, q)
        except (np.linalg.LinAlgError, ValueError):
            found = None
        if found is None or not found.ok:
            state = [None] * 7 + [False]
        else:
            state = [found.beta, found.phi, found.theta, found.w[-max(p, 1) :], found.eps[-max(q, 1) :], y[-max(d, 1) :], x[-max(d, 1) :].tolist(), True]
        return pd.DataFrame([(pdf["series"].iloc[0], p, d, q, *state)], columns=[field.split()[0] for field in MODELS.split(", ")])

    return rows.groupBy("series").applyInPandas(fit, MODELS)


def forecast_models(models: DataFrame, future: DataFrame) -> DataFrame:
    """Forecast from a table of fitted models alone: series, date and predicted for each row of ``future``.

    ``future`` has series, date and x for all dates after training. Series without a model give no
    rows, those whose model could not be fitted a NULL forecast.
    """

    def forecast(models: pd.DataFrame, future: pd.DataFrame) -> pd.DataFrame:
        if models.empty or future.empty:
            return pd.DataFrame()
        model, future = models.iloc[0], future.sort_values("date")
        predicted = np.full(len(future), np.nan)
        if model["is_fitted"]:
            beta, phi, theta, w, eps, y = (np.array(model[c], float) for c in ("beta", "phi", "theta", "errors", "shocks", "last_levels"))
            before = np.array([list(row) for row in model["last_features"]], float).reshape(len(y), -1)
            x = np.array(future["x"].tolist(), float).reshape(len(future), -1)
            fit = ArimaFit(beta, phi, theta, w, eps, True)
            with np.errstate(over="ignore", invalid="ignore"):
                predicted = forecast_arimax(fit, y, before if len(beta) else None, x, len(future), int(model["d"]))
        known = np.all(np.isfinite(predicted))
        return pd.DataFrame({"series": future["series"], "date": future["date"], "predicted": predicted if known else None})

    found = models.groupBy("series").cogroup(future.select("series", "date", "x").groupBy("series"))
    return found.applyInPandas(forecast, "series string, date date, predicted double")
