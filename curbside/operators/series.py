"""Ordered operators on daily series.

Every operator takes ``keys``: the columns naming independent series (``[]`` for one series).
Rows, not calendar days, are the time steps, ordered by ``date`` within each series. A series
holds one row per day, so each window partition is bounded by the calendar span, while the
number of series (zones, for instance) spreads across tasks.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _w(keys: list[str], order: str = "date") -> Window:
    return Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)


def _part(keys: list[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def lag_features(df: DataFrame, target: str = "taxi_count", n: int = 12, keys: list[str] | None = None, order: str = "date") -> DataFrame:
    """Add ``lag_1``..``lag_n`` (the target 1..n rows earlier) and drop each series' first n rows."""
    keys = keys or []
    w = _w(keys, order)
    out = df.withColumns({f"lag_{i}": F.lag(target, i).over(w) for i in range(1, n + 1)})
    out = out.withColumn("_pos", F.row_number().over(w))
    return out.where(F.col("_pos") > n).drop("_pos")


def time_index(df: DataFrame, keys: list[str] | None = None, date: str = "date") -> DataFrame:
    """Whole days since the series' first date (the first row is 0; gaps show as jumps)."""
    keys = keys or []
    first = F.min(date).over(_part(keys))
    return df.withColumn("time_index", F.datediff(F.col(date), first).cast("int"))


def chrono_split(df: DataFrame, fractions: tuple[float, float] = (0.6, 0.2), keys: list[str] | None = None, order: str = "date") -> DataFrame:
    """Label rows 'train', 'validation' or 'test' in time order and add their 1-based position.

    With n rows, a = round(f1 n) and b = round(a + f2 n), rounding halves to even in exact
    decimal arithmetic; positions 1..a train, a+1..b validate, the rest test.
    """
    keys = keys or []
    w = _w(keys, order)
    f1, f2 = (F.lit(str(f)).cast("decimal(10,6)") for f in fractions)
    n = F.count(F.lit(1)).over(_part(keys)).cast("decimal(20,0)")
    out = df.withColumns({"position": F.row_number().over(w).cast("int"), "_n": n})
    out = out.withColumn("_a", F.bround(F.col("_n") * f1, 0))
    out = out.withColumn("_b", F.bround(F.col("_a") + F.col("_n") * f2, 0))
    split = F.when(F.col("position") <= F.col("_a"), "train").when(F.col("position") <= F.col("_b"), "validation").otherwise("test")
    return out.withColumn("split", split).drop("_n", "_a", "_b")


def difference(df: DataFrame, col: str = "taxi_count", d: int = 1, keys: list[str] | None = None, out: str = "value_diff", order: str = "date") -> DataFrame:
    """Difference ``col`` d times by row, in one window pass: sum of (-1)^k C(d, k) y[t-k].

    The first d rows of each series are NULL.
    """
    if d < 0:
        raise ValueError("difference order must be >= 0")
    keys = keys or []
    w = _w(keys, order)
    terms: Column | None = None
    for k in range(d + 1):
        term = F.lit((-1) ** k * comb(d, k)) * (F.col(col) if k == 0 else F.lag(col, k).over(w))
        terms = term if terms is None else terms + term
    return df.withColumn(out, terms)


def seasonal_decompose(df: DataFrame, col: str = "taxi_count", period: int = 12, keys: list[str] | None = None, order: str = "date") -> DataFrame:
    """Additive decomposition into trend, seasonal and residual parts.

    Trend is the centred moving average over ``period`` rows (for an even period, ``period + 1``
    rows with half weight on the two ends); it is NULL where the window does not fit. The
    seasonal part is the mean detrended value per phase, centred on zero across phases. The
    per-phase means live in a table of ``period`` rows per series.
    """
    keys = keys or []
    w = _w(keys, order)
    half = period // 2
    y = F.col(col).cast("double")
    frame = w.rowsBetween(-half, half)
    lo, hi = F.lag(y, half).over(w), F.lead(y, half).over(w)
    if period % 2 == 0:
        trend = (F.sum(y).over(frame) - F.lit(0.5) * (lo + hi)) / F.lit(float(period))
    else:
        trend = F.sum(y).over(frame) / F.lit(float(period))
    out = df.withColumns({"observed": y, "_pos": F.row_number().over(w)})
    out = out.withColumn("trend", F.when(lo.isNotNull() & hi.isNotNull(), trend))
    out = out.withColumn("_phase", (F.col("_pos") - 1) % period)
    phase = out.where(F.col("trend").isNotNull()).groupBy(*keys, "_phase").agg(F.avg(F.col("observed") - F.col("trend")).alias("_s"))
    seasonal = phase.select(*keys, "_phase", (F.col("_s") - F.avg("_s").over(_part(keys))).alias("seasonal"))
    out = out.join(seasonal, [*keys, "_phase"], "left")
    out = out.withColumn("resid", F.col("observed") - F.col("trend") - F.col("seasonal"))
    return out.drop("_pos", "_phase")


def acf(df: DataFrame, col: str = "taxi_count", max_lag: int = 20, keys: list[str] | None = None, order: str = "date") -> DataFrame:
    """Sample autocorrelation per lag 0..max_lag (lags beyond n - 1 are left out).

    acf(k) = sum over t > k of (y_t - m)(y_{t-k} - m) / sum over t of (y_t - m)^2, built from
    lagged products in one window pass and one grouped aggregate. Lag 0 is 1 by definition; the
    other lags of a constant series are NULL.
    """
    keys = keys or []
    w = _w(keys, order)
    dev = F.col(col).cast("double") - F.avg(F.col(col).cast("double")).over(_part(keys))
    base = df.select(*keys, order, dev.alias("_d"))
    prods = base.select(*keys, *[(F.col("_d") * F.lag("_d", k).over(w)).alias(f"p{k}") for k in range(max_lag + 1)])
    sums = prods.groupBy(*keys).agg(*[F.sum(f"p{k}").alias(f"p{k}") for k in range(max_lag + 1)])
    acf = F.when(F.col("kv.lag") == 0, 1.0).otherwise(F.try_divide("kv.s", "_den"))
    long = sums.select(*keys, F.explode(F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"p{k}").alias("s")) for k in range(max_lag + 1)])).alias("kv"), F.col("p0").alias("_den"))
    return long.where(F.col("kv.s").isNotNull()).select(*keys, F.col("kv.lag").cast("int").alias("lag"), acf.alias("acf"))


def _durbin_levinson(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations from autocorrelations r[0..K] (r[0] = 1)."""
    k_max = len(r) - 1
    pacf = np.ones(k_max + 1)
    if k_max == 0:
        return pacf
    phi = np.zeros(k_max + 1)
    prev = np.zeros(k_max + 1)
    for k in range(1, k_max + 1):
        num = r[k] - sum(prev[j] * r[k - j] for j in range(1, k))
        den = 1.0 - sum(prev[j] * r[j] for j in range(1, k))
        phi_kk = num / den if den != 0 else float("nan")
        phi[:] = prev
        phi[k] = phi_kk
        for j in range(1, k):
            phi[j] = prev[j] - phi_kk * prev[k - j]
        pacf[k] = phi_kk
        prev[:] = phi
    return pacf


def acf_pacf(df: DataFrame, col: str = "taxi_count", max_lag: int = 20, keys: list[str] | None = None, order: str = "date") -> DataFrame:
    """Autocorrelation and partial autocorrelation (Durbin-Levinson) per lag 0..max_lag.

    The Spark aggregate reduces each series to at most max_lag + 1 numbers; the recursion then
    runs per series on that small table.
    """
    keys = keys or []
    a = acf(df, col, max_lag, keys, order)
    group = keys or ["_series"]
    if not keys:
        a = a.withColumn("_series", F.lit(0))
    key_fields = [f for f in a.schema.fields if f.name in group]
    schema = T.StructType(key_fields + [T.StructField("lag", T.IntegerType()), T.StructField("acf", T.DoubleType()), T.StructField("pacf", T.DoubleType())])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        r = pdf["acf"].to_numpy(dtype=float)
        out = pdf[group + ["lag", "acf"]].copy()
        out["pacf"] = pd.Series(_durbin_levinson(r), index=out.index).where(~np.isnan(r), None)
        return out

    res = a.groupBy(*group).applyInPandas(solve, schema)
    return res.drop("_series") if not keys else res


def default_adf_lags(n: int) -> int:
    return int(np.floor(12.0 * (n / 100.0) ** 0.25))


def adf_test(df: DataFrame, col: str = "taxi_count", lags: int | None = None, keys: list[str] | None = None, order: str = "date") -> DataFrame:
    """Augmented Dickey-Fuller regression with a constant: dy_t on 1, y_{t-1}, dy_{t-1..t-k}.

    Spark builds the lagged design with one window pass and reduces each series to the sums of
    cross-products X'X, X'y and y'y; only those (k + 2)^2 numbers per series reach the small
    least-squares solve. Returns adf_stat (coefficient of y_{t-1} over its standard error),
    lags and nobs per series. With ``lags`` None each series uses floor(12 (n/100)^(1/4)).
    """
    keys = keys or []
    w = _w(keys, order)
    if lags is None:
        n_max = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
        k_max = default_adf_lags(int(n_max))
    else:
        k_max = int(lags)
    # The constant absorbs any level, and sums of products stay exact around zero.
    y = F.col(col).cast("double") - F.avg(F.col(col).cast("double")).over(_part(keys))
    base = df.select(*keys, order, y.alias("_y"))
    base = base.withColumns({"_dy": F.col("_y") - F.lag("_y", 1).over(w), "_y1": F.lag("_y", 1).over(w), "_pos": F.row_number().over(w), "_n": F.count(F.lit(1)).over(_part(keys))})
    base = base.withColumns({f"_l{j}": F.lag("_dy", j).over(w) for j in range(1, k_max + 1)})
    if lags is None:
        k_col = F.floor(F.lit(12.0) * F.pow(F.col("_n") / F.lit(100.0), F.lit(0.25))).cast("int")
    else:
        k_col = F.lit(k_max)
    base = base.withColumn("_k", k_col)
    xs = [F.lit(1.0), F.col("_y1")] + [F.when(F.lit(j) <= F.col("_k"), F.col(f"_l{j}")).otherwise(F.lit(0.0)) for j in range(1, k_max + 1)]
    p = len(xs)
    rows = base.where(F.col("_pos") >= F.col("_k") + 2)
    xtx = [F.sum(xs[i] * xs[j]) for i in range(p) for j in range(p)]
    xty = [F.sum(xs[i] * F.col("_dy")) for i in range(p)]
    sums = rows.groupBy(*keys).agg(
        F.array(*xtx).alias("xtx"), F.array(*xty).alias("xty"), F.sum(F.col("_dy") * F.col("_dy")).alias("yty"), F.count(F.lit(1)).alias("nobs"), F.first("_k").alias("k")
    )
    group = keys or ["_series"]
    if not keys:
        sums = sums.withColumn("_series", F.lit(0))
    key_fields = [f for f in sums.schema.fields if f.name in group]
    schema = T.StructType(key_fields + [T.StructField("adf_stat", T.DoubleType()), T.StructField("lags", T.IntegerType()), T.StructField("nobs", T.IntegerType())])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            if pd.isna(r["k"]) or int(r["nobs"]) == 0:
                continue
            k = int(r["k"])
            q = k + 2
            full = np.asarray(r["xtx"], dtype=float).reshape(p, p)[:q, :q]
            xy = np.asarray(r["xty"], dtype=float)[:q]
            nobs = int(r["nobs"])
            stat = float("nan")
            if nobs > q:
                try:
                    inv = np.linalg.inv(full)
                    b = inv @ xy
                    ssr = float(r["yty"]) - 2.0 * b @ xy + b @ full @ b
                    s2 = ssr / (nobs - q)
                    stat = float(b[1] / np.sqrt(s2 * inv[1, 1]))
                except np.linalg.LinAlgError:
                    stat = float("nan")
            row = {g: r[g] for g in group}
            row.update({"adf_stat": stat, "lags": k, "nobs": nobs})
            out.append(row)
        return pd.DataFrame(out, columns=group + ["adf_stat", "lags", "nobs"])

    res = sums.groupBy(*group).applyInPandas(solve, schema)
    return res.drop("_series") if not keys else res
