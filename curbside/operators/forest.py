"""Random-forest forecasting on daily series: many small forests trained in parallel.

A daily training set holds one row per day, so one forest is tiny and a distributed learner
spends nearly all its time scheduling jobs (hundreds of MLlib fits took minutes here). The
search instead follows Spark's many-models pattern: the candidate grid is attached to the
training rows with a generator, each distinct estimator becomes one group of a grouped pandas
function, and every task grows its forests in memory with NumPy. Spark spreads the candidates
(and, with ``keys``, the series) across the cluster; each group holds one series.

The trees follow the usual CART recipe for regression: bootstrap rows per tree, a random subset
of features per split (sqrt, log2 or all), squared-error splits at midpoints between distinct
values, best-first growth up to a leaf limit and a depth limit, and impurity-decrease feature
importances. Recursive feature elimination refits and drops the least important feature until
the requested number remain, so one elimination path serves every kept-feature count.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The tuning grid of the study: trees, features tried per split, depth, leaves, features kept.
FOREST_GRID = {
    "num_trees": (25, 50, 100, 150),
    "max_features": ("sqrt", "log2", "all"),
    "max_depth": (3, 6, 9),
    "max_leaves": (3, 6, 9),
    "n_features": (25, 50, 100, 200),
}

SEED = 1


@dataclass(frozen=True)
class Candidate:
    grid_pos: int
    num_trees: int
    max_features: str
    max_depth: int
    max_leaves: int
    n_features: int


@dataclass(frozen=True)
class Estimator:
    num_trees: int
    max_features: str
    max_depth: int
    max_leaves: int


def candidates(grid: dict = FOREST_GRID) -> list[Candidate]:
    """Grid candidates numbered 1.. in nested order (first key slowest, last fastest)."""
    keys = ["num_trees", "max_features", "max_depth", "max_leaves", "n_features"]
    combos = itertools.product(*[grid[k] for k in keys])
    return [Candidate(i + 1, *c) for i, c in enumerate(combos)]


def estimator_of(c: Candidate) -> Estimator:
    """The forest a candidate fits. A tree with L leaves is at most L - 1 deep, so depth limits at
    or above that are the same estimator and share one fit."""
    depth = min(c.max_depth, max(1, c.max_leaves - 1)) if c.max_leaves else c.max_depth
    return Estimator(c.num_trees, c.max_features, depth, c.max_leaves)


def _n_try(strategy: str, n: int) -> int:
    if strategy == "sqrt":
        return max(1, int(math.sqrt(n)))
    if strategy == "log2":
        return max(1, int(math.log2(n))) if n > 1 else 1
    return n


def _best_split(x: np.ndarray, y: np.ndarray, idx: np.ndarray, feats: np.ndarray):
    """Best squared-error split of rows ``idx`` over ``feats``: (gain, feature, threshold, left, right).

    All candidate features are evaluated at once on an (rows x features) matrix.
    """
    n = len(idx)
    yy = y[idx]
    total, total2 = yy.sum(), (yy * yy).sum()
    parent = total2 - total * total / n
    xs = x[idx] if len(feats) == x.shape[1] else x[np.ix_(idx, feats)]
    order = np.argsort(xs, axis=0, kind="stable")
    xs = np.take_along_axis(xs, order, axis=0)
    ys = yy[order]
    valid = xs[1:] > xs[:-1]
    if not valid.any():
        return None
    cs, cs2 = np.cumsum(ys, axis=0)[:-1], np.cumsum(ys * ys, axis=0)[:-1]
    nl = np.arange(1, n, dtype=float)[:, None]
    sse = (cs2 - cs * cs / nl) + ((total2 - cs2) - (total - cs) ** 2 / (n - nl))
    sse = np.where(valid, sse, np.inf)
    j, k = divmod(int(np.argmin(sse.T)), n - 1)
    gain = parent - sse[k, j]
    thr = (xs[k, j] + xs[k + 1, j]) / 2.0
    return gain, int(feats[j]), thr, idx[order[: k + 1, j]], idx[order[k + 1 :, j]]


def grow_tree(x: np.ndarray, y: np.ndarray, rows: np.ndarray, est: Estimator, rng: np.random.Generator, importance: np.ndarray) -> list:
    """Grow one regression tree best-first; nodes are [feature, threshold, left, right, value]."""
    n_feat = x.shape[1]
    mtry = _n_try(est.max_features, n_feat)
    nodes = [[-1, 0.0, -1, -1, float(y[rows].mean())]]
    frontier = []  # (node id, rows, depth, split)

    def consider(node_id, idx, depth):
        if depth >= est.max_depth or len(idx) < 2:
            return
        feats = rng.choice(n_feat, size=mtry, replace=False) if mtry < n_feat else np.arange(n_feat)
        split = _best_split(x, y, idx, feats)
        if split is not None and split[0] > 0:
            frontier.append((node_id, idx, depth, split))

    limit = est.max_leaves or 1 << 30
    if limit > 1:
        consider(0, rows, 0)
    leaves = 1
    while frontier and leaves < limit:
        k = max(range(len(frontier)), key=lambda i: (frontier[i][3][0], -i))
        node_id, idx, depth, (gain, f, thr, left, right) = frontier.pop(k)
        importance[f] += gain
        nodes[node_id][0], nodes[node_id][1] = f, thr
        leaves += 1
        for side, part in ((2, left), (3, right)):
            nodes.append([-1, 0.0, -1, -1, float(y[part].mean())])
            nodes[node_id][side] = len(nodes) - 1
            # Once the leaf budget is spent no node splits again, so its split is not searched.
            if leaves < limit:
                consider(len(nodes) - 1, part, depth + 1)
    return nodes


def predict_tree(nodes: list, x: np.ndarray) -> np.ndarray:
    out = np.empty(len(x))
    for r in range(len(x)):
        i = 0
        while nodes[i][0] >= 0:
            i = nodes[i][2] if x[r, nodes[i][0]] <= nodes[i][1] else nodes[i][3]
        out[r] = nodes[i][4]
    return out


def fit_forest(x: np.ndarray, y: np.ndarray, est: Estimator, seed: int = SEED) -> tuple[list, np.ndarray]:
    """Bootstrap forest of ``est.num_trees`` trees; returns the trees and normalised importances."""
    rng = np.random.default_rng(seed)
    n = len(y)
    importance = np.zeros(x.shape[1])
    trees = []
    for _ in range(est.num_trees):
        rows = rng.integers(0, n, size=n)
        trees.append(grow_tree(x, y, rows, est, rng, importance))
    s = importance.sum()
    return trees, (importance / s if s > 0 else importance)


def predict_forest(trees: list, x: np.ndarray) -> np.ndarray:
    return np.mean([predict_tree(t, x) for t in trees], axis=0) if len(x) else np.zeros(0)


def _n_drop(step: float, n: int) -> int:
    """Features removed per round: ``step`` itself when >= 1, else that fraction of ``n`` (at least 1)."""
    return max(1, int(step)) if step >= 1 else max(1, int(step * n))


def elimination_path(x: np.ndarray, y: np.ndarray, est: Estimator, keep: list[int], step: float = 1, seed: int = SEED, on_fit=None) -> dict[int, tuple[list[int], list]]:
    """Recursive feature elimination down to every count in ``keep``.

    Fit, drop the least important features (``step`` of them, or that fraction of the remaining
    ones when ``step`` < 1; never passing a target), refit, and so on.
    Ties drop the later feature. A target at or above the feature count keeps all features.
    Returns, per target, the kept feature indices and the forest fitted on exactly those.
    """
    n_all = x.shape[1]
    targets = sorted({min(k, n_all) for k in keep}, reverse=True)
    current = list(range(n_all))
    found: dict[int, tuple[list[int], list]] = {}
    for target in targets:
        while True:
            trees, imp = fit_forest(x[:, current], y, est, seed)
            if on_fit is not None:
                on_fit(list(current), list(imp))
            if len(current) <= target:
                found[target] = (list(current), trees)
                break
            drop = min(_n_drop(step, len(current)), len(current) - target)
            order = sorted(range(len(current)), key=lambda i: (imp[i], -i))
            gone = set(order[:drop])
            current = [f for i, f in enumerate(current) if i not in gone]
    return {k: found[min(k, n_all)] for k in keep}


def _fit_cost(est: Estimator, n_features: int) -> float:
    """Relative cost of one estimator's elimination path: trees x features tried per split x leaves."""
    return est.num_trees * _n_try(est.max_features, max(1, n_features)) * (est.max_leaves or 2 ** est.max_depth)


def _matrix(pdf: pd.DataFrame, names: list[str]) -> np.ndarray:
    return pdf[names].to_numpy(dtype=float) if names else np.zeros((len(pdf), 0))


SCORE_SCHEMA = T.StructType(
    [
        T.StructField("grid_pos", T.IntegerType()),
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("max_features", T.StringType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("max_leaves", T.IntegerType()),
        T.StructField("n_features", T.IntegerType()),
        T.StructField("val_rmse", T.DoubleType()),
        T.StructField("kept", T.ArrayType(T.IntegerType())),
    ]
)


def grid_search(
    rows: DataFrame,
    names: list[str],
    grid: dict = FOREST_GRID,
    step: float = 0.2,
    seed: int = SEED,
    label: str = "taxi_count",
    keys: list[str] | None = None,
) -> DataFrame:
    """Validation RMSE of every grid candidate fitted on the training rows, per series.

    ``rows`` carries ``split`` ('train', 'validation', ...), the label, the feature columns and
    the ``keys`` naming each series. One output row per (series, candidate) with its kept feature
    indices; val_rmse is NULL if the fit failed. Candidates sharing an estimator share its group
    and elimination path. Groups are (series, estimator) pairs spread over an explicit number of
    partitions, which adaptive execution keeps, so the fits run in parallel rather than in one
    coalesced task.
    """
    keys = keys or []
    cands = candidates(grid)
    groups: dict[Estimator, list[Candidate]] = {}
    for c in cands:
        groups.setdefault(estimator_of(c), []).append(c)
    # Heaviest estimators first: with range partitioning each estimator gets its own partition in
    # this order, and tasks start in partition order, so long fits do not start last.
    ests = sorted(groups, key=lambda e: -_fit_cost(e, len(names)))
    est_array = F.array(*[F.lit(i) for i in range(len(ests))])
    cols = [F.col(f"`{c}`").cast("double").alias(f"x{i}") for i, c in enumerate(names)]
    base = rows.where(F.col("split").isin("train", "validation")).select(*keys, "date", "split", F.col(label).cast("double").alias("y"), *cols)
    expanded = base.select("*", F.explode(est_array).alias("est"))
    if keys:
        spread = max(rows.sparkSession.sparkContext.defaultParallelism, len(ests))
        expanded = expanded.repartition(spread, *keys, "est")
    else:
        expanded = expanded.repartitionByRange(len(ests), "est")
    xnames = [f"x{i}" for i in range(len(names))]
    key_fields = [f for f in rows.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + SCORE_SCHEMA.fields)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        est = ests[int(pdf["est"].iloc[0])]
        pdf = pdf.sort_values("date")
        tr, va = pdf[pdf["split"] == "train"], pdf[pdf["split"] == "validation"]
        x_tr, y_tr = _matrix(tr, xnames), tr["y"].to_numpy(dtype=float)
        x_va, y_va = _matrix(va, xnames), va["y"].to_numpy(dtype=float)
        members = groups[est]
        key_values = tuple(pdf[k].iloc[0] for k in keys)
        out = []
        try:
            path = elimination_path(x_tr, y_tr, est, sorted({c.n_features for c in members}), step, seed) if len(y_tr) else {}
        except ValueError:
            path = {}
        for c in members:
            score, kept = None, None
            if c.n_features in path and len(y_va):
                kept, trees = path[c.n_features]
                pred = predict_forest(trees, x_va[:, kept])
                score = float(np.sqrt(np.mean((y_va - pred) ** 2)))
            out.append(key_values + (c.grid_pos, c.num_trees, c.max_features, c.max_depth, c.max_leaves, c.n_features, score, kept))
        return pd.DataFrame(out, columns=[f.name for f in schema.fields])

    scored = expanded.groupBy(*keys, "est").applyInPandas(run, schema)
    if keys:
        return scored
    # A single series gets every candidate row, with a NULL score when there was nothing to fit.
    grid_rows = rows.sparkSession.createDataFrame(
        [(c.grid_pos, c.num_trees, c.max_features, c.max_depth, c.max_leaves, c.n_features) for c in cands],
        "grid_pos int, num_trees int, max_features string, max_depth int, max_leaves int, n_features int",
    )
    return grid_rows.join(scored.select("grid_pos", "val_rmse", "kept"), "grid_pos", "left")


def refit_predict_chosen(rows: DataFrame, names: list[str], chosen: DataFrame, keys: list[str], seed: int = SEED, label: str = "taxi_count") -> DataFrame:
    """Refit each series' chosen candidate on its training rows and forecast its later rows.

    ``chosen`` holds one row per series: the keys, the candidate's parameters and its ``kept``
    feature indices (a table of one row per series, joined to the rows on the keys). Returns
    (keys..., date, split, actual, predicted) for every non-training row.
    """
    cols = [F.col(f"`{c}`").cast("double").alias(f"x{i}") for i, c in enumerate(names)]
    base = rows.select(*keys, "date", "split", F.col(label).cast("double").alias("y"), *cols)
    params = chosen.select(*keys, "num_trees", "max_features", "max_depth", "max_leaves", "kept")
    data = base.join(params, keys, "inner")
    xnames = [f"x{i}" for i in range(len(names))]
    key_fields = [f for f in rows.schema.fields if f.name in keys]
    schema = T.StructType(
        key_fields
        + [T.StructField("date", T.DateType()), T.StructField("split", T.StringType()), T.StructField("actual", T.LongType()), T.StructField("predicted", T.DoubleType())]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        first = pdf.iloc[0]
        est = estimator_of(Candidate(0, int(first["num_trees"]), str(first["max_features"]), int(first["max_depth"]), int(first["max_leaves"]), 0))
        kept = [int(i) for i in first["kept"]]
        cols_kept = [xnames[i] for i in kept]
        tr = pdf[pdf["split"] == "train"]
        later = pdf[pdf["split"] != "train"]
        trees, _ = fit_forest(_matrix(tr, cols_kept), tr["y"].to_numpy(dtype=float), est, seed)
        out = later[[*keys, "date", "split"]].copy()
        out["actual"] = later["y"].astype("int64").to_numpy()
        out["predicted"] = predict_forest(trees, _matrix(later, cols_kept))
        return out[[f.name for f in schema.fields]]

    return data.groupBy(*keys).applyInPandas(run, schema)


def refit_predict(rows: DataFrame, names: list[str], cand: Candidate, kept: list[int], seed: int = SEED, label: str = "taxi_count") -> DataFrame:
    """Fit one chosen candidate on the training rows (kept features only) and forecast the other rows.

    Returns (date, split, actual, predicted) for every non-training row of a single series.
    """
    spark = rows.sparkSession
    chosen = spark.createDataFrame(
        [(0, cand.num_trees, cand.max_features, cand.max_depth, cand.max_leaves, [int(i) for i in kept])],
        "_series int, num_trees int, max_features string, max_depth int, max_leaves int, kept array<int>",
    )
    out = refit_predict_chosen(rows.withColumn("_series", F.lit(0)), names, chosen, ["_series"], seed, label)
    return out.drop("_series")


def feature_ranking(rows: DataFrame, names: list[str], est: Estimator, keep: int, step: int = 1, seed: int = SEED, label: str = "taxi_count") -> DataFrame:
    """Recursive feature elimination on the training rows: one row per feature with its ranking
    (1 = kept; otherwise 1 + the number of elimination rounds after it left), whether it was kept,
    and its importance in the last forest that held it."""
    cols = [F.col(f"`{c}`").cast("double").alias(f"x{i}") for i, c in enumerate(names)]
    base = rows.where(F.col("split") == "train").select("date", F.col(label).cast("double").alias("y"), *cols).withColumn("_series", F.lit(0))
    xnames = [f"x{i}" for i in range(len(names))]
    schema = T.StructType(
        [T.StructField("feature_name", T.StringType()), T.StructField("ranking", T.IntegerType()), T.StructField("kept", T.BooleanType()), T.StructField("importance", T.DoubleType())]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        steps: list[tuple[list[int], list[float]]] = []
        if len(pdf):
            elimination_path(_matrix(pdf, xnames), pdf["y"].to_numpy(dtype=float), est, [keep], step, seed, on_fit=lambda idx, imp: steps.append((idx, imp)))
        last_step, last_imp = {}, {}
        for s, (idx, imp) in enumerate(steps):
            for i, f in enumerate(idx):
                last_step[f], last_imp[f] = s, float(imp[i])
        final = len(steps) - 1
        out = [
            (names[f], 1 if last_step.get(f) == final else 1 + final - last_step.get(f, -1), last_step.get(f) == final, last_imp.get(f))
            for f in range(len(names))
        ]
        return pd.DataFrame(out, columns=["feature_name", "ranking", "kept", "importance"])

    return base.groupBy("_series").applyInPandas(run, schema)
