"""The tiered batch flow writes tables equal to the in-memory jobs, and reruns change nothing."""

from __future__ import annotations

import os

from curbside.plans import jobs
from curbside.plans.pipeline import run_pipeline
from curbside.sources.writers import read_months
from tests.conftest import data_dir


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pipeline_tiers_match_jobs(spark, tmp_path):
    root = f"{data_dir()}/sf0.01"
    paths = run_pipeline(spark, root, str(tmp_path / "out"))
    assert _same(read_months(spark, paths.std_trips), jobs.standardize_trips(spark, root))
    assert _same(spark.read.parquet(paths.curated_trips), jobs.curate_trips(spark, root))
    daily = spark.read.parquet(paths.daily)
    assert daily.columns == jobs.daily_features(spark, root).columns
    assert _same(daily, jobs.daily_features(spark, root))
    forecasts = spark.read.parquet(paths.forecasts)
    assert {(r.model, r.split) for r in forecasts.collect()} == {(m, s) for m in ("forest", "arimax") for s in ("validation", "test")}
    assert forecasts.where("params IS NULL OR test_rmse IS NULL OR abs(test_rmse * test_rmse - test_mse) > 1e-6 * test_mse").count() == 0
    ahead = spark.read.parquet(paths.next_days)
    assert ahead.count() > 0 and ahead.where("predicted IS NOT NULL AND (p IS NULL OR q IS NULL OR holdout_rmse IS NULL)").count() == 0
    before = sorted(os.listdir(paths.std_trips))
    run_pipeline(spark, root, str(tmp_path / "out"))
    assert sorted(os.listdir(paths.std_trips)) == before
