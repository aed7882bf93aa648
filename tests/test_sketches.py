"""Approximate summaries against exact brute-force answers, within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd

from curbside.operators.sketches import duration_quantiles, heavy_hitters
from curbside.plans import jobs
from tests.conftest import data_dir


def test_heavy_hitters_bounds(spark):
    root = f"{data_dir()}/sf0.01"
    raw = spark.read.parquet(f"{root}/green_trips.parquet").select("PULocationID").toPandas()
    n = len(raw)
    exact = raw["PULocationID"].value_counts()
    got = {r.location_id: r.approx_trips for r in jobs.approx_zone_heavy_hitters(spark, root).collect()}
    for zone, count in exact.items():
        if count >= 0.05 * n:
            assert zone in got
        if count < 0.049 * n:
            assert zone not in got
    for zone, approx in got.items():
        assert abs(approx - exact[zone]) <= 0.001 * n


def test_heavy_hitters_skewed_key(spark):
    # One key holds a third of the rows; made-up keys for the test.
    keys = [1] * 3000 + list(np.arange(2, 6002) % 500 + 2)
    df = spark.createDataFrame(pd.DataFrame({"k": keys})).repartition(16)
    got = {r.location_id: r.approx_trips for r in heavy_hitters(df, "k", 0.05).collect()}
    assert got == {1: 3000}


def test_duration_quantiles_rank_error(spark):
    root = f"{data_dir()}/sf0.01"
    std = jobs.standardize_trips(spark, root)
    got = {r.location_id: r for r in duration_quantiles(std).collect()}
    pdf = std.select("pulocationid", "trip_time_seconds").where("trip_time_seconds >= 0").toPandas()
    for zone, grp in pdf.groupby("pulocationid"):
        vals = np.sort(grp["trip_time_seconds"].to_numpy())
        n = len(vals)
        r = got[zone]
        assert r.trips == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = q * n
            lo = np.searchsorted(vals, v, side="left")
            hi = np.searchsorted(vals, v, side="right")
            # Some rank of the returned value lies within 0.01 n of the exact rank.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
