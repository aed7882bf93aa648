"""Forecasts from saved models equal those made in one go; short series still get their dates."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from curbside.plans import jobs, models, saved_models
from curbside.plans.study import StudyRun
from curbside.sources.tables import new_run_dir


def test_saved_models_forecast_as_the_direct_jobs(spark, sf001):
    path = new_run_dir(spark, "test-models")
    saved_models.fit_demand_models(StudyRun(spark, sf001), path)
    first, again = (saved_models.forecast_saved_models(spark, StudyRun(spark, sf001), path).toPandas() for _ in range(2))
    found = {(r.series, r.date): r.predicted for r in first.itertuples()}
    assert len(found) == len(first) and found == {(r.series, r.date): r.predicted for r in again.itertuples()}
    expected = {("city", r.date): r.predicted for r in jobs.arimax_forecast(spark, sf001).collect()}
    expected |= {(str(r.location_id), r.date): r.predicted for r in jobs.zone_demand_forecast(spark, sf001).collect()}
    assert found.keys() == expected.keys() and len({series for series, _ in found}) > 3
    for key, value in expected.items():
        assert np.isnan(found[key]) if value is None else np.isclose(found[key], value, rtol=1e-9)


@pytest.mark.parametrize(("days", "tested"), [(5, 1), (7, 2)])
def test_short_series_keep_their_dates(spark, days, tested):
    rows = [(dt.date(2022, 1, 1 + i), 1, 1 + i, 10 + i, 1) for i in range(days)]
    daily = spark.createDataFrame(rows, "date date, month int, day int, taxi_count long, shootings_count long")
    arimax = models.ArimaxModel(daily)
    found = arimax.test_rows().collect()
    assert [(r.actual, r.predicted) for r in found] == [(10 + i, None) for i in range(days - tested, days)]
    table = models.results_table({"arimax": arimax}).collect()
    assert len(table) == days - round(0.6 * days) and {r.test_rmse for r in table} == {None}
