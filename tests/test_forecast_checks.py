"""Forecasts that add up, and forecasts replayed from past dates."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from curbside.operators.reconcile import reconcile
from curbside.plans import models

DAY = dt.date(2023, 1, 1)


def _least_squares(parts, groups, whole):
    """The same problem for one date, solved with a dense matrix."""
    names = [name for name, _, _ in parts]
    rows, wanted = list(np.eye(len(names))), [base for _, _, base in parts]
    for group, base in groups.items():
        if base is not None:
            rows.append(np.array([float(g == group) for _, g, _ in parts]))
            wanted.append(base)
    if whole is not None:
        rows.append(np.ones(len(names)))
        wanted.append(whole)
    return dict(zip(names, np.linalg.lstsq(np.array(rows), np.array(wanted), rcond=None)[0]))


def test_reconciled_values_solve_the_least_squares_problem(spark):
    rng = np.random.default_rng(4)
    # The last date's forecasts add up already; others lack a group's or the whole's forecast.
    groups_of = {"a": "x", "b": "x", "c": "x", "d": "y", "e": None}
    cases = []
    for missing in ((), ("y",), ("whole",), (None, "whole"), "exact"):
        parts = [(name, group, float(rng.uniform(0, 50))) for name, group in groups_of.items()]
        sums = {g: sum(b for _, group, b in parts if group == g) for g in ("x", "y", None)}
        noise = 0 if missing == "exact" else 10
        groups = {g: None if g in missing else total + noise * rng.normal() for g, total in sums.items()} if missing != "exact" else sums
        whole = None if "whole" in missing else sum(sums.values()) + noise * rng.normal()
        cases.append((parts, groups, whole))
    dates = [DAY + dt.timedelta(days=i) for i in range(len(cases))]
    found = reconcile(
        spark.createDataFrame([(n, g, d, b) for d, (parts, _, _) in zip(dates, cases) for n, g, b in parts], "name string, group string, date date, base double"),
        spark.createDataFrame([(g, d, b) for d, (_, groups, _) in zip(dates, cases) for g, b in groups.items()], "group string, date date, base double"),
        spark.createDataFrame([(d, w) for d, (_, _, w) in zip(dates, cases)], "date date, base double"),
    ).collect()
    assert len(found) == 9 * len(cases)
    values = {(r.level, r.name if r.level != "whole" else None, r.date): r for r in found}
    for date, (parts, groups, whole) in zip(dates, cases):
        expected = _least_squares(parts, groups, whole)
        for name, group, base in parts:
            assert np.isclose(values["part", name, date].reconciled, expected[name]) and values["part", name, date].base == base
        for group, base in groups.items():
            assert np.isclose(values["group", group, date].reconciled, sum(expected[n] for n, g, _ in parts if g == group))
            assert values["group", group, date].base == base
        assert np.isclose(values["whole", None, date].reconciled, sum(expected.values()))
    assert all(np.isclose(r.reconciled, r.base) for r in found if r.date == dates[-1])


def _trips(spark, daily: dict[int, list[int]]):
    """Made-up trips: for each zone, the pickups on each day up to a common last day."""
    longest = max(map(len, daily.values()))
    rows = [(zone, DAY + dt.timedelta(days=longest - len(counts) + i), int(n)) for zone, counts in daily.items() for i, n in enumerate(counts)]
    counts = spark.createDataFrame(rows, "pulocationid long, date date, n int")
    return counts.where("n > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n")))).select("pulocationid", "date")


def test_next_week_adds_up_over_zones_boroughs_and_city(spark):
    rng = np.random.default_rng(5)
    trips = _trips(spark, {1: list(rng.poisson(9, 60)), 2: list(rng.poisson(5, 40)), 3: list(rng.poisson(7, 60)), 4: [3] * 5}).cache()
    zones = spark.createDataFrame([(1, "North"), (2, "North"), (3, None), (4, "South")], "LocationID long, Borough string")
    rows = models.reconciled_next_days(trips, zones).collect()
    # Zone 4 has too few days for a forecast, and its borough no other zone.
    assert {(r.level, r.name) for r in rows} == {("zone", "1"), ("zone", "2"), ("zone", "3"), ("borough", "North"), ("borough", None), ("city", "city")}
    assert len(rows) == 6 * 7
    value = {(r.level, r.name, r.date): r.reconciled for r in rows}
    for date in {r.date for r in rows}:
        north = value["zone", "1", date] + value["zone", "2", date]
        assert np.isclose(value["borough", "North", date], north) and np.isclose(value["borough", None, date], value["zone", "3", date])
        assert np.isclose(value["city", "city", date], north + value["zone", "3", date])
    alone = {(str(r.location_id), r.date): r.predicted for r in models.next_days(trips).collect()}
    assert all(np.isclose(r.base, alone[r.name, r.date]) for r in rows if r.level == "zone")


def test_past_forecasts_know_nothing_of_later_trips(spark):
    rng = np.random.default_rng(6)
    counts = {1: [int(n) for n in rng.poisson(8, 50)], 2: [int(n) + 1 for n in rng.poisson(4, 20)]}
    found = models.backtest_next_days(_trips(spark, counts), weeks=2).cache()
    rows = {(r.cutoff, r.location_id, r.date): r for r in found.collect()}
    last = DAY + dt.timedelta(days=49)
    # Two weeks before the end zone 2 has six days, too few for a forecast.
    assert {key[:2] for key in rows} == {(last - dt.timedelta(days=7), 1), (last - dt.timedelta(days=7), 2), (last - dt.timedelta(days=14), 1)}
    for (cutoff, zone, date), r in rows.items():
        ago = (last - date).days
        assert 1 <= (date - cutoff).days <= 7
        assert r.actual == counts[zone][-1 - ago] and r.last_week == counts[zone][-8 - ago]
    # A forecast made on the day of the cut-off, without the later trips, is the same.
    for weeks in (1, 2):
        cutoff = last - dt.timedelta(days=7 * weeks)
        then = models.next_days(_trips(spark, counts).where(F.col("date") <= F.lit(cutoff))).where("predicted IS NOT NULL").collect()
        known = {(r.location_id, r.date): r.predicted for r in then}
        if weeks == 1 or max(d for _, d in known) == cutoff + dt.timedelta(days=7):
            assert all(np.isclose(rows[cutoff, zone, date].predicted, value) for (zone, date), value in known.items())

    errors = {(r.location_id, r.days_ahead): r for r in models.backtest_error(found).collect()}
    assert set(errors) == {(zone, ahead) for zone in (1, 2) for ahead in range(1, 8)}
    for (zone, ahead), r in errors.items():
        made = [x for (cutoff, z, date), x in rows.items() if z == zone and (date - cutoff).days == ahead]
        assert r.n == len(made) and np.isclose(r.rmse, np.sqrt(np.mean([(x.actual - x.predicted) ** 2 for x in made])))
        assert np.isclose(r.rmse_last_week, np.sqrt(np.mean([(x.actual - x.last_week) ** 2 for x in made])))
