"""Tests and splits of many daily or weekly series at once, one group per series.

A series has one value per day or week, so a group stays small whatever is counted in it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TIE = 1e-9


def best_split(values: np.ndarray) -> list[int]:
    """Where the runs of constant level start in the cheapest split of a series.

    A run costs the squared deviations from its mean, plus a price for each run that grows with
    the noise between neighbours. All splits are considered: ``rest[i]`` is the least cost of the
    values from i on in so many runs. Of equally cheap splits the one with fewer runs wins, then the
    one whose runs start earlier.
    """
    m = len(values)
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (values, values.astype(float) ** 2))
    start, end = np.arange(m)[:, None], np.arange(1, m + 1)[None, :]
    length = np.maximum(end - start, 1)
    cost = np.where(end > start, squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / length, np.inf)
    cost = np.maximum(cost, 0.0)
    price = np.sum(np.diff(values.astype(float)) ** 2) / (m - 1) * np.log(m)
    rests = [np.concatenate((cost[:, -1], [np.inf]))]
    totals = [rests[0][0] + price]
    while len(rests) < m and price * (len(rests) + 1) < min(totals):
        rests.append(np.concatenate(((cost + rests[-1][1:]).min(axis=1), [np.inf])))
        totals.append(rests[-1][0] + price * len(rests))
    tie = TIE * max(min(totals), TIE)
    runs = next(k for k, total in enumerate(totals, 1) if total <= min(totals) + tie)
    starts = [0]
    for k in range(runs - 1, 0, -1):
        onward = cost[starts[-1]] + rests[k - 1][1:]
        starts.append(int(np.flatnonzero(onward <= onward.min() + tie)[0]) + 1)
    return starts


def level_changes(weekly: DataFrame) -> DataFrame:
    """Runs of weeks on one level: location_id, segment, start_date, end_date, weeks and mean_trips.

    ``weekly`` has location_id, week (its Monday) and trips, without gaps. Series of one week give no rows.
    """

    def split(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week")
        trips, weeks = pdf["trips"].to_numpy(), pd.to_datetime(pdf["week"]).to_numpy()
        starts = best_split(trips) if len(trips) > 1 else []
        ends = [*starts[1:], len(trips)]
        rows = [(pdf["location_id"].iloc[0], i, weeks[a], weeks[b - 1] + np.timedelta64(6, "D"), b - a, trips[a:b].mean()) for i, (a, b) in enumerate(zip(starts, ends), 1)]
        found = pd.DataFrame(rows, columns=["location_id", "segment", "start_date", "end_date", "weeks", "mean_trips"])
        return found.assign(start_date=pd.to_datetime(found["start_date"]).dt.date, end_date=pd.to_datetime(found["end_date"]).dt.date)

    return weekly.groupBy("location_id").applyInPandas(split, "location_id long, segment int, start_date date, end_date date, weeks int, mean_trips double")


def marked_day_effect(daily: DataFrame) -> DataFrame:
    """Whether marked days differ from others by more than chance, for each series of whole weeks.

    ``daily`` has location_id, date, trips and marked, without gaps. The marks are moved on by every
    number of whole weeks, wrapping round, which keeps weekdays and the marks' own pattern. p_higher
    is the share of moves after which the marked days have at least as many trips as they really
    had, p_lower at most as many. Series without a marked day give no row.
    """

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        trips, marked = pdf["trips"].to_numpy(), np.flatnonzero(pdf["marked"].to_numpy())
        days = len(trips)
        if not len(marked):
            return pd.DataFrame()
        moved = np.array([trips[(marked + move) % days].sum() for move in range(0, days, 7)])
        others = (trips.sum() - moved[0]) / (days - len(marked)) if days > len(marked) else None
        row = (pdf["location_id"].iloc[0], days, len(marked), moved[0] / len(marked), others, np.mean(moved >= moved[0]), np.mean(moved <= moved[0]))
        return pd.DataFrame([row], columns=["location_id", "days", "incident_days", "mean_incident", "mean_other", "p_higher", "p_lower"])

    schema = "location_id long, days long, incident_days long, mean_incident double, mean_other double, p_higher double, p_lower double"
    return daily.groupBy("location_id").applyInPandas(test, schema)
