"""The daily trip table after landing files were added, corrected and withdrawn."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curbside.config import AS_CODED, Study
from curbside.operators.zones import zone_flags
from curbside.plans import curate, features, refresh
from curbside.plans.standardize import standardize_trips
from curbside.sources.tables import TRIPS, ZONES, read_table


def _same(a, b) -> bool:
    return a.columns == b.columns and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_follows_the_landing_files(spark, sf001, tmp_path, monkeypatch):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "daily")
    raw, zones = read_table(spark, sf001, TRIPS), read_table(spark, sf001, ZONES)
    months = {m: raw.where(F.col("source_file").contains(m)).cache() for m in ("2022-03", "2022-04", "2022-05", "2022-06")}

    def land(month, rows):
        rows.write.mode("overwrite").parquet(f"{landing}/_landing={month}.parquet")

    def expected(*parts):
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        flags = zone_flags(zones, Study().hot_zones)
        return features.daily_trip_features(curate.curate_trips(standardize_trips(rows), flags), *features.eligible_ids(flags))

    def pickup_dates(*parts):
        return {r[0] for part in parts for r in part.select(F.to_date("lpep_pickup_datetime")).distinct().collect()} - {None}

    march, april, may, june = months.values()
    with pytest.raises(FileNotFoundError):
        refresh.read_daily_trips(spark, out)
    for month, rows in (("2022-03", march), ("2022-04", april.unionByName(april)), ("2022-05", may)):
        land(month, rows)
    assert set(refresh.refresh_daily_trips(spark, landing, zones, out)) == pickup_dates(march, april, may)
    assert _same(refresh.read_daily_trips(spark, out), expected(march, april, april, may))

    # April is corrected, May withdrawn (an empty file is left) and June added; March stays.
    land("2022-04", april)
    land("2022-05", may.where("false"))
    land("2022-06", june)
    with monkeypatch.context() as patch:
        # A run that stops before its version is complete changes nothing for readers.
        patch.setattr(refresh, "write_version", lambda tables, path: tables["days"].write.parquet(f"{path}/000002-stopped/days"))
        refresh.refresh_daily_trips(spark, landing, zones, out)
    assert _same(refresh.read_daily_trips(spark, out), expected(march, april, april, may))
    touched = refresh.refresh_daily_trips(spark, landing, zones, out)
    assert set(touched) == pickup_dates(april, may, june) and dt.date(2022, 3, 10) not in touched
    assert _same(refresh.read_daily_trips(spark, out), expected(march, april, june))

    before = sorted(p.name for p in (tmp_path / "daily").iterdir())
    assert refresh.refresh_daily_trips(spark, landing, zones, out) == []
    assert sorted(p.name for p in (tmp_path / "daily").iterdir()) == before


def test_refresh_refuses_rules_that_move_dates(spark, tmp_path):
    with pytest.raises(ValueError, match="as-coded"):
        refresh.refresh_daily_trips(spark, str(tmp_path), None, str(tmp_path), Study(profile=AS_CODED))
