"""Streaming jobs on small landing folders built by the test: one file per micro-batch, restarts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from curbside.config import Study
from curbside.operators.zones import zone_flags
from curbside.plans.curate import curate_trips
from curbside.plans.standardize import standardize_trips
from curbside.streaming import alerts, ingest
from tests.test_sources import _raw


def _land(df, path):
    df.withColumn("_landing", F.col("source_file")).write.mode("append").partitionBy("_landing").parquet(path)


def test_trip_ingest_restarts_exactly_once(spark, tmp_path):
    land, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = _raw(spark, [(2022, 3), (2022, 1)])
    _land(first, land)
    ingest.ingest_trips(spark, land, out, ckpt, max_files_per_trigger=1)
    late = _raw(spark, [(2022, 2)]).union(_raw(spark, [(2022, 2)]))  # a repeated file's rows stay repeated
    _land(late, land)
    ingest.ingest_trips(spark, land, out, ckpt, max_files_per_trigger=1)
    ingest.ingest_trips(spark, land, out, ckpt, max_files_per_trigger=1)
    got = ingest.read_ingested(spark, out)
    want = standardize_trips(first.unionByName(late))
    assert got.count() == want.count() == 12
    assert got.select(want.columns).exceptAll(want).count() == 0


def test_daily_counts_update_earlier_dates(spark, tmp_path):
    land, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    zones = spark.createDataFrame([(38, "Queens", "A", "Boro Zone"), (52, "Queens", "B", "Boro Zone")], "LocationID long, Borough string, Zone string, service_zone string")
    study = Study(hot_zones=(38, 52))
    # Made-up valid trips: weekday rush-hour surcharge on 2022-03-07 (a Monday), 17:00.
    base = _raw(spark, [(2022, 3)]).withColumns({
        "lpep_pickup_datetime": F.lit("2022-03-07 17:00:00").cast("timestamp_ntz"),
        "lpep_dropoff_datetime": F.lit("2022-03-07 17:09:00").cast("timestamp_ntz"),
        "extra": F.lit(0.5), "trip_type": F.lit(1.0), "payment_type": F.lit(2.0),
    })
    _land(base, land)
    ingest.run_daily_counts(spark, land, zones, out, ckpt, study, max_files_per_trigger=1)
    # A later file brings more trips for the same day.
    late = base.withColumn("source_file", F.lit("green_tripdata_2022-04.parquet"))
    _land(late, land)
    ingest.run_daily_counts(spark, land, zones, out, ckpt, study, max_files_per_trigger=1)
    got = {r.date.isoformat(): r.taxi_count for r in ingest.latest_daily_counts(spark, out).collect()}
    batch = curate_trips(standardize_trips(base.unionByName(late)), zone_flags(zones, study.hot_zones))
    assert got == {"2022-03-07": batch.count()} and batch.count() == 6


def test_incident_stream_drops_resent_rows(spark, tmp_path):
    land, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    cols = ingest.INCIDENT_SCHEMA.fieldNames()

    def row(key, date):
        values = {c: None for c in cols}
        values.update({"INCIDENT_KEY": key, "OCCUR_DATE": date, "BORO": "QUEENS"})
        return tuple(values[c] for c in cols)

    # Made-up incident rows; the second batch re-sends one row and adds a header line.
    b1 = [row("1", "01/02/2022"), row("2", "03/04/2021"), row("3", "05/06/2010")]
    b2 = [row("2", "03/04/2021"), row("4", "07/08/2023"), tuple(c for c in cols)]
    spark.createDataFrame(b1, ingest.INCIDENT_SCHEMA).write.parquet(f"{land}/batch=1")
    ingest.ingest_incidents(spark, land, out, ckpt)
    spark.createDataFrame(b2, ingest.INCIDENT_SCHEMA).write.parquet(f"{land}/batch=2")
    ingest.ingest_incidents(spark, land, out, ckpt)
    got = sorted(r.incident_key for r in ingest.read_ingested(spark, out).collect())
    assert got == ["1", "2", "4"]


@pytest.mark.parametrize("backwards", [False, True])
def test_alerts_do_not_depend_on_file_order(spark, tmp_path, backwards):
    """Made-up pickups: steady Mondays, one surge, one day without any, and one surge that a late file disproves."""
    land, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    monday = lambda week: dt.date(2022, 1, 3) + dt.timedelta(days=7 * week)
    pickups = {(38, monday(w)): 8 for w in range(12) if w != 9} | {(38, monday(5)): 30, (52, monday(11)): 3, (265, monday(3)): 50}
    late = {(74, monday(w)): 10 for w in range(5, 9)}
    files = [("2022-01", pickups), ("2022-02", {(74, monday(9)): 12}), ("2022-03", late)]
    base = _raw(spark, [(2022, 3)]).limit(1)
    for month, counts in reversed(files) if backwards else files:
        rows = spark.createDataFrame([(zone, day, n) for (zone, day), n in counts.items()], "zone long, day date, n int")
        landed = base.crossJoin(rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "n")))).withColumns({
            "PULocationID": F.col("zone"), "lpep_pickup_datetime": F.col("day").cast("timestamp_ntz"), "source_file": F.lit(f"green_tripdata_{month}.parquet"),
        })
        _land(landed.select(base.columns), land)
        alerts.run_demand_alerts(spark, land, out, ckpt)
        if month == "2022-02" and not backwards:
            assert (74, monday(9)) in {(r.location_id, r.date) for r in alerts.current_alerts(spark, out).collect()}
    alerts.run_demand_alerts(spark, land, out, ckpt)

    every = Counter(pickups) + Counter(late) + Counter({(74, monday(9)): 12})
    last, expected = max(day for zone, day in every if zone < 264), set()
    for zone in (38, 52, 74):
        for day in (dt.date(2022, 1, 1) + dt.timedelta(days=i) for i in range(365)):
            n, usual = every[zone, day], sum(every[zone, day - dt.timedelta(days=7 * w)] for w in range(1, 5)) / 4
            if day <= last and (n >= 5 and n >= 2 * usual or usual >= 5 and n <= usual / 2):
                expected.add((zone, day, "surge" if n >= 2 * usual else "drop", n, usual))
    assert {tuple(r) for r in alerts.current_alerts(spark, out).collect()} == expected
    assert {(38, monday(5)), (38, monday(9))} <= {e[:2] for e in expected} and (74, monday(9)) not in {e[:2] for e in expected}
