"""Readers and writers: schema scans, month-window scans, CSV round trips, incremental month writes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from curbside.functions.temporal import calendar_parts
from curbside.operators import projections
from curbside.operators.zones import barred_zones
from curbside.plans.standardize import append_new_months, standardize_trips
from curbside.sources.scans import RAW_TRIP_SCHEMA, scan_monthly, scan_with_schema, standard_months
from curbside.sources.tables import TRIPS, read_table
from curbside.sources.writers import committed_months, read_months, write_csv, write_missing_months, write_once, write_parquet
from curbside.streaming.ingest import LANDING_TRIP_SCHEMA
from tests.conftest import data_dir


def _raw(spark, months):
    rows = []
    for i, (y, m) in enumerate(months):
        for k in range(3):
            ts = dt.datetime(y, m, 5 + k, 10, 0, 0)
            rows.append((1 + k % 2, ts, ts + dt.timedelta(minutes=9), "N", 1.0, 38, 52, 1.7, 2.0, 10.0, 0.0, 0.5, 0.0, 0.0, None, 0.3, 11.0, 2.0, 1.0, None, f"green_tripdata_{y}-{m:02d}.parquet"))
    return spark.createDataFrame(rows, LANDING_TRIP_SCHEMA)


def test_scan_with_schema_drops_and_fills(spark):
    d = tempfile.mkdtemp()
    spark.createDataFrame([(1, "x", 7)], "VendorID long, source_file string, other int").write.parquet(f"{d}/t")
    df = scan_with_schema(spark, f"{d}/t")
    assert df.columns == [f.name for f in RAW_TRIP_SCHEMA.fields]
    row = df.collect()[0]
    assert row.VendorID == 1 and row.trip_type is None


def test_scan_monthly_takes_newest_months(spark):
    months = [(2021, 11), (2021, 12), (2022, 1), (2022, 2), (2023, 1)]
    got = scan_monthly(_raw(spark, months), 2016, 2022, 3).select("source_file").distinct().collect()
    assert sorted(r.source_file for r in got) == [
        "green_tripdata_2021-12.parquet",
        "green_tripdata_2022-01.parquet",
        "green_tripdata_2022-02.parquet",
    ]


def test_standardize_types_and_landing_month(spark):
    raw = _raw(spark, [(2022, 3)]).withColumn("lpep_pickup_datetime", F.when(F.col("VendorID") == 2, F.lit(dt.datetime(2021, 12, 30, 23, 59, 59))).otherwise(F.col("lpep_pickup_datetime")))
    out = standardize_trips(raw).orderBy("vendorid").collect()
    r = out[0]
    assert (r.passenger_count, r.payment_type, r.year, r.month) == (1, 2, 2022, 3)
    assert r.pickup_time == "10:00:00" and r.trip_time_seconds == 540
    late = [x for x in out if x.vendorid == 2][0]
    assert (late.year, late.month, late.pickup_date) == (2022, 3, dt.date(2021, 12, 30))


def test_append_months_is_incremental_and_whole(spark):
    root = tempfile.mkdtemp()
    path = f"{root}/trips"
    first = _raw(spark, [(2022, 1), (2022, 2)])
    assert append_new_months(first, path) == [(2022, 1), (2022, 2)]
    # A stopped run left two rows of March without committing the month.
    standardize_trips(_raw(spark, [(2022, 3)])).limit(2).write.mode("append").partitionBy("year", "month").parquet(path)
    assert read_months(spark, path).count() == 6
    everything = _raw(spark, [(2022, 1), (2022, 2), (2022, 3), (2022, 4)])
    # January's input changed since it was written; the committed month must stay as it was.
    changed = everything.withColumn("fare_amount", F.lit(99.0))
    assert append_new_months(changed, path) == [(2022, 3), (2022, 4)]
    assert append_new_months(changed, path) == []
    out = read_months(spark, path)
    assert out.count() == 12
    assert out.where((F.col("month") == 1) & (F.col("fare_amount") == 99.0)).count() == 0
    assert out.where(F.col("month") == 3).count() == 3
    assert sorted(tuple(r) for r in committed_months(spark, path).collect()) == [(2022, 1), (2022, 2), (2022, 3), (2022, 4)]


def test_write_missing_months_starting_empty_equals_input(spark):
    path = f"{tempfile.mkdtemp()}/t"
    df = standardize_trips(_raw(spark, [(2022, 5), (2022, 6)]))
    write_missing_months(df, path)
    assert read_months(spark, path).exceptAll(df).count() == 0 and df.exceptAll(read_months(spark, path)).count() == 0


def test_write_once_and_csv(spark):
    d = tempfile.mkdtemp()
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    assert write_once(df, f"{d}/p") is True
    assert write_once(df.limit(1), f"{d}/p") is False
    assert spark.read.parquet(f"{d}/p").count() == 2
    write_csv(df, f"{d}/c")
    back = spark.read.option("header", True).schema("k int, v string").csv(f"{d}/c")
    assert sorted(back.collect(), key=lambda r: r.k) == sorted(df.collect(), key=lambda r: r.k)
    assert any(name.endswith(".csv") for name in os.listdir(f"{d}/c"))


def test_write_once_fills_a_stopped_run_and_refuses_strange_files(spark):
    d = tempfile.mkdtemp()
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    os.makedirs(f"{d}/stopped/_temporary/0")
    assert write_once(df, f"{d}/stopped") is True
    assert spark.read.parquet(f"{d}/stopped").count() == 1
    df.write.parquet(f"{d}/half")
    os.remove(f"{d}/half/_SUCCESS")
    with pytest.raises(FileExistsError):
        write_once(df, f"{d}/half")


def test_rows_without_a_landing_month_are_kept(spark):
    path = f"{tempfile.mkdtemp()}/t"
    raw = _raw(spark, [(2022, 5)])
    df = standardize_trips(raw.unionByName(raw.withColumn("source_file", F.lit("renamed.parquet"))))
    assert write_missing_months(df, path) == [(2022, 5), (None, None)]
    assert write_missing_months(df, path) == []
    assert read_months(spark, path).exceptAll(df).count() == 0 and df.exceptAll(read_months(spark, path)).count() == 0


def test_csv_keeps_blanks_around_values(spark):
    path = f"{tempfile.mkdtemp()}/c"
    write_csv(spark.createDataFrame([(" GROUP B",), ("M ",)], "v string"), path)
    assert {r.v for r in spark.read.option("header", True).csv(path).collect()} == {" GROUP B", "M "}


def test_both_month_choices_agree_and_reach_the_scan(spark):
    raw = read_table(spark, f"{data_dir()}/sf0.01", TRIPS)
    for years in ((2016, 2022, 17), (2022, 2023, 3), (1990, 1991, 5)):
        chosen = standardize_trips(scan_monthly(raw, *years))
        again = standard_months(standardize_trips(raw), *years)
        assert chosen.exceptAll(again).count() == 0 and again.exceptAll(chosen).count() == 0
    plan = scan_monthly(raw, 2016, 2022, 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "In(source_file" in plan


def test_column_helpers(spark):
    df = spark.createDataFrame([("7", "x", 1.5)], "day_a string, `b c` string, other double")
    assert projections.select_ordered(df, ["other", "b c"]).columns == ["other", "b c"]
    cast = projections.cast_matching(df, "day_", "int", extra=("b c",))
    assert cast.dtypes == [("day_a", "int"), ("b c", "int"), ("other", "double")] and tuple(cast.first()) == (7, None, 1.5)
    assert projections.strip_agg_names(df.groupBy("b c").sum("other")).columns == ["b c", "other"]
    assert projections.add_constant(df, "one", 1).select("one").first() == (1,)


def test_calendar_parts_and_barred_zones(spark):
    parts = calendar_parts(F.lit("2022-03-06 23:59:58").cast("timestamp_ntz"))
    row = spark.range(1).select(*[c.alias(name) for name, c in parts.items()]).first().asDict()
    assert row == {"year": 2022, "month": 3, "day": 6, "hour": 23, "day_of_week": 1, "date": dt.date(2022, 3, 6)}
    lookup = [(1, "A", "North Airport", "Boro Zone"), (2, "A", "airport", "Boro Zone"), (3, "A", "Mill", "Yellow Zone"), (4, None, "Airport", "Yellow Zone")]
    zones = spark.createDataFrame(lookup, "LocationID long, Borough string, Zone string, service_zone string")
    assert {r.location_id for r in barred_zones(zones).collect()} == {1, 3}


def test_partitioned_writes_sort_no_rows(spark):
    """A sort would hold all rows of a task in memory."""
    path, before = tempfile.mkdtemp(), spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None)
    write_parquet(spark.range(1000).withColumn("part", F.col("id") % 7), path, ["part"])
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert {(r.id, r.part) for r in spark.read.parquet(path).collect()} == {(i, i % 7) for i in range(1000)}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) == before
