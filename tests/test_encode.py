"""Indicator encoding and daily sums; the unfused path equals the fused daily aggregation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from curbside.config import AS_CODED, CORRECTED
from curbside.operators.encode import daily_sum, daily_sum_first, one_hot_discovered, one_hot_fixed, sort_by_date
from curbside.plans import jobs
from curbside.plans.features import HOURS, WEEKDAYS, trip_feature_columns
from curbside.sources.scans import promote_header, scan_csv, union_months
from tests.conftest import data_dir


def test_one_hot_fixed_zeros_for_null_and_unlisted(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 9)], "id int, hour int")
    out = {r.id: (r.hour_5, r.hour_9) for r in one_hot_fixed(df, {"hour": [5, 9]}).collect()}
    assert out == {1: (1, 0), 2: (0, 0), 3: (0, 1)}


def test_one_hot_discovered_names(spark):
    # Made-up category values, including case and blank variants.
    df = spark.createDataFrame([("GROUP A", 3), (" group a", 3), ("<18", None)], "vic_race string, hour int")
    enc, vocab = one_hot_discovered(df, ("vic_race", "hour"))
    assert [v[2] for v in vocab] == ["shootings_vic_race_<18", "shootings_vic_race_group a", "shootings_hour_3"]
    assert sorted(tuple(r) for r in enc.collect()) == [(0, 1, 1), (0, 1, 1), (1, 0, 0)]


def test_daily_sum_first_profiles(spark):
    day = dt.date(2022, 5, 10)
    df = spark.createDataFrame([(day, 5, 10, 1)] * 3, "occur_date date, month int, day int, shootings_count int")
    c = daily_sum_first(df, "occur_date", ["month", "day"], CORRECTED).collect()[0]
    a = daily_sum_first(df, "occur_date", ["month", "day"], AS_CODED).collect()[0]
    assert (c.month, c.day, c.shootings_count) == (5, 10, 3)
    assert (a.month, a.day, a.shootings_count) == (15, 30, 3)


def test_unfused_encoding_equals_daily_trip_features(spark):
    root = f"{data_dir()}/sf0.01"
    curated = jobs.curate_trips(spark, root)
    fused = jobs.daily_trip_features(spark, root)
    pickups = [int(c.split("_")[1]) for c in fused.columns if c.startswith("pulocationid_")]
    dropoffs = [int(c.split("_")[1]) for c in fused.columns if c.startswith("dolocationid_")]
    encoded = one_hot_fixed(curated, {"pulocationid": pickups, "dolocationid": dropoffs, "hour": HOURS, "day_of_week": WEEKDAYS})
    summed = daily_sum(encoded, "date")
    cols = ["date", *trip_feature_columns(pickups, dropoffs), "taxi_count"]
    summed = summed.select(*[F.col(c).cast("bigint") if c != "date" else F.col(c) for c in cols])
    assert summed.exceptAll(fused.select(*cols)).count() == 0 and fused.select(*cols).exceptAll(summed).count() == 0
    # Laws: hours and weekdays each sum to the day's total; one weekday is nonzero.
    hours = sum(F.col(f"hour_{h}") for h in HOURS)
    days = sum(F.col(f"day_of_week_{d}") for d in WEEKDAYS)
    nonzero = sum(F.when(F.col(f"day_of_week_{d}") > 0, 1).otherwise(0) for d in WEEKDAYS)
    assert fused.where((hours != F.col("taxi_count")) | (days != F.col("taxi_count")) | (nonzero != 1)).count() == 0


def test_sort_by_date_positions(spark):
    df = spark.createDataFrame([(dt.date(2022, 1, 3),), (dt.date(2022, 1, 1),), (dt.date(2022, 1, 2),)], "date date")
    assert [(r.date.day, r.position) for r in sort_by_date(df).collect()] == [(1, 1), (2, 2), (3, 3)]


def test_csv_header_lines_and_union(spark, tmp_path):
    # Made-up export with a repeated header line inside the data.
    path = tmp_path / "export.csv"
    path.write_text("INCIDENT_KEY,BORO\n1,QUEENS\nINCIDENT_KEY,BORO\n2,(null)\n")
    df = promote_header(scan_csv(spark, str(path)), "INCIDENT_KEY")
    assert sorted(tuple(r) for r in df.collect()) == [("1", "QUEENS"), ("2", "(null)")]
    a = spark.createDataFrame([(1, 2.5)], "VendorID long, fare double")
    b = spark.createDataFrame([(2.0, 3)], "VendorID double, fare long")
    u = union_months([a, b], [("VendorID", "bigint"), ("fare", "double")])
    assert u.dtypes == [("VendorID", "bigint"), ("fare", "double")] and u.count() == 2


def test_drop_missing_typed_by_type(spark):
    from curbside.operators.quality import drop_missing_typed

    # Made-up rows with each kind of missing value.
    rows = [("(null)", 1.0), ("UNKNOWN", 1.0), ("unknown", 1.0), ("U", 1.0), ("A", float("nan")), (None, 1.0), ("B", None)]
    got = drop_missing_typed(spark.createDataFrame(rows, "v string, x double")).collect()
    assert sorted(r.v for r in got) == ["U", "unknown"]


def test_assemble_vector_and_time_range(spark):
    from curbside.functions.temporal import time_range_filter
    from curbside.plans.features import assemble_vector

    df = spark.createDataFrame([(dt.datetime(2022, 1, 1, 0, 0), 3, 1.5), (dt.datetime(2022, 1, 2, 0, 0, 1), 4, 2.5)], "ts timestamp_ntz, taxi_count long, f double")
    v = assemble_vector(df, ["f"]).collect()
    assert [r.features[0] for r in v] == [1.5, 2.5] and [r.label for r in v] == [3.0, 4.0]
    kept = df.where(time_range_filter("ts", "2022-01-01 00:00:00", "2022-01-02 00:00:00")).count()
    assert kept == 1


def test_long_counts_path_equals_direct_daily_incident_table(spark):
    from curbside.plans import features
    from curbside.plans.study import StudyRun

    for profile in (CORRECTED, AS_CODED):
        from curbside.config import Study

        run = StudyRun(spark, f"{data_dir()}/sf0.01", Study(profile=profile))
        cols = run.study.incidents.category_columns
        vocab = features.vocabulary_list(run.vocabulary, cols)
        direct = features.daily_incident_features(run.curated_incidents, vocab, profile)
        counts = features.incident_level_counts(run.curated_incidents, cols)
        assert features.vocabulary_list(features.vocabulary_from_counts(counts), cols) == vocab
        via_counts = features.daily_incident_features_from_counts(counts, vocab, profile)
        assert via_counts.columns == direct.columns
        assert via_counts.exceptAll(direct).count() == 0 and direct.exceptAll(via_counts).count() == 0
