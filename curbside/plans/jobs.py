"""Jobs over a dataset folder: each takes a SparkSession and the folder, returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each builds one lazy plan from the
operators; nothing is collected except bounded metadata (zone ids, category levels).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.config import AS_CODED, Study
from curbside.functions.geo import inverse_lambert, numeric_text
from curbside.functions.rules import all_of, trip_rules
from curbside.functions.temporal import landing_month, parse_date, year_range_filter
from curbside.operators import aggregate, clusters, evaluate, events, forest, graph, levels, quality, series, sketches, spatial
from curbside.operators.zones import attach_zone_flags, containing_zone, nearest_zone
from curbside.operators.zones import eligible_zones as _eligible_zones
from curbside.plans import curate, features, models, saved_models, standardize
from curbside.plans.study import StudyRun
from curbside.sources.scans import scan_monthly, scan_with_schema
from curbside.sources.tables import TRIPS, new_run_dir, table_path


def _run(spark: SparkSession, root: str, **kw) -> StudyRun:
    return StudyRun(spark, root, Study(**kw))


def standardize_trips(spark: SparkSession, root: str) -> DataFrame:
    """Typed standard trip table, one row per landing row, with dates, times and durations."""
    return _run(spark, root).std_trips


def standardize_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated incident text rows from 2016 on, without header lines."""
    return _run(spark, root).std_incidents


def eligible_zones(spark: SparkSession, root: str) -> DataFrame:
    """Study pickup and dropoff zones: hot zones, with airports and Yellow Zone barred from pickups."""
    r = _run(spark, root)
    return _eligible_zones(r.zones, r.study.hot_zones)


def zone_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Area centroid of each zone polygon in longitude and latitude."""
    return _run(spark, root).centroids


def curate_trips(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips of the study years between eligible zones."""
    return _run(spark, root).curated_trips


def curate_trips_as_coded(spark: SparkSession, root: str) -> DataFrame:
    """Trip curation under the legacy rules (zone shift, rush-only surcharge, deny list)."""
    return _run(spark, root, profile=AS_CODED).curated_trips


def curate_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned incidents of the study years placed in hot zones."""
    return _run(spark, root).curated_incidents


def daily_trip_features(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips per day, per eligible zone, hour and weekday."""
    return _run(spark, root).trip_days


def daily_incident_features(spark: SparkSession, root: str) -> DataFrame:
    """Hot-zone incidents per day with one count per category level."""
    return _run(spark, root).incident_days


def daily_features(spark: SparkSession, root: str) -> DataFrame:
    """The joined daily table the models train on."""
    return _run(spark, root).daily


def daily_trip_incident_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips and hot-zone incidents on each day that has both."""
    r = _run(spark, root)
    return features.daily_counts(r.curated_trips, r.curated_incidents)


def incident_level_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Category levels of curated incidents and the indicator column named for each."""
    return _run(spark, root).vocabulary


# Profiles and data-flow reports ---------------------------------------------------------------

def missing_profile_trips(spark: SparkSession, root: str) -> DataFrame:
    """Share of NULL (or NaN) values in every raw trip column."""
    return quality.missing_profile(_run(spark, root).raw_trips)


def missing_profile_incidents(spark: SparkSession, root: str, markers: tuple[str, ...] = ("(null)", "UNKNOWN")) -> DataFrame:
    """Share of missing values in every raw incident column, counting the export's text markers."""
    raw = standardize.without_header_lines(_run(spark, root).raw_incidents)
    return quality.missing_profile(raw, markers)


def _trip_day_counts(r: StudyRun) -> DataFrame:
    """(date, raw_trips, valid_trips) per pickup day in one pass over the trips; a null date is a day too."""
    df, _ = _trip_flags_for_report(r)
    valid = all_of([year_range_filter("pickup_datetime", r.study.trips.study_years), *trip_rules(r.study.trips).values()])
    return df.groupBy(F.col("pickup_date").alias("date")).agg(F.count("*").alias("raw_trips"), F.count_if(valid).alias("valid_trips"))


def retention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts at each stage from raw inputs to the joined daily table.

    Standardizing keeps every trip, so all trip stages follow from the counts per day.
    """
    r = _run(spark, root)
    days = models.materialize(_trip_day_counts(r))
    incident_days = models.materialize(r.incident_days.select(F.col("occur_date").alias("date")))
    with_trips = days.where(F.col("date").isNotNull() & (F.col("valid_trips") > 0))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    stages = F.explode(F.create_map(F.lit("trips_raw"), total("raw_trips"), F.lit("trips_standard"), total("raw_trips"), F.lit("trips_valid"), total("valid_trips")))
    counted = quality.retention_counts(
        [
            ("incidents_raw", r.raw_incidents),
            ("incidents_standard", r.std_incidents),
            ("incidents_curated", r.curated_incidents),
            ("days_trips", with_trips),
            ("days_incidents", incident_days),
            ("days_joined", with_trips.join(incident_days, "date")),
        ]
    )
    return days.agg(stages).toDF("stage", "rows").unionByName(counted)


def _trip_flags_for_report(r: StudyRun) -> tuple[DataFrame, dict]:
    df = attach_zone_flags(r.std_trips, r.flags)
    checks = trip_rules(r.study.trips)
    checks.pop("present")
    return df, checks


def trip_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per landing month and rule: the month's rows and how many fail that rule alone."""
    df, checks = _trip_flags_for_report(_run(spark, root))
    return quality.rule_failures(df, checks, ["year", "month"])


def failing_trips(spark: SparkSession, root: str) -> DataFrame:
    """Standard trips failing at least one rule, with the names of the rules they fail."""
    df, checks = _trip_flags_for_report(_run(spark, root))
    return quality.failing_rows(df, checks).drop("pickup_zone_ok", "dropoff_zone_ok")


def late_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips whose pickup month differs from the landing month of their file."""
    raw = _run(spark, root).raw_trips
    ly, lm = landing_month(F.col("source_file"))
    pu = F.col("lpep_pickup_datetime")
    off = (F.year(pu) * 12 + F.month(pu)) - (ly * 12 + lm)
    out = raw.withColumn("months_off", off.cast("int"))
    return out.where(F.col("months_off").isNull() | (F.col("months_off") != 0))


# Scans ------------------------------------------------------------------------------------------

def scan_monthly_trips(spark: SparkSession, root: str, from_year: int = 2016, to_year: int = 2022, last_n: int = 17) -> DataFrame:
    """Raw trips of the newest ``last_n`` landing months of the chosen years."""
    return scan_monthly(_run(spark, root).raw_trips, from_year, to_year, last_n)


def scan_trips_with_schema(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips read under the explicit twenty-column schema."""
    return scan_with_schema(spark, table_path(root, TRIPS))


# Zones and counts -------------------------------------------------------------------------------

def zone_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup and dropoff zone (study years, before rules) and cleaned incidents per zone."""
    r = _run(spark, root)
    trips = r.std_trips.where(year_range_filter("pickup_datetime", r.study.trips.study_years))
    return aggregate.zone_counts(trips, r.cleaned_incidents)


def hotspot_zones(spark: SparkSession, root: str, min_count: int = 30) -> DataFrame:
    """Zones with at least ``min_count`` cleaned incidents in the study years."""
    return aggregate.hotspot_zones(_run(spark, root).cleaned_incidents, min_count)


def top_zones(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Leading zones by count for pickups, dropoffs and incidents."""
    return aggregate.top_zones(zone_counts(spark, root), k)


def period_counts_trips(spark: SparkSession, root: str) -> DataFrame:
    """Raw and valid trips per pickup day."""
    return _trip_day_counts(_run(spark, root)).where(F.col("date").isNotNull())


def period_counts_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents (distinct keys) and victims (rows) per calendar month of standard incidents."""
    std = _run(spark, root).std_incidents
    d = parse_date(F.col("occur_date"))
    dated = std.select(F.trunc(d, "month").alias("month_start"), "incident_key").where(F.col("month_start").isNotNull())
    return dated.groupBy("month_start").agg(
        F.count_distinct("incident_key").alias("incidents"), F.count(F.lit(1)).alias("victims")
    )


def join_either_endpoint(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips per day and zone where the zone is either end of the trip and had incidents that day."""
    r = _run(spark, root)
    return aggregate.join_either_endpoint(r.curated_trips, r.curated_incidents)


def incident_demand_effect(spark: SparkSession, root: str, reach: int = 12) -> DataFrame:
    """How taxi demand in a zone moves in the days before and after an incident there."""
    r = _run(spark, root)
    return aggregate.demand_around_incidents(r.curated_trips, r.curated_incidents, reach)


def zone_assignment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Incidents by the zone they were given (nearest centroid) and the zone whose area holds them."""
    r = _run(spark, root)
    placed = nearest_zone(curate.clean_incidents(r.std_incidents, r.study.incidents), r.centroids, "_lon", "_lat", "assigned_id")
    placed = containing_zone(placed, r.vertices, "_x", "_y")
    return placed.groupBy("assigned_id", "containing_id").agg(F.count("*").alias("incidents"))


def join_zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's lookup row with its centroid."""
    r = _run(spark, root)
    named = r.zones.select(F.col("LocationID").cast("bigint").alias("location_id"), F.col("Borough").alias("borough"), F.col("Zone").alias("zone"), "service_zone")
    return named.join(r.centroids, "location_id")


def incident_clusters(spark: SparkSession, root: str, distance_feet: float = 1320.0, min_points: int = 5) -> DataFrame:
    """Places where incidents crowd together, whatever the zone borders."""
    number = lambda c: numeric_text(F.col(c))
    points = _run(spark, root).std_incidents.select("incident_key", number("x_coord_cd").alias("x"), number("y_coord_cd").alias("y"))
    points = models.materialize(points.where((F.col("x") != 0) & (F.col("y") != 0)).distinct())
    return clusters.density_clusters(points, "incident_key", distance_feet, min_points)


def trips_after_incidents(spark: SparkSession, root: str, minutes: int = 60) -> DataFrame:
    """Pickups in a zone just before and after each incident there, and what is usual after that time of the week."""
    r = _run(spark, root)
    placed = curate.place_incidents(r.std_incidents, r.centroids, r.flags, r.study.incidents)
    timed = placed.where(F.col("occur_time").rlike("^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"))
    occurred_at = F.concat_ws(" ", F.col("occur_date").cast("string"), "occur_time").cast("timestamp_ntz").alias("occurred_at")
    found = timed.select("incident_key", F.col("taxi_location_id").cast("bigint").alias("location_id"), occurred_at).distinct()
    pickups = r.std_trips.select(F.col("pulocationid").cast("bigint").alias("location_id"), F.col("pickup_datetime").alias("at"))
    counted = events.counts_around(found, pickups, minutes)
    return counted.withColumnsRenamed({"before": "trips_before", "after": "trips_after"})


def zone_flow_rank(spark: SparkSession, root: str, restart: float = 0.15) -> DataFrame:
    """The share of its time that a taxi spends in each zone if it keeps taking fares."""
    r = _run(spark, root)
    trips = r.std_trips.where(year_range_filter("pickup_datetime", r.study.trips.study_years))
    ends = trips.select(F.col("pulocationid").alias("origin"), F.col("dolocationid").alias("destination"))
    inside = ends.where(F.col("origin").between(1, 263) & F.col("destination").between(1, 263))
    return graph.long_run_shares(inside.groupBy("origin", "destination").agg(F.count("*").alias("n")), restart)


def zone_spatial_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Whether zones with many incidents or pickups lie next to each other, and which stand out."""
    counts = zone_counts(spark, root).where(F.col("role").isin("incident", "pickup"))
    return spatial.neighbour_correlation(counts, spatial.touching_zones(_run(spark, root).vertices), ("incident", "pickup"))


def demand_change_points(spark: SparkSession, root: str) -> DataFrame:
    """The runs of weeks in which each pickup zone's demand stayed on one level."""
    r = _run(spark, root)
    counts = models.materialize(aggregate.trips_by_zone_day(r.curated_trips))
    # The first Monday on or after the first day, and the last one whose Sunday is not after the last day.
    first, last = counts.agg(F.next_day(F.date_sub(F.min("date"), 1), "Mon"), F.next_day(F.date_sub(F.max("date"), 13), "Mon")).first()
    pickup_zones, _ = r.eligible
    if first is None or last < first:
        pickup_zones = []
    zones = spark.createDataFrame([(z, first, last) for z in pickup_zones], "location_id long, a date, b date")
    weeks = zones.select("location_id", F.explode(F.expr("sequence(a, b, interval 7 days)")).alias("week"))
    weekly = counts.groupBy("location_id", F.to_date(F.date_trunc("week", "date")).alias("week")).agg(F.sum("taxi_count").alias("n"))
    return levels.level_changes(weeks.join(weekly, ["location_id", "week"], "left").select("location_id", "week", F.coalesce("n", F.lit(0)).alias("trips")))


def incident_effect_test(spark: SparkSession, root: str) -> DataFrame:
    """For each zone whether demand on days with an incident differs from other days by more than chance."""
    r = _run(spark, root)
    ends = F.explode(F.array_distinct(F.array("pulocationid", "dolocationid")).cast("array<bigint>")).alias("location_id")
    counts = models.materialize(r.curated_trips.select("date", ends).groupBy("location_id", "date").agg(F.count("*").alias("n")))
    first, last = counts.agg(F.min("date"), F.max("date")).first()
    weeks = ((last - first).days + 1) // 7 if first else 0
    marked = r.curated_incidents.select(F.col("taxi_location_id").alias("location_id"), F.col("occur_date").alias("date")).distinct()
    days = F.expr(f"sequence(date'{first}', date_add(date'{first}', {7 * weeks - 1}))") if weeks else F.array().cast("array<date>")
    every = marked.select("location_id").distinct().withColumn("date", F.explode(days))
    daily = every.join(counts, ["location_id", "date"], "left").join(marked.withColumn("hit", F.lit(True)), ["location_id", "date"], "left")
    return levels.marked_day_effect(daily.select("location_id", "date", F.coalesce("n", F.lit(0)).alias("trips"), F.coalesce("hit", F.lit(False)).alias("marked")))


def zone_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily valid pickups and incidents per eligible pickup zone."""
    r = _run(spark, root)
    return aggregate.zone_daily_series(r.curated_trips, r.curated_incidents)


def approx_trip_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile trip duration per pickup zone."""
    return sketches.duration_quantiles(_run(spark, root).std_trips)


def approx_zone_heavy_hitters(spark: SparkSession, root: str, share: float = 0.05) -> DataFrame:
    """Pickup zones with at least ``share`` of all trips."""
    return sketches.heavy_hitters(_run(spark, root).raw_trips, "PULocationID", share)


def reproject_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incident coordinates converted from state-plane feet to longitude and latitude."""
    raw = standardize.without_header_lines(_run(spark, root).raw_incidents)
    lon, lat = inverse_lambert(numeric_text(F.col("X_COORD_CD")), numeric_text(F.col("Y_COORD_CD")))
    return raw.select(
        F.col("INCIDENT_KEY").alias("incident_key"),
        F.col("X_COORD_CD").alias("x_coord_cd"),
        F.col("Y_COORD_CD").alias("y_coord_cd"),
        lon.alias("longitude"),
        lat.alias("latitude"),
    )


def nearest_zone_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Each incident's zone: the one whose centroid is nearest in degrees."""
    r = _run(spark, root)
    pts = reproject_incidents(spark, root)
    return nearest_zone(pts, r.centroids).select("incident_key", "x_coord_cd", "y_coord_cd", "taxi_location_id")


# Daily series -----------------------------------------------------------------------------------

def lag_features(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    """Daily table with the previous twelve rows' trip counts."""
    lagged = series.lag_features(daily_features(spark, root), "taxi_count", n)
    return lagged.select("date", "taxi_count", *[f"lag_{i}" for i in range(1, n + 1)])


def time_index(spark: SparkSession, root: str) -> DataFrame:
    """Days since the first lagged row."""
    return series.time_index(lag_features(spark, root)).select("date", "time_index")


def chrono_split(spark: SparkSession, root: str) -> DataFrame:
    """Time-ordered 60/20/20 train, validation and test labels."""
    return series.chrono_split(daily_features(spark, root)).select("date", "position", "split")


def difference_series(spark: SparkSession, root: str, d: int = 1) -> DataFrame:
    """Trip counts differenced ``d`` times by row."""
    out = series.difference(daily_features(spark, root), "taxi_count", d)
    return out.select("date", "taxi_count", F.col("value_diff").cast("bigint"))


def seasonal_decompose(spark: SparkSession, root: str, period: int = 12) -> DataFrame:
    """Trend, seasonal and residual parts of the daily trip counts."""
    daily = models.materialize(daily_features(spark, root).select("date", "taxi_count"))
    out = series.seasonal_decompose(daily, "taxi_count", period)
    return out.select("date", "observed", "trend", "seasonal", "resid")


def adf_test(spark: SparkSession, root: str, lags: int | None = None) -> DataFrame:
    """Augmented Dickey-Fuller statistic of the daily trip counts.

    The default lag count depends on the series length, so the daily table (one row per day) is
    checkpointed once and read by both passes.
    """
    daily = daily_features(spark, root).select("date", "taxi_count")
    if lags is None:
        daily = models.materialize(daily)
    return series.adf_test(daily, "taxi_count", lags)


def acf_pacf(spark: SparkSession, root: str, max_lag: int = 20) -> DataFrame:
    """Autocorrelation and partial autocorrelation of the daily trip counts."""
    return series.acf_pacf(daily_features(spark, root), "taxi_count", max_lag)


def _lag1_split(spark: SparkSession, root: str) -> DataFrame:
    """Forest rows (after the 12-row lag) with their split and lag_1 as a stand-in forecast."""
    lagged = series.lag_features(daily_features(spark, root), "taxi_count", 12)
    return series.chrono_split(lagged).select(
        "date", "position", "split", F.col("taxi_count").alias("actual"), F.col("lag_1").cast("double").alias("predicted")
    )


def forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """MSE and RMSE of the previous-row forecast on the test rows."""
    return evaluate.forecast_error(_lag1_split(spark, root).where(F.col("split") == "test"))


def bootstrap_error_variance(spark: SparkSession, root: str, trials: int = 30, seed: int = 1) -> DataFrame:
    """RMSE spread of the previous-row forecast over bootstrap resamples of the validation rows."""
    val = models.materialize(_lag1_split(spark, root)).where(F.col("split") == "validation")
    numbered = val.withColumn("position", F.row_number().over(Window.orderBy("date")))
    return evaluate.bootstrap_error_variance(numbered, trials, seed)


def assemble_features(spark: SparkSession, root: str, include_trip_columns: bool = False) -> DataFrame:
    """Label and numeric feature array of every daily row, with the feature names."""
    daily = daily_features(spark, root)
    names = features.feature_columns(daily, include_trip_columns)
    return daily.select(
        "date",
        F.col("taxi_count").cast("double").alias("label"),
        F.array(*[F.col(f"`{c}`").cast("double") for c in names]).alias("features"),
        F.array(*[F.lit(c) for c in names]).alias("feature_names"),
    )


# Models -----------------------------------------------------------------------------------------

def _forest(spark: SparkSession, root: str) -> models.ForestModel:
    return models.ForestModel(daily_features(spark, root))


def _arimax(spark: SparkSession, root: str) -> models.ArimaxModel:
    return models.ArimaxModel(daily_features(spark, root))


def forest_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Validation RMSE of all 432 random-forest candidates."""
    return _forest(spark, root).scores


def forest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Test-row forecasts of the tuned random forest."""
    return _forest(spark, root).test_rows()


def eliminate_features(spark: SparkSession, root: str, keep: int = 25, num_trees: int = 100, max_features: str = "sqrt", max_depth: int = 6, max_leaves: int = 9) -> DataFrame:
    """Recursive feature elimination, one feature per round, on the forest's training rows."""
    est = forest.Estimator(num_trees, max_features, max_depth, max_leaves)
    return _forest(spark, root).feature_ranking(keep, est)


def arimax_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Validation RMSE and MSE of the 25 ARIMA orders."""
    return _arimax(spark, root).scores


def arimax_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Test-row forecasts of the tuned regression with ARIMA errors."""
    return _arimax(spark, root).test_rows()


def arimax_fit(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the chosen ARIMA model fitted on the training rows."""
    return _arimax(spark, root).coefficients()


def best_candidate(spark: SparkSession, root: str) -> DataFrame:
    """The winning candidate of each model's tuning grid."""
    daily = models.materialize(daily_features(spark, root))
    f = models.ForestModel(daily).scores.select(F.lit("forest").alias("model"), "grid_pos", "val_rmse")
    a = models.ArimaxModel(daily).scores.select(F.lit("arimax").alias("model"), "grid_pos", "val_rmse")
    return evaluate.best_candidate(f.unionByName(a), keys=["model"])


def forecast_results(spark: SparkSession, root: str) -> DataFrame:
    """Dates, actuals, each model's forecasts, chosen parameters and errors in one table."""
    daily = models.materialize(daily_features(spark, root))
    return models.results_table({"forest": models.ForestModel(daily), "arimax": models.ArimaxModel(daily)})


def forecast_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per model: chosen parameters, test RMSE and MSE, and bootstrap RMSE variance."""
    daily = models.materialize(daily_features(spark, root))
    parts = []
    for name, m in (("forest", models.ForestModel(daily)), ("arimax", models.ArimaxModel(daily))):
        err = m.test_error()
        parts.append(
            err.select(
                F.lit(name).alias("model"),
                F.lit(m.params).alias("params"),
                "n",
                F.col("rmse").alias("test_rmse"),
                F.col("mse").alias("test_mse"),
                m.error_variance().select("rmse_variance").scalar().alias("rmse_variance"),
            )
        )
    return parts[0].unionByName(parts[1])


def incident_forecast_gain(spark: SparkSession, root: str) -> DataFrame:
    """Test error of both models with and without incident data, and of repeating the last count.

    Without incident data the models are tuned and fitted anew on the calendar columns alone.
    """
    daily = models.materialize(daily_features(spark, root))
    calendar = [c for c in daily.columns if c in ("date", "month", "day", "taxi_count") or c.startswith("shootings_day_of_week_")]
    last = daily.select(F.col("date").alias("day"), F.lag("taxi_count").over(Window.orderBy("date")).alias("last"))
    parts = []
    for name, model in (("forest", models.ForestModel), ("arimax", models.ArimaxModel)):
        full = model(daily)
        without = model(daily.select([F.col(f"`{c}`") for c in calendar])).test_error()
        repeated = full.test_rows().join(last, F.col("date") == F.col("day")).select("date", "actual", F.col("last").cast("double").alias("predicted"))
        parts.append(
            evaluate.forecast_error(repeated).where("n > 0").select(
                F.lit(name).alias("model"), F.col("n").cast("bigint"),
                full.test_error().select("rmse").scalar().alias("rmse_with"),
                without.select("rmse").scalar().alias("rmse_without"),
                F.col("rmse").alias("rmse_last"),
            )
        )
    return parts[0].unionByName(parts[1])


def zone_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per-zone ARIMA(1, 1, 1) forecasts of daily valid pickups on each zone's test rows."""
    preds = models.zone_forecasts(zone_daily_series(spark, root))
    return preds.where(F.col("split") == "test").select("location_id", "date", "actual", "predicted")


def zone_demand_test_error(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE and MSE of the per-zone forecasts."""
    return models.zone_test_error(models.zone_forecasts(zone_daily_series(spark, root)))


def next_days_forecast(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Each pickup zone's expected valid pickups on the days after the data ends."""
    return models.next_days(_run(spark, root).curated_trips, days).select("location_id", "date", "predicted")


def next_days_backtest(spark: SparkSession, root: str, weeks: int = 12) -> DataFrame:
    """The seven-day zone forecast as it would have been at the end of past weeks, beside what happened."""
    return models.backtest_next_days(_run(spark, root).curated_trips, weeks)


def next_days_backtest_error(spark: SparkSession, root: str, weeks: int = 12) -> DataFrame:
    """How far past seven-day forecasts were off, per zone and days ahead, against repeating last week."""
    return models.backtest_error(next_days_backtest(spark, root, weeks))


def reconciled_zone_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Next week's pickups for zones, boroughs and the city, made to add up."""
    run = _run(spark, root)
    return models.reconciled_next_days(run.curated_trips, run.zones)


def forecast_from_saved_models(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the city's and all zones' models in one run, and forecast their test dates in another.

    The two runs share the written model table and nothing else.
    """
    path = new_run_dir(spark, "models")
    saved_models.fit_demand_models(_run(spark, root), path)
    return saved_models.forecast_saved_models(spark, _run(spark, root), path)
