"""The whole batch flow, writing every tier: standard, curated and daily tables.

Each tier is written the way later runs expect to find it:

* standardized trips: Parquet partitioned by landing year and month, adding only missing months;
* standardized incidents: Parquet written once, an existing output left unchanged;
* curated trips: Parquet, replacing earlier output;
* curated incidents: CSV with a header, replacing earlier output;
* daily trip, incident and joined tables: Parquet, replacing earlier output;
* forecasts of both models with dates, actual counts, chosen parameters and errors: Parquet,
  replacing earlier output;
* each zone's pickups in the week after the data ends, with the zone's model: Parquet, replacing
  earlier output.

Later tiers read the written tiers back, so each stage is its own job with a short lineage
and a rerun after a failure restarts from the last written tier.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from curbside.config import AS_CODED, Study
from curbside.plans import curate, features, models
from curbside.plans.standardize import append_new_months, standardize_incidents
from curbside.plans.study import StudyRun
from curbside.sources.scans import standard_months
from curbside.sources.writers import read_months, write_csv, write_once, write_parquet


@dataclass(frozen=True)
class TierPaths:
    std_trips: str
    std_incidents: str
    curated_trips: str
    curated_incidents: str
    daily_trips: str
    daily_incidents: str
    daily: str
    forecasts: str
    next_days: str

    @classmethod
    def under(cls, out: str) -> TierPaths:
        o = out.rstrip("/")
        return cls(
            f"{o}/standard/trips",
            f"{o}/standard/incidents",
            f"{o}/curated/trips",
            f"{o}/curated/incidents_csv",
            f"{o}/daily/trips",
            f"{o}/daily/incidents",
            f"{o}/daily/features",
            f"{o}/forecasts",
            f"{o}/next_days",
        )


def run_pipeline(spark: SparkSession, root: str, out: str, study: Study = Study()) -> TierPaths:
    """Run every stage from the raw tables in ``root`` and write the tiers under ``out``."""
    paths = TierPaths.under(out)
    run = StudyRun(spark, root, study)

    append_new_months(run.raw_trips, paths.std_trips)
    write_once(standardize_incidents(run.raw_incidents, study.incidents), paths.std_incidents)

    std_trips = read_months(spark, paths.std_trips)
    if study.profile == AS_CODED:
        std_trips = standard_months(std_trips, *study.trips.as_coded_months)
    std_inc = spark.read.parquet(paths.std_incidents)
    write_parquet(curate.curate_trips(std_trips, run.flags, study.trips, study.profile), paths.curated_trips)
    write_csv(curate.curate_incidents(std_inc, run.centroids, run.flags, study.incidents), paths.curated_incidents)

    cur_trips = spark.read.parquet(paths.curated_trips)
    cur_inc = spark.read.option("header", True).schema(CURATED_INCIDENT_SCHEMA).csv(paths.curated_incidents)
    pickups, dropoffs = run.eligible
    write_parquet(features.daily_trip_features(cur_trips, pickups, dropoffs), paths.daily_trips)
    vocab = features.vocabulary_list(features.incident_vocabulary(cur_inc, study.incidents.category_columns), study.incidents.category_columns)
    write_parquet(features.daily_incident_features(cur_inc, vocab, study.profile), paths.daily_incidents)
    write_parquet(features.daily_features(spark.read.parquet(paths.daily_trips), spark.read.parquet(paths.daily_incidents)), paths.daily)

    daily = spark.read.parquet(paths.daily)
    write_parquet(models.results_table({"forest": models.ForestModel(daily), "arimax": models.ArimaxModel(daily)}), paths.forecasts)
    write_parquet(models.next_days(cur_trips), paths.next_days)
    return paths


CURATED_INCIDENT_SCHEMA = (
    "occur_date date, jurisdiction_code string, statistical_murder_flag string, vic_age_group string, "
    "vic_sex string, vic_race string, month int, day int, hour int, day_of_week int, shootings_count int, "
    "taxi_location_id bigint"
)
