"""Curation: applying the business rules to trips and placing incidents in zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.config import AS_CODED, IncidentRules, TripRules
from curbside.functions.geo import numeric_text
from curbside.functions.rules import all_of, trip_rules
from curbside.functions.temporal import duration_seconds, hour_from_text, parse_date, shift_timezone, year_range_filter
from curbside.operators.quality import drop_missing_typed
from curbside.operators.zones import attach_zone_flags, nearest_zone, reproject_points

CURATED_TRIP_COLUMNS = ["date", "taxi_count", "pulocationid", "dolocationid", "day_of_week", "hour"]


def shift_trip_times(std: DataFrame, rules: TripRules) -> DataFrame:
    """Read pickup and dropoff as ``rules.source_zone`` times and convert them to local wall-clock
    time; dates and durations are recomputed from the converted values."""
    pu = shift_timezone(F.col("pickup_datetime"), rules.source_zone, rules.local_zone)
    do = shift_timezone(F.col("dropoff_datetime"), rules.source_zone, rules.local_zone)
    out = std.withColumns({"pickup_datetime": pu, "dropoff_datetime": do})
    return out.withColumns(
        {
            "pickup_date": F.to_date("pickup_datetime"),
            "dropoff_date": F.to_date("dropoff_datetime"),
            "trip_time_seconds": duration_seconds("pickup_datetime", "dropoff_datetime").cast("bigint"),
        }
    )


def flag_trips(std: DataFrame, flags: DataFrame, rules: TripRules = TripRules(), profile: str = "corrected") -> tuple[DataFrame, dict]:
    """Standard trips with zone flags attached, and the rule Columns to test them with."""
    df = std
    if profile == AS_CODED:
        df = shift_trip_times(df, rules)
    else:
        # Plain timestamp range on the raw pickup column: Catalyst pushes it into the scan.
        df = df.where(year_range_filter("pickup_datetime", rules.study_years))
    df = attach_zone_flags(df, flags, as_coded=profile == AS_CODED)
    return df, trip_rules(rules, profile)


def curate_trips(std: DataFrame, flags: DataFrame, rules: TripRules = TripRules(), profile: str = "corrected") -> DataFrame:
    """One row per valid trip: pickup date, a unit count, both zones, weekday (1 = Sunday) and hour.

    Every rule must hold; NULL or NaN in a tested value fails. All rules run as one filter after
    two broadcast joins with the zone flags, so curation is a single narrow stage.
    """
    df, checks = flag_trips(std, flags, rules, profile)
    kept = df.where(all_of(list(checks.values())))
    return kept.select(
        F.col("pickup_date").alias("date"),
        F.lit(1).cast("int").alias("taxi_count"),
        "pulocationid",
        "dolocationid",
        F.dayofweek("pickup_datetime").alias("day_of_week"),
        F.hour("pickup_datetime").alias("hour"),
    )


def clean_incidents(std_inc: DataFrame, rules: IncidentRules = IncidentRules()) -> DataFrame:
    """Incidents of the study years with every kept text field present and numeric coordinates.

    The date must parse as ``MM/dd/yyyy`` with two-digit month and day. The six sparse place
    and suspect columns are dropped before the missing-value test, so their gaps do not remove
    rows. Coordinates are reprojected to longitude and latitude.
    """
    lo, hi = rules.study_years
    df = std_inc.withColumn("occur_date", parse_date(F.col("occur_date")))
    df = df.where(F.year("occur_date").between(lo, hi))
    df = drop_missing_typed(df.drop(*rules.dropped_columns), rules.missing_markers)
    df = df.withColumns({"_x": numeric_text(F.col("x_coord_cd")), "_y": numeric_text(F.col("y_coord_cd"))})
    df = df.where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    return reproject_points(df, "_x", "_y", "_lon", "_lat")


def place_incidents(
    std_inc: DataFrame,
    centroids: DataFrame,
    flags: DataFrame | None,
    rules: IncidentRules = IncidentRules(),
) -> DataFrame:
    """Cleaned incident rows in hot zones, with all their columns and the nearest zone as ``taxi_location_id``.

    ``flags`` is the zone-flag table; pass None to keep incidents of every zone (the cleaned
    incidents behind the hot-spot search and zone maps).
    """
    df = clean_incidents(std_inc, rules)
    df = nearest_zone(df, centroids, "_lon", "_lat", "taxi_location_id")
    if flags is not None:
        hot = flags.where("dropoff_ok").select(F.col("location_id").alias("taxi_location_id"))
        df = df.join(hot, "taxi_location_id", "left_semi")
    return df


def curate_incidents(
    std_inc: DataFrame,
    centroids: DataFrame,
    flags: DataFrame | None,
    rules: IncidentRules = IncidentRules(),
) -> DataFrame:
    """One row per cleaned victim row in a hot zone (see ``place_incidents``), with its calendar parts."""
    return place_incidents(std_inc, centroids, flags, rules).select(
        "occur_date",
        "jurisdiction_code",
        "statistical_murder_flag",
        "vic_age_group",
        "vic_sex",
        "vic_race",
        F.month("occur_date").alias("month"),
        F.dayofmonth("occur_date").alias("day"),
        hour_from_text(F.col("occur_time")).alias("hour"),
        F.dayofweek("occur_date").alias("day_of_week"),
        F.lit(1).cast("int").alias("shootings_count"),
        F.col("taxi_location_id").cast("bigint").alias("taxi_location_id"),
    )
