"""Standardizing raw inputs into typed, consistently named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.config import IncidentRules
from curbside.functions.temporal import duration_seconds, landing_month, slice_date_text, time_of_day
from curbside.operators.projections import cast_to_schema, lowercase_columns, rename_columns

# Standard trip columns and their types, in output order.
TRIP_COLUMNS: list[tuple[str, str]] = [
    ("vendorid", "bigint"),
    ("ratecodeid", "double"),
    ("dolocationid", "bigint"),
    ("pulocationid", "bigint"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("trip_distance", "double"),
    ("passenger_count", "int"),
    ("store_and_fwd_flag", "string"),
    ("payment_type", "bigint"),
    ("total_amount", "double"),
    ("fare_amount", "double"),
    ("tolls_amount", "double"),
    ("tip_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("congestion_surcharge", "double"),
    ("improvement_surcharge", "double"),
    ("ehail_fee", "double"),
    ("trip_type", "double"),
]

TRIP_RENAMES = {"lpep_pickup_datetime": "pickup_datetime", "lpep_dropoff_datetime": "dropoff_datetime"}

# Column names of the raw incident export, in file order.
RAW_INCIDENT_COLUMNS = [
    "INCIDENT_KEY",
    "OCCUR_DATE",
    "OCCUR_TIME",
    "BORO",
    "LOC_OF_OCCUR_DESC",
    "PRECINCT",
    "JURISDICTION_CODE",
    "LOC_CLASSFCTN_DESC",
    "LOCATION_DESC",
    "STATISTICAL_MURDER_FLAG",
    "PERP_AGE_GROUP",
    "PERP_SEX",
    "PERP_RACE",
    "VIC_AGE_GROUP",
    "VIC_SEX",
    "VIC_RACE",
    "X_COORD_CD",
    "Y_COORD_CD",
    "Latitude",
    "Longitude",
    "Lon_Lat",
]

INCIDENT_COLUMNS = [
    "incident_key",
    "occur_date",
    "occur_time",
    "boro",
    "loc_of_occur_desc",
    "precinct",
    "jurisdiction_code",
    "loc_classfctn_desc",
    "location_desc",
    "statistical_murder_flag",
    "perp_age_group",
    "perp_sex",
    "perp_race",
    "vic_age_group",
    "vic_sex",
    "vic_race",
    "x_coord_cd",
    "y_coord_cd",
    "latitude",
    "longitude",
    "lon_lat",
]


def standardize_trips(raw: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Typed standard trips, one row per raw row (repeated and late rows kept).

    Columns are renamed, lower-cased and cast by name (a failed cast gives NULL); the pickup
    and dropoff dates and ``HH:mm:ss`` times and the duration in whole seconds are added; year
    and month are the landing month of the row's source file, which is how the output is
    partitioned. Only projections: no shuffle.
    """
    landing_year, landing_month_ = landing_month(F.col(source_col))
    tagged = raw.withColumns({"_year": landing_year, "_month": landing_month_})
    typed = cast_to_schema(lowercase_columns(rename_columns(tagged, TRIP_RENAMES)), TRIP_COLUMNS + [("_year", "int"), ("_month", "int")])
    pu, do = F.col("pickup_datetime"), F.col("dropoff_datetime")
    return typed.select(
        *[c for c, _ in TRIP_COLUMNS],
        F.to_date(pu).alias("pickup_date"),
        F.to_date(do).alias("dropoff_date"),
        time_of_day(pu).alias("pickup_time"),
        time_of_day(do).alias("dropoff_time"),
        duration_seconds(pu, do).cast("bigint").alias("trip_time_seconds"),
        F.col("_year").alias("year"),
        F.col("_month").alias("month"),
    )


def standardize_incidents(raw: DataFrame, rules: IncidentRules = IncidentRules()) -> DataFrame:
    """Deduplicated incident text rows without header lines, with year, month and day text.

    Header lines (the key column holding its own name) and rows whose year text is not a whole
    number of at least ``rules.from_year`` are filtered before the de-duplication, so the one
    shuffle (the ``distinct``) moves only rows that survive. Values are not altered.
    """
    df = lowercase_columns(raw)
    df = df.select(*[F.col(c) for c in INCIDENT_COLUMNS])
    year, month, day = slice_date_text(F.col("occur_date"))
    df = df.withColumns({"year": year, "month": month, "day": day})
    keep = (F.col("incident_key") != "INCIDENT_KEY") & F.col("year").rlike("^[0-9]+$") & (
        F.col("year").try_cast("int") >= rules.from_year
    )
    return df.where(F.coalesce(keep, F.lit(False))).distinct()


def without_header_lines(raw: DataFrame, key: str = "INCIDENT_KEY") -> DataFrame:
    """Drop lines that repeat the export's header (the key column holding its own name)."""
    return raw.where(F.coalesce(F.col(key) != key, F.lit(True)))


def append_new_months(raw: DataFrame, path: str) -> list[tuple[int, int]]:
    """Bring a standardized trip dataset at ``path`` up to date with the landing months it lacks.

    Months already committed stay exactly as they are, even if their input changed since; a
    month left half-written by a stopped run is rewritten whole. Returns the months written.
    """
    from curbside.sources.writers import write_missing_months

    return write_missing_months(standardize_trips(raw), path)
