"""Keep the daily trip table current while landing files are added, corrected and withdrawn.

Beside the table lies a list of the landing files it was made from: for each, a mark of its stored
parts (path, size, time of change) and the pickup dates in it. A refresh lists the folder, which reads
no trips, and compares the marks. It then recomputes only the dates that a new, changed or withdrawn
file holds or held, and reads only the files that have trips on those dates.

The landing folder has one subfolder for each landing file, ``_landing=<name>``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.config import AS_CODED, Study
from curbside.operators.zones import zone_flags
from curbside.plans import curate, features
from curbside.plans.standardize import standardize_trips
from curbside.sources.tables import materialize
from curbside.sources.writers import read_version, write_version

LANDING = "_landing"
FILES = "file string, mark string, dates array<date>"


def landing_files(spark: SparkSession, landing: str) -> DataFrame:
    """Name and mark of every landing file; the mark changes whenever one of its parts does."""
    parts = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(landing)
    stored = F.array_join(F.sort_array(F.collect_list(F.concat_ws("|", "path", "length", F.unix_micros("modificationTime")))), "\n")
    return parts.groupBy(_file_name().alias("file")).agg(F.sha2(stored, 256).alias("mark"))


def _file_name():
    return F.coalesce(F.col(LANDING).cast("string"), F.lit(""))


def _dates(files: DataFrame) -> DataFrame:
    return files.select("file", F.explode("dates").alias("date"))


def refresh_daily_trips(spark: SparkSession, landing: str, zones: DataFrame, path: str, study: Study = Study()) -> list[dt.date]:
    """Bring the daily trip table at ``path`` up to date; return the dates that were recomputed.

    Other dates keep their rows, and a date that lost its last valid trip loses its row. Without
    changes nothing is written. A stopped run leaves the table as it was, and the next one does its
    work. A new lookup of zones or other rules need a new ``path``, as written rows are not recomputed
    for them. File names and dates are gathered on the driver: one per file and calendar day.
    """
    if study.profile == AS_CODED:
        raise ValueError("the as-coded profile moves trips to other dates, which a refresh by date can't follow")
    now = materialize(landing_files(spark, landing))
    known, written = read_version(spark, path, "files"), read_version(spark, path, "days")
    known = spark.createDataFrame([], FILES) if known is None else known
    fresh = now.join(known, ["file", "mark"], "left_anti")
    gone = known.join(now, ["file", "mark"], "left_anti")
    names = [row.file for row in fresh.select("file").collect()]
    if written is not None and not names and gone.isEmpty():
        return []

    trips = spark.read.parquet(landing)
    day = F.to_date("lpep_pickup_datetime")
    held = trips.where(_file_name().isin(names)).groupBy(_file_name().alias("file")).agg(F.collect_set(day).alias("dates"))
    read = materialize(fresh.join(held, "file", "left").select("file", "mark", F.coalesce("dates", F.array().cast("array<date>")).alias("dates")))
    files = known.join(now, ["file", "mark"], "left_semi").unionByName(read)

    touched = sorted(row.date for row in _dates(gone).unionByName(_dates(read)).select("date").distinct().collect())
    sources = [row.file for row in _dates(files).where(F.col("date").isin(touched)).select("file").distinct().collect()]
    flags = zone_flags(zones, study.hot_zones)
    rows = standardize_trips(trips.where(_file_name().isin(sources) & day.isin(touched)))
    days = features.daily_trip_features(curate.curate_trips(rows, flags, study.trips, study.profile), *features.eligible_ids(flags))
    if written is not None:
        days = written.where(~F.col("date").isin(touched)).unionByName(days)
    write_version({"files": files, "days": days}, path)
    return touched


def read_daily_trips(spark: SparkSession, path: str) -> DataFrame:
    """The daily trip table as the last finished refresh left it."""
    days = read_version(spark, path, "days")
    if days is None:
        raise FileNotFoundError(f"{path} holds no finished daily trip table")
    return days
