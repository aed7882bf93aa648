"""Alerts for zones whose daily pickups jump or collapse, while trip files stream in.

Files arrive in any order, so a day's count and what is usual for it may change long after the day. Each
micro-batch therefore writes the counts it changed, works out the alerts anew from all counts, and
records what is different: alerts raised, and alerts withdrawn because later rows disprove them. The
counts hold one row per zone and day, whatever the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbside.plans.standardize import standardize_trips
from curbside.streaming.ingest import MAX_FILES_PER_TRIGGER, finish, trip_landing_stream

ZONES = (1, 263)
YEARS = (2022, 2023)
COUNTS = "location_id long, date date, pickups long, batch_id long"
CHANGES = "location_id long, date date, alert string, pickups long, usual double, is_raised boolean, batch_id long"


def demand_alerts(counts: DataFrame, factor: float = 2.0, minimum: int = 5, years: tuple[int, int] = YEARS) -> DataFrame:
    """location_id, date, alert, pickups and usual for every day of a zone that stands out.

    ``counts`` has location_id, date and pickups, without days of none. ``usual`` is the mean of the
    same weekday in the four weeks before. A ``surge`` has at least ``minimum`` pickups and ``factor``
    times the usual ones; at a ``drop`` at least ``minimum`` are usual and at most that part of them
    came, perhaps none. Days run from the start of ``years`` to the last day in them with a pickup.
    """
    # Every count tells about its own day and about four later ones, so days without pickups need no rows.
    weeks = F.explode(F.sequence(F.lit(0), F.lit(4))).alias("weeks")
    told = counts.select("location_id", "date", "pickups", weeks).select(
        "location_id", F.date_add("date", F.col("weeks") * 7).alias("date"),
        F.when(F.col("weeks") == 0, F.col("pickups")).otherwise(0).alias("own"), F.when(F.col("weeks") > 0, F.col("pickups")).otherwise(0).alias("before"),
    )
    days = told.groupBy("location_id", "date").agg(F.sum("own").alias("pickups"), (F.sum("before") / 4).alias("usual"))
    last = counts.where(F.year("date").between(*years)).agg(F.max("date").alias("last")).select("last").scalar()
    days = days.where((F.year("date") >= years[0]) & (F.col("date") <= last))
    surge = (F.col("pickups") >= minimum) & (F.col("pickups") >= factor * F.col("usual"))
    drop = (F.col("usual") >= minimum) & (F.col("pickups") <= F.col("usual") / factor)
    found = days.withColumn("alert", F.when(surge, "surge").when(drop, "drop")).where(F.col("alert").isNotNull())
    return found.select("location_id", "date", "alert", "pickups", "usual")


def _counts_until(spark: SparkSession, output: str, batch_id: int) -> DataFrame:
    """The newest count of every zone and day, as it was after a batch."""
    known = spark.read.schema(COUNTS).parquet(f"{output}/counts").where(F.col("batch_id") <= batch_id)
    return known.groupBy("location_id", "date").agg(F.max_by("pickups", "batch_id").alias("pickups"))


def run_demand_alerts(
    spark: SparkSession, landing: str, output: str, checkpoint: str, factor: float = 2.0, minimum: int = 5,
    wait: bool = True, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Take the trip files that have arrived in ``landing`` and record raised and withdrawn alerts under ``output``.

    Both tables are written per batch, so a batch that is repeated after a stop replaces its own
    earlier attempt. Call again with the same checkpoint when more files arrive.
    """
    trips = standardize_trips(trip_landing_stream(spark, landing, max_files_per_trigger)).where(F.col("pulocationid").between(*ZONES))
    counts = trips.groupBy(F.col("pulocationid").cast("long").alias("location_id"), F.col("pickup_date").alias("date")).agg(F.count("*").alias("pickups"))

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{output}/counts/batch_id={batch_id}")
        before, after = (demand_alerts(_counts_until(session, output, n), factor, minimum) for n in (batch_id - 1, batch_id))
        raised = after.exceptAll(before).withColumn("is_raised", F.lit(True))
        withdrawn = before.join(after, ["location_id", "date"], "left_anti").withColumn("is_raised", F.lit(False))
        raised.unionByName(withdrawn).write.mode("overwrite").parquet(f"{output}/changes/batch_id={batch_id}")

    query = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    return finish(query, wait)


def current_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The alerts that stand: those whose newest change raised them."""
    changes = spark.read.schema(CHANGES).parquet(f"{output}/changes")
    newest = changes.groupBy("location_id", "date").agg(F.max_by(F.struct("alert", "pickups", "usual", "is_raised"), "batch_id").alias("newest"))
    return newest.where("newest.is_raised").select("location_id", "date", "newest.alert", "newest.pickups", "newest.usual")
