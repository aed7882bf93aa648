"""Structured Streaming jobs: continuous trip ingest, running daily counts, incident de-duplication.

All three read landing folders with the file source, whose checkpoint records every file
already taken, so a restarted query neither skips nor re-reads a file. Sinks are exactly-once:
the Parquet file sink commits each batch in its ``_spark_metadata`` log, and the daily counts
are written per batch id (a replayed batch overwrites its own output). Checkpoints belong in a
folder every executor can reach; :func:`curbside.sources.tables.new_run_dir` gives one under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from curbside.config import Study
from curbside.functions.temporal import slice_date_text
from curbside.operators.projections import lowercase_columns
from curbside.operators.zones import zone_flags
from curbside.plans import curate, standardize
from curbside.sources.scans import RAW_TRIP_SCHEMA
from curbside.sources.writers import side_by_side

# Files taken per micro-batch: a large backlog is worked through in bounded batches (with the
# availableNow trigger) instead of one batch holding everything that has landed.
MAX_FILES_PER_TRIGGER = 256
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

LANDING_TRIP_SCHEMA = T.StructType(RAW_TRIP_SCHEMA.fields + [T.StructField("source_file", T.StringType())])
INCIDENT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in standardize.RAW_INCIDENT_COLUMNS])


def finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    """Wait for a query, if asked to, and raise its error."""
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, so it may outgrow the executors' memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def trip_landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Raw trip files arriving in ``landing`` as a stream (any file order)."""
    reader = spark.readStream.schema(LANDING_TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def ingest_trips(spark: SparkSession, landing: str, output: str, checkpoint: str, wait: bool = True, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> StreamingQuery:
    """Standardize every landed trip file into ``output``, partitioned by landing year and month.

    Standardizing is a projection, so each micro-batch is a narrow map. Runs until the files
    present have been taken (``availableNow``); call again, with the same checkpoint, when more
    files arrive.
    """
    std = standardize.standardize_trips(trip_landing_stream(spark, landing, max_files_per_trigger))
    sink = std.writeStream.format("parquet").option("checkpointLocation", checkpoint).partitionBy("year", "month").trigger(availableNow=True)
    with side_by_side(spark):
        q = sink.start(output)
    return finish(q, wait)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Committed content of a streaming file sink (files of unfinished batches are ignored)."""
    return spark.read.parquet(output)


def daily_count_updates(spark: SparkSession, landing: str, zones: DataFrame, study: Study = Study(), max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Running count of valid trips per pickup date over the landed files.

    Rows are curated exactly as in batch (the zone table is a static broadcast side of a
    stream-static join). There is no watermark: a late row updates its own date however late it
    comes, and the state holds one count per date.
    """
    std = standardize.standardize_trips(trip_landing_stream(spark, landing, max_files_per_trigger))
    valid = curate.curate_trips(std, zone_flags(zones, study.hot_zones), study.trips, study.profile)
    return valid.groupBy("date").agg(F.count(F.lit(1)).alias("taxi_count"))


def run_daily_counts(spark: SparkSession, landing: str, zones: DataFrame, output: str, checkpoint: str, study: Study = Study(), wait: bool = True, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> StreamingQuery:
    """Write the dates each micro-batch changed, with their new counts, under ``output/batch_id=N``.

    Update mode emits only changed dates; writing each batch to its own folder makes a replayed
    batch overwrite its earlier attempt, so the sink is idempotent.
    """
    counts = daily_count_updates(spark, landing, zones, study, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    q = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    return finish(q, wait)


def latest_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current count per date: the value from the newest batch that updated the date."""
    updates = spark.read.parquet(output)
    latest = F.max_by(F.col("taxi_count"), F.col("batch_id"))
    return updates.groupBy("date").agg(latest.cast("bigint").alias("taxi_count"))


def row_hash(columns: list[str]) -> F.Column:
    """SHA-256 of a row's values with NULLs kept distinct from any text, as the de-duplication key."""
    parts = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n")) for c in columns]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def incident_landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    reader = spark.readStream.schema(INCIDENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def distinct_incidents(stream: DataFrame, study: Study = Study()) -> DataFrame:
    """Standardized incidents, each distinct row once across all batches.

    Rows are filtered and cut as in batch, then de-duplicated on a hash of the whole row, so the
    state keeps one 64-character key per distinct row rather than the row itself.
    """
    df = lowercase_columns(stream).select(*standardize.INCIDENT_COLUMNS)
    year, month, day = slice_date_text(F.col("occur_date"))
    df = df.withColumns({"year": year, "month": month, "day": day})
    keep = (F.col("incident_key") != "INCIDENT_KEY") & F.col("year").rlike("^[0-9]+$") & (F.col("year").try_cast("int") >= study.incidents.from_year)
    df = df.where(F.coalesce(keep, F.lit(False)))
    cols = list(df.columns)
    return df.withColumn("_row", row_hash(cols)).dropDuplicates(["_row"]).drop("_row")


def ingest_incidents(spark: SparkSession, landing: str, output: str, checkpoint: str, study: Study = Study(), wait: bool = True, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> StreamingQuery:
    """Append each newly seen distinct standardized incident row to ``output``."""
    rows = distinct_incidents(incident_landing_stream(spark, landing, max_files_per_trigger), study)
    with _state_on_disk(spark):
        q = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start(output)
        return finish(q, wait)
