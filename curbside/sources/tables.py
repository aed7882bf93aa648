"""Reading the input tables and locating the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TRIPS = "green_trips"
INCIDENTS = "shooting_incidents"
ZONES = "taxi_zones"
VERTICES = "zone_vertices"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a dataset folder with its stored schema."""
    return spark.read.parquet(table_path(root, name))


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that must persist state between runs (streaming progress, incremental writes, cut
    lineage) keep it there, because a machine-local temporary folder is not visible to other
    executors and is lost with its machine.
    """
    context = spark.sparkContext
    if not (context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)) and context.master.startswith("local["):
        # One machine runs everything, so a folder of its own is shared by all.
        context.setCheckpointDir(tempfile.mkdtemp(prefix="curbside-"))
    found = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return str(found).rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by checkpointing a small table into the cluster's checkpoint folder."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_work_dir(spark))
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder for one run under the shared work folder."""
    return f"{shared_work_dir(spark)}/curbside-{label}-{uuid.uuid4().hex[:12]}"
