"""Writers for stage outputs, including month-by-month incremental writes.

A month-partitioned dataset records the months it holds in a small ``_months`` manifest that is
appended only after the data job has committed. A month counts as present only when it is in the
manifest, so a run stopped part-way leaves months that the next run rewrites whole, and months
committed earlier are never touched again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MANIFEST = "_months"
VERSIONS = "_versions"
OPEN_FILES = 100


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes started within this keep a file open for each partition of a task.

    Otherwise a task sorts its rows by partition first and holds all of them in memory for that. Only
    the rows of a task with more than ``OPEN_FILES`` partitions are still sorted, from there on.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(OPEN_FILES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a stage's output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with side_by_side(df.sparkSession):
        writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a stage's output with header-carrying CSV files; blanks around values stay."""
    keep_blanks = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("overwrite").options(header=True, **keep_blanks).csv(path)


def write_once(df: DataFrame, path: str) -> bool:
    """Write unless ``path`` holds a finished output, which is left unchanged.

    Returns True when this call wrote the data. A folder without data files, as a run stopped
    early leaves it, is filled. Data files without Spark's ``_SUCCESS`` mark may be anyone's, so
    they raise an error instead of being added to or replaced.
    """
    names = _file_names(df.sparkSession, path)
    if "_SUCCESS" in names:
        return False
    data = [name for name in names if not name.startswith(("_", "."))]
    if data:
        raise FileExistsError(f"{path} holds {len(data)} data files of an unfinished write; move them away and run again")
    df.write.mode("append").parquet(path)
    return True


def _file_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly under a folder of any file system Spark can reach; none if it does not exist."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def committed_months(spark: SparkSession, path: str) -> DataFrame | None:
    """(year, month) pairs recorded as fully written, or None for a dataset not yet started."""
    manifest = f"{path.rstrip('/')}/{MANIFEST}"
    if not _exists(spark, manifest):
        return None
    return spark.read.parquet(manifest).select("year", "month").distinct()


def write_missing_months(df: DataFrame, path: str, year_col: str = "year", month_col: str = "month") -> list[tuple[int | None, int | None]]:
    """Append the months of ``df`` that ``path`` does not hold yet; return the months written.

    Data goes in with dynamic partition overwrite, which replaces only the partitions being
    written; a month left half-written by a stopped run is therefore replaced whole. Months
    already in the manifest are removed from ``df`` by an anti join before anything is written.
    Rows without a landing month form a month of their own, (None, None), so none are lost.
    """
    spark = df.sparkSession
    done = committed_months(spark, path)
    todo = df if done is None else df.join(done, _same_month(df, done, year_col, month_col), "left_anti")
    months = [tuple(r) for r in todo.select(F.col(year_col).cast("int"), F.col(month_col).cast("int")).distinct().collect()]
    if not months:
        return []
    with side_by_side(spark):
        todo.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(year_col, month_col).parquet(path)
    marks = spark.createDataFrame(months, "year int, month int")
    marks.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/{MANIFEST}")
    return sorted(months, key=lambda m: tuple((part is None, part or 0) for part in m))


def _same_month(df: DataFrame, months: DataFrame, year_col: str = "year", month_col: str = "month") -> Column:
    return df[year_col].eqNullSafe(months["year"]) & df[month_col].eqNullSafe(months["month"])


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """The committed content of a month-partitioned dataset."""
    df = spark.read.parquet(path)
    done = committed_months(spark, path)
    return df.where("false") if done is None else df.join(done, _same_month(df, done), "left_semi")


def write_version(tables: dict[str, DataFrame], path: str) -> None:
    """Write tables that belong together as the next version under ``path``.

    Readers see a version only when all its tables are written, and then all at once. A version may be
    made from the one before it, which stays as it is.
    """
    spark = next(iter(tables.values())).sparkSession
    last = _newest(spark, path)
    number = last[0] + 1 if last else 1
    folder = f"{number:06d}-{uuid.uuid4().hex[:12]}"
    for name, table in tables.items():
        table.write.parquet(f"{path.rstrip('/')}/{folder}/{name}")
    spark.createDataFrame([(number, folder)], "number int, folder string").coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/{VERSIONS}")


def read_version(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """One table of the newest finished version, or None if there is none yet."""
    last = _newest(spark, path)
    return spark.read.parquet(f"{path.rstrip('/')}/{last[1]}/{name}") if last else None


def _newest(spark: SparkSession, path: str) -> tuple[int, str] | None:
    manifest = f"{path.rstrip('/')}/{VERSIONS}"
    if not _exists(spark, manifest):
        return None
    last = spark.read.parquet(manifest).orderBy(F.desc("number"), "folder").first()
    return tuple(last) if last else None
