"""Scans of the raw trip landing files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.temporal import landing_month

# The twenty trip columns as the landing files store them.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("ehail_fee", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.DoubleType()),
        T.StructField("trip_type", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
    ]
)


def scan_with_schema(spark: SparkSession, paths: list[str] | str, schema: T.StructType = RAW_TRIP_SCHEMA) -> DataFrame:
    """Read Parquet files under an explicit schema.

    Columns outside the schema are never read (the scan's ReadSchema lists only these), and a
    listed column a file lacks reads as NULL.
    """
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.schema(schema).parquet(*paths)


def newest_months(months: Iterable[tuple[int | None, int | None]], from_year: int, to_year: int, last_n: int) -> list[tuple[int, int]]:
    """The ``last_n`` newest of the given (year, month) pairs with a year in ``from_year..to_year``."""
    return sorted({(y, m) for y, m in months if y is not None and m is not None and from_year <= y <= to_year}, reverse=True)[:last_n]


def scan_monthly(df: DataFrame, from_year: int = 2016, to_year: int = 2022, last_n: int = 17, source_col: str = "source_file") -> DataFrame:
    """Rows whose landing month is among the newest ``last_n`` months of the chosen years.

    Rows keep their columns and values; a row's pickup time plays no part. The file names (one
    per landing file) are listed first, and the chosen ones become a plain filter, which reaches
    the Parquet scan and skips the other months.
    """
    files = df.select(source_col, *landing_month(F.col(source_col))).distinct().collect()
    chosen = set(newest_months(((year, month) for _, year, month in files), from_year, to_year, last_n))
    return df.where(F.col(source_col).isin([name for name, year, month in files if (year, month) in chosen]))


def standard_months(std: DataFrame, from_year: int = 2016, to_year: int = 2022, last_n: int = 17) -> DataFrame:
    """The same choice of months for a standardized trip table, by its ``year`` and ``month``."""
    held = [tuple(r) for r in std.select("year", "month").distinct().collect()]
    chosen = [y * 100 + m for y, m in newest_months(held, from_year, to_year, last_n)]
    return std.where((F.col("year") * 100 + F.col("month")).isin(chosen))


def scan_csv(spark: SparkSession, path: str, header: bool = True, schema: T.StructType | str | None = None, null_value: str | None = None) -> DataFrame:
    """Read CSV files: every column as text unless a schema is given; no type inference pass."""
    reader = spark.read.option("header", header)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def promote_header(df: DataFrame, key: str) -> DataFrame:
    """Drop rows that repeat the header inside the data (the key column holding its own name)."""
    return df.where(F.coalesce(F.col(key) != key, F.lit(True)))


def union_months(frames: list[DataFrame], schema: list[tuple[str, str]]) -> DataFrame:
    """Bag union of monthly tables after casting each to one schema by name.

    Reading months with differing physical types (long in one, double in another) through
    schema merging fails, so each month is conformed first.
    """
    from curbside.operators.projections import cast_to_schema

    out = None
    for df in frames:
        conformed = cast_to_schema(df, schema)
        out = conformed if out is None else out.unionByName(conformed)
    if out is None:
        raise ValueError("no tables to union")
    return out
