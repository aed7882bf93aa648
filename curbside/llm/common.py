"""Small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.sources.tables import shared_work_dir

# The ASCII white space that separates words: space, tab, line feed, vertical tab, form feed
# and carriage return. Python's bytes.split() and bytes.strip() use the same six.
WHITESPACE = " \t\n\x0b\x0c\r"
WHITESPACE_RUN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITESPACE_RUN), "")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write a (small) table to the cluster's checkpoint folder and go on from there.

    Later jobs then survive the loss of executors without repeating the work before this point.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_work_dir(spark))
    return df.checkpoint(eager=True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
