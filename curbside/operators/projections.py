"""Column-shaping operators: renaming, ordering, casing and casting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def select_ordered(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in columns])


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; two names that collide after lower-casing are an error."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"column names collide after lower-casing: {df.columns}")
    return df.toDF(*lowered)


def cast_to_schema(df: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Keep and cast the listed columns by name, in the listed order.

    A value that cannot be cast becomes NULL (``try_cast``); a listed column the input lacks is
    NULL of its type.
    """
    have = set(df.columns)
    cols = []
    for name, dtype in schema:
        if name in have:
            cols.append(F.col(f"`{name}`").try_cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def cast_matching(df: DataFrame, pattern: str, dtype: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cast every column whose name contains ``pattern`` (and the ``extra`` columns) to ``dtype``."""
    targets = [c for c in df.columns if pattern in c or c in extra]
    return df.withColumns({c: F.col(f"`{c}`").try_cast(dtype) for c in targets})


def strip_agg_names(df: DataFrame, func: str = "sum") -> DataFrame:
    """Rename aggregate outputs such as ``sum(x)`` back to ``x``; other names are kept."""
    prefix = f"{func}("
    names = [c[len(prefix):-1] if c.startswith(prefix) and c.endswith(")") else c for c in df.columns]
    return df.toDF(*names)


def add_constant(df: DataFrame, name: str, value, dtype: str = "int") -> DataFrame:
    return df.withColumn(name, F.lit(value).cast(dtype))
