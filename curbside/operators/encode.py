"""Indicator encoding and per-day sums, as separate steps.

The daily jobs fuse these two steps into one conditional aggregation (see
``curbside.plans.features``); the separate operators serve row-level feature tables and show
that the fused form computes the same thing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.config import AS_CODED, CORRECTED
from curbside.plans.features import incident_vocabulary, level_text, vocabulary_list


def one_hot_fixed(df: DataFrame, domains: dict[str, list], drop: bool = True) -> DataFrame:
    """Replace each column in ``domains`` with ``<col>_<value>`` 0/1 columns for its listed values.

    NULL or unlisted values give all zeros; no level is dropped. One projection for all columns.
    """
    indicators = [
        F.when(F.col(c) == F.lit(v), F.lit(1)).otherwise(F.lit(0)).alias(f"{c}_{v}") for c, values in domains.items() for v in values
    ]
    keep = [F.col(f"`{c}`") for c in df.columns if not (drop and c in domains)]
    return df.select(*keep, *indicators)


def one_hot_discovered(df: DataFrame, columns: tuple[str, ...], prefix: str = "shootings") -> tuple[DataFrame, list[tuple[str, str, str]]]:
    """Indicator columns for levels found in the data, named ``<prefix>_<col>_<level>`` (lower case).

    Levels are trimmed and lower-cased text. Returns the encoded table and the vocabulary, so
    later data can be encoded into the same columns with :func:`encode_with_vocabulary`.
    """
    vocab = vocabulary_list(incident_vocabulary(df, columns), columns)
    if prefix != "shootings":
        vocab = [(c, lv, f"{prefix}_{c}_{lv}".lower()) for c, lv, _ in vocab]
    return encode_with_vocabulary(df, vocab, columns), vocab


def encode_with_vocabulary(df: DataFrame, vocab: list[tuple[str, str, str]], columns: tuple[str, ...]) -> DataFrame:
    indicators = [F.when(level_text(F.col(c)) == F.lit(level), F.lit(1)).otherwise(F.lit(0)).alias(name) for c, level, name in vocab]
    keep = [F.col(f"`{c}`") for c in df.columns if c not in columns]
    return df.select(*keep, *indicators)


def daily_sum(df: DataFrame, date: str = "date", keys: list[str] | None = None) -> DataFrame:
    """Sum every other column per date (and keys), keeping each column's name."""
    keys = keys or []
    measures = [c for c in df.columns if c != date and c not in keys]
    return df.groupBy(*keys, date).agg(*[F.sum(F.col(f"`{c}`")).alias(c) for c in measures])


def daily_sum_first(df: DataFrame, date: str, carry: list[str], profile: str = CORRECTED, keys: list[str] | None = None) -> DataFrame:
    """Sum measures per date and carry the columns that are constant within a date.

    ``corrected`` carries ``carry`` columns (``min`` as a deterministic first value); ``as_coded``
    sums them (the legacy behaviour).
    """
    keys = keys or []
    aggs = []
    for c in df.columns:
        if c == date or c in keys:
            continue
        if c in carry and profile != AS_CODED:
            aggs.append(F.min(F.col(f"`{c}`")).alias(c))
        else:
            aggs.append(F.sum(F.col(f"`{c}`")).alias(c))
    return df.groupBy(*keys, date).agg(*aggs)


def sort_by_date(df: DataFrame, date: str = "date", keys: list[str] | None = None) -> DataFrame:
    """Rows in ascending date order within each series, with their 1-based ``position``.

    The position carries the order into files and joins, where row order is not kept.
    """
    keys = keys or []
    w = Window.partitionBy(*keys).orderBy(date) if keys else Window.orderBy(date)
    return df.withColumn("position", F.row_number().over(w)).orderBy(*keys, date)
