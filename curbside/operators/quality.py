"""Data-quality operators: missing-value profiles and rule-failure reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _missing(c: str, dtype: str, markers: tuple[str, ...]) -> Column:
    col = F.col(f"`{c}`")
    test = col.isNull()
    if dtype in ("double", "float"):
        test = test | F.isnan(col)
    if dtype == "string" and markers:
        test = test | col.isin(list(markers))
    return test


def drop_missing_typed(df: DataFrame, markers: tuple[str, ...] = ("(null)", "UNKNOWN")) -> DataFrame:
    """Keep rows where every column is present, judged by type.

    Text must be neither NULL nor one of the ``markers`` (exact, case-sensitive); dates and
    timestamps must not be NULL; numbers must be neither NULL nor NaN. One filter.
    """
    ok = F.lit(True)
    for c, t in df.dtypes:
        col = F.col(f"`{c}`")
        test = col.isNotNull()
        if t == "string" and markers:
            test = test & ~col.isin(list(markers))
        elif t in ("double", "float"):
            test = test & ~F.isnan(col)
        ok = ok & test
    return df.where(ok)


def missing_profile(df: DataFrame, markers: tuple[str, ...] = ()) -> DataFrame:
    """Share of missing values per column: NULL, NaN in floating columns, or a text marker.

    An empty table has 0 rows and a NULL share for every column. One aggregate over the table (partial per partition, so one tiny shuffle), then an unpivot
    of its single row into one row per column.
    """
    cols = df.dtypes
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(_missing(c, t, markers)).alias(f"m{i}") for i, (c, t) in enumerate(cols)],
    )
    stacked = counts.select(
        "__rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing")) for i, (c, _) in enumerate(cols)])).alias("kv"),
    )
    return stacked.select(
        F.col("kv.column_name").alias("column_name"),
        F.col("kv.missing").cast("bigint").alias("missing"),
        F.col("__rows").cast("bigint").alias("rows"),
        F.try_divide(F.lit(100.0) * F.col("kv.missing"), F.col("__rows")).alias("pct_missing"),
    )


def rule_failures(df: DataFrame, rules: dict[str, Column], keys: list[str]) -> DataFrame:
    """Rows and failures of each rule per key group, as (keys..., rule, rows, failed).

    Each rule is judged alone. One grouped aggregate computes every rule's failure count in a
    single pass; the wide result (one row per group) is then unpivoted.
    """
    names = list(rules)
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(~rules[r]).alias(f"f{i}") for i, r in enumerate(names)],
    )
    stacked = agg.select(
        *keys,
        "__rows",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"f{i}").alias("failed")) for i, r in enumerate(names)])).alias("kv"),
    )
    return stacked.select(*keys, F.col("kv.rule").alias("rule"), F.col("__rows").cast("bigint").alias("rows"), F.col("kv.failed").cast("bigint").alias("failed"))


def failing_rows(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows that fail at least one rule, with the names of the rules they fail."""
    failed = F.filter(
        F.array(*[F.when(~rules[r], F.lit(r)) for r in rules]),
        lambda x: x.isNotNull(),
    )
    return df.withColumn("failed_rules", failed).where(F.size("failed_rules") > 0)


def retention_counts(stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """Row count of each named stage, as one job whose branches Spark runs side by side."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), F.col("rows").cast("bigint")) for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
