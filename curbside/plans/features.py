"""Daily feature tables: trips and incidents aggregated to one row per day, then joined.

Indicator encoding is fused into the aggregation: instead of materialising one 0/1 column per
category level and summing, each output column is a ``count_if`` over the curated rows, so a
single hash aggregate (partial on the map side, final after one shuffle on the date) builds
the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.config import AS_CODED, CORRECTED, IncidentRules

# A vocabulary larger than this cannot be a set of category levels; refuse to build columns.
MAX_LEVELS = 10_000

HOURS = list(range(24))
WEEKDAYS = list(range(1, 8))
NUMERIC_CATEGORIES = ("hour", "taxi_location_id", "day_of_week")


def eligible_ids(flags: DataFrame) -> tuple[list[int], list[int]]:
    """Sorted pickup and dropoff zone ids of a zone-flag table (a bounded list of zones)."""
    rows = flags.where("pickup_ok OR dropoff_ok").select("location_id", "pickup_ok", "dropoff_ok").collect()
    pickups = sorted(int(r.location_id) for r in rows if r.pickup_ok)
    dropoffs = sorted(int(r.location_id) for r in rows if r.dropoff_ok)
    return pickups, dropoffs


def trip_feature_columns(pickups: list[int], dropoffs: list[int]) -> list[str]:
    return (
        [f"pulocationid_{z}" for z in pickups]
        + [f"dolocationid_{z}" for z in dropoffs]
        + [f"hour_{h}" for h in HOURS]
        + [f"day_of_week_{d}" for d in WEEKDAYS]
    )


def daily_trip_features(curated: DataFrame, pickups: list[int], dropoffs: list[int]) -> DataFrame:
    """One row per date: trips per eligible pickup zone, dropoff zone, hour and weekday, and the total.

    Every listed column exists even when its count is 0.
    """
    aggs = (
        [F.count_if(F.col("pulocationid") == z).alias(f"pulocationid_{z}") for z in pickups]
        + [F.count_if(F.col("dolocationid") == z).alias(f"dolocationid_{z}") for z in dropoffs]
        + [F.count_if(F.col("hour") == h).alias(f"hour_{h}") for h in HOURS]
        + [F.count_if(F.col("day_of_week") == d).alias(f"day_of_week_{d}") for d in WEEKDAYS]
        + [F.sum("taxi_count").cast("bigint").alias("taxi_count")]
    )
    return curated.groupBy("date").agg(*aggs)


def level_text(c: Column) -> Column:
    """Category level as text: trimmed, lower-cased, numbers in plain decimal; NULL stays NULL."""
    return F.lower(F.trim(c.cast("string")))


def incident_vocabulary(curated_incidents: DataFrame, columns: tuple[str, ...] = IncidentRules().category_columns) -> DataFrame:
    """One row per indicator column: (column_name, level, feature_name).

    Built by unpivoting the category columns and taking distinct levels, which Spark aggregates
    partially on each partition before the shuffle. Names that coincide after lower-casing are
    one feature.
    """
    stacked = curated_incidents.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), level_text(F.col(c)).alias("level")) for c in columns])
        ).alias("kv")
    ).select("kv.column_name", "kv.level")
    levels = stacked.where(F.col("level").isNotNull()).distinct()
    named = levels.withColumn("feature_name", F.lower(F.concat(F.lit("shootings_"), F.col("column_name"), F.lit("_"), F.col("level"))))
    return named.groupBy("feature_name").agg(F.min("column_name").alias("column_name"), F.min("level").alias("level")).select(
        "column_name", "level", "feature_name"
    )


def vocabulary_list(vocab: DataFrame, columns: tuple[str, ...] = IncidentRules().category_columns) -> list[tuple[str, str, str]]:
    """The vocabulary on the driver, ordered by column and then level (numerically for numbers).

    This is bounded metadata (the number of category levels), checked against ``MAX_LEVELS``.
    """
    rows = vocab.limit(MAX_LEVELS + 1).collect()
    if len(rows) > MAX_LEVELS:
        raise ValueError(f"more than {MAX_LEVELS} category levels; these columns are not categories")
    order = {c: i for i, c in enumerate(columns)}

    def key(r):
        numeric = r.column_name in NUMERIC_CATEGORIES and r.level.lstrip("-").isdigit()
        return (order.get(r.column_name, len(order)), 0 if numeric else 1, int(r.level) if numeric else 0, r.level)

    return [(r.column_name, r.level, r.feature_name) for r in sorted(rows, key=key)]


TOTAL = "__day__"


def incident_level_counts(curated_incidents: DataFrame, columns: tuple[str, ...] = IncidentRules().category_columns) -> DataFrame:
    """One pass over curated incidents into a long table of counts per (date, column, level).

    Each incident row is unpivoted into one (column, level) pair per category column plus a
    ``__day__`` pair for the day's total; a single grouped aggregate (partial on every partition)
    counts them and carries the day's month and day (min, constant within a date) and their sums.
    The result has at most days x levels rows, so later steps work on this small table instead
    of re-reading the incidents.
    """
    pairs = [F.struct(F.lit(c).alias("column_name"), level_text(F.col(c)).alias("level")) for c in columns]
    pairs.append(F.struct(F.lit(TOTAL).alias("column_name"), F.lit(TOTAL).alias("level")))
    long = curated_incidents.select("occur_date", "month", "day", "shootings_count", F.explode(F.array(*pairs)).alias("kv"))
    return long.where(F.col("kv.level").isNotNull()).groupBy("occur_date", F.col("kv.column_name").alias("column_name"), F.col("kv.level").alias("level")).agg(
        F.sum("shootings_count").cast("bigint").alias("n"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("month").alias("month_min"),
        F.min("day").alias("day_min"),
        F.sum("month").alias("month_sum"),
        F.sum("day").alias("day_sum"),
    )


def vocabulary_from_counts(counts: DataFrame) -> DataFrame:
    """(column_name, level, feature_name) of a level-count table, as :func:`incident_vocabulary` gives."""
    levels = counts.where(F.col("column_name") != TOTAL).select("column_name", "level").distinct()
    named = levels.withColumn("feature_name", F.lower(F.concat(F.lit("shootings_"), F.col("column_name"), F.lit("_"), F.col("level"))))
    return named.groupBy("feature_name").agg(F.min("column_name").alias("column_name"), F.min("level").alias("level")).select(
        "column_name", "level", "feature_name"
    )


def daily_incident_features_from_counts(counts: DataFrame, vocabulary: list[tuple[str, str, str]], profile: str = CORRECTED) -> DataFrame:
    """Wide daily incident table from the long level counts: one row per date."""
    total = F.col("column_name") == TOTAL
    month = F.sum(F.when(total, F.col("month_sum"))) if profile == AS_CODED else F.min(F.when(total, F.col("month_min")))
    day = F.sum(F.when(total, F.col("day_sum"))) if profile == AS_CODED else F.min(F.when(total, F.col("day_min")))
    aggs = [
        month.cast("int").alias("month"),
        day.cast("int").alias("day"),
        F.sum(F.when(total, F.col("n"))).cast("bigint").alias("shootings_count"),
    ] + [
        F.coalesce(F.sum(F.when((F.col("column_name") == c) & (F.col("level") == lv), F.col("rows"))), F.lit(0)).cast("bigint").alias(name)
        for c, lv, name in vocabulary
    ]
    return counts.groupBy("occur_date").agg(*aggs)


def daily_incident_features(
    curated_incidents: DataFrame,
    vocabulary: list[tuple[str, str, str]],
    profile: str = CORRECTED,
) -> DataFrame:
    """One row per incident date: month, day, the day's incident count and one count per level.

    Under ``corrected`` the month and day are carried (they are constant within a date); under
    ``as_coded`` they are summed (the legacy behaviour).
    """
    carry = F.sum if profile == AS_CODED else F.min
    aggs = [
        carry("month").cast("int").alias("month"),
        carry("day").cast("int").alias("day"),
        F.sum("shootings_count").cast("bigint").alias("shootings_count"),
    ] + [F.count_if(level_text(F.col(c)) == F.lit(level)).alias(name) for c, level, name in vocabulary]
    return curated_incidents.groupBy("occur_date").agg(*aggs)


def daily_features(trip_days: DataFrame, incident_days: DataFrame) -> DataFrame:
    """Inner join of the two daily tables on the date; a date missing on either side disappears.

    Both inputs hold one row per calendar day, so the join is small whatever the trip volume.
    """
    joined = trip_days.join(incident_days, trip_days["date"] == incident_days["occur_date"], "inner")
    return joined.drop("occur_date")


def daily_counts(curated_trips: DataFrame, curated_incidents: DataFrame) -> DataFrame:
    """(date, taxi_count, shootings_count) on dates with both valid trips and hot-zone incidents."""
    trips = curated_trips.groupBy("date").agg(F.count("*").alias("taxi_count"))
    incidents = curated_incidents.groupBy(F.col("occur_date").alias("date")).agg(F.count("*").alias("shootings_count"))
    return trips.join(incidents, "date", "inner")


def feature_columns(df: DataFrame, include_trip_columns: bool = False) -> list[str]:
    """Model features of a daily feature table: month, day, shootings_count and every
    ``shootings_`` column, in table order; same-day trip-count columns only on request (they sum
    to the target and leak it)."""
    trip_like = ("pulocationid_", "dolocationid_", "hour_", "day_of_week_")
    out = []
    for c in df.columns:
        if c in ("date", "taxi_count"):
            continue
        if c in ("month", "day", "shootings_count") or c.startswith("shootings_"):
            out.append(c)
        elif include_trip_columns and c.startswith(trip_like):
            out.append(c)
    return out


def assemble_vector(df: DataFrame, names: list[str], label: str = "taxi_count") -> DataFrame:
    """Add an MLlib ``features`` vector of ``names`` and a double ``label``, for MLlib estimators."""
    from pyspark.ml.feature import VectorAssembler

    va = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep")
    return va.transform(df.withColumn("label", F.col(label).cast("double")))
