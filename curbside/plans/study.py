"""One study run over a dataset folder: every stage as a lazily built DataFrame.

Stages are Python properties that build (not execute) Spark plans, so a job that needs only
the curated trips never plans the incident side, and each job runs as one optimised plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from curbside.config import AS_CODED, Study
from curbside.operators.zones import polygon_centroids, zone_flags
from curbside.plans import curate, features, standardize
from curbside.sources import tables
from curbside.sources.scans import scan_monthly


class StudyRun:
    def __init__(self, spark: SparkSession, root: str, study: Study = Study()):
        self.spark = spark
        self.root = root
        self.study = study

    # Raw inputs -----------------------------------------------------------------------------
    @cached_property
    def raw_trips(self) -> DataFrame:
        return tables.read_table(self.spark, self.root, tables.TRIPS)

    @cached_property
    def raw_incidents(self) -> DataFrame:
        return tables.read_table(self.spark, self.root, tables.INCIDENTS)

    @cached_property
    def zones(self) -> DataFrame:
        return tables.read_table(self.spark, self.root, tables.ZONES)

    @cached_property
    def vertices(self) -> DataFrame:
        return tables.read_table(self.spark, self.root, tables.VERTICES)

    # Standard tables --------------------------------------------------------------------------
    @cached_property
    def std_trips(self) -> DataFrame:
        raw = self.raw_trips
        if self.study.profile == AS_CODED:
            y0, y1, n = self.study.trips.as_coded_months
            raw = scan_monthly(raw, y0, y1, n)
        return standardize.standardize_trips(raw)

    @cached_property
    def std_incidents(self) -> DataFrame:
        return standardize.standardize_incidents(self.raw_incidents, self.study.incidents)

    # Zones ------------------------------------------------------------------------------------
    @cached_property
    def flags(self) -> DataFrame:
        return zone_flags(self.zones, self.study.hot_zones)

    @cached_property
    def centroids(self) -> DataFrame:
        return polygon_centroids(self.vertices)

    @cached_property
    def eligible(self) -> tuple[list[int], list[int]]:
        return features.eligible_ids(self.flags)

    # Curated facts ----------------------------------------------------------------------------
    @cached_property
    def curated_trips(self) -> DataFrame:
        return curate.curate_trips(self.std_trips, self.flags, self.study.trips, self.study.profile)

    @cached_property
    def curated_incidents(self) -> DataFrame:
        return curate.curate_incidents(self.std_incidents, self.centroids, self.flags, self.study.incidents)

    @cached_property
    def cleaned_incidents(self) -> DataFrame:
        """Curated incidents of every zone (no hot-zone filter)."""
        return curate.curate_incidents(self.std_incidents, self.centroids, None, self.study.incidents)

    # Daily tables -----------------------------------------------------------------------------
    @cached_property
    def trip_days(self) -> DataFrame:
        pickups, dropoffs = self.eligible
        return features.daily_trip_features(self.curated_trips, pickups, dropoffs)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return features.incident_vocabulary(self.curated_incidents, self.study.incidents.category_columns)

    @cached_property
    def level_counts(self) -> DataFrame:
        """Incident counts per (date, column, level): one pass over the incidents, then
        checkpointed, since both the vocabulary and the daily table read it (days x levels rows)."""
        from curbside.plans.models import materialize

        return materialize(features.incident_level_counts(self.curated_incidents, self.study.incidents.category_columns))

    @cached_property
    def incident_days(self) -> DataFrame:
        counts = self.level_counts
        vocab = features.vocabulary_list(features.vocabulary_from_counts(counts), self.study.incidents.category_columns)
        return features.daily_incident_features_from_counts(counts, vocab, self.study.profile)

    @cached_property
    def daily(self) -> DataFrame:
        return features.daily_features(self.trip_days, self.incident_days)
