"""Connected components and long-run shares of a table of links."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.sources.tables import materialize, new_run_dir


def _stored(df: DataFrame) -> DataFrame:
    """The rows read back from files, whose size Spark knows.

    A checkpoint keeps the size estimated for its plan. With joins in every round that estimate gets
    so many digits that planning takes longer than the work.
    """
    path = new_run_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for all nodes of the links (a, b), which may be of any ordered type.

    Every round gives all nodes of a label the smallest label next to any of them, and then the one
    which that label gets itself. Whole groups so merge at once, and wide or winding components take
    few rounds. The labels of each round are stored under the shared work folder.
    """
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = _stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = _stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label")))
    while True:
        here = labels.select(F.col("node").alias("a"), F.col("label").alias("before"))
        there = labels.select(F.col("node").alias("b"), F.col("label").alias("near"))
        groups = materialize(both.join(there, "b").join(here, "a").groupBy("before").agg(F.least("before", F.min("near")).alias("next")))
        if groups.where(F.col("before") != F.col("next")).isEmpty():
            return labels.withColumnRenamed("label", "component")
        further = groups.select(F.col("before").alias("next"), F.col("next").alias("last"))
        moves = groups.join(further, "next").select(F.col("before").alias("label"), "last")
        labels = _stored(labels.join(moves, "label").select("node", F.col("last").alias("label")))


def long_run_shares(flows: DataFrame, restart: float = 0.15, max_places: int = 5000) -> DataFrame:
    """How much of its time a walker who follows the flows spends at each place.

    ``flows`` has origin, destination and n, one row per pair. From a place the walker goes on in
    proportion to n; with probability ``restart``, and always where nothing leads on, it goes to any
    place, each equally likely. The shares solve a linear system with a row per place, so the flows
    must be between few places, such as zones; more than ``max_places`` are an error.
    """

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        places = np.union1d(pdf["origin"], pdf["destination"])
        if len(places) > max_places:
            raise ValueError(f"flows between {len(places)} places; at most {max_places} can be ranked")
        onward = np.zeros((len(places), len(places)))
        np.add.at(onward, (np.searchsorted(places, pdf["origin"]), np.searchsorted(places, pdf["destination"])), pdf["n"])
        total = onward.sum(axis=1, keepdims=True)
        onward = np.where(total > 0, onward / np.maximum(total, 1), 1 / len(places))
        shares = np.linalg.solve(np.eye(len(places)) - (1 - restart) * onward.T, np.full(len(places), restart / len(places)))
        return pd.DataFrame({"location_id": places, "score": shares / shares.sum()})

    kept = flows.where(F.col("n") > 0).select(F.col("origin").cast("long"), F.col("destination").cast("long"), F.col("n").cast("double"))
    return kept.groupBy().applyInPandas(solve, "location_id long, score double")
