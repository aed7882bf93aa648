"""Connected components of a link table, each named by its smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.common import cut_lineage


def _star(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node among them and itself.

    With ``only_smaller`` the smaller neighbours (and the node) move, else the larger ones.
    """
    if only_smaller:
        sided = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    else:
        sided = links.select("a", "b").unionAll(links.select("b", "a")).toDF("node", "near")
    lowest = sided.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("low"))
    joined = sided.join(lowest, "node")
    if only_smaller:
        moved = joined.select(F.col("near").alias("a"), F.col("low").alias("b")).unionAll(lowest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    else:
        moved = joined.where(F.col("near") > F.col("node")).select(F.col("near").alias("a"), F.col("low").alias("b"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node it can reach) for every node in ``links`` (a, b).

    Alternating large and small stars pull every component into one star around its smallest
    node in a number of rounds that grows with the logarithm of its width. The links stay in
    tables; only a checksum per round reaches the driver.
    """
    current = cut_lineage(links.select("a", "b").where(F.col("a") != F.col("b")).distinct())
    seen = None
    while True:
        current = cut_lineage(_star(_star(current, only_smaller=False), only_smaller=True))
        state = tuple(current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
        if state == seen or state[0] == 0:
            break
        seen = state
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionAll(members.select("component", "component").distinct())
