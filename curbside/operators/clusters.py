"""Density clusters of points in the plane."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.graph import connected_components
from curbside.sources.tables import materialize

# Two parts of squares with at most so many pairs of places between them are compared place by place.
FEW_PAIRS = 1000


def density_clusters(points: DataFrame, key: str, distance: float, min_points: int) -> DataFrame:
    """Add is_core and cluster to ``points`` (distinct rows of ``key``, x and y).

    A core point has at least ``min_points`` points within ``distance``, itself included. Core points
    within that distance of each other share a cluster, and so do chains of them. Any other point
    near core points joins the lowest-numbered cluster among theirs; the rest have none. Clusters are
    numbered from 1 in the order of their first core point by key, x and y.

    Points at the same place are compared once, with their number as weight. The places are dealt into
    squares so small that all places of a square are close to each other. A square with ``min_points``
    points so has only core points, all of one cluster; only places of emptier squares are compared
    with every place around them. Work and storage grow with the places, not with the pairs of them.
    """
    side = 0.7 * distance
    place = F.struct(F.col(key).alias("key"), "x", "y")
    places = materialize(points.groupBy("x", "y").agg(F.count("*").alias("n"), F.min(place).alias("first")).withColumn("square", _square(side)))
    places = materialize(places.join(places.groupBy("square").agg((F.sum("n") >= min_points).alias("crowded")), "square"))
    sparse = places.where(~F.col("crowded"))
    counts = _close(sparse, places, "n", distance).groupBy("x", "y").agg(F.sum("n").alias("close"))
    core = materialize(places.join(counts, ["x", "y"], "left").where(F.col("crowded") | (F.col("close") >= min_points)).select("x", "y", "first", "square"))

    squares = core.groupBy("square").agg(F.min("first").alias("first"))
    alone = squares.select(F.col("square").alias("a"), F.col("square").alias("b"))
    components = connected_components(_linked_squares(core, side, distance).unionByName(alone)).withColumnRenamed("node", "square")
    # One row per cluster, however many points it has.
    firsts = squares.join(components, "square").groupBy("component").agg(F.min("first").alias("first"))
    numbers = firsts.select("component", F.row_number().over(Window.orderBy("first")).cast("long").alias("cluster"))
    of_core = materialize(core.join(components.join(numbers, "component"), "square").select("x", "y", "square", "cluster"))
    beside = _close(sparse.join(of_core, ["x", "y"], "left_anti"), of_core, "cluster", distance).groupBy("x", "y").agg(F.min("cluster").alias("cluster"))
    found = of_core.select("x", "y", "cluster", F.lit(True).alias("core_place")).unionByName(beside.withColumn("core_place", F.lit(False)))
    return points.join(found, ["x", "y"], "left").select(*points.columns, F.coalesce("core_place", F.lit(False)).alias("is_core"), "cluster")


def _square(side: float) -> Column:
    return F.struct(F.floor(F.col("x") / side).alias("column"), F.floor(F.col("y") / side).alias("row"))


def _moved(square: str, steps: list[tuple[int, int]]) -> Column:
    """One row for each step, with the square that many columns and rows away."""
    return F.explode(F.array(*[F.struct((F.col(square)["column"] + i).alias("column"), (F.col(square)["row"] + j).alias("row")) for i, j in steps]))


def _apart(a: str, b: str) -> Column:
    """Square of the distance between two places."""
    return (F.col(a)["x"] - F.col(b)["x"]) ** 2 + (F.col(a)["y"] - F.col(b)["y"]) ** 2


def _close(places: DataFrame, others: DataFrame, value: str, distance: float) -> DataFrame:
    """x and y of ``places`` with the ``value`` of each of the ``others`` close to them."""
    around = places.select(F.struct("x", "y").alias("p"), _moved("square", [(i, j) for i in range(-2, 3) for j in range(-2, 3)]).alias("square"))
    near = around.join(others.select(F.struct("x", "y").alias("q"), "square", value), "square").where(_apart("p", "q") <= distance**2)
    return near.select("p.x", "p.y", value)


def _linked_squares(core: DataFrame, side: float, distance: float) -> DataFrame:
    """Pairs (a, b) of different squares with core places close to each other.

    The boxes around the places of two squares show whether they are out of reach, and one place of
    each often shows that they are linked. Pairs that stay open are compared place by place if that
    takes few comparisons; otherwise their quarters are looked at in the same way, and so on.
    """

    def boxes(name: str, side: float) -> DataFrame:
        box = F.struct(F.count("*").alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("x", "y")], F.min(F.struct("x", "y")).alias("one"))
        return core.groupBy(_square(side).alias(name), _square(2 * side).alias(f"{name}_whole")).agg(box.alias(f"{name}_box"))

    def places(name: str) -> DataFrame:
        return core.select(_square(side).alias(name), F.struct("x", "y").alias(f"{name}_place"))

    def gap(axis: str) -> Column:
        low, high = f"min_{axis}", f"max_{axis}"
        return F.greatest(F.col("p_box")[low] - F.col("q_box")[high], F.col("q_box")[low] - F.col("p_box")[high], F.lit(0.0))

    onward = [(i, j) for i in range(3) for j in range(-2, 3) if (i, j) > (0, 0)]
    pairs = boxes("p", side).withColumn("q", _moved("p", onward)).join(boxes("q", side), "q").withColumns({"a": F.col("p"), "b": F.col("q")})
    linked = None
    while True:
        in_reach = pairs.where(gap("x") ** 2 + gap("y") ** 2 <= distance**2)
        pairs = materialize(in_reach.select("a", "b", "p", "q", (_apart("p_box.one", "q_box.one") <= distance**2).alias("met"), (F.col("p_box.n") * F.col("q_box.n") <= FEW_PAIRS).alias("few")))
        met = pairs.where("met").select("a", "b").distinct()
        still_open = pairs.join(met, ["a", "b"], "left_anti")
        compared = still_open.where("few").join(places("p"), "p").join(places("q"), "q").where(_apart("p_place", "q_place") <= distance**2)
        found = materialize(met.unionByName(compared.select("a", "b").distinct()))
        linked = found if linked is None else linked.unionByName(found)
        still_open = materialize(still_open.where("not few").join(found, ["a", "b"], "left_anti").select("a", "b", F.col("p").alias("p_whole"), F.col("q").alias("q_whole")))
        if still_open.isEmpty():
            return linked
        side /= 2
        pairs = still_open.join(boxes("p", side), "p_whole").join(boxes("q", side), "q_whole")
