"""Clusters, flows, neighbours, level changes and counts around events, against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.operators import clusters, events, graph, levels, spatial
from curbside.plans import jobs
from curbside.sources.tables import materialize
from tests.conftest import data_dir, odd_dir


def plain_clusters(points: list[tuple[str, float, float]], distance: float, min_points: int) -> dict:
    """Every pair compared; clusters grown one by one from their first core point."""
    points = sorted(points)
    close = {a: [b for b in points if (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2 <= distance**2] for a in points}
    core = [a for a in points if len(close[a]) >= min_points]
    cluster, n = {}, 0
    for a in core:
        if a not in cluster:
            n += 1
            waiting = [a]
            while waiting:
                b = waiting.pop()
                if b not in cluster:
                    cluster[b] = n
                    waiting += [c for c in close[b] if len(close[c]) >= min_points]
    of_core = dict(cluster)
    return {a: (a in of_core, of_core.get(a) or min((of_core[b] for b in close[a] if b in of_core), default=None)) for a in points}


@pytest.mark.parametrize("seed", range(3))
def test_clusters_equal_all_pairs(spark, seed):
    random = np.random.default_rng(seed)
    centres = random.uniform(-20_000, 20_000, (6, 2))
    points = {(str(i), *map(float, np.round(centres[i % 6] + random.normal(0, 900, 2)))) for i in range(120)}
    points |= {(f"r{i}", float(x), float(y)) for i, (x, y) in enumerate(random.uniform(-30_000, 30_000, (40, 2)))}
    points |= {(f"s{i}", 5.0, 50_000.0) for i in range(4)} | {("far", 5.0, 50_000.0 + 1320), ("chain", 5.0, 50_000.0 + 2640)}
    found = clusters.density_clusters(spark.createDataFrame(sorted(points), "id string, x double, y double").repartition(5), "id", 1320.0, 5)
    assert {(r.id, r.x, r.y): (r.is_core, r.cluster) for r in found.collect()} == plain_clusters(list(points), 1320.0, 5)


def test_clusters_of_crowded_places_equal_all_pairs(spark, monkeypatch):
    """Crowds with gaps of about the distance between them, compared in ever smaller parts."""
    random = np.random.default_rng(5)
    left = [(f"l{i}", float(x), float(y)) for i, (x, y) in enumerate(random.uniform((0, 0), (60, 300), (250, 2)))]
    right = [(f"r{i}", x + gap, y) for gap in (159.5, 330.0) for i, (_, x, y) in enumerate(left[:200])]
    monkeypatch.setattr(clusters, "FEW_PAIRS", 4)
    found = clusters.density_clusters(spark.createDataFrame(left + right, "id string, x double, y double").repartition(3), "id", 100.0, 5)
    assert {(r.id, r.x, r.y): (r.is_core, r.cluster) for r in found.collect()} == plain_clusters(left + right, 100.0, 5)


def test_crowded_clusters_store_no_pairs_of_places(spark, monkeypatch):
    """Every place is close to every other; the stored tables must grow with the places only."""
    stored = []

    def counting(df):
        stored.append((kept := materialize(df)).count())
        return kept

    monkeypatch.setattr(clusters, "materialize", counting)
    points = spark.range(1500).select(F.col("id").cast("string").alias("id"), (F.col("id") % 50).cast("double").alias("x"), F.floor(F.col("id") / 50).cast("double").alias("y"))
    assert clusters.density_clusters(points, "id", 1000.0, 5).where("is_core and cluster = 1").count() == 1500
    assert max(stored) <= 1500


def test_clusters_of_nothing(spark):
    assert clusters.density_clusters(spark.createDataFrame([], "id string, x double, y double"), "id", 1.0, 2).count() == 0


def test_incident_clusters_equal_all_pairs_on_the_study_data(spark):
    found = jobs.incident_clusters(spark, f"{data_dir()}/sf0.1").collect()
    points = [(r.incident_key, r.x, r.y) for r in found]
    x, y = (np.array([p[i] for p in points]) for i in (1, 2))
    close = [np.flatnonzero((x - a) ** 2 + (y - b) ** 2 <= 1320.0**2) for a, b in zip(x, y)]
    is_core = np.array([len(c) >= 5 for c in close])
    assert len(set(points)) == len(points) and [r.is_core for r in found] == list(is_core)
    for r, near in zip(found, close):
        around = {found[i].cluster for i in near if is_core[i]}
        assert around == {r.cluster} if r.is_core else r.cluster == min(around, default=None)
    firsts = {}
    for point, r in sorted(zip(points, found), key=lambda pair: pair[0]):
        if r.is_core:
            firsts.setdefault(r.cluster, point)
    assert list(firsts) == list(range(1, len(firsts) + 1))


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(0, 90) if i % 30 != 29] + [(200, 200), (201, 203), (203, 202), (202, 201), (None, 1)]
    found = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: i // 30 * 30 for i in range(90)} | {200: 200, 201: 201, 202: 201, 203: 201} | ({90: 60} if 90 in found else {})


def test_components_of_a_long_winding_chain_take_few_rounds(spark, monkeypatch):
    """Its nodes lie in no order, so that many small labels meet on the way."""
    stored = []
    monkeypatch.setattr(graph, "materialize", lambda df: stored.append(1) or materialize(df))
    chain = [int(i) for i in np.random.default_rng(8).permutation(600)]
    found = graph.connected_components(spark.createDataFrame(list(itertools.pairwise(chain)), "a long, b long")).collect()
    assert {r.node: r.component for r in found} == dict.fromkeys(range(600), 0)
    assert len(stored) <= 10


def test_long_run_shares_equal_a_long_walk(spark):
    random = np.random.default_rng(4)
    flows = [(int(a), int(b), int(random.integers(1, 50))) for a in range(12) for b in random.choice(20, 5, replace=False)]
    places = sorted({p for a, b, _ in flows for p in (a, b)})
    onward = {a: Counter() for a in places}
    for a, b, n in flows:
        onward[a][b] += n
    shares = dict.fromkeys(places, 1 / len(places))
    for _ in range(300):
        after = dict.fromkeys(places, 0.0)
        for a in places:
            total = sum(onward[a].values())
            for b in places:
                after[b] += shares[a] * (0.85 * onward[a][b] / total + 0.15 / len(places) if total else 1 / len(places))
        shares = after
    df = spark.createDataFrame(flows, "origin long, destination long, n long")
    found = {r.location_id: r.score for r in graph.long_run_shares(df).collect()}
    assert found.keys() == shares.keys() and all(math.isclose(found[p], shares[p], rel_tol=1e-9) for p in places)
    twice = {r.location_id: r.score for r in graph.long_run_shares(df.withColumn("n", F.col("n") * 2)).collect()}
    assert all(math.isclose(found[p], twice[p], rel_tol=1e-12) for p in places) and math.isclose(sum(found.values()), 1)
    assert graph.long_run_shares(df.where("false")).count() == 0
    with pytest.raises(Exception, match="at most 5"):
        graph.long_run_shares(df, max_places=5).collect()


def test_counts_around_events_equal_a_nested_loop(spark):
    random = np.random.default_rng(6)
    start = dt.datetime(2022, 3, 1)
    moment = lambda: start + dt.timedelta(minutes=int(random.integers(0, 60 * 24 * 40)))
    found = [(i, int(random.integers(1, 4)), moment()) for i in range(60)]
    trips = [(int(random.integers(1, 4)), moment()) for _ in range(6000)]
    # On the edges of the hour, and repeated.
    trips += [(place, at + dt.timedelta(seconds=s)) for _, place, at in found[:20] for s in (-3601, -3600, -1, 0, 0, 3599, 3600)]
    made = spark.createDataFrame(found, "id long, location_id long, occurred_at timestamp_ntz")
    counted = events.counts_around(made, spark.createDataFrame(trips, "location_id long, at timestamp_ntz"))
    assert "Cartesian" not in (plan := counted._jdf.queryExecution().toString()) and "NestedLoop" not in plan
    hour = dt.timedelta(hours=1)
    by_place = defaultdict(list)
    for place, at in trips:
        by_place[place].append(at)
    for r in counted.collect():
        near = lambda a: sum(a <= at < a + hour for at in by_place[r.location_id])
        usual = sum(near(r.occurred_at - dt.timedelta(days=d)) for d in (7, 14, 21, 28)) / 4
        assert (r.before, r.after, r.usual_after) == (near(r.occurred_at - hour), near(r.occurred_at), usual)
    assert counted.count() == 60


def test_neighbours_and_correlation_on_a_grid(spark):
    """Four by four squares; values rise from one side to the other."""
    corners = [(4 * i + j + 1, x, y) for i in range(4) for j in range(4) for x in (i, i + 1) for y in (j, j + 1)] + [(99, 50.0, 50.0)]
    touching = spatial.touching_zones(spark.createDataFrame([(z, 0, k, float(x), float(y)) for k, (z, x, y) in enumerate(corners)], "location_id long, ring int, seq int, x double, y double"))
    counts = [("pickup", z, z * z) for z in range(2, 17)] + [("pickup", 99, 1000)]
    found = {(r.role, r.location_id): r for r in spatial.neighbour_correlation(spark.createDataFrame(counts, "role string, location_id long, n long"), touching, ("pickup", "incident")).collect()}
    assert len(found) == 32
    n = {z: z * z if z > 1 else 0 for z in range(1, 17)}
    near = {z: [o for o in n if o != z and abs((o - 1) // 4 - (z - 1) // 4) <= 1 and abs((o - 1) % 4 - (z - 1) % 4) <= 1] for z in n}
    values = np.array(list(n.values()))
    score = {z: (n[z] - values.mean()) / values.std() for z in n}
    local = {z: score[z] * np.mean([score[o] for o in near[z]]) for z in n}
    for z in n:
        r = found["pickup", z]
        assert (r.n, r.neighbours) == (n[z], len(near[z])) and math.isclose(r.neighbour_mean, np.mean([n[o] for o in near[z]]))
        assert math.isclose(r.local_i, local[z]) and math.isclose(r.moran_i, np.mean(list(local.values())))
        assert found["incident", z].n == 0 and found["incident", z].local_i is None and found["incident", z].moran_i is None


def plain_split(values: list[int]) -> list[int]:
    """Every possible split, by its rule for ties."""
    m = len(values)
    price = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (m - 1) * math.log(m)
    tried = []
    for runs in range(1, m + 1):
        for inner in itertools.combinations(range(1, m), runs - 1):
            starts = [0, *inner]
            parts = [values[a:b] for a, b in zip(starts, [*inner, m])]
            tried.append((sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + price * runs, runs, starts))
    least = min(cost for cost, *_ in tried)
    return min((runs, starts) for cost, runs, starts in tried if cost <= least + 1e-9 * max(least, 1e-9))[1]


def test_best_split_equals_all_splits():
    random = np.random.default_rng(7)
    for _ in range(150):
        m = int(random.integers(2, 10))
        values = np.repeat(random.integers(0, 40, m), random.integers(1, 5, m))[:m] + random.integers(0, 3, m)
        assert levels.best_split(values) == plain_split(values.tolist())
    assert levels.best_split(np.array([5] * 30)) == [0]
    planted = np.concatenate((np.full(40, 20), np.full(30, 60), np.full(34, 35))) + random.integers(-2, 3, 104)
    assert levels.best_split(planted) == [0, 40, 70]


def test_effect_of_marked_days(spark):
    random = np.random.default_rng(8)
    days, marked = 210, set(range(3, 210, 23))
    rows = [(zone, dt.date(2022, 1, 3) + dt.timedelta(days=d), int(random.integers(5, 15)) + (20 if zone == 1 and d in marked else 0), zone < 3 and d in marked) for zone in (1, 2, 3) for d in range(days)]
    found = {r.location_id: r for r in levels.marked_day_effect(spark.createDataFrame(rows, "location_id long, date date, trips long, marked boolean")).collect()}
    assert found.keys() == {1, 2} and found[1].p_higher == 7 / days and found[2].p_higher > 0.02
    trips = [r[2] for r in rows if r[0] == 2]
    sums = [sum(trips[(d + move) % days] for d in marked) for move in range(0, days, 7)]
    assert found[2].p_higher == np.mean([s >= sums[0] for s in sums]) and found[2].p_lower == np.mean([s <= sums[0] for s in sums])
    assert math.isclose(found[2].mean_incident, sums[0] / len(marked)) and math.isclose(found[2].mean_other, (sum(trips) - sums[0]) / (days - len(marked)))


def test_change_points_cover_all_weeks(spark, sf001):
    found = defaultdict(list)
    for r in jobs.demand_change_points(spark, sf001).orderBy("location_id", "segment").collect():
        found[r.location_id].append(r)
    assert found.keys() == {r.location_id for r in jobs.eligible_zones(spark, sf001).where("pickup_ok").collect()}
    for runs in found.values():
        assert [r.segment for r in runs] == list(range(1, len(runs) + 1)) and len({runs[0].start_date, dt.date(2022, 1, 3)}) == 1
        assert all(r.end_date - r.start_date == dt.timedelta(days=7 * r.weeks - 1) for r in runs)
        assert all(b.start_date - a.end_date == dt.timedelta(days=1) for a, b in zip(runs, runs[1:]))


@pytest.mark.parametrize("job", ["incident_clusters", "trips_after_incidents", "zone_flow_rank", "zone_spatial_correlation", "demand_change_points", "incident_effect_test"])
def test_jobs_run_on_odd_tables(spark, job):
    if odd_dir() is None:
        pytest.skip("no odd dataset")
    assert getattr(jobs, job)(spark, odd_dir()).count() >= 0
