"""Each job against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from curbside.plans import jobs
from curbside.plans.oracles import ORACLE_SQL
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck, odd_dir

# Floats that pass through trigonometry or long sums agree to a relative tolerance.
TOLERANCE = {"zone_centroids": 1e-7, "join_zone_lookup": 1e-7, "reproject_incidents": 1e-8}


def _check(spark, root: str, name: str) -> None:
    got = getattr(jobs, name)(spark, root).toPandas()
    want = duck(root).sql(ORACLE_SQL[name]).df()
    assert_same_rows(got, want, TOLERANCE.get(name, 1e-9))


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_oracle_sf001(spark, name):
    _check(spark, f"{data_dir()}/sf0.01", name)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_oracle_odd(spark, name):
    root = odd_dir()
    if root is None:
        pytest.skip("no odd dataset")
    _check(spark, root, name)
