"""Physical-plan checks: pushdown, pruning, shuffle counts and where Python runs."""

from __future__ import annotations

import contextlib
import io

from curbside.plans import jobs
from tests.conftest import data_dir


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def shuffles(p: str) -> int:
    """Shuffle exchanges in the plan tree (broadcasts excluded)."""
    tree = p.split("\n\n")[0]
    return sum(1 for line in tree.splitlines() if "Exchange (" in line and "BroadcastExchange" not in line)


def test_curation_is_one_narrow_stage_with_pushdown(spark):
    p = plan(jobs.curate_trips(spark, f"{data_dir()}/sf0.01"))
    assert shuffles(p) == 0
    assert "Python" not in p and "ArrowEval" not in p
    assert "BroadcastHashJoin" in p
    assert "GreaterThanOrEqual(lpep_pickup_datetime" in p and "LessThan(lpep_pickup_datetime" in p
    # Columns the rules never read stay in the file.
    assert "congestion_surcharge" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_daily_trip_table_shuffles_once(spark):
    p = plan(jobs.daily_trip_features(spark, f"{data_dir()}/sf0.01"))
    assert shuffles(p) == 1
    # A partial aggregate before the shuffle and a final one after it.
    assert p.split("\n\n")[0].count("HashAggregate") == 2


def test_schema_scan_reads_only_listed_columns(spark):
    p = plan(jobs.scan_trips_with_schema(spark, f"{data_dir()}/sf0.01"))
    read = p.split("ReadSchema:")[1].split("\n")[0]
    assert "source_file" not in read and "VendorID" in read


def test_zone_counts_aggregate_before_shuffle(spark):
    p = plan(jobs.zone_counts(spark, f"{data_dir()}/sf0.01"))
    # Partial aggregation on each side of the shuffle keeps a hot zone from moving raw rows.
    assert p.count("HashAggregate") >= 2
