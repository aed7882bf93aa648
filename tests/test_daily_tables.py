"""The daily incident and joined tables against DuckDB SQL built from DuckDB's own level vocabulary."""

from __future__ import annotations

import pytest

from curbside.plans import jobs
from curbside.plans.oracles import CURATED_INCIDENTS_SQL, DAILY_TRIP_FEATURES_SQL, INCIDENT_LEVEL_VOCABULARY_SQL
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck, odd_dir

COLUMNS = ["jurisdiction_code", "statistical_murder_flag", "vic_age_group", "vic_sex", "vic_race", "hour", "taxi_location_id"]


def _expected_sql(con) -> tuple[str, list[str]]:
    vocab = con.sql(INCIDENT_LEVEL_VOCABULARY_SQL).fetchall()

    def order(row):
        column, level, _ = row
        numeric = column in ("hour", "taxi_location_id") and level.lstrip("-").isdigit()
        return (COLUMNS.index(column), 0 if numeric else 1, int(level) if numeric else 0, level)

    vocab = sorted(vocab, key=order)
    level = {c: f"lower(trim(CAST({c} AS VARCHAR)))" for c in COLUMNS}
    counts = ", ".join(f"CAST(count(*) FILTER (WHERE {level[c]} = '{lv}') AS BIGINT) AS \"{name}\"" for c, lv, name in vocab)
    sql = (
        "SELECT occur_date, CAST(min(month) AS INTEGER) AS month, CAST(min(day) AS INTEGER) AS day, "
        f"CAST(sum(shootings_count) AS BIGINT) AS shootings_count{', ' + counts if counts else ''} "
        f"FROM ({CURATED_INCIDENTS_SQL}) GROUP BY occur_date"
    )
    return sql, [name for _, _, name in vocab]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_daily_incident_and_joined_tables(spark, which):
    root = f"{data_dir()}/sf0.01" if which == "sf0.01" else odd_dir()
    if root is None:
        pytest.skip("no odd dataset")
    con = duck(root)
    incident_sql, _ = _expected_sql(con)
    assert_same_rows(jobs.daily_incident_features(spark, root).toPandas(), con.sql(incident_sql).df())
    joined_sql = f"SELECT t.*, i.* EXCLUDE (occur_date) FROM ({DAILY_TRIP_FEATURES_SQL}) t JOIN ({incident_sql}) i ON t.date = i.occur_date"
    assert_same_rows(jobs.daily_features(spark, root).toPandas(), con.sql(joined_sql).df())
