"""Every report with a fixed answer equals its result SQL run in DuckDB
over the same tables, on the regular tables and on the odd ones (nulls,
repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from starloom import jobs
from starloom.plans import loads, lookups
from starloom.plans.sql import available, result_sql
from tests.compare import compare

# Jobs compared with the SQL of the same name.
SAME_NAME = [n for n in available() if hasattr(jobs, n)]

# Loads whose returned fact equals another query's SQL.
LOADS = {
    "star_upsert_load": "fact_plays_lookup",
    "star_lake_build": "fact_plays_matched",
    "star_hourly_refresh": "fact_plays_hashed",
    "star_row_counts": "star_row_counts",
    "star_null_key_checks": "star_null_key_checks",
    "star_constraint_violations": "star_constraint_violations",
    "jdbc_star_export": "star_row_counts",
}

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", SAME_NAME)
def test_job_matches_result_sql(spark, data_dir, scale, name):
    root = str(data_dir / scale)
    problem = compare(getattr(jobs, name)(spark, root), root, result_sql(name))
    assert problem is None, problem


def test_every_sql_file_expands():
    names = available()
    for name in names:
        sql = result_sql(name)
        assert not [n for n in names if "{" + n + "}" in sql], name


@pytest.mark.parametrize("scale", SCALES)
def test_lookup_answers_match_result_sql(spark, data_dir, scale):
    root = str(data_dir / scale)
    problem = compare(lookups.lookup_answers(spark, root), root, result_sql("lookup_answers"))
    assert problem is None, problem
