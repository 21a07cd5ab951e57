"""Keys of appended tables: what each run of the warehouse load reports."""

from __future__ import annotations

import uuid

import duckdb
import pytest

from starloom.plans import loads
from starloom.plans.sql import result_sql
from tests.compare import compare

DAY = 86_400_000


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_loads_report_their_keys(spark, data_dir, workdir, scale):
    # All files land on three days; every ninth has no landing time.
    arrivals = f"""SELECT source_file, CASE WHEN n % 9 > 0 THEN (18628 + n % 3) * {DAY} + n END AS landed_at
                   FROM (SELECT source_file, row_number() OVER (ORDER BY source_file) AS n
                         FROM '{data_dir}/{scale}/log_file_arrivals.parquet')"""
    for name, sql in {"log_file_arrivals": arrivals, "song_catalog": f"FROM '{data_dir}/{scale}/song_catalog.parquet'",
                      "listen_log": f"FROM '{data_dir}/{scale}/listen_log.parquet'"}.items():
        duckdb.sql(f"COPY ({sql}) TO '{workdir}/{name}.parquet'")
    problem = compare(loads.warehouse_append_keys(spark, workdir), workdir, result_sql("warehouse_append_keys"))
    assert problem is None, problem


def _report(spark, ns, run):
    rows = spark.table(f"{ns}.append_report").where(f"run = '{run}'").collect()
    return {r.table_name: (r.appended, r.keys, r.known_keys) for r in rows}
