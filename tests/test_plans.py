"""Physical-plan checks: filters reach the scan, only needed columns are
read, no Python runs outside the ZIP reader, and nothing plans a Cartesian
product or an unpartitioned window over event-sized data."""

from __future__ import annotations

import re

import pytest

from starloom import jobs
from starloom.plans import loads


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOB_NAMES = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__]


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_and_no_cartesian_product(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_play_filter_is_pushed_into_the_scan(spark, data_dir):
    plan = _plan(jobs.plays_by_hour(spark, str(data_dir / "sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(page,NextSong\)", plan)


def test_scan_reads_only_the_needed_columns(spark, data_dir):
    plan = _plan(jobs.tweet_best_prediction(spark, str(data_dir / "sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("jpg_url" not in s and "p1:" not in s for s in schemas)


def test_windows_are_partitioned_except_over_small_summaries(spark, data_dir):
    root = str(data_dir / "sf0.001")
    for df in (jobs.user_level_changes(spark, root), jobs.fact_plays_lookup(spark, root)):
        plan = _plan(df)
        # The only single-partition exchange feeds windows over per-bucket counts.
        for m in re.finditer(r"Exchange SinglePartition", plan):
            assert "__n" in plan[m.start():m.start() + 400] or "__bucket" in plan[m.start():m.start() + 400]


def test_lake_fact_join_is_not_forced_into_a_broadcast(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.fact_plays_matched(spark, str(data_dir / "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan


def test_loads_module_exposes_the_star_jobs():
    for name in ("star_upsert_load", "star_warehouse_load", "star_lake_build", "star_hourly_refresh"):
        assert callable(getattr(loads, name))
