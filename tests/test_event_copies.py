"""Events are told apart by a digest of their row, so reports hold and shuffle short rows."""

import math
import re

import pytest

from starloom.plans import activity
from starloom.plans.staging import distinct_events
from starloom.sources.schemas import LOG_COLUMNS, LOG_SCHEMA

EVENT = {"page": "NextSong", "userId": "7", "level": "paid", "ts": 1_600_000_000_000, "sessionId": 1,
         "itemInSession": 0, "song": "A", "artist": "B", "length": 1.5, "userAgent": "agent"}


def log_of(spark, *changes):
    rows = [tuple((EVENT | change).get(c) for c in LOG_COLUMNS) + (change.get("file", "a.json"),) for change in changes]
    names = [*LOG_COLUMNS, "source_file"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOG_SCHEMA.fields if f.name in LOG_COLUMNS)
    return spark.createDataFrame(rows, f"{schema}, source_file string").select(*names)


def test_only_rows_equal_in_every_column_are_copies(spark):
    log = log_of(spark, {}, {"file": "b.json"}, {"artist": None}, {"artist": ""}, {"length": math.nan},
                 {"length": math.nan}, {"length": 0.0}, {"length": -0.0})
    assert distinct_events(log, "page").count() == 5
    assert distinct_events(log).count() == 5


@pytest.mark.parametrize("report", [
    activity.plays_by_hour, activity.weekday_plays, activity.top_listeners, activity.paid_share_by_hour,
    activity.page_counts_by_level, activity.session_summary, activity.duplicate_events])
def test_reports_do_not_shuffle_whole_rows(spark, report):
    plan = report(log_of(spark, {}, {}))._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert keys and not any("userAgent" in key for key in keys)
