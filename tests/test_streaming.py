"""Streams equal their batch forms, also across restarts and replays."""

from __future__ import annotations

import json
import os

from starloom.plans import star
from starloom.plans.staging import stage_events
from starloom.sources.schemas import LOG_COLUMNS
from tests.rows import log_rows, play, song

DAY = 1543622400000


def _events():
    rows = []
    for i in range(60):
        user = str(i % 4)
        rows.append(play(DAY + i * 3_600_000 // 5, user, "T" if i % 3 else "U", "Art", 1.0 + (i % 2) * 0.5,
                         sessionId=i // 10, itemInSession=i % 10, firstName=f"F{user}", lastName=f"L{i // 30}",
                         level="paid" if i > 40 else "free"))
    return rows


def _write_files(folder, rows, name):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.json", "w") as f:
        for r in rows:
            f.write(json.dumps({k: r.get(k) for k in LOG_COLUMNS if r.get(k) is not None}) + "\n")


def test_user_merge_breaks_ties_like_the_batch_rule(spark):
    from starloom.streaming.user_state import merge_user_state
    # The same last event delivered twice with different levels, in two batches.
    a = [play(DAY, "9", "T", "Art", 1.0, level="paid", firstName=None)]
    b = [play(DAY, "9", "T", "Art", 1.0, level="free", firstName="Zoe")]
    batch_rule = star.dim_users_current(stage_events(log_rows(spark, *(a + b)))).collect()
    for first, second in ((a, b), (b, a)):
        state = merge_user_state(None, star.users_first_last(star.plays(stage_events(log_rows(spark, *first)))))
        state = merge_user_state(state, star.users_first_last(star.plays(stage_events(log_rows(spark, *second)))))
        assert [tuple(r) for r in state.select(*star.USER_COLUMNS).collect()] == [tuple(r) for r in batch_rule]
    assert batch_rule[0].level == "free" and batch_rule[0].first_name == "Zoe"
