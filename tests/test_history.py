"""Listener history, run history and the ranges they are computed in."""

from __future__ import annotations

import random

from starloom.plans import history
from tests.rows import log_rows, play

DAY = 1_609_459_200_000


def _scan(rows: list[dict]) -> list[tuple]:
    """The periods of all listeners by one pass over their plays in order."""
    def low(v):
        return (v is not None, v)

    names = ("firstName", "lastName", "gender", "level")
    seen = {(int(r["userId"]), r["ts"], r["sessionId"], r["itemInSession"], *[r.get(n) for n in names]) for r in rows}
    out: list[list] = []
    for user, ts, _, _, *state in sorted(seen, key=lambda r: tuple(map(low, r))):
        known = out and out[-1][0] == user
        if known and out[-1][2] == state:
            continue
        if known:
            out[-1][4] = ts
        out.append([user, out[-1][1] + 1 if known else 1, state, ts, None])
    return sorted((u, v, *s, a, b) for u, v, s, a, b in out)


def test_history_of_a_dominant_listener_equals_a_sequential_scan(spark):
    rng = random.Random(2)
    rows = [play(DAY + 1000 * rng.randint(0, 900), "7" if rng.random() < 0.8 else str(rng.randint(8, 12)), "T", "Art", 1.0,
                 sessionId=rng.randint(1, 2), itemInSession=rng.randint(0, 3), firstName=rng.choice(["Al", "Al", "Al", None]),
                 lastName="Li", level=rng.choice(["free", "free", "free", "paid"])) for _ in range(1500)]
    log = log_rows(spark, *rows, *rows[:200])
    for partitions in (1, 7):
        got = history.dim_users_history(log, partitions).collect()
        ms = [(r.user_id, r.version, r.first_name, r.last_name, r.gender, r.level,
               *[v and round(v.timestamp() * 1000) for v in (r.valid_from, r.valid_to)]) for r in got]
        # Timestamps come back in the local time zone of Python, which is UTC in Spark.
        assert sorted(ms, key=lambda r: r[:2]) == sorted(_scan(rows), key=lambda r: r[:2])
    assert history.dim_users_history(log.where("ts < 0")).count() == 0


def test_a_late_file_belongs_to_the_run_after_it_landed(spark):
    hour = history.HOUR_MS
    rows = [play(DAY, "1", "T", "Art", 1.0, source_file="day1"), play(DAY, "2", "T", "Art", 1.0, source_file="day1"),
            play(DAY + 24 * hour, "2", "T", "Art", 1.0, source_file="day2"),
            play(DAY + 24 * hour, "3", "T", "Art", 1.0, source_file="day2"),
            play(DAY + 24 * hour, "9", "T", "Art", 1.0, source_file="never landed")]
    # The first day's file lands last; a file without rows lands exactly at the start of a run.
    landed = spark.createDataFrame([("day1", 50 * hour + 1), ("day2", 26 * hour - 5), ("empty", 26 * hour)],
                                   "source_file string, landed_at long")
    got = sorted(tuple(r)[1:] for r in history.run_history(log_rows(spark, *rows), landed).orderBy("run_at").collect())
    assert got == [(1, 2, 2, 1, 4, 3), (2, 2, 2, 2, 2, 2)]
