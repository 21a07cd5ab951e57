"""Keyed merges and sequence operators against brute-force versions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starloom.operators.merge import (
    insert_ignore,
    upsert_columns,
    pick_per_key,
    position_in_key,
    surrogate_id,
    upsert_rows,
    value_changes,
    value_changes_split,
)


def test_insert_ignore_keeps_first_writes(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("b", 9, 1), ("c", 5, 2), ("c", 4, 1)], "k string, v int, o int")
    out = insert_ignore(target, batch.select("k", "v", "o"), ["k"], ["o"])
    assert sorted(map(tuple, out.collect())) == [("a", 1), ("b", 2), ("c", 4)]


def test_upsert_rows_last_write_wins_and_replay_changes_nothing(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("b", 7, 1), ("b", 8, 2), ("d", 3, 1)], "k string, v int, o int")
    once = upsert_rows(target, batch.select("k", "v", "o"), ["k"], ["o"])
    twice = upsert_rows(once, batch.select("k", "v", "o"), ["k"], ["o"])
    assert sorted(map(tuple, once.collect())) == [("a", 1), ("b", 8), ("d", 3)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_pick_per_key_with_a_hot_key_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [("hot" if rng.random() < 0.4 else f"k{rng.randint(0, 20)}", rng.randint(0, 50), rng.random())
            for _ in range(2000)]
    df = spark.createDataFrame(rows, "k string, o int, v double").repartition(5)
    got = {r.k: (r.o, r.v) for r in pick_per_key(df, ["k"], ["o"], last=True).collect()}
    want = {}
    for k, o, v in rows:
        if k not in want or (o, v) > want[k]:
            want[k] = (o, v)
    assert got == want


def test_surrogate_id_splits_a_hot_leading_value_and_numbers_without_gaps(spark):
    rows = [(5, i) for i in range(300)] + [(i, i) for i in range(100)]
    df = spark.createDataFrame(rows, "t long, i long").repartition(4)
    out = surrogate_id(df, ["t", "i"], 1, name="id", partitions=8)
    got = sorted((r.id, r.t, r.i) for r in out.collect())
    assert [g[0] for g in got] == list(range(1, 401))
    assert [g[1:] for g in got] == sorted(rows)


def test_surrogate_id_spreads_copies_over_partitions(spark):
    rows = [(7, 7)] * 400 + [(1, 1), (9, 9)]
    df = spark.createDataFrame(rows, "t long, i long")
    out = surrogate_id(df, ["t", "i"], 1, name="id", partitions=8).collect()
    assert sorted(r.id for r in out) == list(range(1, 403))
    by_id = {r.id: r.t for r in out}
    assert by_id[1] == 1 and by_id[402] == 9 and {by_id[i] for i in range(2, 402)} == {7}


def test_rows_without_ties_are_numbered_over_one_checkpoint(spark, monkeypatch):
    stored = []
    frames = type(spark.range(1))
    checkpoint = frames.checkpoint
    monkeypatch.setattr(frames, "checkpoint", lambda df, eager=True: stored.append(1) or checkpoint(df, eager))
    rows = [(5, i) for i in range(300)] + [(None, None), (5, None)]
    out = surrogate_id(spark.createDataFrame(rows, "t long, i long").repartition(4), ["t", "i"], 0, partitions=8, ties=False)
    first = sorted(rows, key=lambda r: [(v is not None, v or 0) for v in r])
    assert [(r.t, r.i) for r in sorted(out.collect(), key=lambda r: r.id)] == first
    assert len(stored) == 1


def test_positions_in_a_hot_key_come_from_many_partitions(spark):
    rows = [("hot", i) for i in range(600)] + [(f"k{i % 7}", i) for i in range(100)] + [(None, 1)]
    df = spark.createDataFrame(rows, "k string, i long").repartition(4)
    got = {(r.k, r.i): r.position for r in position_in_key(df, ["k"], ["i"]).collect()}
    assert got == {(k, i): sum(a == k and b <= i for a, b in rows) for k, i in rows if k}
    assert position_in_key(df.where("i < 0"), ["k"], ["i"]).count() == 0


def test_surrogate_id_numbers_in_order_without_gaps(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 10_000), i) for i in range(500)]
    df = spark.createDataFrame(rows, "t long, i long")
    out = surrogate_id(df, ["t", "i"], 10, name="id").collect()
    by_id = sorted((r.id, r.t, r.i) for r in out)
    assert [x[0] for x in by_id] == list(range(10, 510))
    assert [x[1:] for x in by_id] == sorted((t, i) for t, i in rows)


def test_value_changes_across_bucket_edges_match_a_sequential_scan(spark):
    rng = random.Random(11)
    rows = []
    for user in range(4):
        t = 0
        for _ in range(300):
            t += rng.randint(1, 400)
            rows.append((user, t, rng.choice(["free", "paid"]) if rng.random() < 0.2 else None))
    # Carry the last level forward so runs are long, as subscription levels are.
    filled, last = [], {}
    for user, t, level in rows:
        last[user] = level or last.get(user, "free")
        filled.append((user, t, last[user]))
    df = spark.createDataFrame(filled, "u long, t long, level string")
    got = sorted((r.u, r.t, r.prev_value, r.level)
                 for r in value_changes(df, "u", ["t", "level"], "level", F.floor(F.col("t") / 1000)).collect())
    want = []
    for user in range(4):
        seq = sorted((t, lv) for u, t, lv in filled if u == user)
        for (t0, a), (t1, b) in zip(seq, seq[1:]):
            if a != b:
                want.append((user, t1, a, b))
    assert got == sorted(want)


def test_upsert_columns_keeps_first_values_and_updates_the_rest(spark):
    target = spark.createDataFrame([(1, "Ann", "free"), (2, "Bo", "paid")], "k long, name string, level string")
    batch = spark.createDataFrame([(1, "Anne", "paid"), (3, "Cy", "free")], "k long, name string, level string")
    out = sorted(map(tuple, upsert_columns(target, batch, ["k"], ["name"], ["level"]).collect()))
    assert out == [(1, "Ann", "paid"), (2, "Bo", "paid"), (3, "Cy", "free")]


def test_split_value_changes_equal_bucketed_ones_with_one_dominant_key(spark):
    rng = random.Random(5)
    rows, level = [], "free"
    for t in range(1500):
        if rng.random() < 0.05:
            level = "paid" if level == "free" else "free"
        user = 0 if rng.random() < 0.8 else rng.randint(1, 3)
        rows.append((user, t, level))
    df = spark.createDataFrame(rows, "u long, t long, level string")
    bucketed = value_changes(df, "u", ["t", "level"], "level", F.floor(F.col("t") / 100))
    split = value_changes_split(df, "u", ["t", "level"], "level", partitions=8)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, bucketed.collect()))
