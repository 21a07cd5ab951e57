"""Reports without result SQL, checked against brute-force versions
computed in plain Python from the same tables."""

from __future__ import annotations

import csv
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from starloom import jobs
from starloom.sources.tables import INPUT_TABLES, table_path


def _table(data_dir, scale, name):
    return pq.read_table(table_path(str(data_dir / scale), name)).to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_daily_listeners_within_five_percent(spark, data_dir, scale):
    root = str(data_dir / scale)
    exact = {r.event_date: r.active_users for r in jobs.daily_active_users(spark, root).collect()}
    approx = {r.event_date: r.approx_users for r in jobs.daily_listeners_approx(spark, root).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, (day, n, approx[day])


def test_table_profile_counts_like_a_scan(spark, data_dir):
    root = str(data_dir / "sf0.001")
    got = {(r.table_name, r.column_name): (r.non_null, r.rows) for r in jobs.table_profile(spark, root).collect()}
    for name in INPUT_TABLES:
        rows = _table(data_dir, "sf0.001", name)
        for col in rows[0]:
            assert got[(name, col)] == (sum(r[col] is not None for r in rows), len(rows))
    types = {(r.table_name, r.column_name): r.data_type for r in jobs.table_profile(spark, root).collect()}
    assert types[("tweet_engagement", "entities")] == "struct<media:array<struct<expanded_url:string>>>"


def _parsed_lines(data_dir, scale):
    """The event extract by Python's csv module: (source_file, line_number, fields)."""
    out = []
    for r in _table(data_dir, scale, "event_csv_lines"):
        if r["line_number"] == 1:
            continue
        fields = next(csv.reader([r["line"]]))
        fields += [""] * (17 - len(fields))
        out.append((r["source_file"], r["line_number"], fields))
    return out


def _typed(fields):
    names = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
             "method", "page", "registration", "sessionId", "song", "status", "ts", "userId"]
    f = dict(zip(names, [x if x != "" else None for x in fields]))
    num = {"itemInSession": int, "length": float, "sessionId": int, "userId": int}
    for k, conv in num.items():
        try:
            f[k] = conv(f[k]) if f[k] is not None else None
        except ValueError:
            f[k] = None
    return f


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_event_extract_and_lookup_tables_match_python_csv(spark, data_dir, scale):
    root = str(data_dir / scale)
    parsed = [(sf, ln, _typed(fields)) for sf, ln, fields in _parsed_lines(data_dir, scale)]
    kept = [(sf, ln, f) for sf, ln, f in parsed if f["artist"] is not None]
    cols = ["artist", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
            "sessionId", "song", "userId"]
    want = sorted((tuple(f[c] for c in cols) for _, _, f in kept), key=repr)
    got = sorted((tuple(r) for r in jobs.event_extract(spark, root).collect()), key=repr)
    assert got == want

    last = defaultdict(dict)
    for sf, ln, f in sorted(kept, key=lambda x: (x[0].encode(), x[1])):
        if f["sessionId"] is not None and f["itemInSession"] is not None:
            last["item"][(f["sessionId"], f["itemInSession"])] = (f["artist"], f["song"])
        if f["userId"] is not None and f["sessionId"] is not None and f["itemInSession"] is not None:
            last["playlist"][(f["userId"], f["sessionId"], f["itemInSession"])] = \
                (f["artist"], f["song"], f["firstName"], f["lastName"])
        if f["song"] is not None and f["userId"] is not None:
            last["listeners"][(f["song"], f["userId"])] = (f["firstName"], f["lastName"])
    item = {(r.session_id, r.item_in_session): (r.artist, r.song) for r in jobs.play_at_session_item(spark, root).collect()}
    playlist = {(r.user_id, r.session_id, r.item_in_session): (r.artist, r.song, r.first_name, r.last_name)
                for r in jobs.session_playlist(spark, root).collect()}
    listeners = {(r.song, r.user_id): (r.first_name, r.last_name) for r in jobs.song_listeners(spark, root).collect()}
    assert item == last["item"]
    assert playlist == last["playlist"]
    assert listeners == last["listeners"]


def test_lookup_length_is_a_32_bit_float(spark):
    from starloom.plans.lookups import play_at_session_item, typed_extract
    fields = spark.createDataFrame([("A", "495.3073", "338", "4", "S", "f", 2)],
                                   "artist string, length string, sessionId string, itemInSession string, "
                                   "song string, source_file string, line_number int")
    for c in ["firstName", "gender", "lastName", "level", "location", "userId"]:
        fields = fields.withColumn(c, fields["artist"].cast("string").substr(0, 0))
    row = play_at_session_item(typed_extract(fields)).first()
    assert float(row.length) == 495.30731201171875


def test_sample_is_exact_reproducible_and_drawn_from_the_master(spark, data_dir):
    root = str(data_dir / "sf0.01")
    a = jobs.tweet_sample(spark, root).collect()
    master = jobs.tweet_master_build(spark, root)
    b_rows = __import__("starloom.plans.tweets", fromlist=["x"]).tweet_sample(master.repartition(3)).collect()
    assert len(a) == 25 and len({(r.tweet_id, r.dog_stage) for r in a}) == 25
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b_rows), key=repr)
    keys = {(r.tweet_id, r.dog_stage): (r.best_prediction, r.p1_conf, r.p2_conf, r.p3_conf) for r in master.collect()}
    for r in a:
        assert keys[(r.tweet_id, r.dog_stage)] == (r.best_prediction, r.p1_conf, r.p2_conf, r.p3_conf)
