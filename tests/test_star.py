"""Dimensions and facts on invented rows: each difference between the
loads' rules shows up here."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.plans import star
from starloom.plans.staging import stage_events
from tests.rows import catalog_rows, log_rows, play, song

DAY = 1543622400000  # 2018-12-01 00:00 UTC


def test_users_two_rows_when_distinct_one_when_current(spark):
    log = log_rows(spark,
                   play(DAY, "5", "S", "A", 1.0, firstName="Ann", lastName="Old", level="free", gender="F"),
                   play(DAY + 1000, "5", "S", "A", 1.0, firstName="Ann", lastName="New", level="paid", gender="F",
                        itemInSession=1))
    staged = stage_events(log)
    distinct = star.dim_users_distinct(staged).collect()
    current = [tuple(r) for r in star.dim_users_current(staged).collect()]
    assert len(distinct) == 2
    assert current == [(5, "Ann", "Old", "F", "paid")]


def test_current_user_ties_take_smallest_non_null(spark):
    log = log_rows(spark,
                   play(DAY, "5", "S", "A", 1.0, firstName=None, lastName="Zed", level="paid"),
                   play(DAY, "5", "S", "A", 1.0, firstName="Bo", lastName="Abe", level="free"))
    row = star.dim_users_current(stage_events(log)).first()
    assert (row.first_name, row.last_name, row.level) == ("Bo", "Abe", "free")


def test_unmatched_play_kept_with_null_ids_only_where_the_load_keeps_it(spark):
    log = log_rows(spark, play(DAY, "1", "Nowhere", "Nobody", 10.0))
    catalog = catalog_rows(spark, song("S1", "Song", "A1", "Art", 10.0))
    staged = stage_events(log)
    assert star.fact_plays_matched(staged, catalog).count() == 0
    lookup = star.fact_plays_lookup(staged, catalog).first()
    hashed = star.fact_plays_hashed(staged, catalog).first()
    assert lookup.song_id is None and lookup.songplay_id == 1
    assert hashed.song_id is None and hashed.songplay_id is not None


def test_same_title_artist_duration_under_two_ids(spark):
    log = log_rows(spark, play(DAY, "1", "Twin", "Art", 100.0))
    catalog = catalog_rows(spark, song("S2", "Twin", "A1", "Art", 100.0), song("S1", "Twin", "A1", "Art", 100.0))
    staged = stage_events(log)
    lookup = star.fact_plays_lookup(staged, catalog).collect()
    matched = star.fact_plays_matched(staged, catalog).collect()
    hashed = star.fact_plays_hashed(staged, catalog).collect()
    assert [r.song_id for r in lookup] == ["S1"]
    assert sorted(r.song_id for r in matched) == ["S1", "S2"]
    assert len(hashed) == 2 and len({r.songplay_id for r in hashed}) == 1


def test_whole_second_match_only_in_the_refresh_fact(spark):
    log = log_rows(spark, play(DAY, "1", "Tune", "Art", 200.9))
    catalog = catalog_rows(spark, song("S1", "Tune", "A1", "Art", 200.1))
    staged = stage_events(log)
    assert star.fact_plays_matched(staged, catalog).count() == 0
    assert star.fact_plays_lookup(staged, catalog).first().song_id is None
    assert star.fact_plays_hashed(staged, catalog).first().song_id == "S1"


def test_artist_with_two_locations(spark):
    catalog = catalog_rows(spark,
                           song("S1", "T1", "A1", "Art", 1.0, artist_location="Here", source_file="b.json"),
                           song("S2", "T2", "A1", "Art", 2.0, artist_location="There", source_file="a.json"))
    assert star.dim_artists_distinct(catalog).count() == 2
    first = star.dim_artists_first(catalog).collect()
    assert [(r.artist_id, r.location) for r in first] == [("A1", "There")]


def test_logged_out_event_in_event_time_but_not_play_time(spark):
    log = log_rows(spark, {"page": "Home", "ts": DAY + 5, "userId": "", "auth": "Logged Out"},
                   play(DAY, "3", "S", "A", 1.0))
    staged = stage_events(log)
    assert staged.filter(F.col("userId").isNull()).count() == 1
    assert star.dim_time_events(staged).count() == 2
    assert star.dim_time_plays(staged).count() == 1


def test_fact_ids_are_dense_across_minutes_and_partitionings(spark):
    rows = [play(DAY + i * 7_000, str(i % 3), "S", "A", 1.0, itemInSession=i) for i in range(50)]
    staged = stage_events(log_rows(spark, *rows))
    catalog = catalog_rows(spark, song("S1", "S", "A1", "A", 1.0))
    a = star.fact_plays_lookup(staged, catalog)
    b = star.fact_plays_lookup(staged.repartition(7), catalog)
    ids = sorted(r.songplay_id for r in a.collect())
    assert ids == list(range(1, 51))
    by_id = {r.songplay_id: r.start_time for r in a.collect()}
    assert [by_id[i] for i in range(1, 51)] == sorted(by_id.values())
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
