"""Whole loads: first runs, reruns and replays behave as each load promises."""

from __future__ import annotations

import json
import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from starloom.plans import loads, star
from starloom.plans.lookups import build_event_query_tables, drop_query_tables, lookup
from starloom.plans.staging import stage_events
from starloom.sources.tables import LISTEN_LOG, SONG_CATALOG, read_table
from tests.rows import catalog_rows, log_rows, play, song


def _ns(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def small(spark, data_dir):
    root = str(data_dir / "sf0.001")
    return read_table(spark, root, SONG_CATALOG), read_table(spark, root, LISTEN_LOG)


def test_upsert_rerun_appends_fact_and_keeps_dimensions(spark, small, workdir):
    catalog, log = small
    ns = _ns("upsert")
    first = loads.load_star_upsert(spark, catalog, log, ns, workdir, reset=True)
    n = first.count()
    dims = {t: sorted(map(tuple, spark.table(f"{ns}.{t}").collect()), key=repr)
            for t in ("songs", "artists", "users", "time")}
    files = {t: set(spark.table(f"{ns}.{t}").inputFiles()) for t in ("songs", "artists", "time")}
    again = loads.load_star_upsert(spark, catalog, log, ns, workdir)
    for t, before in files.items():
        assert before <= set(spark.table(f"{ns}.{t}").inputFiles()), t
    ids = sorted(r.songplay_id for r in again.select("songplay_id").collect())
    assert ids == list(range(1, 2 * n + 1))
    for t, rows in dims.items():
        assert sorted(map(tuple, spark.table(f"{ns}.{t}").collect()), key=repr) == rows, t


def test_upsert_users_keep_names_and_take_the_new_level(spark, workdir):
    ns = _ns("upsert_users")
    catalog = catalog_rows(spark, song("S1", "T", "A1", "Art", 1.0))
    day = 1543622400000
    loads.load_star_upsert(spark, catalog, log_rows(spark, play(day, "4", "T", "Art", 1.0, firstName="Al",
                                                                 lastName="One", level="free")), ns, workdir, True)
    loads.load_star_upsert(spark, catalog, log_rows(spark, play(day + 9, "4", "T", "Art", 1.0, firstName="Al",
                                                                 lastName="Two", level="paid")), ns, workdir)
    assert [tuple(r) for r in spark.table(f"{ns}.users").collect()] == [(4, "Al", "One", None, "paid")]
    # Replaying the older file changes no dimension.
    loads.load_star_upsert(spark, catalog, log_rows(spark, play(day, "4", "T", "Art", 1.0, firstName="Al",
                                                                 lastName="One", level="free")), ns, workdir)
    assert [tuple(r) for r in spark.table(f"{ns}.users").collect()] == [(4, "Al", "One", None, "paid")]
    assert spark.table(f"{ns}.songplays").count() == 3


def test_warehouse_appends_on_a_second_run_and_buckets_fact_with_users(spark, small, workdir):
    catalog, log = small
    ns = _ns("warehouse")
    fact = loads.load_star_warehouse(spark, catalog, log, ns, workdir, reset=True)
    n = fact.count()
    assert sorted(r.songplay_id for r in fact.collect()) == list(range(n))
    loads.load_star_warehouse(spark, catalog, log, ns, workdir, reset=False)
    assert spark.table(f"{ns}.songplays").count() == 2 * n
    assert spark.table(f"{ns}.songplays").select("songplay_id").distinct().count() == 2 * n
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = (spark.table(f"{ns}.songplays").join(spark.table(f"{ns}.users"), "user_id")
                ._jdf.queryExecution().executedPlan().toString())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan


def test_warehouse_tables_are_stored_sorted_on_their_sort_keys(spark, small, workdir):
    catalog, log = small
    ns = _ns("warehouse_sorted")
    loads.load_star_warehouse(spark, catalog, log, ns, workdir, reset=True)
    files = (spark.table(f"{ns}.songs").select(F.input_file_name().alias("f"), "artist_id")
             .groupBy("f").agg(F.min("artist_id").alias("lo"), F.max("artist_id").alias("hi")).collect())
    ranges = sorted((r.lo, r.hi) for r in files)
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_lake_build_twice_leaves_the_same_data(spark, small, workdir):
    catalog, log = small
    loads.write_star_lake(catalog, log, workdir)
    first = {n: sorted(map(tuple, loads.read_lake_dataset(spark, workdir, n).collect()), key=repr)
             for n in loads.LAKE_SCHEMAS}
    loads.write_star_lake(catalog, log, workdir)
    for n, rows in first.items():
        assert sorted(map(tuple, loads.read_lake_dataset(spark, workdir, n).collect()), key=repr) == rows, n
    years = {r.year for r in loads.read_lake_dataset(spark, workdir, "songs").collect()}
    assert 0 in years


def test_refresh_rerun_gives_the_same_tables(spark, small, workdir):
    catalog, log = small
    ns = _ns("refresh")
    loads.refresh_star(spark, catalog, log, ns, workdir)
    counts = {t: spark.table(f"{ns}.{t}").count() for t in loads.REFRESH_KEYS}
    loads.refresh_star(spark, catalog, log, ns, workdir)
    assert {t: spark.table(f"{ns}.{t}").count() for t in loads.REFRESH_KEYS} == counts


def test_jdbc_export_reports_database_counts(spark, small):
    catalog, log = small
    counts = {r.table_name: r.rows for r in loads.export_star_jdbc(
        spark, {"songs": star.dim_songs_distinct(catalog)}, "jdbc:derby:memory:t_songs;create=true").collect()}
    assert counts == {"songs": star.dim_songs_distinct(catalog).count()}


def test_lookup_tables_rerun_unchanged_and_answer_in_clustering_order(spark, workdir):
    import os
    os.makedirs(f"{workdir}/in/c00", exist_ok=True)
    header = "artist,auth,firstName,gender,itemInSession,lastName,length,level,location,method,page," \
             "registration,sessionId,song,status,ts,userId"
    # Invented export lines.
    lines = [header,
             'Art,Logged In,Ann,F,1,Lee,10.5,free,"Town, ST",PUT,NextSong,1.5E+12,7,Song B,200,1.5E+12,3',
             'Art,Logged In,Ann,F,0,Lee,20.25,free,"Town, ST",PUT,NextSong,1.5E+12,7,Song A,200,1.5E+12,3',
             ',Logged In,Ann,F,2,Lee,,free,"Town, ST",GET,Home,1.5E+12,7,,200,1.5E+12,3']
    with open(f"{workdir}/in/c00/2018-11-01-events.csv", "w", newline="") as f:
        f.write("\r\n".join(lines))
    ns = _ns("lookups")
    extract, line_count = build_event_query_tables(spark, f"{workdir}/in", f"{workdir}/extract", ns,
                                                   f"{workdir}/tables", reset=True)
    assert extract.count() == 2 and line_count == 3
    first = sorted(map(tuple, spark.table(f"{ns}.session_playlist").collect()))
    build_event_query_tables(spark, f"{workdir}/in", f"{workdir}/extract", ns, f"{workdir}/tables")
    assert sorted(map(tuple, spark.table(f"{ns}.session_playlist").collect())) == first
    songs = [r.song for r in lookup(spark, ns, "session_playlist", user_id=3, session_id=7).collect()]
    assert songs == ["Song A", "Song B"]
    drop_query_tables(spark, ns)
    assert not spark.catalog.tableExists(f"{ns}.session_playlist")


def test_lake_fact_uses_the_artists_location(spark):
    catalog = catalog_rows(spark, song("S1", "T", "A1", "Art", 1.0, artist_location="Artist Town"))
    log = log_rows(spark, play(1543622400000, "1", "T", "Art", 1.0, location="Listener City"))
    staged = stage_events(log)
    assert star.fact_plays_matched(staged, catalog).first().location == "Artist Town"
    assert star.fact_plays_hashed(staged, catalog).first().location == "Listener City"
    assert star.fact_plays_lookup(staged, catalog).select(F.col("location")).first()[0] == "Listener City"


def _landed(path: str, rows: list[dict]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(json.dumps(r) + "\n" for r in rows))


def test_dimensions_are_replaced_or_appended_by_flag(spark, small, workdir):
    catalog, log = small
    ns = _ns("refresh_flags")
    loads.refresh_star(spark, catalog, log, ns, workdir)
    once = {n: spark.table(f"{ns}.{n}").count() for n in ("users", "songs")}
    loads.refresh_star(spark, catalog, log, ns, workdir, {"users": False})
    assert spark.table(f"{ns}.users").count() == 2 * once["users"]
    assert spark.table(f"{ns}.songs").count() == once["songs"]
