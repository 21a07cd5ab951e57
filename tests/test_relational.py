"""Relational operators on invented rows, with their null and tie cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions import cast_columns, first_non_null, month_bucket, null_if_sentinel, parse_timestamp, \
    replace_text, timestamp_to_date
from starloom.operators import relational as R
from starloom.plans import lookups, tweets


@pytest.fixture()
def people(spark):
    return spark.createDataFrame([(1, "a", None, 3.0), (2, "b", "x", None), (3, None, "None", 1.0)],
                                 "id long, name string, flag string, score double")


def test_projection_and_filters(spark, people):
    assert R.project_rename(people, {"id": "key", 1: "label"}).columns == ["key", "label"]
    with pytest.raises(ValueError):
        R.drop_columns(people, ["missing"])
    assert R.drop_columns(people, ["flag"]).columns == ["id", "name", "score"]
    assert [r.id for r in R.filter_equals(people, "name", "a").collect()] == [1]
    assert sorted(r.id for r in R.filter_not_equal(people, "name", "a").collect()) == [2, 3]
    assert [r.id for r in R.filter_null(people, ["flag"]).collect()] == [1]
    assert [r.id for r in R.filter_not_null(people, ["name", "score"]).collect()] == [1]
    assert sorted(r.id for r in R.filter_non_empty(people, "name").collect()) == [1, 2]
    assert sorted(r.id for r in R.filter_in(people, "id", [1, 3]).collect()) == [1, 3]
    ids = spark.createDataFrame([(3,), (3,)], "id long")
    assert [r.id for r in R.filter_in(people, "id", ids).collect()] == [3]
    assert [r.id for r in R.key_lookup(people, {"name": "b"}, ["id"]).collect()] == [2]


def test_reshaping_keeps_nulls_and_folds_flags(spark):
    df = spark.createDataFrame([(1, "None", "None"), (2, "doggo", "None"), (3, "doggo", "pupper")],
                               "id long, a string, b string")
    long = R.unpivot_columns(df, ["id"], ["a", "b"]).collect()
    assert len(long) == 6
    folded = sorted((r.id, r.stage) for r in R.collapse_flags(df, ["a", "b"], "stage").collect())
    assert folded == [(1, None), (2, "doggo"), (3, "doggo"), (3, "pupper")]


def test_joins(spark):
    base = spark.createDataFrame([(1, "t", 200.9), (2, "u", 5.0)], "id long, title string, length double")
    other = spark.createDataFrame([(1, "p")], "id long, pred string")
    cat = spark.createDataFrame([("t", 200.1, "S1"), ("t", 200.9, "S2")], "c_title string, dur double, sid string")
    assert sorted(tuple(r) for r in R.join_enrich(base, [other], "id").select("id", "pred").collect()) == \
        [(1, "p"), (2, None)]
    inner = R.join_composite_inner(base, cat, [("title", "c_title"), ("length", "dur")]).collect()
    assert [r.sid for r in inner] == ["S2"]
    assert R.join_composite_left(base, cat, [("title", "c_title"), ("length", "dur")]).count() == 2
    whole = R.join_whole_units(base, cat, [("title", "c_title")], [("length", "dur")]).collect()
    assert sorted(r.sid for r in whole if r.sid) == ["S1", "S2"]
    songs = spark.createDataFrame([("S1", "A1")], "song_id string, artist_id string")
    artists = spark.createDataFrame([("A1", "Art")], "artist_id string, name string")
    assert R.join_dimensions(songs, artists).first().name == "Art"
    fixes = spark.createDataFrame([(2, "fixed")], "id long, title string")
    patched = sorted(tuple(r) for r in R.join_patch(base, fixes, "id", ["title"]).select("id", "title").collect())
    assert patched == [(1, "t"), (2, "fixed")]


def test_aggregates(spark, people):
    assert R.distinct_rows(people.union(people), ["name"]).count() == 3
    assert R.count_rows(people).first().rows == 3
    assert R.count_rows(people, F.col("score") > 1).first().rows == 1
    assert tuple(R.count_non_null(people).first()) == (3, 2, 2, 2)
    profile = {r.column_name: (r.data_type, r.non_null, r.rows) for r in R.profile_columns(people, "p").collect()}
    assert profile["flag"] == ("string", 2, 3)
    assert sorted(tuple(r) for r in R.value_counts(people, "name").collect()) == [("a", 1), ("b", 1)]
    means = R.group_mean(spark.createDataFrame([("x", 2), ("x", 4), (None, 9)], "g string, v int"), "g", "v")
    assert [tuple(r) for r in means.collect()] == [("x", 3.0)]
    assert tuple(R.value_range(people, "score").first()) == (1.0, 3.0)


def test_rows_at_max_keeps_ties_and_period_sum_gives_zero(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 1), (4, None)], "id long, n long")
    assert sorted(r.id for r in R.rows_at_max(df, "n").collect()) == [1, 2]
    ts = spark.createDataFrame([(dt.datetime(2020, 1, 5), None), (dt.datetime(2020, 2, 1), 4)],
                               "t timestamp, v long")
    sums = sorted(tuple(r) for r in R.period_sum(ts, "t", "v").collect())
    assert sums == [(dt.date(2020, 1, 1), 0), (dt.date(2020, 2, 1), 4)]


def test_trimming_two_months_leaves_nothing(spark):
    months = spark.createDataFrame([(dt.date(2020, 1, 1), 1), (dt.date(2020, 2, 1), 2)], "month date, n long")
    assert R.trim_edge_periods(months, "month").count() == 0
    three = months.union(spark.createDataFrame([(dt.date(2020, 3, 1), 3)], "month date, n long"))
    assert [r.n for r in R.trim_edge_periods(three, "month").collect()] == [2]


def test_ordering_top_k_and_sampling(spark, people):
    assert [r.id for r in R.sort_rows(people, ["name"], False).collect()] == [2, 1, 3]
    assert [r.id for r in R.limit_rows(people, 2, ["id"]).collect()] == [1, 2]
    words = spark.createDataFrame([(w,) for w in "b a a c c d".split()], "w string")
    top = [(r["rank"], r["w"], r["count"]) for r in R.top_k_frequent(words, "w", 2).collect()]
    assert top == [(1, "a", 2), (2, "c", 2)]
    sample = R.sample_n(spark.range(100), 7, ["id"], seed=3)
    assert sample.count() == 7 and sorted(r.id for r in sample.collect()) == \
        sorted(r.id for r in R.sample_n(spark.range(100).repartition(5), 7, ["id"], seed=3).collect())
    assert R.union_all([people, people]).count() == 6


def test_scalar_helpers(spark):
    df = spark.createDataFrame([("2020-08-26 12:15:40 +0000", "a_b", "None", None, "x")],
                               "t string, l string, s string, n string, f string")
    row = df.select(parse_timestamp("t", "yyyy-MM-dd HH:mm:ss Z").alias("ts"), replace_text("l", "_", " "),
                    null_if_sentinel("s", "None"), first_non_null("n", "f")).first()
    assert row[0] == dt.datetime(2020, 8, 26, 12, 15, 40) and tuple(row)[1:] == ("a b", None, "x")
    dated = df.select(parse_timestamp("t", "yyyy-MM-dd HH:mm:ss Z").alias("ts"))
    assert tuple(dated.select(timestamp_to_date("ts"), month_bucket("ts")).first()) == \
        (dt.date(2020, 8, 26), dt.date(2020, 8, 1))
    typed = cast_columns(spark.createDataFrame([("7", "x")], "a string, b string"), {"a": "int", "b": "int"})
    assert tuple(typed.first()) == (7, None)


def test_ratings_repair_only_when_out_of_ten(spark):
    # Invented tweet texts.
    df = spark.createDataFrame([(1, "Looks 3/4 happy. 12/10 would pet", 3, 4),
                                (2, "A pack of 4. 44/40", 44, 40),
                                (3, "Scored 9.75/10 today", 75, 10)],
                               "tweet_id long, text string, rating_numerator int, rating_denominator int")
    got = sorted(tuple(r) for r in tweets.tweet_rating_repairs(df).collect())
    assert got == [(1, 12, 10, True), (2, 44, 40, False), (3, 75, 10, False)]


def test_namesake_listeners_give_two_rows(spark):
    extract = spark.createDataFrame(
        [("Song", 1, "Sam", "Lee", "f", 1), ("Song", 1, "Sam", "Lee", "f", 2), ("Song", 2, "Sam", "Lee", "f", 3)],
        "song string, userId long, firstName string, lastName string, source_file string, line_number int")
    assert lookups.song_listeners(extract).count() == 2
