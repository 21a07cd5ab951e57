"""Column expressions on invented values, including null and tie cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions import (
    argmax_columns,
    blank_to_null,
    calendar_parts,
    clean_label,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    extract_pattern,
    hash_key,
    split_columns,
    text_to_bigint,
    weekday_name,
    weekday_number,
    whole_units,
)


def test_clean_label_capitalises_every_letter_run(spark):
    df = spark.createDataFrame([("red-and-white_setter",), ("german_SHORT-haired_pointer",), ("",), (None,)],
                               "p string")
    got = [r[0] for r in df.select(clean_label("p")).collect()]
    assert got == ["Red-And-White Setter", "German Short-Haired Pointer", "", None]


def test_argmax_lowest_position_wins_and_null_gives_null(spark):
    df = spark.createDataFrame([(0.4, 0.4, 0.2), (0.1, 0.2, 0.7), (0.9, None, 0.1), (0.2, 0.5, 0.5)],
                               "a double, b double, c double")
    got = [r[0] for r in df.select(argmax_columns("a", "b", "c")).collect()]
    assert got == [1, 3, None, 2]


def test_weekday_conventions_on_a_sunday(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 11, 25, 12, 0),)], "t timestamp")
    row = df.select(weekday_number("t", "monday0"), weekday_number("t", "sunday0"),
                    weekday_number("t", "sunday1"), weekday_name("t")).first()
    assert tuple(row) == (6, 0, 1, "Sunday")


def test_iso_week_and_calendar_year_at_year_end(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 8, 0),), (dt.datetime(2021, 1, 1, 0, 30),)],
                               "t timestamp")
    parts = calendar_parts("t")
    rows = df.select(parts["week"], parts["year"], parts["month"], parts["hour"]).collect()
    assert [tuple(r) for r in rows] == [(1, 2018, 12, 8), (53, 2021, 1, 0)]


def test_epoch_conversions_keep_or_cut_milliseconds(spark):
    df = spark.createDataFrame([(1543622400123,)], "ts long")
    row = df.select(epoch_ms_to_timestamp("ts"), epoch_ms_to_second("ts")).first()
    assert row[0] == dt.datetime(2018, 12, 1, 0, 0, 0, 123000)
    assert row[1] == dt.datetime(2018, 12, 1, 0, 0, 0)


def test_whole_units_truncates_toward_zero(spark):
    df = spark.createDataFrame([(200.9,), (-3.7,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(whole_units("x").cast("bigint")).collect()]
    assert got == [200, -3, None, None]


def test_hash_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([(123, dt.datetime(2020, 12, 21, 0, 14, 27)), (None, dt.datetime(2020, 1, 1))],
                               "s long, t timestamp")
    got = [r[0] for r in df.select(hash_key("s", "t")).collect()]
    import hashlib
    assert got == [hashlib.md5(b"1232020-12-21 00:14:27").hexdigest(), None]


def test_blank_user_ids_become_null_without_errors(spark):
    df = spark.createDataFrame([("8",), ("",), ("  ",), (None,), ("12",)], "u string")
    got = [tuple(r) for r in df.select(text_to_bigint("u"), blank_to_null("u")).collect()]
    assert got == [(8, "8"), (None, None), (None, None), (None, None), (12, "12")]


def test_extract_pattern_is_null_on_a_miss_and_split_pads(spark):
    df = spark.createDataFrame([("rated 3/4 then 12/10",), ("no rating",)], "t string")
    got = [r[0] for r in df.select(extract_pattern("t", r"([0-9]+)/10", 1)).collect()]
    assert got == ["12", None]
    parts = spark.createDataFrame([("12/10",), ("7",)], "t string").select(*split_columns("t", "/", ["n", "d"]))
    assert [tuple(r) for r in parts.collect()] == [("12", "10"), ("7", None)]


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("a_b", 0.1, 0.2, 0.3)], "p string, a double, b double, c double")
    plan = df.select(clean_label("p"), argmax_columns("a", "b", "c"), F.col("a"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
