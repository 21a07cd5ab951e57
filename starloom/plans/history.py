"""How the star came to be: listeners' former names and levels, what each
scheduled run found, and how the loads count the same plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.scalar import epoch_ms_to_timestamp, text_to_bigint
from starloom.operators.periods import value_periods
from starloom.operators.relational import union_all
from starloom.plans import star
from starloom.plans.staging import EVENT_ORDER, PLAY_PAGE, distinct_plays, plays, stage_events

HOUR_MS = 3_600_000


def dim_users_history(log: DataFrame, partitions: int | None = None) -> DataFrame:
    """Users dimension with history: one row per period in which a listener's
    names, gender and level stayed the same, in the order of their plays."""
    values = ["first_name", "last_name", "gender", "level"]
    played = plays(stage_events(log)).where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"), *EVENT_ORDER, F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level")
    periods = value_periods(played, "user_id", [*EVENT_ORDER, *values], values, "ts", partitions)
    return periods.withColumns({c: epoch_ms_to_timestamp(c) for c in ("valid_from", "valid_to")})


def run_history(log: DataFrame, arrivals: DataFrame, every_ms: int = HOUR_MS) -> DataFrame:
    """What each run of a regular schedule finds, in the order files landed.

    A run takes the files that landed since the run before it started. A
    listener is new in the run of their earliest landed play, whatever its
    date. Only one row per file, or per file and listener, meets the arrivals.
    """
    runs = arrivals.where(F.col("landed_at").isNotNull()).select(
        "source_file", (F.ceil(F.col("landed_at") / every_ms) * every_ms).alias("run"))
    is_play = F.col("page") == PLAY_PAGE
    sizes = log.groupBy("source_file").agg(F.count("*").alias("events"), F.count_if(is_play).alias("plays"))
    found = runs.join(sizes, "source_file", "left").groupBy("run").agg(
        F.count("*").alias("files"), F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        F.coalesce(F.sum("plays"), F.lit(0)).alias("plays"))
    listeners = log.where(is_play).select("source_file", text_to_bigint("userId").alias("user_id")).where(
        F.col("user_id").isNotNull()).distinct()
    first_seen = listeners.join(runs, "source_file").groupBy("user_id").agg(F.min("run").alias("run"))
    new = first_seen.groupBy("run").agg(F.count("*").alias("new_listeners"))
    # One row per run: this window grows with time, not with the log.
    upto = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return found.join(new, "run", "left").na.fill(0, ["new_listeners"]).select(
        epoch_ms_to_timestamp("run").alias("run_at"), "files", "events", "plays", "new_listeners",
        F.sum("plays").over(upto).alias("plays_to_date"), F.sum("new_listeners").over(upto).alias("listeners_to_date"))


def play_load_reconciliation(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays per UTC date as the log holds them and as each star load counts
    them. The loads differ in repeats, in how lengths must match and in
    whether unmatched plays stay."""
    staged = stage_events(log)
    by_id = star.fact_plays_lookup(staged, catalog, None)
    hashed = star.fact_plays_hashed(staged, catalog)
    matched = F.col("song_id").isNotNull()
    counted = {
        "logged": plays(staged),
        "distinct_events": distinct_plays(log, "ts").select(epoch_ms_to_timestamp("ts").alias("start_time")),
        "upsert_matched": by_id.where(matched).withColumn("start_time", epoch_ms_to_timestamp("start_time")),
        "warehouse_rows": star.fact_plays_matched(staged, catalog, all_events=True),
        "lake_rows": star.fact_plays_matched(staged, catalog),
        "refresh_rows": hashed,
        "refresh_matched": hashed.where(matched),
    }
    per_day = [df.where(F.col("start_time").isNotNull()).groupBy(F.to_date("start_time").alias("play_date")).agg(
        F.count("*").alias("n")).select("play_date", F.lit(name).alias("load"), "n") for name, df in counted.items()]
    return union_all(per_day).groupBy("play_date").agg(
        *[F.coalesce(F.sum(F.when(F.col("load") == name, F.col("n"))), F.lit(0)).alias(name) for name in counted])
