"""Analytics over the activity log and the play star.

Raw log rows equal in every column but their file are copies of one event
(logged twice, or delivered again the next day); the reports that count
events count each one once. Dates and hours are taken from ``ts`` in UTC,
never from the file an event arrived in, so late rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.scalar import (
    WEEKDAY_NAMES,
    epoch_ms_to_date,
    epoch_ms_to_timestamp,
    text_to_bigint,
    truncated_whole,
)
from starloom.operators.merge import value_changes, value_changes_split
from starloom.operators.relational import top_k
from starloom.plans.staging import PLAY_PAGE, distinct_events, distinct_plays, event_digest, identified
from starloom.plans.star import dim_artists_first, dim_users_current

# Relative standard deviation asked of the approximate distinct count; the
# reported estimates stay well inside 5% of the exact counts.
APPROX_DISTINCT_RSD = 0.01

# Width of the time buckets that split each listener's events when looking
# for level changes (one hour, in milliseconds).
LEVEL_CHANGE_BUCKET_MS = 3_600_000


def daily_active_users(log: DataFrame) -> DataFrame:
    """Distinct listeners per UTC day, and how many of them were on the paid
    level at least once that day.

    Deduplicated per (day, listener) first, so each distinct count is a plain
    count and a very active listener collapses map-side.
    """
    per_user = (identified(log)
                .groupBy(epoch_ms_to_date("ts").alias("event_date"), "userId")
                .agg(F.max(F.col("level") == "paid").alias("paid")))
    return per_user.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("paid")).alias("paid_users"))


def daily_listeners_approx(log: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Approximate distinct listeners per UTC day with a HyperLogLog++ sketch:
    fixed memory per day whatever the volume, merged across partitions."""
    return (identified(log)
            .groupBy(epoch_ms_to_date("ts").alias("event_date"))
            .agg(F.approx_count_distinct("userId", rsd).cast("double").alias("approx_users")))


def user_level_changes(log: DataFrame, bucket_ms: int = LEVEL_CHANGE_BUCKET_MS,
                       split_listeners: bool = True) -> DataFrame:
    """Every switch of a listener's level, with its time.

    Events are ordered per listener by (ts, sessionId, itemInSession, level)
    and compared with the previous event inside ranges of a sampled range
    partitioning, bridged at range edges, so even a listener with a large
    share of all events is split across tasks. ``split_listeners=False``
    uses hourly (listener, hour) buckets instead: one shuffle and no
    checkpoint fewer, but one listener-hour stays in one task.
    """
    events = (distinct_events(identified(log).filter(F.col("level").isNotNull()), "userId", "ts", "sessionId",
                              "itemInSession", "level")
              .select(text_to_bigint("userId").alias("user_id"), "ts", "sessionId", "itemInSession", "level"))
    order = ["ts", "sessionId", "itemInSession", "level"]
    if split_listeners:
        changes = value_changes_split(events, "user_id", order, "level")
    else:
        changes = value_changes(events, "user_id", order, "level", F.floor(F.col("ts") / bucket_ms))
    return changes.select("user_id", epoch_ms_to_timestamp("ts").alias("changed_at"),
                          F.col("prev_value").alias("from_level"), F.col("level").alias("to_level"))


def session_summary(log: DataFrame) -> DataFrame:
    """One row per (listener, session): span, distinct events, plays and
    distinct (song, artist) pairs played."""
    events = distinct_events(identified(log), "userId", "sessionId", "ts", "page", "song", "artist")
    is_play = F.col("page") == PLAY_PAGE
    pair = F.when(is_play & F.col("song").isNotNull(), F.struct("song", "artist"))
    return (events.groupBy(text_to_bigint("userId").alias("user_id"), F.col("sessionId").alias("session_id"))
            .agg(epoch_ms_to_timestamp(F.min("ts")).alias("started_at"),
                 epoch_ms_to_timestamp(F.max("ts")).alias("ended_at"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(is_play).alias("plays"),
                 F.count_distinct(pair).alias("distinct_songs")))


def duplicate_events(log: DataFrame) -> DataFrame:
    """Events logged or delivered more than once: copies and distinct files.

    Rows are first counted per (event, file), so each event's files are a
    plain count in the second aggregation. Both aggregate map-side before
    shuffling, so a group of copies collapses in each task however large it is.
    Events are told apart by the digest of their row, so rows stay short.
    """
    shown = ["ts", "sessionId", "itemInSession", "userId", "page", "song"]
    per_file = (log.select(event_digest(log).alias("event"), *shown, "source_file")
                .groupBy("event", *shown, "source_file").agg(F.count(F.lit(1)).alias("n")))
    groups = per_file.groupBy("event", *shown).agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("files"))
    return (groups.filter(F.col("copies") > 1)
            .select(*shown, F.col("copies").cast("bigint"), F.col("files").cast("bigint")))


def late_events(log: DataFrame) -> DataFrame:
    """Rows that arrived in a daily file dated after their own UTC event date."""
    file_day = F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})-events[^/]*$", 1)
    dated = log.select(F.try_to_date(F.nullif(file_day, F.lit(""))).alias("file_date"),
                       epoch_ms_to_date("ts").alias("event_date"))
    return (dated.filter(F.col("file_date") > F.col("event_date"))
            .groupBy("file_date", "event_date").agg(F.count(F.lit(1)).alias("rows")))


def page_counts_by_level(log: DataFrame) -> DataFrame:
    """Distinct events per (page, level)."""
    return distinct_events(log, "page", "level").groupBy("page", "level").agg(F.count(F.lit(1)).alias("events"))


def plays_by_hour(log: DataFrame) -> DataFrame:
    """Distinct play events per UTC hour of day."""
    return (distinct_plays(log.filter(F.col("ts").isNotNull()), "ts")
            .groupBy(F.hour(epoch_ms_to_timestamp("ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays")))


def weekday_plays(log: DataFrame) -> DataFrame:
    """Distinct play events per UTC weekday, Sunday=1 to Saturday=7."""
    counts = (distinct_plays(log.filter(F.col("ts").isNotNull()), "ts")
              .groupBy(F.dayofweek(epoch_ms_to_timestamp("ts")).alias("weekday"))
              .agg(F.count(F.lit(1)).alias("plays")))
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return counts.select("weekday", F.element_at(names, F.col("weekday")).alias("day_name"), "plays")


def top_listeners(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` listeners with the most distinct plays, ties by user id."""
    counts = (distinct_plays(identified(log), "userId")
              .groupBy(text_to_bigint("userId").alias("user_id"))
              .agg(F.count(F.lit(1)).alias("plays")))
    return top_k(counts, [F.desc("plays"), F.asc_nulls_last("user_id")], k).select("rank", "user_id", "plays")


def unmatched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct plays with no exact catalogue match, per (song, artist), with
    how many of them would match when durations are cut to whole seconds.

    Both match tests are left joins against de-duplicated key sets of the
    catalogue, so a play never fans out.
    """
    # Counted first, so that the joins meet one row per key however often a song is played.
    events = distinct_plays(log, "song", "artist", "length").groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("n"))
    exact = (catalog.select(F.col("title").alias("e_title"), F.col("artist_name").alias("e_artist"),
                            F.col("duration").alias("e_duration"))
             .distinct().withColumn("e_hit", F.lit(True)))
    whole = (catalog.select(F.col("title").alias("w_title"), F.col("artist_name").alias("w_artist"),
                            truncated_whole("duration").alias("w_whole"))
             .distinct().withColumn("w_hit", F.lit(True)))
    tagged = events.join(exact, (events["song"] == exact["e_title"]) & (events["artist"] == exact["e_artist"])
                         & (events["length"] == exact["e_duration"]), "left")
    unmatched = tagged.filter(F.col("e_hit").isNull()).select("song", "artist", "length", "n")
    tagged2 = unmatched.join(whole, (unmatched["song"] == whole["w_title"])
                             & (unmatched["artist"] == whole["w_artist"])
                             & (truncated_whole(unmatched["length"]) == whole["w_whole"]), "left")
    return tagged2.groupBy("song", "artist").agg(
        F.sum("n").alias("plays"),
        F.sum(F.when(F.col("w_hit").isNotNull(), F.col("n")).otherwise(0)).alias("whole_second_matches"))


def song_alias_map(log: DataFrame, catalog: DataFrame, seconds: int = 5) -> DataFrame:
    """The best catalogue record for every logged (song, artist, length).

    Names match without regard to case and edge spaces, lengths within
    ``seconds``. The nearest length wins, then names equal as written, then
    the smallest ids. Lengths are also matched on coarse bins, so a name with
    very many recordings meets only those of about its length.
    """
    def bin_of(length: str) -> F.Column:
        return F.floor(F.col(length) / (seconds + 1)).cast("double")

    def plain(name: str) -> F.Column:
        return F.lower(F.trim(name))

    asked = (log.filter((F.col("page") == PLAY_PAGE) & F.col("song").isNotNull() & F.col("artist").isNotNull()
                        & F.col("length").isNotNull() & ~F.isnan("length"))
             .groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
             .select("*", plain("song").alias("k_song"), plain("artist").alias("k_artist"),
                     F.explode(F.array(*[bin_of("length") + i for i in (-1, 0, 1)])).alias("k_bin")))
    known = (catalog.groupBy("title", "artist_name", "duration")
             .agg(F.min(F.struct("song_id", "artist_id")).alias("ids"))
             .select("*", plain("title").alias("k_song"), plain("artist_name").alias("k_artist"),
                     bin_of("duration").alias("k_bin")))
    off = F.round(F.abs(F.col("duration") - F.col("length")), 5)
    altered = (F.col("title") != F.col("song")) | (F.col("artist_name") != F.col("artist"))
    best = F.min(F.when(off <= seconds, F.struct(off.alias("off"), altered.alias("altered"), "ids"))).alias("best")
    return (asked.join(known, ["k_song", "k_artist", "k_bin"], "left")
            .groupBy("song", "artist", "length").agg(F.max("plays").alias("plays"), best)
            .select("song", "artist", "length", "plays", "best.ids.song_id", "best.ids.artist_id",
                    F.col("best.off").alias("seconds_off")))


def artist_play_counts(fact_lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays and distinct listeners per artist of the upsert load's fact."""
    per_artist = (fact_lookup.filter(F.col("artist_id").isNotNull())
                  .groupBy("artist_id")
                  .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")))
    names = dim_artists_first(catalog).select("artist_id", "name")
    return per_artist.join(names, "artist_id", "left").select("artist_id", "name", "plays", "listeners")


def play_match_coverage(fact_lookup: DataFrame) -> DataFrame:
    """Fact rows, and how many found both a song and an artist."""
    return fact_lookup.agg(F.count(F.lit(1)).alias("plays"),
                           F.count_if(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
                           .alias("matched"))


def top_songs_by_level(fact_with_title: DataFrame) -> DataFrame:
    """Plays per (title, level) of the lake fact: which songs are played most."""
    return fact_with_title.groupBy("title", "level").agg(F.count(F.lit(1)).alias("plays"))


def plays_by_gender_level(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """Lake-fact plays per listener gender and the fact row's level.

    Users has one row per id, so the left join never multiplies fact rows.
    """
    users = dim_users_current(staged).select(F.col("user_id").alias("u_id"), "gender")
    # Counted first, so that the join meets a busy listener once per level.
    played = fact.groupBy("user_id", "level").agg(F.count(F.lit(1)).alias("n"))
    joined = played.join(users, played["user_id"] == users["u_id"], "left")
    return joined.groupBy("gender", "level").agg(F.sum("n").alias("plays"))



def weekly_level_switches(log: DataFrame) -> DataFrame:
    """Upgrades (free to paid) and downgrades (paid to free) per ISO week,
    the week named by its Monday; other level changes are not counted."""
    changes = user_level_changes(log)
    return (changes.groupBy(F.to_date(F.date_trunc("week", "changed_at")).alias("week_start"))
            .agg(F.count_if((F.col("from_level") == "free") & (F.col("to_level") == "paid")).alias("upgrades"),
                 F.count_if((F.col("from_level") == "paid") & (F.col("to_level") == "free")).alias("downgrades")))


def artist_catalog_sizes(catalog: DataFrame) -> DataFrame:
    """Per artist id: catalogue records, distinct songs, and the first and
    last known release year (year 0 means unknown and is left out)."""
    known_year = F.when(F.col("year") != 0, F.col("year"))
    return (catalog.filter(F.col("artist_id").isNotNull())
            .groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("song_id").alias("songs"),
                 F.min(known_year).alias("first_year"), F.max(known_year).alias("last_year")))


def paid_share_by_hour(log: DataFrame) -> DataFrame:
    """Distinct play events per UTC hour of day, how many were at the paid
    level, and that share."""
    plays_ = distinct_plays(log.filter(F.col("ts").isNotNull()), "ts", "level")
    counts = (plays_.groupBy(F.hour(epoch_ms_to_timestamp("ts")).alias("hour"))
              .agg(F.count(F.lit(1)).alias("plays"), F.count_if(F.col("level") == "paid").alias("paid_plays")))
    return counts.withColumn("paid_share", F.col("paid_plays") / F.col("plays"))


def weekly_retention(log: DataFrame) -> DataFrame:
    """Listener retention by cohort: listeners grouped by the ISO week
    (Monday) of their first play, and for each later week how many of them
    played again (week 0 is the cohort itself).

    Plays are first reduced to distinct (listener, week) pairs, so a very
    active listener contributes one row per week; each listener's cohort is a
    per-listener minimum over those pairs.
    """
    weeks = (identified(log).filter(F.col("page") == PLAY_PAGE)
             .select(text_to_bigint("userId").alias("user_id"),
                     F.to_date(F.date_trunc("week", epoch_ms_to_timestamp("ts"))).alias("week"))
             .filter(F.col("week").isNotNull()).distinct())
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    return (weeks.join(cohorts, "user_id")
            .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
            .agg(F.count(F.lit(1)).alias("listeners")))
