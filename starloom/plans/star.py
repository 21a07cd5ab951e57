"""Dimensions and facts of the play star: songplays, users, songs, artists, time.

The loads differ in how they deduplicate and match (see ``plans.loads``):

* the upsert load keeps the first catalogue record per id and the latest
  level per user, looks each play up once and numbers the fact;
* the warehouse and lake loads keep distinct tuples and inner-join plays to
  every matching catalogue record, carrying the artist's location;
* the refresh load matches at whole seconds, keeps unmatched plays and keys
  the fact by a hash of session and time.

Plays and catalogue share no key, so they are matched on title, artist name
and duration. The catalogue side is not forced into a broadcast: adaptive
execution broadcasts it only when its runtime size is under the threshold and
otherwise shuffles, splitting the partitions of very popular songs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.scalar import (
    calendar_parts,
    epoch_ms_to_second,
    hash_key,
    truncated_whole,
    weekday_number,
)
from starloom.operators.merge import first_and_last, surrogate_id
from starloom.operators.relational import join_lookup_one
from starloom.plans.staging import EVENT_ORDER, plays

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]
FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]

def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def _artist_projection() -> list[Column]:
    return [F.col("artist_id"), F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude")]


# ------------------------------------------------------------------- songs

def dim_songs_distinct(catalog: DataFrame) -> DataFrame:
    """One row per distinct (song_id, title, artist_id, year, duration)."""
    return catalog.select(*SONG_COLUMNS).distinct()


def dim_songs_first(catalog: DataFrame) -> DataFrame:
    """One row per song id from its first record: files in byte order, then
    title, artist_id, year, duration ascending with nulls last."""
    rest = ["title", "artist_id", "year", "duration"]
    order = [F.col("source_file")] + [x for c in rest for x in _nulls_last(c)]
    pick = F.min(F.struct(*order, *[F.col(c).alias(f"v_{c}") for c in rest]))
    return (catalog.filter(F.col("song_id").isNotNull())
            .groupBy("song_id").agg(pick.alias("p"))
            .select("song_id", *[F.col(f"p.v_{c}").alias(c) for c in rest]))


# ----------------------------------------------------------------- artists

def dim_artists_distinct(catalog: DataFrame) -> DataFrame:
    """One row per distinct artist tuple; conflicting records give one row each."""
    return catalog.select(*_artist_projection()).distinct().select(*ARTIST_COLUMNS)


def dim_artists_first(catalog: DataFrame) -> DataFrame:
    """One row per artist id from its first record: files in byte order, then
    song_id, then the artist's values ascending with nulls last."""
    projected = catalog.select("source_file", "song_id", *_artist_projection())
    rest = ["name", "location", "latitude", "longitude"]
    order = [F.col("source_file"), *_nulls_last("song_id")] + [x for c in rest for x in _nulls_last(c)]
    pick = F.min(F.struct(*order, *[F.col(c).alias(f"v_{c}") for c in rest]))
    return (projected.filter(F.col("artist_id").isNotNull())
            .groupBy("artist_id").agg(pick.alias("p"))
            .select("artist_id", *[F.col(f"p.v_{c}").alias(c) for c in rest]))


# ------------------------------------------------------------------- users

def dim_users_distinct(staged: DataFrame) -> DataFrame:
    """Distinct listener tuples of plays; a listener seen at two levels or
    under two surnames has several rows. Plays without a user are kept."""
    return (plays(staged)
            .select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level")
            .distinct())


def users_first_last(staged_plays: DataFrame) -> DataFrame:
    """Per listener: names and gender of the first play, level of the last,
    with the first and last order values (so later batches can be merged)."""
    known = staged_plays.filter(F.col("userId").isNotNull())
    out = first_and_last(known, ["userId"], list(EVENT_ORDER), ["firstName", "lastName", "gender"], ["level"])
    return out.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                      F.col("lastName").alias("last_name"), "gender", "level", "first_order", "last_order")


def dim_users_current(staged: DataFrame) -> DataFrame:
    """One row per listener: first-seen names and gender, last-seen level,
    ordered by (ts, sessionId, itemInSession)."""
    return users_first_last(plays(staged)).select(*USER_COLUMNS)


# -------------------------------------------------------------------- time

def time_rows(start_time: DataFrame, weekday_convention: str) -> DataFrame:
    """Calendar parts of each start_time row (no deduplication)."""
    parts = calendar_parts("start_time")
    return start_time.select("start_time", *[parts[p].alias(p) for p in ("hour", "day", "week", "month", "year")],
                             weekday_number("start_time", weekday_convention).alias("weekday")).select(*TIME_COLUMNS)


def dim_time_plays(staged: DataFrame, weekday_convention: str = "sunday1") -> DataFrame:
    """One row per distinct play start time (Sunday=1 numbering by default)."""
    times = plays(staged).select("start_time").filter(F.col("start_time").isNotNull()).distinct()
    return time_rows(times, weekday_convention)


def dim_time_events(staged: DataFrame, weekday_convention: str = "sunday0") -> DataFrame:
    """One row per distinct start time of any event (Sunday=0 numbering)."""
    times = staged.select("start_time").filter(F.col("start_time").isNotNull()).distinct()
    return time_rows(times, weekday_convention)


def dim_time_from_fact(fact: DataFrame, weekday_convention: str = "sunday0") -> DataFrame:
    """One row per fact row, repeated start times kept (Sunday=0 numbering)."""
    return time_rows(fact.select("start_time"), weekday_convention)


# ------------------------------------------------------------------- facts

def _catalog_match_side(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("title").alias("c_title"), F.col("artist_name").alias("c_artist"),
                          F.col("duration").alias("c_duration"), F.col("song_id"), F.col("artist_id"),
                          F.col("artist_location").alias("c_location"))


def matched_plays(staged: DataFrame, catalog: DataFrame, all_events: bool = False) -> DataFrame:
    """Plays (or all events) inner-joined to every catalogue record with the
    same title, artist name and exact duration; text compared byte for byte."""
    events = staged if all_events else plays(staged)
    events = events.select("start_time", "userId", "level", "sessionId", "userAgent", "song", "artist", "length")
    side = _catalog_match_side(catalog)
    cond = ((events["song"] == side["c_title"]) & (events["artist"] == side["c_artist"])
            & (events["length"] == side["c_duration"]))
    return events.join(side, cond, "inner")


def fact_plays_matched(staged: DataFrame, catalog: DataFrame, all_events: bool = False,
                       keep_title: bool = False) -> DataFrame:
    """Distinct matched plays carrying the artist's location (lake and
    warehouse loads). With ``keep_title`` the play's title is carried too."""
    joined = matched_plays(staged, catalog, all_events)
    cols = [F.col("start_time"), F.col("userId").alias("user_id"), F.col("level"), F.col("song_id"),
            F.col("artist_id"), F.col("sessionId").alias("session_id"), F.col("c_location").alias("location"),
            F.col("userAgent").alias("user_agent")]
    if keep_title:
        cols.append(F.col("song").alias("title"))
    return joined.select(*cols).distinct()


# Columns of the catalogue's whole-second match keys; a table of them
# bucketed on the first three joins to plays without shuffling the catalogue.
WHOLE_MATCH_KEYS = ("c_title", "c_artist", "c_whole")


def whole_second_match_keys(catalog: DataFrame) -> DataFrame:
    """Catalogue records cut to their whole-second match keys and ids."""
    return catalog.select(F.col("title").alias("c_title"), F.col("artist_name").alias("c_artist"),
                          truncated_whole("duration").alias("c_whole"), "song_id", "artist_id")


def fact_plays_hashed(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    """All plays, repeats kept, left-joined at whole seconds to every matching
    catalogue record and keyed by an MD5 of session and start second."""
    return fact_plays_hashed_keys(staged, whole_second_match_keys(catalog))


def fact_plays_hashed_keys(staged: DataFrame, side: DataFrame) -> DataFrame:
    """The hashed fact against prepared match keys (see
    ``whole_second_match_keys``), for example a table bucketed on them."""
    events = plays(staged).select("ts", "userId", "level", "sessionId", "location", "userAgent", "song",
                                  "artist", "length")
    cond = ((events["song"] == side["c_title"]) & (events["artist"] == side["c_artist"])
            & (truncated_whole(events["length"]) == side["c_whole"]))
    joined = events.join(side, cond, "left")
    start = epoch_ms_to_second("ts")
    return joined.select(
        hash_key("sessionId", start).alias("songplay_id"), start.alias("start_time"),
        F.col("userId").alias("user_id"), "level", "song_id", "artist_id", F.col("sessionId").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent"))


def lookup_candidates(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs of a one-row-per-id songs dimension with their artist's name."""
    return songs.join(artists.select("artist_id", "name"), "artist_id", "inner")


def fact_plays_lookup(staged: DataFrame, catalog: DataFrame, first_id: int | Column | None = 1) -> DataFrame:
    """Every play once, with the smallest matching song id of the first-wins
    dimensions built from ``catalog`` (or nulls), numbered from ``first_id``
    (unnumbered, without the songplay_id column, when ``first_id`` is None)."""
    return fact_plays_lookup_dims(staged, dim_songs_first(catalog), dim_artists_first(catalog), first_id)


def fact_plays_lookup_dims(staged: DataFrame, songs: DataFrame, artists: DataFrame,
                           first_id: int | Column | None = 1) -> DataFrame:
    """Every play once, ids looked up in the given songs and artists
    dimensions (one row per id each), numbered from ``first_id`` in play
    order (ts, session, item, user, then the other columns)."""
    events = plays(staged).select("ts", "userId", "level", "sessionId", "itemInSession", "location",
                                  "userAgent", "song", "artist", "length")
    looked = join_lookup_one(events, lookup_candidates(songs, artists),
                             [("song", "title"), ("artist", "name"), ("length", "duration")],
                             order=["song_id"], take=["song_id", "artist_id"])
    fact = looked.select(
        F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
        F.col("itemInSession").alias("__item"))
    if first_id is None:
        return fact.select(*FACT_COLUMNS)
    order = ["start_time", "session_id", "__item", "user_id", "level", "song_id", "artist_id", "location",
             "user_agent"]
    numbered = surrogate_id(fact, order, first_id, name="songplay_id")
    return numbered.select("songplay_id", *FACT_COLUMNS)
