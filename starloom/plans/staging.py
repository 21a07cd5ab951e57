"""Staging of the activity log and the song catalogue.

Every star load starts here: raw log rows become typed events (one staged
row per logged row), and the catalogue is read as it is or cut to whole
units as the refresh load's staging tables store it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.scalar import (
    epoch_ms_to_timestamp,
    is_blank,
    nan_to_null,
    text_to_bigint,
    whole_units,
)
from starloom.sources.key_index import key_digest
from starloom.sources.schemas import LOG_COLUMNS

# Page that marks a song play (case-sensitive).
PLAY_PAGE = "NextSong"

STAGED_EVENT_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
    "method", "page", "registration", "sessionId", "song", "status", "ts", "start_time", "userAgent", "userId",
]

# Order that decides which of a listener's events came first.
EVENT_ORDER = ("ts", "sessionId", "itemInSession")


def stage_events(log: DataFrame, **more: Column) -> DataFrame:
    """Typed events, one per logged row (repeats and late rows kept).

    userId becomes a bigint (null when empty or blank), NaN lengths and
    registrations become null, and start_time is ts as a UTC timestamp with
    milliseconds. Other values are copied unchanged. ``more`` adds columns
    computed from the raw row.
    """
    typed = {
        "length": nan_to_null("length").alias("length"),
        "registration": nan_to_null("registration").alias("registration"),
        "userId": text_to_bigint("userId").alias("userId"),
        "start_time": epoch_ms_to_timestamp("ts").alias("start_time"),
        "sessionId": F.col("sessionId").cast("bigint").alias("sessionId"),
    }
    return log.select(*[typed.get(c, F.col(c)) for c in STAGED_EVENT_COLUMNS],
                      *[column.alias(name) for name, column in more.items()])


def plays(staged: DataFrame) -> DataFrame:
    """Staged events that are song plays."""
    return staged.filter(F.col("page") == PLAY_PAGE)


def event_digest(log: DataFrame) -> Column:
    """128-bit digest of a raw log row without its file; equal rows have equal digests.

    Null differs from every text, and NaN equals NaN.
    """
    # Adding zero makes -0.0 and 0.0 one value, as grouping does.
    values = [F.col(c) + F.lit(0.0) if t == "double" else F.col(c) for c, t in log.select(*LOG_COLUMNS).dtypes]
    return key_digest(values)


def distinct_events(log: DataFrame, *columns: str) -> DataFrame:
    """The given columns (default: all) of each event: raw log rows equal in every column but
    the file they arrived in are copies (logged twice or delivered again) and
    count once.

    Rows are told apart by their digest, so only it and the given columns are
    held and shuffled, not the whole rows. The deduplication aggregates
    map-side before it shuffles, so even a group of copies holding a large
    share of all rows collapses in each task first.
    """
    return log.select(event_digest(log).alias("__event"), *(columns or LOG_COLUMNS)).distinct().drop("__event")


def distinct_plays(log: DataFrame, *columns: str) -> DataFrame:
    """The given columns of each play event of the raw log; the page filter
    runs before the shuffle and is pushed into the scan."""
    return distinct_events(log.filter(F.col("page") == PLAY_PAGE), *columns)


def identified(log: DataFrame) -> DataFrame:
    """Raw log rows of a known listener (userId neither empty nor blank)."""
    return log.filter(~is_blank("userId"))


def stage_songs_whole_units(catalog: DataFrame) -> DataFrame:
    """The catalogue as the refresh load stages it: durations and coordinates
    keep only their whole part (truncated toward zero, decimal(18,0))."""
    return catalog.select(
        *[whole_units(c).alias(c) if c in ("duration", "artist_latitude", "artist_longitude") else F.col(c)
          for c in catalog.columns])


def stage_events_whole_units(staged: DataFrame) -> DataFrame:
    """Staged events as the refresh load stores them: length and registration
    keep only their whole part."""
    return staged.select(*[whole_units(c).alias(c) if c in ("length", "registration") else F.col(c)
                           for c in staged.columns])
