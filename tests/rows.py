"""Builders of small invented input frames for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.sources.schemas import LOG_FIELDS, SONG_FIELDS

LOG_TABLE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in LOG_FIELDS]
                                + [T.StructField("source_file", T.StringType())])
CATALOG_TABLE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in SONG_FIELDS]
                                    + [T.StructField("source_file", T.StringType())])

_LOG_DEFAULTS = {n: None for n, _ in LOG_FIELDS}
_LOG_DEFAULTS.update(auth="Logged In", method="PUT", status=200, level="free",
                     source_file="log_data/2018/11/c00/2018-11-01-events.json")


def log_rows(spark: SparkSession, *rows: dict) -> DataFrame:
    """Raw log rows; unspecified fields take defaults (a logged-in event)."""
    names = [f.name for f in LOG_TABLE_SCHEMA.fields]
    data = [tuple({**_LOG_DEFAULTS, **r}.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, LOG_TABLE_SCHEMA)


def play(ts: int, user: str, song: str, artist: str, length: float, **extra) -> dict:
    return {"page": "NextSong", "ts": ts, "userId": user, "song": song, "artist": artist, "length": length,
            "sessionId": extra.pop("sessionId", 1), "itemInSession": extra.pop("itemInSession", 0), **extra}


def catalog_rows(spark: SparkSession, *rows: dict) -> DataFrame:
    names = [f.name for f in CATALOG_TABLE_SCHEMA.fields]
    base = {n: None for n in names}
    base.update(num_songs=1, year=0, source_file="song_data/A/A/A/TRAAAAA.json")
    data = [tuple({**base, **r}.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, CATALOG_TABLE_SCHEMA)


def song(song_id: str, title: str, artist_id: str, artist_name: str, duration: float, **extra) -> dict:
    return {"song_id": song_id, "title": title, "artist_id": artist_id, "artist_name": artist_name,
            "duration": duration, **extra}
