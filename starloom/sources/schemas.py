"""Declared schemas of the raw inputs, so no job pays for schema inference.

Field names are the exact names used in the source files: JSON field lookup is
case-sensitive and a misspelt name silently reads as null.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One song per JSON record of the catalogue.
SONG_FIELDS = [
    ("song_id", T.StringType()),
    ("num_songs", T.IntegerType()),
    ("artist_id", T.StringType()),
    ("artist_latitude", T.DoubleType()),
    ("artist_longitude", T.DoubleType()),
    ("artist_location", T.StringType()),
    ("artist_name", T.StringType()),
    ("title", T.StringType()),
    ("duration", T.DoubleType()),
    ("year", T.IntegerType()),
]
SONG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SONG_FIELDS])

# One activity event per JSON line of the daily log files. userId is text
# because logged-out events carry an empty string.
LOG_FIELDS = [
    ("artist", T.StringType()),
    ("auth", T.StringType()),
    ("firstName", T.StringType()),
    ("gender", T.StringType()),
    ("itemInSession", T.IntegerType()),
    ("lastName", T.StringType()),
    ("length", T.DoubleType()),
    ("level", T.StringType()),
    ("location", T.StringType()),
    ("method", T.StringType()),
    ("page", T.StringType()),
    ("registration", T.DoubleType()),
    ("sessionId", T.LongType()),
    ("song", T.StringType()),
    ("status", T.IntegerType()),
    ("ts", T.LongType()),
    ("userAgent", T.StringType()),
    ("userId", T.StringType()),
]
LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOG_FIELDS])
LOG_COLUMNS = [n for n, _ in LOG_FIELDS]

# Header of the daily CSV exports of the activity log (no user agent).
EVENT_CSV_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userId",
]
EVENT_CSV_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in EVENT_CSV_COLUMNS])

# Tweet archive export (CSV).
TWEET_ARCHIVE_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("in_reply_to_user_id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweeted_status_id", T.LongType()),
    T.StructField("retweeted_status_user_id", T.LongType()),
    T.StructField("retweeted_status_timestamp", T.StringType()),
    T.StructField("expanded_urls", T.StringType()),
    T.StructField("rating_numerator", T.IntegerType()),
    T.StructField("rating_denominator", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("doggo", T.StringType()),
    T.StructField("floofer", T.StringType()),
    T.StructField("pupper", T.StringType()),
    T.StructField("puppo", T.StringType()),
])

# Image predictions (tab-separated text).
IMAGE_PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("jpg_url", T.StringType()),
    T.StructField("img_num", T.IntegerType()),
    T.StructField("p1", T.StringType()),
    T.StructField("p1_conf", T.DoubleType()),
    T.StructField("p1_dog", T.BooleanType()),
    T.StructField("p2", T.StringType()),
    T.StructField("p2_conf", T.DoubleType()),
    T.StructField("p2_dog", T.BooleanType()),
    T.StructField("p3", T.StringType()),
    T.StructField("p3_conf", T.DoubleType()),
    T.StructField("p3_dog", T.BooleanType()),
])

# The five engagement fields picked from each fetched tweet (JSON lines);
# the nested entities object is kept whole.
MEDIA_ENTITIES = T.StructType([
    T.StructField("media", T.ArrayType(T.StructType([T.StructField("expanded_url", T.StringType())]))),
])
TWEET_ENGAGEMENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("entities", MEDIA_ENTITIES),
])
