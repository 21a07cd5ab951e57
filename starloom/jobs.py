"""Runnable jobs: each takes a session and the folder holding the input
tables (``<root>/<table>.parquet``) and returns its result as a DataFrame.

They are thin: read the inputs, call the plan, select the published columns.
Writing the result is left to the caller (``df.write...``), except for the
jobs whose purpose is a load; those live in ``starloom.plans.loads``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.quality import conflicting_ids
from starloom.operators.relational import profile_columns, union_all
from starloom.plans import activity, history, lookups, masters, star, tweets
from starloom.plans.staging import stage_events as _stage_events
from starloom.sources.tables import (
    EVENT_CSV_LINES,
    IMAGE_PREDICTIONS,
    INPUT_TABLES,
    LISTEN_LOG,
    LOG_FILE_ARRIVALS,
    SONG_CATALOG,
    TWEET_ARCHIVE,
    TWEET_ENGAGEMENT,
    read_table,
)


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LISTEN_LOG)


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SONG_CATALOG)


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return _stage_events(_log(spark, root))


def _master(spark: SparkSession, root: str) -> DataFrame:
    return tweets.tweet_master(read_table(spark, root, TWEET_ARCHIVE), read_table(spark, root, IMAGE_PREDICTIONS),
                               read_table(spark, root, TWEET_ENGAGEMENT))


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EVENT_CSV_LINES)


# ------------------------------------------------------------ staging, star

def stage_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed events, one per logged row: blank user ids null, NaN lengths null, start_time in UTC."""
    return _staged(spark, root)


def dim_songs_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension as distinct catalogue tuples (warehouse, lake and refresh loads)."""
    return star.dim_songs_distinct(_catalog(spark, root))


def dim_songs_first(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension, one row per id from its first record (upsert load)."""
    return star.dim_songs_first(_catalog(spark, root))


def dim_artists_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension as distinct tuples; conflicting records give several rows."""
    return star.dim_artists_distinct(_catalog(spark, root))


def dim_artists_first(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension, one row per id from its first record (upsert load)."""
    return star.dim_artists_first(_catalog(spark, root))


def dim_users_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension as distinct listener tuples of plays."""
    return star.dim_users_distinct(_staged(spark, root))


def dim_users_current(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension, one row per listener: first-seen names, last-seen level."""
    return star.dim_users_current(_staged(spark, root))


def song_master_ids(spark: SparkSession, root: str) -> DataFrame:
    """One master id for all catalogue ids of the same song."""
    return masters.song_master_ids(_catalog(spark, root))


def dim_users_history(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension with history: one row per period of unchanged names, gender and level."""
    return history.dim_users_history(_log(spark, root))


def hourly_run_history(spark: SparkSession, root: str) -> DataFrame:
    """What each hourly run finds, in the order log files landed, and the totals after it."""
    return history.run_history(_log(spark, root), read_table(spark, root, LOG_FILE_ARRIVALS))


def play_load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Plays per day as logged and as each star load counts them."""
    return history.play_load_reconciliation(_log(spark, root), _catalog(spark, root))


def dim_time_plays(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension of distinct play times, weekday Sunday=1 (lake load)."""
    return star.dim_time_plays(_staged(spark, root), "sunday1")


def dim_time_events(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension of distinct event times, weekday Sunday=0 (warehouse load)."""
    return star.dim_time_events(_staged(spark, root), "sunday0")


def dim_time_from_fact(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension with one row per refresh-fact row (refresh load)."""
    return star.dim_time_from_fact(fact_plays_hashed(spark, root), "sunday0")


def fact_plays_matched(spark: SparkSession, root: str) -> DataFrame:
    """Distinct plays matched exactly to the catalogue, with the artist's location."""
    return star.fact_plays_matched(_staged(spark, root), _catalog(spark, root))


def fact_plays_hashed(spark: SparkSession, root: str) -> DataFrame:
    """All plays matched at whole seconds, keyed by a hash of session and time."""
    return star.fact_plays_hashed(_staged(spark, root), _catalog(spark, root))


def fact_plays_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every play once with the smallest matching song id, numbered in play order."""
    return star.fact_plays_lookup(_staged(spark, root), _catalog(spark, root))


def song_partition_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (year, artist_id) partition of the lake load's songs dataset."""
    songs = star.dim_songs_distinct(_catalog(spark, root))
    return songs.groupBy("year", "artist_id").count().withColumnRenamed("count", "songs")


# ---------------------------------------------------------------- activity

def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listeners and paying listeners per UTC day."""
    return activity.daily_active_users(_log(spark, root))


def daily_listeners_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct listeners per UTC day (HyperLogLog, within a few percent)."""
    return activity.daily_listeners_approx(_log(spark, root))


def user_level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every switch of a listener between free and paid, with its time."""
    return activity.user_level_changes(_log(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per listening session: span, events, plays and distinct songs."""
    return activity.session_summary(_log(spark, root))


def duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    """Events logged or delivered more than once, with copies and files."""
    return activity.duplicate_events(_log(spark, root))


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Rows that arrived in a daily file dated after their own event date."""
    return activity.late_events(_log(spark, root))


def page_counts_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events per page and subscription level."""
    return activity.page_counts_by_level(_log(spark, root))


def plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Distinct plays per UTC hour of day."""
    return activity.plays_by_hour(_log(spark, root))


def weekday_plays(spark: SparkSession, root: str) -> DataFrame:
    """Distinct plays per UTC weekday (Sunday=1) with the day's name."""
    return activity.weekday_plays(_log(spark, root))


def top_listeners(spark: SparkSession, root: str) -> DataFrame:
    """The ten listeners with the most distinct plays."""
    return activity.top_listeners(_log(spark, root))


def unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays without an exact catalogue match, with how many match at whole seconds."""
    return activity.unmatched_plays(_log(spark, root), _catalog(spark, root))


def song_alias_map(spark: SparkSession, root: str) -> DataFrame:
    """The best catalogue record for every logged song, despite case, edge spaces and small differences in length."""
    return activity.song_alias_map(_log(spark, root), _catalog(spark, root))


def artist_play_counts(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct listeners per artist of the upsert load's fact."""
    catalog = _catalog(spark, root)
    return activity.artist_play_counts(star.fact_plays_lookup(_staged(spark, root), catalog, None), catalog)


def play_match_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of the upsert load, and how many found a song and an artist."""
    return activity.play_match_coverage(star.fact_plays_lookup(_staged(spark, root), _catalog(spark, root), None))


def top_songs_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Plays per title and subscription level over the lake fact."""
    fact = star.fact_plays_matched(_staged(spark, root), _catalog(spark, root), keep_title=True)
    return activity.top_songs_by_level(fact)


def plays_by_gender_level(spark: SparkSession, root: str) -> DataFrame:
    """Lake-fact plays per listener gender and subscription level."""
    staged = _staged(spark, root)
    return activity.plays_by_gender_level(star.fact_plays_matched(staged, _catalog(spark, root)), staged)


def catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Song and artist ids whose catalogue records disagree, with records and variants."""
    catalog = _catalog(spark, root)
    songs = conflicting_ids(catalog, "song_id", ["title", "artist_id", "year", "duration"], "song")
    artists = conflicting_ids(catalog, "artist_id",
                              ["artist_name", "artist_location", "artist_latitude", "artist_longitude"], "artist")
    return songs.unionByName(artists)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type and non-null count of every column of the six input tables."""
    return union_all([profile_columns(read_table(spark, root, t), t) for t in INPUT_TABLES])


# ------------------------------------------------------------------ lookups

def event_extract(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the CSV exports that name an artist, cut to the eleven lookup columns."""
    return lookups.event_extract(_lines(spark, root))


def play_at_session_item(spark: SparkSession, root: str) -> DataFrame:
    """Lookup table: what played at each session item (last line wins)."""
    return lookups.play_at_session_item(lookups.event_extract_with_order(_lines(spark, root)))


def session_playlist(spark: SparkSession, root: str) -> DataFrame:
    """Lookup table: a user's session in item order, with names."""
    return lookups.session_playlist(lookups.event_extract_with_order(_lines(spark, root)))


def song_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Lookup table: every listener of each title."""
    return lookups.song_listeners(lookups.event_extract_with_order(_lines(spark, root)))


# ------------------------------------------------------------------- tweets

def tweet_master_build(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned tweet master: originals, predictions, engagement, one row per stage."""
    return _master(spark, root)


def tweet_stage_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per set dog-stage flag of each archived tweet."""
    return tweets.tweet_stage_rows(read_table(spark, root, TWEET_ARCHIVE))


def tweet_rating_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Ratings repaired from the first 'n/10' where the denominator is not 10."""
    return tweets.tweet_rating_repairs(read_table(spark, root, TWEET_ARCHIVE))


def tweet_best_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Position of the most confident image prediction per tweet."""
    return tweets.tweet_best_prediction(read_table(spark, root, IMAGE_PREDICTIONS))


def tweet_missing_url_audit(spark: SparkSession, root: str) -> DataFrame:
    """Original tweets without a photo URL, beside the engagement media URL."""
    return tweets.tweet_missing_url_audit(read_table(spark, root, TWEET_ARCHIVE),
                                          read_table(spark, root, TWEET_ENGAGEMENT))


def best_prediction_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each prediction position is the most confident one."""
    return tweets.best_prediction_counts(_master(spark, root))


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Master rows per dog stage."""
    return tweets.stage_counts(_master(spark, root))


def tweet_time_range(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest tweet time in the master."""
    return tweets.tweet_time_range(_master(spark, root))


def tweet_sample(spark: SparkSession, root: str) -> DataFrame:
    """An exact-size reproducible random sample of master rows for review."""
    return tweets.tweet_sample(_master(spark, root))


def stage_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating numerator per dog stage among ratings out of 10."""
    return tweets.stage_mean_rating(_master(spark, root))


def monthly_favorites(spark: SparkSession, root: str) -> DataFrame:
    """Total favourites per calendar month of tweeting."""
    return tweets.monthly_favorites(_master(spark, root))


def monthly_favorites_trimmed(spark: SparkSession, root: str) -> DataFrame:
    """Monthly favourites without the partial first and last months."""
    return tweets.monthly_favorites_trimmed(_master(spark, root))


def most_retweeted(spark: SparkSession, root: str) -> DataFrame:
    """The most retweeted master rows, ties included."""
    return tweets.most_retweeted(_master(spark, root))


def top_breeds(spark: SparkSession, root: str) -> DataFrame:
    """The ten commonest first-prediction dog breeds."""
    return tweets.top_breeds(_master(spark, root))


def top_p2_confidence(spark: SparkSession, root: str) -> DataFrame:
    """The ten master rows with the highest second-prediction confidence."""
    return tweets.top_p2_confidence(_master(spark, root))


def weekly_level_switches(spark: SparkSession, root: str) -> DataFrame:
    """Upgrades and downgrades between free and paid per ISO week."""
    return activity.weekly_level_switches(_log(spark, root))


def artist_catalog_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue records, songs and known release years per artist."""
    return activity.artist_catalog_sizes(_catalog(spark, root))


def paid_share_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Distinct plays per UTC hour with the paid count and share."""
    return activity.paid_share_by_hour(_log(spark, root))


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Listeners per first-play week cohort still playing 0, 1, 2... weeks later."""
    return activity.weekly_retention(_log(spark, root))
