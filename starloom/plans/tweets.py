"""Wrangling of a tweet archive with image predictions and engagement counts.

The cleaned master table keeps original tweets only (no retweets or
replies), one row per (tweet, dog stage), with repaired ratings, readable
prediction labels, the most confident prediction and the engagement counts.
The reports below all read that master table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.scalar import (
    argmax_columns,
    clean_label,
    null_if_sentinel,
    parse_timestamp,
)
from starloom.operators.relational import (
    collapse_flags,
    join_enrich,
    period_sum,
    rows_at_max,
    sample_n,
    top_k,
    trim_edge_periods,
    value_counts,
)
from starloom.session import use_job_settings
from starloom.sources.files import scan_csv, scan_json_fields, scan_tsv
from starloom.sources.schemas import IMAGE_PREDICTIONS_SCHEMA, TWEET_ARCHIVE_SCHEMA, TWEET_ENGAGEMENT_SCHEMA
from starloom.sources.sinks import write_csv

# The four dog-stage flag columns and the text that marks an unset flag.
STAGE_COLUMNS = ("doggo", "floofer", "pupper", "puppo")
UNSET = "None"

# Columns describing retweets and replies, dropped once those are filtered out.
REPLY_RETWEET_COLUMNS = ("in_reply_to_status_id", "in_reply_to_user_id", "retweeted_status_id",
                         "retweeted_status_user_id", "retweeted_status_timestamp")

# A rating written in the text: a run of ASCII digits directly followed by
# '/10'. Kept as found, so '9.75/10' reads 75 and '88/100' reads 88.
RATING_PATTERN = r"([0-9]+)/10"

# Layout of the archive's timestamp text, such as '2020-08-26 12:15:40 +0000'.
ARCHIVE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss Z"

MASTER_COLUMNS = [
    "tweet_id", "timestamp", "source", "text", "expanded_urls", "rating_numerator", "rating_denominator",
    "name", "dog_stage", "jpg_url", "p1", "p1_conf", "p1_dog", "p2", "p2_conf", "p2_dog", "p3", "p3_conf",
    "p3_dog", "retweet_count", "favorite_count", "created_at", "best_prediction",
]


def originals(archive: DataFrame) -> DataFrame:
    """Tweets that are neither retweets nor replies."""
    return archive.filter(F.col("retweeted_status_id").isNull() & F.col("in_reply_to_status_id").isNull())


def tweet_stage_rows(archive: DataFrame) -> DataFrame:
    """One row per set stage flag; a tweet with none gets one null row."""
    return collapse_flags(archive.select("tweet_id", *STAGE_COLUMNS), list(STAGE_COLUMNS), "dog_stage", UNSET)


def repair_ratings(df: DataFrame) -> DataFrame:
    """Where the denominator is not 10 and the text holds 'n/10', take n/10.

    Adds ``repaired``; rows out of 10 are never changed.
    """
    hit = F.coalesce((F.col("rating_denominator") != 10) & F.col("text").rlike(RATING_PATTERN), F.lit(False))
    found = F.regexp_extract("text", RATING_PATTERN, 1).try_cast("int")
    return (df.withColumn("repaired", hit)
            .withColumn("rating_numerator", F.when(hit, found).otherwise(F.col("rating_numerator")))
            .withColumn("rating_denominator", F.when(hit, F.lit(10)).otherwise(F.col("rating_denominator"))))


def tweet_rating_repairs(archive: DataFrame) -> DataFrame:
    """Ratings of every archived tweet after repair, flagged when changed."""
    return repair_ratings(archive).select("tweet_id", "rating_numerator", "rating_denominator", "repaired")


def tweet_best_prediction(predictions: DataFrame) -> DataFrame:
    """Position (1-3) of the most confident prediction; null if any is missing."""
    return predictions.select("tweet_id",
                              argmax_columns("p1_conf", "p2_conf", "p3_conf").alias("best_prediction"))


def engagement_per_tweet(engagement: DataFrame) -> DataFrame:
    """One engagement row per tweet id: the fetch with the larger favourites,
    then retweets (then later creation text and media URL, so the pick is
    deterministic). Aggregated partially, so repeated ids collapse map-side."""
    media_url = F.get(F.col("entities.media"), 0).getField("expanded_url")
    pick = F.max(F.struct(F.col("favorite_count"), F.col("retweet_count"), F.col("created_at"),
                          media_url.alias("media_url")))
    return (engagement.groupBy(F.col("id").alias("tweet_id")).agg(pick.alias("e"))
            .select("tweet_id", "e.retweet_count", "e.favorite_count", "e.created_at", "e.media_url"))


def tweet_master(archive: DataFrame, predictions: DataFrame, engagement: DataFrame) -> DataFrame:
    """Merge, clean and fold the three inputs into the master table."""
    base = repair_ratings(originals(archive)).drop("repaired", *REPLY_RETWEET_COLUMNS)
    base = (base.withColumn("name", null_if_sentinel("name", UNSET))
            .withColumn("timestamp", parse_timestamp("timestamp", ARCHIVE_TIME_FORMAT)))
    preds = predictions.select(
        "tweet_id", "jpg_url",
        clean_label("p1").alias("p1"), "p1_conf", "p1_dog",
        clean_label("p2").alias("p2"), "p2_conf", "p2_dog",
        clean_label("p3").alias("p3"), "p3_conf", "p3_dog",
        argmax_columns("p1_conf", "p2_conf", "p3_conf").alias("best_prediction"))
    counts = engagement_per_tweet(engagement).drop("media_url")
    joined = join_enrich(base, [preds, counts], "tweet_id")
    staged = collapse_flags(joined, list(STAGE_COLUMNS), "dog_stage", UNSET)
    return staged.select(*MASTER_COLUMNS)


def read_tweet_inputs(spark: SparkSession, archive_csv: str, predictions_tsv: str,
                      engagement_json: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw inputs from files: the archive as CSV with quoted free
    text, predictions as tab-separated text, engagement as JSON lines with
    five fields picked (the nested entities object kept whole)."""
    use_job_settings(spark)
    archive = scan_csv(spark, archive_csv, TWEET_ARCHIVE_SCHEMA, multiline=True)
    predictions = scan_tsv(spark, predictions_tsv, IMAGE_PREDICTIONS_SCHEMA)
    engagement = scan_json_fields(spark, engagement_json, TWEET_ENGAGEMENT_SCHEMA,
                                  {n: n for n in ("id", "created_at", "retweet_count", "favorite_count",
                                                  "entities")})
    return archive, predictions, engagement


def build_tweet_master_files(spark: SparkSession, archive_csv: str, predictions_tsv: str, engagement_json: str,
                             output_csv: str) -> DataFrame:
    """Read the three files, build the master table and write it as CSV (a
    header, doubled quotes, no index column). Returns the master."""
    master = tweet_master(*read_tweet_inputs(spark, archive_csv, predictions_tsv, engagement_json))
    write_csv(master, output_csv)
    return master


def _has_label(labels: tuple[str, ...], test: Callable[[Column], Column]) -> Column:
    return F.coalesce(F.greatest(*[F.coalesce(test(F.col(p)), F.lit(False)) for p in labels]), F.lit(False))


def cleaning_audit(archive: DataFrame, predictions: DataFrame, master: DataFrame) -> DataFrame:
    """How many rows show each known quality issue, in the raw tables and in
    the master table made of them: issue, before, after.

    Retweets and replies leave no trace in the master, so its rows are looked
    up in the archive. Group ratings and missing URLs may remain.
    """
    is_retweet, is_reply = (F.col(c).isNotNull() for c in ("retweeted_status_id", "in_reply_to_status_id"))
    tweet_issues = {
        "name_none": F.col("name") == UNSET,
        "denominator_not_10": F.col("rating_denominator") != 10,
        "missing_url": F.coalesce(F.col("expanded_urls"), F.lit("")) == "",
    }
    labels = ("p1", "p2", "p3")
    label_issues = {
        "lower_case_label": _has_label(labels, lambda p: (p == F.lower(p)) & (p != F.upper(p))),
        "underscore_label": _has_label(labels, lambda p: p.contains("_")),
    }
    origin = archive.select("tweet_id", is_retweet.alias("retweet"), is_reply.alias("reply"))
    origins = {"retweet": F.col("retweet"), "reply": F.col("reply")}

    def counts(df: DataFrame, issues: dict[str, Column], column: str) -> DataFrame:
        totals = df.agg(*[F.count_if(test).alias(name) for name, test in issues.items()])
        return totals.unpivot([], list(issues), "issue", column)

    before = counts(archive, {"retweet": is_retweet, "reply": is_reply, **tweet_issues}, "before").unionByName(
        counts(predictions, label_issues, "before"))
    after = counts(master.join(origin, "tweet_id", "left"), origins | tweet_issues | label_issues, "after")
    return before.join(after, "issue").select("issue", "before", "after")


def audit_tweet_files(spark: SparkSession, archive_csv: str, predictions_tsv: str, engagement_json: str,
                      output_csv: str) -> DataFrame:
    """Build the master CSV from the three raw files, then count the quality
    issues in the files and in the CSV as it reads back."""
    master = build_tweet_master_files(spark, archive_csv, predictions_tsv, engagement_json, output_csv)
    archive, predictions, _ = read_tweet_inputs(spark, archive_csv, predictions_tsv, engagement_json)
    return cleaning_audit(archive, predictions, scan_csv(spark, output_csv, master.schema, multiline=True))


# ------------------------------------------------------------------ reports

def best_prediction_counts(master: DataFrame) -> DataFrame:
    """How often each prediction position is the most confident one."""
    return value_counts(master, "best_prediction", "rows")


def stage_counts(master: DataFrame) -> DataFrame:
    """Rows per dog stage."""
    return value_counts(master, "dog_stage", "tweets")


def tweet_time_range(master: DataFrame) -> DataFrame:
    """Earliest and latest tweet time."""
    return master.agg(F.min("timestamp").alias("first_tweet"), F.max("timestamp").alias("last_tweet"))


def tweet_missing_url_audit(archive: DataFrame, engagement: DataFrame) -> DataFrame:
    """Original tweets without a photo URL, beside the first media URL their
    engagement record holds (nothing is imputed)."""
    missing = originals(archive).filter(F.col("expanded_urls").isNull()).select("tweet_id", "text")
    media = engagement_per_tweet(engagement).select("tweet_id", "media_url")
    return missing.join(media, "tweet_id", "left").select("tweet_id", "text", "media_url")


SAMPLE_COLUMNS = ["tweet_id", "dog_stage", "best_prediction", "p1_conf", "p2_conf", "p3_conf"]


def tweet_sample(master: DataFrame, n: int = 25, seed: int = 42) -> DataFrame:
    """An exact-size, reproducible random sample of master rows for review."""
    return sample_n(master.select(*SAMPLE_COLUMNS), n, ["tweet_id", "dog_stage"], seed)


def stage_mean_rating(master: DataFrame) -> DataFrame:
    """Mean rating numerator per stage among ratings out of 10."""
    return (master.filter((F.col("rating_denominator") == 10) & F.col("dog_stage").isNotNull())
            .groupBy("dog_stage").agg(F.avg("rating_numerator").alias("mean_numerator")))


def monthly_favorites(master: DataFrame) -> DataFrame:
    """Total favourites per calendar month of tweeting."""
    return period_sum(master, "timestamp", "favorite_count", "month")


def monthly_favorites_trimmed(master: DataFrame) -> DataFrame:
    """Monthly totals without the partial first and last months."""
    return trim_edge_periods(monthly_favorites(master), "month")


def most_retweeted(master: DataFrame) -> DataFrame:
    """The most retweeted master rows, every tie included."""
    return rows_at_max(master, "retweet_count").select(
        "tweet_id", "dog_stage", "timestamp", "retweet_count", "favorite_count", "text")


def top_breeds(master: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest first-prediction labels among dog predictions."""
    counts = value_counts(master.filter(F.col("p1_dog")), "p1", "tweets")
    return top_k(counts, [F.desc("tweets"), F.asc("p1")], k).select(F.col("rank").cast("int"), "p1", "tweets")


def top_p2_confidence(master: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` master rows with the highest second-prediction confidence."""
    order = [F.desc_nulls_last("p2_conf"), F.asc("tweet_id"), F.asc_nulls_first("dog_stage")]
    picked = master.select("tweet_id", "dog_stage", "p1_conf", "p2_conf", "p3_conf", "best_prediction")
    return top_k(picked, order, k).select(F.col("rank").cast("int"), "tweet_id", "dog_stage", "p1_conf",
                                          "p2_conf", "p3_conf", "best_prediction")
