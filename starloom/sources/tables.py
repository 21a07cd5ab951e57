"""Readers for the Parquet copies of the raw inputs.

Each input lives at ``<root>/<name>.parquet``; the root may be any Hadoop
URI (local folder, HDFS, object store).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.session import use_job_settings

SONG_CATALOG = "song_catalog"
LISTEN_LOG = "listen_log"
LOG_FILE_ARRIVALS = "log_file_arrivals"
EVENT_CSV_LINES = "event_csv_lines"
LOOKUP_REQUESTS = "lookup_requests"
TWEET_ARCHIVE = "tweet_archive"
IMAGE_PREDICTIONS = "image_predictions"
TWEET_ENGAGEMENT = "tweet_engagement"

INPUT_TABLES = (SONG_CATALOG, LISTEN_LOG, EVENT_CSV_LINES, TWEET_ARCHIVE, IMAGE_PREDICTIONS,
                TWEET_ENGAGEMENT)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table and make sure the session uses the job settings."""
    use_job_settings(spark)
    return spark.read.parquet(table_path(root, name))
