"""Event extract and the three lookup-shaped tables built from it.

The daily CSV exports of the activity log are parsed into an eleven-column
extract of rows naming an artist. Each lookup table is keyed for one
question (what played at a session item, a user's session playlist, who
played a title) and keeps, per key, the row of the last line in file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.merge import pick_per_key, position_in_key, upsert_rows
from starloom.operators.relational import key_lookup
from starloom.session import checkpoint_root, scratch_path
from starloom.sources.catalog import BUCKETS, ensure_namespace
from starloom.sources.files import FILE_LINE_ORDER, scan_csv_folder
from starloom.sources.schemas import EVENT_CSV_TEXT_SCHEMA
from starloom.sources.sinks import write_csv_quoted, write_query_table
from starloom.sources.tables import EVENT_CSV_LINES, LOOKUP_REQUESTS, read_table

EXTRACT_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
                   "location", "sessionId", "song", "userId"]

# Types of the extract's non-text columns; empty fields become null.
EXTRACT_TYPES = {"itemInSession": "int", "length": "double", "sessionId": "bigint", "userId": "bigint"}

# CSV dialect of the exports: comma-separated, optional double quotes, inner
# quotes doubled, no trimming.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}

LINE_ORDER = ("source_file", "line_number")

PLAY_AT_SESSION_ITEM_KEY = ("session_id", "item_in_session")
SESSION_PLAYLIST_KEY = ("user_id", "session_id", "item_in_session")
SONG_LISTENERS_KEY = ("song", "user_id")


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV text lines (source_file, line_number, line) into the 17 text
    fields of the export, skipping each file's header line."""
    body = lines.filter(F.col("line_number") != 1)
    parsed = F.from_csv(F.col("line"), EVENT_CSV_TEXT_SCHEMA.simpleString(), CSV_OPTIONS)
    return body.select("source_file", "line_number", parsed.alias("f")).select(
        "source_file", "line_number", "f.*")


def typed_extract(fields: DataFrame, order: Sequence[str] = LINE_ORDER) -> DataFrame:
    """Rows naming an artist, cut to the eleven extract columns and typed;
    empty fields are null. The ``order`` columns are carried along."""
    cols = []
    for c in EXTRACT_COLUMNS:
        text = F.nullif(F.col(c), F.lit(""))
        cols.append(text.try_cast(EXTRACT_TYPES[c]).alias(c) if c in EXTRACT_TYPES else text.alias(c))
    return (fields.filter(F.nullif(F.col("artist"), F.lit("")).isNotNull())
            .select(*cols, *order))


def event_extract_with_order(lines: DataFrame) -> DataFrame:
    """Extract rows with their (source_file, line_number) position."""
    return typed_extract(parse_event_lines(lines))


def event_extract(lines: DataFrame) -> DataFrame:
    """The extract: one row per kept line, repeated lines included."""
    return event_extract_with_order(lines).select(*EXTRACT_COLUMNS)


def play_at_session_item(extract: DataFrame, order: Sequence[str] = LINE_ORDER) -> DataFrame:
    """Artist, title and 32-bit length heard at each (session, item)."""
    rows = (extract.filter(F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull())
            .select(F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
                    "artist", "song", F.col("length").cast("float").alias("length"), *order))
    return pick_per_key(rows, list(PLAY_AT_SESSION_ITEM_KEY), list(order), last=True).select(
        "session_id", "item_in_session", "artist", "song", "length")


def session_playlist(extract: DataFrame, order: Sequence[str] = LINE_ORDER) -> DataFrame:
    """Songs and listener name per (user, session, item)."""
    rows = (extract.filter(F.col("userId").isNotNull() & F.col("sessionId").isNotNull()
                           & F.col("itemInSession").isNotNull())
            .select(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
                    F.col("itemInSession").alias("item_in_session"), "artist", "song",
                    F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), *order))
    return pick_per_key(rows, list(SESSION_PLAYLIST_KEY), list(order), last=True).select(
        "user_id", "session_id", "item_in_session", "artist", "song", "first_name", "last_name")


def song_listeners(extract: DataFrame, order: Sequence[str] = LINE_ORDER) -> DataFrame:
    """Every listener (by id, with the last-seen name) of each title."""
    rows = (extract.filter(F.col("song").isNotNull() & F.col("userId").isNotNull())
            .select("song", F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), *order))
    return pick_per_key(rows, list(SONG_LISTENERS_KEY), list(order), last=True).select(
        "song", "user_id", "first_name", "last_name")


# ------------------------------------------------ lookup tables as a job

# Each lookup table: key, partition key (bucketing) and clustering columns.
QUERY_TABLES = {
    "play_at_session_item": (play_at_session_item, PLAY_AT_SESSION_ITEM_KEY, ("session_id",), ("item_in_session",)),
    "session_playlist": (session_playlist, SESSION_PLAYLIST_KEY, ("user_id", "session_id"), ("item_in_session",)),
    "song_listeners": (song_listeners, SONG_LISTENERS_KEY, ("song",), ("user_id",)),
}


# What a request for each table gives, and the columns of an answer.
REQUEST_KEYS = {
    "play_at_session_item": ("session_id", "item_in_session"),
    "session_playlist": ("user_id", "session_id"),
    "song_listeners": ("song",),
}
ANSWER_TYPES = {"artist": "string", "song": "string", "length": "float", "first_name": "string",
                "last_name": "string"}


def build_event_query_tables(spark: SparkSession, event_root: str, extract_path: str, namespace: str,
                             location: str, reset: bool = False, buckets: int | None = None) -> tuple[DataFrame, int]:
    """Consolidate the CSV exports under ``event_root`` (any depth) into one
    extract, written as CSV with every field quoted, then load the three
    lookup tables into ``namespace``.

    Returns the extract and the line count of its CSV form (rows plus one
    header). Without ``reset`` the keyed tables absorb a rerun unchanged
    (the newest line per key wins); with it the namespace is recreated.
    """
    raw = scan_csv_folder(spark, event_root, EVENT_CSV_TEXT_SCHEMA)
    extract = typed_extract(raw, FILE_LINE_ORDER).persist()
    try:
        write_csv_quoted(extract.select(*EXTRACT_COLUMNS), extract_path)
        line_count = extract.count() + 1
        ensure_namespace(spark, namespace, location, reset=reset)
        n = buckets or BUCKETS
        for name, (builder, key, partition, clustering) in QUERY_TABLES.items():
            rows = builder(extract, FILE_LINE_ORDER)
            table = f"{namespace}.{name}"
            if spark.catalog.tableExists(table):
                checkpoint_root(spark)
                rows = upsert_rows(spark.table(table), rows, list(key), []).checkpoint(eager=True)
            write_query_table(rows, table, partition, clustering, buckets=n)
    finally:
        extract.unpersist()
    return extract.select(*EXTRACT_COLUMNS), line_count


def lookup(spark: SparkSession, namespace: str, name: str, **key_values) -> DataFrame:
    """Answer a lookup by full or partition key, in clustering order."""
    _, key, _, clustering = QUERY_TABLES[name]
    return key_lookup(spark.table(f"{namespace}.{name}"), key_values, list(clustering))


def answer_requests(spark: SparkSession, namespace: str, requests: DataFrame) -> DataFrame:
    """Answer ``requests`` (request_id, lookup and key columns) from the stored
    lookup tables.

    Each request is answered by the table its ``lookup`` names; ``position``
    numbers its rows from 1 in clustering order. Rows are numbered once per
    stored key, not per request, so requests that repeat a key cost only their
    output, and the rows of a hot key are numbered by many tasks. Requests with a null in their key, or for an unknown table, give no row.
    """
    answers = None
    for name, keys in REQUEST_KEYS.items():
        table = spark.table(f"{namespace}.{name}")
        asked = requests.filter(F.col("lookup") == name).select("request_id", *keys)
        wanted = table.join(asked.select(*keys).distinct(), list(keys), "left_semi")
        order = [c for c in QUERY_TABLES[name][3] if c not in keys]
        # A request for a full key has one row at most.
        numbered = position_in_key(wanted, keys, order) if order else wanted.withColumn("position", F.lit(1))
        rows = asked.join(numbered, list(keys))
        own = set(table.columns) - set(keys)
        found = rows.select("request_id", "position", *[
            (F.col(c) if c in own else F.lit(None)).cast(t).alias(c) for c, t in ANSWER_TYPES.items()])
        answers = found if answers is None else answers.unionByName(found)
    return answers


def lookup_answers(spark: SparkSession, root: str) -> DataFrame:
    """Store the three lookup tables, then answer the batch of requests from them."""
    path = scratch_path(spark, "lookup-answers")
    namespace = "lookup_answers_" + path.rsplit("-", 1)[-1]
    ensure_namespace(spark, namespace, path)
    extract = event_extract_with_order(read_table(spark, root, EVENT_CSV_LINES))
    for name, (builder, _, partition, clustering) in QUERY_TABLES.items():
        write_query_table(builder(extract), f"{namespace}.{name}", partition, clustering, buckets=BUCKETS)
    return answer_requests(spark, namespace, read_table(spark, root, LOOKUP_REQUESTS))


def drop_query_tables(spark: SparkSession, namespace: str) -> None:
    """Drop the three lookup tables."""
    for name in QUERY_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
