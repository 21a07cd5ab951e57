"""Whole star loads and the checks that run after them.

* ``load_star_upsert`` merges the catalogue, then the logs, into an existing
  star: songs, artists and time first-write-wins, users keep their names and
  take the latest level, and fact rows are appended with ids continuing
  above the current maximum.
* ``load_star_warehouse`` stages both sources as tables, then appends
  distinct rows to five tables; fact and users are bucketed alike on
  user_id so they join without a shuffle, and tables are sorted on their
  sort keys.
* ``write_star_lake`` overwrites five partitioned Parquet datasets.
* ``refresh_star`` truncates and reloads staging and the fact, replaces (or
  appends to) the dimensions, then fails the run if any key is null.

The ``(spark, root)`` functions at the end run each load on the input
tables into a fresh folder under the session's checkpoint root and return
the resulting fact (or check report).
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.scalar import epoch_ms_to_timestamp
from starloom.operators.merge import new_rows, surrogate_id
from starloom.operators.quality import (
    TableRules,
    constraint_violations,
    enforce,
    expect_scalars,
    null_key_checks,
)
from starloom.operators.relational import union_all
from starloom.plans import star
from starloom.plans.staging import (
    plays,
    stage_events,
    stage_events_whole_units,
    stage_songs_whole_units,
)
from starloom.session import (
    checkpoint_root,
    partition_coalescing,
    run_together,
    scratch_path,
    setting,
    use_job_settings,
)
from starloom.sources.catalog import (
    TableSpec,
    ensure_namespace,
    load_append,
    load_dimension,
    load_replace,
    replace_partitions,
    reset_tables,
    table_exists,
)
from starloom.sources.files import (
    list_files,
    scan_files,
    scan_recursive,
    scan_small_json,
    scan_templated,
    stage_json_auto,
    stage_json_mapped,
)
from starloom.sources.key_index import KEY_TABLES, record_appends
from starloom.sources.schemas import LOG_SCHEMA, SONG_SCHEMA
from starloom.sources.sinks import write_jdbc, write_partitioned
from starloom.sources.tables import LISTEN_LOG, LOG_FILE_ARRIVALS, SONG_CATALOG, read_table

# ------------------------------------------------------------ table layouts

FACT_DDL_TAIL = ("user_id BIGINT, level STRING, song_id STRING, artist_id STRING, session_id BIGINT, "
                 "location STRING, user_agent STRING")
USERS_DDL = "user_id BIGINT, first_name STRING, last_name STRING, gender STRING, level STRING"
SONGS_DDL = "song_id STRING, title STRING, artist_id STRING, year INT, duration DOUBLE"
ARTISTS_DDL = "artist_id STRING, name STRING, location STRING, latitude DOUBLE, longitude DOUBLE"
TIME_DDL = "start_time TIMESTAMP, hour INT, day INT, week INT, month INT, year INT, weekday INT"
STAGED_EVENTS_DDL = ("artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession INT, "
                     "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, page STRING, "
                     "registration DOUBLE, sessionId BIGINT, song STRING, status INT, ts BIGINT, "
                     "start_time TIMESTAMP, userAgent STRING, userId BIGINT")
STAGED_SONGS_DDL = ("song_id STRING, num_songs INT, artist_id STRING, artist_latitude DOUBLE, "
                    "artist_longitude DOUBLE, artist_location STRING, artist_name STRING, title STRING, "
                    "duration DOUBLE, year INT")

# The upsert star keeps each user's last play order, so a replayed or late file
# never rolls a level back. Users lie in hash parts, of which a load rewrites
# only those it has plays for; ``users`` is a view without these two columns.
USER_STATE_DDL = USERS_DDL + ", last_order STRUCT<ts: BIGINT, sessionId: BIGINT, itemInSession: INT>, part INT"
USER_PARTS = 64

UPSERT_TABLES = {
    "songplays": TableSpec("songplays", "songplay_id BIGINT, start_time BIGINT, " + FACT_DDL_TAIL, key="songplay_id"),
    "user_state": TableSpec("user_state", USER_STATE_DDL, partition_by=("part",), key="user_id"),
    "songs": TableSpec("songs", SONGS_DDL, key="song_id"),
    "artists": TableSpec("artists", ARTISTS_DDL, key="artist_id"),
    "time": TableSpec("time", TIME_DDL, key="start_time"),
    # Files that a load has begun, with the first fact id that was free then.
    "loaded_files": TableSpec("loaded_files", "path STRING, first_id BIGINT"),
}

WAREHOUSE_TABLES = {
    "staging_events": TableSpec("staging_events", STAGED_EVENTS_DDL, sort_by=("song",)),
    "staging_songs": TableSpec("staging_songs", STAGED_SONGS_DDL, sort_by=("title",)),
    "songplays": TableSpec("songplays", "songplay_id BIGINT, start_time TIMESTAMP, " + FACT_DDL_TAIL,
                           bucket_by=("user_id",), sort_by=("start_time",), key="songplay_id"),
    "users": TableSpec("users", USERS_DDL, bucket_by=("user_id",), sort_by=("user_id",), key="user_id"),
    "songs": TableSpec("songs", SONGS_DDL, sort_by=("artist_id",), key="song_id"),
    "artists": TableSpec("artists", ARTISTS_DDL, sort_by=("artist_id",), key="artist_id"),
    "time": TableSpec("time", TIME_DDL, sort_by=("start_time",), key="start_time"),
}

# The refresh star stores durations, coordinates and lengths as whole
# numbers (decimal(18,0)), as its staging tables cut them.
REFRESH_TABLES = {
    "staging_events": TableSpec("staging_events", STAGED_EVENTS_DDL.replace("length DOUBLE", "length DECIMAL(18,0)")
                                .replace("registration DOUBLE", "registration DECIMAL(18,0)")),
    "staging_songs": TableSpec("staging_songs", STAGED_SONGS_DDL.replace("DOUBLE", "DECIMAL(18,0)")),
    "songplays": TableSpec("songplays", "songplay_id STRING, start_time TIMESTAMP, " + FACT_DDL_TAIL,
                           key="songplay_id"),
    "users": TableSpec("users", USERS_DDL, key="user_id"),
    "songs": TableSpec("songs", SONGS_DDL.replace("DOUBLE", "DECIMAL(18,0)"), key="song_id"),
    "artists": TableSpec("artists", ARTISTS_DDL.replace("DOUBLE", "DECIMAL(18,0)"), key="artist_id"),
    "time": TableSpec("time", TIME_DDL, key="start_time"),
}

def _t(namespace: str, name: str) -> str:
    return f"{namespace}.{name}"


def _prepare(spark: SparkSession, namespace: str, location: str, specs: Mapping[str, TableSpec],
             reset: bool) -> None:
    ensure_namespace(spark, namespace, location, reset=reset)
    missing = [s for s in specs.values() if not table_exists(spark, namespace, s.name)]
    if missing:
        reset_tables(spark, namespace, missing)


def _next_id(spark: SparkSession, table: str, empty_start: int) -> int:
    """The id after the table's current maximum (one small aggregate)."""
    current = spark.table(table).agg(F.max("songplay_id")).first()[0]
    return empty_start if current is None else int(current) + 1


# ---------------------------------------------------------------- readers

# A catalogue has a file per song. Opening one costs about as much as reading
# this many bytes, so a task takes many of them.
MANY_SMALL_FILES = ("spark.sql.files.openCostInBytes", "65536")
# Spark lists folders in up to 10,000 tasks. A task takes as long to start as to list hundreds.
FEW_LISTING_TASKS = ("spark.sql.sources.parallelPartitionDiscovery.parallelism", "64")


def read_catalog_files(spark: SparkSession, song_root: str) -> DataFrame:
    """Every catalogue JSON file under ``song_root``, at any depth."""
    return scan_recursive(spark, song_root, SONG_SCHEMA, "*.json", path_column="source_file")


def read_log_files(spark: SparkSession, log_root: str) -> DataFrame:
    """Every activity-log JSON file under ``log_root``, at any depth."""
    return scan_recursive(spark, log_root, LOG_SCHEMA, "*.json", path_column="source_file")


def stage_log_files(spark: SparkSession, log_root: str, namespace: str, location: str,
                    table: TableSpec | None = None) -> DataFrame:
    """Read every JSON log file under ``log_root`` (any depth) by exact field
    names with the declared schema, and write the staged events as a table
    (replacing its content). Returns the table."""
    use_job_settings(spark)
    spec = table or WAREHOUSE_TABLES["staging_events"]
    _prepare(spark, namespace, location, {spec.name: spec}, False)
    load_replace(spark, stage_events(read_log_files(spark, log_root)), namespace, spec)
    return spark.table(_t(namespace, spec.name))


# ---------------------------------------------------------- upsert load

def load_star_upsert(spark: SparkSession, catalog: DataFrame, log: DataFrame, namespace: str, location: str,
                     reset: bool = False, files: DataFrame | None = None) -> DataFrame:
    """Merge the catalogue, then the log, into the upsert star; returns the
    songplays table. Rerunning over new files appends their facts; replaying
    a file repeats its fact rows but leaves the dimensions unchanged.
    ``files`` (path) are recorded as loaded."""
    use_job_settings(spark)
    _prepare(spark, namespace, location, UPSERT_TABLES, reset)
    spark.sql(f"CREATE VIEW IF NOT EXISTS {_t(namespace, 'users')} AS "
              f"SELECT {', '.join(star.USER_COLUMNS)} FROM {_t(namespace, 'user_state')}")
    songs_t, artists_t = _t(namespace, "songs"), _t(namespace, "artists")

    # The whole catalogue first: new ids are appended, stored rows stay untouched.
    additions = {
        "songs": new_rows(spark.table(songs_t), star.dim_songs_first(catalog), ["song_id"], ["song_id"]),
        "artists": new_rows(spark.table(artists_t), star.dim_artists_first(catalog), ["artist_id"], ["artist_id"]),
    }
    run_together(lambda n: load_append(spark, additions[n], namespace, UPSERT_TABLES[n]), list(additions))

    staged = stage_events(log)
    # Users: existing names and gender stay; level follows the latest play.
    batch_users = star.users_first_last(plays(staged)).drop("first_order")
    # Time: only new start times.
    new_time = star.dim_time_plays(staged, "monday0")
    load_append(spark, new_rows(spark.table(_t(namespace, "time")), new_time, ["start_time"], ["start_time"]),
                namespace, UPSERT_TABLES["time"])
    merge_users(spark, batch_users, namespace)
    # Fact: every play, looked up in the merged dimensions, ids continuing.
    fact_t = _t(namespace, "songplays")
    first_id = _next_id(spark, fact_t, 1)
    fact = star.fact_plays_lookup_dims(staged, spark.table(songs_t), spark.table(artists_t), first_id)
    if files is not None:
        load_append(spark, files.select("path", F.lit(first_id)), namespace, UPSERT_TABLES["loaded_files"])
    load_append(spark, fact, namespace, UPSERT_TABLES["songplays"])
    if files is not None:
        load_append(spark, files.select("path", F.lit(0)), namespace, UPSERT_TABLES["loaded_files"])
    return spark.table(fact_t)


def merge_users(spark: SparkSession, batch: DataFrame, namespace: str) -> None:
    """Merge a batch's users into the hash parts they belong to."""
    checkpoint_root(spark)
    spec = UPSERT_TABLES["user_state"]
    part = F.pmod(F.xxhash64("user_id"), F.lit(USER_PARTS)).cast("int")
    batch = batch.withColumn("part", part).checkpoint(eager=True)
    touched = [r.part for r in batch.select("part").distinct().collect()]
    if touched:
        state = spark.table(_t(namespace, spec.name)).where(F.col("part").isin(touched))
        merged = upsert_users(state.drop("part"), batch.drop("part")).withColumn("part", part)
        replace_partitions(spark, merged, namespace, spec)


def upsert_users(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Users upsert over (user_id, names, gender, level, last_order): a known
    user keeps first name, last name and gender (first write wins); the
    level and last order come from whichever side played last, so replaying
    an older file changes nothing. New users are inserted."""
    t, b = state.alias("t"), batch.alias("b")
    joined = t.join(b, F.col("t.user_id") == F.col("b.user_id"), "full_outer")
    known = F.col("t.user_id").isNotNull()
    in_batch = F.col("b.user_id").isNotNull()
    newer = in_batch & (~known | (F.col("b.last_order") > F.col("t.last_order")))
    same = in_batch & known & (F.col("b.last_order") == F.col("t.last_order"))
    return joined.select(
        F.coalesce(F.col("t.user_id"), F.col("b.user_id")).alias("user_id"),
        *[F.when(known, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c)
          for c in ("first_name", "last_name", "gender")],
        # The same last event seen again: its smallest non-null level, as
        # within one batch.
        F.when(newer, F.col("b.level")).when(same, F.least("t.level", "b.level"))
        .otherwise(F.col("t.level")).alias("level"),
        F.when(newer, F.col("b.last_order")).otherwise(F.col("t.last_order")).alias("last_order"))


def load_star_upsert_from_files(spark: SparkSession, song_root: str, log_root: str, namespace: str,
                                location: str, reset: bool = False) -> DataFrame:
    """The upsert load over every JSON file under the catalogue and log roots."""
    return load_star_upsert(spark, read_catalog_files(spark, song_root), read_log_files(spark, log_root),
                            namespace, location, reset)


def load_new_files(spark: SparkSession, song_root: str, log_root: str, namespace: str, location: str) -> DataFrame:
    """The upsert load over the catalogue and log files that no run has loaded yet.

    A file counts as loaded once its run is finished, or once fact ids from
    that run on exist: a run that stopped before it appended its facts is
    repeated, one that stopped after is not. One run at a time.
    """
    use_job_settings(spark)
    _prepare(spark, namespace, location, UPSERT_TABLES, False)
    free = _next_id(spark, _t(namespace, "songplays"), 1)
    loaded = spark.table(_t(namespace, "loaded_files")).where(F.col("first_id") < free)
    # Stored once, so that the files read are the files recorded, whatever lands meanwhile.
    found = {}
    for root, name in ((song_root, "new-song-files"), (log_root, "new-log-files")):
        path = scratch_path(spark, name)
        list_files(spark, root).join(loaded, "path", "left_anti").write.parquet(path)
        found[root] = spark.read.parquet(path)
    # The first run needs no list of folders.
    first = loaded.isEmpty()
    catalog, log = (scan_files(spark, found[root], schema, [root] if first and not found[root].isEmpty() else None)
                    for root, schema in ((song_root, SONG_SCHEMA), (log_root, LOG_SCHEMA)))
    return load_star_upsert(spark, catalog, log, namespace, location,
                            files=found[song_root].unionByName(found[log_root]).select("path"))


def stored_rows(tables: Mapping[str, DataFrame], ddl: str) -> DataFrame:
    """All rows of ``tables`` in one frame with the columns of ``ddl``, after
    the table's name; columns a table lacks are null."""
    fields = TableSpec("rows", ddl).schema().fields
    return union_all([df.select(F.lit(name).alias("table_name"), *[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])
        for name, df in tables.items()])


# ------------------------------------------------------- warehouse load

def load_star_warehouse(spark: SparkSession, catalog: DataFrame, log: DataFrame, namespace: str, location: str,
                        reset: bool = True, run: str | None = None) -> DataFrame:
    """Stage both sources, then append the five warehouse tables; returns
    the songplays table. Without ``reset`` a second run appends again.

    A load that is given the name of its ``run`` also reports, in the table
    ``append_report``, how many of its keys earlier runs had appended."""
    use_job_settings(spark)
    if reset:
        ensure_namespace(spark, namespace, location, reset=True)
    _prepare(spark, namespace, location, WAREHOUSE_TABLES, False)
    staging = {
        "staging_events": stage_events(log),
        "staging_songs": catalog.select(*[f.name for f in WAREHOUSE_TABLES["staging_songs"].schema().fields]),
    }
    run_together(lambda n: load_replace(spark, staging[n], namespace, WAREHOUSE_TABLES[n]), list(staging))
    staged = spark.table(_t(namespace, "staging_events"))
    songs = spark.table(_t(namespace, "staging_songs"))

    fact_t = _t(namespace, "songplays")
    first_id = _next_id(spark, fact_t, 0)
    fact = star.fact_plays_matched(staged, songs, all_events=True)
    # Fact rows are distinct, so ordering on every column is a total order:
    # a recomputed task numbers its rows exactly as the first attempt did.
    numbered = surrogate_id(fact, star.FACT_COLUMNS, first_id, name="songplay_id", ties=False)
    appends = {
        "songplays": numbered.select("songplay_id", *star.FACT_COLUMNS),
        "songs": star.dim_songs_distinct(songs),
        "artists": star.dim_artists_distinct(songs),
        "users": star.dim_users_distinct(staged),
        "time": star.dim_time_events(staged, "sunday0"),
    }
    steps = {n: partial(load_append, spark, df, namespace, WAREHOUSE_TABLES[n]) for n, df in appends.items()}
    if run is not None:
        _prepare(spark, namespace, location, KEY_TABLES, False)
        # A fact's id is always new: its other columns tell whether it came before.
        keys = {n: star.FACT_COLUMNS if n == "songplays" else [WAREHOUSE_TABLES[n].key] for n in appends}
        steps["keys"] = partial(record_appends, spark, namespace, run, {n: (appends[n], keys[n]) for n in appends})
    run_together(lambda n: steps[n](), list(steps))
    return spark.table(fact_t)


def append_warehouse_daily(spark: SparkSession, catalog: DataFrame, log: DataFrame, arrivals: DataFrame,
                           namespace: str, location: str) -> DataFrame:
    """One warehouse load per UTC date on which log files landed, in order, over
    the rows of those files and the whole catalogue; returns ``append_report``.

    The log is dealt to its runs in one pass, so each load reads only its own
    rows. Files without a landing time are not loaded.
    """
    use_job_settings(spark)
    landed = arrivals.where(F.col("landed_at").isNotNull()).select(
        "source_file", F.to_date(epoch_ms_to_timestamp("landed_at")).cast("string").alias("run"))
    dealt = log.join(landed, "source_file")
    path = scratch_path(spark, "log-by-run")
    dealt.hint("rebalance", "run").write.partitionBy("run").parquet(path)
    for run in sorted(r.run for r in landed.select("run").distinct().collect()):
        rows = spark.read.schema(dealt.schema).parquet(path).where(F.col("run") == run)
        load_star_warehouse(spark, catalog, rows, namespace, location, reset=False, run=run)
    return spark.table(_t(namespace, "append_report"))


# Column-to-field paths for bulk-loading log JSON into the staging table.
LOG_JSON_PATHS = {name: f"$.{name}" for name in (f.name for f in LOG_SCHEMA.fields)}


def load_star_warehouse_from_files(spark: SparkSession, song_path: str, log_path: str, namespace: str,
                                   location: str, reset: bool = True,
                                   log_json_paths: Mapping[str, str] = LOG_JSON_PATHS) -> DataFrame:
    """The warehouse load bulk-loading JSON: logs through a JSONPath per
    column, songs by field name; values that do not fit become null."""
    log = stage_json_mapped(spark, log_path, log_json_paths, LOG_SCHEMA)
    catalog = stage_json_auto(spark, song_path, SONG_SCHEMA)
    with setting(spark, *MANY_SMALL_FILES):
        return load_star_warehouse(spark, catalog, log, namespace, location, reset)


# ------------------------------------------------------------ lake build

LAKE_PARTITIONS = {"songs": ("year", "artist_id"), "time": ("year", "month"), "songplays": ("artist_id",),
                   "artists": (), "users": ()}


def lake_tables(catalog: DataFrame, log: DataFrame) -> dict[str, DataFrame]:
    """The five lake datasets as DataFrames."""
    staged = stage_events(log)
    return {
        "songs": star.dim_songs_distinct(catalog),
        "artists": star.dim_artists_distinct(catalog),
        "users": star.dim_users_distinct(staged),
        "time": star.dim_time_plays(staged, "sunday1"),
        "songplays": star.fact_plays_matched(staged, catalog),
    }


def write_star_lake(catalog: DataFrame, log: DataFrame, output_root: str,
                    partitions: Mapping[str, tuple[str, ...]] = LAKE_PARTITIONS) -> dict[str, str]:
    """Overwrite the five lake datasets under ``output_root``; running twice
    leaves the same data as running once. Returns the dataset paths.

    The writes are independent Spark jobs: the partitioned ones run
    together, then the plain ones, so small datasets do not wait in line.
    """
    use_job_settings(catalog.sparkSession)
    tables = lake_tables(catalog, log)
    paths = {name: f"{output_root.rstrip('/')}/{name}" for name in tables}
    spark = catalog.sparkSession
    partitioned = [n for n in tables if partitions.get(n)]
    plain = [n for n in tables if not partitions.get(n)]

    def write(name: str) -> None:
        if partitions.get(name):
            write_partitioned(tables[name], paths[name], partitions[name])
        else:
            tables[name].write.mode("overwrite").parquet(paths[name])

    with partition_coalescing(spark, False):
        run_together(write, partitioned)
    run_together(write, plain)
    return paths


def build_star_lake_from_files(spark: SparkSession, input_root: str, output_root: str,
                               song_glob: str = "song_data/*/*/*/*.json",
                               log_glob: str = "log_data/*/*/*/*.json") -> dict[str, str]:
    """Lake build from JSON files named by wildcard paths under ``input_root``
    (a local folder or an object-store URI).

    The files are read once, into Parquet: each input makes up several datasets."""
    use_job_settings(spark)

    def stored(pattern: str, schema: T.StructType) -> DataFrame:
        path = scratch_path(spark, "lake-input")
        scan_small_json(spark, f"{input_root.rstrip('/')}/{pattern}", schema).write.parquet(path)
        return spark.read.parquet(path)

    with setting(spark, *MANY_SMALL_FILES), setting(spark, *FEW_LISTING_TASKS):
        catalog, log = stored(song_glob, SONG_SCHEMA), stored(log_glob, LOG_SCHEMA)
    return write_star_lake(catalog, log, output_root)


LAKE_SCHEMAS = {
    "songs": SONGS_DDL, "artists": ARTISTS_DDL, "users": USERS_DDL, "time": TIME_DDL,
    "songplays": "start_time TIMESTAMP, " + FACT_DDL_TAIL,
}


def read_lake_dataset(spark: SparkSession, output_root: str, name: str) -> DataFrame:
    """Read one lake dataset back with its declared column types (partition
    values are not re-inferred), columns in their published order."""
    ddl = LAKE_SCHEMAS[name]
    with setting(spark, *FEW_LISTING_TASKS):
        df = spark.read.schema(ddl).parquet(f"{output_root.rstrip('/')}/{name}")
    return df.select(*[f.split()[0] for f in ddl.split(", ")])


def lake_row_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """Row counts of the five lake datasets, one row per table. Files are
    counted without the partition values that their folders name."""
    with setting(spark, *FEW_LISTING_TASKS):
        files = {n: spark.read.schema(LAKE_SCHEMAS[n]).option("recursiveFileLookup", "true")
                 .parquet(f"{output_root.rstrip('/')}/{n}") for n in ("songs", "artists", "users", "time", "songplays")}
    return union_all([df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
                      for n, df in files.items()])


# --------------------------------------------------------- hourly refresh

REFRESH_KEYS = {"songplays": "songplay_id", "users": "user_id", "songs": "song_id", "artists": "artist_id",
                "time": "start_time"}

DIMENSION_FLAGS = {"users": True, "songs": True, "artists": True, "time": True}


def refresh_star(spark: SparkSession, catalog: DataFrame, log: DataFrame, namespace: str, location: str,
                 truncate: Mapping[str, bool] = DIMENSION_FLAGS, check: bool = True) -> DataFrame:
    """One refresh: stage both sources (truncate and reload), reload the
    fact, replace or append each dimension by its flag, then run the null-key
    checks and fail on any null. A retry reruns the whole refresh and
    gives the same tables."""
    flags = {name: truncate.get(name, True) for name in ("users", "songs", "artists", "time")}
    for name, flag in flags.items():
        if not isinstance(flag, bool):
            raise TypeError(f"truncate flag of {name} must be a bool, got {type(flag).__name__}")
    use_job_settings(spark)
    _prepare(spark, namespace, location, REFRESH_TABLES, False)
    staging = {
        "staging_events": stage_events_whole_units(stage_events(log)),
        "staging_songs": stage_songs_whole_units(
            catalog.select(*[f.name for f in REFRESH_TABLES["staging_songs"].schema().fields])),
    }
    run_together(lambda n: load_replace(spark, staging[n], namespace, REFRESH_TABLES[n]), list(staging))
    staged = spark.table(_t(namespace, "staging_events"))
    songs = spark.table(_t(namespace, "staging_songs"))
    whole = staged.withColumn("length", F.col("length").cast("double"))
    whole_songs = songs.withColumn("duration", F.col("duration").cast("double"))
    load_replace(spark, star.fact_plays_hashed(whole, whole_songs), namespace, REFRESH_TABLES["songplays"])
    fact = spark.table(_t(namespace, "songplays"))
    dims = {
        "users": star.dim_users_distinct(staged),
        "songs": star.dim_songs_distinct(songs),
        "artists": star.dim_artists_distinct(songs),
        "time": star.dim_time_from_fact(fact, "sunday0"),
    }
    run_together(lambda n: load_dimension(spark, dims[n], namespace, REFRESH_TABLES[n], truncate=flags[n]),
                  list(dims))
    if check:
        enforce(star_key_checks(spark, namespace))
    return fact


def refresh_star_from_files(spark: SparkSession, song_path: str, log_template: str, context: Mapping[str, object],
                            namespace: str, location: str, truncate: Mapping[str, bool] = DIMENSION_FLAGS,
                            check: bool = True) -> DataFrame:
    """A scheduled refresh over JSON files; the log path is filled from the
    run's context (such as its date), so a run reads only its slice."""
    catalog = stage_json_auto(spark, song_path, SONG_SCHEMA)
    log = stage_json_auto(spark, scan_templated(log_template, context), LOG_SCHEMA)
    with setting(spark, *MANY_SMALL_FILES):
        return refresh_star(spark, catalog, log, namespace, location, truncate, check)


def star_key_checks(spark: SparkSession, namespace: str) -> DataFrame:
    """The five null-key checks of a refresh star, in a fixed order."""
    tables = {name: (spark.table(_t(namespace, name)), key) for name, key in REFRESH_KEYS.items()}
    return expect_scalars(spark, null_key_checks(tables))


REFRESH_RULES = {
    "songplays": TableRules("songplays", "songplay_id", ("songplay_id", "start_time", "user_id"),
                            {"songplay_id": 32}),
    "users": TableRules("users", "user_id"),
    "songs": TableRules("songs", "song_id"),
    "artists": TableRules("artists", "artist_id"),
    "time": TableRules("time", "start_time"),
}


def star_violations(spark: SparkSession, namespace: str) -> DataFrame:
    """Primary-key, not-null and text-length violations of the refresh star."""
    return union_all([constraint_violations(spark.table(_t(namespace, n)), rules)
                      for n, rules in REFRESH_RULES.items()])


# ------------------------------------------------------------- JDBC export

# Rows per insert batch; each task sends its rows over its own connection.
JDBC_WRITE_OPTIONS = {"batchsize": "10000"}

def export_star_jdbc(spark: SparkSession, tables: Mapping[str, DataFrame], url: str, mode: str = "overwrite",
                     properties: Mapping[str, str] | None = None) -> DataFrame:
    """Load each table into a relational database over JDBC (append or
    replace), then report the row count the database holds for each."""
    counts = []
    for name, df in tables.items():
        write_jdbc(df, url, name, mode, properties)
        counted = (spark.read.format("jdbc").option("url", url)
                   .option("query", f"SELECT COUNT(*) AS n FROM {name}").options(**dict(properties or {})).load())
        counts.append(counted.select(F.lit(name).alias("table_name"), F.col("n").cast("bigint").alias("rows")))
    return union_all(counts)


# ------------------------------------------- jobs over the input tables

def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, SONG_CATALOG), read_table(spark, root, LISTEN_LOG)


def _namespace(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def star_upsert_load(spark: SparkSession, root: str) -> DataFrame:
    """Upsert load into an empty star; returns songplays."""
    catalog, log = _inputs(spark, root)
    return load_star_upsert(spark, catalog, log, _namespace("upsert_star"), scratch_path(spark, "upsert-star"),
                            reset=True)


def star_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse load into an empty namespace; returns songplays."""
    catalog, log = _inputs(spark, root)
    return load_star_warehouse(spark, catalog, log, _namespace("warehouse_star"),
                               scratch_path(spark, "warehouse-star"), reset=True)


def warehouse_append_keys(spark: SparkSession, root: str) -> DataFrame:
    """Daily warehouse loads as log files land: rows, keys and repeated keys
    that each run appended to each table."""
    catalog, log = _inputs(spark, root)
    report = append_warehouse_daily(spark, catalog, log, read_table(spark, root, LOG_FILE_ARRIVALS),
                                    _namespace("daily_warehouse"), scratch_path(spark, "daily-warehouse"))
    return report.select(F.col("run").cast("date").alias("run_date"), "table_name", "appended", "keys", "known_keys")


def star_lake_build(spark: SparkSession, root: str) -> DataFrame:
    """Lake build into a fresh folder; returns the songplays dataset."""
    catalog, log = _inputs(spark, root)
    out = scratch_path(spark, "star-lake")
    write_star_lake(catalog, log, out)
    return read_lake_dataset(spark, out, "songplays")


def star_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lake build, then the row count of each written dataset."""
    catalog, log = _inputs(spark, root)
    out = scratch_path(spark, "star-lake")
    write_star_lake(catalog, log, out)
    return lake_row_counts(spark, out)


def star_hourly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One refresh over the whole catalogue and log; returns songplays."""
    catalog, log = _inputs(spark, root)
    return refresh_star(spark, catalog, log, _namespace("refresh_star"), scratch_path(spark, "refresh-star"))


def star_null_key_checks(spark: SparkSession, root: str) -> DataFrame:
    """Refresh, then the five null-key check results (check_name, expected,
    actual, passed). Use ``enforce`` on the result to fail a run."""
    catalog, log = _inputs(spark, root)
    ns = _namespace("refresh_star")
    refresh_star(spark, catalog, log, ns, scratch_path(spark, "refresh-star"), check=False)
    return star_key_checks(spark, ns)


def star_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Refresh, then the constraint report of the five tables."""
    catalog, log = _inputs(spark, root)
    ns = _namespace("refresh_star")
    refresh_star(spark, catalog, log, ns, scratch_path(spark, "refresh-star"), check=False)
    return star_violations(spark, ns)


def jdbc_star_export(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Export the lake star's five tables over JDBC and report the rows the
    database holds. The default URL is an in-memory Derby database, which
    lives in the driver's JVM: it serves local runs only; on a cluster pass
    the URL of a real database."""
    catalog, log = _inputs(spark, root)
    target = url or f"jdbc:derby:memory:star_{uuid.uuid4().hex[:10]};create=true"
    return export_star_jdbc(spark, lake_tables(catalog, log), target, "overwrite", JDBC_WRITE_OPTIONS)

