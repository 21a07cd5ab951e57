"""The users table of the stream, kept as changes in hash parts.

A commit is a folder of files, one per part of the users it touches, and a few
lines in a small log. Commits number themselves, so a stream that starts with a
new checkpoint goes on after the last one. An ordinary commit only adds what a
batch says about its own users. When a part has gathered many changes, a merging
commit replaces them by one file; other parts keep theirs. Nothing is
overwritten or deleted: replaced files are no longer read.

Merging is a minimum and maximum per user, so batches may come in any order and
more than once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Parts of a users table. The log names the part of every file, so the number
# must not change during a table's life.
PARTS = 64
# Changes that a part gathers before they are merged.
CHANGES = 16

_ORDER = "STRUCT<ts: BIGINT, sessionId: BIGINT, itemInSession: INT>"
STATE_SCHEMA = ("user_id BIGINT, first_name STRING, last_name STRING, gender STRING, level STRING, "
                f"first_order {_ORDER}, last_order {_ORDER}")
_LOG_SCHEMA = "number BIGINT, part INT, merged BOOLEAN, path STRING"


def merge_user_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge per-user partial results with the batch rules: each of names and
    gender from the smallest first order, level from the largest last order;
    on equal orders each column takes its smallest non-null value.
    Idempotent and commutative, so batch boundaries and replays do not matter.
    """
    parts = batch if state is None else state.unionByName(batch)
    first = [F.col(f"first_order.{f}") for f in ("ts", "sessionId", "itemInSession")]
    last_desc = [-F.col(f"last_order.{f}") for f in ("ts", "sessionId", "itemInSession")]
    aggs = [F.min(F.struct(*first, F.col(c).isNull(), F.col(c).alias("v"))).alias(c)
            for c in ("first_name", "last_name", "gender")]
    aggs.append(F.min(F.struct(*last_desc, F.col("level").isNull(), F.col("level").alias("v"))).alias("level"))
    aggs += [F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order")]
    merged = parts.groupBy("user_id").agg(*aggs)
    return merged.select("user_id", *[F.col(f"{c}.v").alias(c) for c in ("first_name", "last_name", "gender",
                                                                          "level")],
                         "first_order", "last_order")


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def live_files(spark: SparkSession, root: str) -> list[tuple[int, int, str]]:
    """Number, part and folder of every file that makes up the current table."""
    # An empty append makes the log of a new table.
    spark.createDataFrame([], _LOG_SCHEMA).write.mode("append").json(_log_path(root))
    log = spark.read.schema(_LOG_SCHEMA).json(_log_path(root)).where(F.col("path").isNotNull())
    merged = log.where("merged").groupBy("part").agg(F.max("number").alias("since"))
    live = log.join(merged, "part", "left").where(F.col("number") >= F.coalesce("since", F.lit(0)))
    return sorted((r.number, r.part, f"{r.path}/part={r.part}") for r in live.collect())


def _commit(spark: SparkSession, root: str, number: int, users: DataFrame, merged: bool) -> None:
    path = f"{root.rstrip('/')}/c={number:012d}-{uuid.uuid4().hex[:12]}"
    part = F.pmod(F.xxhash64("user_id"), F.lit(PARTS)).cast("int")
    users.withColumn("part", part).repartition("part").write.partitionBy("part").parquet(path)
    touched = spark.read.schema(STATE_SCHEMA + ", part INT").parquet(path).select("part").distinct()
    touched.select(F.lit(number).cast("long").alias("number"), "part", F.lit(merged).alias("merged"),
                   F.lit(path).alias("path")).coalesce(1).write.mode("append").json(_log_path(root))


def read_state(spark: SparkSession, files: list[tuple[int, int, str]]) -> DataFrame:
    """One merged row per user of ``files``."""
    if not files:
        return spark.createDataFrame([], STATE_SCHEMA)
    return merge_user_state(None, spark.read.schema(STATE_SCHEMA).parquet(*[path for _, _, path in files]))


def add_changes(spark: SparkSession, root: str, users: DataFrame, most: int = CHANGES) -> None:
    """Commit what a batch says about its users, and merge the parts that have
    more than ``most`` files by then."""
    number = max((n for n, _, _ in live_files(spark, root)), default=0) + 1
    _commit(spark, root, number, users, merged=False)
    files = live_files(spark, root)
    parts = [part for _, part, _ in files]
    crowded = [f for f in files if parts.count(f[1]) > most]
    if crowded:
        _commit(spark, root, number + 1, read_state(spark, crowded), merged=True)
