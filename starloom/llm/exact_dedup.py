"""Exact deduplication of texts, safe for very large groups of copies.

Texts are equal when they agree after white space is removed. Copies are
combined in three steps: inside each task, then per salted digest group, then
the salt winners of a group once more. Every step groups on the digest *and*
the full normalised text, so two texts whose digests collide stay apart, and
no step hands one task more than one row per (task, salt) of a group.

Null texts count as empty; all empty texts are copies of each other. Rows that
share a doc_id are separate rows. A null doc_id loses every tie.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import SPACE, documents, stored

SALTS = 16
# A rank is length * _SHIFT + (_TOP - doc_id).
_SHIFT = Decimal(2**65)
_TOP = Decimal(2**63)


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _rank() -> Column:
    """One number that orders a group's rows: more code points first, then
    the smaller doc_id. A number keeps the aggregations below in Spark's hash
    aggregate, which combines copies before they are shuffled."""
    length = F.length(F.coalesce(F.col("text"), F.lit(""))).cast("decimal(12,0)")
    early = F.coalesce(F.lit(_TOP) - F.col("doc_id").cast("decimal(20,0)"), F.lit(Decimal(0)))
    return (length * F.lit(_SHIFT) + early).cast("decimal(38,0)")


def _content() -> Column:
    return F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), SPACE + "+", "")


def _normalised(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """One row per document: id, rank, normalised text and its digest."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _rank().alias("rank"),
                       _content().alias("content"))
    return rows.withColumn("digest", digest(F.col("content")))


def copy_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = SALTS) -> DataFrame:
    """One row per distinct text: digest, variant, best rank and group size.

    ``variant`` tells texts with colliding digests apart.
    """
    rows = _normalised(docs, digest).withColumn("salt", F.spark_partition_id() % salts)
    salted = rows.groupBy("salt", "digest", "content").agg(F.max("rank").alias("rank"), F.count("*").alias("n"))
    merged = salted.groupBy("digest", "content").agg(F.max("rank").alias("best"), F.sum("n").alias("group_size"))
    return merged.select("digest", F.xxhash64("content").alias("variant"), "best", "group_size")


def mark_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = SALTS) -> DataFrame:
    """Say for every row of ``docs`` (doc_id, text) which row of its group stays.

    Returns doc_id, keep_id, group_size, kept, digest. The longest original
    text stays, then the smallest doc_id. Rows that tie on both (repeated
    rows) are all marked kept; :func:`drop_copies` leaves one of them.
    """
    groups = stored(copy_groups(docs, digest, salts), "copy-groups")
    rows = _normalised(docs, digest).select("doc_id", "rank", "digest", F.xxhash64("content").alias("variant"))
    low = F.col("best") % F.lit(_SHIFT)
    return rows.join(groups, ["digest", "variant"]).select(
        "doc_id", F.when(low > 0, (F.lit(_TOP) - low).cast("long")).alias("keep_id"), "group_size",
        (F.col("rank") == F.col("best")).alias("kept"), "digest")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one per distinct text, all columns kept."""
    groups = stored(copy_groups(docs), "copy-groups").select(
        F.col("digest").alias("__digest"), F.col("variant").alias("__variant"), F.col("best").alias("__best"))
    rows = docs.withColumns({"__digest": sha256(_content()), "__variant": F.xxhash64(_content()), "__best": _rank()})
    kept = rows.join(groups, ["__digest", "__variant", "__best"], "left_semi")
    return kept.dropDuplicates(["__digest", "__variant"]).select(*docs.columns)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents, one row per document."""
    marked = mark_copies(documents(spark, root).select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
