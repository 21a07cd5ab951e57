"""Intermediate results and word rules shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import scratch_path

# Words are separated by spaces and the five ASCII controls from tab to
# carriage return; every other character belongs to a word.
SPACE = r"[ \t-\r]"
WORD = r"[^ \t-\r]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Later steps then start from files every executor can read: nothing is
    computed twice, and a lost executor costs only its own running tasks.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def documents(spark, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def small(df: DataFrame, size: Column | None = None, most: int = 32 << 20) -> DataFrame:
    """Let a stored table be sent to every task if it takes ``most`` bytes at most.

    ``size`` is what a row takes besides its fixed part. Beyond that limit,
    joins with the table shuffle both sides as usual.
    """
    row = F.lit(16 * len(df.columns) + 16) + (F.lit(0) if size is None else size)
    total = df.agg(F.sum(row.cast("long"))).first()[0] or 0
    return F.broadcast(df) if total <= most else df
