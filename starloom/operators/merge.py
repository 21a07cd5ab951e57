"""Keyed merges, sequence keys and ordered changes that survive hot keys.

A frame has no arrival order, so every "first write wins" or "last write
wins" rule takes an explicit order. Whole-row picks are aggregations of a
struct whose leading fields are the order: Spark aggregates them partially
on the map side, so a key holding a third of all rows collapses before the
shuffle instead of landing whole in one task, which a per-key window would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_root


def _ordered_struct(order: Sequence[Column | str], cols: Sequence[str]) -> Column:
    fields = [(F.col(o) if isinstance(o, str) else o).alias(f"__o{i}") for i, o in enumerate(order)]
    return F.struct(*fields, *[F.col(c).alias(c) for c in cols])


def pick_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str], last: bool = False) -> DataFrame:
    """One whole row per key: the first (or last) by ``order``.

    Rows tied on the order are told apart by the remaining columns, so the
    pick is deterministic. Output columns are those of ``df``.
    """
    rest = [c for c in df.columns if c not in key]
    st = _ordered_struct(order, rest)
    agg = (F.max(st) if last else F.min(st)).alias("__pick")
    return df.groupBy(*key).agg(agg).select(*key, *[F.col(f"__pick.{c}").alias(c) for c in rest])


def new_rows(target: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The first row by ``order`` of every key in ``batch`` that ``target`` lacks."""
    first = pick_per_key(batch, key, order).select(*target.columns)
    return first.join(target.select(*key), list(key), "left_anti").select(*target.columns)


def insert_ignore(target: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """First write wins: add batch rows whose key is new; conflicting rows are
    skipped, and within the batch the first row by ``order`` is kept."""
    return target.unionByName(new_rows(target, batch, key, order))


def upsert_rows(target: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Last write wins for the whole row: batch rows replace target rows with
    the same key, and within the batch the last row by ``order`` wins."""
    cols = target.columns
    tagged = (target.select(*cols, F.lit(0).alias("__gen"), *[F.lit(None).cast(_type_of(batch, o)).alias(f"__b{i}")
                                                               for i, o in enumerate(order)])
              .unionByName(batch.select(*cols, F.lit(1).alias("__gen"),
                                        *[(F.col(o) if isinstance(o, str) else o).alias(f"__b{i}")
                                          for i, o in enumerate(order)])))
    merged = pick_per_key(tagged, key, ["__gen"] + [f"__b{i}" for i in range(len(order))], last=True)
    return merged.select(*cols)


def upsert_columns(target: DataFrame, batch: DataFrame, key: Sequence[str], keep: Sequence[str],
                   update: Sequence[str]) -> DataFrame:
    """Upsert where, on a key conflict, only the ``update`` columns take the
    batch's values and the ``keep`` columns keep the target's (first) values;
    new keys are inserted. ``batch`` holds one row per key."""
    t, b = target.alias("t"), batch.alias("b")
    cond = None
    for k in key:
        c = F.col(f"t.{k}") == F.col(f"b.{k}")
        cond = c if cond is None else cond & c
    joined = t.join(b, cond, "full_outer")
    known = F.col(f"t.{key[0]}").isNotNull()
    in_batch = F.col(f"b.{key[0]}").isNotNull()
    out = []
    for c in target.columns:
        if c in key:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"b.{c}")).alias(c))
        elif c in update:
            out.append(F.when(in_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in keep:
            out.append(F.when(known, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
        else:
            raise ValueError(f"column {c} is neither key, kept nor updated")
    return joined.select(*out)


def _type_of(df: DataFrame, o: Column | str) -> str:
    if isinstance(o, str):
        return df.schema[o].dataType.simpleString()
    return df.select(o).schema.fields[0].dataType.simpleString()


def first_and_last(df: DataFrame, key: Sequence[str], order: Sequence[str], first_cols: Sequence[str],
                   last_cols: Sequence[str]) -> DataFrame:
    """Per key, ``first_cols`` from the first row by ``order`` and
    ``last_cols`` from the last one, plus the first and last order values.

    Rows tied on the whole order are repeats of one event; if they still
    disagree, each column takes its smallest non-null value. Numeric order
    columns only: the last row is found as the minimum of the negated order.
    """
    aggs = []
    first_key = F.struct(*[F.col(o) for o in order])
    aggs.append(F.min(first_key).alias("__first_order"))
    aggs.append(F.max(first_key).alias("__last_order"))
    for c in first_cols:
        aggs.append(F.min(F.struct(*[F.col(o) for o in order], F.col(c).isNull(), F.col(c).alias("v")))
                    .alias(f"__f_{c}"))
    for c in last_cols:
        aggs.append(F.min(F.struct(*[(-F.col(o)) for o in order], F.col(c).isNull(), F.col(c).alias("v")))
                    .alias(f"__l_{c}"))
    out = df.groupBy(*key).agg(*aggs)
    return out.select(*key,
                      *[F.col(f"__f_{c}.v").alias(c) for c in first_cols],
                      *[F.col(f"__l_{c}.v").alias(c) for c in last_cols],
                      F.col("__first_order").alias("first_order"), F.col("__last_order").alias("last_order"))


# monotonically_increasing_id packs the partition index above this many bits
# and the row's position inside its partition below them.
_POSITION_BITS = 33


def surrogate_id(df: DataFrame, order: Sequence[str], start: int | Column = 1, name: str = "id",
                 partitions: int | None = None, ties: bool = True) -> DataFrame:
    """Number rows ``start``, ``start + 1``, ... in ``order``, in parallel.

    Rows are range-partitioned on the whole order (boundaries come from a
    sample, so even a very frequent leading value is split across tasks) and
    sorted inside each partition; a row's number is its position in its
    partition plus the row counts of all earlier partitions. That count table
    has one row per partition, so broadcasting it is always safe. Rows tied
    on the whole order take consecutive numbers in any order. Without ``ties``
    the caller promises that no two rows are equal in it.

    Rows are checkpointed (to the session's checkpoint folder) twice. First
    with their random tie keys, because a task that runs again may read its
    rows in another order and would draw other keys. Then as partitioned: the
    range boundaries come from a sample, so the counts and the numbers must
    read one materialised partitioning. Rows without ties need only the latter.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A random last key lets range boundaries fall inside a large group of
    # rows tied on the whole order (copies, which may number in the
    # billions); tied rows are interchangeable, so their numbers may come in
    # any order.
    keys = [F.asc_nulls_first(o) for o in order]
    if ties:
        keys.append(F.col("__tie"))
        df = df.withColumn("__tie", F.rand(17)).checkpoint(eager=True)
    placed = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).drop("__tie").checkpoint(eager=True)
    ranged = (placed.withColumn("__mid", F.monotonically_increasing_id())
              .withColumn("__part", F.shiftright("__mid", _POSITION_BITS))
              .withColumn("__pos", F.col("__mid") - F.shiftleft(F.col("__part"), _POSITION_BITS)))
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("__n")).alias("__offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = (ranged.join(F.broadcast(offsets), "__part", "inner")
           .withColumn(name, (F.col("__offset") + F.col("__pos") + start_col).cast("bigint")))
    return out.drop("__mid", "__part", "__pos", "__offset")


def position_in_key(df: DataFrame, key: Sequence[str], order: Sequence[str], name: str = "position") -> DataFrame:
    """Number the rows of each key from 1 in ``order``; rows with a null in their key are left out.

    All rows are numbered together, in ranges of (key, order), and each key's
    first number is taken off. Rows of one hot key thus lie in many ranges,
    where a window per key would sort them in one task.
    """
    numbered = surrogate_id(df, [*key, *order], name="__number")
    first = numbered.groupBy(*key).agg(F.min("__number").alias("__first"))
    return (numbered.join(first, list(key))
            .withColumn(name, F.col("__number") - F.col("__first") + 1).drop("__number", "__first"))


def value_changes(df: DataFrame, key: str, order: Sequence[str], value: str, bucket: Column) -> DataFrame:
    """Rows whose ``value`` differs from the previous row of the same key in
    ``order``, with the previous value as ``prev_value``.

    A per-key window would put a hot key in one task, so rows are compared
    inside (key, bucket) windows, where ``bucket`` is a non-decreasing
    function of the order such as the hour. The first row of a bucket is
    compared with the last row of the key's previous non-empty bucket, taken
    from a per-(key, bucket) summary with one row per bucket.
    ``value`` must be the last order column, or tied rows compare arbitrarily.
    """
    b = df.withColumn("__bucket", bucket)
    ordered = [F.col(o) for o in order]
    w = Window.partitionBy(key, "__bucket").orderBy(*ordered)
    within = (b.withColumn("prev_value", F.lag(value).over(w))
              .filter(F.col("prev_value").isNotNull() & (F.col("prev_value") != F.col(value))))
    edges = b.groupBy(key, "__bucket").agg(
        F.min(F.struct(*ordered, *[F.col(c).alias(f"__c_{c}") for c in df.columns if c not in order]))
        .alias("__first"),
        F.max(F.struct(*ordered)).alias("__last"))
    wb = Window.partitionBy(key).orderBy("__bucket")
    boundary = (edges.withColumn("prev_value", F.lag(F.col(f"__last.{value}")).over(wb))
                .filter(F.col("prev_value").isNotNull() & (F.col("prev_value") != F.col(f"__first.{value}")))
                .select(F.col(key), *[F.col(f"__first.{o}").alias(o) for o in order],
                        *[F.col(f"__first.__c_{c}").alias(c) for c in df.columns if c not in order and c != key],
                        "prev_value"))
    return within.drop("__bucket").unionByName(boundary.select(*within.drop("__bucket").columns))


def value_changes_split(df: DataFrame, key: str, order: Sequence[str], value: str,
                        partitions: int | None = None) -> DataFrame:
    """``value_changes`` that splits even a single key's rows across tasks.

    Rows are range-partitioned on (key, order) with sampled boundaries and
    checkpointed; the range partition index is then the bucket: it never
    decreases along a key's order, and no partition is much larger than
    another. Costs one more shuffle and a checkpoint than time buckets.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.asc_nulls_first(c) for c in [key, *order]]
    placed = df.repartitionByRange(n, *keys).checkpoint(eager=True)
    with_part = placed.withColumn("__part", F.spark_partition_id())
    return value_changes(with_part, key, order, value, F.col("__part")).drop("__part")
