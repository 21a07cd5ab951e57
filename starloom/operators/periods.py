"""Validity periods of values that change over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_root


def value_periods(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str], start: str,
                  partitions: int | None = None) -> DataFrame:
    """Cut each key's rows, in ``order``, into periods of unchanged ``values``.

    Returns one row per period: key, ``version`` from 1, the values, and
    ``valid_from`` and ``valid_to``: ``start`` of the period's first row and of
    the next period's (null for the last). Nulls sort first and equal each
    other. Rows that are equal in key, order and values count once.

    Rows are range-partitioned on key and order, so a key may span many tasks.
    Each task finds the changes among its own rows; what a key's earlier ranges
    ended with, and how many periods they began, comes from one summary row per
    key and range.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = list(dict.fromkeys([*order, start, *values]))
    by = [F.asc_nulls_first(c) for c in columns]
    # Sampled boundaries must be fixed before ranges are compared.
    placed = df.select(key, *columns).distinct().repartitionByRange(n, F.asc_nulls_first(key), *by).withColumn(
        "__range", F.spark_partition_id()).checkpoint(eager=True)
    state = F.struct(*values)
    rows = Window.partitionBy(key, "__range").orderBy(*by)
    marked = placed.withColumns({"__place": F.row_number().over(rows), "__before": F.lag(state).over(rows)})

    ranges = Window.partitionBy("__key").orderBy("__range")
    ends = placed.groupBy(F.col(key).alias("__key"), "__range").agg(F.max(F.struct(*columns)).alias("__last"))
    carried = ends.select("__key", "__range", F.lag(F.struct(*[F.col(f"__last.{v}") for v in values])).over(ranges)
                          .alias("__carried"), (F.row_number().over(ranges) == 1).alias("__first"))
    edges = marked.where("__place = 1").join(
        carried.withColumnRenamed("__range", "__of"),
        F.col(key).eqNullSafe(F.col("__key")) & (F.col("__range") == F.col("__of")))
    inner = marked.where((F.col("__place") > 1) & ~F.col("__before").eqNullSafe(state))
    opened = edges.where(F.col("__first") | ~F.col("__carried").eqNullSafe(state)).select(*placed.columns).unionByName(
        inner.select(*placed.columns))

    begun = opened.groupBy(F.col(key).alias("__key"), "__range").agg(
        F.count("*").alias("__n"), F.min(F.struct(*columns)).alias("__head"))
    offsets = begun.select(
        "__key", F.col("__range").alias("__of"), (F.sum("__n").over(ranges) - F.col("__n")).alias("__offset"),
        F.lead(F.col(f"__head.{start}")).over(ranges).alias("__next"))
    numbered = opened.join(offsets, F.col(key).eqNullSafe(F.col("__key")) & (F.col("__range") == F.col("__of")))
    return numbered.select(
        key, (F.row_number().over(rows) + F.col("__offset")).cast("int").alias("version"), *values,
        F.col(start).alias("valid_from"), F.coalesce(F.lead(start).over(rows), F.col("__next")).alias("valid_to"))
