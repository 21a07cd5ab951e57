"""Projection, filter, reshaping, join, aggregation and ordering operators.

Every operator is a plain ``DataFrame -> DataFrame`` function built from the
DataFrame API, so Catalyst can push filters into scans, prune columns and
choose join strategies. Column names are arguments, never assumed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.scalar import month_bucket, truncated_whole

Pairs = Sequence[tuple[str, str]]


def _require(df: DataFrame, cols: Iterable[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}; have {df.columns}")


# ---------------------------------------------------------------- projections

def project_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Pick columns and rename them: ``{"old": "new"}`` or a list of names.

    Integer keys pick by position, as positional CSV columns need.
    """
    if isinstance(mapping, Mapping):
        cols = []
        for old, new in mapping.items():
            name = df.columns[old] if isinstance(old, int) else old
            _require(df, [name])
            cols.append(F.col(name).alias(new))
        return df.select(*cols)
    _require(df, mapping)
    return df.select(*mapping)


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns, refusing names that do not exist (Spark ignores them)."""
    cols = list(cols)
    _require(df, cols)
    return df.drop(*cols)


# -------------------------------------------------------------------- filters

def filter_equals(df: DataFrame, c: str, value) -> DataFrame:
    return df.filter(F.col(c) == F.lit(value))


def filter_not_equal(df: DataFrame, c: str, value) -> DataFrame:
    """Keep rows that differ from ``value``; missing values pass."""
    return df.filter(~F.col(c).eqNullSafe(F.lit(value)))


def filter_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows where every given column is null."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])
    return df.filter(cond)


def filter_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows where every given column is set."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.filter(cond)


def filter_non_empty(df: DataFrame, c: str) -> DataFrame:
    """Drop rows whose text is empty or null."""
    return df.filter(F.col(c) != "")


def filter_in(df: DataFrame, c: str, values: Iterable | DataFrame, value_col: str | None = None) -> DataFrame:
    """Keep rows whose value is in a literal list, or in a column of another
    frame (a left-semi join, so the id list never has to fit on the driver)."""
    if isinstance(values, DataFrame):
        other = values.select(F.col(value_col or c).alias("__in_value")).distinct()
        return df.join(other, F.col(c) == F.col("__in_value"), "left_semi")
    return df.filter(F.col(c).isin(list(values)))


def key_lookup(table: DataFrame, key_values: Mapping[str, object], order: Sequence[str] = ()) -> DataFrame:
    """Fetch the rows of a keyed table by full or partition key, in clustering order."""
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.lit(v) for k, v in key_values.items()])
    out = table.filter(cond)
    return out.orderBy(*order) if order else out


# ------------------------------------------------------------------ reshaping

def unpivot_columns(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
                    name_col: str = "variable", value_col: str = "value") -> DataFrame:
    """One row per id and column, keeping null values."""
    return df.unpivot(list(ids), list(cols), name_col, value_col)


def collapse_flags(df: DataFrame, cols: Sequence[str], out: str, sentinel: str | None = "None") -> DataFrame:
    """Fold flag columns into one: one row per set flag (neither null nor the
    sentinel), or a single row with null when no flag is set."""
    values = [F.nullif(F.col(c), F.lit(sentinel)) if sentinel is not None else F.col(c) for c in cols]
    flags = F.array_compact(F.array(*values))
    rest = [c for c in df.columns if c not in cols]
    return df.select(*rest, F.explode_outer(flags).alias(out))


# ---------------------------------------------------------------------- joins

def _pair_condition(left: DataFrame, right: DataFrame, pairs: Pairs) -> Column:
    return reduce(lambda a, b: a & b, [left[lc] == right[rc] for lc, rc in pairs])


def join_enrich(base: DataFrame, others: Sequence[DataFrame], key: str | Sequence[str]) -> DataFrame:
    """Left-join each frame in turn onto ``base`` by a shared key."""
    return reduce(lambda acc, o: acc.join(o, key, "left"), others, base)


def join_composite_inner(left: DataFrame, right: DataFrame, pairs: Pairs) -> DataFrame:
    """Inner equi-join on several column pairs; null never matches."""
    return left.join(right, _pair_condition(left, right, pairs), "inner")


def join_composite_left(left: DataFrame, right: DataFrame, pairs: Pairs) -> DataFrame:
    """Left equi-join on several column pairs, keeping unmatched left rows."""
    return left.join(right, _pair_condition(left, right, pairs), "left")


def join_dimensions(songs: DataFrame, artists: DataFrame, key: str = "artist_id") -> DataFrame:
    """Inner-join two dimensions on their shared key."""
    return songs.join(artists, key, "inner")


def join_lookup_one(left: DataFrame, right: DataFrame, pairs: Pairs, order: Sequence[str],
                    take: Sequence[str]) -> DataFrame:
    """Attach at most one match per left row, never fanning out.

    ``right`` is first reduced to one row per join key, the smallest by
    ``order`` (a partial aggregation, so hot keys collapse map-side); the
    columns in ``take`` come from that row, nulls when nothing matches.
    """
    rkeys = [rc for _, rc in pairs]
    picked = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__t_{c}") for c in take]))
    reduced = (right.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in rkeys]))
               .groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(rkeys)])
               .agg(picked.alias("__pick"))
               .select(*[f"__k{i}" for i in range(len(rkeys))],
                       *[F.col(f"__pick.__t_{c}").alias(c) for c in take]))
    cond = reduce(lambda a, b: a & b, [left[lc] == reduced[f"__k{i}"] for i, (lc, _) in enumerate(pairs)])
    return left.join(reduced, cond, "left").drop(*[f"__k{i}" for i in range(len(rkeys))])


def join_whole_units(left: DataFrame, right: DataFrame, pairs: Pairs, coarse: Sequence[tuple[str, str]],
                     how: str = "left") -> DataFrame:
    """Equi-join where the ``coarse`` pairs compare only the whole part of
    each number (truncated toward zero)."""
    cond = _pair_condition(left, right, pairs)
    for lc, rc in coarse:
        cond = cond & (truncated_whole(left[lc]) == truncated_whole(right[rc]))
    return left.join(right, cond, how)


def join_patch(df: DataFrame, fixes: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Override values from a sparse corrections table (one row per key),
    keeping the original where no correction is given."""
    renamed = fixes.select(F.col(key), *[F.col(c).alias(f"__fix_{c}") for c in cols])
    joined = df.join(renamed, key, "left")
    return joined.select(*[F.coalesce(F.col(f"__fix_{c}"), F.col(c)).alias(c) if c in cols else F.col(c)
                           for c in df.columns])


# --------------------------------------------------------------- aggregation

def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate whole tuples of the given columns (nulls and NaN equal)."""
    return (df.select(*cols) if cols else df).distinct()


def count_rows(df: DataFrame, where: Column | None = None) -> DataFrame:
    """One row: the number of rows, or of rows satisfying ``where``."""
    if where is None:
        return df.agg(F.count(F.lit(1)).alias("rows"))
    return df.agg(F.count_if(where).alias("rows"))


def count_non_null(df: DataFrame) -> DataFrame:
    """One row: the non-null count of every column (NaN and '' count)."""
    return df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns])


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per top-level column: name, Spark type, non-null count and the
    table's row count, computed in a single pass over the data."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(f"`{c}`")).alias(f"__nn{i}")
                                                     for i, c in enumerate(names)]
    counts = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                                 F.col(f"__nn{i}").alias("non_null")) for i, c in enumerate(names)])
    return (counts.select(F.col("__rows").alias("rows"), F.inline(entries))
            .select(F.lit(table_name).alias("table_name"), "column_name", "data_type", "non_null", "rows"))


def value_counts(df: DataFrame, c: str, name: str = "count") -> DataFrame:
    """Frequency of each non-null value."""
    return df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias(name))


def group_mean(df: DataFrame, by: str, value: str, name: str = "mean") -> DataFrame:
    """Mean of ``value`` per non-null group."""
    return df.filter(F.col(by).isNotNull()).groupBy(by).agg(F.avg(value).alias(name))


def period_sum(df: DataFrame, ts: str, value: str, period: str = "month", name: str | None = None) -> DataFrame:
    """Sum of ``value`` per calendar period (first day as a date); 0 when all
    values of a period are null. Rows without a time are left out."""
    bucket = month_bucket(ts) if period == "month" else F.trunc(F.col(ts), period)
    return (df.filter(F.col(ts).isNotNull())
            .groupBy(bucket.alias(period))
            .agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name or value)))


def value_range(df: DataFrame, c: str, low: str = "min", high: str = "max") -> DataFrame:
    """One row with the smallest and largest non-null value."""
    return df.agg(F.min(c).alias(low), F.max(c).alias(high))


def rows_at_max(df: DataFrame, c: str) -> DataFrame:
    """Every row whose value equals the column's maximum, ties included.

    The maximum is a one-row frame, so broadcasting it is always safe.
    """
    top = df.agg(F.max(c).alias("__max"))
    return df.join(F.broadcast(top), F.col(c) == F.col("__max"), "inner").drop("__max")


# ------------------------------------------------------- ordering and limits

def sort_rows(df: DataFrame, by: Sequence[str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Sort with missing values last in either direction."""
    if isinstance(ascending, bool):
        ascending = [ascending] * len(by)
    return df.orderBy(*[F.asc_nulls_last(c) if a else F.desc_nulls_last(c) for c, a in zip(by, ascending)])


def limit_rows(df: DataFrame, n: int, order: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows in a stated order (an unordered limit is arbitrary)."""
    return (df.orderBy(*order) if order else df).limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows by ``order``, numbered 1..k.

    Spark plans ``orderBy().limit()`` as a distributed top-k (each partition
    keeps k rows), so only k rows per partition travel; numbering happens on
    those k rows only.
    """
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w))


def top_k_frequent(df: DataFrame, c: str, k: int, count_name: str = "count", rank_col: str = "rank") -> DataFrame:
    """The ``k`` commonest non-null values, ties broken by the value."""
    counts = value_counts(df, c, count_name)
    return top_k(counts, [F.desc(count_name), F.asc(c)], k, rank_col)


def sample_n(df: DataFrame, n: int, key: Sequence[str], seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement.

    Each row gets a pseudo-random rank from a hash of the seed and its key, so
    the draw is reproducible whatever the partitioning; the key breaks ties.
    """
    rank = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    return df.orderBy(rank, *[F.asc_nulls_first(k) for k in key]).limit(n)


def trim_edge_periods(df: DataFrame, period: str) -> DataFrame:
    """Drop the first and last period as partial: keep rows strictly between
    the smallest and largest period. ``df`` is a per-period summary, so the
    unpartitioned window runs over one row per period only."""
    w = Window.partitionBy()
    return (df.withColumn("__lo", F.min(period).over(w)).withColumn("__hi", F.max(period).over(w))
            .filter((F.col(period) > F.col("__lo")) & (F.col(period) < F.col("__hi")))
            .drop("__lo", "__hi"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)
