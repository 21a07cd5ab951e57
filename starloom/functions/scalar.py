"""Column expressions used by the cleaning and modelling jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str

# English weekday names, Sunday first, as numbered by dayofweek (Sunday = 1).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# Text layout of the timestamp that feeds the fact hash key.
HASH_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: ColumnLike) -> Column:
    """True when the text is null, empty or white space only."""
    c = _col(c)
    return c.isNull() | ~c.rlike(r"\S")


def blank_to_null(c: ColumnLike) -> Column:
    """Null for empty or white-space-only text, else the text unchanged."""
    c = _col(c)
    return F.when(~is_blank(c), c)


def nan_to_null(c: ColumnLike) -> Column:
    """Turn NaN into null, so that it never sorts above every number."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def text_to_bigint(c: ColumnLike) -> Column:
    """Integer value of decimal text; null when blank or not a number."""
    return blank_to_null(c).try_cast("bigint")


def title_case(c: ColumnLike) -> Column:
    """Capitalise every run of letters and lower-case the rest of it.

    A run of letters starts after any non-letter, so ``red-and-white_setter``
    becomes ``Red-And-White_Setter``; ``initcap`` alone only splits on spaces.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.when(_col(c).isNotNull(), F.array_join(F.transform(runs, lambda r: F.initcap(r)), ""))


def replace_text(c: ColumnLike, old: str, new: str) -> Column:
    """Replace every occurrence of ``old`` with ``new``."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def clean_label(c: ColumnLike) -> Column:
    """Image-prediction label for reports: underscores to spaces, title case."""
    return title_case(replace_text(c, "_", " "))


def null_if_sentinel(c: ColumnLike, sentinel: str) -> Column:
    """Null when the whole value equals ``sentinel`` (such as the text 'None')."""
    return F.nullif(_col(c), F.lit(sentinel))


def extract_pattern(c: ColumnLike, regex: str, group: int = 0) -> Column:
    """Leftmost match of ``regex`` (or one of its groups); null when absent."""
    c = _col(c)
    return F.when(c.rlike(regex), F.regexp_extract(c, regex, group))


def split_columns(c: ColumnLike, sep: str, names: Iterable[str]) -> list[Column]:
    """Split at most ``len(names) - 1`` times into named columns; missing parts are null."""
    names = list(names)
    parts = F.split(_col(c), sep, len(names))
    return [F.get(parts, i).alias(n) for i, n in enumerate(names)]


def first_non_null(*cols: ColumnLike) -> Column:
    """The first non-null value, preferring earlier columns."""
    return F.coalesce(*[_col(c) for c in cols])


def argmax_columns(*cols: ColumnLike) -> Column:
    """1-based position of the largest value; the lowest position wins ties.

    Any null input gives null (``greatest`` would silently skip nulls).
    """
    cs = [_col(c) for c in cols]
    any_null = F.lit(False)
    for c in cs:
        any_null = any_null | c.isNull()
    expr = F.when(any_null, F.lit(None).cast("int"))
    for i, c in enumerate(cs[:-1]):
        wins = F.lit(True)
        for other in cs[i + 1:]:
            wins = wins & (c >= other)
        expr = expr.when(wins, F.lit(i + 1))
    return expr.otherwise(F.lit(len(cs)))


def parse_timestamp(c: ColumnLike, fmt: str | None = None) -> Column:
    """Parse text to a timestamp; unparseable text gives null."""
    c = _col(c)
    if fmt is None:
        return F.try_to_timestamp(c)
    return F.try_to_timestamp(c, F.lit(fmt))


def epoch_ms_to_timestamp(c: ColumnLike) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_col(c))


def epoch_ms_to_second(c: ColumnLike) -> Column:
    """Epoch milliseconds to a timestamp truncated to whole seconds."""
    return F.date_trunc("second", F.timestamp_millis(_col(c)))


def timestamp_to_date(c: ColumnLike) -> Column:
    """Calendar date of a timestamp in the session time zone."""
    return F.to_date(_col(c))


def epoch_ms_to_date(c: ColumnLike) -> Column:
    """UTC date of an epoch-millisecond value (session zone set to UTC)."""
    return F.to_date(F.timestamp_millis(_col(c)))


def calendar_parts(c: ColumnLike) -> dict[str, Column]:
    """Hour, day of month, ISO week, month and calendar year of a timestamp."""
    c = _col(c)
    return {
        "hour": F.hour(c),
        "day": F.dayofmonth(c),
        "week": F.weekofyear(c),
        "month": F.month(c),
        "year": F.year(c),
    }


# Weekday numberings used by the star loads.
WEEKDAY_CONVENTIONS = ("monday0", "sunday0", "sunday1")


def weekday_number(c: ColumnLike, convention: str) -> Column:
    """Number the weekday: 'monday0' (Mon=0..Sun=6), 'sunday0' (Sun=0..Sat=6)
    or 'sunday1' (Sun=1..Sat=7)."""
    c = _col(c)
    if convention == "monday0":
        return F.weekday(c)
    if convention == "sunday0":
        return F.dayofweek(c) - 1
    if convention == "sunday1":
        return F.dayofweek(c)
    raise ValueError(f"unknown weekday convention {convention!r}; use one of {WEEKDAY_CONVENTIONS}")


def weekday_name(c: ColumnLike) -> Column:
    """English weekday name of a date or timestamp, independent of locale."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.dayofweek(_col(c)))


def month_bucket(c: ColumnLike) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(_col(c), "month")


def cast_columns(df: DataFrame, types: Mapping[str, str], safe: bool = True) -> DataFrame:
    """Cast the named columns; with ``safe`` a bad value becomes null instead of failing."""
    missing = [k for k in types if k not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}")
    out = []
    for name in df.columns:
        if name in types:
            col = F.col(name).try_cast(types[name]) if safe else F.col(name).cast(types[name])
            out.append(col.alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def whole_units(c: ColumnLike) -> Column:
    """Keep only the whole part of a number, truncated toward zero, as decimal(18,0).

    NaN and values of more than 18 digits give null.
    """
    return nan_to_null(c).try_cast("bigint").try_cast("decimal(18,0)")


def truncated_whole(c: ColumnLike) -> Column:
    """Whole part of a double truncated toward zero, as bigint (null for NaN)."""
    return nan_to_null(c).try_cast("bigint")


def hash_key(session_id: ColumnLike, start_time: ColumnLike) -> Column:
    """Lower-case hex MD5 of the session id's digits followed by the start time
    written 'yyyy-MM-dd HH:mm:ss'; null when either part is null."""
    return F.md5(F.concat(_col(session_id).cast("string"),
                          F.date_format(_col(start_time), HASH_TIME_FORMAT)))


def utf8_length(c: ColumnLike) -> Column:
    """Length of text in UTF-8 bytes."""
    return F.octet_length(_col(c))
