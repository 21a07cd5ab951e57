"""Column expressions for cleaning, typing, calendars and keys."""

from starloom.functions.scalar import (
    WEEKDAY_NAMES,
    argmax_columns,
    blank_to_null,
    calendar_parts,
    cast_columns,
    clean_label,
    epoch_ms_to_date,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    extract_pattern,
    first_non_null,
    hash_key,
    is_blank,
    month_bucket,
    nan_to_null,
    null_if_sentinel,
    parse_timestamp,
    replace_text,
    split_columns,
    text_to_bigint,
    timestamp_to_date,
    title_case,
    truncated_whole,
    utf8_length,
    weekday_name,
    weekday_number,
    whole_units,
)

__all__ = [
    "WEEKDAY_NAMES",
    "argmax_columns",
    "blank_to_null",
    "calendar_parts",
    "cast_columns",
    "clean_label",
    "epoch_ms_to_date",
    "epoch_ms_to_second",
    "epoch_ms_to_timestamp",
    "extract_pattern",
    "first_non_null",
    "hash_key",
    "is_blank",
    "month_bucket",
    "nan_to_null",
    "null_if_sentinel",
    "parse_timestamp",
    "replace_text",
    "split_columns",
    "text_to_bigint",
    "timestamp_to_date",
    "title_case",
    "truncated_whole",
    "utf8_length",
    "weekday_name",
    "weekday_number",
    "whole_units",
]
