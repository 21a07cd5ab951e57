"""Helpers that run result SQL in DuckDB and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

from starloom.sources.tables import INPUT_TABLES, LOG_FILE_ARRIVALS, LOOKUP_REQUESTS


def data_root(scale: str) -> str:
    """Folder of one scale factor under TEST_DATA_DIR (sf0.001, sf0.01, ...)."""
    base = os.environ["TEST_DATA_DIR"]
    return str(Path(base) / scale)


def duckdb_result(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows (exact Python values) of ``sql`` over the tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*INPUT_TABLES, LOG_FILE_ARRIVALS, LOOKUP_REQUESTS):
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), rows_of(tuple(r) for r in df.collect())


def compare(spark_df, root: str, sql: str) -> str | None:
    """None when equal as multisets (with column names), else a short reason."""
    cols, got = spark_rows(spark_df)
    exp_cols, exp_rows = duckdb_result(root, sql)
    exp = rows_of(exp_rows)
    if exp_cols != cols:
        return f"columns differ: spark {cols} vs sql {exp_cols}"
    if got != exp:
        missing = [r for r in exp if r not in set(got)][:3]
        extra = [r for r in got if r not in set(exp)][:3]
        return f"rows differ: spark {len(got)} vs sql {len(exp)}; missing {missing}; extra {extra}"
    return None
