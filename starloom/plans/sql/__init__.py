"""Result SQL (DuckDB dialect) stating what each report returns.

Each ``<name>.sql`` reads the raw input tables as views named after them.
A ``{other}`` placeholder stands for the whole query ``other.sql`` as a
sub-select, so shared parts (staged events, the tweet master) are written
once. The library's tests run these statements and compare the results
with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent
_PLACEHOLDER = re.compile(r"\{([a-z_0-9]+)\}")


def available() -> list[str]:
    """Names of the queries that have result SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def result_sql(name: str) -> str:
    """The full, self-contained statement for ``name``."""
    text = (_HERE / f"{name}.sql").read_text()

    def expand(m: re.Match) -> str:
        inner = m.group(1)
        if not (_HERE / f"{inner}.sql").exists():
            return m.group(0)
        return "(" + result_sql(inner) + ")"

    return _PLACEHOLDER.sub(expand, text).strip().rstrip(";")
