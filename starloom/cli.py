"""Command line: run one job over a folder of input tables and write or show
its result.

    python -m starloom list
    python -m starloom run top_songs_by_level --root s3a://bucket/raw \\
        --out s3a://bucket/reports/top_songs --format parquet
    spark-submit starloom/cli.py run star_hourly_refresh --root /data/raw

Without ``--out`` the first rows are printed. The session comes from the
launcher (spark-submit settings) and gets the job settings (UTC, adaptive
execution) on top.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom import jobs
from starloom.plans import loads
from starloom.session import build_session

LOAD_JOBS = ("star_upsert_load", "star_warehouse_load", "star_lake_build", "star_hourly_refresh",
             "star_null_key_checks", "star_constraint_violations", "star_row_counts", "jdbc_star_export")


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job taking (spark, root), by name."""
    found = {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
             if not name.startswith("_") and fn.__module__ == jobs.__name__}
    found.update({name: getattr(loads, name) for name in LOAD_JOBS})
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="where to write the result (default: print rows)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "noop"])
    run.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session()
    result = registry[args.job](spark, args.root)
    if args.out or args.format == "noop":
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true").option("escape", '"')
        writer.save(args.out) if args.out else writer.save()
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
