"""Session settings and scratch storage shared by the jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: calendar parts and epoch conversions are
# defined in UTC, and adaptive execution re-plans joins (broadcast only when
# the runtime size is below the threshold, split skewed partitions).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

# Parquet pages hold checksums of their own. Hadoop's local file system also keeps a
# checksum file beside each file, which takes as long to make as a small data file.
# The plain one does without. Other file systems are not affected.
SMALL_FILE_SETTINGS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def use_job_settings(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "starloom",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs.

    On a cluster leave ``master`` unset so the launcher decides, and size
    ``shuffle_partitions`` to the data (about 128-256 MB per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from the context's checkpoint directory or the
    ``spark.checkpoint.dir`` setting. When neither is set, a local session
    gets a fresh local folder; on a cluster that is an error.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not re.match(r"local(\[|$)", spark.conf.get("spark.master", "local")):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            current = tempfile.mkdtemp(prefix="starloom-ckpt-")
        if sc is None:
            try:
                spark.conf.set("spark.checkpoint.dir", current)
            except Exception:
                pass
        else:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir() or current
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A session setting for the jobs run inside the block; the previous one
    returns after it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


@contextmanager
def partition_coalescing(spark: SparkSession, enabled: bool) -> Iterator[None]:
    """Switch adaptive coalescing of small shuffle partitions on or off for
    the jobs run inside the block, restoring the previous setting after."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "true" if enabled else "false"):
        yield


def run_together(fn: Callable[[str], None], names: Sequence[str]) -> None:
    """Call ``fn`` for every name at once, for Spark jobs that need not wait for each other."""
    if not names:
        return
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        for future in [pool.submit(fn, n) for n in names]:
            future.result()
