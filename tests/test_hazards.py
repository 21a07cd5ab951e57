"""Odd values and settings that must not fail or lose rows."""

from __future__ import annotations

import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.scalar import whole_units
from starloom.session import checkpoint_root


def test_whole_units_beyond_eighteen_digits(spark):
    row = spark.range(1).select(whole_units(F.lit(5e18)).alias("a"), whole_units(F.lit(2.9)).alias("b")).first()
    assert row.a is None and int(row.b) == 2


def test_cluster_needs_a_shared_checkpoint_folder():
    class Conf:
        def get(self, key, default=None):
            return {"spark.master": "yarn"}.get(key, default)

    class Session:
        conf = Conf()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())
