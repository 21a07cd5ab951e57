"""Groups of linked keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_root


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest key that each key of ``links`` (a, b) reaches over any
    number of links: key, group. A key linked only to itself is its own group.

    Links are moved towards smaller keys until every group is a star around its
    smallest key: first a key's larger neighbours, then its smaller ones, are
    linked to the smallest key it knows (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014). Long chains take few passes, and no key's
    neighbours are gathered in one row. Passes are checkpointed; only whether
    all groups are stars reaches the driver.
    """
    checkpoint_root(links.sparkSession)
    keys = links.select(F.col("a").alias("key")).union(links.select("b")).distinct()
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    stars = stars.distinct().checkpoint(eager=True)
    while not _are_stars(stars):
        both = stars.union(stars.select("low", "high"))
        lowest = both.groupBy("high").agg(F.least("high", F.min("low")).alias("to"))
        larger = both.join(lowest, "high").where("low > high").select(F.col("low").alias("high"), F.col("to").alias("low"))
        larger = larger.distinct()
        lowest = larger.groupBy("high").agg(F.min("low").alias("to"))
        smaller = larger.join(lowest, "high").where("low <> to").select("low", "to")
        stars = lowest.union(smaller).toDF("high", "low").distinct().checkpoint(eager=True)
    return keys.join(stars, keys["key"] == stars["high"], "left").select("key", F.coalesce("low", "key").alias("group"))


def _are_stars(links: DataFrame) -> bool:
    """Whether every key has one smaller neighbour at most, which itself has none."""
    several = links.groupBy("high").agg(F.count("*").alias("n")).where("n > 1").select("high")
    between = links.join(links.select(F.col("low").alias("high")), "high", "left_semi").select("high")
    return several.union(between).isEmpty()
