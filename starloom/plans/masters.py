"""One id for each song that the catalogue lists under several."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.scalar import nan_to_null
from starloom.operators.graph import linked_groups

# Records of one title and artist are the same song up to this difference in length.
NEAR_SECONDS = 5


def song_master_ids(catalog: DataFrame) -> DataFrame:
    """Every song id with the smallest id of the same song and the number of its ids.

    Ids are the same song if records of theirs agree in title and artist name,
    but for case and outer spaces, and differ by at most five seconds; such
    links chain. Records without title, artist name or length link nothing.

    Records are never compared in pairs. Lengths are cut into slots of five
    seconds, within which all records are linked; slots of one song are linked
    by their outermost lengths. A title with any number of records is thus
    reduced to its slots before it is shuffled.
    """
    named = catalog.where(F.col("song_id").isNotNull()).select(
        "song_id", F.lower(F.trim("title")).alias("title"), F.lower(F.trim("artist_name")).alias("artist"),
        nan_to_null("duration").alias("duration"))
    slotted = named.dropna().withColumn("slot", F.floor(F.col("duration") / NEAR_SECONDS))
    slots = slotted.groupBy("title", "artist", "slot").agg(
        F.min("song_id").alias("b"), F.min("duration").alias("shortest"), F.max("duration").alias("longest"))
    members = slotted.join(slots, ["title", "artist", "slot"]).select(F.col("song_id").alias("a"), "b")
    # Rounding lets a difference reach just past one whole empty slot.
    later = slots.select("title", "artist", F.col("b").alias("a"), F.col("shortest").alias("next_shortest"),
                         F.explode(F.array(F.col("slot") - 1, F.col("slot") - 2)).alias("slot"))
    across = slots.join(later, ["title", "artist", "slot"]).where(
        F.round(F.col("next_shortest") - F.col("longest"), 5) <= NEAR_SECONDS).select("a", "b")
    alone = named.select(F.col("song_id").alias("a"), F.col("song_id").alias("b"))
    groups = linked_groups(members.union(across).union(alone))
    sizes = groups.groupBy("group").agg(F.count("*").alias("ids"))
    return groups.join(sizes, "group").select(F.col("key").alias("song_id"), F.col("group").alias("master_id"), "ids")
