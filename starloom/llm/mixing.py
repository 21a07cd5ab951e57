"""Mix sources to target weights by capped water-filling.

Every source asks for its share of the mix by weight, but no source may be
repeated more than ``epochs`` times. Sources whose share exceeds that cap are
clamped to it, and the excess is shared among the others by weight until no
source is above its cap. Whole repetitions then take every document; the
fractional one takes documents in a seeded random order until the target is
met, cutting the last one.

A null source is a source of its own, last in order. Null and empty texts hold
no words and take none. A source without words has target 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.llm.storage import WORD, documents, stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
EPOCHS = 2
SEED = 17


def rotating_weight(position: Column, weights: tuple[float, ...] = WEIGHTS) -> Column:
    """Weight of the source at a 0-based position: the given ones in turn."""
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position % len(weights) + 1).cast("int"))


def source_targets(sources: DataFrame, share: float = SHARE, epochs: float = EPOCHS,
                   weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size, n_docs).

    In order of cap over weight, a source is clamped when the level shared by
    the sources not yet clamped reaches its cap. That order settles in one
    pass what clamping and resharing in rounds would settle in many. All
    windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sources.withColumn("weight", rotating_weight(F.row_number().over(by_name) - 1, weights)).withColumn(
        "cap", F.col("source_size") * F.lit(float(epochs)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    leveled = weighed.withColumn("level", (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                                 / F.sum("weight").over(onward))
    free = F.col("level") * F.col("weight") < F.col("cap")
    level = F.min(F.when(free, F.struct(F.col("cap") / F.col("weight"), F.col("level")))).over(everything)["level"]
    return leveled.withColumn("target", F.when(free, level * F.col("weight")).otherwise(F.col("cap"))).select(
        "source", "source_size", "n_docs", "target")


def mix_sources(docs: DataFrame, share: float = SHARE, epochs: float = EPOCHS,
                weights: tuple[float, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """How many words of each row of ``docs`` (doc_id, text, source) the mix takes.

    Returns doc_id, source, size, source_size, target, taken. A source's taken
    words add up to its target, rounded. The running totals that place the
    fractional repetition are split in about sqrt(n) random blocks of a source,
    so that no task sorts a whole source.
    """
    sized = stored(docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD))
                               .cast("long").alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = stored(source_targets(sources, share, epochs, weights), "targets").withColumnRenamed("source", "of")
    draw = F.xxhash64(F.lit(seed), "doc_id")
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumns({
        "draw": draw, "block": F.pmod(F.shiftright(draw, 20), F.ceil(F.sqrt("n_docs")))})
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(F.col("source").alias("of"), F.col("block").alias("of_block"),
                           F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "block").orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        stored(starts, "block-starts"), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target")).cast("long") - whole * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start") - F.col("inside")))
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         (whole * F.col("size") + part).cast("long").alias("taken"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents by source, one row per document."""
    return mix_sources(documents(spark, root)).select("doc_id", "size", "source_size", "target", "taken")


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: rows repeated or left out, all columns kept.

    Documents stay whole, so the one that a source's target cuts is taken once
    more if at least half of it falls inside. Documents without words are left
    out. Rows with the same doc_id and size are repeated alike.
    """
    mixed = mix_sources(docs, **options).where("taken > 0").select(
        F.col("doc_id").alias("__id"), F.round(F.col("taken") / F.col("size")).cast("int").alias("__times"))
    times = stored(mixed.groupBy("__id").agg(F.max("__times").alias("__times")), "times")
    # Merged at every size, so that disk use grows in proportion.
    taken = docs.join(times.hint("merge"), F.col("doc_id").eqNullSafe(F.col("__id")))
    return taken.withColumn("__times", F.explode(F.array_repeat(F.lit(1), F.col("__times")))).select(*docs.columns)
