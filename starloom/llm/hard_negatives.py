"""Hard negatives for contrastive training, searched in packed R-trees.

For every anchor its best rows of the same label are positives. A positive's
hard negatives are the best rows of other labels that score almost as well as
the positive, within a window below it.

All rows are dealt into tiles of bounded size, by ranges of one coordinate. In a
tile, rows are packed by sort-tile-recurse: halved along one coordinate after
the other, down to small boxes. A box bounds every coordinate, and so the inner
product with an anchor. Boxes are visited best first; those that lie outside an
anchor's window, or strictly below the last place it still has to fill, are
skipped. Anchors stream past the tiles, so their number does not bind memory.

Scores are exact up to 2**53. Null labels and null, empty or non-finite vectors
take no part. Shorter vectors count as padded with zeros. Of rows that share an
id one stays, the smallest by label and vector. Equal scores go to smaller ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this percentage of its positive.
CLOSE = 80
EVERY = 100
TILE = 100_000
BOX = 256
# Anchors that are compared with a box at once.
TOGETHER = 512

_FOUND = "anchor long, positive long, id long, score long"


class Tile:
    """Rows of one tile, packed into boxes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, box: int = BOX):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        axes = np.argsort(-vectors.var(axis=0), kind="stable")
        self.boxes = self._pack(np.arange(len(ids)), axes, box)
        self.low = np.stack([vectors[b].min(axis=0) for b in self.boxes], axis=1)
        self.high = np.stack([vectors[b].max(axis=0) for b in self.boxes], axis=1)

    def _pack(self, rows: np.ndarray, axes: np.ndarray, box: int) -> list[np.ndarray]:
        if len(rows) <= box:
            return [rows]
        order = rows[np.argsort(self.vectors[rows, axes[0]], kind="stable")]
        half, axes = len(order) // 2, np.roll(axes, -1)
        return self._pack(order[:half], axes, box) + self._pack(order[half:], axes, box)

    def search(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
               same: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first ``k`` rows for every anchor: anchor's place, row's id, score.

        ``same`` asks for rows of the anchor's label, or else for other labels;
        scores must lie between ``low`` and ``high``.
        """
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        most, least = up @ self.high + down @ self.low, up @ self.low + down @ self.high
        open_ = (most >= low[:, None]) & (least <= high[:, None])
        last = np.full(len(ids), -np.inf)
        place, found, score = np.empty(0, int), np.empty(0, np.int64), np.empty(0)
        for b in np.argsort(-np.where(open_, most, -np.inf).max(axis=0, initial=-np.inf), kind="stable"):
            who = np.flatnonzero(open_[:, b] & (most[:, b] >= last))
            if not len(who):
                continue
            rows = self.boxes[b]
            s = vectors[who] @ self.vectors[rows].T
            fits = ((self.labels[rows] == labels[who, None]) == same) & (self.ids[rows] != ids[who, None])
            fits &= (s >= np.maximum(low, last)[who, None]) & (s <= high[who, None])
            at, of = np.nonzero(fits)
            place = np.concatenate([place, who[at]])
            found = np.concatenate([found, self.ids[rows[of]]])
            score = np.concatenate([score, s[at, of]])
            order = np.lexsort((found, -score, place))
            place, found, score = place[order], found[order], score[order]
            starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]]) if len(place) else np.empty(0, int)
            rank = np.arange(len(place)) - np.repeat(starts, np.diff(np.r_[starts, len(place)]))
            full = rank == k - 1
            last[place[full]] = score[full]
            place, found, score = place[rank < k], found[rank < k], score[rank < k]
        return place, found, score


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def _searcher(same: bool, k: int):
    """Search tiles; of each tile its rows come first, then the anchors."""

    def numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
        return [batch.column(n).to_numpy(zero_copy_only=False) for n in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, number, held = None, None, []
        for batch in batches:
            tiles, anchors = numbers(batch, "tile", "is_anchor")
            cuts = np.flatnonzero(np.r_[True, (tiles[1:] != tiles[:-1]) | (anchors[1:] != anchors[:-1])])
            for lo, hi in zip(cuts, [*cuts[1:], len(tiles)]):
                part = batch.slice(lo, hi - lo)
                if tiles[lo] != number:
                    tile, number, held = None, tiles[lo], []
                if not anchors[lo]:
                    held.append((*numbers(part, "id", "label"), _matrix(part)))
                    continue
                if held:
                    tile, held = Tile(*map(np.concatenate, zip(*held))), []
                for at in range(0, part.num_rows if tile else 0, TOGETHER):
                    some = part.slice(at, TOGETHER)
                    ids, labels, positive, low, high = numbers(some, "id", "label", "positive", "low", "high")
                    place, found, score = tile.search(ids, labels, _matrix(some), low, high, same, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in (ids[place], positive[place], found, score.astype(np.int64))],
                        ["anchor", "positive", "id", "score"])

    return run


def _best(tiles: DataFrame, anchors: DataFrame, count: int, same: bool, k: int) -> DataFrame:
    """The first ``k`` rows of all tiles for every anchor: anchor, positive, rank, id, score."""
    columns = ["tile", "is_anchor", "id", "label", "vector", "positive", "low", "high"]
    nothing = F.lit(0.0)
    rows = tiles.withColumns({"is_anchor": F.lit(False), "positive": F.lit(0).cast("long"), "low": nothing, "high": nothing})
    asked = anchors.withColumns({"is_anchor": F.lit(True), "tile": F.explode(F.sequence(F.lit(0), F.lit(count - 1)))})
    dealt = rows.select(columns).unionByName(asked.select(columns)).repartition(count, "tile").sortWithinPartitions(
        "tile", "is_anchor")
    found = dealt.mapInArrow(_searcher(same, k), _FOUND)
    first = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "id"))), 1, k)
    return found.groupBy("anchor", "positive").agg(first.alias("best")).select(
        "anchor", "positive", F.posexplode("best").alias("rank", "one")).select(
        "anchor", "positive", (F.col("rank") + 1).alias("rank"), "one.id", (-F.col("one.below")).alias("score"))


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   close: int = CLOSE, tile: int = TILE) -> DataFrame:
    """Positives and hard negatives of the anchors among ``rows`` (id, label, vector).

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; nothing for a positive without a negative in its window.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = rows.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                      F.col("vector").cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~bad)
    one = stored(fit.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "vectors")
    total, width = one.agg(F.count("*"), F.max(F.size("vector"))).first()
    count = total // tile + 1
    padded = one.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width or 0) - F.size("vector"))))
    tiles = stored(padded.repartitionByRange(count, F.get("vector", F.lit(0)), "id").withColumn(
        "tile", F.spark_partition_id() % count), "tiles")
    anchors = tiles.where(is_anchor).select("id", "label", "vector")
    infinite = F.lit(float("inf"))
    alike = stored(_best(tiles, anchors.withColumns(
        {"positive": F.lit(0).cast("long"), "low": -infinite, "high": infinite}), count, True, positives), "positives")
    # A window is empty below zero, where 80% of a score is above it.
    windows = anchors.join(alike.select(F.col("anchor").alias("id"), F.col("id").alias("positive"), F.col("score")
                                        .cast("double").alias("high")), "id").withColumn(
        "low", F.ceil(F.col("high") * close / 100).cast("double")).where("low <= high")
    near = _best(tiles, windows, count, False, negatives)
    scores = alike.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score"))
    return near.join(scores, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, among all embeddings.

    Components become whole numbers, so that scores are exact. Every seventh
    row takes the next label, which plants known label errors.
    """
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(
        F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x * SCALE).cast("double")))
    rows = table.select(F.col("vec_id").alias("id"), label.alias("label"), whole.alias("vector"))
    return mine_negatives(rows, F.col("id") % EVERY == 0)
