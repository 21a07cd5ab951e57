"""Pack tokenised documents into as few training sequences as possible.

Documents are cut only when they are longer than a sequence; full pieces then
fill a sequence each, and the short first pieces are packed by a grouping
genetic algorithm. Its genes are whole bins: a child takes the best-filled bins
of one parent, drops the other parent's bins that repeat a document, and places
the displaced documents by best fit.

Pieces are dealt at random into blocks of bounded size. Several islands evolve
a population for each block as separate Spark rows, and exchange their elites
between epochs. Null and empty texts are one end token. Repeated rows are
packed as often as they occur.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import documents, stored
from starloom.llm.vocabularies import byte_level, vocabulary_file

LENGTH = 1024
END_ID = 2
TOKENIZER = "byte_bpe_50k.tiktoken"
BLOCK = 2000
# Token ids that a task gathers before it hands them on.
HELD = 1 << 19
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 4
POPULATION = 4

def encode(text: str | None, path: str) -> np.ndarray:
    """Token ids of a text; the name of a special token is that token."""
    return np.array(byte_level(path).encode(text or "", allowed_special="all"), dtype="<u4")


def cut_lengths(n: int, length: int = LENGTH) -> list[int]:
    """Lengths of the pieces of a document of ``n`` ids; only the first may be short."""
    first = n % length or length
    return [first] + [length] * ((n - first) // length)


def tokenised_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of every row of ``docs`` (doc_id, text) with their token ids.

    Returns doc_id, piece, start, length, ids, and ids_crc32, the CRC-32 of the
    ids as little-endian 32-bit numbers, by which readers can check them.
    """

    def table(rows: list[tuple], ids: list[np.ndarray]) -> pa.RecordBatch:
        doc, piece, start, n, check = zip(*rows)
        ends = pa.array(np.cumsum([0, *n]), pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(n, pa.int64()),
             pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids))), pa.array(check, pa.int64())],
            ["doc_id", "piece", "start", "length", "ids", "ids_crc32"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held, size = [], [], 0
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                ids, start = np.append(encode(text.as_py(), tokenizer), np.uint32(end_id)).astype(np.int32), 0
                for k, n in enumerate(cut_lengths(len(ids), length)):
                    rows.append((doc.as_py(), k, start, n, zlib.crc32(ids[start:start + n].astype("<u4").tobytes())))
                    start += n
                held.append(ids)
                size += len(ids)
                if size >= HELD:
                    yield table(rows, held)
                    rows, held, size = [], [], 0
            if rows:
                yield table(rows, held)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids array<int>, ids_crc32 long")


class Packing:
    """Bins of items; ``room[c]`` holds the bins with ``c`` places left."""

    def __init__(self, sizes: list[int], length: int, bins: list[list[int]] = ()):
        self.sizes, self.length, self.bins = sizes, length, [list(b) for b in bins]
        self.left = [length - sum(sizes[i] for i in b) for b in self.bins]
        self.room: dict[int, list[int]] = {}
        self.mask = 0
        for k, c in enumerate(self.left):
            self._offer(k, c)

    def _offer(self, k: int, c: int) -> None:
        self.room.setdefault(c, []).append(k)
        self.mask |= 1 << c

    def best_fit(self, items: list[int]) -> Packing:
        """Place items, in the given order, where they leave the least room."""
        for i in items:
            n = self.sizes[i]
            if fits := self.mask >> n:
                c = n + (fits & -fits).bit_length() - 1
                k = self.room[c].pop()
                if not self.room[c]:
                    self.mask ^= 1 << c
            else:
                c, k = self.length, len(self.bins)
                self.bins.append([])
                self.left.append(c)
            self.bins[k].append(i)
            self.left[k] = c - n
            self._offer(k, c - n)
        return self

    def cost(self) -> tuple[int, int]:
        """Fewer bins first; of as many, the more unevenly filled ones."""
        return len(self.bins), -sum(c * c for c in self.left)


def cross(a: Packing, b: Packing, rng: random.Random) -> Packing:
    """Inject well-filled bins of ``a`` into ``b`` and best-fit what that displaces."""
    full = sorted(range(len(a.bins)), key=lambda k: (a.left[k], rng.random()))[: max(1, len(a.bins) // 2)]
    taken = [a.bins[k] for k in full if rng.random() < 0.7] or [a.bins[full[0]]]
    have = set().union(*taken)
    whole = [x for x in b.bins if have.isdisjoint(x)]
    displaced = [i for x in b.bins if not have.isdisjoint(x) for i in x if i not in have]
    displaced.sort(key=lambda i: -a.sizes[i] * rng.uniform(0.95, 1.05))
    return Packing(a.sizes, a.length, taken + whole).best_fit(displaced)


def evolve(sizes: list[int], length: int, elites: list[list[list[int]]], seed: int) -> list[list[int]]:
    """One epoch of one island; returns its best packing. ``elites`` came from islands."""
    rng = random.Random(seed)
    crowd = [Packing(sizes, length, e) for e in elites]
    least = -(-sum(sizes) // length)
    while len(crowd) < POPULATION:
        spread = 0.1 * len(crowd)
        crowd.append(Packing(sizes, length).best_fit(
            sorted(range(len(sizes)), key=lambda i: -sizes[i] * (1 + spread * rng.random()))))
    for _ in range(GENERATIONS):
        crowd.sort(key=Packing.cost)
        if len(crowd[0].bins) == least:
            break
        crowd = crowd[:POPULATION]
        crowd += [cross(*rng.sample(crowd, 2), rng) for _ in range(POPULATION)]
    return min(crowd, key=Packing.cost).bins


def _epoch(length: int, number: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                elites = [[list(map(int, b)) for b in e] for e in getattr(row, "elites", ())]
                best = evolve([int(n) for n in row.sizes], length, elites,
                              seed=(row.block * EPOCHS + number) * ISLANDS + row.island)
                yield pd.DataFrame({"block": [row.block], "island": [row.island], "bins": [best]})

    return run


def pack_pieces(pieces: DataFrame, length: int = LENGTH, block: int = BLOCK) -> DataFrame:
    """Add sequence_id and offset to every row of ``pieces`` (with a ``length``).

    Only row numbers and lengths go through the search for a packing; all other
    columns are joined to the places it finds.
    """
    columns = pieces.columns
    numbered = stored(pieces.withColumn("__row", F.monotonically_increasing_id()), "pieces")
    full = numbered.where(F.col("length") >= length).select(
        *columns, (-1 - F.col("__row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = numbered.where(F.col("length") < length)
    blocks = stored(
        short.groupBy(F.pmod(F.xxhash64("__row"), F.lit(short.count() // block + 1)).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("__row", "length"))).alias("items")), "blocks")
    islands = blocks.select("block", F.col("items")["length"].cast("array<int>").alias("sizes"),
                            F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    given = islands
    for number in range(EPOCHS):
        best = stored(given.repartition("block", "island").mapInPandas(
            _epoch(length, number), "block long, island int, bins array<array<int>>"), "islands")
        given = islands.join(best.groupBy("block").agg(F.collect_list("bins").alias("elites")), "block")
    winner = best.groupBy("block").agg(F.min_by("bins", F.struct(F.size("bins"), "island")).alias("bins"))
    placed = winner.join(blocks, "block").select(
        "block", "items", F.posexplode("bins").alias("bin", "members")).select(
        "block", "bin", F.transform("members", lambda i: F.get("items", i)).alias("members"))
    ends = F.transform("members", lambda m, i: F.aggregate(
        F.slice("members", 1, i), F.lit(0).cast("long"), lambda acc, x: acc + x["length"]))
    spread = placed.select((F.col("block") * (1 << 20) + F.col("bin")).alias("sequence_id"),
                           F.explode(F.arrays_zip(F.col("members"), ends.alias("offset"))).alias("m"))
    places = spread.select(F.col("m.members")["__row"].alias("__row"), "sequence_id", "m.offset")
    # Merged at every size, so that disk use grows in proportion.
    packed = short.join(places.hint("merge"), "__row").select(*columns, "sequence_id", "offset")
    return full.unionByName(packed)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH) -> DataFrame:
    """Tokenise and pack ``docs``: one row per piece with its token ids and its place.

    The ids of a sequence are those of its pieces in the order of ``offset``.

    ``tokenizer`` is a file of byte-level BPE ranks that every executor can read;
    by default the one in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or vocabulary_file(TOKENIZER)
    return pack_pieces(tokenised_pieces(docs, path, length), length)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents: the place, checksum and token ids of every piece."""
    return pack_documents(documents(spark, root)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids")
