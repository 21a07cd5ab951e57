"""Align the tokens that two vocabularies make of the same documents.

Both token sequences of a text cover the same bytes. The offsets where tokens of
both end cut them into groups, and tokens that share a byte are linked. Most
groups are one token of each kind with the same bytes. Those are counted in a
vector over the first vocabulary, one per task; only the links of all other
groups go through a shuffle as pairs. The counts then return to the documents
in slices of bounded size.

Sequence A is byte-level BPE of a space and the text, sequence B sentence pieces
of the text. A null or empty text has no tokens; neither has a text that B does
not reproduce, such as one with U+2581. Repeated rows count as often as they
occur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import documents, stored
from starloom.llm.vocabularies import byte_level, parts, sentence_piece, vocabulary_file

BYTE_LEVEL = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
# Pairs whose counts are sent to all tasks at once, at about 50 bytes each.
SLICE = 1_000_000
# Characters of documents that a task aligns at once.
HELD = 1 << 20

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "a array<int>, b array<int>, n array<int>, same_a array<int>, same_b array<int>, same_n array<int>")


class Vocabularies:
    """Bytes of all tokens, and for each A token the B token with the same bytes."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a, self.b = byte_level(byte_path), sentence_piece(piece_path)
        n = self.b.vocab_size()
        pieces = map(self.b.id_to_piece, range(n))
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        a_bytes = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        ids = {x: i for i, x in reversed(list(enumerate(self.b_bytes))) if not self.b.is_control(i)}
        self.same = np.array([ids.get(x, -1) for x in a_bytes])
        self.a_size, self.b_size = np.array(list(map(len, a_bytes))), np.array(list(map(len, self.b_bytes)))
        # Every id followed by each of the marks that may come after it.
        self.texts = [f"{i}{mark}" for i in range(max(n, len(a_bytes))) for mark in ",|;"]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        a, b = [], []
        if text:
            for part in parts(" " + text):
                a += self.a.encode_ordinary(part)
                b += self.b.encode(part[1:])
            if b"".join([self.b_bytes[i] for i in b]) != (" " + text).encode():
                return [], []
        return a, b


@lru_cache(maxsize=1)
def _vocabularies(byte_path: str, piece_path: str) -> Vocabularies:
    return Vocabularies(byte_path, piece_path)


def _totals(owner: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(owner, minlength=n)


def align(v: Vocabularies, texts: list[str | None]) -> tuple[dict[str, list], np.ndarray]:
    """Columns of the aligned texts, and how often each A token was a group with its B twin."""
    both = [v.encode(t) for t in texts]
    a_of, b_of = (np.repeat(np.arange(len(texts)), [len(x[k]) for x in both]) for k in (0, 1))
    a, b = (np.concatenate([np.asarray(x[k], dtype=np.int64) for x in both]) for k in (0, 1))
    a_end, b_end = np.cumsum(v.a_size[a]), np.cumsum(v.b_size[b])
    cuts = np.intersect1d(a_end, b_end, assume_unique=True)
    a_group, b_group = np.searchsorted(cuts, a_end), np.searchsorted(cuts, b_end)
    # Between two neighbouring ends of either kind lies one link.
    ends = np.union1d(a_end, b_end)
    link_a, link_b = np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)

    single = (_totals(a_group, len(cuts)) == 1) & (_totals(b_group, len(cuts)) == 1)
    twin = single[a_group[link_a]] & (v.same[a[link_a]] == b[link_b])
    columns = {"n_a": _totals(a_of, len(texts)), "n_b": _totals(b_of, len(texts)),
               "n_groups": _totals(a_of[np.searchsorted(a_end, cuts)], len(texts)),
               "n_links": _totals(a_of[link_a], len(texts))}
    columns["groups_sha256"] = _digests(v, (a, a_group, columns["n_a"]), (b, b_group, columns["n_b"]))
    for prefix, chosen in (("", ~twin), ("same_", twin)):
        columns |= _pairs(prefix, a_of[link_a][chosen], a[link_a][chosen], b[link_b][chosen], len(texts))
    return columns, np.bincount(a[link_a][twin], minlength=len(v.same))


def _digests(v: Vocabularies, *sides: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[str]:
    """SHA-256 of each text's groups, written as in ``a1,a2|b1;a3|b2,b3``."""
    marked = [3 * ids + np.where(np.r_[group[1:] != group[:-1], True][:len(ids)], last, 0)
              for last, (ids, group, _) in enumerate(sides, 1)]
    order = np.argsort(np.concatenate([2 * group + k for k, (_, group, _) in enumerate(sides)]), kind="stable")
    words = [v.texts[i] for i in np.concatenate(marked)[order].tolist()]
    upto = np.cumsum(sides[0][2] + sides[1][2])
    return [hashlib.sha256("".join(words[lo:hi])[:-1].encode()).hexdigest() if hi > lo else ""
            for lo, hi in zip([0, *upto.tolist()], upto.tolist())]


def _pairs(prefix: str, owner: np.ndarray, a: np.ndarray, b: np.ndarray, n: int) -> dict[str, pa.Array]:
    """Distinct pairs of each text with their numbers."""
    keys, times = np.unique((owner << 34) | (a << 17) | b, return_counts=True)
    ends = pa.array(np.r_[0, np.cumsum(_totals(keys >> 34, n))], pa.int32())
    values = {"a": (keys >> 17) & 0x1FFFF, "b": keys & 0x1FFFF, "n": times}
    return {prefix + k: pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for k, x in values.items()}


def _aligner(byte_path: str, piece_path: str):
    names = [c.split()[0] for c in _ALIGNED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = _vocabularies(byte_path, piece_path)
        total, row = np.zeros(len(v.same), dtype=np.int64), TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = batch.column("text").to_pylist()
            start, size = 0, 0
            for end, text in enumerate(texts, 1):
                size += len(text or "")
                if size < HELD and end < len(texts):
                    continue
                columns, counted = align(v, texts[start:end])
                total += counted
                columns |= {"row": np.arange(row, row + end - start), "doc_id": batch.column("doc_id")[start:end]}
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in map(
                    columns.get, names)], names)
                row, start, size = row + end - start, end, 0
        # The task's vector: a row that belongs to no document, in pieces that fit the column.
        seen = np.flatnonzero(total)
        while len(seen):
            some = np.minimum(total[seen], 2**31 - 1)
            lists = [pa.array([x.tolist()], pa.list_(pa.int32())) for x in (seen, v.same[seen], some)]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, pa.int64())] * 6 + [pa.nulls(1, pa.string())] + lists + [pa.nulls(1, pa.list_(pa.int32()))] * 3,
                names)
            total[seen] -= some
            seen = np.flatnonzero(total)

    return run


def _exploded(aligned: DataFrame, *keep: str, prefix: str = "") -> DataFrame:
    return aligned.select(*keep, F.explode(F.arrays_zip(*[F.col(prefix + c).alias(c) for c in "abn"])).alias("p")).select(
        *keep, "p.a", "p.b", F.col("p.n").cast("long").alias("n"))


def align_documents(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None,
                    slice_size: int = SLICE) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of every row of ``docs`` (doc_id, text).

    Returns the pairs of linked ids (a, b, links in all documents, best: whether
    no other A id has more links with this B id), and per document its numbers
    of tokens, groups and links, a digest of its groups, its links that are
    best ones (n_best) and the sum of its links' counts (count_sum).
    """
    paths = (byte_path or vocabulary_file(BYTE_LEVEL), piece_path or vocabulary_file(PIECES))
    aligned = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _aligner(*paths), _ALIGNED), "aligned")
    counts = stored(_exploded(aligned).groupBy("a", "b").agg(F.sum("n").alias("links")), "pair-counts")
    highest = counts.groupBy("b").agg(F.max("links").alias("most"))
    pairs = stored(counts.join(highest, "b").select("a", "b", "links", (F.col("links") == F.col("most")).alias("best")),
                   "pairs")

    own = aligned.where("row is not null")
    links = _exploded(own, "row").unionByName(_exploded(own, "row", prefix="same_"))
    slices = pairs.count() // slice_size + 1
    sums = None
    for k in range(slices):
        part = pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(slices)) == k)
        part = links.join(F.broadcast(part), ["a", "b"]).groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("links")).alias("count_sum"))
        sums = part if sums is None else sums.unionByName(part)
    if slices > 1:
        sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = F.lit(0).cast("long")
    return pairs, own.select("row", "doc_id", *_COUNTS, "groups_sha256").join(sums, "row", "left").select(
        "doc_id", *_COUNTS, F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"),
        "groups_sha256")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Align the tokens of all documents, one row per document."""
    return align_documents(documents(spark, root))[1]
