"""Token counts, token alignment and hard negatives against plain versions."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import hard_negatives, token_alignment, token_counts
from starloom.llm.vocabularies import parts, vocabulary_file

from .conftest import prose


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=vocabulary_file("piece_bpe_32k.model"))


# Made-up texts with white space, marks and characters that tokenizers treat in their own ways.
STRANGE = ["  two  spaces ", "a ▁b", "▁", "<s> [INST] <|endoftext|> </s>", "é́ ﬁ 😀‍😀", "a\r\n\tb", "\x00 x", "it's  1234567 x"]


def test_parts_encode_like_the_whole_text(pieces):
    rng = random.Random(1)
    whole = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    for text in [*STRANGE, "".join(rng.choices("ab é▁ \n1.'s", k=4000)), "x" * 500]:
        cut = parts(text, 7)
        assert "".join(cut) == text
        assert sum((pieces.encode(p[1:] if k else p) for k, p in enumerate(cut)), []) == pieces.encode(text)
        assert sum((whole.encode(p, add_special_tokens=False).ids for p in cut), []) == whole.encode(
            text, add_special_tokens=False).ids


def test_token_counts_come_from_the_cache(spark, docs, texts, pieces, workdir, nothing):
    cache = f"{workdir}/counts"
    rows = token_counts.token_counts(docs.union(docs), cache).collect()
    assert sorted(r.doc_id for r in rows) == sorted(2 * list(range(len(texts))))
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(pieces.encode(text)))
    kept = spark.read.parquet(cache)
    assert kept.count() == len({t or "" for t in texts})

    # A second run encodes only what is new, and trusts the stored counts of the rest.
    version = kept.first().tokenizer
    planted = spark.createDataFrame([("planted",)], "text string").select(
        F.unhex(F.sha2("text", 256)).alias("content"), F.lit(7777).cast("long").alias("n_tokens"), F.lit(version).alias("tokenizer"))
    planted.write.mode("append").partitionBy("tokenizer").parquet(cache)
    more = spark.createDataFrame([(1, "planted"), (2, "a new text"), (None, "no id"), (None, None)], "doc_id long, text string")
    again = {(r.doc_id, r.n_bytes): r.n_tokens for r in token_counts.token_counts(docs.select("doc_id", "text").union(more), cache).collect()}
    assert again[1, 7] == 7777
    assert again[2, 10] == len(pieces.encode("a new text")) and again[None, 5] == len(pieces.encode("no id"))
    assert again[None, 0] == 0
    assert spark.read.parquet(cache).count() == len({t or "" for t in texts}) + 3
    assert token_counts.token_counts(nothing, f"{workdir}/empty").count() == 0


def _plain_alignment(texts, pieces):
    """Tokens linked byte by byte."""
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    # The printable characters by which the file writes the 256 bytes.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    result, counts = [], Counter()
    for text in texts:
        e = tokenizer.encode(" " + (text or ""), add_special_tokens=False) if text else None
        a = [(i, bytes(letters[c] for c in t)) for i, t in zip(e.ids, e.tokens)] if text else []
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
             for i in pieces.encode(text or "")]
        if not text or not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            a = b = []
        of_a, of_b = ([k for k, (_, t) in enumerate(x) for _ in t] for x in (a, b))
        links = sorted(set(zip(of_a, of_b)))
        groups, now = [], (set(), set())
        for at, (i, j) in enumerate(zip(of_a, of_b), 1):
            now[0].add(i), now[1].add(j)
            if at == len(of_a) or of_a[at] != i and of_b[at] != j:
                groups.append("|".join(",".join(str(x[k][0]) for k in sorted(side)) for x, side in zip((a, b), now)))
                now = (set(), set())
        pairs = [(a[i][0], b[j][0]) for i, j in links]
        counts.update(pairs)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        result.append(((len(a), len(b), len(groups), len(links)), pairs, digest))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(*n, sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs), digest) for n, pairs, digest in result]


@pytest.mark.parametrize("slice_size", [10, token_alignment.SLICE])
def test_alignment_equals_a_plain_one(spark, texts, pieces, slice_size):
    some = [*STRANGE, *[t for t in texts if t is None or len(t) < 1000][:20 if slice_size == 10 else 60], "aaa aaaa", STRANGE[0]]
    if slice_size == 10:
        some, slice_size = some[:12], 40
    docs = spark.createDataFrame(list(enumerate(some)), "doc_id long, text string").withColumn("row", F.lit("own")).repartition(3)
    _, aligned = token_alignment.align_documents(docs, slice_size=slice_size)
    got = {r.doc_id: tuple(r)[1:] for r in aligned.collect()}
    assert [got[i] for i in range(len(some))] == _plain_alignment(some, pieces)


def test_alignment_of_nothing(nothing):
    pairs, rows = token_alignment.align_documents(nothing)
    assert pairs.count() == rows.count() == 0


def _plain_negatives(rows, every):
    found = []
    fit = {i: (y, v) for i, y, v in rows if i is not None and y is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    for a in (i for i in fit if i % every == 0):
        y, v = fit[a]
        scored = sorted(((-int(sum(p * q for p, q in zip(v, w))), i, z) for i, (z, w) in fit.items() if i != a))
        for s, p, _ in [x for x in scored if x[2] == y][:5]:
            close = [(i, t) for t, i, z in scored if z != y and 80 * -s <= 100 * -t <= 100 * -s][:5]
            found += [(a, p, k, i, -s, -t) for k, (i, t) in enumerate(close, 1)]
    return sorted(found)


@pytest.mark.parametrize("tile", [100, hard_negatives.TILE])
def test_negatives_equal_brute_force(spark, tile):
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(3)), rng.integers(-9, 10, 4).astype(float).tolist()) for i in range(700)]
    # Many equal vectors, and rows that take no part.
    rows += [(1000 + i, i % 3, [3.0, 1.0, 0.0, 2.0]) for i in range(300)]
    rows += [(2000, None, [1.0] * 4), (2010, 1, None), (2020, 1, [1.0, None, 1.0, 1.0]), (2030, 1, [float("nan")] * 4),
             (2040, 2, [float("inf")] * 4), (2050, 1, []), (None, 1, [1.0] * 4), (2060, 1, [5.0, 5.0])]
    table = spark.createDataFrame(rows + rows[:50], "id long, label int, vector array<double>").withColumn("rank", F.lit("own"))
    got = hard_negatives.mine_negatives(table, F.col("id") % 10 == 0, tile=tile)
    assert sorted(map(tuple, got.collect())) == _plain_negatives(rows, 10)
    assert hard_negatives.mine_negatives(table.where("id < 0"), F.col("id") % 10 == 0).count() == 0


def test_boxes_outside_a_window_are_skipped():
    # Two far clusters: only the boxes of one can hold the best rows of an anchor in it.
    near = np.array([[100.0 + i % 5, 1.0] for i in range(40)])
    vectors = np.concatenate([near, -near])
    tile = hard_negatives.Tile(np.arange(80), np.zeros(80, int), vectors, box=10)
    seen = []

    class Watched(list):
        def __getitem__(self, k):
            seen.append(k)
            return list.__getitem__(self, k)

    tile.boxes = Watched(tile.boxes)
    everything = np.array([-np.inf]), np.array([np.inf])
    place, found, score = tile.search(np.array([0]), np.array([0]), near[:1], *everything, True, 3)
    assert sorted(found) == [4, 9, 14] and len(seen) < len(tile.boxes)


def test_long_text_is_counted_whole(pieces):
    text = " ".join(prose(i, 2000) for i in range(12))
    assert len(text) > 1 << 16
    assert token_counts.count_tokens(text, vocabulary_file("piece_bpe_32k.model")) == len(pieces.encode(text))
