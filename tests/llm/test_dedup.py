"""Exact and near copies and repeated passages against brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import near_dedup
from starloom.llm.exact_dedup import drop_copies, mark_copies
from starloom.llm.near_dedup import drop_near_copies, near_copies
from starloom.llm.repeated_passages import cut_repeats

from .conftest import prose


def plain(text):
    return re.sub(r"[ \t-\r]", "", text or "")


def expected_copies(texts):
    out = {}
    for i, t in enumerate(texts):
        group = [j for j, u in enumerate(texts) if plain(u) == plain(t)]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        out[i] = (keep, len(group), keep == i)
    return out


def test_exact_copies(docs, texts):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in mark_copies(docs).collect()}
    assert found == expected_copies(texts)


def test_colliding_digests_do_not_merge_texts(docs, texts):
    found = mark_copies(docs, digest=lambda content: F.unhex(F.lit("00"))).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected_copies(texts)


def test_dropping_copies_keeps_columns_and_one_row(docs, texts):
    twice = docs.union(docs)
    left = drop_copies(twice)
    assert left.columns == docs.columns
    assert left.count() == len({plain(t) for t in texts})


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies(docs, texts):
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = min(component[i], component[j])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(docs).collect()}
    assert found == {i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}
    assert drop_near_copies(docs).count() == len(set(component))


def test_large_family_of_copies_ends(spark, monkeypatch):
    # Made-up pages: one-word edits of a long one, two versions ever further from it, and one that is too far.
    monkeypatch.setattr(near_dedup, "SMALL_NODE", 20)
    page = prose(1, 2000).split()
    edit = lambda words, lo, hi, tag: [*words[:lo], *(f"{tag}{i}" for i in range(lo, hi)), *words[hi:]]
    texts = [edit(page, 10 * i, 10 * i + 1, "one") for i in range(90)]
    texts += [edit(page, 1000, 1150, "far"), edit(page, 1000, 1300, "far"), edit(page, 0, 1000, "other")]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_copies(docs).collect()}
    assert found == {i: 92 if i == 92 else 0 for i in range(93)}


def test_training_data_has_no_copies_of_80_percent(spark):
    page = prose(1, 1000).split()
    texts = [" ".join([*page[:k], *(f"new{i}" for i in range(1000 - k))]) for k in (1000, 900, 700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [near_dedup.agreeing(p) for p in (80, 85)] == [11, 14]
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [0, 2]


def covered(texts, length):
    seen = Counter()
    data = [(t or "").encode() for t in texts]
    for b in data:
        seen.update(b[i:i + length] for i in range(len(b) - length + 1))
    out = {}
    for k, b in enumerate(data):
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[k] = (len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g))
    return out


def test_repeated_passages(docs, texts):
    for crowd in (1000, 1):
        found = cut_repeats(docs, crowd=crowd).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == covered(texts, 200)


def test_empty_tables(nothing):
    for operator in (mark_copies, drop_copies, near_copies, drop_near_copies, cut_repeats):
        assert operator(nothing).count() == 0


def test_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f"), (3, "x")],
                                 "doc_id long, text string")
    assert mark_copies(docs).count() == near_copies(docs).count() == cut_repeats(docs).count() == 4
    assert [r.doc_id for r in drop_copies(docs.limit(3)).collect()] == [3]


def test_large_nodes_of_unrelated_documents_are_split(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SMALL_NODE", 20)
    rng = np.random.default_rng(4)
    tokens, members = [], []
    for node in range(300):
        shared = int(rng.integers(2**31))
        for k in range(25):
            # All that a node's members have in common is the token that brought them there.
            own = rng.integers(0, 2**31, near_dedup.TOKENS).tolist()
            own[node % near_dedup.TOKENS] = shared
            tokens.append((node * 100 + k, own))
            members.append((node, node * 100 + k, node * 100 + k))
    leaves, crowded = near_dedup._leaves(spark.createDataFrame(members, "node long, id long, component long"),
                                         spark.createDataFrame(tokens, "id long, tokens array<int>"), 85)
    assert crowded.isEmpty()


def test_pairs_are_found_in_a_family_with_shared_text(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SMALL_NODE", 20)
    template, rows = prose(5, 300), []
    for k in range(150):
        text = f"{template} {prose(1000 + k, 200)}"
        rows += [(2 * k, text), (2 * k + 1, f"{text} {prose(5000 + k, 20)}")]
    found = near_dedup.near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    groups = {r.doc_id: r.component_id for r in found.collect()}
    assert sum(groups[2 * k] == groups[2 * k + 1] == 2 * k for k in range(150)) >= 149


def test_a_long_chain_of_revisions_is_one_group(spark):
    # Each revision drops the first 8 of its 200 words and adds 8; distant revisions share nothing.
    words = prose(77, 1400).split()
    ids = np.random.default_rng(3).permutation(150)
    rows = [(int(i), " ".join(words[8 * n:8 * n + 200])) for n, i in enumerate(ids)]
    found = near_dedup.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}
    assert [r.doc_id for r in found if r.kept] == [0]
