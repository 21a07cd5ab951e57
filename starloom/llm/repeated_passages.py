"""Remove passages that repeat anywhere in a corpus, byte for byte.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts somewhere
else. Sorting the suffixes of a whole corpus would settle that, but most
suffixes can be told apart, or proved equal, without a sort:

1. Every window of ``LENGTH`` bytes is named by the smallest hash of the shorter
   strings inside it. Equal windows have equal names, and neighbours mostly
   share theirs, so a run of windows is one row. A name that occurs once in the
   corpus belongs to no repeated window.
2. Runs with the same name and the same whole text are copies: all their windows
   repeat, however many copies there are, and one copy stands for all.
3. What is left are the edges of repeated passages. Their suffixes are sorted by
   the hash of their first ``LENGTH`` bytes, taken from prefix hashes in one
   step each, and equal neighbours are compared byte for byte. A name with very
   many different edges is counted in parts of a task instead.

Null and short texts lose nothing. Repeated rows are texts like any others, so
they remove each other's long enough texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.rolling_hash import hash_between, prefix_hashes
from starloom.llm.storage import documents, small, stored

LENGTH = 200
# Names are hashes of strings of half the length.
CROWD = 1000


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def window_runs(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of windows with one name: start, number of windows, name, hash of the
    text they span, and whether the name recurs in this text."""
    part = length // 2
    prefix = prefix_hashes(data)
    starts = np.arange(len(data) - part + 1)
    hashes = hash_between(prefix, starts, starts + part)
    names, width = hashes, 1
    while width < length - part + 1:
        step = min(width, length - part + 1 - width)
        names = np.minimum(names[:-step], names[step:])
        width += step
    cuts = np.flatnonzero(names[1:] != names[:-1]) + 1
    start, end = np.r_[0, cuts], np.r_[cuts, len(names)]
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    name = names[start]
    recurs = np.isin(name, twice) if len(twice) else np.zeros(len(name), dtype=bool)
    return start, end - start, name, hash_between(prefix, start, end - 1 + length), recurs


def _runs(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, found = [], []
            for key, text in zip(batch["key"], batch["text"]):
                if len(data := _bytes(text)) >= length:
                    found.append(window_runs(data, length))
                    keys.append(np.full(len(found[-1][0]), key))
            if found:
                start, n, name, span, recurs = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"key": np.concatenate(keys), "start": start, "n": n, "name": name.view(np.int64),
                                    "span": span.view(np.int64), "weight": 1 + recurs})

    return run


def _edges(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc in batch.itertuples():
                data = _bytes(doc.text).tobytes()
                rows += [(doc.key, start, n, name, crowded, data[start:start + n - 1 + length])
                         for start, n, name, crowded in zip(doc.start, doc.n, doc.name, doc.crowded)]
            yield pd.DataFrame(rows, columns=["key", "start", "n", "name", "crowded", "bytes"])

    return run


def _suffixes(rows: pd.DataFrame, length: int) -> tuple[np.ndarray, ...]:
    """All windows of some edges laid end to end: text, row, place and hash."""
    data = np.frombuffer(b"".join(rows["bytes"]), dtype=np.uint8)
    n = rows["n"].to_numpy()
    row = np.repeat(np.arange(len(n)), n)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    place = inside + np.repeat(np.cumsum(n + length - 1) - (n + length - 1), n)
    return data, row, inside, place, hash_between(prefix_hashes(data), place, place + length)


def repeated_suffixes(rows: pd.DataFrame, length: int = LENGTH) -> pd.DataFrame:
    """Repeated windows of edges (key, start, n, bytes), as covered stretches of a text."""
    data, row, inside, place, hashes = _suffixes(rows, length)
    order = np.argsort(hashes, kind="stable")
    pairs = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    views = np.lib.stride_tricks.sliding_window_view(data, length)
    same = np.concatenate([np.zeros(0, dtype=bool), *(
        (views[place[order[p]]] == views[place[order[p + 1]]]).all(axis=1) for p in np.array_split(pairs, len(pairs) // 4096 + 1))])
    hit = np.zeros(len(row), dtype=bool)
    hit[order[pairs[same]]] = hit[order[pairs[same] + 1]] = True
    return _stretches(rows, row[hit], inside[hit], length)


def _stretches(rows: pd.DataFrame, row: np.ndarray, inside: np.ndarray, length: int) -> pd.DataFrame:
    new = np.flatnonzero((np.diff(row) != 0) | (np.diff(inside) != 1)) + 1
    first, last = (np.r_[0, new], np.r_[new, len(row)] - 1) if len(row) else (row, row)
    start = rows["start"].to_numpy()[row[first]]
    return pd.DataFrame({"key": rows["key"].to_numpy()[row[first]], "start": start + inside[first],
                         "end": start + inside[last] + length})


def _sorted(length: int, most: int = 4000):
    """Sort the edges of whole names together; rows come sorted by name."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            for at in range(0, len(batch), most):
                piece = batch.iloc[at:at + most]
                names = piece["name"].to_numpy()
                cut = int(np.searchsorted(names, names[-1]))
                if cut or (held and held[-1]["name"].iloc[-1] != names[-1]):
                    if ready := [x for x in [*held, piece.iloc[:cut]] if len(x)]:
                        yield repeated_suffixes(pd.concat(ready, ignore_index=True), length)
                    held = []
                held.append(piece.iloc[cut:])
        if held:
            yield repeated_suffixes(pd.concat(held, ignore_index=True), length)

    return run


def _windows(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at:at + 1000]
                _, row, inside, _, hashes = _suffixes(rows, length)
                yield pd.DataFrame({"key": rows["key"].to_numpy()[row], "start": rows["start"].to_numpy()[row] + inside,
                                    "window": hashes.view(np.int64)})

    return run


def repeated_stretches(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Stretches covered by repeated windows in ``docs`` (key, text): key, start, end."""
    runs = stored(docs.mapInPandas(_runs(length), "key long, start int, n int, name long, span long, weight int"), "runs")
    names = stored(runs.groupBy("name").agg(F.sum("weight").alias("uses")).where("uses > 1").select("name"), "names")
    shared = stored(runs.join(names.hint("merge"), "name").drop("weight"), "shared-runs")
    classes = stored(shared.groupBy("name", "span").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "n")).alias("one")), "classes")
    copied = classes.where("copies > 1").select("name", "span")
    whole = shared.join(copied, ["name", "span"], "left_semi").select(
        "key", "start", (F.col("start") + F.col("n") - 1 + length).alias("end"))

    unsure = stored(classes.groupBy("name").agg(F.count("*").alias("texts"), F.min("copies").alias("least")).where(
        "least = 1").select("name", (F.col("texts") > crowd).alias("crowded")), "unsure")
    wanted = stored(classes.join(unsure, "name").groupBy("one.key").agg(
        F.collect_list(F.struct("one.start", "one.n", "name", "crowded")).alias("runs")).select(
        "key", *[F.col("runs")[c].alias(c) for c in ("start", "n", "name", "crowded")]), "wanted")
    edges = stored(docs.join(small(wanted, 17 * F.size("start") + 100), "key").mapInPandas(
        _edges(length), "key long, start int, n int, name long, crowded boolean, bytes binary"), "edges")
    columns = "key long, start int, end int"
    few = edges.where("not crowded").repartition("name").sortWithinPartitions("name").mapInPandas(
        _sorted(length), columns)
    many = stored(edges.where("crowded").mapInPandas(_windows(length), "key long, start int, window long"), "windows")
    twice = stored(many.groupBy("window").count().where("count > 1").select("window"), "twice")
    counted = many.join(twice, "window", "left_semi").select("key", "start", (F.col("start") + length).alias("end"))
    return whole.unionByName(few).unionByName(counted)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, starts, ends in zip(*(batch[c] for c in ("doc_id", "text", "starts", "ends"))):
            data, kept, at, merged = _bytes(text).tobytes(), [], 0, 0
            for start, end in zip(starts, ends) if starts is not None else ():
                if start > at or not merged:
                    kept.append(data[at:start])
                    merged += 1
                at = max(at, end)
            left = b"".join([*kept, data[at:]])
            rows.append((doc, len(data), len(data) - len(left), merged, left))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})


def cut_repeats(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Cut repeated passages out of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_bytes, n_removed, n_spans (stretches removed) and kept,
    the bytes that are left; a cut may fall inside a character.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("key"))
    found = repeated_stretches(keyed.select("key", "text"), length, crowd)
    spans = stored(found.groupBy("key", "start").agg(F.max("end").alias("end")).groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")).select(
        "key", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")), "spans")
    # The spans grow with the texts, so both sides are shuffled at every size.
    return keyed.join(spans.hint("merge"), "key", "left").select("doc_id", "text", "starts", "ends").mapInPandas(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What repeated passages take from every document."""
    return cut_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
