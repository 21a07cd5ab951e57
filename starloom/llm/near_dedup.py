"""Near-duplicate documents by a chosen-path similarity join.

Documents are sets of five-word shingles. In each of several independent trees,
documents that share a node's chosen minwise token go to the same child; nodes
keep branching until they are small, and small nodes are compared exhaustively
on full sets. Nodes that branching no longer makes smaller are compared in small
blocks: first around a few pivots, then across the components that are left.
Similar documents share most minwise tokens, so they meet in at least one tree
with a probability that grows with the number of trees.

Two things keep large groups of copies cheap without losing links: documents
with equal sets are one representative from the start, and a node whose members
are already connected by earlier trees has nothing left to find.

Texts without words have no shingles and are linked with nothing. Rows with the
same doc_id are one document. Rows without a doc_id take part; their component
is null unless they are linked to a document that has one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.shingles import shingle_hashes
from starloom.llm.storage import documents, small, stored
from starloom.operators.graph import linked_groups

PERCENT = 85
# Trees grown together; components found by one batch spare the next its work.
BATCHES = (2, 6)
TOKENS = 32
SMALL_NODE = 1000
# Different tokens that must fail to split a large node before it counts as crowded.
TRIES = 4
# Members of a node that stays large with which all others are compared first.
PIVOTS = 8

_SEEDS = np.random.default_rng(3).integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FEATURES = "doc_id long, n_shingles long, set_key long, set_check long, tokens array<int>"


def _tokens(shingles: np.ndarray) -> np.ndarray:
    """The smallest shingle under each of ``TOKENS`` seeded orders."""
    low = np.full(TOKENS, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        low = np.minimum(low, (shingles[at:at + 4096, None] * _SEEDS).min(axis=0))
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"], batch["text"]):
            s = shingle_hashes(text)
            keys = np.array([s.sum(dtype=np.uint64), (s * (s >> np.uint64(7))).sum(dtype=np.uint64)]).view(np.int64)
            rows.append((doc, len(s), *keys, _tokens(s) if len(s) else []))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "set_check", "tokens"]).astype(
            {"doc_id": "Int64"})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["doc_id"], "shingles": [shingle_hashes(t).tobytes() for t in batch["text"]]})


def similar_groups(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Compare all sets of a small node; the first member linked to each, directly or not."""
    sizes = np.array([len(s) for s in sets])
    words, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(words, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    place = np.cumsum(uses > 1) - 1
    column, owner = place[column[shared]], owner[shared]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        lo, hi = np.searchsorted(column, [at, at + 8192])
        block = np.zeros((len(sets), 8192), dtype=np.float32)
        block[owner[lo:hi], column[lo:hi] - at] = 1
        common += block @ block.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:
        near = np.where(linked, first, len(sets)).min(axis=1)
        if (near == first).all():
            return first
        first = near


def agreeing(percent: int) -> int:
    """Tokens on which sets of this similarity agree, but for about one in 10**8 pairs."""
    chance, least = 0.0, 0
    while True:
        chance += comb(TOKENS, least) * (percent / 100) ** least * (1 - percent / 100) ** (TOKENS - least)
        if chance > 2e-8:
            return least
        least += 1


def promising(tokens: np.ndarray, component: np.ndarray, least: int) -> np.ndarray:
    """Members of a node with a possibly similar member in another component."""
    if len(tokens) == 2:
        return np.full(2, (tokens[0] == tokens[1]).sum() >= least)
    agree = np.zeros((len(tokens), len(tokens)), dtype=np.int8)
    for column in tokens.T:
        agree += column[:, None] == column
    return ((agree >= least) & (component[:, None] != component)).any(axis=1)


def _by_node(visit, columns: list[str]):
    """Hand whole nodes to ``visit``, as arrays; rows come sorted by node."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            cuts = np.r_[0, np.flatnonzero(np.diff(batch["node"].to_numpy())) + 1]
            held = batch.iloc[cuts[-1]:]
            yield from nodes(batch, cuts)
        if held is not None and len(held):
            yield from nodes(held, np.array([0, len(held)]))

    def nodes(rows: pd.DataFrame, cuts: np.ndarray) -> Iterator[pd.DataFrame]:
        values = [rows[c].to_numpy() for c in rows.columns]
        found = [visit(dict(zip(rows.columns, (v[lo:hi] for v in values)))) for lo, hi in zip(cuts, cuts[1:])]
        if found:
            yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*found)))))

    return run


def _select(percent: int):
    """Members of a node that are worth comparing on full sets."""
    least = agreeing(percent)

    def select(node: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
        keep = promising(np.stack(node["tokens"]), node["component"], least)
        return node["node"][keep], node["id"][keep], node["component"][keep]

    return select


def _links(percent: int):
    """Pairs of components that a node's members link."""

    def links(node: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
        first = similar_groups([np.frombuffer(s, dtype=np.uint64) for s in node["shingles"]], percent)
        a, b = node["component"], node["component"][first]
        return a[a != b], b[a != b]

    return links


def _leaves(members: DataFrame, tokens: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Branch ``members`` (node, id, component) until all nodes are small or stop shrinking.

    A node that holds one component only is done. A large node follows one of
    its seeded token positions, now and then two, so that similar documents
    stay together in about as many children as they had parents. No position is
    used twice on a path. A node that keeps most of its members under several
    positions in a row consists of copies, which further branching would only
    repeat; such nodes are the second result.
    """
    leaves = crowded = None
    members = members.withColumns({"parent": F.lit(2**50), "used": F.lit(0).cast("long"), "tries": F.lit(0)})
    while True:
        sizes = members.groupBy("node").agg(F.count("*").alias("n"), F.min("component").alias("low"),
                                            F.max("component").alias("high"))
        open_nodes = stored(sizes.where("low <> high").select("node", "n"), "nodes")
        shrinks = 100 * F.col("n") < percent * F.col("parent")
        rows = stored(members.join(open_nodes, "node").withColumn(
            "tries", F.when(shrinks, 0).otherwise(F.col("tries") + 1)), "members")
        done = rows.where(F.col("n") <= SMALL_NODE).select("node", "id", "component")
        large = rows.where(F.col("n") > SMALL_NODE)
        ended = (F.col("tries") >= TRIES) | (F.bit_count("used") == TOKENS)
        stuck = large.where(ended).select("node", "id", "component", "n")
        leaves = done if leaves is None else leaves.unionByName(done)
        crowded = stuck if crowded is None else crowded.unionByName(stuck)
        large = large.where(~ended)
        if large.isEmpty():
            return leaves, crowded
        draw = F.pmod(F.xxhash64("node"), F.lit(100 * TOKENS * TOKENS))
        unused = F.filter(F.array(*[F.lit(k) for k in range(TOKENS)]), lambda k: F.getbit("used", k) == 0)
        pick = lambda number: F.get("unused", (number % F.size("unused")).cast("int"))
        first, second = pick(F.col("draw")), pick(F.floor(F.col("draw") / TOKENS))
        paths = F.when(F.col("draw") >= percent * TOKENS * TOKENS, F.array(first, second)).otherwise(F.array(first))
        members = large.withColumns({"draw": draw, "unused": unused}).withColumn("paths", F.array_distinct(paths)).join(
            tokens, "id").withColumn("path", F.explode("paths")).select(
            F.xxhash64("node", "path", F.get("tokens", F.col("path"))).alias("node"), "id", "component",
            F.col("n").alias("parent"), F.expr("used | shiftleft(1L, path)").alias("used"), "tries")


def _around_pivots(crowded: DataFrame) -> DataFrame:
    """Deal each node (node, id, component, n) into small ones that all hold the same few members.

    Copies of one text then become one component in a single pass.
    """
    parts = F.ceil(F.col("n") / SMALL_NODE)
    part = lambda number: F.xxhash64("node", number).alias("node")
    dealt = crowded.select(part(F.pmod(F.xxhash64("id"), parts)), "id", "component")
    pivots = crowded.groupBy("node", "n").agg(F.array(*[
        F.min_by(F.struct("id", "component"), F.xxhash64("id", F.lit(k))) for k in range(PIVOTS)]).alias("pivots"))
    spread = pivots.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).select(
        part(F.col("part")), F.explode("pivots").alias("pivot"))
    return dealt.union(spread.select("node", "pivot.id", "pivot.component")).distinct()


def _across_components(crowded: DataFrame) -> DataFrame:
    """Small nodes in which any two members of a node meet that are in different components.

    Large components have blocks of their own, which need not meet each other.
    """
    half = max(1, SMALL_NODE // 2)
    counts = crowded.groupBy("node", "component").count().withColumn(
        "own", F.when(F.col("count") >= half, F.col("component")))
    parts = stored(counts.groupBy("node", "own").agg(F.ceil(F.sum("count") / half).alias("parts")), "parts")
    block = lambda number: F.xxhash64(F.col("own").isNull(), "own", number)
    placed = crowded.join(counts.drop("count"), ["node", "component"]).join(
        parts.withColumnsRenamed({"node": "in", "own": "of"}),
        (F.col("node") == F.col("in")) & F.col("own").eqNullSafe(F.col("of"))).select(
        "node", block(F.pmod(F.xxhash64("id"), F.col("parts"))).alias("block"), "id", "component")
    blocks = parts.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "node", "own", block(F.col("part")).alias("block"))
    others = blocks.select("node", F.col("own").alias("other_own"), F.col("block").alias("other"))
    meetings = blocks.join(others, "node").where(
        (F.col("block") <= F.col("other")) & ~F.coalesce(F.col("own") == F.col("other_own"), F.lit(False))).select(
        "node", F.xxhash64("node", "block", "other").alias("meeting"),
        F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    return placed.join(meetings, ["node", "block"]).select(F.col("meeting").alias("node"), "id", "component")


def near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Near-duplicate component of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable) and
    kept, true for the document that stands for its component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    features = stored(docs.mapInPandas(_features, _FEATURES), "features")
    keys = ["n_shingles", "set_key", "set_check"]
    filled = features.where("n_shingles > 0")
    alike = stored(filled.groupBy(*keys).agg(F.min("doc_id").alias("id")), "alike")
    one = filled.join(alike.where("id is not null"), (F.col("doc_id") == F.col("id")) & (
        filled.set_key == alike.set_key) & (filled.set_check == alike.set_check) & (
        filled.n_shingles == alike.n_shingles)).select("id", "tokens").dropDuplicates(["id"])
    tokens = stored(one, "tokens")
    trees = stored(tokens.select("id", F.posexplode(F.slice("tokens", 1, sum(BATCHES))).alias("tree", "token")).select(
        "tree", F.xxhash64("tree", "token").alias("node"), "id"), "trees")
    shared = stored(trees.groupBy("node").count().where("count > 1").select("node"), "shared-nodes")
    trees = stored(trees.join(shared, "node", "left_semi"), "trees")
    meeting = stored(trees.select("id").distinct(), "meeting")

    def merged(found: DataFrame, nodes: DataFrame) -> DataFrame:
        """``found`` after all members of small ``nodes`` were compared."""
        close = stored(nodes.join(tokens, "id").repartition("node").sortWithinPartitions("node").mapInPandas(
            _by_node(_select(percent), ["node", "id", "component"]), "node long, id long, component long"), "close")
        ids = stored(close.select("id").distinct(), "ids")
        sets = docs.join(small(ids), docs.doc_id == ids.id, "left_semi").mapInPandas(_sets, "id long, shingles binary")
        # Joined alike at every size, so that disk use grows in proportion.
        links = stored(close.join(sets.hint("merge"), "id").repartition("node").sortWithinPartitions("node").mapInPandas(
            _by_node(_links(percent), ["a", "b"]), "a long, b long"), "links")
        joined = linked_groups(links).select(F.col("key").alias("component"), F.col("group").alias("to"))
        return stored(found.join(joined, "component", "left").select(
            "id", F.coalesce("to", "component").alias("component")), "components")

    found = meeting.select("id", F.col("id").alias("component"))
    grown = 0
    for batch in BATCHES:
        members = trees.where(F.col("tree").between(grown, grown + batch - 1)).select("node", "id").join(found, "id")
        leaves, crowded = _leaves(members.select("node", "id", "component"), tokens, percent)
        if crowded.isEmpty():
            found = merged(found, leaves)
        else:
            found = merged(found, leaves.unionByName(_around_pivots(crowded)))
            found = merged(found, _across_components(crowded.drop("component").join(found, "id")))
        grown += batch

    groups = stored(alike.join(found, "id", "left").select(*keys, F.coalesce("component", "id").alias("found")), "groups")
    own = features.select("doc_id", *keys).join(groups, keys, "left")
    component = F.coalesce("found", "doc_id")
    return own.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document left of every near-duplicate component."""
    extra = stored(near_copies(docs, percent).where("not kept").select(F.col("doc_id").alias("__id")), "extra")
    return docs.join(extra, F.col("doc_id") == F.col("__id"), "left_anti")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all documents, one row per document."""
    return near_copies(documents(spark, root))
