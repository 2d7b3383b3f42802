"""A Merkle manifest of a dataset: digests that prove each document's place and content.

Documents are the leaves of one hash tree per group (language), and the group's
roots are the leaves of a last tree.  Trees are built by time-forward processing:
nodes are labelled by level and position, every node sends its digest to its
parent, and a priority queue ordered by label delivers all children of a node
together.  A reversed sweep then sends each node's proof on to its children.

On Spark a shuffle is the outer part of that queue.  It delivers runs of
``fanout ** levels`` neighbouring nodes to one task, which sweeps them with a small
queue in memory and passes a single digest on to the next round.  Two or three
rounds cover any corpus.  Only digests move, never texts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.keys import dense_ids, stage
from cadenza.sources.tables import read_input

# What a leaf covers, in this order.
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
# A step of a proof: the digests to the left and right of a node among its parent's children.
PROOF = "array<struct<before: string, after: string>>"
NODES = "tree long, size long, at long, digest string"


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 over all fields: ``-`` for NULL, else the UTF-8 length, a colon and the value."""
    parts = []
    for field in fields:
        text = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _height(size: int, fanout: int) -> int:
    """Levels between the leaves of a tree and its root."""
    height = 0
    while size > 1:
        size, height = -(-size // fanout), height + 1
    return height


def _sweep(nodes: list[tuple[int, str]], height: int, fanout: int) -> Iterator[tuple[int, list[tuple[int, str]]]]:
    """(level, children) of every parent over neighbouring ``nodes`` (position, digest), lowest levels first."""
    queue = [(0, at, digest) for at, digest in sorted(nodes)]
    while queue and queue[0][0] < height:
        level, at, digest = heapq.heappop(queue)
        children = [(at, digest)]
        while queue and queue[0][0] == level and queue[0][1] // fanout == at // fanout:
            children.append(heapq.heappop(queue)[1:])
        heapq.heappush(queue, (level + 1, at // fanout, sha256("".join(d for _, d in children).encode()).hexdigest()))
        yield level, children
    yield height, [queue[0][1:]]


def _roots(fanout: int, levels: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        tree, size = int(frame["tree"].iloc[0]), int(frame["size"].iloc[0])
        height = min(levels, _height(size, fanout))
        *_, (_, [(at, digest)]) = _sweep(list(zip(frame["at"], frame["digest"])), height, fanout)
        return pd.DataFrame([(tree, -(-size // fanout ** height), at, digest)], columns=["tree", "size", "at", "digest"])
    return run


def _proofs(fanout: int, levels: int):
    def run(frame: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        height = min(levels, _height(int(frame["size"].iloc[0]), fanout))
        parents = list(_sweep(list(zip(frame["at"], frame["digest"])), height, fanout))
        steps = [(s["before"], s["after"]) for s in above["proof"].iloc[0]]
        proofs = {(height, parents[-1][1][0][0]): steps}
        # Parents in falling order: each has received its own proof when its turn comes.
        for level, children in reversed(parents[:-1]):
            rest = proofs.pop((level + 1, children[0][0] // fanout))
            digests = [digest for _, digest in children]
            for i, (at, _) in enumerate(children):
                proofs[level, at] = [("".join(digests[:i]), "".join(digests[i + 1:])), *rest]
        return frame.drop(columns=["size", "digest"]).assign(
            root=above["root"].iloc[0], proof=[[{"before": b, "after": a} for b, a in proofs[0, at]] for at in frame["at"]])
    return run


def _run_of(fanout: int, levels: int) -> Column:
    return F.floor(F.col("at") / F.lit(fanout ** levels)).alias("run")


def climb(nodes: DataFrame, fanout: int = 2, levels: int = 12) -> list[DataFrame]:
    """``nodes`` (tree, size, at, digest) and the rounds above it; the last one holds the root of each tree.

    ``at`` numbers the ``size`` leaves of a tree from 0.  While a tree has several nodes, every ``fanout``
    neighbours are hashed into one, the last ones even if they are fewer.
    """
    rounds = [nodes]
    while not rounds[-1].where("size > 1").isEmpty():
        below = rounds[-1].select("tree", "size", "at", "digest").groupBy("tree", _run_of(fanout, levels))
        rounds.append(stage(below.applyInPandas(_roots(fanout, levels), NODES), "tree-nodes"))
    return rounds


def descend(rounds: list[DataFrame], top: DataFrame, fanout: int = 2, levels: int = 12) -> DataFrame:
    """The leaves of ``rounds`` with ``root`` and ``proof``, which leads from a leaf to the root.

    ``top`` (tree, at, root, proof) has a row per tree, with the way from the tree's own root onwards.
    """
    for below in reversed(rounds[:-1]):
        kept = ", ".join(f"{name} {kind}" for name, kind in below.dtypes if name not in ("size", "digest"))
        # A node of the round above stands for the run of nodes with its number.
        top = below.groupBy("tree", _run_of(fanout, levels)).cogroup(
            top.select("tree", "at", "root", "proof").groupBy("tree", "at")).applyInPandas(
            _proofs(fanout, levels), f"{kept}, root string, proof {PROOF}")
    return top


def build_manifest(leaves: DataFrame, fanout: int = 2, levels: int = 12) -> DataFrame:
    """``leaves`` (doc_id, lang, leaf, ...) with ``subroot``, ``root`` and ``proof``.

    A tree per ``lang`` takes its leaves by ascending ``doc_id``, then digest.  The trees' roots, ordered by ``lang`` in
    UTF-8 byte order, are the leaves of the tree that gives ``root``.  NULL comes first in both orders, and a NULL
    ``lang`` is a language like any other.  Repeated rows are leaves of their own.  Other columns are kept, except
    those named like a result.  An empty table gives an empty result.
    """
    columns = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    # Plain names inside, so that no column of the input clashes with the trees' own.
    inner = {c: f"c{i}" for i, c in enumerate(columns)}
    rows = stage(leaves.select(*[F.col(f"`{c}`").alias(inner[c]) for c in columns]), "leaves")
    order = [inner[c] for c in ("lang", "doc_id", "leaf")]
    numbered = dense_ids(rows.repartitionByRange(*order).sortWithinPartitions(*order), "place", start=0)
    # One row per language.
    trees = numbered.groupBy(F.col(order[0]).alias("lang")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = dense_ids(stage(trees, "languages").repartitionByRange("first").sortWithinPartitions("first"), "tree", start=0)
    placed = numbered.join(trees, F.col(order[0]).eqNullSafe(F.col("lang"))).select(
        *inner.values(), "tree", "size", (F.col("place") - F.col("first")).alias("at"), F.col(order[2]).alias("digest"))
    lower = climb(stage(placed, "placed"), fanout, levels)
    subroots = lower[-1].select(F.lit(0).cast("bigint").alias("tree"), F.lit(trees.count()).cast("bigint").alias("size"),
                                F.col("tree").alias("at"), "digest")
    upper = climb(subroots, fanout, levels)
    root = upper[-1].select("tree", "at", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    top = descend([*upper[:-1], root], root, fanout, levels).select(
        F.col("at").alias("tree"), F.lit(0).cast("bigint").alias("at"), "root", "proof")
    if len(lower) == 1:
        top = placed.drop("at", "size").join(top, "tree")
    found = descend(lower, top, fanout, levels).join(
        lower[-1].select("tree", F.col("digest").alias("subroot")), "tree")
    return found.select(*[F.col(inner[c]).alias(c) for c in columns], "subroot", "root", "proof")


def tampering_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document with its digests, and whether its proof still holds once some lengths are changed.

    Documents whose id has a CRC-32 divisible by 7 claim one character too many.
    """
    docs = read_input(spark, input_dir, "documents")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False))
    claimed = [F.col(c) + changed.cast("int") if c == "n_chars" else F.col(c) for c in FIELDS]
    leaves = docs.select("doc_id", "lang", leaf_digest([F.col(c) for c in FIELDS]).alias("leaf"),
                         leaf_digest(claimed).alias("claimed"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return build_manifest(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold_proof(F.col("claimed"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
