"""Graph algorithms on a bipartite membership table (node, group).

Two nodes are linked when some group holds both; the link weight is the number
of such groups.  Components and PageRank never emit the node pairs of a group
(quadratic in group size): every step joins the memberships with one value per
node or per group and aggregates, so each iteration is linear in the memberships.
Only the count of neighbours joins each node with all 64-bit words of its groups'
sets: up to a row per pair, down to one for 64 pairs where a group holds most nodes.
Iteration results are staged as Parquet in the shared work folder, which cuts
the lineage and survives the loss of executors.

PageRank keeps the memberships persisted and hash-partitioned by group.  The
per-node values are joined to them by Spark's own choice of join, which splits
the memberships of a very popular node over several tasks.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.components import connected_components as edge_components
from cadenza.operators.keys import dense_ids, stage


def connected_components(members: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """(node, component): component is the smallest node id of the node's connected component.

    Linking every node to the smallest one of each of its groups connects the
    same nodes as all pairs would."""
    m = members.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct()
    smallest = m.groupBy("g").agg(F.min("n").alias("low"))
    return edge_components(m.join(smallest, "g"), "n", "low").withColumnRenamed("node", node)


def neighbour_degree(members: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """(node, degree): the exact number of distinct co-members over all of the node's groups.

    Nodes get dense numbers, those in most groups first.  A group is a set of these
    numbers, kept as 64-bit words with a bit per node; words without a node take no
    room, so a group stays as small as its nodes however many others there are.  A
    node unites the words of its groups, map-side first."""
    m = members.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct()
    m = stage(m, "degree-members")
    ids = dense_ids(m.groupBy("n").count().orderBy(F.desc("count")).select("n"), "id", start=0)
    words = (m.join(ids, "n").groupBy("g", F.shiftright("id", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, CAST(id % 64 AS INT))")).alias("bits")))
    united = m.join(words, "g").groupBy("n", "word").agg(F.bit_count(F.bit_or("bits")).alias("seen"))
    return united.groupBy("n").agg((F.sum("seen") - 1).alias("degree")).withColumnRenamed("n", node)


def pagerank(members: DataFrame, node: str = "node", group: str = "group", damping: float = 0.85,
             relative_tolerance: float = 1e-3) -> DataFrame:
    """(node, rank_score) of the weighted co-membership graph, scores summing to 1.

    With w(a, b) the number of groups holding both a and b and W(a) the sum of
    a's weights, node b receives  sum over a of r(a) w(a, b) / W(a), which
    equals  sum over b's groups g of S(g)  minus  n(b) r(b) / W(b),  where
    S(g) sums r(a) / W(a) over g's nodes and n(b) counts b's groups.  Nodes
    without links (W = 0) spread their rank uniformly.  Iteration stops once
    the L1 change guarantees every score is within ``relative_tolerance`` of
    the fixed point.  Each round shrinks the change by ``damping``, so it always does.
    """
    m = members.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct()
    m = stage(m, "pr-members")
    sizes = m.groupBy("g").agg(F.count(F.lit(1)).alias("size"))
    nodes = (m.join(sizes, "g").groupBy("n")
             .agg((F.sum("size") - F.count(F.lit(1))).alias("W"), F.count(F.lit(1)).alias("k")))
    nodes = stage(nodes, "pr-nodes")
    total = nodes.count()
    if total == 0:
        return nodes.select(F.col("n").alias(node), F.lit(0.0).alias("rank_score"))
    teleport = (1.0 - damping) / total
    # Stop when d/(1-d) * L1 change < tol * smallest possible score (1-d)/N.
    threshold = relative_tolerance * teleport * (1.0 - damping) / damping
    ranks = nodes.select("n", "W", "k", F.lit(1.0 / total).alias("r"))
    ranks = stage(ranks, "pr-0")
    # An explicit partition count keeps the layout by group fixed for every round.
    parts = int(m.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_group = m.repartition(parts, "g").persist(StorageLevel.MEMORY_AND_DISK)
    for i in count(1):
        x = ranks.select("n", F.when(F.col("W") > 0, F.col("r") / F.col("W")).otherwise(0.0).alias("x"))
        s = by_group.join(x, "n").groupBy("g").agg(F.sum("x").alias("S"))
        incoming = by_group.join(s, "g").groupBy("n").agg(F.sum("S").alias("sum_s"))
        dangling = ranks.where(F.col("W") == 0).agg(F.coalesce(F.sum("r"), F.lit(0.0)).alias("D"))
        new = (ranks.join(incoming, "n", "left").crossJoin(dangling)
               .select("n", "W", "k", "r",
                       (F.lit(teleport) + damping * (
                           F.coalesce(F.col("sum_s"), F.lit(0.0))
                           - F.when(F.col("W") > 0, F.col("k") * F.col("r") / F.col("W")).otherwise(0.0)
                           + F.col("D") / total)).alias("r_new")))
        new = stage(new, f"pr-{i}")
        change = new.agg(F.sum(F.abs(F.col("r_new") - F.col("r")))).first()[0]
        ranks = new.select("n", "W", "k", F.col("r_new").alias("r"))
        if change < threshold:
            break
    by_group.unpersist()
    return ranks.select(F.col("n").alias(node), F.col("r").alias("rank_score"))
