"""Connected components of an edge table of any size and shape.

Star contraction: every round links each node's larger neighbours, and then its
smaller ones, to the smallest node around it.  Long chains shorten by a
constant factor each round, and the rounds end only when every node is linked
to the smallest node of its component and to nothing else.  Each round is two
aggregations and two joins on the edges.  A node with very many
neighbours is spread over several tasks by a salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.keys import stage

SALTS = 8


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Add ``m``, the smallest of ``x`` and its neighbours ``y``, to edges (x, y)."""
    smallest = edges.groupBy("x").agg(F.min("y").alias("low")).select("x", F.least("x", "low").alias("m"))
    copies = smallest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return edges.withColumn("salt", F.pmod(F.hash("y"), F.lit(SALTS))).join(copies, ["x", "salt"]).drop("salt")


def _all_stars(links: DataFrame) -> bool:
    """Whether every ``x`` of links (x, y) has one ``y``, which is no ``x`` itself."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("x").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("y").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e")).select("e.*")
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up > 1 OR (up = 1 AND down = 1)").agg(F.count(F.lit(1))).first()[0] == 0


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of the undirected ``edges``; component is its smallest node.

    Edges with a NULL end are ignored; a self-loop only names its node.
    """
    known = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    pairs = stage(known.select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y")).distinct(), "pairs")
    loops = pairs.where("x = y").select(F.col("x").alias("node"))
    links = pairs.where("x <> y")
    while not _all_stars(links):
        both = links.unionByName(links.select(F.col("y").alias("x"), F.col("x").alias("y")))
        larger = _with_smallest(both).where("y > x").select(F.col("y").alias("x"), F.col("m").alias("y"))
        smaller = _with_smallest(larger).select(F.explode(F.array(
            F.struct("x", F.col("m").alias("y")), F.struct(F.col("y").alias("x"), F.col("m").alias("y")))).alias("e"))
        links = stage(smaller.select("e.*").where("x <> y").distinct(), "links")
    # Every remaining link goes from a node to the smallest node of its component.
    labels = links.select(F.col("x").alias("node"), F.col("y").alias("component"))
    roots = links.select(F.col("y").alias("node")).unionByName(loops).distinct().join(
        labels.select("node"), "node", "left_anti")
    return labels.unionByName(roots.withColumn("component", F.col("node")))
