"""Co-listening graph of artists.

Artists (exact text) of plays are linked when one labelled session
(sessionId, userId) holds plays of both.  Sessions are the groups of the
bipartite membership table used by ``cadenza.operators.graph``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import graph as G
from cadenza.operators.filters import plays
from cadenza.sources.tables import read_input


def memberships(log: DataFrame) -> DataFrame:
    """Distinct (artist, session group); a NULL user id is its own value."""
    p = plays(log).where(F.col("artist").isNotNull())
    group = F.concat(F.col("sessionId").cast("string"), F.lit("|"),
                     F.coalesce(F.concat(F.lit("u"), F.col("userId")), F.lit("n")))
    return p.select("artist", group.alias("session_group")).distinct()


def components(log: DataFrame) -> DataFrame:
    m = memberships(log)
    comp = G.connected_components(m, "artist", "session_group")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select("artist", "component", "component_size")


def rank(log: DataFrame) -> DataFrame:
    m = memberships(log)
    scores = G.pagerank(m, "artist", "session_group")
    degree = G.neighbour_degree(m, "artist", "session_group")
    return scores.join(degree, "artist").select("artist", "rank_score", "degree")


def artist_colisten_components(spark: SparkSession, input_dir: str) -> DataFrame:
    return components(read_input(spark, input_dir, "play_log"))


def artist_colisten_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    return rank(read_input(spark, input_dir, "play_log"))
