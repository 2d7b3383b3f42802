"""Sketch-based and approximate statistics over the log.

Distinct listeners use HyperLogLog sketches (``hll_sketch_agg``), whose
partial sketches merge map-side, so a hot song never gathers its listeners
in one task.  Small sets stay in the sketch's exact coupon mode; large ones
have a relative standard error of about 0.8% at lg_k = 14.  Quantiles use ``percentile_approx`` with accuracy 10,000 (rank
error at most 1/10,000 of the sessions).  Heavy hitters are counted with an
exact map-side-combined count, which on Spark is cheaper than maintaining a
counting sketch and trivially meets the error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.filters import is_play, plays
from cadenza.sources.tables import read_input

QUANTILES = [0.5, 0.9, 0.99]


def distinct_listeners(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Plays and estimated listeners per song; an empty user id is a value like any other, which the
    sketch only sees with a prefix."""
    return (plays(log).groupBy("artist", "song")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), "userId"), lg_k)).cast("double").alias("listeners_est")))


def heavy_hitters(log: DataFrame, share: float = 0.001) -> DataFrame:
    """Every song with at least ``share`` of all plays, with its play count."""
    counts = plays(log).groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    total = plays(log).agg(F.count(F.lit(1)).alias("n"))
    return (counts.crossJoin(total).where(F.col("plays") >= F.col("n") * share)
            .select("artist", "song", F.col("plays").cast("double").alias("plays_est")))


def session_length_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = log.where(F.col("userId").isNotNull())
    sess = (rows.groupBy("sessionId", "userId")
            .agg(F.count_if(is_play()).alias("plays"), F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.max(F.struct("ts", "level")).alias("_last"))
            .where(F.col("plays") > 0)
            .select(F.col("_last.level").alias("level"), "plays",
                    ((F.col("end_ts") - F.col("start_ts")) / 1000.0).alias("seconds")))
    q = F.array(*[F.lit(x) for x in QUANTILES])
    agg = sess.groupBy("level").agg(F.count(F.lit(1)).alias("sessions"),
                                    F.percentile_approx("plays", q, accuracy).alias("qp"),
                                    F.percentile_approx("seconds", q, accuracy).alias("qs"))
    names = ["p50", "p90", "p99"]
    return agg.select("level", "sessions",
                      *[F.col("qp")[i].cast("bigint").alias(f"{n}_plays") for i, n in enumerate(names)],
                      *[F.col("qs")[i].alias(f"{n}_seconds") for i, n in enumerate(names)])


def approx_distinct_listeners(spark: SparkSession, input_dir: str) -> DataFrame:
    return distinct_listeners(read_input(spark, input_dir, "play_log"))


def approx_top_songs(spark: SparkSession, input_dir: str) -> DataFrame:
    return heavy_hitters(read_input(spark, input_dir, "play_log"))


def approx_session_length_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    return session_length_quantiles(read_input(spark, input_dir, "play_log"))
