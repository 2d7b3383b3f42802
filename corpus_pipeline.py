"""From raw documents to a training mixture, in five stages.

Each stage takes (spark, docs, input_dir) and works on everything the stage
before it kept.  ``run`` writes each result as Parquet under the shared work
folder and reads it back for the next stage, so a lost executor costs at most
the tasks of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import decontaminate, line_dedup, ngram_join, quality_ranking, source_mix
from cadenza.llm.text import NOT_WHITE_SPACE_RUN
from cadenza.operators.keys import stage
from cadenza.sources.tables import read_input


def keep_good(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold learned from the labels."""
    model = quality_ranking.fit_quality_model(docs, read_input(spark, input_dir, "labels"))
    return quality_ranking.score_quality(docs, model).where(F.col("score") >= quality_ranking.CUT).drop("score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds; ``n_chars`` follows the text.

    Documents that had words and have none left are dropped.
    """
    # Only lines with words are ever dropped.
    emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(NOT_WHITE_SPACE_RUN)
    result = line_dedup.deduplicate_lines(docs).where(~F.coalesce(emptied, F.lit(False))).drop("n_lines", "n_dropped")
    return result.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = ngram_join.similar_documents(docs, n=5, percent=80)
    others = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(stage(others, "near-copies"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    leaks = decontaminate.find_leaks(docs, read_input(spark, input_dir, "benchmark"))
    leaking = stage(leaks.select("doc_id").distinct(), "leaking")
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """All documents with the ``slot`` in which the mixture reads them."""
    return source_mix.mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """The training mixture of ``documents`` under ``input_dir``."""
    docs = read_input(spark, input_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, input_dir), name.replace(" ", "-"))
    return docs
