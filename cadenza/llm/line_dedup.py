"""Removing lines that repeat across documents.

Documents arrive in batches.  What earlier batches held is kept as *runs*:
tables of (line hash, first document), each sorted and bucketed by the hash.
A new batch reduces its lines to one row per hash, merge-anti-joins the runs
(bucket by bucket, so the stored runs are never shuffled again) and adds what
is new as a run of its own.  When a level holds ``fanout`` runs they are merged
into one run of the next level, so a store of n batches has about
``fanout * log(n)`` runs to read.

Only hashes and ids move between executors while the runs are built.  A line
that a third of all documents share is one row per task before the shuffle.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.text import WHITE_SPACE, ascii_lower
from cadenza.operators.keys import stage
from cadenza.session import work_dir
from cadenza.sources.tables import read_input

HASH = ["hash_a", "hash_b"]
# Documents without an id count as one document after all others.
LAST_ID = 9223372036854775807


def line_key(line: Column) -> Column:
    """What makes two lines equal: no white space at the ends, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


class LineRuns:
    """The lines of all batches added so far, as levelled sorted runs.

    Batches must arrive in ascending order of their documents' ids for the
    first document of a line to be the one with the smallest id.
    """

    def __init__(self, spark: SparkSession, buckets: int | None = None, fanout: int = 3):
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add one batch of (hash_a, hash_b, doc): lines no run holds become a run."""
        new = lines.groupBy(*HASH).agg(F.min("doc").alias("doc"))
        for run in self.runs():
            new = new.join(run, HASH, "left_anti")
        self._put(self._write(new), 0)

    def firsts(self) -> DataFrame:
        """(hash_a, hash_b, doc): every line with the first document that holds it."""
        return reduce(DataFrame.unionByName, self.runs())

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged = self._write(reduce(DataFrame.unionByName, self.levels[level]))
            self.levels[level] = []
            self._put(merged, level + 1)

    def _write(self, run: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        (run.repartition(self.buckets, *HASH).write.format("parquet")
         .bucketBy(self.buckets, *HASH).sortBy(*HASH)
         .option("path", work_dir(self.spark, "line-runs")).saveAsTable(name))
        return self.spark.table(name)


def deduplicate_lines(docs: DataFrame, min_length: int = 10, batches: int = 6, fanout: int = 3) -> DataFrame:
    """Drop each line of ``docs`` that a document with a smaller id already holds.

    Lines are the parts of ``text`` between line feeds.  Only lines whose key
    (see ``line_key``) has at least ``min_length`` code points take part; the
    others, and all copies inside the first document, stay.  ``batches`` equal
    id ranges are added to the runs one after another.

    Returns the columns of ``docs`` with the shortened ``text``, plus
    ``n_lines`` (before dropping) and ``n_dropped``; columns of those names are
    replaced.  A NULL or empty text is one empty line.  Rows with equal
    ``doc_id`` are one document; rows with a NULL id are one document after all
    others.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    doc = F.coalesce(F.col("doc_id"), F.lit(LAST_ID))
    keyed = docs.select(doc.alias("doc"), F.xxhash64(text).alias("version"), text.alias("text"))
    lines = (keyed.select("doc", "version", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_length)
             .select("doc", "version", "pos", F.xxhash64("key").alias("hash_a"),
                     F.xxhash64(F.lit("line"), F.col("key")).alias("hash_b")))
    lines = stage(lines, "lines")

    cuts = [i / batches for i in range(1, batches)]
    bounds = lines.agg(F.percentile_approx("doc", cuts, 1000)).first()[0] or []
    bounds = sorted(set(bounds))
    runs = LineRuns(spark, fanout=fanout)
    for low, high in zip([None, *bounds], [*bounds, None]):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("doc") > low)
        if high is not None:
            batch = batch.where(F.col("doc") <= high)
        runs.add(batch)

    repeated = lines.join(runs.firsts(), [*HASH, "doc"], "left_anti")
    drops = repeated.groupBy("doc", "version").agg(F.collect_set("pos").alias("drop"))
    joined = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                          doc.alias("doc"), F.xxhash64(text).alias("version"))
              .join(drops, ["doc", "version"], "left"))
    parts = F.split(F.coalesce("row.text", F.lit("")), "\n")
    drop = F.coalesce("drop", F.array().cast("array<int>"))
    kept = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), drop))
    shortened = F.when(F.size("drop") > 0, F.array_join(F.transform("kept", lambda i: F.get("parts", i)), "\n"))
    out = joined.withColumn("parts", parts).withColumn("kept", kept)
    others = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    result = out.select(*others, F.coalesce(shortened, "row.text").alias("text"),
                        F.size("parts").cast("bigint").alias("n_lines"),
                        (F.size("parts") - F.size("kept")).cast("bigint").alias("n_dropped"))
    first = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return result.select(*[f"`{c}`" for c in first], "n_lines", "n_dropped")


def repeated_line_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as repeats, and the SHA-256 of what stays."""
    docs = read_input(spark, input_dir, "documents").select("doc_id", "text")
    return deduplicate_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
