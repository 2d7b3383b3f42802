"""A document quality score learned from preference pairs.

In the Bradley-Terry model, a document with features x beats one with features
y with probability sigmoid(w . (x - y)).  Each labelled good document is
preferred to labelled bad ones; logistic regression without an intercept on the
feature differences gives w.  The score threshold is a quantile of the scores
of good documents, so it states how many of them may be lost.

Features describe the form of the text only.  Everything runs as column
expressions and Spark ML; documents are read once to train and once to score,
and no text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.text import words_of
from cadenza.operators.keys import stage
from cadenza.sources.tables import read_input

# Score of a document exactly at the quantile threshold.
CUT = 0.3
FEATURES = ["upper", "digits", "symbols", "marks", "vocabulary", "word_length", "log_words"]


def with_features(docs: DataFrame, features: str = "features") -> DataFrame:
    """Add an array column of the ``FEATURES`` of ``text``; NULL counts as empty.

    Shares of upper-case letters, digits, symbols and punctuation; the
    vocabulary exponent log(distinct words) / log(words), low for repetitive
    text of any length; the mean word length; and the log of the word count.
    """
    kept = [c for c in docs.columns if c != features]
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), words_of(F.col("text")).alias("words"),
                        F.regexp_replace(text, "[\\p{Ll} \\t\\n\\x0B\\f\\r]+", "").alias("rest"))
    size = F.length(F.array_join("words", ""))

    def share(pattern: str) -> Column:
        return (F.length("rest") - F.length(F.regexp_replace("rest", pattern, ""))) / F.greatest(size, F.lit(1))

    n = F.size("words")
    vocabulary = F.log(F.size(F.array_distinct("words")) + F.lit(1.0)) / F.log(n + F.lit(1.0))
    values = [share("\\p{Lu}+"), share("\\p{Nd}+"), share("[^\\p{L}\\p{Nd}.,;:'\"()?-]+"), share("[.,;:'\"()?-]+"),
              F.when(n > 0, vocabulary).otherwise(0.0), size / F.greatest(n, F.lit(1)), F.log(n + F.lit(1.0))]
    return parts.select(*[F.col(f"row.`{c}`").alias(c) for c in kept],
                        F.array(*[v.cast("double") for v in values]).alias(features))


@dataclass(frozen=True)
class QualityModel:
    """Weights on the features, and the slope and raw threshold that map raw scores to 0..1."""
    weights: list[float]
    slope: float
    threshold: float

    def raw(self, features: Column) -> Column:
        terms = [F.get(features, F.lit(i)) * F.lit(w) for i, w in enumerate(self.weights)]
        return sum(terms, F.lit(0.0))

    def score(self, features: Column) -> Column:
        """0 to 1; at least ``CUT`` exactly for documents that the threshold keeps."""
        odds = F.lit(CUT / (1 - CUT)) * F.exp(F.greatest(F.lit(-500.0), F.least(
            F.lit(500.0), F.lit(self.slope) * (self.raw(features) - F.lit(self.threshold)))))
        return odds / (1 + odds)


def fit_quality_model(docs: DataFrame, labels: DataFrame, pairs_per_document: int = 10,
                      lost_good: float = 0.003) -> QualityModel:
    """Learn from all ``labels`` (doc_id, quality 0 or 1).

    Good and bad documents meet when a hash puts them into the same bucket;
    the number of buckets gives each good document about
    ``pairs_per_document`` partners.  ``lost_good`` is the share of good
    documents below the threshold.  Without both kinds of labels there are no
    preferences: every weight is 0 and every document passes.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    # Features are taken before the join, which then moves no text.
    rows = with_features(docs.select("doc_id", "text")).select("doc_id", "features").join(chosen, "doc_id")
    rows = stage(rows.select("doc_id", "quality", "features"), "labelled-features")
    stats = rows.agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"),
                     *[F.stddev(F.get("features", F.lit(i))).alias(f) for i, f in enumerate(FEATURES)]).first()
    if not stats["good"] or not stats["bad"]:
        return QualityModel([0.0] * len(FEATURES), 1.0, 0.0)
    scale = [1.0 / stats[f] if stats[f] else 0.0 for f in FEATURES]

    buckets = max(1, stats["bad"] // pairs_per_document)
    bucket = F.pmod(F.xxhash64("doc_id", F.lit("pair")), F.lit(buckets)).alias("bucket")
    good = rows.where("quality = 1").select(bucket, F.col("features").alias("x"))
    bad = rows.where("quality = 0").select(bucket, F.col("features").alias("y"))
    scales = F.array(*[F.lit(s) for s in scale])
    difference = F.zip_with(F.zip_with("x", "y", lambda a, b: a - b), scales, lambda d, s: d * s)
    pairs = good.join(bad, "bucket").select(difference.alias("d"), F.pmod(F.xxhash64("x", "y"), F.lit(2)).alias("side"))
    # Half of the pairs are turned round, so that both outcomes occur.
    pairs = pairs.select(F.col("side").cast("double").alias("label"), array_to_vector(
        F.transform("d", lambda v: F.when(F.col("side") == 1, v).otherwise(-v))).alias("features")).cache()
    model = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-4, maxIter=60).fit(pairs)
    pairs.unpersist()
    weights = [float(w) * s for w, s in zip(model.coefficients, scale)]
    fitted = QualityModel(weights, 1.0, 0.0)
    # The exact quantile lies between two neighbours; only the lowest scores are kept to find them.
    place = lost_good * (stats["good"] - 1)
    near = rows.where("quality = 1").select(fitted.raw(F.col("features")).alias("raw")).orderBy("raw").offset(int(place)).limit(2).collect()
    low, high, part = near[0]["raw"], near[-1]["raw"], place - int(place)
    return QualityModel(weights, 1.0, float(low if not part else (1 - part) * low + part * high))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) to ``docs``; a ``score`` column of the input is replaced.

    Every row stays, equal rows and rows with NULLs included.  An empty text is
    scored like any other.
    """
    kept = [c for c in docs.columns if c != "score"]
    scored = with_features(docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), "text"))
    return scored.select(*[F.col(f"row.`{c}`").alias(c) for c in kept], model.score(F.col("features")).alias("score"))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, never used for training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_score_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document, learned from labels outside the held-out fifth."""
    docs = read_input(spark, input_dir, "documents").select("doc_id", "text")
    labels = read_input(spark, input_dir, "labels").where(~is_held_out(F.col("doc_id")))
    scored = score_quality(docs, fit_quality_model(docs, labels))
    return scored.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= CUT).cast("int").alias("predicted"))
