"""Quality rules for documents: counts and distribution divergence.

A document is compared with references for each language that has a list of
common words: the distribution of character classes, and of common words among
all words, over every document of that language.  The distance is the square
root of the Jensen-Shannon divergence to base 2, from 0 (equal) to 1
(disjoint).  A document passes when some language is near enough in both
distributions.  The common-word distance is divided by that of a text without
any common word, so 1 means as far away as such a text.  Short documents give noisy histograms, so each distance counts
only from a minimum length on.

Everything is a column expression over the document's own row.  Only the
references, a few hundred numbers, pass between rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.text import NOT_WHITE_SPACE_RUN, with_value, words_of
from cadenza.operators.keys import stage
from cadenza.sources.tables import read_input

# The most frequent function words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "with"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por"],
}
ALL_COMMON_WORDS = sorted({word for words in COMMON_WORDS.values() for word in words})
# Character classes after lower-case letters and white space; all other characters are the last class.
OTHER_CLASSES = ["\\p{Lu}", "\\p{Nd}", ".,;:'\"()?-", "!#*$%&|<>{}=\\[\\]_~^\\\\/@+"]
SYMBOLS = "#*$%&|<>"


PROFILE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "chars", "common"]


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that occurs twice or more in ``words``."""
    def windows(h: Column) -> Column:
        return F.transform(F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))), lambda x, i: F.xxhash64(
            x, F.get(h, i + 1), F.get(h, i + 2)))

    def repeated(h: Column) -> Column:
        # Equal windows are neighbours after sorting.
        numbered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        flagged = with_value(numbered, lambda s: F.filter(s, lambda x, k: F.get(s, k - 1)["h"].eqNullSafe(x["h"])
                                                          | F.get(s, k + 1)["h"].eqNullSafe(x["h"])))
        return F.sort_array(F.transform(flagged, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        nexts = F.transform(starts, lambda p, k: F.least(F.coalesce(F.get(starts, k + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(nexts, F.lit(0).cast("bigint"), lambda a, n: a + n)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return with_value(with_value(hashes, windows), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
                      .otherwise(with_value(repeated(h), covered)))


def with_profile(docs: DataFrame) -> DataFrame:
    """Add what the rules look at to ``docs``; existing columns of those names are replaced.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in a three-word window found twice or more; and
    the histograms ``chars`` and ``common``.  A NULL text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # Numbered names can't clash with the columns added here.
    plain = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in PROFILE}
    # Each step's arrays are columns of their own, so they are computed once.
    parts = docs.select(*[F.col(f"`{c}`").alias(name) for c, name in plain.items()], text.alias("text"), words_of(F.col("text")).alias("words"),
                        F.regexp_replace(text, "[\\p{Ll} \\t\\n\\x0B\\f\\r]+", "").alias("rest"))
    parts = parts.withColumn("word_chars", F.length(F.array_join("words", "")).cast("bigint"))
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_WHITE_SPACE_RUN))
    profiles = parts.select(
        *plain.values(),
        F.size("words").cast("bigint").alias("n_words"),
        "word_chars",
        (F.length("rest") - F.length(F.translate("rest", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        with_value(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(_repeated_words(F.col("words")), F.lit(0)).cast("bigint").alias("n_repeat_words"),
        character_histogram(text, F.col("word_chars"), F.col("rest")).alias("chars"),
        word_histogram(F.col("words")).alias("common"))
    return profiles.select(*[F.col(name).alias(c) for c, name in plain.items()], *PROFILE)


def character_histogram(text: Column, word_chars: Column, rest: Column) -> Column:
    """Lower-case letters, white space, each of ``OTHER_CLASSES``, and other characters of ``text``.

    ``rest`` is ``text`` without lower-case letters and white space.  The
    classes are taken out of it one after another, so each search reads only
    what the ones before it left.
    """
    def lengths(left: Column, classes: list[str]) -> Column:
        if not classes:
            return F.array(F.length(left))
        return with_value(left, lambda x: F.concat(
            F.array(F.length(x)), lengths(F.regexp_replace(x, f"[{classes[0]}]+", ""), classes[1:])))

    spaces = (F.length(text) - word_chars).cast("int")
    return F.concat(F.array(F.length(text) - F.length(rest) - spaces, spaces), with_value(
        lengths(rest, OTHER_CLASSES), lambda x: F.transform(x, lambda n, i: n - F.coalesce(F.get(x, i + 1), F.lit(0)))))


def word_histogram(words: Column) -> Column:
    """Occurrences of each of ``ALL_COMMON_WORDS``, capitalised or not, and the other words last."""
    def occurrences(found: Column, word: str) -> Column:
        return F.size(found) - F.size(F.array_remove(found, word))

    capitalised = [word.capitalize() for word in ALL_COMMON_WORDS]
    found = F.transform(F.filter(words, lambda x: x.isin(ALL_COMMON_WORDS + capitalised)),
                        lambda x: F.when(x.isin(capitalised), F.lower(x)).otherwise(x))
    return with_value(found, lambda f: F.array(
        *[occurrences(f, word) for word in ALL_COMMON_WORDS], F.size(words) - F.size(f)))


def _shares(histogram: Column) -> Column:
    total = F.aggregate(histogram, F.lit(0).cast("bigint"), lambda a, x: a + x)
    return with_value(total, lambda t: F.transform(histogram, lambda x: F.when(t > 0, x / t).otherwise(0.0)))


def js_distance(histogram: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2) between the shares of a histogram and reference shares."""
    def half(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = with_value(_shares(histogram), lambda shares: F.zip_with(
        shares, F.array(*[F.lit(float(q)) for q in reference]), lambda p, q: half(p, q) + half(q, p)))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def distance_without(reference: list[float]) -> float:
    """Jensen-Shannon distance between reference shares and a text whose words all fall in the last place."""
    q = reference[-1]
    own = math.log2(2 / (1 + q)) + (q * math.log2(2 * q / (1 + q)) if q else 0)
    return math.sqrt(max(0.0, own + 1 - q) / 2)


def language_references(profiles: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Per known language: mean shares of character classes and of common words over all its documents.

    Every document weighs the same, whatever its length.  The size of the
    result is fixed by ``COMMON_WORDS``, not by the data.
    """
    def mean(name: str, size: int) -> Column:
        return F.array(*[F.avg(F.get("shares_" + name, F.lit(i))) for i in range(size)]).alias(name)

    rows = (profiles.where(F.col("lang").isin(list(COMMON_WORDS)) & (F.col("n_words") > 0))
            .select("lang", _shares(F.col("chars")).alias("shares_chars"),
                    _shares(F.col("common")).alias("shares_common"))
            .groupBy("lang").agg(mean("chars", len(OTHER_CLASSES) + 3),
                                 mean("common", len(ALL_COMMON_WORDS) + 1)).collect())
    return {r["lang"]: (r["chars"], r["common"]) for r in rows}


def apply_rules(profiles: DataFrame, min_words: int = 50, max_char_distance: float = 0.25,
                max_word_distance: float = 0.97, min_words_for_distance: int = 200) -> DataFrame:
    """Add ``base_failed``, ``char_distance``, ``word_distance`` and ``kept`` to profiled documents.

    ``profiles`` comes from ``with_profile`` and is read twice (once for the
    references), so stage it if it is costly.  ``base_failed``: fewer than
    ``min_words`` words, or over half of them repeated.  The distances are to
    the nearest language.  ``kept``: the base rules pass and the character
    distance is small enough; from ``min_words_for_distance`` words on, the
    common-word distance must be as well, which a text without common words
    never reaches.  If no document has a known
    language, there is nothing to compare with and the distances are 0.
    """
    references = language_references(profiles)

    def nearest(distances: list[Column]) -> Column:
        return F.array_min(F.array(*distances)) if distances else F.lit(0.0)

    char_distances = [js_distance(F.col("chars"), chars) for chars, _ in references.values()]
    # A language whose documents hold no common word says nothing about them.
    word_distances = [js_distance(F.col("common"), common) / distance_without(common)
                      for _, common in references.values() if distance_without(common) > 0]

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    near = (F.col("char_distance") <= max_char_distance) & (
        (F.col("n_words") < min_words_for_distance) | (F.col("word_distance") <= max_word_distance))
    return (profiles.withColumns({"base_failed": failed, "char_distance": nearest(char_distances),
                                  "word_distance": nearest(word_distances)})
            .withColumn("kept", ~F.col("base_failed") & near))


def quality_rule_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document: the counts, whether the base rules fail it, and the verdict."""
    docs = read_input(spark, input_dir, "documents").select("doc_id", "lang", "text")
    profiles = stage(with_profile(docs).drop("text"), "profiles")
    return apply_rules(profiles).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                        "n_repeat_words", "base_failed", "kept", "char_distance", "word_distance")
