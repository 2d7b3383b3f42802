"""Allow and block verdicts for page addresses.

Explicit rules decide first.  For the other addresses, host and path are split
into words.  Names that run words together are segmented by the most likely
sequence of known words (a unigram model and the Viterbi algorithm).  A
multinomial naive Bayes model then compares how often blocked and other
addresses use these words.  Its training labels come from a short list of seed
terms; the counts come from all addresses, so words that keep company with the
seed terms count against an address as well.

Word counts stay in tables of any size.  Names meet them in joins, once per
distinct name, however many addresses share it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.text import ascii_lower
from cadenza.operators.keys import stage
from cadenza.sources.tables import read_input

# Rules as host/path: the host and its subdomains, and what the path starts with.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
         "com/de/": "block"}
# Terms of gambling, adult, drug-selling, advertising and spam sites.
SEED_TERMS = ["casino", "poker", "bet", "bets", "betting", "slots", "porn", "xxx", "adult", "sex", "escort", "viagra",
              "cialis", "pills", "ads", "adserver", "spam", "warez", "malware", "phishing"]
# Host names hold no longer words: their parts have at most 63 characters.
LONGEST_WORD = 63
# What a seed term adds to its word count.
SEED_COUNT = 5
# Added to every word count, so that unseen words keep a small probability.
SMOOTHING = 0.1


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    part = F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)([^?#]*)", 1), F.regexp_extract(
        url, "^(?s:.*?)://([^/?#]*)([^?#]*)", 2)
    return F.coalesce(ascii_lower(part[0]), F.lit("")), F.coalesce(part[1], F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def segment(name: str, words: list[tuple[int, int, float]], unknown: float) -> list[str]:
    """``name`` cut into the likeliest of ``words`` (start, end, cost); a letter outside them costs ``unknown``.

    Returns the words only: letters left over from unknown names say nothing.
    """
    best, cut, ends = [0.0], [0], {}
    for start, end, cost in words:
        ends.setdefault(end, []).append((start, cost))
    for end in range(1, len(name) + 1):
        value, start = min([(best[end - 1] + unknown, end - 1), *((best[s] + cost, s) for s, cost in ends.get(end, []))])
        best.append(value)
        cut.append(start)
    out, end = [], len(name)
    while end:
        out.append(name[cut[end]:end])
        end = cut[end]
    return [w for w in out[::-1] if len(w) > 1]


def _segments(unknown: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["words"] = [segment(name, [(w["start"], w["end"], w["cost"]) for w in known], unknown)
                              for name, known in zip(frame["name"], frame["known"])]
            yield frame[["name", "words"]]
    return run


def _names(text: Column) -> Column:
    """The runs of letters in ``text``, lower-cased."""
    return F.regexp_extract_all(ascii_lower(text), F.lit("([a-z]+)"))


def word_costs(hosts: DataFrame, seed_terms: list[str]) -> DataFrame:
    """(word, cost): how unlikely each word is, from the ``host`` names of ``hosts``.

    A name counts once per longest part of a host.  Names within a single one are
    no words, as they may run several together; seed terms always are.
    """
    site = F.array_max(F.transform(F.split("host", "[.]"), lambda part: F.struct(F.length(part), part)))
    found = hosts.select(site.alias("site"), F.explode(F.array_distinct(_names(F.col("host")))).alias("word")).distinct()
    counts = found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(
        (F.col("n") > 1) & F.length("word").between(2, LONGEST_WORD))
    seeds = hosts.sparkSession.createDataFrame([(w, SEED_COUNT) for w in seed_terms], "word string, n long")
    counts = counts.unionByName(seeds).groupBy("word").agg(F.sum("n").alias("n"))
    # One row with the total joins all words.
    return counts.crossJoin(counts.agg(F.sum("n").alias("total"))).select("word", F.log(F.col("total") / F.col("n")).alias("cost"))


def segmented_names(names: DataFrame, costs: DataFrame) -> DataFrame:
    """(name, words) for the distinct ``name`` rows that hold a known word."""
    length = F.length("name")
    places = names.select("name", F.explode(F.sequence(F.lit(1), length)).alias("start")).select(
        "name", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), length - F.col("start") + 1))).alias("length"))
    places = places.where("length > 1").withColumn("word", F.expr("substring(name, start, length)"))
    known = places.join(costs, "word").groupBy("name").agg(F.collect_list(F.struct(
        (F.col("start") - 1).alias("start"), (F.col("start") + F.col("length") - 1).alias("end"), "cost")).alias("known"))
    # Dearer than any word.
    unknown = (costs.agg(F.max("cost")).first()[0] or 0.0) + 2.0
    return known.mapInPandas(_segments(unknown), "name string, words array<string>")


def word_odds(addresses: DataFrame) -> DataFrame:
    """(word, odds): log-odds of each word in blocked against other addresses (blocked, words).

    The empty word holds the odds of an address as such.
    """
    counts = addresses.select("blocked", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("blocked").alias("bad"), F.count_if(~F.col("blocked")).alias("good"))
    smooth = {c: F.col(c) + SMOOTHING for c in ("bad", "good")}
    totals = counts.agg(*[F.sum(v).alias(f"all_{c}") for c, v in smooth.items()])
    odds = F.log(smooth["bad"] / F.col("all_bad")) - F.log(smooth["good"] / F.col("all_good"))
    blocked, others = addresses.agg(F.count_if("blocked"), F.count_if(~F.col("blocked"))).first()
    prior = addresses.sparkSession.createDataFrame([("", math.log((blocked + 1) / (others + 1)))], "word string, odds double")
    # One row with the totals joins all words.
    return counts.crossJoin(totals).select("word", odds.alias("odds")).unionByName(prior)


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES, seed_terms: list[str] = SEED_TERMS) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row of ``pages`` (page_id, url).

    ``verdict`` is the longest matching rule's, or else "block" if the log-odds
    ``score`` is above 0.  All words of all addresses count, each distinct
    address once.  A NULL or malformed address has an empty host and path, no
    rule, and is allowed.  Equal rows are all returned; other columns are ignored.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    addresses = stage(parts.select("host", "path").distinct(), "addresses")
    names = stage(addresses.select("host", "path", F.explode(F.concat(
        F.transform(_names(F.col("host")), lambda n: F.struct(n.alias("name"), F.lit(True).alias("in_host"))),
        F.transform(_names(F.col("path")), lambda n: F.struct(n.alias("name"), F.lit(False).alias("in_host"))))).alias("n"))
        .select("host", "path", "n.*"), "address-names")
    costs = stage(word_costs(addresses.select("host").distinct(), seed_terms), "word-costs")
    segmented = stage(segmented_names(names.select("name").distinct(), costs), "segmented-names")

    seeded = F.arrays_overlap("words", F.array(*[F.lit(w) for w in seed_terms]))
    labelled = names.join(segmented, "name").groupBy("host", "path").agg(
        F.max(F.col("in_host") & seeded).alias("blocked"), F.flatten(F.collect_list("words")).alias("words"))
    odds = stage(word_odds(stage(labelled, "labelled-addresses")), "word-odds")
    prior = odds.where("word = ''").first()["odds"]
    by_name = segmented.select("name", F.explode("words").alias("word")).join(odds, "word").groupBy("name").agg(
        F.sum("odds").alias("odds"))
    scores = names.join(by_name, "name").groupBy("host", "path").agg(F.sum("odds").alias("odds"))

    rule = matching_rule(F.col("host"), F.col("path"), rules)
    given = F.create_map(*[F.lit(x) for item in rules.items() for x in item])
    scored = parts.join(scores, ["host", "path"], "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.when(F.col("odds").isNotNull(), F.col("odds") + prior).alias("score"))
    return scored.select("page_id", "host", "path", "rule", F.coalesce(
        F.try_element_at(given, F.col("rule")), F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score")


def url_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """The verdict for the address of every page."""
    return filter_urls(read_input(spark, input_dir, "pages").select("page_id", "url"))
