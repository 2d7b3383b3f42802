"""Finding license notices inside documents.

A notice matches a stretch of text that contains at least a given share of its
distinct words.  The join is exact.  Notice words are ordered by how often they
occur in the whole corpus, rarest first.  A stretch can only reach the threshold
if it holds one of the first ``size - needed + 1`` of them, so only the
surroundings of those rare words are examined (prefix filter).  A stretch with
fewer words than needed is skipped (length filter), and so is a rare word after
which too few words remain in the order (positional filter).

Documents are read in place, twice: for the frequencies, and for the matches.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.shingles import plain_words
from cadenza.sources.tables import read_input

# Phrases that name a license outright.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# Usual wordings of license notices.
NOTICES = {
    "mit": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "apache-2": ["Licensed under the Apache License, Version 2.0."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "gpl-3": ["This work is licensed under the GNU General Public License, version 3."],
    "bsd-3": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
}
RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, "
          "blocks array<struct<label:string,first_word:long,last_word:long,share:double>>")


def _word_counts(words: frozenset[bytes]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for frame in frames:
            for text in frame["text"]:
                found = plain_words(text)
                counts.update(w for w in words.intersection(found) for _ in range(found.count(w)))
        yield pd.DataFrame([(w.decode(), n) for w, n in counts.items()], columns=["word", "n"])
    return run


def phrase_places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Every start of ``phrase`` in ``words``."""
    out, at = [], -1
    while True:
        try:
            at = words.index(phrase[0], at + 1)
        except ValueError:
            return out
        if words[at:at + len(phrase)] == phrase:
            out.append(at)


def matching_stretches(words: list[bytes], notice: list[bytes], threshold: float) -> list[tuple[int, int, float]]:
    """(first word, last word, share) of every stretch of ``words`` that holds enough of ``notice``.

    ``notice`` has distinct words, rarest first.  A stretch has at most half as
    many words again as the notice.  Stretches do not overlap; one that can be
    extended to hold more of the notice is.
    """
    size, needed = len(notice), math.ceil(threshold * len(notice))
    length, members = size + size // 2, set(notice)
    if len(words) < needed:
        return []
    rare = sorted(at for word in notice[:size - needed + 1] for at in phrase_places(words, [word]))
    found: list[tuple[int, int, int]] = []
    last: dict[bytes, int] = {}
    scanned, completed = 0, 0
    for at in rare:
        for end in range(max(scanned, at - length + 1), min(len(words), at + length)):
            if words[end] not in members:
                continue
            last[words[end]] = end
            inside = [place for place in last.values() if place > end - length]
            if len(inside) < needed:
                continue
            before = [stretch[1] for stretch in found[-2:]]
            later = [place for place in inside if not before or place > before[-1]]
            if len(later) >= needed:
                found.append((min(later), end, len(later)))
                completed = end
                continue
            # A longer stretch still covers the word that completed the first match, and leaves the one before alone.
            longer = [place for place in inside if len(before) < 2 or place > before[0]]
            if len(longer) > found[-1][2] and min(longer) <= completed:
                found[-1] = (min(longer), end, len(longer))
        scanned = max(scanned, at + length)
    return [(first, end, count / size) for first, end, count in found]


def _scan(phrases: list[tuple[list[bytes], str]], notices: list[tuple[list[bytes], str]], threshold: float):
    def one(text: str | None) -> tuple:
        words = plain_words(text)
        present = set(words)
        places, base, blocks = [], set(), []
        for phrase, label in phrases:
            if present.issuperset(phrase) and (found := phrase_places(words, phrase)):
                places += found
                base.add(label)
        for notice, label in notices:
            if len(present.intersection(notice)) >= threshold * len(notice):
                blocks += [{"label": label, "first_word": first, "last_word": last, "share": share}
                           for first, last, share in matching_stretches(words, notice, threshold)]
        labels = base.union(block["label"] for block in blocks)
        score = 1.0 if base else max((block["share"] for block in blocks), default=0.0)
        return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
                ",".join(sorted(labels)), score, blocks)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RESULT.split(", ")]
        for frame in frames:
            out = pd.DataFrame([(None, *one(text)) for text in frame["text"]], columns=names)
            out["doc_id"] = frame["doc_id"].astype("Int64").to_numpy()
            yield out.astype({"doc_id": "Int64", "first_word": "Int64", "last_word": "Int64"})
    return run


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, list[str]] = NOTICES,
                  threshold: float = 0.9) -> DataFrame:
    """License phrases and notices in the whole text of each row of ``docs``.

    Words are lower-cased runs of letters and digits.  ``n_base`` counts the
    places of ``phrases``; ``first_word`` and ``last_word`` are the smallest and
    largest of them.  ``labels`` adds the licenses whose notices are contained
    to at least ``threshold``, and ``blocks`` has every stretch that contains
    one, notice by notice, so wordings of one license may overlap.  ``score`` is the largest containment, 1 for a
    phrase and 0 for none.  A NULL or empty text has no words and empty labels.
    Every row gives one row, with a NULL ``doc_id`` if it has none.
    """
    tokens = [(list(dict.fromkeys(plain_words(text))), label) for label, texts in notices.items() for text in texts]
    vocabulary = frozenset(word for words, _ in tokens for word in words)
    counts = docs.select("text").mapInPandas(_word_counts(vocabulary), "word string, n long")
    # As many rows as the notices have distinct words.
    often = {r["word"].encode(): r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    ordered = [(sorted(words, key=lambda w: (often.get(w, 0), w)), label) for words, label in tokens]
    return docs.select("doc_id", "text").mapInPandas(
        _scan([(plain_words(p), label) for p, label in phrases.items()], ordered, threshold), RESULT)


def license_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """License phrases, notices and labels of every document."""
    return scan_licenses(read_input(spark, input_dir, "documents"))
