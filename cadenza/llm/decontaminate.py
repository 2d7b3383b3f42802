"""Finding benchmark passages in training documents, edited copies included.

Seeds join the two sides: triples of neighbouring words, with at most one word
skipped.  So a copy is still found where words were replaced, added or left out
every few places.  Triples that are far more frequent in the documents than the
rest of their test item would lead to many places in vain, so only the rare ones
become seeds.  Places that share too few words with the item to reach the wanted
score are dropped at once.  For the others, Smith-Waterman alignment of the words
gives the score.

The documents are read in place and never shuffled.  Test items travel to the
tasks in blocks of bounded size, with two passes over the documents per block:
one counts triples, one aligns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.shingles import mix, plain_word_hashes, shingle_hashes
from cadenza.sources.tables import read_input

RESULT = "doc_id long, item_id long, score double, first_word long, last_word long"
# Which words after the first one make up a triple.
STEPS = ((1, 2), (1, 3), (2, 3))
# Average bytes of a word and the space after it, to size the blocks of test items.
WORD_BYTES = 6


def alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of two word sequences and where it ends in ``passage``.

    A match counts 1; a replaced, added or missing word counts -1.
    """
    at = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, -1
    for word in item:
        step = np.maximum(row - 1, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, 1, -1))
        # Words added in the passage: a value carries on to the right, less 1 per word.
        row = np.maximum.accumulate(step + at) - at
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax()) - 1
    return best, end


def triples(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, hash) of all triples; a text of one or two words has one hash for all of it."""
    if len(words) < 3:
        return np.zeros(min(1, len(words)), np.int64), shingle_hashes(words, 3)
    first = mix(words)
    places, hashes = [], []
    for second, third in STEPS:
        count = max(0, len(words) - third)
        pair = mix(first[:count] + words[second:second + count])
        places.append(np.arange(count))
        hashes.append(mix(pair + words[third:third + count]))
    return np.concatenate(places), np.concatenate(hashes)


class SeedIndex:
    """Sorted hashes with a small table in front, which tells most absent hashes at once."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.mask = np.uint64((1 << max(16, 4 + len(hashes).bit_length())) - 1)
        self.table = np.zeros(int(self.mask) + 1, bool)
        self.table[hashes & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place, low, high): which of ``hashes`` occur, and where in the index."""
        at = np.flatnonzero(self.table[hashes & self.mask])
        low, high = (np.searchsorted(self.hashes, hashes[at], side=side) for side in ("left", "right"))
        found = high > low
        return at[found], low[found], high[found]


def _document_counts(known: np.ndarray):
    """(place, docs): how many documents of a batch hold each of the ``known`` hashes."""
    index = SeedIndex(known)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(known), np.int64)
        for frame in frames:
            for text in frame["text"]:
                _, low, _ = index.find(triples(plain_word_hashes(text))[1])
                total[np.unique(low)] += 1
        place = np.flatnonzero(total)
        yield pd.DataFrame({"place": place, "docs": total[place]})
    return run


def rare_seeds(docs: DataFrame, words: list[np.ndarray], frequent: float) -> pd.DataFrame:
    """(hash, item, place) sorted by hash, for the triples of each item that are rare in ``docs``.

    A triple is left out if it is in more than the share ``frequent`` of all documents and also four
    times as frequent as most of its item's triples.  So a passage that very many
    documents copy keeps its seeds.
    """
    found = [triples(w) for w in words]
    seeds = pd.DataFrame({"hash": np.concatenate([h for _, h in found]), "place": np.concatenate([p for p, _ in found]),
                          "item": np.repeat(np.arange(len(words)), [len(h) for _, h in found])}).sort_values("hash", kind="stable")
    known, inverse = np.unique(seeds["hash"].to_numpy(), return_inverse=True)
    counts = docs.select("text").mapInPandas(_document_counts(known), "place long, docs long").groupBy("place").agg(
        F.sum("docs").alias("docs")).toPandas()
    per_hash = np.zeros(len(known), np.int64)
    per_hash[counts["place"].to_numpy()] = counts["docs"]
    seeds["docs"] = per_hash[inverse]
    usual = seeds.groupby("item")["docs"].transform("quantile", 0.7)
    return seeds[seeds["docs"] <= np.maximum(4 * usual, frequent * docs.count())]


def _matches(seeds: pd.DataFrame, ids: list[int], items: list[np.ndarray], min_score: float):
    index, owner, place = SeedIndex(seeds["hash"].to_numpy()), seeds["item"].to_numpy(), seeds["place"].to_numpy()

    def passages(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, start, end) of the places in a document where an item may reach ``min_score``."""
        at, found = triples(words)
        hits, low, high = index.find(found)
        if not len(hits):
            return
        count = high - low
        seed = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        # Where the item would start if this seed is in its place.
        start, item = np.repeat(at[hits], count) - place[seed], owner[seed]
        order = np.lexsort((start, item))
        start, item = start[order], item[order]
        begin = 0
        for end in range(1, len(start) + 1):
            query = items[int(item[begin])]
            # Each added word costs 1, so a passage with the wanted score has no more of them.
            slack = int((1 - min_score) * len(query)) + 1
            if end < len(start) and item[end] == item[begin] and start[end] - start[end - 1] <= slack:
                continue
            first, last = max(0, int(start[begin]) - slack), int(start[end - 1]) + len(query) + slack
            # The score is at most the number of the item's words that occur here.
            if np.isin(query, words[first:last]).sum() >= min_score * len(query):
                yield int(item[begin]), first, last
            begin = end

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc, text in zip(frame["doc_id"], frame["text"]):
                words, best = plain_word_hashes(text), {}
                for item, start, end in passages(words):
                    query = items[item]
                    score, last = alignment(query, words[start:end])
                    share = score / len(query)
                    if share >= min_score and share > best.get(ids[item], (0,))[0]:
                        back = words[start:start + last + 1][::-1]
                        first = start + last - alignment(query[::-1], back)[1]
                        best[ids[item]] = (share, first, start + last)
                out += [(doc, item, *found) for item, found in best.items()]
            yield pd.DataFrame(out, columns=["doc_id", "item_id", "score", "first_word", "last_word"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.4, frequent: float = 0.01,
               block_words: int = 1_000_000) -> DataFrame:
    """(doc_id, item_id, score, first_word, last_word): test items found in ``docs``.

    ``score`` is the alignment score over the item's length, 1 for a full copy;
    results have at least ``min_score``.  A copy is found if three words of the
    item follow each other in it, where one word may have been replaced, added or
    left out between them.  ``frequent`` is explained at ``rare_seeds``.  Items are
    sent to tasks in blocks of about ``block_words`` words.

    Words are lower-cased runs of letters and digits, so case and punctuation
    do not matter.  Items and documents without words match nothing, as do rows
    with a NULL id.  An item of one or two words is found only in documents of
    just these words.  All texts of one ``item_id`` are searched for, and the best
    one is reported.  Items with equal texts are all reported.  Equal document rows
    give equal result rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("bigint").alias("item_id"), "text").dropDuplicates()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // (WORD_BYTES * block_words)) or 1
    found = []
    for block in range(blocks):
        # All texts of an item are in one block, of about block_words words whatever the size of the benchmark.
        texts = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas()
        words = [(int(i), w) for i, t in zip(texts["item_id"], texts["text"]) if len(w := plain_word_hashes(t))]
        if words:
            ids, hashes = [i for i, _ in words], [w for _, w in words]
            found.append(docs.mapInPandas(_matches(rare_seeds(docs, hashes, frequent), ids, hashes, min_score), RESULT))
    if not found:
        return spark.createDataFrame([], RESULT)
    return reduce(DataFrame.unionByName, found)


def benchmark_leak_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document with a passage of the benchmark, with the item, the score and the place."""
    docs = read_input(spark, input_dir, "documents")
    return find_leaks(docs, read_input(spark, input_dir, "benchmark"))
