"""Groups of documents whose word n-gram sets are nearly equal.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold.  The join is exact, and it never lists all pairs of a
group of copies:

1. *Candidates.*  Two linked sets differ in a bounded number d of shingles.
   Shingles are dealt by hash into more than d parts, so at least one part is
   equal in both.  Each set sends one hash per part to a shuffle, where equal
   hashes link their documents to the first of them.  The number of parts depends on the
   size band of the larger set; a set close to the next band sends parts for
   that as well.
2. *Tiles.*  Linked documents form candidate groups, cut into blocks by size
   band and hash.  Every two blocks whose sizes are compatible meet in a tile of
   bounded size.  Tiles hold a hashed bitmap per set instead of its text.  The
   bits in which two bitmaps differ bound the overlap from above, and groups
   shrink to what these bounds still connect.
3. *Verification.*  The texts of the remaining groups meet in tiles of the same
   kind, where the sorted shingle arrays are intersected.

A set that a tile has already connected is not compared again, so a tile of n
copies takes about n comparisons and returns fewer than n links.  Sets that are
fully equal are represented by one document.  Connected components over the
links give the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.shingles import mix, shingle_set
from cadenza.operators.components import connected_components
from cadenza.operators.keys import stage
from cadenza.sources.tables import read_input

BAND_RATIO = 1.4


def band_of(size: int) -> int:
    """The size band of a set; bands grow by ``BAND_RATIO``."""
    band = int(math.log(size) / math.log(BAND_RATIO))
    while band_start(band + 1) <= size:
        band += 1
    while band_start(band) > size:
        band -= 1
    return band


def band_start(band: int) -> int:
    """The smallest size in ``band``."""
    return math.ceil(BAND_RATIO ** band)


@lru_cache(maxsize=None)
def parts_of_band(band: int, percent: int) -> tuple[int, int]:
    """(parts, d) for pairs whose larger set is in ``band``: linked sets differ in at most d shingles.

    A few parts more than d + 1 make up for parts that hold no shingle.
    """
    largest = band_start(band + 1) - 1
    d = (100 - percent) * 2 * largest // (100 + percent)
    parts = d + 1
    while parts - d < 1.3 * parts * math.exp(-band_start(band) / parts):
        parts += 1
    return parts, d


def part_hashes(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of one ascending shingle set, for its own band and the next one if in reach.

    Of two linked sets at least parts - d parts are equal.  If a set has fewer
    empty parts than that, one of the equal parts is not empty and the empty
    ones need no hash.  Otherwise they are sent too.
    """
    size = len(shingles)
    bands = [band_of(size)]
    if band_start(bands[0] + 1) * percent <= size * 100:
        bands.append(bands[0] + 1)
    out = []
    for band in bands:
        parts, d = parts_of_band(band, percent)
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        label = mix(np.uint64(band * 1_000_003) + part[starts])
        out.append(mix(np.add.reduceat(mix(shingles), starts) + label))
        if parts - len(starts) >= parts - d:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part[starts])
            out.append(mix(mix(np.uint64(band * 1_000_003) + empty) + np.uint64(1)))
    return np.concatenate(out)


def _summaries(n: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingle_set(text, n) for text in frame["text"]]
            prints = [(int(s.sum(dtype=np.uint64)), int(mix(s).sum(dtype=np.uint64))) for s in sets]
            prints = np.array(prints, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in sets],
                                "print_a": prints[:, 0], "print_b": prints[:, 1],
                                "bitmap": [bitmap(s).tobytes() for s in sets]})
    return run


def _part_rows(n: int, percent: int):
    """Rows (part, doc, other) per batch: documents of the batch with an equal part are linked to
    the first of them here, and only that one represents the batch in the shuffle."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hashes, ids = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for doc, text in zip(frame["doc_id"], frame["text"]):
                shingles = shingle_set(text, n)
                if len(shingles):
                    hashes.append(part_hashes(shingles, percent))
                    ids.append(np.full(len(hashes[-1]), doc, np.int64))
            part, doc = np.concatenate(hashes), np.concatenate(ids)
            order = np.lexsort((doc, part))
            part, doc = part[order], doc[order]
            starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))[:len(part)]
            first = np.repeat(doc[starts], np.diff(np.append(starts, len(part))))
            yield pd.DataFrame({"part": part[starts].view(np.int64), "doc": doc[starts], "other": doc[starts]})
            inside = np.unique(np.stack((first, doc))[:, first != doc], axis=1)
            # Links inside the batch need no partner, so their key is their own.
            yield pd.DataFrame({"part": mix(inside[1].astype(np.uint64)).view(np.int64), "doc": inside[1],
                                "other": inside[0]})
    return run


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """A bit for each hash value modulo the length, toggled once per shingle; at least two bits a shingle."""
    length = max(64, 1 << (2 * max(1, len(shingles)) - 1).bit_length())
    bits = np.bincount((shingles & np.uint64(length - 1)).astype(np.int64), minlength=length) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").view(np.uint64)


def fold(bits: np.ndarray, words: int) -> np.ndarray:
    """The bitmap that the same set has at the shorter length of ``words`` 64-bit words."""
    return np.bitwise_xor.reduce(bits.reshape(-1, words), axis=0)


def tile_components(bitmaps: list[np.ndarray], sizes: np.ndarray, sides: np.ndarray, percent: int,
                   sets: list[np.ndarray] | None = None) -> np.ndarray:
    """For each set of a tile, a number shared by all sets linked with it, directly or through others.

    Without ``sets`` two sets count as linked when their bitmaps allow it.
    ``sides`` marks the two blocks of a tile; only sets of different blocks are
    compared, or all if there is one block.  The search works outwards from one
    set at a time, comparing it with the sets not yet reached.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, sides = sizes[order].astype(np.int64), sides[order]
    words = min(len(b) for b in bitmaps)
    bits = np.stack([fold(bitmaps[i], words) for i in order])
    two_blocks = len(np.unique(sides)) > 1
    low = np.searchsorted(sizes * 100, sizes * percent)
    high = np.searchsorted(sizes * percent, sizes * 100, side="right")
    waiting = np.ones(len(sizes), bool)
    component = np.zeros(len(sizes), np.int64)
    for start in range(len(sizes)):
        if not waiting[start]:
            continue
        waiting[start] = False
        reached = [start]
        while reached:
            i = reached.pop()
            component[order[i]] = start
            near = waiting[low[i]:high[i]]
            if two_blocks:
                near = near & (sides[low[i]:high[i]] != sides[i])
            j = low[i] + np.flatnonzero(near)
            if not len(j):
                continue
            # Differing bits are at most the shingles that only one of the sets has.
            differing = np.bitwise_count(bits[j] ^ bits[i]).sum(axis=1, dtype=np.int64)
            overlap = (sizes[j] + sizes[i] - differing) // 2
            j = j[overlap * (100 + percent) >= percent * (sizes[j] + sizes[i])]
            if sets is not None:
                mine = sets[order[i]]
                shared = np.array([len(np.intersect1d(mine, sets[order[k]], assume_unique=True)) for k in j], np.int64)
                j = j[100 * shared >= percent * (sizes[i] + sizes[j] - shared)]
            waiting[j] = False
            reached += j.tolist()
    return component


def _stars(docs: pd.Series, component: np.ndarray) -> pd.DataFrame:
    """A link from each document to the smallest one of its component."""
    smallest = docs.groupby(component).transform("min")
    return pd.DataFrame({"a": smallest, "b": docs})[smallest != docs]


def _compare_bitmaps(percent: int):
    def run(tile: pd.DataFrame) -> pd.DataFrame:
        bitmaps = [np.frombuffer(b, np.uint64) for b in tile["bitmap"]]
        return _stars(tile["doc_id"], tile_components(
            bitmaps, tile["n_shingles"].to_numpy(), tile["side"].to_numpy(), percent))
    return run


def _compare_texts(n: int, percent: int):
    def run(tile: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(text, n) for text in tile["text"]]
        sizes = np.array([len(s) for s in sets])
        return _stars(tile["doc_id"], tile_components(
            [bitmap(s) for s in sets], sizes, tile["side"].to_numpy(), percent, sets))
    return run


def _tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """``members`` (doc_id, grp, n_shingles, ...) with ``tile`` and ``side``, once per tile they belong to.

    A group is cut by size band, then by hash into blocks of about
    ``block_shingles`` shingles.  Blocks of equal or neighbouring bands meet
    pairwise.
    """
    sized = members.withColumn("band", F.floor(
        F.log("n_shingles") / F.lit(math.log(BAND_RATIO)) + F.lit(1e-9)).cast("int"))
    cells = stage(sized.groupBy("grp", "band").agg(
        F.ceil(F.sum("n_shingles") / F.lit(block_shingles)).cast("int").alias("blocks"),
        F.count(F.lit(1)).alias("sets")), "cells")
    blocks = cells.select("grp", "band", "sets", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    left = blocks.select("grp", F.struct("band", "block").alias("a"), F.col("sets").alias("sets_a"))
    right = blocks.select("grp", F.struct("band", "block").alias("b"))
    tiles = left.join(right, "grp").where(
        "(a.band = b.band AND a.block <= b.block AND sets_a > 1) OR a.band + 1 = b.band")
    ends = F.when(F.expr("a = b"), F.array("a")).otherwise(F.array("a", "b"))
    ends = (tiles.select("grp", F.xxhash64("grp", "a", "b").alias("tile"), F.posexplode(ends).alias("side", "end"))
            .select("grp", "tile", "side", "end.*"))
    placed = sized.join(cells.drop("sets"), ["grp", "band"]).withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    return placed.join(ends, ["grp", "band", "block"]).drop("grp", "band", "block", "blocks")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, block_shingles: int = 250_000) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Documents are linked when ``100 * intersection >= percent * union`` of
    their sets of ``n``-word shingles; a text of fewer words is one shingle.
    ``component_id`` is the smallest ``doc_id`` reachable by links.  ``percent`` is
    from 72 to 100: further apart, linked sets would not lie in neighbouring size bands.

    A document without words is linked with nothing.  A row without ``doc_id``
    gets a NULL component.  Rows with equal ``doc_id`` are one document, linked
    if any of its texts is.  Other columns are ignored; an empty table gives an
    empty result.
    """
    if not 100 <= percent * BAND_RATIO <= 100 * BAND_RATIO:
        raise ValueError(f"percent must be from 72 to 100, not {percent}")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sizes = stage(rows.mapInPandas(
        _summaries(n), "doc_id long, n_shingles long, print_a long, print_b long, bitmap binary"), "sizes")
    known = rows.where("doc_id IS NOT NULL")

    parts = known.mapInPandas(_part_rows(n, percent), "part long, doc long, other long")
    # Batches come down to one row per part, so a part that very many documents share stays small here.
    lowest = F.min("doc").over(Window.partitionBy("part"))
    candidates = parts.select("doc", F.when(F.col("other") == F.col("doc"), lowest).otherwise(F.col("other")).alias("other"))
    groups = connected_components(candidates.where("doc <> other"), "doc", "other")

    # Fully equal sets: the smallest document stands for all.
    same = ["n_shingles", "print_a", "print_b"]
    filled = sizes.where("doc_id IS NOT NULL AND n_shingles > 0")
    first = stage(filled.groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.first("bitmap").alias("bitmap")), "first")
    copies = filled.drop("bitmap").join(first.withColumnRenamed("doc_id", "first"), same).where(
        "doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    def grouped(components: DataFrame) -> DataFrame:
        return first.select("doc_id", "n_shingles", "bitmap").join(
            components.select(F.col("node").alias("doc_id"), F.col("component").alias("grp")), "doc_id")

    # A bitmap takes about a sixteenth of its shingles' bytes, so blocks can hold more of them.
    maybe = _tiles(grouped(groups), 16 * block_shingles).groupBy("tile").applyInPandas(
        _compare_bitmaps(percent), "a long, b long")
    tiles = stage(_tiles(grouped(connected_components(maybe)).drop("bitmap"), block_shingles).drop("n_shingles"), "tiles")
    links = known.join(tiles, "doc_id").groupBy("tile").applyInPandas(_compare_texts(n, percent), "a long, b long")
    found = connected_components(links.unionByName(copies)).withColumnRenamed("node", "doc_id")
    return sizes.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_copy_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = read_input(spark, input_dir, "documents").select("doc_id", "text")
    return similar_documents(docs, n=3, percent=90)
