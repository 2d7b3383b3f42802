"""Hashed word n-gram sets of documents, with numpy, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd

_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash per word; words are runs without ASCII white space, A-Z lower-cased."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=len(words) > 500)


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words in order; all words as one run if there are fewer."""
    if len(words) == 0:
        return words
    n = min(n, len(words))
    count = len(words) - n + 1
    total = np.full(count, n, np.uint64)
    for i in range(n):
        total = mix(total * _ODD[0] + words[i:i + count])
    return total


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """The distinct shingle hashes of ``text``, ascending."""
    return np.unique(shingle_hashes(word_hashes(text), n))


# Maps ASCII characters other than letters and digits to spaces, and A-Z to a-z.
_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(128)).lower() + bytes(range(128, 256))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def plain_word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash per word of ``plain_words``: a sum over its letters, each mixed with its place."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").translate(_PLAIN), np.uint8)
    inside = data != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return np.empty(0, np.uint64)
    lengths = edges[1::2] - edges[::2]
    starts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    letters = mix((place.astype(np.uint64) << np.uint64(8) | data[inside]) + _ODD[0])
    return mix(np.add.reduceat(letters, starts))
