"""Hashed word shingles of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pandas.util import hash_array

from beaconflow.llm.slices import by_size

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPIN = np.uint64(0xD6E8FEB86659FD93)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _SPIN
    return h ^ (h >> np.uint64(29))


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same on every machine."""
    if not words:
        return np.empty(0, np.uint64)
    return hash_array(np.array(words, dtype=object), categorize=False)


def shingle_sets(texts: pd.Series, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are runs of anything but ASCII white space, with A-Z lower-cased
    (what ``bytes.lower`` and ``bytes.split`` do).  A text with fewer than
    ``width`` words is one shingle; null and blank texts give an empty set.
    """
    for part in by_size(texts):
        yield from _sets(part, width)


def _sets(texts: pd.Series, width: int) -> Iterator[np.ndarray]:
    words = [[] if t is None else t.encode("utf-8", "surrogatepass").lower().split() for t in texts]
    hashes = hash_words([w for ws in words for w in ws])
    n = len(hashes)
    rolled = np.full(max(n - width + 1, 0), width, np.uint64)
    for k in range(width):
        rolled = _mixed(rolled * _MIX + hashes[k : n - width + 1 + k])
    start = 0
    for ws in words:
        size = len(ws)
        if size >= width:
            yield np.unique(rolled[start : start + size - width + 1])
        elif size:
            short = np.full(1, size, np.uint64)
            for h in hashes[start : start + size]:
                short = _mixed(short * _MIX + h)
            yield short
        else:
            yield np.empty(0, np.uint64)
        start += size
