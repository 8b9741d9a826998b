"""Bounded slices of a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

SLICE_CHARS = 2_000_000


def by_size(texts: pd.Series) -> Iterator[pd.Series]:
    """Consecutive parts of ``texts`` of about ``SLICE_CHARS`` characters, one text at least.

    Word lists take many times the memory of their text, so a batch with
    thousands of long texts is not split into words all at once.
    """
    size = np.cumsum([len(t) if t is not None else 0 for t in texts])
    for _, rows in pd.Series(np.arange(len(texts))).groupby(size // SLICE_CHARS):
        yield texts.iloc[rows.to_numpy()]
