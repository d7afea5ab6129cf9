"""Hashing the words of many texts at once, for use inside Spark tasks.

Words are the runs without ASCII white space, with A-Z lower-cased.  Hashes
are 64-bit and the same on every machine.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly: each input bit reaches all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: Byte table that lower-cases A-Z and turns ASCII punctuation into spaces.
NO_PUNCTUATION = bytes(
    32 if chr(b) in string.punctuation else b + 32 if 65 <= b <= 90 else b for b in range(256)
)


def word_hashes(texts: list[str | None], table: bytes | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of ``texts``, and where each text's begin (one more bound at the end).

    ``table`` translates the bytes first, in place of lower-casing.
    """
    words: list[bytes] = []
    bounds = [0]
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        words += (data.translate(table) if table else data.lower()).split()
        bounds.append(len(words))
    if not words:
        return np.zeros(0, np.uint64), np.array(bounds)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False), np.array(bounds)


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Each text's sorted distinct ``size``-word shingles as 64-bit hashes.

    A text of fewer words, but at least one, has its whole word sequence as its
    only shingle; a text without words has none.
    """
    hashes, bounds = word_hashes(texts)
    count = max(0, len(hashes) - size + 1)
    rolled = np.zeros(count, np.uint64)
    for i in range(size):
        rolled = mix(rolled * _ODD + hashes[i : i + count])
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= size:
            sets.append(np.unique(rolled[start : end - size + 1]))
        elif end > start:
            whole = np.full(1, end - start, np.uint64)
            for h in hashes[start:end]:
                whole = mix(whole * _ODD + h)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
