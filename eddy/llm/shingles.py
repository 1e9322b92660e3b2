"""Word shingles and MinHash values of many texts at once, as numpy arrays."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

from eddy.llm.words import WORD_PATTERN

SHINGLE_WORDS = 5
# Words of texts that are hashed together; a longer text is hashed alone.
CHUNK_WORDS = 200_000

_words = re.compile(WORD_PATTERN).findall
_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd; its bits are those of the golden ratio


def hash_shingles(texts: Iterable[str | None], width: int = SHINGLE_WORDS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingle hashes of consecutive texts in chunks: ``(hashes, starts)``, with one more start at the end.

    A text of fewer than ``width`` words has one shingle of all of them, a
    text without words (or null) has none. Hashes may repeat within a text.
    """
    words: list[str] = []
    ends: list[int] = []
    for text in texts:
        words += _words(text) if text else ()
        ends.append(len(words))
        if len(words) >= CHUNK_WORDS:
            yield _shingles(words, np.array([0, *ends]), width)
            words, ends = [], []
    if ends:
        yield _shingles(words, np.array([0, *ends]), width)


def _shingles(words: list[str], bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(bounds)
    hashed = pd.util.hash_array(np.array(words, object), categorize=True) if words else np.zeros(0, np.uint64)
    padded = np.concatenate((hashed, np.zeros(width, np.uint64)))
    rolled = np.full(len(hashed), width, np.uint64)
    left = np.repeat(bounds[1:], sizes) - np.arange(len(hashed))  # words from each one to its text's end
    for i in range(width):
        word = np.where(left > i, padded[i:i + len(hashed)], np.uint64(i))
        rolled = (rolled ^ (rolled >> np.uint64(29))) * _MIX + word
    rolled = (rolled ^ (rolled >> np.uint64(32))) * _MIX
    begins = (left >= width) | (np.arange(len(hashed)) == np.repeat(bounds[:-1], sizes))
    return rolled[begins], np.concatenate(([0], np.cumsum(np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0))))


def minhash(hashes: np.ndarray, starts: np.ndarray, n_values: int) -> np.ndarray:
    """MinHash values (text, value) of the shingles between ``starts``; texts without shingles get the largest value."""
    out = np.full((len(starts) - 1, n_values), np.iinfo(np.uint32).max, np.uint32)
    filled = np.flatnonzero(np.diff(starts))
    if len(filled):
        low = (hashes ^ (hashes >> np.uint64(32))).astype(np.uint32)
        draws = np.random.default_rng(5).integers(0, 2**32, (n_values, 2), np.uint32)
        values = np.empty_like(low)
        for i, (factor, shift) in enumerate(draws):
            np.multiply(low, factor | np.uint32(1), out=values)
            np.bitwise_xor(values, shift, out=values)
            out[filled, i] = np.minimum.reduceat(values, starts[:-1][filled])
    return out
