"""Words of a text as Spark columns and, inside Python tasks, as hashed NumPy arrays.

A word is a run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACES = " \t\n\x0b\f\r"
_GAP = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]+"

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL and for blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _GAP))


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def without_spaces(text: Column) -> Column:
    return F.translate(text, _SPACES, "")


class WordHashes(dict):
    """64-bit hashes of words (bytes), remembered up to ``limit`` of them."""

    def __init__(self, limit: int = 150_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of the words of ``text`` with A-Z lower-cased, in order."""
        found = (text or "").encode("utf-8", "surrogatepass").lower().split()
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def scramble(values: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values whose every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A text with fewer words has its whole sequence as its one shingle, a text
    without words has none.
    """
    count = len(hashes)
    if not count:
        return hashes
    width = min(width, count)
    runs = np.full(count - width + 1, width, np.uint64)
    for k in range(width):
        runs = runs * _ODD + hashes[k:count - width + 1 + k]
        runs ^= runs >> np.uint64(32)
    runs = scramble(runs)
    runs.sort()
    if len(runs) > 1:
        runs = runs[np.concatenate(([True], runs[1:] != runs[:-1]))]
    return runs
