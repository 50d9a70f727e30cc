"""Hashes of byte spans and words, computed for a whole text at once with numpy.

A text's bytes are summed under powers of an odd number, modulo 2^64. The hash
of any span is then a difference of two sums, whatever the span's length, and
equal spans have equal hashes wherever they stand.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

U64 = np.uint64
_RADIX = 0x9E3779B97F4A7C15
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.int64).astype(U64) * U64(2) + U64(1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        steps = np.full(size, base, U64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return series(_RADIX), series(pow(_RADIX, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all 64 bits."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(29))) * U64(0xA0761D6478BD642F)
    return x ^ (x >> U64(32))


class Spans:
    """Span hashes of one byte string."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(16, int(len(data)).bit_length())
        self._powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, U64)
        np.cumsum(_byte_values()[data] * self._powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def of_length(self, length: int) -> np.ndarray:
        """Hash of the span of ``length`` bytes at every position that has one."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * self._inverse[:n]) if n > 0 else np.zeros(0, U64)


def word_hashes(text: str) -> np.ndarray:
    """Hash of each word of a text: lower case, words parted by ASCII white space."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.zeros(0, U64)
    gap = np.concatenate(([True], _SPACES[data], [True]))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return Spans(data).of(edges[0::2], edges[1::2])


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of every run of ``width`` words; a shorter text is one run."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.zeros(n, U64)
    for i in range(width):
        total = total * U64(_RADIX) + words[i : i + n]
    return np.unique(mix(total))


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return x.view(np.int64)
