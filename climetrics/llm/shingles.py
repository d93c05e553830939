"""Hashes of words and word shingles, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PIECE_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """The finalizer of SplitMix64: spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


_CODES = _byte_codes()


def _inverse(x: int) -> int:
    """The number that gives 1 with the odd ``x``, modulo 2**64."""
    return pow(x, -1, 1 << 64)


@lru_cache(maxsize=2)
def _power_table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; usual lengths share one table."""
    return _power_table(base, max(2 * _PIECE_BYTES, 1 << n.bit_length()))[:n]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of each word in UTF-8 bytes; ASCII white space ends words.

    The hash is a polynomial over the word's bytes, taken from running sums,
    so that all words of a buffer are hashed in a few array operations.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    base = int(_BASE) | 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers(base, len(data)), out=sums[1:])
    back = _powers(_inverse(base), len(data))
    return starts, mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def text_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order; a null text has none."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    valid = texts.is_valid().to_numpy(zero_copy_only=False)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _PIECE_BYTES, "right")) - 1)
        # Texts lie back to back, so each is hashed with a space after it.
        piece = data[offsets[first] : offsets[last]]
        cuts = offsets[first : last + 1] - offsets[first]
        piece = np.insert(piece, cuts[1:], 32)
        starts, hashes = word_hashes(piece)
        bounds = np.searchsorted(starts, cuts + np.arange(len(cuts)))
        for k in range(last - first):
            yield hashes[bounds[k] : bounds[k + 1]] if valid[first + k] else hashes[:0]
        first = last


def shingle_bag(words: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words and how often each occurs.

    A text of fewer words is one shingle; a text without words has none.
    """
    if not len(words):
        return words, np.empty(0, np.int64)
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k : k + n]
    return np.unique(mix(total + np.uint64(size)), return_counts=True)
