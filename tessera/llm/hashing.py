"""Hashes of words and word runs, worked out for whole texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_random = np.random.default_rng(20240229)
BYTE_CODES = _random.integers(0, 1 << 63, 256, np.uint64)
RADIX = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
CHUNK = 1 << 16


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of RADIX and of its inverse modulo 2**64."""
    up, down = np.full(size, RADIX, np.uint64), np.full(size, pow(RADIX, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _spans(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    size = 1 << max(16, int(len(text)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(BYTE_CODES[text] * up[: len(text)], out=sums[1:])
    codes = (sums[ends] - sums[starts]) * down[starts]
    codes ^= codes >> np.uint64(32)
    codes *= MIX
    return codes ^ codes >> np.uint64(32)


def spans_hashed(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end, equal for equal bytes wherever they stand.

    Starts and ends ascend. A long text is worked through in parts, so memory stays bounded.
    """
    parts = [
        _spans(text[starts[k] : ends[min(k + CHUNK, len(starts)) - 1]], starts[k : k + CHUNK] - starts[k],
               ends[k : k + CHUNK] - starts[k])
        for k in range(0, len(starts), CHUNK)
    ]
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def word_places(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word, words being parted by ASCII white space."""
    gap = SPACE[np.frombuffer(raw, np.uint8)]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gap, [True]])))
    return edges[::2], edges[1::2]


def runs_hashed(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    codes = words[:n].copy()
    for k in range(1, length):
        codes *= np.uint64(RADIX)
        codes += words[k : k + n]
    return codes
