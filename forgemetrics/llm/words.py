"""Words of UTF-8 text as arrays: where they are, and a 64-bit key for each.

Everything here works on whole blocks of text with numpy, so that a task
spends its time in a few vector operations and not in a loop over words.
"""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Lower-cases A-Z and leaves every other byte, so UTF-8 stays valid.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

_BASE = 0x9E3779B97F4A7C15
_SLICE = 1 << 20


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each run of bytes other than space and tab to carriage return."""
    inside = np.zeros(len(text) + 2, bool)
    inside[1:-1] = ~SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if size in _POWERS:
        return _POWERS[size]
    up, down = (np.full(size, x, np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    _POWERS.clear()
    _POWERS[size] = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return _POWERS[size]


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys, so that any of them can choose a bucket."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def span_keys(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key of the bytes of each span; spans are in order and don't overlap.

    Prefix sums of a polynomial hash give every span's key by one subtraction.
    They are taken over about a megabyte at a time to bound memory.
    """
    data, keys, at = np.frombuffer(text, np.uint8), np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _SLICE, "right")))
        low, high = int(starts[at]), int(ends[to - 1])
        up, down = powers(1 << max(20, (high - low).bit_length()))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high] + np.uint64(1)) * up[:high - low], out=sums[1:])
        first, last = starts[at:to] - low, ends[at:to] - low
        keys[at:to] = (sums[last] - sums[first]) * down[first]
        at = to
    return mixed(keys)


def window_keys(keys: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit key of every window of ``size`` consecutive words, by its first word."""
    count = max(0, len(keys) - size + 1)
    windows = keys[:count].copy()
    for shift in range(1, size):
        windows *= np.uint64(0xD6E8FEB86659FD93)
        windows += keys[shift:shift + count]
    return mixed(windows)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that have these starts and sizes, one range after the other."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
