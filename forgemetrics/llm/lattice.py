"""Probability of a word under a unigram model of subword pieces.

A word can be cut into pieces in many ways. Its probability is the sum over
all of them, which a forward recursion over the word's bytes gives in log
space. Words of equal length are scored together, as one array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from forgemetrics.llm.words import mixed, powers

#: Words scored at once, divided by their length.
_CELLS = 200_000
#: The pieces of longer words are looked up twice rather than kept, as they take many times the word's memory.
_KEPT = 10_000


class Lattice:
    """Pieces, as bytes, and their log probabilities."""

    def __init__(self, pieces: list[bytes], logs: np.ndarray):
        self.logs = np.append(logs, -np.inf)  # the last stands for "no such piece"
        self.longest = max(map(len, pieces))
        keys = np.concatenate([self._keys(np.frombuffer(p, np.uint8)[None], 0, [len(p)])[:, 0] for p in pieces])
        order = np.argsort(keys)
        self.keys, self.numbers = keys[order], order

    def _keys(self, text: np.ndarray, start: int, ends) -> np.ndarray:
        """Keys of the bytes from ``start`` to each of ``ends``, for every row."""
        up, _ = powers(1 << 20)
        sums = np.cumsum((text[:, start:max(ends)] + np.uint64(1)) * up[:max(ends) - start], axis=1, dtype=np.uint64)
        return mixed(sums[:, np.asarray(ends) - start - 1])

    def _edges(self, text: np.ndarray, start: int) -> np.ndarray:
        """Number of the piece from ``start`` to each later byte, for every row."""
        keys = self._keys(text, start, range(start + 1, min(text.shape[1], start + self.longest) + 1))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.numbers[at], len(self.keys))

    def _groups(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and bytes of words of one length, a bounded number at a time."""
        sizes = np.array([len(w) for w in words])
        order = np.argsort(sizes, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if len(words) else ():
            size = int(sizes[same[0]])
            step = max(1, _CELLS // size)
            for part in (same[i:i + step] for i in range(0, len(same), step)):
                text = b"".join([words[i] for i in part])
                yield part, np.frombuffer(text, np.uint8).reshape(len(part), size)

    def _forward(self, text: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Log probability of every beginning of the words, and if kept the pieces from every byte."""
        total = np.full((text.shape[1] + 1, len(text)), -np.inf)
        total[0], edges = 0, []
        for start in range(text.shape[1]):
            pieces = self._edges(text, start).T
            if keep:
                edges.append(pieces)
            to = total[start + 1:start + 1 + len(pieces)]
            np.logaddexp(to, total[start] + self.logs[pieces], out=to)
        return total, edges

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's probability over all its segmentations."""
        found = np.empty(len(words))
        for part, text in self._groups(words):
            found[part] = self._forward(text)[0][-1]
        return found

    def expected_counts(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, given how often they occur."""
        expected = np.zeros(len(self.logs))
        for part, text in self._groups(words):
            before, edges = self._forward(text, keep=text.shape[1] <= _KEPT)
            after = np.full_like(before, -np.inf)
            after[-1] = 0
            for start in reversed(range(text.shape[1])):
                pieces = edges[start] if edges else self._edges(text, start).T
                way = self.logs[pieces] + after[start + 1:start + 1 + len(pieces)]
                after[start] = np.logaddexp.reduce(way, axis=0)
                share = np.exp(before[start] + way - before[-1]) * counts[part]
                expected += np.bincount(pieces.ravel(), share.ravel(), len(expected))
        return expected[:-1]
