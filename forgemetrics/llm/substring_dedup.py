"""Removes passages that already occur earlier in the corpus, word for word.

Non-overlapping blocks of each document are its anchors, half as long as the
shortest repeat that counts, so that every such repeat holds a whole anchor of
the text it repeats. All anchors are indexed, and every rolling window of the
same length probes them. Around the hits, and nowhere else, the full-length
windows are compared with the corpus; runs of repeated windows merge into
maximal exact repeats. A passage shared by many documents is compared by key
with its first occurrence, so its copies never form pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from forgemetrics.llm.chunks import Chunk, answer, ask, finish, pack, with_answers
from forgemetrics.llm.words import span_keys, window_keys

_LOW = np.uint64(0xFFFFFFFF)


def _windows(chunk: Chunk, keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and key of every window that lies in one document."""
    last = np.repeat(chunk.first[1:], np.diff(chunk.first))
    at = np.flatnonzero(np.arange(len(keys)) + size <= last)
    return at, window_keys(keys, size)[at]


def _anchors(chunk: Chunk, words: int, buckets: int):
    """Rolling windows of anchor length: first word, key (bucket above, 32 bits below), whether an anchor."""
    keys = span_keys(chunk.text, chunk.starts, chunk.ends)
    at, rolling = _windows(chunk, keys, words // 2)
    place = at - np.repeat(chunk.first[:-1], np.diff(chunk.first))[at]
    short = ((rolling >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | (rolling & _LOW)
    return keys, at, short, place % (words // 2) == 0


def _dealt(keys: np.ndarray, buckets: int) -> list[np.ndarray]:
    """Sorted keys cut by the bucket in their upper half."""
    return np.split(keys, np.searchsorted(keys, np.arange(1, buckets, dtype=np.uint64) << np.uint64(32)))


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in an ordered array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def remove_repeats(docs: DataFrame, words: int = 20) -> DataFrame:
    """Every document without the passages of ``words`` or more words seen earlier.

    Earlier means in a document of smaller doc_id, or before in the same one.
    Returns doc_id, n_words, n_removed and text, the kept words joined by one
    space. Words are runs of characters other than space and tab to carriage
    return. Repeats are judged on the input, not on what is left of it. A null
    or empty text gives no words and an empty text; null ids come after all
    others; of rows with one id, that of the earlier partition is the earlier. ``words`` must be even.
    """
    half = words // 2

    def probes(chunk: Chunk, buckets: int):
        _, _, rolling, anchor = _anchors(chunk, words, buckets)
        own = np.unique(rolling[anchor])
        rest = np.unique(rolling[~anchor])
        rest = rest[~_among(rest, own)]
        for a, b in zip(_dealt(own, buckets), _dealt(rest, buckets)):
            yield np.uint32(len(a)).tobytes() + np.concatenate((a, b)).astype(np.uint32).tobytes()

    def hits(askers, messages):
        sent = [np.frombuffer(m, np.uint32) for m in messages]
        values, seen = np.unique(np.concatenate([x[1:] for x in sent]), return_counts=True)
        anchors = np.unique(np.concatenate([x[1:1 + x[0]] for x in sent]))
        shared = values[(seen > 1) & _among(values, anchors)]
        for x in sent:
            yield np.sort(x[1:][_among(x[1:], shared)]).tobytes()

    def extended(chunk: Chunk, buckets: int):
        keys, at, rolling, anchor = _anchors(chunk, words, buckets)
        values, seen = np.unique(rolling, return_counts=True)
        inside = values[(seen > 1) & _among(values, np.unique(rolling[anchor]))]
        across = [np.frombuffer(chunk.answers[b], np.uint32).astype(np.uint64) | np.uint64(b << 32)
                  for b in sorted(chunk.answers)]
        hit = np.zeros(len(keys) + 1, np.int32)
        hit[at + 1] = _among(rolling, np.unique(np.concatenate([inside, *across])))
        hit = np.cumsum(hit)
        at, full = _windows(chunk, keys, words)
        near = hit[at + half + 1] > hit[at]
        full, where = np.unique(full[near], return_index=True)
        first = np.searchsorted(chunk.first, at[near][where], "right") - 1
        ids = np.array([np.iinfo(np.int64).max if x is None else x for x in chunk.ids], np.int64)[first]
        bucket = (full % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(1, buckets))
        for part in np.split(order, cuts):
            yield full[part].tobytes() + ids[part].tobytes()

    def earlier(askers, messages):
        sent = [np.frombuffer(m, np.uint64).reshape(2, -1) for m in messages]
        full, ids = (np.concatenate([x[k] for x in sent]) for k in (0, 1))
        chunk = np.repeat(np.arange(len(sent)), [x.shape[1] for x in sent])
        order = np.lexsort((chunk, ids.view(np.int64), full))
        again = np.zeros(len(full), bool)
        again[order[1:]] = full[order[1:]] == full[order[:-1]]
        for x, late in zip(sent, np.split(again, np.cumsum([x.shape[1] for x in sent])[:-1])):
            yield x[0][late].tobytes()

    def kept(chunk: Chunk) -> dict:
        at, full = _windows(chunk, span_keys(chunk.text, chunk.starts, chunk.ends), words)
        repeated = np.ones(len(full), bool)
        repeated[np.unique(full, return_index=True)[1]] = False
        repeated |= _among(full, np.sort(np.concatenate(
            [np.empty(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in chunk.answers.values())])))
        cover = np.zeros(len(chunk.starts) + 1, np.int32)
        np.add.at(cover, at[repeated], 1)
        np.add.at(cover, at[repeated] + words, -1)
        keep = np.cumsum(cover)[:-1] == 0
        removed = np.concatenate(([0], np.cumsum(~keep)))[chunk.first]
        texts = []
        for k in range(len(chunk.ids)):
            own = chunk.document(k).split()
            if removed[k + 1] > removed[k]:
                own = [own[i] for i in np.flatnonzero(keep[chunk.first[k]:chunk.first[k + 1]])]
            texts.append(b" ".join(own))
        return {"doc_id": chunk.ids, "n_words": np.diff(chunk.first), "n_removed": np.diff(removed),
                "text": texts}

    if words % 2:
        raise ValueError("words must be even")
    chunks = pack(docs)
    found = answer(ask(chunks, probes), hits)
    first = answer(ask(with_answers(chunks, found), extended), earlier)
    return finish(with_answers(chunks, first), kept,
                  "doc_id long, n_words long, n_removed long, text binary"
                  ).selectExpr("doc_id", "n_words", "n_removed", "cast(text as string) as text")
