"""Classifies texts by quality with a support vector machine on naive Bayes features.

Features say which character trigrams a text holds, and whether words or lines
repeat in it. Each is scaled by the log of how much likelier it is in good
texts than in bad ones. Dual coordinate descent then fits a linear classifier with hinge loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgemetrics.llm.words import mixed, span_keys, word_spans

#: Size of the table that features are hashed to.
FEATURES = 1 << 18
#: Labelled texts to fit on, and the bytes of each text that are looked at together.
SAMPLE, SLICE = 10_000, 1 << 20


def _repeats(keys: np.ndarray) -> int:
    """Share of keys seen before in the text, in steps: 0 to 10."""
    return int(10 * (len(keys) - len(np.unique(keys))) / len(keys)) if len(keys) else 0


def features(text: bytes) -> np.ndarray:
    """Distinct feature numbers of a text; a text without any character has one of its own."""
    data = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint64)
    seen = np.zeros(FEATURES, bool)
    for at in range(0, len(data) - 2, SLICE):
        part = data[at:at + SLICE + 2]
        seen[mixed(part[:-2] << np.uint64(16) | part[1:-1] << np.uint64(8) | part[2:]) % np.uint64(FEATURES - 64)] = True
    starts, ends = word_spans(text)
    keys = span_keys(text, starts, ends)
    again = int(10 * (keys[1:] == keys[:-1]).mean()) if len(keys) > 1 else 0
    lines = [hash(x) for x in text.split(b"\n") if x]
    for kind, level in enumerate((again, _repeats(np.array(lines)), _repeats(keys))):
        seen[FEATURES - 64 + 16 * kind + level] = True
    return np.flatnonzero(seen)


def fit(texts: list[np.ndarray], labels: np.ndarray, cost: float = 0.1, rounds: int = 10) -> np.ndarray:
    """Weights of the features, and the bias after them; labels are 1 or 0.

    With labels of one class only, or none, all weights are zero and the bias favours that class or good texts.
    """
    weights = np.zeros(FEATURES + 1)
    if len(set(labels.tolist())) < 2:
        weights[-1] = 1.0 if not len(labels) or labels[0] else -1.0
        return weights
    counts = np.ones((2, FEATURES))
    for own, label in zip(texts, labels):
        counts[int(label), own] += 1
    counts /= np.bincount(labels.astype(int), minlength=2)[:, None] + 2
    ratio = np.append(np.log(counts[1] / counts[0]), 1.0)
    rows = [np.append(own, FEATURES) for own in texts]
    sign, dual = np.where(labels > 0, 1.0, -1.0), np.zeros(len(rows))
    # Each class weighs as much as the other, however rare it is.
    most = cost * len(rows) / (2 * np.bincount(labels.astype(int))[labels.astype(int)])
    length = np.array([float((ratio[x] ** 2).sum()) for x in rows])
    random = np.random.default_rng(0)
    for _ in range(rounds):
        for i in random.permutation(len(rows)):
            scaled = ratio[rows[i]]
            slope = sign[i] * float(weights[rows[i]] @ scaled) - 1
            new = min(max(dual[i] - slope / length[i], 0.0), most[i])
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * sign[i] * scaled
                dual[i] = new
    return weights * ratio


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document is kept from training; one without an id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, parts: int = 3, part: int = 1, sample: int = SAMPLE) -> np.ndarray:
    """Fit on at most ``sample`` labelled texts, chosen by a hash of their id.

    Documents whose crc32(doc_id) modulo ``parts`` is ``part`` are never
    learned from. Null labels and ids are left out; of several labels for one id
    the larger counts, and of several texts the one of the smallest hash.
    """
    chosen = labels.where(~held_out("doc_id", parts, part) & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()).astype(np.int32).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), batch.column(2)],
                                             ["doc_id", "features", "quality"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    labelled = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.min_by("text", F.xxhash64("text")).alias("text"), F.first("quality").cast("int").alias("quality"))
    rows = labelled.mapInArrow(
        run, "doc_id long, features binary, quality int").toPandas()
    rows = rows.sort_values(["doc_id", "features"])
    return fit([np.frombuffer(x, np.int32) for x in rows["features"]], (rows["quality"] > 0).to_numpy())


def quality(weights: np.ndarray) -> Column:
    """Score of a ``text`` column from 0 to 1; 0.5 or more is good. Null texts count as empty."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            margins = np.array([weights[features(t.as_py() or b"")].sum() for t in batch]) + weights[-1]
            yield pa.array(1 / (1 + np.exp(-np.clip(2 * margins, -500, 500))), pa.float64())

    return score(F.col("text").cast("binary"))
