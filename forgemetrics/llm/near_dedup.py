"""Groups near-duplicate texts by SimHash fingerprints that differ in few bits.

Two Golay codes cover the first 46 of the 64 bits: every 23-bit word lies
within three bits of exactly one of 4096 codewords, its anchor. A fingerprint
is at home at the pair of its anchors, and is copied to every pair within the
covering radius plus the threshold. Whatever lies within the threshold of a
fingerprint has then a copy at that fingerprint's home, so all links are found
by comparing there, on all 64 bits. Equal fingerprints are merged first.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemetrics.llm.components import connected_components
from forgemetrics.llm.staging import written
from forgemetrics.llm.words import LOWER, ranges, word_spans

_LENGTH, _RADIUS, _GENERATOR = 23, 3, 0xC75


def simhash(text: bytes, shingle: int) -> int:
    """64-bit fingerprint: a bit is set if it is in over half the shingles' XXH64 (seed 42)."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts, ends = word_spans(joined)
    ends = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    keys = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist())),
                       np.uint64, len(ends))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(keys), 1 << 16):
        part = keys[at:at + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(keys), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit number) of every document.

    A-Z are lower-cased; words are runs of characters other than space and tab
    to carriage return. A text with fewer words than a shingle is one shingle;
    a null text or one without words has fingerprint zero.
    """

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [simhash(t.as_py() or b"", shingle) for t in batch.column(1)], pa.int64())],
                ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _codewords(threshold: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each excess over the covering radius up to the threshold: the steps to codewords, by syndrome."""
    steps = [np.array([sum(1 << i for i in places) for places in combinations(range(_LENGTH), weight)], np.int64)
             for weight in range(_RADIUS + threshold + 1)]
    near = [np.concatenate(steps[:_RADIUS + 1]), *steps[_RADIUS + 1:]]
    tables = []
    for step in near:
        order = np.argsort(remainder := _syndrome(step), kind="stable")
        tables.append((np.searchsorted(remainder[order], np.arange(2049)), step[order]))
    return tables


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each word divided by the code's generator; words with equal ones differ by a codeword."""
    words = words.copy()
    for bit in range(_LENGTH - 1, 10, -1):
        words ^= np.where(words >> bit & 1, _GENERATOR << (bit - 11), 0)
    return words


def _reached(words: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows and codewords: every codeword that a table's steps reach from each word."""
    cuts, steps = table
    low, high = (cuts[_syndrome(words) + k] for k in (0, 1))
    rows = np.repeat(np.arange(len(words)), high - low)
    return rows, words[rows] ^ steps[ranges(low, high - low)]


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints, a below b, that differ in at most ``max_bits`` bits."""

    def run(batches):
        tables = _codewords(max_bits)
        mask = (1 << _LENGTH) - 1
        for batch in batches:
            whole = batch.column(0).to_numpy(zero_copy_only=False)
            for part in (whole[i:i + 10_000] for i in range(0, len(whole), 10_000)):
                for first in range(max_bits + 1):
                    rows, left = _reached(part & mask, tables[first])
                    for second in range(max_bits + 1 - first):
                        again, right = _reached(part[rows] >> _LENGTH & mask, tables[second])
                        yield pa.RecordBatch.from_arrays([
                            pa.array(left[again] << _LENGTH | right), pa.array(part[rows[again]]),
                            pa.array(np.full(len(again), first + second == 0))], ["anchor", "fingerprint", "home"])

    placed = prints.mapInArrow(run, "anchor long, fingerprint long, home boolean")
    home = placed.where("home").select("anchor", F.col("fingerprint").alias("a"))
    copies = placed.select("anchor", F.col("fingerprint").alias("b"))
    # Spark's size estimate doesn't know how many copies there are, so it must not choose to broadcast them.
    return home.join(copies.hint("merge"), "anchor").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Each document's doc_id, fingerprint and component_id.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; component_id is the smallest doc_id reachable over links, itself
    included (null if no document of the group has an id).
    """
    prints = written(fingerprints(docs, shingle))
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    members = connected_components(links(distinct.select("fingerprint"), max_bits))
    groups = distinct.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("component"))
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
