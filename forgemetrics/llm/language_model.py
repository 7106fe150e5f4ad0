"""Scores texts by a unigram language model whose subword pieces come from a tokenizer file.

A word's probability is the sum over all ways to cut it into pieces. The scores
of a unigram file are the pieces' log probabilities, and are used as they are. A
file of merges has ranks instead: a first probability follows from them by Zipf's
law, and passes of expectation and maximisation over the words of the whole
training corpus refine it.

Beside it stands a mixed score, for which the uncut word counts as one of the ways
if it was seen in training, weighted by how often (Witten-Bell), so that common
words keep their frequency and new ones are spelt out.
"""

from __future__ import annotations

import math
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemetrics.llm.chunks import (
    Chunk, ask, by_bucket, distinct, finish, joined_words, merged_words, pack, with_answers)
from forgemetrics.llm.lattice import Lattice
from forgemetrics.llm.staging import written
from forgemetrics.llm.words import span_keys


def load_pieces(path: str) -> tuple[list[bytes], np.ndarray, bool]:
    """Pieces of a SentencePiece file, their log probabilities, and whether these are the file's own scores.

    A space stands for a word's start. Single bytes are pieces too, so that every
    word can be cut; those that a unigram file lacks are as likely as its least likely piece.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    usual = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
    scores = {i: model.get_score(i) for i in usual if not model.is_byte(i)}
    # Merges are numbered, so their scores are whole numbers; log probabilities are not.
    own = any(score != int(score) for score in scores.values())
    least = min(scores.values(), default=0.0) if own else math.log(1 / (model.get_piece_size() + 3))
    logs: dict[bytes, float] = {}
    for i in usual:
        piece = model.id_to_piece(i)
        data = bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        log = least if model.is_byte(i) else scores[i] if own else -math.log(3 - scores[i])
        logs[data] = np.logaddexp(logs[data], log) if data in logs else log
    for byte in range(256):
        logs.setdefault(bytes([byte]), least)
    found = np.array(list(logs.values()))
    return list(logs), found if own else found - np.logaddexp.reduce(found), own


def held_out(doc_id: int | None, parts: int, part: int) -> bool:
    """Whether a document is kept from training; one without an id is not."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % parts == part


def score(docs: DataFrame, vocabulary: str | None = None, parts: int = 7, part: int = 2,
          passes: int = 2) -> DataFrame:
    """Every text's log10 probability, with that of a plain word model beside it.

    Training leaves out the documents whose crc32(doc_id) modulo ``parts`` is
    ``part``. A-Z are lower-cased; words are runs of characters other than
    space and tab to carriage return, and each text has one end after them.

    Returns doc_id, held_out, n_tokens and n_known (those seen in training),
    train_tokens, base_score (words with one added to every count), score (all
    segmentations into pieces), and mixed_score (whole words too).
    A null text counts as empty. ``passes`` refine the pieces of a file without scores of its
    own; with no training text these keep their first probabilities.
    """
    pieces, logs, own_scores = load_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def question(chunk: Chunk, buckets: int):
        codes, first, dealt = distinct(span_keys(chunk.text, chunk.starts, chunk.ends), buckets)
        learned = np.repeat([not held_out(i, parts, part) for i in chunk.ids], np.diff(chunk.first))
        counts = np.bincount(codes[learned], minlength=len(first)).astype(np.uint32)
        for own in dealt:
            yield np.uint32(len(own)).tobytes() + counts[own].tobytes() + joined_words(chunk, first[own])

    def merge(batches):
        for bucket, askers, messages in by_bucket(batches):
            sizes = [int(np.frombuffer(m, np.uint32, 1)[0]) for m in messages]
            words, places = merged_words([m[4 + 4 * n:] for m, n in zip(messages, sizes)])
            counts = np.zeros(len(words), np.int64)
            for m, n, at in zip(messages, sizes, places):
                counts[at] += np.frombuffer(m, np.uint32, n, 4)
            yield pa.RecordBatch.from_pydict({
                "bucket": [bucket], "n_types": [int((counts > 0).sum())], "n_words": [int(counts.sum())],
                "words": [b"\n".join(words)], "counts": [counts.tobytes()], "askers": [askers],
                "places": [[x.astype(np.uint32).tobytes() for x in places]]}, merged)

    merged = pa.schema([("bucket", pa.int32()), ("n_types", pa.int64()), ("n_words", pa.int64()),
                        ("words", pa.binary()), ("counts", pa.binary()), ("askers", pa.list_(pa.int64())),
                        ("places", pa.list_(pa.binary()))])
    chunks = pack(docs)
    table = written(ask(chunks, question, lower=True).mapInArrow(
        merge, "bucket int, n_types long, n_words long, words binary, counts binary, "
               "askers array<long>, places array<binary>"))

    known = table.agg(F.sum("n_types"), F.sum("n_words")).first()
    ends = docs.where(~F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part,
                                  F.lit(False))).count()
    prior = np.exp(logs)
    for _ in range(passes if ends and not own_scores else 0):
        counts = _expected(table, pieces, logs)
        logs = np.log(counts + prior) - math.log(counts.sum() + 1)
    # Texts end after (words + 1) tokens on average; an empty training corpus gives no length.
    n_types, n_words = known[0] or 0, known[1] or 0
    end = math.log((ends + 1) / (ends + 2 + n_words))
    middle = math.log1p(-math.exp(end))
    tokens, types = n_words + ends, n_types + (ends > 0)

    def reply(batches):
        lattice = Lattice(pieces, logs)
        for batch in batches:
            for row in batch.to_pylist():
                found = np.empty(len(row["counts"]) // 8, [("count", "<i8"), ("log", "<f8")])
                found["count"] = np.frombuffer(row["counts"], np.int64)
                found["log"] = lattice.log_probabilities([b" " + w for w in row["words"].split(b"\n")]
                                                         if row["words"] else [])
                for number, places in zip(row["askers"], row["places"]):
                    yield pa.RecordBatch.from_arrays([
                        pa.array([number], pa.int64()), pa.array([row["bucket"]], pa.int32()),
                        pa.array([found[np.frombuffer(places, np.uint32)].tobytes()], pa.binary())],
                        ["chunk", "bucket", "answer"])

    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def scores(chunk: Chunk) -> dict:
        codes, first, dealt = distinct(span_keys(chunk.text, chunk.starts, chunk.ends), buckets)
        found = np.empty(len(first), [("count", "<i8"), ("log", "<f8")])
        for bucket, own in enumerate(dealt):
            if len(own):
                found[own] = np.frombuffer(chunk.answers[bucket], found.dtype)
        whole = np.logaddexp(np.log(np.maximum(found["count"], 1e-300)), math.log(max(n_types, 1)) + found["log"])
        whole -= math.log(n_words + max(n_types, 1))
        count, words = found["count"][codes], np.diff(chunk.first)
        length = words * middle + end
        doc = np.repeat(np.arange(len(words)), words)
        total = lambda values: np.bincount(doc, values, len(words))
        return {
            "doc_id": chunk.ids, "held_out": [held_out(i, parts, part) for i in chunk.ids],
            "n_tokens": words + 1, "n_known": total(count > 0).astype(np.int64) + (ends > 0),
            "train_tokens": [tokens] * len(words),
            "base_score": total(np.log10(count + 1)) + math.log10(ends + 1) - (words + 1) * math.log10(tokens + types + 1),
            "score": (total(found["log"][codes]) + length) / math.log(10),
            "mixed_score": (total(whole[codes]) + length) / math.log(10)}

    replies = table.mapInArrow(reply, "chunk long, bucket int, answer binary")
    return finish(with_answers(chunks, replies), scores,
                  "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                  "base_score double, score double, mixed_score double", lower=True)


def _expected(table: DataFrame, pieces: list[bytes], logs: np.ndarray) -> np.ndarray:
    """Expected count of every piece in the distinct training words; the vocabulary bounds what comes back."""

    def run(batches):
        lattice, total = Lattice(pieces, logs), np.zeros(len(pieces))
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.frombuffer(row["counts"], np.int64)
                words = row["words"].split(b"\n") if len(counts) else []
                seen = np.flatnonzero(counts)
                total += lattice.expected_counts([b" " + words[i] for i in seen], np.ones(len(seen)))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(total[some])], ["piece", "n"])

    found = np.zeros(len(pieces))
    for row in table.select("words", "counts").mapInArrow(run, "piece int, n double").groupBy("piece").sum("n").collect():
        found[row[0]] = row[1]
    return found
