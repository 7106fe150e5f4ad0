"""Questions from documents to the whole corpus, in bulk.

Some operators must ask, for nearly every word or word window of every
document, something that only the whole corpus can answer: was it seen before,
how often, what are its token ids. One shuffled row for each question would
cost many times the text. Here documents are packed into chunks of a few
megabytes. Each chunk asks about its distinct keys only, as one binary message
to each bucket of keys; each bucket answers every chunk with one message, and
the answers meet their chunk in an ordinary join.

A chunk asks about a key once however often it holds it, so a frequent key
costs its bucket one entry for each chunk and no bucket grows hot. A bucket holds
the shuffled keys divided by ``spark.sql.shuffle.partitions``, which is to be
sized for the data as for any other shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemetrics.llm.staging import written
from forgemetrics.llm.words import LOWER, word_spans

CHUNK_BYTES = 8_000_000


@dataclass
class Chunk:
    """Texts of one chunk, joined by line feeds, with the place of every word."""

    number: int
    ids: list
    sizes: np.ndarray
    text: bytes
    answers: dict[int, bytes] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.offsets = np.concatenate(([0], np.cumsum(self.sizes + 1)))
        self.starts, self.ends = word_spans(self.text)
        #: Index of each document's first word, and the number of words at the end.
        self.first = np.searchsorted(self.starts, self.offsets)

    def document(self, k: int) -> bytes:
        return self.text[self.offsets[k]:self.offsets[k] + self.sizes[k]]


def pack(docs: DataFrame) -> DataFrame:
    """``documents`` as a written table of chunks; a null text counts as empty.

    Within a chunk documents are in order of doc_id, nulls last.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def chunk():
            held.sort(key=lambda x: (x[0] is None, x[0] or 0))
            texts = [x[1] for x in held]
            return pa.RecordBatch.from_pydict({
                "chunk": [number], "ids": [[x[0] for x in held]], "sizes": [[len(x) for x in texts]],
                "body": [zstandard.compress(b"\n".join(texts), 1)]}, schema)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(row)
                size += len(row[1])
                if size >= CHUNK_BYTES:
                    yield chunk()
                    number, held, size = number + 1, [], 0
        if held:
            yield chunk()

    schema = pa.schema([("chunk", pa.int64()), ("ids", pa.list_(pa.int64())),
                        ("sizes", pa.list_(pa.int32())), ("body", pa.binary())])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return written(rows.mapInArrow(chunks, "chunk long, ids array<long>, sizes array<int>, body binary"))


def _opened(batches: Iterator[pa.RecordBatch], lower: bool) -> Iterator[Chunk]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
            text = zstandard.decompress(row["body"])
            yield Chunk(row["chunk"], row["ids"], np.array(row["sizes"], np.int64),
                        text.translate(LOWER) if lower else text,
                        {x["bucket"]: x["answer"] for x in row.get("answers") or ()})


def ask(chunks: DataFrame, question: Callable[[Chunk, int], Iterator[bytes]],
        lower: bool = False) -> DataFrame:
    """Each chunk's messages, one for each bucket, with every bucket in one partition.

    ``question`` gets a chunk and the number of buckets and yields the
    messages in order of bucket. ``lower`` lower-cases A-Z first.
    """
    buckets = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches):
        for chunk in _opened(batches, lower):
            messages = list(question(chunk, buckets))
            yield pa.RecordBatch.from_arrays([
                pa.array(range(buckets), pa.int32()), pa.array([chunk.number] * buckets, pa.int64()),
                pa.array(messages, pa.binary())], ["bucket", "chunk", "message"])

    asked = chunks.mapInArrow(run, "bucket int, chunk long, message binary")
    return asked.repartitionById(buckets, "bucket")


def answer(asked: DataFrame, reply: Callable[[list[int], list[bytes]], Iterator[bytes]]) -> DataFrame:
    """``reply`` gets the chunks that asked a bucket and their messages, and yields an answer to each."""

    def run(batches):
        for bucket, askers, messages in by_bucket(batches):
            for number, body in zip(askers, reply(askers, messages)):
                yield pa.RecordBatch.from_arrays([
                    pa.array([number], pa.int64()), pa.array([bucket], pa.int32()),
                    pa.array([body], pa.binary())], ["chunk", "bucket", "answer"])

    return asked.mapInArrow(run, "chunk long, bucket int, answer binary")


def by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[int], list[bytes]]]:
    """The buckets of a partition, each with its askers in order and their messages."""
    held: dict[int, list] = {}
    for batch in batches:
        for bucket, number, message in zip(*(c.to_pylist() for c in batch.columns)):
            held.setdefault(bucket, []).append((number, message))
    for bucket in list(held):
        rows = sorted(held.pop(bucket), key=lambda x: x[0])
        yield bucket, [x[0] for x in rows], [x[1] for x in rows]


def with_answers(chunks: DataFrame, answers: DataFrame) -> DataFrame:
    """The chunks, each with the answers it got."""
    got = answers.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "answer")).alias("answers"))
    return chunks.join(got, "chunk", "left")


def finish(chunks: DataFrame, result: Callable[[Chunk], dict], schema: str,
           lower: bool = False) -> DataFrame:
    """Rows that ``result`` makes of each chunk, as columns by name."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for chunk in _opened(batches, lower):
            rows = pa.RecordBatch.from_pydict(result(chunk), arrow)
            for at in range(0, rows.num_rows, 2000):
                yield rows.slice(at, 2000)

    return chunks.mapInArrow(run, schema)


def distinct(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys in order of appearance: each key's number, their first places, the numbers by bucket."""
    codes, values = pd.factorize(keys)
    first = np.empty(len(values), np.int64)
    first[codes[::-1]] = np.arange(len(keys))[::-1]
    bucket = (values % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return codes, first, np.split(order, np.searchsorted(bucket[order], np.arange(1, buckets)))


def joined_words(chunk: Chunk, places: np.ndarray) -> bytes:
    """The words at these places, joined by line feeds."""
    return b"\n".join([chunk.text[a:b] for a, b in
                       zip(chunk.starts[places].tolist(), chunk.ends[places].tolist())])


def merged_words(messages: list[bytes]) -> tuple[list[bytes], list[np.ndarray]]:
    """The distinct words of several messages of ``joined_words``, and each message's numbers in them."""
    number: dict[bytes, int] = {}
    places = [np.array([number.setdefault(w, len(number)) for w in m.split(b"\n")] if m else [], np.int64)
              for m in messages]
    return list(number), places
