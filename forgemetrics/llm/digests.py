"""SHA-256 of long joined lists, without holding a list in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK = 1000


def joined_sha256(pieces: DataFrame, keys: list[str], separator: str) -> DataFrame:
    """For each key the lowercase hex SHA-256 of its pieces in order of ``place``, joined by the separator.

    ``pieces`` has whole-number keys, ``place long`` and ``piece string``. Pieces
    are first joined by blocks of a thousand places, in parallel. The hash itself
    takes one byte after the other, so each key's blocks then pass through one
    task, one block in memory at a time.
    """
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("place", "piece"))), lambda x: x.piece)
    blocks = pieces.groupBy(*keys, F.floor(F.col("place") / _BLOCK).alias("place")).agg(
        F.array_join(ordered, separator).alias("piece"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, found = None, None, []
        for batch in batches:
            columns = batch.to_pydict()
            for *key, piece in zip(*(columns[k] for k in keys), columns["piece"]):
                if key == current:
                    digest.update(separator.encode())
                else:
                    if digest:
                        found.append([*current, digest.hexdigest()])
                    current, digest = key, hashlib.sha256()
                digest.update(piece.encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], [*keys, "sha256"])
                found = []
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in [*current, digest.hexdigest()]], [*keys, "sha256"])

    typed = [F.col(k).cast("long").alias(k) for k in keys]
    return blocks.select(*typed, "place", "piece").repartition(*keys).sortWithinPartitions(*keys, "place").mapInArrow(
        hashed, ", ".join([*(f"{k} long" for k in keys), "sha256 string"]))
