"""Packs tokenized documents into few sequences of a fixed length.

A grouping genetic algorithm searches for the packing. An individual is a whole
packing; crossover injects well-filled sequences of one parent into the other,
takes out the sequences that now hold a piece twice, and places the displaced
pieces where they fit best. Pieces are dealt into blocks of bounded size. Each
block is packed by several islands, whose best packings migrate between them.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemetrics.llm.chunks import (
    Chunk, answer, ask, distinct, finish, joined_words, merged_words, pack, with_answers)
from forgemetrics.llm.staging import written
from forgemetrics.llm.words import ranges, span_keys

#: Pieces packed together; the last sequence of each block may stay half empty.
BLOCK = 10_000
ISLANDS, POPULATION, GENERATIONS = 2, 4, 12


def tokenized(docs: DataFrame, capacity: int = 4096, tokenizer: str | None = None, end: int = 1,
              keep_ids: bool = False) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length and ids_crc32.

    A document is its token ids and one ``end`` id; a null text counts as
    empty. Pieces have ``capacity`` tokens, the last one maybe fewer.
    ``ids_crc32`` is over little-endian 32-bit ids, which ``keep_ids`` adds as binary column ids.

    The tokenizer must split at white space and drop it, so that a word's
    tokens don't depend on its neighbours. Each distinct word of the corpus is then tokenized once.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def question(chunk: Chunk, buckets: int):
        _, first, dealt = distinct(span_keys(chunk.text, chunk.starts, chunk.ends), buckets)
        for own in dealt:
            yield joined_words(chunk, first[own])

    def encode(askers, messages):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        model = Tokenizer.from_str(definition)
        words, places = merged_words(messages)
        ids, cuts = [], [0]
        for at in range(0, len(words), 10_000):
            part = [w.decode("utf-8", "replace") for w in words[at:at + 10_000]]
            found = [x.ids for x in model.encode_batch_fast(part, add_special_tokens=False)]
            ids.append(np.fromiter((i for x in found for i in x), np.uint32))
            cuts.extend(len(x) for x in found)
        ids, cuts = np.concatenate([np.empty(0, np.uint32), *ids]), np.cumsum(cuts)
        for own in places:
            sizes = cuts[own + 1] - cuts[own]
            yield sizes.astype(np.uint32).tobytes() + ids[ranges(cuts[own], sizes)].tobytes()

    def pieces(chunk: Chunk) -> dict:
        codes, first, dealt = distinct(span_keys(chunk.text, chunk.starts, chunk.ends), buckets)
        size, start, ids, at = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64), [], 0
        for bucket, own in enumerate(dealt):
            if len(own):
                got = np.frombuffer(chunk.answers[bucket], np.uint32)
                size[own] = got[:len(own)]
                start[own] = at + np.cumsum(size[own]) - size[own]
                ids.append(got[len(own):])
                at += len(ids[-1])
        ids = np.concatenate([np.empty(0, np.uint32), *ids])
        rows = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids)}
        for k, doc_id in enumerate(chunk.ids):
            own = codes[chunk.first[k]:chunk.first[k + 1]]
            tokens = np.append(ids[ranges(start[own], size[own])], np.uint32(end)).astype("<u4")
            for piece, low in enumerate(range(0, len(tokens), capacity)):
                data = tokens[low:low + capacity].tobytes()
                for name, value in zip(rows, (doc_id, piece, low, len(data) // 4, zlib.crc32(data), data)):
                    rows[name].append(value)
        return rows

    chunks = pack(docs)
    return finish(with_answers(chunks, answer(ask(chunks, question), encode)), pieces,
                  "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids)


def _best_fit(sizes: list[int], items, packing: np.ndarray, rooms: dict[int, int], capacity: int) -> None:
    """Put each item into the fullest sequence that has room, or else into a new one."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    some, new = 0, max(rooms, default=-1) + 1
    for sequence, left in rooms.items():
        room[left].append(sequence)
        some |= 1 << left
    for item in items:
        size = sizes[item]
        if fitting := some >> size:
            left = size + (fitting & -fitting).bit_length() - 1
            sequence = room[left].pop()
            if not room[left]:
                some ^= 1 << left
        else:
            sequence, left, new = new, capacity, new + 1
        packing[item] = sequence
        room[left - size].append(sequence)
        some |= 1 << (left - size)


def _fitness(sizes: np.ndarray, packing: np.ndarray) -> tuple[int, float]:
    """Fewer sequences are better; among as many, the more unevenly filled."""
    filled = np.bincount(packing, sizes)
    return -int((filled > 0).sum()), float((filled ** 2).sum())


def _crossed(sizes: np.ndarray, one: np.ndarray, other: np.ndarray, capacity: int, random) -> np.ndarray:
    """``one`` with some well-filled sequences of ``other`` injected."""
    filled = np.bincount(other, sizes)
    best = np.argsort(-filled, kind="stable")[:max(1, int((filled > 0).sum()) // 2)]
    chosen = np.zeros(len(filled), bool)
    chosen[random.permutation(best)[:max(1, len(best) // 2)]] = True
    injected = chosen[other]
    broken = np.zeros(int(one.max()) + 1, bool)
    broken[one[injected]] = True
    displaced = np.flatnonzero(broken[one] & ~injected)
    child = np.where(injected, other + len(broken), one)
    child[displaced] = -1
    _, settled = np.unique(child[child >= 0], return_inverse=True)
    child[child >= 0] = settled
    left = capacity - np.bincount(settled, sizes[child >= 0]).astype(np.int64)
    _best_fit(sizes.tolist(), displaced.tolist(), child, dict(enumerate(left.tolist())), capacity)
    return child


def evolve(sizes: np.ndarray, packings: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best packing found from the given ones; ``sizes`` are in falling order.

    It ends early once no packing can have fewer sequences.
    """
    random, least = np.random.default_rng(seed), -(-int(sizes.sum()) // capacity)
    people = [(_fitness(sizes, p), k, p) for k, p in enumerate(packings)]
    while len(people) < POPULATION and not (people and -max(people)[0][0] <= least):
        order = np.argsort(-sizes * random.uniform(1 - 0.1 * bool(people), 1, len(sizes)), kind="stable")
        packing = np.zeros(len(sizes), np.int64)
        _best_fit(sizes.tolist(), order.tolist(), packing, {}, capacity)
        people.append((_fitness(sizes, packing), len(people), packing))
    for generation in range(GENERATIONS):
        people.sort(key=lambda x: x[:2], reverse=True)
        if -people[0][0][0] <= least:
            break
        a, b = random.permutation(min(len(people), POPULATION))[:2]
        child = _crossed(sizes, people[a][2], people[b][2], capacity, random)
        people[-1] = max(people[-1], (_fitness(sizes, child), POPULATION + generation, child), key=lambda x: x[0])
    return max(people, key=lambda x: x[0])[2]


def packed(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """The pieces with sequence_id and offset, their place in a sequence of at most ``capacity`` tokens.

    Each sequence is filled from offset 0 without gaps. Full pieces have a sequence for themselves.
    """
    pieces = written(pieces)
    full = F.col("length") >= capacity
    alone = pieces.where(full).withColumns({"sequence_id": -1 - F.monotonically_increasing_id(),
                                            "offset": F.lit(0).cast("long")})
    short = pieces.where(~full)
    blocks = max(1, -(-short.count() // BLOCK))
    short = written(short.withColumn("block", F.monotonically_increasing_id() % blocks))

    def begin(key, rows: pd.DataFrame) -> pd.DataFrame:
        sizes = np.sort(rows["length"].to_numpy())[::-1]
        best = evolve(sizes, [], capacity, hash((int(key[0]), int(key[1]))) & 0xFFFF)
        return pd.DataFrame({"block": [key[0]], "island": [key[1]], "sizes": [sizes.tobytes()], "packing": [best.tobytes()]})

    def go_on(key, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("packing")
        sizes = np.frombuffer(rows["sizes"].iloc[0], np.int64)
        best = evolve(sizes, [np.frombuffer(x, np.int64) for x in rows["packing"]], capacity,
                      hash((int(key[0]), int(key[1]), 1)) & 0xFFFF)
        sequences, filled = _fitness(sizes, best)
        return pd.DataFrame({"block": [key[0]], "sequences": [-sequences], "filled": [filled], "packing": [best.tobytes()]})

    def place(key, rows: pd.DataFrame, best: pd.DataFrame) -> pd.DataFrame:
        best = best.sort_values(["sequences", "filled", "packing"], ascending=[True, False, True])["packing"].iloc[0]
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        bin_of = np.frombuffer(best, np.int64)
        rows["sequence_id"] = (int(key[0]) << 32) + bin_of
        rows["offset"] = rows.groupby(bin_of)["length"].cumsum() - rows["length"]
        return rows[columns]

    islands = short.select("block", "length", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    elite = written(islands.groupBy("block", "island").applyInPandas(
        begin, "block long, island int, sizes binary, packing binary"))
    moved = elite.withColumn("island", F.explode(F.array("island", (F.col("island") + 1) % ISLANDS)))
    best = moved.groupBy("block", "island").applyInPandas(
        go_on, "block long, sequences long, filled double, packing binary")
    columns = alone.columns
    schema = alone.schema
    placed = short.groupBy("block").cogroup(best.groupBy("block")).applyInPandas(place, schema)
    return alone.union(placed)
