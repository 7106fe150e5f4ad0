"""Finds benchmark questions and answers in documents.

The benchmark's word windows form one Aho-Corasick automaton, which passes over
each text once. Every word of the benchmark is one symbol to it, and all other
words are one more, so it is small and its matches are word positions. Those
map back to offsets in the text as it was.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

#: Words of the benchmark in one automaton; a larger benchmark makes several, each with a pass of its own.
BLOCK_WORDS = 200_000
#: Lower-cases A-Z and turns ASCII characters other than letters and digits to spaces.
NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                    ("hit", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))])
FOUND = from_arrow_type(_FOUND)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


def _windows(items: list[tuple[str, bytes]], size: int) -> tuple[dict[bytes, str], dict[str, list[str]]]:
    """A symbol for each word, and the items of each window of symbols."""
    symbols: dict[bytes, str] = {}
    windows: dict[str, list[str]] = {}
    for name, text in items:
        own = words_of(text)
        for w in own:
            if w not in symbols:
                code = len(symbols) + 1
                symbols[w] = chr(code + 0x800 * (code >= 0xD800))  # surrogates are no characters
        line = "".join([symbols[w] for w in own])
        for at in range(max(1, len(line) - size + 1) if line else 0):
            names = windows.setdefault(line[at:at + size], [])
            if name not in names:
                names.append(name)
    return symbols, windows


def _scanner(items: list[tuple[str, bytes]], size: int):
    symbols, windows = _windows(items, size)

    @F.arrow_udf(FOUND)
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for window, names in windows.items():
            automaton.add_word(window, (len(window), names))
        if windows:
            automaton.make_automaton()
        for batch in texts:
            rows = []
            for text in batch:
                line = "".join([symbols.get(w, "\0") for w in words_of(text.as_py() or b"")])
                found, hit = set(), []
                for last, (length, names) in automaton.iter(line) if windows else ():
                    found.update(names)
                    first = last - length + 1
                    while hit and hit[-1]["last"] >= first - 1:  # a longer window may reach back over others
                        first = min(first, hit.pop()["first"])
                    hit.append({"first": first, "last": last})
                rows.append({"n_words": len(line), "n_hit": sum(x["last"] - x["first"] + 1 for x in hit),
                             "items": sorted(found), "hit": hit})
            yield pa.array(rows, _FOUND)

    return scan


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """Items of the benchmark, a bounded number of words at a time."""
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")),
                            F.coalesce("text", F.lit("")).cast("binary"))
    block, size = [], 0
    for name, text in rows.toLocalIterator():
        block.append((name, bytes(text)))
        size += len(words_of(bytes(text)))
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block or not size:
        yield block


def contamination(benchmark: DataFrame, size: int = 10) -> Column:
    """What of a ``text`` column occurs in the benchmark, as a struct.

    A window is ``size`` consecutive words of an item; an item of fewer words is one
    window. Fields: n_words; n_hit, the words inside any occurrence of a
    window; items, the sorted ids with occurring windows; hit, the runs of such
    words by number. Words are runs of letters and digits, A-Z in lower case,
    where any character beyond ASCII counts as a letter. Null texts and items have no words; a null id counts as empty.
    """
    found = [_scanner(block, size)(F.col("text").cast("binary")) for block in _blocks(benchmark)]
    return found[0] if len(found) == 1 else _merged(*found)


@F.arrow_udf(FOUND)
def _merged(*found: pa.Array) -> pa.Array:
    """The findings of several automata over the same texts as one."""
    rows = []
    for parts in zip(*(x.to_pylist() for x in found)):
        hit = []
        for run in sorted((x for part in parts for x in part["hit"]), key=lambda x: x["first"]):
            if hit and hit[-1]["last"] >= run["first"] - 1:
                hit[-1]["last"] = max(hit[-1]["last"], run["last"])
            else:
                hit.append(run)
        rows.append({"n_words": parts[0]["n_words"], "n_hit": sum(x["last"] - x["first"] + 1 for x in hit),
                     "items": sorted({i for part in parts for i in part["items"]}), "hit": hit})
    return pa.array(rows, _FOUND)


def spans(text: str, hit: list) -> list[tuple[int, int]]:
    """Start and end character in the original text of runs of hit words."""
    data = text.encode()
    places = [m.span() for m in _WORD.finditer(data.translate(NORMAL))]
    at = lambda byte: len(data[:byte].decode())
    return [(at(places[x["first"]][0]), at(places[x["last"]][1])) for x in hit]
