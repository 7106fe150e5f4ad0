"""Finds credentials in texts, also those whose parts stand apart.

Some strings are secrets by their form. Others - a bare identifier, a random-looking string, a
host address - mean little alone. Such weak candidates are joined by their
intervals within a scope around each: a candidate is reported only
when a part that complements it stands there too. An address that holds a user
and a password completes itself. What stands inside an address is part of it
and no company for it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Weak candidates: each counts only beside one of the kinds named in COMPLEMENTS.
IDENTIFIER = re.compile(r"""(?:user(?:name)?|login|client_?id|account_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
                        re.ASCII | re.IGNORECASE)
SECRET = re.compile(r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[a-z])(?=[A-Za-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}={0,2}")
ENDPOINT = re.compile(r"\b(?:https?|ftp|jdbc:\w+|postgres(?:ql)?|mysql|redis|mongodb(?:\+srv)?)://[^\s\"'<>]+", re.ASCII)
KINDS = ["assign", "access", "hex", "identifier", "secret", "endpoint"]
LOGIN = re.compile(r"://[^\s/:@]+:[^\s/@]+@")
COMPLEMENTS = {"identifier": {"assign", "hex", "secret"}, "secret": {"access", "identifier", "endpoint"},
               "endpoint": {"assign", "access", "secret"}}
#: Characters on either side of a candidate within which some of its complement must stand.
SCOPE = 200
#: How often each kind's own letters must be there for its pattern to be tried.
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_NAMES = ("user", "login", "id")

Span = tuple[str, int, int]


def is_random(key: str) -> bool:
    """Whether capitals, small letters and digits alternate as in a generated key.

    In a random key three neighbours in five differ in kind; in names, paths and
    dates, which change kind at the edge of a word, far fewer do.
    """
    kinds = ["A" if c.isupper() else "a" if c.islower() else "0" for c in key if c.isalnum()]
    return 5 * sum(a != b for a, b in zip(kinds, kinds[1:])) >= 2 * (len(kinds) - 1)


def strong(text: str) -> list[Span]:
    """Spans that are secrets by their form, leftmost and not overlapping within a kind."""
    low, found = text.lower(), []
    if any(word in low for word in _KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def weak(text: str) -> list[Span]:
    """Spans that are secrets only in company."""
    found = []
    if ("=" in text or ":" in text) and any(word in text.lower() for word in _NAMES):
        found += [("identifier", *m.span()) for m in IDENTIFIER.finditer(text)]
    if "://" in text:
        found += [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)]
    return found + [("secret", *m.span()) for m in SECRET.finditer(text) if is_random(m[0])]


def linked(parts: list[Span], candidates: list[Span], scope: int = SCOPE) -> list[Span]:
    """The candidates that have a complementary part within ``scope`` characters.

    A candidate that overlaps a part isn't returned, as the part is already
    known, but the others may have it for their complement. Of two spans of
    which one holds the other, neither complements the other.
    """
    parts = sorted(parts, key=lambda x: x[1])
    ends: list[int] = []
    for _, _, end in parts:
        ends.append(max(end, ends[-1] if ends else 0))
    starts = [x[1] for x in parts]
    apart = [c for c in candidates
             if not (at := bisect_left(starts, c[2])) or ends[at - 1] <= c[1]]
    # Spans of one kind don't overlap, so their ends are in order too.
    places: dict[str, tuple[list[int], list[int]]] = {}
    for kind, start, end in sorted(parts + candidates, key=lambda x: x[1]):
        own = places.setdefault(kind, ([], []))
        own[0].append(start)
        own[1].append(end)

    def near(candidate: Span) -> bool:
        kind, start, end = candidate
        for other in COMPLEMENTS[kind]:
            first, last = places.get(other, ([], []))
            at = bisect_left(last, start - scope)
            while at < len(last) and first[at] <= end + scope:
                if not (start <= first[at] and last[at] <= end or first[at] <= start and end <= last[at]):
                    return True
                at += 1
        return False

    return [c for c in apart if near(c)]


def holds_login(text: str, span: Span) -> bool:
    """Whether the span is an address with a user and a password in it."""
    return span[0] == "endpoint" and LOGIN.search(text, span[1], span[2]) is not None


def secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """Strong spans, and all spans to report; both by start, then kind."""
    if not text:
        return [], []
    base, candidates = strong(text), weak(text)
    order = lambda x: (x[1], KINDS.index(x[0]))
    found = {c for c in candidates if holds_login(text, c)}.union(linked(base, candidates) if candidates else ())
    return sorted(base, key=order), sorted([*base, *found], key=order)


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_SPANS = pa.struct([("base", pa.list_(_SPAN)), ("spans", pa.list_(_SPAN))])


@F.arrow_udf(from_arrow_type(_SPANS))
def _spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        found = [secrets(t.as_py()) for t in batch]
        yield pa.StructArray.from_arrays(
            [pa.array([[dict(zip(("kind", "start", "end"), x)) for x in row[k]] for row in found], pa.list_(_SPAN))
             for k in (0, 1)], ["base", "spans"])


def secret_spans() -> Column:
    """Secrets of a ``text`` column, as a struct of two arrays of (kind, start, end).

    ``base`` has those known by form: assign, access and hex. ``spans`` has the
    weak candidates with a complement in reach too: identifier, secret and
    endpoint. Places are characters, the end exclusive. A null text has none.
    """
    return _spans("text")


@F.arrow_udf(StringType())
def _redacted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield pa.array([redact(t.as_py()) for t in batch], pa.string())


def redact(text: str | None) -> str | None:
    """The text with a mark like [HEX] in place of each secret; overlapping secrets get the first one's mark.

    An address stays, whatever stands beside it, unless it holds a password.
    """
    kept, at = [], 0
    for kind, start, end in secrets(text)[1]:
        if kind == "endpoint" and not holds_login(text, (kind, start, end)):
            continue
        if start >= at:
            kept += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*kept, text[at:]]) if kept else text


def redacted() -> Column:
    """A ``text`` column with its secrets replaced; nulls stay null."""
    return _redacted("text")
