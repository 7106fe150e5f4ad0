"""Plain restatements of the corpus jobs, for tables that fit in memory.

Documents are (doc_id, text) pairs with distinct ids.
"""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import xxhash

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
ASSIGN = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
                    r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").translate(LOWER)


def in_part(doc_id: int, parts: int, part: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % parts == part


PERSONAL = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def personal_data(docs) -> set:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256)."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = {"email": lambda m: True, "ip": lambda m: all(int(x) <= 255 for x in m[0].split(".")),
              "card": lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m)),
              "phone": lambda m: 10 <= len(digits(m)) <= 15}
    rows = set()
    for doc_id, text in docs:
        found = [[m.span() for m in pattern.finditer(text or "") if checks[kind](m)] for kind, pattern in PERSONAL.items()]
        spans = sorted((a, k, b) for k, own in enumerate(found) for a, b in own)
        rows.add((doc_id, *map(len, found), sha(",".join(f"{list(PERSONAL)[k]}:{a}:{b}" for a, k, b in spans))))
    return rows


def licenses(docs) -> set:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels)."""
    rows = set()
    for doc_id, text in docs:
        words, starts, labels = TERM.findall(lower(text)), [], set()
        for phrase, label in PHRASES.items():
            own = phrase.split()
            for at in range(len(words)):
                if words[at:at + len(own)] == own:
                    starts.append(at)
                    labels.add(label)
        rows.add((doc_id, len(words), len(starts), min(starts, default=None), max(starts, default=None),
                  ",".join(sorted(labels))))
    return rows


def secrets(docs) -> set:
    """(doc_id, n_assign, n_access, n_hex, base_sha256)."""
    rows = set()
    for doc_id, text in docs:
        text = text or ""
        kinds = [[m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6],
                 [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
                 [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]]
        spans = sorted((a, k, b) for k, own in enumerate(kinds) for a, b in own)
        rows.add((doc_id, *map(len, kinds), sha(",".join(
            f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in spans))))
    return rows


def passages(docs, size: int = 20) -> set:
    """(doc_id, n_words, n_removed, kept_sha256)."""
    seen, rows = set(), set()
    for doc_id, text in sorted(docs):
        words = WORD.findall(text or "")
        keep = [True] * len(words)
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            if window in seen:
                keep[at:at + size] = [False] * size
            seen.add(window)
        kept = [w for w, k in zip(words, keep) if k]
        rows.add((doc_id, len(words), len(words) - len(kept), sha(" ".join(kept))))
    return rows


def near_duplicates(docs, shingle: int = 3, bits: int = 2) -> set:
    """(doc_id, fingerprint, component_id)."""
    prints = []
    for doc_id, text in sorted(docs):
        words = WORD.findall(lower(text))
        own = [" ".join(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))] if words else []
        keys = [xxhash.xxh64_intdigest(s.encode(), 42) for s in own]
        prints.append((doc_id, sum(1 << b for b in range(64) if 2 * sum(k >> b & 1 for k in keys) > len(keys))))
    values = np.array([p for _, p in prints], np.uint64)
    group = list(range(len(prints)))

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(values[i + 1:] ^ values[i]) <= bits):
            a, b = sorted((root(i), root(i + 1 + int(j))))
            group[b] = a
    return {(doc_id, f"{p:016x}", prints[root(k)][0]) for k, (doc_id, p) in enumerate(prints)}


def word_model(docs, parts: int = 7, part: int = 2) -> dict:
    """doc_id: (held_out, n_tokens, n_known, train_tokens, base_score)."""
    tokens = {doc_id: [*WORD.findall(lower(text)), None] for doc_id, text in docs}
    counts = Counter(t for doc_id, own in tokens.items() if not in_part(doc_id, parts, part) for t in own)
    total = sum(counts.values())
    return {doc_id: (in_part(doc_id, parts, part), len(own), sum(counts[t] > 0 for t in own), total,
                     sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
            for doc_id, own in tokens.items()}


def pieces(docs, tokenizer, capacity: int = 4096) -> set:
    """(doc_id, piece, start, length, ids_crc32)."""
    rows = set()
    for doc_id, text in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, at in enumerate(range(0, len(ids), capacity)):
            own = ids[at:at + capacity]
            rows.add((doc_id, piece, at, len(own), zlib.crc32(own.tobytes())))
    return rows


def benchmark_leaks(docs, items, size: int = 10) -> set:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)."""
    windows = {}
    for name, text in items:
        words = TERM.findall(lower(text))
        for at in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[at:at + size]), set()).add(str(name))
    rows, sizes = set(), sorted({len(w) for w in windows})
    for doc_id, text in docs:
        words, hit, found = TERM.findall(lower(text)), set(), set()
        for length in sizes:
            for at in range(len(words) - length + 1):
                if names := windows.get(tuple(words[at:at + length])):
                    found |= names
                    hit |= set(range(at, at + length))
        rows.add((doc_id, len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    return rows


def top_products(vectors, every: int = 100, k: int = 10) -> set:
    """(query_id, rank, vec_id, score) of (vec_id, embedding) pairs."""
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    ids, matrix, rows = np.array([i for i, _ in usable]), np.array([v for _, v in usable], np.int64), set()
    for at in np.flatnonzero(ids % every == 0):
        scores = matrix @ matrix[at]
        best = sorted((-int(s), int(i)) for s, i in zip(scores, ids) if i != ids[at])[:k]
        rows |= {(int(ids[at]), rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return rows
