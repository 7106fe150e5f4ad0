"""Repair and trie of conversations against plain restatements. All turns are made up."""

import hashlib
import random
from functools import cache

import pytest

from forgemetrics.llm import conversation_repair, conversation_trie
from forgemetrics.llm.digests import joined_sha256

SCHEMA = "conv_id long, turn long, role string, text string, n long, depth string"
ROLES = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
TEXTS = ["Yes.", "No!", "Why?  \n", "cut off", "", " \t\n", None, "Wörter gehen aus。", "x" * 50_000 + "."]


def turns_of(seed: int, conversations: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for conv in range(conversations):
        for turn in range(rng.choice([0, 1, 2, 3, 5, 8, 30]) if conv else 200):
            rows.append((conv, None if rng.random() < 0.02 else turn + rng.randint(0, 1), rng.choice(ROLES),
                         rng.choice(TEXTS) if conv else f"{turn}."))
    rows += [(None, 1, "user", "Lost."), (3, 5, "user", "Same."), (3, 5, "user", "Same.")]
    rng.shuffle(rows)
    return rows


def by_conversation(rows: list[tuple]) -> dict[int, list[tuple]]:
    found = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            found.setdefault(conv, []).append((turn, role or "", text or ""))
    return {c: sorted(own, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])) for c, own in found.items()}


def repair(own: list[tuple]) -> tuple:
    """Faults, cost and audit of one conversation, and its repaired turns."""
    faults, seen = [], set()
    for _, role, text in own:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def best(at: int, before: str, fresh: int) -> tuple[int, str, tuple]:
        """Cheapest way on, where ``fresh`` new turns in a row were the last edits."""
        due = "a" if before == "u" else "u"
        named = {"u": "user", "a": "assistant"}[due]
        ways = [(0, "", ())] if at == len(own) and before in ("", "a") else []
        if fresh < 3:
            cost, audit, kept = best(at, due, fresh + 1)
            ways.append((cost + 2, "I" + audit, ((named, ""), *kept)))
        if at < len(own):
            _, role, text = own[at]
            cost, audit, kept = best(at + 1, before, 0)
            ways.append((cost + 3, "D" + audit, kept))
            if faults[at] not in ("blank", "duplicate"):
                extra = faults[at] == "truncated"
                cost, audit, kept = best(at + 1, due, 0)
                ways.append((cost + 2 + extra, "R" + audit, ((named, text), *kept)))
                if role[:1] == due or role[:1] == "s" and before == "":
                    cost, audit, kept = best(at + 1, role[0], 0)
                    ways.append((cost + extra, "K" + audit, ((role, text), *kept)))
        return min(ways, default=(10**9, "", ()))

    turns = [t for t, _, _ in own if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:])]
    cost, audit, kept = best(0, "", 0)
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit), kept


def test_repair_equals_trying_all_edits(spark):
    rows = turns_of(1, 150)
    summary, kept = conversation_repair.repaired(
        spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA).repartition(4))
    got = {r[0]: tuple(r)[1:] for r in summary.collect()}
    texts = {}
    for r in sorted(kept.collect()):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    expected = {c: repair(own) for c, own in by_conversation(rows).items()}
    assert got == {c: x[0] for c, x in expected.items()}
    assert texts == {c: list(x[1]) for c, x in expected.items() if x[1]}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def trie(conversations: dict[int, list[tuple[str, str]]]) -> set:
    members = {}
    for conv, own in conversations.items():
        for depth in range(len(own) + 1):
            members.setdefault(tuple(own[:depth]), []).append(conv)
    children = {}
    for key in members:
        if key:
            children.setdefault(key[:-1], []).append(key)

    leaves, saved = {}, {}
    for key in sorted(members, key=len, reverse=True):
        below = children.get(key, [])
        leaves[key] = sum(leaves[k] for k in below) or 1
        saved[key] = sum(saved[k] for k in below) + (len(members[key]) - 1) * len(key[-1][1].split() if key else [])
    return {(min(own), len(key), min(members[key[:-1]]) if key else None, len(own), len(children.get(key, [])), leaves[key],
             saved[key], sha(",".join(map(str, sorted(c for c in own if len(conversations[c]) == len(key))))))
            for key, own in members.items()}


@pytest.mark.parametrize("seed, conversations", [(2, 300), (3, 1)])
def test_trie_equals_plain_prefixes(spark, seed, conversations):
    """Some begin alike for hundreds of turns, some are copies, some have no turn."""
    rng = random.Random(seed)
    long = [(rng.choice(ROLES) or "", f"{k} words here") for k in range(400)]
    rows, own = [], {}
    for conv in range(5, 5 + conversations):
        own[conv] = long[:rng.choice([0, 1, 2, 2, 2, 5, 40, 399])] + [("user", rng.choice("abc"))] * rng.randint(0, 2)
        rows += [(conv, turn, role or None, text) for turn, (role, text) in enumerate(own[conv])]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in own], "conv_id long")
    found = conversation_trie.prefix_trie(spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA), ids)
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == trie(own)


def test_no_conversation(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.prefix_trie(none).isEmpty()
    assert all(t.isEmpty() for t in conversation_repair.repaired(none))


def test_joined_digest_over_many_blocks(spark):
    rows = spark.range(50_000).selectExpr("id % 3 as k", "id as place", "cast(id as string) as piece")
    got = {tuple(r) for r in joined_sha256(rows, ["k"], ", ").collect()}
    assert got == {(k, sha(", ".join(map(str, range(k, 50_000, 3))))) for k in range(3)}
