"""Repairs the turn structure of conversations by the cheapest edits.

A conversation should be empty, or take turns between user and assistant,
after an optional system turn, and end with the assistant. What to do with a
turn depends only on the roles and faults from there to the end, and on the
role before. Conversations are therefore reduced to signatures, one letter for
each turn, and the distinct signatures are merged from their ends into an
acyclic word graph. The cheapest way to the end is worked out once for each node of
the graph and role before it, however many conversations pass through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgemetrics.llm.staging import written

SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

# What stands before a turn: nothing, a system, a user or an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_KEPT = {"s": {_NOTHING: _SYSTEM}, "u": {_NOTHING: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
#: The only role that a new or renamed turn can have there.
_DUE = [_USER, _USER, _ASSISTANT, _USER]
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}

#: Cheapest cost to the end and the first edit on that way, by what stands before.
Node = list[tuple[int, str]]


def _with_inserts(node: Node) -> Node:
    for _ in range(2):
        node = [min(way, (INSERT + node[_DUE[before]][0], "I")) for before, way in enumerate(node)]
    return node


END = _with_inserts([(0, ""), (1 << 60, ""), (1 << 60, ""), (0, "")])


def node(letter: str, after: Node) -> Node:
    """The node for a turn, given the one behind it. Of equal costs the edit first in the alphabet wins."""
    ways = []
    for before in range(4):
        options = [(DELETE + after[before][0], "D")]
        if letter != "x":
            extra = TRUNCATED if letter.isupper() else 0
            options.append((REROLE + extra + after[_DUE[before]][0], "R"))
            kept = _KEPT.get(letter.lower(), {}).get(before)
            if kept is not None:
                options.append((KEEP + extra + after[kept][0], "K"))
        ways.append(min(options))
    return _with_inserts(ways)


def walk(signature: str, nodes: list[Node]) -> list[dict]:
    """The cheapest edits: each with its letter, its turn's number (none for a new turn) and a new role."""
    edits, before, at = [], _NOTHING, 0
    while edit := nodes[len(signature) - at][before][1]:
        due = _DUE[before]
        if edit == "K":
            before = _KEPT[signature[at].lower()][before]
        elif edit != "D":
            before = due
        at += edit != "I"
        edits.append({"edit": edit, "n": None if edit == "I" else at, "role": _ROLE[due] if edit in "RI" else None})
    return edits


_EDIT = pa.struct([("edit", pa.string()), ("n", pa.int64()), ("role", pa.string())])


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures come sorted by their reverse, so those with a common end stand together and share its nodes."""
    last, nodes = "", [END]
    for batch in batches:
        for tail in batch.column("tail").to_pylist():
            shared = len(commonprefix((last, tail)))
            del nodes[shared + 1:]
            for letter in tail[shared:]:
                nodes.append(node(letter, nodes[-1]))
            last = tail
            yield pa.RecordBatch.from_arrays(
                [pa.array([tail[::-1]]), pa.array([nodes[-1][_NOTHING][0]], pa.int64()),
                 pa.array([walk(tail[::-1], nodes)], pa.list_(_EDIT))], ["signature", "cost", "edits"])


def flagged(turns: DataFrame) -> DataFrame:
    """Turns with their number ``n`` in the conversation, first ``fault``, signature ``letter`` and ``illegal``.

    Faults are blank (nothing but white space), duplicate (role and text seen
    earlier) and truncated (no full stop, exclamation or question mark at the end).
    ``illegal`` marks a role that can't follow the one before.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    initial = F.substring("role", 1, 1)
    rows = rows.withColumn("n", F.row_number().over(order).cast("long")).withColumn(
        "illegal", ~F.concat(F.lag(initial).over(order), initial).isin("su", "ua", "au"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("n")) > 1
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    rows = rows.withColumn("fault", F.when(end == "", "blank").when(seen, "duplicate").when(
        ~end.isin(".", "!", "?"), "truncated"))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return rows.withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), "x").when(
        F.col("fault") == "truncated", F.upper(known)).otherwise(known))


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repair of each conversation, and the turns it then has.

    ``turns`` has conv_id, turn, role and text; other columns don't matter, and
    rows without conv_id take no part. A null role or text counts as empty. Turns
    stand in order of ``turn``, nulls first, then of role and text.

    Keeping a turn costs nothing, renaming its role 2, deleting it 3 and a new
    empty turn 2; blank and duplicate turns must go, and truncated ones that stay cost 1.

    The first table has conv_id, gaps (turn numbers missing between the least and the
    greatest), blank, duplicate, truncated, illegal, cost, and audit: the edits'
    initials in order (Keep, Rerole, Delete, Insert), of the cheapest ways the first in the
    alphabet. The second has conv_id, place (from 1), role and text.
    """
    rows = written(flagged(turns))
    count = lambda condition, name: F.count_if(condition).alias(name)
    letters = F.array_sort(F.collect_list(F.struct("n", "letter")))
    shapes = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(count(F.col("fault") == fault, fault) for fault in ("blank", "duplicate", "truncated")),
        count(F.col("illegal"), "illegal"),
        F.array_join(F.transform(letters, lambda x: x.letter), "").alias("signature"))
    shapes = written(shapes)
    tails = shapes.select(F.reverse("signature").alias("tail")).distinct()
    solved = tails.repartitionByRange("tail").sortWithinPartitions("tail").mapInArrow(
        _solved, "signature string, cost long, edits array<struct<edit: string, n: long, role: string>>")
    plans = written(shapes.join(solved, "signature"))
    audit = F.array_join(F.transform("edits", lambda x: x.edit), "").alias("audit")
    edits = plans.select("conv_id", F.posexplode(F.filter("edits", lambda x: x.edit != "D")).alias("at", "e")).select(
        "conv_id", (F.col("at") + 1).cast("long").alias("place"), "e.n", F.col("e.role").alias("new_role"))
    texts = rows.select("conv_id", "n", "role", "text")
    kept = edits.join(texts, ["conv_id", "n"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return plans.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", audit), kept
