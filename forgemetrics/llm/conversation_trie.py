"""The trie of conversation beginnings, with totals over every subtree.

Two conversations share a node for as long as their turns are the same. Totals over
subtrees are rolled up by centroids: in a subtree, the nodes that hold about half
of its turns or more stand on one path, from its top down to its centroid. Taking
that path away leaves components of half the size at most, which are
split in the same way. Totals are then added from the smallest components up:
each component's total once, where it hangs on its path, and along the path to the
top. The number of steps is the logarithm of the number of turns at most,
however long a conversation is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgemetrics.llm.digests import joined_sha256
from forgemetrics.llm.staging import written

NODE = ["conv", "depth"]
_TOTALS = ["n_leaves", "saved_tokens"]


def _places(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """One row for each conversation and depth, from 0, with a key of all turns down to there.

    The key combines hashes of each turn and its depth by exclusive or, so a
    conversation of any length is keyed in one pass over its sorted turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.sha2(F.concat(F.length(role), F.lit(":"), role, text).cast("binary"), 256)
    known = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("kind"), "turn", role.alias("role"),
        content.alias("content"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    every = known.select("conv_id")
    if ids is not None:
        every = every.union(ids.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")))
    roots = every.distinct().withColumns({"kind": F.lit(0), "words": F.lit(0).cast("long")})
    order = Window.partitionBy("conv_id").orderBy("kind", F.asc_nulls_first("turn"), "role", "content")
    rows = known.unionByName(roots, allowMissingColumns=True).withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
    key = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "depth", "content")).over(order)
    below = F.count(F.lit(1)).over(Window.partitionBy("conv_id")) - F.col("depth")
    return rows.select("conv_id", "depth", "words", key(1).alias("a"), key(2).alias("b"), below.alias("below"))


def _tree(places: DataFrame) -> DataFrame:
    """The places with their node (``conv``, its least member, and ``depth``), parent and centroid path."""
    key = ["depth", "a", "b"]
    shared = places.groupBy(*key).agg(F.min("conv_id").alias("conv"), F.count(F.lit(1)).alias("n_convs"),
                                      F.sum("below").alias("size")).where("n_convs > 1")
    rows = places.join(shared, key, "left").select(
        "conv_id", "depth", "words", (F.col("below") == 1).alias("last"), F.coalesce("conv", "conv_id").alias("conv"),
        F.coalesce("n_convs", F.lit(1)).alias("n_convs"),
        # Nodes on one path have sizes between the same powers of two.
        F.length(F.bin("size")).alias("band"))
    order = Window.partitionBy("conv_id").orderBy("depth")
    above = lambda name: F.lag(name).over(order)
    rows = rows.withColumns({
        "parent": above("conv"), "of_shared": F.coalesce(above("n_convs") > 1, F.lit(False)),
        "top": F.col("band").isNotNull() & ~F.coalesce(above("band") == F.col("band"), F.lit(False))})
    return rows.withColumns({
        "level": F.sum(F.col("top").cast("int")).over(order),
        "path": F.last(F.when(F.col("top"), F.struct("conv", "depth")), ignorenulls=True).over(order)})


def rolled_up(nodes: DataFrame, totals: list[str]) -> DataFrame:
    """``nodes`` with each of ``totals`` summed over the subtree of every node.

    Nodes have conv and depth for their key, parent (at one depth less), the
    number of centroid paths above them as ``level``, and ``path`` and ``top`` for
    their own path. Each level is written, so a lost executor costs no more than that level.
    """
    path = Window.partitionBy("path").orderBy(F.desc("depth"))
    deepest = nodes.agg(F.max("level")).first()[0] or 0
    done, hanging = [], None
    for level in range(deepest, 0, -1):
        part = nodes.where(F.col("level") == level)
        if hanging is not None:
            part = part.join(hanging, NODE, "left").withColumns(
                {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in totals}).select(*nodes.columns)
        part = written(part.withColumns({c: F.sum(c).over(path) for c in totals}))
        hanging = part.where("top").groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth")).agg(
            *(F.sum(c).alias(f"more_{c}") for c in totals))
        done.append(part)
    out = done[0] if done else nodes
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie, from the root without text, for conversations of conv_id, turn, role and text.

    Turns stand in order of ``turn``, nulls first, then of role and text; a null role
    or text counts as empty, and rows without conv_id take no part. ``ids`` may name
    conversations that have no turn. No conversation gives no node.

    Columns: conv_id (the smallest member), depth, parent_conv_id (null for
    the root), n_convs (conversations that begin so), n_children, n_leaves (nodes
    without children in the subtree), saved_tokens (words that need no second
    pass if each node of the subtree is read once), and ends_sha256 (digest of
    the ids of conversations that end there, ascending, joined by commas).
    """
    rows = written(_tree(written(_places(turns, ids))))
    nodes = rows.where("conv_id = conv")
    lone = F.col("n_convs") == 1
    children = nodes.where("of_shared").groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(lone).alias("chains"))
    shared = nodes.where(~lone).join(children, NODE, "left").select(
        *NODE, "parent", "n_convs", "level", "path", "top", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(F.col("chains")).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    ends = rows.where(F.col("last") & ~lone).select(
        *NODE, F.col("conv_id").alias("place"), F.col("conv_id").cast("string").alias("piece"))
    shared = rolled_up(written(shared), _TOTALS).join(joined_sha256(ends, NODE, ","), NODE, "left")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    empty = digest(F.lit(""))
    # A node of one conversation heads a single chain.
    chains = nodes.where(lone).select(
        *NODE, "parent", "n_convs", F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("last"), digest(F.col("conv").cast("string"))).otherwise(empty).alias("sha256"))
    return shared.select(*chains.columns).union(chains).select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("sha256", empty).alias("ends_sha256"))
