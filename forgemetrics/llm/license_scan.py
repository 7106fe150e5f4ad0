"""Finds license notices in texts by exact set similarity.

A block of text matches a license template if it contains a given share of the
template's distinct words, and all names without which it would be another
license. The join is exact and never compares all pairs:
tokens are ordered by how rare they are in the corpus. If a block matches, the
first few tokens of both must share one (prefix filter); a block with too few
tokens is left out (length filter); where the first shared tokens stand limits
how many can follow (positional filter).

Only built-in functions are used, so texts never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics.llm.staging import written

#: Phrases that name a license wherever their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Sentences by which texts declare their license, and the names that must stand there too, word for word.
#: The label gpl is for any version.
TEMPLATES = [
    ("mit", "released under the MIT license", ["mit"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files", []),
    ("apache-2", "licensed under the Apache license version 2.0", ["apache", "2"]),
    ("cc-by-nc", "licensed under a Creative Commons Attribution NonCommercial 4.0 international license", ["noncommercial"]),
    ("cc-by-nc", "licensed under a Creative Commons Attribution Non Commercial 4.0 international license", ["non commercial"]),
    ("cc-by-sa", "licensed under a Creative Commons Attribution ShareAlike 4.0 international license", ["attribution sharealike"]),
    ("cc-by-nd", "licensed under a Creative Commons Attribution NoDerivatives 4.0 international license", ["attribution noderivatives"]),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 international license", ["attribution 4"]),
    ("cc-by", "licensed under a Creative Commons Attribution 3.0 unported license", ["attribution 3"]),
    ("cc-by", "licensed under a Creative Commons Attribution license", ["attribution license"]),
    ("cc-by", "licensed under CC BY 4.0", ["cc by 4"]),
    ("gpl-3", "this work is licensed under the GNU general public license version 3", ["gnu general public", "3"]),
    ("gpl-3", "this work is licensed under the GNU general public license v3", ["gnu general public", "v3"]),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
            "GNU general public license", ["gnu general public"]),
    ("gpl", "released under the GNU general public license", ["gnu general public"]),
    ("gpl", "released under the GNU GPL", ["gnu gpl"]),
    ("lgpl", "released under the GNU lesser general public license", ["gnu lesser general public"]),
    ("lgpl", "released under the GNU library general public license", ["gnu library general public"]),
    ("agpl", "released under the GNU Affero general public license", ["gnu affero general public"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met", []),
    ("proprietary", "all rights reserved no part of this publication may be reproduced", []),
]
#: Least words of a block. One has twice the words of the longest template or more, and each begins
#: half a block after the one before, so that no notice is cut in all of them.
BLOCK = 64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalized(text: Column) -> Column:
    """The words of a text, each followed by one space, with one space before the first.

    Words are runs of letters and digits with A-Z in lower case; characters beyond ASCII count as letters.
    """
    plain = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER),
                             r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.concat(F.lit(" "), F.ltrim(F.concat(F.rtrim(plain), F.lit(" "))))


def _words(line: Column) -> Column:
    return F.filter(F.split(line, " "), lambda w: w != "")


def _count_words(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) - 1


def _places(line: Column, phrase: str) -> Column:
    """How often a phrase stands in a line, and the numbers of its first and last place; null if nowhere.

    The text is cut at the phrase. Spaces are doubled for that, so that phrases
    side by side don't share one.
    """
    double = lambda text: F.replace(text, F.lit(" "), F.lit("  "))
    cut = F.split(F.replace(double(line), F.lit(f" {phrase.replace(' ', '  ')} "), F.lit("\n")), "\n")
    words = lambda part: F.floor((F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))) / 2)
    last = _count_words(line) - words(F.element_at(cut, -1)) - phrase.count(" ") - 1
    return F.when(F.contains(line, F.lit(f" {phrase} ")), F.struct(
        (F.size(cut) - 1).cast("long").alias("n"), words(cut[0]).alias("first"), last.cast("long").alias("last")))


def template_table(spark: SparkSession, templates: list[tuple], threshold: float) -> DataFrame:
    """Templates with their number of words, distinct tokens, how many of them a block must hold, and the names it must hold.

    A template is a label, a text and, if it has any, a list of names.
    """
    rows = spark.createDataFrame([(*t, [])[:3] for t in templates], "label string, template string, names array<string>")
    words = _words(normalized(F.col("template")))
    tokens = F.array_distinct(words)
    return rows.select("label", F.monotonically_increasing_id().alias("template"), tokens.alias("tokens"), F.size(words).alias("length"),
                       F.transform("names", normalized).alias("names")).withColumn(
        "needed", F.ceil(F.size("tokens") * F.lit(threshold) - 1e-9).cast("int"))


def scan(docs: DataFrame, threshold: float = 0.8, templates: list[tuple] | None = None) -> DataFrame:
    """License labels of every document.

    Returns doc_id, n_words, n_base (places where a phrase of PHRASES stands),
    first_word and last_word (the least and greatest start of these, counted in
    words from 0, else null), base_labels and labels (sorted and joined by
    commas), and score: 1 where a phrase stands, else the largest share of a
    template found in a block, or 0 if below ``threshold``. A null or empty text
    has no words and no labels. Rows with equal ids are kept apart.
    """
    spark, templates = docs.sparkSession, TEMPLATES if templates is None else templates
    wanted = template_table(spark, templates, threshold)
    local = wanted.collect()  # as many rows as templates were passed
    vocabulary, names = (sorted({x for r in local for x in r[column]}) for column in ("tokens", "names"))
    line = F.col("line")

    step = max([BLOCK // 2, *(r["length"] for r in local)])

    # One pass over the texts keeps counts, and the blocks that hold enough words of some template.
    own = F.array_intersect(F.split(line, " "), F.lit(vocabulary).cast("array<string>"))
    named = lambda text, names: F.filter(names, lambda name: F.contains(text, name))
    strings = lambda values: F.lit(values).cast("array<string>")
    enough = F.exists(F.array(*(F.struct(strings(r["tokens"]).alias("tokens"), F.lit(r["needed"]).alias("needed"),
                                         strings(r["names"]).alias("names")) for r in local)), lambda t: (
        F.size(F.array_except(t.names, F.col("named"))) == 0) & (
        F.size(F.array_intersect(F.col("own"), t.tokens)) >= t.needed)) if local else F.lit(False)
    words = _words(line)

    def block(k: Column) -> Column:
        part = F.slice(F.col("words"), k * step + 1, 2 * step)
        return F.concat(F.array_intersect(part, F.col("own")),
                        named(F.concat(F.lit(" "), F.array_join(part, " "), F.lit(" ")), F.col("named")))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((_count_words(line) - 1) / step).cast("int")), block)
    least = min((r["needed"] for r in local), default=0)
    places = F.array(*(
        F.struct(F.lit(label).alias("label"), _places(line, phrase).alias("at")) for phrase, label in PHRASES.items()))
    found = F.filter(places, lambda p: p.at.isNotNull())
    rows = docs.select(F.col("doc_id"), normalized(F.col("text")).alias("line")).select(
        "doc_id", "line", own.alias("own"), named(line, strings(names)).alias("named")).select(
        "doc_id", _count_words(line).cast("long").alias("n_words"), found.alias("found"),
        F.when(enough, line).alias("line"), "own", "named")
    rows = rows.select("doc_id", "n_words", "found", "line", "own", "named", F.when(line.isNotNull(), words).alias("words"))
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", "found",
                       F.when(line.isNotNull(), F.array_distinct(
                           F.filter(blocks, lambda b: F.size(b) >= max(1, least)))).alias("blocks"))
    rows = written(rows)

    matched = similar(rows.select("row", F.explode("blocks").alias("tokens")), wanted)
    best = matched.groupBy("row").agg(F.collect_set("label").alias("similar"), F.max("score").alias("score"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return rows.join(best, "row", "left").select(
        "doc_id", "n_words", F.aggregate("found.at.n", F.lit(0).cast("long"), lambda a, n: a + n).alias("n_base"),
        F.array_min("found.at.first").alias("first_word"), F.array_max("found.at.last").alias("last_word"),
        listed(F.col("found.label")).alias("base_labels"),
        listed(F.concat("found.label", F.coalesce("similar", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("found") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"))


def similar(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    """Rows (row, label, score) for every block (row, tokens) and template that match.

    ``templates`` has label, template, tokens, needed and names. A block's tokens
    include the names in it. The score is the share of the template's tokens in the block.
    """
    # Many blocks hold the same few tokens: each set is compared once.
    sets = blocks.select("row", F.array_sort("tokens").alias("tokens"))
    distinct = sets.groupBy("tokens").agg(F.count("*").alias("n"))
    # Tokens in no template match nothing; the order of the others, rarest first, is the same on both sides.
    known = templates.select(F.explode("tokens").alias("token")).distinct()
    often = distinct.select(F.explode("tokens").alias("token"), "n").groupBy("token").agg(F.sum("n").alias("n"))
    order = F.lit([r["token"] for r in known.join(often, "token", "left").orderBy(
        F.coalesce("n", F.lit(0)), "token").collect()]).cast("array<string>")  # the templates' words, no more
    least = templates.agg(F.min("needed")).first()[0] or 1
    ranked = F.array_sort(F.transform(F.array_intersect("tokens", order), lambda t: F.array_position(order, t)))

    left = templates.withColumn("ordered", ranked).withColumn("size", F.size("ordered"))
    left = left.select("label", "template", "needed", "names", "size", F.col("ordered").alias("wanted"), F.posexplode(
        F.slice("ordered", 1, F.col("size") - F.col("needed") + 1)).alias("at", "token"))
    right = distinct.withColumn("ordered", ranked).where(F.size("ordered") >= least)
    right = right.select("tokens", "ordered", F.posexplode(
        F.slice("ordered", 1, F.size("ordered") - least + 1)).alias("place", "token"))
    reach = 1 + F.least(F.col("size") - F.col("at") - 1, F.size("ordered") - F.col("place") - 1)
    pairs = right.join(F.broadcast(left), "token").where(
        (F.size("ordered") >= F.col("needed"))  # length
        & (reach + F.least("at", "place") >= F.col("needed"))  # position
        & F.forall("names", lambda name: F.array_contains("tokens", name)))
    shared = F.size(F.array_intersect("ordered", "wanted"))
    matched = pairs.dropDuplicates(["tokens", "template"]).withColumn("shared", shared).where("shared >= needed").select(
        "tokens", "label", (F.col("shared") / F.col("size")).alias("score"))
    return sets.join(matched, "tokens").select("row", "label", "score")
