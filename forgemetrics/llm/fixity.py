"""Audits replicas of web archives with Merkle trees.

Each record of an archive is hashed, ordered ranges of offsets are hashed over
their records, and ranges of ranges up to one root for each archive. Replicas
that agree have equal roots. Where roots differ, only the branches that differ
are followed down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgemetrics.llm.staging import written

#: Bytes in a range of the lowest level, and ranges in one of the next.
RANGE, FAN = 1 << 18, 16


def warc_record(page_id: Column, url: Column, html: Column) -> Column:
    """The bytes of a page's WARC record. Nulls count as empty."""
    text = lambda value: F.coalesce(value.cast("string"), F.lit(""))
    body = text(html).cast("binary")
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), text(page_id),
                    F.lit(">\r\nWARC-Target-URI: "), text(url), F.lit("\r\nContent-Length: "),
                    F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def placed(records: DataFrame, order: list[str], per_file: int = 5_000) -> DataFrame:
    """Records given their ``file`` and ``offset``, when written in order to files of ``per_file`` at most.

    ``records`` needs ``length``, a record's bytes, and should hold digests rather than the
    records, as all its columns are sorted. Files are cut by number, so many records with equal or
    missing ids spread over many files. Numbers of files ascend, with gaps.
    """
    numbered = written(records.withColumn("row", F.monotonically_increasing_id()).orderBy(*order, "row").drop("row").withColumn(
        "number", F.monotonically_increasing_id()))
    before = Window.partitionBy("file").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    # A new task's numbers start anew at a multiple of 2**33, which cuts a file short there.
    file = (F.shiftright("number", 33) * (2**33 // per_file + 1) + F.floor(F.col("number") % 2**33 / per_file)).cast("long")
    return numbered.withColumn("file", file).withColumn(
        "offset", F.coalesce(F.sum(F.col("length").cast("long")).over(before), F.lit(0).cast("long"))).drop("number")


def tree(records: DataFrame) -> list[DataFrame]:
    """Levels of the hash trees, records first and roots last: file, place and digest.

    A record's place is its offset, a range's its number in the file. Rows with a null file or offset are left out.
    Several records at one offset have one digest together, whatever their order.
    """
    digest = F.col("digest") if "digest" in records.columns else F.sha2(F.coalesce("record", F.lit(b"")), 256)
    leaves = records.where(F.col("file").isNotNull() & F.col("offset").isNotNull()).select(
        "file", F.col("offset").alias("place"), digest.alias("digest"))
    number, total = F.count(F.lit(1)), F.sum(F.xxhash64("digest").cast("decimal(38,0)"))
    together = F.sha2(F.concat_ws(" ", number, F.min("digest"), F.max("digest"), total).cast("binary"), 256)
    leaves = leaves.groupBy("file", "place").agg(F.when(number == 1, F.min("digest")).otherwise(together).alias("digest"))
    levels, size = [written(leaves)], RANGE
    while True:
        ordered = F.array_sort(F.collect_list(F.struct("place", "digest")))
        levels.append(written(levels[-1].groupBy("file", F.floor(F.col("place") / size).alias("range")).agg(
            F.sha2(F.to_json(ordered).cast("binary"), 256).alias("digest")).withColumnRenamed("range", "place")))
        if not levels[-1].where("place > 0").take(1):
            return levels
        size = FAN


def audit(one: DataFrame, other: DataFrame) -> DataFrame:
    """Records (file, offset) in which two replicas differ, with the digest in each.

    Both inputs have file, offset and record, or in place of the record its
    ``digest``, lowercase hex SHA-256. A digest is null where the replica lacks the record. Equal replicas and empty ones give no rows.
    """
    trees = [tree(one), tree(other)]
    height = max(map(len, trees))
    sizes = [RANGE] + [FAN] * height
    for levels in trees:  # a shorter replica has its roots above those of its own that are there
        while len(levels) < height:
            levels.append(written(levels[-1]))
    differ = None
    for level in reversed(range(height)):
        sides = [levels[level] for levels in trees]
        if differ is not None:
            above = differ.select("file", F.col("place").alias("above"))
            sides = [side.withColumn("above", F.floor(F.col("place") / sizes[level])).join(
                above, ["file", "above"], "left_semi").drop("above") for side in sides]
        left, right = (side.withColumnRenamed("digest", name) for side, name in zip(sides, ("digest", "other_digest")))
        differ = written(left.join(right, ["file", "place"], "full").where(~F.col("digest").eqNullSafe(F.col("other_digest"))))
    return differ.withColumnRenamed("place", "offset")
