"""Following a folder of landed JSON files, one API page a line.

A line that was cut off, run together with another or holds a value of the wrong
type must not stop the collection, nor pass for a page. Such lines are
kept apart with the name of their file, and the others are loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics import schemas
from forgemetrics.sources import snapshots

_COLUMNS = [f.name for f in schemas.API_PAGES.fields]


def _parsed() -> Column:
    """The line as a page; ``damage`` holds the line if a value doesn't have the declared type."""
    declared = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.API_PAGES.fields)
    return F.from_json("line", f"{declared}, damage string", {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "damage"})


def _is_one_value() -> Column:
    """Whether the line is a single JSON value; between brackets, anything before or behind it breaks the array."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), F.col("line"), F.lit("]"))) == 1, F.lit(False))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """The pages of ``line`` texts, with ``broken``; a broken line has no other value, not even those still readable."""
    read = lines.select("*", _parsed().alias("page"))
    broken = ~_is_one_value() | F.col("page.damage").isNotNull() | F.col("page").isNull()
    read = read.withColumn("broken", broken)
    return read.select("line", "file", *(F.when(~F.col("broken"), F.col("page")[c]).alias(c) for c in _COLUMNS), "broken")


def follow_json_pages(spark: SparkSession, source: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, once: bool = True):
    """Start loading the files of a folder as they land; returns the query.

    Each micro-batch is one version under ``target``, with its lines and its
    quarantine, tagged with the batch id: a batch repeated after a stop is skipped.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.text(source).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("file"))

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = parsed_lines(batch)
        snapshots.publish_snapshot(spark, target, {
            "pages": rows.drop("line", "file"), "quarantine": rows.where("broken").select("file", "line")}, batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def loaded_lines(spark: SparkSession, target: str) -> DataFrame:
    """Every line loaded so far: the columns of a page, and ``broken``."""
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schemas.API_PAGES.fields)}, broken boolean"
    folders = snapshots.committed_folders(spark, target, "pages")
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def quarantined_lines(spark: SparkSession, target: str) -> DataFrame:
    """The text of every broken line, and its file."""
    folders = snapshots.committed_folders(spark, target, "quarantine")
    return spark.read.schema("file string, line string").parquet(*folders) if folders else spark.createDataFrame(
        [], "file string, line string")
