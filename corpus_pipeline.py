"""Turns a table of raw documents into packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written and read again before the next stage. All but the last return the
documents they keep, with the columns they came with. ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics.llm import decontaminate, near_dedup, packing, quality, secret_scan
from forgemetrics.llm.staging import written


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels in the folder."""
    weights = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.quality(weights) >= 0.5)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: that of the smallest id, and of rows that share it any one.

    Rows are told apart by a number of their own, so rows with equal ids or
    none are compared like all others. One without an id stays only if its whole group has none.
    """
    row = max(["row", *docs.columns], key=len) + "_"  # longer than any name that is taken
    rows = written(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = near_dedup.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle=3, max_bits=2)
    members = groups.select(F.col("doc_id").alias(row), "component_id").join(rows.select(row, "doc_id"), row)
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).getField(row).alias(row))
    return rows.join(first, row, "left_semi").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark in the folder."""
    found = decontaminate.contamination(spark.read.parquet(f"{folder}/benchmark.parquet"), size=10)
    return docs.where(found["n_hit"] == 0)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret; n_chars follows the text."""
    redacted = docs.withColumn("text", secret_scan.redacted())
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of each document's token pieces in training sequences of 4096 tokens."""
    return packing.packed(packing.tokenized(docs, capacity=4096), capacity=4096)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
