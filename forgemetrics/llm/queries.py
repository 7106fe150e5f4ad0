"""One job for each corpus operator, over a folder of Parquet tables.

Each job takes (spark, folder), reads ``<folder>/<table>.parquet`` whole, and
returns one row for each document, or what its docstring says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics.llm import (
    decontaminate, language_model, license_scan, mtree, near_dedup, packing, personal_data, quality, secret_scan,
    substring_dedup)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of every document once passages of 20 or more words seen earlier are removed."""
    kept = substring_dedup.remove_repeats(_table(spark, folder, "documents"), words=20)
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth vector."""
    vectors = _table(spark, folder, "embeddings")
    return mtree.top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return license_scan.scan(_table(spark, folder, "documents"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each kind, and where."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("found.base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    found = _table(spark, folder, "documents").select("doc_id", secret_scan.secret_spans().alias("found"))
    return found.select("doc_id", *map(count, ("assign", "access", "hex")),
                        F.sha2(listed("found.base").cast("binary"), 256).alias("base_sha256"),
                        listed("found.spans").alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, by three-word shingles and two bits."""
    groups = near_dedup.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under models learned from six sevenths of them."""
    return language_model.score(_table(spark, folder, "documents"), parts=7, part=2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's token pieces in training sequences of 4096 tokens."""
    return packing.packed(packing.tokenized(_table(spark, folder, "documents"), capacity=4096), capacity=4096)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    found = decontaminate.contamination(_table(spark, folder, "benchmark"), size=10).alias("found")
    return _table(spark, folder, "documents").select("doc_id", found).select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, judged by a classifier that never saw a third of them."""
    docs = _table(spark, folder, "documents")
    weights = quality.train(docs, _table(spark, folder, "labels"), parts=3, part=1)
    kept = quality.held_out("doc_id", parts=3, part=1).alias("held_out")
    return docs.select("doc_id", kept, quality.quality(weights).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how much of each kind, and where."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("found.base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", personal_data.personal_data(personal_data.train(docs)).alias("found"))
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(listed("found.base").cast("binary"), 256).alias("base_sha256"),
                        listed("found.spans").alias("spans"))
