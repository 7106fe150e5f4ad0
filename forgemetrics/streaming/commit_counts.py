"""Commit counts maintained incrementally as commits are appended.

Each job reads the commits landing folder as a file stream with the declared
schema, keeps running counts in Spark's checkpointed state store (an update-
mode streaming aggregation), and after every micro-batch publishes the full
result table as a new snapshot (``sources.snapshots``): the previous snapshot
minus the keys that changed, plus their new counts. The snapshot is tagged
with the batch id, so a micro-batch replayed after a failure is recognised
and skipped, and a restart from the checkpoint neither loses nor double-counts
rows. No watermark is used: a commit dated long ago or in the future still
counts in its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics import schemas
from forgemetrics.sources import snapshots


def read_commit_stream(spark: SparkSession, source: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The commits landing folder (or glob) as a stream with the declared schema."""
    reader = spark.readStream.schema(schemas.COMMITS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _publisher(store: str, keys: list[str], value: str = "commit_count"):
    def publish(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        done = snapshots.latest_snapshot(spark, store)
        if done is not None and done[1] is not None and done[1] >= batch_id:
            return
        fresh = updated.select(*keys, F.col(value).cast("bigint").alias(value)).persist()
        previous = snapshots.read_snapshot_table(spark, store, "data")
        if previous is None:
            table = fresh
        else:
            # Keys compare null-safely: a NULL author or language is a group.
            cond = None
            for k in keys:
                c = previous[k].eqNullSafe(fresh[k])
                cond = c if cond is None else cond & c
            table = previous.join(fresh, cond, "left_anti").unionByName(fresh)
        snapshots.publish_snapshot(spark, store, {"data": table}, batch_id=batch_id)
        fresh.unpersist()
    return publish


def _run(counts: DataFrame, keys: list[str], store: str, checkpoint: str,
         once: bool = True):
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_publisher(store, keys)))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def repo_activity_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, once: bool = True):
    """Start the stream of commit counts per repository; returns the query."""
    commits = read_commit_stream(spark, source, max_files_per_trigger)
    counts = commits.groupBy("repo_id").agg(F.count(F.lit(1)).alias("commit_count"))
    return _run(counts, ["repo_id"], store, checkpoint, once)


def author_commits_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, once: bool = True):
    """Start the stream of commit counts per exact author text; returns the query."""
    commits = read_commit_stream(spark, source, max_files_per_trigger)
    counts = commits.groupBy("author").agg(F.count(F.lit(1)).alias("commit_count"))
    return _run(counts, ["author"], store, checkpoint, once)


def _trend_publisher(store: str, repos: DataFrame):
    keys = ["repo_id", "period"]
    langs = repos.select(F.col("id").alias("repo_id"), "language")

    def publish(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        done = snapshots.latest_snapshot(spark, store)
        if done is not None and done[1] is not None and done[1] >= batch_id:
            return
        fresh = updated.select(*keys, F.col("n").cast("bigint").alias("n")).persist()
        previous = snapshots.read_snapshot_table(spark, store, "daily")
        daily = fresh if previous is None else \
            previous.join(fresh.select(*keys), keys, "left_anti").unionByName(fresh)
        trend = (daily.join(langs, "repo_id", "inner")
                 .groupBy("period", "language").agg(F.sum("n").cast("bigint").alias("commit_count")))
        snapshots.publish_snapshot(spark, store, {"daily": daily, "data": trend},
                                   batch_id=batch_id)
        fresh.unpersist()
    return publish


def commit_trend_stream(spark: SparkSession, source: str, repos: DataFrame, store: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        once: bool = True):
    """Start the stream of daily commit counts per repository language.

    The streaming state holds counts per (repository, day), partially
    aggregated within each micro-batch, so a repository with a third of all
    commits is at most one row per day. After each micro-batch the changed
    (repository, day) counts replace their old values and the trend is
    re-derived from them with ``repos`` as the lookup side (an inner join, so
    commits of repositories that are not stored drop out, as in the batch
    trend). Both tables are published together.
    """
    commits = read_commit_stream(spark, source, max_files_per_trigger)
    dated = commits.where(F.col("commit_date").isNotNull()).select(
        "repo_id", F.date_format(F.col("commit_date").cast("date"), "yyyy-MM-dd").alias("period"))
    counts = dated.groupBy("repo_id", "period").agg(F.count(F.lit(1)).alias("n"))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_trend_publisher(store, repos)))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def read_published(spark: SparkSession, store: str) -> DataFrame | None:
    """The newest complete table a counting stream has published."""
    return snapshots.read_snapshot_table(spark, store, "data")
