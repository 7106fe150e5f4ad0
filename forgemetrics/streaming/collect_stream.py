"""Continuous ingestion of landed API pages into the base tables.

Pages land late and out of order, a fetch is accepted or rejected as a
whole, and merges follow run order, so a page arriving now can change the
outcome of pages merged earlier (a late empty page ends a fetch early, a late
invalid page rejects a fetch already merged, and with it a name that another
repository may then have). Each micro-batch therefore:

1. appends its pages to the landed-page archive, as a snapshot tagged with
   the batch id (a replayed batch, or one holding only pages already
   archived, is skipped);
2. parses all pages of the fetches it touches, and only these, and keeps the
   rows; rows that an earlier batch parsed of the same fetch no longer count;
3. finds the fetches whose rows or whose acceptance changed, merges every key that
   occurs in them anew from the initial tables and all accepted rows, and leaves the
   other keys as published;
4. publishes all five tables and the rejection report as one new complete
   snapshot, tagged with the batch id.

The result after any sequence of batches, stops and restarts equals the
batch replay of every page read so far. Progress lives in the stream's
checkpoint; readers only ever see complete snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics import schemas
from forgemetrics.operators import payloads, quality
from forgemetrics.plans import collect
from forgemetrics.sources import snapshots

_PAGE_KEY = ["run_id", "repo_id", "endpoint", "page"]
_FETCH = ["run_id", "repo_id"]
_KEYS = {"repositories": ["id"], "contributors": ["repo_id", "username"], "commits": ["sha"],
         "pull_requests": ["id"], "issues": ["id"]}


def _archive_pages(spark: SparkSession, archive: str, after: int = -1) -> DataFrame | None:
    """Every page archived by batches later than ``after``, read as one scan over their folders."""
    folders = snapshots.committed_folders(spark, archive, "pages", after)
    if not folders:
        return None
    return spark.read.schema(schemas.API_PAGES).parquet(*folders)


def _last_batch(spark: SparkSession, location: str) -> int:
    latest = snapshots.latest_snapshot(spark, location)
    return -1 if latest is None or latest[1] is None else latest[1]


def _parsed_name(archive: str) -> str:
    return f"{archive}/parsed"


def _fetch_of(table: str) -> F.Column:
    """The repository a parsed row was fetched for."""
    return F.col("fetch_repo_id" if table == "repositories" else "repo_id")


def parse_touched(spark: SparkSession, archive: str, batch_id: int) -> None:
    """Parse all pages of the fetches that archived batches touched since the last call."""
    target, scratch = _parsed_name(archive), []
    fresh = _archive_pages(spark, archive, _last_batch(spark, target))
    if fresh is None:
        return
    touched = snapshots.materialize(fresh.select(*_FETCH).distinct(), scratch=scratch)
    flat = snapshots.materialize(
        payloads.flatten_pages(_archive_pages(spark, archive).join(touched, _FETCH, "left_semi")), "endpoint", scratch)
    parsed = payloads.parse_all(flat)
    tables = dict(parsed, failures=quality.fetch_failures(flat, parsed), fetches=touched)
    snapshots.publish_snapshot(
        spark, target, {n: t.withColumn("batch", F.lit(batch_id).cast("long")) for n, t in tables.items()}, batch_id)
    snapshots.remove_scratch(spark, scratch)


def merge_changed(spark: SparkSession, archive: str, store: str, stored: dict[str, DataFrame], batch_id: int) -> None:
    """Merge the keys of all fetches changed since the last published batch, and publish."""
    source, scratch = _parsed_name(archive), []
    done = _last_batch(spark, store)
    before = collect.read_store(spark, store) or stored

    def rows(table: str) -> DataFrame:
        return spark.read.parquet(*snapshots.committed_folders(spark, source, table))

    fetches = rows("fetches").groupBy(*_FETCH).agg(F.max("batch").alias("batch"))

    def current(table: str) -> DataFrame:
        """Parsed rows without those that a later batch parsed again."""
        df = rows(table)
        latest = fetches.select("run_id", F.col("repo_id").alias("_repo"), F.col("batch").alias("_batch"))
        return df.join(latest, (df["run_id"] == latest["run_id"]) & (_fetch_of(table) == F.col("_repo"))
                       & (df["batch"] == F.col("_batch")), "left_semi").drop("batch")

    failures = snapshots.materialize(current("failures"), scratch=scratch)
    objects = snapshots.materialize(current("repositories"), scratch=scratch)
    by_name = collect.resolve_name_claims(objects, stored["repositories"], failures, scratch)
    rejected = snapshots.materialize(failures.unionByName(by_name).distinct(), scratch=scratch)

    now = rejected.select(*_FETCH).distinct()
    published = collect.rejected_fetches(spark, store)
    was = now.limit(0) if published is None else published.select(*_FETCH).distinct()
    changed = snapshots.materialize(
        fetches.where(F.col("batch") > done).select(*_FETCH).union(now.exceptAll(was)).union(was.exceptAll(now)).distinct(),
        scratch=scratch)

    keys, initial, accepted = {}, {}, {}
    fetch = lambda df: df.select("run_id", F.col("repo_id").alias("_repo"))
    for table, key in _KEYS.items():
        def of(df: DataFrame, fetches: DataFrame, how: str) -> DataFrame:
            listed = fetch(fetches)
            return df.join(listed, (df["run_id"] == listed["run_id"]) & (_fetch_of(table) == F.col("_repo")), how)

        # Rows that no longer count tell keys too: what they brought must go.
        keys[table] = of(rows(table), changed, "left_semi").select(*key).distinct()
    keys = snapshots.materialize_all(keys, scratch)
    for table, key in _KEYS.items():
        initial[table] = stored[table].join(keys[table], key, "left_semi")
        accepted[table] = current(table).join(keys[table], key, "left_semi")
    accepted, _ = quality.split_by_quarantine(accepted, rejected)
    merged = collect.merged_tables(initial, accepted)
    tables = {table: before[table].join(keys[table], key, "left_anti").unionByName(merged[table])
              for table, key in _KEYS.items()}
    collect.publish_collection(spark, store, tables, rejected, batch_id=batch_id)
    snapshots.remove_scratch(spark, scratch)


def ingest_batch(pages: DataFrame, batch_id: int, stored: dict[str, DataFrame],
                 archive: str, store: str) -> None:
    """Archive one micro-batch of pages and publish the tables it leads to.

    A batch made only of pages already archived (replayed landings) cannot
    change the result and is skipped, provided the published tables already
    reflect the whole archive (a run that stopped between archiving and
    publishing is completed instead); equal page keys hold equal pages.
    """
    spark = pages.sparkSession
    archived, published = _last_batch(spark, archive), _last_batch(spark, store)
    if -1 < archived <= published:
        known = _archive_pages(spark, archive)
        fresh = pages.select(*_PAGE_KEY).join(known.select(*_PAGE_KEY), _PAGE_KEY, "left_anti")
        if fresh.limit(1).count() == 0:
            return
    snapshots.publish_snapshot(spark, archive, {"pages": pages}, batch_id=batch_id)
    if published >= batch_id:
        return
    parse_touched(spark, archive, batch_id)
    merge_changed(spark, archive, store, stored, batch_id)


def collect_stream(spark: SparkSession, source: str, stored: dict[str, DataFrame],
                   archive: str, store: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, once: bool = True):
    """Start ingesting the landing folder (or glob) of API pages; returns the query."""
    reader = spark.readStream.schema(schemas.API_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    pages = reader.parquet(source)
    writer = (pages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, stored, archive, store)))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()
