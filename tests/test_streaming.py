"""Streams give the batch answer after micro-batches, stops and restarts."""

import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from forgemetrics import schemas
from forgemetrics.operators import marts, serving
from forgemetrics.plans import collect
from forgemetrics.sources.tables import load_tables, read_pages, scan_table
from forgemetrics.streaming import collect_stream, commit_counts


def _split(df, order, parts, folder):
    """Write the rows as ``parts`` files in ``order``, to land one by one."""
    w = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(*order)))
    staged = []
    for i in range(1, parts + 1):
        out = f"{folder}/staged/{i}"
        w.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(out)
        staged.append(next(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")))
    os.makedirs(f"{folder}/landing")
    return staged


def _land(staged, i, folder):
    shutil.copy(staged[i], f"{folder}/landing/part-{i:04d}.parquet")


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_commit_count_streams_survive_restarts(spark, folders, scratch):
    folder = folders["odd"]
    commits = scan_table(spark, f"{folder}/commits.parquet", "commits")
    repos = scan_table(spark, f"{folder}/repositories.parquet", "repositories")
    staged = _split(commits, ["sha"], 4, scratch)
    src = f"{scratch}/landing"
    jobs = {
        "repo": lambda: commit_counts.repo_activity_stream(
            spark, src, f"{scratch}/repo/out", f"{scratch}/repo/ck", max_files_per_trigger=1),
        "author": lambda: commit_counts.author_commits_stream(
            spark, src, f"{scratch}/author/out", f"{scratch}/author/ck", max_files_per_trigger=1),
        "trend": lambda: commit_counts.commit_trend_stream(
            spark, src, repos, f"{scratch}/trend/out", f"{scratch}/trend/ck",
            max_files_per_trigger=1),
    }
    for step in ([0, 1], [2], [3]):
        for i in step:
            _land(staged, i, scratch)
        for start in jobs.values():
            start().awaitTermination()
    # A restart with nothing new changes nothing.
    for start in jobs.values():
        start().awaitTermination()
    _same(commit_counts.read_published(spark, f"{scratch}/repo/out"), marts.repo_activity(commits))
    _same(commit_counts.read_published(spark, f"{scratch}/author/out"),
          marts.author_commits(commits))
    _same(commit_counts.read_published(spark, f"{scratch}/trend/out"),
          serving.commit_trend(commits, repos))


def test_page_stream_equals_batch_replay(spark, folders, scratch):
    folder = folders["sf0.001"]
    stored = load_tables(spark, folder, list(schemas.BASE_TABLES))
    pages = read_pages(spark, f"{folder}/api_pages.parquet")
    staged = _split(pages, ["landed_at", "run_id", "repo_id", "endpoint", "page"], 3, scratch)

    def run():
        collect_stream.collect_stream(spark, f"{scratch}/landing", stored, f"{scratch}/archive",
                                      f"{scratch}/store", f"{scratch}/ck",
                                      max_files_per_trigger=1).awaitTermination()

    _land(staged, 0, scratch)
    run()
    _land(staged, 1, scratch)
    _land(staged, 2, scratch)
    # A page landed twice changes nothing.
    shutil.copy(staged[2], f"{scratch}/landing/replayed.parquet")
    run()
    got = collect.read_store(spark, f"{scratch}/store")
    expected, rejected = collect.collect_runs(pages, stored)
    for name in schemas.BASE_TABLES:
        _same(got[name], expected[name])
    _same(collect.rejected_fetches(spark, f"{scratch}/store"), rejected)


def test_interrupted_batch_is_completed_on_rerun(spark, folders, scratch):
    folder = folders["sf0.001"]
    stored = load_tables(spark, folder, list(schemas.BASE_TABLES))
    pages = read_pages(spark, f"{folder}/api_pages.parquet")
    # The first attempt archived the batch but stopped before publishing.
    from forgemetrics.sources import snapshots
    snapshots.publish_snapshot(spark, f"{scratch}/archive", {"pages": pages}, batch_id=0)
    collect_stream.ingest_batch(pages, 0, stored, f"{scratch}/archive", f"{scratch}/store")
    got = collect.read_store(spark, f"{scratch}/store")
    expected, _ = collect.collect_runs(pages, stored)
    for name in schemas.BASE_TABLES:
        _same(got[name], expected[name])
    # A later batch of pages already archived changes nothing and publishes nothing.
    before = snapshots.latest_snapshot(spark, f"{scratch}/store")
    collect_stream.ingest_batch(pages, 1, stored, f"{scratch}/archive", f"{scratch}/store")
    assert snapshots.latest_snapshot(spark, f"{scratch}/store") == before


def test_batches_parse_only_the_fetches_they_touch(spark, scratch, monkeypatch):
    """Made-up pages land one by one, in an order that ends, rejects and frees what came before."""
    from forgemetrics.operators import payloads
    from tests.test_collect import made_up_pages, stored_tables
    rows = made_up_pages()[::-1]
    stored, parsed = stored_tables(spark), []
    flatten = payloads.flatten_pages

    def counted(pages, caps=None):
        parsed.append(pages.select("run_id", "repo_id").distinct().count())
        return flatten(pages, caps)

    monkeypatch.setattr(payloads, "flatten_pages", counted)
    steps = [rows[:5], rows[5:6], rows[6:]]
    for batch, step in enumerate(steps):
        collect_stream.ingest_batch(spark.createDataFrame(step, schemas.API_PAGES), batch, stored,
                                    f"{scratch}/archive", f"{scratch}/store")
        assert parsed.pop() == len({r[:2] for r in step}) and not parsed
        expected, rejected = collect.collect_runs(
            spark.createDataFrame(sum(steps[:batch + 1], []), schemas.API_PAGES), stored)
        parsed.clear()
        got = collect.read_store(spark, f"{scratch}/store")
        for name in schemas.BASE_TABLES:
            _same(got[name], expected[name])
        _same(collect.rejected_fetches(spark, f"{scratch}/store"), rejected)
