"""Declared-schema scans, atomic replacement and the JDBC round trip."""

import os

import pytest
from pyspark.sql import functions as F

from forgemetrics import schemas
from forgemetrics.sources import snapshots
from forgemetrics.sources.tables import SchemaMismatch, scan_jdbc, scan_table, write_jdbc


def test_scan_keeps_rows_exactly(spark, folders):
    df = scan_table(spark, f"{folders['odd']}/commits.parquet", "commits")
    assert df.schema == schemas.COMMITS
    raw = spark.read.parquet(f"{folders['odd']}/commits.parquet")
    assert df.exceptAll(raw).count() == 0 and raw.exceptAll(df).count() == 0


def test_scan_fails_on_missing_or_mistyped_column(spark, scratch):
    spark.createDataFrame([(1, "x")], "repo_id bigint, sha string").write.parquet(f"{scratch}/a")
    with pytest.raises(SchemaMismatch, match="missing column author"):
        scan_table(spark, f"{scratch}/a", "commits")
    spark.createDataFrame([("1", "x")], "repo_id string, sha string").write.parquet(f"{scratch}/b")
    with pytest.raises(SchemaMismatch, match="repo_id is string"):
        scan_table(spark, f"{scratch}/b", "commits")


def test_scan_splits_large_tables_across_tasks(spark, folders):
    path = f"{folders['sf0.1']}/commits.parquet"
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        assert scan_table(spark, path, "commits").rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_replace_table_is_atomic(spark, scratch):
    loc = f"{scratch}/mart"
    old = spark.createDataFrame([("Cobol", 9)], "language string, repo_count bigint")
    new = spark.createDataFrame([("Go", 1), ("Rust", 2)], "language string, repo_count bigint")
    snapshots.replace_table(old, loc)
    broken = new.withColumn("repo_count", F.expr("assert_true(repo_count < 0)"))
    with pytest.raises(Exception):
        snapshots.replace_table(broken, loc)
    assert [tuple(r) for r in snapshots.read_table(spark, loc).collect()] == [("Cobol", 9)]
    snapshots.replace_table(new, loc)
    got = snapshots.read_table(spark, loc)
    assert sorted(tuple(r) for r in got.collect()) == [("Go", 1), ("Rust", 2)]
    assert got.schema == new.schema


def test_old_versions_go_and_readers_find_the_newest(spark, scratch):
    rows = lambda n: spark.range(n)
    for n in (1, 2, 3):
        snapshots.replace_table(rows(n), scratch)
    with pytest.raises(Exception):
        snapshots.replace_table(rows(4).select(F.expr("assert_true(id < 0)").cast("long").alias("id")), scratch)
    held = snapshots.read_table(spark, scratch)
    for _ in range(2):
        snapshots.expire_versions(spark, scratch, keep=2)
        assert snapshots.versions(spark, scratch) == [2, 3]
        assert held.count() == snapshots.read_table(spark, scratch).count() == 3
    assert snapshots.read_version(spark, scratch, 2).count() == 2
    for gone in (1, 4):
        with pytest.raises(snapshots.UnknownVersion):
            snapshots.read_version(spark, scratch, gone)
    assert len(os.listdir(f"{scratch}/_v")) == 2


def test_versions_of_others_stay(spark, scratch, monkeypatch):
    for n in (1, 2):
        snapshots.replace_table(spark.range(n), scratch)
    monkeypatch.setattr(snapshots, "_OWN", {})
    snapshots.expire_versions(spark, scratch, keep=1)
    assert snapshots.versions(spark, scratch) == [1, 2]


def test_replayed_batch_is_skipped(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    assert snapshots.publish_snapshot(spark, scratch, {"t": df}, batch_id=3) is not None
    assert snapshots.publish_snapshot(spark, scratch, {"t": df}, batch_id=3) is None
    assert snapshots.latest_snapshot(spark, scratch)[1] == 3


def test_jdbc_round_trip(spark, folders):
    url = "jdbc:derby:memory:forgemetrics;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    repos = scan_table(spark, f"{folders['sf0.001']}/repositories.parquet", "repositories")
    write_jdbc(repos.drop("created_at", "collected_at"), url, "REPOS", props)
    back = scan_jdbc(spark, url, "REPOS", "repositories", partition_column="ID",
                     lower_bound=0, upper_bound=100_000_000, num_partitions=4, properties=props,
                     schema=schemas.REPOSITORIES.fromJson({"type": "struct", "fields": [
                         f.jsonValue() for f in schemas.REPOSITORIES.fields
                         if f.name not in ("created_at", "collected_at")]}))
    assert back.rdd.getNumPartitions() == 4
    expected = repos.drop("created_at", "collected_at")
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
