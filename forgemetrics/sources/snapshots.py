"""Atomic table replacement on plain file systems.

A table location holds numbered versions, ``<location>/_v/<version>/``, each
with one folder per table and a ``_COMMITTED`` marker created after all data
is written. Readers take the highest committed version, so they only ever see
complete snapshots: a failed or half-written version has no marker and stays
invisible, and a job never overwrites the files it is reading. Old versions
are left in place for readers that still hold them, until the process that
published them removes them (``expire_versions``).

Version names are ``<sequence>`` or ``<sequence>_b<batch>`` for streaming
micro-batches, which lets a replayed batch be recognised and skipped.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from forgemetrics.session import checkpoint_root

_VERSIONS = "_v"
_MARKER = "_COMMITTED"
_NAME = re.compile(r"^(\d{12})(?:_b(\d+))?$")
#: Version folders that this process made, and whether each is no longer being written.
_OWN: dict[str, bool] = {}


class UnknownVersion(LookupError):
    """The version asked for was never completed, or has been removed."""


def _hadoop(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, location: str):
    """(sequence, batch, name, committed) of every version folder, ascending."""
    fs, root = _hadoop(spark, f"{location}/{_VERSIONS}")
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        m = _NAME.match(name)
        if not m:
            continue
        marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)
        batch = int(m.group(2)) if m.group(2) is not None else None
        out.append((int(m.group(1)), batch, name, fs.exists(marker)))
    return sorted(out)


def latest_snapshot(spark: SparkSession, location: str):
    """(version folder, batch id or None) of the newest complete version, or None."""
    done = [v for v in _versions(spark, location) if v[3]]
    if not done:
        return None
    _, batch, name, _ = done[-1]
    return f"{location}/{_VERSIONS}/{name}", batch


def publish_snapshot(spark: SparkSession, location: str, tables: dict[str, DataFrame],
                     batch_id: int | None = None) -> str | None:
    """Write the tables as one new version and commit it atomically.

    With ``batch_id``, a batch already committed (or older than the newest
    committed one) is skipped and None is returned: replays add nothing.
    """
    versions = _versions(spark, location)
    if batch_id is not None:
        committed = [v[1] for v in versions if v[3] and v[1] is not None]
        if committed and max(committed) >= batch_id:
            return None
    seq = (versions[-1][0] + 1) if versions else 1
    name = f"{seq:012d}" + (f"_b{batch_id}" if batch_id is not None else "")
    folder = f"{location}/{_VERSIONS}/{name}"
    _OWN[folder] = False
    try:
        # The tables are independent jobs: submit them together so the cluster is
        # not idle between them. The marker is created only after all succeed.
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            futures = [pool.submit(df.write.mode("errorifexists").parquet, f"{folder}/{table}")
                       for table, df in tables.items()]
            for f in futures:
                f.result()
        fs, marker = _hadoop(spark, f"{folder}/{_MARKER}")
        fs.create(marker, False).close()
    finally:
        _OWN[folder] = True
    return folder


def read_snapshot_table(spark: SparkSession, location: str, table: str,
                        schema=None) -> DataFrame | None:
    """One table of the newest complete version, or None if there is none."""
    latest = latest_snapshot(spark, location)
    if latest is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{latest[0]}/{table}")


def read_version(spark: SparkSession, location: str, version: int, table: str = "data") -> DataFrame:
    """One table of the version with this number; versions are numbered from 1 in order of publication."""
    for number, _, name, done in _versions(spark, location):
        if number == version and done:
            return spark.read.parquet(f"{location}/{_VERSIONS}/{name}/{table}")
    raise UnknownVersion(f"{location} has no version {version}")


def versions(spark: SparkSession, location: str) -> list[int]:
    """The numbers of all complete versions, ascending."""
    return [number for number, _, _, done in _versions(spark, location) if done]


def expire_versions(spark: SparkSession, location: str, keep: int = 2) -> None:
    """Remove all but the newest ``keep`` complete versions, and what broken-off ones left.

    Only folders that this process made are removed, and none that it is still
    writing, so a stream can clean up behind itself while others read or write. Of an
    outdated version the marker goes first: whoever looks for a version
    from then on finds a whole one.
    """
    if keep < 1:
        raise ValueError("at least the newest version must stay")
    listed = _versions(spark, location)
    kept = [name for _, _, name, done in listed if done][-keep:]
    for _, _, name, _ in listed:
        folder = f"{location}/{_VERSIONS}/{name}"
        if name not in kept and _OWN.get(folder):
            fs, path = _hadoop(spark, folder)
            fs.delete(_hadoop(spark, f"{folder}/{_MARKER}")[1], False)
            fs.delete(path, True)
            del _OWN[folder]


def replace_table(df: DataFrame, location: str) -> str:
    """Replace the table stored at ``location`` with the DataFrame's rows.

    Readers of ``read_table`` switch from the old rows to the new ones in one
    step, and a write that fails leaves the previous contents readable.
    """
    return publish_snapshot(df.sparkSession, location, {"data": df})


def committed_folders(spark: SparkSession, location: str, table: str, after: int | None = None) -> list[str]:
    """The ``table`` folder of every complete version, oldest first; with ``after``, of later batches only."""
    return [f"{location}/{_VERSIONS}/{name}/{table}" for _, batch, name, done in _versions(spark, location)
            if done and (after is None or batch is not None and batch > after)]


def read_table(spark: SparkSession, location: str, schema=None) -> DataFrame | None:
    """The current contents of a table written by ``replace_table``."""
    return read_snapshot_table(spark, location, "data", schema)


def materialize(df: DataFrame, partition_by: str | None = None,
                scratch: list | None = None) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    This cuts lineage (a lost executor recomputes from the written files, not
    from the original inputs) and, unlike an RDD checkpoint, computes the plan
    only once. Re-reads are columnar, so later steps prune columns and, with
    ``partition_by``, whole partitions. The folder is appended to ``scratch``
    so the job that made it can remove it with ``remove_scratch`` once
    nothing reads it any more.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = f"{root.rstrip('/')}/forgemetrics/intermediate/{uuid.uuid4().hex}"
    if scratch is not None:
        scratch.append(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    # With the declared schema a table without any row can be read back too.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def remove_scratch(spark: SparkSession, scratch: list) -> None:
    """Remove the intermediate folders this job wrote with ``materialize``."""
    while scratch:
        fs, p = _hadoop(spark, scratch.pop())
        if fs.exists(p):
            fs.delete(p, True)


def materialize_all(dfs: dict, scratch: list | None = None) -> dict:
    """``materialize`` several independent DataFrames as concurrent jobs."""
    with ThreadPoolExecutor(max_workers=max(1, len(dfs))) as pool:
        futures = {name: pool.submit(materialize, df, None, scratch) for name, df in dfs.items()}
        return {name: f.result() for name, f in futures.items()}
