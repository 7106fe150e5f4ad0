"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from forgemetrics.session import checkpoint_root


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    A session on one machine that names none gets a temporary folder; a
    cluster must name its own, because a local folder is not visible to the
    other machines.
    """
    context = spark.sparkContext
    root = checkpoint_root(spark) or context.getCheckpointDir()
    if root is None:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def written(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, as a Parquet table in the shared folder.

    Later steps read the table, so a lost executor costs a re-read and never a
    recomputation from the input, and steps that use it twice compute it once.
    """
    path = f"{shared_folder(df.sparkSession)}/llm/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
