"""The daily mart refresh: seven summary tables from the five base tables.

Independent marts are written as concurrent jobs, and the two that depend
on others are built from them as written, so ``pr_success_rates`` and
``issue_resolution_stats`` are computed once and reused by the health score
from storage rather than recomputed or held in executor memory. Each mart is
replaced atomically (``sources.snapshots.replace_table``) and every row of
every mart carries the same ``computed_at``. A base table that cannot be read
fails the run before anything is written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics.operators import marts
from forgemetrics.sources import snapshots

MARTS = ["language_stats", "contributor_rankings", "repo_activity", "issue_resolution_stats",
         "pr_success_rates", "contributor_scores", "repo_health_scores"]


def refresh_marts(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str,
                  as_of) -> dict[str, DataFrame]:
    """Compute, stamp and replace the seven marts under ``warehouse/<mart>``.

    Returns each mart as read back from storage.
    """
    for name in ["repositories", "contributors", "commits", "pull_requests", "issues"]:
        if tables.get(name) is None:
            raise ValueError(f"base table {name} could not be read")
    stamp = F.lit(as_of).cast("timestamp_ntz").alias("computed_at")

    def write(name: str, df: DataFrame) -> DataFrame:
        snapshots.replace_table(df.select("*", stamp), f"{warehouse}/{name}")
        return snapshots.read_table(spark, f"{warehouse}/{name}")

    independent = {
        "language_stats": marts.language_stats(tables["repositories"]),
        "contributor_rankings": marts.contributor_rankings(tables["contributors"]),
        "repo_activity": marts.repo_activity(tables["commits"]),
        "issue_resolution_stats": marts.issue_resolution_stats(tables["issues"]),
        "pr_success_rates": marts.pr_success_rates(tables["pull_requests"]),
    }
    # The first five marts are independent jobs, submitted together.
    with ThreadPoolExecutor(max_workers=len(independent)) as pool:
        futures = {n: pool.submit(write, n, df) for n, df in independent.items()}
        out = {n: f.result() for n, f in futures.items()}
    out["contributor_scores"] = write("contributor_scores", marts.contributor_scores(
        tables["contributors"], tables["commits"],
        rankings=out["contributor_rankings"].drop("computed_at")))
    out["repo_health_scores"] = write("repo_health_scores", marts.repo_health_scores(
        tables["repositories"], rates=out["pr_success_rates"].drop("computed_at"),
        resolution=out["issue_resolution_stats"].drop("computed_at")))
    return out


def read_mart(spark: SparkSession, warehouse: str, name: str) -> DataFrame | None:
    """A mart's current contents, or None when it has never been written."""
    return snapshots.read_table(spark, f"{warehouse}/{name}")
