"""Dashboard reads backed by the stored marts.

The serving layer reads the marts the daily refresh wrote; when a mart has
not been written yet it degrades the way the dashboard expects instead of
failing: the contributor leaderboard falls back to plain contribution sums,
the health leaderboard is empty, and the top repositories carry no health
score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgemetrics.operators import serving
from forgemetrics.plans.refresh import read_mart


def _mart(spark, warehouse, name):
    df = read_mart(spark, warehouse, name)
    return None if df is None else df.drop("computed_at")


def top_contributors(spark: SparkSession, warehouse: str, contributors: DataFrame,
                     k: int = 10) -> DataFrame:
    """The contributor leaderboard from the scores mart, or the fallback sums."""
    return serving.top_contributors(_mart(spark, warehouse, "contributor_scores"),
                                    contributors, k)


def top_health(spark: SparkSession, warehouse: str, k: int = 20) -> DataFrame:
    """The health leaderboard from the health mart; empty if it is missing."""
    return serving.top_health(_mart(spark, warehouse, "repo_health_scores"), k, spark=spark)


def top_repos(spark: SparkSession, warehouse: str, repos: DataFrame, commits: DataFrame,
              k: int = 20) -> DataFrame:
    """The most-starred repositories with the stored health score, if any."""
    health = _mart(spark, warehouse, "repo_health_scores")
    return serving.top_repos(repos, commits, health=health, k=k, with_health=health is not None)
