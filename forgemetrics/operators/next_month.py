"""Examples for learning a repository's stars of next month from its history.

An example is a repository in a month, described by what was known when that
month ended. The forest learns relative growth, so that it is right about large
repositories and small ones alike, whatever their stars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["stars", "forks", "contributors_count", "commit_frequency", "last_growth", "mean_growth"]
#: Jumps beyond this growth in a month count as this much when learning, so that single ones don't bend the forecast.
USUAL_GROWTH = 0.1


def examples(history: DataFrame, contributors: DataFrame, commits: DataFrame) -> DataFrame:
    """One row for each repository and month with known stars.

    ``stars`` and ``forks`` are the month's last known values. Besides them
    the features are the repository's contributor rows, its commits dated up to the end of the
    month, and its relative growth over the month before and, on average, since
    its first month. ``next_stars`` are the stars of the next calendar month, NULL
    where that has none. But for the contributor rows, which bear no date of
    joining, nothing later than the month enters a feature.
    """
    month = lambda time: F.trunc(F.col(time).cast("date"), "month").alias("month")
    seen = F.struct("observed_at", "run_id")
    latest = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), seen)).alias(c)
    values = history.groupBy("repo_id", month("observed_at")).agg(latest("stars"), latest("forks")).where("stars is not null")
    # Months of commits join the months of stars as rows of their own, and a running sum counts them.
    active = commits.where("commit_date is not null").groupBy("repo_id", month("commit_date")).agg(F.count(F.lit(1)).alias("n"))
    so_far = Window.partitionBy("repo_id").orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = values.unionByName(active, allowMissingColumns=True).withColumn(
        "commit_frequency", F.coalesce(F.sum("n").over(so_far), F.lit(0))).where("stars is not null")

    order = Window.partitionBy("repo_id").orderBy("month")
    value = F.struct("month", "stars")
    rows = rows.withColumns({"last": F.lag(value).over(order), "next": F.lead(value).over(order), "first": F.first(value).over(order)})
    growth = lambda since: (F.col("stars") - F.col(f"{since}.stars")) / F.greatest(F.col(f"{since}.stars"), F.lit(1))
    months = F.months_between("month", "first.month")
    people = contributors.groupBy("repo_id").agg(F.count(F.lit(1)).alias("contributors_count"))
    return rows.join(people, "repo_id", "left").select(
        "repo_id", "month", "stars", F.coalesce("forks", F.lit(0)).alias("forks"),
        F.coalesce("contributors_count", F.lit(0)).alias("contributors_count"), "commit_frequency",
        F.when(F.col("last.month") == F.add_months("month", -1), growth("last")).otherwise(0.0).alias("last_growth"),
        F.when(months > 0, growth("first") / months).otherwise(0.0).alias("mean_growth"),
        F.when(F.col("next.month") == F.add_months("month", 1), F.col("next.stars")).alias("next_stars"))


def growth() -> F.Column:
    """What the forest learns: relative growth to the next month, within the usual range."""
    change = (F.col("next_stars") - F.col("stars")) / F.greatest("stars", F.lit(1))
    return F.greatest(F.lit(-USUAL_GROWTH), F.least(F.lit(USUAL_GROWTH), change))


def expected(scored: DataFrame) -> DataFrame:
    """Examples with ``expected_stars`` from their predicted growth."""
    return scored.withColumn("expected_stars", F.col("stars") + F.col("prediction") * F.greatest("stars", F.lit(1)))
