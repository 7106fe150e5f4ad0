"""Influence of developers and repositories in the network of contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemetrics.sources.snapshots import materialize, remove_scratch

#: Rounds between two looks at how much the scores still change. Each look stores them, so a lost executor costs no more.
_ROUNDS = 4


def influence_rank(contributors: DataFrame, damping: float = 0.85, change: float = 0.001) -> DataFrame:
    """Score of every repository and login that a contribution links: kind, node, score.

    Everyone starts with ``1 - damping`` and passes the share ``damping`` of its own
    score on to those it is linked with, in proportion to the contributions. So work on an
    influential repository counts for more than as much work elsewhere; the mean
    score is 1. Missing, zero and negative contributions link nobody.

    A round gives the developers their scores from the repositories, and these
    theirs from the developers. Differences shrink to ``damping`` squared in a round, and
    rounds end when no repository's score moves by more than the share ``change``,
    which leaves the scores within three times that of their limit.
    """
    spark, scratch, older = contributors.sparkSession, [], []
    weights = contributors.where("contributions > 0 and repo_id is not null and username is not null").groupBy(
        "repo_id", "username").agg(F.max("contributions").cast("double").alias("weight"))
    weights = materialize(weights, scratch=scratch)

    def shares(key: str) -> DataFrame:
        """What part of the score of ``key`` goes along each link."""
        total = weights.groupBy(key).agg(F.sum("weight").alias("total"))
        return weights.join(total, key).select("repo_id", "username", (F.col("weight") / F.col("total")).alias("share"))

    from_repos, from_people = (materialize(shares(key), scratch=scratch) for key in ("repo_id", "username"))

    def passed(scores: DataFrame, links: DataFrame, source: str, target: str) -> DataFrame:
        got = links.join(scores.select(source, "score"), source).groupBy(target).agg(F.sum(F.col("share") * F.col("score")).alias("got"))
        return got.select(target, (1 - damping + damping * F.col("got")).alias("score"))

    repos = weights.select("repo_id").distinct().withColumn("score", F.lit(1.0))
    moved = None
    while moved is None or moved > change:
        for _ in range(_ROUNDS):
            before = repos
            repos = passed(passed(repos, from_repos, "repo_id", "username"), from_people, "username", "repo_id")
        both = repos.join(before.select("repo_id", F.col("score").alias("before")), "repo_id")
        stored, last = [], older
        repos = materialize(both, scratch=stored)
        moved = repos.agg(F.max(F.abs(F.col("score") / F.col("before") - 1))).first()[0] or 0.0
        older = stored
        remove_scratch(spark, last)
    people = passed(repos, from_repos, "repo_id", "username")
    found = repos.select(F.lit("repository").alias("kind"), F.col("repo_id").cast("string").alias("node"), "score").union(
        people.select(F.lit("developer"), "username", "score"))
    found = materialize(found)
    remove_scratch(spark, [*scratch, *older])
    return found
