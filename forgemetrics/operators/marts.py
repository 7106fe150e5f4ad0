"""The seven summary marts and the aggregates they are built from.

Each function takes base-table DataFrames and returns a new DataFrame. They
aggregate before joining, so a repository or author with a huge number of
rows becomes one row (after a map-side partial aggregate) before any join, and
joins run on one-row-per-key inputs. Rounded values are computed exactly in
integer hundredths and rounded half away from zero, then turned into doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemetrics.functions import exprs as X
from forgemetrics.functions import sqltext as S


def language_stats(repos: DataFrame) -> DataFrame:
    """Repositories per non-null language (exact, case-sensitive)."""
    return (repos.where(F.col("language").isNotNull())
            .groupBy("language").agg(F.count(F.lit(1)).alias("repo_count")))


LANGUAGE_STATS_SQL = """
select language, count(*) as repo_count
from repositories where language is not null group by language
"""


def contributor_rankings(contributors: DataFrame) -> DataFrame:
    """Contributions summed per login across repositories; NULL if all NULL."""
    return (contributors.groupBy("username")
            .agg(F.sum(F.col("contributions").cast("bigint")).alias("total_contributions")))


CONTRIBUTOR_RANKINGS_SQL = """
select username, cast(sum(contributions) as bigint) as total_contributions
from contributors group by username
"""


def repo_activity(commits: DataFrame) -> DataFrame:
    """Commit rows per repository, undated ones included."""
    return commits.groupBy("repo_id").agg(F.count(F.lit(1)).alias("commit_count"))


REPO_ACTIVITY_SQL = """
select repo_id, count(*) as commit_count from commits group by repo_id
"""


def _closed_issue_seconds(issues: DataFrame) -> DataFrame:
    return (issues.where(F.col("created_at").isNotNull() & F.col("closed_at").isNotNull())
            .select("id", "repo_id",
                    X.seconds_between("created_at", "closed_at").alias("seconds")))


def issue_resolution_days(issues: DataFrame) -> DataFrame:
    """Days from opening to closing of every issue with both times, any status.

    Negative durations (closed before created) are kept.
    """
    return _closed_issue_seconds(issues).select(
        "id", "repo_id", (F.col("seconds").cast("double") / F.lit(86400.0)).alias("resolution_days"))


ISSUE_RESOLUTION_DAYS_SQL = f"""
select id, repo_id,
       cast({S.seconds_between('created_at', 'closed_at')} as double) / 86400 as resolution_days
from issues where created_at is not null and closed_at is not null
"""


def issue_resolution_hundredths(issues: DataFrame) -> DataFrame:
    """Per repository: mean, fastest and slowest resolution in hundredths of a day."""
    per_repo = (_closed_issue_seconds(issues).groupBy("repo_id")
                .agg(F.sum("seconds").alias("total"), F.count(F.lit(1)).alias("n"),
                     F.min("seconds").alias("fastest"), F.max("seconds").alias("slowest")))
    return per_repo.select(
        "repo_id",
        X.round_div_half_away(F.col("total"), F.col("n") * 864).alias("avg_h"),
        X.round_div_half_away(F.col("fastest"), F.lit(864)).alias("fastest_h"),
        X.round_div_half_away(F.col("slowest"), F.lit(864)).alias("slowest_h"))


def issue_resolution_stats(issues: DataFrame) -> DataFrame:
    """Mean, fastest and slowest resolution days per repository, to 2 decimals."""
    h = issue_resolution_hundredths(issues)
    return h.select(
        "repo_id",
        X.hundredths("avg_h").alias("avg_resolution_days"),
        X.hundredths("fastest_h").alias("fastest_resolution_days"),
        X.hundredths("slowest_h").alias("slowest_resolution_days"))


_SEC = S.seconds_between("created_at", "closed_at")
ISSUE_RESOLUTION_STATS_SQL = f"""
with d as (
  select repo_id, {_SEC} as s from issues
  where created_at is not null and closed_at is not null
), g as (
  select repo_id, sum(s) as total, count(*) as n, min(s) as lo, max(s) as hi
  from d group by repo_id
)
select repo_id,
  cast({S.round_div_half_away('total', '864 * n')} as double) / 100 as avg_resolution_days,
  cast({S.round_div_half_away('lo', '864')} as double) / 100 as fastest_resolution_days,
  cast({S.round_div_half_away('hi', '864')} as double) / 100 as slowest_resolution_days
from g
"""


def pr_success_rates(prs: DataFrame) -> DataFrame:
    """Merged share of pull requests per repository, in percent to 2 decimals.

    Merged means ``merged_at`` is set, whatever the status; open pull
    requests count in the total.
    """
    g = prs.groupBy("repo_id").agg(F.count(F.lit(1)).alias("total_prs"),
                                   F.count("merged_at").alias("merged_prs"))
    rate_h = X.round_div_half_away(F.col("merged_prs") * 10000, F.col("total_prs"))
    return g.select("repo_id", "total_prs", "merged_prs", X.hundredths(rate_h).alias("success_rate"))


PR_SUCCESS_RATES_SQL = f"""
with g as (
  select repo_id, count(*) as total_prs, count(merged_at) as merged_prs
  from pull_requests group by repo_id
)
select repo_id, total_prs, merged_prs,
  cast({S.round_div_half_away('10000 * merged_prs', 'total_prs')} as double) / 100 as success_rate
from g
"""


def author_commits(commits: DataFrame) -> DataFrame:
    """Commit rows per exact author text; NULL is one group."""
    return commits.groupBy("author").agg(F.count(F.lit(1)).alias("commit_count"))


AUTHOR_COMMITS_SQL = """
select author, count(*) as commit_count from commits group by author
"""


def contributor_scores(contributors: DataFrame, commits: DataFrame,
                       rankings: DataFrame | None = None,
                       authors: DataFrame | None = None) -> DataFrame:
    """Score = 0.5 x contribution total + 0.5 x commits authored under the login.

    A login matches an author display name only when the texts are equal.
    Both sides are aggregated to one row per name before the join, so a bot
    with millions of commits is a single row by then. Precomputed
    ``rankings`` and ``authors`` marts are reused when given.
    """
    rankings = rankings if rankings is not None else contributor_rankings(contributors)
    authors = authors if authors is not None else author_commits(commits)
    joined = rankings.join(authors.where(F.col("author").isNotNull()),
                           rankings["username"] == authors["author"], "left")
    commit_count = F.coalesce(authors["commit_count"], F.lit(0)).cast("bigint")
    # (total + commits) / 2 is a whole or half number, exact as a double.
    score = (rankings["total_contributions"] + commit_count).cast("double") / F.lit(2.0)
    return joined.select(rankings["username"], rankings["total_contributions"],
                         commit_count.alias("commit_count"), score.alias("score"))


CONTRIBUTOR_SCORES_SQL = f"""
with r as ({CONTRIBUTOR_RANKINGS_SQL}), a as ({AUTHOR_COMMITS_SQL})
select r.username, r.total_contributions,
       coalesce(a.commit_count, 0) as commit_count,
       cast(r.total_contributions + coalesce(a.commit_count, 0) as double) / 2 as score
from r left join a on r.username = a.author
"""


def health_hundredths_expr(stars, success_rate, avg_resolution_days) -> F.Column:
    """Health in hundredths from the stars and the two rounded mart values."""
    rate_h = F.round(success_rate * 100).cast("bigint")
    days_h = F.round(avg_resolution_days * 100).cast("bigint")
    speed_h = (F.when(days_h.isNull(), F.lit(1000))
               .when(days_h < 3000, F.lit(3000) - days_h).otherwise(F.lit(0)))
    # Twice the score in hundredths is an integer; halve it with exact rounding.
    doubled = (F.coalesce(stars, F.lit(0)).cast("bigint") * 2
               + F.coalesce(rate_h, F.lit(5000)) + speed_h * 2)
    return X.round_div_half_away(doubled, F.lit(2))


def health_hundredths(repos: DataFrame, rates: DataFrame, resolution: DataFrame) -> DataFrame:
    """Health score per repository in hundredths, from the rounded marts."""
    joined = (repos.select("id", "name", "stars")
              .join(rates.select("repo_id", "success_rate"),
                    repos["id"] == rates["repo_id"], "left")
              .join(resolution.select("repo_id", "avg_resolution_days"),
                    repos["id"] == resolution["repo_id"], "left"))
    health = health_hundredths_expr(repos["stars"], rates["success_rate"],
                                    resolution["avg_resolution_days"])
    return joined.select(repos["id"].alias("repo_id"), repos["name"], health.alias("health_h"))


def repo_health_scores(repos: DataFrame, prs: DataFrame | None = None,
                       issues: DataFrame | None = None,
                       rates: DataFrame | None = None,
                       resolution: DataFrame | None = None) -> DataFrame:
    """Health = 0.01 x stars + 0.5 x merge rate + resolution speed, per repository.

    The merge rate defaults to 50 without pull requests. Speed is 10 without
    closed issues, ``30 - d`` when the mean resolution ``d`` is under 30 days,
    else 0. The already rounded ``pr_success_rates`` and
    ``issue_resolution_stats`` values are used, as the marts store them, and
    the score is unbounded. One row per repositories row.
    """
    rates = rates if rates is not None else pr_success_rates(prs)
    resolution = resolution if resolution is not None else issue_resolution_stats(issues)
    h = health_hundredths(repos, rates, resolution)
    return h.select("repo_id", "name", X.hundredths("health_h").alias("health_score"))


REPO_HEALTH_SCORES_SQL = f"""
with rates as ({PR_SUCCESS_RATES_SQL}), res as ({ISSUE_RESOLUTION_STATS_SQL}),
j as (
  select r.id as repo_id, r.name, coalesce(r.stars, 0) as stars,
         cast(round(rates.success_rate * 100) as bigint) as rate_h,
         cast(round(res.avg_resolution_days * 100) as bigint) as days_h
  from repositories r
  left join rates on r.id = rates.repo_id
  left join res on r.id = res.repo_id
), s as (
  select repo_id, name,
    2 * stars + coalesce(rate_h, 5000)
    + 2 * (case when days_h is null then 1000 when days_h < 3000 then 3000 - days_h else 0 end)
      as doubled
  from j
)
select repo_id, name, cast({S.round_div_half_away('doubled', '2')} as double) / 100 as health_score
from s
"""


# The health mart as the daily refresh stamps it.
REFRESH_MARTS_SQL = f"""
select repo_id, name, health_score, timestamp '2027-01-01 00:00:00' as computed_at
from ({REPO_HEALTH_SCORES_SQL})
"""
