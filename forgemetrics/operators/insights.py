"""Further repository insights built from the base tables and landed pages.

Like the marts, each one aggregates per repository or login first (partial,
map-side) and only then joins, so hot repositories and bot logins are single
rows by the time they reach a shuffle join. Whole-set windows run only over
one row per language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgemetrics.functions import exprs as X
from forgemetrics.functions import sqltext as S


def language_merge_rates(repos: DataFrame, prs: DataFrame, issues: DataFrame) -> DataFrame:
    """Pull-request merge rate and mean issue resolution per repository language.

    Per non-null language: repositories with it, their pull requests, merged
    ones, the merge percentage (NULL without pull requests), closed issues
    (both times set, any status) and their mean resolution days (NULL without
    any); rounded to 2 decimals half away from zero, exactly.
    """
    pr = prs.groupBy("repo_id").agg(F.count(F.lit(1)).alias("total"),
                                    F.count("merged_at").alias("merged"))
    closed = issues.where(F.col("created_at").isNotNull() & F.col("closed_at").isNotNull())
    iss = closed.groupBy("repo_id").agg(
        F.sum(X.seconds_between("created_at", "closed_at")).alias("seconds"),
        F.count(F.lit(1)).alias("closed"))
    base = repos.where(F.col("language").isNotNull()).select(F.col("id").alias("repo_id"),
                                                              "language")
    per_lang = (base.join(pr, "repo_id", "left").join(iss, "repo_id", "left")
                .groupBy("language")
                .agg(F.count(F.lit(1)).alias("repositories"),
                     F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total_prs"),
                     F.coalesce(F.sum("merged"), F.lit(0)).cast("bigint").alias("merged_prs"),
                     F.coalesce(F.sum("closed"), F.lit(0)).cast("bigint").alias("closed_issues"),
                     F.sum("seconds").alias("seconds")))
    rate = F.when(F.col("total_prs") > 0, X.hundredths(
        X.round_div_half_away(F.col("merged_prs") * 10000, F.col("total_prs"))))
    days = F.when(F.col("closed_issues") > 0, X.hundredths(
        X.round_div_half_away(F.col("seconds"), F.col("closed_issues") * 864)))
    return per_lang.select("language", "repositories", "total_prs", "merged_prs",
                           rate.alias("merge_rate"), "closed_issues",
                           days.alias("avg_resolution_days"))


LANGUAGE_MERGE_RATES_SQL = f"""
with pr as (select repo_id, count(*) as total, count(merged_at) as merged
            from pull_requests group by repo_id),
iss as (select repo_id, sum({S.seconds_between('created_at', 'closed_at')}) as seconds,
               count(*) as closed
        from issues where created_at is not null and closed_at is not null group by repo_id),
g as (select r.language, count(*) as repositories,
             cast(coalesce(sum(pr.total), 0) as bigint) as total_prs,
             cast(coalesce(sum(pr.merged), 0) as bigint) as merged_prs,
             cast(coalesce(sum(iss.closed), 0) as bigint) as closed_issues,
             sum(iss.seconds) as seconds
      from repositories r left join pr on r.id = pr.repo_id left join iss on r.id = iss.repo_id
      where r.language is not null group by r.language)
select language, repositories, total_prs, merged_prs,
       case when total_prs > 0 then
         cast({S.round_div_half_away('10000 * merged_prs', 'total_prs')} as double) / 100 end
         as merge_rate,
       closed_issues,
       case when closed_issues > 0 then
         cast({S.round_div_half_away('seconds', '864 * closed_issues')} as double) / 100 end
         as avg_resolution_days
from g
"""


def contributor_reach(contributors: DataFrame, min_repositories: int = 2) -> DataFrame:
    """Logins contributing to at least ``min_repositories`` repositories.

    One row per such login (exact text): the number of distinct repositories
    and the contribution total (NULL when every count is NULL). Bots and core
    maintainers of several projects stand out.
    """
    g = contributors.groupBy("username").agg(
        F.countDistinct("repo_id").alias("repositories"),
        F.sum(F.col("contributions").cast("bigint")).alias("total_contributions"))
    return g.where(F.col("repositories") >= min_repositories) \
        .select("username", "repositories", "total_contributions")


CONTRIBUTOR_REACH_SQL = """
select username, count(distinct repo_id) as repositories,
       cast(sum(contributions) as bigint) as total_contributions
from contributors group by username having count(distinct repo_id) >= 2
"""


def fetch_latency(pages: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Landing delay of the distinct landed pages per run and endpoint.

    ``max_delay_seconds`` is the longest gap between fetching and landing;
    ``late_pages`` counts pages landing more than ``late_seconds`` after
    their fetch. This sizes how long a stream must expect stragglers.
    """
    distinct = pages.select("run_id", "repo_id", "endpoint", "page", "fetched_at",
                            "landed_at").dropDuplicates(["run_id", "repo_id", "endpoint", "page"])
    delay = X.seconds_between("fetched_at", "landed_at")
    return (distinct.groupBy("run_id", "endpoint")
            .agg(F.count(F.lit(1)).alias("pages"), F.max(delay).alias("max_delay_seconds"),
                 F.count(F.when(delay > late_seconds, True)).alias("late_pages")))


FETCH_LATENCY_SQL = f"""
with d as (select distinct run_id, repo_id, endpoint, page, fetched_at, landed_at from api_pages)
select run_id, endpoint, count(*) as pages,
       max({S.seconds_between('fetched_at', 'landed_at')}) as max_delay_seconds,
       count(*) filter (where {S.seconds_between('fetched_at', 'landed_at')} > 3600) as late_pages
from d group by run_id, endpoint
"""


def language_activity_share(repos: DataFrame, commits: DataFrame) -> DataFrame:
    """Each language's share of commits next to its share of repositories.

    Over repositories with a non-null language: ``repo_share`` is the
    language's repositories over all of them, ``commit_share`` its stored
    commit rows (dated or not) over the commits of all of them. Commits are
    counted per repository before the join, so a hot repository is one row.
    """
    per_repo = commits.groupBy("repo_id").agg(F.count(F.lit(1)).alias("n"))
    base = repos.where(F.col("language").isNotNull()).select(
        F.col("id").alias("repo_id"), "language")
    per_lang = (base.join(per_repo, "repo_id", "left").groupBy("language")
                .agg(F.count(F.lit(1)).alias("repo_count"),
                     F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("commit_count")))
    everything = Window.partitionBy()
    total_commits = F.sum("commit_count").over(everything)
    return per_lang.select(
        "language", "repo_count",
        (F.col("repo_count") / F.sum("repo_count").over(everything)).alias("repo_share"),
        "commit_count",
        F.when(total_commits > 0, F.col("commit_count") / total_commits).alias("commit_share"))


LANGUAGE_ACTIVITY_SHARE_SQL = """
with c as (select repo_id, count(*) as n from commits group by repo_id),
g as (select r.language, count(*) as repo_count, cast(coalesce(sum(c.n), 0) as bigint) as commit_count
      from repositories r left join c on r.id = c.repo_id
      where r.language is not null group by r.language)
select language, repo_count, cast(repo_count as double) / sum(repo_count) over () as repo_share,
       commit_count,
       case when sum(commit_count) over () > 0
            then cast(commit_count as double) / sum(commit_count) over () end as commit_share
from g
"""
