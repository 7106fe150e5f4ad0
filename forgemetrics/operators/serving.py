"""Dashboard queries: headline counts, rankings, leaderboards and the trend.

Top-k queries sort with ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by one merge of k rows per partition
(``TakeOrderedAndProject``), never a full sort. Positions are numbered after
the limit, over at most k rows. Ties always fall back to the natural key so
results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgemetrics.functions import exprs as X
from forgemetrics.operators import marts


def _numbered(df: DataFrame, order, name: str = "position") -> DataFrame:
    """Add a 1-based position over a small, already limited result."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def overview_counts(repos: DataFrame, contributors: DataFrame, commits: DataFrame,
                    issues: DataFrame) -> DataFrame:
    """One row of table sizes: repositories, contributor rows, commits, issues."""
    def n(df, name):
        return df.agg(F.count(F.lit(1)).alias(name))
    return (n(repos, "repositories").crossJoin(n(contributors, "contributors"))
            .crossJoin(n(commits, "commits")).crossJoin(n(issues, "issues")))


OVERVIEW_COUNTS_SQL = """
select (select count(*) from repositories) as repositories,
       (select count(*) from contributors) as contributors,
       (select count(*) from commits) as commits,
       (select count(*) from issues) as issues
"""


def language_ranking(repos: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Languages by repository count with their share of all counted repositories.

    The window runs over one row per language, a small set.
    """
    stats = stats if stats is not None else marts.language_stats(repos)
    everything = Window.partitionBy()
    order = [F.desc("repo_count"), F.asc("language")]
    return (stats
            .withColumn("share", F.col("repo_count") / F.sum("repo_count").over(everything))
            .withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("position", "language", "repo_count", "share"))


LANGUAGE_RANKING_SQL = f"""
with s as ({marts.LANGUAGE_STATS_SQL})
select cast(row_number() over (order by repo_count desc, language asc) as integer) as position,
       language, repo_count,
       cast(repo_count as double) / sum(repo_count) over () as share
from s
"""


def top_contributors_fallback(contributors: DataFrame, k: int = 10) -> DataFrame:
    """Plain contribution sums per login, best first, when no scores exist."""
    sums = (contributors.groupBy("username")
            .agg(F.sum(F.col("contributions").cast("bigint")).alias("score")))
    order = [F.desc_nulls_first("score"), F.asc("username")]
    top = sums.orderBy(*order).limit(k)
    return _numbered(top, order).select("position", "username", "score")


TOP_CONTRIBUTORS_FALLBACK_SQL = """
with s as (select username, cast(sum(contributions) as bigint) as score
           from contributors group by username)
select cast(row_number() over (order by score desc nulls first, username asc) as integer)
         as position, username, score
from s order by score desc nulls first, username asc limit 10
"""


def top_contributors(scores: DataFrame | None, contributors: DataFrame | None = None,
                     k: int = 10) -> DataFrame:
    """The k best contributor scores, NULL scores first, then by login.

    Without a scores mart (``scores`` is None) the leaderboard falls back to
    plain contribution sums from ``contributors``.
    """
    if scores is None:
        return top_contributors_fallback(contributors, k)
    order = [F.desc_nulls_first("score"), F.asc("username")]
    top = scores.orderBy(*order).limit(k)
    return _numbered(top, order).select("position", "username", "total_contributions",
                                        "commit_count", "score")


TOP_CONTRIBUTORS_SQL = f"""
with s as ({marts.CONTRIBUTOR_SCORES_SQL})
select cast(row_number() over (order by score desc nulls first, username asc) as integer)
         as position, username, total_contributions, commit_count, score
from s order by score desc nulls first, username asc limit 10
"""

_TOP_HEALTH_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("health_score", T.DoubleType()),
])


def top_health(health: DataFrame | None, k: int = 20, spark=None) -> DataFrame:
    """The k healthiest repositories; empty when the health mart is missing."""
    if health is None:
        return spark.createDataFrame([], _TOP_HEALTH_SCHEMA)
    order = [F.desc("health_score"), F.asc("repo_id")]
    top = health.orderBy(*order).limit(k)
    return _numbered(top, order).select("position", "repo_id", "name", "health_score")


TOP_HEALTH_SQL = f"""
with h as ({marts.REPO_HEALTH_SCORES_SQL})
select cast(row_number() over (order by health_score desc, repo_id asc) as integer) as position,
       repo_id, name, health_score
from h order by health_score desc, repo_id asc limit 20
"""


def top_repos(repos: DataFrame, commits: DataFrame, prs: DataFrame | None = None,
              issues: DataFrame | None = None, health: DataFrame | None = None,
              k: int = 20, with_health: bool = True) -> DataFrame:
    """The k most-starred repositories (NULL stars first) with activity and health.

    The top k are chosen first; commits, pull requests and issues are then
    reduced to those k ids with a broadcast semi-join (the broadcast side is
    at most k rows), so only k repositories are aggregated instead of all.
    Health comes from the stored mart when given, else it is computed for the
    k repositories from ``prs`` and ``issues``; with neither (or
    ``with_health=False``) it is NULL.
    """
    order = [F.desc_nulls_first("stars"), F.asc("id")]
    top = _numbered(repos.orderBy(*order).limit(k), order)
    ids = F.broadcast(top.select(F.col("id").alias("repo_id")))
    activity = marts.repo_activity(commits.select("repo_id").join(ids, "repo_id", "left_semi"))
    out = top.join(activity, top["id"] == activity["repo_id"], "left").select(
        top["*"], F.coalesce(activity["commit_count"], F.lit(0)).alias("commit_count"))
    if with_health and health is None and prs is not None and issues is not None:
        mine = top.select("id", "name", "stars")
        health = marts.repo_health_scores(
            mine, prs.join(ids, "repo_id", "left_semi"), issues.join(ids, "repo_id", "left_semi"))
    if with_health and health is not None:
        h = health.select(F.col("repo_id").alias("h_id"), "health_score")
        out = out.join(h, out["id"] == h["h_id"], "left").drop("h_id")
    else:
        out = out.withColumn("health_score", F.lit(None).cast("double"))
    return out.select("position", "id", F.col("full_name").alias("name"), "language",
                      "stars", "forks", "commit_count", "health_score")


TOP_REPOS_SQL = f"""
with t as (
  select *, cast(row_number() over (order by stars desc nulls first, id asc) as integer)
         as position
  from repositories order by stars desc nulls first, id asc limit 20
), a as ({marts.REPO_ACTIVITY_SQL}), h as ({marts.REPO_HEALTH_SCORES_SQL})
select t.position, t.id, t.full_name as name, t.language, t.stars, t.forks,
       coalesce(a.commit_count, 0) as commit_count, h.health_score
from t left join a on t.id = a.repo_id left join h on t.id = h.repo_id
"""


def commit_trend(commits: DataFrame, repos: DataFrame) -> DataFrame:
    """Commits per (day, repository language) over all dated commits.

    Commits are first counted per (repository, day) with a map-side partial
    aggregate, which shrinks a repository holding a tenth of all commits to
    one row per day, and only then joined to the repositories' languages.
    Commits of repositories that are not stored drop out; a NULL language is a
    group of its own. Odd dates are kept as they are.
    """
    daily = (commits.where(F.col("commit_date").isNotNull())
             .groupBy("repo_id", F.col("commit_date").cast("date").alias("day"))
             .agg(F.count(F.lit(1)).alias("n")))
    langs = repos.select(F.col("id").alias("repo_id"), "language")
    return (daily.join(langs, "repo_id", "inner")
            .groupBy("day", "language").agg(F.sum("n").alias("commit_count"))
            .select(F.date_format("day", "yyyy-MM-dd").alias("period"), "language",
                    "commit_count"))


COMMIT_TREND_SQL = """
select strftime(cast(c.commit_date as date), '%Y-%m-%d') as period, r.language,
       count(*) as commit_count
from commits c join repositories r on c.repo_id = r.id
where c.commit_date is not null
group by 1, 2
"""


def contributor_leaderboard(top: DataFrame) -> DataFrame:
    """Leaderboard rows with each score as a percentage of the best one.

    ``pct = min(100, 100 x score / best)``; NULL for a NULL score or when the
    best score is NULL or 0. ``top`` is the k-row leaderboard; the best score
    is a window over those k rows, so the leaderboard is computed once.
    """
    best = F.max("score").over(Window.partitionBy())
    with_best = top.withColumn("best", best)
    pct = F.when(F.col("score").isNull() | F.col("best").isNull() | (F.col("best") == 0), None) \
        .otherwise(F.least(F.lit(100.0), F.lit(100.0) * F.col("score") / F.col("best")))
    return with_best.select("position", "username", F.col("score").cast("double").alias("score"),
                            pct.alias("pct"))


CONTRIBUTOR_LEADERBOARD_SQL = f"""
with t as ({TOP_CONTRIBUTORS_SQL}), b as (select max(score) as best from t)
select position, username, score,
       case when score is null or best is null or best = 0 then null
            else least(100.0, 100.0 * score / best) end as pct
from t, b
"""


def health_bands(health: DataFrame) -> DataFrame:
    """Gauge (score clamped to 0-100), rounded label and band per repository.

    The band is decided on the unclamped, unrounded score: Healthy from 70,
    Fair from 40, else Needs Attention.
    """
    h = F.col("health_score")
    return health.select("repo_id", "health_score",
                         F.least(F.greatest(h, F.lit(0.0)), F.lit(100.0)).alias("gauge"),
                         F.floor(h + F.lit(0.5)).cast("bigint").alias("label"),
                         band_of(h).alias("band"))


HEALTH_BANDS_SQL = f"""
with h as ({marts.REPO_HEALTH_SCORES_SQL})
select repo_id, health_score, least(greatest(health_score, 0.0), 100.0) as gauge,
       cast(floor(health_score + 0.5) as bigint) as label,
       case when health_score >= 70 then 'Healthy' when health_score >= 40 then 'Fair'
            else 'Needs Attention' end as band
from h
"""


def sort_leaderboard(top: DataFrame, key: str = "stars", descending: bool = True) -> DataFrame:
    """Re-rank the top-repositories rows by one column, NULL counted as -1.

    The sort is stable: equal values keep their original position. Only the
    given (k-row) leaderboard is re-ranked.
    """
    value = F.coalesce(F.col(key).cast("double"), F.lit(-1.0))
    order = [value.desc() if descending else value.asc(), F.asc("position")]
    return (top.withColumn("original_position", F.col("position"))
            .withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("position", "original_position", "id", key))


SORT_LEADERBOARD_SQL = f"""
with t as ({TOP_REPOS_SQL})
select cast(row_number() over (order by coalesce(forks, -1) desc, position asc) as integer)
         as position, position as original_position, id, forks
from t
"""


def band_of(score) -> F.Column:
    """Healthy from 70, Fair from 40, else Needs Attention."""
    return (F.when(score >= 70, F.lit("Healthy")).when(score >= 40, F.lit("Fair"))
            .otherwise(F.lit("Needs Attention")))


def repo_scorecard(repos: DataFrame, commits: DataFrame, prs: DataFrame, issues: DataFrame,
                   contributors: DataFrame) -> DataFrame:
    """One wide row per repository: activity, resolution, merge rate, health and band.

    Every input is first reduced to one row per repository by a partial
    aggregate, so all joins are on a unique key, and they share the same
    ``repo_id`` hash partitioning, so the wide join needs one exchange per
    input and none in between. Health and band are computed from the merge
    rate and resolution already in the row, not from a second aggregation.
    """
    rates = marts.pr_success_rates(prs).select("repo_id", "total_prs", "success_rate")
    resolution = marts.issue_resolution_stats(issues).select("repo_id", "avg_resolution_days")
    activity = marts.repo_activity(commits)
    people = contributors.groupBy("repo_id").agg(F.count(F.lit(1)).alias("contributors_count"))
    base = repos.select(F.col("id").alias("repo_id"), "full_name", "language", "stars")
    wide = (base.join(people, "repo_id", "left").join(activity, "repo_id", "left")
            .join(rates, "repo_id", "left").join(resolution, "repo_id", "left"))
    health = X.hundredths(marts.health_hundredths_expr(
        F.col("stars"), F.col("success_rate"), F.col("avg_resolution_days")))
    return wide.select("repo_id", "full_name", "language", "stars",
                       F.coalesce("contributors_count", F.lit(0)).cast("bigint")
                       .alias("contributors_count"),
                       F.coalesce("commit_count", F.lit(0)).cast("bigint").alias("commit_count"),
                       "total_prs", "success_rate", "avg_resolution_days",
                       health.alias("health_score"), band_of(health).alias("band"))


REPO_SCORECARD_SQL = f"""
with p as (select repo_id, count(*) as n from contributors group by repo_id),
a as ({marts.REPO_ACTIVITY_SQL}), r as ({marts.PR_SUCCESS_RATES_SQL}),
s as ({marts.ISSUE_RESOLUTION_STATS_SQL}), b as ({HEALTH_BANDS_SQL})
select x.id as repo_id, x.full_name, x.language, x.stars,
       coalesce(p.n, 0) as contributors_count, coalesce(a.commit_count, 0) as commit_count,
       r.total_prs, r.success_rate, s.avg_resolution_days, b.health_score, b.band
from repositories x
left join p on x.id = p.repo_id left join a on x.id = a.repo_id
left join r on x.id = r.repo_id left join s on x.id = s.repo_id
left join b on x.id = b.repo_id
"""
