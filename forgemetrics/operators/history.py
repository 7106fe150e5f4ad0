"""What changed over time: monthly star growth, technology trends, the effect of a collection.

Rows are reduced to one per repository and month before they meet another
table, so a repository that is visited daily, or owns many of the commits,
weighs no more than others in the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgemetrics.functions import exprs as X
from forgemetrics.functions import sqltext as S
from forgemetrics.operators import marts


def _month(time: str) -> F.Column:
    return F.trunc(F.col(time).cast("date"), "month")


def star_growth(history: DataFrame) -> DataFrame:
    """Stars of every repository at the end of each month, and the gain over the month before.

    A month's value comes from its latest observation with known stars. The
    gain is NULL if the calendar month before has no value: gaps are neither
    filled nor bridged.
    """
    values = (history.where(F.col("stars").isNotNull())
              .groupBy("repo_id", _month("observed_at").alias("month"))
              .agg(F.max_by("stars", F.struct("observed_at", "run_id")).alias("stars")))
    before = F.lag(F.struct("month", "stars")).over(Window.partitionBy("repo_id").orderBy("month"))
    follows = F.col("before.month") == F.add_months("month", -1)
    return values.withColumn("before", before).select(
        "repo_id", "month", "stars",
        F.when(follows, F.col("stars").cast("bigint") - F.col("before.stars")).alias("gain"))


STAR_GROWTH_SQL = """
with latest as (
  select repo_id, cast(date_trunc('month', observed_at) as date) as month, stars,
         row_number() over (partition by repo_id, date_trunc('month', observed_at)
                            order by observed_at desc, run_id desc) as rn
  from star_history where stars is not null),
v as (select repo_id, month, stars from latest where rn = 1)
select v.repo_id, v.month, v.stars, cast(v.stars as bigint) - p.stars as gain
from v left join v p on p.repo_id = v.repo_id and p.month = v.month - interval 1 month
"""


def technology_trends(history: DataFrame, repos: DataFrame, commits: DataFrame) -> DataFrame:
    """Use, growth and activity of every language per month, each with a rank.

    A language takes part in a month if one of its repositories has a star
    gain there. Ranks run from 1, highest first, NULLs last and ties by name.
    """
    languages = repos.where(F.col("language").isNotNull()).select(F.col("id").alias("repo_id"), "language")
    gains = star_growth(history).where(F.col("gain").isNotNull())
    grown = gains.join(languages, "repo_id").groupBy("month", "language").agg(
        F.count(F.lit(1)).alias("repo_count"), F.sum("gain").alias("star_gain"),
        F.sum(F.col("stars") - F.col("gain")).alias("previous"))
    active = (commits.where(F.col("commit_date").isNotNull())
              .groupBy("repo_id", _month("commit_date").alias("month")).agg(F.count(F.lit(1)).alias("n"))
              .join(languages, "repo_id").groupBy("month", "language").agg(F.sum("n").alias("n")))
    rows = grown.join(active, ["month", "language"], "left").select(
        "month", "language", "repo_count", "star_gain",
        F.when(F.col("previous") != 0, 100 * F.col("star_gain") / F.col("previous")).alias("growth_pct"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("commit_count"))

    def rank(column: str) -> F.Column:
        return F.row_number().over(Window.partitionBy("month").orderBy(F.desc_nulls_last(column), "language"))

    return rows.withColumns({"usage_rank": rank("repo_count"), "growth_rank": rank("growth_pct"),
                             "activity_rank": rank("commit_count")})


TECHNOLOGY_TRENDS_SQL = f"""
with g as (
  select s.month, r.language, count(*) as repo_count, cast(sum(s.gain) as bigint) as star_gain,
         cast(sum(s.stars - s.gain) as bigint) as previous
  from ({STAR_GROWTH_SQL}) s join repositories r on r.id = s.repo_id
  where s.gain is not null and r.language is not null group by s.month, r.language),
c as (
  select cast(date_trunc('month', commit_date) as date) as month, language, count(*) as n
  from commits join repositories r on r.id = repo_id where commit_date is not null group by 1, 2),
t as (
  select g.month, g.language, repo_count, star_gain,
         case when previous <> 0 then cast(100 * star_gain as double) / previous end as growth_pct,
         coalesce(c.n, 0) as commit_count
  from g left join c on c.month = g.month and c.language = g.language)
select *,
  row_number() over (partition by month order by repo_count desc, language) as usage_rank,
  row_number() over (partition by month order by growth_pct desc nulls last, language) as growth_rank,
  row_number() over (partition by month order by commit_count desc, language) as activity_rank
from t
"""


def extended_history(history: DataFrame, repository_rows: DataFrame) -> DataFrame:
    """The star history with the counts that accepted repository objects carry.

    Repeated rows count once. A stored observation of a repository and run
    stays as it is, so adding the same objects again changes nothing.
    """
    key = ["repo_id", "run_id"]
    seen = repository_rows.select(F.col("fetch_repo_id").alias("repo_id"), "run_id",
                                  F.col("fetched_at").alias("observed_at"), "stars", "forks")
    fresh = seen.dropDuplicates(key).join(history.select(*key), key, "left_anti")
    return history.dropDuplicates(key).select(*seen.columns).unionByName(fresh)


def collection_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """What a collection changed, for every repository stored after it.

    Compares two states of the base tables. Rows count for the repository
    they belong to afterwards. ``star_gain`` is NULL for new repositories and
    where either count is unknown.
    """
    known = before["repositories"].select("id", F.col("stars").alias("old_stars"), F.lit(True).alias("known"))
    out = after["repositories"].select("id", "stars").join(known, "id", "left").select(
        F.col("id").alias("repo_id"), F.col("known").isNull().alias("is_new"),
        (F.col("stars").cast("bigint") - F.col("old_stars")).alias("star_gain"))

    def counted(table: str, keys: list[str], time: str | None = None, **conditions: F.Column) -> DataFrame:
        """Rows of each repository that meet the conditions; ``was`` is the former value of ``time``."""
        columns = [F.col(time).alias("was")] if time else []
        old = before[table].select(*keys, *columns, F.lit(True).alias("known"))
        now = after[table].select(*{*keys, "repo_id"}, *([F.col(time).alias("now")] if time else []))
        return now.join(old, keys, "left").groupBy("repo_id").agg(
            *(F.count_if(condition).alias(name) for name, condition in conditions.items()))

    new, ended = F.col("known").isNull(), F.col("now").isNotNull() & F.col("was").isNull()
    counts = [
        counted("contributors", ["repo_id", "username"], new_contributors=new),
        counted("commits", ["sha"], new_commits=new),
        counted("pull_requests", ["id"], "merged_at", new_pull_requests=new, merged_pull_requests=ended),
        counted("issues", ["id"], "closed_at", new_issues=new, closed_issues=ended,
                reopened_issues=F.col("was").isNotNull() & F.col("now").isNull()),
    ]
    for part in counts:
        out = out.join(part, "repo_id", "left")
    return out.fillna(0, [c for part in counts for c in part.columns if c != "repo_id"])


def suspicious_stars(history: DataFrame, min_gain: int = 10, times: float = 10) -> DataFrame:
    """Months in which a repository gained or lost stars far outside its usual growth.

    Usual is the median of its monthly growth, and far is more than ``times`` the
    median distance from it. Changes of fewer than ``min_gain`` stars never count.
    """
    gains = star_growth(history).where("gain is not null").withColumn(
        "growth", F.col("gain") / F.greatest(F.col("stars") - F.col("gain"), F.lit(1)))
    typical = gains.groupBy("repo_id").agg(F.median("growth").alias("typical_growth"))
    gains = gains.join(typical, "repo_id").withColumn("distance", F.abs(F.col("growth") - F.col("typical_growth")))
    spread = gains.groupBy("repo_id").agg(F.median("distance").alias("spread"))
    return gains.join(spread, "repo_id").where(
        (F.abs("gain") >= min_gain) & (F.col("distance") > times * F.col("spread"))).select(
        "repo_id", "month", "gain", "growth", "typical_growth")


_MEDIAN = "0.5 * list_sort(list({0}))[(count(*) + 1) // 2] + 0.5 * list_sort(list({0}))[count(*) // 2 + 1]"
SUSPICIOUS_STARS_SQL = f"""
with g as (select *, cast(gain as double) / greatest(stars - gain, 1) as growth from ({STAR_GROWTH_SQL}) where gain is not null),
t as (select repo_id, {_MEDIAN.format('growth')} as typical_growth from g group by repo_id),
d as (select *, abs(growth - typical_growth) as distance from g join t using (repo_id)),
s as (select repo_id, {_MEDIAN.format('distance')} as spread from d group by repo_id)
select repo_id, month, gain, growth, typical_growth from d join s using (repo_id)
where abs(gain) >= 10 and distance > 10 * spread
"""


def health_history(history: DataFrame, prs: DataFrame, issues: DataFrame) -> DataFrame:
    """Every repository's health score as it stood at the end of each month.

    Months run from the first to the last of the star history, and a repository
    has rows from the month on in which its stars are first known. What happened
    up to a month's end is the running sum of what each month brought: a pull
    request from its creation, its merge and an issue from when both its times have
    passed. So each table is reduced to one row for a repository and month, and
    nothing later can change a month.
    """
    month = lambda time: F.trunc(time.cast("date"), "month").alias("month")
    both = lambda end: F.greatest("created_at", end)
    prs, issues = (t.where("created_at is not null") for t in (prs, issues))
    observed = history.groupBy("repo_id", month(F.col("observed_at"))).agg(
        F.max_by("stars", F.when(F.col("stars").isNotNull(), F.struct("observed_at", "run_id"))).alias("stars"))
    count = lambda name: F.count(F.lit(1)).alias(name)
    closed = issues.where("closed_at is not null")
    seconds = (F.col("closed_at") - F.col("created_at")).cast("bigint")
    parts = [
        observed.where("stars is not null"),
        prs.groupBy("repo_id", month(F.col("created_at"))).agg(count("total")),
        prs.where("merged_at is not null").groupBy("repo_id", month(both("merged_at"))).agg(count("merged")),
        closed.groupBy("repo_id", month(both("closed_at"))).agg(count("closed"), F.sum(seconds).alias("seconds")),
    ]
    # A row for every month from a repository's first stars to the last month anyone was seen.
    last = F.lit(history.agg(month(F.max("observed_at"))).first()[0]).cast("date")
    parts.append(parts[0].groupBy("repo_id").agg(F.sequence(F.min("month"), last, F.expr("interval 1 month")).alias("months")).select(
        "repo_id", F.explode("months").alias("month"), F.lit(True).alias("listed")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    sums = ["total", "merged", "closed", "seconds"]
    rows = rows.groupBy("repo_id", "month").agg(F.max("stars").alias("stars"), F.max("listed").alias("listed"),
                                                *(F.sum(c).alias(c) for c in sums))
    so_far = Window.partitionBy("repo_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("repo_id", "month", "listed", F.last("stars", ignorenulls=True).over(so_far).alias("stars"),
                       *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in sums)).where("listed")
    rate = F.when(F.col("total") > 0, X.hundredths(X.round_div_half_away(F.col("merged") * 10000, F.col("total"))))
    days = F.when(F.col("closed") > 0, X.hundredths(X.round_div_half_away(F.col("seconds"), F.col("closed") * 864)))
    rows = rows.select("repo_id", "month", "stars", rate.alias("success_rate"), days.alias("avg_resolution_days"))
    health = marts.health_hundredths_expr(F.col("stars"), F.col("success_rate"), F.col("avg_resolution_days"))
    return rows.withColumn("health_score", X.hundredths(health))


_RATE = S.round_div_half_away("10000 * merged", "total")
_DAYS = S.round_div_half_away("seconds", "864 * closed")
HEALTH_HISTORY_SQL = f"""
with m as (
  select cast(unnest(generate_series(date_trunc('month', min(observed_at)), date_trunc('month', max(observed_at)),
                                     interval 1 month)) as date) as month from star_history),
h as (
  select repo_id, month, arg_max(stars, (observed_at, run_id)) as stars
  from m join star_history on observed_at < month + interval 1 month and stars is not null group by repo_id, month),
p as (
  select repo_id, month, count(*) as total, count(*) filter (where merged_at < month + interval 1 month) as merged
  from m join pull_requests on created_at < month + interval 1 month group by repo_id, month),
i as (
  select repo_id, month, count(*) as closed, cast(sum({S.seconds_between('created_at', 'closed_at')}) as bigint) as seconds
  from m join issues on created_at < month + interval 1 month and closed_at < month + interval 1 month
  group by repo_id, month),
j as (
  select repo_id, month, stars, case when total > 0 then cast({_RATE} as bigint) end as rate_h,
         case when closed > 0 then cast({_DAYS} as bigint) end as days_h
  from h left join p using (repo_id, month) left join i using (repo_id, month)),
s as (
  select *, 2 * stars + coalesce(rate_h, 5000)
    + 2 * (case when days_h is null then 1000 when days_h < 3000 then 3000 - days_h else 0 end) as doubled from j)
select repo_id, month, stars, cast(rate_h as double) / 100 as success_rate, cast(days_h as double) / 100 as avg_resolution_days,
       cast({S.round_div_half_away('doubled', '2')} as double) / 100 as health_score
from s
"""
