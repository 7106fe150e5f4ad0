"""Analytics over the daily commit trend and the language ranking.

Inputs are ``commit_trend`` rows (period, language, commit_count) and
``language_ranking`` rows. Daily totals have one row per observed day and
rankings one row per language, so the few whole-set windows here run over
small inputs; the large work (counting commits) happens in ``commit_trend``.
An observed day has at least one commit; calendar gaps are never filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgemetrics.functions import exprs as X
from forgemetrics.operators import serving


def daily_totals(trend: DataFrame) -> DataFrame:
    """Commits per observed day, all languages together."""
    return trend.groupBy("period").agg(F.sum("commit_count").cast("bigint").alias("commit_count"))


DAILY_TOTALS_SQL = f"""
select period, cast(sum(commit_count) as bigint) as commit_count
from ({serving.COMMIT_TREND_SQL}) group by period
"""


def commit_heatmap(trend: DataFrame, days: int = 364) -> DataFrame:
    """Totals of the latest ``days`` observed days with an intensity level 0-4.

    The level compares a day with the largest daily total over all history
    (at least 1): 0 for no commits, 1 / 2 / 3 below 25 / 50 / 75 percent of it,
    else 4. Comparisons are exact integer ones (``4 x total < max``...). The
    peak and the recency rank are windows over the daily totals (one row per
    observed day), so the trend is computed once.
    """
    totals = daily_totals(trend)
    ranked = (totals
              .withColumn("peak", F.greatest(F.max("commit_count").over(Window.partitionBy()),
                                             F.lit(1)))
              .withColumn("recency", F.row_number().over(Window.orderBy(F.desc("period")))))
    recent = ranked.where(F.col("recency") <= days)
    t, m = F.col("commit_count"), F.col("peak")
    level = (F.when(t == 0, 0).when(t * 4 < m, 1).when(t * 2 < m, 2)
             .when(t * 4 < m * 3, 3).otherwise(4))
    return recent.select("period", "commit_count", level.cast("int").alias("level"))


COMMIT_HEATMAP_SQL = f"""
with d as ({DAILY_TOTALS_SQL}),
p as (select greatest(max(commit_count), 1) as peak from d),
r as (select * from d order by period desc limit 364)
select period, commit_count,
  cast(case when commit_count = 0 then 0 when 4 * commit_count < peak then 1
            when 2 * commit_count < peak then 2 when 4 * commit_count < 3 * peak then 3
            else 4 end as integer) as level
from r, p
"""


def recent_commit_series(trend: DataFrame, language: str | None = "Python",
                         periods: int = 30) -> DataFrame:
    """One language's daily counts over the latest observed days of all languages.

    The day axis is the ``periods`` latest days on which any language saw
    commits, so a filtered series is zero-filled. ``language=None`` gives the
    totals of all languages. One aggregate per day carries both the axis and
    the language's count.
    """
    count = F.col("commit_count") if language is None else \
        F.when(F.col("language") == F.lit(language), F.col("commit_count"))
    per_day = trend.groupBy("period").agg(F.sum(count).alias("n"))
    axis = per_day.orderBy(F.desc("period")).limit(periods)
    return axis.select("period", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
                       .alias("commit_count"))


RECENT_COMMIT_SERIES_SQL = f"""
with t as ({serving.COMMIT_TREND_SQL}),
axis as (select distinct period from t order by period desc limit 30),
c as (select period, sum(commit_count) as n from t where language = 'Python' group by period)
select axis.period, cast(coalesce(c.n, 0) as bigint) as commit_count
from axis left join c on axis.period = c.period
"""


def trend_languages(trend: DataFrame, k: int = 5) -> DataFrame:
    """The first k non-empty languages to appear in the trend, by first day."""
    first = (trend.where(F.col("language").isNotNull() & (F.col("language") != ""))
             .groupBy("language").agg(F.min("period").alias("first_period")))
    order = [F.asc("first_period"), F.asc("language")]
    return serving._numbered(first.orderBy(*order).limit(k), order) \
        .select("position", "language", "first_period")


TREND_LANGUAGES_SQL = f"""
with t as ({serving.COMMIT_TREND_SQL}),
f as (select language, min(period) as first_period from t
      where language is not null and language <> '' group by language)
select cast(row_number() over (order by first_period, language) as integer) as position,
       language, first_period
from f order by first_period, language limit 5
"""


def commit_forecast(trend: DataFrame, history: int = 12, steps: int = 4) -> DataFrame:
    """Least-squares line through the latest daily totals, projected ahead.

    The ``history`` latest observed days, n of them in ascending order, get
    x = 0..n-1. With two or more points, ``value = slope x + intercept`` is
    projected at x = n..n+steps-1 and floored at 0; a single point is
    repeated; no points give no rows. The fit uses exact integer sums and one
    division for the slope. Windows over those n rows carry the sums, and the
    last measured row also emits the projections, so the trend is read once.
    """
    totals = daily_totals(trend)
    recent = (totals.withColumn("recency", F.row_number().over(Window.orderBy(F.desc("period"))))
              .where(F.col("recency") <= history))
    everything = Window.partitionBy()
    y = F.col("commit_count").cast("bigint")
    m = (recent.withColumn("n", F.count(F.lit(1)).over(everything).cast("bigint"))
         .withColumn("x", (F.col("n") - F.col("recency")).cast("bigint")))
    x = F.col("x")
    m = (m.withColumn("sx", F.sum(x).over(everything))
         .withColumn("sy", F.sum(y).over(everything))
         .withColumn("sxy", F.sum(x * y).over(everything))
         .withColumn("sxx", F.sum(x * x).over(everything)))
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    slope = ((n * F.col("sxy") - sx * sy).cast("double")
             / (n * F.col("sxx") - sx * sx).cast("double"))
    intercept = (sy.cast("double") - slope * sx.cast("double")) / n.cast("double")
    measured = F.struct(x.cast("int").alias("x"), F.lit("measured").alias("kind"),
                        F.col("period").alias("period"),
                        F.col("commit_count").cast("double").alias("value"))
    projections = []
    for step in range(steps):
        xp = n + step
        value = F.when(n == 1, sy.cast("double")).otherwise(
            F.greatest(F.lit(0.0), slope * xp.cast("double") + intercept))
        projections.append(F.struct(xp.cast("int").alias("x"), F.lit("projected").alias("kind"),
                                    F.lit(None).cast("string").alias("period"),
                                    value.alias("value")))
    rows = F.when(x == n - 1, F.array(measured, *projections)).otherwise(F.array(measured))
    return m.select(F.explode(rows).alias("r")).select("r.*")


COMMIT_FORECAST_SQL = f"""
with d as ({DAILY_TOTALS_SQL}),
r as (select * from d order by period desc limit 12),
m as (select cast(row_number() over (order by period) - 1 as integer) as x, period,
             commit_count from r),
f as (select count(*) as n, sum(x) as sx, sum(commit_count) as sy,
             sum(x * commit_count) as sxy, sum(x * x) as sxx from m having count(*) > 0),
g as (select n, sy, sx,
        case when n >= 2 then cast(n * sxy - sx * sy as double) / cast(n * sxx - sx * sx as double)
        end as slope from f),
h as (select n, sy, slope,
        case when n >= 2 then (cast(sy as double) - slope * cast(sx as double)) / cast(n as double)
        end as intercept from g),
s as (select cast(n + step as integer) as x,
        case when n = 1 then cast(sy as double)
             else greatest(0.0, slope * cast(n + step as double) + intercept) end as value
      from h, range(0, 4) t(step))
select x, 'measured' as kind, period, cast(commit_count as double) as value from m
union all
select x, 'projected' as kind, cast(null as varchar) as period, value from s
"""


def language_growth(ranking: DataFrame, k: int = 5, step_pct: int = 4) -> DataFrame:
    """Rank-based growth outlook: the k languages with the largest projected gain.

    For N ranked languages and 0-based rank i, the growth rate is
    ``(N - i) x step_pct`` percent and ``projected = round(count x (1 + rate))``,
    rounded half up exactly in integers. Both factors fall with rank, so the
    order follows the ranking: a heuristic, not a forecast.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy())
    rate = (n - (F.col("position") - 1)) * step_pct
    scaled = F.col("repo_count").cast("bigint") * (F.lit(100) + F.col("rate"))
    g = (ranking.withColumn("rate", rate.cast("bigint"))
         .withColumn("projected", X.int_div(scaled + 50, F.lit(100)))
         .withColumn("gain", F.col("projected") - F.col("repo_count")))
    order = [F.desc("gain"), F.asc("position")]
    top = g.orderBy(*order).limit(k)
    return (top.withColumn("new_position", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select(F.col("new_position").alias("position"), "language", "repo_count",
                    F.col("rate").cast("double").alias("growth_pct"),
                    F.col("projected").cast("bigint").alias("projected"),
                    F.col("gain").cast("bigint").alias("gain")))


LANGUAGE_GROWTH_SQL = f"""
with r as ({serving.LANGUAGE_RANKING_SQL}),
g as (select position, language, repo_count,
        (count(*) over () - (position - 1)) * 4 as rate from r),
p as (select *, (repo_count * (100 + rate) + 50) // 100 as projected from g),
q as (select *, projected - repo_count as gain from p)
select cast(row_number() over (order by gain desc, position) as integer) as position,
       language, repo_count, cast(rate as double) as growth_pct,
       cast(projected as bigint) as projected, cast(gain as bigint) as gain
from q order by gain desc, position limit 5
"""


def language_trend(trend: DataFrame, ranking: DataFrame, k: int = 4, weeks: int = 6) -> DataFrame:
    """Weekly commit counts and shares of the k largest languages.

    Weeks start on Monday; the ``weeks`` latest weeks with any commit (NULL
    language included) form the axis. Each (week, language) cell of the
    grid is zero-filled, and its share is of all commits that week. One
    aggregate per week carries its total and the counts of the k languages
    (at most k entries), so the trend is read once; the grid is the chosen
    weeks times the k languages, both bounded.
    """
    langs = ranking.orderBy("position").limit(k).select("language", "position")
    weekly = (trend.withColumn("week_start", F.trunc(F.col("period").cast("date"), "week"))
              .groupBy("week_start", "language").agg(F.sum("commit_count").alias("n")))
    tagged = weekly.join(F.broadcast(langs), "language", "left")
    cell = F.when(F.col("position").isNotNull(), F.struct("language", "n"))
    per_week = tagged.groupBy("week_start").agg(F.sum("n").alias("week_total"),
                                                F.collect_list(cell).alias("counts"))
    axis = per_week.orderBy(F.desc("week_start")).limit(weeks)
    grid = axis.crossJoin(F.broadcast(langs.select("language")))
    mine = F.filter("counts", lambda c: c["language"] == F.col("language"))
    count = F.aggregate(mine, F.lit(0).cast("bigint"), lambda acc, c: acc + c["n"].cast("bigint"))
    return grid.select("week_start", "language", count.alias("commit_count"),
                       (count.cast("double") / F.col("week_total").cast("double")).alias("share"))


LANGUAGE_TREND_SQL = f"""
with t as ({serving.COMMIT_TREND_SQL}),
w as (select date_trunc('week', cast(period as date)) as week_start, language,
             sum(commit_count) as n from t group by 1, 2),
tot as (select week_start, sum(n) as week_total from w group by 1),
axis as (select * from tot order by week_start desc limit 6),
l as (select language from ({serving.LANGUAGE_RANKING_SQL}) order by position limit 4),
g as (select axis.week_start, axis.week_total, l.language from axis, l)
select cast(g.week_start as date) as week_start, g.language,
       cast(coalesce(w.n, 0) as bigint) as commit_count,
       cast(coalesce(w.n, 0) as double) / cast(g.week_total as double) as share
from g left join w on g.week_start = w.week_start and g.language = w.language
"""
