"""Choosing what the next collection run fetches.

The catalog is the search listing of candidate repositories. Ranking per
language is a window partitioned by language over catalog rows already cut
to the tracked languages and to more than 5000 stars, so each partition
holds one language's qualifying rows; the final pick is a top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgemetrics.operators import payloads

# The languages the collector searches, in its order of preference.
TRACKED_LANGUAGES = ["Python", "JavaScript", "TypeScript", "Go", "Rust", "Java", "C++"]


def _recent_names(repos: DataFrame, as_of, hours: int) -> DataFrame:
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(hours)} HOURS")
    return (repos.where(F.col("collected_at") > cutoff)
            .select("full_name").distinct())


def search_top_repos(catalog: DataFrame, languages=None, min_stars: int = 5000,
                     per_language: int = 30) -> DataFrame:
    """The ``per_language`` most-starred catalog rows above ``min_stars`` per language.

    Exact repeated catalog rows count once; ranks go by stars descending,
    then id, then full_name. ``lang_order`` is the language's 1-based place.
    """
    languages = languages or TRACKED_LANGUAGES
    order_map = F.create_map(*[x for i, lang in enumerate(languages)
                               for x in (F.lit(lang), F.lit(i + 1))])
    rows = (catalog.where(F.col("language").isin(languages) & (F.col("stars") > min_stars))
            .select("id", "full_name", "language", "stars", "listed_at").distinct())
    w = Window.partitionBy("language").orderBy(F.desc("stars"), F.asc("id"), F.asc("full_name"))
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int")) \
        .where(F.col("rank") <= per_language)
    return ranked.select(order_map[F.col("language")].cast("int").alias("lang_order"),
                         "language", "rank", "id", "full_name", "stars")


SEARCH_TOP_REPOS_SQL = """
with c as (select distinct id, full_name, language, stars, listed_at from repo_catalog
           where language in ('Python', 'JavaScript', 'TypeScript', 'Go', 'Rust', 'Java', 'C++')
             and stars > 5000),
r as (select *, cast(row_number() over (partition by language
        order by stars desc, id asc, full_name asc) as integer) as rank from c)
select cast(case language when 'Python' then 1 when 'JavaScript' then 2 when 'TypeScript' then 3
            when 'Go' then 4 when 'Rust' then 5 when 'Java' then 6 else 7 end as integer)
         as lang_order, language, rank, id, full_name, stars
from r where rank <= 30
"""


def skip_recent(catalog: DataFrame, repos: DataFrame, as_of, hours: int = 6) -> DataFrame:
    """Distinct catalog rows whose full_name was not collected in the last ``hours``.

    A row collected exactly ``hours`` before ``as_of`` is eligible again.
    """
    return (catalog.select("id", "full_name", "language", "stars", "listed_at").distinct()
            .join(_recent_names(repos, as_of, hours), "full_name", "left_anti")
            .select("id", "full_name", "language", "stars", "listed_at"))


SKIP_RECENT_SQL = """
select distinct id, full_name, language, stars, listed_at from repo_catalog
where full_name not in (
  select full_name from repositories
  where collected_at > timestamp '2027-01-01 00:00:00' - interval 6 hour)
"""


def discover_repos(catalog: DataFrame, repos: DataFrame, as_of, limit: int = 10,
                   languages=None, hours: int = 6) -> DataFrame:
    """The next run's repositories: top per language, minus recent ones, within a budget.

    Candidates are ``search_top_repos`` rows whose full_name was not
    collected recently; each full_name counts once, at its first place in
    (language order, rank); the first ``limit`` of those are returned with a
    1-based position.
    """
    top = search_top_repos(catalog, languages)
    fresh = top.join(_recent_names(repos, as_of, hours), "full_name", "left_anti")
    first = (fresh.groupBy("full_name")
             .agg(F.min(F.struct("lang_order", "rank", "id", "language", "stars")).alias("f"))
             .select("full_name", "f.*"))
    order = [F.asc("lang_order"), F.asc("rank")]
    picked = first.orderBy(*order).limit(limit)
    return (picked.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("position", "full_name", "id", "language", "stars"))


DISCOVER_REPOS_SQL = f"""
with t as ({SEARCH_TOP_REPOS_SQL}),
f as (select * from t where full_name not in (
  select full_name from repositories
  where collected_at > timestamp '2027-01-01 00:00:00' - interval 6 hour)),
d as (select *, row_number() over (partition by full_name order by lang_order, rank) as k from f)
select cast(row_number() over (order by lang_order, rank) as integer) as position,
       full_name, id, language, stars
from d where k = 1 order by lang_order, rank limit 10
"""


def stale_repositories(repos: DataFrame, as_of, hours: int = 6,
                       min_stars: int | None = None) -> DataFrame:
    """Repositories not written within ``hours`` of ``as_of`` (or never).

    With ``min_stars``, only repositories with more stars than that count,
    so a tight collection budget can go to the popular ones first.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    cutoff = now - F.expr(f"INTERVAL {int(hours)} HOURS")
    seconds = (now - F.col("collected_at")).cast("bigint")
    hours_since = F.floor(seconds / F.lit(3600)).cast("bigint")
    due = F.col("collected_at").isNull() | (F.col("collected_at") <= cutoff)
    if min_stars is not None:
        due = due & (F.col("stars") > min_stars)
    return repos.where(due).select("id", "full_name", "stars", "collected_at",
                                   hours_since.alias("hours_since"))


STALE_REPOSITORIES_SQL = """
select id, full_name, stars, collected_at,
       cast(floor(date_diff('second', collected_at, timestamp '2027-01-01 00:00:00') / 3600)
            as bigint) as hours_since
from repositories
where collected_at is null or collected_at <= timestamp '2027-01-01 00:00:00' - interval 6 hour
"""


STALE_HOT_REPOSITORIES_SQL = """
select id, full_name, stars, collected_at,
       cast(floor(date_diff('second', collected_at, timestamp '2027-01-01 00:00:00') / 3600)
            as bigint) as hours_since
from repositories
where (collected_at is null or collected_at <= timestamp '2027-01-01 00:00:00' - interval 24 hour)
  and stars > 5000
"""


def name_drift(repos: DataFrame, catalog: DataFrame, parsed_repos: DataFrame) -> DataFrame:
    """Stored repositories whose name has changed since, or is now the name of another one.

    Names are sighted in the catalog and in valid landed objects. The latest
    sighting of an id counts, and at equal times the first name in the alphabet.
    ``claimed_by`` lists the other ids whose latest name is the stored one.
    """
    seen = catalog.select("id", "full_name", F.col("listed_at").alias("seen_at")).union(
        parsed_repos.where(F.col("ok")).select("id", "full_name", "fetched_at")).where("full_name is not null")
    latest = seen.groupBy("id", "seen_at").agg(F.min("full_name").alias("latest_name")).groupBy("id").agg(
        F.max_by("latest_name", "seen_at").alias("latest_name"), F.max("seen_at").alias("seen_at"))
    stored = repos.select("id", F.col("full_name").alias("stored_name"))
    users = latest.select(F.col("latest_name").alias("stored_name"), F.col("id").alias("user"))
    claims = stored.join(users, "stored_name").where("user <> id").groupBy("id").agg(
        F.array_sort(F.collect_set("user")).alias("claimed_by"))
    found = stored.join(latest, "id", "left").join(claims, "id", "left")
    return found.where("latest_name <> stored_name or claimed_by is not null").select(
        "id", "stored_name", "latest_name", "seen_at",
        F.coalesce("claimed_by", F.array().cast("array<bigint>")).alias("claimed_by"))


NAME_DRIFT_SQL = f"""
with s as (
  select id, full_name, listed_at as seen_at from repo_catalog where full_name is not null
  union all select id, full_name, fetched_at from ({payloads.PARSE_REPOSITORIES_SQL}) where ok and full_name is not null),
l as (select id, full_name, seen_at, row_number() over (partition by id order by seen_at desc, full_name) as k from s qualify k = 1),
c as (select r.id, list_sort(list(distinct l.id)) as ids from repositories r join l on l.full_name = r.full_name and l.id <> r.id
      group by r.id)
select r.id, r.full_name as stored_name, l.full_name as latest_name, l.seen_at, coalesce(c.ids, []) as claimed_by
from repositories r left join l using (id) left join c using (id)
where l.full_name <> r.full_name or c.ids is not null
"""
