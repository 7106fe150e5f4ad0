"""Keyed merges of parsed batches into the stored base tables.

The collector applied rows one at a time, so a key repeated in a batch keeps
its insert-only columns from the *first* row and its updatable columns from
the *last* one, and a stored row counts as earlier than every batch row. A
merge is therefore one aggregation per key over the stored row and the batch
rows, taking ``min_by`` / ``max_by`` of a struct under an explicit order: it
is associative and commutative, so it gives the same result whatever the
partitioning or arrival order, and re-applying a batch changes nothing.

Only stored rows whose key occurs in the batch are aggregated; the others
pass through untouched. The batch-key side of that split is small, and
adaptive execution broadcasts it when its measured size allows, so the
stored table is not shuffled for the common case of a small batch. NULL is a
value like any other: a NULL in the latest row overwrites (no coalescing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemetrics.operators import payloads

# Order of batch rows: when the page was fetched, then the run, repository,
# page and position within the page.
BATCH_ORDER = ["fetched_at", "run_id", "repo_id", "page", "position"]

# Order of replayed collection runs: run by run, then fetch time, repository,
# page and position.
RUN_ORDER = ["run_id", "fetched_at", "repo_id", "page", "position"]


def _order(stored: bool, batch: DataFrame, order_cols) -> F.Column:
    """Row order: stored rows (src 0) before batch rows (src 1), then order_cols."""
    fields = [F.lit(0 if stored else 1).alias("src")]
    for c in order_cols:
        value = F.lit(None).cast(batch.schema[c].dataType) if stored else F.col(c)
        fields.append(value.alias(c))
    return F.struct(*fields)


def keyed_merge(current: DataFrame, batch: DataFrame, keys: list[str], first: list[str],
                last: list[str], order_cols: list[str], columns: list[str]) -> DataFrame:
    """Merge ``batch`` into ``current`` on ``keys``.

    ``first`` columns come from the earliest row (the stored one if any),
    ``last`` columns from the latest. ``batch`` must carry ``columns`` plus
    the ``order_cols``; ``current`` carries ``columns`` and is unique on keys.
    """
    batch_keys = batch.select(*keys).distinct()
    touched = current.join(batch_keys, keys, "left_semi")
    untouched = current.join(batch_keys, keys, "left_anti")
    cur = touched.select(*columns, _order(True, batch, order_cols).alias("_ord"))
    new = batch.select(*columns, _order(False, batch, order_cols).alias("_ord"))
    both = cur.unionByName(new)
    aggs = []
    if first:
        aggs.append(F.min_by(F.struct(*first), F.col("_ord")).alias("_first"))
    if last:
        aggs.append(F.max_by(F.struct(*last), F.col("_ord")).alias("_last"))
    merged = both.groupBy(*keys).agg(*aggs)
    picks = {k: F.col(k) for k in keys}
    picks.update({c: F.col(f"_first.{c}") for c in first})
    picks.update({c: F.col(f"_last.{c}") for c in last})
    return untouched.select(*columns).unionByName(merged.select(*[picks[c].alias(c) for c in columns]))


def _with_collected(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("ok")).withColumn("collected_at", F.col("fetched_at"))


REPOSITORY_COLUMNS = ["id", "name", "full_name", "stars", "forks", "watchers", "open_issues",
                      "language", "created_at", "collected_at"]


def upsert_repositories(current: DataFrame, parsed: DataFrame, order=BATCH_ORDER) -> DataFrame:
    """Merge parsed repository objects by id.

    A stored id keeps name, full_name, language and created_at; stars,
    forks, watchers, open_issues and collected_at (the page's fetch time)
    follow the latest object. A new id takes its identity from its first
    object and the rest from its last.
    """
    batch = _with_collected(parsed).withColumnRenamed("fetch_repo_id", "repo_id")
    return keyed_merge(current, batch, ["id"],
                       ["name", "full_name", "language", "created_at"],
                       ["stars", "forks", "watchers", "open_issues", "collected_at"],
                       order, REPOSITORY_COLUMNS)


CONTRIBUTOR_COLUMNS = ["repo_id", "username", "contributions", "collected_at"]


def upsert_contributors(current: DataFrame, parsed: DataFrame, order=BATCH_ORDER) -> DataFrame:
    """Merge contributor items on (repo_id, username): the latest count replaces."""
    return keyed_merge(current, _with_collected(parsed), ["repo_id", "username"], [],
                       ["contributions", "collected_at"], order, CONTRIBUTOR_COLUMNS)


COMMIT_COLUMNS = ["repo_id", "sha", "author", "commit_date", "message", "collected_at"]


def append_commits(current: DataFrame, parsed: DataFrame, order=BATCH_ORDER) -> DataFrame:
    """Add commits whose sha is not stored; the first row of a sha wins.

    Stored rows never change, and a commit listed under two repositories
    belongs to the first one seen. Only stored shas that the batch holds take
    part in the anti-join.
    """
    batch = _with_collected(parsed)
    firsts = (batch.groupBy("sha")
              .agg(F.min_by(F.struct(*COMMIT_COLUMNS),
                            F.struct(*[F.col(c) for c in order])).alias("r"))
              .select("r.*"))
    known = current.select("sha").join(batch.select("sha").distinct(), "sha", "left_semi")
    fresh = firsts.join(known, "sha", "left_anti")
    return current.select(*COMMIT_COLUMNS).unionByName(fresh.select(*COMMIT_COLUMNS))


PULL_REQUEST_COLUMNS = ["id", "repo_id", "status", "created_at", "closed_at", "merged_at",
                        "collected_at"]


def upsert_pull_requests(current: DataFrame, parsed: DataFrame, order=BATCH_ORDER) -> DataFrame:
    """Merge pull requests by id: owner and creation time stay, state follows the latest."""
    return keyed_merge(current, _with_collected(parsed), ["id"], ["repo_id", "created_at"],
                       ["status", "closed_at", "merged_at", "collected_at"], order,
                       PULL_REQUEST_COLUMNS)


ISSUE_COLUMNS = ["id", "repo_id", "status", "created_at", "closed_at", "collected_at"]


def upsert_issues(current: DataFrame, parsed: DataFrame, order=BATCH_ORDER) -> DataFrame:
    """Merge issues by id; a reopened issue's NULL close time overwrites."""
    return keyed_merge(current, _with_collected(parsed), ["id"], ["repo_id", "created_at"],
                       ["status", "closed_at", "collected_at"], order, ISSUE_COLUMNS)


def commit_ownership_conflicts(current: DataFrame, parsed: DataFrame) -> DataFrame:
    """Commits seen under more than one repository, with the owner first-write assigns.

    Sources are the stored commits and the parsed ``ok`` commit rows. A
    stored sha is unique, so only shas that occur in the batch can conflict:
    the stored side is reduced to those shas (its sha and repo_id columns
    only) before the grouping.
    """
    rows = parsed.where(F.col("ok"))
    batch = rows.select("sha", "repo_id", _order(False, rows, BATCH_ORDER).alias("_ord"))
    shas = batch.select("sha").distinct()
    stored = current.select("sha", "repo_id").join(shas, "sha", "left_semi").select(
        "sha", "repo_id", _order(True, rows, BATCH_ORDER).alias("_ord"))
    both = stored.unionByName(batch)
    g = both.groupBy("sha").agg(
        F.min_by("repo_id", "_ord").alias("owner_repo_id"),
        F.array_sort(F.collect_set("repo_id")).alias("repos"),
        F.count(F.lit(1)).alias("sightings"))
    return (g.where(F.size("repos") >= 2)
            .select("sha", "owner_repo_id",
                    F.array_remove("repos", F.col("owner_repo_id")).alias("other_repo_ids"),
                    F.col("sightings").cast("bigint")))


# Reference SQL: first and last rows picked with row_number -------------------

_ORD = "fetched_at, run_id, repo_id, page, position"

UPSERT_REPOSITORIES_SQL = f"""
with b as (select * from ({payloads.REPOSITORY_OBJECTS_SQL}) where ok),
n as (select *,
        row_number() over (partition by id order by fetched_at, run_id, fetch_repo_id) as first_rn,
        row_number() over (partition by id order by fetched_at desc, run_id desc,
                                                    fetch_repo_id desc) as last_rn
      from b),
f as (select * from n where first_rn = 1), l as (select * from n where last_rn = 1)
select s.id, s.name, s.full_name, l.stars, l.forks, l.watchers, l.open_issues, s.language,
       s.created_at, l.fetched_at as collected_at
from repositories s join l on s.id = l.id
union all
select * from repositories where id not in (select id from b)
union all
select f.id, f.name, f.full_name, l.stars, l.forks, l.watchers, l.open_issues, f.language,
       f.created_at, l.fetched_at
from f join l on f.id = l.id where f.id not in (select id from repositories)
"""

UPSERT_CONTRIBUTORS_SQL = f"""
with b as (select * from ({payloads.PARSE_CONTRIBUTORS_SQL}) where ok),
l as (select * from (select *, row_number() over (partition by repo_id, username
                              order by fetched_at desc, run_id desc, page desc, position desc) as rn
                     from b) where rn = 1)
select l.repo_id, l.username, l.contributions, l.fetched_at as collected_at from l
union all
select s.* from contributors s
where not exists (select 1 from l where l.repo_id = s.repo_id and l.username = s.username)
"""

APPEND_COMMITS_SQL = f"""
with b as (select * from ({payloads.PARSE_COMMITS_SQL}) where ok),
f as (select * from (select *, row_number() over (partition by sha order by {_ORD}) as rn from b)
      where rn = 1)
select repo_id, sha, author, commit_date, message, collected_at from commits
union all
select repo_id, sha, author, commit_date, message, fetched_at from f
where sha not in (select sha from commits)
"""


def _upsert_by_id_sql(parsed: str, table: str, last_cols: list[str]) -> str:
    last = ", ".join(f"l.{c}" for c in last_cols)
    return f"""
with b as (select * from ({parsed}) where ok),
n as (select *, row_number() over (partition by id order by {_ORD}) as first_rn,
        row_number() over (partition by id order by fetched_at desc, run_id desc, repo_id desc,
                                                    page desc, position desc) as last_rn
      from b),
f as (select * from n where first_rn = 1), l as (select * from n where last_rn = 1)
select s.id, s.repo_id, {last.replace('l.', 'l.', 1)}, s.created_at, l.fetched_at as collected_at
from {table} s join l on s.id = l.id
union all
select id, repo_id, {", ".join(last_cols)}, created_at, collected_at from {table}
where id not in (select id from b)
union all
select f.id, f.repo_id, {last}, f.created_at, l.fetched_at
from f join l on f.id = l.id where f.id not in (select id from {table})
"""


UPSERT_PULL_REQUESTS_SQL = f"""
select id, repo_id, status, created_at, closed_at, merged_at, collected_at from (
{_upsert_by_id_sql(payloads.PARSE_PULL_REQUESTS_SQL, 'pull_requests',
                   ['status', 'closed_at', 'merged_at'])})
"""

UPSERT_ISSUES_SQL = f"""
select id, repo_id, status, created_at, closed_at, collected_at from (
{_upsert_by_id_sql(payloads.PARSE_ISSUES_SQL, 'issues', ['status', 'closed_at'])})
"""

COMMIT_OWNERSHIP_CONFLICTS_SQL = f"""
with b as (select sha, repo_id, fetched_at, run_id, page, position
           from ({payloads.PARSE_COMMITS_SQL}) where ok),
s as (select sha, repo_id from commits where sha in (select sha from b)),
a as (select sha, repo_id, 0 as src, cast(null as timestamp) as fetched_at,
             cast(null as bigint) as run_id, cast(null as integer) as page,
             cast(null as integer) as position from s
      union all select sha, repo_id, 1, fetched_at, run_id, page, position from b),
o as (select sha, repo_id as owner_repo_id from (
        select *, row_number() over (partition by sha
                    order by src, fetched_at, run_id, repo_id, page, position) as rn from a)
      where rn = 1),
g as (select sha, count(*) as sightings, count(distinct repo_id) as n,
             list_sort(list(distinct repo_id)) as ids from a group by sha)
select g.sha, o.owner_repo_id, list_filter(g.ids, lambda x: x <> o.owner_repo_id) as other_repo_ids,
       g.sightings
from g join o using (sha) where g.n >= 2
"""
