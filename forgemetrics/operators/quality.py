"""Data-quality rules of the source database and whole-fetch quarantine.

The stored tables come from a database with primary keys, not-null columns,
a unique ``full_name`` and parent references. ``constraint_violations``
reports every breach as rows; ``quarantine_failed`` finds the fetches the
collector would roll back as a whole, and ``split_by_quarantine`` holds their
rows back from all five tables while the others go through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemetrics.operators import payloads

_CHILDREN = ["contributors", "commits", "pull_requests", "issues"]


def _rows(df: DataFrame, table: str, rule: str, key) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     key.cast("string").alias("key"))


def _duplicates(df: DataFrame, table: str, key) -> DataFrame:
    k = df.select(key.cast("string").alias("k")).where(F.col("k").isNotNull())
    dup = k.groupBy("k").count().where(F.col("count") > 1)
    return _rows(dup, table, "duplicate_key", F.col("k"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct (table_name, rule, key) breaking a stored-table rule.

    Rules: ``null_required``, ``duplicate_key``, ``duplicate_full_name`` and
    ``orphan`` (a child's non-null ``repo_id`` with no repository). Duplicate
    checks shuffle only the key column; orphan checks first reduce each child
    to its distinct ``repo_id`` values, so a repository with millions of rows
    is one row before the anti-join.
    """
    repos = tables["repositories"]
    contributors = tables["contributors"]
    contributor_key = F.concat(F.col("repo_id").cast("string"), F.lit("/"), F.col("username"))
    parts = [
        _rows(repos.where(F.col("id").isNull() | F.col("name").isNull()
                          | F.col("full_name").isNull()),
              "repositories", "null_required", F.col("id")),
        _rows(contributors.where(F.col("username").isNull()), "contributors", "null_required",
              contributor_key),
        _rows(tables["pull_requests"].where(F.col("id").isNull()), "pull_requests",
              "null_required", F.col("id")),
        _rows(tables["issues"].where(F.col("id").isNull()), "issues", "null_required", F.col("id")),
        _duplicates(repos, "repositories", F.col("id")),
        _duplicates(contributors, "contributors", contributor_key),
        _duplicates(tables["commits"], "commits", F.col("sha")),
        _duplicates(tables["pull_requests"], "pull_requests", F.col("id")),
        _duplicates(tables["issues"], "issues", F.col("id")),
    ]
    names = repos.select(F.col("full_name").alias("k")).where(F.col("k").isNotNull())
    parts.append(_rows(names.groupBy("k").count().where(F.col("count") > 1),
                       "repositories", "duplicate_full_name", F.col("k")))
    parents = repos.select(F.col("id").alias("repo_id")).where(F.col("repo_id").isNotNull())
    for child in _CHILDREN:
        ids = tables[child].select("repo_id").where(F.col("repo_id").isNotNull()).distinct()
        parts.append(_rows(ids.join(parents, "repo_id", "left_anti"), child, "orphan",
                           F.col("repo_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


CONSTRAINT_VIOLATIONS_SQL = """
select distinct * from (
  select 'repositories' as table_name, 'null_required' as rule, cast(id as varchar) as key
    from repositories where id is null or name is null or full_name is null
  union all
  select 'contributors', 'null_required', cast(repo_id as varchar) || '/' || username
    from contributors where username is null
  union all
  select 'pull_requests', 'null_required', cast(id as varchar) from pull_requests where id is null
  union all
  select 'issues', 'null_required', cast(id as varchar) from issues where id is null
  union all
  select 'repositories', 'duplicate_key', cast(id as varchar) from repositories
    where id is not null group by id having count(*) > 1
  union all
  select 'contributors', 'duplicate_key', cast(repo_id as varchar) || '/' || username
    from contributors where repo_id is not null and username is not null
    group by repo_id, username having count(*) > 1
  union all
  select 'commits', 'duplicate_key', sha from commits where sha is not null
    group by sha having count(*) > 1
  union all
  select 'pull_requests', 'duplicate_key', cast(id as varchar) from pull_requests
    where id is not null group by id having count(*) > 1
  union all
  select 'issues', 'duplicate_key', cast(id as varchar) from issues
    where id is not null group by id having count(*) > 1
  union all
  select 'repositories', 'duplicate_full_name', full_name from repositories
    where full_name is not null group by full_name having count(*) > 1
  union all
  select 'contributors', 'orphan', cast(repo_id as varchar) from contributors
    where repo_id is not null and repo_id not in (select id from repositories where id is not null)
  union all
  select 'commits', 'orphan', cast(repo_id as varchar) from commits
    where repo_id is not null and repo_id not in (select id from repositories where id is not null)
  union all
  select 'pull_requests', 'orphan', cast(repo_id as varchar) from pull_requests
    where repo_id is not null and repo_id not in (select id from repositories where id is not null)
  union all
  select 'issues', 'orphan', cast(repo_id as varchar) from issues
    where repo_id is not null and repo_id not in (select id from repositories where id is not null)
)
"""


def fetch_failures(flat: DataFrame, parsed: dict[str, DataFrame]) -> DataFrame:
    """(run_id, repo_id, reason) for every state-independent failure of a fetch.

    Reasons: ``invalid_json``, ``bad_time`` and ``missing_key``. Issue items
    that are pull requests are not checked (the parser has dropped them).
    """
    parts = [flat.where(F.col("position") == 0)
             .select("run_id", "repo_id", F.lit("invalid_json").alias("reason"))]
    for name, df in parsed.items():
        repo = F.col("fetch_repo_id") if name == "repositories" else F.col("repo_id")
        for flag in ("missing_key", "bad_time"):
            parts.append(df.where(F.col(flag))
                         .select("run_id", repo.alias("repo_id"), F.lit(flag).alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def full_name_taken(repo_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Fetches whose repository object claims a stored full_name of another id."""
    owners = stored.select(F.col("full_name").alias("owned_name"), F.col("id").alias("owner_id"))
    hits = repo_rows.join(owners, repo_rows["full_name"] == owners["owned_name"], "inner") \
        .where(F.col("owner_id") != F.col("id"))
    return hits.select("run_id", F.col("fetch_repo_id").alias("repo_id"),
                       F.lit("full_name_taken").alias("reason")).distinct()


def quarantine_failed(pages: DataFrame, repos: DataFrame) -> DataFrame:
    """Fetches the collector would roll back, one row per reason that applies.

    The kept items are checked in one pass (``payloads.item_failures``); the
    repository objects are then compared with the stored names.
    """
    flat = payloads.flatten_pages(pages)
    return payloads.item_failures(flat).unionByName(
        full_name_taken(payloads.parse_repositories(flat), repos)).distinct()


def split_by_quarantine(parsed: dict[str, DataFrame], rejected: DataFrame):
    """Split parsed rows of all five tables into (accepted, held back).

    A fetch is (run_id, repo_id); any row of a rejected fetch is held back.
    """
    bad = rejected.select("run_id", "repo_id").distinct()
    accepted, held = {}, {}
    for name, df in parsed.items():
        if name == "repositories":
            b = bad.withColumnRenamed("repo_id", "fetch_repo_id")
            on = ["run_id", "fetch_repo_id"]
        else:
            b, on = bad, ["run_id", "repo_id"]
        accepted[name] = df.join(b, on, "left_anti")
        held[name] = df.join(b, on, "left_semi")
    return accepted, held


FETCH_FAILURES_SQL = f"""
with r as ({payloads.REPOSITORY_OBJECTS_SQL}),
c as ({payloads.PARSE_CONTRIBUTORS_SQL}),
m as ({payloads.PARSE_COMMITS_SQL}),
p as ({payloads.PARSE_PULL_REQUESTS_SQL}),
i as ({payloads.PARSE_ISSUES_SQL}),
flat as ({payloads.FLATTEN_PAGES_SQL})
select distinct * from (
  select run_id, repo_id, 'invalid_json' as reason from flat where position = 0
  union all select run_id, fetch_repo_id, 'missing_key' from r where missing_key
  union all select run_id, fetch_repo_id, 'bad_time' from r where bad_time
  union all select run_id, repo_id, 'missing_key' from c where username is null
  union all select run_id, repo_id, 'missing_key' from m where sha is null
  union all select run_id, repo_id, 'bad_time' from m where sha is not null and not ok
  union all select run_id, repo_id, 'missing_key' from p where id is null
  union all select run_id, repo_id, 'bad_time' from p where id is not null and not ok
  union all select run_id, repo_id, 'missing_key' from i where id is null
  union all select run_id, repo_id, 'bad_time' from i where id is not null and not ok
)
"""

QUARANTINE_FAILED_SQL = f"""
with r as ({payloads.REPOSITORY_OBJECTS_SQL})
select distinct * from (
  select * from ({FETCH_FAILURES_SQL})
  union all select r.run_id, r.fetch_repo_id, 'full_name_taken' from r
    join repositories s on r.full_name = s.full_name where s.id <> r.id
)
"""
