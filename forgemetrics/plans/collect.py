"""Replaying landed collection runs onto the stored base tables.

The collector processed one repository at a time and committed or rolled
back each one whole. Replayed here as set operations:

1. flatten and parse every kept page (``operators.payloads``);
2. reject fetches with invalid JSON, bad times or missing keys;
3. reject fetches whose repository object claims a ``full_name`` owned by
   another id at that point of the replay (``resolve_name_claims``);
4. merge the accepted items into the stored tables by key, in run order
   (``operators.merge``), and publish all five tables as one snapshot.

Only step 3 depends on the order of runs, and only for repositories whose
names are contested; these are settled in order, apart from each other where
they have no name in common. The
merges are order-independent aggregations per key, so the whole replay is a
handful of shuffles regardless of how many runs the pages span.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics import schemas
from forgemetrics.operators import merge, payloads, quality
from forgemetrics.operators.components import connected_components
from forgemetrics.sources import snapshots

_FETCH_ORDER = ["run_id", "fetched_at", "fetch_repo_id", "page", "position"]


def _materialize(df: DataFrame, scratch: list | None, partition_by: str | None = None):
    return snapshots.materialize(df, partition_by, scratch)


def settle_claims(objects: pd.DataFrame) -> pd.DataFrame:
    """The fetches rejected among repository objects that may dispute each other's names.

    Goes through the objects in the order they were fetched. A name belongs to
    its stored owner, or else to the first new repository accepted under it.
    """
    owners, known, rejected = {}, set(), []
    order = objects.sort_values(_FETCH_ORDER, kind="stable")
    for row in order.itertuples(index=False):
        owner = row.owner if row.owned else owners.get(row.full_name, row.id)
        if row.full_name is not None and owner != row.id:
            rejected.append((row.run_id, row.fetch_repo_id))
        elif not row.stored and row.id not in known:
            known.add(row.id)
            owners[row.full_name] = row.id
    return pd.DataFrame(rejected, columns=["run_id", "repo_id"]).astype("int64")


def resolve_name_claims(repo_rows: DataFrame, stored_repos: DataFrame,
                        failures: DataFrame, scratch: list | None = None) -> DataFrame:
    """Fetches rejected because their repository object claims another id's name.

    A stored repository owns its ``full_name`` for good (identity fields never
    change). A new id claims the name of its first accepted object, and owns
    it from then on. A fetch whose object names a ``full_name`` owned by a
    different id at that point is rejected, which can in turn change which
    object of that id is its first accepted one.

    Only ids with an object under a contested name (one held by two or more
    ids anywhere) take part. Ids and names that hang together form a component,
    and each component is settled in order of fetching (``settle_claims``), so
    the number of steps doesn't depend on how many claims wait for each other.
    """
    failed = failures.select("run_id", F.col("repo_id").alias("fetch_repo_id")).distinct()
    cand = (repo_rows.join(failed, ["run_id", "fetch_repo_id"], "left_anti")
            .select("id", "full_name", *_FETCH_ORDER))
    owners = stored_repos.select("full_name", F.col("id").alias("owner"))
    names = owners.select("full_name", F.col("owner").alias("id")).unionByName(
        cand.select("full_name", "id"))
    contested = (names.where(F.col("full_name").isNotNull()).groupBy("full_name")
                 .agg(F.min("id").alias("least"), F.max("id").alias("greatest"))
                 .where("least < greatest").select("full_name"))
    involved = cand.join(contested, "full_name", "left_semi").select("id").distinct()
    stored_ids = stored_repos.select("id", F.lit(True).alias("stored")).distinct()
    work = _materialize(
        cand.join(involved, "id", "left_semi").join(stored_ids, "id", "left").join(owners, "full_name", "left")
        .withColumns({"stored": F.col("stored").isNotNull(), "owned": F.col("owner").isNotNull(),
                      "owner": F.coalesce("owner", F.lit(0))}), scratch)
    reason = F.lit("full_name_taken").alias("reason")
    if work.isEmpty():
        return work.select("run_id", F.col("fetch_repo_id").alias("repo_id"), reason)
    of_id = F.concat(F.lit("id "), F.col("id").cast("string"))
    links = work.select(of_id.alias("a"), F.concat(F.lit("name "), F.coalesce("full_name", F.lit(""))).alias("b"))
    # A name with a stored owner is decided, and ties nobody together.
    links = links.where(~work["owned"] & work["full_name"].isNotNull())
    groups = connected_components(links, lambda df: _materialize(df, scratch))
    grouped = work.join(groups, of_id == groups["node"], "left").withColumn("component", F.coalesce("component", of_id))
    rejected = grouped.drop("node").groupBy("component").applyInPandas(settle_claims, "run_id long, repo_id long")
    return _materialize(rejected.distinct(), scratch).select("run_id", "repo_id", reason)


def empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The five base tables with no rows."""
    return {n: spark.createDataFrame([], s) for n, s in schemas.BASE_TABLES.items()}


def accepted_rows(pages: DataFrame, stored_repos: DataFrame, scratch: list | None = None):
    """The parsed rows of all accepted fetches, by base table, and the rejected fetches with reasons."""
    # Items are flattened once, stored by endpoint, and parsed once per
    # endpoint; every check and merge then reads typed columns.
    flat = _materialize(payloads.flatten_pages(pages), scratch, partition_by="endpoint")
    parsed = snapshots.materialize_all(payloads.parse_all(flat), scratch)
    failures = _materialize(quality.fetch_failures(flat, parsed), scratch)
    by_name = resolve_name_claims(parsed["repositories"], stored_repos, failures, scratch)
    rejected = failures.unionByName(by_name).distinct()
    accepted, _ = quality.split_by_quarantine(parsed, rejected)
    return accepted, rejected


def collect_runs(pages: DataFrame, stored: dict[str, DataFrame], scratch: list | None = None):
    """Apply every landed run to the stored tables.

    Returns ``(tables, rejected)``: the five merged base tables and one row
    per rejected fetch and reason, as lazy DataFrames. Intermediate results
    are written under the checkpoint folder and listed in ``scratch``; remove
    them (``snapshots.remove_scratch``) after the tables have been published.
    """
    accepted, rejected = accepted_rows(pages, stored["repositories"], scratch)
    return merged_tables(stored, accepted), rejected


def merged_tables(stored: dict[str, DataFrame], accepted: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The base tables after merging accepted rows, run by run."""
    merges = {"repositories": merge.upsert_repositories, "contributors": merge.upsert_contributors,
              "commits": merge.append_commits, "pull_requests": merge.upsert_pull_requests,
              "issues": merge.upsert_issues}
    return {name: apply(stored[name], accepted[name], merge.RUN_ORDER) for name, apply in merges.items()}


def publish_collection(spark: SparkSession, store: str, tables: dict[str, DataFrame],
                       rejected: DataFrame, batch_id: int | None = None) -> str | None:
    """Write the merged tables and the rejection report as one complete snapshot."""
    return snapshots.publish_snapshot(spark, store, dict(tables, rejected_fetches=rejected),
                                      batch_id=batch_id)


def read_store(spark: SparkSession, store: str) -> dict[str, DataFrame] | None:
    """The five base tables of the newest complete snapshot in ``store``."""
    if snapshots.latest_snapshot(spark, store) is None:
        return None
    return {n: snapshots.read_snapshot_table(spark, store, n, s)
            for n, s in schemas.BASE_TABLES.items()}


def rejected_fetches(spark: SparkSession, store: str) -> DataFrame | None:
    """The rejection report of the newest complete snapshot in ``store``."""
    return snapshots.read_snapshot_table(spark, store, "rejected_fetches")


def _replayed_repositories_sql(stored: str) -> str:
    """SQL for the repositories table after replaying every run onto ``stored``.

    A recursive walk over the accepted-so-far repository objects in fetch
    order carries the owned names, stated sequentially as the collector
    applied them; it is the reference that the settling by components is tested with.
    """
    return f"""
with recursive
stored as (select * from {stored}),
failed as (select distinct run_id, repo_id from ({quality.FETCH_FAILURES_SQL})),
cand as (
  select o.*, row_number() over (order by o.run_id, o.fetched_at, o.fetch_repo_id) as k
  from ({payloads.REPOSITORY_OBJECTS_SQL}) o
  where not exists (select 1 from failed f where f.run_id = o.run_id and f.repo_id = o.fetch_repo_id)),
walk(k, names, ids, rejected) as (
  select 0, (select map(list(full_name), list(id)) from stored),
         (select coalesce(list(id), []) from stored), false
  union all
  select c.k,
    case when c.full_name is null or coalesce(w.names[c.full_name], c.id) <> c.id
              or list_contains(w.ids, c.id) then w.names
         else map_concat(w.names, map([c.full_name], [c.id])) end,
    case when c.full_name is not null and coalesce(w.names[c.full_name], c.id) <> c.id then w.ids
         else list_distinct(list_append(w.ids, c.id)) end,
    c.full_name is not null and coalesce(w.names[c.full_name], c.id) <> c.id
  from walk w join cand c on c.k = w.k + 1
),
acc as (select c.* from cand c join walk w on w.k = c.k where not w.rejected),
n as (select *,
        row_number() over (partition by id order by run_id, fetched_at, fetch_repo_id) as first_rn,
        row_number() over (partition by id order by run_id desc, fetched_at desc,
                                                    fetch_repo_id desc) as last_rn
      from acc),
f as (select * from n where first_rn = 1), l as (select * from n where last_rn = 1)
select s.id, s.name, s.full_name, l.stars, l.forks, l.watchers, l.open_issues, s.language,
       s.created_at, l.fetched_at as collected_at
from stored s join l on s.id = l.id
union all
select * from stored where id not in (select id from acc)
union all
select f.id, f.name, f.full_name, l.stars, l.forks, l.watchers, l.open_issues, f.language,
       f.created_at, l.fetched_at
from f join l on f.id = l.id where f.id not in (select id from stored)
"""


COLLECT_RUNS_SQL = _replayed_repositories_sql("repositories")
REBUILD_FROM_PAGES_SQL = _replayed_repositories_sql("(select * from repositories where false)")
