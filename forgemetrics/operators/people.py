"""Developer accounts: whose commits are whose, and what each account has done."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgemetrics.operators import payloads

#: What a landed commit says about its author: an account, an e-mail address, both or neither.
AUTHOR_ITEM = "sha string, author struct<login: string>, commit struct<author: struct<email: string>>"


def productivity_scores(contributors: DataFrame, prs: DataFrame, issues: DataFrame,
                        pr_people: DataFrame, issue_people: DataFrame) -> DataFrame:
    """Every login's commits, opened pull requests and closed issues, and their weighted sum.

    Commits weigh 0.5, pull requests 0.3 and issues 0.2. A reopened issue has
    no close time and counts for nobody. The three sources are added up in one
    aggregation, which Spark begins before the shuffle, so a busy bot is no hot key.
    """
    opened = prs.select("id").join(pr_people.select("id", F.col("author").alias("username")), "id")
    closed = issues.where(F.col("closed_at").isNotNull()).select("id").join(
        issue_people.select("id", F.col("closed_by").alias("username")), "id")

    def part(rows: DataFrame, **counts: F.Column) -> DataFrame:
        names = ("commits", "pull_requests", "issues_closed")
        return rows.where(F.col("username").isNotNull()).select(
            "username", *(counts.get(n, F.lit(0)).cast("bigint").alias(n) for n in names))

    work = (part(contributors, commits=F.coalesce("contributions", F.lit(0)))
            .unionByName(part(opened, pull_requests=F.lit(1)))
            .unionByName(part(closed, issues_closed=F.lit(1))))
    totals = work.groupBy("username").agg(
        *(F.sum(n).alias(n) for n in ("commits", "pull_requests", "issues_closed")))
    # Tenths are summed as whole numbers, so the score is exact before it becomes a double.
    tenths = 5 * F.col("commits") + 3 * F.col("pull_requests") + 2 * F.col("issues_closed")
    return totals.withColumn("score", tenths / 10)


PRODUCTIVITY_SCORES_SQL = """
with w as (
  select username, coalesce(contributions, 0) as c, 0 as p, 0 as i from contributors
  union all
  select author, 0, 1, 0 from pull_requests join pull_request_people using (id)
  union all
  select closed_by, 0, 0, 1 from issues join issue_people using (id) where closed_at is not null)
select username, cast(sum(c) as bigint) as commits, cast(sum(p) as bigint) as pull_requests,
       cast(sum(i) as bigint) as issues_closed,
       cast(5 * sum(c) + 3 * sum(p) + 2 * sum(i) as double) / 10 as score
from w where username is not null group by username
"""


def attribute_commits(items: DataFrame) -> DataFrame:
    """The account behind each landed commit: sha, login and where the login comes from.

    ``items`` are flattened pages. If all items of a commit name one account,
    it is that one (source ``account``). If they name none, the commit's
    e-mail addresses are looked up among all items: if those that hold one of
    them name a single account between them, it is that one (source ``email``).
    In any other case both are NULL. Empty text names nothing.

    Whether there is one account or several shows in the least and the
    greatest, so no group is collected, and an address that many share costs
    one row for each commit.
    """
    o = F.from_json("item", AUTHOR_ITEM)
    named = items.where((F.col("endpoint") == "commits") & F.col("item").isNotNull()).select(o.alias("o")).select(
        F.col("o.sha").alias("sha"), F.nullif("o.author.login", F.lit("")).alias("login"),
        F.nullif("o.commit.author.email", F.lit("")).alias("email")).where(F.col("sha").isNotNull()).distinct()

    def accounts(rows: DataFrame, key: str, least: str = "login", greatest: str = "login") -> DataFrame:
        return rows.groupBy(key).agg(F.min(least).alias("least"), F.max(greatest).alias("greatest"))

    own = accounts(named, "sha")
    owners = accounts(named.where("email is not null and login is not null"), "email")
    unnamed = named.join(own.where("least is null").select("sha"), "sha", "left_semi").select("sha", "email")
    by_email = accounts(unnamed.join(owners, "email", "left"), "sha", "least", "greatest")
    single = F.when(F.col("least") == F.col("greatest"), F.col("least"))
    found = own.where("least is not null").withColumn("source", F.lit("account")).unionByName(
        by_email.withColumn("source", F.lit("email")))
    return found.select("sha", single.alias("login"), F.when(single.isNotNull(), F.col("source")).alias("source"))


ATTRIBUTE_COMMITS_SQL = f"""
with named as (
  select json_extract_string(item, '$.sha') as sha, nullif(json_extract_string(item, '$.author.login'), '') as login,
         nullif(json_extract_string(item, '$.commit.author.email'), '') as email
  from ({payloads.FLATTEN_PAGES_SQL}) where endpoint = 'commits' and item is not null),
own as (select sha, count(distinct login) as n, any_value(login) as login from named where sha is not null group by sha),
pairs as (select distinct email, login from named where sha is not null and email is not null and login is not null),
mail as (select n.sha, count(distinct p.login) as n, any_value(p.login) as login
         from named n join pairs p using (email) group by n.sha)
select o.sha, case when o.n = 1 then o.login when o.n = 0 and m.n = 1 then m.login end as login,
       case when o.n = 1 then 'account' when o.n = 0 and m.n = 1 then 'email' end as source
from own o left join mail m using (sha)
"""


def key_people(contributors: DataFrame) -> DataFrame:
    """How few of its contributors made half of all contributions to each repository.

    NULL and negative contributions count as 0; without any contribution the
    number is NULL. Contributors with equal counts are one row with their number
    before they are ordered, so a repository with very many of them stays small.
    """
    count = F.greatest(F.coalesce("contributions", F.lit(0)), F.lit(0)).cast("bigint")
    levels = contributors.groupBy("repo_id", count.alias("c")).agg(F.count(F.lit(1)).alias("n"))
    larger = Window.partitionBy("repo_id").orderBy(F.desc("c")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("repo_id")
    earlier = lambda c: F.coalesce(F.sum(c).over(larger), F.lit(0))
    levels = levels.withColumns({
        "people": F.sum("n").over(every), "total": F.sum(F.col("c") * F.col("n")).over(every),
        "before": earlier("n"), "missing": F.sum(F.col("c") * F.col("n")).over(every) - 2 * earlier(F.col("c") * F.col("n"))})
    # ``missing`` is twice what lacks to half of the total; each contributor of this level adds 2c.
    enough = (F.col("missing") > 0) & (F.col("missing") <= 2 * F.col("c") * F.col("n"))
    needed = F.col("before") + F.expr("(missing + 2 * c - 1) div (2 * c)")
    return levels.groupBy("repo_id").agg(
        F.first("people").alias("contributor_count"), F.first("total").alias("total_contributions"),
        F.max(F.when(enough, needed)).alias("key_people"))


KEY_PEOPLE_SQL = """
with c as (select repo_id, greatest(coalesce(contributions, 0), 0) as c from contributors),
r as (select repo_id, c, row_number() over w as k, sum(c) over w as so_far, sum(c) over (partition by repo_id) as total
      from c window w as (partition by repo_id order by c desc rows unbounded preceding))
select repo_id, count(*) as contributor_count, cast(any_value(total) as bigint) as total_contributions,
       min(case when total > 0 and 2 * so_far >= total then k end) as key_people
from r group by repo_id
"""


def developer_retention(prs: DataFrame, issues: DataFrame, pr_people: DataFrame, issue_people: DataFrame) -> DataFrame:
    """How many of the accounts that first took part in a month are active in each later month.

    An account is active in the months in which it opened a stored pull request or
    issue. Each account counts once a month before anything is joined by month.
    """
    opened = lambda items, people: items.where("created_at is not null").select("id", "created_at").join(
        people.where("author is not null").select("id", "author"), "id")
    active = opened(prs, pr_people).union(opened(issues, issue_people)).select(
        "author", F.trunc(F.col("created_at").cast("date"), "month").alias("month")).distinct()
    cohorts = active.withColumn("cohort", F.min("month").over(Window.partitionBy("author")))
    counts = cohorts.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    size = F.first("active").over(Window.partitionBy("cohort").orderBy("month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort", "month", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))


DEVELOPER_RETENTION_SQL = """
with a as (
  select distinct author, cast(date_trunc('month', created_at) as date) as month
  from (select author, created_at from pull_requests join pull_request_people using (id)
        union all select author, created_at from issues join issue_people using (id))
  where author is not null and created_at is not null),
f as (select author, min(month) as cohort from a group by author),
s as (select cohort, count(*) as cohort_size from f group by cohort)
select cohort, month, cohort_size, count(*) as active, cast(count(*) as double) / cohort_size as retention
from a join f using (author) join s using (cohort) group by cohort, month, cohort_size
"""
