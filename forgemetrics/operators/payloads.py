"""Landed API pages: paging rules, item flattening and typed parsing.

A *fetch* is one (run_id, repo_id, endpoint): the pages the collector
requested for one endpoint of one repository in one run. Pages are kept from
page 1 upward, stopping before the first empty page (``[]``) and never above
the endpoint's page cap; anything after an empty page or above the cap was
never read by the collector and is ignored.

All work is built-in JSON functions over a DataFrame: replays are dropped
with a keyed de-duplication, each fetch's first empty page is joined to its
pages, and items come from ``posexplode(from_json(...))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemetrics import schemas
from forgemetrics.functions import exprs as X

# Page caps of the collector, per endpoint.
PAGE_CAPS = {"repository": 1, "contributors": 5, "commits": 3, "pulls": 3, "issues": 3}

FETCH = ["run_id", "repo_id", "endpoint"]
PAGE_KEY = FETCH + ["page"]


def _cap(caps: dict) -> F.Column:
    expr = None
    for endpoint, cap in caps.items():
        cond = F.col("endpoint") == F.lit(endpoint)
        expr = F.when(cond, F.lit(cap)) if expr is None else expr.when(cond, F.lit(cap))
    return expr.otherwise(F.lit(0))


def _is_object() -> F.Column:
    return F.col("endpoint") == F.lit("repository")


def _alone(kind: str, end: F.Column, text: str) -> F.Column:
    """The body as one JSON value of a type; NULL if it is something else or has text behind it.

    The parser stops after the first value. Between a bracket and an end mark,
    text behind the value breaks the array, closes it early or makes it longer.
    """
    wrapped = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(f",{text}]")), f"array<{kind}>")
    return F.when((F.size(wrapped) == 2) & (F.get(wrapped, F.lit(1)) == end), F.get(wrapped, F.lit(0)))


def _elements() -> F.Column:
    """Elements of a list page as JSON texts; NULL unless the body is one JSON array."""
    return _alone("array<string>", F.array(F.lit("end of page")), '["end of page"]')


def _is_one_object() -> F.Column:
    return (F.expr("json_object_keys(body)").isNotNull()
            & _alone("string", F.lit("end of page"), '"end of page"').isNotNull())


def _distinct_pages(pages: DataFrame, stops: DataFrame, values: list[str]) -> DataFrame:
    """Distinct landed pages with ``landed`` (copies), their fetch's first empty page and some values.

    Rows with the same (run_id, repo_id, endpoint, page) are copies, so
    de-duplicating on that key drops replayed landings.
    """
    return (pages.select(*PAGE_KEY, *values).join(stops, FETCH, "left").groupBy(*PAGE_KEY)
            .agg(F.count(F.lit(1)).alias("landed"), F.first("first_empty").alias("first_empty"),
                 *[F.first(c).alias(c) for c in values]))


def _stops(pages: DataFrame) -> DataFrame:
    """The first empty page of each fetch that has one; copies don't matter to a minimum."""
    empty = ~_is_object() & F.col("body").rlike(r"^\s*\[\s*\]\s*$")
    return pages.where(empty).groupBy(*FETCH).agg(F.min("page").alias("first_empty"))


def _is_kept() -> F.Column:
    return ((F.col("page") >= 1) & (F.col("page") <= F.col("cap"))
            & (F.col("first_empty").isNull() | (F.col("page") < F.col("first_empty"))))


def classify_pages(pages: DataFrame, caps: dict | None = None) -> DataFrame:
    """Distinct landed pages with their paging decision, without their bodies.

    Adds ``landed`` (copies of the page that landed), ``valid`` (body is JSON
    of the endpoint's shape), ``n_items``, ``cap`` and ``kept``. ``caps`` maps
    each endpoint to its page cap (``PAGE_CAPS`` by default); other endpoints
    keep no page. Bodies are judged before the shuffle, which carries flags only.
    """
    judged = pages.select(*PAGE_KEY, F.when(_is_object(), _is_one_object().cast("int"))
                          .otherwise(F.size(_elements())).alias("found"))
    valid = F.when(_is_object(), F.col("found") == 1).otherwise(F.coalesce(F.col("found"), F.lit(-1)) >= 0)
    distinct = _distinct_pages(judged, _stops(pages), ["found"]).withColumn("cap", _cap(caps or PAGE_CAPS))
    return distinct.select(*PAGE_KEY, "landed", F.coalesce(valid, F.lit(False)).alias("valid"),
                           F.greatest(F.coalesce("found", F.lit(0)), F.lit(0)).alias("n_items"),
                           "cap", _is_kept().alias("kept"))


def flatten_pages(pages: DataFrame, caps: dict | None = None) -> DataFrame:
    """One row per item of every kept page.

    Array elements become rows in order, with position 1, 2, ...; the
    repository object is one item at position 1; a kept body that is not
    valid JSON gives one row with position 0 and a NULL item. ``item`` is the
    element's JSON text. Pages above the cap are dropped before the bodies are shuffled, once.
    """
    capped = pages.withColumn("cap", _cap(caps or PAGE_CAPS)).where("page between 1 and cap")
    kept = _distinct_pages(capped, _stops(pages), ["cap", "fetched_at", "body"]).where(_is_kept())
    kept = kept.withColumn("items", F.when(_is_object(), F.when(_is_one_object(), F.array("body")))
                           .otherwise(_elements())).withColumn("valid", F.col("items").isNotNull())
    items = F.coalesce("items", F.array(F.lit(None).cast("string")))
    exploded = kept.select(*PAGE_KEY, "fetched_at", "valid",
                           F.posexplode(items).alias("pos", "item"))
    position = F.when(F.col("valid"), F.col("pos") + 1).otherwise(F.lit(0)).cast("int")
    # A JSON null element is the item text 'null' (it then fails its key check).
    item = F.when(F.col("valid"), F.coalesce(F.col("item"), F.lit("null")))
    return exploded.select("run_id", "repo_id", "endpoint", "page", position.alias("position"),
                           "fetched_at", item.alias("item"))


def fetch_audit(pages: DataFrame, caps: dict | None = None) -> DataFrame:
    """Validation report per fetch: pages landed, replays, kept, ignored, items.

    ``capped`` is true when the cap page of a list endpoint was kept (kept
    pages are never empty), i.e. the cap may have cut the fetch short; the
    single repository object is never capped.
    """
    c = classify_pages(pages, caps)
    kept = F.col("kept")
    return c.groupBy(*FETCH).agg(
        F.count(F.lit(1)).alias("pages_landed"),
        (F.sum("landed") - F.count(F.lit(1))).alias("replays"),
        F.count(F.when(kept, True)).alias("pages_kept"),
        F.count(F.when(~kept, True)).alias("pages_ignored"),
        F.coalesce(F.sum(F.when(kept, F.col("n_items"))), F.lit(0)).cast("bigint").alias("items_kept"),
        F.count(F.when(kept & ~F.col("valid"), True)).alias("invalid_pages"),
        F.coalesce(F.max(kept & (F.col("page") == F.col("cap"))
                         & (F.col("endpoint") != F.lit("repository"))), F.lit(False))
        .alias("capped"),
    ).select(*FETCH, *[F.col(c).cast("bigint").alias(c) for c in
                       ["pages_landed", "replays", "pages_kept", "pages_ignored",
                        "items_kept", "invalid_pages"]], "capped")


def _items(flat: DataFrame, endpoint: str) -> DataFrame:
    return flat.where((F.col("endpoint") == F.lit(endpoint)) & F.col("item").isNotNull())


# The rules that make an item fail its fetch, per endpoint: given the parsed
# item struct, (missing key, bad time). Parsers and the one-pass failure scan
# both use these.

def _repository_flags(o):
    return o["id"].isNull(), X.api_time_is_bad(o["created_at"])


def _contributor_flags(o):
    return o["login"].isNull(), F.lit(False)


def _commit_flags(o):
    return o["sha"].isNull(), X.api_time_is_bad(o["commit"]["author"]["date"])


_PULL_TIMES = ["created_at", "closed_at", "merged_at"]


def _pull_flags(o):
    bad = F.lit(False)
    for t in _PULL_TIMES:
        bad = bad | X.api_time_is_bad(o[t])
    return o["id"].isNull(), bad


def _issue_flags(o):
    return o["id"].isNull(), X.api_time_is_bad(o["created_at"]) | X.api_time_is_bad(o["closed_at"])


ITEM_RULES = {
    "repository": (schemas.REPOSITORY_ITEM, _repository_flags),
    "contributors": (schemas.CONTRIBUTOR_ITEM, _contributor_flags),
    "commits": (schemas.COMMIT_ITEM, _commit_flags),
    "pulls": (schemas.PULL_ITEM, _pull_flags),
    "issues": (schemas.ISSUE_ITEM, _issue_flags),
}


def _parsed(flat: DataFrame, endpoint: str) -> DataFrame:
    schema, _ = ITEM_RULES[endpoint]
    rows = _items(flat, endpoint)
    if endpoint == "issues":
        rows = rows.where(~is_pull_request_item())
    return rows.select("run_id", "repo_id", "fetched_at", "page", "position",
                       F.from_json("item", schema).alias("o"))


def _flags(endpoint: str):
    missing, bad = ITEM_RULES[endpoint][1](F.col("o"))
    return (~missing & ~bad).alias("ok"), missing.alias("missing_key"), bad.alias("bad_time")


def parse_repositories(flat: DataFrame) -> DataFrame:
    """Typed repository rows from repository objects, with an ``ok`` flag.

    ``ok`` is false when the object has no id (``missing_key``) or a
    non-empty ``created_at`` that is not exactly ``yyyy-MM-ddTHH:mm:ssZ``
    (``bad_time``). Every parser carries these two flags; ``fetch_repo_id``
    is the repository the page was fetched for.
    """
    o = _parsed(flat, "repository")
    return o.select(
        "run_id", "fetched_at", F.col("o.id").alias("id"), F.col("o.name").alias("name"),
        F.col("o.full_name").alias("full_name"), F.col("o.stargazers_count").alias("stars"),
        F.col("o.forks_count").alias("forks"), F.col("o.watchers_count").alias("watchers"),
        F.col("o.open_issues_count").alias("open_issues"), F.col("o.language").alias("language"),
        X.parse_api_time("o.created_at").alias("created_at"), *_flags("repository")[:1],
        F.col("repo_id").alias("fetch_repo_id"), "page", "position", *_flags("repository")[1:])


def parse_contributors(flat: DataFrame) -> DataFrame:
    """(repository, login, contributions) rows; ``ok`` is false without a login."""
    return _parsed(flat, "contributors").select(
        "run_id", "repo_id", "fetched_at", "page", "position",
        F.col("o.login").alias("username"), F.col("o.contributions").alias("contributions"),
        *_flags("contributors"))


def parse_commits(flat: DataFrame, max_message: int = 500) -> DataFrame:
    """Commit rows: sha, author name, author date and the message cut to 500 characters.

    A missing or null ``commit.author`` gives NULL author and date and an
    empty message, as does a missing message. ``ok`` is false without a sha
    or with a date text that does not parse.
    """
    author = F.col("o.commit.author")
    message = F.when(author.isNull(), F.lit("")).otherwise(
        F.coalesce(F.substring(F.col("o.commit.message"), 1, max_message), F.lit("")))
    return _parsed(flat, "commits").select(
        "run_id", "repo_id", "fetched_at", "page", "position",
        F.col("o.sha").alias("sha"), F.col("o.commit.author.name").alias("author"),
        X.parse_api_time(F.col("o.commit.author.date")).alias("commit_date"),
        message.alias("message"), *_flags("commits"))


def parse_pull_requests(flat: DataFrame) -> DataFrame:
    """Pull-request rows of every state with parsed created, closed and merged times."""
    return _parsed(flat, "pulls").select(
        "run_id", "repo_id", "fetched_at", "page", "position",
        F.col("o.id").alias("id"), F.col("o.state").alias("status"),
        *[X.parse_api_time(F.col(f"o.{t}")).alias(t) for t in _PULL_TIMES], *_flags("pulls"))


def is_pull_request_item() -> F.Column:
    """True when an issue item has the key ``pull_request``, whatever its value."""
    return F.coalesce(F.array_contains(F.expr("json_object_keys(item)"), "pull_request"),
                      F.lit(False))


def parse_issues(flat: DataFrame) -> DataFrame:
    """Issue rows, without the items that are pull requests."""
    return _parsed(flat, "issues").select(
        "run_id", "repo_id", "fetched_at", "page", "position",
        F.col("o.id").alias("id"), F.col("o.state").alias("status"),
        X.parse_api_time(F.col("o.created_at")).alias("created_at"),
        X.parse_api_time(F.col("o.closed_at")).alias("closed_at"), *_flags("issues"))


def parse_all(flat: DataFrame) -> dict[str, DataFrame]:
    """The five parsed item tables of a flattened page set."""
    return {
        "repositories": parse_repositories(flat),
        "contributors": parse_contributors(flat),
        "commits": parse_commits(flat),
        "pull_requests": parse_pull_requests(flat),
        "issues": parse_issues(flat),
    }


def item_failures(flat: DataFrame) -> DataFrame:
    """(run_id, repo_id, reason) of every failing kept item, in one pass.

    Each item is parsed once with its endpoint's schema and checked with the
    same rules the parsers apply; a kept page that is not valid JSON gives
    ``invalid_json``. Issue items that are pull requests are not checked.
    """
    ep = F.col("endpoint")
    present = F.col("item").isNotNull()
    checked = present & ~((ep == F.lit("issues")) & is_pull_request_item())
    structs = [F.when(checked & (ep == F.lit(e)), F.from_json("item", schema)).alias(f"o_{i}")
               for i, (e, (schema, _)) in enumerate(ITEM_RULES.items())]
    parsed = flat.select("run_id", "repo_id", "endpoint", "position",
                         checked.alias("checked"), *structs)
    missing, bad = F.lit(False), F.lit(False)
    for i, (e, (_, rule)) in enumerate(ITEM_RULES.items()):
        m, b = rule(F.col(f"o_{i}"))
        applies = F.col("checked") & (ep == F.lit(e))
        missing = F.when(applies, m).otherwise(missing)
        bad = F.when(applies, b).otherwise(bad)
    reasons = F.array(F.when(F.col("position") == 0, F.lit("invalid_json")),
                      F.when(missing, F.lit("missing_key")), F.when(bad, F.lit("bad_time")))
    return (parsed.select("run_id", "repo_id",
                          F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
            .distinct())


# Reference SQL ---------------------------------------------------------------

_KEPT_PAGES_SQL = """
with d as (select distinct run_id, repo_id, endpoint, page, fetched_at, body from api_pages),
v as (select *, case when json_valid(body) then body end as vbody from d),
c as (
  select *,
    case endpoint when 'repository' then 1 when 'contributors' then 5 when 'commits' then 3
                  when 'pulls' then 3 when 'issues' then 3 else 0 end as cap,
    case when endpoint = 'repository' then coalesce(json_type(vbody) = 'OBJECT', false)
         else coalesce(json_type(vbody) = 'ARRAY', false) end as valid
  from v),
e as (select *, endpoint <> 'repository' and valid
                and json_array_length(case when valid then vbody end) = 0 as empty from c),
f as (select *, min(case when empty then page end)
                  over (partition by run_id, repo_id, endpoint) as first_empty from e)
select *, page >= 1 and page <= cap and (first_empty is null or page < first_empty) as kept from f
"""

FLATTEN_PAGES_SQL = f"""
with k as ({_KEPT_PAGES_SQL})
select run_id, repo_id, endpoint, page, 0 as position, fetched_at, cast(null as varchar) as item
  from k where kept and not valid
union all
select run_id, repo_id, endpoint, page, 1, fetched_at, body from k
  where kept and valid and endpoint = 'repository'
union all
select run_id, repo_id, endpoint, page, cast(position as integer), fetched_at, cast(item as varchar)
from (select run_id, repo_id, endpoint, page, fetched_at,
             unnest(json_extract(vbody, '$[*]')) as item,
             generate_subscripts(json_extract(vbody, '$[*]'), 1) as position
      from k where kept and valid and endpoint <> 'repository')
"""

FETCH_AUDIT_SQL = f"""
with k as ({_KEPT_PAGES_SQL}),
landed as (select run_id, repo_id, endpoint, count(*) as n from api_pages group by 1, 2, 3),
a as (
  select run_id, repo_id, endpoint, count(*) as pages_landed,
         count(*) filter (where kept) as pages_kept,
         count(*) filter (where not kept) as pages_ignored,
         coalesce(sum(case when not kept or not valid then 0 when endpoint = 'repository' then 1
                           else json_array_length(vbody) end), 0) as items_kept,
         count(*) filter (where kept and not valid) as invalid_pages,
         coalesce(bool_or(kept and page = cap and endpoint <> 'repository'), false) as capped
  from k group by 1, 2, 3)
select a.run_id, a.repo_id, a.endpoint, a.pages_landed,
       landed.n - a.pages_landed as replays, a.pages_kept, a.pages_ignored,
       cast(a.items_kept as bigint) as items_kept, a.invalid_pages, a.capped
from a join landed using (run_id, repo_id, endpoint)
"""

_TIME_OK = "regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')"


def _sql_time(t: str) -> str:
    """SQL parsing an API time text: NULL unless exactly yyyy-MM-ddTHH:mm:ssZ."""
    return (f"(case when {_TIME_OK.format(t=t)} "
            f"then try_strptime({t}, '%Y-%m-%dT%H:%M:%SZ') end)")


def _sql_bad_time(t: str) -> str:
    """SQL: the time is non-empty text that does not parse."""
    return f"coalesce({t} <> '' and {_sql_time(t)} is null, false)"


_ITEMS = f"with flat as ({FLATTEN_PAGES_SQL})"

REPOSITORY_OBJECTS_SQL = f"""
{_ITEMS},
o as (select run_id, repo_id as fetch_repo_id, fetched_at,
        cast(json_extract(item, '$.id') as bigint) as id,
        json_extract_string(item, '$.name') as name,
        json_extract_string(item, '$.full_name') as full_name,
        cast(json_extract(item, '$.stargazers_count') as integer) as stars,
        cast(json_extract(item, '$.forks_count') as integer) as forks,
        cast(json_extract(item, '$.watchers_count') as integer) as watchers,
        cast(json_extract(item, '$.open_issues_count') as integer) as open_issues,
        json_extract_string(item, '$.language') as language,
        json_extract_string(item, '$.created_at') as created_text
      from flat where endpoint = 'repository' and item is not null)
select run_id, fetch_repo_id, fetched_at, id, name, full_name, stars, forks, watchers,
       open_issues, language, {_sql_time('created_text')} as created_at,
       id is null as missing_key, {_sql_bad_time('created_text')} as bad_time,
       id is not null and not {_sql_bad_time('created_text')} as ok
from o
"""

PARSE_REPOSITORIES_SQL = f"""
select run_id, fetched_at, id, name, full_name, stars, forks, watchers, open_issues, language,
       created_at, ok
from ({REPOSITORY_OBJECTS_SQL})
"""

PARSE_CONTRIBUTORS_SQL = f"""
{_ITEMS}
select run_id, repo_id, fetched_at, page, position,
       json_extract_string(item, '$.login') as username,
       cast(json_extract(item, '$.contributions') as integer) as contributions,
       json_extract_string(item, '$.login') is not null as ok
from flat where endpoint = 'contributors' and item is not null
"""

PARSE_COMMITS_SQL = f"""
{_ITEMS},
o as (select run_id, repo_id, fetched_at, page, position,
        json_extract_string(item, '$.sha') as sha,
        coalesce(json_type(item, '$.commit.author'), 'NULL') = 'OBJECT' as has_author,
        json_extract_string(item, '$.commit.author.name') as author,
        json_extract_string(item, '$.commit.author.date') as date_text,
        json_extract_string(item, '$.commit.message') as message
      from flat where endpoint = 'commits' and item is not null)
select run_id, repo_id, fetched_at, page, position, sha,
       case when has_author then author end as author,
       case when has_author then {_sql_time('date_text')} end as commit_date,
       case when has_author then coalesce(substring(message, 1, 500), '') else '' end as message,
       sha is not null and not (has_author and {_sql_bad_time('date_text')}) as ok
from o
"""

PARSE_PULL_REQUESTS_SQL = f"""
{_ITEMS},
o as (select run_id, repo_id, fetched_at, page, position,
        cast(json_extract(item, '$.id') as bigint) as id,
        json_extract_string(item, '$.state') as status,
        json_extract_string(item, '$.created_at') as c,
        json_extract_string(item, '$.closed_at') as d,
        json_extract_string(item, '$.merged_at') as m
      from flat where endpoint = 'pulls' and item is not null)
select run_id, repo_id, fetched_at, page, position, id, status,
       {_sql_time('c')} as created_at, {_sql_time('d')} as closed_at, {_sql_time('m')} as merged_at,
       id is not null and not ({_sql_bad_time('c')} or {_sql_bad_time('d')} or {_sql_bad_time('m')})
         as ok
from o
"""

PARSE_ISSUES_SQL = f"""
{_ITEMS},
o as (select run_id, repo_id, fetched_at, page, position,
        cast(json_extract(item, '$.id') as bigint) as id,
        json_extract_string(item, '$.state') as status,
        json_extract_string(item, '$.created_at') as c,
        json_extract_string(item, '$.closed_at') as d
      from flat where endpoint = 'issues' and item is not null
        and not coalesce(json_type(item) = 'OBJECT'
                         and list_contains(json_keys(item), 'pull_request'), false))
select run_id, repo_id, fetched_at, page, position, id, status,
       {_sql_time('c')} as created_at, {_sql_time('d')} as closed_at,
       id is not null and not ({_sql_bad_time('c')} or {_sql_bad_time('d')}) as ok
from o
"""
