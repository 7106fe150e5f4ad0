"""Declared schemas of the stored tables and of the landed API payloads.

Times are ``TIMESTAMP_NTZ``: UTC wall time with whole seconds, so no session
time zone can shift them.
"""

from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()

REPOSITORIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("stars", T.IntegerType()),
    T.StructField("forks", T.IntegerType()),
    T.StructField("watchers", T.IntegerType()),
    T.StructField("open_issues", T.IntegerType()),
    T.StructField("language", T.StringType()),
    T.StructField("created_at", _NTZ),
    T.StructField("collected_at", _NTZ),
])

CONTRIBUTORS = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("contributions", T.IntegerType()),
    T.StructField("collected_at", _NTZ),
])

COMMITS = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("sha", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("commit_date", _NTZ),
    T.StructField("message", T.StringType()),
    T.StructField("collected_at", _NTZ),
])

PULL_REQUESTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", _NTZ),
    T.StructField("closed_at", _NTZ),
    T.StructField("merged_at", _NTZ),
    T.StructField("collected_at", _NTZ),
])

ISSUES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", _NTZ),
    T.StructField("closed_at", _NTZ),
    T.StructField("collected_at", _NTZ),
])

REPO_CATALOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("stars", T.IntegerType()),
    T.StructField("listed_at", _NTZ),
])

API_PAGES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", _NTZ),
    T.StructField("landed_at", _NTZ),
    T.StructField("body", T.StringType()),
])

STAR_HISTORY = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("observed_at", _NTZ),
    T.StructField("stars", T.IntegerType()),
    T.StructField("forks", T.IntegerType()),
])

PULL_REQUEST_PEOPLE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("author", T.StringType()),
])

ISSUE_PEOPLE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("closed_by", T.StringType()),
])

BASE_TABLES = {
    "repositories": REPOSITORIES,
    "contributors": CONTRIBUTORS,
    "commits": COMMITS,
    "pull_requests": PULL_REQUESTS,
    "issues": ISSUES,
}

TABLES = dict(BASE_TABLES, repo_catalog=REPO_CATALOG, api_pages=API_PAGES, star_history=STAR_HISTORY,
              pull_request_people=PULL_REQUEST_PEOPLE, issue_people=ISSUE_PEOPLE)

# Item schemas of the landed payloads. Only the fields the collector reads are
# declared, so from_json skips everything else. Times stay text here: they are
# validated and parsed by ``functions.exprs.parse_api_time``.
REPOSITORY_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("stargazers_count", T.IntegerType()),
    T.StructField("forks_count", T.IntegerType()),
    T.StructField("watchers_count", T.IntegerType()),
    T.StructField("open_issues_count", T.IntegerType()),
    T.StructField("language", T.StringType()),
    T.StructField("created_at", T.StringType()),
])

CONTRIBUTOR_ITEM = T.StructType([
    T.StructField("login", T.StringType()),
    T.StructField("contributions", T.IntegerType()),
])

COMMIT_ITEM = T.StructType([
    T.StructField("sha", T.StringType()),
    T.StructField("commit", T.StructType([
        T.StructField("author", T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("date", T.StringType()),
        ])),
        T.StructField("message", T.StringType()),
    ])),
])

PULL_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("closed_at", T.StringType()),
    T.StructField("merged_at", T.StringType()),
])

ISSUE_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("closed_at", T.StringType()),
])
