"""Every query with a relational statement matches it, run by DuckDB, on the
sf0.01 tables and on the odd tables (NULLs, repeats, hot keys)."""

import pytest

from forgemetrics.operators import (
    discovery,
    history,
    insights,
    marts,
    merge,
    ml,
    payloads,
    people,
    quality,
    serving,
    trends,
)
from forgemetrics.plans import collect
from forgemetrics.plans import from_tables as J
from tests.support import assert_same, duck

CASES = [
    ("language_stats", J.language_stats, marts.LANGUAGE_STATS_SQL),
    ("contributor_rankings", J.contributor_rankings, marts.CONTRIBUTOR_RANKINGS_SQL),
    ("repo_activity", J.repo_activity, marts.REPO_ACTIVITY_SQL),
    ("issue_resolution_days", J.issue_resolution_days, marts.ISSUE_RESOLUTION_DAYS_SQL),
    ("issue_resolution_stats", J.issue_resolution_stats, marts.ISSUE_RESOLUTION_STATS_SQL),
    ("pr_success_rates", J.pr_success_rates, marts.PR_SUCCESS_RATES_SQL),
    ("author_commits", J.author_commits, marts.AUTHOR_COMMITS_SQL),
    ("contributor_scores", J.contributor_scores, marts.CONTRIBUTOR_SCORES_SQL),
    ("repo_health_scores", J.repo_health_scores, marts.REPO_HEALTH_SCORES_SQL),
    ("overview_counts", J.overview_counts, serving.OVERVIEW_COUNTS_SQL),
    ("language_ranking", J.language_ranking, serving.LANGUAGE_RANKING_SQL),
    ("top_contributors", J.top_contributors, serving.TOP_CONTRIBUTORS_SQL),
    ("top_contributors_fallback", J.top_contributors_fallback,
     serving.TOP_CONTRIBUTORS_FALLBACK_SQL),
    ("top_health", J.top_health, serving.TOP_HEALTH_SQL),
    ("top_repos", J.top_repos, serving.TOP_REPOS_SQL),
    ("commit_trend", J.commit_trend, serving.COMMIT_TREND_SQL),
    ("contributor_leaderboard", J.contributor_leaderboard, serving.CONTRIBUTOR_LEADERBOARD_SQL),
    ("health_bands", J.health_bands, serving.HEALTH_BANDS_SQL),
    ("sort_leaderboard", J.sort_leaderboard, serving.SORT_LEADERBOARD_SQL),
    ("repo_scorecard", J.repo_scorecard, serving.REPO_SCORECARD_SQL),
    ("commit_heatmap", J.commit_heatmap, trends.COMMIT_HEATMAP_SQL),
    ("recent_commit_series", J.recent_commit_series, trends.RECENT_COMMIT_SERIES_SQL),
    ("trend_languages", J.trend_languages, trends.TREND_LANGUAGES_SQL),
    ("commit_forecast", J.commit_forecast, trends.COMMIT_FORECAST_SQL),
    ("language_growth", J.language_growth, trends.LANGUAGE_GROWTH_SQL),
    ("language_trend", J.language_trend, trends.LANGUAGE_TREND_SQL),
    ("constraint_violations", J.constraint_violations, quality.CONSTRAINT_VIOLATIONS_SQL),
    ("search_top_repos", J.search_top_repos, discovery.SEARCH_TOP_REPOS_SQL),
    ("skip_recent", J.skip_recent, discovery.SKIP_RECENT_SQL),
    ("discover_repos", J.discover_repos, discovery.DISCOVER_REPOS_SQL),
    ("stale_repositories", J.stale_repositories, discovery.STALE_REPOSITORIES_SQL),
    ("training_set", J.training_set, ml.TRAINING_SET_SQL),
    ("split_train_test", J.split_train_test, ml.SPLIT_TRAIN_TEST_SQL),
    ("scan_base_table", J.scan_base_table, "select * from commits"),
    ("flatten_pages", J.flatten_pages, payloads.FLATTEN_PAGES_SQL),
    ("fetch_audit", J.fetch_audit, payloads.FETCH_AUDIT_SQL),
    ("parse_repositories", J.parse_repositories, payloads.PARSE_REPOSITORIES_SQL),
    ("parse_contributors", J.parse_contributors, payloads.PARSE_CONTRIBUTORS_SQL),
    ("parse_commits", J.parse_commits, payloads.PARSE_COMMITS_SQL),
    ("parse_pull_requests", J.parse_pull_requests, payloads.PARSE_PULL_REQUESTS_SQL),
    ("parse_issues", J.parse_issues, payloads.PARSE_ISSUES_SQL),
    ("quarantine_failed", J.quarantine_failed, quality.QUARANTINE_FAILED_SQL),
    ("upsert_repositories", J.upsert_repositories, merge.UPSERT_REPOSITORIES_SQL),
    ("upsert_contributors", J.upsert_contributors, merge.UPSERT_CONTRIBUTORS_SQL),
    ("append_commits", J.append_commits, merge.APPEND_COMMITS_SQL),
    ("upsert_pull_requests", J.upsert_pull_requests, merge.UPSERT_PULL_REQUESTS_SQL),
    ("upsert_issues", J.upsert_issues, merge.UPSERT_ISSUES_SQL),
    ("commit_ownership_conflicts", J.commit_ownership_conflicts,
     merge.COMMIT_OWNERSHIP_CONFLICTS_SQL),
    ("repo_activity_stream", J.repo_activity_stream, marts.REPO_ACTIVITY_SQL),
    ("author_commits_stream", J.author_commits_stream, marts.AUTHOR_COMMITS_SQL),
    ("commit_trend_stream", J.commit_trend_stream, serving.COMMIT_TREND_SQL),
    ("refresh_marts", J.refresh_marts, marts.REFRESH_MARTS_SQL),
    ("language_merge_rates", J.language_merge_rates, insights.LANGUAGE_MERGE_RATES_SQL),
    ("contributor_reach", J.contributor_reach, insights.CONTRIBUTOR_REACH_SQL),
    ("fetch_latency", J.fetch_latency, insights.FETCH_LATENCY_SQL),
    ("language_activity_share", J.language_activity_share,
     insights.LANGUAGE_ACTIVITY_SHARE_SQL),
    ("collect_runs", J.collect_runs, collect.COLLECT_RUNS_SQL),
    ("collect_stream", J.collect_stream, collect.COLLECT_RUNS_SQL),
    ("rebuild_from_pages", J.rebuild_from_pages, collect.REBUILD_FROM_PAGES_SQL),
    ("stale_hot_repositories", J.stale_hot_repositories,
     discovery.STALE_HOT_REPOSITORIES_SQL),
    ("star_growth", J.star_growth, history.STAR_GROWTH_SQL),
    ("technology_trends", J.technology_trends, history.TECHNOLOGY_TRENDS_SQL),
    ("productivity_scores", J.productivity_scores, people.PRODUCTIVITY_SCORES_SQL),
    ("suspicious_stars", J.suspicious_stars, history.SUSPICIOUS_STARS_SQL),
    ("backfill_health", J.backfill_health, history.HEALTH_HISTORY_SQL),
    ("key_people", J.key_people, people.KEY_PEOPLE_SQL),
    ("developer_retention", J.developer_retention, people.DEVELOPER_RETENTION_SQL),
    ("name_drift", J.name_drift, discovery.NAME_DRIFT_SQL),
    ("attribute_commits", J.attribute_commits, people.ATTRIBUTE_COMMITS_SQL),
]

JSON_COLUMNS = {"flatten_pages": (6,)}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, folders):
    folder = folders[request.param]
    return folder, duck(folder)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables, name, job, sql):
    folder, con = tables
    assert_same(job(spark, folder), con, sql, JSON_COLUMNS.get(name, ()))
