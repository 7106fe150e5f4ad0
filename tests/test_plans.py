"""Physical-plan properties: built-in expressions only, pruned and filtered scans."""

import pytest

from forgemetrics.plans import from_tables as J

READ_ONLY = [
    "language_stats", "contributor_rankings", "repo_activity", "issue_resolution_stats",
    "pr_success_rates", "contributor_scores", "repo_health_scores", "overview_counts",
    "language_ranking", "top_contributors", "top_health", "top_repos", "commit_trend",
    "health_bands", "commit_heatmap", "commit_forecast", "language_trend", "repo_scorecard",
    "flatten_pages", "fetch_audit", "parse_commits", "quarantine_failed",
    "constraint_violations", "upsert_repositories", "append_commits",
    "commit_ownership_conflicts", "discover_repos", "training_set", "language_merge_rates",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_evaluation(spark, folders, name):
    text = plan_text(getattr(J, name)(spark, folders["sf0.001"]))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_trend_scan_is_pruned_and_filtered(spark, folders):
    df = J.commit_trend(spark, folders["sf0.001"])
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(commit_date)" in text
    assert "message" not in text and "author" not in text


def test_top_repos_reduces_children_to_the_top_ids(spark, folders):
    text = plan_text(J.top_repos(spark, folders["sf0.001"]))
    assert "TakeOrderedAndProject" in text
    assert "LeftSemi" in text


def test_daily_cycle_builds_on_what_it_collected(spark, folders, scratch):
    from forgemetrics import schemas
    from forgemetrics.operators import marts
    from forgemetrics.plans import collect, daily, refresh, training
    from forgemetrics.sources.tables import load_tables, read_pages
    folder = folders["sf0.001"]
    stored, pages = load_tables(spark, folder, list(schemas.BASE_TABLES)), read_pages(spark, f"{folder}/api_pages.parquet")
    top = daily.daily_cycle(spark, pages, stored, f"{scratch}/store", f"{scratch}/marts", f"{scratch}/model", "2027-01-09 00:00:00").collect()
    now, expected = collect.read_store(spark, f"{scratch}/store"), collect.collect_runs(pages, stored)[0]
    for name in schemas.BASE_TABLES:
        assert now[name].exceptAll(expected[name]).isEmpty() and expected[name].exceptAll(now[name]).isEmpty()
    health = refresh.read_mart(spark, f"{scratch}/marts", "repo_health_scores")
    assert [str(r[0]) for r in health.select("computed_at").distinct().collect()] == ["2027-01-09 00:00:00"]
    fresh = marts.repo_health_scores(now["repositories"], now["pull_requests"], now["issues"])
    assert health.drop("computed_at").exceptAll(fresh).isEmpty() and health.count() == fresh.count()
    stars = {r.id: r.stars for r in now["repositories"].collect()}
    assert len(top) == 10 and all(stars[r.repo_id] == r.current_stars for r in top)
    assert spark.read.schema(training.RUNS_SCHEMA).parquet(f"{scratch}/model/runs").count() == 1
