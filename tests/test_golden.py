"""Expected results on the hand-sized dataset, worked out from the formulas."""

from datetime import date

import pytest

from forgemetrics.operators import marts, ml, serving, trends
from tests.golden import golden_tables


@pytest.fixture(scope="module")
def g(spark):
    return golden_tables(spark)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_language_stats(g):
    assert rows(marts.language_stats(g["repositories"]), "language", "repo_count") == [
        ("Go", 1), ("Python", 2), ("Rust", 1)]


def test_repo_activity(g):
    assert rows(marts.repo_activity(g["commits"]), "repo_id", "commit_count") == [
        (1, 3), (2, 3), (3, 1), (4, 1)]


def test_issue_resolution_stats(g):
    got = rows(marts.issue_resolution_stats(g["issues"]), "repo_id", "avg_resolution_days",
               "fastest_resolution_days", "slowest_resolution_days")
    assert got == [(1, 1.75, 1.0, 2.5), (2, 45.0, 45.0, 45.0), (5, 30.0, 30.0, 30.0)]


def test_pr_success_rates(g):
    got = rows(marts.pr_success_rates(g["pull_requests"]), "repo_id", "success_rate")
    assert got == [(1, 66.67), (2, 0.0), (3, 50.0)]


def test_contributor_scores_in_leaderboard_order(g):
    scores = marts.contributor_scores(g["contributors"], g["commits"])
    top = serving.top_contributors(scores).collect()
    assert [(r.username, r.total_contributions, r.commit_count, r.score) for r in top] == [
        ("cy", None, 1, None), ("ann", 121, 3, 62.0), ("bo", 40, 0, 20.0), ("di", 7, 2, 4.5)]
    assert [r.position for r in top] == [1, 2, 3, 4]


def test_fallback_leaderboard_sums_contributions(g):
    top = serving.top_contributors(None, g["contributors"]).collect()
    assert [(r.position, r.username, r.score) for r in top] == [
        (1, "cy", None), (2, "ann", 121), (3, "bo", 40), (4, "di", 7)]


def test_repo_health_scores(g):
    health = marts.repo_health_scores(g["repositories"], g["pull_requests"], g["issues"])
    assert rows(health, "repo_id", "health_score") == [
        (1, 181.59), (2, 10.0), (3, 40.0), (4, 35.0), (5, 25.0)]


def test_overview_counts(g):
    r = serving.overview_counts(g["repositories"], g["contributors"], g["commits"],
                                g["issues"]).first()
    assert (r.repositories, r.contributors, r.commits, r.issues) == (5, 5, 8, 6)


def test_top_repos_puts_null_stars_first(g):
    top = serving.top_repos(g["repositories"], g["commits"], g["pull_requests"], g["issues"])
    got = sorted((r.position, r.id, r.commit_count, r.health_score) for r in top.collect())
    assert [x[1] for x in got] == [4, 1, 2, 3, 5]
    assert got[0][2:] == (1, 35.0) and got[4][2:] == (0, 25.0)


def test_top_health_missing_mart_is_empty(spark):
    assert serving.top_health(None, spark=spark).count() == 0


def test_commit_trend_keeps_null_language(g):
    trend = serving.commit_trend(g["commits"], g["repositories"])
    assert rows(trend, "period", "language", "commit_count") == sorted([
        ("2024-03-01", "Go", 2), ("2024-03-01", "Python", 2), ("2024-03-02", "Python", 1),
        ("2024-03-05", "Go", 1), ("2024-03-05", None, 1)], key=repr)


def test_health_bands(g):
    health = marts.repo_health_scores(g["repositories"], g["pull_requests"], g["issues"])
    got = {r.repo_id: (r.gauge, r.label, r.band) for r in serving.health_bands(health).collect()}
    assert got[1] == (100.0, 182, "Healthy")
    assert got[3][2] == "Fair"
    assert {got[i][2] for i in (2, 4, 5)} == {"Needs Attention"}


def test_trend_analytics(g):
    trend = serving.commit_trend(g["commits"], g["repositories"])
    assert rows(trends.commit_heatmap(trend), "period", "commit_count", "level") == [
        ("2024-03-01", 4, 4), ("2024-03-02", 1, 2), ("2024-03-05", 2, 3)]
    assert rows(trends.recent_commit_series(trend, "Go"), "period", "commit_count") == [
        ("2024-03-01", 2), ("2024-03-02", 0), ("2024-03-05", 1)]
    assert [r.language for r in trends.trend_languages(trend).orderBy("position").collect()] == [
        "Go", "Python"]


def test_issue_resolution_days(g):
    assert rows(marts.issue_resolution_days(g["issues"]), "id", "repo_id", "resolution_days") == [
        (101, 1, 1.0), (102, 1, 2.5), (201, 2, 45.0), (501, 5, 30.0)]


def test_contributor_leaderboard(g):
    top = serving.top_contributors(marts.contributor_scores(g["contributors"], g["commits"]))
    got = rows(serving.contributor_leaderboard(top), "position", "username", "score", "pct")
    assert got == [(1, "cy", None, None), (2, "ann", 62.0, 100.0), (3, "bo", 20.0, pytest.approx(2000 / 62)),
                   (4, "di", 4.5, pytest.approx(450 / 62))]


def test_leaderboard_sorted_by_forks(g):
    top = serving.top_repos(g["repositories"], g["commits"], g["pull_requests"], g["issues"])
    columns = "position", "original_position", "id", "forks"
    assert rows(serving.sort_leaderboard(top, "forks"), *columns) == [
        (1, 2, 1, 800), (2, 3, 2, 100), (3, 1, 4, 4), (4, 5, 5, 0), (5, 4, 3, None)]
    assert rows(serving.sort_leaderboard(top, "forks", descending=False), *columns) == [
        (1, 4, 3, None), (2, 5, 5, 0), (3, 1, 4, 4), (4, 3, 2, 100), (5, 2, 1, 800)]


def test_language_trend_by_week(g):
    """1 and 2 March are in the week of Monday, 26 February; 5 March is in the next."""
    trend = serving.commit_trend(g["commits"], g["repositories"])
    got = rows(trends.language_trend(trend, serving.language_ranking(g["repositories"])),
               "week_start", "language", "commit_count", "share")
    first, second = date(2024, 2, 26), date(2024, 3, 4)
    assert got == sorted([(first, "Python", 3, 0.6), (first, "Go", 2, 0.4), (first, "Rust", 0, 0.0),
                          (second, "Python", 0, 0.0), (second, "Go", 1, 0.5), (second, "Rust", 0, 0.0)], key=repr)


def test_commit_forecast_line(g):
    trend = serving.commit_trend(g["commits"], g["repositories"])
    out = {r.x: r for r in trends.commit_forecast(trend).collect()}
    assert [out[x].kind for x in range(7)] == ["measured"] * 3 + ["projected"] * 4
    assert out[3].value == pytest.approx(1 / 3)
    assert [out[x].value for x in (4, 5, 6)] == [0.0, 0.0, 0.0]


def test_language_growth(g):
    ranking = serving.language_ranking(g["repositories"])
    got = [(r.language, r.growth_pct, r.projected)
           for r in trends.language_growth(ranking).orderBy("position").collect()]
    assert got == [("Python", 12.0, 2), ("Go", 8.0, 1), ("Rust", 4.0, 1)]


def test_training_labels(g):
    got = rows(ml.training_set(g["repositories"], g["contributors"], g["commits"]),
               "repo_id", "label")
    assert [r[0] for r in got] == [1, 2, 5]
    assert [r[1] for r in got] == pytest.approx([12410.3, 1060.3, 10.0])


def test_forecast_edge_cases(spark):
    one = spark.createDataFrame([("2024-01-01", "Go", 7)], "period string, language string, "
                                "commit_count bigint")
    out = trends.commit_forecast(one).collect()
    assert sorted(r.value for r in out if r.kind == "projected") == [7.0] * 4
    none = one.limit(0)
    assert trends.commit_forecast(none).count() == 0
