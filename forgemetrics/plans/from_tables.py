"""One job per query: ``job(spark, folder)`` reads ``<folder>/<table>.parquet``
with declared schemas and returns the query's DataFrame (nothing is
collected). These are the entry points a scheduler or notebook calls."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics import schemas
from forgemetrics.operators import (
    discovery,
    history,
    influence,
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
from forgemetrics.plans import collect, daily, refresh, training
from forgemetrics.session import checkpoint_root
from forgemetrics.sources.snapshots import materialize, read_table, remove_scratch, replace_table
from forgemetrics.sources.tables import load_tables, read_pages, scan_table
from forgemetrics.streaming import collect_stream as ingest
from forgemetrics.streaming import commit_counts

BASE_TABLE_NAMES = list(schemas.BASE_TABLES)


def _t(spark, folder, *names):
    tables = load_tables(spark, folder, names)
    return [tables[n] for n in names]


def language_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories per language."""
    (repos,) = _t(spark, folder, "repositories")
    return marts.language_stats(repos)


def contributor_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Contributions per login."""
    (contributors,) = _t(spark, folder, "contributors")
    return marts.contributor_rankings(contributors)


def repo_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Commits per repository."""
    (commits,) = _t(spark, folder, "commits")
    return marts.repo_activity(commits)


def issue_resolution_days(spark: SparkSession, folder: str) -> DataFrame:
    """Resolution time of each closed issue."""
    (issues,) = _t(spark, folder, "issues")
    return marts.issue_resolution_days(issues)


def issue_resolution_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, fastest and slowest resolution per repository."""
    (issues,) = _t(spark, folder, "issues")
    return marts.issue_resolution_stats(issues)


def pr_success_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Merged share of pull requests per repository."""
    (prs,) = _t(spark, folder, "pull_requests")
    return marts.pr_success_rates(prs)


def author_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Commits per author name."""
    (commits,) = _t(spark, folder, "commits")
    return marts.author_commits(commits)


def contributor_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Contributor scores."""
    contributors, commits = _t(spark, folder, "contributors", "commits")
    return marts.contributor_scores(contributors, commits)


def repo_health_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Health score of every repository."""
    repos, prs, issues = _t(spark, folder, "repositories", "pull_requests", "issues")
    return marts.repo_health_scores(repos, prs, issues)


def overview_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts."""
    repos, contributors, commits, issues = _t(
        spark, folder, "repositories", "contributors", "commits", "issues")
    return serving.overview_counts(repos, contributors, commits, issues)


def language_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Languages ranked by repository count, with shares."""
    (repos,) = _t(spark, folder, "repositories")
    return serving.language_ranking(repos)


def top_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best contributor scores."""
    contributors, commits = _t(spark, folder, "contributors", "commits")
    return serving.top_contributors(marts.contributor_scores(contributors, commits))


def top_contributors_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """The leaderboard served without a scores mart."""
    (contributors,) = _t(spark, folder, "contributors")
    return serving.top_contributors(None, contributors)


def top_health(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty healthiest repositories, from the base tables."""
    repos, prs, issues = _t(spark, folder, "repositories", "pull_requests", "issues")
    return serving.top_health(marts.repo_health_scores(repos, prs, issues))


def top_repos(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most-starred repositories with activity and health."""
    repos, commits, prs, issues = _t(
        spark, folder, "repositories", "commits", "pull_requests", "issues")
    return serving.top_repos(repos, commits, prs, issues)


def commit_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily commits per language."""
    commits, repos = _t(spark, folder, "commits", "repositories")
    return serving.commit_trend(commits, repos)


def contributor_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard with percentages of the best score."""
    return serving.contributor_leaderboard(top_contributors(spark, folder))


def health_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Gauge, label and band of every repository's health."""
    return serving.health_bands(repo_health_scores(spark, folder))


def sort_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The top repositories re-ranked by forks."""
    return serving.sort_leaderboard(top_repos(spark, folder), key="forks", descending=True)


def commit_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar heatmap of the latest 364 observed days."""
    return trends.commit_heatmap(commit_trend(spark, folder))


def recent_commit_series(spark: SparkSession, folder: str) -> DataFrame:
    """Python's commits over the latest 30 observed days."""
    return trends.recent_commit_series(commit_trend(spark, folder), language="Python")


def trend_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The first five languages to appear in the trend."""
    return trends.trend_languages(commit_trend(spark, folder))


def commit_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Line fit over the latest 12 observed days, four steps ahead."""
    return trends.commit_forecast(commit_trend(spark, folder))


def language_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-based growth outlook per language."""
    return trends.language_growth(language_ranking(spark, folder))


def language_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly counts and shares of the four largest languages."""
    commits, repos = _t(spark, folder, "commits", "repositories")
    return trends.language_trend(serving.commit_trend(commits, repos),
                                 serving.language_ranking(repos))


def scan_base_table(spark: SparkSession, folder: str) -> DataFrame:
    """The commits table as stored, with its declared schema."""
    return scan_table(spark, f"{folder}/commits.parquet", "commits")


# Collection: landed pages, parsing, quality and merges -----------------------

#: The time that jobs take for "now" unless they are given another.
SNAPSHOT_AS_OF = "2027-01-01 00:00:00"


def _flat(spark, folder):
    return payloads.flatten_pages(read_pages(spark, f"{folder}/api_pages.parquet"))


def flatten_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item of every kept landed page."""
    return _flat(spark, folder)


def fetch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Paging report per fetch."""
    return payloads.fetch_audit(read_pages(spark, f"{folder}/api_pages.parquet"))


_PARSED_COLUMNS = {
    "repositories": ["run_id", "fetched_at", "id", "name", "full_name", "stars", "forks",
                     "watchers", "open_issues", "language", "created_at", "ok"],
    "contributors": ["run_id", "repo_id", "fetched_at", "page", "position", "username",
                     "contributions", "ok"],
    "commits": ["run_id", "repo_id", "fetched_at", "page", "position", "sha", "author",
                "commit_date", "message", "ok"],
    "pull_requests": ["run_id", "repo_id", "fetched_at", "page", "position", "id", "status",
                      "created_at", "closed_at", "merged_at", "ok"],
    "issues": ["run_id", "repo_id", "fetched_at", "page", "position", "id", "status",
               "created_at", "closed_at", "ok"],
}


def _parsed(spark, folder, table):
    parser = {
        "repositories": payloads.parse_repositories,
        "contributors": payloads.parse_contributors,
        "commits": payloads.parse_commits,
        "pull_requests": payloads.parse_pull_requests,
        "issues": payloads.parse_issues,
    }[table]
    return parser(_flat(spark, folder))


def parse_repositories(spark: SparkSession, folder: str) -> DataFrame:
    """Typed repository objects from landed pages."""
    return _parsed(spark, folder, "repositories").select(*_PARSED_COLUMNS["repositories"])


def parse_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Typed contributor items from landed pages."""
    return _parsed(spark, folder, "contributors").select(*_PARSED_COLUMNS["contributors"])


def parse_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Typed commit items from landed pages."""
    return _parsed(spark, folder, "commits").select(*_PARSED_COLUMNS["commits"])


def parse_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Typed pull-request items from landed pages."""
    return _parsed(spark, folder, "pull_requests").select(*_PARSED_COLUMNS["pull_requests"])


def parse_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Typed issue items (pull requests dropped) from landed pages."""
    return _parsed(spark, folder, "issues").select(*_PARSED_COLUMNS["issues"])


def quarantine_failed(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches the collector would roll back, with reasons."""
    (repos,) = _t(spark, folder, "repositories")
    return quality.quarantine_failed(read_pages(spark, f"{folder}/api_pages.parquet"), repos)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Breaches of the stored tables' keys, not-null rules and parent references."""
    return quality.constraint_violations(load_tables(spark, folder, BASE_TABLE_NAMES))


def _published(spark, purpose, result, scratch):
    """The result as a table of its own, once the intermediate ones it came from are removed."""
    location = _work_folder(spark, purpose)
    replace_table(result, location)
    remove_scratch(spark, scratch)
    return read_table(spark, location, result.schema)


def _merged(spark, folder, merged, current, table):
    """``merged`` of the stored table and the rows parsed for it."""
    scratch = []
    rows = materialize(_parsed(spark, folder, table), scratch=scratch)
    return _published(spark, merged.__name__, merged(current, rows), scratch)


def upsert_repositories(spark: SparkSession, folder: str) -> DataFrame:
    """Stored repositories merged with every parsed repository object."""
    (repos,) = _t(spark, folder, "repositories")
    return _merged(spark, folder, merge.upsert_repositories, repos, "repositories")


def upsert_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Stored contributors merged with every parsed contributor item."""
    (current,) = _t(spark, folder, "contributors")
    return _merged(spark, folder, merge.upsert_contributors, current, "contributors")


def append_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Stored commits plus every newly seen sha."""
    (current,) = _t(spark, folder, "commits")
    return _merged(spark, folder, merge.append_commits, current, "commits")


def upsert_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pull requests merged with every parsed pull-request item."""
    (current,) = _t(spark, folder, "pull_requests")
    return _merged(spark, folder, merge.upsert_pull_requests, current, "pull_requests")


def upsert_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Stored issues merged with every parsed issue item."""
    (current,) = _t(spark, folder, "issues")
    return _merged(spark, folder, merge.upsert_issues, current, "issues")


def commit_ownership_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Commits claimed by more than one repository."""
    (current,) = _t(spark, folder, "commits")
    return _merged(spark, folder, merge.commit_ownership_conflicts, current, "commits")


# Discovery -------------------------------------------------------------------

def search_top_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Top 30 catalog repositories above 5000 stars per tracked language."""
    (catalog,) = _t(spark, folder, "repo_catalog")
    return discovery.search_top_repos(catalog)


def skip_recent(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Catalog rows not collected in the six hours before the snapshot."""
    catalog, repos = _t(spark, folder, "repo_catalog", "repositories")
    return discovery.skip_recent(catalog, repos, as_of)


def discover_repos(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """The ten repositories the next collection run fetches."""
    catalog, repos = _t(spark, folder, "repo_catalog", "repositories")
    return discovery.discover_repos(catalog, repos, as_of)


def stale_repositories(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Repositories due for re-collection at the snapshot time."""
    (repos,) = _t(spark, folder, "repositories")
    return discovery.stale_repositories(repos, as_of)


def stale_hot_repositories(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Repositories above 5000 stars not written in the day before the snapshot."""
    (repos,) = _t(spark, folder, "repositories")
    return discovery.stale_repositories(repos, as_of, hours=24, min_stars=5000)


# Replays that publish snapshots ---------------------------------------------

def _work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the session's shared checkpoint folder."""

    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{root.rstrip('/')}/forgemetrics/{purpose}/{uuid.uuid4().hex}"


def collect_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every landed run onto the stored tables and publish the snapshot.

    Returns the published repositories table.
    """
    stored = load_tables(spark, folder, BASE_TABLE_NAMES)
    pages = read_pages(spark, f"{folder}/api_pages.parquet")
    scratch = []
    tables, rejected = collect.collect_runs(pages, stored, scratch)
    store = _work_folder(spark, "collect_runs")
    collect.publish_collection(spark, store, tables, rejected)
    remove_scratch(spark, scratch)
    return collect.read_store(spark, store)["repositories"]


def rebuild_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Build all five base tables from the landed pages alone and publish them.

    Returns the published repositories table.
    """
    pages = read_pages(spark, f"{folder}/api_pages.parquet")
    scratch = []
    tables, rejected = collect.collect_runs(pages, collect.empty_tables(spark), scratch)
    store = _work_folder(spark, "rebuild_from_pages")
    collect.publish_collection(spark, store, tables, rejected)
    remove_scratch(spark, scratch)
    return collect.read_store(spark, store)["repositories"]


# Star model -----------------------------------------------------------------

def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Features and label of every repository with known stars and forks."""
    repos, contributors, commits = _t(spark, folder, "repositories", "contributors", "commits")
    return ml.training_set(repos, contributors, commits)


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out flag of every training row."""
    return ml.split_train_test(training_set(spark, folder)).select("repo_id", "held_out")


def train_growth_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the forest on the training rows and score every training-set row."""
    repos, contributors, commits = _t(spark, folder, "repositories", "contributors", "commits")
    return training.train_and_score(repos, contributors, commits)


def _model_inputs(folder):
    return [f"{folder}/{n}.parquet" for n in ("repositories", "contributors", "commits")]


def _registry(spark, folder):
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return training.registry_for(spark, f"{root.rstrip('/')}/forgemetrics/star_models",
                                 _model_inputs(folder))


def _train(spark, folder):
    """Train on the folder's tables; returns (summary, run log, model path).

    Model and record go into the registry of these tables, whose log keeps all runs.
    """
    repos, contributors, commits = _t(spark, folder, "repositories", "contributors", "commits")
    registry = _registry(spark, folder)
    version = training.next_version(spark, registry)
    path = training.model_path(registry, version)
    summary, _ = training.train_star_model(
        spark, repos, contributors, commits, path, f"{registry}/runs", version=version)
    return summary, training.run_log(spark, registry), path


def model_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded training run on these tables; ``model_path`` names its saved model."""
    return training.run_log(spark, _registry(spark, folder))


def _saved_model(spark, folder, model_path):
    """The chosen model, or the newest complete one of these tables, training one if none exists."""
    if model_path is not None:
        return training.load_model(model_path)
    path = training.latest_model_path(spark, _registry(spark, folder))
    if path is None:
        _train(spark, folder)
        path = training.latest_model_path(spark, _registry(spark, folder))
    return None if path is None else training.load_model(path)


def train_star_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate, save and record the star model; one summary row."""
    summary, _, _ = _train(spark, folder)
    return summary


def record_run(spark: SparkSession, folder: str) -> DataFrame:
    """Train and log a run; returns its record, the only one of a new log (see ``model_runs``)."""
    _, runs, path = _train(spark, folder)
    return runs.where(F.col("model_path") == path).drop("version")


def predict_growth(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Expected stars next month of every repository, from the newest saved model or a chosen one."""
    repos, contributors, commits = _t(spark, folder, "repositories", "contributors", "commits")
    model = _saved_model(spark, folder, model_path)
    if model is None:
        return spark.createDataFrame([], "repo_id bigint, current_stars int, "
                                         "expected_stars_next_month double, gain double")
    return ml.predict_growth(model, repos, contributors, commits)


def top_growth(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """The ten of the fifty most-starred repositories the saved model expects to gain most."""
    repos, contributors, commits = _t(spark, folder, "repositories", "contributors", "commits")
    saved = _saved_model(spark, folder, model_path)
    if saved is None:
        return spark.createDataFrame([], "position int, repo_id bigint, name string, "
                                         "current_stars int, predicted_stars double")
    return ml.top_growth(lambda f: ml.score(saved, f), repos, contributors, commits)


def compare_model_versions(spark: SparkSession, folder: str, chosen: int = 1) -> DataFrame:
    """Train two versions that differ in their seed, and score a chosen one beside the newest."""
    tables = _t(spark, folder, "repositories", "contributors", "commits")
    registry = _work_folder(spark, "model_versions")
    for seed in (42, 43):
        training.train_version(spark, registry, *tables, seed=seed)
    return training.compare_versions(spark, registry, *tables, chosen=chosen)


def train_next_month_model(spark: SparkSession, folder: str, test_month: str = "2026-12-01") -> DataFrame:
    """Forecast the stars of the latest whole month from earlier ones, beside the actual stars.

    The forecasts for the month after it are written beside the model.
    """
    registry = _work_folder(spark, "next_month_models")
    held_out, coming = training.train_next_month_model(
        spark, *_t(spark, folder, "star_history", "contributors", "commits"), registry, test_month)
    replace_table(coming, f"{registry}/forecasts")
    return held_out


# Streams --------------------------------------------------------------------

def _table_glob(folder: str, name: str) -> str:
    """A file-stream source path for one stored table file of ``folder``."""
    return f"{folder}/{name}.parque[t]"


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def repo_activity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Commit counts per repository, maintained by a stream over the commits."""
    work = _work_folder(spark, "repo_activity_stream")
    _drain(commit_counts.repo_activity_stream(spark, _table_glob(folder, "commits"),
                                              f"{work}/out", f"{work}/checkpoint"))
    return commit_counts.read_published(spark, f"{work}/out")


def author_commits_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Commit counts per author, maintained by a stream over the commits."""
    work = _work_folder(spark, "author_commits_stream")
    _drain(commit_counts.author_commits_stream(spark, _table_glob(folder, "commits"),
                                               f"{work}/out", f"{work}/checkpoint"))
    return commit_counts.read_published(spark, f"{work}/out")


def commit_trend_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The daily commit trend, maintained by a stream over the commits."""
    (repos,) = _t(spark, folder, "repositories")
    work = _work_folder(spark, "commit_trend_stream")
    _drain(commit_counts.commit_trend_stream(spark, _table_glob(folder, "commits"), repos,
                                             f"{work}/out", f"{work}/checkpoint"))
    return commit_counts.read_published(spark, f"{work}/out")


def collect_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed pages as a stream; returns the published repositories."""
    stored = load_tables(spark, folder, BASE_TABLE_NAMES)
    work = _work_folder(spark, "collect_stream")
    _drain(ingest.collect_stream(spark, _table_glob(folder, "api_pages"), stored,
                                 f"{work}/archive", f"{work}/store", f"{work}/checkpoint"))
    return collect.read_store(spark, f"{work}/store")["repositories"]


# Scheduled jobs -------------------------------------------------------------

def refresh_marts(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Refresh all seven marts; returns the health mart as written."""
    tables = load_tables(spark, folder, BASE_TABLE_NAMES)
    out = refresh.refresh_marts(spark, tables, _work_folder(spark, "marts"), as_of)
    return out["repo_health_scores"]


def repo_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per repository for exports and dashboards."""
    repos, commits, prs, issues, contributors = _t(
        spark, folder, "repositories", "commits", "pull_requests", "issues", "contributors")
    return serving.repo_scorecard(repos, commits, prs, issues, contributors)


def daily_cycle(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Collect, refresh the marts, retrain and rebuild the growth ranking."""
    stored = load_tables(spark, folder, BASE_TABLE_NAMES)
    pages = read_pages(spark, f"{folder}/api_pages.parquet")
    work = _work_folder(spark, "daily_cycle")
    return daily.daily_cycle(spark, pages, stored, f"{work}/store", f"{work}/marts",
                             f"{work}/model", as_of)


# History and people -----------------------------------------------------------

def star_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Stars and star gain of every repository per month."""
    return history.star_growth(*_t(spark, folder, "star_history"))


def technology_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Use, growth and activity of every language per month."""
    return history.technology_trends(*_t(spark, folder, "star_history", "repositories", "commits"))


def productivity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every developer account."""
    return people.productivity_scores(*_t(spark, folder, "contributors", "pull_requests", "issues",
                                          "pull_request_people", "issue_people"))


def suspicious_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a repository's stars changed far outside its usual growth."""
    return history.suspicious_stars(*_t(spark, folder, "star_history"))


def backfill_health(spark: SparkSession, folder: str) -> DataFrame:
    """Every repository's health score at the end of each month, written as a table."""
    location = _work_folder(spark, "health_history")
    replace_table(history.health_history(*_t(spark, folder, "star_history", "pull_requests", "issues")), location)
    return read_table(spark, location)


def key_people(spark: SparkSession, folder: str) -> DataFrame:
    """How few people made half of all contributions to each repository."""
    return people.key_people(*_t(spark, folder, "contributors"))


def influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Influence of every repository and developer in the network of contributions."""
    return influence.influence_rank(*_t(spark, folder, "contributors"))


def developer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many newcomers of each month are still active in later months."""
    return people.developer_retention(*_t(spark, folder, "pull_requests", "issues", "pull_request_people", "issue_people"))


def name_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored repositories whose name is out of date or used by another one."""
    return discovery.name_drift(*_t(spark, folder, "repositories", "repo_catalog"), _parsed(spark, folder, "repositories"))


def attribute_commits(spark: SparkSession, folder: str) -> DataFrame:
    """The account behind each landed commit."""
    return people.attribute_commits(_flat(spark, folder))


def append_star_history(spark: SparkSession, folder: str) -> DataFrame:
    """Add the counts that landed runs saw to the star history, published as a new table."""
    stored, repos = _t(spark, folder, "star_history", "repositories")
    scratch = []
    accepted, _ = collect.accepted_rows(read_pages(spark, f"{folder}/api_pages.parquet"), repos, scratch)
    location = _work_folder(spark, "star_history")
    replace_table(history.extended_history(stored, accepted["repositories"]), location)
    remove_scratch(spark, scratch)
    return read_table(spark, location, schemas.STAR_HISTORY)


def collection_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What collecting the landed runs changes in every repository."""
    stored = load_tables(spark, folder, BASE_TABLE_NAMES)
    scratch = []
    tables, _ = collect.collect_runs(read_pages(spark, f"{folder}/api_pages.parquet"), stored, scratch)
    return _published(spark, "collection_changes", history.collection_changes(stored, tables), scratch)


# Further insights -------------------------------------------------------------

def language_merge_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge rate and mean issue resolution per language."""
    repos, prs, issues = _t(spark, folder, "repositories", "pull_requests", "issues")
    return insights.language_merge_rates(repos, prs, issues)


def contributor_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Logins contributing to two or more repositories."""
    (contributors,) = _t(spark, folder, "contributors")
    return insights.contributor_reach(contributors)


def fetch_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Landing delay of landed pages per run and endpoint."""
    return insights.fetch_latency(read_pages(spark, f"{folder}/api_pages.parquet"))


def language_activity_share(spark: SparkSession, folder: str) -> DataFrame:
    """Commit share next to repository share per language."""
    repos, commits = _t(spark, folder, "repositories", "commits")
    return insights.language_activity_share(repos, commits)
