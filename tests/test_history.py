"""History and productivity: worked cases, and laws over repeated collection; rows are made up."""

from datetime import date, datetime

from forgemetrics import schemas
from forgemetrics.operators import history
from forgemetrics.plans import from_tables
from forgemetrics.sources.tables import load_tables, scan_table
from tests.test_quality import table


def test_growth_does_not_bridge_gaps(spark):
    seen = [(1, 1, datetime(2026, 1, 3), 5, 0), (1, 2, datetime(2026, 1, 31, 23), 9, 0), (1, 2, datetime(2026, 1, 31, 23), 9, 0),
            (1, 3, datetime(2026, 2, 1), 7, 0), (1, 4, datetime(2026, 2, 2), None, 0), (1, 5, datetime(2026, 4, 1), 8, 0)]
    got = sorted(map(tuple, history.star_growth(spark.createDataFrame(seen, schemas.STAR_HISTORY)).collect()))
    assert got == [(1, date(2026, 1, 1), 9, None), (1, date(2026, 2, 1), 7, -2), (1, date(2026, 4, 1), 8, None)]


def test_one_jump_among_usual_months_is_suspicious(spark):
    stars = [100, 101, 102, 103, 503, 508, 513]
    seen = [(1, m, datetime(2026, m + 1, 1), n, 0) for m, n in enumerate(stars)]
    seen += [(2, m, datetime(2026, m + 1, 1), n, 0) for m, n in enumerate([10, 900, 5])] + seen[:2]
    got = [tuple(r) for r in history.suspicious_stars(spark.createDataFrame(seen, schemas.STAR_HISTORY)).collect()]
    growths = sorted([1 / 100, 1 / 101, 1 / 102, 400 / 103, 5 / 503, 5 / 508])
    assert got == [(1, date(2026, 5, 1), 400, 400 / 103, (growths[2] + growths[3]) / 2)]


def test_health_as_it_stood(spark):
    """A merge and a close count from the month in which they happen; later rows change nothing before."""
    at = datetime
    seen = [(1, 1, at(2026, 1, 9), 100, 0), (1, 2, at(2026, 3, 1), 300, 0), (1, 3, at(2026, 3, 2), None, 0), (2, 4, at(2026, 2, 1), 5, 0)]
    prs = [{"id": 1, "repo_id": 1, "created_at": at(2025, 12, 1), "merged_at": at(2026, 2, 1)},
           {"id": 2, "repo_id": 1, "created_at": at(2026, 3, 31, 23, 59)}, {"id": 3, "repo_id": 1}]
    issues = [{"id": 1, "repo_id": 1, "created_at": at(2026, 1, 31), "closed_at": at(2026, 2, 2)},
              {"id": 2, "repo_id": 2, "created_at": at(2026, 4, 1), "closed_at": at(2026, 4, 2)}]
    got = sorted(map(tuple, history.health_history(
        spark.createDataFrame(seen, schemas.STAR_HISTORY), table(spark, "pull_requests", *prs), table(spark, "issues", *issues)).collect()))
    assert got == [
        (1, date(2026, 1, 1), 100, 0.0, None, 11.0), (1, date(2026, 2, 1), 100, 100.0, 2.0, 79.0), (1, date(2026, 3, 1), 300, 50.0, 2.0, 56.0),
        (2, date(2026, 2, 1), 5, None, None, 35.05), (2, date(2026, 3, 1), 5, None, None, 35.05)]


def test_no_history_gives_no_health(spark):
    none = spark.createDataFrame([], schemas.STAR_HISTORY), table(spark, "pull_requests"), table(spark, "issues")
    assert history.health_history(*none).isEmpty()


def test_changes_of_a_collection(spark):
    then, now = datetime(2026, 1, 1), datetime(2026, 1, 2)
    before = {
        "repositories": table(spark, "repositories", {"id": 1, "stars": 5}, {"id": 2}),
        "contributors": table(spark, "contributors", {"repo_id": 1, "username": "a"}),
        "commits": table(spark, "commits", {"repo_id": 1, "sha": "s"}),
        "pull_requests": table(spark, "pull_requests", {"id": 1, "repo_id": 1}, {"id": 2, "repo_id": 1, "merged_at": then}),
        "issues": table(spark, "issues", {"id": 1, "repo_id": 1, "closed_at": then}, {"id": 2, "repo_id": 1}),
    }
    after = {
        "repositories": table(spark, "repositories", {"id": 1, "stars": 3}, {"id": 2, "stars": 4}, {"id": 3, "stars": 1}),
        "contributors": table(spark, "contributors", {"repo_id": 1, "username": "a"}, {"repo_id": 3, "username": "a"}),
        "commits": table(spark, "commits", {"repo_id": 1, "sha": "s"}, {"repo_id": 1, "sha": "t"}),
        "pull_requests": table(spark, "pull_requests", {"id": 1, "repo_id": 1, "merged_at": now},
                               {"id": 2, "repo_id": 1, "merged_at": now}, {"id": 3, "repo_id": 3, "merged_at": now}),
        "issues": table(spark, "issues", {"id": 1, "repo_id": 1}, {"id": 2, "repo_id": 1, "closed_at": now}),
    }
    assert sorted(map(tuple, history.collection_changes(before, after).collect())) == [
        (1, False, -2, 0, 1, 0, 1, 0, 1, 1), (2, False, None, 0, 0, 0, 0, 0, 0, 0), (3, True, None, 1, 0, 1, 1, 0, 0, 0)]


def test_history_grows_once(spark, folders):
    folder = folders["sf0.001"]
    stored = scan_table(spark, f"{folder}/star_history.parquet", "star_history")
    grown = from_tables.append_star_history(spark, folder)
    assert grown.count() > stored.distinct().count() == grown.join(stored, ["repo_id", "run_id"], "left_semi").count()
    assert grown.count() == grown.select("repo_id", "run_id").distinct().count()


def test_changes_agree_with_the_collected_tables(spark, folders):
    folder = folders["sf0.001"]
    changes = from_tables.collection_changes(spark, folder)
    after = from_tables.collect_runs(spark, folder)
    before = load_tables(spark, folder, ["repositories"])["repositories"]
    assert changes.count() == after.count()
    assert changes.where("is_new").count() == after.count() - before.count()
    assert changes.where("new_commits > 0").count() > 0
