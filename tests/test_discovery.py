"""Selection thresholds: strictly above 5000 stars, the six-hour window, the budget."""

from datetime import datetime

from forgemetrics import schemas
from forgemetrics.operators import discovery

AS_OF = "2027-01-01 00:00:00"
L = datetime(2027, 1, 2)


def test_thresholds_and_first_occurrence(spark):
    catalog = spark.createDataFrame([
        (1, "a/five-thousand", "Python", 5000, L),
        (2, "a/above", "Python", 5001, L),
        (2, "a/above", "Python", 5001, L),
        (3, "a/recent", "Python", 9000, L),
        (4, "a/six-hours", "Go", 8000, L),
        (5, "a/renamed", "Go", 7000, L),
        (5, "a/renamed-2", "Go", 7000, datetime(2027, 1, 3)),
        (6, "a/unknown-language", None, 9999, L),
    ], schemas.REPO_CATALOG)
    repos = spark.createDataFrame([
        (3, "recent", "a/recent", 1, 1, 1, 1, "Python", None, datetime(2026, 12, 31, 18, 0, 1)),
        (4, "six", "a/six-hours", 1, 1, 1, 1, "Go", None, datetime(2026, 12, 31, 18, 0, 0)),
        (9, "n", "a/never", 1, 1, 1, 1, "Go", None, None),
    ], schemas.REPOSITORIES)
    top = discovery.search_top_repos(catalog).collect()
    assert {r.id for r in top} == {2, 3, 4, 5}
    assert sorted((r.language, r.rank, r.full_name) for r in top if r.language == "Go") == [
        ("Go", 1, "a/six-hours"), ("Go", 2, "a/renamed"), ("Go", 3, "a/renamed-2")]
    picked = discovery.discover_repos(catalog, repos, AS_OF, limit=3).collect()
    assert [(r.position, r.full_name) for r in picked] == [
        (1, "a/above"), (2, "a/six-hours"), (3, "a/renamed")]
    stale = {r.id: r.hours_since for r in discovery.stale_repositories(repos, AS_OF).collect()}
    assert stale == {4: 6, 9: None}
    kept = {r.full_name for r in discovery.skip_recent(catalog, repos, AS_OF).collect()}
    assert "a/recent" not in kept and "a/six-hours" in kept


def test_names_that_have_drifted(spark):
    """Made-up repositories: 1 was renamed, 2 and 9 now use the old name, 3 is as stored, 4 was never seen."""
    from datetime import datetime
    from forgemetrics import schemas
    from forgemetrics.operators import payloads
    from tests.test_payloads import T, pages
    from tests.test_quality import table
    repos = table(spark, "repositories", *({"id": k, "full_name": f"o/{k}"} for k in range(1, 5)))
    old, new = datetime(2026, 1, 1), datetime(2028, 1, 1)
    catalog = spark.createDataFrame([(1, "o/1", None, 5, old), (2, "o/1", None, 5, new), (2, "o/z", None, 5, new), (3, "o/3", None, 5, new),
                                     (3, "O/3", None, 5, old), (9, "o/1", None, 5, new), (9, "o/1", None, 5, new)], schemas.REPO_CATALOG)
    landed = payloads.parse_repositories(payloads.flatten_pages(pages(spark, [
        (1, "repository", 1, '{"id": 1, "full_name": "o/renamed"}'), (2, "repository", 1, '{"id": 3, "full_name": "o/x", "created_at": "bad"}')])))
    got = {tuple(map(str, r)) for r in discovery.name_drift(repos, catalog, landed).collect()}
    assert got == {("1", "o/1", "o/renamed", str(T), "[2, 9]"), ("2", "o/2", "o/1", str(new), "[]")}
