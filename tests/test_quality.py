"""Broken rows, made up for the tests, must be reported."""

from datetime import datetime

from forgemetrics import schemas
from forgemetrics.operators import merge, quality

T = datetime(2027, 1, 2)


def table(spark, name, *rows):
    """Rows given as dictionaries; other columns are null."""
    fields = schemas.BASE_TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], fields)


def test_every_constraint_is_reported(spark):
    tables = {
        "repositories": table(spark, "repositories", {"id": 1, "name": "a", "full_name": "o/a"},
                              {"id": 1, "name": "b", "full_name": "o/b"}, {"id": 2, "name": "a", "full_name": "o/a"},
                              {"id": 3, "full_name": "o/c"}),
        "contributors": table(spark, "contributors", {"repo_id": 1, "username": "x"}, {"repo_id": 1, "username": "x"},
                              {"repo_id": 9, "username": "x"}),
        "commits": table(spark, "commits", {"repo_id": 1, "sha": "s"}, {"repo_id": 8, "sha": "s"}, {"sha": "t"}),
        "pull_requests": table(spark, "pull_requests", {"id": 5, "repo_id": 1}, {"id": 5, "repo_id": 7}),
        "issues": table(spark, "issues", {"id": 6, "repo_id": 6}, {"id": 6, "repo_id": 2}, {"repo_id": 2}),
    }
    assert {tuple(r) for r in quality.constraint_violations(tables).collect()} == {
        ("repositories", "duplicate_key", "1"), ("repositories", "duplicate_full_name", "o/a"),
        ("repositories", "null_required", "3"), ("contributors", "duplicate_key", "1/x"),
        ("contributors", "orphan", "9"), ("commits", "duplicate_key", "s"), ("commits", "orphan", "8"),
        ("pull_requests", "duplicate_key", "5"), ("pull_requests", "orphan", "7"),
        ("issues", "duplicate_key", "6"), ("issues", "orphan", "6"), ("issues", "null_required", None)}


def test_shared_commits_show_their_owner(spark):
    """One sha is stored and claimed again; another is new and claimed twice."""
    stored = table(spark, "commits", {"repo_id": 1, "sha": "old"}, {"repo_id": 1, "sha": "own"})
    batch = spark.createDataFrame(
        [(1, r, T, 1, p, s, "n", T, "m", True) for r, p, s in [(2, 1, "old"), (3, 1, "new"), (2, 2, "new"), (1, 3, "own")]],
        "run_id long, repo_id long, fetched_at timestamp_ntz, page int, position int, sha string, author string, "
        "commit_date timestamp_ntz, message string, ok boolean")
    rows = {r[0]: tuple(r)[1:] for r in merge.commit_ownership_conflicts(stored, batch).collect()}
    assert set(rows) == {"old", "new"}
    assert rows["old"][0] == 1 and rows["new"][0] == 2
