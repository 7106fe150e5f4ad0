"""Randomised landed pages (made up for the test): the set-based replay
equals the sequential replay for every generated case."""

import json
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from forgemetrics import schemas
from forgemetrics.plans import collect
from tests import bruteforce
from tests.test_collect import _compare

BASE = datetime(2027, 1, 2)
NAMES = ["o/a", "o/b", "o/c"]
TIMES = ["2026-01-01T00:00:00Z", "", None, "2026-01-01T00:00:00+02:00", "2026-06-01T10:00:00Z"]

fetch = st.fixed_dictionaries({
    "repo": st.integers(1, 4),
    "name": st.sampled_from(NAMES),
    "created": st.sampled_from(TIMES),
    "stars": st.integers(0, 9),
    "logins": st.lists(st.sampled_from(["ann", "bo", None]), max_size=3),
    "shas": st.lists(st.sampled_from(["s1", "s2", "s3"]), max_size=3),
    "prs": st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["open", "closed"]),
                              st.sampled_from(TIMES)), max_size=2),
    "issues": st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["open", "closed"]),
                                 st.sampled_from(TIMES), st.booleans()), max_size=2),
    "empty_first": st.booleans(),
})
runs = st.lists(st.lists(fetch, min_size=1, max_size=3), min_size=1, max_size=3)


def _pages(generated):
    rows = []
    for run, fetches in enumerate(generated, start=1):
        seen = set()
        for slot, f in enumerate(fetches):
            if f["repo"] in seen:
                continue
            seen.add(f["repo"])
            at = BASE + timedelta(hours=run, minutes=10 * slot)

            def add(endpoint, page, body, minute):
                t = at + timedelta(seconds=minute)
                rows.append((run, f["repo"], endpoint, page, t, t, body))

            add("repository", 1, json.dumps({
                "id": f["repo"], "name": f["name"].split("/")[1], "full_name": f["name"],
                "stargazers_count": f["stars"], "forks_count": 1, "watchers_count": 1,
                "open_issues_count": 0, "language": "Go", "created_at": f["created"]}), 0)
            people = [{"login": x, "contributions": f["stars"]} if x else {"contributions": 1}
                      for x in f["logins"]]
            add("contributors", 1, "[]" if f["empty_first"] else json.dumps(people), 1)
            add("contributors", 2, json.dumps(people), 2)
            add("commits", 1, json.dumps([
                {"sha": s, "commit": {"author": {"name": "dev", "date": "2026-01-01T00:00:00Z"},
                                      "message": s * 3}} for s in f["shas"]]), 3)
            add("pulls", 1, json.dumps([
                {"id": 100 + i, "state": st_, "created_at": "2025-01-01T00:00:00Z",
                 "closed_at": t if st_ == "closed" else None, "merged_at": None}
                for i, st_, t in f["prs"]]), 4)
            items = []
            for i, st_, t, is_pr in f["issues"]:
                item = {"id": 200 + i, "state": st_, "created_at": "2025-01-01T00:00:00Z",
                        "closed_at": t if st_ == "closed" else None}
                if is_pr:
                    item["pull_request"] = None
                items.append(item)
            add("issues", 1, json.dumps(items), 5)
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(generated=runs, stored_owner=st.sampled_from([None, 1, 2, 9]))
def test_random_runs_match_sequential_replay(spark, generated, stored_owner):
    rows = _pages(generated)
    repo_rows = [] if stored_owner is None else [
        (stored_owner, "a", "o/a", 1, 1, 1, 0, "Go", BASE, BASE)]
    stored = {n: spark.createDataFrame([], s) for n, s in schemas.BASE_TABLES.items()}
    stored["repositories"] = spark.createDataFrame(repo_rows, schemas.REPOSITORIES)
    tables, rejected = collect.collect_runs(spark.createDataFrame(rows, schemas.API_PAGES), stored)
    names = [f.name for f in schemas.API_PAGES.fields]
    expected, expected_rejected = bruteforce.replay(
        [dict(zip(names, r)) for r in rows],
        {n: [r.asDict() for r in df.collect()] for n, df in stored.items()})
    _compare(tables, rejected, expected, expected_rejected)
