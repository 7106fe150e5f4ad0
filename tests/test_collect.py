"""The set-based replay equals a naive sequential replay, on the given tables
and on made-up pages that exercise each collector rule."""

from datetime import datetime, timedelta

import pandas as pd
import pytest

from forgemetrics import schemas
from forgemetrics.plans import collect
from forgemetrics.sources.tables import load_tables, read_pages
from tests import bruteforce

COLUMNS = {n: [f.name for f in s.fields] for n, s in schemas.BASE_TABLES.items()}


def _records(folder, name):
    df = pd.read_parquet(f"{folder}/{name}.parquet")
    out = []
    for rec in df.to_dict("records"):
        out.append({k: (None if (v is pd.NaT or (isinstance(v, float) and v != v))
                        else (v.to_pydatetime() if isinstance(v, pd.Timestamp) else v))
                    for k, v in rec.items()})
    return out


def _key(row, cols):
    return tuple(None if row.get(c) is None else
                 (int(row[c]) if isinstance(row[c], float) and float(row[c]).is_integer()
                  and c not in ("label",) else row[c]) for c in cols)


def _compare(tables, rejected, expected, expected_rejected):
    for name, cols in COLUMNS.items():
        got = sorted((_key(r.asDict(), cols) for r in tables[name].collect()), key=repr)
        want = sorted((_key(r, cols) for r in expected[name]), key=repr)
        assert got == want, name
    got_rej = {(r.run_id, r.repo_id, r.reason) for r in rejected.collect()}
    assert got_rej == expected_rejected


@pytest.mark.parametrize("which", ["sf0.001", "odd", "sf0.01"])
def test_replay_equals_sequential(spark, folders, which):
    folder = folders[which]
    stored = load_tables(spark, folder, list(schemas.BASE_TABLES))
    tables, rejected = collect.collect_runs(read_pages(spark, f"{folder}/api_pages.parquet"),
                                            stored)
    expected, expected_rejected = bruteforce.replay(
        _records(folder, "api_pages"), {n: _records(folder, n) for n in schemas.BASE_TABLES})
    _compare(tables, rejected, expected, expected_rejected)


# Made-up landed pages ---------------------------------------------------------

T = datetime(2027, 1, 2, 10, 0, 0)


def page(run, repo, endpoint, number, body, minutes=0):
    at = T + timedelta(minutes=minutes)
    return (run, repo, endpoint, number, at, at, body)


def repo_body(rid, full_name, stars=10, created="2020-01-01T00:00:00Z", language="Go"):
    import json
    return json.dumps({"id": rid, "name": full_name.split("/")[1], "full_name": full_name,
                       "stargazers_count": stars, "forks_count": 1, "watchers_count": stars,
                       "open_issues_count": 0, "language": language, "created_at": created,
                       "extra": {"ignored": True}})


def stored_tables(spark):
    repos = [(1, "one", "o/one", 5, 1, 5, 0, "Go", datetime(2020, 1, 1), datetime(2026, 1, 1)),
             (2, "two", "o/two", 7, 1, 7, 0, "Go", datetime(2020, 1, 1), datetime(2026, 1, 1))]
    return {
        "repositories": spark.createDataFrame(repos, schemas.REPOSITORIES),
        "contributors": spark.createDataFrame([(1, "ann", 10, datetime(2026, 1, 1))],
                                              schemas.CONTRIBUTORS),
        "commits": spark.createDataFrame([(1, "s1", "ann", datetime(2026, 1, 1), "m",
                                           datetime(2026, 1, 1))], schemas.COMMITS),
        "pull_requests": spark.createDataFrame(
            [(70, 1, "open", datetime(2026, 1, 1), None, None, datetime(2026, 1, 1))],
            schemas.PULL_REQUESTS),
        "issues": spark.createDataFrame(
            [(80, 1, "closed", datetime(2026, 1, 1), datetime(2026, 1, 2), datetime(2026, 1, 1))],
            schemas.ISSUES),
    }


def made_up_pages():
    long_message = "x" * 501
    return [
        # run 1, repo 1: renamed, new language and stars; only stars change
        page(1, 1, "repository", 1, repo_body(1, "o/one-renamed", 99, language="Rust")),
        page(1, 1, "contributors", 1, '[{"login": "ann", "contributions": 12}]', 1),
        page(1, 1, "contributors", 2, "[]", 2),
        page(1, 1, "contributors", 3, '[{"login": "late", "contributions": 1}]', 3),
        page(1, 1, "commits", 1, '[{"sha": "s9", "commit": {"author": {"name": "bo", "date": '
             '"2026-12-01T00:00:00Z"}, "message": "' + long_message + '"}}, '
             '{"sha": "s8", "commit": {"author": null, "message": "hidden"}}]', 4),
        page(1, 1, "commits", 4, '[{"sha": "beyond-cap", "commit": null}]', 5),
        page(1, 1, "pulls", 1, '[{"id": 70, "state": "closed", "created_at": '
             '"2020-01-01T00:00:00Z", "closed_at": "2027-01-02T00:00:00Z", '
             '"merged_at": "2027-01-02T00:00:00Z"}]', 6),
        page(1, 1, "issues", 1, '[{"id": 80, "state": "open", "created_at": '
             '"2026-01-01T00:00:00Z", "closed_at": null}, {"id": 81, "state": "open", '
             '"created_at": "", "closed_at": null, "pull_request": null}]', 7),
        # run 1, repo 3: a new id taking a stored name; rejected whole
        page(1, 3, "repository", 1, repo_body(3, "o/two"), 8),
        page(1, 3, "contributors", 1, '[{"login": "zed", "contributions": 1}]', 9),
        # run 1, repo 4: an offset time; rejected whole
        page(1, 4, "repository", 1, repo_body(4, "o/four", created="2020-01-01T00:00:00+02:00"),
             10),
        # run 2, repo 5 and 6 share a commit; repo 5 is fetched first
        page(2, 5, "repository", 1, repo_body(5, "o/five"), 20),
        page(2, 5, "commits", 1, '[{"sha": "shared", "commit": {"author": {"name": "x", '
             '"date": "2026-01-01T00:00:00Z"}, "message": "a"}}]', 21),
        page(2, 6, "repository", 1, repo_body(6, "o/six"), 22),
        page(2, 6, "commits", 1, '[{"sha": "shared", "commit": {"author": {"name": "y", '
             '"date": "2026-01-01T00:00:00Z"}, "message": "b"}}]', 23),
        # run 2: repo 7 claims a name whose first claimant (repo 8, run 1) was rejected
        page(1, 8, "repository", 1, repo_body(8, "o/contested", created="bad"), 11),
        page(2, 7, "repository", 1, repo_body(7, "o/contested"), 24),
        # run 3: repo 9 claims the name repo 7 now owns; rejected
        page(3, 9, "repository", 1, repo_body(9, "o/contested"), 30),
        # a replayed landing and a truncated body
        page(3, 9, "repository", 1, repo_body(9, "o/contested"), 30),
        page(3, 10, "repository", 1, '{"id": 10, "full_na', 31),
    ]


def test_collector_rules(spark):
    pages = spark.createDataFrame(made_up_pages(), schemas.API_PAGES)
    tables, rejected = collect.collect_runs(pages, stored_tables(spark))
    repos = {r.id: r for r in tables["repositories"].collect()}
    assert (repos[1].full_name, repos[1].language, repos[1].stars) == ("o/one", "Go", 99)
    assert 3 not in repos and 4 not in repos and 8 not in repos and 9 not in repos
    assert repos[7].full_name == "o/contested"
    people = {(r.repo_id, r.username): r.contributions for r in tables["contributors"].collect()}
    assert people[(1, "ann")] == 12 and (1, "late") not in people and (3, "zed") not in people
    commits = {r.sha: r for r in tables["commits"].collect()}
    assert len(commits["s9"].message) == 500 and commits["s8"].message == ""
    assert commits["s8"].author is None and "beyond-cap" not in commits
    assert commits["shared"].repo_id == 5
    pr = tables["pull_requests"].collect()[0]
    assert (pr.status, pr.created_at) == ("closed", datetime(2026, 1, 1))
    assert pr.merged_at == pr.closed_at == datetime(2027, 1, 2)
    issues = {r.id: r for r in tables["issues"].collect()}
    assert issues[80].closed_at is None and issues[80].status == "open" and 81 not in issues
    got = {(r.run_id, r.repo_id, r.reason) for r in rejected.collect()}
    assert got == {(1, 3, "full_name_taken"), (1, 4, "bad_time"), (1, 8, "bad_time"),
                   (3, 9, "full_name_taken"), (3, 10, "invalid_json")}


def test_collector_rules_match_sequential(spark):
    rows = made_up_pages()
    pages = spark.createDataFrame(rows, schemas.API_PAGES)
    stored = stored_tables(spark)
    tables, rejected = collect.collect_runs(pages, stored)
    names = [f.name for f in schemas.API_PAGES.fields]
    expected, expected_rejected = bruteforce.replay(
        [dict(zip(names, r)) for r in rows],
        {n: [r.asDict() for r in df.collect()] for n, df in stored.items()})
    _compare(tables, rejected, expected, expected_rejected)


def test_replaying_the_same_pages_changes_nothing(spark):
    pages = spark.createDataFrame(made_up_pages(), schemas.API_PAGES)
    once, _ = collect.collect_runs(pages, stored_tables(spark))
    once = {n: spark.createDataFrame(df.collect(), schemas.BASE_TABLES[n])
            for n, df in once.items()}
    twice, _ = collect.collect_runs(pages, once)
    for n in once:
        assert once[n].exceptAll(twice[n]).count() == 0
        assert twice[n].exceptAll(once[n]).count() == 0


def test_a_chain_of_claims_takes_few_steps(spark, monkeypatch):
    """Each made-up repository first asks for the name of the one before, and takes one of its own when refused."""
    rows = [page(1, 100, "repository", 1, repo_body(100, "o/n0"))]
    for k in range(1, 51):
        rows += [page(2 * k, 100 + k, "repository", 1, repo_body(100 + k, f"o/n{k - 1}")),
                 page(2 * k + 1, 100 + k, "repository", 1, repo_body(100 + k, f"o/n{k}"))]
    steps, materialize = [], collect.snapshots.materialize
    monkeypatch.setattr(collect.snapshots, "materialize", lambda *a, **b: steps.append(1) or materialize(*a, **b))
    tables, rejected = collect.collect_runs(spark.createDataFrame(rows, schemas.API_PAGES), collect.empty_tables(spark))
    assert len(steps) < 40
    assert {r.full_name: r.id for r in tables["repositories"].collect()} == {f"o/n{k}": 100 + k for k in range(51)}
    assert {tuple(r) for r in rejected.collect()} == {(2 * k, 100 + k, "full_name_taken") for k in range(1, 51)}


def test_runs_of_empty_pages_change_nothing(spark, folders):
    stored = load_tables(spark, folders["sf0.001"], list(schemas.BASE_TABLES))
    when = datetime(2027, 1, 2)
    pages = spark.createDataFrame([(1, 41234567, e, 1, when, when, "[]") for e in ("commits", "pulls", "issues")],
                                  schemas.API_PAGES)
    tables, rejected = collect.collect_runs(pages, stored)
    assert rejected.count() == 0
    for name, before in stored.items():
        assert sorted(map(repr, tables[name].select(before.columns).collect())) == sorted(map(repr, before.collect()))
