"""Accounts behind commits and their scores: worked cases with made-up people."""

import json
from datetime import datetime

from forgemetrics.operators import payloads, people
from tests.test_payloads import pages
from tests.test_quality import table


def commit(sha, login=None, email=None):
    return {"sha": sha, "author": login if login is None else {"login": login}, "commit": {"author": {"email": email}}}


def test_commits_go_to_the_only_account_that_fits(spark):
    items = [
        commit("one", "ann", "ann@a.example"), commit("one", "ann"), commit("two", "ann"), commit("two", "bo", "bo@a.example"),
        commit("by mail", None, "ann@a.example"), commit("other case", None, "Ann@a.example"),
        commit("shared 1", "cy", "team@a.example"), commit("shared 2", "di", "team@a.example"), commit("shared", None, "team@a.example"),
        commit("two mails", None, "ann@a.example"), commit("two mails", "", "bo@a.example"), commit("none"), commit("empty", "", ""),
        commit("one known mail", None, "ann@a.example"), commit("one known mail", None, "new@a.example"), commit(None, "ed", "x@a.example"),
        commit("no sha names it", None, "x@a.example"), {"sha": "bare"}, None,
    ]
    df = pages(spark, [(1, "commits", 1, json.dumps(items)), (2, "commits", 1, json.dumps(items[:3])), (3, "commits", 1, "[{")])
    got = {r.sha: (r.login, r.source) for r in people.attribute_commits(payloads.flatten_pages(df)).collect()}
    nobody = (None, None)
    assert got == {
        "one": ("ann", "account"), "two": nobody, "by mail": ("ann", "email"), "other case": nobody, "shared 1": ("cy", "account"),
        "shared 2": ("di", "account"), "shared": nobody, "two mails": nobody, "none": nobody, "empty": nobody,
        "one known mail": ("ann", "email"), "no sha names it": nobody, "bare": nobody}


def test_scores_add_up_over_three_tables(spark):
    from forgemetrics import schemas
    now = datetime(2026, 1, 1)
    people_of = lambda schema, *rows: spark.createDataFrame(list(rows), schema)
    got = people.productivity_scores(
        table(spark, "contributors", {"repo_id": 1, "username": "ann", "contributions": 10}, {"repo_id": 2, "username": "ann"}),
        table(spark, "pull_requests", {"id": 1}, {"id": 2}, {"id": 3}),
        table(spark, "issues", {"id": 7, "closed_at": now}, {"id": 8}),
        people_of(schemas.PULL_REQUEST_PEOPLE, (1, "ann"), (2, "bo"), (3, None), (9, "bo")),
        people_of(schemas.ISSUE_PEOPLE, (7, "bo", "ann"), (8, "bo", "ann")))
    assert {tuple(r) for r in got.collect()} == {("ann", 10, 1, 1, 5.5), ("bo", 0, 1, 0, 0.3)}


def test_few_people_behind_half_of_the_work(spark):
    counts = {1: [5, 3, 2], 2: [4, 3, 3], 3: [1] * 7, 4: [0, None, -3], 5: [2, 2]}
    rows = [{"repo_id": r, "username": str(k), "contributions": c} for r, own in counts.items() for k, c in enumerate(own)]
    assert {tuple(r) for r in people.key_people(table(spark, "contributors", *rows)).collect()} == {
        (1, 3, 10, 1), (2, 3, 10, 2), (3, 7, 7, 4), (4, 3, 0, None), (5, 2, 4, 1)}


def test_newcomers_who_stay(spark):
    from forgemetrics import schemas
    day = lambda month: datetime(2026, month, 5)
    got = people.developer_retention(
        table(spark, "pull_requests", {"id": 1, "created_at": day(1)}, {"id": 2, "created_at": day(3)}, {"id": 3}),
        table(spark, "issues", {"id": 1, "created_at": day(1)}, {"id": 2, "created_at": day(3)}, {"id": 3, "created_at": day(3)}),
        spark.createDataFrame([(1, "ann"), (2, "ann"), (3, "cy"), (9, "di")], schemas.PULL_REQUEST_PEOPLE),
        spark.createDataFrame([(1, "bo", None), (2, "ann", None), (3, "Ann", None)], schemas.ISSUE_PEOPLE))
    january, march = datetime(2026, 1, 1).date(), datetime(2026, 3, 1).date()
    assert {tuple(r) for r in got.collect()} == {(january, january, 2, 2, 1.0), (january, march, 2, 1, 0.5), (march, march, 1, 1, 1.0)}
