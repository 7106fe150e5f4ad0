"""Paging rules and the fetch audit on made-up landed pages."""

import re
from datetime import datetime

from forgemetrics import schemas
from forgemetrics.operators import payloads
from forgemetrics.sources.tables import read_pages

T = datetime(2027, 1, 2)


def pages(spark, rows):
    return spark.createDataFrame([(r, 1, e, p, T, T, b) for (r, e, p, b) in rows],
                                 schemas.API_PAGES)


def test_audit_and_flatten(spark):
    item = '{"login": "a", "contributions": 1}'
    full = "[" + ",".join([item] * 3) + "]"
    df = pages(spark, [
        # contributors: five full pages and one past the cap, page 2 landed twice
        *[(1, "contributors", p, full) for p in range(1, 7)],
        (1, "contributors", 2, full),
        # commits: an empty page 2 hides page 3
        (1, "commits", 1, '[{"sha": "x"}, null]'), (1, "commits", 2, "[]"),
        (1, "commits", 3, '[{"sha": "y"}]'),
        # pulls: a truncated body (made up for the test)
        (1, "pulls", 1, '[{"id": 1, "st'),
        # repository: an object, with a second page above the cap
        (1, "repository", 1, '{"id": 1, "full_name": "o/a"}'),
        (1, "repository", 2, '{"id": 1, "full_name": "o/a"}'),
    ])
    audit = {r.endpoint: r for r in payloads.fetch_audit(df).collect()}
    c = audit["contributors"]
    assert (c.pages_landed, c.replays, c.pages_kept, c.pages_ignored, c.items_kept,
            c.capped) == (6, 1, 5, 1, 15, True)
    m = audit["commits"]
    assert (m.pages_kept, m.pages_ignored, m.items_kept, m.capped) == (1, 2, 2, False)
    p = audit["pulls"]
    assert (p.pages_kept, p.invalid_pages, p.items_kept) == (1, 1, 0)
    r = audit["repository"]
    assert (r.pages_kept, r.pages_ignored, r.items_kept, r.capped) == (1, 1, 1, False)
    flat = {(x.endpoint, x.page, x.position): x.item
            for x in payloads.flatten_pages(df).collect()}
    assert flat[("commits", 1, 2)] == "null"
    assert ("commits", 3, 1) not in flat
    assert flat[("pulls", 1, 0)] is None
    assert sum(1 for k in flat if k[0] == "contributors") == 15
    parsed = payloads.parse_commits(payloads.flatten_pages(df)).collect()
    assert sorted(((x.sha, x.ok) for x in parsed), key=repr) == sorted(
        [("x", True), (None, False)], key=repr)


def test_failures_in_one_pass_match_the_parsers(spark):
    from forgemetrics.operators import quality
    df = pages(spark, [
        (1, "contributors", 1, '[{"login": "a"}, null, {"contributions": 3}]'),
        (2, "commits", 1, '[{"sha": "s", "commit": {"author": {"name": "n", '
                          '"date": "2027-01-01T00:00:00+02:00"}}}]'),
        (3, "issues", 1, '[{"id": null, "pull_request": null}, {"state": "open"}]'),
        (4, "pulls", 1, '[{"id": 5, "created_at": "", "merged_at": "2027-02-30T00:00:00Z"}]'),
        (5, "repository", 1, '{"name": "x", "created_at": "2020-01-01T00:00:00Z"}'),
        (6, "issues", 1, '[{"id": 7, "pull_request": {"url": "u"}, "created_at": "bad"}]'),
    ])
    flat = payloads.flatten_pages(df)
    one_pass = {tuple(r) for r in payloads.item_failures(flat).collect()}
    by_parser = {tuple(r) for r in quality.fetch_failures(flat, payloads.parse_all(flat)).collect()}
    assert one_pass == by_parser == {(1, 1, "missing_key"), (2, 1, "bad_time"),
                                     (3, 1, "missing_key"), (4, 1, "bad_time"),
                                     (5, 1, "missing_key")}


def test_time_with_a_line_feed_behind_it_fails_its_fetch(spark):
    """The malformed times are made up for the test."""
    from forgemetrics import schemas as S
    from forgemetrics.operators import quality
    from forgemetrics.plans import collect
    time = "2027-01-01T00:00:00Z\\n"
    df = pages(spark, [
        (1, "repository", 1, f'{{"id": 1, "full_name": "o/a", "created_at": "{time}"}}'),
        (2, "commits", 1, f'[{{"sha": "s", "commit": {{"author": {{"date": "{time}"}}}}}}]'),
        (3, "pulls", 1, f'[{{"id": 5, "merged_at": "{time}"}}]'),
        (4, "issues", 1, f'[{{"id": 6, "closed_at": "{time}"}}]'),
    ])
    parsed = payloads.parse_all(payloads.flatten_pages(df))
    times = {"repositories": "created_at", "commits": "commit_date", "pull_requests": "merged_at", "issues": "closed_at"}
    for table, column in times.items():
        assert [(r[column], r.ok) for r in parsed[table].collect()] == [(None, False)]
    bad = {(run, 1, "bad_time") for run in range(1, 5)}
    assert {tuple(r) for r in quality.quarantine_failed(df, spark.createDataFrame([], S.REPOSITORIES)).collect()} == bad
    tables, rejected = collect.collect_runs(df, collect.empty_tables(spark))
    assert {tuple(r) for r in rejected.collect()} == bad
    assert all(t.isEmpty() for t in tables.values())


def test_text_behind_a_page_makes_it_invalid(spark):
    """The broken bodies are made up for the test."""
    good = {"contributors": ['[{"login": "x"}]', ' [1, null] ', "[]\n"], "repository": ['{"id": 1}', ' {"id": 1}\n']}
    bad = {"contributors": ['[{"login": "x"}] junk', "[1],[2]", '[{"login": "x"', '{"login": "x"}', "", None, "[1]]", "[1],2]"],
           "repository": ['{"id": 1} junk', '{"id": 1},{"id": 2}', "[1]", '{"id": ', "1", None]}
    rows = [(run, e, 1, body) for e in good for run, body in enumerate(good[e] + bad[e])]
    df = pages(spark, rows)
    valid = {(r.run_id, r.endpoint): r.valid for r in payloads.classify_pages(df).collect()}
    assert valid == {(run, e): run < len(good[e]) for run, e, _, _ in rows}
    broken = {(r.run_id, r.endpoint) for r in payloads.flatten_pages(df).where("position = 0").collect()}
    assert broken == {k for k, ok in valid.items() if not ok}


def test_bodies_are_shuffled_once(spark, folders, capsys):
    """Shuffled bodies are a column or, once copies are merged, the first of a group."""
    payloads.flatten_pages(read_pages(spark, f"{folders['sf0.01']}/api_pages.parquet")).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\n]*\b(?:body|first)#", plan)) == 1
