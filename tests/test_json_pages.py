"""Landed JSON lines, whole and broken; all of them made up for the test."""

import json

from forgemetrics.streaming import json_pages

PAGE = {"run_id": 1, "repo_id": 2, "endpoint": "commits", "page": 3, "fetched_at": "2027-01-02T00:00:00.000",
        "landed_at": "2027-01-02T00:00:01.000", "body": 'say "é"\n\u2028 \U0001f600 [{"sha"'}


def test_every_line_is_loaded_once_and_broken_ones_are_kept_apart(spark, scratch, tmp_path):
    whole = json.dumps(PAGE)
    broken = [whole[:40], whole + whole, whole + " junk", whole.replace("3", '"three"', 1), "[1]", "junk", ""]
    landing = tmp_path / "landing"
    landing.mkdir()

    def run():
        json_pages.follow_json_pages(spark, str(landing), f"{scratch}/target", f"{scratch}/checkpoint", 1).awaitTermination()

    (landing / "a.json").write_text("\n".join([whole, *broken[:4]]) + "\n")
    run()
    (landing / "b.json").write_text("\n".join([*broken[4:], whole, whole]) + "\n")
    (landing / "c.json").write_text("")
    run()
    run()
    rows = json_pages.loaded_lines(spark, f"{scratch}/target").collect()
    good = [r for r in rows if not r.broken]
    assert len(good) == 3 and all((r.run_id, r.repo_id, r.endpoint, r.page, r.body) == (1, 2, "commits", 3, PAGE["body"]) for r in good)
    assert [tuple(r)[:-1] for r in rows if r.broken] == [(None,) * 7] * len(broken)
    kept = {tuple(r) for r in json_pages.quarantined_lines(spark, f"{scratch}/target").collect()}
    assert kept == {("a.json", x) for x in broken[:4]} | {("b.json", x) for x in broken[4:]}


def test_nothing_landed_yet(spark, scratch):
    assert json_pages.loaded_lines(spark, scratch).isEmpty() and json_pages.quarantined_lines(spark, scratch).isEmpty()
