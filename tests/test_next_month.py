"""Next month's stars: what may enter an example, and how well the forecast does. Rows are made up."""

from datetime import date, datetime

import pytest

from forgemetrics import schemas
from forgemetrics.operators import next_month
from forgemetrics.plans import training
from forgemetrics.sources.tables import load_tables
from tests.test_quality import table

SEEN = [(1, 1, datetime(2026, 1, 5), 100, 7), (1, 2, datetime(2026, 1, 31, 23, 59), 110, None), (1, 3, datetime(2026, 2, 2), 121, 9),
        (1, 4, datetime(2026, 4, 1), 133, 9), (1, 5, datetime(2026, 4, 9), None, 10), (2, 5, datetime(2026, 4, 9), None, 1)]


def examples(spark, seen, commit_times):
    commits = [{"repo_id": 1, "sha": str(k), "commit_date": t} for k, t in enumerate(commit_times)]
    people = [{"repo_id": 1, "username": u} for u in "ab"]
    return {r.month: r for r in next_month.examples(
        spark.createDataFrame(seen, schemas.STAR_HISTORY), table(spark, "contributors", *people),
        table(spark, "commits", *commits)).collect()}


def test_examples_by_hand(spark):
    times = [datetime(1970, 1, 1), datetime(2026, 1, 31, 23, 59, 59), datetime(2026, 2, 1), datetime(2026, 3, 9), None]
    got = examples(spark, SEEN, times)
    columns = ["stars", "forks", "contributors_count", "commit_frequency", "last_growth", "mean_growth", "next_stars"]
    rows = {m: [r[c] for c in columns] for m, r in got.items()}
    assert rows == {
        date(2026, 1, 1): [110, 7, 2, 2, 0.0, 0.0, 121],
        date(2026, 2, 1): [121, 9, 2, 3, pytest.approx(0.1), pytest.approx(0.1), None],
        date(2026, 4, 1): [133, 10, 2, 4, 0.0, pytest.approx(23 / 110 / 3), None]}


def test_nothing_later_than_the_month_enters_its_features(spark):
    before = examples(spark, SEEN[:3], [datetime(2026, 1, 3)])
    later = [(1, 9, datetime(2026, 3, 1), 999, 999)]
    after = examples(spark, SEEN[:3] + later, [datetime(2026, 1, 3), datetime(2026, 3, 1), datetime(2035, 1, 1)])
    for month in (date(2026, 1, 1), date(2026, 2, 1)):
        assert [before[month][c] for c in next_month.FEATURES] == [after[month][c] for c in next_month.FEATURES]


def test_forecast_beats_no_change(spark, folders, scratch):
    tables = load_tables(spark, folders["sf0.01"], ["star_history", "contributors", "commits"])
    held_out, coming = training.train_next_month_model(spark, *tables.values(), scratch, "2026-12-01", num_trees=20)
    rows = held_out.collect()
    error = lambda guess: sum(abs(r[guess] - r.actual_stars) / max(r.actual_stars, 1) for r in rows)
    assert len(rows) >= 30 and error("expected_stars") < error("stars")
    assert coming.count() >= len(rows)
    run = training.run_log(spark, scratch).first()
    assert (run.num_trees, run.features, run.version) == (20, ",".join(next_month.FEATURES), 1) and run.r2 > 0.9
    assert training.load_version(spark, scratch)[0] == 1


def test_no_earlier_month_trains_nothing(spark, scratch):
    history = spark.createDataFrame(SEEN, schemas.STAR_HISTORY)
    none = table(spark, "contributors"), table(spark, "commits")
    held_out, coming = training.train_next_month_model(spark, history, *none, scratch, "2026-02-01")
    assert held_out.isEmpty() and coming.isEmpty() and training.run_log(spark, scratch).isEmpty()
