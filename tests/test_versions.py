"""Numbered model versions in one run log."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forgemetrics.operators import ml
from forgemetrics.plans import training
from forgemetrics.sources.tables import load_tables


def test_versions_are_kept_apart(spark, folders, scratch):
    tables = load_tables(spark, folders["sf0.01"], ["repositories", "contributors", "commits"]).values()
    with pytest.raises(training.UnknownVersion):
        training.load_version(spark, scratch)
    features = ml.repository_features(*tables)
    predictions = lambda: {r.repo_id: r.prediction for r in ml.score(
        training.load_version(spark, scratch, 1)[1], features).collect()}
    training.train_version(spark, scratch, *tables, seed=42)
    first = predictions()
    training.train_version(spark, scratch, *tables, seed=43)
    assert predictions() == first
    assert sorted(r.version for r in training.run_log(spark, scratch).collect()) == [1, 2]
    assert all(r.r2 >= 0.9 for r in training.run_log(spark, scratch).collect())

    rows = training.compare_versions(spark, scratch, *tables, chosen=1).collect()
    assert {r.repo_id: r.chosen_stars for r in rows} == {k: pytest.approx(v, abs=0.0051) for k, v in first.items()}
    assert {(r.chosen_version, r.newest_version) for r in rows} == {(1, 2)}
    assert any(r.chosen_stars != r.newest_stars for r in rows) and any(r.current_stars is None for r in rows)
    with pytest.raises(training.UnknownVersion):
        training.compare_versions(spark, scratch, *tables, chosen=3)


def test_concurrent_runs_take_different_numbers(spark, scratch):
    with ThreadPoolExecutor(8) as pool:
        taken = list(pool.map(lambda _: training.next_version(spark, scratch), range(16)))
    assert sorted(taken) == list(range(1, 17))
