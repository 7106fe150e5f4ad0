"""The star model: fit quality, persistence and scoring laws."""

import pytest
from pyspark.sql import functions as F

from forgemetrics import schemas
from forgemetrics.operators import ml
from forgemetrics.plans import training
from forgemetrics.sources.tables import load_tables


@pytest.fixture(scope="module")
def tables(spark, folders):
    t = load_tables(spark, folders["sf0.01"], ["repositories", "contributors", "commits"])
    return t["repositories"], t["contributors"], t["commits"]


@pytest.fixture(scope="module")
def trained(spark, tables, tmp_path_factory):
    work = str(tmp_path_factory.mktemp("model"))
    summary, model = training.train_star_model(spark, *tables, f"{work}/model", f"{work}/runs")
    return summary.first(), model, work


def test_held_out_r2_floor(trained):
    summary, _, _ = trained
    assert summary.num_trees == 100 and summary.n_test > 0 and summary.n_train > summary.n_test
    assert summary.r2 >= 0.9


def test_run_is_recorded_and_model_reloads(spark, tables, trained):
    summary, model, work = trained
    runs = spark.read.parquet(f"{work}/runs").collect()
    assert len(runs) == 1
    assert runs[0].features == "stars,forks,contributors_count,commit_frequency"
    assert runs[0].mae == summary.mae and runs[0].r2 == summary.r2
    features = ml.repository_features(*tables)
    before = ml.score(model, features).select("repo_id", "prediction")
    after = ml.score(training.load_model(runs[0].model_path), features).select(
        "repo_id", "prediction")
    assert before.exceptAll(after).count() == 0


def test_predict_growth_laws(spark, tables, trained):
    _, model, _ = trained
    repos = tables[0]
    out = ml.predict_growth(model, *tables)
    assert out.count() == repos.count()
    bad = out.where(F.abs(F.col("gain") - (F.col("expected_stars_next_month")
                                           - F.coalesce("current_stars", F.lit(0)))) > 1e-6)
    assert bad.count() == 0
    ids = spark.createDataFrame([(41234567,), (-1,)], "repo_id bigint")
    assert [r.repo_id for r in ml.predict_growth(model, *tables, repo_ids=ids).collect()] == [
        41234567]


def test_top_growth_pool(spark, tables, trained):
    _, model, _ = trained
    top = ml.top_growth(lambda f: ml.score(model, f), *tables).collect()
    assert [r.position for r in top] == list(range(1, 11))
    pool = {r.id for r in tables[0].orderBy(F.desc_nulls_first("stars"), "id").limit(50).collect()}
    assert {r.repo_id for r in top} <= pool


def test_empty_training_set_trains_nothing(spark, scratch):
    empty = {n: spark.createDataFrame([], schemas.BASE_TABLES[n])
             for n in ("repositories", "contributors", "commits")}
    summary, model = training.train_star_model(
        spark, empty["repositories"], empty["contributors"], empty["commits"],
        f"{scratch}/model", f"{scratch}/runs")
    assert model is None
    row = summary.first()
    assert (row.n_train, row.n_test, row.mae) == (0, 0, None)


def test_split_is_independent_of_partitioning(spark, tables):
    rows = ml.training_set(*tables)
    a = ml.split_train_test(rows.repartition(7)).select("repo_id", "held_out")
    b = ml.split_train_test(rows.coalesce(1)).select("repo_id", "held_out")
    assert a.exceptAll(b).count() == 0
    share = a.where("held_out").count() / a.count()
    assert 0.1 < share < 0.3


def test_order_of_rows_does_not_change_the_forest(spark, tables):
    rows = ml.training_set(*tables)
    scores = []
    for given in (rows.repartition(5, "stars"), rows.orderBy("forks").coalesce(1)):
        model = ml.train_growth_model(given, num_trees=5)
        scores.append(ml.score(model, rows).select("repo_id", "prediction"))
    assert scores[0].exceptAll(scores[1]).count() == 0


def test_few_rows_are_fitted_on_few_partitions(spark, tables):
    """A setting for large shuffles doesn't multiply the histograms of a forest."""
    rows, scores = ml.training_set(*tables), []
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for count in (40, 80):
            spark.conf.set("spark.sql.shuffle.partitions", count)
            model = ml.train_growth_model(rows, num_trees=5)
            scores.append({tuple(r) for r in ml.score(model, rows).select("repo_id", "prediction").collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert scores[0] == scores[1]


def test_every_run_is_logged_and_an_older_model_can_be_chosen(spark, folders, scratch):
    import shutil
    from forgemetrics.plans import from_tables
    folder = f"{scratch}/tables"
    shutil.copytree(folders["sf0.001"], folder)
    for _ in range(2):
        assert from_tables.record_run(spark, folder).count() == 1
    paths = sorted(r.model_path for r in from_tables.model_runs(spark, folder).collect())
    assert len(set(paths)) == 2
    chosen = from_tables.predict_growth(spark, folder, model_path=paths[0])
    repos, contributors, commits = from_tables._t(spark, folder, "repositories", "contributors", "commits")
    expected = ml.predict_growth(training.load_model(paths[0]), repos, contributors, commits)
    assert chosen.count() > 0 and chosen.exceptAll(expected).count() == 0


def test_every_training_row_is_scored(spark, folders):
    from forgemetrics.plans import from_tables
    scored = from_tables.train_growth_model(spark, folders["sf0.001"])
    expected = from_tables.split_train_test(spark, folders["sf0.001"])
    assert expected.count() > 0
    assert sorted(scored.select("repo_id", "held_out").collect()) == sorted(expected.collect())
    assert scored.where("prediction is null").count() == 0
