"""The corpus pipeline from documents to training sequences."""

import random

import corpus_pipeline
from forgemetrics.llm.staging import written

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_each_stage_decides_on_what_is_left(spark, tmp_path):
    """Sentences, keyboard noise, a leaked question and a password, all made up."""
    rng = random.Random(4)
    good = lambda: " ".join(rng.choices("the a river stone walks over under bright morning and they sing".split(), k=60))
    noise = lambda: "".join(rng.choices("qxzjkvw#$%&0123 ", k=300))
    question = "which river walks over the bright stone under a morning they sing"
    texts = {i: good() if i % 2 else noise() for i in range(200)}
    texts |= {201: texts[1], 203: texts[1], 205: f"{good()} {question} {good()}", 207: f"{good()} password=opensesame {good()}"}
    rows = [(i, t, "en", None, len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, str(tmp_path)))
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
        kept.append({r.doc_id: r for r in docs.collect()})
    odd = set(range(1, 200, 2))
    assert [set(k) for k in kept] == [odd | {201, 203, 205, 207}, odd | {205, 207}, odd | {207}, odd | {207}]
    assert "opensesame" not in kept[-1][207].text and kept[-1][207].n_chars == len(kept[-1][207].text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == odd | {207}


def test_near_duplicates_are_told_apart_by_row(spark, tmp_path):
    """Rows of one id with different texts all stay, and of equal texts one, whatever their ids."""
    rng = random.Random(6)
    a, b, c, d = (" ".join(f"w{rng.randrange(10_000)}" for _ in range(60)) for _ in range(4))
    rows = [(7, a), (7, b), (7, b), (None, c), (None, c), (None, d), (3, d), (9, a)]
    docs = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.one_of_each(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(7, a), (7, b), (None, c), (3, d)], key=str)


def test_columns_of_any_name_stay_as_they_are(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b c", "x", 5), (2, "a b c", "y", 6), (None, None, "z", 7)],
                                 "doc_id long, text string, row string, _row int")
    kept = corpus_pipeline.one_of_each(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "a b c", "x", 5), (None, None, "z", 7)]


def test_empty_tables(spark, tmp_path):
    for name, schema in [("documents", SCHEMA), ("benchmark", "item_id long, text string"), ("labels", "doc_id long, quality int")]:
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
