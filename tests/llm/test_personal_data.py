"""Personal data by form against plain patterns, and by judgement. All addresses and numbers are made up."""

import random

import pytest

from forgemetrics.llm import personal_data, queries
from tests.llm import bruteforce

ODD = [
    None, "", "a@b.c.d@e.f x@y", "a@b.cd_x@e.f", "@a.b", "x@y.", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.0255 1.2.3", "9" * 4_000,
    "12 34", "4381 8935-5774 1609", "4381893557741609 4381893557741608", "+1 (743) 555-3824 +12 +((( +1.2.3.4.5.6.7.8.9.0-",
    "\U0001f600 mail é@é.com me.1@x-1.example.com\x01 \x02+44 20 7946 0958\x01", "a" * 4_000 + "@" + "b" * 4_000, "1 " * 4_000,
    "a@b.c " * 3_000, "+" * 3_000 + "1" * 12,
]


def texts(seed: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    noise = ["".join(rng.choices("0123456789.+-@ ()ab", k=rng.randint(1, 400))) for _ in range(600)]
    return list(enumerate(ODD + noise))


def test_known_forms_equal_plain_patterns(spark):
    docs = texts(1)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    found = df.select("doc_id", personal_data.personal_data(personal_data.Judge())["base"].alias("base")).collect()
    rows = set()
    for doc_id, base in found:
        kinds = [s.kind for s in base]
        rows.add((doc_id, *map(kinds.count, ("email", "ip", "card", "phone")),
                  bruteforce.sha(",".join(f"{s.kind}:{s.start}:{s.end}" for s in base))))
    assert rows == bruteforce.personal_data(docs)


@pytest.fixture(scope="module")
def calls(spark):
    """Phone numbers with a plus sign after words on calling, some without, and counts of other things."""
    rng = random.Random(2)
    phone = lambda: f"1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    rows = [(k, f"please call +{phone()} today" if k % 2 else f"order number {rng.randint(10**7, 10**8)} left") for k in range(800)]
    return rows + [(1000, f"or call {phone()} today"), (1001, "order number 12345678 left"), (1002, None)]


def test_judge_selects_numbers_like_the_confirmed_ones(spark, calls, tmp_path):
    docs = spark.createDataFrame([(*r, "x") for r in calls], "doc_id long, text string, spans string")
    judge = personal_data.train(docs)
    found = {r.doc_id: r for r in docs.where("doc_id >= 798").select(
        "doc_id", personal_data.personal_data(judge)["spans"].alias("spans"), personal_data.redacted(judge).alias("text")).collect()}
    assert [s.kind for s in found[1000].spans] == ["number"] and found[1000].text == "or call [NUMBER] today"
    assert found[799].text == "please call [PHONE] today"
    assert found[798].spans == found[1001].spans == found[1002].spans == [] and found[1002].text is None
    assert found[1001].text == "order number 12345678 left"

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report = {r.doc_id: r for r in queries.personal_data_report(spark, str(tmp_path)).collect()}
    assert len(report) == len(calls) and report[1000].spans == "number:8:24" and report[1000].n_phone == 0


def test_every_number_takes_part_in_learning(spark, calls):
    """However often one made-up line is repeated, the judge knows the phone numbers too."""
    docs = spark.createDataFrame(calls, "doc_id long, text string")
    copies = spark.range(2000, 27_000).selectExpr("id as doc_id", "'order number 10016659 left' as text")
    judge = personal_data.train(docs.union(copies))
    found = docs.where("doc_id >= 1000").select("doc_id", personal_data.personal_data(judge)["spans"].alias("spans")).collect()
    assert {r.doc_id: [s.kind for s in r.spans] for r in found} == {1000: ["number"], 1001: [], 1002: []}


def test_rare_numbers_of_another_kind_stay_out(spark):
    """Confirmed numbers are far more frequent here than the digits in made-up tokens."""
    rng = random.Random(3)
    phone = lambda: f"call +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} today"
    token = lambda: f"token=ab{rng.randint(10**8, 10**9)}cd left"
    docs = spark.createDataFrame([(k, phone() if k % 40 else token()) for k in range(2000)], "doc_id long, text string")
    found = docs.select(personal_data.personal_data(personal_data.train(docs))["spans"].alias("spans"))
    assert found.where("exists(spans, s -> s.kind = 'number')").isEmpty()


def test_long_runs_take_time_in_proportion(spark):
    text = "a" * 3_000_000 + "@" + "9" * 3_000_000 + " 12 a" * 200_000
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(personal_data.personal_data(personal_data.Judge())["base"].alias("base")).first().base == []


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None), (1, "no number"), (None, "+1 743 555 3824")], "doc_id long, text string")
    assert personal_data.train(docs) == personal_data.train(docs.limit(0)) == personal_data.Judge()
