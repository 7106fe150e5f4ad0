"""Properties of the keyed merge and the forecast, over generated inputs."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from forgemetrics import schemas
from forgemetrics.operators import merge, trends

BASE = datetime(2027, 1, 1)

contributor_rows = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["ann", "Ann", "bo ", "bo"]),
              st.one_of(st.none(), st.integers(0, 50)), st.integers(0, 5), st.integers(1, 4)),
    min_size=0, max_size=12)


def _batch(spark, rows, run0=0):
    data = [(run0 + run, repo, BASE + timedelta(minutes=run0 + run), 1, pos, user, n, True,
             False, False) for pos, (repo, user, n, run, _) in enumerate(rows, start=1)]
    return spark.createDataFrame(
        data, "run_id bigint, repo_id bigint, fetched_at timestamp_ntz, page int, position int, "
              "username string, contributions int, ok boolean, missing_key boolean, "
              "bad_time boolean")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(first=contributor_rows, second=contributor_rows)
def test_merge_is_idempotent_and_composes(spark, first, second):
    current = spark.createDataFrame([(1, "ann", 3, BASE)], schemas.CONTRIBUTORS)
    a, b = _batch(spark, first), _batch(spark, second, run0=10)
    once = merge.upsert_contributors(current, a)
    assert _rows(merge.upsert_contributors(once, a)) == _rows(once)
    stepwise = merge.upsert_contributors(once, b)
    together = merge.upsert_contributors(current, a.unionByName(b))
    assert _rows(stepwise) == _rows(together)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(slope=st.integers(0, 20), intercept=st.integers(0, 100), n=st.integers(2, 12))
def test_forecast_reproduces_a_line(spark, slope, intercept, n):
    days = [((BASE + timedelta(days=i)).strftime("%Y-%m-%d"), "Go", intercept + slope * i)
            for i in range(n)]
    trend = spark.createDataFrame(days, "period string, language string, commit_count bigint")
    out = {r.x: r.value for r in trends.commit_forecast(trend).collect() if r.period is None}
    for x in range(n, n + 4):
        assert abs(out[x] - (intercept + slope * x)) < 1e-6
