"""Serving from stored marts, with and without them."""

from forgemetrics.plans import refresh, serve
from tests.golden import golden_tables


def test_serving_before_and_after_refresh(spark, scratch):
    g = golden_tables(spark)
    warehouse = f"{scratch}/marts"
    fallback = serve.top_contributors(spark, warehouse, g["contributors"]).collect()
    assert [(r.username, r.score) for r in fallback][:2] == [("cy", None), ("ann", 121)]
    assert serve.top_health(spark, warehouse).count() == 0
    assert {r.health_score for r in serve.top_repos(spark, warehouse, g["repositories"],
                                                    g["commits"]).collect()} == {None}
    marts = refresh.refresh_marts(spark, g, warehouse, "2027-01-01 00:00:00")
    assert {r.computed_at.isoformat() for name in refresh.MARTS
            for r in marts[name].select("computed_at").distinct().collect()} == {
        "2027-01-01T00:00:00"}
    scored = serve.top_contributors(spark, warehouse, g["contributors"]).collect()
    assert [(r.username, r.score) for r in scored][:2] == [("cy", None), ("ann", 62.0)]
    health = serve.top_health(spark, warehouse).collect()
    assert [(r.position, r.repo_id, r.health_score) for r in health][0] == (1, 1, 181.59)
    top = {r.id: r.health_score for r in serve.top_repos(spark, warehouse, g["repositories"],
                                                         g["commits"]).collect()}
    assert top[1] == 181.59 and top[5] == 25.0
