"""Influence scores against solving their equations, on made-up contributions."""

import random

import numpy as np
import pytest

from forgemetrics.operators import influence
from tests.test_quality import table


def solved(links: dict[tuple[int, str], int]) -> dict[tuple[str, str], float]:
    nodes = sorted({("repository", str(r)) for r, _ in links} | {("developer", u) for _, u in links})
    at, weight = {n: k for k, n in enumerate(nodes)}, np.zeros((len(nodes),) * 2)
    for (repo, user), n in links.items():
        a, b = at["repository", str(repo)], at["developer", user]
        weight[a, b] = weight[b, a] = n
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * weight / weight.sum(0), np.full(len(nodes), 0.15))
    return dict(zip(nodes, scores))


def test_scores_solve_the_equations(spark):
    rng = random.Random(1)
    links = {(rng.choice([1, 1, rng.randint(1, 30)]), f"u{rng.randint(1, 60)}"): rng.choice([1, 3, 5000]) for _ in range(250)}
    links[99, "alone"] = 7
    rows = [{"repo_id": r, "username": u, "contributions": n} for (r, u), n in links.items()]
    rows += [{"repo_id": 1, "username": "idle", "contributions": n} for n in (0,)] + [{"repo_id": 2, "username": "none"}]
    got = {(r.kind, r.node): r.score for r in influence.influence_rank(table(spark, "contributors", *rows)).collect()}
    expected = solved(links)
    assert got.keys() == expected.keys()
    assert all(got[n] == pytest.approx(expected[n], rel=0.005) for n in expected)
    assert np.mean(list(got.values())) == pytest.approx(1, rel=0.005)
    assert got["repository", "99"] == pytest.approx(1) == got["developer", "alone"]


def test_no_links(spark):
    assert influence.influence_rank(table(spark, "contributors")).isEmpty()
