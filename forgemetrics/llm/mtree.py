"""Exact search for the vectors with the highest inner products.

The vectors are dealt to M-trees of bounded size. With one more coordinate that
gives all vectors of a tree the same length, the highest inner product is the
least distance, so a metric tree applies. Its nodes are pages of entries, each
with its distance to the page's centre and, above the leaves, a covering radius. Best-first
search opens the most promising page next. The stored distances rule out most
entries by the triangle inequality before anything is computed for them, and
the search ends when no page left can hold a better vector.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgemetrics.llm.staging import written

#: Vectors in a tree, entries in a page, and queries that are sent to a tree together.
TREE, PAGE, QUERIES = 20_000, 128, 50_000
_SAFE = 2.0 ** 53


class MTree:
    """Pages of entries over integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.exact = ids, vectors
        squares = (vectors ** 2).sum(1)
        self.largest = float(squares.max())
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(self.largest - squares, 0))])
        self.pages: list[tuple] = []
        self.root, _, _ = self._page(np.arange(len(ids)), np.random.default_rng(0))

    def _page(self, rows: np.ndarray, random) -> tuple[int, np.ndarray, float]:
        """Add a page over some rows, with the pages below it; its number, centre and covering radius."""
        centre = self.points[rows].mean(0)
        if len(rows) <= PAGE:
            away = np.linalg.norm(self.points[rows] - centre, axis=1)
            self.pages.append((True, centre, away, None, rows, None))
            return len(self.pages) - 1, centre, float(away.max())
        # Cluster around routing points; a cluster with half the rows or more is cut by size, as copies can't be told apart.
        routes = self.points[random.choice(rows, min(PAGE, -(-len(rows) // PAGE) + 1), replace=False)]
        near = np.argmin((routes ** 2).sum(1) - 2 * self.points[rows] @ routes.T, axis=1)
        parts = []
        for part in (rows[near == k] for k in range(len(routes))):
            parts += np.array_split(part, 2) if 2 * len(part) > len(rows) else [part] if len(part) else []
        below = [self._page(part, random) for part in parts]
        centres = np.array([x[1] for x in below])
        away, radius = np.linalg.norm(centres - centre, axis=1), np.array([x[2] for x in below])
        self.pages.append((False, centre, away, radius, np.array([x[0] for x in below]), centres))
        return len(self.pages) - 1, centre, float((away + radius).max())

    def search(self, own: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (score, id) of vectors with another id than ``own``; ties go to smaller ids."""
        point = np.append(query, 0.0)
        length = float(query @ query)
        slack = 0.5 + 1e-9 * (length + self.largest)
        # A score above ``low`` needs a distance below this.
        reach = lambda low: np.sqrt(max(0.0, length + self.largest - 2 * (low - slack)))
        best: dict[int, int] = {}
        limit, centre = np.inf, self.pages[self.root][1]
        queue = [(0.0, self.root, float(np.linalg.norm(point - centre)))]
        while queue and queue[0][0] <= limit:
            _, page, middle = heapq.heappop(queue)
            leaf, _, away, radius, entries, centres = self.pages[page]
            if leaf:
                rows = entries[np.abs(middle - away) <= limit]
                scores = _products(self.exact[rows], query)
                if len(best) == k:  # ties stay, as a smaller id may win
                    good = scores >= min(best.values())
                    rows, scores = rows[good], scores[good]
                for vec_id, score in zip(self.ids[rows].tolist(), scores.tolist()):
                    if vec_id != own and score > best.get(vec_id, score - 1):
                        best[vec_id] = score
                if len(best) > k:
                    best = dict(sorted(best.items(), key=lambda x: (-x[1], x[0]))[:k])
                if len(best) == k:
                    limit = reach(min(best.values()))
            else:
                some = np.flatnonzero(np.abs(middle - away) - radius <= limit)
                apart = np.linalg.norm(centres[some] - point, axis=1)
                for at, distance in zip(some.tolist(), apart.tolist()):
                    if (least := max(0.0, distance - radius[at])) <= limit:
                        heapq.heappush(queue, (least, int(entries[at]), distance))
        return [(score, vec_id) for vec_id, score in best.items()]


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer inner products, also where doubles could not hold the sums."""
    if not len(vectors) or float(np.abs(vectors).max() * np.abs(query).sum()) < _SAFE:
        return (vectors @ query).astype(np.int64)
    whole = [int(x) for x in query]
    return np.array([sum(int(a) * b for a, b in zip(row, whole)) for row in vectors], object)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query the k vectors of highest integer inner product: query_id, rank, vec_id, score.

    Both inputs have vec_id and embedding. Components x become floor(1024 * x).
    Vectors that are null, or hold a null or non-finite component, take no
    part, nor do rows without an id. Vectors of unequal size are compared as if
    the shorter ended in zeros. A query is not compared with its own id. Rows with
    one id count as one item with the best of its scores. Ties go to the
    smaller vec_id. Scores beyond the range of long end at its limits.
    """
    whole = F.transform("embedding", lambda x: x.cast("double") * 1024)
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    cleaned = lambda rows: rows.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("embedding"))
    vectors, queries = written(cleaned(vectors)), written(cleaned(queries))
    trees, blocks = (max(1, -(-rows.count() // size)) for rows, size in ((vectors, TREE), (queries, QUERIES)))

    number = F.monotonically_increasing_id()
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    stored = vectors.withColumn("tree", number % trees).withColumn("block", every(blocks))
    asked = queries.withColumn("block", number % blocks).withColumn("tree", every(trees))

    def matrix(table: pa.Table, width: int) -> np.ndarray:
        rows = table.column("embedding").combine_chunks()
        sizes = np.diff(rows.offsets.to_numpy())
        out = np.zeros((len(rows), width))
        out[np.arange(width) < sizes[:, None]] = np.floor(rows.flatten().to_numpy(zero_copy_only=False))
        return out

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            width = max(int(np.diff(t.column("embedding").combine_chunks().offsets.to_numpy()).max()) for t in (left, right))
            tree = MTree(left.column("vec_id").to_numpy(), matrix(left, width))
            for own, query in zip(right.column("vec_id").to_pylist(), matrix(right, width)):
                for score, vec_id in tree.search(own, query, k):
                    for name, value in zip(found, (own, vec_id, max(-2 ** 63, min(2 ** 63 - 1, score)))):
                        found[name].append(value)
        return pa.table(found, schema=schema)

    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
    found = stored.groupBy("tree", "block").cogroup(asked.groupBy("tree", "block")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
