"""Exact top-k vectors by inner product, with cover trees over queries and data.

Vectors are dealt into blocks of bounded size by a hash of their id, and every block
of queries meets every block of data in a task of its own. There both get a cover
tree: a node has a centre and a radius that covers its vectors, and its children
cover them with half the radius. A pair of nodes is pruned if centres and radii rule
out a score above the worst k-th score within the group of queries. What remains is
multiplied out, so the result is exact.
"""

from __future__ import annotations

import heapq
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import table_path

#: Vectors in a block of queries and of data.
QUERY_BLOCK, DATA_BLOCK = 4096, 8192
#: Vectors that a node keeps without children.
LEAF = 128
_LEAST = np.iinfo(np.int64).min


class Node(NamedTuple):
    centre: np.ndarray
    length: float
    radius: float
    rows: np.ndarray
    children: list["Node"]


def tree(vectors: np.ndarray, rows: np.ndarray) -> Node:
    """A cover tree over these rows of ``vectors``."""
    centre = vectors[rows].mean(axis=0)
    away = np.linalg.norm(vectors[rows] - centre, axis=1)
    radius = float(away.max())
    children = []
    if len(rows) > LEAF and radius > 0:
        left, alone = rows[np.argsort(away)], []
        while len(left):
            near = np.linalg.norm(vectors[left] - vectors[left[0]], axis=1) <= radius / 2
            (children if near.sum() > 1 else alone).append(left[near])
            left = left[~near]
        # vectors that no other is near to share leaves
        alone = np.concatenate(alone) if alone else rows[:0]
        bundles = [alone[i : i + LEAF] for i in range(0, len(alone), LEAF)]
        children = [tree(vectors, c) for c in children + bundles if len(c) < len(rows)]
    return Node(centre, float(np.linalg.norm(centre)), radius, rows, children)


def bound(q: Node, r: Node) -> float:
    """No vector of ``q`` has a higher inner product with one of ``r``."""
    most = q.centre @ r.centre + q.radius * r.length + r.radius * q.length + q.radius * r.radius
    return most + 1e-9 * (q.length + q.radius) * (r.length + r.radius)  # rounding


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers held as doubles, as 64-bit integers (ends of their range beyond it)."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = np.frompyfunc(int, 1, 1)
    limits = np.iinfo(np.int64)
    return np.clip(exact(a).astype(object) @ exact(b).astype(object).T, limits.min, limits.max).astype(np.int64)


class Search:
    """The k best data vectors for each query of one pair of blocks."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.data, self.data_ids = queries, query_ids, data, data_ids
        self.scores = np.full((len(queries), k), _LEAST)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.found = np.zeros((len(queries), k), dtype=bool)
        self.visit(tree(queries, np.arange(len(queries))), [tree(data, np.arange(len(data)))])

    def visit(self, q: Node, nodes: list[Node]) -> None:
        worst = self.worst(q)
        near = [(-bound(q, r), i, r) for i, r in enumerate(nodes)]
        near = [x for x in near if -x[0] >= worst]
        if q.children:
            opened = [c for _, _, r in near for c in (r.children or [r])]
            for child in q.children:
                self.visit(child, opened)
            return
        heapq.heapify(near)
        tie = len(near)
        while near and -near[0][0] >= self.worst(q):
            _, _, r = heapq.heappop(near)
            for child in r.children:
                heapq.heappush(near, (-bound(q, child), tie := tie + 1, child))
            if not r.children:
                self.compare(q.rows, r.rows)

    def worst(self, q: Node) -> float:
        """The lowest k-th score within a group of queries."""
        return -np.inf if not self.found[q.rows, -1].all() else float(self.scores[q.rows, -1].min())

    def compare(self, rows: np.ndarray, others: np.ndarray) -> None:
        k = self.scores.shape[1]
        ids = np.broadcast_to(self.data_ids[others], (len(rows), len(others)))
        scores = np.concatenate([self.scores[rows], products(self.queries[rows], self.data[others])], axis=1)
        found = np.concatenate([self.found[rows], ids != self.query_ids[rows, None]], axis=1)
        ids = np.concatenate([self.ids[rows], ids], axis=1)
        best = np.lexsort((ids, -np.maximum(scores, _LEAST + 1), ~found), axis=1)[:, :k]
        self.scores[rows], self.ids[rows], self.found[rows] = (np.take_along_axis(x, best, 1) for x in (scores, ids, found))


def whole_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """vec_id and floor(scale * x) of each component; vectors that are null or hold null or non-finite ones are left out."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.filter(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), (F.col("embedding").cast("array<double>")).alias("x"), F.lit(float(scale)).alias("scale")
    )


def top_k(vectors: DataFrame, every: int, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The k highest inner products of each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding. Queries are the vectors whose id is divisible
    by ``every``, candidates all others; components count as floor(scale * x). Equal
    scores go to the smaller id, and a query has fewer rows if there are fewer
    candidates. Only vectors of one length are compared. Rows that share a vec_id are
    candidates each, never for their own id, and equal query rows are answered once. An
    empty table gives no rows; other columns are ignored.
    """
    whole = whole_vectors(vectors, scale).withColumn("size", F.size("x"))
    sizes = whole.agg(F.count("*"), F.sum((F.col("vec_id") % every == 0).cast("long"))).first()
    data_blocks, query_blocks = ceil((sizes[0] or 1) / DATA_BLOCK), ceil((sizes[1] or 1) / QUERY_BLOCK)
    place = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id", F.monotonically_increasing_id()), F.lit(n)).cast("int")
    every_one = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = (
        whole.filter(F.col("vec_id") % every == 0).distinct()
        .withColumn("q", place(query_blocks, 1)).withColumn("d", every_one(data_blocks))
    )
    data = whole.withColumn("d", place(data_blocks, 2)).withColumn("q", every_one(query_blocks))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        def block(t: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            x = t.column("x").combine_chunks()
            x = np.asarray(x.flatten(), dtype=float).reshape(len(x), -1)
            return np.floor(x * t.column("scale")[0].as_py()), np.asarray(t.column("vec_id"))

        if not left.num_rows or not right.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "version", "vec_id", "score")})
        (own, own_ids), (others, ids) = block(left), block(right)
        s = Search(own, own_ids, others, ids, k)
        at, which = np.nonzero(s.found)
        version = np.asarray(left.column("version"))[at]
        return pa.table({"query_id": own_ids[at], "version": version, "vec_id": s.ids[at, which], "score": s.scores[at, which]})

    keys = ["size", "q", "d"]
    found = (
        queries.withColumn("version", F.xxhash64("x")).groupBy(*keys).cogroup(data.groupBy(*keys))
        .applyInArrow(search, "query_id long, version long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 5 best matches in ``embeddings`` for every fiftieth vector."""
    return top_k(spark.read.parquet(table_path(base, "embeddings")), every=50)
