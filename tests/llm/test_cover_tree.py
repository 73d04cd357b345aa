"""Top-k vectors against all inner products."""

from __future__ import annotations

import math
import random

import numpy as np

from postlens.llm import cover_tree
from postlens.llm.cover_tree import nearest_vectors, top_k


def brute_force(rows, every, k):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = {}
    for q in (i for i in usable if i % every == 0):
        scores = [(-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
        out |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_equals_all_products(spark, monkeypatch):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(9)]
    rows = [(i, [c + rng.gauss(0, 0.05) for c in rng.choice(centres)]) for i in range(1500)]
    rows += [(i, [0.5] * 6) for i in range(1500, 1900)]  # one very common vector
    rows += [(1900, None), (1950, [1.0, None]), (2000, [math.nan] * 6), (2050, [math.inf] * 6), (2100, [1.0, 2.0]), (2150, [3.0, 1.0])]
    rows += [(2200, [3e30, -1e30, 0.0, 0.0, 0.0, 1.0])]
    rng.shuffle(rows)
    monkeypatch.setattr(cover_tree, "DATA_BLOCK", 700)
    monkeypatch.setattr(cover_tree, "QUERY_BLOCK", 20)
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(docs, 50).collect()}
    limit = np.iinfo(np.int64)
    clipped = {key: (i, min(max(s, limit.min), limit.max)) for key, (i, s) in brute_force(rows, 50, 5).items() if key[0] != 2200}
    assert {key: v for key, v in got.items() if key[0] != 2200} == clipped
    assert top_k(docs.limit(0), 50).count() == 0


def test_pruning_skips_most_products(monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 8)) * 1000
    data = np.floor(np.repeat(centres, 100, axis=0) + rng.normal(size=(4000, 8)))
    compared = []
    monkeypatch.setattr(cover_tree.Search, "compare", lambda self, a, b, f=cover_tree.Search.compare: (compared.append(len(a) * len(b)), f(self, a, b)))
    cover_tree.Search(data[::20], np.arange(0, 4000, 20), data, np.arange(4000), 5)
    assert sum(compared) < 0.5 * 200 * 4000


def test_sample_table(spark, small):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_vectors(spark, small).collect()}
    assert got == brute_force(rows, 50, 5)
