"""Compare a Spark job's rows with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["tweets", "tweet_recrawl", "seed_terms", "stopwords", "concept_edges"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/**/*.parquet', union_by_name=true)"
                        if os.path.isdir(path) else f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, folder: str, sql: str) -> None:
    want = Counter(tuple(_norm(v) for v in r) for r in duck_rows(folder, sql))
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    assert sum(got.values()) == sum(want.values()), (sum(got.values()), sum(want.values()))
    missing, extra = want - got, got - want
    assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
