"""Post-table helpers: ordered slices of a scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from postlens.plans.posts import ordered_slice


def test_ordered_slice_skip_and_limit(spark):
    # Repeated keys and a null make the total order depend on the second column.
    rows = [(i % 7, f"v{i}") for i in range(50)] + [(None, "n")]
    df = spark.createDataFrame(rows, "k int, v string").repartition(4)
    order = [F.col("k"), F.col("v")]
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    for skip, limit in [(0, 0), (0, 5), (10, 7), (45, 0), (3, 100)]:
        got = [tuple(r) for r in ordered_slice(df, order, skip, limit).collect()]
        end = None if limit == 0 else skip + limit
        assert sorted(got, key=str) == sorted(want[skip:end], key=str), (skip, limit)
