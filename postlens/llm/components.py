"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def components(links: DataFrame) -> DataFrame:
    """(a, b) links between longs -> (node, root): each linked node's smallest reachable node.

    Every pass gives a node the smallest root among its neighbours' and then the
    root of that root, so long chains shorten quickly. Groups of any size only
    ever meet in partially aggregated minima. Each pass is written to the shared folder as a
    table, whose true size Spark then plans with; passes end when no root changes.
    """
    both = stored(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("root")), "roots")
    while True:
        near = (
            both.join(roots.select(F.col("node").alias("b"), "root"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("root").alias("near"))
        )
        step = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("mid"))
        of_mid = roots.select(F.col("node").alias("mid"), F.col("root").alias("far"))
        new = stored(step.join(of_mid, "mid").select("node", "old", F.least("mid", "far").alias("root")), "roots")
        roots = new.select("node", "root")
        if new.filter("old <> root").isEmpty():
            return roots
