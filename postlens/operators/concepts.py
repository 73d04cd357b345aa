"""Concept-graph edge operators: parse, filter, sample, profile.

Edges are a plain DataFrame; parsing is one projection of ``split`` /
``from_json`` expressions, and the relationship filter is written on the raw
column so a Parquet scan can push it down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.concepts import (
    DEFAULT_LANGUAGES,
    DEFAULT_MIN_WEIGHT,
    DEFAULT_RELATIONSHIPS,
    concept_language,
    concept_name,
    concept_sense,
    edge_weight,
    parsed_weight,
    relationship_name,
)


def parse_edges(edges: DataFrame) -> DataFrame:
    """Add relationship name, start/end name, language, sense and weight; one row per line."""
    s, e = F.col("start"), F.col("end")
    return edges.select(
        "uri",
        "relationship",
        "start",
        "end",
        "meta",
        relationship_name(F.col("relationship")).alias("relationship_name"),
        concept_name(s).alias("start_name"),
        concept_language(s).alias("start_language"),
        concept_sense(s).alias("start_sense"),
        concept_name(e).alias("end_name"),
        concept_language(e).alias("end_language"),
        concept_sense(e).alias("end_sense"),
        edge_weight(F.col("meta")).alias("weight"),
    )


def filter_edges(
    edges: DataFrame,
    languages: Sequence[str] = DEFAULT_LANGUAGES,
    relationships: Sequence[str] = DEFAULT_RELATIONSHIPS,
    min_weight: float | None = DEFAULT_MIN_WEIGHT,
) -> DataFrame:
    """Edges usable for expansion: both languages listed, relationship listed, weight >= min.

    ``min_weight=None`` skips the weight test. Takes raw or parsed edges.
    """
    # The relationship test runs first on the raw column: it is pushed into the scan.
    edges = edges.where(F.col("relationship").isin(list(relationships)))
    if "weight" not in edges.columns:
        edges = parse_edges(edges)
    cond = F.col("start_language").isin(list(languages)) & F.col("end_language").isin(list(languages))
    if min_weight is not None:
        cond = cond & (F.col("weight") >= F.lit(float(min_weight)))
    return edges.where(cond)


def sample_edges(edges: DataFrame, ratio: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement; the same seed and input give the same rows."""
    return edges.sample(withReplacement=False, fraction=ratio, seed=seed)


def weight_profile(edges: DataFrame, threshold: float = DEFAULT_MIN_WEIGHT) -> DataFrame:
    """Per relationship: lines, lines below ``threshold``, lines on the 1.0 fallback, mean and max."""
    w = edge_weight(F.col("meta"))
    fallback = parsed_weight(F.col("meta")).isNull()
    return edges.groupBy("relationship").agg(
        F.count(F.lit(1)).alias("edges"),
        F.count(F.when(w < threshold, 1)).alias("below_threshold"),
        F.count(F.when(fallback, 1)).alias("default_weight"),
        F.avg(w).alias("mean_weight"),
        F.max(w).alias("max_weight"),
    )


def top_out_degree(edges: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` start concepts with most lines (ties by start ascending), ranked 1..k.

    The count is a partial+final aggregation, so a hub holding a large share of
    the edges is combined map-side; the top-k is a bounded per-partition take.
    """
    counts = edges.groupBy("start").agg(F.count(F.lit(1)).alias("out_edges"))
    top = counts.orderBy(F.col("out_edges").desc(), F.col("start").asc()).limit(k)
    # k rows at most: ranking them in one partition is bounded by the parameter.
    rank = F.row_number().over(Window.orderBy(F.col("out_edges").desc(), F.col("start").asc()))
    return top.select("start", "out_edges", rank.cast("int").alias("rank"))
