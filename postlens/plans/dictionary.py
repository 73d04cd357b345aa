"""Jobs over the seed dictionary and the concept graph.

The seeds and stopword lists are small; the edge list is the large input. Every
expansion broadcasts the (size-checked) seed keys and streams the edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.concepts import DEFAULT_LANGUAGES, DEFAULT_MIN_WEIGHT, DEFAULT_RELATIONSHIPS
from ..operators import concepts as edges_ops
from ..operators import dictionary as dict_ops
from ..session import fresh_path
from ..sinks.files import json_documents, write_csv
from ..sources.tables import read_edges, read_seeds
from . import common


def stopwords_union(spark: SparkSession, base: str) -> DataFrame:
    """One row per cleaned stopword with the sorted languages listing it."""
    return common.stopwords(spark, base)


def seed_dictionary_load(spark: SparkSession, base: str) -> DataFrame:
    """Seed rows with their declared columns plus folded term and token columns."""
    return dict_ops.tokenize_seeds(read_seeds(spark, base))


def _cleaned(spark: SparkSession, base: str) -> DataFrame:
    return dict_ops.clean_seeds(read_seeds(spark, base), common.stopwords(spark, base))


def seed_stopword_filter(spark: SparkSession, base: str) -> DataFrame:
    """Seed tokens without stopwords, with the rebuilt term and statistics."""
    return _cleaned(spark, base).select(
        "class", "term", "term_tokenized", "term_tokens", "term_tokens_num", "term_tokenized_length"
    )


def sense_expand(spark: SparkSession, base: str) -> DataFrame:
    """Every sense-less seed once more per sense n, v and a."""
    return dict_ops.expand_senses(read_seeds(spark, base)).select("class", "term", "language", "term_sense")


def concept_key(spark: SparkSession, base: str) -> DataFrame:
    """The concept-graph key of every cleaned seed."""
    return dict_ops.with_concept_key(_cleaned(spark, base)).select(
        "class", "term", "term_sense", "language", "key"
    )


def seed_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Seeds in the expanded-dictionary shape with default expansion values."""
    return dict_ops.seed_defaults(read_seeds(spark, base))


def compile_dictionary(spark: SparkSession, base: str, max_words: int = 2) -> DataFrame:
    """Cleaned seeds, without expansion, as one sorted distinct term set per class."""
    return dict_ops.compile_terms(_cleaned(spark, base), max_words)


def concept_edges_load(spark: SparkSession, base: str) -> DataFrame:
    """Edge lines with relationship name, concept names, languages, senses and weight."""
    return edges_ops.parse_edges(read_edges(spark, base)).drop("start", "end", "meta")


def concept_weight_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per relationship: lines, lines below the default threshold, fallback weights, mean, max."""
    return edges_ops.weight_profile(read_edges(spark, base))


def _filtered_edges(
    spark: SparkSession,
    base: str,
    languages: Sequence[str] = DEFAULT_LANGUAGES,
    relationships: Sequence[str] = DEFAULT_RELATIONSHIPS,
    min_weight: float | None = DEFAULT_MIN_WEIGHT,
) -> DataFrame:
    return edges_ops.filter_edges(read_edges(spark, base), languages, relationships, min_weight)


def concept_filter(
    spark: SparkSession,
    base: str,
    languages: Sequence[str] = DEFAULT_LANGUAGES,
    relationships: Sequence[str] = DEFAULT_RELATIONSHIPS,
    min_weight: float | None = DEFAULT_MIN_WEIGHT,
) -> DataFrame:
    """Edges usable for expansion."""
    e = _filtered_edges(spark, base, languages, relationships, min_weight)
    return e.select("uri", "relationship", "start", "end", "weight")


def concept_sample(spark: SparkSession, base: str, ratio: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of edge lines."""
    return edges_ops.sample_edges(read_edges(spark, base), ratio, seed)


def concept_degree_top(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` start concepts with most usable outgoing edges."""
    return edges_ops.top_out_degree(_filtered_edges(spark, base), k)


def expand_one_hop(spark: SparkSession, base: str) -> DataFrame:
    """Related terms one hop from the cleaned seeds."""
    return dict_ops.expand_one_hop(_cleaned(spark, base), _filtered_edges(spark, base))


def expand_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per seed row: related rows produced from its own key."""
    cleaned = _cleaned(spark, base)
    related = dict_ops.expand_one_hop(cleaned, _filtered_edges(spark, base))
    return dict_ops.expansion_counts(cleaned, related)


def expand_union(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned seeds together with their one-hop related terms, all tokenised."""
    cleaned = _cleaned(spark, base)
    related = dict_ops.expand_one_hop(cleaned, _filtered_edges(spark, base))
    return dict_ops.expanded_union(cleaned, related)


def expansion_yield_by_relationship(spark: SparkSession, base: str) -> DataFrame:
    """Per (class, relationship): related rows, distinct terms and mean weight."""
    rel = expand_one_hop(spark, base)
    return rel.groupBy("class", "relationship").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("term").alias("distinct_terms"),
        F.avg("weight").alias("mean_weight"),
    )


def expand_two_hop(spark: SparkSession, base: str, hops: int = 2) -> DataFrame:
    """Distinct (class, concept) reached within ``hops`` rounds, with first round and best weight."""
    return dict_ops.expand_hops(_cleaned(spark, base), _filtered_edges(spark, base), hops)


def dictionary_build(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Compile the expanded dictionary, write it as a table and return it as stored."""
    path = path or fresh_path(spark, "dictionary")
    common.dictionary(spark, base).write.parquet(path)
    return spark.read.parquet(path)


def dictionary_csv_export(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Expanded dictionary as header CSV (tokens joined by '|'), overwriting earlier output."""
    path = path or fresh_path(spark, "dictionary_csv")
    rows = expand_union(spark, base)
    write_csv(rows, path, mode="overwrite", separators={"term_tokens": "|"})
    schema = "class string, term string, term_tokenized string, term_tokens string, source string, expanded_hop int"
    return spark.read.schema(schema).option("header", True).csv(path)


def dictionary_json_export(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Compiled dictionary as one JSON document per class, replacing earlier output."""
    path = path or fresh_path(spark, "dictionary_json")
    docs = json_documents(common.dictionary(spark, base), id_col="class")
    docs.write.mode("overwrite").json(path)
    return spark.read.schema("doc_id string, doc string").json(path)


# SQL statements (DuckDB dialect, tables as views under their names) stating the
# results of the edge jobs above; the tests compare each job with its statement.
# Parts of a '/'-separated path are counted from 0 as in the jobs, so part i is
# list element i + 1; a missing part is null.
PARSED_EDGES_SQL = """
WITH p AS (
  SELECT uri, relationship, meta,
         string_split(relationship, '/') AS r, string_split("start", '/') AS s,
         string_split("end", '/') AS e, "start", "end",
         CASE WHEN json_valid(meta) AND json_type(meta, '$.weight') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract(meta, '$.weight') AS DOUBLE) END AS parsed_weight
  FROM concept_edges
)
SELECT uri, relationship, "start", "end", meta,
       replace(CASE WHEN len(r) = 4 THEN r[3] || '/' || r[4] ELSE r[3] END, '_', ' ') AS relationship_name,
       replace(s[4], '_', ' ') AS start_name, s[3] AS start_language, s[5] AS start_sense,
       replace(e[4], '_', ' ') AS end_name, e[3] AS end_language, e[5] AS end_sense,
       parsed_weight, coalesce(parsed_weight, 1.0) AS weight
FROM p
"""

CONCEPT_EDGES_LOAD_SQL = f"""
SELECT uri, relationship, relationship_name, start_name, start_language, start_sense,
       end_name, end_language, end_sense, weight
FROM ({PARSED_EDGES_SQL})
"""

CONCEPT_WEIGHT_PROFILE_SQL = f"""
SELECT relationship, count(*) AS edges,
       count(*) FILTER (WHERE weight < 0.5) AS below_threshold,
       count(*) FILTER (WHERE parsed_weight IS NULL) AS default_weight,
       avg(weight) AS mean_weight, max(weight) AS max_weight
FROM ({PARSED_EDGES_SQL})
GROUP BY relationship
"""

USABLE_EDGES_SQL = f"""
SELECT uri, relationship, "start", "end", weight
FROM ({PARSED_EDGES_SQL})
WHERE start_language IN ('en', 'nl', 'id', 'ms') AND end_language IN ('en', 'nl', 'id', 'ms')
  AND relationship IN ({", ".join("'" + r + "'" for r in DEFAULT_RELATIONSHIPS)})
  AND weight >= 0.5
"""

TOP_START_CONCEPTS_SQL = f"""
SELECT "start", out_edges, CAST(row_number() OVER (ORDER BY out_edges DESC, "start") AS INTEGER) AS rank
FROM (SELECT "start", count(*) AS out_edges FROM ({USABLE_EDGES_SQL}) GROUP BY "start")
ORDER BY out_edges DESC, "start"
LIMIT 100
"""

STOPWORD_SET_SQL = """
SELECT lower(trim(term)) AS word,
       list_sort(list(DISTINCT language) FILTER (WHERE language IS NOT NULL)) AS languages
FROM stopwords
WHERE lower(trim(term)) <> ''
GROUP BY 1
"""

SENSE_COPIES_SQL = """
SELECT class, term, language, term_sense FROM seed_terms WHERE term_sense IS NOT NULL
UNION ALL
SELECT s.class, s.term, s.language, v.sense
FROM seed_terms s, (VALUES (NULL), ('n'), ('v'), ('a')) AS v(sense)
WHERE s.term_sense IS NULL
"""

SEED_DEFAULTS_SQL = """
SELECT class, term, term_sense, language, source, 0 AS expanded_num, 0 AS expanded_hop,
       10.0 AS expanded_weight, NULL AS expanded_relationship, NULL AS expanded_concept,
       NULL AS expanded_from
FROM seed_terms
"""
