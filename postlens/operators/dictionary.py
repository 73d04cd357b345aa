"""Seed dictionary operators: cleaning, concept keys, expansion and compilation.

The seed dictionary is small and does not grow with the posts, so the seed side
of every expansion join is broadcast (behind a row-count check) and the edge
list streams past it without a shuffle. Only the final per-class term sets are
aggregated, with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.concepts import (
    DEFAULT_LANGUAGES,
    DEFAULT_MIN_WEIGHT,
    DEFAULT_RELATIONSHIPS,
    SENSE_VARIANTS,
    concept_key,
    concept_sense,
)
from ..functions.text import fold, split_tokens
from ..session import DEFAULT_BROADCAST_MAX_ROWS, bounded_broadcast, materialize
from .concepts import filter_edges
from .stemming import stem_tokens
from .tokens import remove_stopwords

SEED_COLUMNS = ["class", "term", "term_sense", "language", "source"]


def tokenize_seeds(seeds: DataFrame) -> DataFrame:
    """Add term_tokenized (folded term), term_tokens (split at whitespace) and their statistics."""
    folded = seeds.select(*SEED_COLUMNS, fold(F.col("term")).alias("term_tokenized"))
    tokens = split_tokens(F.col("term_tokenized"))
    return folded.select(
        *SEED_COLUMNS,
        "term_tokenized",
        tokens.alias("term_tokens"),
        F.size(tokens).alias("term_tokens_num"),
        F.coalesce(F.char_length("term_tokenized"), F.lit(0)).alias("term_tokenized_length"),
    )


def filter_seed_stopwords(seeds: DataFrame, words: DataFrame) -> DataFrame:
    """Drop stopword tokens from tokenised seeds and rebuild term_tokenized and the statistics."""
    keyed = seeds.withColumn("_row", F.monotonically_increasing_id())
    carry = [c for c in SEED_COLUMNS if c in keyed.columns]
    kept = remove_stopwords(keyed, "_row", "term_tokens", words, carry=carry)
    # A null term stays null, so it has no concept key either.
    tokenized = F.when(F.col("term").isNotNull(), F.array_join(F.col("term_tokens"), " "))
    return kept.select(
        *carry,
        tokenized.alias("term_tokenized"),
        F.col("term_tokens"),
        F.size("term_tokens").alias("term_tokens_num"),
        F.coalesce(F.char_length(tokenized), F.lit(0)).alias("term_tokenized_length"),
    )


def clean_seeds(seeds: DataFrame, words: DataFrame) -> DataFrame:
    """Tokenise seeds and remove stopwords (the cleaned dictionary before expansion)."""
    return filter_seed_stopwords(tokenize_seeds(seeds), words)


def expand_senses(seeds: DataFrame) -> DataFrame:
    """A seed without a sense also appears once per sense n, v and a; others stay single."""
    variants = F.array(F.lit(None).cast("string"), *[F.lit(s) for s in SENSE_VARIANTS])
    senses = F.when(F.col("term_sense").isNull(), variants).otherwise(F.array(F.col("term_sense")))
    others = [c for c in seeds.columns if c != "term_sense"]
    return seeds.select(*others, F.explode(senses).alias("term_sense"))


def with_concept_key(seeds: DataFrame, out_col: str = "key") -> DataFrame:
    return seeds.withColumn(
        out_col, concept_key(F.col("language"), F.col("term_tokenized"), F.col("term_sense"))
    )


def seed_defaults(seeds: DataFrame) -> DataFrame:
    """Seed rows in the expanded-dictionary shape: num 0, hop 0, weight 10.0, no concept."""
    none = F.lit(None).cast("string")
    return seeds.select(
        *SEED_COLUMNS,
        F.lit(0).alias("expanded_num"),
        F.lit(0).alias("expanded_hop"),
        F.lit(10.0).alias("expanded_weight"),
        none.alias("expanded_relationship"),
        none.alias("expanded_concept"),
        none.alias("expanded_from"),
    )


def expand_one_hop(
    cleaned_seeds: DataFrame,
    edges: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Related terms one hop from the seeds: one row per (seed row incl. sense copies, edge).

    ``cleaned_seeds`` carry term_tokenized; ``edges`` are parsed and filtered.
    The join is an inner equi-join on edge start = seed key, so repeated seeds or
    edges multiply, as a bag.
    """
    keys = with_concept_key(expand_senses(cleaned_seeds)).where(F.col("key").isNotNull())
    keys = bounded_broadcast(keys.select("class", "key"), max_broadcast_rows)
    joined = edges.join(keys, edges["start"] == keys["key"], "inner")
    return joined.select(
        "class",
        F.col("key").alias("from"),
        F.col("end").alias("concept"),
        "relationship",
        "weight",
        F.col("end_language").alias("language"),
        F.col("end_name").alias("term"),
        F.col("end_sense").alias("term_sense"),
        F.lit(1).alias("hop"),
    )


def expansion_counts(cleaned_seeds: DataFrame, related: DataFrame) -> DataFrame:
    """Per seed row: related rows (any class) whose ``from`` is the seed's own key."""
    seeds = with_concept_key(cleaned_seeds)
    counts = related.groupBy("from").agg(F.count(F.lit(1)).alias("num"))
    joined = seeds.join(counts, seeds["key"] == counts["from"], "left")
    return joined.select("class", "term", "key", F.coalesce(F.col("num"), F.lit(0)).cast("bigint").alias("num"))


def expanded_union(
    cleaned_seeds: DataFrame, related: DataFrame, with_language: bool = False, with_weight: bool = False
) -> DataFrame:
    """Cleaned seeds (hop 0, tokens re-split) together with related rows (folded end names).

    ``with_language`` keeps each row's language (the seed's, or the end concept's),
    ``with_weight`` the weight of the edge that led to it, infinite for seeds.
    """
    lang = ["language"] * with_language + ["weight"] * with_weight
    if with_weight:
        cleaned_seeds = cleaned_seeds.withColumn("weight", F.lit(float("inf")))
    seeds = cleaned_seeds.select(
        "class",
        "term",
        "term_tokenized",
        split_tokens(F.col("term_tokenized")).alias("term_tokens"),
        "source",
        F.lit(0).alias("expanded_hop"),
        *lang,
    )
    rel = related.select(
        "class", "term", fold(F.col("term")).alias("term_tokenized"), F.col("hop").alias("expanded_hop"), *lang
    ).select(
        "class",
        "term",
        "term_tokenized",
        split_tokens(F.col("term_tokenized")).alias("term_tokens"),
        # Source value marking terms found through the concept graph: the graph's name.
        F.lit("conceptnet").alias("source"),
        "expanded_hop",
        *lang,
    )
    return seeds.unionByName(rel)


def stem_terms(terms: DataFrame) -> DataFrame:
    """Stem term_tokens by each row's language and rebuild term_tokenized from them."""
    stemmed = terms.withColumn("term_tokens", stem_tokens(F.col("term_tokens"), F.col("language")))
    return stemmed.withColumn("term_tokenized", F.array_join("term_tokens", " "))


def compile_terms(terms: DataFrame, max_words: int = 2) -> DataFrame:
    """One row per class (case-sensitive, null included): sorted distinct usable terms.

    ``terms`` has class, term_tokenized and term_tokens; a term is usable when it
    is non-empty and has at most ``max_words`` tokens.
    """
    return usable_terms(terms, max_words).groupBy("class").agg(F.array_sort(F.collect_list("term")).alias("terms"))


def usable_terms(terms: DataFrame, max_words: int = 2) -> DataFrame:
    """Distinct (class, term) rows of the non-empty terms of at most ``max_words`` tokens.

    This is the dictionary as matching consumes it: rows, not one array per
    class, so no class's term set ever has to fit in one task.
    """
    usable = terms.where((F.char_length("term_tokenized") > 0) & (F.size("term_tokens") <= max_words))
    return usable.select("class", F.col("term_tokenized").alias("term")).distinct()


def build_dictionary(
    seeds: DataFrame,
    words: DataFrame,
    edges: DataFrame,
    languages: Sequence[str] = DEFAULT_LANGUAGES,
    relationships: Sequence[str] = DEFAULT_RELATIONSHIPS,
    min_weight: float | None = DEFAULT_MIN_WEIGHT,
    max_words: int = 2,
    stem: bool = False,
) -> DataFrame:
    """Clean the seeds, expand them one hop through the concept graph, compile per class.

    With ``stem`` every term's tokens are stemmed by the term's language before
    compiling, so the dictionary can be matched against stemmed post tokens.
    """
    union = expanded_terms(seeds, words, edges, languages, relationships, min_weight, stem)
    return compile_terms(union, max_words)


def expanded_terms(
    seeds: DataFrame,
    words: DataFrame,
    edges: DataFrame,
    languages: Sequence[str] = DEFAULT_LANGUAGES,
    relationships: Sequence[str] = DEFAULT_RELATIONSHIPS,
    min_weight: float | None = DEFAULT_MIN_WEIGHT,
    stem: bool = False,
) -> DataFrame:
    """Cleaned seeds and their one-hop related terms, tokenised (and stemmed on request)."""
    cleaned = clean_seeds(seeds.where(F.col("term").isNotNull()), words)
    related = expand_one_hop(cleaned, filter_edges(edges, languages, relationships, min_weight))
    union = expanded_union(cleaned, related, with_language=stem)
    return stem_terms(union) if stem else union


def weighted_terms(
    seeds: DataFrame, words: DataFrame, edges: DataFrame, languages: Sequence[str], relationships: Sequence[str],
    min_weight: float | None,
) -> DataFrame:
    """(class, term, weight): the dictionary with the largest ``min_weight`` at which each term is still in it."""
    cleaned = clean_seeds(seeds.where(F.col("term").isNotNull()), words)
    related = expand_one_hop(cleaned, filter_edges(edges, languages, relationships, min_weight))
    union = expanded_union(cleaned, related, with_weight=True)
    usable = union.where((F.char_length("term_tokenized") > 0) & (F.size("term_tokens") <= 2))
    return usable.groupBy("class", F.col("term_tokenized").alias("term")).agg(F.max("weight").alias("weight"))


def dictionary_terms(compiled: DataFrame) -> DataFrame:
    """(class, term) rows of a compiled dictionary."""
    return compiled.select("class", F.explode("terms").alias("term"))


def _without(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows whose (class, concept) ``seen`` does not hold; a null class equals a null class."""
    other = seen.select(F.col("class").alias("_class"), F.col("concept").alias("_concept"))
    same = F.col("class").eqNullSafe(F.col("_class")) & (F.col("concept") == F.col("_concept"))
    return rows.join(other, same, "left_anti")


def expand_hops(
    cleaned_seeds: DataFrame,
    edges: DataFrame,
    hops: int = 2,
    max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Repeated expansion: round h+1 starts from the (class, concept) pairs first found in round h.

    Returns one row per distinct (class, concept) found, with the first round that
    reached it and the largest edge weight reaching it in that round. Each round
    is written to the checkpoint folder, so lineage stays one round deep, and the
    loop stops early when a round finds nothing new.
    """
    keyed = with_concept_key(expand_senses(cleaned_seeds)).where(F.col("key").isNotNull())
    seen_keys = keyed.select("class", F.col("key").alias("concept")).distinct()
    frontier = keyed.select("class", "key")
    found = None
    for hop in range(1, hops + 1):
        keys = bounded_broadcast(frontier.select("class", "key"), max_broadcast_rows)
        reached = edges.join(keys, edges["start"] == keys["key"], "inner")
        round_rows = reached.groupBy("class", F.col("end").alias("concept")).agg(
            F.max("weight").alias("weight")
        )
        if found is not None:
            round_rows = _without(round_rows, found)
        new = materialize(round_rows.select("class", "concept", F.lit(hop).alias("hop"), "weight"))
        found = new if found is None else materialize(found.unionByName(new))
        if hop == hops or new.isEmpty():
            break
        nxt = _without(new, seen_keys)
        sense = concept_sense(F.col("concept"))
        variants = F.when(
            sense.isNull(),
            F.array(
                F.col("concept"),
                *[F.concat(F.col("concept"), F.lit("/" + s)) for s in SENSE_VARIANTS],
            ),
        ).otherwise(F.array(F.col("concept")))
        frontier = nxt.select("class", F.explode(variants).alias("key"))
    return found
