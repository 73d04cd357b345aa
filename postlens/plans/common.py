"""Shared building blocks of the jobs: the post table, the token chain, the dictionary, the hits.

Every job takes ``base``, the folder holding the input tables
(``<base>/<table>.parquet``), and builds its plan from these functions, so a
table is always read with its declared schema and the chain is defined once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dictionary import build_dictionary, dictionary_terms, expanded_terms, usable_terms
from ..operators.matching import post_classes, term_hits, vocabulary
from ..operators.stemming import stem_tokens
from ..operators.tokens import clean_post_tokens, stopword_set, with_shingles
from ..sources.tables import read_edges, read_seeds, read_stopwords, read_tweets
from ..session import stored
from ..settings import DEFAULT, Labelling
from ..sources.tweets import distinct_posts, tweets_to_posts


def posts(spark: SparkSession, base: str, table: str = "tweets") -> DataFrame:
    """The 19-column post table of a tweet collection, one row per capture."""
    return tweets_to_posts(read_tweets(spark, base, table))


def unique_posts(spark: SparkSession, base: str, table: str = "tweets") -> DataFrame:
    """The post table with one row per post id (hash-partitioned by id)."""
    return distinct_posts(posts(spark, base, table))


def stopwords(spark: SparkSession, base: str) -> DataFrame:
    return stopword_set(read_stopwords(spark, base))


def clean_tokens(
    spark: SparkSession,
    base: str,
    carry: Sequence[str] = (),
    stem: bool = False,
    table: str = "tweets",
    word_length: int = DEFAULT.word_length,
    words: DataFrame | None = None,
    of: DataFrame | None = None,
) -> DataFrame:
    """(id, carry..., tokens): folded, split, noise- and stopword-filtered tokens per post.

    ``words`` is an own stopword set (column ``word``) in place of the stopword
    table's; ``of`` has own posts, one row per id, in place of all in ``table``. With
    ``stem`` the tokens are then stemmed by the post's language.
    """
    words = stopwords(spark, base) if words is None else words
    inner = [*carry, *(["language"] if stem and "language" not in carry else [])]
    of = unique_posts(spark, base, table) if of is None else of
    toks = clean_post_tokens(of, words, carry=inner, min_length=word_length)
    if stem:
        toks = toks.withColumn("tokens", stem_tokens(F.col("tokens"), F.col("language")))
    return toks.select("id", *carry, "tokens")


def shingled_tokens(spark: SparkSession, base: str, carry: Sequence[str] = (), max_n: int = 2) -> DataFrame:
    """Cleaned tokens followed by their 2..max_n-grams."""
    return with_shingles(clean_tokens(spark, base, carry), max_n=max_n)


def dictionary(spark: SparkSession, base: str, stem: bool = False) -> DataFrame:
    """Compiled dictionary (class, terms): seeds cleaned and expanded one hop (stemmed on request)."""
    return build_dictionary(
        read_seeds(spark, base), stopwords(spark, base), read_edges(spark, base), stem=stem
    )


def dictionary_rows(
    spark: SparkSession, base: str, stem: bool = False, settings: Labelling = DEFAULT, seeds: DataFrame | None = None
) -> DataFrame:
    """The same dictionary as distinct (class, term) rows, the form matching consumes.

    ``seeds`` replaces the seed table, for instance by some of its rows.
    """
    seeds = read_seeds(spark, base) if seeds is None else seeds
    grown = (settings.languages, settings.relationships, settings.min_weight)
    return usable_terms(expanded_terms(seeds, stopwords(spark, base), read_edges(spark, base), *grown, stem=stem))


def hits_for(tokens_df: DataFrame, compiled: DataFrame, settings: Labelling = DEFAULT) -> DataFrame:
    """Exact and approximate hits of the tokens' vocabulary against the compiled dictionary."""
    terms = compiled if "term" in compiled.columns else dictionary_terms(compiled)
    return term_hits(vocabulary(tokens_df), terms, settings.similarity, settings.min_length)


def stored_tokens(spark: SparkSession, base: str, carry: Sequence[str] = (), **how) -> DataFrame:
    """(id, carry..., unigrams, tokens) per distinct post: ``clean_tokens``, and those with their bigrams.

    Every labelling reads the tokens at least twice, for the vocabulary and for the
    posts' labels. The cleaned tokens are written once, so the deduplication and the
    token chain run once; bigrams are built on reading.
    """
    toks = stored(clean_tokens(spark, base, carry, **how), "post_tokens")
    return with_shingles(toks.withColumn("unigrams", F.col("tokens")))


def label_parts(
    spark: SparkSession, base: str, carry: Sequence[str] = (), stem: bool = False, settings: Labelling = DEFAULT,
    named: bool = False, of: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(tokens per distinct post, materialised term hits), the two inputs of every labelling step.

    With ``stem`` both the post tokens and the dictionary terms are stemmed by
    language. With ``named`` dictionary rows without a class are left out. ``of`` has
    own posts, one row per id.
    """
    toks = stored_tokens(spark, base, carry, stem=stem, word_length=settings.word_length, of=of)
    terms = dictionary_rows(spark, base, stem, settings)
    return toks, hits_for(toks, terms.where("class is not null") if named else terms, settings)


def labelled(spark: SparkSession, base: str, carry: Sequence[str] = (), **how) -> DataFrame:
    """(id, carry..., unigrams, tokens, classes) for every distinct post; ``how`` as in ``label_parts``."""
    toks, hits = label_parts(spark, base, carry, **how)
    return toks.join(post_classes(toks, hits), "id")


def post_labels(spark: SparkSession, base: str, **how) -> DataFrame:
    """(id, classes) for every distinct post, without its tokens; ``how`` as in ``label_parts``."""
    return post_classes(*label_parts(spark, base, **how))


def post_class_rows(spark: SparkSession, base: str, carry: Sequence[str] = (), **how) -> DataFrame:
    """(id, carry..., class): one row per post and label ('none' when unmatched)."""
    return labelled(spark, base, carry, **how).select("id", *carry, F.explode("classes").alias("class"))
