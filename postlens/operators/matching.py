"""Dictionary matching: exact and approximate term hits, per-post labels.

Plan (no cross product of tokens and terms):

1. ``vocabulary``: distinct tokens of all posts (map-side partial distinct, one shuffle).
2. ``similar_pairs``: approximate matches found by a lossless blocking equi-join.
   For a pair of strings whose longer length is L, at most L - need(L) positions may
   differ, need(L) being the fewest equal positions that reach the threshold. A token
   of length n is cut into n - need(n) + 1 parts, one more than may differ within it,
   so one part must be equal in both strings (pigeonhole). A token has one key for
   each of its parts, a term those of every token length it can match; term keys are
   broadcast and token keys stream past them. Candidates are compared by their packed
   letters first, and the few left by the exact similarity.
3. ``term_hits``: token -> (class, term, exact?, partial?) for the vocabulary,
   materialised in the checkpoint folder and broadcast behind a size check.
4. Posts explode their tokens, look the hits up (map-side), and aggregate per
   post. Posts come in hash-partitioned by id, so that aggregate adds no shuffle.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.text import positional_similarity
from ..session import DEFAULT_BROADCAST_MAX_ROWS, bounded_broadcast, materialize

DEFAULT_THRESHOLD = 0.75
# A token takes part in approximate matching only when it is longer than this.
DEFAULT_MIN_TOKEN_LENGTH = 4
_EPS = 1e-9
# Characters packed into one number, 5 bits each, and the numbers kept of a string.
_PACKED, _NUMBERS = 12, 3

# Ship the packing to Python workers by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _need(L: Column, t: float) -> Column:
    """Fewest equal positions out of L that reach similarity t."""
    return F.ceil(L * F.lit(t) - F.lit(_EPS)).cast("int")


def _spare(L: Column, t: float) -> Column:
    """Most positions out of L that may differ."""
    return L - _need(L, t)


def _parts(n: Column, t: float, within: Column) -> Column:
    """Parts of a token of length ``n``, one more than may differ, kept when they end by ``within``."""
    parts = _spare(n, t) + 1

    def start(j: Column) -> Column:
        return F.floor(j * n / parts).cast("int")

    return F.transform(
        F.filter(F.sequence(F.lit(0), parts - 1), lambda j: start(j + 1) <= within),
        lambda j: F.struct(
            n.alias("L"), j.alias("part"), (start(j) + 1).alias("start"), (start(j + 1) - start(j)).alias("len")
        ),
    )


def _term_parts(m: Column, t: float) -> Column:
    """Parts, within a term of length ``m``, of tokens of every length that can match it."""
    lengths = F.sequence(F.greatest(_need(m, t), F.lit(1)), (F.floor(m / F.lit(t)) + 1).cast("int"))
    reached = F.filter(lengths, lambda n: _need(F.greatest(n, m), t) <= F.least(n, m))
    return F.flatten(F.transform(reached, lambda n: _parts(n, t, m)))


@F.pandas_udf(StructType([StructField(f"n{i}", LongType()) for i in range(_NUMBERS)]))
def _packed_letters(texts: pd.Series) -> pd.DataFrame:
    """The lowest 5 bits of each of the first characters, which tell letters apart."""
    codes = texts.to_numpy(object).astype(f"U{_PACKED * _NUMBERS}").view(np.uint32).astype(np.int64) & 31
    shifted = codes.reshape(len(texts), _NUMBERS, _PACKED) << 5 * np.arange(_PACKED)
    return pd.DataFrame(shifted.sum(axis=2), columns=[f"n{i}" for i in range(_NUMBERS)])


def _surely_different(a: str, b: str) -> Column:
    """Positions at which the packed letters in columns ``a`` and ``b`` differ: never more than the strings do."""
    lowest = F.lit(sum(1 << 5 * i for i in range(_PACKED)))

    def count(i: int) -> Column:
        x = F.col(f"{a}.n{i}").bitwiseXOR(F.col(f"{b}.n{i}"))
        any_bit = reduce(Column.bitwiseOR, [F.shiftrightunsigned(x, bit) for bit in range(1, 5)], x)
        return F.bit_count(any_bit.bitwiseAND(lowest))

    return reduce(Column.__add__, map(count, range(_NUMBERS)))


def blocking_keys(strings: DataFrame, col: str, t: float = DEFAULT_THRESHOLD, index: bool = False) -> DataFrame:
    """(``col``, ``col``_spare, ``col``_letters, key): rows of ``strings`` times their blocking keys.

    The parts depend only on the string length, so they are computed once
    per distinct length (a table bounded by the longest string) and joined back;
    the per-row work is a plain ``substring``. ``index=True`` builds the keys of
    the small side (dictionary terms), which enumerates token lengths.
    """
    n = F.col("_n")
    lengths = strings.select(F.length(col).alias("_n")).distinct()
    parts = lengths.select(n, F.explode(_term_parts(n, t) if index else _parts(n, t, n)).alias("p")).select("_n", "p.*")
    rows = strings.select(
        col, F.length(col).alias("_n"), _packed_letters(F.col(col)).alias(f"{col}_letters")
    ).withColumn(f"{col}_spare", _spare(n, t))
    # One number stands for a key; pairs that meet by a collision are compared like all others.
    key = F.xxhash64("L", "part", F.col(col).substr(F.col("start"), F.col("len")))
    return rows.join(bounded_broadcast(parts), "_n").select(col, f"{col}_spare", f"{col}_letters", key.alias("key"))


def vocabulary(tokens_df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Distinct tokens over all rows."""
    return tokens_df.select(F.explode(tokens_col).alias("token")).distinct()


def similar_pairs(
    tokens: DataFrame,
    terms: DataFrame,
    t: float = DEFAULT_THRESHOLD,
    min_token_length: int = DEFAULT_MIN_TOKEN_LENGTH,
    max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """(token, class, term, similarity) for distinct tokens longer than ``min_token_length``.

    ``tokens`` has a distinct ``token`` column, ``terms`` has ``class`` and ``term``.
    """
    token_keys = blocking_keys(tokens.where(F.length("token") > min_token_length), "token", t)
    # A term of several classes is compared once.
    term_keys = blocking_keys(terms.select("term").where("term is not null").distinct(), "term", t, index=True)
    spare = F.greatest("token_spare", "term_spare")
    # Strings that differ at d positions are at most d edits apart. Packed letters rule out nearly
    # all candidates, the bounded edit distance most others, before positions are compared one by
    # one. Nested conditions keep that order; separate filters would not.
    close = F.call_function("levenshtein", F.col("token"), F.col("term"), spare) >= 0
    sim = F.when(close, positional_similarity(F.col("token"), F.col("term")))
    sim = F.when(_surely_different("token_letters", "term_letters") <= spare, sim)
    cand = token_keys.join(bounded_broadcast(term_keys, max_broadcast_rows), "key")
    pairs = (
        cand.select("token", "term", sim.alias("similarity"))
        .where(F.col("similarity") >= F.lit(t))
        .dropDuplicates(["token", "term"])
    )
    classes = bounded_broadcast(terms.select("class", "term").distinct(), max_broadcast_rows)
    return pairs.join(classes, "term").select("token", "class", "term", "similarity")


def term_hits(
    vocab: DataFrame,
    terms: DataFrame,
    t: float = DEFAULT_THRESHOLD,
    min_token_length: int = DEFAULT_MIN_TOKEN_LENGTH,
    max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """token -> (class, term, exact, partial) over a distinct vocabulary; materialised.

    exact: the token equals the term. partial: the token is longer than
    ``min_token_length`` and its similarity with the term reaches ``t``.
    """
    # Both inputs feed the exact join, the approximate join and their size checks:
    # write each once instead of recomputing the token chain and the dictionary
    # expansion (a scan of the whole edge list) behind them several times.
    terms = materialize(terms.select("class", "term").distinct())
    vocab = materialize(vocab.select("token"))
    small_terms = bounded_broadcast(terms, max_broadcast_rows)
    exact = vocab.join(small_terms, vocab["token"] == small_terms["term"]).select(
        "token", "class", "term", F.lit(True).alias("exact"), F.lit(False).alias("partial")
    )
    partial = similar_pairs(vocab, terms, t, min_token_length, max_broadcast_rows).select(
        "token", "class", "term", F.lit(False).alias("exact"), F.lit(True).alias("partial")
    )
    hits = exact.unionByName(partial).groupBy("token", "class", "term").agg(
        F.max("exact").alias("exact"), F.max("partial").alias("partial")
    )
    return materialize(hits)


def _hit_rows(tokens_df: DataFrame, hits: DataFrame, tokens_col: str, max_broadcast_rows: int) -> DataFrame:
    ex = tokens_df.select("id", F.explode(tokens_col).alias("token"))
    small = bounded_broadcast(hits, max_broadcast_rows)
    return ex.join(small, "token")


def post_classes(
    tokens_df: DataFrame,
    hits: DataFrame,
    tokens_col: str = "tokens",
    max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """(id, classes): sorted distinct classes with any exact or partial hit, else ['none'].

    ``tokens_df`` has one row per id. A matched null class stays a null element
    (sorted last).
    """
    # A token brings all its classes in one row.
    named = hits.groupBy("token").agg(F.sort_array(F.collect_set(F.struct(F.col("class").alias("c")))).alias("hit"))
    # Only tokens with a hit go on to the aggregation, beside one row that keeps a post without any.
    found = _hit_rows(tokens_df, named, tokens_col, max_broadcast_rows).select("id", "hit")
    rows = found.unionByName(tokens_df.select("id", F.lit(None).cast("array<struct<c:string>>").alias("hit")))
    classes = F.array_sort(F.array_distinct(F.flatten(F.collect_set("hit"))["c"]))
    return rows.groupBy("id").agg(classes.alias("classes")).select(
        "id",
        F.when(F.size("classes") == 0, F.array(F.lit("none"))).otherwise(F.col("classes")).alias("classes"),
    )


def match_details(
    tokens_df: DataFrame,
    hits: DataFrame,
    tokens_col: str = "tokens",
    max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Per (id, class) with any hit: exact terms (set), partial terms (bag per occurrence), merged.

    Columns: id, class, exact_terms, exact_num, partial_terms, partial_num, matches, matches_num.
    """
    # A token brings all its terms of a class in one row, so rows grow with the tokens and not with similar terms.
    named = hits.groupBy("token", "class").agg(
        F.max(F.when(F.col("exact"), F.col("term"))).alias("own"),  # an exact term is the token itself
        F.collect_list(F.when(F.col("partial"), F.col("term"))).alias("near"),
    )
    rows = _hit_rows(tokens_df, materialize(named), tokens_col, max_broadcast_rows)
    agg = rows.groupBy("id", "class").agg(
        F.sort_array(F.collect_set("own")).alias("exact_terms"),
        F.sort_array(F.flatten(F.collect_list("near"))).alias("partial_terms"),
    )
    merged = F.sort_array(F.array_union("exact_terms", "partial_terms"))
    return agg.select(
        "id",
        "class",
        "exact_terms",
        F.size("exact_terms").alias("exact_num"),
        "partial_terms",
        F.size("partial_terms").alias("partial_num"),
        merged.alias("matches"),
        F.size(merged).alias("matches_num"),
    )
