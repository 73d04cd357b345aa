"""Token-chain operators over posts and dictionary terms.

The chain is: fold -> split at whitespace -> noise filter -> stopword removal ->
shingles. Every step but stopword removal is a column expression. So is that for
posts, unless the stopword list is very long. Elsewhere it is relational: tokens are exploded with their position, joined to the
stopword table (broadcast behind a size check), and those without a match are
collected back in order, so a row of only stopwords stays with an empty list.
When the input is one row per post id and already hash-partitioned by id (as
``distinct_posts`` leaves it) the collect needs no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold, noise_filtered_tokens, shingles, split_tokens
from ..session import DEFAULT_BROADCAST_MAX_ROWS, bounded_broadcast


#: So many stopwords are looked up within each post's row; longer lists are joined.
MAX_LISTED_STOPWORDS = 5_000


def stopword_set(stopwords: DataFrame) -> DataFrame:
    """One row per cleaned stopword (trimmed, lower-cased, non-empty) with its sorted languages.

    Every language's list applies to every text, so the set is the union of all lists.
    """
    word = F.lower(F.trim(F.col("term")))
    return (
        stopwords.select(word.alias("word"), F.col("language"))
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(F.array_sort(F.collect_set("language")).alias("languages"))
    )


def remove_stopwords(
    df: DataFrame,
    key: str,
    tokens_col: str,
    words: DataFrame,
    out_col: str | None = None,
    carry: Sequence[str] = (),
    max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Drop tokens whose lower case is in ``words.word``; keep order and repeats of the rest.

    ``key`` must identify rows of ``df``. Returns ``key``, the ``carry`` columns and
    ``out_col`` (default ``tokens_col``). Rows without tokens, and rows whose tokens
    are all stopwords, come back with [].
    Empty tokens are never stopwords (the cleaned stopword set has no empty word).
    """
    out_col = out_col or tokens_col
    stop = bounded_broadcast(words.select(F.col("word").alias("_stop")).distinct(), max_broadcast_rows)
    exploded = df.select(key, *carry, F.posexplode_outer(tokens_col).alias("_pos", "_tok"))
    # A left join keeps the key of a row whose tokens are all stopwords.
    marked = exploded.join(stop, F.lower(F.col("_tok")) == F.col("_stop"), "left")
    kept = F.col("_tok").isNotNull() & F.col("_stop").isNull()
    pairs = F.collect_list(F.when(kept, F.struct("_pos", "_tok")))
    return marked.groupBy(key).agg(
        *[F.first(c).alias(c) for c in carry],
        F.transform(F.sort_array(pairs), lambda s: s["_tok"]).alias(out_col),
    )


def raw_tokens(text: Column) -> Column:
    """Folded text split at single whitespace characters."""
    return split_tokens(fold(text))


def clean_post_tokens(
    posts: DataFrame,
    words: DataFrame,
    carry: Sequence[str] = (),
    min_length: int = 3,
    text_col: str = "text",
) -> DataFrame:
    """Posts (one row per id) -> (id, carry..., tokens) after noise and stopword filters."""
    folded = posts.select("id", *carry, fold(F.col(text_col)).alias("_folded"))
    noisy = folded.select("id", *carry, noise_filtered_tokens(F.col("_folded"), min_length).alias("tokens"))
    few = words.select("word").where("word is not null").distinct().limit(MAX_LISTED_STOPWORDS + 1).collect()
    if len(few) > MAX_LISTED_STOPWORDS:
        return remove_stopwords(noisy, "id", "tokens", words, carry=carry)
    kept = F.filter("tokens", lambda t: ~F.lower(t).isin([r["word"] for r in few])) if few else F.col("tokens")
    return noisy.select("id", *carry, kept.alias("tokens"))


def with_shingles(df: DataFrame, tokens_col: str = "tokens", max_n: int = 2, out_col: str = "tokens") -> DataFrame:
    """Append 2..``max_n``-grams to the tokens so multi-word terms can match."""
    return df.withColumn(out_col, shingles(F.col(tokens_col), max_n))
