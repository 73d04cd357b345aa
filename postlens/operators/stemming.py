"""Per-language stemming of token arrays and of a token vocabulary.

Stemming is a pure function of (language, word), so it is applied where the
tokens already are: an Arrow-batched pandas UDF over each row's token array,
with a memo per batch so a word repeated across a batch is stemmed once. This
is a narrow step: posts are neither exploded nor shuffled to stem them, and a
word that occurs in a third of all posts costs nothing extra.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ..functions import stem as _stem_rules
from ..functions.stem import STEMMERS, stem_word

# Ship the UDFs and the stemming rules to Python workers by value, so executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(_stem_rules)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(ArrayType(StringType()))
def _stem_arrays(tokens: pd.Series, language: pd.Series) -> pd.Series:
    memo: dict[tuple[str | None, str], str | None] = {}

    def one(lang: str | None, word: str | None) -> str | None:
        if word is None:
            return None
        key = (lang, word)
        out = memo.get(key)
        if out is None:
            out = memo[key] = stem_word(lang, word)
        return out

    out = []
    for toks, lang in zip(tokens, language):
        if toks is None:
            out.append(None)
            continue
        lang = lang if isinstance(lang, str) else None
        if lang not in STEMMERS:
            out.append(list(toks))
        else:
            out.append([one(lang, t) for t in toks])
    return pd.Series(out)


@F.pandas_udf(StringType())
def _stem_words(words: pd.Series, language: pd.Series) -> pd.Series:
    return pd.Series(
        [stem_word(lang if isinstance(lang, str) else None, w) for w, lang in zip(words, language)]
    )


def stem_tokens(tokens: Column, language: Column) -> Column:
    """Each token stemmed with the rules of ``language`` (en, nl, id/in/ms); others unchanged."""
    return _stem_arrays(tokens, language)


def stem_column(word: Column, language: Column) -> Column:
    """One word stemmed with the rules of ``language``."""
    return _stem_words(word, language)


def stemmed_vocabulary(vocabulary: DataFrame, token_col: str = "token", language_col: str = "language") -> DataFrame:
    """Add ``stem`` to a (language, token, ...) vocabulary; each row is stemmed once."""
    return vocabulary.withColumn("stem", stem_column(F.col(token_col), F.col(language_col)))
