"""Text column expressions: folding, tokenising, noise filtering, n-grams, similarity.

Everything here is a native Spark expression (higher-order array functions,
``translate``, ``regexp_replace``), so the token chain stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fold_table() -> tuple[str, str]:
    """Single-character fold map, derived by rule from Unicode decompositions.

    Every Latin code point from U+00C0 to U+024F and U+1E00 to U+1EFF whose
    canonical decomposition starts with an ASCII letter maps to that letter
    (é -> e, ñ -> n, ş -> s ...). The result only needs to cover lower-case
    letters because folding lower-cases first.
    """
    src, dst = [], []
    ranges = list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00))
    for cp in ranges:
        ch = chr(cp)
        if ch != ch.lower():
            continue
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base.lower())
    # Letters with a stroke or bar have no decomposition; their base letters:
    for ch, base in zip("øłđħıŧƀƚɨʉ", "oldhitbliu"):
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


FOLD_SRC, FOLD_DST = _fold_table()

# Letters that fold to two ASCII letters.
FOLD_MULTI = {"ß": "ss", "æ": "ae", "œ": "oe"}

# Java's \s: blank, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def fold(c: Column) -> Column:
    """Lower-case, strip diacritics from Latin letters, drop any other non-ASCII character."""
    low = F.lower(c)
    out = F.translate(low, FOLD_SRC, FOLD_DST)
    for k, v in FOLD_MULTI.items():
        out = F.regexp_replace(out, k, v)
    # Most texts are ASCII alone and need one look in place of five passes.
    return F.when(low.rlike("[^\\x00-\\x7F]"), F.regexp_replace(out, "[^\\x00-\\x7F]", "")).otherwise(low)


def split_tokens(c: Column) -> Column:
    """Split at every single whitespace character like ML's Tokenizer on folded text.

    Empty tokens between or before separators are kept, trailing empty tokens are
    dropped; '' gives [''], an all-blank string gives [], null gives [].
    """
    trimmed = F.regexp_replace(c, WHITESPACE + "+$", "")
    return (
        F.when(c.isNull(), F.array().cast("array<string>"))
        .when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WHITESPACE, -1))
    )


def strip_non_word(c: Column) -> Column:
    """Delete every character other than an ASCII letter, digit or underscore."""
    return F.regexp_replace(c, "[^A-Za-z0-9_]", "")


def noise_filter(tokens: Column, min_length: int = 3) -> Column:
    """Drop @mentions and links, strip punctuation, keep tokens of at least ``min_length``."""
    kept = F.filter(tokens, lambda t: ~(t.startswith("@") | t.startswith("http")))
    stripped = F.transform(kept, strip_non_word)
    return F.filter(stripped, lambda t: F.length(t) >= min_length)


#: ASCII characters that are neither whitespace nor a letter, digit or '_'.
_PUNCTUATION = "".join(c for c in map(chr, range(128)) if not (c.isalnum() or c in "_ \t\n\x0b\f\r"))


def noise_filtered_tokens(folded: Column, min_length: int = 3) -> Column:
    """``noise_filter(split_tokens(folded))`` without a lambda for every step.

    Mentions and links are cut out of the text whole, other characters than ASCII
    letters, digits, '_' and whitespace are deleted, and the rest is split at
    blanks. Each step names the one before once, so Spark evaluates it once a row.
    Empty tokens are dropped whatever ``min_length`` is.
    """
    no_links = F.regexp_replace(folded, f"(^|{WHITESPACE})(@|http)[^ \\t\\n\\x0B\\f\\r]*", "$1")
    ascii_only = F.regexp_replace(no_links, "[^\\x00-\\x7F]+", "")
    # Whitespace becomes blanks; characters without a counterpart are deleted.
    words = F.translate(ascii_only, "\t\n\x0b\f\r" + _PUNCTUATION, " " * 5)
    kept = F.filter(F.split(words, " "), lambda t: F.length(t) >= max(min_length, 1))
    return F.coalesce(kept, F.array().cast("array<string>"))


def word_runs(c: Column) -> Column:
    """Maximal runs of ASCII letters, digits and '_' (the search analysers' word split)."""
    parts = F.split(F.coalesce(c, F.lit("")), "[^A-Za-z0-9_]+", -1)
    return F.filter(parts, lambda t: t != "")


def ngrams(tokens: Column, n: int) -> Column:
    """All runs of ``n`` consecutive tokens joined by one blank, in order ([] when too short)."""
    size = F.size(tokens)
    if n == 2:  # neighbours side by side, without a slice for each pair
        pairs = F.zip_with(F.slice(tokens, 1, size - 1), F.slice(tokens, 2, size - 1), lambda a, b: F.concat_ws(" ", a, b))
    else:
        pairs = F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice(tokens, i, n), " "))
    return F.when(size < n, F.array().cast("array<string>")).otherwise(pairs)


def shingles(tokens: Column, max_n: int = 2, min_n: int = 1) -> Column:
    """Tokens, then all 2-grams, ..., then all ``max_n``-grams (``min_n`` > 1 drops the shorter ones)."""
    parts = [tokens] if min_n <= 1 else []
    parts += [ngrams(tokens, n) for n in range(max(2, min_n), max_n + 1)]
    if not parts:
        return F.array().cast("array<string>")
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def shingles_by_start(tokens: Column, min_n: int = 2, max_n: int = 6) -> Column:
    """Runs of ``min_n``..``max_n`` tokens ordered by start position, then by length."""
    size = F.size(tokens)
    per_start = F.transform(
        F.sequence(F.lit(1), F.greatest(size, F.lit(1))),
        lambda i: F.transform(
            F.filter(
                F.sequence(F.lit(min_n), F.lit(max_n)),
                lambda n: i + n - 1 <= size,
            ),
            lambda n: F.array_join(F.slice(tokens, i, n), " "),
        ),
    )
    return F.when(size < min_n, F.array().cast("array<string>")).otherwise(F.flatten(per_start))


def char_ngrams(word: Column, min_n: int = 4, max_n: int = 20) -> Column:
    """All substrings of ``min_n``..``max_n`` consecutive characters of one word."""
    length = F.length(word)
    grams = F.flatten(
        F.transform(
            F.sequence(F.lit(min_n), F.greatest(F.least(length, F.lit(max_n)), F.lit(min_n))),
            lambda n: F.transform(
                F.sequence(F.lit(1), F.greatest(length - n + 1, F.lit(1))),
                lambda i: F.substring(word, i, n),
            ),
        )
    )
    return F.when(length < min_n, F.array().cast("array<string>")).otherwise(grams)


def words_char_ngrams(words: Column, min_n: int = 4, max_n: int = 20) -> Column:
    """Sorted distinct character n-grams of every word in ``words``."""
    return F.array_sort(
        F.array_distinct(F.flatten(F.transform(words, lambda w: char_ngrams(w, min_n, max_n))))
    )


def positional_similarity(a: Column, b: Column) -> Column:
    """Share of positions holding the same character, over the longer length.

    Both strings are compared position by position up to the shorter length;
    the count of equal characters is divided by the larger length.
    """
    la, lb = F.length(a), F.length(b)
    equal = F.size(
        F.filter(
            F.sequence(F.lit(1), F.greatest(F.least(la, lb), F.lit(1))),
            lambda i: (i <= F.least(la, lb)) & (F.substring(a, i, 1) == F.substring(b, i, 1)),
        )
    )
    return F.when(F.greatest(la, lb) == 0, F.lit(1.0)).otherwise(
        equal.cast("double") / F.greatest(la, lb).cast("double")
    )
