"""Languages of texts, by error-correcting output codes over character n-grams.

Each language has a codeword of +1 and -1. A binary classifier for each place of the
code tells the languages that have +1 there from the others, by the n-grams of a text.
The text's language is the one whose codeword costs the smallest loss against all
answers, each answer counting by how sure it is. So a few wrong answers are outvoted, and
a text that lies between two codewords is flagged as ambiguous.

The classifiers are learned from a bounded number of labelled texts per language. What
they keep is a count of each hashed n-gram per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path

UNKNOWN = "und"
#: Bits of an n-gram's hash, and the lengths of the n-grams in UTF-8 bytes.
HASH_BITS, LENGTHS = 16, (2, 3, 4)
#: Up to so many languages the code has every way to part them; beyond, a random code.
EXHAUSTIVE = 6
#: Labelled texts learned from per language, about at most, chosen by a hash of their doc_id.
MAX_TEXTS = 50_000
#: Tasks that count the n-grams of those texts.
COUNTING_PARTS = 24
#: A text is ambiguous if its language has a lower probability.
SURE = 0.8
_MULTIPLIER = 0x9E3779B1
_BUCKETS = 1 << HASH_BITS

#: A byte's value in n-grams: ASCII characters other than letters count as blanks.
_VALUES = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)

PREDICTIONS = "doc_id long, lang_pred string, score double, ambiguous boolean"


def ngrams(text: str) -> np.ndarray:
    """Hashes of a text's n-grams, with letters in lower case and other ASCII characters as single blanks."""
    chars = _VALUES[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    kept = np.ones(len(chars), bool)
    kept[1:] = (chars[1:] != 32) | (chars[:-1] != 32)
    chars = chars[kept]
    out, code = [], chars
    for n in range(2, max(LENGTHS) + 1):
        code = code[:-1] << np.uint32(8) | chars[n - 1 :]
        if n in LENGTHS:
            salt = np.uint32(n * _MULTIPLIER % (1 << 32))
            out.append((code * np.uint32(_MULTIPLIER) + salt) >> np.uint32(32 - HASH_BITS))
    return np.concatenate(out)


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` languages, as different from each other as can be had."""
    if n <= EXHAUSTIVE:
        columns = [(1, *rest) for rest in product((1, -1), repeat=max(0, n - 1)) if -1 in rest]
        return np.array(columns, np.float64).reshape(-1, n).T
    rng = np.random.default_rng(seed)
    tries = rng.choice([-1.0, 1.0], size=(50, n, 10 * int(np.ceil(np.log2(n)))))
    code = max(tries, key=distance)
    return code[:, abs(code.sum(axis=0)) < n]


def distance(code: np.ndarray) -> int:
    """In how many places the two most similar codewords differ."""
    differ = (code.shape[1] - code @ code.T) / 2
    return int(differ[~np.eye(len(code), dtype=bool)].min(initial=code.shape[1]))


class LanguageModel(NamedTuple):
    """Languages, their codewords, and each n-gram's evidence for +1 at each place of the code."""

    languages: list[str]
    code: np.ndarray
    evidence: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, probability, ambiguous); a text without letters has an unknown language."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        found = ngrams(text)
        # neighbouring n-grams say much the same, so certainty grows with the root of their number
        answers = self.evidence[found].sum(axis=0, dtype=np.float64) / np.sqrt(len(found))
        losses = np.logaddexp(0, -self.code * answers).sum(axis=1) / distance(self.code)
        chances = np.exp(losses.min() - losses)
        best = int(losses.argmin())
        score = float(chances[best] / chances.sum())
        return self.languages[best], score, score < SURE


def count_ngrams(labelled: DataFrame) -> dict[str, np.ndarray]:
    """How often each n-gram occurs in the texts of each language of ``labelled`` (text, lang)."""

    def row(counts: dict[str, np.ndarray]) -> pa.RecordBatch:
        columns = [pa.array(counts, pa.string()), pa.array([c.tobytes() for c in counts.values()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if lang not in counts:
                    counts[lang] = np.zeros(_BUCKETS, np.int64)
                np.add.at(counts[lang], ngrams(text), 1)
        yield row(counts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[lang] = total.get(lang, 0) + np.frombuffer(counts, np.int64)
        yield row(total)

    kind = "lang string, counts binary"
    rows = labelled.select("text", "lang").mapInArrow(count, kind).repartition("lang").mapInArrow(add, kind).collect()
    return {lang: np.frombuffer(counts, np.int64) for lang, counts in rows}


def sample_texts(labelled: DataFrame, max_texts: int) -> DataFrame:
    """About ``max_texts`` rows of ``labelled`` (doc_id, text, lang) for each language, or all where there are fewer."""
    known = labelled.filter("text is not null and lang is not null").select("doc_id", "text", F.col("lang").cast("string"))
    sizes = known.groupBy("lang").count().filter(F.col("count") > max_texts).collect()
    share = F.lit(1.0)
    for lang, n in sizes:
        share = F.when(F.col("lang") == lang, F.lit(max_texts / n)).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return known.filter(drawn < share)


def learn_languages(labelled: DataFrame, max_texts: int = MAX_TEXTS) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang).

    Rows with a null text or language teach nothing; without any others the model knows
    no language. Counts are held for each language, half a megabyte each.
    """
    counts = count_ngrams(sample_texts(labelled, max_texts).repartition(COUNTING_PARTS, "doc_id"))
    languages = sorted(lang for lang, c in counts.items() if c.any())
    if not languages:
        return LanguageModel([], np.empty((0, 0)), np.empty((_BUCKETS, 0), np.float32))
    shares = np.array([(counts[lang] + 0.5) / (counts[lang].sum() + 0.5 * _BUCKETS) for lang in languages])
    code = codewords(len(languages))
    plus, minus = (np.maximum(side, 0).T @ shares / np.maximum(side, 0).sum(axis=0)[:, None] for side in (code, -code))
    return LanguageModel(languages, code, np.log(plus / minus).T.astype(np.float32, order="C"))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (its probability) and ambiguous for each row of ``docs`` (doc_id, text).

    A text that is null or has no letter is of language ``und``, with score 0. Repeated
    rows fare alike, null doc_ids stay, other columns are ignored, and an empty table
    gives no rows. Whole texts are read; nothing is shuffled.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shipped.value.predict(t) for t in batch.column(1).to_pylist()]
            kinds = pa.string(), pa.float64(), pa.bool_()
            columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(predict, PREDICTIONS)


def held_out() -> F.Column:
    """The quarter of all doc_ids whose languages are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document of ``documents``, learned from those that are not held out."""
    docs = spark.read.parquet(table_path(base, "documents"))
    model = learn_languages(docs.filter(~held_out()))
    return predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
