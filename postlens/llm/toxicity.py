"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

The lexicon holds words with a weight, the log-odds of their documents' labels. For
training, each half of the documents is described by the lexicon of the other half.
The trees are fitted on most of them, an isotonic calibration on the rest. So no step
judges itself on what it has learned; scoring uses the lexicon of both halves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, table_path

#: Labelled documents used for training at most, chosen by a hash of their text.
MAX_TRAINING_DOCS = 40_000
#: Lexicon: words of so many toxic training documents, and so many words at most.
LEAST_DOCS, MAX_WORDS = 3, 5_000
REJECT = 0.7
#: Tasks among which the training documents are dealt out.
TRAINING_PARTS = 12

#: Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself ur du dich dir dein deine euch ihr tu toi te ton ta vous votre tú ti usted ustedes vos".split()
)
#: Characters that stand for letters in disguised words.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_]+(?:[0-9@$!*._-]+[^\W\d_]+)+")
_NEAR = 5
#: Texts taken apart at once by a task.
_TEXTS = 256
FEATURES = (
    "log_words", "lexicon_density", "strong_density", "heaviest", "distinct_hits", "near_second_person",
    "capitals", "punctuation", "exclamations", "digits", "disguised", "disguised_hits",
)


def words_of(text: str) -> list[str]:
    """Lower-case letter runs, and disguised words with their letters restored."""
    low = text.lower()
    return _WORD.findall(low) + [restored(w) for w in _DISGUISED.findall(low)]


def restored(word: str) -> str:
    return "".join(_WORD.findall(word.translate(LOOKALIKES)))


def features(text: str, lexicon: dict[str, float]) -> list[float]:
    """The values of FEATURES for a text."""
    low = text.lower()
    words = _WORD.findall(low)
    n, length = max(1, len(words)), max(1, len(text))
    hits = [w for w in words if w in lexicon]
    weights = [lexicon[w] for w in hits]
    near = 0
    if hits:
        at = np.array([i for i, w in enumerate(words) if w in lexicon])
        persons = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON])
        if len(persons):
            after = np.searchsorted(persons, at - _NEAR)
            near = int((persons[np.minimum(after, len(persons) - 1)] - at <= _NEAR)[after < len(persons)].sum())
    disguised = _DISGUISED.findall(low)
    uncovered = [lexicon[w] for w in map(restored, disguised) if w in lexicon]
    top = max(weights + uncovered, default=0.0)
    letters = sum(map(len, words))
    return [
        log(len(words) + 1), sum(weights) / n, sum(w > 2 for w in weights) / n, top, log(len(set(hits)) + 1), near / n,
        sum(map(str.isupper, text)) / length if text != low else 0.0, (length - letters - text.count(" ")) / length,
        text.count("!") / n, sum(map(text.count, "0123456789")) / length, len(disguised) / n, sum(uncovered) / n,
    ]


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that a task holds the words of few texts at once."""
    for batch in batches:
        for i in range(0, batch.num_rows, _TEXTS):
            yield batch.slice(i, _TEXTS)


def with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``docs`` with its text replaced by the columns FEATURES."""
    shipped = docs.sparkSession.sparkContext.broadcast(lexicon)
    others = docs.drop("text").schema

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            values = np.array([features(t or "", shipped.value) for t in texts], dtype=float).reshape(-1, len(FEATURES))
            own = [batch.column(batch.schema.get_field_index(c)) for c in others.names]
            yield pa.RecordBatch.from_arrays(own + [pa.array(v) for v in values.T], names=[*others.names, *FEATURES])

    kind = [f"`{f.name}` {f.dataType.simpleString()}" for f in others] + [f"{c} double" for c in FEATURES]
    return docs.mapInArrow(describe, ", ".join(kind))


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Weights of the words that mark toxic texts in ``labelled`` (text, toxic)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            words = [sorted(set(words_of(t or ""))) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.list_(pa.string())), batch.column(1)], names=["words", "toxic"])

    sizes = dict(labelled.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = (
        labelled.select("text", F.col("toxic").cast("int")).mapInArrow(split, "words array<string>, toxic int")
        .select(F.explode("words").alias("word"), "toxic")
        .groupBy("word")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    )
    weight = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (clean + 1))
    found = (
        counts.filter(F.col("bad") >= LEAST_DOCS)
        .select("word", weight.alias("weight"), (F.col("bad") * weight).alias("rank"))
        .filter("weight > 1")
        .orderBy(F.desc("rank"), "word")
        .limit(MAX_WORDS)
    )
    return {r.word: r.weight for r in found.collect()}


class ToxicityModel(NamedTuple):
    """What training gives; without both labels there are no trees, only their share."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` without its text and with ``score`` from 0 to 1; rows with a null text are scored as empty ones."""
        if self.trees is None:
            return docs.drop("score", "text").withColumn("score", F.lit(self.share))
        own = [c for c in docs.columns if c not in ("text", "score")]
        renamed = docs.select("text", *(F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(own)))
        scored = self.calibration.transform(_margins(self.trees, with_features(renamed, self.lexicon)))
        # the calibration is level in places; the trees' own probability orders those
        score = 0.98 * F.col("calibrated") + 0.02 * F.col("chance")
        return scored.select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(own)), score.alias("score"))


def _margins(trees: GBTClassificationModel, described: DataFrame) -> DataFrame:
    scored = trees.transform(_assembled(described))
    return scored.withColumn("chance", vector_to_array("probability")[1])


def _assembled(described: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(described)


def train(labelled: DataFrame, max_docs: int = MAX_TRAINING_DOCS, seed: int = 7) -> ToxicityModel:
    """Learn from ``labelled`` (text, toxic 0 or 1); at most ``max_docs`` rows are used."""
    known = labelled.filter("toxic in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
    known = materialize(known.orderBy(F.xxhash64(F.lit(seed), "text"), "toxic").limit(max_docs).repartition(TRAINING_PARTS))
    part = F.pmod(F.xxhash64(F.lit(seed + 1), "text"), F.lit(20))
    known = known.withColumn("part", part)
    halves = [known.filter(F.col("part") % 2 == k) for k in (0, 1)]
    described = materialize(
        with_features(halves[0], learn_lexicon(halves[1])).unionAll(with_features(halves[1], learn_lexicon(halves[0])))
    )
    lexicon = learn_lexicon(known)
    grown, held = described.filter("part < 14").coalesce(2), described.filter("part >= 14")
    counts = [sum(n for _, n in rows) and dict(rows) for rows in (x.groupBy("toxic").count().collect() for x in (grown, held))]
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    if not all(isinstance(c, dict) and len(c) == 2 for c in counts):
        return ToxicityModel(lexicon, None, None, share)
    trees = GBTClassifier(
        labelCol="toxic", maxIter=25, maxDepth=3, stepSize=0.2, subsamplingRate=0.8, minInstancesPerNode=5, seed=seed
    ).fit(_assembled(grown.withColumn("toxic", F.col("toxic").cast("double"))))
    calibration = IsotonicRegression(featuresCol="chance", labelCol="toxic", predictionCol="calibrated").fit(
        _margins(trees, held).withColumn("toxic", F.col("toxic").cast("double")).coalesce(1)
    )
    return ToxicityModel(lexicon, trees, calibration, share)


def held_out() -> F.Column:
    """The third of all doc_ids whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def model_for(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the documents of ``docs`` that ``labels`` (doc_id, toxic) marks, without the held-out ones.

    A doc_id with several labels counts as toxic if one of them says so.
    """
    marked = labels.filter(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("doc_id")).limit(MAX_TRAINING_DOCS)
    return train(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """A calibrated toxicity score for every document of ``documents``."""
    docs = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text")
    scored = model_for(docs, spark.read.parquet(table_path(base, "labels"))).score(docs)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT).cast("int").alias("predicted"))
