"""Every stage of the corpus pipeline on odd rows, and the whole of it."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from postlens.session import fresh_path

KIND = "doc_id long, text string, lang string, source string, n_chars int, score double, size string, secret_spans int, root int"
WORDS = " ".join(f"word{i}" for i in range(30))
OTHER = " ".join(f"other{i}" for i in range(30))
#: Made-up credentials.
SECRET = f"{OTHER} password=hunter2hunter2 and more"


@pytest.fixture
def docs(spark):
    rest = ("en", "a", 5, 0.5, "s", 1, 2)
    rows = [
        (1, WORDS), (2, WORDS + " end"), (3, WORDS), (3, SECRET), (3, SECRET), (4, None), (5, ""), (None, None), (None, OTHER * 2), (6, "one"),
    ]
    return spark.createDataFrame([(*r, *rest) for r in rows], KIND)


@pytest.fixture
def folder(spark, small):
    """A folder whose labels have no toxic document."""
    path = fresh_path(spark, "labels")
    spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def texts(df):
    return sorted((r.doc_id or 0, r.text or "") for r in df.collect())


def test_toxicity_without_both_labels_keeps_all(spark, docs, folder):
    out = pipeline.without_toxic(spark, docs, folder)
    assert out.columns == docs.columns and texts(out) == texts(docs)


def test_toxicity_keeps_other_columns(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(base, "documents.parquet")).withColumn("score", F.lit("own"))
    out = pipeline.without_toxic(spark, docs, base)
    assert out.columns == docs.columns
    kept = out.collect()
    assert 0 < len(kept) < docs.count() and {r.score for r in kept} == {"own"}
    # So few labels teach little: most toxic documents go, and nearly all others stay.
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(os.path.join(base, "labels.parquet")).collect()}
    left = [labels[r.doc_id] for r in kept if r.doc_id in labels]
    assert left.count(1) < 0.5 * sum(labels.values()) and left.count(0) > 0.95 * list(labels.values()).count(0)


def test_copies_go_by_id_and_text(spark, docs, folder):
    out = pipeline.one_of_each(spark, docs, folder)
    assert out.columns == docs.columns
    assert texts(out) == sorted([(0, ""), (0, OTHER * 2), (1, WORDS), (3, SECRET), (4, ""), (5, ""), (6, "one")])


def test_secrets_are_blacked_out(spark, docs, folder):
    out = pipeline.without_secrets(spark, docs, folder)
    assert out.schema.names == docs.schema.names and out.count() == docs.count()
    assert not any("hunter2" in (r.text or "") for r in out.collect())
    assert {(r.secret_spans, r.n_chars) for r in out.collect() if r.doc_id == 1} == {(1, 5)}


def test_mix_keeps_columns(spark, docs, folder):
    out = pipeline.mixed(spark, docs, folder)
    assert out.columns == docs.columns and {r.size for r in out.collect()} == {"s"}
    assert texts(out) == texts(docs)  # the only source keeps its size


def test_all_texts_are_packed(spark, docs, folder):
    out = pipeline.packed(spark, docs, folder)
    assert out.groupBy("doc_id").count().count() == docs.select("doc_id").distinct().count()


def test_empty_tables(spark, docs, folder):
    none = docs.limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_whole_pipeline(spark, small):
    pieces = pipeline.run(spark, small).collect()
    documents = {r.doc_id for r in spark.read.parquet(os.path.join(small, "documents.parquet")).collect()}
    assert pieces and {r.doc_id for r in pieces} <= documents
