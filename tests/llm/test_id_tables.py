"""Token id files, packing and source mixing: exact round trips and totals."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlens.llm import simple8b
from postlens.llm.id_files import read_id_files, write_id_files
from postlens.llm.mixing import mix_sources, repeated, source_mix
from postlens.llm.packing import pack_documents
from postlens.llm.word_tokens import WordTokenizer, default_tokenizer_file

KIND = "doc_id long, text string, lang string, copies string"


@pytest.fixture(scope="module")
def docs(spark, small):
    rows = [(r.doc_id, r.text, r.lang, "x") for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    odd = ["", None, "  \n", "It's A.B!!! ½ ǅ İstanbul ß", "x" * 50_000, "word " * 30_000, "a b c <|endoftext|>"]
    return rows + [(10_000 + i, t, None, None) for i, t in enumerate(odd)]


@pytest.fixture(scope="module")
def ids(docs):
    t = Tokenizer.from_file(default_tokenizer_file())
    return {d: np.array(t.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes() for d, text, *_ in docs}


def test_simple8b_round_trip():
    rng = np.random.default_rng(0)
    for values in ([], [0], [2**64 - 1], [1] * 61, rng.integers(0, 50_000, 9999), 2 ** rng.integers(0, 64, 5000, dtype=np.uint64)):
        v = np.array(values, np.uint64)
        assert (simple8b.decode(*simple8b.encode(v), len(v)) == v).all()


def test_id_files(spark, docs, ids, tmp_path):
    table = spark.createDataFrame(docs, KIND).repartition(4)
    write_id_files(table, str(tmp_path / "ids"), default_tokenizer_file(), block_ids=5000)
    start = 0
    for row in read_id_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        assert (row.start, bytes(row.ids)) == (start, ids[row.doc_id])
        start += row.n_tokens
    write_id_files(table.limit(0), str(tmp_path / "none"), default_tokenizer_file())
    assert read_id_files(spark, str(tmp_path / "none")).count() == 0


def test_packing(spark, docs, ids):
    rows = pack_documents(spark.createDataFrame(docs, KIND).repartition(3), default_tokenizer_file()).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {d: b"".join(x for _, x in sorted(p)) for d, p in pieces.items()} == ids
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= 4096
        padding += 0 if end & (end - 1) == 0 else 4096 - end
    assert padding <= 0.01 * sum(len(x) // 4 for x in ids.values())


def test_source_mix(spark, small):
    rows = source_mix(spark, small).join(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "source"), "doc_id").collect()
    sources = sorted({r.source for r in rows})
    size = {s: sum(r["size"] for r in rows if r.source == s) for s in sources}
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    target, open_, left = {}, set(sources), sum(size.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 3 * size[s]}
        for s in full or open_:
            target[s] = 3 * size[s] if full else weight[s] * level
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    for s in sources:
        own = [r for r in rows if r.source == s]
        assert all(abs(r.target - target[s]) < 1e-6 * max(1, target[s]) and r.source_size == size[s] for r in own)
        assert all(r.taken <= 3 * r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - target[s]) <= max(r["size"] for r in own)


def test_mix_of_odd_rows(spark):
    kind = "doc_id long, text string, source string, size string"
    docs = spark.createDataFrame([(1, "a b", None, "x"), (1, "a b", None, "x"), (2, None, "s", None), (None, "c", "t", None)], kind)
    assert mix_sources(docs).count() == 4
    assert repeated(mix_sources(docs)).filter(F.col("text").isNull()).count() == 0
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_meets_targets_of_very_small_rates(spark):
    """One hot source beside a thousand small ones of equal weight: each small one is repeated, the hot one thinned a lot."""
    rows = [(i, "w " * 5, "hot") for i in range(30_000)] + [(30_000 + i, "w " * 5, f"s{i % 3}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for weights in ((1e-4, 1.0), (1.0, 1e-3, 2e-4)):
        mixed = mix_sources(docs, weights, max_repeats=100)
        got = mixed.groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
        assert all(abs(r.taken - r.target) <= 5 for r in got), got


def test_known_words_are_not_encoded_again(monkeypatch):
    with open(default_tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    plain = Tokenizer.from_str(definition)
    encoded = []
    learn = WordTokenizer._learn
    monkeypatch.setattr(WordTokenizer, "_learn", lambda self, new: encoded.extend(new) or learn(self, new))
    words = WordTokenizer(definition, max_words=8)
    for text in ["one two", "three four", "five , .", "six seven", "seven, five.", "it's, <|endoftext|>, é́, 'll."]:
        ids = np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert words.encode([text]) == [ids]
    # closing punctuation makes no new word, and a full cache keeps its newer words
    assert not {b"seven,", b"five."} & set(encoded)
    assert encoded.count(b"five") == encoded.count(b"seven") == 1


def test_words_with_closing_punctuation_take_no_place_of_their_own():
    with open(default_tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    plain, words = Tokenizer.from_str(definition), WordTokenizer(definition)
    texts = ["One, two. one!", "two?! ONE\x0btwo,\tone", "it's, <|endoftext|>, don't. 3.5, é, \x00. İ."]
    expected = [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert words.encode([None, *texts, " "]) == [b"", *expected, b""]
    assert words.encode(texts[:2]) == expected[:2] and words.encode([]) == []
    assert not {b"one,", b"two.", b"one!", b"two?!", b"two,"} & set(words._words)
