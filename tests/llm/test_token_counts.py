"""Token counts against a plain forward pass over each word."""

from __future__ import annotations

import math
import random

from postlens.llm import token_counts as module
from postlens.llm.token_counts import (
    compiled, count_long_tokens, count_tokens, default_piece_file, document_tokens, piece_scores, token_counts, words_of,
)


def best_split(word, scores, per_byte):
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        score, count = best[end - 1][0] + size * per_byte, best[end - 1][1] + size
        for start in range(end - 1, max(-1, end - 1 - max(map(len, scores))), -1):
            s = scores.get(word[start:end], -math.inf) + best[start][0]
            if s >= score:
                score, count = s, best[start][1] + 1
        best.append((score, count))
    return best[-1][1]


def test_words_against_plain_pass():
    rng = random.Random(2)
    alphabet = "abcdé𝄞"
    scores = {"".join(rng.choice(alphabet[:5]) for _ in range(rng.randrange(1, 5))): -rng.random() * 9 - 1 for _ in range(60)}
    words = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 12))) for _ in range(2000)})
    pieces = compiled(scores)
    assert count_tokens(words, pieces).tolist() == [best_split(w, scores, pieces.per_byte) for w in words]


def test_long_words_against_plain_pass(monkeypatch):
    rng = random.Random(3)
    alphabet = "abcdé𝄞"
    scores = {"".join(rng.choice(alphabet[:5]) for _ in range(rng.randrange(1, 7))): -rng.random() * 9 - 1 for _ in range(90)}
    words = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 300))) for _ in range(60)]
    pieces = compiled(scores)
    for stretch in (1, 7, 64, 1 << 16):
        monkeypatch.setattr(module, "STRETCH", stretch)
        assert count_long_tokens(words, pieces) == [best_split(w, scores, pieces.per_byte) for w in words]


def test_long_words_are_one_word(spark):
    scores = piece_scores(default_piece_file())
    texts = ["see https://example.org/" + "some/long/path/" * 8, "没有空格的中文文本" * 90, "aGVsbG8gd29ybGQ" * 60 + " end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    per_byte = compiled(scores).per_byte
    expected = [(len(t.split()), sum(best_split("▁" + w, scores, per_byte) for w in t.split())) for t in texts]
    assert [(r.n_words, r.n_tokens) for r in token_counts(docs, scores).collect()] == expected


def test_sample_table(spark, small):
    scores = piece_scores(default_piece_file())
    per_byte = compiled(scores).per_byte
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").limit(12).collect()}
    got = {r.doc_id: r for r in document_tokens(spark, small).collect()}
    for doc_id, text in docs.items():
        assert got[doc_id].n_words == len(words_of(text))
        assert got[doc_id].n_tokens == sum(best_split(w, scores, per_byte) for w in words_of(text)[:300]) or len(text.split()) > 300


def test_odd_texts(spark):
    rows = [(1, None, 1), (2, "", 2), (None, "a a", 3), (4, "x" * 100_000, 4), (4, " \n ", 5), (5, "a\x00 b\x00\x00", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    out = token_counts(docs, {"▁a": -1.0, "x" * 4: -2.0, "x": -3.0}).collect()
    assert [(r.doc_id, r.n_words) for r in out] == [(1, 0), (2, 0), (None, 2), (4, 1), (4, 0), (5, 2)]
    assert out[2].n_tokens == 2 and out[0].n_tokens == 0
    assert token_counts(docs.limit(0), {"a": -1.0}).count() == 0
