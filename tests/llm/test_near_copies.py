"""Near-copy groups against a comparison of all pairs."""

from __future__ import annotations

import os
import random
import re

import pytest

from postlens.llm.near_copies import near_copies, three_word_groups
from postlens.llm import shingle_keys


def shingles(text: str | None, words: int) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < words:
        return frozenset([tuple(found)] if found else [])
    return frozenset(tuple(found[i : i + words]) for i in range(len(found) - words + 1))


def brute_force(rows, words, similarity):
    """doc_id -> (set size, smallest reachable doc_id), comparing every two documents."""
    sets = {d: shingles(t, words) for d, t in rows}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= similarity * len(x | y):
                lo, hi = sorted((find(a), find(b)))
                root[hi] = lo
    return {d: (len(sets[d]), find(d)) for d in ids}


def edited(rng, words, edits):
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"edit{rng.randrange(10**6)}"
    return out


@pytest.mark.parametrize("words, similarity", [(3, 90), (5, 80), (1, 60)])
def test_equals_all_pairs(spark, words, similarity):
    rng = random.Random(words)
    passage = [f"common{i}" for i in range(40)]
    texts = [None, "", " \t\n", "One", "one", "two words", "Two  words", "ÄB äb x", "äb äb x"]
    for n in (4, 9, 15, 22, 40, 150, 600):
        base = [f"w{n}x{rng.randrange(3 * n)}" for _ in range(n)]
        texts.append(" ".join(base))
        for _ in range(12):  # chains of edits: neighbours link, ends may not
            base = edited(rng, base, rng.choice([0, 1, 1, 2, 1 + n // 50]))
            texts.append(" ".join(base))
    for _ in range(40):  # texts that are mostly one passage
        texts.append(" ".join(passage + [f"own{rng.randrange(10**6)}" for _ in range(rng.randrange(1, 9))]))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, words, similarity).collect()}
    assert got == brute_force(rows, words, similarity)


def test_large_group_without_a_common_centre(spark):
    """Sets along a chain of edits: most don't link with any one centre, and two long texts link only with each other."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(70):
        base = edited(rng, base, 1)
        texts.append(" ".join(base))
    long = [f"l{i}" for i in range(9000)]
    texts += [" ".join(long), " ".join(edited(rng, long, 40)), " ".join(long[:8200]), " ".join(edited(rng, long, 900))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, 3, 90).collect()}
    assert got == brute_force(list(enumerate(texts)), 3, 90)


def test_links_through_a_text_without_doc_id(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(words[i : i + 36]) for i in (0, 2, 4)]
    rows = [(1, texts[0]), (None, texts[1]), (3, texts[2])]
    out = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in out} == {1: 1, None: 1, 3: 1}


def test_sample_tables(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id", "text").collect()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in three_word_groups(spark, small).collect()}
    assert got == brute_force([(r.doc_id, r.text) for r in docs], 3, 90)


def test_odd_rows(spark):
    text = "a b c d e f g"
    kind = "doc_id long, text string, component_id string, n long, key string, root long"
    rows = [(5, text, "x", 1, None, None), (5, text, "x", 1, None, None), (None, text, None, None, None, None),
            (3, text.upper(), "y", 2, "k", 1), (9, None, None, None, None, None), (8, "", None, None, None, None)]
    out = near_copies(spark.createDataFrame(rows, kind)).collect()
    assert sorted(((r.doc_id or 0), r.component_id or 0) for r in out) == [(0, 3), (3, 3), (5, 3), (5, 3), (8, 8), (9, 9)]
    assert near_copies(spark.createDataFrame([], kind)).count() == 0


def test_few_keys_for_small_sets():
    assert 5 < shingle_keys.boundary(90) < 100
    assert 2 < shingle_keys.boundary(80) < 100
