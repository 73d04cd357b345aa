"""Periodic runs against a check of every stretch and period."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from postlens.llm.periodic_runs import find_runs, run_digests


def brute_force(words, min_words=6, min_repeats=4):
    """Every maximal stretch for every period, less those that a smaller period explains."""
    found, n = {}, len(words)
    for q in range(1, n // min_repeats + 1):
        i = q
        while i < n:
            first = i
            while i < n and words[i] == words[i - q]:
                i += 1
            start, length = first - q, i - first + q
            if length >= max(min_words, min_repeats * q):
                found.setdefault((start, length), q)
            i += 1
    runs = sorted((s, q, n) for (s, n), q in found.items())
    return [(s, n, q) for s, q, n in runs]


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = random.Random(3)
    texts = ["", "a", "a a a a a", "a a a a a a", "A a " * 4, " ".join("ab" * 5 + "abc" * 9 + "c" * 40)]
    for _ in range(300):
        letters = "ab" if rng.random() < 0.5 else "abcdefgh"
        parts = []
        for _ in range(rng.randrange(1, 6)):
            stretch = [rng.choice(letters) for _ in range(rng.randrange(1, 14))]
            long = stretch * rng.randrange(1, 9)
            parts += long[rng.randrange(3) : len(long) - rng.randrange(3)]
        texts.append(" ".join(parts))
    return texts


def test_equals_check_of_every_stretch(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = find_runs(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = texts[r.doc_id].split()
        runs = brute_force(words)
        assert [tuple(x) for x in r.runs] == runs, texts[r.doc_id]
        assert r.collapsed == collapsed(words, runs)


def test_digests_name_the_most_repeated_run(spark):
    text = "x " + "a b " * 6 + "y " + "c " * 6 + "z " + "d " * 6
    (row,) = run_digests(find_runs(spark.createDataFrame([(7, text)], "doc_id long, text string"))).collect()
    lines = "1,12,2\n14,6,1\n21,6,1\n"
    kept = "x a b y c z d"
    assert tuple(row) == (
        7, 3, 1, 12, 2, 6000, sha256(lines.encode()).hexdigest(), sha256(kept.encode()).hexdigest()
    )


def test_odd_rows(spark):
    kind = "runs string, doc_id long, text string, collapsed int"
    long = "one two three " * 30_000
    rows = [("x", 1, None, 1), ("x", 2, "", 1), (None, None, long, None), ("y", 3, long, 2), ("y", 3, long, 2), ("z", 4, "\t \n", 0)]
    got = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(spark.createDataFrame(rows, kind)).collect())
    run = [(0, 90_000, 3)]
    assert got == [(0, run, "one two three"), (1, [], ""), (2, [], ""), (3, run, "one two three"), (3, run, "one two three"), (4, [], "")]
    none = run_digests(find_runs(spark.createDataFrame(rows[:1], kind))).first()
    empty = sha256(b"").hexdigest()
    assert tuple(none) == (1, 0, None, None, None, None, empty, empty)
    assert find_runs(spark.createDataFrame([], kind)).count() == 0
    with pytest.raises(ValueError):
        find_runs(spark.createDataFrame([], kind), min_repeats=2)
