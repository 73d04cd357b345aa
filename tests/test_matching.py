"""Dictionary matching: the blocking join must find exactly the pairs a full comparison finds."""

from __future__ import annotations

import itertools
import random

from postlens.operators import matching as M

from .test_text import _py_similarity


def _brute_pairs(tokens, terms, t, min_len):
    out = set()
    for tok, (cls, term) in itertools.product(tokens, terms):
        if term is None or len(tok) <= min_len:
            continue
        if _py_similarity(tok, term) >= t:
            out.add((tok, cls, term))
    return out


def _words(rng, n, alphabet="abcde", lo=1, hi=12):
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(lo, hi))) for _ in range(n)]


def test_similar_pairs_equals_brute_force(spark):
    rng = random.Random(7)
    # A small alphabet makes near matches common, so every blocking segment is exercised.
    tokens = sorted(set(_words(rng, 400)))
    terms = [("c%d" % (i % 3), w) for i, w in enumerate(_words(rng, 60, lo=2, hi=14))]
    terms += [(None, "abcab"), ("c0", ""), ("c1", "abcab")]  # odd rows: null class, empty term, repeat
    tok_df = spark.createDataFrame([(w,) for w in tokens], "token string")
    term_df = spark.createDataFrame(terms, "class string, term string")
    for t in (0.75, 0.5, 0.9):
        got = {(r.token, r["class"], r.term) for r in M.similar_pairs(tok_df, term_df, t=t, min_token_length=4).collect()}
        assert got == _brute_pairs(tokens, terms, t, 4), t


def test_similar_pairs_shuffle_join_path(spark):
    """With a zero broadcast bound the same pairs come out of the shuffle join."""
    rng = random.Random(11)
    tokens = sorted(set(_words(rng, 200)))
    terms = [("k", w) for w in _words(rng, 40, lo=4)]
    tok_df = spark.createDataFrame([(w,) for w in tokens], "token string")
    term_df = spark.createDataFrame(terms, "class string, term string")
    got = {(r.token, r["class"], r.term) for r in M.similar_pairs(tok_df, term_df, max_broadcast_rows=0).collect()}
    assert got == _brute_pairs(tokens, terms, M.DEFAULT_THRESHOLD, M.DEFAULT_MIN_TOKEN_LENGTH)


def test_edit_distance_rules_candidates_out_before_positions_are_compared(spark):
    tokens = spark.createDataFrame([("kitchem",), ("kitchen",), ("itchenk",)], "token string")
    terms = spark.createDataFrame([("a", "kitchen"), ("b", "kitchen"), (None, "kitchen")], "class string, term string")
    pairs = M.similar_pairs(tokens, terms)
    assert "levenshtein" in pairs._jdf.queryExecution().optimizedPlan().toString()
    got = sorted((r.token, r["class"] or "", round(r.similarity, 3)) for r in pairs.collect())
    assert got == [(t, c, s) for t, s in (("kitchem", 0.857), ("kitchen", 1.0)) for c in ("", "a", "b")]


def test_similar_pairs_of_long_and_other_texts(spark):
    rng = random.Random(3)
    base = ["a" * 5 + "b" * 30, "\u00e9t\u00e9s bleus", "zero\0null\0", "x" * 21, "y" * 22, "abcdefg hijklmn opqrstu"]
    tokens = sorted({w[:i] + rng.choice("abz\u00e9\0") + w[i + j :] for w in base for i in range(len(w)) for j in (0, 1)})
    terms = [("k", w) for w in base]
    tok_df = spark.createDataFrame([(w,) for w in tokens], "token string")
    got = {(r.token, r["class"], r.term) for r in M.similar_pairs(tok_df, spark.createDataFrame(terms, "class string, term string")).collect()}
    assert got == _brute_pairs(tokens, terms, M.DEFAULT_THRESHOLD, M.DEFAULT_MIN_TOKEN_LENGTH)


def test_post_classes_and_details(spark):
    posts = spark.createDataFrame(
        [
            ("p1", ["fiets", "fietsen", "rijden"]),
            ("p2", ["nothing", "here"]),
            ("p3", []),
            ("p4", ["kitchenn", "kitchenn", "oven"]),
        ],
        "id string, tokens array<string>",
    )
    terms = spark.createDataFrame(
        [("mobility", "fiets"), ("mobility", "fietsen"), ("appliances", "kitchen"), ("appliances", "oven")],
        "class string, term string",
    )
    vocab = M.vocabulary(posts)
    hits = M.term_hits(vocab, terms)
    classes = {r.id: r.classes for r in M.post_classes(posts, hits).collect()}
    assert classes == {"p1": ["mobility"], "p2": ["none"], "p3": ["none"], "p4": ["appliances"]}
    det = {(r.id, r["class"]): r for r in M.match_details(posts, hits).collect()}
    assert det[("p1", "mobility")].exact_terms == ["fiets", "fietsen"]
    # Tokens longer than four letters also match themselves approximately; fietsen ~ fiets
    # is 5/7 < 0.75 and rijden matches nothing.
    assert det[("p1", "mobility")].partial_terms == ["fiets", "fietsen"]
    # kitchenn occurs twice and approximately matches kitchen each time.
    assert det[("p4", "appliances")].partial_terms == ["kitchen", "kitchen"]
    assert det[("p4", "appliances")].exact_terms == ["oven"]
    assert det[("p4", "appliances")].matches == ["kitchen", "oven"]


def test_a_token_is_looked_up_once_for_each_of_its_parts(spark):
    words = spark.createDataFrame([("kitchen",), ("dishwashers",), ("refrigerator door",)], "token string")
    keys = {r.token: r["count"] for r in M.blocking_keys(words, "token").groupBy("token").count().collect()}
    # A quarter of the letters may differ; one part more than that must hold an equal one.
    assert keys == {"kitchen": 2, "dishwashers": 3, "refrigerator door": 5}


def test_details_join_one_row_for_a_token_and_class(spark, monkeypatch):
    """Many similar terms make longer lists, not more rows."""
    posts = spark.createDataFrame([(1, ["planter", "planter"])], "id long, tokens array<string>")
    similar = [("plantes", False, True), ("planter", True, True), ("plantel", False, True)]
    hits = spark.createDataFrame(
        [("planter", c, *s) for c in ("food", None) for s in similar],
        "token string, class string, term string, exact boolean, partial boolean",
    )
    joined, join = [], M._hit_rows
    monkeypatch.setattr(M, "_hit_rows", lambda *a: joined.append(join(*a)) or joined[-1])
    got = M.match_details(posts, hits).collect()
    assert {r["class"] for r in got} == {"food", None} and len(got) == 2
    for r in got:
        assert r.exact_terms == ["planter"]
        assert r.partial_terms == ["plantel"] * 2 + ["planter"] * 2 + ["plantes"] * 2
    assert joined[0].count() == 4
