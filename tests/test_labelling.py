"""Post labelling over the sample tables, checked against a full token-by-term comparison.

The library's blocking join must label every post exactly as comparing each of its
tokens with each dictionary term would.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest

from postlens.operators.dictionary import dictionary_terms
from postlens.operators.matching import DEFAULT_MIN_TOKEN_LENGTH, DEFAULT_THRESHOLD, match_details, post_classes
from postlens.operators import tokens
from postlens.operators.tokens import clean_post_tokens
from postlens.plans import common

from .test_text import _py_similarity


def _brute(tokens_by_post, terms):
    # Every distinct token is compared with every term once; posts reuse the result.
    vocab = {t for toks in tokens_by_post.values() for t in toks}
    similar = {
        (tok, term)
        for tok in vocab if len(tok) > DEFAULT_MIN_TOKEN_LENGTH
        for _, term in terms if _py_similarity(tok, term) >= DEFAULT_THRESHOLD
    }
    classes, details = {}, {}
    for pid, toks in tokens_by_post.items():
        found = set()
        for cls, term in terms:
            exact = term in toks
            partial = [tok for tok in toks if (tok, term) in similar]
            if exact or partial:
                found.add(cls)
                d = details.setdefault((pid, cls), [set(), []])
                if exact:
                    d[0].add(term)
                d[1].extend([term] * len(partial))
        classes[pid] = sorted(found, key=lambda c: (c is None, c)) if found else ["none"]
    return classes, details


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_labels_equal_full_comparison(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    toks, hits = common.label_parts(spark, base)
    terms = [(r["class"], r.term) for r in dictionary_terms(common.dictionary(spark, base)).distinct().collect()]
    rows = [(r["class"], r.term) for r in common.dictionary_rows(spark, base).collect()]
    assert sorted(rows, key=str) == sorted(terms, key=str)
    tokens_by_post = {r.id: list(r.tokens) for r in toks.collect()}
    want_classes, want_details = _brute(tokens_by_post, terms)

    got_classes = {r.id: list(r.classes) for r in post_classes(toks, hits).collect()}
    assert got_classes == want_classes

    got = {(r.id, r["class"]): r for r in match_details(toks, hits).collect()}
    assert set(got) == set(want_details)
    for key, (exact, partial) in want_details.items():
        assert got[key].exact_terms == sorted(exact), key
        assert Counter(got[key].partial_terms) == Counter(partial), key
        assert got[key].matches == sorted(exact | set(partial)), key


def test_stopwords_of_posts_are_dropped_within_the_row(spark, monkeypatch):
    posts = spark.createDataFrame(
        [("a", "The café is THE best, the end"), ("b", "the The"), ("c", None), ("d", "Straße naïve words")], "id string, text string"
    )
    words = spark.createDataFrame([("the",), ("end",), (None,)], "word string")
    want = {"a": ["cafe", "best"], "b": [], "c": [], "d": ["strasse", "naive", "words"]}
    listed = clean_post_tokens(posts, words)
    assert {r.id: r.tokens for r in listed.collect()} == want
    plan = listed._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Join" not in plan
    monkeypatch.setattr(tokens, "MAX_LISTED_STOPWORDS", 1)
    assert {r.id: r.tokens for r in clean_post_tokens(posts, words).collect()} == want
