"""Seed cleaning, concept keys and expansion over small hand-built tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from postlens.operators import concepts as C
from postlens.operators import dictionary as D

SEED_SCHEMA = "class string, term string, term_sense string, language string, source string"
EDGE_SCHEMA = "uri string, relationship string, start string, end string, meta string"


def _words(spark, *words):
    return spark.createDataFrame([(w,) for w in words], "word string")


def _edge(rel, start, end, weight):
    meta = None if weight is None else '{"weight": %s}' % weight
    return (f"/a/[{rel}/,{start}/,{end}/]", rel, start, end, meta)


def test_clean_seeds_folds_and_drops_stopwords(spark):
    seeds = spark.createDataFrame(
        [("food", "  The Café  ", None, "en", "seed"), ("food", "de fiets", "n", "nl", None), ("x", "", None, None, None)],
        SEED_SCHEMA,
    )
    got = {r.term: r for r in D.clean_seeds(seeds, _words(spark, "the", "de")).collect()}
    # Leading blanks give empty tokens (split at every single blank), which are
    # never stopwords; trailing blanks give none.
    assert got["  The Café  "].term_tokens == ["", "", "cafe"]
    assert got["  The Café  "].term_tokenized == "  cafe"
    assert got["de fiets"].term_tokenized == "fiets"
    assert got[""].term_tokens == [""] and got[""].term_tokenized_length == 0


def test_sense_copies_and_concept_keys(spark):
    seeds = spark.createDataFrame(
        [("food", "rice", None, "id", "seed"), ("food", "apple pie", "n", "en", "seed"), ("food", "x", None, None, None)],
        SEED_SCHEMA,
    )
    keyed = D.with_concept_key(D.expand_senses(D.tokenize_seeds(seeds)))
    got = sorted((r.term, r.key) for r in keyed.collect())
    assert got == sorted(
        [
            ("rice", "/c/ms/rice"), ("rice", "/c/ms/rice/n"), ("rice", "/c/ms/rice/v"), ("rice", "/c/ms/rice/a"),
            ("apple pie", "/c/en/apple_pie/n"),
            ("x", None), ("x", None), ("x", None), ("x", None),
        ],
        key=str,
    )


def test_expand_one_hop_and_two_hops(spark):
    seeds = spark.createDataFrame([("mobility", "bike", None, "en", "seed")], SEED_SCHEMA)
    edges = spark.createDataFrame(
        [
            _edge("/r/IsA", "/c/en/bike", "/c/en/vehicle", 2.0),
            _edge("/r/IsA", "/c/en/bike/n", "/c/nl/fiets/n", 1.0),
            _edge("/r/IsA", "/c/en/bike", "/c/en/cycle", 0.2),  # too light
            _edge("/r/RelatedTo", "/c/en/bike", "/c/en/pedal", 3.0),  # relationship not listed
            _edge("/r/IsA", "/c/en/bike", "/c/fr/velo", 3.0),  # language not listed
            _edge("/r/IsA", "/c/en/vehicle", "/c/en/car", None),  # no weight: 1.0
            _edge("/r/IsA", "/c/en/vehicle", "/c/en/car", 0.7),  # repeat with another weight
        ],
        EDGE_SCHEMA,
    )
    usable = C.filter_edges(edges)
    cleaned = D.clean_seeds(seeds, _words(spark, "the"))
    one = D.expand_one_hop(cleaned, usable).collect()
    assert sorted((r.concept, r.term, r.hop) for r in one) == [("/c/en/vehicle", "vehicle", 1), ("/c/nl/fiets/n", "fiets", 1)]
    hops = {(r.concept, r.hop, r.weight) for r in D.expand_hops(cleaned, usable, hops=2).collect()}
    assert hops == {("/c/en/vehicle", 1, 2.0), ("/c/nl/fiets/n", 1, 1.0), ("/c/en/car", 2, 1.0)}


def test_compile_terms_and_rows(spark):
    terms = spark.createDataFrame(
        [("a", "x y", ["x", "y"]), ("a", "x y", ["x", "y"]), ("a", "p q r", ["p", "q", "r"]), ("a", "", [""]),
         ("b", "z", ["z"]), (None, "n", ["n"])],
        "class string, term_tokenized string, term_tokens array<string>",
    )
    compiled = {r["class"]: r.terms for r in D.compile_terms(terms).collect()}
    assert compiled == {"a": ["x y"], "b": ["z"], None: ["n"]}
    rows = sorted(D.usable_terms(terms).collect(), key=str)
    assert [tuple(r) for r in rows] == sorted([("a", "x y"), ("b", "z"), (None, "n")], key=str)


def test_weight_parsing(spark):
    metas = ['{"weight": 2.5}', '{"weight": "0.3"}', '{"weight": 1', None, '{"dataset": "x"}', '{"weight": 3}']
    df = spark.createDataFrame([(m,) for m in metas], "meta string")
    from postlens.functions.concepts import edge_weight

    got = [r[0] for r in df.select(edge_weight(F.col("meta"))).collect()]
    assert got == [2.5, 1.0, 1.0, 1.0, 1.0, 3.0]

