"""Column expressions of the token chain, checked against plain-Python versions."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from postlens.functions import text as T

# Small texts built for the tests, with odd rows: null, empty, blanks only,
# tabs and newlines, accents, emoji, mentions, links and glued punctuation.
TEXTS = [
    "RT @someone: Fietsen naar  het café!! https://t.co/xyz",
    "Makan\tnasi goreng\r\nenak sekali 😀",
    "",
    " ",
    None,
    "Straße ÆON œuvre ŁÓDŹ naïve",
    "  leading and trailing  ",
    "a bb ccc dddd",
]


def _py_split(s):
    if s is None:
        return []
    if s == "":
        return [""]
    trimmed = re.sub(r"[ \t\n\x0B\f\r]+$", "", s)
    if trimmed == "":
        return []
    return re.split(r"[ \t\n\x0B\f\r]", trimmed)


def _rows(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")


def test_fold_examples(spark):
    df = spark.createDataFrame(
        [("Café NAÏVE",), ("Straße",), ("Œuvre Æon",), ("Łódź",), ("emoji 😀 end",), (None,)], "s string"
    )
    got = [r[0] for r in df.select(T.fold(F.col("s"))).collect()]
    assert got == ["cafe naive", "strasse", "oeuvre aeon", "lodz", "emoji  end", None]


def test_split_tokens_matches_python(spark):
    df = _rows(spark, TEXTS)
    got = {r.i: r.t for r in df.select("i", T.split_tokens(F.col("s")).alias("t")).collect()}
    for i, s in enumerate(TEXTS):
        assert got[i] == _py_split(s), s


def test_noise_filtered_tokens_equals_filter_over_split(spark):
    folded = _rows(spark, TEXTS).select("i", T.fold(F.col("s")).alias("f"))
    a = folded.select("i", T.noise_filtered_tokens(F.col("f")).alias("t"))
    b = folded.select("i", T.noise_filter(T.split_tokens(F.col("f"))).alias("t"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_noise_filtered_tokens_takes_every_character_and_each_step_once(spark):
    # Made-up texts: every ASCII character, and some others, between letters and at word starts.
    texts = [f"abc{chr(i)}def {chr(i)}ghij" for i in [*range(128), 0xE9, 0x2003, 0x1F600]] + ["", " ", "a bc def", None]
    df = spark.createDataFrame([(t,) for t in texts], "f string")
    fast = T.noise_filtered_tokens(F.col("f")).alias("t")
    rows = df.select("f", fast.alias("a"), T.noise_filter(T.split_tokens(F.col("f"))).alias("b")).collect()
    assert [r.f for r in rows if r.a != r.b] == []
    plan = df.select(fast)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("@|http") == 1


def test_noise_filter_drops_mentions_links_and_short_tokens(spark):
    df = spark.createDataFrame([(["@bob", "http://x.y", "ok", "fiets!", "a_b1", "go"],)], "t array<string>")
    assert df.select(T.noise_filter(F.col("t"))).first()[0] == ["fiets", "a_b1"]


def test_ngrams_and_shingles(spark):
    toks = ["aa", "bb", "cc", "dd"]
    df = spark.createDataFrame([(toks,), ([],), (["x"],)], "t array<string>")
    rows = df.select(
        T.ngrams(F.col("t"), 2).alias("g2"),
        T.shingles(F.col("t"), 2).alias("sh"),
        T.shingles_by_start(F.col("t"), 2, 3).alias("sb"),
    ).collect()
    assert rows[0].g2 == ["aa bb", "bb cc", "cc dd"]
    assert rows[0].sh == toks + ["aa bb", "bb cc", "cc dd"]
    assert rows[0].sb == ["aa bb", "aa bb cc", "bb cc", "bb cc dd", "cc dd"]
    assert rows[1].g2 == [] and rows[1].sh == [] and rows[1].sb == []
    assert rows[2].g2 == [] and rows[2].sh == ["x"] and rows[2].sb == []


def test_char_ngrams_matches_python(spark):
    words = ["fiets", "abc", "energy", ""]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(T.char_ngrams(F.col("w"), 4, 20)).collect()]
    for w, g in zip(words, got):
        want = [w[i : i + n] for n in range(4, min(len(w), 20) + 1) for i in range(len(w) - n + 1)]
        assert g == want


def _py_similarity(a: str, b: str) -> float:
    longest = max(len(a), len(b))
    if longest == 0:
        return 1.0
    return sum(1 for x, y in zip(a, b) if x == y) / longest


def test_positional_similarity_matches_python(spark):
    pairs = [("fiets", "fietsen"), ("energy", "energi"), ("", ""), ("abc", ""), ("kitchen", "kitchen"), ("a", "b")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(T.positional_similarity(F.col("a"), F.col("b"))).collect()]
    for (a, b), g in zip(pairs, got):
        assert abs(g - _py_similarity(a, b)) < 1e-12
