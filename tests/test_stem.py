"""Snowball stemmers for English, Dutch and Indonesian, and their Spark wrappers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postlens.functions.stem import stem_word
from postlens.operators.stemming import stem_column, stem_tokens

# Words with their published Snowball stems.
ENGLISH = {
    "running": "run", "generously": "generous", "caresses": "caress", "ponies": "poni",
    "happiness": "happi", "consignment": "consign", "knightly": "knight", "skies": "sky",
    "news": "news", "cycling": "cycl", "bikes": "bike",
}
DUTCH = {"fietsen": "fiets", "huizen": "huiz", "lichamelijk": "licham"}
INDONESIAN = {"makanan": "makan", "bermain": "main", "pembangunan": "bangun"}


@pytest.mark.parametrize("lang,table", [("en", ENGLISH), ("nl", DUTCH), ("id", INDONESIAN)])
def test_known_stems(lang, table):
    for word, stem in table.items():
        assert stem_word(lang, word) == stem, word


def test_other_languages_and_nulls_are_unchanged():
    assert stem_word("fr", "voitures") == "voitures"
    assert stem_word(None, "bikes") == "bikes"
    assert stem_word("en", None) is None


def test_malay_and_collector_code_use_indonesian_rules():
    assert stem_word("ms", "makanan") == stem_word("in", "makanan") == "makan"


def test_stem_tokens_udf(spark):
    df = spark.createDataFrame(
        [
            (1, "en", ["running", "bikes"]),
            (2, "nl", ["fietsen"]),
            (3, None, ["bikes"]),
            (4, "en", None),
            (5, "en", []),
        ],
        "i int, language string, tokens array<string>",
    )
    got = {r.i: r.s for r in df.select("i", stem_tokens(F.col("tokens"), F.col("language")).alias("s")).collect()}
    assert got == {1: ["run", "bike"], 2: ["fiets"], 3: ["bikes"], 4: None, 5: []}
    words = df.select("i", "language", F.try_element_at("tokens", F.lit(1)).alias("w"))
    got = {r.i: r.s for r in words.select("i", stem_column(F.col("w"), F.col("language")).alias("s")).collect()}
    assert got == {1: "run", 2: "fiets", 3: "bikes", 4: None, 5: None}
