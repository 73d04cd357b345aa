"""Language predictions on held-out documents, the codes, and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from postlens.llm.language import codewords, distance, document_languages, learn_languages, ngrams, predict_languages

#: Made-up training sentences.
SENTENCES = {
    "en": "the weather is nice and we walk through the old town with our friends",
    "de": "das wetter ist schön und wir gehen mit unseren freunden durch die alte stadt",
    "fr": "il fait beau et nous marchons dans la vieille ville avec nos amis",
    "nl": "het weer is mooi en wij lopen met onze vrienden door de oude stad",
    "tr": "hava güzel ve arkadaşlarımızla eski şehirde yürüyoruz",
    "ru": "погода хорошая и мы гуляем по старому городу с друзьями",
    "el": "ο καιρός είναι καλός και περπατάμε στην παλιά πόλη με φίλους",
}


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    rows = [r for r in document_languages(spark, folder).collect() if r.held_out]
    assert len(rows) > 200
    right = [r.lang_pred == labels[r.doc_id] for r in rows]
    assert sum(right) >= 0.98 * len(right)
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize("n", [1, 2, 3, 4, 6, 7, 40])
def test_codewords_correct_errors(n):
    code = codewords(n)
    assert code.shape[0] == n and len(np.unique(code, axis=0)) == n
    assert n < 4 or distance(code) >= 3  # one wrong answer can't turn a codeword into another
    assert all(abs(column.sum()) < n for column in code.T)  # each classifier has languages on both sides


def test_many_languages_and_ambiguity(spark):
    rows = [(i, text, lang) for i, (lang, text) in enumerate(SENTENCES.items())]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == sorted(SENTENCES)
    for lang, text in SENTENCES.items():
        found, score, ambiguous = model.predict(" ".join(text.split()[2:9]).upper())
        assert found == lang and score > 0.5
    assert not model.predict(SENTENCES["ru"])[2]
    assert model.predict("st")[2]


def test_blanks_stand_for_other_characters():
    assert (ngrams("Ab, c1d") == ngrams("ab c  D")).all()


def test_odd_rows(spark):
    kind = "lang string, doc_id long, text string, score int, lang_pred string"
    en, de = SENTENCES["en"], SENTENCES["de"]
    rows = [("en", 1, en, 1, "x"), ("en", 1, en, 1, "x"), ("de", None, de, None, None), (None, 4, en, 0, None),
            ("de", 5, None, 0, None), ("", 6, "", 0, None), ("en", 7, "12 !? \n", 0, None), ("de", 8, (de + " ") * 20_000, 0, None)]
    docs = spark.createDataFrame(rows, kind)
    got = sorted(((r.doc_id or 0), r.lang_pred) for r in predict_languages(docs, learn_languages(docs)).collect())
    assert got == [(0, "de"), (1, "en"), (1, "en"), (4, "en"), (5, "und"), (6, "und"), (7, "und"), (8, "de")]
    none = learn_languages(spark.createDataFrame([], kind))
    assert {r.lang_pred for r in predict_languages(docs, none).collect()} == {"und"}
    assert predict_languages(spark.createDataFrame([], kind), none).count() == 0
    one = learn_languages(docs.filter("lang = 'en'"))
    assert {r.lang_pred for r in predict_languages(docs, one).collect()} == {"en", "und"}
