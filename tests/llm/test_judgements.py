"""Quality, toxicity and license jobs against labels, plain counts and made-up statements."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow as pa

from postlens.llm import toxicity
from postlens.llm.licenses import TEMPLATES, find_licenses
from postlens.llm.quality import document_quality, quality_verdicts
from postlens.llm.toxicity import toxicity_scores, train

SPACE = "\x20\t\n\x0b\x0c\r"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_quality_counts_and_labels(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    got = {r.doc_id: r for r in document_quality(spark, base).collect()}
    for doc_id, text in docs.items():
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    judged = [(got[r.doc_id], r.quality) for r in spark.read.parquet(f"{base}/labels.parquet").collect() if r.doc_id in got]
    right = [r.kept == bool(quality) for r, quality in judged if not r.base_failed]
    assert sum(right) >= 0.95 * len(right)


def test_quality_of_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "a b " * 50, None), (3, "w " * 40_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    out = {r.doc_id: (r.n_words, r.n_repeat_words, r.kept) for r in quality_verdicts(docs).collect()}
    assert out == {1: (0, 0, False), 2: (0, 0, False), None: (100, 100, False), 3: (40_000, 40_000, False)}
    assert quality_verdicts(docs.limit(0)).count() == 0


def test_toxicity_on_held_out_labels(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    rows = [r for r in toxicity_scores(spark, base).collect() if r.held_out and r.doc_id in labels]
    hits = sum(r.predicted and labels[r.doc_id] for r in rows)
    assert hits >= 0.85 * sum(labels[r.doc_id] for r in rows)
    assert hits >= 0.9 * sum(r.predicted for r in rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, "a")], "doc_id long, text string")
    model = train(spark.createDataFrame([], "text string, toxic int"))
    assert [r.score for r in model.score(docs).collect()] == [0.0, 0.0]


def test_licenses(spark):
    prose = "one two three four five six seven eight nine ten "
    rows = [(i, f"{prose * 3}{text}. {prose}") for i, text in enumerate(TEMPLATES.values())]
    rows += [(100, prose * 50 + "the license of the public work"), (101, None), (102, ""), (103, "License")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in find_licenses(docs).collect()}
    assert found == {(i, name) for i, name in enumerate(TEMPLATES)}
    assert find_licenses(docs.limit(0)).count() == 0


def licenses_in(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in find_licenses(docs).collect():
        found.setdefault(r.doc_id, set()).add(r.license)
    return {text: found.get(i, set()) for i, text in enumerate(texts)}


def test_sibling_licenses(spark):
    work = "This work is licensed under"
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution. "
    )
    third = (
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission. "
    )
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS"
    expected = {
        f"{work} the GNU General Public License, version 2": {"GPL-2.0"},
        f"{work} the GNU General Public License, version 3": {"GPL-3.0"},
        f"{work} the GNU Affero General Public License, version 3": {"AGPL-3.0"},
        f"{work} the GNU Lesser General Public License, version 2.1": {"LGPL-2.1"},
        f"{work} a Creative Commons Attribution 4.0 International License": {"CC-BY-4.0"},
        f"{work} a Creative Comons Attribution 4.0 International License": {"CC-BY-4.0"},
        f"{work} a Creative Commons Attribution-NonCommercial 4.0 International License": {"CC-BY-NC-4.0"},
        f"{work} a Creative Commons Attribution-ShareAlike 4.0 International License": {"CC-BY-SA-4.0"},
        f"{work} a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": {"CC-BY-NC-ND-4.0"},
        bsd + end: {"BSD-2-Clause"},
        bsd + third + end: {"BSD-3-Clause"},
    }
    assert licenses_in(spark, expected) == expected


def test_license_wordings(spark):
    expected = {
        "Licensed under the MIT License": {"MIT"},
        "Released under the MIT License.": {"MIT"},
        "Licensed under CC BY 4.0": {"CC-BY-4.0"},
        "Pictures are available under CC BY-SA 3.0 unless noted": {"CC-BY-SA-3.0"},
        "Licensed under CC BY-NC 4.0": {"CC-BY-NC-4.0"},
        "// SPDX-License-Identifier: MIT": {"MIT"},
        "# SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause)": {"GPL-2.0", "BSD-3-Clause"},
        "Licensed under the GNU GPL v3": {"GPL-3.0"},
        "released under GPLv2 or later": {"GPL-2.0"},
        "Dual-licensed under Apache-2.0 or MIT": {"Apache-2.0", "MIT"},
        "Licensed under the Apache License, Version 2.0 (the License)": {"Apache-2.0"},
        "https://creativecommons.org/licenses/by-nc-sa/4.0/": {"CC-BY-NC-SA-4.0"},
        "subject to the terms of the Mozilla Public License, v. 2.0.": {"MPL-2.0"},
        "you can redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or any later version. See the GNU General Public License for more details.": {"GPL-3.0"},
        "under the terms of version 2 of the GNU General Public License": {"GPL-2.0"},
        "MIT License\n\nCopyright (c) 2020": {"MIT"},
        "distributed under the GNU General Public License": {"GPL"},
        "This crate is BSD licensed": {"BSD"},
        "Researchers from Harvard and MIT met under the old bridge": set(),
        "Er kam mit dem Apache 2 Stunden zu spät": set(),
    }
    assert licenses_in(spark, expected) == expected


def test_license_place(spark):
    docs = spark.createDataFrame([(1, "one v1.2 three. Licensed under the MIT License")], "doc_id long, text string")
    assert [(r.license, r.word, r.containment) for r in find_licenses(docs).collect()] == [("MIT", 7, 1.0)]


def test_texts_are_taken_apart_few_at_a_time():
    batch = pa.RecordBatch.from_pydict({"text": [str(i) for i in range(1000)]})
    parts = list(toxicity._few_rows([batch]))
    assert pa.Table.from_batches(parts).column(0).to_pylist() == batch.column(0).to_pylist()
    assert max(p.num_rows for p in parts) <= toxicity._TEXTS
