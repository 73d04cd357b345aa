"""Raw files give their tables back, the study on them labels like the tables, and stored models score alike."""

from __future__ import annotations

import os

import pytest
from postlens.plans import common
from postlens.plans.study import StudyFiles, read_files, run_study, study_from_raw_files, write_files
from postlens.schemas import TABLE_SCHEMAS
from postlens.session import fresh_path
from postlens.sources.tables import read_table

#: Made-up values that are easily lost in text files.
HARD = ["", " ", "  a b ", '"', 'say "x"', "two\nlines", "cr\r\nlf", "tab\there", "back\\slash", '\\"', "a,b", "#x", "\\N", "null", "é 😀"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_files_give_their_tables_back(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    for name, table in read_files(spark, write_files(spark, base, fresh_path(spark, "files"))).items():
        given = read_table(spark, base, name)
        assert table.schema.names == given.schema.names
        assert table.exceptAll(given).isEmpty() and given.exceptAll(table).isEmpty(), name


def test_values_that_are_easily_lost(spark):
    base = fresh_path(spark, "hard")
    seeds = [(h, HARD[-i], None if i % 3 else h, None, None) for i, h in enumerate(HARD)] + [(None,) * 5]
    edges = [(h, "r", h, h, HARD[-i]) for i, h in enumerate(HARD)] + [("u", "r", "s", "e", None)] * 2
    tweets = [
        (i, str(i), None, h, None, 1, "1", None, h, "Point", [1.5], h, None, None, None, None, None, box)
        for i, (h, box) in enumerate(zip(HARD, [None, [], [1.0], [0.1, 2.0], [1.0, 2.0, 3.0]] * 3))
    ]
    tables = {"seed_terms": seeds, "concept_edges": edges, "tweets": tweets, "stopwords": [("en", h) for h in HARD]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    for name, table in read_files(spark, write_files(spark, base, f"{base}/files")).items():
        assert sorted(map(repr, table.collect())) == sorted(map(repr, read_table(spark, base, name).collect())), name


def test_study_labels_like_the_tables(spark, small):
    got = {r.id: r.classes for r in study_from_raw_files(spark, small).collect()}
    assert got == {r.id: r.classes for r in common.post_labels(spark, small, named=True).collect()}


def test_malformed_fields_become_null(spark):
    folder = fresh_path(spark, "malformed")
    lines = ['{"id": 1, "id_str": "1", "text": "fine", "user": {"id": "x", "id_str": "7"}}', "not json"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{folder}/tweets")
    spark.createDataFrame([("class,term,term_sense,language,source",), ("food,fine,,en,seed",)], "value string").coalesce(1).write.text(f"{folder}/seeds")
    spark.createDataFrame([], "value string").write.text(f"{folder}/edges")
    rows = run_study(spark, StudyFiles(f"{folder}/tweets", f"{folder}/seeds", f"{folder}/edges", {}), folder).collect()
    assert {(r.id, r.actor_id, tuple(r.classes)) for r in rows if r.id} == {("twitter-1", "twitter-7", ("food",))}
