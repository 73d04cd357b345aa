"""Rows that earlier steps must not lose, and values that must survive a round trip."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from postlens.functions.concepts import edge_weight
from postlens.operators.tokens import clean_post_tokens
from postlens.streaming import jobs


def test_posts_of_only_stopwords_keep_their_row(spark):
    posts = spark.createDataFrame([("p1", "the and", "en"), ("p2", "the kitchen", "en")], "id string, text string, language string")
    stop = spark.createDataFrame([("the",), ("and",)], "word string")
    got = {r.id: r.tokens for r in clean_post_tokens(posts, stop).collect()}
    assert got == {"p1": [], "p2": ["kitchen"]}


def test_weights_that_are_no_numbers_count_as_one(spark):
    metas = ['{"weight": 0.2}', '{"weight": "NaN"}', '{"weight": 0.2} x', '{"weight": "3"}', "{", None, "{}"]
    rows = spark.createDataFrame(list(enumerate(metas)), "i int, meta string").select("i", edge_weight(F.col("meta"))).collect()
    assert [w for _, w in sorted(rows)] == [0.2, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0]


def test_stream_reads_one_file_or_a_folder(spark, small, tmp_path):
    one = jobs._source(spark, small, "tweets", None)
    spark.read.parquet(os.path.join(small, "tweets.parquet")).repartition(3).write.parquet(str(tmp_path / "tweets.parquet"))
    parts = jobs._source(spark, str(tmp_path), "tweets", None)
    assert one == (small, "tweets.parquet") and parts == (str(tmp_path / "tweets.parquet"), "*.parquet")
    with pytest.raises(FileNotFoundError):
        jobs._source(spark, str(tmp_path), "absent", None)
