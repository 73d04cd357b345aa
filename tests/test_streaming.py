"""Streaming jobs: one row per post id, and a restart from the checkpoint adds nothing."""

from __future__ import annotations

from postlens.sources.tables import read_tweets
from postlens.streaming import jobs


def test_stream_ingest_dedups_and_restarts(spark, small, tmp_path):
    src = tmp_path / "src"
    tweets = read_tweets(spark, small)
    recrawl = read_tweets(spark, small, "tweet_recrawl")
    # Several files per collection, read two per micro-batch, so repeats span batches.
    tweets.repartition(4).write.parquet(str(src / "a"))
    recrawl.repartition(2).write.parquet(str(src / "b"))
    sources = ((str(src / "a"), "*.parquet"), (str(src / "b"), "*.parquet"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    first = jobs.stream_dedup_ingest(spark, small, out=out, checkpoint=ckpt, sources=sources, files_per_batch=2)
    ids = [r.id for r in first.select("id").collect()]
    want = tweets.select("id").union(recrawl.select("id")).distinct().count()
    assert len(ids) == len(set(ids)) == want

    again = jobs.stream_dedup_ingest(spark, small, out=out, checkpoint=ckpt, sources=sources, files_per_batch=2)
    assert again.count() == len(ids)


def test_stream_labelling_matches_batch_labels(spark, small, tmp_path):
    from postlens.plans import common

    streamed = jobs.post_stream_labelling(spark, small, out=str(tmp_path / "o"), checkpoint=str(tmp_path / "c"))
    batch = common.labelled(spark, small).select("id", "classes")
    got = {r.id: list(r.classes) for r in streamed.collect()}
    want = {r.id: list(r.classes) for r in batch.collect()}
    assert got == want
