"""A whole study from raw files: posts, seeds, stopwords and concept graph in, labelled posts out."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dictionary import build_dictionary, dictionary_terms
from ..operators.matching import post_classes
from ..operators.tokens import clean_post_tokens, stopword_set, with_shingles
from ..session import fresh_path, stored
from ..sources import tables
from ..sources.tweets import merged_posts, tweets_to_posts
from . import common


class StudyFiles(NamedTuple):
    """Where a study's raw files lie; stopword lists by language."""

    tweets: str
    seeds: str
    edges: str
    stopwords: dict[str, str]


def write_files(spark: SparkSession, base: str, folder: str) -> StudyFiles:
    """Write the tables of ``base`` as the raw files of a study below ``folder``."""
    words = tables.read_stopwords(spark, base)
    languages = sorted(r.language for r in words.select("language").distinct().collect())
    files = StudyFiles(
        f"{folder}/tweets", f"{folder}/seed_terms", f"{folder}/concept_edges", {l: f"{folder}/stopwords_{l}" for l in languages}
    )
    tables.write_tweet_json(tables.read_tweets(spark, base), files.tweets)
    tables.write_seed_csv(tables.read_seeds(spark, base), files.seeds)
    tables.write_edge_tsv(tables.read_edges(spark, base), files.edges)
    for language, path in files.stopwords.items():
        tables.write_stopword_csv(words.where(F.col("language") == language), path)
    return files


def read_files(spark: SparkSession, files: StudyFiles) -> dict[str, DataFrame]:
    """The tables that the raw files hold."""
    words = spark.createDataFrame([], "language string, term string")
    for language, path in files.stopwords.items():
        words = words.unionByName(tables.read_stopword_csv(spark, path, language))
    return {
        "tweets": tables.read_tweet_json(spark, files.tweets),
        "seed_terms": tables.read_seed_csv(spark, files.seeds),
        "concept_edges": tables.read_edge_tsv(spark, files.edges, quoted=True),
        "stopwords": words,
    }


def run_study(spark: SparkSession, files: StudyFiles, path: str) -> DataFrame:
    """Build the dictionary and label all posts, from raw files; both are written below ``path``.

    Returns the labelled posts as stored: id, timestamp, text, language, actor_id,
    place_id and classes, one row per post. Where its captures differ, a column has the
    smallest value. Terms without a class are left out.
    """
    raw = read_files(spark, files)
    words = stopword_set(raw["stopwords"])
    build_dictionary(raw["seed_terms"], words, raw["concept_edges"]).where("class is not null").write.parquet(f"{path}/dictionary")
    terms = dictionary_terms(spark.read.parquet(f"{path}/dictionary"))

    columns = ["timestamp", "text", "language", "actor_id", "place_id"]
    posts = stored(merged_posts(tweets_to_posts(raw["tweets"]), *columns), "study_posts")
    toks = with_shingles(stored(clean_post_tokens(posts, words), "study_tokens"))
    classes = post_classes(toks, common.hits_for(toks, terms))
    posts.join(classes, "id").select("id", *columns, "classes").write.parquet(f"{path}/labelled_posts")
    return spark.read.parquet(f"{path}/labelled_posts")


def study_from_raw_files(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the tables of ``base`` as raw files and run the study from those alone."""
    path = path or fresh_path(spark, "study")
    return run_study(spark, write_files(spark, base, f"{path}/files"), path)
