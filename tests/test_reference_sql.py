"""Jobs whose result one SQL statement can state, compared with that statement in DuckDB."""

from __future__ import annotations

import pytest

from postlens.plans import dictionary, posts

from .sqlcheck import assert_same_rows

CASES = [
    (dictionary.concept_edges_load, dictionary.CONCEPT_EDGES_LOAD_SQL),
    (dictionary.concept_weight_profile, dictionary.CONCEPT_WEIGHT_PROFILE_SQL),
    (dictionary.concept_filter, dictionary.USABLE_EDGES_SQL),
    (dictionary.concept_degree_top, dictionary.TOP_START_CONCEPTS_SQL),
    (dictionary.stopwords_union, dictionary.STOPWORD_SET_SQL),
    (dictionary.sense_expand, dictionary.SENSE_COPIES_SQL),
    (dictionary.seed_defaults, dictionary.SEED_DEFAULTS_SQL),
    (posts.tweet_language, posts.TWEET_LANGUAGE_SQL),
    (posts.tweet_point, posts.TWEET_POINT_SQL),
    (posts.tweet_place_centre, posts.TWEET_PLACE_CENTRE_SQL),
    (posts.recrawl_new_posts, posts.RECRAWL_NEW_POSTS_SQL),
    (posts.post_collections_concat, posts.POST_COLLECTIONS_CONCAT_SQL),
    (posts.tweets_scan_query_limit_skip, posts.TWEETS_SCAN_SQL),
    (posts.post_head, posts.POST_HEAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small, job, sql):
    assert_same_rows(job(spark, small), small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, data_root, job, sql):
    """The same comparison over the small copy of the tables with nulls and repeated keys."""
    import os

    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), odd, sql)

