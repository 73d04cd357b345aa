"""Declared schemas of the input tables and of the post table.

Every reader uses a declared schema, so a file with extra or missing columns is
read the same way everywhere and Spark can prune columns at the scan.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Raw tweets as the collector stored them (one flat row per capture).
TWEET_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("id_str", StringType()),
        StructField("timestamp_ms", StringType()),
        StructField("text", StringType()),
        StructField("lang", StringType()),
        StructField("user_id", LongType()),
        StructField("user_id_str", StringType()),
        StructField("user_name", StringType()),
        StructField("user_screen_name", StringType()),
        StructField("coordinates_type", StringType()),
        StructField("coordinates", ArrayType(DoubleType())),
        StructField("place_id", StringType()),
        StructField("place_full_name", StringType()),
        StructField("place_url", StringType()),
        StructField("place_type", StringType()),
        StructField("place_country_code", StringType()),
        StructField("place_bbox_type", StringType()),
        StructField("place_bbox", ArrayType(DoubleType())),
    ]
)

# The provider-neutral post table (19 columns).
POST_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("provider", StringType()),
        StructField("timestamp", LongType()),
        StructField("text", StringType()),
        StructField("language", StringType()),
        StructField("link", StringType()),
        StructField("actor_id", StringType()),
        StructField("actor_name", StringType()),
        StructField("actor_link", StringType()),
        StructField("coordinate_latitude", DoubleType()),
        StructField("coordinate_longitude", DoubleType()),
        StructField("place_id", StringType()),
        StructField("place_link", StringType()),
        StructField("place_name", StringType()),
        StructField("place_type", StringType()),
        StructField("place_country", StringType()),
        StructField("place_latitude", DoubleType()),
        StructField("place_longitude", DoubleType()),
        StructField("data", StringType()),
    ]
)

# Seed dictionary rows as curated.
SEED_SCHEMA = StructType(
    [
        StructField("class", StringType()),
        StructField("term", StringType()),
        StructField("term_sense", StringType()),
        StructField("language", StringType()),
        StructField("source", StringType()),
    ]
)

# Concept-graph assertions, one line per edge.
EDGE_SCHEMA = StructType(
    [
        StructField("uri", StringType()),
        StructField("relationship", StringType()),
        StructField("start", StringType()),
        StructField("end", StringType()),
        StructField("meta", StringType()),
    ]
)

# Stopword lists, one row per (language, word).
STOPWORD_SCHEMA = StructType(
    [
        StructField("language", StringType()),
        StructField("term", StringType()),
    ]
)

# Timed captures of posts by either collection.
CAPTURE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("captured_ms", LongType()),
        StructField("collection", StringType()),
        StructField("user_name", StringType()),
        StructField("text", StringType()),
        StructField("place_id", StringType()),
        StructField("place_full_name", StringType()),
    ]
)

# Classes that readers gave to some posts, one row per post and class.
CURATED_SCHEMA = StructType([StructField("id", LongType()), StructField("class", StringType())])

TABLE_SCHEMAS = {
    "post_captures": CAPTURE_SCHEMA,
    "curated_labels": CURATED_SCHEMA,
    "tweets": TWEET_SCHEMA,
    "tweet_recrawl": TWEET_SCHEMA,
    "seed_terms": SEED_SCHEMA,
    "concept_edges": EDGE_SCHEMA,
    "stopwords": STOPWORD_SCHEMA,
}
