"""Readers of the input tables, each with its declared schema.

Parquet tables are read with the declared schema so the scan prunes unused
columns and pushes filters down. The raw files that a study starts with have a reader
and a writer each: seed CSV with header, header-less tab-separated edge list, stopword
CSVs, and nested posts as JSON lines. What one writes the other gives back unchanged.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..schemas import EDGE_SCHEMA, SEED_SCHEMA, TABLE_SCHEMAS, TWEET_SCHEMA
from ..session import table_path


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with the table's declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base, name))


def read_tweets(spark: SparkSession, base: str, name: str = "tweets") -> DataFrame:
    return read_table(spark, base, name)


def read_seeds(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "seed_terms")


def read_edges(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "concept_edges")


def read_stopwords(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stopwords")


#: CSV that keeps every value: null is empty, empty text is quoted, and blanks, quotes
#: and line breaks inside values stay.
_EXACT_CSV = {
    "escape": '"', "multiLine": True, "lineSep": "\n", "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
#: Stands for quoted empty text while reading, as Spark takes empty text for null; no character of any text.
_EMPTY = "\uffff"


def _read_exact(spark: SparkSession, path: str, schema: StructType | str, **how) -> DataFrame:
    rows = spark.read.schema(schema).options(**_EXACT_CSV, emptyValue=_EMPTY).csv(path, **how)
    return rows.select(*[F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) for c in rows.columns])


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Seed dictionary CSV with a header; malformed fields become null."""
    return _read_exact(spark, path, SEED_SCHEMA, header=True)


def write_seed_csv(seeds: DataFrame, path: str) -> None:
    """The format that ``read_seed_csv`` reads."""
    seeds.select(SEED_SCHEMA.names).write.options(**_EXACT_CSV).csv(path, header=True)


def read_edge_tsv(spark: SparkSession, path: str, quoted: bool = False, repartition: int | None = None) -> DataFrame:
    """Header-less tab-separated edge list (plain or gzip).

    As published, lines aren't quoted, and the JSON ``meta`` column has quotes of its
    own. ``quoted`` reads the lines of ``write_edge_tsv``. A gzip file is read by one
    task; ``repartition`` spreads the lines right after the scan.
    """
    if quoted:
        df = _read_exact(spark, path, EDGE_SCHEMA, sep="\t")
    else:
        df = spark.read.schema(EDGE_SCHEMA).csv(path, sep="\t", quote="", escape="", mode="PERMISSIVE")
    return df.repartition(repartition) if repartition else df


def write_edge_tsv(edges: DataFrame, path: str) -> None:
    """Gzip-compressed tab-separated lines that keep null apart from empty text."""
    edges.select(EDGE_SCHEMA.names).write.options(**_EXACT_CSV).csv(path, sep="\t", header=False, compression="gzip")


def read_stopword_csv(spark: SparkSession, path: str, language: str) -> DataFrame:
    """One header-less one-column stopword list of a language."""
    words = _read_exact(spark, path, "term string")
    return words.select(F.lit(language).alias("language"), "term")


def write_stopword_csv(words: DataFrame, path: str) -> None:
    """One stopword list: a word a line, without a header."""
    words.select("term").write.options(**_EXACT_CSV).csv(path, header=False)


#: A post as the collector's interface gives it; keys without a value are absent.
NESTED_TWEET = """
    id long, id_str string, timestamp_ms string, text string, lang string,
    user struct<id: long, id_str: string, name: string, screen_name: string>,
    coordinates struct<type: string, coordinates: array<double>>,
    place struct<id: string, full_name: string, url: string, place_type: string, country_code: string,
        bounding_box: struct<type: string, coordinates: array<array<array<double>>>>>
"""


def flat_tweets(nested: DataFrame) -> DataFrame:
    """Nested post records as rows of the tweet table."""
    from_path = {
        "user_id": "user.id", "user_id_str": "user.id_str", "user_name": "user.name", "user_screen_name": "user.screen_name",
        "coordinates_type": "coordinates.type", "coordinates": "coordinates.coordinates",
        "place_id": "place.id", "place_full_name": "place.full_name", "place_url": "place.url",
        "place_type": "place.place_type", "place_country_code": "place.country_code",
        "place_bbox_type": "place.bounding_box.type",
    }
    # The box is one ring of [lon, lat] pairs.
    ring = F.flatten(F.get("place.bounding_box.coordinates", 0))
    return nested.select(
        *[ring.alias(c) if c == "place_bbox" else F.col(from_path.get(c, c)).alias(c) for c in TWEET_SCHEMA.names]
    )


def nested_tweets(tweets: DataFrame) -> DataFrame:
    """Rows of the tweet table as nested records; a part without any value is null."""

    def part(**fields) -> Column:
        columns = {n: F.col(c) if isinstance(c, str) else c for n, c in fields.items()}
        some = reduce(or_, [c.isNotNull() for c in columns.values()])
        return F.when(some, F.struct(*[c.alias(n) for n, c in columns.items()]))

    size = F.size("place_bbox")
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(size, F.lit(1)), F.lit(2)), lambda i: F.slice("place_bbox", i, 2))
    ring = F.when(F.col("place_bbox").isNotNull(), F.array(F.when(size > 0, pairs).otherwise(F.array().cast("array<array<double>>"))))
    return tweets.select(
        "id", "id_str", "timestamp_ms", "text", "lang",
        part(id="user_id", id_str="user_id_str", name="user_name", screen_name="user_screen_name").alias("user"),
        part(type="coordinates_type", coordinates="coordinates").alias("coordinates"),
        part(
            id="place_id", full_name="place_full_name", url="place_url", place_type="place_type",
            country_code="place_country_code", bounding_box=part(type="place_bbox_type", coordinates=ring),
        ).alias("place"),
    )


def read_tweet_json(spark: SparkSession, path: str) -> DataFrame:
    """Nested post records, one JSON document a line, as rows of the tweet table; malformed fields become null."""
    return flat_tweets(spark.read.schema(NESTED_TWEET).json(path))


def write_tweet_json(tweets: DataFrame, path: str) -> None:
    """The format that ``read_tweet_json`` reads."""
    nested_tweets(tweets).write.json(path)
