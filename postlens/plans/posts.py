"""Jobs over the post collections: projection, token chain steps, exports, collection merges.

Each public function takes ``(spark, base)`` — the session and the folder of
input tables — plus optional parameters, and returns a DataFrame. Jobs that
write a table write it below the session's output folder and return the table
as read back, so the result is exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions.text import fold, noise_filter, shingles, split_tokens
from ..operators.stemming import stemmed_vocabulary
from ..operators.tokens import remove_stopwords, stopword_set
from ..schemas import POST_SCHEMA
from ..session import fresh_path, materialize
from ..sinks.files import read_csv, write_csv, write_table
from ..sources.tables import read_seeds, read_tweets
from ..sources.tweets import (
    bbox_centre_latitude,
    bbox_centre_longitude,
    distinct_posts,
    language,
    point_latitude,
    point_longitude,
    prefixed,
)
from . import common


# ---------------------------------------------------------------- projection


def posts_from_tweets(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Flatten raw tweets into the 19-column post table, write it, return it as stored."""
    path = path or fresh_path(spark, "posts")
    write_table(common.posts(spark, base), path)
    return spark.read.schema(POST_SCHEMA).parquet(path)


def _distinct_tweets(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return read_tweets(spark, base).select("id", *cols).dropDuplicates(["id"])


def tweet_language(spark: SparkSession, base: str) -> DataFrame:
    """Post language per distinct tweet id; the collector's 'in' becomes 'id'."""
    t = _distinct_tweets(spark, base, "lang")
    return t.select("id", language(F.col("lang")).alias("language"))


def tweet_point(spark: SparkSession, base: str) -> DataFrame:
    """Exact location of posts with a 'Point' of at least two numbers."""
    # Captures are filtered before one row per id is kept, so a post counts as
    # located when any of its captures carries a valid point.
    t = read_tweets(spark, base).select("id", "coordinates_type", "coordinates")
    lat = point_latitude(F.col("coordinates_type"), F.col("coordinates"))
    lon = point_longitude(F.col("coordinates_type"), F.col("coordinates"))
    ok = (F.col("coordinates_type") == "Point") & (F.size("coordinates") >= 2)
    return t.where(ok).select("id", lat.alias("latitude"), lon.alias("longitude")).dropDuplicates(["id"])


def tweet_place_centre(spark: SparkSession, base: str) -> DataFrame:
    """Centre of the place bounding box for posts whose box has at least three corners."""
    t = read_tweets(spark, base).select("id", "place_id", "place_bbox")
    return t.where(F.size("place_bbox") >= 6).select(
        "id",
        prefixed(F.col("place_id")).alias("place_id"),
        bbox_centre_latitude(F.col("place_bbox")).alias("latitude"),
        bbox_centre_longitude(F.col("place_bbox")).alias("longitude"),
    ).dropDuplicates(["id"])


# ---------------------------------------------------------------- token chain steps


def text_fold(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased, ASCII-folded text per distinct post."""
    p = common.unique_posts(spark, base)
    return p.select("id", fold(F.col("text")).alias("folded"))


def tokenize(spark: SparkSession, base: str) -> DataFrame:
    """Folded text split at single whitespace characters, with token statistics."""
    p = common.unique_posts(spark, base).select("id", fold(F.col("text")).alias("folded"))
    tokens = split_tokens(F.col("folded"))
    return p.select(
        "id",
        tokens.alias("tokens"),
        F.size(tokens).alias("tokens_num"),
        F.coalesce(F.char_length("folded"), F.lit(0)).alias("tokenized_length"),
    )


def noise_token_filter(spark: SparkSession, base: str, min_length: int = 3) -> DataFrame:
    """Tokens without mentions, links, punctuation and short tokens; length of the folded text kept."""
    t = tokenize(spark, base)
    tokens = noise_filter(F.col("tokens"), min_length)
    return t.select("id", tokens.alias("tokens"), F.size(tokens).alias("tokens_num"), "tokenized_length")


def stopword_filter(spark: SparkSession, base: str, words: DataFrame | None = None) -> DataFrame:
    """Cleaned tokens without stopwords and the rebuilt text.

    ``words`` is an alternative word list (a DataFrame with a ``term`` column, or
    one ``language``/``term`` table); by default the stopword table of ``base``.
    """
    if words is None:
        stop = common.stopwords(spark, base)
    else:
        if "language" not in words.columns:
            words = words.select(F.lit(None).cast("string").alias("language"), "term")
        stop = stopword_set(words)
    noisy = noise_token_filter(spark, base).select("id", "tokens")
    kept = remove_stopwords(noisy, "id", "tokens", stop)
    tokenized = F.array_join("tokens", " ")
    return kept.select(
        "id",
        "tokens",
        tokenized.alias("tokenized"),
        F.size("tokens").alias("tokens_num"),
        F.char_length(tokenized).alias("tokenized_length"),
    )


def shingles_job(spark: SparkSession, base: str, max_n: int = 2) -> DataFrame:
    """Cleaned tokens followed by all 2..max_n-grams."""
    t = common.clean_tokens(spark, base)
    tokens = shingles(F.col("tokens"), max_n)
    return t.select("id", tokens.alias("tokens"), F.size(tokens).alias("tokens_num"))


def token_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Per (language, cleaned token): occurrences and number of posts holding it."""
    t = common.clean_tokens(spark, base, carry=["language"])
    per_post = t.select("id", "language", F.explode("tokens").alias("token")).groupBy(
        "id", "language", "token"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("language", "token").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("posts")
    )


def token_stems(spark: SparkSession, base: str) -> DataFrame:
    """The post vocabulary per language with each token's stem (every distinct token stemmed once)."""
    return stemmed_vocabulary(token_vocabulary(spark, base)).select(
        "language", "token", "stem", "occurrences", "posts"
    )


# ---------------------------------------------------------------- inspection and scans


def post_head(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """First ``n`` posts by timestamp (nulls last), then id, then actor name."""
    p = common.posts(spark, base)
    order = [F.col("timestamp").asc_nulls_last(), F.col("id").asc(), F.col("actor_name").asc()]
    return p.orderBy(*order).limit(n).select("id", "timestamp", "text")


_SCAN_COLUMNS = ["id", "id_str", "timestamp_ms", "text", "lang"]
# Above this many rows (skip + limit) the ordered scan numbers rows in parallel
# instead of keeping the first rows of every partition in memory.
TAKE_ORDERED_MAX = 100_000


def ordered_slice(df: DataFrame, order: list, skip: int = 0, limit: int = 0) -> DataFrame:
    """Rows ``skip`` .. ``skip+limit`` of ``df`` in a total order (``limit`` 0 = to the end)."""
    if skip == 0 and limit == 0:
        return df.orderBy(*order)
    if limit > 0 and skip + limit <= TAKE_ORDERED_MAX:
        return df.orderBy(*order).offset(skip).limit(limit) if skip else df.orderBy(*order).limit(limit)
    # Range-partitioned sort, written once so partition boundaries stay fixed, then
    # global row numbers from per-partition counts (one small table).
    ordered = materialize(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()))
    numbered = ordered.withColumn("_mid", F.monotonically_increasing_id())
    numbered = materialize(numbered)
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    rows = numbered.join(F.broadcast(offsets), "_pid")
    pos = F.col("_before") + F.col("_mid") - F.col("_first")
    cond = pos >= skip
    if limit > 0:
        cond = cond & (pos < skip + limit)
    return rows.where(cond).drop("_pid", "_mid", "_first", "_before").orderBy(*order)


def tweets_scan_query_limit_skip(
    spark: SparkSession, base: str, where: str | None = None, skip: int = 0, limit: int = 0
) -> DataFrame:
    """Raw tweets passing ``where`` (a SQL condition), ordered by id then all columns, sliced."""
    t = read_tweets(spark, base)
    if where:
        t = t.where(F.expr(where))
    order = [F.col("id")] + [F.col(c) for c in t.columns if c != "id"]
    return ordered_slice(t, order, skip, limit).select(*_SCAN_COLUMNS)


def late_arrival_profile(spark: SparkSession, base: str, chunk_rows: int = 1_000_000) -> DataFrame:
    """Rows per lateness bucket, lateness measured against the latest earlier creation time.

    Arrival order is file order (file name, then row position). The running
    maximum is computed in parallel: a per-chunk maximum, a prefix over the
    (few) chunks, and a running maximum inside each chunk.
    """
    t = read_tweets(spark, base).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
        F.trim("timestamp_ms").try_cast("bigint").alias("ts"),
    ).where(F.col("ts").isNotNull())
    t = t.withColumn("chunk", F.floor(F.col("row") / chunk_rows))
    chunk_max = t.groupBy("file", "chunk").agg(F.max("ts").alias("cmax"))
    before = Window.orderBy("file", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.select("file", "chunk", F.max("cmax").over(before).alias("prev_chunks_max"))
    inside = Window.partitionBy("file", "chunk").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("prev_rows_max", F.max("ts").over(inside))
    t = t.join(F.broadcast(prefix), ["file", "chunk"])
    earlier = F.greatest("prev_chunks_max", "prev_rows_max")
    d = earlier - F.col("ts")
    bucket = (
        F.when(earlier.isNull() | (d <= 0), "on_time")
        .when(d < 3_600_000, "under_1h")
        .when(d < 86_400_000, "1h_to_1d")
        .otherwise("over_1d")
    )
    counts = t.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    names = spark.createDataFrame(
        [("on_time", 0), ("under_1h", 1), ("1h_to_1d", 2), ("over_1d", 3)], "bucket string, o int"
    )
    return (
        names.join(counts, "bucket", "left")
        .select("bucket", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "o")
        .orderBy("o")
        .drop("o")
    )


# ---------------------------------------------------------------- collections


def post_collections_concat(spark: SparkSession, base: str) -> DataFrame:
    """Posts of both collections, every row kept, with the collection name."""
    cols = ["id", "text", "timestamp", "actor_id"]
    a = common.posts(spark, base, "tweets").select(*cols, F.lit("tweets").alias("collection"))
    b = common.posts(spark, base, "tweet_recrawl").select(*cols, F.lit("tweet_recrawl").alias("collection"))
    return a.unionByName(b)


_DEDUP_COLUMNS = ["id", "timestamp", "text", "language", "actor_id", "actor_name", "place_id"]


def upsert_by_id(spark: SparkSession, table: str, updates: DataFrame, key: str = "id") -> DataFrame:
    """Upsert ``updates`` into the versioned table folder ``table`` by ``key``; return the new version.

    Versions live in ``<table>/v=<n>``; the newest is the table. An update row
    replaces the stored row of its key; keys only stored stay. Running the same
    upsert again produces the same row set.
    """
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    if fs.exists(jvm_path):
        for st in fs.listStatus(jvm_path):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
                versions.append(int(name[2:]))
    updates = updates.dropDuplicates([key])
    if versions:
        current = spark.read.parquet(f"{table}/v={max(versions)}")
        kept = current.join(updates.select(key), key, "left_anti")
        merged = updates.select(*current.columns).unionByName(kept)
        nxt = max(versions) + 1
    else:
        merged, nxt = updates, 0
    write_table(merged, f"{table}/v={nxt}")
    return spark.read.parquet(f"{table}/v={nxt}")


def post_collection_dedup(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """One row per post id over both collections: the recrawl upserted into the main collection."""
    table = table or fresh_path(spark, "post_table")
    main = distinct_posts(common.posts(spark, base, "tweets")).select(*_DEDUP_COLUMNS)
    upsert_by_id(spark, table, main)
    recrawl = common.posts(spark, base, "tweet_recrawl").select(*_DEDUP_COLUMNS)
    return upsert_by_id(spark, table, recrawl)


def recrawl_new_posts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct posts of the second collection that the first one missed."""
    re = read_tweets(spark, base, "tweet_recrawl").select("id", "id_str", "timestamp_ms").dropDuplicates(["id"])
    main = read_tweets(spark, base, "tweets").select("id")
    return re.join(main, "id", "left_anti")


def collection_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of both collections, the seeds, the expanded dictionary and the dataset."""
    from .dataset import labelled_dataset_rows
    from .dictionary import expand_union

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("object"), "rows")

    parts = [
        counted("tweets", common.posts(spark, base, "tweets")),
        counted("tweet_recrawl", common.posts(spark, base, "tweet_recrawl")),
        counted("seeds", read_seeds(spark, base)),
        counted("expanded_dictionary", expand_union(spark, base)),
        counted("dataset", labelled_dataset_rows(spark, base)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- exports


_CSV_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("timestamp", LongType()),
        StructField("language", StringType()),
        StructField("tokens", StringType()),
    ]
)


def posts_csv_export(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Tokenised posts (tokens with bigrams, joined by blanks) as header CSV; refuses an existing folder."""
    path = path or fresh_path(spark, "posts_csv")
    toks = common.shingled_tokens(spark, base, carry=["timestamp", "language"])
    write_csv(toks.select("id", "timestamp", "language", "tokens"), path, mode="errorifexists")
    return read_csv(spark, path, _CSV_SCHEMA)


def posts_json_documents(posts: DataFrame) -> DataFrame:
    """(id, created_at, doc): doc holds every non-null column, the creation time as an ISO-8601 UTC instant."""
    created = F.timestamp_millis("timestamp")
    cols = [c for c in posts.columns if c != "timestamp"]
    doc = F.to_json(
        F.struct(*cols[:2], created.alias("created_at"), *cols[2:]),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"},
    )
    return posts.select("id", created.alias("created_at"), doc.alias("doc"))


def posts_json_export(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Append posts as JSON documents to ``path`` and return the appended documents."""
    path = path or fresh_path(spark, "posts_json")
    docs = posts_json_documents(common.posts(spark, base))
    docs.write.mode("append").json(path)
    return docs



# SQL statements (DuckDB dialect, tables as views under their names) for the
# per-post location and language fields; the tests compare each job with it.
TWEET_LANGUAGE_SQL = """
SELECT DISTINCT id, CASE WHEN lang = 'in' THEN 'id' ELSE lang END AS language FROM tweets
"""

TWEET_POINT_SQL = """
SELECT DISTINCT id, coordinates[2] AS latitude, coordinates[1] AS longitude
FROM tweets
WHERE coordinates_type = 'Point' AND len(coordinates) >= 2
"""

TWEET_PLACE_CENTRE_SQL = """
SELECT DISTINCT id, 'twitter-' || place_id AS place_id,
       (place_bbox[2] + place_bbox[4]) / 2 AS latitude, (place_bbox[1] + place_bbox[5]) / 2 AS longitude
FROM tweets
WHERE len(place_bbox) >= 6
"""

RECRAWL_NEW_POSTS_SQL = """
SELECT DISTINCT r.id, r.id_str, r.timestamp_ms
FROM tweet_recrawl r
WHERE NOT EXISTS (SELECT 1 FROM tweets t WHERE t.id = r.id)
"""

_CONCAT_PART_SQL = r"""
SELECT 'twitter-' || id_str AS id, regexp_replace(text, '[\r\n]', '', 'g') AS text,
       TRY_CAST(trim(timestamp_ms) AS BIGINT) AS "timestamp", 'twitter-' || user_id_str AS actor_id,
       '{table}' AS collection
FROM {table}
"""

POST_COLLECTIONS_CONCAT_SQL = (
    _CONCAT_PART_SQL.format(table="tweets") + "UNION ALL" + _CONCAT_PART_SQL.format(table="tweet_recrawl")
)

# With the default parameters (no filter, no skip, no limit) the scan returns every row.
TWEETS_SCAN_SQL = """
SELECT id, id_str, timestamp_ms, text, lang FROM tweets
"""

POST_HEAD_SQL = r"""
SELECT 'twitter-' || id_str AS id, TRY_CAST(trim(timestamp_ms) AS BIGINT) AS "timestamp",
       regexp_replace(text, '[\r\n]', '', 'g') AS text
FROM tweets
ORDER BY 2 ASC NULLS LAST, 1, user_name
LIMIT 20
"""
