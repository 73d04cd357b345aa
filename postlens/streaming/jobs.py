"""Structured Streaming jobs: labelling, running class counts, hourly counts, two-stream ingest.

Each job reads raw tweets as a stream with the declared schema, removes repeated
captures with streaming state, and hands every micro-batch to the batch
labelling code through ``foreachBatch``. Outputs are written per batch id with
``overwrite``, so a batch replayed after a restart replaces its own output
instead of adding to it; running totals are versioned by batch id the same way.
Together with the checkpointed offsets and state this gives exactly-once
results across stops and restarts.

Removing repeated captures by post id keeps one state entry per distinct id
seen, which is what an exact one-row-per-post result needs; on a cluster the
session should use the RocksDB state store provider so this state lives on
local disk and in the checkpoint rather than on the executor heap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.matching import post_classes
from ..operators.tokens import clean_post_tokens, stopword_set, with_shingles
from ..operators.dictionary import expanded_terms, usable_terms
from ..plans.common import hits_for
from ..schemas import TWEET_SCHEMA
from ..session import checkpoint_dir, output_root
from ..sources.tables import read_edges, read_seeds, read_stopwords
from ..sources.tweets import tweets_to_posts

# How long after its creation a capture may still arrive (posts arrive at most
# 5 days late; the margin keeps every one of them).
DEFAULT_LATENESS = "7 days"


def _paths(spark: SparkSession, name: str, out: str | None, ckpt: str | None) -> tuple[str, str]:
    run = uuid.uuid4().hex
    out = out or f"{output_root(spark)}/{name}/{run}"
    ckpt = ckpt or f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}/{run}"
    return out, ckpt


def tweet_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Raw tweet records of the files in ``folder`` matching ``pattern``, as a stream with the declared schema."""
    reader = spark.readStream.schema(TWEET_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _source(spark: SparkSession, base: str, table: str, source: tuple[str, str] | None) -> tuple[str, str]:
    """(folder, file pattern) of a stream: the caller's, else the table in ``base``, one file or a folder of parts."""
    if source:
        return source
    path = f"{base.rstrip('/')}/{table}.parquet"
    if _exists(spark, path, folder=True):
        return path, "*.parquet"
    if not _exists(spark, path):
        raise FileNotFoundError(f"no table to stream at {path}")
    return base, f"{table}.parquet"


def _exists(spark: SparkSession, path: str, folder: bool = False) -> bool:
    """Whether ``path`` exists (as a ``folder``), in whatever store it names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(found) and (not folder or fs.getFileStatus(found).isDirectory())


def fixed_dictionary(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Build the dictionary's (class, term) rows once, store them, and return the stored table.

    Every micro-batch matches against the same stored terms, so a restarted
    stream labels replayed batches, and new ones, exactly as before, even if the
    seeds have changed since.
    """
    if _exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    stop = stopword_set(read_stopwords(spark, base))
    terms = usable_terms(expanded_terms(read_seeds(spark, base), stop, read_edges(spark, base)))
    terms.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def label_batch(posts: DataFrame, stop: DataFrame, terms: DataFrame) -> DataFrame:
    """(id, timestamp, classes) for a static batch of posts (one row per id)."""
    toks = with_shingles(clean_post_tokens(posts, stop, carry=["timestamp"]))
    classes = post_classes(toks, hits_for(toks, terms))
    return toks.select("id", "timestamp").join(classes, "id")


def _latest_version(spark: SparkSession, folder: str, below: int) -> str | None:
    """Path of the newest complete version ``v=<n>`` of ``folder`` with n < ``below``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    best = None
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            n = int(name[2:])
            if n < below and (best is None or n > best):
                best = n
    return None if best is None else f"{folder}/v={best}"


def _merge_counts(spark: SparkSession, folder: str, batch_id: int, delta: DataFrame, keys: list[str]) -> None:
    """Write running totals version ``batch_id`` = previous version + ``delta`` (idempotent per batch)."""
    prev = _latest_version(spark, folder, batch_id)
    total = delta
    if prev is not None:
        total = spark.read.parquet(prev).unionByName(delta)
    total = total.groupBy(*keys).agg(F.sum("posts").cast("bigint").alias("posts"))
    total.write.mode("overwrite").parquet(f"{folder}/v={batch_id}")


def _read_latest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    latest = _latest_version(spark, folder, 1 << 62)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(latest)


def _run(query_builder, ckpt: str) -> None:
    q = query_builder.option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def post_stream_labelling(
    spark: SparkSession,
    base: str,
    out: str | None = None,
    checkpoint: str | None = None,
    source: tuple[str, str] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Label posts as they arrive and append them, one row per post id, to the labelled table."""
    out, ckpt = _paths(spark, "stream_labelled", out, checkpoint)
    compiled = fixed_dictionary(spark, base, f"{out}_dictionary")
    stop = stopword_set(read_stopwords(spark, base))
    posts = tweets_to_posts(tweet_stream(spark, *_source(spark, base, "tweets", source), files_per_batch=files_per_batch))
    unique = posts.dropDuplicates(["id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        labelled = label_batch(batch, stop, compiled).select("id", "classes")
        labelled.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    _run(unique.writeStream.foreachBatch(write_batch), ckpt)
    return spark.read.schema("id string, classes array<string>").parquet(out).select("id", "classes")


def class_counts_stream(
    spark: SparkSession,
    base: str,
    out: str | None = None,
    checkpoint: str | None = None,
    source: tuple[str, str] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running number of distinct posts per class, updated every batch."""
    out, ckpt = _paths(spark, "stream_class_counts", out, checkpoint)
    compiled = fixed_dictionary(spark, base, f"{out}_dictionary")
    stop = stopword_set(read_stopwords(spark, base))
    posts = tweets_to_posts(tweet_stream(spark, *_source(spark, base, "tweets", source), files_per_batch=files_per_batch))
    unique = posts.dropDuplicates(["id"])

    def update(batch: DataFrame, batch_id: int) -> None:
        labelled = label_batch(batch, stop, compiled)
        delta = labelled.select(F.explode("classes").alias("class")).groupBy("class").agg(
            F.count(F.lit(1)).cast("bigint").alias("posts")
        )
        _merge_counts(spark, out, batch_id, delta, ["class"])

    _run(unique.writeStream.foreachBatch(update), ckpt)
    return _read_latest(spark, out, "class string, posts bigint")


def hourly_class_counts_stream(
    spark: SparkSession,
    base: str,
    out: str | None = None,
    checkpoint: str | None = None,
    source: tuple[str, str] | None = None,
    files_per_batch: int | None = None,
    lateness: str = DEFAULT_LATENESS,
) -> DataFrame:
    """Posts per class per creation hour; late posts count in their own hour.

    Repeated captures are dropped by (id, creation time) under an event-time
    watermark, so the de-duplication state only holds the last ``lateness``.
    """
    out, ckpt = _paths(spark, "stream_hourly_counts", out, checkpoint)
    compiled = fixed_dictionary(spark, base, f"{out}_dictionary")
    stop = stopword_set(read_stopwords(spark, base))
    posts = tweets_to_posts(tweet_stream(spark, *_source(spark, base, "tweets", source), files_per_batch=files_per_batch))
    timed = posts.where(F.col("timestamp").isNotNull()).withColumn(
        "created", F.timestamp_millis("timestamp")
    )
    unique = timed.withWatermark("created", lateness).dropDuplicates(["id", "created"])

    def update(batch: DataFrame, batch_id: int) -> None:
        labelled = label_batch(batch.drop("created"), stop, compiled)
        hour = F.timestamp_millis(F.floor(F.col("timestamp") / 3_600_000) * 3_600_000)
        delta = labelled.select(hour.alias("hour"), F.explode("classes").alias("class")).groupBy(
            "hour", "class"
        ).agg(F.count(F.lit(1)).cast("bigint").alias("posts"))
        _merge_counts(spark, out, batch_id, delta, ["hour", "class"])

    _run(unique.writeStream.foreachBatch(update), ckpt)
    return _read_latest(spark, out, "hour timestamp, class string, posts bigint")


INGEST_COLUMNS = ["id", "timestamp", "text", "actor_id", "actor_name"]


def stream_dedup_ingest(
    spark: SparkSession,
    base: str,
    out: str | None = None,
    checkpoint: str | None = None,
    sources: tuple[tuple[str, str], tuple[str, str]] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest both collections as streams into one post table with one row per post id."""
    out, ckpt = _paths(spark, "stream_ingest", out, checkpoint)
    a, b = sources or (_source(spark, base, "tweets", None), _source(spark, base, "tweet_recrawl", None))
    both = tweets_to_posts(tweet_stream(spark, *a, files_per_batch=files_per_batch)).unionByName(
        tweets_to_posts(tweet_stream(spark, *b, files_per_batch=files_per_batch))
    )
    unique = both.select(*INGEST_COLUMNS).dropDuplicates(["id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    _run(unique.writeStream.foreachBatch(write_batch), ckpt)
    schema = "id string, timestamp bigint, text string, actor_id string, actor_name string"
    return spark.read.schema(schema).parquet(out).select(*INGEST_COLUMNS)
