"""Jobs that keep written tables up to date: labels after a change of the seeds, and versions of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.matching import post_classes, term_hits, vocabulary
from ..operators.tokens import with_shingles
from ..session import bounded_broadcast, fresh_path, materialize
from ..settings import DEFAULT, Labelling
from ..sinks.buckets import DEFAULT_BUCKETS, BucketTable
from ..sources.tables import read_seeds, read_table
from . import common

# ---------------------------------------------------------------- labels after a change of the seeds


def _terms(spark: SparkSession, base: str, seeds: DataFrame, settings: Labelling) -> DataFrame:
    terms = common.dictionary_rows(spark, base, settings=settings, seeds=seeds)
    return materialize(terms.where("class is not null"))


def label_all(spark: SparkSession, base: str, table: BucketTable, seeds: DataFrame, settings: Labelling = DEFAULT) -> None:
    """Write the labelled table of all posts: id, unigrams (its cleaned tokens) and classes.

    The dictionary's terms and the posts' vocabulary are stored beside it for later updates.
    """
    terms = _terms(spark, base, seeds, settings)
    toks = common.stored_tokens(spark, base, word_length=settings.word_length)
    words = materialize(vocabulary(toks))
    hits = term_hits(words, terms, settings.similarity, settings.min_length)
    rows = toks.select("id", "unigrams").join(post_classes(toks, hits), "id")
    table.replace(rows, terms=terms, vocabulary=words)


def relabel(spark: SparkSession, base: str, table: BucketTable, seeds: DataFrame, settings: Labelling = DEFAULT) -> DataFrame:
    """Bring a table of ``label_all`` to the state that ``seeds`` give; returns the posts whose classes changed.

    Only terms that came or went are matched against the stored vocabulary. Posts that
    hold a token so hit are labelled anew, and only their buckets are written. The new
    terms are stored last: an update that stopped midway is done again in full.
    """
    terms = _terms(spark, base, seeds, settings)
    known = table.beside("terms")
    changed = terms.exceptAll(known).unionByName(known.exceptAll(terms))
    moved = term_hits(table.beside("vocabulary"), changed, settings.similarity, settings.min_length)
    moved = bounded_broadcast(moved.select("token").distinct())
    posts = with_shingles(table.rows().withColumn("tokens", F.col("unigrams")))
    touched = posts.select("id", F.explode("tokens").alias("token")).join(moved, "token", "left_semi").select("id").distinct()
    affected = materialize(posts.join(bounded_broadcast(materialize(touched)), "id", "left_semi"))
    hits = term_hits(materialize(vocabulary(affected)), terms, settings.similarity, settings.min_length)
    new = materialize(post_classes(affected, hits).withColumnRenamed("classes", "new_classes"))
    buckets = [r.bucket for r in affected.select("bucket").distinct().collect()]
    if buckets:
        rows = table.rows(buckets).join(new, "id", "left")
        table.replace(rows.select("id", "unigrams", F.coalesce("new_classes", "classes").alias("classes")), terms=terms)
    return (
        affected.select("id", F.col("classes").alias("old_classes")).join(new, "id")
        .where(F.col("old_classes") != F.col("new_classes"))
    )


def relabel_after_seed_update(
    spark: SparkSession, base: str, path: str | None = None, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Posts whose classes change once curators' own seeds (source 'manual') join the others.

    The labelled table at ``path`` is first written from the other seeds, unless it is
    there already, and then updated. Returns id, old_classes and new_classes.
    """
    table = BucketTable(spark, path or fresh_path(spark, "labelled_by_bucket"), buckets=buckets)
    seeds = read_seeds(spark, base)
    if not table.exists():
        label_all(spark, base, table, seeds.where("source is null or source <> 'manual'"))
    return relabel(spark, base, table, seeds)


# ---------------------------------------------------------------- versions of posts

_CONTENT = ("user_name", "text", "place_id", "place_full_name")
_DAY = 86_400_000


def _runs(rows: DataFrame, *within: str) -> DataFrame:
    """Join neighbouring rows of equal content, by valid_from within each group of ``within``."""
    order = Window.partitionBy(*within).orderBy("valid_from")
    content = F.struct(*_CONTENT)
    starts = (~F.lag(content).over(order).eqNullSafe(content)).cast("int")
    numbered = rows.withColumn("_start", starts).withColumn("_run", F.sum("_start").over(order))
    first = [F.first(c).alias(c) for c in _CONTENT]
    return numbered.groupBy(*within, "_run").agg(
        *first, F.min("valid_from").alias("valid_from"), F.sum("captures").alias("captures")
    )


def versions_of(captures: DataFrame) -> DataFrame:
    """The versions of each post from its captures, one row for each moment.

    Captures are first joined to runs day by day and those runs then per post, so a post
    that is captured without end doesn't bring all its captures into one task.
    """
    single = captures.select(
        "id", *_CONTENT, F.col("captured_ms").alias("valid_from"), F.lit(1).cast("long").alias("captures"),
        F.floor(F.col("captured_ms") / _DAY).alias("_day"),
    )
    runs = _runs(_runs(single, "id", "_day"), "id")
    order = Window.partitionBy("id").orderBy("valid_from")
    return runs.select(
        "id", F.row_number().over(order).cast("int").alias("version"), *_CONTENT, "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), "captures",
    )


def add_captures(captures: BucketTable, versions: BucketTable, delivery: DataFrame) -> None:
    """Merge a delivery of captures into both tables; a repeated or late one gives the same rows.

    Only the buckets of delivered posts are read and written. Captures are stored first:
    if the run stops before the versions are, delivering again mends them.
    """
    rows = materialize(delivery.select("id", "captured_ms", *_CONTENT).dropDuplicates(["id", "captured_ms"]))
    buckets = [r.bucket for r in rows.select(captures.bucket()).distinct().collect()]
    if not buckets:
        return
    if captures.exists():
        rows = rows.unionByName(captures.rows(buckets).drop("bucket")).dropDuplicates(["id", "captured_ms"])
    captures.replace(rows)
    versions.replace(versions_of(captures.rows(buckets)))


def post_version_history(
    spark: SparkSession, base: str, path: str | None = None, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Every version of each post, with the time it was current, from the captures of both collections.

    The main collection's captures are delivered first, then those of the recrawl.
    """
    path = path or fresh_path(spark, "post_versions")
    captures, versions = (BucketTable(spark, f"{path}/{name}", buckets=buckets) for name in ("captures", "versions"))
    log = read_table(spark, base, "post_captures")
    for delivery in (log.where("collection = 'tweets'"), log.where("collection <> 'tweets'")):
        add_captures(captures, versions, delivery)
    if not versions.exists():
        return versions_of(log)
    return versions.rows().drop("bucket")


def recrawl_changed_fields(spark: SparkSession, base: str) -> DataFrame:
    """Which of author name, place and text differ between captures, for posts that both collections captured."""
    log = read_table(spark, base, "post_captures")

    def differs(column: str):
        # Null sorts as a value of its own.
        value = F.struct(F.col(column).isNull(), F.col(column))
        return F.min(value) != F.max(value)

    fields = {"author_name": ["user_name"], "place": ["place_id", "place_full_name"], "text": ["text"]}
    flags = {name: [differs(c) for c in columns] for name, columns in fields.items()}
    changed = F.array_compact(F.array(*[F.when(f[0] if len(f) == 1 else f[0] | f[1], n) for n, f in flags.items()]))
    both = F.max(F.col("collection") == "tweets") & F.max(F.col("collection") == "tweet_recrawl")
    found = log.groupBy("id").agg(changed.alias("changed"), F.countDistinct("captured_ms").alias("captures"), both.alias("both"))
    return found.where("both").drop("both")
