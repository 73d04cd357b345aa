"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each group of near copies stays, secrets are
blacked out, sources are repeated or thinned to their target weights, and what is left
is packed into sequences of token ids. Each stage takes the session, the documents
that the stage before left, and the folder of tables; its result is written as Parquet
and read again by the next. All stages but the last return the columns they get.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import mixing, near_copies, packing, secrets, toxicity
from postlens.llm.tables import stored
from postlens.llm.word_tokens import default_tokenizer_file
from postlens.session import bounded_broadcast, table_path


def set_aside(docs: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with names for its other columns that no stage uses, and what gives the old names back."""
    names = {c: c if c in ("doc_id", "text", "source", "n_chars") else f"_kept_{i}" for i, c in enumerate(docs.columns)}
    renamed = docs.select(*[F.col(f"`{old}`").alias(new) for old, new in names.items()])
    return renamed, lambda out: out.select(*[F.col(new).alias(old) for old, new in names.items()])


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the bound for rejection.

    Null and empty texts are scored too. If the labels don't hold both toxic and other
    documents, nothing can be learned and every document stays.
    """
    model = toxicity.model_for(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    if model.trees is None:
        return docs
    rows, named = set_aside(docs)
    scored = model.score(rows.withColumn("_text", F.col("text")))
    return named(scored.filter(F.col("score") < toxicity.REJECT).withColumnRenamed("_text", "text"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Groups share 80 percent of their five-word shingles. Documents without words are no
    copies and stay. Rows count by doc_id and text together, so of two texts under one
    doc_id each has its own fate; rows equal in both become one.
    """
    name = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.coalesce("text", F.lit("")), F.col("text").isNull())
    rows, named = set_aside(docs)
    rows = rows.withColumn("_name", name)
    groups = stored(near_copies.near_copies(rows.select(F.col("_name").alias("doc_id"), "text")), "near-copies")
    several = stored(groups.groupBy("component_id").count().filter("count > 1").select("component_id"), "copied")
    members = groups.join(bounded_broadcast(several), "component_id").select("component_id", F.col("doc_id").alias("_name")).distinct()
    members = stored(members.join(rows.select("_name", "doc_id"), "_name"), "copies")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_name"))["_name"].alias("_name"))
    copies = bounded_broadcast(stored(members.select("_name").distinct().join(first.select("_name"), "_name", "left_anti"), "dropped"))
    repeated = bounded_broadcast(stored(members.groupBy("_name").count().filter("count > 1").select("_name"), "repeated"))
    left = rows.join(copies, "_name", "left_anti")
    once = left.join(repeated, "_name", "left_anti")
    return named(once.unionByName(left.join(repeated, "_name", "left_semi").dropDuplicates(["_name"])))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Black out the secrets in each text; every document stays, and null and empty texts stay as they are."""
    rows, named = set_aside(docs)
    found = secrets.find_secrets(rows)
    some = F.size("secret_spans") > 0
    clean = found.withColumn("text", secrets.redacted(F.col("text"), F.col("secret_spans")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", F.when(some, length).otherwise(F.col("n_chars")))
    return named(clean)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source until their words reach its target.

    Null sources form one source. Documents without words add nothing to a target; they
    are repeated or left out at their source's rate like any other.
    """
    rows, named = set_aside(docs)
    return named(mixing.repeated(mixing.mix_sources(rows)))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into training sequences, a row for each piece.

    A null or empty text is a document of the end id alone.
    """
    return packing.pack_documents(docs, default_tokenizer_file())


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", one_of_each),
    ("secrets", without_secrets),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
