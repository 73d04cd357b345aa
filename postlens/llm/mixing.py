"""Mixing document sources to target weights by repeating or thinning documents.

The sizes of all documents are summed per source, each source gets a target by
its weight, and the ratio of target to size is its repetition rate. A document is
then taken floor(rate) times, and once more with a probability equal to the
fraction, decided by a seeded hash of the document. All of it is DataFrame work:
small aggregates per source, joined back to the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import bounded_broadcast, materialize, table_path

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Steps in which a source's documents are drawn, and into which the step at the bound is split again.
DRAWS = 4096
WORDS = r"[^\x20\x09-\x0D]+"


def n_words(text) -> F.Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """(source, size) rows, one per source -> source, source_size, target.

    Sources in code-point order, null last, take the weights in turn. A target is
    its weight's share of all sizes but at most ``max_repeats`` times the source;
    what a source can't take goes to the others by weight. So all targets are
    min(most, weight * level) for one level: sources are passed in the order in
    which a rising level fills them, until the level for the rest is no longer
    above the next one's. The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    most = F.col("source_size") * F.lit(float(max_repeats))
    ranked = (
        sizes.select("source", F.col("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("most", most)
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    filling = Window.orderBy("full_at", F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / weight_left)
    # The first source that the level doesn't fill sets it for itself and all after it.
    place = F.struct("full_at", F.col("source").isNull(), "source", "level")
    level = F.min(F.when(F.col("level") <= F.col("full_at"), place)).over(everything)["level"]
    return levels.withColumn("level", level).select(
        "source",
        "source_size",
        F.least("most", F.coalesce(F.col("weight") * F.col("level"), F.col("most"))).alias("target"),
    )


def draw(seed: int) -> F.Column:
    """A whole number from 0 to DRAWS ** 2 - 1, drawn by a seeded hash of the document."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(DRAWS**2))


def rated(targets: DataFrame) -> DataFrame:
    """source_targets' rows with ``copies`` of every document, and the words ``wanted`` of those taken once more."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    return targets.withColumn("copies", F.floor(rate)).withColumn("wanted", (rate - F.floor(rate)) * F.col("source_size"))


def steps_below(drawn: DataFrame, wanted: DataFrame, nearest: bool) -> DataFrame:
    """source, step and words: how many steps from the lowest on have the words that are ``wanted``.

    ``drawn`` has the sizes by source and step, at most DRAWS rows a source. The steps
    have no more words than wanted, or with ``nearest`` those that come nearest to it.
    """
    lower = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    upto = drawn.select("source", (F.col("step") + 1).alias("step"), F.sum("size").over(lower).alias("words"))
    none = wanted.select("source", F.lit(0).cast("long").alias("step"), F.lit(0).cast("long").alias("words"))
    off = F.abs(F.col("words") - F.col("wanted")) if nearest else F.when(F.col("words") <= F.col("wanted"), -F.col("words"))
    bounds = wanted.select(F.col("source").alias("_source"), "wanted").join(
        upto.unionByName(none), F.col("_source").eqNullSafe(F.col("source"))
    )
    best = F.min(F.when(off.isNotNull(), F.struct(off.alias("off"), "step", "words")))
    return bounds.groupBy("_source").agg(best.alias("best")).select(F.col("_source").alias("source"), "best.step", "best.words")


def draws_below(sized: DataFrame, drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """source_targets' rows with ``copies`` (of every document) and ``below``: who is taken once more.

    A document is taken once more if its draw is below the fraction of the rate. Long
    documents make the words so taken stray from that fraction, so the bound is moved to
    where the words of all lower draws come nearest to it: first to a whole step of
    ``drawn``, then within the next one, so that sources of very small rates are met too.
    """
    wanted = materialize(rated(targets))
    first = materialize(steps_below(drawn, wanted, nearest=False).select(F.col("source").alias("_source"), "step", "words"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    at_bound = sized.join(bounded_broadcast(first), same & (F.floor(F.col("_draw") / DRAWS) == F.col("step")))
    inside = at_bound.groupBy("source", (F.col("_draw") % DRAWS).alias("step")).agg(F.sum("size").alias("size"))
    rest = wanted.join(first, same).select("source", (F.col("wanted") - F.col("words")).alias("wanted"))
    second = steps_below(materialize(inside), materialize(rest), nearest=True).select(F.col("source").alias("_again"), F.col("step").alias("fine"))
    return (
        wanted.join(first, same).join(second, F.col("source").eqNullSafe(F.col("_again")))
        .select("_source", "source_size", "target", "copies", (F.col("step") * DRAWS + F.col("fine")).alias("below"))
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 17
) -> DataFrame:
    """``docs`` with size, source_size, target (its source's) and copies (how often the mix takes it).

    Size is a text's number of words. The decision depends on doc_id, text and
    ``seed`` and on the sizes per source, so reruns agree and repeated rows fare
    alike. Null and empty texts have size 0; null sources form one source; a
    source of size 0 has target 0 and is left out; an empty table gives no rows.
    Columns of ``docs`` named like the added ones are replaced.
    """
    added = ("size", "source_size", "target", "copies")
    sized = docs.drop(*added).withColumn("size", n_words(F.col("text"))).withColumn("_draw", draw(seed))
    drawn = materialize(sized.groupBy("source", F.floor(F.col("_draw") / DRAWS).alias("step")).agg(F.sum("size").alias("size")))
    targets = source_targets(drawn.groupBy("source").agg(F.sum("size").alias("size")), weights, max_repeats)
    plan = bounded_broadcast(materialize(draws_below(sized, drawn, materialize(targets))))
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", F.col("copies") + (F.col("_draw") < F.col("below")).cast("long"))
        .drop("_source", "_draw", "below")
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as its ``copies`` says, without the added columns."""
    return (
        mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
        .drop("_copy", "size", "source_size", "target", "copies")
    )


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document of ``documents`` the mix takes."""
    mixed = mix_sources(spark.read.parquet(table_path(base, "documents")))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
