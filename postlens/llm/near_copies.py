"""Groups of documents whose n-gram sets are nearly the same.

A size-aware heavy-light join: small sets meet by the subsets they enumerate, large
sets in inverted lists (``shingle_keys``), and the exact similarity decides. Work is
done on distinct sets, so exact copies cost nothing. A list of many sets is first
compared with one of them, its centre: all that link with it form one group without
being compared with each other. Only sets of one list that are still in different groups
are then compared directly, so no link that would join two groups is missed.

Sketches rule out most false candidates before whole sets are moved: a short one inside
the joins, and for long texts one that grows with the set.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import bounded_broadcast, table_path
from . import shingle_keys
from .components import components
from .tables import stored

_SLICES = 64
#: Numbers whose xor with the set ids gives the orders.
_ORDERS = (0, 0x5555555555555555, 0x3333333333333333, 0x0F0F0F0F0F0F0F0F)
#: Parts among which the rows of a large group are dealt when its result is joined back.
_SALTS = 32
#: So many of its lists a set names to others, so that two sets meet in one of them only.
_FIRST_LISTS = 12


def common_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """The order of magnitude of each shingle counter over all texts (one byte for each)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << shingle_keys.COUNTER_BITS, np.int64)
        for batch in batches:
            sets = [shingle_keys.shingle_set(t, words) for t in batch.column(0).cast(pa.binary()).to_pylist()]
            if sets:
                total += shingle_keys.counters(sets)
        yield sliced(dict(enumerate(np.split(total, _SLICES))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[k] = total.get(k, 0) + np.frombuffer(counts, np.int64)
        yield sliced(total)

    def sliced(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        columns = [pa.array(parts, pa.int32()), pa.array([x.tobytes() for x in parts.values()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["slice", "counts"])

    kind = "slice int, counts binary"
    rows = texts.select("text").mapInArrow(count, kind).repartition(_SLICES, "slice").mapInArrow(add, kind).collect()
    total = np.zeros(1 << shingle_keys.COUNTER_BITS, np.int64)
    for k, counts in rows:
        np.split(total, _SLICES)[k][:] = np.frombuffer(counts, np.int64)
    return shingle_keys.magnitude(total)


def keyed_sets(texts: DataFrame, words: int, similarity: int) -> DataFrame:
    """doc_id, n_shingles, set_id and the set's keys; a task gives the keys of equal sets once."""
    common = texts.sparkSession.sparkContext.broadcast(common_shingles(texts, words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            sizes, names, sketches, fine, keys = [], [], [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                s = shingle_keys.shingle_set(text, words)
                name = shingle_keys.set_id(s)
                new = len(s) and name not in seen
                seen.add(name)
                sizes.append(len(s))
                names.append(name)
                sketches.append(shingle_keys.parities(s, shingle_keys.SKETCH_BITS) if new else None)
                bits = shingle_keys.fine_bits(len(s))
                fine.append(shingle_keys.parities(s, bits) if new and bits else None)
                keys.append(shingle_keys.keys(s, similarity, common.value).view(np.int64) if new else None)
            columns = [
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                *(pa.array(x, pa.list_(pa.int64())) for x in (sketches, fine, keys)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_id", "sketch", "fine", "keys"])

    return texts.mapInArrow(
        describe, "doc_id long, n_shingles long, set_id long, sketch array<long>, fine array<long>, keys array<long>"
    )


def may_link(similarity: int) -> Column:
    """Whether sizes ``n`` and sketches of the rows ``x`` and ``y`` leave a link possible."""
    differ = sum(
        (F.bit_count(F.col("x.sketch")[k].bitwiseXOR(F.col("y.sketch")[k])) for k in range(shingle_keys.SKETCH_BITS // 64)),
        F.lit(0),
    )
    sizes = 100 * F.least("x.n", "y.n") >= similarity * F.greatest("x.n", "y.n")
    return sizes & (differ * (100 + similarity) <= _most(similarity))


def _most(similarity: int) -> Column:
    """In how many shingles linked sets differ at most, times 100 + similarity."""
    return (F.col("x.n") + F.col("y.n")) * (100 - similarity)


def may_link_closely(similarity: int) -> Column:
    """The same by the sketches that grow with the sets; true where a set has none."""

    def halved(sketch: str, other: str) -> Column:
        # A sketch twice as long as the other one folds to its length.
        half = F.size(other)
        folded = F.zip_with(F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), lambda a, b: a.bitwiseXOR(b))
        return F.when(F.size(sketch) == 2 * half, folded).otherwise(F.col(sketch))

    bits = F.zip_with(halved("x.fine", "y.fine"), halved("y.fine", "x.fine"), lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    differ = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    return F.coalesce(differ * (100 + similarity) <= _most(similarity), F.lit(True))


def meets_first() -> Column:
    """Whether ``list`` is the first that ``x`` and ``y`` share, as far as their first lists tell; else true.

    Linked sets share most of their lists, and would be written out once for each.
    """
    first = F.array_min(F.array_intersect("x.firsts", "y.firsts"))
    return F.coalesce(first == F.col("x.list"), F.lit(True))


def spread_join(rows: DataFrame, unique: DataFrame, key: str) -> DataFrame:
    """``rows`` left joined with ``unique``, one row per ``key``, though a key may hold most of ``rows``."""
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS)))
    copied = unique.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SALTS - 1).cast("long"))))
    return dealt.join(copied, [key, "_salt"], "left").drop("_salt")


def linked(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, similarity: int) -> DataFrame:
    """Those of the (a, b) pairs of set ids whose sets link. Only their sets are built again and moved."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_keys.shingle_set(t, words) for t in batch.column(0).cast(pa.binary()).to_pylist()]
            columns = [
                pa.array([shingle_keys.set_id(s) for s in found], pa.int64()),
                pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["set_id", "shingles"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    # A row without a doc_id counts as one of the smallest number, so that its set is found too.
    name = F.coalesce("doc_id", F.lit(-(1 << 63)))
    holders = stored(sets.join(wanted, "set_id").groupBy("set_id").agg(F.max(name).alias("holder")), "near-copies")
    own = texts.withColumn("holder", name).join(bounded_broadcast(holders.select("holder").distinct()), "holder", "left_semi")
    built = own.select("text").mapInArrow(build, "set_id long, shingles array<long>")
    # a doc_id may hold several texts, and a set then comes more than once
    built = built.join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"])
    built = built.withColumn("n", F.size("shingles"))
    both = F.size(F.array_intersect("x.shingles", "y.shingles"))
    return (
        pairs.join(built.alias("x"), F.col("a") == F.col("x.set_id"))
        .join(built.alias("y"), F.col("b") == F.col("y.set_id"))
        .filter(100 * both >= similarity * (F.col("x.n") + F.col("y.n") - both))
        .select("a", "b")
    )


def near_copies(docs: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of ``docs`` (doc_id, text).

    A document's set has its distinct runs of ``words`` words. Documents link if
    their sets have a Jaccard similarity of ``similarity`` percent or more, and
    component_id is the smallest doc_id reachable by links. Texts that are null or
    have no words link with nothing. Repeated rows, and ties, fall into one
    component; null doc_ids stay null; other columns are ignored; an empty table
    gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = stored(keyed_sets(texts, words, similarity), "shingle-sets")
    sets = described.drop("keys")
    known = described.filter("sketch is not null").select("set_id", F.col("n_shingles").alias("n"), "sketch", "fine")
    known = known.dropDuplicates(["set_id"])

    def checked(pairs: DataFrame) -> DataFrame:
        """The (a, b) pairs that link."""
        x, y = known.filter("fine is not null").drop("sketch").alias("x"), known.filter("fine is not null").drop("sketch").alias("y")
        both = pairs.join(x, F.col("a") == F.col("x.set_id"), "left").join(y, F.col("b") == F.col("y.set_id"), "left")
        left = stored(both.filter(may_link_closely(similarity)).select("a", "b"), "near-copies")
        return stored(linked(left, sets, texts, words, similarity), "near-copies")

    rows = described.select(F.explode("keys").alias("key"), "set_id", F.col("n_shingles").alias("n"))
    # A list's centre is its first set in one of a few orders, so large groups get as many centres.
    order = F.element_at(F.array(*map(F.lit, _ORDERS)), (F.pmod("key", F.lit(len(_ORDERS))) + 1).cast("int"))
    ordered = F.col("set_id").bitwiseXOR(order)
    lists = rows.groupBy("key").agg(F.min(ordered).alias("a"), F.max(ordered).alias("b"), F.count("*").alias("size")).filter("a < b")
    lists = lists.select("key", F.col("a").bitwiseXOR(order).alias("a"), F.col("b").bitwiseXOR(order).alias("b"), "size")
    lists = stored(lists, "shingle-lists")
    longer = lists.filter("size > 2").select("key", F.col("a").alias("first"))
    members = stored(rows.join(bounded_broadcast(longer), "key").distinct(), "shingle-lists")
    stars = members.filter("set_id <> first").select(F.col("first").alias("a"), F.col("set_id").alias("b"))
    pairs = lists.select("a", "b").unionAll(stars).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    x, y = known.drop("fine").alias("x"), known.drop("fine").alias("y")
    tried = pairs.join(x, F.col("a") == F.col("x.set_id")).join(y, (F.col("b") == F.col("y.set_id")) & may_link(similarity))
    tried = stored(tried.select("a", "b"), "near-copies")
    links = checked(tried)
    roots = components(links)
    placed = members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = placed.withColumn("root", F.coalesce("root", "set_id"))

    # Sets of one list that are still apart meet within bands of two neighbouring size classes, which hold all linked
    # pairs. Only bands with several groups get sketches, and these decide who is compared.
    size_class = F.floor(F.log("n") / log(100 / similarity) + 1e-9)
    banded = placed.select("key", "set_id", "root", F.explode(F.array(size_class - 1, size_class)).alias("band"))
    banded = banded.select(F.xxhash64("key", "band").alias("list"), "set_id", "root")
    apart = banded.groupBy("list").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).filter("lo < hi")
    left = stored(banded.join(apart.select("list"), "list"), "near-copies")
    firsts = left.groupBy("set_id").agg(F.slice(F.array_sort(F.collect_set("list")), 1, _FIRST_LISTS).alias("firsts"))
    left = stored(left.join(firsts, "set_id").join(known.drop("fine"), "set_id"), "near-copies")
    pairs = left.alias("x").join(
        left.alias("y"),
        (F.col("x.list") == F.col("y.list")) & (F.col("x.root") < F.col("y.root")) & may_link(similarity) & meets_first(),
    ).select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()
    pairs = stored(pairs.join(tried, ["a", "b"], "left_anti"), "near-copies")
    if not pairs.isEmpty():
        more = checked(pairs)
        if not more.isEmpty():
            roots = components(links.unionAll(more))

    grouped = spread_join(sets.select("doc_id", "n_shingles", "set_id"), roots.withColumnRenamed("node", "set_id"), "set_id")
    grouped = grouped.withColumn("root", F.coalesce("root", "set_id"))
    several = grouped.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component"), F.count("*").alias("n"))
    return spread_join(grouped, several.filter("n > 1").drop("n"), "root").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def three_word_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of ``documents`` that share 90 percent of their three-word shingles."""
    return near_copies(spark.read.parquet(table_path(base, "documents")), words=3, similarity=90)
