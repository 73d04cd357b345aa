"""Secrets in texts: credentials by their form, and keys by their randomness.

Three patterns give the base spans. The method adds character runs that look
randomly drawn. A run's encoding is inferred from its characters. Three tests
compare it with random draws from that alphabet: a chi-squared test of how its
characters spread over groups of the alphabet, a runs test and a serial
correlation. The sum of the three is small for random keys and grows with the
length of ordinary words and names. So each run gets the probability that an
ordinary one of its length looks so random, and the Benjamini-Hochberg procedure
over all runs of the corpus picks those whose false discoveries stay below a rate.

Everything is built from DataFrame functions. Positions are code points.
"""

from __future__ import annotations

from functools import reduce
from math import pi, sqrt
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path

ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
ASSIGNED_LENGTH = 8
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
KINDS = ("assign", "access", "hex", "random")
FALSE_DISCOVERIES = 0.01

_SPAN = "struct<start:int,order:int,end:int,value:int>"
_SPANS = f"array<{_SPAN}>"


class Encoding(NamedTuple):
    """An alphabet for the tests, for runs that ``chars`` matches."""

    chars: str
    alphabet: str
    #: Groups of its characters.
    groups: tuple[str, ...]
    #: Chi-squared per character that ordinary words and names of these characters reach.
    ordinary: float


_VOWELS, _FREQUENT, _RARE, _DIGITS = "aeiou", "dhlnrst", "bcfgjkmpqvwxyz", "0123456789"
ENCODINGS = (
    Encoding("^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", (_DIGITS, "abcdef"), 1.6),
    Encoding("^([0-9a-z]+|[0-9A-Z]+)$", _DIGITS + "abcdefghijklmnopqrstuvwxyz", (_VOWELS, _FREQUENT, _RARE, _DIGITS), 0.9),
    Encoding(
        ".",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_=",
        (_VOWELS, _FREQUENT, _RARE, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", _DIGITS, "+/-_="),
        1.9,
    ),
)


def spans(text: Column, found: Column, pattern: str, kind: str, values: Column | None = None) -> Column:
    """Places of the matches ``found`` of ``pattern``: the text between them gives the distances."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("between"), found.alias("match"), (found if values is None else values).alias("value")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(done: Column, part: Column) -> Column:
        at = done["at"] + F.length(part["between"])
        end = at + F.length(part["match"])
        own = F.struct(at.alias("start"), F.lit(KINDS.index(kind)).alias("order"), end.alias("end"), F.length(part["value"]).alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(own)).cast(_SPANS).alias("spans"))

    whole = F.filter(parts, lambda part: part["match"].isNotNull())
    return F.when(F.size(found) > 0, F.aggregate(whole, start, add, lambda done: done["spans"])).otherwise(
        F.array().cast(_SPANS)
    )


def matches(text: Column, pattern: str, possible: Column) -> Column:
    """Matches of ``pattern``; the slow search runs only where a quick look finds it ``possible``."""
    return F.when(possible, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))


def _count(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def battery(run: Column, encoding: Encoding) -> Column:
    """Sum of the three statistics; for random draws it is chi-squared with one degree for each group, and one more."""
    size = len(encoding.alphabet)
    own = run if size > 36 else F.lower(run)
    n = F.length(run).cast("double")
    groups = [(_count(own, g), len(g) / size) for g in encoding.groups]
    spread = sum(((seen - n * share) * (seen - n * share) / (n * share) for seen, share in groups), F.lit(0.0))

    low = encoding.alphabet[: size // 2]
    below = _count(own, low).cast("double")
    above = n - below
    # one mark for each character, so that neighbours of one half are runs of one mark
    marks = F.translate(F.translate(own, low, "<" * len(low)), encoding.alphabet[size // 2 :], ">" * (size - len(low)))
    runs = F.regexp_count(marks, F.lit("<+|>+"))
    expected = 2 * below * above / n + 1
    variance = F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.5))

    places = F.transform(F.split(own, ""), lambda c: F.instr(F.lit(encoding.alphabet), c) - (size + 1) / 2)
    pairs = F.arrays_zip(places.alias("x"), F.slice(places, 2, F.length(run)).alias("y"))
    together = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + p["x"] * F.coalesce(p["y"], F.lit(0.0)))
    correlation = together / n / ((size * size - 1) / 12)
    return spread + (runs - expected) * (runs - expected) / variance + correlation * correlation * n


def ordinary_looks_so_random(run: Column) -> Column:
    """Probability that an ordinary string of this length and alphabet has so small a sum.

    The sum of an ordinary string is noncentral chi-squared; its cube root is nearly normal.
    """
    out = F.lit(1.0)
    for e in reversed(ENCODINGS):
        k, more = len(e.groups) + 1.0, F.length(run) * e.ordinary
        scale, freedom = (k + 2 * more) / (k + more), (k + more) * (k + more) / (k + 2 * more)
        z = (F.cbrt(battery(run, e) / scale / freedom) - 1 + 2 / (9 * freedom)) / F.sqrt(2 / (9 * freedom))
        x = F.greatest(-z, F.lit(0.0))
        tail = F.exp(-x * x / 2) / (sqrt(2 * pi) * (0.661 * x + 0.339 * F.sqrt(x * x + 5.51)))
        out = F.when(run.rlike(e.chars), tail).otherwise(out)
    return F.when(run.rlike("^[0-9]+$"), F.lit(1.0)).otherwise(out)


def discovery_bound(chances: DataFrame, rate: float) -> float:
    """Largest ``chance`` that counts as a discovery, by Benjamini-Hochberg over all rows.

    Chances are counted in steps of a hundredth of a power of ten, of which there is
    a fixed number, so the ranks need no sort of all rows.
    """
    step = F.greatest(F.ceil(100 * F.log10(F.greatest("chance", F.lit(1e-300)))), F.lit(-30_000)).cast("int")
    counts = sorted(chances.groupBy(step.alias("step")).count().collect())
    total, up_to, bound = sum(n for _, n in counts), 0, 0.0
    for power, n in counts:
        up_to += n
        chance = 10 ** (power / 100)
        if chance <= rate * up_to / total:
            bound = chance
    return bound


def find_secrets(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """``docs`` with ``base_spans`` and ``secret_spans`` (base and added), both sorted.

    A span has start, order (its kind's place in KINDS), end (exclusive) and value
    (length of the secret itself). An added span lies in no base span. Null and
    empty texts have no spans; repeated rows get equal spans; null doc_ids stay;
    columns named like the added ones are replaced; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = (
        docs.drop("base_spans", "secret_spans", "_assign", "_access", "_hex", "_runs")
        .withColumn("_runs", F.regexp_extract_all(text, F.lit(RUN), F.lit(0)))
        .withColumn("_assign", matches(text, ASSIGN, reduce(or_, (F.lower(text).contains(w) for w in ASSIGN_WORDS))))
        .withColumn("_access", matches(text, ACCESS, text.contains("AKIA")))
        .withColumn("_hex", matches(text, HEX, F.size("_runs") > 0))
    )
    chances = found.select(F.explode("_runs").alias("run")).select(ordinary_looks_so_random(F.col("run")).alias("chance"))
    bound = discovery_bound(chances, false_discoveries)

    assigned = F.when(F.size("_assign") > 0, F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)))
    assign = F.filter(spans(text, F.col("_assign"), ASSIGN, "assign", assigned), lambda s: s["value"] >= ASSIGNED_LENGTH)
    random = F.transform(F.col("_runs"), lambda run: F.when(ordinary_looks_so_random(run) <= bound, run))
    based = found.withColumn(
        "base_spans",
        F.array_sort(F.concat(assign, spans(text, F.col("_access"), ACCESS, "access"), spans(text, F.col("_hex"), HEX, "hex"))),
    )
    added = F.filter(
        spans(text, F.col("_runs"), RUN, "random", random),
        lambda s: s["value"].isNotNull() & ~F.exists("base_spans", lambda b: (b["start"] <= s["start"]) & (b["end"] >= s["end"])),
    )
    return based.withColumn("secret_spans", F.array_sort(F.concat("base_spans", added))).drop("_assign", "_access", "_hex", "_runs")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch that the sorted ``spans`` cover replaced by ``mark``."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def add(done: Column, span: Column) -> Column:
        apart = (span["start"] > done["at"]) | (done["out"] == "")
        gap = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))
        return F.struct(F.when(apart, gap).otherwise(done["out"]).alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    ended = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, ended)).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.get(kinds, s["order"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document of ``documents``: counts of the base kinds, their digest, and all spans."""
    found = find_secrets(spark.read.parquet(table_path(base, "documents")).select("doc_id", "text"))
    orders = F.transform("base_spans", lambda s: s["order"])
    counts = [F.size(orders) - F.size(F.array_remove(orders, k)) for k in range(3)]
    return found.select(
        "doc_id",
        *(n.cast("long").alias(f"n_{kind}") for n, kind in zip(counts, KINDS)), F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"),
        listed(F.col("secret_spans")).alias("spans"),
    )
