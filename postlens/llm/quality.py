"""Quality verdicts from rules that vote, weighed by weak supervision.

Each rule looks at one measure of a text and votes good, bad or abstains. No rule is
trusted beforehand: expectation-maximisation over all documents estimates how often
each votes which way on good and on bad texts, and a document's verdict is its
posterior probability of being good. The estimate needs only how often each pattern
of votes occurs, of which there is a fixed number, whatever the size of the corpus.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path
from .tables import stored

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: Letters, perhaps with an apostrophe or hyphen inside, and at most one mark behind.
PLAIN_WORD = r"(?<!\S)\p{L}+(?:['’-]\p{L}+)*[.,;:!?]?(?!\S)"
WINDOW = 8
ROUNDS = 40

GOOD, BAD, ABSTAIN = 1, 0, -1
#: Measure, a bound from which it votes bad, a bound up to which it votes good (None: it never does).
RULES = (
    ("symbols_per_word", 0.2, None),
    ("repeated_words", 0.3, None),
    ("repeated_lines", 0.3, None),
    ("capitals", 0.4, None),
    ("exclamations", 0.2, None),
    ("odd_words", 0.4, 0.15),
    ("odd_word_length", 5.0, None),
    ("digits", 0.3, None),
)
#: Texts below this many words fail at once, as do those with more than this share of repeated words.
LEAST_WORDS, MOST_REPEATED = 20, 0.3


def joined(hashes: str, by: int) -> Column:
    """A hash of every hash in the column ``hashes`` with the one ``by`` places on."""
    both = F.zip_with(hashes, F.slice(hashes, by + 1, F.size(hashes)), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    return F.filter(both, lambda h: h.isNotNull())


def placed(windows: str) -> Column:
    """Window hashes with their places, sorted; null if none occurs twice."""
    some = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(some, F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))


def covered(places: str) -> Column:
    """How many words the repeated windows among these ``placed`` ones cover."""
    twins = F.zip_with(
        places, F.slice(places, 2, F.size(places)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
    )
    starts = F.array_sort(F.array_distinct(F.flatten(F.filter(twins, lambda t: t.isNotNull()))))
    zero = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    add = lambda done, i: F.struct((done["n"] + F.least(F.lit(WINDOW), i - done["last"])).alias("n"), i.alias("last"))
    return F.when(F.col(places).isNull(), F.lit(0)).otherwise(F.aggregate(starts, zero, add, lambda done: done["n"]))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id with the counts of its text and the measures that RULES name."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = (
        docs.select(F.col("doc_id"), text.alias("text"))
        .withColumn("words", F.filter(F.split("text", SPACE), lambda w: w != ""))
        # hashes of runs of 1, 2, 4 and 8 words; a column each, as nested calls would repeat the work
        .withColumn("h1", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("h2", joined("h1", 1))
        .withColumn("h4", joined("h2", 2))
        .withColumn("h8", joined("h4", 4))
        .withColumn("places", placed("h8"))
        # capitals, digits and symbols are counted in what is left without ordinary letters
        .withColumn("rare", F.regexp_replace("text", r"[a-z\x20\n.,]+", ""))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("rare", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            covered("places").cast("long").alias("n_repeat_words"),
            F.size("lines").alias("n_lines"),
            F.regexp_count("text", F.lit(PLAIN_WORD)).alias("plain"),
            F.regexp_count("rare", F.lit(r"\p{Lu}")).alias("upper"),
            F.regexp_count("rare", F.lit("!")).alias("bangs"),
            F.regexp_count("rare", F.lit("[0-9]")).alias("digit_chars"),
        )
    )
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    lines = F.greatest("n_lines", F.lit(1))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("n_repeat_words") / words).alias("repeated_words"),
        (F.col("n_dup_lines") / lines).alias("repeated_lines"),
        (F.col("upper") / chars).alias("capitals"),
        (F.col("bangs") / words).alias("exclamations"),
        (1 - F.col("plain") / words).alias("odd_words"),
        F.abs(F.col("word_chars") / words - 5.5).alias("odd_word_length"),
        (F.col("digit_chars") / chars).alias("digits"),
    )


def votes() -> Column:
    """Each rule's vote, in the order of RULES."""
    vote = lambda m, bad, good: F.when(F.col(m) >= bad, BAD).when(F.col(m) <= (-1.0 if good is None else good), GOOD)
    return F.array(*(vote(*rule).otherwise(ABSTAIN) for rule in RULES))


def log_odds(accuracy: float) -> float:
    return log(accuracy / (1 - accuracy))


def estimate(patterns: Sequence[tuple[Sequence[int], int]], rounds: int = ROUNDS) -> list[float]:
    """Each rule's accuracy by expectation-maximisation over patterns of votes and their numbers of texts.

    Rules that agree with the others gain weight, rules that contradict them lose it.
    An abstention says nothing, and without votes both verdicts are as likely, so a
    kind of bad text that only two rules see still counts. Estimates are smoothed as if
    each rule had been right 8 times out of 10 before.
    """
    accuracy = [0.8] * len(RULES)
    for _ in range(rounds):
        right, cast = [8.0] * len(RULES), [10.0] * len(RULES)
        for pattern, n in patterns:
            odds = sum((2 * v - 1) * log_odds(accuracy[k]) for k, v in enumerate(pattern) if v != ABSTAIN)
            good = 1 / (1 + exp(-odds))
            for k, v in enumerate(pattern):
                if v != ABSTAIN:
                    right[k] += n * (good if v == GOOD else 1 - good)
                    cast[k] += n
        accuracy = [min(r / c, 0.999) for r, c in zip(right, cast)]
    return accuracy


def goodness(accuracy: Sequence[float]) -> Column:
    """Posterior probability of being good, from the column ``votes``."""
    odds = F.lit(0.0)
    for k, a in enumerate(accuracy):
        vote = F.col("votes")[k]
        odds += F.when(vote == GOOD, log_odds(a)).when(vote == BAD, -log_odds(a)).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def quality_verdicts(docs: DataFrame, least_good: float = 0.5) -> DataFrame:
    """Counts, ``good`` (posterior probability) and verdicts for each row of ``docs`` (doc_id, text).

    ``base_failed`` marks texts that are too short or mostly repeat themselves;
    ``kept`` the others whose probability reaches ``least_good``. Null and empty texts
    have no words and fail. Repeated rows fare alike and null doc_ids stay; other
    columns are ignored; an empty table gives no rows.
    """
    voted = stored(measured(docs).withColumn("votes", votes()).drop(*(m for m, *_ in RULES)), "quality-votes")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    patterns = voted.groupBy("votes").count().orderBy("votes").collect()  # 3 ** rules rows at most
    good = goodness(estimate(patterns))
    return voted.select(
        *voted.columns[:-1], failed.alias("base_failed"), (~failed & (good >= least_good)).alias("kept"), good.alias("good")
    )


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts and verdicts of every document of ``documents``."""
    return quality_verdicts(spark.read.parquet(table_path(base, "documents")))
