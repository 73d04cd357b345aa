"""Runs of words that repeat with a period, as generation loops and stuck templates leave them.

Texts are read word by word. Where a word has stood before, the distance to that
earlier place is a lag, and the lag's diagonal has one more match; a diagonal without a
new match ends, and gives a run at once if it grew long enough. Only earlier places
that can still lead to a run are looked up: a run of period q repeats whole stretches of
q words and more, so a lag counts only at a word whose whole surroundings, as long as
the lag, stood there too. The latest such place suffices. A word so has one lag for each
doubling of the surroundings at most, however often it occurs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS, MIN_REPEATS = 6, 4
#: Bytes of text whose words are compared at a time; a longer text is taken alone.
_BYTES = 1 << 20

RUNS = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def earlier_places(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, lags) in text order: where surroundings as long as the lag have stood before.

    ``words`` numbers the words of all texts in a row, ``texts`` the text of each.
    Surroundings of w words serve the lags above w / 2 and up to w. Those that stand
    once only are left out when w doubles.
    """
    places, lags = [], []
    at, w = np.arange(len(words)), 1
    names = np.full(len(words), -1, np.int64)
    keys = texts.astype(np.int64) << 32 | words
    while len(at):
        order = np.argsort(keys, kind="stable")
        sorted_keys, at = keys[order], at[order]
        same = sorted_keys[1:] == sorted_keys[:-1]
        lag = at[1:] - at[:-1]
        found = np.flatnonzero(same & (2 * lag > w) & (lag <= w))
        places.append(at[found + 1])
        lags.append(lag[found])
        again = np.zeros(len(at), bool)
        again[1:] = same
        again[:-1] |= same
        names[:] = -1
        names[at[again]] = np.concatenate([[0], np.cumsum(~same)])[again]
        at = np.sort(at[again])
        at = at[at + w < len(words)]
        at = at[names[at + w] >= 0]
        keys = names[at] << 32 | names[at + w]
        w *= 2
    places, lags = np.concatenate(places or [at]), np.concatenate(lags or [at])
    order = np.lexsort((lags, places))
    return places[order], lags[order]


def surroundings(lag: int) -> int:
    """How many words from a place on must match for the lag to count there."""
    return 1 << (lag - 1).bit_length()


def diagonal_runs(
    places: Sequence[int], lags: Sequence[int], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs that matches at these places, in order, and lags form."""
    runs: list[tuple[int, int, int]] = []

    def end(diagonals: dict[int, int], last: int) -> None:
        for lag, matches in diagonals.items():
            length = matches + surroundings(lag) - 1 + lag
            if length >= max(min_words, min_repeats * lag):
                runs.append((last + 1 - matches - lag, length, lag))

    before: dict[int, int] = {}
    now: dict[int, int] = {}
    at = -1
    for place, lag in zip(places, lags):
        if place != at:
            end(before, at - 1)
            if place > at + 1:
                end(now, at)
                now = {}
            before, now, at = now, {}, place
        now[lag] = before.pop(lag, 0) + 1
    end(before, at - 1)
    end(now, at)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def described(
    texts: Sequence[bytes | None], min_words: int, min_repeats: int
) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Each text's runs, and its words without the repeats."""
    split = [(t or b"").split() for t in texts]
    sizes = np.array([len(w) for w in split])
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    words = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
    firsts = np.cumsum(sizes) - sizes
    places, lags = earlier_places(words, np.repeat(np.arange(len(split)), sizes))
    cuts = np.searchsorted(places, [*firsts, len(words)]).tolist()
    for own, first, a, b in zip(split, firsts.tolist(), cuts, cuts[1:]):
        runs = diagonal_runs((places[a:b] - first).tolist(), lags[a:b].tolist(), min_words, min_repeats) if a < b else []
        if runs:
            kept = np.ones(len(own), bool)
            for start, length, period in runs:
                kept[start + period : start + length] = False
            own = [own[i] for i in np.flatnonzero(kept).tolist()]
        yield runs, b" ".join(own)


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """doc_id, runs and collapsed for each row of ``docs`` (doc_id, text).

    A run is a stretch of words, parted by ASCII white space, in which words ``period``
    apart are the same, with ``period`` as small as possible and no neighbour that would
    extend it. It has ``min_words`` words or more and its period ``min_repeats`` times
    (3 at least). ``runs`` holds start (a word's number from 0), length and period, by
    start and then period; ``collapsed`` has the text's words joined by blanks, without
    those that follow the first period of any run.

    Null and empty texts have no runs and collapse to an empty text; repeated rows fare
    alike; null doc_ids stay; other columns are ignored; an empty table gives no rows.
    Nothing is shuffled.
    """
    if min_repeats < 3:
        raise ValueError("runs need 3 repeats or more")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            ends = np.cumsum([len(t or b"") for t in texts]) // _BYTES
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                found = list(described(texts[a:b], min_words, min_repeats))
                rows = [[{"start": s, "length": n, "period": q} for s, n, q in runs] for runs, _ in found]
                kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
                collapsed = pa.array([text for _, text in found], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(rows, kind), collapsed], names=["doc_id", "runs", "collapsed"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, RUNS)


def run_digests(found: DataFrame) -> DataFrame:
    """``find_runs``' rows as counts, the run repeated most often, and digests of runs and collapsed text."""
    ranked = F.transform(
        "runs", lambda r: F.struct((r.length / r.period).alias("repeats"), (-r.start).alias("s"), (-r.period).alias("q"), r.length.alias("n"))
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    top = F.col("top")
    return found.withColumn("top", F.array_max(ranked)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-top.s).alias("start"),
        top.n.alias("length"),
        (-top.q).alias("period"),
        F.expr("1000 * top.n div -top.q").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
