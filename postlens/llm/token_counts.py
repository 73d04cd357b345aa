"""Token counts of texts under a unigram piece model.

The best split of a word into pieces has the highest sum of the pieces' log
probabilities. Its forward scores depend only on prefixes, so the distinct words of a
batch form a trie and each shared prefix is scored once, a whole level of the trie at
a time. The node where a word ends holds the word's token count. Long words share
little and are scored one after the other, in stretches.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..session import table_path

PIECE_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
#: Characters of the longest words that go into the trie.
LONGEST = 64
#: Characters of longer words that are looked up at a time.
STRETCH = 1 << 16
#: Rows whose words are held, and words that form a trie, at a time.
ROWS, WORDS = 2000, 1 << 15
#: Words whose counts a task remembers.
MAX_KNOWN = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def default_piece_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


def piece_scores(path: str) -> dict[str, float]:
    """Pieces of a vocabulary file with log probabilities that fall with their rank (Zipf's law)."""
    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = np.log(np.sum(1 / np.arange(2, len(ids) + 2)))
    return {model.id_to_piece(i): -float(np.log(rank + 2) + total) for rank, i in enumerate(ids)}


class Pieces(NamedTuple):
    """Hashes of the pieces by length, sorted, with their scores."""

    hashes: list[np.ndarray]
    scores: list[np.ndarray]
    #: Score of one byte of a character that no piece holds.
    per_byte: float


def _prefix_hashes(chars: np.ndarray) -> np.ndarray:
    """Polynomial hashes of every prefix of each row of code points."""
    out = np.zeros((len(chars), chars.shape[1] + 1), np.uint64)
    for d in range(chars.shape[1]):
        out[:, d + 1] = out[:, d] * _BASE + chars[:, d].astype(np.uint64) + np.uint64(1)
    return out


def compiled(scores: dict[str, float]) -> Pieces:
    longest = max(map(len, scores))
    hashes, values = [np.empty(0, np.uint64)], [np.empty(0)]
    for n in range(1, longest + 1):
        own = [p for p in scores if len(p) == n]
        h = _prefix_hashes(np.array(own, f"U{n}").view(np.uint32).reshape(len(own), n))[:, n] if own else hashes[0]
        order = np.argsort(h)
        hashes.append(h[order])
        values.append(np.array([scores[p] for p in own])[order] if own else values[0])
    return Pieces(hashes, values, 2 * min(scores.values()))


def count_tokens(words: Sequence[str], pieces: Pieces) -> np.ndarray:
    """Tokens in the best split of each of these sorted distinct words.

    A character without a piece costs a token for each of its UTF-8 bytes. Among equal
    scores the longest last piece wins.
    """
    chars = np.array(words)
    width = chars.dtype.itemsize // 4
    chars = chars.view(np.uint32).reshape(len(words), width)
    n, lengths = len(words), np.array([len(w) for w in words])
    # a word's own trie nodes lie below the prefix that it shares with the word before
    differs = np.concatenate([np.ones((1, width), bool), chars[1:] != chars[:-1]])
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    shared[0] = 0
    hashes = _prefix_hashes(chars)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(pieces.hashes), _BASE)]), dtype=np.uint64)
    best, tokens = np.zeros((n, width + 1)), np.zeros((n, width + 1), np.int32)
    rows = np.arange(n)
    for d in range(1, width + 1):
        nodes = np.flatnonzero((shared < d) & (lengths >= d))
        own = chars[nodes, d - 1]
        bytes_ = 1 + (own > 0x7F) + (own > 0x7FF) + (own > 0xFFFF)
        score, count = best[nodes, d - 1] + bytes_ * pieces.per_byte, tokens[nodes, d - 1] + bytes_
        for k in range(1, min(d, len(pieces.hashes) - 1) + 1):
            known = pieces.hashes[k]
            if not len(known):
                continue
            h = hashes[nodes, d] - hashes[nodes, d - k] * powers[k]
            at = np.minimum(np.searchsorted(known, h), len(known) - 1)
            new = np.where(known[at] == h, best[nodes, d - k] + pieces.scores[k][at], -np.inf)
            better = new >= score
            score[better], count[better] = new[better], tokens[nodes, d - k][better] + 1
        best[nodes, d], tokens[nodes, d] = score, count
        # words that share the prefix take its node's values
        first = np.maximum.accumulate(np.where(shared < d, rows, 0))
        best[:, d], tokens[:, d] = best[first, d], tokens[first, d]
    return tokens[rows, lengths]


def count_long_tokens(words: Sequence[str], pieces: Pieces) -> list[int]:
    """Like count_tokens, for words of any length and in any order.

    The words are read as one stream. From one stretch to the next, the scores of the
    last places are kept from which a piece can reach on, so the split is the best of the
    whole word.
    """
    longest = len(pieces.hashes) - 1
    stream, lengths = "".join(words), iter([*map(len, words), 0])
    best, tokens, out = [0.0], [0], []
    length, passed = next(lengths), 0
    for begin in range(0, len(stream), STRETCH):
        kept = len(best) - 1
        chars = np.frombuffer(stream[begin - kept : begin + STRETCH].encode("utf-32-le"), np.uint32)
        hashes, found = np.zeros(len(chars) + 1, np.uint64), []
        for k in range(1, min(longest, len(chars)) + 1):
            hashes = hashes[: len(chars) - k + 1] * _BASE + chars[k - 1 :].astype(np.uint64) + np.uint64(1)
            known = pieces.hashes[k]
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                starts = np.flatnonzero((known[at] == hashes) & (np.arange(len(hashes)) + k > kept))
                found.append((starts + k, np.full(len(starts), k), pieces.scores[k][at[starts]]))
        ends, sizes, scores = (np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, int),) * 3
        order = np.lexsort((sizes, ends))
        firsts = np.searchsorted(ends[order], np.arange(kept + 1, len(chars) + 2)).tolist()
        sizes, scores = sizes[order].tolist(), scores[order].tolist()
        bytes_ = (1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)).tolist()
        for end in range(kept + 1, len(chars) + 1):
            passed += 1
            score, count = best[end - 1] + bytes_[end - 1] * pieces.per_byte, tokens[end - 1] + bytes_[end - 1]
            for i in range(firsts[end - kept - 1], firsts[end - kept]):
                k = sizes[i]
                # longer pieces would start in the word before
                if k > passed:
                    break
                new = best[end - k] + scores[i]
                if new >= score:
                    score, count = new, tokens[end - k] + 1
            if passed == length:
                out.append(count)
                score, count, length, passed = 0.0, 0, next(lengths), 0
            best.append(score)
            tokens.append(count)
        best, tokens = best[-longest:], tokens[-longest:]
    return out


def words_of(text: str) -> list[str]:
    """White-space separated words with their start mark."""
    return [WORD_START + w for w in text.split()]


def token_counts(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """doc_id, n_words and n_tokens for each row of ``docs`` (doc_id, text).

    ``scores`` gives the pieces' log probabilities. Null and empty texts have no
    tokens; repeated rows count alike and null doc_ids stay; other columns are
    ignored; an empty table gives no rows. No data is shuffled.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(compiled(scores))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            split = [words_of(t or "") for t in batch.column(1).to_pylist()]
            new = set(chain.from_iterable(split)).difference(known)
            if len(known) + len(new) > MAX_KNOWN:
                known, new = {}, set(chain.from_iterable(split))
            longer: list[str] = []
            if new:
                longer = [w for w in new if len(w) > LONGEST]
                ordered = sorted(new.difference(longer))
                for i in range(0, len(ordered), WORDS):
                    some = ordered[i : i + WORDS]
                    known.update(zip(some, count_tokens(some, shipped.value).tolist()))
                known.update(zip(longer, count_long_tokens(longer, shipped.value)))
            columns = [
                batch.column(0), pa.array([len(w) for w in split], pa.int64()),
                pa.array([sum(map(known.__getitem__, w)) for w in split], pa.int64()),
            ]
            # long words take much memory and seldom return
            for word in longer:
                del known[word]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n_words long, n_tokens long"
    )


def document_tokens(spark: SparkSession, base: str, piece_file: str | None = None) -> DataFrame:
    """Token counts of every document of ``documents``."""
    docs = spark.read.parquet(table_path(base, "documents"))
    return token_counts(docs, piece_scores(piece_file or default_piece_file()))
