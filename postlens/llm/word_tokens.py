"""Token ids of whole texts, encoding each distinct word once per Python worker.

The tokenizer splits at white space and never joins what white space separates,
so a text's ids are its words' ids in order. It also parts a word from the
punctuation that closes it, so "word," needs no encoding where "word" is known.
Corpora repeat their words, so a worker keeps the ids of the words it has met in
a bounded cache, and looks up each distinct word of the texts at hand once.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

END_OF_DOCUMENT = 2
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words kept per worker (about 200 bytes each).
MAX_CACHED_WORDS = 600_000
#: A word of its own that parts the words of one call; it has a single id.
_MARK = b"\0"
#: Special tokens start so, and only in lower case.
_SPECIAL = b"<|"
#: A letter or digit, and the punctuation that closes its word: the tokenizer always parts them.
_CLOSED = r"([0-9A-Za-z])([[:punct:]]+)(?:[ \t-\r]|\z)"
_UPPER = re.compile(rb"[A-Z]").search
#: Every ASCII character that a lower-case word may hold.
_PLAIN = "".join(c for c in map(chr, range(128)) if not (c.isupper() or c in string.whitespace))
_CHUNK = 100


def default_tokenizer_file() -> str:
    """The word-level tokenizer below the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def ship_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer's definition (a file of fixed size) for every task."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class WordTokenizer:
    """Encodes texts word by word with a cache; equal to encoding them whole."""

    def __init__(self, definition: str, max_words: int = MAX_CACHED_WORDS):
        self._tokenizer = Tokenizer.from_str(definition)
        (self._mark,) = self._tokenizer.encode(_MARK.decode(), add_special_tokens=False).ids
        # Lower-case ASCII is in normal form already, and finding that out takes a third of the time.
        self._plain_tokenizer = Tokenizer.from_str(definition)
        if self._tokenizer.normalizer and self._tokenizer.normalizer.normalize_str(_PLAIN) == _PLAIN:
            self._plain_tokenizer.normalizer = None
        self._max_words = max_words
        self._words: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        whole = pa.array([_uncased((t or "").encode()) for t in texts], pa.large_binary()).cast(pa.large_string())
        parted = pc.replace_substring_regex(whole, _CLOSED, r"\1 \2 ")
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(whole, _SPECIAL.decode()), whole, parted))
        words = split.flatten().dictionary_encode()
        ids = pa.array(self._ids(words.dictionary.cast(pa.large_binary()).to_pylist()), pa.large_binary())
        joined = pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids.take(words.indices)), pa.scalar(b"", pa.large_binary()))
        return joined.to_pylist()

    def _ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of each of these distinct words."""
        found = list(map(self._words.get, words))
        new = [w for w, ids in zip(words, found) if ids is None]
        if not new:
            return found
        learned = self._learn(new)
        self._keep(learned, words)
        return [learned[w] if ids is None else ids for w, ids in zip(words, found)]

    def _keep(self, learned: dict[bytes, bytes], used: list[bytes]) -> None:
        """Add ``learned``; a full cache first drops its older half, except the words ``used`` by the texts at hand."""
        words = self._words
        if len(words) + len(learned) > self._max_words:
            at_hand = {w: words[w] for w in used if w in words}
            room = max(0, self._max_words - len(learned)) // 2
            newer = dict(islice(words.items(), max(0, len(words) - room), None))
            self._words = at_hand if len(at_hand) + len(newer) + len(learned) > self._max_words else at_hand | newer
        self._words.update(learned)

    def _learn(self, new: list[bytes]) -> dict[bytes, bytes]:
        """The ids of words that the cache lacks."""
        plain, other = [], []
        for word in new:
            (plain if word.isascii() and not _UPPER(word) else other).append(word)
        return self._learn_with(self._plain_tokenizer, plain) | self._learn_with(self._tokenizer, other)

    def _learn_with(self, tokenizer: Tokenizer, new: list[bytes]) -> dict[bytes, bytes]:
        learned: dict[bytes, bytes] = {}
        chunks = [new[i : i + _CHUNK] for i in range(0, len(new), _CHUNK)]
        joined = [(b" " + _MARK + b" ").join(chunk).decode() for chunk in chunks]
        for chunk, encoding in zip(chunks, _encodings(tokenizer, joined)):
            ids = np.array(encoding.ids, dtype="<u4")
            marks = (4 * np.flatnonzero(ids == self._mark)).tolist()
            if len(marks) == len(chunk) - 1:
                data = ids.tobytes()
                learned.update(zip(chunk, map(data.__getitem__, map(slice, [0, *(m + 4 for m in marks)], [*marks, len(data)]))))
            else:  # a word holds the mark itself
                own = _encodings(tokenizer, [w.decode() for w in chunk])
                learned.update((w, np.array(e.ids, dtype="<u4").tobytes()) for w, e in zip(chunk, own))
        return learned


def _encodings(tokenizer: Tokenizer, texts: list[str]) -> Iterator[Encoding]:
    """Encodings without character offsets, which take as long as the ids; few at a time."""
    for i in range(0, len(texts), _CHUNK):
        yield from tokenizer.encode_batch_fast(texts[i : i + _CHUNK], add_special_tokens=False)


def _uncased(text: bytes) -> bytes:
    """``text`` with A-Z as a-z, as the tokenizer reads it, so that fewer words differ."""
    return text if _SPECIAL in text else text.lower()


_LOADED: dict[int, WordTokenizer] = {}


def worker_tokenizer(shipped: Broadcast) -> WordTokenizer:
    """This worker's tokenizer; later tasks of the worker find its cache filled."""
    definition = shipped.value
    key = hash(definition)
    if key not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        _LOADED.clear()
        _LOADED[key] = WordTokenizer(definition)
    return _LOADED[key]
