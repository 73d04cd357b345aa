"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers read whole texts, with a blank put before each. Where a token of both
ends and a blank follows, the text is cut into windows, most of them a word long. A
window's alignment depends on its token ids alone, so each pair of id sequences is
aligned once for a stretch of documents, however often it occurs there.

Two tokens are linked if they share a byte. How often two ids are linked in the whole
corpus tells which id of one vocabulary stands best for an id of the other. Documents
are held in chunks; a chunk sums the links of its id pairs, the sums are added up over
all chunks, and each chunk gets back the totals of its own pairs. So no task or broadcast
ever holds the pairs of the whole corpus.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..session import materialize, table_path
from .tables import stored

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of text after which a chunk of documents closes.
CHUNK_BYTES = 8 << 20
_TEXTS = 256

#: How byte-level tokenizers part a text before they join bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A row for each document, and one with the other columns for each chunk.
CHUNKS = (
    "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, windows binary, "
    "links binary, sizes binary, pairs array<struct<pair:int,a:int,b:int,n:long>>"
)
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def byte_symbols() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, then from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_tokens(definition: str) -> dict[bytes, int]:
    """Bytes -> id of a byte-level vocabulary file's entries without its special tokens."""
    parsed = json.loads(definition)
    special = {t["content"] for t in parsed["added_tokens"]}
    symbols = byte_symbols()
    return {bytes(map(symbols.__getitem__, t)): i for t, i in parsed["model"]["vocab"].items() if t not in special}


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    return [
        bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(map(model.id_to_piece, range(model.vocab_size())))
    ]


class Tokenizers:
    """Both tokenizers with the bytes of their tokens; special tokens in texts are plain text."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        ranks = byte_tokens(byte_definition)
        self._a = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a: list[bytes] = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = piece_bytes(self._b)
        self.lengths_a, self.lengths_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        self.blank_b = np.array([x[:1] == b" " for x in self.bytes_b])
        #: Ids as text after what parts them: tokens, groups, windows, and the two vocabularies.
        self.names = np.array([[f"{mark}{i}" for i in range(max(len(self.bytes_a), len(self.bytes_b)))] for mark in ",;\n|"], object)

    def encode(self, texts: Sequence[str | None]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids of both; none for texts that are null or empty, or whose tokens don't give back the text's bytes."""
        some = [t or "" for t in texts]
        for text, b in zip(some, self._b.encode(some, num_threads=1)):
            whole = f" {text}"
            a = self._a.encode_ordinary(whole) if text else []
            raw = whole.encode()
            same = all(b"".join(map(x.__getitem__, ids)) == raw for x, ids in ((self.bytes_a, a), (self.bytes_b, b)))
            yield (a, b) if text and same else ([], [])


class Windows(NamedTuple):
    """Alignments of some windows in a row."""

    #: Each window's groups as text: ids of both, then the next group.
    groups: list[str]
    n_groups: np.ndarray
    n_links: np.ndarray
    #: The linked ids, the first one's shifted by 32 bits.
    links: np.ndarray


def aligned(a: np.ndarray, b: np.ndarray, starts: np.ndarray, tokenizers: Tokenizers) -> Windows:
    """Align ids that stand for the same bytes; windows start at the bytes ``starts``."""
    ends_a, ends_b = np.cumsum(tokenizers.lengths_a[a]), np.cumsum(tokenizers.lengths_b[b])
    # between two ends of either, one token of each goes on
    ends = np.union1d(ends_a, ends_b)
    links = a[np.searchsorted(ends_a, ends)].astype(np.int64) << 32 | b[np.searchsorted(ends_b, ends)]
    shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
    first_a, first_b = np.diff(group_a, prepend=-1) > 0, np.diff(group_b, prepend=-1) > 0
    marks = first_a.astype(int) + np.isin(ends_a - tokenizers.lengths_a[a], starts, assume_unique=True)
    order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
    parts = np.concatenate([tokenizers.names[marks, a], tokenizers.names[3 * first_b, b]])[order]
    of_link, of_group = (np.searchsorted(starts, x, "left") - 1 for x in (ends, shared))
    counts = [np.bincount(x, minlength=len(starts)) for x in (of_group, of_link)]
    return Windows("".join(parts.tolist()).split("\n")[1:], *counts, links)


class Chunk:
    """Alignments of some documents, with each window and each id pair held once."""

    def __init__(self, tokenizers: Tokenizers):
        self._tokenizers = tokenizers
        self._number: defaultdict[bytes, int] = defaultdict(count().__next__)
        self._known = Windows([], *(np.empty(0, np.int64),) * 3)
        self._links: list[np.ndarray] = []
        self._uses = np.empty(0, np.int64)

    def add(self, names: Sequence[int | None], texts: Sequence[str | None]) -> list[tuple]:
        """A row for each document: doc_id, the numbers of tokens, groups and links, groups, and windows."""
        encoded = list(self._tokenizers.encode(texts))
        sizes = [[len(e[k]) for e in encoded] for k in (0, 1)]
        a, b = (np.fromiter(chain.from_iterable(e[k] for e in encoded), np.int64, sum(sizes[k])) for k in (0, 1))
        windows, firsts = self._windows(a, b)
        ends = np.searchsorted(firsts, np.cumsum(sizes[0])).tolist()
        known = self._known
        rows = []
        for name, n_a, n_b, first, end in zip(names, *sizes, [0, *ends], ends):
            own = windows[first:end]
            groups = ";".join(map(known.groups.__getitem__, own.tolist()))
            totals = int(known.n_groups[own].sum()), int(known.n_links[own].sum())
            rows.append((name, n_a, n_b, *totals, groups, own.astype("<u4").tobytes()))
        return rows

    def _windows(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The windows of these ids by number, and each one's first place in ``a``; new ones are aligned."""
        t = self._tokenizers
        starts_a, starts_b = (np.cumsum(n) - n for n in (t.lengths_a[a], t.lengths_b[b]))
        # windows start where tokens of both start with a blank, as every document does
        starts = np.intersect1d(starts_a, starts_b[t.blank_b[b]], assume_unique=True)
        of_a, of_b = (np.searchsorted(starts, x, "right") - 1 for x in (starts_a, starts_b))
        order = np.argsort(np.concatenate([2 * of_a, 2 * of_b + 1]), kind="stable")
        ids = np.concatenate([a | 1 << 31, b])[order].astype("<u4").tobytes()
        cuts = (4 * np.cumsum(np.bincount(of_a, minlength=len(starts)) + np.bincount(of_b, minlength=len(starts)))).tolist()
        before = len(self._number)
        keys = map(ids.__getitem__, map(slice, [0, *cuts], cuts))
        windows = np.fromiter(map(self._number.__getitem__, keys), np.int64, len(starts))
        new = np.zeros(len(starts), bool)
        new[np.unique(windows, return_index=True)[1]] = True
        new &= windows >= before
        if new.any():
            lengths = np.diff(starts, append=t.lengths_a[a].sum())[new]
            found = aligned(a[new[of_a]], b[new[of_b]], np.cumsum(lengths) - lengths, t)
            self._links.append(found.links)
            self._known.groups.extend(found.groups)
            self._known = Windows(
                self._known.groups,
                np.concatenate([self._known.n_groups, found.n_groups]),
                np.concatenate([self._known.n_links, found.n_links]),
                found.links,
            )
        uses = np.bincount(windows, minlength=len(self._number))
        uses[: len(self._uses)] += self._uses
        self._uses = uses
        return windows, np.searchsorted(starts_a, starts)

    def summed(self) -> tuple[np.ndarray, np.ndarray, list[dict]]:
        """The pair of each link by window, the links of each window, and the pairs with how often they are linked."""
        links = np.concatenate(self._links or [np.empty(0, np.int64)])
        pairs, of_link = np.unique(links, return_inverse=True)
        totals = np.bincount(of_link, weights=np.repeat(self._uses, self._known.n_links), minlength=len(pairs))
        rows = zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist(), totals.astype(np.int64).tolist())
        listed = [{"pair": k, "a": x, "b": y, "n": n} for k, (x, y, n) in enumerate(rows)]
        return of_link.astype("<u4"), self._known.n_links.astype("<u4"), listed


_LOADED: dict[int, Tokenizers] = {}


def worker_tokenizers(shipped: Broadcast) -> Tokenizers:
    """This worker's tokenizers, kept for its later tasks."""
    key = hash(shipped.value)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Tokenizers(*shipped.value)
    return _LOADED[key]


def align_chunks(docs: DataFrame, byte_file: str, piece_file: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The rows CHUNKS of ``docs`` (doc_id, text)."""
    with open(byte_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        shipped = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    pair = pa.struct([("pair", pa.int32()), ("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])
    kinds = [pa.int64()] * 6 + [pa.string()] + [pa.binary()] * 3 + [pa.list_(pair)]
    schema = pa.schema([(field.split()[0], kind) for field, kind in zip(CHUNKS.split(", "), kinds)])

    def rows(some: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = worker_tokenizers(shipped)
        number, chunk, held = TaskContext.get().partitionId() << 32, Chunk(tokenizers), 0

        def closed() -> pa.RecordBatch:
            links, sizes, pairs = chunk.summed()
            return rows([(number, *[None] * 7, links.tobytes(), sizes.tobytes(), pairs)])

        for batch in batches:
            for i in range(0, batch.num_rows, _TEXTS):
                names, texts = (c.to_pylist() for c in batch.slice(i, _TEXTS).columns)
                yield rows([(number, *r, None, None, None) for r in chunk.add(names, texts)])
                held += sum(map(len, filter(None, texts))) + 1
                if held >= chunk_bytes:
                    yield closed()
                    number, chunk, held = number + 1, Chunk(tokenizers), 0
        if held:
            yield closed()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, CHUNKS)


def id_pairs(chunks: DataFrame) -> DataFrame:
    """a, b, n and is_best for each pair of ids linked anywhere: n links, and whether b has no partner with more."""
    pairs = chunks.select(F.explode("pairs").alias("p")).groupBy("p.a", "p.b").agg(F.sum("p.n").alias("n"))
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))
    return pairs.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("is_best"))


def weighed(rows: pa.Table, totals: pa.Table) -> pa.Table:
    """The documents of a chunk with the sums over their links, given the totals of the chunk's pairs."""
    is_document = pa.compute.is_null(rows["links"])
    (chunk,) = rows.filter(pa.compute.invert(is_document)).select(["links", "sizes"]).to_pylist()
    documents = rows.filter(is_document)
    links, sizes = (np.frombuffer(chunk[c], "<u4") for c in ("links", "sizes"))
    sums = []
    for column in ("is_best", "n"):
        of_pair = np.zeros(len(totals), np.int64)
        of_pair[totals["pair"].to_numpy()] = totals[column].cast(pa.int64()).to_numpy()
        upto = np.concatenate([[0], np.cumsum(of_pair[links])])
        ends = np.cumsum(sizes, dtype=np.int64)
        of_window = upto[ends] - upto[ends - sizes]
        sums.append([int(of_window[np.frombuffer(w, "<u4")].sum()) for w in documents["windows"].to_pylist()])
    columns = [documents[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
    names = [field.split()[0] for field in ALIGNED.split(", ")]
    return pa.table([*columns, *(pa.array(s, pa.int64()) for s in sums), documents["groups"]], names=names)


def align_documents(docs: DataFrame, byte_file: str, piece_file: str, groups: Column | None = None) -> DataFrame:
    """The alignment of two tokenizers on each row of ``docs`` (doc_id, text).

    Returns the numbers of tokens of both (n_a, n_b), of groups and of links, how many
    links join an id of the second vocabulary with the id it is linked to most often in
    all documents (n_best), and the sum of those numbers over all links (count_sum).
    ``groups`` holds the smallest stretches that start and end together in both, as text:
    ``a1,a2|b1;a3|b2,b3``. It takes several times the room of the documents; an
    expression over the column ``groups`` keeps less of it.

    Texts that are null or empty, or hold characters that the tokens don't give back,
    have no tokens; repeated rows count each; null doc_ids stay; other columns are
    ignored; an empty table gives no rows.
    """
    chunks = align_chunks(docs, byte_file, piece_file)
    chunks = stored(chunks if groups is None else chunks.withColumn("groups", groups), "token-alignment")
    pairs = chunks.select("chunk", F.explode("pairs").alias("p")).select(F.col("chunk").alias("of"), "p.pair", "p.a", "p.b")
    totals = pairs.join(materialize(id_pairs(chunks)), ["a", "b"]).select("of", "pair", "n", "is_best")
    return chunks.drop("pairs").groupBy("chunk").cogroup(totals.groupBy("of")).applyInArrow(weighed, ALIGNED)


def aligned_documents(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Both tokenizers of ``folder`` (default: TOKENIZER_DIR) aligned on every document of ``documents``."""
    files = (os.path.join(folder or os.environ["TOKENIZER_DIR"], f) for f in (BYTE_FILE, PIECE_FILE))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = align_documents(spark.read.parquet(table_path(base, "documents")), *files, groups=digest)
    return found.withColumnRenamed("groups", "groups_sha256")
