"""Packing documents into training sequences of a fixed length, balanced by cost.

A sequence's training cost is linear in its tokens plus quadratic in the length
of each piece, since attention stays within a document. Documents are taken in
descending length, and each goes to the cheapest sequence that has room for it;
what fits nowhere whole is cut. Every task packs its own documents in groups of
a bounded number of tokens, so nothing is shuffled and no group grows with the
corpus. A group's sequences have exactly the room its tokens need: full ones,
then powers of two for the rest, which need no padding either.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path
from .word_tokens import END_OF_DOCUMENT, default_tokenizer_file, ship_tokenizer, worker_tokenizer

SEQUENCE_TOKENS = 4096
#: Tokens that a task packs together (4 bytes each).
GROUP_TOKENS = 2_000_000
#: Texts encoded at a time.
_TEXTS = 256

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def sequence_sizes(tokens: int, size: int) -> list[int]:
    """Room of the sequences for so many tokens: full ones, then falling powers of two."""
    full, rest = divmod(tokens, size)
    return [size] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def assign(lengths: list[int], size: int, attention: float) -> list[tuple[int, int, int, int, int]]:
    """Place documents of these lengths; returns (document, start, length, sequence, offset)."""
    room = np.array(sequence_sizes(sum(lengths), size), dtype=np.int64)
    filled = np.zeros(len(room), dtype=np.int64)
    cost = np.zeros(len(room))
    waiting = [(-n, d, 0) for d, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    placed = []
    while waiting:
        n, d, start = heapq.heappop(waiting)
        n = -n
        fits = np.where(room >= n, cost, np.inf)
        s = int(fits.argmin())
        if room[s] < n:  # fits nowhere whole: fill the widest room and queue the rest
            s = int(room.argmax())
            cut = int(room[s])
            heapq.heappush(waiting, (cut - n, d, start + cut))
            n = cut
        placed.append((d, start, n, s, int(filled[s])))
        room[s] -= n
        filled[s] += n
        cost[s] += n + attention * n * n
    return placed


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    attention: float = 1 / SEQUENCE_TOKENS,
    group_tokens: int = GROUP_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``sequence_tokens`` tokens.

    ``attention`` weighs a piece's squared length against its length. Returns a
    row per piece: its document, ``start`` and ``length`` in the document's ids,
    ``doc_tokens`` (with the end id), ``sequence_id``, ``offset`` there, and the
    ``ids`` as little-endian unsigned 32-bit integers.

    A null or empty text is a document of the end id alone; a null doc_id stays
    null; repeated rows are packed as often as they occur; an empty table gives
    no rows; other columns are ignored.
    """
    shipped = ship_tokenizer(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(shipped)
        sequence = TaskContext.get().partitionId() << 32
        names, ids, held = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            rows = assign([len(x) // 4 for x in ids], sequence_tokens, attention)
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array([names[d] for d, *_ in rows], pa.int64()),
                    *(pa.array([r[k] for r in rows], pa.int64()) for k in (1, 2)),
                    pa.array([len(ids[r[0]]) // 4 for r in rows], pa.int64()),
                    pa.array([sequence + r[3] for r in rows], pa.int64()),
                    pa.array([r[4] for r in rows], pa.int64()),
                    pa.array([ids[d][4 * start : 4 * (start + n)] for d, start, n, *_ in rows], pa.binary()),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )
            sequence += 1 + max(r[3] for r in rows)
            return out

        for batch in batches:
            for i in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(i, _TEXTS)
                new = [x + end for x in tokenizer.encode(part.column(1).to_pylist())]
                names += part.column(0).to_pylist()
                ids += new
                held += sum(map(len, new)) // 4
                if held >= group_tokens:
                    yield packed()
                    names, ids, held = [], [], 0
        if ids:
            yield packed()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def packed_pieces(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document of ``documents`` packed; each piece's ids are given by their CRC-32."""
    docs = spark.read.parquet(table_path(base, "documents"))
    pieces = pack_documents(docs, tokenizer_file or default_tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
