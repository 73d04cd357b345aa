"""Token ids of a corpus in compact files, in document order.

A table of blocks holds the ids. A block has whole documents in ascending doc_id
order, their ids coded as Simple-8b words (``simple8b``), the escapes beside
them, and each document's length. ``part`` and ``block`` give the order of all
blocks, and ``offset`` the number of ids before a block in its part. Blocks
decode independently and as whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import bounded_broadcast, fresh_path, table_path
from . import simple8b
from .word_tokens import END_OF_DOCUMENT, default_tokenizer_file, ship_tokenizer, worker_tokenizer

#: A block closes at so many ids, after the document that reaches them.
BLOCK_IDS = 1 << 18
_TEXTS = 1024

BLOCKS = "part int, block int, offset long, n_ids long, doc_ids array<long>, lengths array<long>, words binary, escapes binary"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def write_id_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_OF_DOCUMENT, block_ids: int = BLOCK_IDS
) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids below ``path``, a new folder.

    Texts are dealt out by ranges of doc_id and sorted there, then encoded; each
    document ends with ``end_id``. A null text counts as empty, null doc_ids come
    first, rows of one doc_id stand in the order of their texts, other columns
    are ignored, and an empty table gives an empty file set.
    """
    shipped = ship_tokenizer(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = worker_tokenizer(shipped), TaskContext.get().partitionId()
        names, ids, held, block, offset = [], [], 0, 0, 0

        def closed() -> pa.RecordBatch:
            words, escapes = simple8b.encode(np.frombuffer(b"".join(ids), dtype="<u4"))
            columns = [
                ([part], pa.int32()), ([block], pa.int32()), ([offset], pa.int64()), ([held], pa.int64()),
                ([names], pa.list_(pa.int64())), ([[len(x) // 4 for x in ids]], pa.list_(pa.int64())),
                ([words.astype("<u8").tobytes()], pa.binary()), ([escapes.astype("<u8").tobytes()], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(
                [pa.array(*c) for c in columns],
                names=["part", "block", "offset", "n_ids", "doc_ids", "lengths", "words", "escapes"],
            )

        for batch in batches:
            for i in range(0, batch.num_rows, _TEXTS):
                some = batch.slice(i, _TEXTS)
                for name, own in zip(some.column(0).to_pylist(), tokenizer.encode(some.column(1).to_pylist())):
                    names.append(name)
                    ids.append(own + end)
                    held += len(own) // 4 + 1
                    if held >= block_ids:
                        yield closed()
                        names, ids, held, block, offset = [], [], 0, block + 1, offset + held
        if ids:
            yield closed()

    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, BLOCKS)
        .write.parquet(path)
    )


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents in the files at ``path``: doc_id, start (ids of all before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers. Starts need the sizes of
    the parts alone, one row for each task that wrote.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("_before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, n, names, lengths, words, escapes = (batch.column(c)[row].as_py() for c in range(6))
                ids = simple8b.decode(np.frombuffer(words, "<u8"), np.frombuffer(escapes, "<u8"), n)
                data = ids.astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names, pa.int64()), pa.array(first + starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array([data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return (
        blocks.join(bounded_broadcast(parts), "part")
        .select((F.col("_before") + F.col("offset")).alias("first"), "n_ids", "doc_ids", "lengths", "words", "escapes")
        .mapInArrow(decode, DOCUMENTS)
    )


def stored_ids(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ids of every document of ``documents``, read them back and give their CRC-32."""
    path = fresh_path(spark, "token-ids")
    write_id_files(spark.read.parquet(table_path(base, "documents")), path, tokenizer_file or default_tokenizer_file())
    return read_id_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
