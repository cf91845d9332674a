"""Writes the token ids of documents to compact files in document order, and reads them back.

Format: a folder of Parquet files whose rows are blocks. A block holds whole
documents, about ``BLOCK_IDS`` ids, in ascending document order:

- ``part``, ``block``: the place of the block; parts and blocks ascend with the documents
- ``before``: ids in the earlier blocks of the same part
- ``doc_ids``: the documents' keys, little-endian signed 64-bit
- ``lengths``: ids in each document, as Simple-8b words
- ``words``: all ids of the block, as Simple-8b words
- ``restarts``: number of the word where every 4,096th id starts, little-endian unsigned 32-bit

A reader can decode any block alone, and from any restart in it.

Defined results: a null or empty text has the end id only; a null doc_id is
left out, for it has no place in the order; rows that repeat a doc_id follow
each other in the order of their texts; further columns are ignored; an empty
table gives files without rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.llm import simple8b
from payledger.llm.tokens import encoder

BLOCK_IDS = 1 << 16
BLOCKS = "part int, block int, before long, ids long, doc_ids binary, lengths binary, words binary, restarts binary"


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts laid one after the other, with ``end_id`` put after each text."""
    if end_id is None:
        return ids, lengths
    return np.insert(ids, np.cumsum(lengths), np.uint32(end_id)), lengths + 1


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int | None = None) -> None:
    """Encode ``text`` of every row of ``docs`` and write the ids to ``path``, ordered by ``doc_id``.

    ``vocabulary`` is a file of the tokenizers library that every executor can
    open; ``end_id`` is put after each document.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            ids, lengths = with_end(*encoder(vocabulary).encode(batch.column("text")), end_id)
            edges = np.concatenate(([0], np.cumsum(lengths)))
            keys = batch.column("doc_id").to_numpy()
            at = 0
            while at < len(keys):
                to = max(at + 1, int(np.searchsorted(edges, edges[at] + BLOCK_IDS, "right")) - 1)
                words, restarts = simple8b.encode(ids[edges[at]:edges[to]])
                total = int(edges[to] - edges[at])
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "block": pa.array([number], pa.int32()),
                    "before": [before], "ids": [total], "doc_ids": [keys[at:to].astype("<i8").tobytes()],
                    "lengths": [simple8b.encode(lengths[at:to])[0].astype("<u8").tobytes()],
                    "words": [words.astype("<u8").tobytes()], "restarts": [restarts.astype("<u4").tobytes()],
                })
                number, before, at = number + 1, before + total, to

    ordered = (
        docs.where(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(blocks, BLOCKS).write.mode("errorifexists").parquet(path)


def read_token_files(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """One row for each document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. With ``digest`` their
    CRC-32, ``ids_crc32``, takes their place.
    """
    stored = spark.read.schema(BLOCKS).parquet(path)
    # A row for each task that wrote: their number, not the documents', bounds what the window and the broadcast hold.
    parts = stored.groupBy("part").agg(F.sum("ids").alias("held")).withColumn(
        "earlier", F.sum("held").over(Window.orderBy("part")) - F.col("held")
    )
    placed = stored.join(F.broadcast(parts.drop("held")), "part").select(
        (F.col("before") + F.col("earlier")).alias("start"), "ids", "doc_ids", "lengths", "words"
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.frombuffer(row["doc_ids"], "<i8")
                lengths = simple8b.decode(np.frombuffer(row["lengths"], "<u8"), len(keys)).astype(np.int64)
                ids = simple8b.decode(np.frombuffer(row["words"], "<u8"), row["ids"]).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                spans = [ids[4 * a:4 * b] for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                last = pa.array([crc32(x) for x in spans], pa.int64()) if digest else pa.array(spans, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(row["start"] + ends - lengths), pa.array(lengths), last],
                    ["doc_id", "start", "n_tokens", "ids_crc32" if digest else "ids"],
                )

    kind = "ids_crc32 long" if digest else "ids binary"
    return placed.mapInArrow(documents, f"doc_id long, start long, n_tokens long, {kind}")
