"""Packs token ids of documents into training sequences of fixed length with next to no padding.

Documents longer than a window are cut into whole windows and a rest, so every
piece is at most a window long. How many pieces there are of each length is a
table of at most ``window`` rows, whatever the corpus. From these counts the
plan is made by minimum bin slack: the longest piece left opens a sequence, a
bitset dynamic programme over the remaining lengths finds the multiset that
fills it closest to the window, and walking back through the bitsets gives how
many pieces of each length it takes. The same filling repeats while its
lengths last. Spark then ranks the pieces within their length, and a piece's
rank tells its sequence and its offset there.

Defined results: a null or empty text has the end id only, or no piece when
there is no end id; rows that repeat a doc_id are packed each for itself; a
null doc_id is kept; further columns are ignored; an empty table has no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.llm.batches import bound_batches
from payledger.llm.token_files import with_end
from payledger.llm.tokens import encoder
from payledger.operators.ordinals import positions
from payledger.session import checkpoint_dir

PLAN = "length long, first long, copies long, shift long, sequence long, repeats long"


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths, at most ``counts`` of each, whose sum comes closest to ``room`` from below."""
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        steps.append((length, reach))
        left, block = min(counts[length], room // length), 1
        while left:  # all numbers of copies by doubling
            take = min(block, left)
            reach |= (reach << (take * length)) & mask
            left, block = left - take, 2 * block
        if reach >> room & 1:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        copies = 0
        while not before >> total & 1:
            total, copies = total - length, copies + 1
        if copies:
            taken[length] = copies
    return taken


def plan(counts: dict[int, int], window: int) -> list[tuple[int, ...]]:
    """Rows of PLAN: which ranks of each length go to which sequences, at which offset.

    ``counts`` has how many pieces there are of each length from 1 to ``window``.
    """
    left, used, rows, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        taken = fill({k: n for k, n in left.items() if n}, window - longest)
        left[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        repeats = min(left[length] // copies for length, copies in taken.items())
        shift = 0
        for length in sorted(taken, reverse=True):
            copies = taken[length]
            rows.append((length, used[length], copies, shift, sequence, repeats))
            shift += copies * length
            used[length] += copies * repeats
            left[length] -= copies * repeats
            if not left[length]:
                del left[length]
        sequence += repeats
    return rows


def cut_pieces(docs: DataFrame, vocabulary: str, window: int, end_id: int | None = None, ids: bool = True) -> DataFrame:
    """Encode each text and cut it into pieces: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``ids``."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, lengths = with_end(*encoder(vocabulary).encode(batch.column("text")), end_id)
            parts = -(-lengths // window)
            row = np.repeat(np.arange(len(lengths)), parts)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * window
            length = np.minimum(lengths[row] - start, window)
            first = (np.cumsum(lengths) - lengths)[row] + start
            data = flat.astype("<u4").tobytes()
            cuts = [data[4 * a:4 * b] for a, b in zip(first.tolist(), (first + length).tolist())]
            out = {
                "doc_id": batch.column("doc_id").take(pa.array(row)), "start": pa.array(start), "length": pa.array(length),
                "ids_crc32": pa.array([crc32(x) for x in cuts], pa.int64()), "doc_tokens": pa.array(lengths[row]),
            }
            yield pa.RecordBatch.from_pydict(out | ({"ids": pa.array(cuts, pa.binary())} if ids else {}))

    bound_batches(docs.sparkSession)
    kinds = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pieces, kinds)


def pack(pieces: DataFrame, window: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``window`` and ``doc_id``, ``start``.

    Offsets in a sequence run from 0 without gaps, and no sequence is longer than ``window``.
    """
    ranked = positions(pieces, ["doc_id", "start"], ["length"], out="_rank")
    counts = {row["length"]: row["count"] for row in ranked.groupBy("length").count().collect()}  # window rows at most
    rows = ranked.sparkSession.createDataFrame(plan(counts, window), PLAN)
    # The plan's size depends on the window alone: each filling that it repeats uses up one of at most `window` lengths.
    slot = F.col("_rank") - 1 - F.col("first")
    return (
        ranked.join(F.broadcast(rows), "length")
        .where((slot >= 0) & (slot < F.col("copies") * F.col("repeats")))
        .withColumn("sequence_id", F.col("sequence") + F.floor(slot / F.col("copies")))
        .withColumn("offset", F.col("shift") + slot % F.col("copies") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, vocabulary: str, window: int = 4096, end_id: int | None = None, ids: bool = True) -> DataFrame:
    """The pieces of all documents with their places in sequences of at most ``window`` ids."""
    checkpoint_dir(docs.sparkSession)
    # Ranking samples its input before it sorts it; without the checkpoint each text would be encoded twice.
    return pack(cut_pieces(docs, vocabulary, window, end_id, ids).checkpoint(), window)
