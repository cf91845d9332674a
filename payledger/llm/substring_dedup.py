"""Finds passages of many words that occur in more than one place, and takes them out.

A window of ``size`` words is repeated when the same words, in the same order,
also start in any other place of the corpus, the same document included. Seed
and extend:

1. Winnowing picks in each window the run of ``SEED`` words with the smallest
   hash, its anchor. Two equal windows have the same anchor at the same offset,
   so a window whose anchor occurs once is not repeated. Only about one word in
   fourteen starts an anchor.
2. Around anchors that occur more than once, every window that the anchor
   stands for is compared whole. Windows that overlap join to the longest
   repeated passages, extended both ways from their anchors.

Both steps ask the same question, which of these hashes occur twice, and both
answer it with packed arrays: a task first settles the repeats among its own
texts and sends one record for each hash, however often it met it, so a
passage that a third of all documents share is no burden for the task that
receives its hash.

Defined results: a null text has no words and stays null; texts shorter than a window are
never touched; a row that occurs twice is repeated as a whole; all columns stay
as they are but for ``text``; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.llm.batches import bound_batches
from payledger.llm.words import gram_starts, span_hashes, word_blocks

SEED = 8
_RECORDS = "bucket int, hashes binary, texts binary, places binary, ranks binary"


def _anchors(hashes: np.ndarray, windows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor of each window, hash of the run of SEED words at each word)."""
    starts = np.arange(max(0, len(hashes) - SEED + 1))
    seeds = span_hashes(hashes, starts, starts + SEED)
    least = (seeds & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)  # ties: the first of them
    width, reach = size - SEED + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least[:-step] = np.minimum(least[:-step], least[step:])
        reach += step
    return (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64), seeds


def _cuts(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins among sorted hashes, and the end."""
    return np.searchsorted(((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32), np.arange(buckets + 1))


def _marked(hashes: np.ndarray, texts: np.ndarray, places: np.ndarray, ranks: np.ndarray, spare: int
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, first of its hash?, repeated?) of records, sorted by hash.

    With ``spare`` the first place of each hash (by rank, text and place) is no
    repeat, nor is one that overlaps it, less than ``spare`` words further on.
    """
    if not spare:
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        return order, np.append(True, ~same)[:len(order)], (np.append(False, same) | np.append(same, False))[:len(order)]
    order = np.lexsort((places, texts, ranks, hashes))
    head = np.append(True, hashes[order[1:]] != hashes[order[:-1]])[:len(order)]
    first = order[np.flatnonzero(head)[np.cumsum(head) - 1]] if len(order) else order
    near = (texts[order] == texts[first]) & (places[order].astype(np.int64) - places[first] < spare)
    return order, near, ~near


def _send(hashes: list, texts: list, places: list, ranks: list, buckets: int, spare: int = 0) -> Iterator[pa.RecordBatch]:
    """Records for the tasks that compare hashes; what already repeats in here travels as settled (hash 0)."""
    hashes, texts, places, ranks = (np.concatenate(x) for x in (hashes, texts, places, ranks))
    order, head, repeated = _marked(hashes, texts, places, ranks, spare)
    settled, once = order[repeated], order[head]
    cuts = _cuts(hashes[once], buckets)
    shares = np.linspace(0, len(settled), buckets + 1).astype(int)
    out = {"bucket": [], "hashes": [], "texts": [], "places": [], "ranks": []}
    for bucket in range(buckets):
        own = np.concatenate([once[cuts[bucket]:cuts[bucket + 1]], settled[shares[bucket]:shares[bucket + 1]]])
        if len(own):
            sent = hashes[own]
            sent[cuts[bucket + 1] - cuts[bucket]:] = 0
            out["bucket"].append(bucket)
            out["hashes"].append(sent.tobytes())
            out["texts"].append(texts[own].tobytes())
            out["places"].append(places[own].astype(np.uint32).tobytes())
            out["ranks"].append(ranks[own].tobytes() if spare else b"")
    yield pa.RecordBatch.from_arrays(
        [pa.array(out["bucket"], pa.int32()), *(pa.array(out[k], pa.binary()) for k in ("hashes", "texts", "places", "ranks"))], list(out)
    )


def _repeated(found: DataFrame, buckets: int, spare: int = 0) -> DataFrame:
    """``places`` whose hash occurs more than once, packed into one row for each text (``key``)."""

    def compare(table: pa.Table) -> pa.Table:
        hashes, texts, places, ranks = (
            np.frombuffer(b"".join(table[name].to_pylist()), kind)
            for name, kind in (("hashes", np.uint64), ("texts", np.uint64), ("places", np.uint32), ("ranks", np.int64))
        )
        order, _, repeated = _marked(hashes, texts, places, ranks, spare)
        own = order[(hashes[order] == 0) | repeated]
        texts, places = _by_text(texts[own], places[own])
        cuts = _cuts(texts, buckets)
        full = np.flatnonzero(np.diff(cuts))
        pack = lambda values: pa.array([values[cuts[k]:cuts[k + 1]].tobytes() for k in full], pa.binary())
        return pa.table({"bucket": pa.array(full, pa.int32()), "texts": pack(texts), "places": pack(places)})

    def gather(table: pa.Table) -> pa.Table:
        texts, places = _by_text(
            np.frombuffer(b"".join(table["texts"].to_pylist()), np.uint64), np.frombuffer(b"".join(table["places"].to_pylist()), np.uint32)
        )
        cuts = np.flatnonzero(np.append(True, texts[1:] != texts[:-1])[:len(texts)])
        ends = [*cuts[1:].tolist(), len(texts)]
        return pa.table({
            "key": pa.array(texts[cuts].view(np.int64)),
            "places": pa.array([places[a:b].tobytes() for a, b in zip(cuts.tolist(), ends)], pa.binary()),
        })

    return (
        found.groupBy("bucket").applyInArrow(compare, "bucket int, texts binary, places binary")
        .groupBy("bucket").applyInArrow(gather, "key long, places binary")
    )


def _by_text(texts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs in order, each once: rows that are copies of each other name the same places."""
    order = np.lexsort((places, texts))
    texts, places = texts[order], places[order]
    new = np.append(True, (texts[1:] != texts[:-1]) | (places[1:] != places[:-1]))[:len(texts)]
    return texts[new], places[new]


def _flags(places: list[bytes | None], edges: np.ndarray, total: int) -> np.ndarray:
    """Marks the words that ``places`` name in each text; edges: the number of each text's first word."""
    marked = np.zeros(total, bool)
    for text, some in enumerate(places):
        if some:
            marked[edges[text] + np.frombuffer(some, np.uint32).astype(np.int64)] = True
    return marked


def remove_repeats(docs: DataFrame, size: int = 35, keep_first: bool = False) -> DataFrame:
    """``docs`` with every word taken out of ``text`` that a repeated window of ``size`` words covers.

    With ``keep_first`` a repeated window stays where it occurs first (by
    doc_id, then place), and only the others go; so does what overlaps that
    first place, so that a text which repeats itself keeps one round. Rows
    equal in doc_id and text count as one text then.

    Adds ``n_words`` (before) and ``n_removed``. What stays of a text keeps its
    own spacing.
    """
    spare = size if keep_first else 0
    bound_batches(docs.sparkSession)
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = batch.column("key").to_numpy(), ([], [], [], [])
            for block in word_blocks(batch.column("text")):
                windows = gram_starts(block.counts, size)
                if len(windows):
                    anchors, hashes = _anchors(block.hashes, windows, size)
                    anchors = np.unique(anchors)
                    text = np.searchsorted(edges := block.edges(), anchors, "right") - 1
                    for to, what in zip(found, (hashes[anchors], keys[block.first + text], anchors - edges[text], text)):
                        to.append(what)
            if found[0]:
                yield from _send(*found, buckets)

    def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places, found = batch.column("key").to_numpy(), batch.column("places").to_pylist(), ([], [], [], [])
            ranks = batch.column("rank").to_numpy()
            for block in word_blocks(batch.column("text")):
                windows = gram_starts(block.counts, size)
                if len(windows):
                    edges = block.edges()
                    seeded = _flags(places[block.first:block.first + len(block.counts)], edges, len(block.hashes))
                    windows = windows[seeded[_anchors(block.hashes, windows, size)[0]]]
                    text = np.searchsorted(edges, windows, "right") - 1
                    whole = span_hashes(block.hashes, windows, windows + size)
                    for to, what in zip(found, (whole, keys[block.first + text], windows - edges[text], ranks[block.first + text])):
                        to.append(what)
            if found[0]:
                yield from _send(*found, buckets, spare)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, counts, removed, texts = batch.column("places").to_pylist(), [], [], []
            for block in word_blocks(batch.column("text")):
                edges, total = block.edges(), len(block.hashes)
                starts = np.flatnonzero(_flags(places[block.first:block.first + len(block.counts)], edges, total))
                cover = np.zeros(total + 1, np.int64)
                np.add.at(cover, starts, 1)
                np.add.at(cover, starts + size, -1)
                gone = np.cumsum(cover)[:-1] > 0
                sums = np.concatenate(([0], np.cumsum(gone)))
                lost = sums[edges[1:]] - sums[edges[:-1]]
                data, bounds = block.data.tobytes(), block.bounds.tolist()
                for text, some in enumerate(lost.tolist()):
                    a, b = bounds[text], bounds[text + 1]
                    if not some:
                        texts.append(data[a:b])
                        continue
                    own = slice(edges[text], edges[text + 1])
                    begin, out = block.starts[own], gone[own]
                    change = np.flatnonzero(np.diff(out.astype(np.int8), prepend=0, append=0))
                    begin = [*begin.tolist(), b]
                    left, at = [], a
                    for first, last in zip(change[::2].tolist(), change[1::2].tolist()):
                        left.append(data[at:begin[first]])
                        at = begin[last]
                    texts.append(b"".join([*left, data[at:b]]))
                counts.append(block.counts)
                removed.append(lost)
            missing = batch.column("text").is_null().to_numpy(zero_copy_only=False)
            new = pa.array(texts, pa.binary(), mask=missing).cast(pa.string())
            rest = [batch.column(name) for name in kept]
            yield pa.RecordBatch.from_arrays(
                [*rest, new, *(pa.array(np.concatenate(x or [np.zeros(0, np.int64)]), pa.int64()) for x in (counts, removed))],
                [*kept, "text", "n_words", "n_removed"],
            )

    names = [name for name in docs.columns if name not in ("text", "n_words", "n_removed")]
    kept = [f"c{number}" for number in range(len(names))]  # names that can't clash with the columns of the joins
    renamed = docs.select(*(F.col(f"`{name}`").alias(short) for name, short in zip(names, kept)), "text")
    keyed = renamed.withColumn("whole", F.xxhash64(
        *(F.col(short) for name, short in zip(names, kept) if name == "doc_id"), F.coalesce("text", F.lit(""))
    ))
    slim = keyed.select(F.col("whole").alias("key"), "text")
    anchors = _repeated(slim.mapInArrow(seeds, _RECORDS), buckets)
    around = keyed.join(anchors, keyed["whole"] == anchors["key"])  # all columns, so that both joins share one shuffle of the texts
    rank = F.coalesce(F.col(kept[names.index("doc_id")]).try_cast("long"), F.lit((1 << 63) - 1)) if keep_first and "doc_id" in names else F.lit(0)
    repeats = _repeated(around.withColumn("rank", rank.cast("long")).mapInArrow(windows_of, _RECORDS), buckets, spare)
    marked = keyed.join(repeats, keyed["whole"] == repeats["key"], "left")
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in renamed.schema.fields if f.name != "text"]
    cleaned = marked.select(*kept, "text", "places").mapInArrow(
        cut, ", ".join([*fields, "text string", "n_words long", "n_removed long"])
    )
    back = dict(zip(names, kept)) | {"text": "text"}
    return cleaned.select(*(F.col(back[name]).alias(name) for name in docs.columns if name in back), "n_words", "n_removed")
