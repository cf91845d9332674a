"""Ranks documents for texts that are searched for, by the terms they share.

A term's weight falls with the number of documents that have it; in a document
it counts the more often it occurs, less and less, and the less the longer the
document is. All of it is whole-number arithmetic, so scores don't depend on
the order of sums.

A first pass counts documents and terms of the whole corpus. In the second,
each task turns its documents into lists (term: documents and gains) and takes
an item's terms one at a time, rarest first. A document gets an accumulator
when a term first finds it. Once the terms that remain can't lift a new
document to the score of the k-th best so far, no further accumulators are
made, and the rest of the terms, among them all the common ones, only update
those that exist. Every score is exact. Tasks send on k documents for each item.

Defined results: terms are runs of ASCII letters and digits or of any character
beyond ASCII, with A to Z as a to z; a null or empty text has no terms and is
never found; rows that share a doc_id are ranked each for itself; a document
without doc_id comes after others of its score; item rows that share an
item_id are one item with all their texts, each text once; an item without
terms, or without a common term with any document, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger.llm.batches import bound_batches
from payledger.llm.words import NO_LETTERS_OR_DIGITS, word_blocks

#: Bytes of item texts that one pass over the documents searches for; more items take more passes.
PASS = 8 << 20
#: Entries (a term in a document) that a task searches at once, about.
ENTRIES = 1 << 20
_LAST = (1 << 63) - 1  # stands for a missing doc_id


class Items:
    """The terms of each item, as numbers in one sorted list of term hashes."""

    def __init__(self, rows: list[tuple[int, str]]):
        """``rows`` has (item, text), sorted by item."""
        found = list(word_blocks(pa.array([text for _, text in rows], pa.string()), lower=True, between=NO_LETTERS_OR_DIGITS))
        hashes = np.concatenate([block.hashes for block in found] or [np.zeros(0, np.uint64)])
        counts = np.concatenate([block.counts for block in found] or [np.zeros(0, np.int64)])
        self.terms, number = np.unique(hashes, return_inverse=True)
        self.near = np.zeros(1 << 20, bool)
        self.near[self.terms & np.uint64((1 << 20) - 1)] = True
        item = np.repeat(np.array([item for item, _ in rows], np.int64), counts)
        self.ids, edges = np.unique(item, return_index=True)
        self.wanted = [np.unique(own, return_counts=True) for own in np.split(number, edges[1:])] if len(item) else []

    def weigh(self, held: np.ndarray, texts: int) -> None:
        """Weights from the number of documents that have each term, of ``texts`` with any term; rare terms first."""
        weight = np.array([floor(1000 * log((2 * texts + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        self.searched = []
        for terms, times in self.wanted:
            order = np.lexsort((terms, held[terms]))
            self.searched.append((terms[order], (weight[terms] * times)[order]))

    def entries(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(text, term, how often, terms of each text) of runs of texts."""
        size = max(1, len(self.terms))
        for block in word_blocks(texts, lower=True, between=NO_LETTERS_OR_DIGITS):
            at = np.flatnonzero(self.near[block.hashes & np.uint64((1 << 20) - 1)])
            term = np.searchsorted(self.terms, block.hashes[at])
            known = np.append(self.terms, np.uint64(0))[term] == block.hashes[at]
            text = np.searchsorted(block.edges(), at[known], "right") - 1
            pairs, often = np.unique(text * size + term[known], return_counts=True)
            yield block.first + pairs // size, pairs % size, often, block.counts


def best_of(entries: tuple[np.ndarray, np.ndarray, np.ndarray], ids: np.ndarray, items: Items, k: int, bars: np.ndarray
            ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the item, documents, scores) of up to ``k`` documents for each item that scores at least ``bars`` asks for.

    ``entries`` has a document's number in ``ids``, a term and its gain.
    """
    document, term, gain = entries
    order = np.lexsort((document, term))
    document, gain = document[order], gain[order]
    edges = np.searchsorted(term[order], np.arange(len(items.terms) + 1))
    most = np.zeros(len(items.terms), np.int64)
    held = np.flatnonzero(edges[1:] > edges[:-1])
    if len(held):
        most[held] = np.maximum.reduceat(gain, edges[held])
    for number, (terms, weights) in enumerate(items.searched):
        here = most[terms] > 0
        terms, weights = terms[here], weights[here]
        left = np.append(np.cumsum((weights * most[terms])[::-1])[::-1], 0)  # what the terms from here on can add
        score, bar, step = np.zeros(len(ids), np.int64), int(bars[number]), 0
        while step < len(terms) and left[step] >= bar:
            own = slice(edges[terms[step]], edges[terms[step] + 1])
            score[document[own]] += weights[step] * gain[own]
            step += 1
            if len(ids) >= k:
                bar = max(bar, int(np.partition(score, len(ids) - k)[len(ids) - k]))
        alive = np.flatnonzero(score)
        for step in range(step, len(terms)):
            alive = alive[score[alive] + left[step] >= bar]
            own = slice(edges[terms[step]], edges[terms[step] + 1])
            listed = document[own]
            place = np.minimum(np.searchsorted(listed, alive), len(listed) - 1)
            score[alive] += np.where(listed[place] == alive, weights[step] * gain[own][place], 0)
        alive = alive[score[alive] >= max(bar, 1)]
        if len(alive):
            alive = alive[np.lexsort((ids[alive], -score[alive]))[:k]]
            yield number, ids[alive], score[alive]


def _passes(items: DataFrame) -> Iterator[tuple[Items, DataFrame]]:
    """Items by about PASS bytes of text, and a table of their ids."""
    known = items.where("text is not null").select("item_id", "text").distinct().withColumn("item", F.xxhash64("item_id"))
    parts = -(-(known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS)
    for part in range(parts):
        some = known.where(F.pmod("item", F.lit(parts)) == part)
        yield Items(sorted((row["item"], row["text"]) for row in some.select("item", "text").collect())), some.select("item", "item_id").distinct()


def corpus_counts(docs: DataFrame, items: Items) -> tuple[np.ndarray, int, int]:
    """(documents that have each term, documents with any term, terms in all documents)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(items.terms) + 2, np.int64)
        for batch in batches:
            for _, term, _, sizes in items.entries(batch.column("text")):
                total[:-2] += np.bincount(term, minlength=len(items.terms))
                total[-2:] += np.count_nonzero(sizes), sizes.sum()
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    found = np.zeros(len(items.terms) + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[row["term"]] = row["n"]  # one row for each term of the items
    return found[:-2], int(found[-2]), int(found[-1])


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, length_share: int = 75) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each item's ``k`` best documents with a score above 0.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. ``length_share`` (0 to 100) says how much a document's length counts.
    """
    bound_batches(docs.sparkSession)
    found = None
    for some, names in _passes(items):
        part = _searched(docs, some, k, length_share).join(names, "item")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = items.select("item_id", F.lit(0).alias("item"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("item_id", "rank", F.when(F.col("doc_id") != _LAST, F.col("doc_id")).alias("doc_id"), "score")
    )


def _searched(docs: DataFrame, items: Items, k: int, length_share: int) -> DataFrame:
    held, texts, total = corpus_counts(docs, items)
    items.weigh(held, texts)
    sent = docs.sparkSession.sparkContext.broadcast(items)  # about PASS bytes of text, as numbers

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = sent.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted.ids)
        bars = np.ones(len(wanted.ids), np.int64)

        def take(parts: list[tuple[np.ndarray, ...]], ids: list[np.ndarray]) -> None:
            for number, documents, scores in best_of(tuple(map(np.concatenate, zip(*parts))), np.concatenate(ids), wanted, k, bars):
                documents, scores = (np.concatenate(both) for both in zip(best[number], (documents, scores)))
                order = np.lexsort((documents, -scores))[:k]
                best[number] = documents[order], scores[order]
                if len(order) == k:
                    bars[number] = scores[order[-1]]

        parts, ids, known, size = [], [], 0, 0
        for batch in batches:
            own = batch.column("doc_id").fill_null(_LAST).to_numpy()
            base = 0
            for text, term, often, sizes in wanted.entries(batch.column("text")):
                first = base
                base += len(sizes)
                # In Python's integers, as the product may pass 64 bits.
                length = np.array([100 - length_share + length_share * n * texts // total if n else 0 for n in sizes.tolist()], np.int64)
                gain = 1_000_000_000 * often // (1000 * often + 8 * length[text - first])
                parts.append((known + text - first, term, gain))
                ids.append(own[first:base])
                known, size = known + len(sizes), size + len(term)
                if size >= ENTRIES:
                    take(parts, ids)
                    parts, ids, known, size = [], [], 0, 0
        if parts:
            take(parts, ids)
        number = np.repeat(np.arange(len(best)), [len(documents) for documents, _ in best])
        columns = [np.concatenate(column) for column in zip(*best)] if best else [np.zeros(0, np.int64)] * 2
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in (wanted.ids[number], *columns)], ["item", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, "item long, doc_id long, score long")
