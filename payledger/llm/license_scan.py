"""Finds licence notices in documents: every block of words that contains most of a notice's words.

A notice is the set of its distinct words. A block is a run of as many words of
one document as the notice has, and matches when it holds at least the wanted
share of the notice's set. The join is exact:

- *Prefix*: all notice words are ordered by how often the whole corpus has them,
  rarest first. A block that misses few enough words of a notice must hold one
  of the notice's first words in that order, so only places of those are looked at.
- *Length and position*: such a place counts only where the document has enough
  words around it for a match.
- Around the places that remain, the distinct notice words of all blocks are
  counted at once from where each word occurs, without comparing block by block.

Phrases are notices of which every word must be there, in order and without gaps.

Defined results: words are runs of ASCII letters and digits or of any character
beyond ASCII, with A to Z as a to z; a null or empty text has no words and no
notices; each row is searched for itself, so repeated rows have equal results;
overlapping matching blocks of one notice are reported once, by the best block;
further columns stay (``n_words`` and ``licenses`` are replaced).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.llm.batches import bound_batches
from payledger.llm.words import NO_LETTERS_OR_DIGITS, Block, word_blocks

#: Share of a notice's distinct words that a block must hold. Notices of up to ten words must be there completely.
SHARE = 0.9

#: Phrases by label.
PHRASES = {"cc-by": ["cc by"], "gpl": ["general public license"], "reserved": ["all rights reserved"]}

#: Customary notices by label: the sentences by which authors state these licences.
NOTICES = {
    "apache-2.0": [
        "licensed under the apache license version 2.0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    ],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "cc-by-nc": ["licensed under cc by nc", "creative commons attribution noncommercial"],
    "cc-by-sa": ["licensed under cc by sa", "creative commons attribution sharealike"],
    "cc0": ["to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"],
    "gpl-3.0": [
        "licensed under the gnu general public license version 3",
        "either version 3 of the license or at your option any later version",
    ],
    "mit": [
        "released under the mit license",
        "licensed under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    ],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla public license v 2.0"],
}

LICENSES = "array<struct<label:string,start:long,end:long,share:double,phrase:boolean>>"


class Notices:
    """The words of all notices, each notice as a set of them in one global order."""

    def __init__(self, phrases: Mapping[str, Sequence[str]], notices: Mapping[str, Sequence[str]], share: float):
        texts = [(label, text, True) for label, some in phrases.items() for text in some]
        texts += [(label, text, False) for label, some in notices.items() for text in some]
        found = list(word_blocks(pa.array([text for _, text, _ in texts], pa.string()), lower=True, between=NO_LETTERS_OR_DIGITS))
        hashes = np.concatenate([block.hashes for block in found] or [np.zeros(0, np.uint64)])
        counts = np.concatenate([block.counts for block in found] or [np.zeros(0, np.int64)])
        self.words, number = np.unique(hashes, return_inverse=True)
        self.near = np.zeros(1 << 16, bool)
        self.near[self.words & np.uint64(0xFFFF)] = True
        self.rows = [
            (label, own, phrase, len(set(own.tolist())) if phrase else ceil(round(len(set(own.tolist())) * share, 9)))
            for (label, _, phrase), own in zip(texts, np.split(number, np.cumsum(counts)[:-1])) if len(own)
        ]

    def numbers(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """(place in the block, number in ``words``) of each word that some notice has."""
        at = np.flatnonzero(self.near[block.hashes & np.uint64(0xFFFF)])
        number = np.searchsorted(self.words, block.hashes[at])
        known = np.append(self.words, np.uint64(0))[number] == block.hashes[at]
        return at[known], number[known]

    def order(self, counts: np.ndarray) -> None:
        """Fix the global order: ``counts`` has how often the corpus has each word."""
        rank = np.empty(len(self.words), np.int64)
        rank[np.lexsort((self.words, counts))] = np.arange(len(self.words))
        self.searched = []
        for label, own, phrase, needed in self.rows:
            distinct = sorted(set(own.tolist()), key=lambda word: rank[word])
            prefix, member = np.zeros(len(self.words), bool), np.zeros(len(self.words), bool)
            prefix[distinct[:len(distinct) - needed + 1]] = True
            member[distinct] = True
            self.searched.append((label, own, phrase, needed, len(distinct), prefix, member))

    def blocks(self, block: Block) -> Iterator[tuple[str, bool, np.ndarray, np.ndarray, np.ndarray]]:
        """(label, phrase?, first words, ends, shares) of the matching blocks of words, places counted in ``block``."""
        at, number = self.numbers(block)
        if not len(at):
            return
        edges = block.edges()
        text = np.searchsorted(edges, at, "right") - 1
        low, high = edges[text], edges[text + 1]
        for label, own, phrase, needed, distinct, prefix, member in self.searched:
            size = len(own)
            anchor = prefix[number] & (np.minimum(at + size, high) - np.maximum(at - size + 1, low) >= needed)
            anchors = at[anchor]
            if not len(anchors):
                continue
            mine = np.flatnonzero(member[number])
            after = np.searchsorted(anchors, at[mine])
            padded = np.concatenate(([-(1 << 60)], anchors, [1 << 60]))
            mine = mine[(at[mine] - padded[after] < size) | (padded[after + 1] - at[mine] < size)]
            place, word = at[mine], number[mine]
            # The same word before: only blocks that start after it count this occurrence.
            order = np.lexsort((place, word))
            before = np.full(len(place), -1)
            same = word[order[1:]] == word[order[:-1]]
            before[order[1:][same]] = place[order[:-1][same]]
            first = np.maximum(np.maximum(before + 1, place - size + 1), low[mine])
            steps, which = np.unique(np.concatenate([first, place + 1]), return_inverse=True)
            change = np.bincount(which, np.repeat([1, -1], len(place)), len(steps)).astype(np.int64)
            held = np.cumsum(change)  # distinct words in the blocks that start from each step to the next
            good = np.flatnonzero(held >= needed)
            if not len(good):
                continue
            if phrase:
                spans = steps[good + 1] - steps[good]
                starts = np.repeat(steps[good], spans) + np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans)
                starts = starts[starts + size <= edges[np.searchsorted(edges, starts, "right")]]
                for k, wanted in enumerate(own.tolist()):
                    starts = starts[block.hashes[starts + k] == self.words[wanted]]
                yield label, True, starts, starts + size, np.ones(len(starts))
                continue
            apart = np.append(True, (good[1:] != good[:-1] + 1) | np.isin(steps[good[1:]], edges))
            group = np.cumsum(apart) - 1
            best = np.lexsort((good, -held[good], group))[np.flatnonzero(apart)]
            starts = steps[good[best]]
            yield label, False, starts, np.minimum(starts + size, edges[np.searchsorted(edges, starts, "right")]), held[good[best]] / distinct


def word_counts(docs: DataFrame, notices: Notices) -> np.ndarray:
    """How often all of ``docs.text`` has each word of the notices."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(notices.words), np.int64)
        for batch in batches:
            for block in word_blocks(batch.column("text"), lower=True, between=NO_LETTERS_OR_DIGITS):
                total += np.bincount(notices.numbers(block)[1], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    bound_batches(docs.sparkSession)
    found = np.zeros(len(notices.words), np.int64)
    for row in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        found[row["word"]] = row["n"]  # one row for each word of the notices
    return found


def with_licenses(docs: DataFrame, phrases: Mapping[str, Sequence[str]] = PHRASES,
                  notices: Mapping[str, Sequence[str]] = NOTICES, share: float = SHARE) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``: label, first word, end, share of the notice's words, and whether it is a phrase."""
    wanted = Notices(phrases, notices, share)
    wanted.order(word_counts(docs, wanted))
    sent = docs.sparkSession.sparkContext.broadcast(wanted)  # as large as the notices given
    kept = docs.drop("n_words", "licenses")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_())
        names = ("label", "start", "end", "share", "phrase")
        for batch in batches:
            counts, parts = [np.zeros(0, np.int64)], [(np.zeros(0, np.int64),) * 3 + (np.zeros(0), np.zeros(0, bool), np.zeros(0, "U1"))]
            for block in word_blocks(batch.column("text"), lower=True, between=NO_LETTERS_OR_DIGITS):
                counts.append(block.counts)
                edges = block.edges()
                for label, phrase, starts, ends, shares in sent.value.blocks(block):
                    text = np.searchsorted(edges, starts, "right") - 1
                    parts.append((block.first + text, starts - edges[text], ends - edges[text], shares,
                                  np.full(len(starts), phrase), np.full(len(starts), label)))
            text, start, end, part, phrase, label = (np.concatenate(column) for column in zip(*parts))
            order = np.lexsort((end, label, start, text))
            offsets = np.searchsorted(text[order], np.arange(batch.num_rows + 1))
            fields = [pa.array(column[order], kind) for column, kind in zip((label.astype(object), start, end, part, phrase), kinds)]
            found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, names))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(counts)), found], [*batch.schema.names, "n_words", "licenses"]
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields]
    return kept.mapInArrow(search, ", ".join([*fields, "n_words long", f"licenses {LICENSES}"]))
