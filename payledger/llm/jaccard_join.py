"""Links texts whose sets of word n-grams are nearly equal, and finds the groups that links form.

Two texts link when the Jaccard similarity of their n-gram sets reaches a
fraction, compared in whole numbers. The join works in three steps, each on
what the step before could not rule out:

1. Texts with equal sets become one class, and only classes are compared. They
   are only ever counted and reduced, so copies may make up any part of a table.
2. Candidates: minhash bands put classes that may link into a common bucket,
   and minhash agreement parts those that plainly don't. Bands are as many as
   it takes to miss a pair right at the fraction once in ``1 / MISSED`` times.
   Connected candidates form a family.
3. Prefix-tree join: the sets of a family, with n-grams in one global order
   (most common first), are the paths of a trie. A walk over it carries the
   overlap with all other sets at once, so sets that share a path share that
   work, and a branch is left when the n-grams that remain can't lift any
   overlap to what the fraction asks for. This comparison is exact. Families
   too large for a task are cut into parts, and every two parts meet in a task.

Defined results: a null or empty text, or one of blanks, has an empty set and
no links; a text with fewer words than ``size`` has its whole sequence as its
one n-gram; rows that share a doc_id are one node, linked with whatever one of
them is linked with; a null doc_id has no links and a null component; further
columns are ignored; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.llm.batches import bound_batches
from payledger.llm.components import components
from payledger.llm.words import gram_starts, mix, span_hashes, word_blocks
from payledger.session import checkpoint_dir

#: Minhash values in a band, and how often a pair at the threshold may share no band.
ROWS, MISSED = 5, 1e-9
#: Minhash values whose agreement is compared (a bit of each), and standard deviations by which it may fall short of the threshold.
BITS, SPREAD = 128, 6.5
#: N-grams of the sets in one part of a family, about.
PART = 1 << 17


def gram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text, as sorted 64-bit hashes; A to Z count as a to z."""
    for block in word_blocks(texts, lower=True):
        starts = gram_starts(block.counts, size)
        short = (block.counts > 0) & (block.counts < size)
        edges = block.edges()
        first = np.concatenate([starts, edges[:-1][short]])
        last = np.concatenate([starts + size, edges[1:][short]])
        order = np.argsort(first, kind="stable")
        hashes, first = span_hashes(block.hashes, first[order], last[order]), first[order]
        cuts = np.searchsorted(first, edges).tolist()
        for a, b in zip(cuts, cuts[1:]):
            yield np.unique(hashes[a:b])


def _bands(share: float) -> int:
    return ceil(log(MISSED) / log(1 - share**ROWS))


def _minhashes(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` minhash values of each set, none of them empty."""
    seeds = mix(np.arange(1, 2 * count + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    out, at = np.empty((len(sets), count), np.uint32), 0
    while at < len(sets):  # as many sets at once as the processor's cache holds
        to, total = at, 0
        while to < len(sets) and (to == at or total + len(sets[to]) <= 1 << 15):
            total, to = total + len(sets[to]), to + 1
        flat = np.concatenate(sets[at:to])
        low, high = flat.astype(np.uint32), (flat >> np.uint64(32)).astype(np.uint32)
        cuts = np.cumsum([0, *map(len, sets[at:to - 1])])
        for k in range(count):
            out[at:to, k] = np.minimum.reduceat(low * seeds[2 * k] + high * seeds[2 * k + 1], cuts)
        at = to
    return out


def _sketched(docs: DataFrame, size: int, count: int) -> DataFrame:
    """``doc_id``, ``n``, ``set`` (128 bits that stand for the set) and ``signs`` (minhash values) of each text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(gram_sets(batch.column("text"), size))
            some = [k for k, s in enumerate(sets) if len(s)]
            signs = _minhashes([sets[k] for k in some], count)
            names, rows = [None] * len(sets), [None] * len(sets)
            for k, sign in zip(some, signs):
                s = sets[k]
                names[k] = np.array([s.sum(), mix(s).sum()], np.uint64).tobytes() + len(s).to_bytes(8, "little")
                rows[k] = sign.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.binary()),
                 pa.array(rows, pa.binary())], ["doc_id", "n", "set", "signs"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id long, n long, set binary, signs binary"
    )


def _candidates(classes: DataFrame, share: float) -> DataFrame:
    """Links (``a``, ``b``) that connect all classes which may be similar, few for each."""
    bands = _bands(share)
    count = bands * ROWS
    agree = share + (1 - share) / 2  # bits also agree by chance
    compared = min(count, BITS)
    least = int(compared * agree - SPREAD * (compared * agree * (1 - agree)) ** 0.5)
    buckets = 2 * int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            signs = np.frombuffer(b"".join(batch.column("signs").to_pylist()), np.uint32).reshape(-1, count)
            ids = batch.column("id").to_numpy()
            mixed = mix(signs[:, :compared].astype(np.uint64))  # an n-gram's own lowest bit is the same under every hash
            bits = np.packbits((mixed & np.uint64(1)).astype(np.uint8), axis=1)
            keys = np.zeros((len(ids), bands), np.uint64)
            for k in range(ROWS):
                keys = mix(keys * np.uint64(31) + signs[:, k::ROWS] + np.uint64(1))
            keys = mix(keys + np.arange(bands, dtype=np.uint64)).ravel()
            row = np.repeat(np.arange(len(ids)), bands)
            order = np.argsort(keys)
            cuts = np.searchsorted(((keys[order] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32), np.arange(buckets + 1))
            parts = [order[a:b] for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(buckets, dtype=np.int32)),
                 *(pa.array([of(own) for own in parts], pa.binary()) for of in (
                     lambda own: keys[own].tobytes(), lambda own: ids[row[own]].tobytes(), lambda own: bits[row[own]].tobytes()))],
                ["bucket", "keys", "ids", "bits"],
            )

    def meet(table: pa.Table) -> pa.Table:
        keys, ids, bits = (np.frombuffer(b"".join(table[name].to_pylist()), kind)
                           for name, kind in (("keys", np.uint64), ("ids", np.int64), ("bits", np.uint8)))
        bits = bits.reshape(len(ids), -1) if len(ids) else bits.reshape(0, 1)
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.append(True, keys[order[1:]] != keys[order[:-1]])[:len(order)])
        sizes = np.diff(starts, append=len(order))
        far = compared - least  # bits that may differ
        pair = starts[sizes == 2]
        a, b = order[pair], order[pair + 1]
        near = np.bitwise_count(bits[a] ^ bits[b]).sum(1) <= far
        links = [np.stack([ids[a[near]], ids[b[near]]], 1)]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            left, reached = order[start:start + size], []
            while len(left) or reached:  # breadth first: each member is compared with those not reached yet
                if not reached:
                    reached, left = [left[0]], left[1:]
                one = reached.pop()
                near = np.bitwise_count(bits[left] ^ bits[one]).sum(1) <= far
                links.append(np.stack([np.full(int(near.sum()), ids[one]), ids[left[near]]], 1))
                reached += left[near].tolist()
                left = left[~near]
                if not len(left):
                    break
        found = np.unique(np.sort(np.concatenate(links), axis=1), axis=0)
        return pa.table({"a": pa.array(found[:, 0].copy(), pa.int64()), "b": pa.array(found[:, 1].copy(), pa.int64())})

    packed = classes.select("id", "signs").mapInArrow(spread, "bucket int, keys binary, ids binary, bits binary")
    return packed.groupBy("bucket").applyInArrow(meet, "a long, b long")


def trie_links(left: list[np.ndarray], right: list[np.ndarray], numerator: int, denominator: int, same: bool) -> list[tuple[int, int]]:
    """Links (number in ``left``, number in ``right``) that connect all sets of which two are similar enough.

    With ``same``, both lists are one. Similar sets that are connected already
    give no further link.
    """
    grams, where, often = np.unique(np.concatenate(left + ([] if same else right)), return_inverse=True, return_counts=True)
    place = np.empty(len(grams), np.int64)
    place[np.lexsort((grams, -often))] = np.arange(len(grams))  # one order for all: the most common first
    cuts = np.cumsum([0, *map(len, left), *([] if same else map(len, right))]).tolist()
    paths = [np.sort(place[where[a:b]]) for a, b in zip(cuts, cuts[1:])]
    here, there = paths[:len(left)], paths if same else paths[len(left):]
    held = np.concatenate(here)
    owner = np.repeat(np.arange(len(here)), [len(p) for p in here])
    order = np.argsort(held, kind="stable")
    owner, edges = owner[order], np.searchsorted(held[order], np.arange(len(grams) + 1))
    sizes = np.array([len(p) for p in here])
    group = np.arange(len(here) + (0 if same else len(there)))
    walk = sorted(range(len(there)), key=lambda k: there[k].astype(">u4").tobytes())  # neighbours share their first steps
    keep: list[tuple[int, np.ndarray]] = [(0, np.zeros(len(here), np.int64))]  # overlaps at branches of the path now open
    links = []
    for number, k in enumerate(walk):
        path = there[k]
        depth, overlap = keep[-1]
        need = -(-(sizes + len(path)) * numerator // (numerator + denominator))  # overlap that makes a pair similar
        shared = 0
        if number + 1 < len(walk):
            ahead = there[walk[number + 1]]
            least = min(len(path), len(ahead))
            differ = np.flatnonzero(path[:least] != ahead[:least])
            shared = int(differ[0]) if len(differ) else least

        def step(overlap: np.ndarray, start: int, end: int) -> np.ndarray:
            spans = [owner[edges[g]:edges[g + 1]] for g in path[start:end].tolist()]
            return overlap + np.bincount(np.concatenate(spans), minlength=len(here)) if spans else overlap

        if shared > depth:  # the next set branches off further down: keep the overlaps of that place
            depth, overlap = shared, step(overlap, depth, shared)
            keep.append((depth, overlap))
        while depth < len(path) and (overlap + len(path) - depth >= need).any():
            ahead_to = min(len(path), depth + 64)
            depth, overlap = ahead_to, step(overlap, depth, ahead_to)
        if depth == len(path):
            me = k if same else len(here) + k
            for other in np.flatnonzero(overlap >= need).tolist():
                if group[other] != group[me]:
                    links.append((other, k))
                    group[group == group[other]] = group[me]
        while keep[-1][0] > shared:
            keep.pop()
    return links


def _exact(members: DataFrame, docs: DataFrame, size: int, numerator: int, denominator: int) -> DataFrame:
    """Links (``a``, ``b``) among classes (``id``, ``family``, ``n``, ``set``) that connect all which are similar enough."""
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = members.groupBy("family").agg(F.ceil(F.sum("n") / PART).cast("int").alias("parts"))
    placed = members.join(parts, "family").select("id", "family", "set", "parts")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(placed, "id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(gram_sets(batch.column("text"), size))
            right = [  # rows that share a doc_id may have another text
                np.array([s.sum(), mix(s).sum()], np.uint64).tobytes() + len(s).to_bytes(8, "little") == name
                for s, name in zip(found, batch.column("set").to_pylist())
            ]
            row = pa.array(np.flatnonzero(right), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name).take(row) for name in ("id", "family", "parts")),
                 pa.array([found[k].tobytes() for k in row.to_pylist()], pa.binary())], ["id", "family", "parts", "grams"],
            )

    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    met = (
        texts.mapInArrow(sets, "id long, family long, parts int, grams binary").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("x", F.least("own", "other")).withColumn("y", F.greatest("own", "other"))
        .withColumn("bucket", F.pmod(F.xxhash64("family", "x", "y"), F.lit(buckets)))
        .select("bucket", "family", "x", "y", "own", "id", "grams")
    )

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("x", "ascending"), ("y", "ascending"), ("id", "ascending")])
        family, x, y, own, ids = (table[name].to_numpy() for name in ("family", "x", "y", "own", "id"))
        grams, links = table["grams"].to_pylist(), [np.zeros((0, 2), np.int64)]
        change = (family[1:] != family[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1])
        starts = np.flatnonzero(np.append(True, change)[:len(ids)]).tolist()
        for a, b in zip(starts, [*starts[1:], len(ids)]):
            side = own[a:b] == x[a]
            sides = [a + np.flatnonzero(side), a + np.flatnonzero(~side)]
            same = x[a] == y[a]
            if len(sides[0]) and (same or len(sides[1])):
                left, right = ([np.frombuffer(grams[k], np.uint64) for k in some.tolist()] for some in sides)
                found = np.array(trie_links(left, right, numerator, denominator, same), np.int64).reshape(-1, 2)
                links.append(np.stack([ids[sides[0][found[:, 0]]], ids[sides[0 if same else 1][found[:, 1]]]], 1))
        found = np.concatenate(links)
        return pa.table({"a": pa.array(found[:, 0].copy()), "b": pa.array(found[:, 1].copy())})

    return met.groupBy("bucket").applyInArrow(join, "a long, b long")


def similar_groups(docs: DataFrame, size: int = 5, numerator: int = 80, denominator: int = 100) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest doc_id that links reach) for each row of ``docs``.

    Texts link when ``denominator * intersection >= numerator * union`` holds
    for their sets of runs of ``size`` words.
    """
    checkpoint_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    share = numerator / denominator
    sketched = _sketched(docs, size, _bands(share) * ROWS).checkpoint()
    named = sketched.where("set is not null and doc_id is not null")
    classes = named.groupBy("set").agg(F.min("doc_id").alias("id"), F.max("n").alias("n"), F.max("signs").alias("signs"))
    families = components(_candidates(classes, share)).withColumnRenamed("component", "family")
    members = classes.select("id", "n", "set").join(families, "id")
    again = named.groupBy("doc_id").agg(F.min("set").alias("s"), F.max("set").alias("t")).where("s != t").select("doc_id")
    ties = named.join(again, "doc_id").join(classes.select("set", "id"), "set").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    linked = components(_exact(members, docs, size, numerator, denominator).unionByName(ties))
    groups = classes.select("set", "id").join(linked, "id", "left").select("set", F.coalesce("component", "id").alias("component_id"))
    return sketched.join(groups, "set", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
