"""Finds benchmark passages in documents, also when they were edited a little.

Texts are compared as lower-case letters and digits with single blanks, so
line breaks, case and punctuation don't hide a passage. Benchmark items are cut
into overlapping segments: long ones, which bear many edits, and short ones,
which also find partial copies. By the q-gram lemma, a copy of
a segment of m characters with at most k edits shares m - q + 1 - k q of its
runs of q characters, and all of them lie within k diagonals of the comparison.
So a document is read once: runs that the benchmark has are counted in
overlapping bands of diagonals, bands that reach the bound are kept, and only
there a banded alignment counts the edits. Every fourth run of a segment is
enough for this, as an edit breaks at most three of them.

A passage counts for every item that has it, and may be edited as much, however
many items do. Equal segments are looked for once for all their items. A phrase
shorter than a segment is no leak by itself. Segments that merely share a phrase
with a document drop out before the alignment, as too many of their triples of
characters are missing or their halves alone need too many edits.

Any 79 characters in a row that an item and a document share hold a whole short
segment, so such a copy is always found; of shorter parts only those that
happen to hold one, or that are the whole item.

Defined results: a null or empty text has no leaks; each row is searched for
itself, so repeated rows have equal leaks; an empty benchmark finds nothing; items with fewer than Q
letters, digits and blanks are too short to tell and match nothing; null items
are left out; a passage that occurs more than once in a document is reported
once for each item, where its longest segment found has the fewest edits;
further columns stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.llm.batches import bound_batches
from payledger.llm.words import NO_LETTERS, byte_blocks, mix, span_hashes

#: Characters in a run, from one compared run of a segment to the next, in a segment at most, and edits allowed for each character.
Q, STRIDE, SEGMENT, EDITS = 12, 4, 128, 0.05
#: Characters in a run of segments so short that the edits allowed could break all runs of Q.
SHORT = 8
#: Characters in a segment and from one start to the next.
CUTS = ((SEGMENT, 64), (64, 16))
#: Different texts of the benchmark that may share a run before it is left uncounted where the others suffice; it saves time alone.
COMMON = 16
#: Shared runs counted at once (also leaks sent at once), bands filtered at once and bands aligned at once; they bound memory alone.
CHUNK, FILTERED, ALIGNED = 1 << 20, 1 << 14, 2048
#: Bits that stand for the triples of characters in a passage.
BITS = 512
#: Bytes of benchmark text that one pass over the documents looks for; a larger benchmark takes more passes.
PASS = 16 << 20
LEAKS = "array<struct<item_id:string,start:long,end:long,edits:int>>"

_PLAIN = np.where(NO_LETTERS, ord(" "), np.arange(256)).astype(np.uint8)
_PLAIN[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def plain(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes as they are compared, where each text starts in them, where each byte was)."""
    out = _PLAIN[data]
    blank = out == ord(" ")
    keep = ~blank
    keep[1:] |= ~blank[:-1]  # the first blank of a run
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    keep[firsts] = ~blank[firsts]
    was = np.flatnonzero(keep)
    return out[was], np.searchsorted(was, bounds), was


def _triples(data: np.ndarray) -> np.ndarray:
    """The bit that stands for the three characters from each place on."""
    one = data.astype(np.uint32)
    return ((one[:-2] * 40503 + one[1:-1] * 9973 + one[2:] * 641) * np.uint32(2654435761) >> np.uint32(23)).astype(np.int64)


def _signatures(bits: np.ndarray, wanted: np.ndarray | bool = True) -> np.ndarray:
    """For each row the set of its ``wanted`` bits, in 64-bit words."""
    table = np.zeros((len(bits), BITS + 1), bool)
    table[np.arange(len(bits))[:, None], np.where(wanted, bits, BITS)] = True
    return np.packbits(table[:, :BITS], axis=1).view(np.uint64)


def _expanded(first: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i the numbers from ``first[i]`` on, ``many[i]`` of them: (i, number)."""
    row = np.repeat(np.arange(len(many)), many)
    return row, first[row] + np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)


def _runs(data: np.ndarray, q: int) -> np.ndarray:
    """A hash of the ``q`` characters from each place on."""
    place = np.arange(max(0, len(data) - q + 1))
    return span_hashes(_VALUE[data], place, place + q)


def _common_runs(texts: list[bytes], q: int) -> np.ndarray:
    """Runs of ``q`` characters that more than COMMON of the texts have."""
    keys, text = _runs(np.frombuffer(b"".join(texts), np.uint8), q), np.repeat(np.arange(len(texts)), [len(one) for one in texts])
    inside = text[:len(keys)] == text[len(text) - len(keys):]
    keys, text = keys[inside], text[:len(inside)][inside]
    order = np.lexsort((text, keys))
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    keys, many = np.unique(keys[new], return_counts=True)
    return keys[many > COMMON]


class Benchmark:
    """Different segments of benchmark texts, the items that have each, and where runs of Q characters occur in them."""

    def __init__(self, items: list[tuple[str, str]]):
        self.names = sorted({item for item, _ in items})
        number = {name: at for at, name in enumerate(self.names)}
        owners: dict[bytes, set[int]] = {}
        texts = set()
        for item, text in items:
            data = np.frombuffer(text.encode(), np.uint8)
            shown = plain(data, np.array([0, len(data)]))[0].tobytes().strip() if len(data) else b""
            texts.add(shown)
            for size, stride in CUTS if len(shown) >= Q else ():
                last = max(0, len(shown) - size)
                for at in (*range(0, last, stride), last):
                    owners.setdefault(shown[at:at + size], set()).add(number[item])
        self.many = np.array([len(some) for some in owners.values()], np.int64)
        self.owners = np.array([one for some in owners.values() for one in some], np.int64)
        self.sizes = sizes = np.array([len(one) for one in owners], np.int64)
        flat = np.frombuffer(b"".join(owners), np.uint8)
        self.letters = np.zeros((len(sizes), SEGMENT), np.uint8)
        self.letters[np.arange(SEGMENT) < sizes[:, None]] = flat
        begin = np.cumsum(sizes) - sizes
        self.budget = (sizes * EDITS).astype(np.int64)
        self.step = int(self.budget.max(initial=0)) + 1
        self.needed = np.zeros(len(sizes), np.int64)
        length = np.where(sizes - Q < self.budget * Q, SHORT, Q)
        self.runs = [(q, *self._index(q, np.flatnonzero(length == q), flat, begin, sorted(texts))) for q in np.unique(length).tolist()]
        place = np.arange(SEGMENT - 2)
        self.triples = np.zeros((len(sizes), BITS // 64), np.uint64)
        for a in range(0, len(sizes), FILTERED):
            some = self.letters[a:a + FILTERED]
            bits = _triples(np.append(some.ravel(), [0, 0]).astype(np.uint8)).reshape(some.shape)[:, :-2]
            self.triples[a:a + FILTERED] = _signatures(bits, place < sizes[a:a + FILTERED, None] - 2)

    def _index(self, q: int, own: np.ndarray, flat: np.ndarray, begin: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Runs to count for the segments ``own``: hashes in order, segment and offset of each, and which hashes may occur."""
        keys, runs = _runs(flat, q), (self.sizes[own] - q) // STRIDE + 1
        self.needed[own] = runs - self.budget[own] * (q // STRIDE)
        row, offset = _expanded(np.zeros(len(own), np.int64), runs)
        segment, offset = own[row], offset * STRIDE
        keys = keys[begin[segment] + offset]
        # Where common runs alone can't reach the bound, it is enough to count the others.
        usual = np.isin(keys, _common_runs(texts, q))
        common = np.bincount(segment[usual], minlength=len(begin))
        common[common >= self.needed] = 0
        self.needed -= common
        counted = np.flatnonzero(~usual | (common[segment] == 0))
        order = counted[np.argsort(keys[counted], kind="stable")]
        near = np.zeros(1 << 22, bool)
        near[keys[order] & np.uint64((1 << 22) - 1)] = True
        return keys[order], segment[order], offset[order], near

    def hits(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(text, segment, first diagonal) of all bands that may hold a copy, a part of the texts at a time."""
        for runs in self.runs:
            yield from self._bands(data, bounds, *runs)

    def _bands(self, data: np.ndarray, bounds: np.ndarray, q: int, known: np.ndarray, segments: np.ndarray, offsets: np.ndarray,
               near: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        total, count = len(data) - q + 1, len(self.sizes)
        if total < 1:
            return
        keys = _runs(data, q)
        at = np.flatnonzero(near[keys & np.uint64((1 << 22) - 1)])
        low = np.searchsorted(known, keys[at])
        many = np.searchsorted(known, keys[at], "right") - low
        text = np.searchsorted(bounds, at, "right") - 1
        real = (many > 0) & (at + q <= bounds[text + 1])
        at, low, many, text = at[real], low[real], many[real], text[real]
        bits, sums = _triples(data), np.concatenate(([0], np.cumsum(many)))
        bands, reach = (total + SEGMENT) // self.step + 2, SEGMENT + 2 * self.step
        a, done = 0, -reach - 1
        while a < len(at):
            # A band has its runs within reach of its first diagonal; those that may go on after this part are left to the next.
            b = max(int(np.searchsorted(sums, sums[a] + CHUNK)), int(np.searchsorted(at, at[a] + reach)))
            whole = int(at[b]) - reach if b < len(at) else total
            row, entry = _expanded(low[a:b], many[a:b])
            band = (at[a:b][row] - offsets[entry] + SEGMENT) // self.step + 1  # bands overlap: each diagonal lies in this one and the one before
            key = (text[a:b][row] * bands + band) * count + segments[entry]
            key, shared = np.unique(np.concatenate((key, key - count)), return_counts=True)
            diagonal, segment = (key // count % bands - 1) * self.step - SEGMENT, key % count
            kept = np.flatnonzero((shared >= self.needed[segment]) & (diagonal > done) & (diagonal <= whole))
            for some in np.split(kept, range(FILTERED, len(kept), FILTERED)):
                first, which = np.unique(diagonal[some], return_inverse=True)
                around = np.clip(first[:, None] + np.arange(-self.step, SEGMENT + 3 * self.step), 0, len(bits) - 1)
                missing = self.triples[segment[some]] & ~_signatures(bits[around])[which]
                some = some[np.bitwise_count(missing).sum(1) <= 3 * self.budget[segment[some]]]  # an edit breaks three triples at most
                some = some[self.least_edits(data, segment[some], diagonal[some]) <= self.budget[segment[some]]]
                yield key[some] // count // bands, segment[some], diagonal[some]
            a, done = int(np.searchsorted(at, whole, "right")), whole

    def least_edits(self, data: np.ndarray, segment: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
        """Edits that a copy of each segment near a diagonal has at least: those of its two halves, each where it fits best.

        A half is a number of 64 bits. Its bits in ``more`` and ``less`` tell where
        the edits of its beginnings grow or shrink by one from letter to letter.
        """
        letters, one = self.letters[segment], np.uint64(1)
        sizes = np.clip(self.sizes[segment][:, None] - np.array([0, 64]), 0, 64)
        last = np.where(sizes > 0, one << np.maximum(sizes - 1, 0).astype(np.uint64), np.uint64(0))
        more, less = np.full(sizes.shape, ~np.uint64(0)), np.zeros(sizes.shape, np.uint64)
        edits, best = sizes.copy(), sizes.copy()
        for place in range(-self.step, int(self.sizes[segment].max(initial=0)) + 3 * self.step):
            letter = data[np.clip(diagonal + place, 0, len(data) - 1)]
            same = np.packbits(letters == letter[:, None], axis=1, bitorder="little").view("<u8")
            level = (((same & more) + more) ^ more) | same
            grown, shrunk = less | ~(level | more), more & level
            edits += ((grown & last) > 0).astype(np.int64) - ((shrunk & last) > 0)
            np.minimum(best, edits, out=best)
            grown, same = grown << one, same | less
            more, less = (shrunk << one) | ~(same | grown), grown & same
        return best.sum(1)

    def aligned(self, data: np.ndarray, low: np.ndarray, high: np.ndarray, segment: np.ndarray, diagonal: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(edits, start, end) of the best copy of each segment near a diagonal, in ``data`` from ``low`` to ``high``.

        All segments take each step of the banded comparison together. A number
        holds the edits so far and, below them, where the copy starts.
        """
        one, far, reach = 1 << 40, 1 << 60, self.step - 1
        first = diagonal - reach
        across = np.arange(2 * self.step + 2 * reach)
        start = first[:, None] + across
        best = np.where((start >= low[:, None]) & (start <= high[:, None]), start, far)
        for row in range(int(self.sizes[segment].max(initial=0))):
            place = first[:, None] + row + across
            inside = (place >= low[:, None]) & (place < high[:, None])
            other = data[np.clip(place, 0, len(data) - 1)] != self.letters[segment, row][:, None]
            new = np.where(inside, best + other * one, far)
            new[:, :-1] = np.minimum(new[:, :-1], best[:, 1:] + one)
            new = np.minimum.accumulate(new - across * one, 1) + across * one
            best = np.where((row < self.sizes[segment])[:, None], new, best)
        k = best.argmin(1)
        found = best[np.arange(len(k)), k]
        return found // one, found % one, np.minimum(high, first + self.sizes[segment] + k)

    def places(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Text, segment, edits, start and end of the best copy of each segment in each text, in this order."""
        found = [np.zeros((5, 0), np.int64)]
        for text, segment, diagonal in self.hits(data, bounds):
            for a in range(0, len(text), ALIGNED):
                one, own = text[a:a + ALIGNED], segment[a:a + ALIGNED]
                edits, start, end = self.aligned(data, bounds[one], bounds[one + 1], own, diagonal[a:a + ALIGNED])
                found.append(np.stack((one, own, edits, start, end))[:, (edits <= self.budget[own]) & (end > start)])
        return _firsts(np.concatenate(found, 1))

    def leaks(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Runs of texts, from one to before another, with text, item, (minus the segment's size,) edits, start and end of their leaks.

        An item's place is where its longest segment found has the fewest edits.
        """
        found = self.places(data, bounds)
        begin = np.cumsum(self.many) - self.many
        edges = np.searchsorted(found[0], np.arange(len(bounds)))
        sums = np.concatenate(([0], np.cumsum(self.many[found[1]])))[edges]
        a = 0
        while a < len(bounds) - 1:
            b = max(a + 1, int(np.searchsorted(sums, sums[a] + CHUNK, "right")) - 1)
            text, segment, *place = found[:, edges[a]:edges[b]]
            row, owner = _expanded(begin[segment], self.many[segment])
            yield a, b, _firsts(np.stack((text[row], self.owners[owner], -self.sizes[segment[row]], *(one[row] for one in place))))
            a = b


def _firsts(rows: np.ndarray) -> np.ndarray:
    """Of the columns that agree in their first two numbers, the smallest; all in order."""
    rows = rows[:, np.lexsort(rows[::-1])]
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(0)
    return rows[:, new]


def _passes(benchmark: DataFrame) -> Iterator[Benchmark]:
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-sum(length // stride for length, stride in CUTS) * size // PASS) or 1
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) if parts > 1 else items
        yield Benchmark(sorted((row["item_id"] or "", row["text"]) for row in some.collect()))  # about PASS bytes at most


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: item, place (in bytes of the text) and edits of each benchmark passage found.

    ``benchmark`` has ``item_id`` and ``text``.
    """
    out = docs.drop("leaks").withColumn("leaks", F.array().cast(LEAKS))
    for one in _passes(benchmark):
        out = _searched(out, one)
    return out


def _appended(lists: pa.Array, new: pa.Array, row: np.ndarray) -> pa.Array:
    """``lists`` with each value of ``new`` at the end of the list numbered ``row``."""
    before = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    row = np.concatenate((before, row))
    values = pa.concat_arrays([lists.flatten().cast(new.type), new]).take(pa.array(np.argsort(row, kind="stable")))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(np.sort(row), np.arange(len(lists) + 1)), pa.int32()), values)


def _searched(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    bound_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(benchmark)
    kept = [name for name in docs.columns if name != "leaks"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = sent.value
        names = pa.array(wanted.names, pa.string())
        for batch in batches:
            for first, data, bounds in byte_blocks(batch.column("text")):
                shown, edges, was = plain(data, bounds)
                for a, b, (text, item, _, edits, start, end) in wanted.leaks(shown, edges):
                    rows = batch.slice(first + a, b - a)
                    new = pa.StructArray.from_arrays(
                        [names.take(pa.array(item)), pa.array(was[start] - bounds[text]), pa.array(was[end - 1] - bounds[text] + 1),
                         pa.array(edits.astype(np.int32))], ["item_id", "start", "end", "edits"])
                    yield pa.RecordBatch.from_arrays(
                        [*(rows.column(name) for name in kept), _appended(rows.column("leaks"), new, text - a)], [*kept, "leaks"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != "leaks"]
    return docs.select(*(f"`{name}`" for name in kept), "leaks").mapInArrow(search, ", ".join([*fields, f"leaks {LEAKS}"]))
