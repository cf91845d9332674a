"""Words of many texts at once: where they lie and a 64-bit hash of each.

A word is a run of bytes other than the ASCII blanks 0x20 and 0x09 to 0x0D.
Hashes are polynomial over the bytes, so the hash of any span is a difference
of running sums. Everything works on the UTF-8 bytes of an Arrow column, in
blocks of a few hundred kilobytes, and never makes a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_BACK = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

#: What lies between words: the ASCII blanks, or all of ASCII but its letters (and digits).
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
NO_LETTERS = np.arange(256) < 128
NO_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = False
NO_LETTERS_OR_DIGITS = NO_LETTERS.copy()
NO_LETTERS_OR_DIGITS[ord("0"):ord("9") + 1] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    out = values ^ (values >> np.uint64(32))
    out = out * np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]


def _power(base: int, length: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64; kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < length:
        steps = np.full(max(length, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if len(have) <= 4 * BLOCK_BYTES:
            _powers[base] = have
    return have[:length]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair; equal spans have equal hashes wherever they lie."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_BACK, len(values) + 1)[starts])


class Block(NamedTuple):
    """The words of the texts ``first`` to ``first + len(counts)`` of a column."""

    first: int
    data: np.ndarray  # the texts' bytes, one after the other
    bounds: np.ndarray  # where each text starts in data, and the end
    starts: np.ndarray  # where each word starts in data
    ends: np.ndarray
    counts: np.ndarray  # words in each text
    hashes: np.ndarray
    values: np.ndarray  # what each byte counts for in hashes

    def edges(self) -> np.ndarray:
        """The number of the first word of each text, and the number of all words."""
        return np.concatenate(([0], np.cumsum(self.counts)))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each starts; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[bounds[0]:bounds[-1]], bounds - bounds[0]


def byte_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, bytes, bounds) of runs of whole texts of about BLOCK_BYTES; a longer text is a block by itself."""
    data, bounds = text_bytes(column)
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1)
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_blocks(column: pa.Array, lower: bool = False, between: np.ndarray = BLANKS) -> Iterator[Block]:
    """The words of every text; with ``lower``, A to Z hash as a to z. ``between`` has the bytes that are in no word."""
    table = _BYTE_LOWER if lower else _BYTE
    for first, data, bounds in byte_blocks(column):
        word = ~between[data]
        cut = np.zeros(len(data) + 1, bool)  # a text starts here
        cut[bounds] = True
        begin, finish = word.copy(), word.copy()
        begin[1:] &= ~word[:-1] | cut[1:-1]
        finish[:-1] &= ~word[1:] | cut[1:-1]
        starts, ends = np.flatnonzero(begin), np.flatnonzero(finish) + 1
        counts = np.diff(np.searchsorted(starts, bounds))
        values = table[data]
        yield Block(first, data, bounds, starts, ends, counts, span_hashes(values, starts, ends), values)


def gram_starts(counts: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the words where a run of ``size`` words of one text starts."""
    edges = np.concatenate(([0], np.cumsum(counts)))
    fits = np.zeros(edges[-1] + 1, np.int64)
    long = counts >= size
    np.add.at(fits, edges[:-1][long], 1)
    np.add.at(fits, edges[1:][long] - size + 1, -1)
    return np.flatnonzero(np.cumsum(fits)[:-1] > 0)
