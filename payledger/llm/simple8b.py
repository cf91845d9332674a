"""Simple-8b: unsigned integers packed into 64-bit words.

The top four bits of a word select how many values it holds and how wide each
is; the first value sits in the lowest bits. A value of more than 60 bits is
escaped: a word with the escape selector, then the value in a word of its own.
Coding starts anew every ``RESTART`` values, and the word numbers of these
restarts are stored, so that any part can be decoded without what is before.
"""

from __future__ import annotations

import numpy as np

#: Selector: (values in a word, bits of each); selector 0 is the escape.
LAYOUTS = {1: (60, 1), 2: (30, 2), 3: (20, 3), 4: (15, 4), 5: (12, 5), 6: (10, 6), 7: (8, 7), 8: (7, 8),
           9: (6, 10), 10: (5, 12), 11: (4, 15), 12: (3, 20), 13: (2, 30), 14: (1, 60)}
ESCAPE = 0
RESTART = 4096
_COUNTS = np.array([LAYOUTS.get(selector, (1, 0))[0] for selector in range(16)])


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs, 1 at least; one more where a value above 2^53 rounds up to a power of two."""
    return np.maximum(np.frexp(values.astype(np.float64))[1], 1).astype(np.uint8)


def _packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    total = len(values)
    width = _widths(values)
    here = np.arange(total)
    room = np.minimum(RESTART - here % RESTART, total - here).astype(np.int16)  # a word never reaches over a restart
    chosen = np.zeros(total, np.uint8)
    widest, span, least = width.copy(), 1, int(width.min())
    for selector in sorted(LAYOUTS, reverse=True):  # from one value in a word to sixty
        count, bits = LAYOUTS[selector]
        if bits < least:
            break
        while span < count:
            step = min(span, count - span)
            widest[:-step] = np.maximum(widest[:-step], widest[step:])
            span += step
        chosen[(widest <= bits) & (room >= count)] = selector
    heads, steps, at = [], _COUNTS[chosen].tolist(), 0
    while at < total:
        heads.append(at)
        at += steps[at]
    heads = np.array(heads)
    selectors = chosen[heads]
    places = np.arange(len(heads)) + np.cumsum(selectors == ESCAPE) - (selectors == ESCAPE)
    words = np.zeros(len(heads) + int((selectors == ESCAPE).sum()), np.uint64)
    for selector in np.unique(selectors):
        own = selectors == selector
        first, place = heads[own], places[own]
        if selector == ESCAPE:
            words[place + 1] = values[first]
            continue
        count, bits = LAYOUTS[int(selector)]
        packed = np.full(len(first), int(selector) << 60, np.uint64)
        for k in range(count):
            packed |= values[first + k] << np.uint64(k * bits)
        words[place] = packed
    return words, places[np.searchsorted(heads, np.arange(0, total, RESTART))]


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, restarts): the packed words and the number of the word where each run of RESTART values starts."""
    values = np.asarray(values, np.uint64)
    words, restarts, before = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for at in range(0, len(values), 8 * RESTART):  # a part that the processor's cache holds
        some, starts = _packed(values[at:at + 8 * RESTART])
        words.append(some)
        restarts.append(starts + before)
        before += len(some)
    return np.concatenate(words), np.concatenate(restarts)


def decode(words: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` values that ``words`` hold, all words of a layout at once."""
    words = np.asarray(words, np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    keep = np.ones(len(words), bool)
    for at in np.flatnonzero(selectors == ESCAPE).tolist():
        if keep[at]:  # else it is an escaped value itself
            keep[at + 1] = False
    heads = np.flatnonzero(keep)
    selectors = selectors[heads]
    ends = np.cumsum(_COUNTS[selectors])
    starts = ends - _COUNTS[selectors]
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors):
        own = selectors == selector
        first, word = starts[own], words[heads[own] + (selector == ESCAPE)]
        if selector == ESCAPE:
            out[first] = word
            continue
        count, bits = LAYOUTS[int(selector)]
        mask = np.uint64((1 << bits) - 1)
        for k in range(count):
            out[first + k] = (word >> np.uint64(k * bits)) & mask
    if len(out) != total:
        raise ValueError(f"{len(out)} values where {total} are stated")
    return out
