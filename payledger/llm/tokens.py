"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library.

Encoding costs most where a word is seen for the first time. For word-level
vocabularies (white space dropped, each word piece ends with its own marker) a
text's ids are the ids of its pieces in order. So each task finds the pieces of
many texts at once, remembers the ids of those it met, and asks the tokenizer
only for new ones. Other vocabularies are asked for each whole text.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from payledger.llm.words import byte_blocks, span_hashes

#: Pieces that a worker remembers before it starts afresh; bounds memory, never the result.
REMEMBERED = 1_000_000

#: The split into pieces that encoding by pieces relies on; another one in the file turns it off.
PIECE_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_BLANK, _LETTER, _DIGIT, _OTHER, _HARD = range(5)
#: Kinds of bytes. HARD: words with such a byte go to the tokenizer whole (apostrophes join letters; most of Unicode).
_KIND = np.full(256, _HARD, np.uint8)
_KIND[:128] = _OTHER
_KIND[[0x20, *range(0x09, 0x0E)]] = _BLANK
_KIND[ord("a"):ord("z") + 1] = _KIND[ord("A"):ord("Z") + 1] = _LETTER
_KIND[ord("0"):ord("9") + 1] = _DIGIT
_KIND[[*range(0x00, 0x09), *range(0x0E, 0x20), 0x7F, ord("'"), ord("|")]] = _HARD


def vocabulary_path(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """``path``, or the file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Known:
    """Numbers of the pieces met so far, found by 64-bit hash for many pieces at once."""

    def __init__(self) -> None:
        size = 1 << (2 * REMEMBERED - 1).bit_length()
        self.mask = np.uint64(size - 1)
        self.keys, self.numbers = np.zeros(size, np.uint64), np.full(size, -1, np.int32)
        self.count = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        slots = (keys & self.mask).astype(np.int64)
        found = np.where(self.keys[slots] == keys, self.numbers[slots], -1)
        left = np.flatnonzero((found < 0) & (self.numbers[slots] >= 0))
        while len(left):
            slots[left] = (slots[left] + 1) & int(self.mask)
            at = slots[left]
            found[left] = np.where(self.keys[at] == keys[left], self.numbers[at], -1)
            left = left[(found[left] < 0) & (self.numbers[at] >= 0)]
        return found

    def add(self, keys: np.ndarray) -> None:
        """Number distinct new keys in their order."""
        numbers = np.arange(self.count, self.count + len(keys), dtype=np.int32)
        slots, left = (keys & self.mask).astype(np.int64), np.arange(len(keys))
        while len(left):
            free = left[self.numbers[slots[left]] < 0]
            self.numbers[slots[free]] = numbers[free]  # of several keys for a slot, the last stays
            won = free[self.numbers[slots[free]] == numbers[free]]
            self.keys[slots[won]] = keys[won]
            lost = np.ones(len(keys), bool)
            lost[won] = False
            left = left[lost[left]]
            slots[left] = (slots[left] + 1) & int(self.mask)
        self.count += len(keys)


class TextEncoder:
    """Encodes texts as unsigned 32-bit ids, without special tokens added."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        told = json.loads(self.tokenizer.to_str())
        split = json.dumps(told.get("pre_tokenizer"), ensure_ascii=False).replace("\\\\", "\\")
        self.by_piece = told["model"].get("end_of_word_suffix") == "</w>" and PIECE_SPLIT in split
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        for piece, number in vocabulary.items():
            self.last[number] = piece.endswith("</w>")
        self._forget()

    def _forget(self) -> None:
        self.known = _Known()
        self.ids, self.lengths, self.starts = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, ids in each), straight from the tokenizer."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum())), lengths

    def _plain(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``whole`` for pieces that split no further: encoded many to a text, told apart by their end markers."""
        ids, lengths = [], []
        for at in range(0, len(pieces), 500):
            some = pieces[at:at + 500]
            got = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, np.uint32)
            ends = np.flatnonzero(self.last[got]) + 1
            got, size = (got, np.diff(ends, prepend=0)) if len(ends) == len(some) else self.whole(some)
            ids.append(got)
            lengths.append(size)
        return np.concatenate(ids or [np.zeros(0, np.uint32)]), np.concatenate(lengths or [np.zeros(0, np.int64)])

    def _learn(self, keys: np.ndarray, data: bytes, starts: np.ndarray, ends: np.ndarray, hard: np.ndarray) -> None:
        order = np.argsort(hard, kind="stable")
        texts = [data[a:b].decode() for a, b in zip(starts[order].tolist(), ends[order].tolist())]
        easy = len(texts) - int(hard.sum())
        parts = [self._plain(texts[:easy]), self.whole(texts[easy:])]
        lengths = np.concatenate([p[1] for p in parts])
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.ids = np.concatenate([self.ids, *(p[0] for p in parts)])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.known.add(keys[order])

    def _block(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kind = _KIND[data]
        lead = np.flatnonzero(data[:-1] == 0xC3)  # U+00C0 to U+00FF: letters, but for two signs
        second = data[lead + 1]
        letter = (second != 0x97) & (second != 0xB7)
        kind[lead[letter]] = kind[lead[letter] + 1] = _LETTER
        lower = data.copy()
        lower[(data >= 65) & (data <= 90)] += 32
        lower[lead[letter & (second < 0x9F)] + 1] += 32
        filled = kind != _BLANK
        text = np.zeros(len(data) + 1, bool)
        text[bounds] = True
        word = filled.copy()
        word[1:] &= ~filled[:-1] | text[1:-1]
        first = np.flatnonzero(word)
        if not len(first):
            return np.zeros(0, np.uint32), np.zeros(len(bounds) - 1, np.int64)
        hard = np.maximum.reduceat(kind, first) == _HARD
        begin = word.copy()
        begin[1:] |= filled[1:] & ((kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT))
        if hard.any():  # such words stay whole and as they are
            inside = np.repeat(hard, np.diff(first, append=len(data)))
            tail = slice(first[0], None)
            begin[tail] &= ~inside | word[tail]
            lower[tail] = np.where(inside, data[tail], lower[tail])
        starts = np.flatnonzero(begin)
        stop = np.flatnonzero(~filled | text[:-1] | begin)  # a piece ends where one of these follows
        ends = np.append(stop, len(data))[np.searchsorted(stop, starts, "right")]
        keys = span_hashes(lower, starts, ends)
        numbers = self.known.find(keys)
        if len(new := np.flatnonzero(numbers < 0)):
            _, once = np.unique(keys[new], return_index=True)
            if self.known.count + len(once) > REMEMBERED:
                self._forget()
                new = np.arange(len(keys))
                _, once = np.unique(keys, return_index=True)
            new = new[once]
            of = np.searchsorted(first, starts[new], "right") - 1
            self._learn(keys[new], lower.tobytes(), starts[new], ends[new], hard[of])
            numbers = self.known.find(keys)
        lengths = self.lengths[numbers]
        after = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[numbers] - after + lengths, lengths) + np.arange(after[-1])]
        edge = np.concatenate(([0], after))[np.searchsorted(starts, bounds)]
        return ids, np.diff(edge)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after the other, ids in each text); a null text has none."""
        if self.by_piece:
            parts = [self._block(data, bounds) for _, data, bounds in byte_blocks(texts)]
        else:
            parts = [self.whole(texts.cast(pa.large_string()).fill_null("").to_pylist())]
        return (np.concatenate([p[0] for p in parts] or [np.zeros(0, np.uint32)]),
                np.concatenate([p[1] for p in parts] or [np.zeros(0, np.int64)]))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return TextEncoder(path)
