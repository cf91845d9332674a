"""Scores texts for toxicity after undoing the spellings that hide words from a filter.

Hidden spellings are read as a noisy channel: someone meant a plain word and
wrote digits or signs for letters, stretched a letter, or put blanks between
letters. For each suspicious token a lattice holds every letter that each
character may stand for, and the Viterbi path under a character trigram model
is the text most likely meant. The model is counted over all documents.

The restored text is scored by its words and word beginnings. Weights are
learned from labelled documents: features that separate toxic from clean texts
far beyond chance (likelihood ratio test) enter a logistic regression with a
lasso penalty.

Defined results: a null or empty text gets the score of a text without any
known feature; rows that repeat and rows with a null doc_id are scored like
others; a text of any length is read whole, in time that grows with its length
(a token beyond PART characters is decoded part by part); without labels
of both kinds every text gets the share of toxic labels (0 without labels).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.llm.batches import bound_batches
from payledger.llm.words import NO_LETTERS, Block, mix, span_hashes, word_blocks

#: Letters that a character may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il"}
#: Costs of the channel, as negative logarithms: a character written for a letter, one that means nothing.
SWAPPED, STRAY = 1.0, 6.0
#: Labelled texts that features are learned from, chosen by a hash of doc_id; a bound on the work, with no effect on what is scored.
LABELLED = 15_000
#: A feature needs this likelihood ratio (chi-square with one degree of freedom; 30 is one in 20 million by chance).
EVIDENCE = 30.0
FEATURES = 1024
#: Occurrences of a feature in one text that count; steps and penalty of the fit.
OFTEN = 3
STEPS, PENALTY = 1000, 0.0002
PREFIXES = (3, 4, 5, 6)

_SIGNS = "".join(map(re.escape, LOOKALIKES))
_HIDDEN = re.compile(
    rf"(?<![^\W_])[^\W\d_](?:[ .*_-][^\W\d_]){{2,}}(?![^\W_])"  # letters with blanks or dots between them
    rf"|(?<![^\W\d_])[^\W\d_]++[{_SIGNS}](?:[^\W\d_]|[{_SIGNS}])*+"  # signs between or after letters
    rf"|(?<![{_SIGNS}])[{_SIGNS}]+[^\W\d_](?:[^\W\d_]|[{_SIGNS}])++"  # or before them
)
_STRETCHED = re.compile(r"(?<![^\W\d_])[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*")
_PLAIN = re.compile(r"(?:([^\W\d_])(?!\1\1))+")
_RUNS = re.compile(r"(.)\1*")
#: Characters of a token that are decoded at once; no word is longer, and a longer token takes several parts.
PART = 256
_SIZE = 60  # letters of ASCII and Latin-1 in lower case, and what stands between words


def _letters() -> np.ndarray:
    """The number of each Latin-1 character in the model; 0 stands between words."""
    table = np.zeros(256, np.int64)
    known = [c for c in range(256) if (x := chr(c)).isalpha() and x == x.lower() and x not in "ªºµ"]
    table[known] = np.arange(1, len(known) + 1)
    return table


LETTERS = _letters()
_SIGN = np.zeros(256, bool)
_SIGN[[ord(c) for c in LOOKALIKES]] = True


def _few(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that texts as Python strings need little memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each run of three letters occurs in all of ``docs.text``: an array of _SIZE x _SIZE x _SIZE."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SIZE**3, np.int64)
        for batch in _few(batches):
            parts = [b"  "]
            for text in batch.column("text").to_pylist():
                if text:
                    parts.append(f" {text.lower()} ".encode("latin-1", "replace"))
            code = LETTERS[np.frombuffer(b"".join(parts), np.uint8)]
            for at in range(0, len(code), 1 << 20):
                some = code[at:at + (1 << 20) + 2]
                total += np.bincount((some[:-2] * _SIZE + some[1:-1]) * _SIZE + some[2:], minlength=_SIZE**3)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["run", "n"])

    bound_batches(docs.sparkSession)
    found = np.zeros(_SIZE**3)
    for row in docs.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).collect():
        found[row["run"]] = row["n"]  # at most _SIZE^3 rows, whatever the corpus
    return found.reshape(_SIZE, _SIZE, _SIZE)


@dataclass
class Restorer:
    """Finds suspicious tokens and replaces them by what was most likely meant."""

    counts: np.ndarray

    def __post_init__(self) -> None:
        pairs, single = self.counts.sum(2, keepdims=True), self.counts.sum((0, 1))
        backed = (self.counts.sum(0) + 5 * (single + 1) / (single.sum() + _SIZE)) / (self.counts.sum((0, 2))[:, None] + 5)
        self.cost = -np.log((self.counts + 5 * backed[None]) / (pairs + 5))
        self.known: dict[str, str] = {}

    def token(self, token: str) -> str:
        """What was most likely meant by one suspicious token."""
        if len(token) > PART:
            parts = (token[at:at + PART] for at in range(0, len(token), PART))
            return "".join(part if _PLAIN.fullmatch(part) else self.token(part) for part in parts)
        if token not in self.known:
            if len(self.known) >= 100_000:
                self.known.clear()  # bounds memory; forgotten tokens are decoded again
            self.known[token] = self._decoded(token)
        return self.known[token]

    def _decoded(self, token: str) -> str:
        columns: list[list[tuple[str, float]]] = []
        for run in _RUNS.finditer(token):
            c, size = run[1], len(run[0])
            if c in LOOKALIKES:
                stray = 0.0 if c == "!" and run.end() == len(token) else STRAY  # at the end it mostly is an exclamation mark
                columns += size * [[(x, SWAPPED) for x in LOOKALIKES[c]] + [("", stray)]]
            elif c.isalpha():
                columns.append([(c * k, 0.0) for k in ((1, 2) if size > 2 else (size,))])
            else:
                columns.append([("", 0.0), (" ", 0.0)])
        paths = {(0, 0): (0.0, "")}
        for options in [*columns, [(" ", 0.0)]]:
            ahead: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, text) in paths.items():
                for out, extra in options:
                    x, y, total = a, b, cost + extra
                    for c in out:
                        z = int(LETTERS[ord(c)]) if ord(c) < 256 else 0
                        total += self.cost[x, y, z]
                        x, y = y, z
                    if (x, y) not in ahead or total < ahead[x, y][0]:
                        ahead[x, y] = total, text + out
            paths = ahead
        return min(paths.values())[1].strip()

    def restore(self, text: str) -> str:
        """``text`` in lower case, with hidden spellings undone."""
        text = _HIDDEN.sub(lambda found: self.token(found[0]), text.lower())
        return _STRETCHED.sub(lambda found: self.token(found[0]), text)

    def column(self, texts: pa.Array) -> pa.Array:
        """``restore`` for a whole column; a null text becomes an empty one."""
        lower = [(text or "").lower() for text in texts.to_pylist()]
        parts = [text.encode("latin-1", "replace") for text in lower]  # a byte for each character
        flat = np.frombuffer(b"\n".join([*parts, bytes(8)]), np.uint8)
        letter = LETTERS[flat] > 0
        alone = letter.copy()
        alone[1:] &= ~letter[:-1]
        alone[:-1] &= ~letter[1:]
        odd = (_SIGN[flat[:-7]] & letter[1:-6]) | (letter[:-7] & _SIGN[flat[1:-6]])
        odd |= letter[:-7] & (flat[:-7] == flat[1:-6]) & (flat[:-7] == flat[2:-5])
        odd |= alone[:-7] & alone[2:-5] & alone[4:-3]
        ends = np.cumsum([len(part) + 1 for part in parts])
        for text in np.unique(np.searchsorted(ends, np.flatnonzero(odd), "right")).tolist():
            if text < len(lower):  # only these can hold a suspicious token
                lower[text] = self.restore(lower[text])
        return pa.array(lower, pa.large_string())


def _features(block: Block) -> np.ndarray:
    """Hashes of each word (a row) and of its beginnings; 0 where the word is no longer than that."""
    size = block.ends - block.starts
    columns = [mix(block.hashes + np.uint64(1))]
    for k in PREFIXES:
        begin = span_hashes(block.values, block.starts, np.minimum(block.starts + k, block.ends))
        columns.append(np.where(size > k, begin, 0))
    return np.stack(columns, 1)


@dataclass
class ToxicityModel:
    """What ``fit`` learned: the letter model, the features with their weights, and the score without any feature."""

    restorer: Restorer
    features: np.ndarray
    weights: np.ndarray
    base: float

    def __post_init__(self) -> None:
        self.near = np.zeros(1 << 16, bool)
        self.near[self.features & np.uint64(0xFFFF)] = True

    def found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, feature, how often, at most OFTEN) for the features that restored ``texts`` have."""
        parts = [np.zeros((3, 0), np.int64)]
        for block in word_blocks(texts, between=NO_LETTERS):
            found = _features(block)
            word, which = np.nonzero(self.near[found & np.uint64(0xFFFF)])
            found = found[word, which]
            place = np.searchsorted(self.features, found)
            known = np.append(self.features, np.uint64(0))[place] == found
            text = block.first + np.searchsorted(block.edges(), word[known], "right") - 1
            pairs, often = np.unique(text * FEATURES + place[known], return_counts=True)
            parts.append(np.stack([pairs // FEATURES, pairs % FEATURES, np.minimum(often, OFTEN)]))
        return tuple(np.concatenate(parts, 1))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The toxicity of each text."""
        text, feature, often = self.found(self.restorer.column(texts))
        total = self.base + np.bincount(text, self.weights[feature] * often, len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _lasso(label: np.ndarray, text: np.ndarray, feature: np.ndarray, often: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """(base, weights) of a logistic regression that gives most features no weight.

    Words that toxic texts share only by being copies of each other add
    nothing to the words that make them toxic, and drop out. Accelerated
    proximal gradient steps on the sparse table of occurrences.
    """
    if not len(label):
        return 0.0, np.zeros(size)
    one, some = 1.0, np.ones(size)  # power iteration for the curvature, which bounds the step
    for _ in range(30):
        row = one + np.bincount(text, some[feature] * often, len(label))
        one, some = row.mean(), np.bincount(feature, row[text] * often, size) / len(label)
        norm = (one * one + some @ some) ** 0.5
        one, some = one / norm, some / norm
    step = 3.5 / norm
    base, weights = 0.0, np.zeros(size)
    ahead, fast, last = base, weights, 1.0
    for _ in range(STEPS):
        wrong = 1 / (1 + np.exp(-np.clip(ahead + np.bincount(text, fast[feature] * often, len(label)), -30, 30))) - label
        new_base = ahead - step * wrong.mean()
        new = fast - step * np.bincount(feature, wrong[text] * often, size) / len(label)
        new = np.sign(new) * np.maximum(np.abs(new) - step * PENALTY, 0)
        now = (1 + (1 + 4 * last * last) ** 0.5) / 2
        ahead, fast = new_base + (last - 1) / now * (new_base - base), new + (last - 1) / now * (new - weights)
        base, weights, last = new_base, new, now
    return base, weights


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``label`` 0 or 1) of ``docs`` (``doc_id``, ``text``)."""
    restorer = Restorer(letter_counts(docs))
    sent = docs.sparkSession.sparkContext.broadcast(restorer)
    chosen = (
        labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(LABELLED)
    )
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            label, seen = batch.column("label").to_numpy(), ([np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)])
            for block in word_blocks(sent.value.column(batch.column("text")), between=NO_LETTERS):
                found, edges = _features(block), block.edges()
                for text in range(len(block.counts)):
                    own = np.unique(found[edges[text]:edges[text + 1]])
                    seen[label[block.first + text]].append(np.append(own[own != 0], np.uint64(0)))  # each text counts for 0
            for toxic, some in enumerate(seen):
                feature, n = np.unique(np.concatenate(some), return_counts=True)
                both = (n, np.zeros(len(n), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(feature.view(np.int64)), pa.array(both[1 - toxic]), pa.array(both[toxic])], ["feature", "toxic", "clean"]
                )

    counts = known.mapInArrow(count, "feature long, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    ).checkpoint()
    all_texts = counts.where("feature = 0").first()
    toxic, clean = (all_texts["toxic"], all_texts["clean"]) if all_texts else (0, 0)
    if not toxic or not clean:
        share = min(max(toxic / max(1, toxic + clean), 1e-9), 1 - 1e-9)
        return ToxicityModel(restorer, np.zeros(0, np.uint64), np.zeros(0), log(share / (1 - share)))
    share = toxic / (toxic + clean)
    own = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    part = lambda n, p, q: F.when(n > 0, n * F.log(p / q)).otherwise(0.0)
    ratio = 2 * (part(F.col("toxic"), own, F.lit(share)) + part(F.col("clean"), 1 - own, F.lit(1 - share)))
    best = (
        counts.where("feature != 0").withColumn("ratio", ratio).where((F.col("ratio") >= EVIDENCE) & (own > share))
        .orderBy(F.desc("ratio"), "feature").limit(FEATURES).collect()
    )
    best.sort(key=lambda row: row["feature"] % (1 << 64))
    features = np.array([r["feature"] for r in best], np.int64).view(np.uint64)
    every = ToxicityModel(restorer, features, np.zeros(len(best)), 0.0)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            found = [x.astype(np.int32) for x in every.found(sent.value.column(batch.column("text")))]
            cuts = np.searchsorted(found[0], np.arange(batch.num_rows + 1)).tolist()
            lists = [pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for x in found[1:]]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *lists], ["label", "features", "often"])

    rows = known.mapInArrow(occurrences, "label int, features binary, often binary").collect()  # LABELLED rows at most
    label = np.array([row["label"] for row in rows], float)
    text = np.repeat(np.arange(len(rows)), [len(row["features"]) // 4 for row in rows])
    feature, often = (np.frombuffer(b"".join(row[name] for row in rows), np.int32) for name in ("features", "often"))
    base, weights = _lasso(label, text, feature, often, len(best))
    kept = weights != 0
    return ToxicityModel(restorer, features[kept], weights[kept], base)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1; a column of that name is replaced."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # bounded: the letter model and FEATURES weights
    kept = docs.drop("toxicity")
    bound_batches(docs.sparkSession)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sent.value.scores(batch.column("text")))], [*batch.schema.names, "toxicity"]
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields]
    return kept.mapInArrow(scored, ", ".join([*fields, "toxicity double"]))
