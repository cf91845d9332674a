"""Scores the quality of texts by a sparse ensemble of readable rules.

Each text is measured by a dozen statistics of its characters, words and
lines. Small decision trees, grown on labelled texts, propose rules: every
path from a root is a conjunction of conditions on statistics. A logistic
regression with a lasso penalty then keeps the few rules that matter and gives
each a weight. The result compiles to one Spark column expression, so scoring
needs nothing but the statistics.

Defined results: a null text is measured as an empty one, and both get the
score that the rules give to zeros; without labels of both kinds every text
gets the share of label 1 (0.5 without labels); further columns stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.llm.words import word_blocks

#: Labelled texts that rules are learned from, chosen by a hash of doc_id; a bound on the fit alone.
LABELLED = 20_000

STATISTICS = {
    "q_bytes": "length in bytes",
    "q_words": "words",
    "q_word_bytes": "mean length of a word",
    "q_distinct": "share of words that are distinct",
    "q_again": "share of words that equal the word before",
    "q_upper": "share of ASCII letters that are capitals",
    "q_signs": "signs such as # $ % & * for each word",
    "q_bars": "vertical bars for each word",
    "q_shouts": "exclamation marks for each word",
    "q_digits": "share of bytes that are digits",
    "q_stops": "full stops and commas for each word",
    "q_lines": "lines for each word",
}


def _group(characters: str) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[[ord(c) for c in characters]] = 1
    return table


_UPPER, _LOWER = _group("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _group("abcdefghijklmnopqrstuvwxyz")
_COUNTED = [_UPPER, _LOWER, _group("#$%&*^~=<>{}[]\\/@_"), _group("|"), _group("!"), _group("0123456789"), _group(".,"), _group("\n")]


def _measure(column: pa.Array) -> np.ndarray:
    """STATISTICS of each text, one row each."""
    out = np.zeros((len(column), len(STATISTICS)))
    for block in word_blocks(column, lower=True):
        sums = np.stack([np.concatenate(([0], np.cumsum(table[block.data])))[block.bounds] for table in _COUNTED])
        upper, lower, signs, bars, shouts, digits, stops, lines = np.diff(sums).astype(float)
        size, words, edges = np.diff(block.bounds).astype(float), block.counts.astype(float), block.edges()
        same = np.concatenate(([0, 0], np.cumsum(block.hashes[1:] == block.hashes[:-1])))[:edges[-1] + 1]
        again = same[edges[1:]] - same[np.minimum(edges[:-1] + 1, edges[1:])]
        distinct = [len(np.unique(block.hashes[a:b])) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
        spelled = np.add.reduceat(np.append(block.ends - block.starts, 0), edges[:-1]) * (words > 0) if edges[-1] else words
        some, letters = np.maximum(words, 1), np.maximum(upper + lower, 1)
        out[block.first:block.first + len(words)] = np.stack([
            size, words, spelled / some, distinct / some, again / some, upper / letters, signs / some, bars / some,
            shouts / some, digits / np.maximum(size, 1), stops / some, lines / some,
        ], 1)
    return out


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns STATISTICS in place of ``text``; columns of these names are replaced."""
    kept = [name for name in docs.columns if name not in STATISTICS and name != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _measure(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), *(pa.array(column) for column in found.T.copy())], [*kept, *STATISTICS]
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name in kept]
    return docs.select(*(f"`{name}`" for name in kept), "text").mapInArrow(
        measure, ", ".join([*fields, *(f"{name} double" for name in STATISTICS)])
    )


#: (statistic, "<=" or ">", threshold), all of which hold.
Rule = tuple[tuple[str, str, float], ...]


def _compiled(rule: Rule) -> Column:
    conditions = [F.col(name) <= bound if sign == "<=" else F.col(name) > bound for name, sign, bound in rule]
    whole = conditions[0]
    for condition in conditions[1:]:
        whole = whole & condition
    return whole


def _paths(node, names: list[str], above: Rule = ()) -> Iterator[Rule]:
    """Every path from the root of a fitted tree to a node below it."""
    if above:
        yield above
    if "LeafNode" not in node.getClass().getSimpleName():
        split = node.split()
        name, bound = names[split.featureIndex()], split.threshold()
        yield from _paths(node.leftChild(), names, (*above, (name, "<=", bound)))
        yield from _paths(node.rightChild(), names, (*above, (name, ">", bound)))


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of ``base`` and the weights of all rules that hold."""

    base: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """The score as a Column over STATISTICS."""
        total = F.lit(self.base)
        for rule, weight in self.rules:
            total = total + F.when(_compiled(rule), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def __str__(self) -> str:
        said = [f"{weight:+.3f} if " + " and ".join(f"{n} {s} {b:.4g}" for n, s, b in rule) for rule, weight in self.rules]
        return "\n".join([f"{self.base:+.3f}", *said])


def fit(docs: DataFrame, labels: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Learn from ``labels`` (``doc_id``, ``label`` 0 or 1) of ``docs`` (``doc_id``, ``text``)."""
    chosen = (
        labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(LABELLED)
    )
    known = with_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text"))
    known = known.repartition(8).checkpoint()  # LABELLED rows at most, read in every step of the fit
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        share = min(max(counts.get(1.0, 0) / max(1, sum(counts.values())), 1e-9), 1 - 1e-9) if counts else 0.5
        return RuleEnsemble(log(share / (1 - share)), ())
    names = list(STATISTICS)
    table = VectorAssembler(inputCols=names, outputCol="statistics").transform(known)
    forest = RandomForestClassifier(
        featuresCol="statistics", labelCol="label", numTrees=trees, maxDepth=depth, subsamplingRate=0.7,
        featureSubsetStrategy="0.5", seed=7,
    ).fit(table)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"), names)))
    if not rules:
        share = counts[1.0] / sum(counts.values())
        return RuleEnsemble(log(share / (1 - share)), ())
    columns = [f"r{k}" for k in range(len(rules))]
    held = known.select("label", *(_compiled(rule).cast("double").alias(name) for name, rule in zip(columns, rules)))
    lasso = LogisticRegression(labelCol="label", featuresCol="held", elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(
        VectorAssembler(inputCols=columns, outputCol="held").transform(held)
    )
    kept = tuple((rule, float(weight)) for rule, weight in zip(rules, lasso.coefficients) if weight)
    return RuleEnsemble(float(lasso.intercept), kept)
