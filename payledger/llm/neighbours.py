"""Approximate nearest neighbours by inner product, with distances that are read only as far as needed.

Vectors are kept in lists around centres, and a query looks only into the
lists next to it. All vectors are rotated at random, so that any few of their
coordinates tell about the whole distance. Within a list the coordinates lie
in column blocks: after each block a hypothesis test asks whether a candidate
can still be among the best, given its partial distance, and most candidates
are left after the first blocks. The few that stay are scored exactly, in
double precision, on the vectors as they were given. A query that the test
leaves with too few neighbours is searched again without it.

Large lists are split into parts that are searched apart, so a vector that
makes up a third of the table is no burden for one task.

Defined results: vectors that are null, zero, of another length than most or
hold null or non-finite components take no part, as query or candidate; a row
is no neighbour of rows with its own vec_id; ties go to the smaller vec_id;
further columns are ignored; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger.session import checkpoint_dir

#: Vectors that centres are fitted on, chosen by a hash of vec_id; every vector is indexed and searched.
SAMPLE = 20_000
#: Vectors in a list on average, and in a part of a list at most (on average of its hash).
LIST, PART = 500, 4096
#: Share of the true neighbours that the probed lists should hold, measured on the sample, and vectors they hold at least.
AIM, LEAST = 0.96, 4000
#: Width of a column block, and how sure the test is before it leaves a candidate.
COLUMNS, CAUTION = 16, 1.5
#: Below this share of candidates still in question, they are followed one by one.
FEW = 0.05


def _matrix(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows that take part, their vectors)."""
    column = column.cast(pa.large_list(pa.float64()))
    lengths = np.asarray(pa.compute.fill_null(pa.compute.list_value_length(column), 0))
    right = np.flatnonzero(lengths == size)
    values = pa.compute.fill_null(column.take(pa.array(right)).flatten(), float("nan")).to_numpy(zero_copy_only=False)
    vectors = values.reshape(len(right), size)
    good = np.isfinite(vectors).all(1) & (vectors != 0).any(1)
    return right[good], vectors[good]


def _centres(vectors: np.ndarray, count: int, seed: int = 5) -> np.ndarray:
    """Centres of ``count`` lists, by k-means."""
    picked = np.random.default_rng(seed).permutation(len(vectors))[:count]
    centres = vectors[picked]
    for _ in range(8):
        near = np.argmin((centres**2).sum(1) - 2 * vectors @ centres.T, 1)
        sums, held = np.zeros_like(centres), np.bincount(near, minlength=len(centres))
        np.add.at(sums, near, vectors)
        centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
    return centres


def _order(queries: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The lists of each query, the nearest first."""
    return np.argsort((centres**2).sum(1) - 2 * queries @ centres.T, axis=1, kind="stable")


def _probed(sample: np.ndarray, near: np.ndarray, centres: np.ndarray, k: int) -> float:
    """The share of all vectors that must be looked through for AIM of the neighbours, tried on the sample."""
    asked = np.arange(min(300, len(sample)))
    score = sample[asked] @ sample.T
    score[asked, asked] = -np.inf
    best = np.argsort(-score, axis=1)[:, :k]
    order, held = _order(sample[asked], centres), np.bincount(near, minlength=len(centres))
    before = np.cumsum(held[order], 1) - held[order]
    needed = np.empty_like(before)
    np.put_along_axis(needed, order, before, 1)
    return float(np.quantile(np.take_along_axis(needed, near[best], 1), AIM) + 1) / len(sample)


def _search(asked: np.ndarray, own: np.ndarray, bars: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
            turn: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query, vec_id, score) of the best k in one part of a list for queries whose best k score at least ``bars``."""
    size, turned = vectors.shape[1], vectors @ turn
    limit = (asked**2).sum(1)[:, None] + (vectors**2).sum(1) - 2 * bars[:, None]  # squared distance at the bar
    queries, part, pairs = asked @ turn, np.zeros(limit.shape), None
    for at in range(0, size, COLUMNS):
        a, b, seen = queries[:, at:at + COLUMNS], turned[:, at:at + COLUMNS], min(at + COLUMNS, size)
        slack = (1 + CAUTION / seen**0.5) ** 2 if seen < size else 1.0
        if pairs is None:
            part += (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
            stay = part * (size / seen) <= limit * slack + 1e-9
            if seen == size or stay.mean() < FEW:
                pairs = np.nonzero(stay)
                part, limit = part[pairs], limit[pairs]
        else:
            part = part + ((a[pairs[0]] - b[pairs[1]]) ** 2).sum(1)
            stay = part * (size / seen) <= limit * slack + 1e-9
            pairs, part, limit = (pairs[0][stay], pairs[1][stay]), part[stay], limit[stay]
    query, which = pairs
    other = ids[which] != own[query]
    query, which = query[other], which[other]
    score = np.einsum("ij,ij->i", asked[query], vectors[which])
    order = np.lexsort((ids[which], -score, query))
    query, which, score = query[order], which[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    yield query[place < k], ids[which[place < k]], score[place < k]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (inner product) of the ``k`` nearest found for each query.

    Both tables have ``vec_id`` and ``embedding``.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    shape = "query_id long, rank int, vec_id long, score double"
    common = (
        vectors.where("embedding is not null and size(embedding) > 0").groupBy(F.size("embedding").alias("size")).count()
        .orderBy(F.desc("count"), "size").first()
    )
    if common is None:
        return spark.createDataFrame([], shape)
    size, total = common["size"], common["count"]
    sample = vectors.select("vec_id", "embedding").where(F.size("embedding") == size).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE)
    fitted = _matrix(sample.select("embedding").toArrow()["embedding"].combine_chunks(), size)[1]
    if not len(fitted):
        return spark.createDataFrame([], shape)
    centres = _centres(fitted, max(1, min(4096, len(fitted) // 4, total // LIST)))
    close = _order(fitted, centres)[:, 0]
    share = _probed(fitted, close, centres, k)
    trial = spark.sparkContext.broadcast((fitted, close))  # SAMPLE vectors at most
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(size, size)))[0]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = _matrix(batch.column("embedding"), size)
            near = _order(found, centres)[:, 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(near.astype(np.int32)), batch.column("vec_id").take(pa.array(rows)),
                 pa.array([v.tobytes() for v in found], pa.binary())], ["list", "vec_id", "vector"],
            )

    source = lambda table: table.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    index = source(vectors).mapInArrow(listed, "list int, vec_id long, vector binary").checkpoint()
    held = np.zeros(len(centres), np.int64)
    for row in index.groupBy("list").count().collect():  # a row for each centre at most
        held[row["list"]] = row["count"]
    parts = np.maximum(1, -(-held // PART))
    enough = max(LEAST, share * held.sum())

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = _matrix(batch.column("embedding"), size)
            ids = batch.column("vec_id").take(pa.array(rows)).to_numpy()
            order = _order(found, centres)
            before = np.cumsum(held[order], 1) - held[order]
            query, place = np.nonzero((before < enough) & (held[order] > 0))
            which = order[query, place]
            bars = np.full(len(ids), -np.inf)
            known, of_known = trial.value
            looked = np.zeros((len(ids), len(centres)), bool)
            looked[query, which] = True
            for at in range(0, len(ids) if len(known) > k else 0, 256):  # the k-th best of a part that will be searched
                score = np.where(looked[at:at + 256][:, of_known], found[at:at + 256] @ known.T, -np.inf)
                bars[at:at + 256] = np.partition(score, -k - 1, axis=1)[:, -k - 1]  # one to spare for the query's own row
            row = np.repeat(np.arange(len(query)), parts[which])
            part = np.arange(len(row)) - np.repeat(np.cumsum(parts[which]) - parts[which], parts[which])
            data = [v.tobytes() for v in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(which[row].astype(np.int32)), pa.array(part.astype(np.int32)), pa.array(ids[query[row]]),
                 pa.array(bars[query[row]]), pa.array([data[q] for q in query[row].tolist()], pa.binary())],
                ["list", "part", "query_id", "bar", "vector"],
            )

    of = F.element_at(F.array(*(F.lit(int(n)) for n in parts)), F.col("list") + 1) if parts.max() > 1 else F.lit(1)
    dealt = index.withColumn("part", F.pmod(F.xxhash64("vec_id"), of).cast("int"))
    asked = source(queries).mapInArrow(probes, "list int, part int, query_id long, bar double, vector binary")
    answer = "query_id long, vec_id long, score double"

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        unpack = lambda table: np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(-1, size)
        own, bars, ids = left["query_id"].to_numpy(), left["bar"].to_numpy(), right["vec_id"].to_numpy()
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(own) and len(ids):
            asked, held = unpack(left), unpack(right)
            for at in range(0, len(own), 256):
                some = slice(at, at + 256)
                out += [(q + at, v, s) for q, v, s in _search(asked[some], own[some], bars[some], held, ids, k, turn)]
        query, ids, score = (np.concatenate(x) for x in zip(*out))
        return pa.table({"query_id": pa.array(own[query], pa.int64()), "vec_id": pa.array(ids, pa.int64()), "score": pa.array(score)})

    searched = lambda some: some.groupBy("list", "part").cogroup(dealt.groupBy("list", "part")).applyInArrow(search, answer)
    found = searched(asked).checkpoint()
    full = found.groupBy("query_id").count().where(F.col("count") >= k).select("query_id")
    again = asked.join(full, "query_id", "left_anti").withColumn("bar", F.lit(float("-inf"))).select(asked.columns)
    found = found.join(full, "query_id", "left_semi").unionByName(searched(again))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
