"""Deals documents to shards of equal row counts while keeping linked documents together.

Documents with equal texts are linked. Balanced label propagation: every
document starts with a shard by hash, and each group of linked documents moves
whole to the shard that holds most of it. Shards have quotas. In each round a
shard lets groups in, the largest first, as long as they fit; groups that find
no room move on to shards that have some. What fits nowhere, above all groups
larger than a shard, fills the remaining room document by document, together
with the documents that have no links. So counts are exact, and only groups
that lie across the end of a room are split.

All of it is DataFrame operations. A group is only ever counted, never
collected, so one text may make up any part of the table.

Defined results: a null text has no bytes and is linked with empty texts; a
null doc_id is dealt like others; rows that repeat are dealt each for itself;
further columns are ignored; an empty table gives an empty table.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payledger.operators.ordinals import positions
from payledger.session import checkpoint_dir

_FINE = 1_000_000


def _weighted(share: Column, weights: list[float]) -> Column:
    """The number where ``share`` (0 up to 1) falls when each number takes up a part by its weight."""
    total, chosen = sum(weights), F.lit(len(weights) - 1)
    for number, upto in reversed(list(enumerate(accumulate(weights)))[:-1]):
        chosen = F.when(share * total < upto, F.lit(number)).otherwise(chosen)
    return chosen.cast("int")


def _running(groups: DataFrame) -> DataFrame:
    """Adds ``upto``: documents in the groups of a label up to this one, the largest group first.

    Sorted over many tasks; only one sum for each task and label meets in a window.
    """
    order = [F.col("label"), F.desc("members"), F.col("link")]
    laid = groups.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    placed = laid.withColumn("part", F.spark_partition_id())
    sums = placed.groupBy("label", "part").agg(F.sum("members").alias("own"))
    before = Window.partitionBy("label").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("label", "part", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("label", "part").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumn("upto", F.sum("members").over(inside)).join(offsets, ["label", "part"]).select(
        *groups.columns, (F.col("upto") + F.col("before")).alias("upto")
    )


def settle(groups: DataFrame, quotas: list[int], rounds: int) -> tuple[DataFrame, list[int]]:
    """(``link``, ``members``, ``shard`` of each group, null where none has room; room left in each shard).

    ``groups`` has ``link``, ``members`` and ``label``, the shard that a group goes to first.
    """
    room, settled, waiting = list(quotas), [], groups
    for turn in range(rounds):
        free = F.element_at(F.array(*map(F.lit, room)), F.col("label") + 1)
        fits = waiting.where(F.col("members") <= free)
        tried = _running(fits).withColumn("shard", F.when(F.col("upto") <= free, F.col("label"))).checkpoint()
        settled.append(tried.where("shard is not null").select("link", "members", "shard"))
        for row in settled[-1].groupBy("shard").agg(F.sum("members").alias("n")).collect():  # one row for each shard at most
            room[row["shard"]] -= row["n"]
        largest = max(room)
        waiting = waiting.where(F.col("members") > free).unionByName(tried.where("shard is null").select(*waiting.columns))
        waiting = waiting.withColumn("label", _weighted(F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(_FINE)) / _FINE, room)).checkpoint()
        if largest < 2 or waiting.where(F.col("members") <= largest).isEmpty():
            break
    settled.append(waiting.select("link", "members", F.lit(None).cast("int").alias("shard")))
    whole = settled[0]
    for part in settled[1:]:
        whole = whole.unionByName(part)
    return whole, room


def shard_documents(docs: DataFrame, shards: int = 16, rounds: int = 8) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot``, ``grown_shard`` for each document.

    ``size`` is the text's bytes plus one. The law is always ``rows``: counts
    of shards differ by one at most. ``slot`` numbers a shard's documents from
    0. ``grown_shard`` is null, as counts alone don't fix a place among more
    shards.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    nodes = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("link")
    ).checkpoint()
    total = nodes.count()
    quotas = [(shard + 1) * total // shards - shard * total // shards for shard in range(shards)]
    starts = [0, *accumulate(quotas)]
    held = nodes.groupBy("link", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("label")).agg(F.count("*").alias("n"))
    groups = held.groupBy("link").agg(
        F.sum("n").alias("members"), F.max_by("label", F.struct("n", -F.col("label"))).alias("label")
    ).where("members > 1").checkpoint()
    settled, room = settle(groups, quotas, rounds)

    # Groups above this size are few, by the size of the table; broadcasting them leaves no hot key to shuffle.
    large = F.broadcast(settled.where(F.col("members") > total // (8 * shards)))
    small = settled.where(F.col("members") <= total // (8 * shards))
    known = nodes.join(large, "link").unionByName(nodes.join(large, "link", "left_anti").join(small, "link", "left"), allowMissingColumns=True)
    columns = ["doc_id", "size", "text_crc32", "link", "shard"]
    known = known.withColumn("alone", -F.coalesce("members", F.lit(1))).checkpoint()
    rest = positions(known.where("shard is null").drop("shard"), ["alone", "link", "doc_id"], out="place")
    roomy = sorted((shard for shard in range(shards) if room[shard]), key=lambda shard: -room[shard])
    filled = F.lit(roomy[-1] if roomy else 0)
    for shard, upto in reversed(list(zip(roomy, accumulate(room[shard] for shard in roomy)))[:-1]):
        filled = F.when(F.col("place") <= upto, F.lit(shard)).otherwise(filled)
    dealt = known.where("shard is not null").select(columns).unionByName(rest.withColumn("shard", filled).select(columns))
    first = F.element_at(F.array(*map(F.lit, starts)), F.col("shard") + 1)
    return positions(dealt, ["shard", "link", "doc_id"], out="place").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        (F.col("place") - 1 - first).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
