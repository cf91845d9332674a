"""Exact positions in a global or per-group order, with no task holding a whole group.

``row_number()`` over an unpartitioned window runs on one task, and over a
window partitioned by a hot key it runs one task per key. Here the rows are
range-partitioned on (group, order) instead, so a hot group spreads over
many partitions. The sorted layout is checkpointed to the shared checkpoint
folder, which fixes partition boundaries and row order even when an
executor is lost. Each row's position then comes from its offset within the
partition plus the counts of the partitions before it. Those counts form a
table of at most (partitions x groups spanning them) rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger.session import checkpoint_dir

#: Offsets (one for each partition and group that it holds) that a join may broadcast: some tens of megabytes.
BROADCAST_ROWS = 500_000


def positions(df: DataFrame, order_cols: list[str], group_cols: list[str] | tuple = (),
              out: str = "position", partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the 1-based position of each row within its group in ``order_cols`` order.

    Rows that tie on every order column get distinct, arbitrary positions.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    group_cols = list(group_cols)
    keys = group_cols + list(order_cols)
    # Without an explicit count, adaptive execution may merge adjacent range
    # partitions of a small input; merging neighbours keeps the order intact.
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    laid = ranged.sortWithinPartitions(*keys).checkpoint(eager=True)
    tagged = laid.withColumn("_part", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    )
    counts = tagged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_mono").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    renamed = offsets.select(
        F.col("_part").alias("_o_part"),
        *[F.col(g).alias(f"_o_{g}") for g in group_cols],
        "_before",
        "_first",
    )
    # Only a counted, small table of offsets is broadcast; then no full row is shuffled for it.
    renamed = renamed.checkpoint()
    cond = [tagged["_part"] == renamed["_o_part"]] + [
        tagged[g].eqNullSafe(renamed[f"_o_{g}"]) for g in group_cols
    ]
    small = renamed.count() <= BROADCAST_ROWS
    joined = tagged.join(F.broadcast(renamed) if small else renamed, reduce(lambda a, b: a & b, cond))
    result = joined.withColumn(out, F.col("_before") + F.col("_mono") - F.col("_first") + F.lit(1))
    return result.drop("_part", "_mono", "_o_part", "_before", "_first", *[f"_o_{g}" for g in group_cols])
