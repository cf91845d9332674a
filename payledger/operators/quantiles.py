"""Exact percentiles without gathering a group's values in one task.

Spark's ``percentile`` merges each group's distinct values in one task, so a
group holding a third of all samples (a load-test burst run, say) is limited
by that task's memory. Here equal values are counted first, before any
shuffle. The distinct values are then range-partitioned on (group, value), so
a large group lies in many partitions, and running sums of the counts tell
which positions of the sorted group each value takes. A percentile lies at
position (n - 1) p, between two values that are weighted linearly, as
``quantile_cont`` and ``percentile`` define it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payledger.session import checkpoint_dir


def _value_at(position: Column) -> Column:
    """The value that takes the 0-based ``position`` of its sorted group."""
    here = (F.col("_upto") - F.col("_count") <= position) & (position < F.col("_upto"))
    return F.max(F.when(here, F.col("_value")))


def exact_percentiles(df: DataFrame, by: list[str], col: str, ps: dict[str, float]) -> DataFrame:
    """One row per group of ``by``: the group keys and one double column per name in ``ps``.

    Nulls in ``col`` are ignored; a group with no values is absent. Null keys form a group.
    """
    checkpoint_dir(df.sparkSession)
    by = list(by)
    values = df.where(F.col(col).isNotNull()).select(*by, F.col(col).cast("double").alias("_value"))
    counted = values.groupBy(*by, "_value").agg(F.count("*").alias("_count"))
    # The checkpoint fixes which partition each value is in, also when an executor is lost.
    laid = counted.repartitionByRange(*by, "_value").withColumn("_part", F.spark_partition_id()).checkpoint()

    # Each partition's part of a group starts with a row that carries the counts of the parts before it.
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = laid.groupBy(*by, "_part").agg(F.sum("_count").alias("_rows")).select(
        *by, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_count"), F.sum("_rows").over(group).alias("_all"))
    part = Window.partitionBy(*by, "_part").orderBy(F.col("_value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    placed = laid.unionByName(starts, allowMissingColumns=True).select(
        *by, "_value", "_count", F.sum("_count").over(part).alias("_upto"), F.first("_all").over(part).alias("_all"))

    ends = []
    for name, p in ps.items():
        at = (F.col("_all") - 1) * F.lit(float(p))
        ends += [_value_at(F.floor(at)).alias(f"_low_{name}"), _value_at(F.ceil(at)).alias(f"_high_{name}"),
                 F.max(at - F.floor(at)).alias(f"_share_{name}")]
    low, high, share = (lambda name, end=end: F.col(f"_{end}_{name}") for end in ("low", "high", "share"))
    return placed.groupBy(*by).agg(*ends).select(*by, *[
        F.when(low(name) == high(name), low(name)).otherwise(low(name) * (1 - share(name)) + high(name) * share(name)).alias(name)
        for name in ps])


def join_on_groups(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    """Left join of two per-group frames on ``by``, null keys matching null keys."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in by], *[c for c in right.columns if c not in by])
    if not by:
        raise ValueError("join_on_groups needs grouping columns")
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in by])
    return left.join(renamed, cond, "left").drop(*[f"_r_{c}" for c in by])
