"""Connected components of a link table, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.session import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that links reach) for every id in ``links`` (``a``, ``b``).

    Alternating stars: each node hangs its larger neighbours, then its smaller
    ones, on the smallest node it sees. The number of links never grows, and
    the rounds needed grow with the logarithm of the longest path. Each round
    is written to the shared checkpoint folder, so lost executors cost one
    round at most.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = edges.checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        root = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(root, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        edges = small.union(root.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
