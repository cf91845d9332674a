"""How much text a Python worker receives at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, size: str = "8m") -> None:
    """Bound Arrow batches by bytes as well as by rows, as long texts need it; a session's own setting stays.

    Spark's own bound of 64 MB is held several times, by the executor and by its
    Python worker. A single longer text is a batch by itself.
    """
    if spark.conf.get(_LIMIT, None) is None:
        spark.conf.set(_LIMIT, size)
