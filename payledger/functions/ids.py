"""Identifiers that survive reruns: keyed order numbers and gap-free ledger ids."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_SETTING = "spark.payledger.orderNumberKey"
KEY_VARIABLE = "PAYLEDGER_ORDER_NUMBER_KEY"


def order_number_key() -> str:
    """The deployment's secret behind its order numbers, from the Spark setting or else the environment variable."""
    session = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    key = session.conf.get(KEY_SETTING, None) or os.environ.get(KEY_VARIABLE)
    if not key:
        raise RuntimeError(f"set {KEY_SETTING} or {KEY_VARIABLE} to a secret text of your own; keep it, as order numbers depend on it")
    return key


def order_no(request_id: Column, secret: str | None = None) -> Column:
    """'PO_' and 32 lower-case hex digits of SHA-256 over the secret and the request id.

    The same request id gives the same number in every run, partitioning and
    batch split; without the secret the number reveals neither the id nor
    any count. ``secret`` defaults to ``order_number_key()``.
    """
    keyed = F.concat(F.lit(secret or order_number_key()), F.lit(":"), request_id.cast("string"))
    return F.concat(F.lit("PO_"), F.substring(F.sha2(keyed, 256), 1, 32))


def assign_order_no(df: DataFrame, secret: str | None = None, id_col: str = "request_id",
                    out: str = "order_no") -> DataFrame:
    """Adds the public order number derived from ``id_col``."""
    return df.withColumn(out, order_no(F.col(id_col), secret))


def assign_ids(df: DataFrame, start_after: int = 0,
               order_cols: tuple[str, ...] = ("received_at", "request_id"), out: str = "id") -> DataFrame:
    """Adds unique, gap-free, increasing ids in ``order_cols`` order, after ``start_after``.

    The order columns must identify a row. Positions come from a
    range-partitioned sort (see ``payledger.operators.ordinals``), so even a
    burst of requests in one second is spread over many tasks.
    """
    from payledger.operators.ordinals import positions

    ranked = positions(df, list(order_cols), out="_position")
    return ranked.withColumn(out, F.lit(start_after).cast("bigint") + F.col("_position")).drop("_position")
