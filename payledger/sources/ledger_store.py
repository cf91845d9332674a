"""The ledger, quarantine and idempotency-store folders.

Parquet has no transactions, so every writer owns whole folders:

* ledger: ``<root>/batch=<key>/business_date=<day>/part-*.parquet``. A batch
  is written in one overwrite of its own ``batch=<key>`` folder, so a rerun
  replaces exactly its own output and never touches other batches.
* quarantine: ``<root>/batch=<key>/`` with each rejected row and its reasons.
* idempotency store: ``<root>/batch=<key>/``, append-only; records are
  hash-partitioned and sorted by key so a key lookup skips most row groups.

Readers exclude the batch being (re)written, so a rerun sees the same
ledger and store as the first run did. Business days of the ledger layout
are in one zone (America/Toronto by default); scans in that zone prune
folders by day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.functions.time import business_date
from payledger.operators.ledger import check_constraints, check_unique_against
from payledger.schemas import LEDGER, LEDGER_COLUMNS, STORE, STORE_COLUMNS
from payledger.session import stored

LEDGER_ZONE = "America/Toronto"

_LAYOUT = T.StructType(LEDGER.fields + [T.StructField("batch", T.StringType()),
                                        T.StructField("business_date", T.DateType())])
_STORE_LAYOUT = T.StructType(STORE.fields + [T.StructField("batch", T.StringType())])


def read_or_empty(spark: SparkSession, schema: T.StructType, root: str) -> DataFrame:
    """Parquet under ``root`` (partition folders discovered), or no rows if nothing is there yet."""
    try:
        return spark.read.schema(schema).option("basePath", root).parquet(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_ledger(spark: SparkSession, root: str, exclude_batch: str | None = None,
                keep_layout: bool = False) -> DataFrame:
    """Every order under ``root``, optionally without one batch's folder."""
    df = read_or_empty(spark, _LAYOUT, root)
    if exclude_batch is not None:
        df = df.where(F.col("batch") != F.lit(exclude_batch))
    return df if keep_layout else df.select(*LEDGER_COLUMNS)


def write_orders(orders: DataFrame, path: str, tz: str = LEDGER_ZONE, regroup: bool = False) -> None:
    """Writes orders partitioned by business day, replacing whatever ``path`` held.

    With ``regroup`` the rows are first range-partitioned on (business_date,
    created_at), so each task writes one contiguous slice: few files per day
    and no task holding a whole busy day. That is what compaction wants.
    Intake batches come out of id assignment already range-partitioned by
    arrival time, so they are written as they are, without another shuffle.
    """
    dated = orders.select(*LEDGER_COLUMNS).withColumn("business_date", business_date(F.col("created_at"), tz))
    if regroup:
        dated = dated.repartitionByRange("business_date", "created_at")
    laid = dated.sortWithinPartitions("business_date", "created_at")
    laid.write.mode("overwrite").partitionBy("business_date").parquet(path)


@dataclass
class AppendResult:
    written: bool
    problems: DataFrame
    """One row per problem: check ('constraint' or 'unique'), key, detail."""


def batch_problems(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """Constraint breaks in the batch and id / order_no clashes within it or with the ledger."""
    broken = check_constraints(batch).select(
        F.lit("constraint").alias("check"), F.col("id").cast("string").alias("key"), F.col("rule").alias("detail")
    )
    clashes = check_unique_against(batch, ledger).select(
        F.lit("unique").alias("check"), F.col("key_value").alias("key"), F.col("key_column").alias("detail")
    )
    return broken.unionByName(clashes)


def append_orders(orders: DataFrame, root: str, batch_key: str, tz: str = LEDGER_ZONE,
                  ledger: DataFrame | None = None, fixed: bool = False) -> AppendResult:
    """Adds a batch to the ledger at ``root`` unless it breaks a row constraint or a key is repeated.

    Nothing is written when any problem is found. The check reads the ledger
    without this batch's own folder, so rerunning a batch replaces it. The
    batch is stored first: the checks and the write then read the same
    materialized rows, so what is written is exactly what was checked, and
    the batch is computed once. ``fixed`` says that the orders come from
    written rows by functions of these alone, as ``number_orders`` gives them;
    they are then the same each time and not stored again.
    """
    spark = orders.sparkSession
    orders = orders if fixed else stored(orders, "orders")
    existing = read_ledger(spark, root, exclude_batch=batch_key) if ledger is None else ledger
    problems = batch_problems(orders, existing)
    if problems.isEmpty():
        write_orders(orders, f"{root.rstrip('/')}/batch={batch_key}", tz)
        return AppendResult(True, problems)
    return AppendResult(False, problems)


def compact_ledger(orders: DataFrame, out: str, tz: str = LEDGER_ZONE) -> DataFrame:
    """Rewrites a ledger (often many small per-batch folders) as one partition per business day.

    The new layout goes to a fresh folder ``out``; readers switch to it only
    after the write has committed, so the old layout stays whole until then.
    """
    write_orders(orders, out, tz, regroup=True)
    return orders.sparkSession.read.schema(
        T.StructType(LEDGER.fields + [T.StructField("business_date", T.DateType())])
    ).parquet(out).select(*LEDGER_COLUMNS)


def write_quarantine(rejects: DataFrame, root: str, batch_key: str) -> str:
    """Writes a batch's rejected rows with their reasons under ``root/batch=<key>``."""
    path = f"{root.rstrip('/')}/batch={batch_key}"
    rejects.write.mode("overwrite").parquet(path)
    return path


def read_store(spark: SparkSession, root: str, exclude_batch: str | None = None) -> DataFrame:
    """Store records written under ``root``, optionally without one batch."""
    df = read_or_empty(spark, _STORE_LAYOUT, root)
    if exclude_batch is not None:
        df = df.where(F.col("batch") != F.lit(exclude_batch))
    return df.select(*STORE_COLUMNS)


def write_store_records(records: DataFrame, root: str, batch_key: str) -> str:
    """Appends new store records as the batch ``batch_key``; a rerun replaces only that batch.

    Records are hash-partitioned and sorted by key, so each file covers a
    narrow key range and a lookup by key reads few row groups.
    """
    path = f"{root.rstrip('/')}/batch={batch_key}"
    (records.select(*STORE_COLUMNS)
     .repartition("idempotency_key")
     .sortWithinPartitions("idempotency_key")
     .write.mode("overwrite").parquet(path))
    return path
