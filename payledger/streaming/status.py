"""Continuous status updates: the event feed applied to the ledger as it arrives.

Per-order state is the durable event log itself: each micro-batch appends
its new events (redeliveries dropped by event_id) under its own epoch. It
then re-folds only the orders it touched, over all of their stored events.
A late event that belongs before an earlier-stamped one therefore still
takes effect in (event_at, seq, event_id) order. The fold is the batch
operator's pair of ``min`` aggregations, so a busy order costs no more than
a quiet one. Updated ledger rows and the touched orders' skipped events are
written per epoch; the current ledger is each row's latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.operators import status
from payledger.schemas import LEDGER, LEDGER_COLUMNS, STATUS_EVENTS
from payledger.sources.ledger_store import read_or_empty
from payledger.streaming.intake import batch_key

_EVENTS = T.StructType(STATUS_EVENTS.fields + [T.StructField("batch", T.StringType())])
_UPDATES = T.StructType(LEDGER.fields + [T.StructField("_epoch", T.LongType()), T.StructField("batch", T.StringType())])


def process_events(batch: DataFrame, epoch_id: int, ledger: DataFrame, root: str) -> None:
    """Stores one micro-batch's events and rewrites the touched ledger rows; safe to replay."""
    spark = batch.sparkSession
    key = batch_key(epoch_id)
    earlier = read_or_empty(spark, _EVENTS, f"{root}/events").where(F.col("batch") != F.lit(key))
    fresh = status.distinct_events(batch).join(earlier.select("event_id"), "event_id", "left_anti")
    fresh.select(*[f.name for f in STATUS_EVENTS.fields]).write.mode("overwrite").parquet(
        f"{root}/events/batch={key}"
    )
    stored = read_or_empty(spark, _EVENTS, f"{root}/events").where(F.col("batch") <= F.lit(key))
    touched = fresh.select("order_no").distinct()
    history = stored.join(touched, "order_no", "left_semi").drop("batch")
    rows = ledger.join(touched, "order_no", "left_semi")
    updated = status.updated_ledger(rows, history)
    updated.withColumn("_epoch", F.lit(epoch_id).cast("bigint")).write.mode("overwrite").parquet(
        f"{root}/updates/batch={key}"
    )
    skipped = status.rejected_status_events(rows, history)
    skipped.withColumn("_epoch", F.lit(epoch_id).cast("bigint")).write.mode("overwrite").parquet(
        f"{root}/skipped/batch={key}"
    )


def start_status_stream(events: DataFrame, ledger: DataFrame, root: str):
    """Starts applying the event stream to ``ledger``, with state and output under ``root``."""
    return (events.writeStream.foreachBatch(lambda df, eid: process_events(df, eid, ledger, root))
            .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())


def current_ledger(spark: SparkSession, ledger: DataFrame, root: str) -> DataFrame:
    """The ledger with each touched row replaced by its latest written version."""
    updates = read_or_empty(spark, _UPDATES, f"{root}/updates")
    newest = Window.partitionBy("id").orderBy(F.col("_epoch").desc())
    latest = updates.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1).select(*LEDGER_COLUMNS)
    untouched = ledger.join(latest.select("id"), "id", "left_anti")
    return untouched.select(*LEDGER_COLUMNS).unionByName(latest)
