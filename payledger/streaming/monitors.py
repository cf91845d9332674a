"""Continuous monitors: outcome counts per minute, accepted money per window, reject quarantine.

The windowed counts are stateful streaming aggregations in update mode.
Each micro-batch hands the groups it changed to ``foreachBatch``, which
writes them under its own epoch. The current answer is the latest row of
each group. Without a watermark the state holds one row per (run, minute)
or (window, currency): it grows with the covered time span, not with the
row count.

The accepted-money monitor drops redeliveries with a streaming
deduplication on (request_id, received_at) under a 48-hour watermark on
``received_at``. A redelivery carries its original ``received_at``, so its
key is still in state for as long as the row itself may arrive late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.operators import audit, intake
from payledger.schemas import TOTAL
from payledger.sources.ledger_store import read_or_empty, write_quarantine
from payledger.streaming.intake import batch_key, record_seen, unseen

LATENESS = "48 hours"


def _write_updates(root: str):
    def write(df: DataFrame, epoch_id: int) -> None:
        df.withColumn("_epoch", F.lit(epoch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{root}/updates/batch={batch_key(epoch_id)}"
        )
    return write


def latest_per_group(spark: SparkSession, root: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The newest written row of every group."""
    full = T.StructType(schema.fields + [T.StructField("_epoch", T.LongType()), T.StructField("batch", T.StringType())])
    updates = read_or_empty(spark, full, f"{root}/updates")
    newest = Window.partitionBy(*keys).orderBy(F.col("_epoch").desc())
    return (updates.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1)
            .select(*[f.name for f in schema.fields]))


def outcome_counts_by_minute(log_stream: DataFrame) -> DataFrame:
    """Streaming counts of each outcome class per (run_id, UTC minute of sent_at)."""
    minute = F.date_trunc("minute", F.col("sent_at")).alias("window_start")
    return log_stream.groupBy("run_id", minute).agg(*audit.outcome_columns(F.col("http_status")))


OUTCOMES_BY_MINUTE = T.StructType(
    [T.StructField("run_id", T.StringType()), T.StructField("window_start", T.TimestampType())]
    + [T.StructField(n, T.LongType()) for n in ("created", "replayed", "in_progress", "key_reused", "unexpected")]
)


def start_outcome_counts(log_stream: DataFrame, root: str):
    """Starts the per-minute outcome monitor writing its updates under ``root``."""
    return (outcome_counts_by_minute(log_stream).writeStream.outputMode("update")
            .foreachBatch(_write_updates(root)).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


def accepted_totals_by_window(request_stream: DataFrame, minutes: int = 5) -> DataFrame:
    """Streaming count and money of distinct accepted requests per (window_start, currency)."""
    checked = intake.validate(intake.decode(request_stream)).where(F.col("valid"))
    distinct = checked.withWatermark("received_at", LATENESS).dropDuplicates(["request_id", "received_at"])
    window = F.window(F.col("received_at"), f"{minutes} minutes")
    agg = distinct.groupBy(window.alias("w"), "currency").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("amount_value").cast(TOTAL).alias("total")
    )
    return agg.select(F.col("w.start").alias("window_start"), "currency", "requests", "total")


ACCEPTED_BY_WINDOW = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("currency", T.StringType()),
    T.StructField("requests", T.LongType()), T.StructField("total", TOTAL),
])


def start_accepted_totals(request_stream: DataFrame, root: str):
    """Starts the accepted-money monitor writing its updates under ``root``."""
    return (accepted_totals_by_window(request_stream).writeStream.outputMode("update")
            .foreachBatch(_write_updates(root)).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


def quarantine_batch(batch: DataFrame, epoch_id: int, root: str) -> None:
    """Writes one micro-batch's new rejects, with violations, under its own epoch."""
    key = batch_key(epoch_id)
    attempts = unseen(intake.checked_attempts(batch), root, key).checkpoint(eager=True)
    write_quarantine(intake.rejects_of(attempts), f"{root}/quarantine", key)
    record_seen(attempts, root, key)


def start_quarantine(request_stream: DataFrame, root: str):
    """Starts the reject quarantine stream under ``root``."""
    return (request_stream.writeStream.foreachBatch(lambda df, eid: quarantine_batch(df, eid, root))
            .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())


QUARANTINE = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("idempotency_key", T.StringType()), T.StructField("body", T.StringType()),
    T.StructField("violations", T.ArrayType(T.StringType())), T.StructField("batch", T.StringType()),
])
