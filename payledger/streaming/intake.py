"""Continuous intake: the request feed as a stream, orders appended per micro-batch.

Each micro-batch runs the batch intake inside ``foreachBatch`` and writes
only folders named after its own epoch (``batch=<epoch>``): ledger orders,
quarantined rejects, the request ids it has seen, new store records and
finally a commit record carrying the last id used. A micro-batch replayed
after a crash reads every folder except its own, so it recomputes and
overwrites exactly the same rows. A restart from the checkpoint resumes
after the last committed epoch.

Redeliveries in a later micro-batch are recognised through the seen-request
folder, partitioned by the UTC day of ``received_at``. A redelivery carries
its original ``received_at``, so only the days the micro-batch touches are
read. Ids continue from the last committed id and are never reused.

Idempotent mode keeps no key in stream state: the durable store (the base
store plus the records of earlier epochs) is the only memory of keys, so
keys never expire and a restart loses nothing. This is the design choice
over ``dropDuplicatesWithinWatermark``, which forgets keys once the
watermark passes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.functions.time import business_date
from payledger.operators import idempotency, intake
from payledger.schemas import REQUESTS, STORE_COLUMNS
from payledger.sources.ledger_store import (
    LEDGER_ZONE,
    append_orders,
    read_ledger,
    read_or_empty,
    read_store,
    write_quarantine,
    write_store_records,
)

_COMMITS = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("last_id", T.LongType()),
                         T.StructField("orders", T.LongType()), T.StructField("batch", T.StringType())])
_SEEN = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("day", T.DateType()),
                      T.StructField("batch", T.StringType())])


def batch_key(epoch_id: int) -> str:
    return f"{epoch_id:012d}"


def last_committed_id(spark: SparkSession, root: str, before_epoch: int) -> int:
    """The last id written by any epoch before ``before_epoch`` (0 before the first)."""
    commits = read_or_empty(spark, _COMMITS, f"{root}/commits")
    value = commits.where(F.col("epoch") < before_epoch).agg(F.max("last_id")).first()[0]
    return int(value or 0)


def unseen(attempts: DataFrame, root: str, key: str) -> DataFrame:
    """Attempts whose request id no earlier epoch has processed."""
    spark = attempts.sparkSession
    days = [r["day"] for r in attempts.select(business_date(F.col("received_at"), "UTC").alias("day"))
            .distinct().collect()]
    seen = read_or_empty(spark, _SEEN, f"{root}/seen")
    seen = seen.where(F.col("day").isin(days) & (F.col("batch") != F.lit(key))).select("request_id")
    return attempts.join(seen, "request_id", "left_anti")


def record_seen(attempts: DataFrame, root: str, key: str) -> None:
    """Remembers this epoch's request ids under ``seen/day=<d>/batch=<key>``."""
    ids = attempts.select(
        "request_id", business_date(F.col("received_at"), "UTC").alias("day"), F.lit(key).alias("batch")
    )
    (ids.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch").parquet(f"{root}/seen"))


@dataclass
class StreamSettings:
    root: str
    """Folder holding ledger, quarantine, seen, store, commits and checkpoint."""
    idempotent: bool = False
    base_store: DataFrame | None = None
    secret: str | None = None
    tz: str = LEDGER_ZONE

    def __post_init__(self) -> None:
        if self.idempotent and self.base_store is None:
            raise ValueError("idempotent intake needs the base idempotency store")


def process_batch(batch: DataFrame, epoch_id: int, settings: StreamSettings) -> None:
    """The intake of one micro-batch; safe to run again for the same epoch."""
    spark = batch.sparkSession
    root, key = settings.root, batch_key(epoch_id)
    attempts = unseen(intake.checked_attempts(batch), root, key).checkpoint(eager=True)
    start_after = last_committed_id(spark, root, epoch_id)
    if settings.idempotent:
        store = settings.base_store.select(*STORE_COLUMNS).unionByName(
            read_store(spark, f"{root}/store", exclude_batch=key)
        )
        classified = idempotency.classify(attempts, store).checkpoint(eager=True)
        created = classified.where(F.col("outcome") == 201)
        rejects = intake.rejects_of(classified)
    else:
        classified = attempts
        created = attempts.where(F.col("valid"))
        rejects = intake.rejects_of(attempts)
    orders = intake.number_orders(intake.open_orders(created), start_after, settings.secret)
    appended = append_orders(orders, f"{root}/ledger", key, settings.tz)
    if not appended.written:
        appended.problems.write.mode("overwrite").parquet(f"{root}/problems/batch={key}")
        raise RuntimeError(f"micro-batch {epoch_id} failed the ledger checks; see {root}/problems")
    if settings.idempotent:
        write_store_records(idempotency.new_store_records(classified, settings.secret), f"{root}/store", key)
    write_quarantine(rejects, f"{root}/quarantine", key)
    record_seen(attempts, root, key)
    written = orders.count()
    commit = spark.createDataFrame([(epoch_id, start_after + written, written)], "epoch long, last_id long, orders long")
    commit.write.mode("overwrite").parquet(f"{root}/commits/batch={key}")


def read_requests_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The request feed as a stream with the fixed schema, files in arrival order."""
    reader = spark.readStream.schema(REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_orders(requests: DataFrame, settings: StreamSettings, available_now: bool = True,
                  processing_time: str | None = None):
    """Starts the continuous intake; returns the StreamingQuery.

    ``available_now`` processes what is there and stops; otherwise the query
    runs on a processing-time trigger.
    """
    writer = requests.writeStream.foreachBatch(lambda df, eid: process_batch(df, eid, settings)).option(
        "checkpointLocation", f"{settings.root}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start()


def ledger_of(spark: SparkSession, root: str) -> DataFrame:
    """The ledger a stream has written so far."""
    return read_ledger(spark, f"{root}/ledger")
