"""Continuous reconciliation: statement lines matched to the ledger as they arrive.

Before any line arrives, every reference is classified against an empty
statement (SUCCESS orders are MISSING_IN_CHANNEL). Each micro-batch then
does the following:

* drops lines whose line_id an earlier epoch stored, and quarantines bad
  lines as the batch reader does;
* appends its good lines to the durable line log under its own epoch;
* re-reconciles only the (business_date, channel_ref) keys it touched, over
  all stored lines of those keys and the ledger orders of those keys.

A reference whose second line arrives later therefore turns into
DUPLICATE_REF. The current result is the initial classification of
untouched keys, the latest result of every touched key, and one
MISSING_LOCALLY row per stored line without a reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.functions.time import business_date
from payledger.operators import reconciliation as rec
from payledger.schemas import RECONCILIATION, RECONCILIATION_COLUMNS, STATEMENT_RAW
from payledger.sources.ledger_store import read_or_empty
from payledger.sources.statement import GOOD_COLUMNS, split_statement
from payledger.streaming.intake import batch_key

ZONE = "UTC"
_LINES = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("channel", T.StringType()),
    T.StructField("channel_ref", T.StringType()), T.StructField("amount", T.DecimalType(19, 4)),
    T.StructField("currency", T.StringType()), T.StructField("settled_at", T.TimestampType()),
    T.StructField("batch", T.StringType()),
])
_RESULTS = T.StructType(RECONCILIATION.fields + [T.StructField("_epoch", T.LongType()),
                                                 T.StructField("batch", T.StringType())])


def process_lines(batch: DataFrame, epoch_id: int, orders: DataFrame, root: str, tz: str = ZONE) -> None:
    """Stores one micro-batch's lines and re-reconciles the keys it touched; safe to replay."""
    spark = batch.sparkSession
    key = batch_key(epoch_id)
    earlier = read_or_empty(spark, _LINES, f"{root}/lines").where(F.col("batch") < F.lit(key))
    fresh_raw = batch.join(earlier.select("line_id"), "line_id", "left_anti")
    statement = split_statement(fresh_raw)
    statement.bad.write.mode("overwrite").parquet(f"{root}/quarantine/batch={key}")
    statement.lines.write.mode("overwrite").parquet(f"{root}/lines/batch={key}")
    stored = read_or_empty(spark, _LINES, f"{root}/lines").where(F.col("batch") <= F.lit(key)).select(*GOOD_COLUMNS)
    fresh = read_or_empty(spark, _LINES, f"{root}/lines/batch={key}").select(*GOOD_COLUMNS)
    touched = fresh.where(F.col("channel_ref").isNotNull()).select(
        business_date(F.col("settled_at"), tz).alias("business_date"), "channel_ref"
    ).distinct()
    keys = ["business_date", "channel_ref"]
    lines = stored.withColumn("business_date", business_date(F.col("settled_at"), tz)).join(touched, keys, "left_semi")
    near = orders.withColumn("business_date", business_date(F.col("created_at"), tz)).join(touched, keys, "left_semi")
    results = rec.reconcile(near.drop("business_date"), lines.drop("business_date"), tz)
    results.where(F.col("channel_ref").isNotNull()).withColumn("_epoch", F.lit(epoch_id).cast("bigint")).write.mode(
        "overwrite").parquet(f"{root}/results/batch={key}")


def start_reconciliation_stream(lines: DataFrame, orders: DataFrame, root: str, tz: str = ZONE):
    """Starts matching the statement stream against ``orders``, state and output under ``root``."""
    return (lines.writeStream.foreachBatch(lambda df, eid: process_lines(df, eid, orders, root, tz))
            .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())


def read_statement_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Statement lines as a stream with the fixed raw schema, amount as text."""
    reader = spark.readStream.schema(STATEMENT_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def current_results(spark: SparkSession, orders: DataFrame, root: str, tz: str = ZONE) -> DataFrame:
    """Initial classification of untouched keys, latest result of touched keys, unreferenced lines."""
    keys = ["business_date", "channel_ref"]
    updates = read_or_empty(spark, _RESULTS, f"{root}/results")
    newest = Window.partitionBy(*keys).orderBy(F.col("_epoch").desc())
    latest = updates.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1).select(
        *RECONCILIATION_COLUMNS
    )
    empty_lines = spark.createDataFrame([], T.StructType([f for f in _LINES.fields if f.name != "batch"]))
    initial = rec.reconcile(orders, empty_lines, tz)
    keyed_initial = initial.where(F.col("channel_ref").isNotNull()).join(latest.select(*keys), keys, "left_anti")
    null_initial = initial.where(F.col("channel_ref").isNull())
    stored = read_or_empty(spark, _LINES, f"{root}/lines").select(*GOOD_COLUMNS)
    no_orders = orders.where(F.lit(False))
    unreferenced = rec.reconcile(no_orders, stored.where(F.col("channel_ref").isNull()), tz)
    return keyed_initial.unionByName(null_initial).unionByName(latest).unionByName(unreferenced)
