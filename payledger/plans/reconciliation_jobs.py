"""Reconciliation jobs: statements, matching, cutoff resolution, summaries and the daily run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.time import business_date, day_bounds, instant_range
from payledger.operators import reconciliation as rec
from payledger.schemas import RECONCILIATION, RECONCILIATION_COLUMNS
from payledger.session import run_folder, use_utc
from payledger.sources.statement import read_statement as _read_statement, split_statement
from payledger.sources.tables import read_table, table_path

ZONE = "UTC"
DAY = "2026-04-15"
# resolve_cutoff looks one day either side, and a neighbour's own candidates
# one day further, so a day's final classes need two days of context each way.
CONTEXT_DAYS = 2


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "payment_order")


def _lines(spark: SparkSession, tables_dir: str):
    use_utc(spark)
    return _read_statement(spark, table_path(tables_dir, "channel_statement"))


def read_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good statement lines with exact amounts; bad lines go to a quarantine folder."""
    statement = _lines(spark, tables_dir)
    statement.bad.write.mode("overwrite").parquet(f"{run_folder(spark, 'read_statement')}/quarantine")
    return statement.lines


def reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reference classified, per UTC business day."""
    return rec.reconcile(_orders(spark, tables_dir), _lines(spark, tables_dir).lines, ZONE)


def resolve_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciliation with midnight-split pairs relabelled TIMING."""
    return rec.resolve_cutoff(reconcile(spark, tables_dir))


def reconciliation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved results totalled per day, class and currency."""
    return rec.reconciliation_summary(resolve_cutoff(spark, tables_dir))


def statement_duplicate_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References the statement settled more than once."""
    return rec.statement_duplicate_refs(_lines(spark, tables_dir).lines)


def shared_channel_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References carried by more than one ledger order."""
    return rec.shared_channel_refs(_orders(spark, tables_dir))


SHARED_CHANNEL_REFS_SQL = """
SELECT channel_ref, count(*)::BIGINT AS orders, list_sort(list_distinct(list(status))) AS statuses
FROM payment_order WHERE channel_ref IS NOT NULL
GROUP BY channel_ref HAVING count(*) > 1
"""


def settlement_lag_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlement lag per channel and settlement day, for uniquely referenced orders."""
    return rec.settlement_lag_by_channel(_orders(spark, tables_dir), _lines(spark, tables_dir).lines, ZONE)


def reconciliation_exceptions_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaks per merchant and class, after cutoff resolution."""
    detail = rec.reconcile_detail(_orders(spark, tables_dir), _lines(spark, tables_dir).lines, ZONE)
    return rec.exceptions_by_merchant(rec.resolve_cutoff(detail))


def _window(df: DataFrame, ts: str, first: dt.date, last: dt.date, tz: str) -> DataFrame:
    start, _ = day_bounds(first, tz)
    _, end = day_bounds(last, tz)
    return df.where(instant_range(F.col(ts), start, end))


def run_daily(orders: DataFrame, lines: DataFrame, day: dt.date, out: str, tz: str = ZONE) -> DataFrame:
    """Reconciles one business day and writes its results and summary, replacing an earlier run.

    Only the orders and lines of the day and its context days are read, as
    instant ranges that reach the Parquet scans.
    """
    spark = orders.sparkSession
    first, last = day - dt.timedelta(days=CONTEXT_DAYS), day + dt.timedelta(days=CONTEXT_DAYS)
    near_orders = _window(orders, "created_at", first, last, tz)
    near_lines = _window(lines, "settled_at", first, last, tz)
    resolved = rec.resolve_cutoff(rec.reconcile(near_orders, near_lines, tz))
    todays = resolved.where(F.col("business_date") == F.lit(day)).select(*RECONCILIATION_COLUMNS)
    results_path = f"{out}/results/business_date={day.isoformat()}"
    todays.drop("business_date").write.mode("overwrite").parquet(results_path)
    written = spark.read.schema(RECONCILIATION).parquet(results_path).drop("business_date").select(
        F.lit(day).alias("business_date"), *RECONCILIATION_COLUMNS[1:]
    )
    rec.reconciliation_summary(written).drop("business_date").write.mode("overwrite").parquet(
        f"{out}/summary/business_date={day.isoformat()}"
    )
    return written


def daily_reconciliation(spark: SparkSession, tables_dir: str, day: str = DAY) -> DataFrame:
    """One business day's resolved reconciliation, written with its summary.

    The statement is cut to the day and its context before any amount is
    parsed; bad lines of these days go to the quarantine.
    """
    orders, date = _orders(spark, tables_dir), dt.date.fromisoformat(day)
    around = dt.timedelta(days=CONTEXT_DAYS)
    raw = _window(read_table(spark, tables_dir, "channel_statement"), "settled_at", date - around, date + around, ZONE)
    lines = split_statement(raw)
    out = run_folder(spark, "daily_reconciliation")
    lines.bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return run_daily(orders, lines.lines, date, out)


def reconciliation_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily reconciliation for every day in the data, in date order; returns all rows written."""
    orders = _orders(spark, tables_dir)
    statement = _lines(spark, tables_dir)
    out = run_folder(spark, "reconciliation_backfill")
    statement.bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    lines = statement.lines
    span = (
        orders.select(business_date(F.col("created_at"), ZONE).alias("d"))
        .unionByName(lines.select(business_date(F.col("settled_at"), ZONE).alias("d")))
        .agg(F.min("d"), F.max("d"))
        .first()
    )
    if span[0] is None:
        return spark.createDataFrame([], RECONCILIATION)
    day = span[0]
    while day <= span[1]:
        run_daily(orders, lines, day, out)
        day += dt.timedelta(days=1)
    return spark.read.schema(RECONCILIATION).parquet(f"{out}/results").select(*RECONCILIATION_COLUMNS)


def settlement_match_rate_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant and UTC business day: orders on the reconciliation, how many settled cleanly, and the rate.

    Counts resolved results whose order side is exactly one ledger order, so
    the merchant is known: ``results``, ``settled`` (MATCHED or TIMING),
    ``breaks`` (any other class) and ``match_rate`` = settled / results.
    """
    detail = rec.resolve_cutoff(rec.reconcile_detail(_orders(spark, tables_dir), _lines(spark, tables_dir).lines, ZONE))
    single = detail.where(F.col("order_count") == 1)
    settled = F.col("class").isin(rec.MATCHED, rec.TIMING)
    per = single.groupBy("merchant_id", "business_date").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(settled).alias("settled"),
        F.count_if(~settled).alias("breaks"),
    )
    return per.withColumn("match_rate", F.col("settled") / F.col("results"))
