"""The daily close: one business day taken in, brought up to date, reconciled and reported."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.time import day_bounds, instant_range
from payledger.operators import idempotency, intake, reconciliation as rec, status
from payledger.plans.idempotency_jobs import write_attempt_outcomes
from payledger.plans.reconciliation_jobs import run_daily
from payledger.plans.settlement_jobs import write_settled_ledger
from payledger.schemas import INIT, LEDGER_COLUMNS, MONEY, PROCESSING, STORE_COLUMNS, SUCCESS, TOTAL
from payledger.session import checkpoint_dir, run_folder, use_utc
from payledger.sources.ledger_store import batch_problems, write_store_records
from payledger.sources.statement import split_statement
from payledger.sources.tables import read_table

DAY = "2026-04-15"
COUNTS = ["new_orders", "open_orders", "breaks"]
FIGURES = ["new_orders", "new_amount", "charged", "open_orders", "settled", "breaks"]


def day_report(taken: DataFrame, ledger: DataFrame, lines: DataFrame, results: DataFrame) -> DataFrame:
    """The figures of one day per currency; every input holds rows of that day only.

    ``taken`` are the day's new orders, ``results`` its reconciliation. A
    currency has a row when at least one figure counts something in it.
    """
    one, amount = F.lit(1), F.col("amount")

    def part(rows: DataFrame, currency: Column, **figures: Column) -> DataFrame:
        zero = {name: F.lit(0) for name in FIGURES} | figures
        return rows.select(currency.alias("currency"), *[
            zero[name].cast("long" if name in COUNTS else MONEY).alias(name) for name in FIGURES])

    currency = F.col("currency")
    counted = [
        part(taken, currency, new_orders=one, new_amount=amount),
        part(ledger.where(F.col("status") == SUCCESS), currency, charged=amount),
        part(ledger.where(F.col("status").isin(INIT, PROCESSING)), currency, open_orders=one),
        part(lines, currency, settled=amount),
        part(results.where(~F.col("class").isin(rec.MATCHED, rec.TIMING)),
             F.coalesce("local_currency", "channel_currency"), breaks=one),
    ]
    rows = counted[0]
    for more in counted[1:]:
        rows = rows.unionByName(more)
    total = {name: F.coalesce(F.sum(name), F.lit(0)) for name in FIGURES}
    return rows.groupBy("currency").agg(*[
        total[name].cast("long" if name in COUNTS else TOTAL).alias(name) for name in FIGURES])


def close_day(requests: DataFrame, store: DataFrame, ledger: DataFrame, events: DataFrame, statement: DataFrame,
              day: dt.date, out: str, secret: str | None = None) -> DataFrame:
    """Run the cycle of one UTC day and return its report, one row per currency.

    Each folder under ``out`` gets one part for the day, which a rerun with the
    same inputs replaces; the inputs are never changed:

    * ``attempts``: the day's requests that made no order, refused ones with their reasons;
    * ``bad_lines``: the day's statement lines that can't be read, with their reasons;
    * ``store``: the day's new idempotency keys;
    * ``ledger`` and ``completed``: the whole ledger after the day, and the orders that only a statement completed;
    * ``results`` and ``summary``: the day's reconciliation;
    * ``report``: what this function returns.

    To close the next day, pass this day's ledger, and the store with the new
    keys added. Who wins a key is settled by its first valid request, so
    requests received after the day are never read.
    """
    spark = ledger.sparkSession
    checkpoint_dir(spark)
    start, end = day_bounds(day, "UTC")
    of_day = lambda rows, instant: rows.where(instant_range(F.col(instant), start, end))
    name = day.isoformat()

    attempts = intake.slim_attempts(intake.checked_attempts(requests.where(F.col("received_at") < F.lit(end))))
    todays = of_day(idempotency.classify(attempts, store.select(*STORE_COLUMNS)), "received_at").checkpoint()
    last_id = ledger.agg(F.max("id")).first()[0] or 0
    taken = intake.number_orders(intake.open_orders(todays.where("outcome = 201")), last_id, secret).checkpoint()
    problems = batch_problems(taken, ledger)
    if not problems.isEmpty():
        problems.write.mode("overwrite").parquet(f"{out}/problems/batch={name}")
        raise RuntimeError(f"new orders of {name} failed the ledger checks; see {out}/problems")
    write_attempt_outcomes(todays, out, name, secret)
    write_store_records(idempotency.new_store_records(todays, secret), f"{out}/store", name)

    split = split_statement(statement)
    of_day(split.bad, "settled_at").write.mode("overwrite").parquet(f"{out}/bad_lines/batch={name}")
    updated = status.updated_ledger(ledger.select(*LEDGER_COLUMNS).unionByName(taken), events).checkpoint()
    settled = write_settled_ledger(updated, split.lines, f"{out}/ledger/batch={name}", f"{out}/completed/batch={name}")

    results = run_daily(settled, split.lines, day, out)
    report = day_report(taken, of_day(settled, "created_at"), of_day(split.lines, "settled_at"), results)
    path = f"{out}/report/batch={name}"
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def close_business_day(spark: SparkSession, tables_dir: str, day: str = DAY) -> DataFrame:
    """New orders, charges, open orders, settlements and breaks of one UTC day, per currency, after its whole cycle."""
    use_utc(spark)
    names = ["payment_requests", "idempotency_record", "payment_order", "status_event", "channel_statement"]
    tables = [read_table(spark, tables_dir, name) for name in names]
    return close_day(*tables, dt.date.fromisoformat(day), run_folder(spark, "close_business_day"))
