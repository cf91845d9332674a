"""Status-event jobs: apply legal moves, report skipped events, lifecycle and backlog views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.time import business_date, seconds_between
from payledger.operators import status
from payledger.schemas import FAILED, INIT, LEDGER, LEDGER_COLUMNS, PROCESSING, SUCCESS
from payledger.session import run_folder, use_utc
from payledger.sources.ledger_store import write_orders
from payledger.sources.tables import read_table

LEDGER_ZONE = "America/Toronto"
AS_OF = dt.datetime(2026, 4, 29, tzinfo=dt.timezone.utc)
STUCK_AFTER_HOURS = 24


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, tables_dir, "payment_order"), read_table(spark, tables_dir, "status_event")


def apply_status_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after applying every legal status event in time order."""
    orders, events = _inputs(spark, tables_dir)
    return status.updated_ledger(orders, events)


def rejected_status_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every skipped event with the state it met and why."""
    orders, events = _inputs(spark, tables_dir)
    return status.rejected_status_events(orders, events)


def update_ledger(orders: DataFrame, events: DataFrame, out: str, handled: DataFrame | None = None) -> DataFrame:
    """Apply the events that no earlier run on this ledger handled, and write what comes of it under ``out``.

    ``out/ledger`` has the new ledger, by business day; ``out/skipped`` each
    event that could not be applied, with the reason; ``out/handled`` the ids of
    all events handled so far. Pass the last as ``handled`` to the next run:
    whatever became of an event, it is never tried again, even if the order's
    new state would allow it.
    """
    spark = orders.sparkSession
    if handled is not None:
        events = events.join(handled.select("event_id"), "event_id", "left_anti").checkpoint()
    status.rejected_status_events(orders, events).write.parquet(f"{out}/skipped")
    ids = events.select("event_id")
    (ids if handled is None else ids.unionByName(handled.select("event_id"))).distinct().write.parquet(f"{out}/handled")
    write_orders(status.updated_ledger(orders, events), f"{out}/ledger", LEDGER_ZONE, regroup=True)
    return spark.read.schema(LEDGER).parquet(f"{out}/ledger").select(*LEDGER_COLUMNS)


def apply_status_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first run on a ledger: applies the whole event feed and writes the new ledger to a new folder."""
    orders, events = _inputs(spark, tables_dir)
    return update_ledger(orders, events, run_folder(spark, "apply_status_updates"))


def order_lifecycle_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from creation to the final status an applied event set."""
    orders, events = _inputs(spark, tables_dir)
    applied = status.apply_status_events(orders, events)
    last = F.coalesce(F.col("e2"), F.col("e1"))
    final = applied.where(last["to_status"].isin(SUCCESS, FAILED))
    return final.select(
        "id", "order_no",
        last["to_status"].alias("final_status"),
        last["event_at"].alias("finished_at"),
        seconds_between(last["event_at"], F.col("created_at")).alias("seconds_to_final"),
    )


def stuck_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders still INIT or PROCESSING more than 24 hours before the as-of instant."""
    orders, events = _inputs(spark, tables_dir)
    updated = status.updated_ledger(orders, events)
    cutoff = AS_OF - dt.timedelta(hours=STUCK_AFTER_HOURS)
    stuck = updated.where(F.col("status").isin(INIT, PROCESSING) & (F.col("updated_at") < F.lit(cutoff)))
    hours = seconds_between(F.lit(AS_OF).cast("timestamp"), F.col("updated_at")) / F.lit(3600.0)
    return stuck.select("id", "order_no", "merchant_id", "status", "updated_at", hours.alias("hours_open"))


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applied transitions per UTC day and move."""
    orders, events = _inputs(spark, tables_dir)
    moves = status.transitions(orders, events)
    return moves.groupBy(
        business_date(F.col("event_at"), "UTC").alias("event_date"), "from_status", "to_status"
    ).agg(F.count(F.lit(1)).alias("transitions"))
